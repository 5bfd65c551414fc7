"""The message log between the publisher and the streaming jobs: a Kafka topic or a folder of Parquet files.

Both backends expose ``message_id``, ``logged_at`` and ``body``, and accept the same two options:

``from_newest``
    Skip existing messages on a job's first start. A restart always resumes from the checkpoint.
``skip_expired``
    Continue instead of failing when messages expire before the job has read them.
"""

import logging
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    shiftleft,
    substring_index,
    try_url_decode,
    unix_micros,
)

from feedtide import schemas
from feedtide.functions.times import to_utc
from feedtide.sources.dataset import stream_parquet
from feedtide.storage.folders import Folder
from feedtide.storage.parquet import ParquetTable, load_partition_name

logger = logging.getLogger(__name__)

# Kafka offsets are per partition, so a message ID stores the partition in this many low-order bits.
_PARTITION_BITS = 16


class DataLossError(RuntimeError):
    """Raised when messages expire before a job has read them."""


def report_data_loss(details: str, allow_data_loss: bool) -> None:
    """Raise :class:`DataLossError`, or log a warning if ``allow_data_loss`` is set."""
    if not allow_data_loss:
        raise DataLossError(f"unread messages have expired: {details}")
    logger.warning("skipping unread messages that have expired: %s", details)


class MessageLog(Protocol):
    """Interface for message log backends."""

    def create(self) -> None:
        """Initialize the log so that it is readable before anything has been published."""

    def stream(self, checkpoints: Folder) -> DataFrame:
        """Read the log as a stream for the job that stores its progress in ``checkpoints``."""

    def append(self, entries: DataFrame, load_id: str) -> bool:
        """Publish log entries. Return False if the log detects that this load was already published."""

    def check_losses(self, checkpoint: Folder) -> None:
        """Report messages that expired before the stream using ``checkpoint`` could read them."""


@dataclass(frozen=True)
class FolderLog:
    """A message log backed by Parquet files in write order. Appends are idempotent per load.

    Each load records its file count in a marker, an empty folder in ``_receipts``. Retention cleanup must
    preserve these markers, because readers use them to detect files that expired before being read.
    """

    folder: Folder
    from_newest: bool = False
    skip_expired: bool = False
    files_per_batch: int | None = None

    def create(self) -> None:
        self.folder.create()

    def read(self) -> DataFrame:
        """Read all entries currently in the log."""
        return ParquetTable(self.folder).read(schemas.LOG_ENTRY)

    def stream(self, checkpoints: Folder) -> DataFrame:
        spark, path = self.folder.spark, self.folder.path
        entries = stream_parquet(
            spark, path, schemas.LOG_ENTRY, self.files_per_batch, self.skip_expired
        )
        cutoff_micros = self._attached_at(checkpoints) if self.from_newest else None
        if cutoff_micros is None:
            return entries
        return entries.filter(
            unix_micros("_metadata.file_modification_time") > cutoff_micros
        )

    def append(self, entries: DataFrame, load_id: str) -> bool:
        load = load_partition_name(load_id)
        if load in self._receipts():
            return False
        is_new = ParquetTable(self.folder).append(
            entries.select(schemas.LOG_ENTRY.names), load_id
        )
        (
            self.folder / "_receipts" / f"{load},{len((self.folder / load).names())}"
        ).create()
        return is_new

    def check_losses(self, checkpoint: Folder) -> None:
        """Report each data loss until it is accepted. Ignore files that expired before the stream's first start."""
        expected_counts = self._receipts()
        resolved_dir = checkpoint / "settled_loads"
        existing_files = set(self.folder.parquet_files()) if expected_counts else set()
        expired_loads = _find_incomplete_loads(expected_counts, existing_files)
        if not resolved_dir.exists():
            expired_loads = expected_counts if self.from_newest else expired_loads
        elif expired_loads := expired_loads.difference(resolved_dir.names()):
            if lost_loads := expired_loads & _find_incomplete_loads(
                expected_counts,
                existing_files | self._files_read(checkpoint, expired_loads),
            ):
                report_data_loss(
                    f"{', '.join(sorted(lost_loads))} of {self.folder.path}",
                    self.skip_expired,
                )
        for load in expired_loads:
            (resolved_dir / load).create()
        resolved_dir.create()

    def _receipts(self) -> dict[str, int]:
        return {
            load: int(file_count)
            for load, file_count in (
                name.split(",") for name in (self.folder / "_receipts").names()
            )
        }

    def _files_read(self, checkpoint: Folder, loads: Collection[str]) -> set[str]:
        """Return the files in ``loads`` that the stream has recorded in its checkpoint's file source log."""
        source_log_paths = [
            (checkpoint / "sources" / source).path
            for source in (checkpoint / "sources").names()
        ]
        if not source_log_paths:
            return set()
        seen_files = self.folder.spark.read.schema("path string").json(source_log_paths)
        relative_path = substring_index("path", "/", -2)
        is_requested_load = try_url_decode(substring_index(relative_path, "/", 1)).isin(
            list(loads)
        )
        return {
            unquote(name)
            for (name,) in seen_files.filter(is_requested_load)
            .select(relative_path)
            .distinct()
            .toLocalIterator()
        }

    def _attached_at(self, checkpoints: Folder) -> int | None:
        """Return the latest file modification time as of the job's first start, persisted with its checkpoints."""
        checkpoints.publish(
            "attached_at", lambda path: self._newest_file_time().write.parquet(path)
        )
        return self.folder.spark.read.parquet(
            (checkpoints / "attached_at").path
        ).first()["micros"]

    def _newest_file_time(self) -> DataFrame:
        """Return the latest file modification time. Files are only listed, since their content is not selected."""
        files = self.folder.spark.read.load(
            self.folder.path, "binaryFile", recursiveFileLookup=True
        )
        return files.agg(F.max(unix_micros("modificationTime")).alias("micros"))


@dataclass(frozen=True)
class KafkaLog:
    """A message log backed by a Kafka topic. Requires Spark's Kafka connector; retries may publish duplicates."""

    spark: SparkSession
    servers: str
    topic: str
    from_newest: bool = False
    skip_expired: bool = False
    messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def create(self) -> None:
        """No-op: topics are created on the broker."""

    def source_options(self) -> dict[str, str]:
        """Return the Kafka source options. User-supplied ``options`` take precedence."""
        rate_limit_options = (
            {"maxOffsetsPerTrigger": str(self.messages_per_batch)}
            if self.messages_per_batch
            else {}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "latest" if self.from_newest else "earliest",
            "failOnDataLoss": "false" if self.skip_expired else "true",
            **rate_limit_options,
            **self.options,
        }

    def stream(self, checkpoints: Folder) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**self.source_options())
            .load()
        )

    def append(self, entries: DataFrame, load_id: str) -> bool:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }
        to_kafka_records(entries).write.format("kafka").options(**options).save()
        return True

    def check_losses(self, checkpoint: Folder) -> None:
        """No-op: the Kafka source handles data loss through ``failOnDataLoss``."""


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to log entries. IDs are unique and increase in arrival order within a partition."""
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        to_utc("timestamp").alias("logged_at"),
        col("value").alias("body"),
    )


def to_kafka_records(entries: DataFrame) -> DataFrame:
    """Convert log entries to Kafka records, keyed by ID to avoid partition skew from high-volume authors."""
    return entries.select(
        col("message_id").cast("string").alias("key"), col("body").alias("value")
    )


def _find_incomplete_loads(
    expected_counts: Mapping[str, int], files: Collection[str]
) -> set[str]:
    actual_counts = Counter(file.partition("/")[0] for file in files)
    return {
        load for load, count in expected_counts.items() if actual_counts[load] < count
    }
