"""A file-backed partitioned log with per-partition offsets, and a store for consumer offsets."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, greatest

from feedtide import schemas
from feedtide.sources.dataset import stream_parquet
from feedtide.sources.literals import create_arrow_dataframe
from feedtide.sources.message_log import report_data_loss
from feedtide.storage.folders import Folder
from feedtide.storage.parquet import (
    KeyedParquetTable,
    ParquetTable,
    load_partition_name,
)

_OFFSET_RANGE_SCHEMA = schemas.build_struct(
    log_partition=schemas.LONG, first=schemas.LONG, end=schemas.LONG
)
_POSITION_SCHEMA = schemas.build_struct(
    log_partition=schemas.LONG, position=schemas.LONG
)

# Maps each partition to its start offset (inclusive) and end offset (exclusive).
OffsetRanges = dict[int, tuple[int, int]]


@dataclass(frozen=True)
class PartitionedLog:
    """A log stored as loads in ``segments``. Segments may expire, oldest first, but their offset ranges are retained.

    See :mod:`feedtide.sources.message_log` for ``from_newest`` and ``skip_expired``.
    """

    folder: Folder
    from_newest: bool = False
    skip_expired: bool = False

    @property
    def segments(self) -> Folder:
        return self.folder / "segments"

    def append(self, entries_df: DataFrame, load_id: str) -> bool:
        """Append a load idempotently. Its offsets must exceed all earlier offsets in the same partition."""
        if (self.folder / "ranges" / load_partition_name(load_id)).exists():
            return False
        ParquetTable(self.segments).append(
            entries_df.select(schemas.PARTITIONED_ENTRY.names), load_id
        )
        segment_df = ParquetTable(self.segments / load_partition_name(load_id)).read(
            schemas.PARTITIONED_ENTRY
        )
        return ParquetTable(self.folder / "ranges").append(
            _compute_offset_ranges(segment_df), load_id
        )

    def stream(self) -> DataFrame:
        self.segments.create()
        spark = self.folder.spark
        path = self.segments.path
        return stream_parquet(
            spark, path, schemas.PARTITIONED_ENTRY, skip_missing=self.skip_expired
        )

    def read(self) -> DataFrame:
        """Return the entries that have not expired."""
        return ParquetTable(self.segments).read(schemas.PARTITIONED_ENTRY)

    def published(self) -> DataFrame:
        """Return the offset ranges (``log_partition``, ``first``, ``end``) of all loads, including expired ones."""
        return ParquetTable(self.folder / "ranges").read(_OFFSET_RANGE_SCHEMA)


class OffsetStore:
    """Stores the next offset to read for each partition in ``folder``. Partitions without one are read from the start.

    On construction, it sets the initial offsets, or resumes from stored offsets and applies the log's data loss policy.
    """

    def __init__(self, log: PartitionedLog, folder: Folder):
        self._log = log
        self._table = KeyedParquetTable(folder, ["log_partition"])
        self._next = dict(self._table.read(_POSITION_SCHEMA).collect())
        pending = self._due()
        if self._table.exists():
            self._pass_losses(pending, self._unread_ranges(log.read()))
        else:
            self._advance(
                _get_resume_offsets(
                    pending, {} if log.from_newest else self._unread_ranges(log.read())
                )
            )

    @contextmanager
    def unread(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the batch's rows at or after the committed offsets, then commit the new offsets."""
        batch_ranges = self._unread_ranges(batch_df)
        self._pass_losses(
            {
                partition: bounds
                for partition, bounds in self._due().items()
                if partition in batch_ranges
            },
            batch_ranges,
        )
        yield self._unread(batch_df)
        if batch_ranges:
            self._advance(
                {partition: end for partition, (_, end) in batch_ranges.items()}
            )

    def _pass_losses(self, pending: OffsetRanges, available: OffsetRanges) -> None:
        gap_ends = {
            partition: offset
            for partition, offset in _get_resume_offsets(pending, available).items()
            if offset > pending[partition][0]
        }
        if gap_ends:
            gaps = (
                f"offsets {pending[partition][0]} to {offset - 1} of partition {partition}"
                for partition, offset in gap_ends.items()
            )
            report_data_loss(", ".join(gaps), self._log.skip_expired)
            self._advance(gap_ends)

    def _due(self) -> OffsetRanges:
        """Return the offset ranges that have been published but not yet consumed."""
        pending_df = self._beside_positions(self._log.published()).withColumn(
            "first", greatest("first", "position")
        )
        return _collect_offset_ranges(
            pending_df.filter("first < end")
            .groupBy("log_partition")
            .agg(F.min("first"), F.max("end"))
        )

    def _unread_ranges(self, entries_df: DataFrame) -> OffsetRanges:
        return _collect_offset_ranges(_compute_offset_ranges(self._unread(entries_df)))

    def _unread(self, entries_df: DataFrame) -> DataFrame:
        unread_df = self._beside_positions(entries_df).filter(
            "position IS NULL OR log_offset >= position"
        )
        return unread_df.select(entries_df.columns)

    def _beside_positions(self, df: DataFrame) -> DataFrame:
        return df.join(broadcast(self._as_rows()), "log_partition", "left")

    def _advance(self, offsets: dict[int, int]) -> None:
        self._next |= offsets
        self._table.overwrite(self._as_rows().coalesce(1))

    def _as_rows(self) -> DataFrame:
        return create_arrow_dataframe(
            self._log.folder.spark, self._next.items(), _POSITION_SCHEMA
        )


def _compute_offset_ranges(entries_df: DataFrame) -> DataFrame:
    return (
        entries_df.groupBy("log_partition")
        .agg(F.min("log_offset"), F.max("log_offset") + 1)
        .toDF(*_OFFSET_RANGE_SCHEMA.names)
    )


def _collect_offset_ranges(partition_ranges_df: DataFrame) -> OffsetRanges:
    return {
        partition: (start, end)
        for partition, start, end in sorted(partition_ranges_df.collect())
    }


def _get_resume_offsets(
    pending: OffsetRanges, available: OffsetRanges
) -> dict[int, int]:
    """Return the earliest available offset of each pending partition, or its end offset if no entries remain."""
    return {
        partition: available[partition][0] if partition in available else end
        for partition, (_, end) in pending.items()
    }
