"""Streaming state, retained indefinitely in Parquet and looked up by event time."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from feedtide.sources.literals import create_arrow_dataframe
from feedtide.storage.folders import Folder, Version
from feedtide.storage.loads import CompactingLoadStore, WriteFn

SLOTS_PER_PARTITION = 6


@dataclass(frozen=True)
class TimeSlotStateStore:
    """Stores narrow state rows by integer time ``slot``. The directory must be kept as long as the stream's checkpoint.

    Each partition covers a few slots and is sorted by slot, and loads are compacted. A lookup therefore scans little
    beyond the requested slots, and the number of files it reads does not grow with the number of batches.
    """

    folder: Folder
    layout: str

    def recall(self, slots: Collection[int]) -> DataFrame:
        """Return the state rows for the given time slots."""
        partition_names = {f"slots={slot // SLOTS_PER_PARTITION}" for slot in slots}
        versions = (
            Folder(self.folder.spark, version.path) for version in self._loads.live()
        )
        paths = [
            folder.path
            for version in versions
            for name in partition_names
            if (folder := version / name).exists()
        ]
        return self._read(paths).filter(col("slot").isin(sorted(slots)))

    def remember(self, df: DataFrame, load_id: str) -> None:
        """Append rows to the state, unless ``load_id`` was already applied."""
        self._loads.add(load_id, _build_partitioned_writer(df))

    @property
    def _loads(self) -> CompactingLoadStore:
        return CompactingLoadStore(self.folder, self._fold)

    def _fold(self, versions: Sequence[Version]) -> WriteFn:
        return _build_partitioned_writer(
            self._read([version.path for version in versions])
        )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_arrow_dataframe(self.folder.spark, [], self.layout)
        return (
            self.folder.spark.read.schema(self.layout)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )


def _build_partitioned_writer(df: DataFrame) -> WriteFn:
    rebalanced_df = df.withColumn(
        "slots", floor(col("slot") / SLOTS_PER_PARTITION)
    ).hint("rebalance", "slots")
    return (
        rebalanced_df.sortWithinPartitions("slots", "slot")
        .write.partitionBy("slots")
        .parquet
    )
