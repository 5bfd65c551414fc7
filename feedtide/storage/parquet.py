"""A Parquet-backed warehouse. See :mod:`feedtide.storage.warehouse` for the method contracts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from feedtide.operators.ranking import top_per_group
from feedtide.sources.literals import create_arrow_dataframe
from feedtide.storage.folders import VERSION_COLUMN, Folder, Version
from feedtide.storage.loads import CompactingLoadStore, WriteFn, encode_load_id


@dataclass(frozen=True)
class ParquetTable:
    """A plain Parquet directory. Each appended load is stored as a ``load=ID`` partition."""

    folder: Folder

    def read(
        self, schema: StructType | None = None, split_by: str | None = None
    ) -> DataFrame:
        if schema and not self.folder.exists():
            return create_arrow_dataframe(self.folder.spark, [], schema)
        reader = self.folder.spark.read.option("recursiveFileLookup", True)
        return (reader.schema(schema) if schema else reader).parquet(self.folder.path)

    def overwrite(self, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.folder.path)

    def append(self, df: DataFrame, load_id: str) -> bool:
        return self.folder.publish(load_partition_name(load_id), df.write.parquet)


@dataclass(frozen=True)
class KeyedParquetTable:
    """A merge-on-read table stored as a snapshot plus deltas. Reads return the latest row for each key.

    An upsert writes only the changed rows, so its cost does not grow with the table. Deltas are compacted together,
    or into a new snapshot once they outgrow the current one, so a read opens at most ``compact_after`` deltas.
    """

    folder: Folder
    keys: Sequence[str]
    compact_after: int = 16

    def exists(self) -> bool:
        return bool(self._loads.live())

    def read(self, schema: StructType | None = None) -> DataFrame:
        if versions := self._loads.live():
            return self._newest(versions, schema)
        if schema:
            return create_arrow_dataframe(self.folder.spark, [], schema)
        raise FileNotFoundError(f"no table has been written to {self.folder.path}")

    def overwrite(self, df: DataFrame) -> None:
        self._loads.replace(df.write.parquet)

    def upsert(self, df: DataFrame, load_id: str) -> bool:
        return self._loads.add(load_id, df.write.parquet)

    @property
    def _loads(self) -> CompactingLoadStore:
        return CompactingLoadStore(self.folder, self._fold, self.compact_after)

    def _fold(self, versions: Sequence[Version]) -> WriteFn:
        return self._newest(versions).hint("rebalance").write.parquet

    def _newest(
        self, versions: Sequence[Version], schema: StructType | None = None
    ) -> DataFrame:
        base, *deltas = versions
        base_df = self.folder.spark.read.load(base.path, "parquet", schema)
        if not deltas:
            return base_df
        reader = self.folder.spark.read.schema(
            base_df.withColumn(VERSION_COLUMN, lit("")).schema
        )
        changes_df = reader.option("basePath", self.folder.path).parquet(
            *(delta.path for delta in deltas)
        )
        unchanged_df = base_df.join(
            changes_df,
            [base_df[key].eqNullSafe(changes_df[key]) for key in self.keys],
            "anti",
        )
        latest_df = top_per_group(
            changes_df, self.keys, [desc(VERSION_COLUMN)], 1, place="_age"
        )
        return unchanged_df.unionByName(latest_df.select(base_df.columns))


@dataclass(frozen=True)
class ParquetWarehouse:
    """A warehouse that stores each table in its own subdirectory."""

    folder: Folder

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(self.folder / name)

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedParquetTable:
        return KeyedParquetTable(self.folder / name, tuple(keys))


def load_partition_name(load_id: str) -> str:
    """Return the partition directory name for a load in a :class:`ParquetTable`."""
    return f"load={encode_load_id(load_id)}"
