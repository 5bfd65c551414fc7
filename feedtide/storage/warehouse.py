"""The table storage interfaces that jobs depend on.

A *load* is a batch of rows, such as a micro-batch, identified by a load id. Writing a load is idempotent,
which turns Spark's at-least-once batch delivery into exactly-once table writes.
"""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class Table(Protocol):
    """A table that supports full overwrites and idempotent appends."""

    def read(
        self, schema: StructType | None = None, split_by: str | None = None
    ) -> DataFrame:
        """Return all rows, or an empty DataFrame if ``schema`` is given and the table does not exist yet.

        ``split_by`` names a temporal or numeric column used to partition a database read across tasks.
        """

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows."""

    def append(self, df: DataFrame, load_id: str) -> bool:
        """Append rows atomically. Returns False if the load was already applied."""


class KeyedTable(Protocol):
    """A table with one row per key. All writes are atomic."""

    def exists(self) -> bool:
        """Return whether the table has been written to."""

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Return the latest row per key, or an empty DataFrame if ``schema`` is given and the table does not exist yet."""

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows."""

    def upsert(self, df: DataFrame, load_id: str) -> bool:
        """Insert or replace rows. Keys must be unique within ``df``. Returns False if the load was already applied."""


class Warehouse(Protocol):
    """A set of named tables."""

    def table(self, name: str) -> Table:
        """Return the unkeyed table with the given name. It does not have to exist yet."""

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return the keyed table with the given name. It does not have to exist yet."""


def replace_table(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a table and read it back, so that downstream steps do not recompute ``df``."""
    table = warehouse.table(name)
    table.overwrite(df)
    return table.read(df.schema)
