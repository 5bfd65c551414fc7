"""A JDBC-backed warehouse. See :mod:`feedtide.storage.warehouse` for the method contracts.

Spark commits each partition of a JDBC write separately, so a failed job leaves a partial write.
Each load is therefore written to a staging table first. A single transaction then copies it into the target
and records its id in the ledger table ``NAME_loads``.
"""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date
from itertools import pairwise
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if, lit
from pyspark.sql.types import StructType

from feedtide.functions.json_objects import encode_object
from feedtide.schemas import TEXT
from feedtide.session import is_local_master
from feedtide.sources.literals import create_arrow_dataframe
from feedtide.storage.folders import Folder
from feedtide.storage.scratch import save

JDBC_CONFIG_PREFIX = "spark.feedtide.jdbc."
JDBC_URL_KEY = f"{JDBC_CONFIG_PREFIX}url"

_TABLE_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
# Key columns must be comparable, but some databases cannot compare Spark's default JDBC type for strings.
_TEXT_KEY_TYPE = "VARCHAR(4000)"
_MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection properties and the maximum number of connections Spark may open.

    Set ``refuses_nul`` if the database rejects NUL characters in strings, as PostgreSQL does. Rows containing them
    are then written to the table ``NAME_rejects`` as JSON instead of failing the job.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    refuses_nul: bool = False

    def table(self, name: str) -> "DatabaseTable":
        return DatabaseTable(self, name)

    def keyed_table(self, name: str, keys: Sequence[str]) -> "KeyedDatabaseTable":
        return KeyedDatabaseTable(self, name, tuple(keys))

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Open a transaction that commits when the block exits, or rolls back if it raises."""
        jvm = self.spark._jvm
        if "driver" in self.properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.properties["driver"]
            )
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def get_jdbc_database(spark: SparkSession, url: str) -> Database:
    """Return the database at ``url``, using the session's ``spark.feedtide.jdbc.*`` config as connection properties.

    This keeps ``user`` and ``password`` out of code and command lines.
    """
    properties = {
        key.removeprefix(JDBC_CONFIG_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_CONFIG_PREFIX) and key != JDBC_URL_KEY
    }
    max_connections = int(properties.pop("connections", Database.connections))
    return Database(
        spark,
        url,
        properties,
        max_connections,
        refuses_nul=url.startswith("jdbc:postgresql:"),
    )


def get_embedded_database(folder: Folder) -> Database:
    """Return an in-process database in a local directory, using the Derby library that ships with Spark.

    Executors in other processes cannot open it, so it is only suitable for trying out jobs with a local master.
    """
    spark = folder.spark
    if not is_local_master(spark):
        raise ValueError(
            f"set {JDBC_URL_KEY} to a database that every executor can reach"
        )
    folder.create()
    path = urlparse(folder.path).path
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{path}/derby.log"
    )
    return Database(spark, f"jdbc:derby:{path}/data;create=true")


class Transaction:
    """A minimal JDBC connection wrapper for SQL statements and metadata lookups. It never transfers table rows."""

    def __init__(self, connection):
        self._connection = connection

    def execute(self, sql: str, *parameters: str) -> None:
        with closing(self._prepare(sql, parameters)) as statement:
            statement.executeUpdate()

    def count(self, source: str, *parameters: str) -> int:
        """Count the rows in ``source``, a table name with an optional WHERE clause."""
        with closing(
            self._prepare(f"SELECT COUNT(*) FROM {source}", parameters)
        ) as statement:
            result_set = statement.executeQuery()
            result_set.next()
            return result_set.getLong(1)

    def has_table(self, name: str) -> bool:
        metadata = self._connection.getMetaData()
        if metadata.storesUpperCaseIdentifiers():
            name = name.upper()
        elif metadata.storesLowerCaseIdentifiers():
            name = name.lower()
        catalog = self._connection.getCatalog()
        schema = self._connection.getSchema()
        with closing(metadata.getTables(catalog, schema, name, None)) as result_set:
            while result_set.next():
                if result_set.getString("TABLE_NAME") == name:
                    return True
        return False

    def quoted(self, column: str) -> str:
        quote_char = self._connection.getMetaData().getIdentifierQuoteString()
        return quote_char + column.replace(quote_char, quote_char * 2) + quote_char

    def _prepare(self, sql: str, parameters: Sequence[str]):
        statement = self._connection.prepareStatement(sql)
        for position, parameter in enumerate(parameters, start=1):
            statement.setString(position, parameter)
        return statement


@dataclass(frozen=True)
class DatabaseTable:
    """A table in the connection's default schema, created on the first write."""

    database: Database
    name: str
    keys: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not _TABLE_NAME.fullmatch(self.name):
            raise ValueError(f"not a plain table name: {self.name!r}")

    def exists(self) -> bool:
        with self.database.transaction() as transaction:
            return transaction.has_table(self.name)

    def read(
        self, schema: StructType | None = None, split_by: str | None = None
    ) -> DataFrame:
        if schema and not self.exists():
            return create_arrow_dataframe(self.database.spark, [], schema)
        df = self._scan(self.name, self._ranges(split_by) if split_by else None)
        return (
            df.select([col(column.name).cast(column.dataType) for column in schema])
            if schema
            else df
        )

    def overwrite(self, df: DataFrame) -> None:
        self._fill(self.name, df)

    def append(self, df: DataFrame, load_id: str) -> bool:
        return self._load(df, load_id)

    def _load(self, df: DataFrame, load_id: str) -> bool:
        """Insert a load idempotently, replacing any existing rows with matching keys."""
        ledger_table = f"{self.name}_loads"
        with self.database.transaction() as transaction:
            if not transaction.has_table(ledger_table):
                transaction.execute(
                    f"CREATE TABLE {ledger_table} (load_id VARCHAR(255) NOT NULL PRIMARY KEY)"
                )
            if transaction.count(f"{ledger_table} WHERE load_id = ?", load_id):
                return False
        with self._staged(
            df, load_id
        ) as staging_table, self.database.transaction() as transaction:
            transaction.execute(
                f"INSERT INTO {ledger_table} (load_id) VALUES (?)", load_id
            )
            if self.keys:
                match_condition = " AND ".join(
                    f"{staging_table}.{key} = {self.name}.{key}"
                    for key in map(transaction.quoted, self.keys)
                )
                transaction.execute(
                    f"DELETE FROM {self.name} WHERE EXISTS (SELECT 1 FROM {staging_table} WHERE {match_condition})"
                )
            self._copy_in(transaction, staging_table, df.columns)
        return True

    def _copy_in(
        self, transaction: Transaction, staging_table: str, columns: Sequence[str]
    ) -> None:
        column_list = ", ".join(map(transaction.quoted, columns))
        transaction.execute(
            f"INSERT INTO {self.name} ({column_list}) SELECT {column_list} FROM {staging_table}"
        )

    @contextmanager
    def _staged(self, df: DataFrame, load_id: str | None = None) -> Iterator[str]:
        """Create the target table if missing, and write ``df`` to a staging table that is dropped on exit."""
        staging_table = f"staging_{uuid.uuid4().hex}"
        if not self.exists():
            self._create(df.limit(0))
        try:
            self._fill(staging_table, df, load_id)
            yield staging_table
        finally:
            with self.database.transaction() as transaction:
                if transaction.has_table(staging_table):
                    transaction.execute(f"DROP TABLE {staging_table}")

    def _create(self, empty_df: DataFrame) -> None:
        self._write(self.name, empty_df, "ignore")
        if self.keys:
            with self.database.transaction() as transaction:
                keys = ", ".join(map(transaction.quoted, self.keys))
                transaction.execute(
                    f"CREATE INDEX {self.name}_keys ON {self.name} ({keys})"
                )

    def _fill(self, table: str, df: DataFrame, load_id: str | None = None) -> None:
        """Overwrite a table, repeating the write if a task retried after its commit has inserted duplicates.

        ``df`` is materialized to scratch space at full parallelism. Only the JDBC write is capped by the connection limit.
        """
        string_columns = (
            column.name for column in df.schema if column.dataType == TEXT
        )
        is_rejected = lit(self.database.refuses_nul) & concat_ws(
            "", *string_columns
        ).contains("\0")
        with save(df, "database-load", refused=count_if(is_rejected)) as saved:
            if saved.figures["refused"]:
                rejected_df = saved.rows.filter(is_rejected).select(
                    encode_object("*").alias("row_json")
                )
                self.database.table(f"{self.name}_rejects").append(
                    rejected_df, load_id or uuid.uuid4().hex
                )
            expected_count = saved.count - saved.figures["refused"]
            for _ in range(_MAX_WRITE_ATTEMPTS):
                self._write(
                    table,
                    saved.rows.filter(~is_rejected).coalesce(self.database.connections),
                    "overwrite",
                )
                with self.database.transaction() as transaction:
                    if transaction.count(table) == expected_count:
                        return
        raise RuntimeError(
            f"{table} does not hold the rows written to it, after {_MAX_WRITE_ATTEMPTS} attempts"
        )

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        writer = df.write.option("truncate", True)
        key_column_types = [
            f"`{key}` {_TEXT_KEY_TYPE}"
            for key in self.keys
            if df.schema[key].dataType == TEXT
        ]
        if key_column_types:
            writer = writer.option(
                "createTableColumnTypes", ", ".join(key_column_types)
            )
        writer.jdbc(self.database.url, table, mode, dict(self.database.properties))

    def _scan(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.database.properties,
        }
        return self.database.spark.read.jdbc(
            self.database.url, source, predicates=predicates, properties=properties
        )

    def _ranges(self, split_by: str) -> list[str] | None:
        """Build range predicates that partition the table about evenly and match every row exactly once."""
        with self.database.transaction() as transaction:
            column = transaction.quoted(split_by)
            non_null_source = f"{self.name} WHERE {column} IS NOT NULL"
            row_count = transaction.count(non_null_source)
            num_partitions = self.database.connections
        if not row_count or num_partitions < 2:
            return None
        ordered_sql = f"SELECT {column} FROM {non_null_source} ORDER BY {column}"
        quantiles_sql = " UNION ".join(
            f"SELECT * FROM ({ordered_sql} OFFSET {row_count * i // num_partitions} ROWS FETCH FIRST 1 ROW ONLY) cut{i}"
            for i in range(1, num_partitions)
        )
        quantiles = sorted(
            value
            for (value,) in self._scan(f"({quantiles_sql}) cuts").take(num_partitions)
        )
        bounds = [
            f"'{value}'" if isinstance(value, date) else str(value)
            for value in quantiles
        ]
        return [
            f"({column} < {bounds[0]} OR {column} IS NULL)",
            *(
                f"{column} >= {start} AND {column} < {end}"
                for start, end in pairwise(bounds)
            ),
            f"{column} >= {bounds[-1]}",
        ]


class KeyedDatabaseTable(DatabaseTable):
    """A database table with one row per key. Key columns must not be null and are indexed on table creation."""

    def overwrite(self, df: DataFrame) -> None:
        with self._staged(
            df
        ) as staging_table, self.database.transaction() as transaction:
            transaction.execute(f"DELETE FROM {self.name}")
            self._copy_in(transaction, staging_table, df.columns)

    def upsert(self, df: DataFrame, load_id: str) -> bool:
        return self._load(df, load_id)
