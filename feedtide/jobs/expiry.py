"""Retention for the two window tables: expired minute windows are rolled up into daily summaries.

A summary stores the row count, the non-null count and the sum of the values, from which the
batch job's counts and mean can still be derived.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, DoubleType

from feedtide import schemas
from feedtide.functions.times import DAY, floor_time, period_number, period_start
from feedtide.jobs.minute_windows import COUNTS_TABLE, LENGTHS_TABLE
from feedtide.operators.volume import to_history_schema
from feedtide.sources.literals import create_arrow_dataframe
from feedtide.storage.warehouse import Table, Warehouse

RETENTION_DAYS = 14

# Both schemas have the same column order: window start, window end, name, value.
_WINDOW_TABLES = {
    COUNTS_TABLE: schemas.COUNT_WINDOW,
    LENGTHS_TABLE: schemas.LENGTH_WINDOW,
}
_KEYS = ["source", "period_start", "name"]
_METRICS = ["windows", "measured", "total"]
_SUMMARY_SCHEMA = schemas.build_struct(
    source=schemas.TEXT,
    period_start=schemas.UTC_TIME,
    name=schemas.TEXT,
    windows=schemas.LONG,
    measured=schemas.LONG,
    total=DoubleType(),
    unfinished=BooleanType(),
)


class WindowHistory:
    """Manages a warehouse's window tables and their daily rollups in ``window_summaries``."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._summaries = warehouse.keyed_table("window_summaries", _KEYS)

    def store(self, counts: DataFrame, lengths: DataFrame) -> None:
        """Overwrite the two window tables with ``counts`` and ``lengths``."""
        self._warehouse.table(COUNTS_TABLE).overwrite(
            to_history_schema(counts).toDF(*schemas.COUNT_WINDOW.names)
        )
        self._warehouse.table(LENGTHS_TABLE).overwrite(
            lengths.select(schemas.LENGTH_WINDOW.names)
        )

    def expire(self, days_to_keep: int = RETENTION_DAYS) -> None:
        """Roll up and delete rows dated more than ``days_to_keep`` days before the latest date.

        Retained rows are first copied to staging tables. One atomic write then stores the summaries, marked as
        unfinished until the staged copies have replaced the tables, so the next run can complete an interrupted one.
        Nothing else may write to the window tables until a run has succeeded.
        """
        if days_to_keep < 0:
            raise ValueError("the days to keep cannot be negative")
        if not self._summaries.read(_SUMMARY_SCHEMA).filter("unfinished").isEmpty():
            self._put_copies_in_place()

        minute_rows = self._minutes()
        day_number = period_number("period_start", DAY)
        first_day, last_day = minute_rows.agg(
            F.min(day_number), F.max(day_number)
        ).first()
        if first_day is None or first_day >= last_day - days_to_keep:
            return
        cutoff = period_start(lit(last_day - days_to_keep).cast("long"), DAY)
        for table in _WINDOW_TABLES:
            self._copy_of(table).overwrite(
                self._windows(table).filter(col("window_start") >= cutoff)
            )
        expired = minute_rows.filter(col("period_start") < cutoff).withColumn(
            "period_start", floor_time("period_start", DAY)
        )
        self._summaries.overwrite(
            expired.unionByName(self._days())
            .groupBy(_KEYS)
            .agg(
                *(F.sum(metric).alias(metric) for metric in _METRICS),
                lit(True).alias("unfinished"),
            )
        )
        self._put_copies_in_place()

    def read(self) -> DataFrame:
        """Return summaries and retained rows with their ``source`` table and ``grain`` (``day`` or ``minute``)."""
        daily_rows = self._days().withColumn("grain", lit("day"))
        minute_rows = self._minutes()
        combined = daily_rows.unionByName(
            minute_rows.withColumn("grain", lit("minute"))
        )
        return combined.select("source", "grain", "period_start", "name", *_METRICS)

    def _put_copies_in_place(self) -> None:
        for table, schema in _WINDOW_TABLES.items():
            self._warehouse.table(table).overwrite(
                self._copy_of(table).read(schema, split_by="window_start")
            )
        daily_rows = self._days()
        self._summaries.overwrite(daily_rows.withColumn("unfinished", lit(False)))
        for table, schema in _WINDOW_TABLES.items():
            self._copy_of(table).overwrite(
                create_arrow_dataframe(daily_rows.sparkSession, [], schema)
            )

    def _days(self) -> DataFrame:
        return self._summaries.read(_SUMMARY_SCHEMA).drop("unfinished")

    def _minutes(self) -> DataFrame:
        def build_metrics(value: Column) -> list[Column]:
            return [
                lit(1).cast("long"),
                value.isNotNull().cast("long"),
                value.cast("double"),
            ]

        def read_metrics(table: str) -> DataFrame:
            start_col, _, name_col, value_col = _WINDOW_TABLES[table].names
            return self._windows(table).select(
                lit(table), start_col, name_col, *build_metrics(col(value_col))
            )

        return reduce(DataFrame.union, map(read_metrics, _WINDOW_TABLES)).toDF(
            *_KEYS, *_METRICS
        )

    def _windows(self, table: str) -> DataFrame:
        return self._warehouse.table(table).read(
            _WINDOW_TABLES[table], split_by="window_start"
        )

    def _copy_of(self, table: str) -> Table:
        return self._warehouse.table(f"{table}_kept")
