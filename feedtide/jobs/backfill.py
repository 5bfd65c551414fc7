"""The stream job, a backfill and the volume report over a shared count table that counts each message once.

The stream job counts only English messages that arrive on time. The backfill appends the difference between the log
and the stored counts, for windows that the stream has finalised and will never write again. Each row of the table
records its ``origin``.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, raise_error, when
from pyspark.sql.types import StructType

from feedtide import schemas
from feedtide.functions.columns import sum_or_zero
from feedtide.jobs.minute_windows import COUNTS_TABLE, StreamJob
from feedtide.operators.merges import MINUTE_KEYS, extract_message_minutes
from feedtide.operators.messages import ENGLISH
from feedtide.operators.reports import window_date
from feedtide.operators.volume import to_history_schema, with_share_and_rolling_total
from feedtide.sources.message_log import FolderLog
from feedtide.storage.scratch import save
from feedtide.storage.warehouse import Warehouse
from feedtide.streaming.runner import StreamRunner

ORIGINS = EARLIER, STREAMED, BACKFILLED = "earlier", "streamed", "backfilled"

_COUNT_WITH_ORIGIN_SCHEMA = StructType(
    [*schemas.COUNT_WINDOW, *schemas.build_struct(origin=schemas.TEXT)]
)


def stream_and_backfill(
    history: DataFrame, log: FolderLog, warehouse: Warehouse, runner: StreamRunner
) -> DataFrame:
    """Seed the table from ``history`` if needed, count pending messages, backfill, and return the volume report.

    Rerun whenever new messages arrive, and before a window's messages start to expire from the log.
    """
    historical = (
        to_history_schema(history)
        .withColumn("origin", lit(EARLIER))
        .toDF(*_COUNT_WITH_ORIGIN_SCHEMA.names)
    )
    warehouse.table(COUNTS_TABLE).append(historical, EARLIER)
    # List the log before the stream starts, so that the backfill only uses entries the stream has already read.
    entries = log.read()
    runner.run(StreamJob(log, warehouse, runner, origin=STREAMED).counts_flow())
    _backfill(entries, warehouse)
    return volume_by_origin(warehouse)


def volume_by_origin(warehouse: Warehouse) -> DataFrame:
    """Return post counts per date and language for each origin, plus the total, its share and seven-day rolling sum.

    Fails if any stored rows are missing a column, which Parquet would otherwise silently read as null.
    """
    counts = _read_validated_counts(warehouse)
    origin_sums = [
        sum_or_zero(when(col("origin") == origin, col("count"))).alias(origin)
        for origin in ORIGINS
    ]
    return with_share_and_rolling_total(
        counts.groupBy(window_date(), "lang").agg(
            *origin_sums, F.sum("count").alias("toots")
        )
    )


def _backfill(entries: DataFrame, warehouse: Warehouse) -> None:
    minute = expr("INTERVAL 1 MINUTE")
    latest_start = F.max(when(col("lang") == ENGLISH, col("window_start")))
    expected_counts = extract_message_minutes(entries).groupBy(MINUTE_KEYS).count()
    with save(
        expected_counts, "due-counts", open_from=(latest_start - minute).cast("string")
    ) as saved_expected:
        negated_counts = (
            _read_validated_counts(warehouse)
            .filter(col("origin") != EARLIER)
            .select(*MINUTE_KEYS, -col("count"))
        )
        missing_counts = (
            saved_expected.rows.union(negated_counts)
            .filter(
                col("window_start")
                < lit(saved_expected.figures["open_from"]).cast(schemas.UTC_TIME)
            )
            .groupBy(MINUTE_KEYS)
            .agg(F.sum("count").alias("count"))
            .filter(col("count") > 0)
            .withColumns(
                {"window_end": col("window_start") + minute, "origin": lit(BACKFILLED)}
            )
        )
        with save(
            missing_counts.select(_COUNT_WITH_ORIGIN_SCHEMA.names), "missing-counts"
        ) as saved_missing:
            if saved_missing.count:
                warehouse.table(COUNTS_TABLE).append(
                    saved_missing.rows, f"{BACKFILLED}-{uuid.uuid4().hex}"
                )


def _read_validated_counts(warehouse: Warehouse) -> DataFrame:
    counts = warehouse.table(COUNTS_TABLE).read(
        _COUNT_WITH_ORIGIN_SCHEMA, split_by="window_start"
    )
    null_errors = {
        name: raise_error(f"rows of {COUNTS_TABLE} lack the column {name}")
        for name in counts.columns
    }
    return counts.withColumns(
        {name: coalesce(name, error) for name, error in null_errors.items()}
    )
