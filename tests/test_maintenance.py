"""Tests for batch job reruns and incremental input."""

import io
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from feedtide import schemas
from feedtide.jobs.backfill import stream_and_backfill, volume_by_origin
from feedtide.jobs.batch_report import (
    DAILY_STATS_TABLE,
    USER_ACTIVITY_TABLE,
    run_batch_report,
)
from feedtide.jobs.expiry import WindowHistory
from feedtide.jobs.minute_windows import COUNTS_TABLE, read_counts
from feedtide.plans import sql
from feedtide.sources.dataset import read_table
from feedtide.sources.literals import create_arrow_dataframe
from feedtide.storage.parquet import ParquetTable
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_message_body,
    append_messages,
    collect_sorted_rows,
)


def test_batch_job_overwrites_tables_and_prints_reports(spark, datasets, any_warehouse):
    for data_dir in (datasets["sample"], datasets["awkward"]):
        tables = [
            read_table(spark, data_dir, name)
            for name in ("count_history", "length_history")
        ]
        report = run_batch_report(*tables, any_warehouse)
    for name in (USER_ACTIVITY_TABLE, DAILY_STATS_TABLE):
        assert_matches_sql(
            any_warehouse.table(name).read(), sql.load_statement(name), data_dir
        )
    out = io.StringIO()
    report.show(out)
    assert "total_windows" in out.getvalue() and "20000.0" in out.getvalue()


def test_report_rows_are_printed_in_sorted_order(spark, warehouse):
    def create_windows_df(schema, **days_by_name):
        rows = [
            (at(days=day), at(1, days=day), name, None)
            for name, days in days_by_name.items()
            for day in days
        ]
        return create_arrow_dataframe(spark, rows, schema)

    counts_df = create_windows_df(schemas.COUNT_WINDOW, de=[1, 1, 0], en=[1, 0, 0])
    lengths_df = create_windows_df(
        schemas.LENGTH_WINDOW, cy=[0] * 4, bo=[0] * 5, ann=[0] * 4
    )
    out = io.StringIO()
    run_batch_report(counts_df, lengths_df, warehouse).show(out)
    printed = out.getvalue().replace(" ", "").replace("\n", "").replace("2025-03-", "")
    assert "|bo|5||ann|4||cy|4|" in printed
    assert "|05|en|2||05|de|1||06|de|2||06|en|1|" in printed
    assert "|05|3||06|3|" in printed


def test_backfill_adds_messages_missed_by_stream_exactly_once(
    spark, log, any_warehouse, runner
):
    history_df = create_arrow_dataframe(
        spark, [(at(0), at(1), "en", 5)], schemas.COUNT_HISTORY
    )
    on_time = [
        make_message_body(at(0)),
        make_message_body(at(0), lang=None),
        make_message_body(at(1), lang=None),
        make_message_body(at(2, 59)),
    ]
    for bodies in (on_time, [make_message_body(at(0, 30))], []):
        append_messages(log, *bodies)
        report_df = stream_and_backfill(history_df, log, any_warehouse, runner)
    assert_rows_equal(
        report_df.drop("date"),
        [("en", 5, 1, 1, 7, 0.875, 7), ("unknown", 0, 0, 1, 1, 0.125, 1)],
    )
    assert read_counts(any_warehouse).count() == 4


def test_volume_report_raises_on_missing_column(spark, warehouse):
    history_df = create_arrow_dataframe(
        spark, [(at(0), at(1), "en", 5)], schemas.COUNT_HISTORY
    )
    warehouse.table(COUNTS_TABLE).overwrite(
        history_df.withColumn("origin", lit("earlier"))
    )
    with pytest.raises(Exception, match="lack the column count"):
        collect_sorted_rows(volume_by_origin(warehouse))


def create_stored_history(spark, warehouse) -> WindowHistory:
    history = WindowHistory(warehouse)
    counts = [(at(minutes, days=-2), at(), "en", 3) for minutes in (0, 719, 720)]
    lengths = [
        (at(days=day), at(), "ann", value)
        for day, value in ((-9, None), (-2, 1.5), (-2, None), (0, 4.0))
    ]
    history.store(
        create_arrow_dataframe(spark, counts, schemas.COUNT_WINDOW),
        create_arrow_dataframe(spark, lengths, schemas.LENGTH_WINDOW),
    )
    return history


EXPECTED_ROWS_AFTER_EXPIRY = [
    ("day", at(-720, days=-2), "en", 2, 2, 6.0),
    ("minute", at(-720, days=-1), "en", 1, 1, 3.0),
    ("day", at(-720, days=-9), "ann", 1, 0, None),
    ("day", at(-720, days=-2), "ann", 2, 1, 1.5),
    ("minute", at(0), "ann", 1, 1, 4.0),
]


def test_expiry_is_idempotent(spark, any_warehouse):
    history = create_stored_history(spark, any_warehouse)
    for _ in range(2):
        history.expire(days_to_keep=1)
    assert_rows_equal(history.read().drop("source"), EXPECTED_ROWS_AFTER_EXPIRY)


@pytest.mark.parametrize("stop_at", ["avg_toot_length_kept", "avg_toot_length"])
def test_expiry_recovers_from_interrupted_write_without_loss_or_duplicates(
    spark, warehouse, monkeypatch, stop_at
):
    history = create_stored_history(spark, warehouse)
    original_overwrite = ParquetTable.overwrite

    def failing_overwrite(table: ParquetTable, df) -> None:
        should_fail = table.folder.path.endswith(stop_at)
        original_overwrite(table, df.limit(0) if should_fail else df)
        if should_fail:
            raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(ParquetTable, "overwrite", failing_overwrite)
        history.expire(days_to_keep=1)
    history.expire(days_to_keep=1)
    assert_rows_equal(history.read().drop("source"), EXPECTED_ROWS_AFTER_EXPIRY)
