"""Tests for the streaming job: watermarks, restarts, failure recovery and message expiry."""

import time
from contextlib import nullcontext
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from feedtide.jobs.minute_windows import (
    COUNTS_TABLE,
    LENGTHS_TABLE,
    StreamJob,
    read_counts,
    read_lengths,
)
from feedtide.sources.message_log import DataLossError
from feedtide.streaming.progress import ProgressListener
from feedtide.streaming.runner import Flow, StreamRunner
from tests.support import (
    FailingWarehouse,
    assert_rows_equal,
    at,
    make_message_body,
    append_messages,
    create_log_entries_df,
    collect_sorted_rows,
)


def counts(warehouse) -> list[tuple]:
    return collect_sorted_rows(read_counts(warehouse), "window_start", "count")


def run_counts_flow(log, warehouse, runner) -> None:
    runner.run(StreamJob(log, warehouse, runner).counts_flow())


def expire(log, delivery: int) -> None:
    for segment in Path(log.folder.path, f"load={delivery}").glob("*.parquet"):
        segment.unlink()


def test_watermark_lags_one_minute_and_advances_only_on_english_messages(
    log, warehouse, runner
):
    append_messages(
        log,
        make_message_body(at(0)),
        make_message_body(at(0, 59.999)),
        make_message_body(at(1, 59.999)),
        make_message_body(at(9), lang="fr"),
    )
    run_counts_flow(log, warehouse, runner)
    assert counts(warehouse) == []

    append_messages(log, make_message_body(at(2)))
    run_counts_flow(log, warehouse, runner)
    assert counts(warehouse) == [(at(0), 2)]


def test_restart_restores_window_state_and_drops_late_messages(
    log, any_warehouse, runner
):
    job = StreamJob(log, any_warehouse, runner)
    append_messages(
        log,
        make_message_body(at(0), username=None, content=None),
        make_message_body(at(0), username="unknown", content="😀"),
    )
    append_messages(log, make_message_body(at(2), content="abc"))
    job.run()
    append_messages(
        log,
        make_message_body(at(0, 30), content="late"),
        make_message_body(at(2, 5), content=""),
        make_message_body(at(4)),
    )
    job.run()

    assert_rows_equal(
        read_counts(any_warehouse), [(at(0), at(1), "en", 2), (at(2), at(3), "en", 2)]
    )
    assert_rows_equal(
        read_lengths(any_warehouse),
        [
            (at(0), at(1), "unknown", None),
            (at(0), at(1), "unknown", 1.0),
            (at(2), at(3), "ann", 1.5),
        ],
    )


@pytest.mark.parametrize("after_writing", [False, True])
def test_job_stops_on_write_failure_and_recovers_on_restart(
    spark, log, any_warehouse, runner, after_writing
):
    append_messages(log, make_message_body(at(0)), make_message_body(at(5)))
    failing_warehouse = FailingWarehouse(
        any_warehouse, LENGTHS_TABLE, batch=1, after_writing=after_writing
    )
    with pytest.raises(StreamingQueryException, match="table is down"):
        StreamJob(log, failing_warehouse, replace(runner, every="0 seconds")).run()
    assert not spark.streams.active

    append_messages(log, make_message_body(at(5, 30)), make_message_body(at(9)))
    StreamJob(log, any_warehouse, runner).run()
    assert counts(any_warehouse) == [(at(0), 1), (at(5), 2)]
    assert collect_sorted_rows(read_lengths(any_warehouse), "window_start") == [
        (at(0),),
        (at(5),),
    ]


def test_progress_listener_warns_of_late_messages(
    spark, log, warehouse, runner, caplog
):
    append_messages(log, make_message_body(at(9)))
    run_counts_flow(log, warehouse, runner)
    append_messages(log, make_message_body(at(0)))
    listener = ProgressListener()
    deadline = time.monotonic() + 60
    spark.streams.addListener(listener)
    try:
        run_counts_flow(log, warehouse, runner)
        while "dropped" not in caplog.text and time.monotonic() < deadline:
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(listener)
    assert "1 held in state, 1 dropped as late" in caplog.text


def test_jobs_with_separate_checkpoints_can_share_a_table(log, warehouse, folder):
    append_messages(
        log,
        *(
            make_message_body(at(minute), lang=lang)
            for minute in (0, 5)
            for lang in ("en", "de")
        ),
    )
    for lang in ("en", "de"):
        job = StreamJob(log, warehouse, StreamRunner(folder / lang), lang)
        job.runner.run(job.counts_flow())
    assert collect_sorted_rows(read_counts(warehouse), "lang", "count") == [
        ("de", 1),
        ("en", 1),
    ]


def test_language_window_and_watermark_delay_are_configurable(log, warehouse, runner):
    append_messages(
        log,
        make_message_body(at(0)),
        make_message_body(at(4), lang="de"),
        make_message_body(at(4), lang=None),
        make_message_body(at(5), lang="fr"),
    )
    runner.run(
        StreamJob(
            log, warehouse, runner, lang=None, window="5 minutes", delay="0 seconds"
        ).counts_flow()
    )
    assert_rows_equal(
        read_counts(warehouse),
        [(at(0), at(5), lang, 1) for lang in ("en", "de", "unknown")],
    )


def test_pre_epoch_windows_are_retained_and_epoch_aligned(log, warehouse, runner):
    append_messages(
        log,
        make_message_body("1970-01-01 00:00:00+01:00"),
        make_message_body(datetime(1970, 1, 1, 0, 18)),
        make_message_body(at(0)),
    )
    runner.run(StreamJob(log, warehouse, runner, window="17 minutes").counts_flow())
    assert counts(warehouse) == [
        (datetime(1969, 12, 31, 22, 52), 1),
        (datetime(1970, 1, 1, 0, 17), 1),
    ]


def test_max_lead_prevents_future_timestamps_from_advancing_watermark(
    log, warehouse, runner
):
    job = StreamJob(log, warehouse, runner, max_lead_seconds=120)
    for bodies in (
        [make_message_body(at(0)), make_message_body(at(days=365))],
        [make_message_body(at(0, 30)), make_message_body(at(2))],
    ):
        append_messages(log, *bodies)
        runner.run(job.counts_flow())
    assert counts(warehouse) == [(at(0), 2)]


def test_from_newest_skips_backlog_only_on_first_start(log, warehouse, runner):
    tailing_log = replace(log, from_newest=True)
    append_messages(log, make_message_body(at(0)), make_message_body(at(30)))
    run_counts_flow(tailing_log, warehouse, runner)
    append_messages(log, make_message_body(at(1)), make_message_body(at(5)))
    run_counts_flow(tailing_log, warehouse, runner)
    assert counts(warehouse) == [(at(1), 1)]


@pytest.mark.parametrize("history", [0, 3])
def test_from_newest_counts_new_messages_regardless_of_id(
    spark, log, warehouse, runner, history
):
    tailing_log = replace(log, from_newest=True)
    log.create()
    if history:
        log.append(
            create_log_entries_df(
                spark, [make_message_body()] * history, first_id=9000
            ),
            "replay",
        )
    run_counts_flow(tailing_log, warehouse, runner)
    append_messages(log, make_message_body(at(1)), make_message_body(at(5)))
    run_counts_flow(tailing_log, warehouse, runner)
    assert counts(warehouse) == [(at(1), 1)]


def test_reports_data_loss_only_when_unread_messages_expire_during_downtime(
    log, warehouse, runner, caplog
):
    append_messages(log, make_message_body(at(0)))
    expire(log, delivery=0)
    append_messages(log, make_message_body(at(1)))
    run_counts_flow(log, warehouse, runner)
    expire(log, delivery=1)
    append_messages(log, make_message_body(at(2)))
    append_messages(log, make_message_body(at(3)), make_message_body(at(9)))
    expire(log, delivery=2)
    for _ in range(2):
        with pytest.raises(DataLossError, match="expired: load=2 of"):
            run_counts_flow(log, warehouse, runner)
    assert counts(warehouse) == []

    run_counts_flow(replace(log, skip_expired=True), warehouse, runner)
    run_counts_flow(log, warehouse, runner)
    assert counts(warehouse) == [(at(1), 1), (at(3), 1)]
    assert caplog.text.count("skipping unread messages that have expired: load=2") == 1


def test_job_resumes_when_uncommitted_batch_expires_during_downtime(
    log, warehouse, runner
):
    append_messages(log, make_message_body(at(0)))
    with pytest.raises(StreamingQueryException, match="table is down"):
        run_counts_flow(log, FailingWarehouse(warehouse, COUNTS_TABLE, batch=0), runner)
    expire(log, delivery=0)
    append_messages(log, make_message_body(at(1)), make_message_body(at(5)))
    run_counts_flow(replace(log, skip_expired=True), warehouse, runner)
    assert counts(warehouse) == [(at(1), 1)]


@pytest.mark.parametrize("skip_expired", [False, True])
def test_mid_batch_expiry_fails_job_unless_skip_expired_is_set(
    log, runner, skip_expired
):
    append_messages(log, make_message_body())
    append_messages(log, make_message_body())
    processed_rows = []

    def expire_then_read(batch_df, load_id: str) -> bool:
        expire(log, delivery=0)
        processed_rows.extend(collect_sorted_rows(batch_df, "message_id"))
        return True

    entries_df = replace(log, skip_expired=skip_expired).stream(runner.checkpoints)
    with (
        nullcontext()
        if skip_expired
        else pytest.raises(StreamingQueryException, match="FILE_NOT_EXIST")
    ):
        runner.run(Flow.delivering("reader", entries_df, expire_then_read))
    assert processed_rows == ([(1001,)] if skip_expired else [])
