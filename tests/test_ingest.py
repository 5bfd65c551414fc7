"""Test publishing to, archiving and tailing the message log. All statuses and messages are synthetic."""

import io
import json
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, floor, lit

from feedtide import schemas
from feedtide.functions.times import to_instant
from feedtide.jobs import ingest
from feedtide.jobs.batch_report import DAILY_STATS_TABLE, USER_ACTIVITY_TABLE
from feedtide.jobs.end_to_end import run_feed
from feedtide.plans.feed import replay_posts_to_log
from feedtide.sources.dataset import read_table, stream_parquet
from feedtide.sources.literals import create_arrow_dataframe
from feedtide.sources.message_log import (
    KafkaLog,
    DataLossError,
    from_kafka_records,
    to_kafka_records,
)
from feedtide.sources.partitioned_log import PartitionedLog
from tests.support import (
    NOON,
    FailingWarehouse,
    assert_rows_equal,
    at,
    make_message_body,
    append_messages,
    create_log_entries_df,
    collect_sorted_rows,
    make_status_payload,
    create_status_events_df,
)


@pytest.fixture
def send(spark, tmp_path):
    """Append new-post events with the given payloads to a directory and return a stream that reads it."""
    path, sent_payloads = str(tmp_path / "events"), []

    def append_events(*payloads: str | None):
        events = [("update", 1, payload) for payload in payloads]
        create_status_events_df(
            spark, events, first_id=len(sent_payloads) + 1
        ).write.mode("append").parquet(path)
        sent_payloads.extend(payloads)
        return stream_parquet(spark, path, schemas.STATUS_EVENT)

    return append_events


def test_messages_have_all_keys_and_language_defaults_to_unknown_only_when_absent(
    send, log, warehouse, runner
):
    minimal_status = {
        "account": {},
        "tags": [],
        "created_at": "2025-03-05T13:00:00.250+01:00",
        "card": {"language": "de"},
    }
    tagged_payload = make_status_payload(
        language=None, content="<p>é\n</p>", tags=[{"name": "A"}, {"name": "A"}]
    )
    ingest.publish_new_posts(
        send(json.dumps(minimal_status), tagged_payload), log, warehouse, runner
    )

    messages = [
        json.loads(body)
        for _, body in collect_sorted_rows(log.read(), "message_id", "body")
    ]
    assert [list(message) for message in messages] == [schemas.MESSAGE.names] * 2
    assert [tuple(message.values()) for message in messages] == [
        (None, None, "unknown", "2025-03-05 12:00:00.250000+00:00", []),
        ("ann", "<p>é\n</p>", None, "2025-03-05 12:00:00+00:00", ["A", "A"]),
    ]


def test_publisher_resumes_without_data_loss_or_duplicates(
    send, log, warehouse, runner
):
    expected_rejections = {
        "{": "not_json",
        make_status_payload(account="ann"): "no_account",
        make_status_payload(tags=None): "no_tags",
    }
    events = send(make_status_payload(), *expected_rejections)
    with pytest.raises(StreamingQueryException, match="table is down"):
        ingest.publish_new_posts(
            events,
            log,
            FailingWarehouse(warehouse, ingest.REJECTED_STATUSES, 0),
            runner,
        )
    ingest.publish_new_posts(
        send(make_status_payload(), make_status_payload("soon")), log, warehouse, runner
    )

    assert collect_sorted_rows(log.read(), "message_id") == [(1,), (5,)]
    rejected_df = (
        warehouse.table(ingest.REJECTED_STATUSES).read().select("payload", "problem")
    )
    assert_rows_equal(
        rejected_df,
        [*expected_rejections.items(), (make_status_payload("soon"), "bad_time")],
    )


def test_run_feed_is_idempotent_and_resumable(send, log, any_warehouse, runner):
    events = send(*(make_status_payload(at(minute)) for minute in (0, 0, 1, 2, 3, 9)))
    for _ in range(2):
        assert_rows_equal(
            run_feed(events, log, any_warehouse, runner.checkpoints),
            [(NOON.date(), 4, 5, 4, 2.0)],
        )
    assert_rows_equal(any_warehouse.table(USER_ACTIVITY_TABLE).read(), [("ann", 4)])

    run_feed(send(make_status_payload(at(20))), log, any_warehouse, runner.checkpoints)
    assert_rows_equal(
        any_warehouse.table(DAILY_STATS_TABLE).read(), [(NOON.date(), "en", 5)]
    )


def test_run_feed_handles_empty_source(spark, folder, log, warehouse, runner):
    (folder / "events").create()
    events = stream_parquet(spark, (folder / "events").path, schemas.STATUS_EVENT)
    assert_rows_equal(run_feed(events, log, warehouse, runner.checkpoints), [])


def test_archiver_quarantines_invalid_messages_and_resumes(log, warehouse, runner):
    append_messages(log, make_message_body(), b"\xff\xfe", None)
    ingest.archive_messages(log, warehouse, runner)
    append_messages(log, make_message_body(), make_message_body("soon"))
    ingest.archive_messages(log, warehouse, runner)

    archive_df = warehouse.table(ingest.MESSAGE_ARCHIVE).read()
    assert collect_sorted_rows(archive_df, "message_id", "created_at") == [
        (1, NOON),
        (1001, NOON),
    ]
    assert_rows_equal(
        warehouse.table(ingest.REJECTED_MESSAGES)
        .read()
        .select("message_id", "body", "status"),
        [
            (2, b"\xff\xfe", "not_json"),
            (3, None, "not_json"),
            (1002, make_message_body("soon"), "bad_time"),
        ],
    )


def test_tail_prints_one_line_per_message_for_large_batch(log, runner):
    append_messages(
        log, *(make_message_body(content=f"line {i}\n\x1b[2J") for i in range(2748))
    )
    out = io.StringIO()
    ingest.tail(log, runner, ingest.make_batch_printer(out))
    expected = {
        f"|{i + 1}|NULL|NULL|ann|line {i}\\n\\x1b[2J|[]|NULL|NULL|" for i in range(2748)
    }
    assert sorted(out.getvalue().splitlines()[2:]) == sorted(expected)


def test_tail_reports_and_skips_only_expired_offsets_of_new_and_emptied_partitions(
    spark, folder, runner
):
    log = PartitionedLog(folder / "log", from_newest=True)
    consumed_offsets = []

    def append_entries(load_id: str, *partition_offsets: tuple[int, int]) -> None:
        rows = [
            (0, NOON, None, *partition_offset) for partition_offset in partition_offsets
        ]
        log.append(
            create_arrow_dataframe(spark, rows, schemas.PARTITIONED_ENTRY), load_id
        )

    def record_offsets(batch, load_id: str) -> bool:
        consumed_offsets.extend(
            collect_sorted_rows(batch, "log_partition", "log_offset")
        )
        return True

    append_entries("history", (0, 2**40), (1, 5))
    ingest.tail_partitions(log, runner, record_offsets)
    append_entries("unread", (1, 6), (1, 7), (2, 0))
    append_entries("rest", (0, 2**40 + 1), (2, 1))
    for name in ("load=history", "load=unread"):
        (log.segments / name).move_to(folder / name)
    with pytest.raises(
        DataLossError,
        match="expired: offsets 6 to 7 of partition 1, offsets 0 to 0 of partition 2$",
    ):
        ingest.tail_partitions(log, runner, record_offsets)
    assert consumed_offsets == []

    ingest.tail_partitions(replace(log, skip_expired=True), runner, record_offsets)
    ingest.tail_partitions(log, runner, record_offsets)
    assert consumed_offsets == [(0, 2**40 + 1), (2, 1)]


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_replayed_messages_decode_to_original_posts(spark, datasets, data):
    posts = read_table(spark, datasets[data], "posts").toArrow().to_pylist()
    expected = {
        row["post_id"]: {key: row[key] for key in schemas.MESSAGE.names}
        | {"created_at": row["created_at"] and f"{row['created_at']}+00:00"}
        for row in posts
    }
    replayed = collect_sorted_rows(replay_posts_to_log(spark, datasets[data]))
    assert len(replayed) == len(expected)
    for post_id, created_at_text, body in replayed:
        assert "\n" not in body
        assert (json.loads(body), created_at_text) == (
            expected[post_id],
            expected[post_id]["created_at"],
        )


def test_kafka_source_options_set_starting_offsets_and_fail_on_data_loss(spark):
    def get_offset_options(**kwargs) -> tuple[str, str]:
        options = KafkaLog(
            spark, "broker.example:9092", "posts", **kwargs
        ).source_options()
        return options["startingOffsets"], options["failOnDataLoss"]

    assert get_offset_options() == ("earliest", "true")
    assert get_offset_options(from_newest=True, skip_expired=True) == (
        "latest",
        "false",
    )


def test_kafka_records_convert_to_log_entries_with_unique_ids(spark):
    records = to_kafka_records(create_log_entries_df(spark, [b"a", b"b", b"c"]))
    message_id = col("key").cast("long")
    consumed_records = records.withColumns(
        {
            "partition": (message_id % 2).cast("int"),
            "offset": floor(message_id / 2),
            "timestamp": to_instant(lit(str(NOON)).cast("timestamp_ntz")),
        }
    )
    assert_rows_equal(
        from_kafka_records(consumed_records),
        [(1, NOON, b"a"), (65536, NOON, b"b"), (65537, NOON, b"c")],
    )
