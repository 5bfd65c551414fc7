"""Test live views across streaming query restarts."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, pmod

from feedtide import schemas
from feedtide.jobs import ingest, live_views
from feedtide.plans import sql
from feedtide.sources.dataset import read_table, stream_parquet
from feedtide.streaming.memory import TimeSlotStateStore
from tests.support import (
    FailingWarehouse,
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_message_body,
    append_messages,
    connect_duckdb,
    make_post,
    create_posts_df,
)


@pytest.fixture
def catch_up(log, warehouse, runner):
    """Append messages to the log, run a view from its checkpoint and return its output table."""

    def run_view(
        make_view, *bodies: bytes, logged_at: datetime = at(), target=warehouse
    ):
        append_messages(log, *bodies, logged_at=logged_at)
        view = make_view(log.stream(runner.checkpoints))
        runner.run(view.flow(target))
        return view.read(target)

    return run_view


def test_totals_are_independent_of_batch_boundaries(
    spark, datasets, log, warehouse, runner
):
    data_dir = datasets["awkward"]
    history = read_table(spark, data_dir, "length_history")
    for batch_id in range(3):
        in_batch = pmod("message_id", lit(3)) == batch_id
        log.append(
            read_table(spark, data_dir, "feed_messages").filter(in_batch), str(batch_id)
        )
        entries = log.stream(runner.checkpoints)
        views = {
            "stream_language_hours": live_views.language_hours(entries),
            "stream_user_totals": live_views.user_totals(entries),
            "stream_new_users": live_views.new_users(
                entries, history, runner.checkpoints
            ),
        }
        runner.run(*(view.flow(warehouse) for view in views.values()))
    for name, view in views.items():
        assert_matches_sql(view.read(warehouse), sql.load_statement(name), data_dir)


def test_late_message_updates_database_table(log, database, runner):
    for bodies in (
        [make_message_body(at(0), content="a"), make_message_body(at(days=9))],
        [make_message_body(at(5), content="abc")],
    ):
        append_messages(log, *bodies)
        view = live_views.language_hours(log.stream(runner.checkpoints))
        runner.run(view.flow(database))
    assert_rows_equal(
        view.read(database), [(at(0), "en", 2, 2.0), (at(days=9), "en", 1, 2.0)]
    )


def test_hashtag_reach_counts_each_user_once_across_restarts(catch_up):
    catch_up(
        live_views.hashtag_reach,
        make_message_body(hashtags=["A", "a"]),
        make_message_body(username="", hashtags=["b"]),
    )
    table = catch_up(
        live_views.hashtag_reach,
        *(
            make_message_body(username=name, hashtags=["a"])
            for name in ("ann", "Ann", None)
        ),
    )
    assert_rows_equal(table, [(at(0), "a", 3, 2), (at(0), "b", 1, 1)])


def test_sliding_windows_are_written_once(catch_up):
    catch_up(
        live_views.hashtag_windows,
        make_message_body(at(4), hashtags=["a"]),
        make_message_body(at(6), hashtags=["A"]),
        make_message_body(at(99)),
    )
    table = catch_up(
        live_views.hashtag_windows, make_message_body(at(11), hashtags=["b"])
    )
    assert_rows_equal(table, [(at(-5), at(5), "a", 1), (at(0), at(10), "a", 2)])


def test_session_spans_restart_and_gap_of_exactly_thirty_minutes(catch_up):
    assert_rows_equal(
        catch_up(
            live_views.user_sessions,
            make_message_body(at(0)),
            make_message_body(at(30)),
        ),
        [],
    )
    table = catch_up(
        live_views.user_sessions,
        make_message_body(at(60)),
        make_message_body(at(90, 0.001)),
        make_message_body(at(121, 0.001), username="bo"),
    )
    assert_rows_equal(
        table, [("ann", at(0), at(60), 3), ("ann", at(90, 0.001), at(90, 0.001), 1)]
    )


def test_unique_posts_deduplicates_across_restarts(catch_up):
    catch_up(
        live_views.unique_posts,
        make_message_body(),
        make_message_body(),
        make_message_body(username=None),
        make_message_body(at(days=3)),
    )
    table = catch_up(
        live_views.unique_posts,
        make_message_body("2025-03-05T13:00:00+01:00", hashtags=["x"]),
        make_message_body(content=None),
    )
    expected = [
        ("ann", at(0), "en", "hi"),
        (None, at(0), "en", "hi"),
        ("ann", at(0), "en", None),
    ]
    assert_rows_equal(table, [*expected, ("ann", at(days=3), "en", "hi")])


def test_clock_skew_does_not_drop_posts(catch_up):
    future_time = at(days=3650)
    epoch = datetime(1970, 1, 1)
    catch_up(live_views.unique_posts, make_message_body(future_time))
    table = catch_up(
        live_views.unique_posts, make_message_body(), make_message_body(epoch)
    )
    assert_rows_equal(table.select("created_at"), [(future_time,), (at(0),), (epoch,)])


def test_unique_posts_drops_duplicate_arriving_a_month_later(catch_up):
    for day in (0, 15, 30):
        table = catch_up(
            live_views.unique_posts,
            make_message_body(),
            make_message_body(at(days=day)),
            logged_at=at(days=day),
        )
    assert_rows_equal(
        table.select("created_at"), [(at(days=day),) for day in (0, 15, 30)]
    )


def test_unique_posts_emits_all_replayed_historical_posts(
    spark, datasets, log, catch_up
):
    log.append(read_table(spark, datasets["sample"], "feed_messages"), "feed")
    live_count = catch_up(live_views.unique_posts).count()
    ingest.replay_posts(read_table(spark, datasets["sample"], "posts"), log)
    with connect_duckdb(datasets["sample"]) as connection:
        archived = connection.sql(
            "SELECT DISTINCT username, created_at, lang, content FROM posts"
        )
        assert catch_up(live_views.unique_posts).count() == live_count + len(
            archived.filter("created_at IS NOT NULL")
        )


@pytest.mark.parametrize("after_writing", [False, True])
def test_unique_posts_recovers_from_failed_write(catch_up, warehouse, after_writing):
    with pytest.raises(StreamingQueryException, match="table is down"):
        catch_up(
            live_views.unique_posts,
            make_message_body(),
            target=FailingWarehouse(warehouse, "unique_posts", 0, after_writing),
        )
    assert_rows_equal(
        catch_up(
            live_views.unique_posts, make_message_body(), make_message_body(at(1))
        ).select("created_at"),
        [(at(0),), (at(1),)],
    )


def test_state_lookup_reads_few_files_after_many_batches(spark, folder):
    state_store = TimeSlotStateStore(folder, "id long, slot long")
    for batch_id in range(20):
        state_store.remember(
            spark.range(batch_id, batch_id + 1, 1, 1).withColumn(
                "slot", col("id") % 2 * -99
            ),
            str(batch_id),
        )
    assert_rows_equal(
        state_store.recall({-99, 5000}),
        [(batch_id, -99) for batch_id in range(1, 20, 2)],
    )
    assert len(state_store.recall({-99, 5000}).inputFiles()) == 3


@pytest.fixture
def match_replies(spark, tmp_path, warehouse, runner):
    """Append posts to the source, run the reply view from its checkpoint and return its output table."""

    def run_view(*posts: dict, target=warehouse):
        path = str(tmp_path / "posts")
        create_posts_df(spark, posts).write.mode("append").parquet(path)
        view = live_views.quick_replies(stream_parquet(spark, path, schemas.POST))
        runner.run(view.flow(target))
        return view.read(target)

    return run_view


def test_replies_join_parents_across_restart_in_either_arrival_order(match_replies):
    early_reply = make_post(3, in_reply_to_id=2, created_at=at(60), username="bo")
    match_replies(make_post(1), early_reply, make_post(9, in_reply_to_id=9))
    table = match_replies(
        *(make_post(1), make_post(2), early_reply),
        make_post(4, in_reply_to_id=1, created_at=at(seconds=0.5), username=None),
        make_post(5, in_reply_to_id=1, created_at=at(60, 1e-6)),
        make_post(6, in_reply_to_id=1, created_at=at(seconds=-1)),
    )
    assert_rows_equal(table, [(3, 2, "bo", "ann", 3600.0), (4, 1, None, "ann", 0.5)])


@pytest.mark.parametrize("after_writing", [False, True])
def test_late_parent_joins_reply_across_midnight_after_failed_write(
    match_replies, warehouse, after_writing
):
    parent = make_post(1, created_at=at(719))
    reply = make_post(2, in_reply_to_id=1, created_at=at(721))
    match_replies(
        reply,
        make_post(3, created_at=at(days=400)),
        make_post(4, in_reply_to_id=1, created_at=None),
    )
    with pytest.raises(StreamingQueryException, match="table is down"):
        match_replies(
            parent,
            target=FailingWarehouse(warehouse, "quick_replies", 1, after_writing),
        )
    assert_rows_equal(match_replies(parent, reply), [(2, 1, "ann", "ann", 120.0)])
