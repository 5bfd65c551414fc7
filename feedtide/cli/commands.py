"""Subcommand handlers. The first line of each docstring is used as the subcommand's help text."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from feedtide import schemas
from feedtide.cli.context import Context
from feedtide.jobs import ingest, live_views, maintenance
from feedtide.jobs import sentiment as sentiment_jobs
from feedtide.jobs.backfill import stream_and_backfill
from feedtide.jobs.batch_report import run_batch_report
from feedtide.jobs.display import show
from feedtide.jobs.end_to_end import run_feed
from feedtide.jobs.expiry import WindowHistory
from feedtide.jobs.minute_windows import StreamJob, read_counts, read_lengths
from feedtide.ml.forecast import backtest_last_week
from feedtide.operators import history_audits, volume
from feedtide.plans import archive, feed, history, live, sentiment
from feedtide.sources.literals import create_sentences_df
from feedtide.sources.message_log import FolderLog

PLANS = {
    name: function
    for module in (feed, live, history, archive, sentiment)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

LOG_VIEWS: dict[
    str, Callable[[DataFrame], live_views.LiveView | live_views.RememberingView]
] = {
    "language_hours": live_views.language_hours,
    "user_totals": live_views.user_totals,
    "hashtag_reach": live_views.hashtag_reach,
    "hashtag_windows": live_views.hashtag_windows,
    "user_sessions": live_views.user_sessions,
    "unique_posts": live_views.unique_posts,
}


def publish(context: Context) -> None:
    """Publish new posts from status events to the message log."""
    ingest.publish_new_posts(
        _read_event_stream(context),
        context.log(),
        context.warehouse(),
        context.runner(),
    )


def replay(context: Context) -> None:
    """Republish archived posts to the message log."""
    ingest.replay_posts(
        context.read(context.args.posts, schemas.POST),
        context.log(),
        context.args.load_id,
    )


def archive_log(context: Context) -> None:
    """Decode the message log into a typed archive, quarantining invalid messages."""
    ingest.archive_messages(context.log(), context.warehouse(), context.runner())


def tail(context: Context) -> None:
    """Print messages as they arrive."""
    if context.args.partitioned:
        ingest.tail_partitions(
            context.partitioned_log(),
            context.runner(),
            ingest.make_batch_printer(sys.stdout),
        )
    else:
        ingest.tail(
            context.log(), context.runner(), ingest.make_batch_printer(sys.stdout)
        )


def stream(context: Context) -> None:
    """Write post counts and mean lengths per minute."""
    args = context.args
    resources = (context.log(), context.warehouse(), context.runner())
    StreamJob(
        *resources,
        lang=args.lang,
        window=args.window,
        delay=args.delay,
        max_lead_seconds=args.max_lead
    ).run()


def keep_views(context: Context) -> None:
    """Incrementally update live tables from the message log."""
    args = context.args
    warehouse = context.warehouse()
    runner = context.runner()
    entries = context.log().stream(runner.checkpoints)
    views = [LOG_VIEWS[name](entries) for name in args.view]
    if args.new_users:
        views.append(
            live_views.new_users(entries, read_lengths(warehouse), runner.checkpoints)
        )
    if args.model:
        views.append(live_views.sentiment_windows(entries, context.models().load()))
    if not views:
        raise SystemExit("name at least one of --view, --new-users and --model")
    runner.run(*(view.flow(warehouse).watching(context.log()) for view in views))


def match_replies(context: Context) -> None:
    """Match replies made within an hour to their parent posts as both are streamed."""
    posts = context.stream(context.args.posts, schemas.POST)
    runner = context.runner()
    runner.run(live_views.quick_replies(posts).flow(context.warehouse()))


def report(context: Context) -> None:
    """Report on both window tables, and write active users and daily metrics."""
    warehouse = context.warehouse()
    run_batch_report(read_counts(warehouse), read_lengths(warehouse), warehouse).show(
        sys.stdout
    )


def catch_up(context: Context) -> None:
    """Run publish, stream and report in sequence on the event backlog."""
    daily = run_feed(
        _read_event_stream(context),
        context.log(),
        context.warehouse(),
        context.runner().checkpoints,
    )
    show("Latest days", daily.orderBy("date", ascending=False), sys.stdout)


def backfill(context: Context) -> None:
    """Count pending messages in a folder log, backfill those the stream omits, and report volume."""
    log = context.log()
    if not isinstance(log, FolderLog):
        raise SystemExit("a backfill reads the log again, so --log must be a folder")
    daily = stream_and_backfill(
        context.read(context.args.history), log, context.warehouse(), context.runner()
    )
    show("Latest days", daily.orderBy("date", "toots", ascending=False), sys.stdout)


def report_volume(context: Context) -> None:
    """Report post volume, spikes, peak hours, a forecast and mismatched windows from the streaming job's tables."""
    warehouse = context.warehouse()
    counts = volume.to_history_schema(read_counts(warehouse))
    for title, df, sort_column in (
        ("Latest days", volume.compute_daily_volume(counts), "date"),
        ("Latest spikes", volume.detect_spikes(counts), "hour_start"),
        ("Busiest hours of the week", volume.build_weekly_heatmap(counts), "toots"),
        (
            "Latest hours beside their forecast",
            backtest_last_week(counts),
            "hour_start",
        ),
        (
            "Latest lost minutes",
            history_audits.find_mismatches(counts, read_lengths(warehouse)),
            "window_start",
        ),
    ):
        show(title, df.orderBy(sort_column, ascending=False), sys.stdout)


def expire(context: Context) -> None:
    """Replace expired minute windows in both window tables with daily rollups."""
    WindowHistory(context.warehouse()).expire(context.args.days)


def rebuild_lengths(context: Context) -> None:
    """Recompute and write the length table from log messages, including late arrivals."""
    maintenance.rebuild_lengths(
        context.read(context.args.messages, schemas.LOG_ENTRY), context.warehouse()
    )


def export(context: Context) -> None:
    """Export the length table partitioned by date."""
    maintenance.export_by_date(read_lengths(context.warehouse()), context.args.output)


def compact(context: Context) -> None:
    """Write a deduplicated copy of the length table."""
    warehouse = context.warehouse()
    maintenance.compact_lengths(read_lengths(warehouse), warehouse)


def add_totals(context: Context) -> None:
    """Add a batch of length windows to the stored per-user totals."""
    length_windows = context.read(context.args.lengths, schemas.LENGTH_WINDOW)
    maintenance.UserTotals(context.warehouse()).add(
        length_windows, context.args.load_id
    )


def count_users(context: Context) -> None:
    """Write daily user sketches and use them to estimate monthly active users."""
    summaries = maintenance.UserSummaries(context.warehouse())
    summaries.refresh(context.read(context.args.posts, schemas.POST))
    monthly_users = summaries.active_users().filter("grain = 'month'")
    show(
        "Latest months",
        monthly_users.orderBy("period_start", "users", ascending=False),
        sys.stdout,
    )


def merge_counts(context: Context) -> None:
    """Merge log messages into the per-minute counts, regardless of language or lateness."""
    counts = maintenance.MinuteCounts(context.warehouse())
    counts.start_from(context.read(context.args.history))
    counts.merge(context.read(context.args.messages, schemas.LOG_ENTRY))


def merge_posts(context: Context) -> None:
    """Merge new posts, edits and deletes into the post archive."""
    post_archive = maintenance.PostArchive(context.warehouse())
    post_archive.start_from(context.read(context.args.posts, schemas.POST))
    post_archive.merge(context.read(context.args.events, schemas.STATUS_EVENT))


def train(context: Context) -> None:
    """Train, evaluate and save a sentiment model from labelled CSV files."""
    args = context.args
    sentences = create_sentences_df(context.spark, args.sentence)
    sentiment_jobs.run_sentiment_job(
        args.csv,
        sentences,
        context.trainer(),
        context.models(),
        context.warehouse(),
        args.seed,
        args.quick,
    ).show(sys.stdout)


def tune(context: Context) -> None:
    """Tune the L2 regularization strength by cross-validation and save the best model."""
    args = context.args
    labelled_tweets = context.read(args.tweets, schemas.LABELLED_TWEET)
    results = sentiment_jobs.tune_model(
        labelled_tweets, context.trainer(), context.models(), args.strengths
    )
    show("Accuracy per strength and fold", results, sys.stdout, results.count())


def refresh(context: Context) -> None:
    """Retrain with new labelled data and replace the saved model if the new one performs at least as well."""
    args = context.args
    old_tweets = context.read(args.tweets, schemas.LABELLED_TWEET)
    new_tweets = sentiment_jobs.load_labelled_csv(
        context.spark, args.csv, context.warehouse()
    )
    results = sentiment_jobs.refresh_model(
        old_tweets, new_tweets, args.test_from, context.trainer(), context.models()
    )
    show("Models", results, sys.stdout)


def score(context: Context) -> None:
    """Score archived posts or individual sentences with the saved model."""
    args = context.args
    model_store = context.models()
    warehouse = context.warehouse()
    if args.posts:
        sentiment_jobs.store_post_sentiments(
            context.read(args.posts, schemas.POST), model_store, warehouse
        )
    else:
        sentences = create_sentences_df(context.spark, args.sentence)
        predictions = sentiment_jobs.store_sentence_sentiments(
            sentences, model_store.load(), warehouse
        )
        sentiment_jobs.show_predictions(predictions, sys.stdout)


def run_plan(context: Context) -> None:
    """Run a named query over a dataset folder."""
    args = context.args
    result = PLANS[args.name](context.spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        show(args.name, result, sys.stdout, args.rows)


def _read_event_stream(context: Context) -> DataFrame:
    return context.stream(context.args.events, schemas.STATUS_EVENT)
