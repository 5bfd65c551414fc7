"""Live view plans. Each streams the full log or all posts and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from feedtide.jobs import live_views
from feedtide.jobs.live_views import LiveView, RememberingView
from feedtide.plans.training import fit_and_save_model
from feedtide.plans.workspace import Workspace
from feedtide.sources.dataset import read_table, stream_table


def stream_language_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly message count and mean length per language, including late messages."""
    return _run_in_new_workspace(
        live_views.language_hours(_stream_log_entries(spark, data_dir))
    )


def stream_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and latest content for users with more than three English messages."""
    return _run_in_new_workspace(
        live_views.user_totals(_stream_log_entries(spark, data_dir))
    )


def stream_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first English message from each user who is not in the stored history."""
    history = read_table(spark, data_dir, "length_history")
    workspace = Workspace(spark)
    return _run_in_workspace(
        workspace,
        live_views.new_users(
            _stream_log_entries(spark, data_dir), history, workspace.runner.checkpoints
        ),
    )


def stream_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count and approximate distinct user count per hour and hashtag."""
    return _run_in_new_workspace(
        live_views.hashtag_reach(_stream_log_entries(spark, data_dir))
    )


def stream_hashtag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag counts for finalized ten-minute windows that slide every five minutes."""
    return _run_in_new_workspace(
        live_views.hashtag_windows(_stream_log_entries(spark, data_dir))
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized user sessions, split on inactivity gaps of more than 30 minutes."""
    return _run_in_new_workspace(
        live_views.user_sessions(_stream_log_entries(spark, data_dir))
    )


def stream_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score English messages with the saved model and return sentiment per finalized one-minute window."""
    model = fit_and_save_model(spark, data_dir).load()
    return _run_in_new_workspace(
        live_views.sentiment_windows(_stream_log_entries(spark, data_dir), model)
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log so that each post appears exactly once."""
    return _run_in_new_workspace(
        live_views.unique_posts(_stream_log_entries(spark, data_dir))
    )


def stream_quick_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return replies created within an hour of their parent post."""
    return _run_in_new_workspace(
        live_views.quick_replies(stream_table(spark, data_dir, "posts"))
    )


def _stream_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "feed_messages")


def _run_in_new_workspace(view: LiveView | RememberingView) -> DataFrame:
    return _run_in_workspace(Workspace(view.rows.sparkSession), view)


def _run_in_workspace(
    workspace: Workspace, view: LiveView | RememberingView
) -> DataFrame:
    workspace.runner.run(view.flow(workspace.warehouse))
    return view.read(workspace.warehouse)
