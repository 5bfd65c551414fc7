"""The feed pipeline: from status events through the message log to the windowed aggregate tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json
from pyspark.sql.types import StructType

from feedtide import schemas
from feedtide.jobs import ingest, maintenance
from feedtide.jobs.end_to_end import run_feed
from feedtide.jobs.minute_windows import StreamJob, read_counts, read_lengths
from feedtide.operators import log_audits, status_reports
from feedtide.operators.messages import decode_fields
from feedtide.plans.workspace import Workspace, open_dataset_log
from feedtide.sources.dataset import read_table, stream_table


def publish_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish new posts from the status events and read their messages back from the log."""
    workspace = Workspace(spark)
    events = stream_table(spark, data_dir, "status_events")
    ingest.publish_new_posts(
        events, workspace.log, workspace.warehouse, workspace.runner
    )
    return decode_fields(workspace.log.read(), schemas.MESSAGE).withColumnRenamed(
        "message_id", "event_id"
    )


def replay_posts_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all archived posts to the log and return the messages as written."""
    log = Workspace(spark).log
    ingest.replay_posts(read_table(spark, data_dir, "posts"), log)
    body = col("body").cast("string")
    return log.read().select(
        col("message_id").alias("post_id"),
        from_json(body, schemas.MESSAGE)["created_at"].alias("created_text"),
        body.alias("body"),
    )


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log and return both archived and rejected messages with their status and typed fields."""
    workspace = Workspace(spark)
    ingest.archive_messages(
        open_dataset_log(spark, data_dir), workspace.warehouse, workspace.runner
    )
    archived = workspace.warehouse.table(ingest.MESSAGE_ARCHIVE).read(
        schemas.CHECKED_MESSAGE
    )
    return archived.union(
        workspace.warehouse.table(ingest.REJECTED_MESSAGES).read(
            schemas.CHECKED_MESSAGE
        )
    )


def tail_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tail job's output, captured in a table instead of printed."""
    workspace = Workspace(spark)
    output_table = workspace.warehouse.table("tail")
    ingest.tail(
        open_dataset_log(spark, data_dir), workspace.runner, output_table.append
    )
    return output_table.read(
        StructType([schemas.LOG_ENTRY["message_id"], *schemas.TAIL_MESSAGE])
    )


def stream_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count English messages per minute and return the finalized windows."""
    job = _build_stream_job(spark, data_dir)
    job.runner.run(job.counts_flow())
    return read_counts(job.warehouse)


def stream_minute_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean length of English messages per minute and user, and return the finalized windows."""
    job = _build_stream_job(spark, data_dir)
    job.runner.run(job.lengths_flow())
    return read_lengths(job.warehouse)


def rebuild_minute_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the stored length table from the full log, including late messages and open windows."""
    return maintenance.rebuild_lengths(
        read_table(spark, data_dir, "feed_messages"), Workspace(spark).warehouse
    )


def feed_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run status events through the publisher, streaming job and batch job to produce daily metrics."""
    workspace = Workspace(spark)
    events = stream_table(spark, data_dir, "status_events")
    return run_feed(
        events, workspace.log, workspace.warehouse, workspace.runner.checkpoints
    )


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly counts of messages the streaming job accepts and drops, with drop reasons."""
    return log_audits.compute_hourly_quality(
        read_table(spark, data_dir, "feed_messages")
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and JSON type in the log, and which job reads it."""
    return log_audits.detect_schema_drift(read_table(spark, data_dir, "feed_messages"))


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many late messages the streaming job could drop under five watermark delays."""
    return log_audits.estimate_watermark_drops(
        read_table(spark, data_dir, "feed_messages")
    )


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly delivery lag to the log, which reveals backlogs and clock skew."""
    return log_audits.compute_hourly_lag(read_table(spark, data_dir, "feed_messages"))


def status_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly counts of new posts the publisher accepts and rejects, with rejection reasons."""
    return status_reports.count_hourly_rejects(
        read_table(spark, data_dir, "status_events")
    )


def post_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each date's new posts are later edited or deleted, and how soon."""
    return status_reports.aggregate_daily_revisions(
        read_table(spark, data_dir, "status_events")
    )


def server_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count, user count and bot share per source server."""
    return status_reports.aggregate_server_activity(
        read_table(spark, data_dir, "status_events")
    )


def _build_stream_job(spark: SparkSession, data_dir: str) -> StreamJob:
    workspace = Workspace(spark)
    return StreamJob(
        open_dataset_log(spark, data_dir), workspace.warehouse, workspace.runner
    )
