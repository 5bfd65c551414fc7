"""End-to-end pipeline for scheduled runs: the publisher, stream job and batch job in sequence."""

from pyspark.sql import DataFrame

from feedtide.jobs.batch_report import run_batch_report
from feedtide.jobs.ingest import publish_new_posts
from feedtide.jobs.minute_windows import StreamJob, read_counts, read_lengths
from feedtide.operators.reports import daily_overview
from feedtide.sources.message_log import MessageLog
from feedtide.storage.folders import Folder
from feedtide.storage.warehouse import Warehouse
from feedtide.streaming.runner import StreamRunner


def run_feed(
    events: DataFrame, log: MessageLog, warehouse: Warehouse, checkpoints: Folder
) -> DataFrame:
    """Process pending status events, refresh the reports and return the daily metrics.

    Each stage reads the previous stage's persisted output, so a run without new events changes nothing.
    """
    runner = StreamRunner(checkpoints)
    publish_new_posts(events, log, warehouse, runner)
    StreamJob(log, warehouse, runner).run()
    counts = read_counts(warehouse)
    lengths = read_lengths(warehouse)
    run_batch_report(counts, lengths, warehouse)
    return daily_overview(counts, lengths)
