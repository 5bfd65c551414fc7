"""Producer and consumer jobs for the message log: publishing, archiving and tailing."""

from typing import TextIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from feedtide import schemas
from feedtide.jobs.display import show_all
from feedtide.operators.messages import (
    OK,
    decode_fields,
    decode_messages,
    encode_entries,
)
from feedtide.operators.posts import deduplicate_posts
from feedtide.operators.statuses import (
    filter_valid_events,
    parse_new_posts,
    rejected_events,
)
from feedtide.sources.message_log import MessageLog
from feedtide.sources.partitioned_log import PartitionedLog, OffsetStore
from feedtide.storage.folders import Folder
from feedtide.storage.warehouse import Warehouse
from feedtide.streaming.runner import BatchHandler, Flow, StreamRunner

REJECTED_STATUSES = "rejected_statuses"
MESSAGE_ARCHIVE = "message_archive"
REJECTED_MESSAGES = "rejected_messages"


def publish_new_posts(
    events: DataFrame, log: MessageLog, warehouse: Warehouse, runner: StreamRunner
) -> None:
    """Publish a stream of status events as messages. Invalid events go to ``rejected_statuses``."""
    log.create()
    runner.run(
        Flow.sorting(
            "publisher",
            parse_new_posts(events),
            (
                lambda batch: encode_entries(filter_valid_events(batch), "event_id"),
                log.append,
            ),
            (rejected_events, warehouse.table(REJECTED_STATUSES).append),
        )
    )


def replay_posts(posts: DataFrame, log: MessageLog, load_id: str = "replay") -> None:
    """Republish each archived post as a message, keyed by its post id."""
    log.append(
        encode_entries(
            deduplicate_posts(posts, "received_at", *schemas.MESSAGE.names), "post_id"
        ),
        load_id,
    )


def archive_messages(
    log: MessageLog, warehouse: Warehouse, runner: StreamRunner
) -> None:
    """Decode the log into ``message_archive``. Invalid messages go to ``rejected_messages`` with their body."""

    def filter_valid(batch: DataFrame) -> DataFrame:
        return batch.filter(col("status") == OK).drop("body")

    def filter_rejected(batch: DataFrame) -> DataFrame:
        return batch.filter(col("status") != OK)

    messages = decode_messages(log.stream(runner.checkpoints))
    runner.run(
        Flow.sorting(
            "archiver",
            messages.withColumn("body", when(col("status") != OK, col("body"))),
            (filter_valid, warehouse.table(MESSAGE_ARCHIVE).append),
            (filter_rejected, warehouse.table(REJECTED_MESSAGES).append),
        ).watching(log)
    )


def tail(log: MessageLog, runner: StreamRunner, handler: BatchHandler) -> None:
    """Pass the seven ``TAIL_MESSAGE`` fields of each incoming message, unmodified, to ``handler``."""
    messages = decode_fields(log.stream(runner.checkpoints), schemas.TAIL_MESSAGE)
    runner.run(Flow.delivering("tail", messages, handler).watching(log))


def tail_partitions(
    log: PartitionedLog, runner: StreamRunner, handler: BatchHandler
) -> None:
    """Like :func:`tail`, but include each message's partition and offset, and resume from the saved offsets."""

    def make_sink(checkpoint_dir: Folder) -> BatchHandler:
        offset_store = OffsetStore(log, checkpoint_dir / "positions")

        def handle_unread(batch: DataFrame, load_id: str) -> bool:
            with offset_store.unread(batch) as entries:
                return handler(decode_fields(entries, schemas.TAIL_MESSAGE), load_id)

        return handle_unread

    runner.run(Flow("tail", log.stream(), make_sink))


def make_batch_printer(out: TextIO) -> BatchHandler:
    """Return a batch handler for tailing that prints every row of each batch."""

    def print_batch(batch: DataFrame, load_id: str) -> bool:
        show_all(f"Batch {load_id}", batch, out)
        return True

    return print_batch
