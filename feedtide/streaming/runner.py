"""Run streaming queries with exactly-once writes and fail-fast error propagation."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedtide.session import default_settings, is_local_master
from feedtide.sources.message_log import MessageLog
from feedtide.storage.folders import Folder
from feedtide.storage.scratch import cached
from feedtide.storage.warehouse import Warehouse

# Takes a micro-batch and its load ID, and returns whether it consumed the batch.
BatchHandler = Callable[[DataFrame, str], bool]

STREAM_DEFAULTS = {
    # State grows with users and posts, so store it off-heap in RocksDB and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge each user's sessions before the shuffle so that high-volume accounts do not cause partition skew.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Sketches are small, so a task can hold thousands before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
}
# On a local filesystem, Hadoop already writes checksums, and Spark's default checkpoint file manager spawns
# several processes for each file rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame and its sink. ``name`` identifies the checkpoint, so it must be stable across runs.

    ``sink`` takes the checkpoint folder, where it may store its own state, and returns the batch handler.
    """

    name: str
    rows: DataFrame
    sink: Callable[[Folder], BatchHandler]
    mode: str = "append"
    log: MessageLog | None = None

    @classmethod
    def delivering(
        cls, name: str, df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> "Flow":
        """Pass each micro-batch to ``handler``. If it raises, the query stops and replays the batch on restart."""
        return cls(name, df, lambda _: handler, mode)

    @classmethod
    def appending(cls, df: DataFrame, warehouse: Warehouse, table: str) -> "Flow":
        """Append finalised rows to a table."""
        return cls.delivering(table, df, warehouse.table(table).append)

    @classmethod
    def upserting(
        cls, df: DataFrame, warehouse: Warehouse, table: str, keys: Sequence[str]
    ) -> "Flow":
        """Upsert each micro-batch's updated rows into a keyed table."""
        return cls.delivering(
            table, df, warehouse.keyed_table(table, keys).upsert, mode="update"
        )

    @classmethod
    def sorting(
        cls,
        name: str,
        df: DataFrame,
        *routes: tuple[Callable[[DataFrame], DataFrame], BatchHandler],
    ) -> "Flow":
        """Cache each micro-batch and fan it out to ``routes``, given as (selector, handler) pairs."""

        def route_batch(batch_df: DataFrame, load_id: str) -> bool:
            with cached(batch_df):
                consumed = [
                    handler(selector(batch_df), load_id) for selector, handler in routes
                ]
            return any(consumed)

        return cls.delivering(name, df, route_batch)

    def watching(self, log: MessageLog) -> "Flow":
        """Enforce the source log's data loss policy at startup and before each micro-batch."""
        return replace(self, log=log)


@dataclass(frozen=True)
class StreamRunner:
    """Run streaming queries with a shared checkpoint root and trigger.

    If ``every`` sets a trigger interval (such as ``"1 minute"``), queries run until stopped. Otherwise they process
    the available data and terminate, and the next run resumes from the checkpoint.
    """

    checkpoints: Folder
    every: str | None = None

    def start(self, flow: Flow) -> StreamingQuery:
        """Start one flow in the background.

        Each load ID includes the checkpoint's query ID, so queries can share a table and a job started from a new
        checkpoint is not mistaken for a replay.
        """
        checkpoint_dir = self.checkpoints / flow.name
        handler = flow.sink(checkpoint_dir)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if flow.log:
                flow.log.check_losses(checkpoint_dir)
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                _QUERY_ID_PROPERTY
            )
            if not handler(batch_df, f"{query_id}-{batch_id}"):
                # Force evaluation, because Spark only commits state for a batch that has been computed.
                batch_df.write.format("noop").mode("append").save()

        if flow.log:
            flow.log.check_losses(checkpoint_dir)
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            flow.rows.writeStream.outputMode(flow.mode)
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        with default_settings(self.checkpoints.spark, self._defaults()):
            return writer.start(
                queryName=flow.name, checkpointLocation=checkpoint_dir.path
            )

    def run(self, *flows: Flow) -> None:
        """Run flows concurrently until all terminate. On the first failure, stop the other queries and raise."""
        with ExitStack() as stack:
            active_queries = []
            for flow in flows:
                active_queries.append(self.start(flow))
                stack.callback(active_queries[-1].stop)
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]

    def _defaults(self) -> dict[str, str]:
        """Return the default Spark configuration for streaming queries.

        State partitions are never coalesced, so local mode uses one per core instead of Spark's default of 200.
        """
        spark = self.checkpoints.spark
        defaults = dict(STREAM_DEFAULTS)
        if self.checkpoints.is_on_local_disk():
            defaults |= _LOCAL_DISK_DEFAULTS
        if is_local_master(spark):
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        return defaults
