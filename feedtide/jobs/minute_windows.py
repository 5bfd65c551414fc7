"""The stream job: computes post counts and each user's mean post length in one-minute windows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from feedtide import schemas
from feedtide.functions.times import SECOND
from feedtide.operators.messages import ENGLISH, lag_micros, get_valid_messages
from feedtide.sources.message_log import MessageLog
from feedtide.storage.warehouse import Warehouse
from feedtide.streaming import windows
from feedtide.streaming.runner import Flow, StreamRunner

COUNTS_TABLE = "toot_counts_window"
LENGTHS_TABLE = "avg_toot_length"


@dataclass(frozen=True)
class StreamJob:
    """Two streaming queries over one log, each with its own checkpoint and window state.

    Only messages whose language exactly matches ``lang`` are included. None disables the filter.

    One message from a server whose clock runs far ahead would advance the watermark and close all earlier windows.
    If ``max_lead_seconds`` is set, messages whose event time exceeds their arrival time by more than that are dropped.

    If the count table has other writers, set ``origin`` to tag each count that this job writes.
    """

    log: MessageLog
    warehouse: Warehouse
    runner: StreamRunner
    lang: str | None = ENGLISH
    window: str = windows.WINDOW_DURATION
    delay: str = windows.WATERMARK_DELAY
    max_lead_seconds: int | None = None
    origin: str | None = None

    def run(self) -> None:
        """Run both queries to populate their tables. The job fails if either query fails."""
        self.runner.run(self.counts_flow(), self.lengths_flow())

    def counts_flow(self) -> Flow:
        """Return the flow that appends each closed window's count to ``toot_counts_window``."""
        counts = windows.count_per_language(self._messages(), self.window, self.delay)
        if self.origin:
            counts = counts.withColumn("origin", lit(self.origin))
        return Flow.appending(counts, self.warehouse, COUNTS_TABLE).watching(self.log)

    def lengths_flow(self) -> Flow:
        """Return the flow that appends each closed window's mean length per user to ``avg_toot_length``."""
        lengths = windows.average_length_per_user(
            self._messages(), self.window, self.delay
        )
        return Flow.appending(lengths, self.warehouse, LENGTHS_TABLE).watching(self.log)

    def _messages(self) -> DataFrame:
        messages = get_valid_messages(
            self.log.stream(self.runner.checkpoints), schemas.STREAM_MESSAGE, self.lang
        )
        if self.max_lead_seconds is None:
            return messages
        return messages.filter(lag_micros() >= -self.max_lead_seconds * SECOND)


def read_counts(warehouse: Warehouse) -> DataFrame:
    """Read the current contents of the stream job's count table."""
    return warehouse.table(COUNTS_TABLE).read(
        schemas.COUNT_WINDOW, split_by="window_start"
    )


def read_lengths(warehouse: Warehouse) -> DataFrame:
    """Read the current contents of the stream job's length table."""
    return warehouse.table(LENGTHS_TABLE).read(
        schemas.LENGTH_WINDOW, split_by="window_start"
    )
