"""Progress logging for each micro-batch, to monitor throughput and dropped late rows."""

import logging

from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

logger = logging.getLogger(__name__)


class ProgressListener(StreamingQueryListener):
    """Logs the progress of every streaming query in a session. Register it with ``spark.streams.addListener``."""

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        logger.info("%s started as stream %s", event.name, event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        num_state_rows = sum(
            operator.numRowsTotal for operator in progress.stateOperators
        )
        num_late_rows = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        logger.log(
            logging.WARNING if num_late_rows else logging.INFO,
            "%s batch %d: %d rows read in %d ms, %d held in state, %d dropped as late",
            progress.name,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
            num_state_rows,
            num_late_rows,
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        logger.info("stream %s %s", event.id, "failed" if event.exception else "ended")
