"""Reports on the status event stream: rejected posts, edits and deletes, and activity per server."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, when

from feedtide.functions.columns import or_unknown
from feedtide.functions.times import HOUR, MINUTE, epoch_micros, floor_time
from feedtide.operators.statuses import (
    DELETE,
    EDIT,
    NEW_POST,
    PUBLISH_REJECT_REASONS,
    filter_valid_events,
    parse_new_posts,
)


def count_hourly_rejects(events: DataFrame) -> DataFrame:
    """Count new-post events per arrival hour: total, rejected (by first matching reason) and published."""
    return (
        parse_new_posts(events)
        .groupBy(floor_time("received_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("announced"),
            *(
                count_if(col("problem") == reason).alias(reason)
                for reason in PUBLISH_REJECT_REASONS
            ),
            count_if(col("problem").isNull()).alias("published"),
        )
    )


def aggregate_daily_revisions(events: DataFrame) -> DataFrame:
    """Count edited and deleted posts by the post's first arrival date, with the mean time to each change.

    The streaming job counts only a post's original version, so this shows how far its tables drift from the
    source. Durations use arrival time and are 0 if a change arrives before its post. Payloads are not read.
    """

    def first_arrival(kind: str) -> Column:
        return F.min(when(col("kind") == kind, col("received_at")))

    def mean_minutes_until(change_column: str) -> Column:
        elapsed_micros = epoch_micros(change_column) - epoch_micros("posted")
        return avg(when(elapsed_micros < 0, 0).otherwise(elapsed_micros) / MINUTE)

    return (
        events.filter(col("status_id").isNotNull())
        .groupBy("status_id")
        .agg(first_arrival(NEW_POST), first_arrival(EDIT), first_arrival(DELETE))
        .toDF("status_id", "posted", "edited", "deleted")
        .filter(col("posted").isNotNull())
        .groupBy(col("posted").cast("date").alias("date"))
        .agg(
            count("*").alias("posts"),
            count("edited").alias("edited"),
            count("deleted").alias("deleted"),
            mean_minutes_until("edited").alias("minutes_to_edit"),
            mean_minutes_until("deleted").alias("minutes_to_delete"),
        )
    )


def aggregate_server_activity(events: DataFrame) -> DataFrame:
    """Return the published post count, distinct author count and share of bot posts per server.

    Redelivered events are deduplicated, and events without a status id are excluded.
    """
    return (
        filter_valid_events(
            parse_new_posts(events.filter(col("status_id").isNotNull()))
        )
        .select("status_id", or_unknown("server").alias("server"), "username", "is_bot")
        .distinct()
        .groupBy("server")
        .agg(
            count("*").alias("posts"),
            count_distinct("username").alias("users"),
            (count_if("is_bot") / count("*")).alias("bot_share"),
        )
    )
