"""Event-time window aggregations on ``created_at``. Each window is emitted once, after the watermark passes its end.

The watermark is based on the maximum event time of the aggregated rows, so rows filtered out upstream do not advance
it. Late rows for an already emitted window are dropped. On a batch DataFrame, these functions return all windows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    length,
    session_window,
    timestamp_micros,
    unix_micros,
)

from feedtide.functions.columns import or_unknown
from feedtide.functions.text import tag_set
from feedtide.functions.times import (
    DAY,
    duration_micros,
    epoch_micros,
    from_epoch_micros,
)
from feedtide.ml.scoring import sentiment_aggregates

# Default window duration and allowed lateness.
WINDOW_DURATION = "1 minute"
WATERMARK_DELAY = "1 minute"

# Large enough to shift timestamps from year 1 past the Unix epoch.
_EVENT_TIME_OFFSET = 720_720 * DAY


def with_event_time(df: DataFrame, delay: str, slide: str) -> DataFrame:
    """Add an ``event_time`` column with a watermark of ``delay``, for windows that start every ``slide``.

    Spark's initial watermark is the Unix epoch, which would drop all rows before 1970. To avoid this, ``event_time``
    is ``created_at`` shifted forward by a multiple of ``slide``, about 1,973 years.
    """
    shifted_time = timestamp_micros(
        epoch_micros("created_at") + _aligned_time_offset(slide)
    )
    return df.withColumn("event_time", shifted_time).withWatermark("event_time", delay)


def count_per_language(
    messages: DataFrame, window: str = WINDOW_DURATION, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Count messages per tumbling window and language."""
    counts = (
        with_event_time(messages, delay, window)
        .groupBy(F.window("event_time", window), "lang")
        .count()
    )
    return counts.select(
        *_window_bounds(window), or_unknown("lang").alias("lang"), "count"
    )


def average_length_per_user(
    messages: DataFrame, window: str = WINDOW_DURATION, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Return the mean content length per window and user, in code points and including markup.

    Null usernames are reported as ``unknown`` but grouped separately from a user with that literal name.
    """
    return (
        with_event_time(
            messages.select(
                "created_at", "username", length("content").alias("length")
            ),
            delay,
            window,
        )
        .groupBy(F.window("event_time", window), "username")
        .agg(avg("length").alias("avg_len"))
        .select(
            *_window_bounds(window), or_unknown("username").alias("username"), "avg_len"
        )
    )


def count_per_tag(
    messages: DataFrame,
    window: str = "10 minutes",
    slide: str = "5 minutes",
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Count messages per sliding window and tag."""
    exploded_tags = messages.select(
        "created_at", explode(tag_set("hashtags")).alias("tag")
    )
    return (
        with_event_time(exploded_tags, delay, slide)
        .groupBy(F.window("event_time", window, slide), "tag")
        .agg(count("*").alias("messages"))
        .select(*_window_bounds(slide), "tag", "messages")
    )


def aggregate_sentiment_per_window(
    scored_df: DataFrame, window: str = WINDOW_DURATION, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Aggregate the sentiment of scored messages per tumbling window."""
    sentiment_df = (
        with_event_time(scored_df.select("created_at", "probability"), delay, window)
        .groupBy(F.window("event_time", window))
        .agg(*sentiment_aggregates())
    )
    return sentiment_df.select(_window_bounds(window)[0], "*").drop("window")


def sessionize_messages(
    messages: DataFrame, gap: str = "30 minutes", delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Group messages into per-user sessions split by inactivity longer than ``gap``, excluding null usernames."""
    authored_messages = messages.filter(col("username").isNotNull()).select(
        "username", "created_at"
    )
    return (
        with_event_time(authored_messages, delay, gap)
        .groupBy(session_window("event_time", gap), "username")
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            count("*").alias("messages"),
        )
        .drop("session_window")
    )


def _window_bounds(slide: str) -> list[Column]:
    bounds = ("start", "end")
    return [
        from_epoch_micros(
            unix_micros(f"window.{bound}") - _aligned_time_offset(slide)
        ).alias(f"window_{bound}")
        for bound in bounds
    ]


def _aligned_time_offset(slide: str) -> Column:
    return _EVENT_TIME_OFFSET - _EVENT_TIME_OFFSET % duration_micros(slide)
