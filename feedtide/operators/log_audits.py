"""Data quality audits of the message log: messages the streaming job drops, and producer/consumer mismatches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_entries,
    min_by,
    sha2,
    struct,
    unhex,
    when,
)

from feedtide import schemas
from feedtide.functions.columns import sum_or_zero
from feedtide.functions.json_objects import member_types, utf8_text
from feedtide.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    period_number,
)
from feedtide.operators.joins import salted_join_group_stats
from feedtide.operators.messages import (
    BAD_TIME,
    ENGLISH,
    NOT_JSON,
    decode_messages,
    lag_micros,
    get_valid_messages,
)
from feedtide.operators.ranking import with_following_min
from feedtide.storage.scratch import materialize

_OUTCOMES = (NOT_JSON, "no_lang", "other_lang", BAD_TIME, "kept")


def compute_hourly_quality(entries: DataFrame, lang: str = ENGLISH) -> DataFrame:
    """Count the messages the streaming job keeps or drops per arrival hour, by first matching drop reason.

    ``repeats`` counts bodies that duplicate an earlier message. It is computed as the hour's body count minus
    the bodies first seen in that hour, so each task shuffles only one SHA-256 digest per distinct body.
    """
    entries = entries.withColumn("hour_start", floor_time("logged_at", HOUR))
    outcome = (
        when(col("status") == NOT_JSON, NOT_JSON)
        .when(col("lang").isNull(), "no_lang")
        .when(col("lang") != lang, "other_lang")
        .when(col("status") == BAD_TIME, BAD_TIME)
        .otherwise("kept")
    )
    outcomes = decode_messages(entries, schemas.MESSAGE_HEAD).select(
        "hour_start",
        outcome.alias("fate"),
        col("body").isNotNull().cast("int").alias("repeats"),
    )
    first_seen = (
        entries.filter(col("body").isNotNull())
        .groupBy(unhex(sha2("body", 256)))
        .agg(min_by("hour_start", "message_id").alias("hour_start"))
        .select("hour_start", lit(-1).alias("repeats"))
    )
    return (
        outcomes.unionByName(first_seen, allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(
            count("fate").alias("messages"),
            *(count_if(col("fate") == name).alias(name) for name in _OUTCOMES),
            F.sum("repeats").alias("repeats"),
        )
    )


def detect_schema_drift(entries: DataFrame) -> DataFrame:
    """Return the count, first and last arrival time, and consumers of each top-level key and JSON type."""
    in_stream_schema = col("field").isin(schemas.STREAM_MESSAGE.names)
    in_tail_schema = col("field").isin(schemas.TAIL_MESSAGE.names)
    read_by = (
        when(in_stream_schema & in_tail_schema, "both")
        .when(in_stream_schema, "stream")
        .when(in_tail_schema, "tail")
    )
    return (
        entries.select("logged_at", inline(member_types(utf8_text("body"))))
        .groupBy("field", "json_type")
        .agg(
            count("*").alias("messages"),
            F.min("logged_at").alias("first_logged"),
            F.max("logged_at").alias("last_logged"),
        )
        .withColumn("read_by", read_by.otherwise("none"))
    )


def compute_hourly_lag(entries: DataFrame) -> DataFrame:
    """Compute the ingestion lag distribution per arrival hour for messages with a valid timestamp.

    Each message is counted in the first matching bucket. A backlog shows up as growth in the high-lag buckets,
    and a server whose clock runs ahead shows up as ``early`` messages.
    """
    lag = lag_micros()
    return (
        get_valid_messages(entries, schemas.MESSAGE_HEAD)
        .groupBy(floor_time("logged_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            count_if(lag < 0).alias("early"),
            count_if(lag.between(0, MINUTE)).alias("within_minute"),
            count_if((lag > MINUTE) & (lag <= HOUR)).alias("within_hour"),
            count_if((lag > HOUR) & (lag <= DAY)).alias("within_day"),
            count_if(lag > DAY).alias("later"),
            (F.max(lag) / SECOND).alias("max_lag_seconds"),
        )
    )


def estimate_watermark_drops(
    entries: DataFrame,
    delay_minutes: Sequence[int] = (0, 1, 5, 15, 60),
    lang: str = ENGLISH,
) -> DataFrame:
    """Return upper bounds on dropped messages and affected one-minute windows for each watermark delay.

    A message is late if an earlier one has already advanced the watermark past its window. No global sort is
    needed: a window is closed by the lowest message id among the minutes far enough ahead of it, and each
    message is compared only with the id that closed its own window.
    """
    messages = materialize(
        get_valid_messages(entries, schemas.MESSAGE_HEAD, lang).select(
            "message_id", period_number("created_at", MINUTE).alias("minute")
        ),
        "message-minutes",
    )
    closing_ids = materialize(
        _find_window_closing_ids(messages, delay_minutes), "closing-ids"
    )
    window_counts = (
        salted_join_group_stats(
            messages, closing_ids, "minute", size="messages", spread_by="message_id"
        )
        .groupBy("minute")
        .agg(
            count("*").alias("messages"),
            array(
                *(
                    count_if(col("message_id") > col("closed_by")[delay])
                    for delay in delay_minutes
                )
            ).alias("late"),
        )
    )
    totals = [
        _late_totals(delay, col("late")[index])
        for index, delay in enumerate(delay_minutes)
    ]
    return window_counts.agg(array(*totals).alias("totals")).select(inline("totals"))


def _find_window_closing_ids(
    messages: DataFrame, delay_minutes: Sequence[int]
) -> DataFrame:
    """Return each minute's message count and a map from delay to the message id that closes its window."""
    minute_stats = messages.groupBy("minute").agg(
        F.min("message_id").alias("first_id"), count("*").alias("messages")
    )
    # Emit one row per minute and delay, shifted forward by that delay. Only the zero-delay row keeps first_id.
    shifted_minutes = minute_stats.withColumn(
        "delay", explode(lit(sorted({0, *delay_minutes})))
    ).withColumns(
        {
            "position": col("minute") + col("delay"),
            "first_id": when(col("delay") == 0, col("first_id")),
        }
    )
    return (
        with_following_min(
            shifted_minutes, "position", value="first_id", result="closing_id"
        )
        .groupBy("minute", "messages")
        .agg(
            map_from_entries(collect_list(struct("delay", "closing_id"))).alias(
                "closed_by"
            )
        )
    )


def _late_totals(delay_minutes: int, late_count: Column) -> Column:
    return struct(
        lit(60 * delay_minutes).alias("delay_seconds"),
        sum_or_zero("messages").alias("messages"),
        sum_or_zero(late_count).alias("late"),
        count_if(late_count > 0).alias("windows_hit"),
    )
