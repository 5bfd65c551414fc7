"""Running aggregates for update output mode. They use no watermark, so late messages are always counted.

State is one small row per key, and results are independent of micro-batch boundaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    explode,
    hll_sketch_estimate,
    length,
    max_by,
    struct,
)

from feedtide.functions.columns import distinct_sketch, or_unknown
from feedtide.functions.text import tag_set
from feedtide.functions.times import HOUR, floor_time
from feedtide.operators.posts import filter_authored_posts
from feedtide.operators.reports import ACTIVE_ABOVE

# 2^12 HyperLogLog registers: at most about 4 kB per tag and hour, with a standard error of 1.6%.
REACH_SKETCH_BITS = 12


def language_hours(messages: DataFrame) -> DataFrame:
    """Return the message count and mean content length per hour and language."""
    return messages.groupBy(_hour_start(), or_unknown("lang").alias("lang")).agg(
        count("*").alias("messages"), avg(length("content")).alias("mean_len")
    )


def aggregate_active_user_totals(messages: DataFrame) -> DataFrame:
    """Return totals and the latest content per active user. Other users remain in state until they qualify."""
    latest_content = max_by("content", struct("created_at", "message_id"))
    return (
        filter_authored_posts(messages)
        .groupBy("username")
        .agg(
            count("*").alias("messages"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            avg(length("content")).alias("mean_len"),
            latest_content.alias("last_content"),
        )
        .filter(col("messages") > ACTIVE_ABOVE)
    )


def detect_new_users(messages: DataFrame, known_users: DataFrame) -> DataFrame:
    """Return the earliest message of each user whose ``username`` is not in ``known_users``.

    ``known_users`` is also a stream and must emit all its rows in the first micro-batch. They are then held in the
    on-disk state store, hash-partitioned by user, so later batches need only key lookups instead of a full scan.
    """
    first_message = F.min("message")
    return (
        filter_authored_posts(messages)
        .select("username", struct("created_at", "message_id").alias("message"))
        .unionByName(known_users, allowMissingColumns=True)
        .groupBy("username")
        .agg(
            first_message["created_at"].alias("first_at"),
            first_message["message_id"].alias("first_message_id"),
            bool_or(col("message").isNull()).alias("is_known"),
        )
        .filter(~col("is_known"))
        .drop("is_known")
    )


def estimate_tag_reach(messages: DataFrame) -> DataFrame:
    """Return the exact count of authored messages and the approximate distinct author count per hour and tag."""
    approx_users = hll_sketch_estimate(distinct_sketch("username", REACH_SKETCH_BITS))
    return (
        filter_authored_posts(messages)
        .select(_hour_start(), "username", explode(tag_set("hashtags")).alias("tag"))
        .groupBy("hour_start", "tag")
        .agg(count("*").alias("messages"), approx_users.alias("users"))
    )


def _hour_start() -> Column:
    return floor_time("created_at", HOUR).alias("hour_start")
