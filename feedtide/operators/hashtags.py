"""Hashtag usage and trend detection. A post's tags are its distinct lower-cased hashtags."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    exists,
    explode,
    lit,
)

from feedtide.functions.text import tag_set
from feedtide.functions.times import HOUR, period_number, period_start
from feedtide.operators.posts import (
    filter_dated_posts,
    deduplicate_posts,
    filter_authored_posts,
)
from feedtide.operators.ranking import top_per_group
from feedtide.operators.volume import HOURS_PER_DAY


def count_tag_sets(posts: DataFrame) -> DataFrame:
    """Return each distinct combination of ``tags`` with a ``set_id`` and its number of ``posts``."""
    tagged_df = posts.filter(exists("hashtags", lambda tag: tag != ""))
    return (
        deduplicate_posts(tagged_df, tag_set("hashtags").alias("tags"))
        .groupBy("tags")
        .agg(F.min("post_id").alias("set_id"), count("*").alias("posts"))
    )


def get_top_tags_per_day(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each date's top tags by post count, with their distinct user counts."""
    post_tags_df = deduplicate_posts(
        filter_dated_posts(posts),
        "date",
        "username",
        explode(tag_set("hashtags")).alias("tag"),
    )
    daily_df = post_tags_df.groupBy("date", "tag").agg(
        count("*").alias("posts"), count_distinct("username").alias("users")
    )
    ranked_df = top_per_group(daily_df, ["date"], [desc("posts"), "tag"], limit)
    return ranked_df.select("date", "place", "tag", "posts", "users")


def find_trending_tags(
    posts: DataFrame, limit: int = 5, min_users: int = 2
) -> DataFrame:
    """Return each hour's top tags, scored as users / (1 + mean hourly users over the preceding 24 hours).

    Distinct users are counted instead of posts, so a single spamming account cannot create a trend.
    """
    hourly_df = (
        filter_dated_posts(filter_authored_posts(posts))
        .withColumn("tag", explode(tag_set("hashtags")))
        .groupBy("tag", period_number("created_at", HOUR).alias("hour"))
        .agg(count_distinct("username").alias("users"))
    )
    lookback_window = (
        Window.partitionBy("tag").orderBy("hour").rangeBetween(-HOURS_PER_DAY, -1)
    )
    scored_df = (
        hourly_df.withColumn(
            "prior", coalesce(F.sum("users").over(lookback_window), lit(0))
        )
        .filter(col("users") >= min_users)
        .withColumn(
            "score", HOURS_PER_DAY * col("users") / (col("prior") + HOURS_PER_DAY)
        )
    )
    ranked_df = top_per_group(
        scored_df, ["hour"], [desc("score"), desc("users"), "tag"], limit
    )
    return ranked_df.select(
        period_start("hour", HOUR).alias("hour_start"),
        "place",
        "tag",
        "users",
        "prior",
        "score",
    )
