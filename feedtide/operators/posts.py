"""Deduplication of the post archive, and reports on post content and links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
)

from feedtide.functions.columns import pushdown_barrier, or_unknown
from feedtide.functions.text import clean_text, linked_hosts, strip_markup
from feedtide.operators.messages import ENGLISH
from feedtide.operators.ranking import top_per_group


def deduplicate_posts(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``post_id`` and ``columns``, and drop duplicate rows.

    Rows with the same id are exact duplicates, so the projection can run first. This shuffles only the selected
    columns instead of the full content, and duplicates within a task are removed before the shuffle.
    """
    return posts.select("post_id", *columns).distinct()


def filter_dated_posts(posts: DataFrame) -> DataFrame:
    """Keep posts with a non-null ``created_at`` and add their UTC ``date``."""
    return posts.filter(col("created_at").isNotNull()).withColumn(
        "date", col("created_at").cast("date")
    )


def filter_authored_posts(posts: DataFrame) -> DataFrame:
    """Keep posts with a non-null ``username``."""
    return posts.filter(col("username").isNotNull())


def clean_english_texts(posts: DataFrame) -> DataFrame:
    """Keep English posts or messages and add ``text_clean``, dropping rows that are empty after cleaning."""
    return (
        posts.filter(col("lang") == ENGLISH)
        .withColumn("text_clean", pushdown_barrier(clean_text(strip_markup("content"))))
        .filter(col("text_clean") != "")
    )


def get_most_engaging_per_day(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top posts by favourites plus reblogs per date and language, breaking ties by lowest id."""
    engagement = coalesce("favourites", lit(0)) + coalesce("reblogs", lit(0))
    candidates = deduplicate_posts(
        filter_dated_posts(posts),
        "date",
        or_unknown("lang").alias("lang"),
        "username",
        engagement.alias("engagement"),
    )
    ranked = top_per_group(
        candidates, ["date", "lang"], [desc("engagement"), "post_id"], limit
    )
    return ranked.select("date", "lang", "place", "post_id", "username", "engagement")


def aggregate_linked_hosts(posts: DataFrame) -> DataFrame:
    """Return the post count, distinct user count, and first and last post time for each linked host."""
    links = deduplicate_posts(
        posts, "username", "created_at", explode(linked_hosts("content")).alias("host")
    )
    return links.groupBy("host").agg(
        count("*").alias("posts"),
        count_distinct("username").alias("users"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
