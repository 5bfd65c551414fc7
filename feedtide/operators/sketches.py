"""Approximate aggregations using bounded-size sketches that are built per task and then merged."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
)

from feedtide.functions.columns import distinct_sketch, or_unknown
from feedtide.operators.posts import (
    filter_dated_posts,
    deduplicate_posts,
    filter_authored_posts,
)

# 2^14 registers: about 8 kB per sketch and a standard error of 0.8%.
USER_SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# Tracking this many terms keeps a count's error below 0.03% of all occurrences.
TRACKED_TERMS = 10_000
TERM_ERROR = 0.0003
_MERGE_BUCKETS = 256


def daily_user_summaries(posts: DataFrame) -> DataFrame:
    """Return the exact post count and a HyperLogLog sketch of authors per date and language."""
    deduped_posts = deduplicate_posts(
        filter_dated_posts(filter_authored_posts(posts)),
        "date",
        or_unknown("lang").alias("lang"),
        "username",
    )
    return deduped_posts.groupBy("date", "lang").agg(
        count("*").alias("posts"),
        distinct_sketch("username", USER_SKETCH_BITS).alias("sketch"),
    )


def estimate_active_users(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into post counts and estimated users per language by day, week and month."""
    periods = create_map(
        lit("day"),
        col("date"),
        lit("week"),
        trunc("date", "week"),
        lit("month"),
        trunc("date", "month"),
    )
    return (
        daily_sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "lang")
        .agg(
            F.sum("posts").alias("posts"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("users"),
        )
    )


def estimate_length_percentiles(posts: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the exact maximum of post length per language."""
    lengths = deduplicate_posts(
        posts.filter(col("content").isNotNull()),
        or_unknown("lang").alias("lang"),
        length("content").alias("length"),
    )
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "length", [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    return lengths.groupBy("lang").agg(
        count("*").alias("posts"),
        *(
            estimates[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
        F.max("length").alias("max_len"),
    )


def estimate_frequent_terms(
    occurrences: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return the ``term`` values in at least ``min_share`` of all rows, with estimated counts and the row total.

    There are no false negatives, but terms less than twice ``TERM_ERROR`` below ``min_share`` may be included.
    Per-task sketches are merged in two stages, so that no single task receives them all.
    """
    if min_share <= 2 * TERM_ERROR:
        raise ValueError(
            f"min_share must exceed {2 * TERM_ERROR}, twice the error of the sketch"
        )
    threshold = min_share - TERM_ERROR
    bucket_sketches = occurrences.groupBy(
        (spark_partition_id() % _MERGE_BUCKETS).alias("lane")
    ).agg(
        expr(f"approx_top_k_accumulate(term, {TRACKED_TERMS})").alias("sketch"),
        count("*").alias("total"),
    )
    # Group by a constant so that empty input yields no rows; an ungrouped sketch merge would fail on it.
    merged = bucket_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {TRACKED_TERMS})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    max_candidates = math.ceil(1 / (threshold - TERM_ERROR))
    top_terms = expr(
        f"approx_top_k_estimate(sketch, {min(max_candidates, TRACKED_TERMS)})"
    )
    return merged.select(inline(top_terms).alias("term", "estimate"), "total").filter(
        col("estimate") >= threshold * col("total")
    )
