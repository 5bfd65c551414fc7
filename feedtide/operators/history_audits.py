"""Data quality checks on the stored window tables for outages, lost writes and duplicate writes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from feedtide import schemas
from feedtide.functions.columns import sum_or_zero
from feedtide.functions.times import MINUTE, period_number, period_start
from feedtide.operators.messages import ENGLISH
from feedtide.operators.ranking import with_following_min


def find_gaps(counts_df: DataFrame, min_missing_minutes: int = 15) -> DataFrame:
    """Find gaps in the stored counts and return the one-minute windows immediately before and after each gap."""
    minutes_df = counts_df.select(
        period_number("window_start", MINUTE).alias("minute")
    ).distinct()
    return (
        with_following_min(minutes_df, "minute", value="minute", result="next_minute")
        .select(
            period_start("minute", MINUTE).alias("last_window"),
            period_start("next_minute", MINUTE).alias("next_window"),
            (col("next_minute") - col("minute") - 1).alias("missing_minutes"),
        )
        .filter(col("missing_minutes") >= min_missing_minutes)
    )


def find_mismatches(
    counts_df: DataFrame, lengths_df: DataFrame, lang: str = ENGLISH
) -> DataFrame:
    """Find minutes that appear in only one table or have more users than posts.

    ``lang`` is the language that the length table covers.
    """
    toots_df = counts_df.filter(col("lang") == lang).select("window_start", "toots")
    users_df = lengths_df.select("window_start", "username").distinct()
    minute_stats_df = (
        toots_df.unionByName(users_df, allowMissingColumns=True)
        .groupBy("window_start")
        .agg(
            count("toots").alias("count_rows"),
            sum_or_zero("toots").alias("toots"),
            count("username").alias("users"),
        )
    )
    problem = (
        when(col("count_rows") == 0, "no_counts")
        .when(col("users") == 0, "no_lengths")
        .when(col("users") > col("toots"), "too_few_toots")
    )
    return minute_stats_df.filter(problem.isNotNull()).select(
        "window_start", problem.alias("problem"), "toots", "users"
    )


def deduplicate_lengths(lengths_df: DataFrame) -> DataFrame:
    """Deduplicate the length table, recording each row's occurrence count in ``copies``."""
    return lengths_df.groupBy(schemas.LENGTH_WINDOW.names).agg(
        count("*").alias("copies")
    )
