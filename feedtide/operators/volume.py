"""Post volume over time, from stored counts (``window_start``, ``lang``, ``toots``).

Input rows are not deduplicated. Counts are aggregated by hour or day first, so the window functions
process at most one row per language and period.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    weekday,
)

from feedtide import schemas
from feedtide.functions.times import HOUR, period_number, period_start
from feedtide.operators.reports import window_date

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY


def to_history_schema(counts: DataFrame) -> DataFrame:
    """Rename the streaming job's ``count`` to ``toots`` and select the history columns. Fails if any is missing."""
    return counts.withColumnRenamed("count", "toots").select(
        schemas.COUNT_HISTORY.names
    )


def compute_daily_volume(counts: DataFrame) -> DataFrame:
    """Sum posts per date and language, with each language's daily share and rolling seven-day total."""
    daily_counts = counts.groupBy(window_date(), "lang").agg(
        count("*").alias("windows"), F.sum("toots").alias("toots")
    )
    return with_share_and_rolling_total(daily_counts)


def with_share_and_rolling_total(daily_counts: DataFrame) -> DataFrame:
    """Add the daily ``share`` and rolling seven-day total ``toots_7d`` for each ``date`` and ``lang``."""
    seven_day_window = (
        Window.partitionBy("lang").orderBy(unix_date("date")).rangeBetween(-6, 0)
    )
    return daily_counts.withColumns(
        {
            "share": try_divide(
                "toots", F.sum("toots").over(Window.partitionBy("date"))
            ),
            "toots_7d": F.sum("toots").over(seven_day_window),
        }
    )


def detect_spikes(
    counts: DataFrame, min_toots: int = 10, factor: float = 3
) -> DataFrame:
    """Return the hours in which a language's volume exceeds ``factor`` times its mean over the previous 24 hours.

    Missing hours count as 0. The table's first 24 hours have an incomplete baseline and are excluded.
    """
    hour = period_number("window_start", HOUR)
    hourly_counts = counts.groupBy("lang", hour.alias("hour")).agg(
        F.sum("toots").alias("toots")
    )
    first_hour = counts.agg(period_number(F.min("window_start"), HOUR)).scalar()
    baseline_window = (
        Window.partitionBy("lang").orderBy("hour").rangeBetween(-HOURS_PER_DAY, -1)
    )
    return (
        hourly_counts.withColumn(
            "before", coalesce(F.sum("toots").over(baseline_window), lit(0))
        )
        .filter(col("hour") >= first_hour + HOURS_PER_DAY)
        .filter(
            (col("toots") >= min_toots)
            & (col("toots") * HOURS_PER_DAY > factor * col("before"))
        )
        .select(
            "lang",
            period_start("hour", HOUR).alias("hour_start"),
            "toots",
            (col("before") / HOURS_PER_DAY).alias("baseline"),
        )
    )


def build_weekly_heatmap(counts: DataFrame) -> DataFrame:
    """Return each language's post count and share for all 168 hours of the week. Monday is weekday 1."""
    hour_of_week = weekday(col("window_start").cast("date")) * HOURS_PER_DAY + F.hour(
        "window_start"
    )
    counts_by_language = (
        counts.groupBy("lang", hour_of_week.alias("cell"))
        .agg(F.sum("toots").alias("toots"))
        .groupBy("lang")
        .agg(
            map_from_entries(collect_list(struct("cell", "toots"))).alias("cells"),
            F.sum("toots").alias("total"),
        )
    )
    toots = coalesce(try_element_at("cells", "cell"), lit(0))
    return counts_by_language.withColumn(
        "cell", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    ).select(
        "lang",
        (floor(col("cell") / HOURS_PER_DAY) + 1).cast("int").alias("weekday"),
        (col("cell") % HOURS_PER_DAY).alias("hour_of_day"),
        toots.alias("toots"),
        try_divide(toots, "total").alias("share"),
    )
