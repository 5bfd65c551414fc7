"""Seasonal forecast of the feed's hourly volume, backtested on the most recent week of data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, median, pmod, weekday

from feedtide.functions.times import HOUR, period_number, period_start
from feedtide.operators.volume import HOURS_PER_DAY, HOURS_PER_WEEK
from feedtide.storage.scratch import Saved, save

_SATURDAY = 5


def backtest_last_week(counts: DataFrame) -> DataFrame:
    """Return ``actual`` and ``forecast`` post counts for the last 168 hours, training only on earlier hours.

    The forecast averages two statistics for each hour of the day: the mean, which is stable even with little
    history, and the median for the same day type (weekday or weekend), which is robust to spikes and outages.
    Missing hours count as 0. The result is empty if there is less than a week of training data.
    """
    hourly_counts = save(
        counts.groupBy(period_number("window_start", HOUR).alias("hour")).agg(
            F.sum("toots").alias("actual")
        ),
        "hourly-volume",
        first=F.min("hour"),
        last=F.max("hour"),
    )
    start_hour, end_hour = (
        (hourly_counts.figures["first"], hourly_counts.figures["last"] + 1)
        if hourly_counts.count
        else (0, 0)
    )
    hourly_df = _fill_missing_hours(
        hourly_counts,
        start_hour,
        end_hour if end_hour - start_hour >= 2 * HOURS_PER_WEEK else start_hour,
    )
    is_held_out = col("hour") >= end_hour - HOURS_PER_WEEK

    train_df = hourly_df.filter(~is_held_out)
    means_df = train_df.groupBy("hour_of_day").agg(avg("actual").alias("mean"))
    medians_df = train_df.groupBy("hour_of_day", "is_weekend").agg(
        median("actual").alias("median")
    )
    return (
        hourly_df.filter(is_held_out)
        .join(means_df, "hour_of_day")
        .join(medians_df, ["hour_of_day", "is_weekend"])
        .select(
            "hour_start",
            "actual",
            ((col("mean") + col("median")) / 2).alias("forecast"),
        )
        .withColumn("forecast", greatest("forecast", lit(0.0)))
    )


def _fill_missing_hours(
    hourly_counts: Saved, start_hour: int, end_hour: int
) -> DataFrame:
    hour_timestamp = period_start("hour", HOUR)
    return (
        hourly_counts.rows.sparkSession.range(start_hour, end_hour)
        .toDF("hour")
        .join(hourly_counts.rows, "hour", "left")
        .fillna({"actual": 0})
        .withColumns(
            {
                "hour_start": hour_timestamp,
                "hour_of_day": pmod("hour", lit(HOURS_PER_DAY)),
                "is_weekend": weekday(hour_timestamp.cast("date")) >= _SATURDAY,
            }
        )
    )
