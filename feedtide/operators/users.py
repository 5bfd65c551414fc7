"""User activity and retention metrics. Usernames are matched exactly, and posts without one are excluded.

A single account can heavily skew the feed, so no window partition here holds all of a user's posts:
only their active days or weeks, or the distinct timestamps within one minute.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from feedtide.functions.columns import sum_or_zero
from feedtide.functions.times import SECOND, epoch_micros, from_epoch_micros
from feedtide.operators.posts import (
    filter_dated_posts,
    deduplicate_posts,
    filter_authored_posts,
)


def build_user_profiles(posts: DataFrame) -> DataFrame:
    """Return each user's post count, active days, first and last post time, mean length, main language and favourites."""
    deduped_posts = deduplicate_posts(
        filter_authored_posts(posts),
        "username",
        "lang",
        "created_at",
        "favourites",
        length("content").alias("length"),
    )
    language_stats = deduped_posts.groupBy("username", "lang").agg(
        count("*").alias("posts"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.sum("length").alias("length_sum"),
        count("length").alias("length_count"),
        F.sum("favourites").alias("favourites"),
    )
    active_days = (
        filter_dated_posts(filter_authored_posts(posts))
        .select("username", "date")
        .distinct()
    )
    language_sort_key = when(col("lang").isNotNull(), struct(-col("posts"), "lang"))
    return (
        language_stats.unionByName(active_days, allowMissingColumns=True)
        .groupBy("username")
        .agg(
            F.sum("posts").alias("posts"),
            count("date").alias("active_days"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            try_divide(F.sum("length_sum"), F.sum("length_count")).alias("mean_len"),
            F.min(language_sort_key)["lang"].alias("main_lang"),
            sum_or_zero("favourites").alias("favourites"),
        )
    )


def count_daily_active_users(posts: DataFrame) -> DataFrame:
    """Return exact counts of daily active, rolling seven-day active and new users for each date with a post.

    Each active day is forward-filled until the user's next one, for at most seven days. This gives one row per
    user and date, which turns the rolling distinct count into a plain sum.
    """
    user_window = Window.partitionBy("username").orderBy("date")
    days_covered = least(datediff(lead("date").over(user_window), "date"), lit(7))
    activity_intervals = (
        filter_dated_posts(filter_authored_posts(posts))
        .select("username", "date")
        .distinct()
        .select(
            "date",
            days_covered.alias("days"),
            lag("date").over(user_window).isNull().alias("is_first"),
        )
    )
    is_active_day = col("days_after") == 0
    return (
        activity_intervals.withColumn(
            "days_after", explode(sequence(lit(0), col("days") - 1))
        )
        .groupBy(date_add("date", col("days_after")).alias("date"))
        .agg(
            count_if(is_active_day).alias("day_users"),
            count("*").alias("week_users"),
            count_if(is_active_day & col("is_first")).alias("new_users"),
        )
        .filter(col("day_users") > 0)
    )


def compute_weekly_retention(posts: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of a user's first post. Weeks start on Monday."""
    active_weeks = (
        filter_dated_posts(filter_authored_posts(posts))
        .select("username", trunc("date", "week").alias("week"))
        .distinct()
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("username"))
        )
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("users"))
        .withColumn(
            "cohort_users", F.max("users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("users") / col("cohort_users"))
    )


def find_flooding_users(
    posts: DataFrame, min_posts: int = 10, window_seconds: int = 60
) -> DataFrame:
    """Return users with at least ``min_posts`` in a sliding window, with their peak count and its earliest start."""
    post_times = deduplicate_posts(
        filter_dated_posts(filter_authored_posts(posts)),
        "username",
        epoch_micros("created_at").alias("micros"),
    )
    peak_span = F.min(struct((-col("span_posts")).alias("negated"), "span_start"))
    return (
        _count_posts_in_sliding_windows(post_times, window_seconds * SECOND)
        .groupBy("username")
        .agg(
            F.max("span_posts").alias("peak_posts"),
            from_epoch_micros(peak_span["span_start"]).alias("peak_start"),
            F.sum("starting").alias("posts"),
        )
        .filter(col("peak_posts") >= min_posts)
    )


def _count_posts_in_sliding_windows(
    post_times: DataFrame, window_micros: int
) -> DataFrame:
    """Count a user's posts in ``[t, t + window_micros)`` for each timestamp ``t`` at which they posted.

    Timestamps are bucketed into slots of that length, and each slot is aligned with the previous one by offset.
    A window covers the rest of its own slot plus the next slot up to the same offset.
    """
    offset = pmod("micros", lit(window_micros))
    offset_counts = (
        post_times.withColumn("shift", explode(lit([0, window_micros])))
        .groupBy(
            "username",
            (col("micros") - offset - col("shift")).alias("slot"),
            offset.alias("offset"),
        )
        .agg(
            count_if(col("shift") == 0).alias("starting"),
            count_if(col("shift") > 0).alias("following"),
        )
    )
    slot_window = Window.partitionBy("username", "slot").orderBy("offset")
    full_slot_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = slot_window.rowsBetween(Window.unboundedPreceding, -1)
    net_change = coalesce(
        F.sum(col("following") - col("starting")).over(preceding_window), lit(0)
    )
    return offset_counts.select(
        "username",
        "starting",
        (col("slot") + col("offset")).alias("span_start"),
        (F.sum("starting").over(full_slot_window) + net_change).alias("span_posts"),
    ).filter(col("starting") > 0)
