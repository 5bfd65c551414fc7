"""The batch job: computes reports over the two window tables and persists two of them."""

from dataclasses import dataclass
from typing import TextIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from feedtide.jobs.display import show
from feedtide.operators import reports
from feedtide.storage.scratch import materialize
from feedtide.storage.warehouse import Warehouse, replace_table

USER_ACTIVITY_TABLE = "batch_user_activity"
DAILY_STATS_TABLE = "batch_daily_stats"


@dataclass(frozen=True)
class BatchReport:
    """The five reports from one run. ``user_activity`` and ``daily_stats`` are the persisted tables."""

    overall: DataFrame
    user_activity: DataFrame
    daily_stats: DataFrame
    windows_per_day: DataFrame
    longest_windows: DataFrame

    def show(self, out: TextIO) -> None:
        """Print the first rows of each report."""
        show("Overall", self.overall, out)
        show(
            "Most active users",
            self.user_activity.orderBy(desc("toot_count"), "username"),
            out,
        )
        show(
            "Windows per day and language",
            self.daily_stats.orderBy("date", desc("total_toots"), "lang"),
            out,
        )
        show("Windows per day", self.windows_per_day.orderBy("date"), out)
        show("Longest mean lengths", self.longest_windows.orderBy("place"), out)


def run_batch_report(
    counts: DataFrame, lengths: DataFrame, warehouse: Warehouse
) -> BatchReport:
    """Compute all reports and overwrite ``batch_user_activity`` and ``batch_daily_stats``.

    Each input is aggregated once, by day or by user. All reports except ``longest_windows`` reuse those aggregates.
    """
    user_totals = materialize(reports.user_totals(lengths), "user-totals")
    daily_stats = store_daily_stats(counts, warehouse)
    return BatchReport(
        overall=reports.overall_figures(user_totals, daily_stats),
        user_activity=store_active_users(user_totals, warehouse),
        daily_stats=daily_stats,
        windows_per_day=reports.windows_per_day(daily_stats),
        longest_windows=reports.longest_windows(lengths),
    )


def store_active_users(user_totals: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``batch_user_activity`` with the active users in ``user_totals``, and return it."""
    return replace_table(
        warehouse, USER_ACTIVITY_TABLE, reports.active_users(user_totals)
    )


def store_daily_stats(counts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``batch_daily_stats`` from the count table, and return it."""
    return replace_table(warehouse, DAILY_STATS_TABLE, reports.daily_stats(counts))
