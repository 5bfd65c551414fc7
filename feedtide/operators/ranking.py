"""Ranking and window operations that avoid moving a whole group or table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, row_number, shiftright

_BLOCK_BITS = 16


def top_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    place: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based rank in the column named by ``place``.

    For limits up to 1,000, Spark applies the group limit before the shuffle, so skewed groups are safe.
    """
    ranked = df.withColumn(
        place, row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    )
    return ranked.filter(col(place) <= limit)


def top_overall(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based rank in ``place``. Each task emits only its local top rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("place", row_number().over(Window.orderBy(*order_by)))
    )


def with_following_min(
    df: DataFrame, minute_column: str, value: str, result: str
) -> DataFrame:
    """Add a ``result`` column with the minimum ``value`` over all later minutes, or null if there is none.

    ``minute_column`` holds a minute number, and each minute must have only a few rows. Minutes are partitioned
    into blocks of about 45 days, and the unpartitioned window across blocks reads only one row per block.
    """
    with_block = df.withColumn("_block", shiftright(minute_column, _BLOCK_BITS))
    later_blocks_window = Window.orderBy(desc("_block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_block_mins = (
        with_block.groupBy("_block")
        .agg(F.min(value).alias("_least"))
        .select("_block", F.min("_least").over(later_blocks_window).alias("_beyond"))
    )
    in_block_window = (
        Window.partitionBy("_block")
        .orderBy(desc(minute_column))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    following_min = least(F.min(value).over(in_block_window), col("_beyond"))
    return with_block.join(later_block_mins, "_block").select(
        *df.columns, following_min.alias(result)
    )
