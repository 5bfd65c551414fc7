"""Skew-aware joins between rows and their group-level statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

MAX_HOT_KEYS = 256
MAX_SALTS = 256
ROWS_PER_SALT = 10_000
# A single task can join this many rows in less time than it takes to detect hot keys.
SKEW_THRESHOLD_ROWS = 100_000


def salted_join_group_stats(
    df: DataFrame,
    stats_df: DataFrame,
    join_key: str,
    size: str,
    spread_by: str,
    largest: int | None = None,
) -> DataFrame:
    """Inner-join ``df`` with ``stats_df``, which has one row per ``join_key``, salting hot keys to reduce skew.

    Adaptive query execution cannot split a skewed join when one side has just been aggregated by the join key.
    The ``MAX_HOT_KEYS`` largest groups by the ``size`` column are therefore salted: their rows are distributed
    by a hash of ``spread_by`` and their statistics are replicated for each salt. Only the bounded list of hot
    keys is broadcast, and every other group holds less than 1 / ``MAX_HOT_KEYS`` of the total size.

    ``largest`` is an optional upper bound on group size. Salting is skipped if it is at most ``SKEW_THRESHOLD_ROWS``.
    """
    if largest is not None and largest <= SKEW_THRESHOLD_ROWS:
        return df.join(stats_df, join_key)
    salts_per_hot_key = least(ceil(col(size) / ROWS_PER_SALT), lit(MAX_SALTS))
    hot_keys_df = broadcast(
        stats_df.filter(col(size) > ROWS_PER_SALT)
        .orderBy(desc(size), join_key)
        .limit(MAX_HOT_KEYS)
        .select(join_key, salts_per_hot_key.alias("_shares"))
    )
    num_salts = coalesce("_shares", lit(1))
    salted_df = df.join(hot_keys_df, join_key, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), num_salts)
    )
    replicated_stats_df = stats_df.join(hot_keys_df, join_key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_shares")
        .join(replicated_stats_df.drop("_shares"), [join_key, "_salt"])
        .drop("_salt")
    )
