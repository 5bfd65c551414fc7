"""Preparation of training and test datasets from labelled tweets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    least,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from feedtide.functions.columns import pushdown_barrier
from feedtide.functions.text import clean_text

# Values of the ``target`` column in the source data.
NEGATIVE_TARGET, POSITIVE_TARGET = 0, 4

# Defaults for sampling and the train/test split.
SAMPLE_FRACTION = 0.0625
SAMPLE_CAP = 100_000
TEST_FRACTION = 0.2
SEED = 42

TRAIN, TEST = "train", "test"

_HASH_BITS = 53
_DUPLICATE_CHUNK_SIZE = 1 << 16


def compute_class_balance(tweets: DataFrame) -> DataFrame:
    """Count the tweets per label, and how many of them have a target that is neither negative nor positive."""
    is_valid_target = coalesce(
        col("target").isin(NEGATIVE_TARGET, POSITIVE_TARGET), lit(False)
    )
    return tweets.groupBy(_binary_label().alias("label")).agg(
        F.count("*").alias("count"), count_if(~is_valid_target).alias("odd_targets")
    )


def label_and_clean_tweets(tweets: DataFrame) -> DataFrame:
    """Add ``label`` and ``text_clean``, and drop tweets that are empty after cleaning."""
    return (
        tweets.withColumn("label", _binary_label())
        .withColumn("text_clean", pushdown_barrier(clean_text("tweet")))
        .filter(col("text_clean") != "")
    )


def select_cleaned_rows(tweets: DataFrame) -> DataFrame:
    """Return ``row_id``, ``label`` and ``text_clean`` for tweets that already have a row id."""
    return label_and_clean_tweets(tweets).select("row_id", "label", "text_clean")


def with_content_ids(df: DataFrame) -> DataFrame:
    """Add a ``row_id`` hashed from each row's content and its index among its duplicates."""
    last_index = col("count") - 1
    return (
        df.groupBy(df.columns)
        .count()
        .withColumn(
            "first", explode(sequence(lit(0), last_index, lit(_DUPLICATE_CHUNK_SIZE)))
        )
        .withColumn(
            "copy",
            explode(
                sequence(
                    "first", least(col("first") + _DUPLICATE_CHUNK_SIZE - 1, last_index)
                )
            ),
        )
        .select(xxhash64("copy", *df.columns).alias("row_id"), *df.columns)
    )


def sample_with_cap(
    df: DataFrame,
    key: str,
    fraction: float = SAMPLE_FRACTION,
    cap: int = SAMPLE_CAP,
    seed: int = SEED,
) -> DataFrame:
    """Sample each row with probability ``fraction``, keeping at most the ``cap`` rows with the lowest hashes.

    The hash depends only on the seed and the unique column ``key``. A power-of-two histogram of the hashes
    provides a cutoff, so at most about twice ``cap`` rows are sorted regardless of table size.
    """
    row_hash = _uniform_hash("sample", key, seed)
    sample_df = df.filter(row_hash < int(fraction * 2**_HASH_BITS))
    cumulative_count = 0
    for bit_length, count in sorted(
        sample_df.groupBy(length(F.bin(row_hash))).count().take(_HASH_BITS)
    ):
        cumulative_count += count
        if cumulative_count > cap:
            return (
                sample_df.filter(row_hash < 2**bit_length)
                .orderBy(row_hash, key)
                .limit(cap)
            )
    return sample_df


def with_split(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split`` (``train`` or ``test``). Unlike ``randomSplit``, it is independent of order and partitioning."""
    is_test = _uniform_hash("split", key, seed) < int(test_fraction * 2**_HASH_BITS)
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def _binary_label() -> Column:
    """Map ``NEGATIVE_TARGET`` to 0 and any other target, including null, to 1."""
    return when(col("target") == NEGATIVE_TARGET, 0).otherwise(1)


def _uniform_hash(namespace: str, key: str, seed: int) -> Column:
    """Hash ``key`` to a uniformly distributed integer. Hashes in different namespaces are independent."""
    return shiftrightunsigned(
        xxhash64(lit(f"{namespace}:{seed}"), key), 64 - _HASH_BITS
    )
