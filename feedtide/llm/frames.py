"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    log2,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from feedtide.functions.columns import as_column, pushdown_barrier
from feedtide.storage.scratch import Saved

BROADCAST_ROWS = 1 << 19
_BINS_PER_DOUBLING = 16
_TEXT_BYTES_PER_SLICE = 8 << 20


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(as_column(text), lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate ``struct_col`` once and add its fields as columns, overwriting any with the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, pushdown_barrier(struct_col))
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def map_texts(
    text: Column | str,
    func_factory: Callable[[], Callable[[bytes], Any]],
    result_type: str,
) -> Column:
    """Apply a Python function to the UTF-8 bytes of each text, treating null as empty.

    ``func_factory`` is called once per task to create the function.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            yield pa.array([func(text.as_py()) for text in texts], arrow_type)

    return arrow_udf(map_batches, spark_type)(or_empty(text).cast("binary"))


def iter_bounded_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with a few megabytes of ``text``.

    This limits memory usage, since processing a word takes many times its size in bytes.
    """
    for batch in batches:
        slice_ids = (
            pc.binary_length(batch["text"]).to_numpy().cumsum() // _TEXT_BYTES_PER_SLICE
        )
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


def document_key() -> Column:
    """Build a key that identifies a document even if ``doc_id`` is null or reused. Only duplicate rows share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def broadcast_if_small(saved: Saved) -> DataFrame:
    """Add a broadcast hint if the saved row count is small. Assumes narrow rows of a few numeric values.

    Larger inputs are left to a shuffle join, where skewed partitions can be split.
    """
    return broadcast(saved.rows) if saved.count <= BROADCAST_ROWS else saved.rows


def filter_by_keys(documents: DataFrame, keys: Saved, keep: bool) -> DataFrame:
    """Keep or drop the documents whose :func:`document_key` appears in the ``key`` column of ``keys``."""
    join_key = temp_column_name()
    keys_df = broadcast_if_small(keys).select(col("key").alias(join_key))
    return documents.join(
        keys_df, document_key() == col(join_key), "left_semi" if keep else "left_anti"
    )


def most_frequent(word_counts: DataFrame, limit: int, max_word_bytes: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent words, excluding those longer than ``max_word_bytes``.

    Expects materialized (``word``, ``count``) rows. The frequency threshold comes from a histogram of the counts, so
    no single task has to merge the top-k lists of all partitions.
    """
    candidates = word_counts.where(octet_length("word") <= max_word_bytes)
    bin_index = floor(log2("count") * _BINS_PER_DOUBLING)
    bins = sorted(
        candidates.groupBy(bin_index.alias("band")).count().collect(), reverse=True
    )
    top_bins = [
        row["band"]
        for row, total in zip(bins, accumulate(row["count"] for row in bins))
        if total <= limit
    ]
    return candidates.where(bin_index >= top_bins[-1] if top_bins else lit(False))
