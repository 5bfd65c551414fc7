"""General-purpose column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    get,
    hll_sketch_agg,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

UNKNOWN = "unknown"


def as_column(column: Column | str) -> Column:
    """Return a ``Column`` from either a column or its name, as Spark's functions accept."""
    return col(column) if isinstance(column, str) else column


def pushdown_barrier(expr: Column) -> Column:
    """Prevent predicate pushdown from duplicating an expensive expression into every downstream filter on it.

    Filters on a generator's output cannot be pushed below it, and this one yields exactly one row per input row.
    Use it at the top level of a ``select`` or ``withColumn``.
    """
    return explode(array(expr))


def with_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return transform(array(value), func)[0]


def value_counts(values: Column | str) -> Column:
    """Return ``(value, count)`` per distinct element of a null-free array by sorting and run-length encoding it."""

    def run_length_encode(sorted_values: Column) -> Column:
        run_starts = transform(
            sorted_values,
            lambda x, i: when(~x.eqNullSafe(get(sorted_values, i - 1)), i),
        )
        return with_value(
            array_compact(run_starts),
            lambda run_starts: encode_runs(sorted_values, run_starts),
        )

    def encode_runs(sorted_values: Column, run_starts: Column) -> Column:
        def encode_run(start: Column, index: Column) -> Column:
            end = coalesce(get(run_starts, index + 1), size(sorted_values))
            return struct(
                get(sorted_values, start).alias("value"),
                (end - start).cast("long").alias("count"),
            )

        return transform(run_starts, encode_run)

    return with_value(sort_array(values), run_length_encode)


def or_unknown(text: Column | str) -> Column:
    """Replace null strings with ``unknown``."""
    return coalesce(as_column(text), lit(UNKNOWN))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def distinct_sketch(text: Column | str, lg_config_k: int) -> Column:
    """Aggregate non-null strings into a HyperLogLog sketch with ``2 ** lg_config_k`` registers.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(xxhash64(text), lg_config_k)
