"""Evaluation metrics for binary predictions (``label``, ``probability``), each computed in a single pass."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    struct,
    try_divide,
)

from feedtide.ml.sentiment import is_positive


def classification_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row of confusion matrix counts, accuracy and support-weighted F1.

    Accuracy and F1 are null for empty input.
    """
    actual = col("label") == 1
    predicted = is_positive()
    counts_df = predictions.agg(
        count("*").alias("tested"),
        count_if(actual).alias("positives"),
        count_if(actual & predicted).alias("tp"),
        count_if(~actual & predicted).alias("fp"),
        count_if(~actual & ~predicted).alias("tn"),
        count_if(actual & ~predicted).alias("fn"),
    )
    negatives = col("tested") - col("positives")
    return counts_df.withColumns(
        {
            "accuracy": try_divide(col("tp") + col("tn"), "tested"),
            "f1": try_divide(
                col("positives") * _f1("tp") + negatives * _f1("tn"), "tested"
            ),
        }
    )


def threshold_curve(
    predictions: DataFrame, thresholds_pct: Iterable[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute precision and recall at each threshold (in percent), predicting positive for probabilities above it."""
    actual = col("label") == 1

    def count_at_threshold(threshold_pct: int) -> Column:
        predicted = col("probability") > threshold_pct / 100
        return struct(
            lit(threshold_pct).alias("threshold_pct"),
            count_if(actual).alias("positives"),
            count_if(predicted).alias("flagged"),
            count_if(predicted & actual).alias("hits"),
        )

    counts_df = predictions.agg(
        array(*map(count_at_threshold, thresholds_pct)).alias("points")
    ).select(inline("points"))
    return counts_df.withColumns(
        {
            "precision": try_divide("hits", "flagged"),
            "recall": try_divide("hits", "positives"),
        }
    )


def calibration(predictions: DataFrame) -> DataFrame:
    """Return the mean predicted probability and observed positive rate for each non-empty 10% probability bin.

    Where ``mean_probability`` matches ``positive_share``, a mean probability estimates the share of positive posts.
    """
    bin_start_pct = least(floor(col("probability") * 10), lit(9)).cast("int") * 10
    return predictions.groupBy(bin_start_pct.alias("from_pct")).agg(
        count("*").alias("tested"),
        avg("probability").alias("mean_probability"),
        avg("label").alias("positive_share"),
    )


def _f1(correct_col: str) -> Column:
    numerator = 2 * col(correct_col)
    return coalesce(try_divide(numerator, numerator + col("fp") + col("fn")), lit(0.0))
