"""Multinomial naive Bayes baseline for the sentiment model, computed from vocabulary counts alone."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, exp, explode_outer, lit, log

from feedtide.ml.features import Vocabulary


def posteriors(
    tokenized_df: DataFrame, vocabulary: Vocabulary, *keys: str
) -> DataFrame:
    """Return the posterior ``probability`` of label 1 per text. The ``keys`` columns must uniquely identify a text.

    Priors and term likelihoods use Laplace (add-one) smoothing. Out-of-vocabulary terms are ignored.
    """
    negative_count = vocabulary.texts - vocabulary.positive_texts
    prior_log_odds = math.log((vocabulary.positive_texts + 1) / (negative_count + 1))
    log_odds = prior_log_odds + coalesce(F.sum("evidence"), lit(0.0))
    return (
        tokenized_df.select(*keys, explode_outer("filtered_words").alias("term"))
        .join(broadcast(_term_log_odds(vocabulary)), "term", "left")
        .groupBy(*keys)
        .agg((1 / (1 + exp(-log_odds))).alias("probability"))
    )


def _term_log_odds(vocabulary: Vocabulary) -> DataFrame:
    """Return each term's contribution to the log odds per occurrence."""
    positive_count = col("positive_occurrences")
    negative_count = col("occurrences") - positive_count
    positive_total, negative_total = vocabulary.terms.agg(
        F.sum(positive_count + 1), F.sum(negative_count + 1)
    ).first()
    log_ratio = log((positive_count + 1) / lit(positive_total)) - log(
        (negative_count + 1) / lit(negative_total)
    )
    return vocabulary.terms.select("term", log_ratio.alias("evidence"))
