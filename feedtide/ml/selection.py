"""Cross-validation for tuning the sentiment model's L2 regularisation strength."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import fsum

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, pmod

from feedtide.ml.features import training_features
from feedtide.ml.sentiment import Trainer
from feedtide.session import run_concurrently
from feedtide.sources.literals import create_arrow_dataframe
from feedtide.storage.scratch import cached

L2_STRENGTHS = (0.01, 0.1, 1.0)
NUM_FOLDS = 3

_RESULT_SCHEMA = "candidate int, fold int, strength double, tested long, accuracy double, chosen boolean"


@dataclass(frozen=True)
class CrossValidationResult:
    """The best L2 strength, and one result row per strength and fold."""

    strength: float
    results: DataFrame


@dataclass(frozen=True)
class _FoldResult:
    """A fold's validation row count and its accuracy for each L2 strength."""

    tested: int
    accuracy: dict[float, float | None]


def cross_validate(
    texts: DataFrame,
    key: str,
    trainer: Trainer,
    strengths: Sequence[float] = L2_STRENGTHS,
    num_folds: int = NUM_FOLDS,
) -> CrossValidationResult:
    """Select the L2 strength with the best mean accuracy across folds, preferring stronger regularisation on ties.

    A row's fold is its integer ``key`` modulo ``num_folds``, so every row is held out exactly once. Texts are
    tokenized once. Each fold's vocabulary and IDF are fitted on the other folds and reused for all strengths.
    """
    folds_df = trainer.tokenize(texts).select(
        "label", "filtered_words", pmod(key, lit(num_folds)).alias("fold")
    )
    with cached(folds_df):
        fold_results = run_concurrently(
            texts.sparkSession,
            lambda fold: _evaluate_fold(folds_df, fold, trainer, strengths),
            range(num_folds),
        )

    best_strength = max(
        strengths,
        key=lambda strength: (
            fsum(result.accuracy[strength] or 0 for result in fold_results),
            strength,
        ),
    )
    rows = [
        (
            candidate,
            fold,
            strength,
            result.tested,
            result.accuracy[strength],
            strength == best_strength,
        )
        for candidate, strength in enumerate(strengths, start=1)
        for fold, result in enumerate(fold_results)
    ]
    return CrossValidationResult(
        best_strength, create_arrow_dataframe(texts.sparkSession, rows, _RESULT_SCHEMA)
    )


def _evaluate_fold(
    folds_df: DataFrame, fold: int, trainer: Trainer, strengths: Sequence[float]
) -> _FoldResult:
    with training_features(
        folds_df.filter(col("fold") != fold), trainer.vocabulary_size
    ) as (tfidf, features_df):
        models = [
            trainer.regression(features_df, tfidf.vocabulary.texts, strength)
            for strength in strengths
        ]

    validation_df = tfidf.labelled_features(folds_df.filter(col("fold") == fold))
    correct_cols = [f"correct_{index}" for index in range(len(strengths))]
    is_correct = (col("prediction") == col("label")).cast("int")
    for model, correct_col in zip(models, correct_cols, strict=True):
        validation_df = model.transform(validation_df).select(
            *validation_df.columns, is_correct.alias(correct_col)
        )
    num_rows, *accuracies = validation_df.agg(
        count("*"), *map(avg, correct_cols)
    ).first()
    return _FoldResult(num_rows, dict(zip(strengths, accuracies, strict=True)))
