"""Sentiment model jobs: training on labelled data, tuning, retraining and scoring."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, upper, when

from feedtide.functions.times import parse_tweet_date
from feedtide.jobs.display import show, show_all
from feedtide.ml import scoring, tweets
from feedtide.ml.evaluation import classification_metrics
from feedtide.ml.selection import L2_STRENGTHS, cross_validate
from feedtide.ml.sentiment import ModelStore, SentimentModel, Trainer
from feedtide.sources.labelled_csv import (
    filter_rejected_lines,
    filter_valid_lines,
    parse_lines,
    read_lines,
)
from feedtide.sources.literals import create_arrow_dataframe
from feedtide.storage.scratch import materialize, save
from feedtide.storage.warehouse import Warehouse, replace_table

REJECTED_LINES = "rejected_lines"
TRAINING_SAMPLE = "training_sample"
PREDICTIONS_TABLE = "sentiment_predictions"
POST_SENTIMENTS = "post_sentiments"

_COMPARISON_SCHEMA = (
    "model string, trained long, tested long, accuracy double, serving boolean"
)


@dataclass(frozen=True)
class SentimentReport:
    """The results of a training run: metrics, predictions for the cleaned lines, and the scored sentences."""

    figures: dict[str, int | float | None]
    predictions: DataFrame
    sentences: DataFrame

    def show(self, out: TextIO) -> None:
        """Print the metrics, a preview of the held-out predictions and each sentence's predicted sentiment."""
        for name, value in self.figures.items():
            print(f"{name}: {value}", file=out)
        show(
            "Held-out predictions",
            self.predictions.filter("held_out").drop("held_out"),
            out,
        )
        show_predictions(self.sentences, out)


def load_labelled_csv(
    spark: SparkSession, csv_path: str, warehouse: Warehouse
) -> DataFrame:
    """Parse labelled CSV files once and return the valid lines. Overwrite ``rejected_lines`` with the invalid ones."""
    parsed = parse_lines(read_lines(spark, csv_path))
    rejected_raw_line = when(col("problem").isNotNull(), col("raw_line"))
    materialized = materialize(
        parsed.withColumn("raw_line", rejected_raw_line), "delivery"
    )
    warehouse.table(REJECTED_LINES).overwrite(filter_rejected_lines(materialized))
    return filter_valid_lines(materialized)


def run_sentiment_job(
    csv_path: str,
    sentences: DataFrame,
    trainer: Trainer,
    model_store: ModelStore,
    warehouse: Warehouse,
    seed: int = tweets.SEED,
    quick: bool = False,
) -> SentimentReport:
    """Train on 80% of a labelled dataset, evaluate on the rest, and save the model and its ``sentences`` predictions.

    With ``quick``, a capped sample is used instead of the full dataset. Lines have no unique id, so one is
    derived from their content; the train/test split is therefore independent of how the files are partitioned.
    """
    labelled = load_labelled_csv(sentences.sparkSession, csv_path, warehouse)
    label_counts = {
        row["label"]: row["count"]
        for row in tweets.compute_class_balance(labelled).take(2)
    }

    with_ids = tweets.with_content_ids(
        tweets.label_and_clean_tweets(labelled).select("ids", "text_clean", "label")
    )
    cleaned = save(tweets.with_split(with_ids, "row_id", seed=seed), "cleaned-lines")
    dataset = (
        store_training_sample(cleaned.rows, warehouse, seed) if quick else cleaned.rows
    )
    texts = dataset.select(
        "ids", "text_clean", "label", (col("split") == tweets.TEST).alias("held_out")
    )

    model = trainer.fit(texts.filter(~col("held_out")))
    test_metrics = classification_metrics(model.score(texts.filter("held_out"))).first()
    model_store.save(model)
    run_metrics = {
        "loaded": sum(label_counts.values()),
        "negative": label_counts.get(0, 0),
        "positive": label_counts.get(1, 0),
        "cleaned": cleaned.count,
        "trained": model.trained_on,
        "held_out": test_metrics["tested"],
        "accuracy": test_metrics["accuracy"],
        "f1": test_metrics["f1"],
    }
    return SentimentReport(
        run_metrics,
        model.score(texts),
        store_sentence_sentiments(sentences, model, warehouse),
    )


def store_training_sample(
    texts: DataFrame, warehouse: Warehouse, seed: int = tweets.SEED
) -> DataFrame:
    """Overwrite ``training_sample`` with a capped sample of ``texts``, and return it. Requires a ``row_id`` column."""
    return replace_table(
        warehouse, TRAINING_SAMPLE, tweets.sample_with_cap(texts, "row_id", seed=seed)
    )


def store_sentence_sentiments(
    sentences: DataFrame, model: SentimentModel, warehouse: Warehouse
) -> DataFrame:
    """Score sentences, overwrite ``sentiment_predictions`` with the predicted labels, and return the full scores."""
    scored = scoring.score_raw_sentences(sentences, model)
    warehouse.table(PREDICTIONS_TABLE).overwrite(
        scored.select("tweet_text", "sentiment_label", "sentiment")
    )
    return scored


def show_predictions(scored_sentences: DataFrame, out: TextIO) -> None:
    """Print scored sentences with their predicted label, POSITIVE or NEGATIVE."""
    predictions = scored_sentences.orderBy("sentence_id").select(
        "tweet_text", "probability", upper("sentiment").alias("sentiment")
    )
    show_all("Sentences", predictions, out)


def store_post_sentiments(
    posts: DataFrame, model_store: ModelStore, warehouse: Warehouse
) -> DataFrame:
    """Overwrite ``post_sentiments`` with the serving model's predictions for the English posts, and return it."""
    return replace_table(
        warehouse, POST_SENTIMENTS, scoring.post_sentiments(posts, model_store.load())
    )


def tune_model(
    labelled: DataFrame,
    trainer: Trainer,
    model_store: ModelStore,
    strengths: Sequence[float] = L2_STRENGTHS,
) -> DataFrame:
    """Cross-validate L2 strengths on labelled tweets, refit the best model on the full dataset and save it."""
    texts = tweets.select_cleaned_rows(labelled)
    cv_result = cross_validate(texts, "row_id", trainer, strengths)
    model_store.save(trainer.fit(texts, cv_result.strength))
    return cv_result.results


def refresh_model(
    historical_tweets: DataFrame,
    new_tweets: DataFrame,
    test_from: date,
    trainer: Trainer,
    model_store: ModelStore,
) -> DataFrame:
    """Train a candidate on historical and new tweets, and promote it if it is at least as accurate as the current model.

    Both models are evaluated on the new tweets dated on or after ``test_from``, which are held out from
    the candidate's training data. If the test set is empty, the current model is kept.
    """
    tweet_date = parse_tweet_date("tweet_date").cast("date")
    is_test = coalesce(tweet_date >= lit(test_from), lit(False))
    new_texts = materialize(
        tweets.label_and_clean_tweets(new_tweets).select(
            "text_clean", "label", is_test.alias("is_test")
        ),
        "new-texts",
    )
    historical_texts = tweets.label_and_clean_tweets(historical_tweets).select(
        "text_clean", "label"
    )
    current = model_store.load()
    candidate = trainer.fit(
        historical_texts.unionByName(new_texts.filter(~col("is_test")).drop("is_test"))
    )

    current_metrics, candidate_metrics = (
        classification_metrics(model.score(new_texts.filter("is_test"))).first()
        for model in (current, candidate)
    )
    should_promote = (
        candidate_metrics["tested"] > 0
        and candidate_metrics["accuracy"] >= current_metrics["accuracy"]
    )
    if should_promote:
        model_store.save(candidate)
    rows = [
        (
            "current",
            current.trained_on,
            current_metrics["tested"],
            current_metrics["accuracy"],
            not should_promote,
        ),
        (
            "candidate",
            candidate.trained_on,
            candidate_metrics["tested"],
            candidate_metrics["accuracy"],
            should_promote,
        ),
    ]
    return create_arrow_dataframe(
        historical_tweets.sparkSession, rows, _COMPARISON_SCHEMA
    )
