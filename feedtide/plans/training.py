"""Helpers shared by several plans for loading training data and fitting the sentiment model."""

from pyspark.sql import DataFrame, SparkSession

from feedtide.ml.features import stop_word_list
from feedtide.ml.sentiment import ModelStore, SentimentModel, Trainer
from feedtide.ml.tweets import select_cleaned_rows
from feedtide.plans.workspace import Workspace
from feedtide.sources.dataset import ensure_min_parallelism, read_table
from feedtide.sources.labelled_csv import filter_valid_lines, parse_lines


def load_dataset_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Load the dataset's stop words."""
    return stop_word_list(read_table(spark, data_dir, "stop_words"))


def build_dataset_trainer(spark: SparkSession, data_dir: str) -> Trainer:
    """Build a trainer with default settings and the dataset's stop words."""
    return Trainer(load_dataset_stop_words(spark, data_dir))


def load_training_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled tweets, repartitioning if needed because training makes several passes over them."""
    return ensure_min_parallelism(
        read_table(spark, data_dir, "labelled_tweets").select(
            "row_id", "target", "tweet"
        )
    )


def load_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output of :func:`load_training_tweets` with binary labels and cleaned text."""
    return select_cleaned_rows(load_training_tweets(spark, data_dir))


def load_holdout_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of the labelled CSV, which the model has not been trained on."""
    return filter_valid_lines(parse_lines(read_table(spark, data_dir, "labelled_csv")))


def fit_dataset_model(spark: SparkSession, data_dir: str) -> SentimentModel:
    """Fit a model on all training tweets."""
    return build_dataset_trainer(spark, data_dir).fit(
        load_training_texts(spark, data_dir)
    )


def fit_and_save_model(spark: SparkSession, data_dir: str) -> ModelStore:
    """Save the model from :func:`fit_dataset_model` to a new model store and return the store."""
    model_store = Workspace(spark).models
    model_store.save(fit_dataset_model(spark, data_dir))
    return model_store
