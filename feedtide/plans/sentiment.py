"""Sentiment model plans: tweet preprocessing, training, evaluation and scoring."""

import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedtide.jobs import sentiment as jobs
from feedtide.ml import evaluation, features, naive_bayes, scoring, tweets
from feedtide.plans.training import (
    build_dataset_trainer,
    fit_dataset_model,
    load_holdout_tweets,
    load_training_tweets,
    fit_and_save_model,
    load_training_texts,
)
from feedtide.plans.workspace import Workspace
from feedtide.sources.dataset import read_table
from feedtide.sources.literals import create_sentences_df


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance of the training tweets."""
    return tweets.compute_class_balance(read_table(spark, data_dir, "labelled_tweets"))


def clean_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binarize the training tweets' labels and strip links, mentions and non-letter characters."""
    return tweets.select_cleaned_rows(read_table(spark, data_dir, "labelled_tweets"))


def sample_training_rows(
    spark: SparkSession, data_dir: str, seed: int = tweets.SEED
) -> DataFrame:
    """Store and return a 1/16 random sample of cleaned tweets, capped at 100,000 rows, for quick training runs."""
    return jobs.store_training_sample(
        clean_tweets(spark, data_dir), Workspace(spark).warehouse, seed
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of the cleaned tweets."""
    return tweets.with_split(clean_tweets(spark, data_dir), "row_id").select(
        "row_id", "label", "split"
    )


def tokenize_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned tweet's lowercase tokens, before and after stop word removal."""
    tokenized = build_dataset_trainer(spark, data_dir).tokenize(
        clean_tweets(spark, data_dir)
    )
    return tokenized.select("row_id", "words", "filtered_words")


def vocabulary_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's 10,000-term vocabulary with counts and inverse document frequencies."""
    vocabulary = build_dataset_trainer(spark, data_dir).vocabulary(
        load_training_texts(spark, data_dir)
    )
    return vocabulary.terms.select(
        "term", "term_index", "occurrences", "doc_freq", "idf"
    )


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned tweet's sparse TF-IDF features, one row per term."""
    tokenized = build_dataset_trainer(spark, data_dir).tokenize(
        load_training_texts(spark, data_dir)
    )
    return features.tfidf(tokenized, features.Vocabulary.learn(tokenized), "row_id")


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on all training tweets, save it, and score the tweets with the reloaded model."""
    return (
        fit_and_save_model(spark, data_dir)
        .load()
        .score(load_training_texts(spark, data_dir))
        .drop("text_clean")
    )


def evaluate_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy and weighted F1 on the holdout set."""
    return evaluation.classification_metrics(_score_holdout_tweets(spark, data_dir))


def sentiment_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall on the holdout set at thresholds from 5% to 95%."""
    return evaluation.threshold_curve(_score_holdout_tweets(spark, data_dir))


def sentiment_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's calibration on the holdout set using ten probability bins."""
    return evaluation.calibration(_score_holdout_tweets(spark, data_dir))


def sentiment_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's learned weight and its frequency in positive and negative tweets."""
    model, vocabulary = build_dataset_trainer(spark, data_dir).fit_with_vocabulary(
        load_training_texts(spark, data_dir)
    )
    return model.explain(vocabulary)


def sentiment_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate three L2 strengths on three folds, then refit the best model on all tweets and save it."""
    return jobs.tune_model(
        load_training_tweets(spark, data_dir),
        build_dataset_trainer(spark, data_dir),
        Workspace(spark).models,
    )


def sentiment_model_refresh(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 7, 22)
) -> DataFrame:
    """Retrain with the newer CSV tweets and replace the saved model unless it scores better on the latest tweets."""
    return jobs.refresh_model(
        load_training_tweets(spark, data_dir),
        load_holdout_tweets(spark, data_dir),
        test_from,
        build_dataset_trainer(spark, data_dir),
        fit_and_save_model(spark, data_dir),
    )


def naive_bayes_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Naive Bayes probabilities on the holdout set as a baseline for the model."""
    trainer = build_dataset_trainer(spark, data_dir)
    tokenized_holdout = trainer.tokenize(
        tweets.label_and_clean_tweets(load_holdout_tweets(spark, data_dir))
    )
    vocabulary = trainer.vocabulary(load_training_texts(spark, data_dir))
    return naive_bayes.posteriors(tokenized_holdout, vocabulary, "line_id", "label")


def score_sentences(
    spark: SparkSession, data_dir: str, sentences: Sequence[str] | None = None
) -> DataFrame:
    """Score ``sentences`` (the dataset's by default), store the predictions and print them to stderr."""
    if sentences is None:
        sentences_df = read_table(spark, data_dir, "probe_sentences")
    else:
        sentences_df = create_sentences_df(spark, sentences)
    scored = jobs.store_sentence_sentiments(
        sentences_df, fit_dataset_model(spark, data_dir), Workspace(spark).warehouse
    )
    jobs.show_predictions(scored, sys.stderr)
    return scored


def score_feed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the saved model's predictions for every English post in the archive."""
    posts = read_table(spark, data_dir, "posts")
    return jobs.store_post_sentiments(
        posts, fit_and_save_model(spark, data_dir), Workspace(spark).warehouse
    )


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sentiment per hashtag."""
    return scoring.aggregate_daily_tag_sentiment(
        read_table(spark, data_dir, "posts"), fit_dataset_model(spark, data_dir)
    )


def reply_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily sentiment of replies to positive and negative posts."""
    return scoring.aggregate_daily_reply_sentiment(
        read_table(spark, data_dir, "posts"), fit_dataset_model(spark, data_dir)
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's daily vocabulary coverage of the feed. Falling coverage signals a need to retrain."""
    trainer = build_dataset_trainer(spark, data_dir)
    vocabulary = trainer.vocabulary(load_training_texts(spark, data_dir))
    return features.daily_coverage(
        read_table(spark, data_dir, "posts"), vocabulary, trainer.stop_words
    )


def _score_holdout_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_dataset_model(spark, data_dir).score(
        tweets.label_and_clean_tweets(load_holdout_tweets(spark, data_dir))
    )
