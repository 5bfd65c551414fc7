"""Sentiment scoring for sentences and the post archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode

from feedtide.functions.text import tag_set
from feedtide.ml.sentiment import SentimentModel, is_positive, sentiment_label
from feedtide.operators.posts import (
    filter_dated_posts,
    deduplicate_posts,
    clean_english_texts,
)
from feedtide.storage.scratch import materialize


def score_raw_sentences(sentences: DataFrame, model: SentimentModel) -> DataFrame:
    """Score each ``sentence`` without cleaning it, so tokens with punctuation are out of vocabulary."""
    return model.score(sentences.withColumnRenamed("sentence", "text_clean")).select(
        "sentence_id",
        col("text_clean").alias("tweet_text"),
        "probability",
        col("prediction").alias("sentiment_label"),
        sentiment_label(),
    )


def post_sentiments(posts: DataFrame, model: SentimentModel) -> DataFrame:
    """Score deduplicated English posts after stripping markup and applying the same cleaning as in training."""
    scored_df = model.score(deduplicate_posts(clean_english_texts(posts), "text_clean"))
    return scored_df.select("post_id", "text_clean", "probability", sentiment_label())


def aggregate_daily_tag_sentiment(posts: DataFrame, model: SentimentModel) -> DataFrame:
    """Aggregate the sentiment of English posts by date and tag. Posts are scored first to avoid shuffling text."""
    scored_df = model.score(clean_english_texts(filter_dated_posts(posts)))
    return (
        deduplicate_posts(
            scored_df, "date", "probability", tag_set("hashtags").alias("tags")
        )
        .withColumn("tag", explode("tags"))
        .groupBy("date", "tag")
        .agg(*sentiment_aggregates())
    )


def aggregate_daily_reply_sentiment(
    posts: DataFrame, model: SentimentModel
) -> DataFrame:
    """Aggregate the sentiment of English replies by the date and sentiment of their English parent post.

    Replies are pre-aggregated per parent, so a viral post contributes a single row and cannot skew the join.
    """
    date = col("created_at").cast("date").alias("date")
    scored_df = materialize(
        deduplicate_posts(
            model.score(clean_english_texts(posts)),
            date,
            "in_reply_to_id",
            "probability",
        ),
        "post-scores",
    )
    reply_stats_df = (
        scored_df.filter(col("in_reply_to_id") != col("post_id"))
        .groupBy(col("in_reply_to_id").alias("post_id"))
        .agg(*sentiment_aggregates())
    )
    return (
        scored_df.filter(col("date").isNotNull())
        .join(reply_stats_df, "post_id")
        .groupBy("date", sentiment_label().alias("parent_sentiment"))
        .agg(
            F.sum("scored").alias("replies"),
            F.sum("positives").alias("positives"),
            (F.sum(col("mean_probability") * col("scored")) / F.sum("scored")).alias(
                "mean_probability"
            ),
        )
    )


def sentiment_aggregates() -> list[Column]:
    """Return aggregate expressions for scored rows: row count, positive count and mean probability."""
    return [
        count("*").alias("scored"),
        count_if(is_positive()).alias("positives"),
        avg("probability").alias("mean_probability"),
    ]
