"""Unsupervised topic modelling of the English feed with latent Dirichlet allocation (LDA)."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import ElementwiseProduct
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    count_if,
    greatest,
    lit,
    posexplode,
    size,
    transform,
    unwrap_udt,
)

from feedtide.functions.columns import pushdown_barrier
from feedtide.ml.features import VOCABULARY_SIZE, Vocabulary, post_terms
from feedtide.ml.lda import TopicModel
from feedtide.operators.posts import filter_dated_posts
from feedtide.sources.literals import create_arrow_dataframe
from feedtide.storage.scratch import materialize

NUM_TOPICS = 20
NUM_PASSES = 20

# Document-topic prior. With a smaller or learned value, sentiment words determine the topic of a whole post.
_PRIOR_PSEUDOCOUNT = 0.5
_DOC_FREQUENCY_FLOOR = 0.02
_FEWEST_PARTS, _POSTS_PER_PART = 8, 500_000
_TERMS_PER_TOPIC = 10
_POST_WEIGHTS_SCHEMA = "post_id long, date date, weights array<double>"
_TOPIC_TERMS_SCHEMA = "topic int, top_terms array<string>"


def compute_daily_topics(
    posts: DataFrame, stop_words: Sequence[str], **fit_params: int
) -> DataFrame:
    """Return, per date and topic, its ``top_terms``, the number of ``posts`` it dominates, and its ``share``.

    A share is the topic's mean weight across the date's posts, so each date's shares sum to 1. ``fit_params`` are
    passed to :func:`fit_topics`.
    """
    weights_df, top_terms_df = fit_topics(posts, stop_words, **fit_params)
    daily_topics_df = _aggregate_daily_shares(weights_df).join(
        broadcast(top_terms_df), "topic"
    )
    return daily_topics_df.select("date", "topic", "top_terms", "posts", "share")


def fit_topics(
    posts: DataFrame,
    stop_words: Sequence[str],
    topics: int = NUM_TOPICS,
    passes: int = NUM_PASSES,
    vocabulary_size: int = VOCABULARY_SIZE,
    seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """Fit an LDA model and return each dated post's topic ``weights`` and each topic's ``top_terms``.

    Posts with no in-vocabulary terms are dropped. Each pass samples every post once on average, regardless of corpus
    size. Posts are partitioned by id, so the topics do not depend on input partitioning or cluster size.
    """
    spark = posts.sparkSession
    terms_df = post_terms(filter_dated_posts(posts), stop_words, "date").select(
        "post_id", "date", "filtered_words"
    )
    tokenized_df = materialize(terms_df, "post-terms")
    vocabulary = Vocabulary.learn(
        tokenized_df.withColumn("label", lit(0)), vocabulary_size
    )
    if not vocabulary.size:
        return create_arrow_dataframe(
            spark, [], _POST_WEIGHTS_SCHEMA
        ), create_arrow_dataframe(spark, [], _TOPIC_TERMS_SCHEMA)

    num_partitions = max(_FEWEST_PARTS, math.ceil(vocabulary.texts / _POSTS_PER_PART))
    vectorizer = vocabulary.counter()
    terms = vectorizer.vocabulary
    scaler = _build_capped_idf_scaler(vocabulary, terms)

    def vectorize(df: DataFrame) -> DataFrame:
        counts_df = vectorizer.transform(df).withColumn(
            "raw_features", pushdown_barrier(col("raw_features"))
        )
        return scaler.transform(
            counts_df.where(size(unwrap_udt("raw_features")["indices"]) > 0)
        )

    partitioned_df = (
        tokenized_df.select("post_id", "filtered_words")
        .repartition(num_partitions, "post_id")
        .sortWithinPartitions("post_id")
    )
    model = TopicModel.fit(
        vectorize(partitioned_df), len(terms), topics, passes, _PRIOR_PSEUDOCOUNT, seed
    )
    return _infer_topic_weights(model, vectorize(tokenized_df), topics), _get_top_terms(
        spark, model, terms
    )


def _build_capped_idf_scaler(
    vocabulary: Vocabulary, terms: Sequence[str]
) -> ElementwiseProduct:
    """Build a scaler that downweights terms above ``_DOC_FREQUENCY_FLOOR``, as common terms separate topics poorly."""
    term_stats = vocabulary.terms.toArrow().to_pandas().set_index("term").loc[terms]
    weights = np.minimum(
        1, _DOC_FREQUENCY_FLOOR * vocabulary.texts / term_stats["doc_freq"].to_numpy()
    )
    weights /= np.average(weights, weights=term_stats["occurrences"])
    return ElementwiseProduct(
        scalingVec=weights, inputCol="raw_features", outputCol="features"
    )


def _infer_topic_weights(
    model: TopicModel, documents_df: DataFrame, topics: int
) -> DataFrame:
    """Infer the fraction of each post's words assigned to each topic, excluding the prior's pseudocounts."""
    term_counts = unwrap_udt("features")["values"]
    word_count = aggregate(term_counts, lit(0.0), lambda acc, count: acc + count)
    shares_df = model.transform(
        documents_df, "post_id", "date", word_count.alias("words")
    )

    def remove_prior(weight: Column) -> Column:
        return greatest(
            weight + (weight * topics - 1) * _PRIOR_PSEUDOCOUNT / col("words"), lit(0.0)
        )

    weights = transform("topic_shares", remove_prior)
    return shares_df.select("post_id", "date", weights.alias("weights"))


def _aggregate_daily_shares(weights_df: DataFrame) -> DataFrame:
    main_topic = array_position("weights", array_max("weights")) - 1
    return (
        weights_df.withColumn("main_topic", main_topic)
        .select("date", "main_topic", posexplode("weights").alias("topic", "weight"))
        .groupBy("date", "topic")
        .agg(
            count_if(col("topic") == col("main_topic")).alias("posts"),
            avg("weight").alias("share"),
        )
    )


def _get_top_terms(
    spark: SparkSession, model: TopicModel, terms: Sequence[str]
) -> DataFrame:
    rows = [
        (topic, [terms[i] for i in term_ids])
        for topic, term_ids in enumerate(model.top_terms(_TERMS_PER_TOPIC))
    ]
    return create_arrow_dataframe(spark, rows, _TOPIC_TERMS_SCHEMA)
