"""User segmentation by posting volume and behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    log1p,
    stddev_pop,
    try_divide,
)

from feedtide.operators.posts import deduplicate_posts, filter_authored_posts
from feedtide.session import run_concurrently
from feedtide.storage.scratch import Saved, cached, save

_FEATURE_COLUMNS = ("volume", "verbosity", "tagging", "replying")


def segment_users(
    posts: DataFrame, num_segments: int = 5, num_restarts: int = 3, seed: int = 42
) -> DataFrame:
    """Return each user's number of ``posts`` and k-means ``segment``.

    Users are clustered on four standardised features: log post count, log mean post length, the fraction
    of posts with hashtags and the fraction of replies. A single k-means run can converge to a poor local
    optimum, so the lowest-cost model from ``num_restarts`` runs is used.
    """
    users = save(
        _build_user_features(posts),
        "user-habits",
        **{f"{feature}_mean": avg(feature) for feature in _FEATURE_COLUMNS},
        **{f"{feature}_spread": stddev_pop(feature) for feature in _FEATURE_COLUMNS},
    )
    # MLlib's k-means requires at least two distinct points.
    if not any(users.figures[f"{feature}_spread"] for feature in _FEATURE_COLUMNS):
        return users.rows.select("username", "posts", lit(0).alias("segment"))

    scaled_df = _standardise_features(users)
    seeds = range(seed, seed + num_restarts)
    estimators = [
        KMeans(
            k=num_segments, seed=run_seed, maxIter=50, tol=0.01, predictionCol="segment"
        )
        for run_seed in seeds
    ]
    with cached(scaled_df.select("features")) as features_df:
        models = run_concurrently(
            posts.sparkSession, lambda estimator: estimator.fit(features_df), estimators
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).select("username", "posts", "segment")


def _build_user_features(posts: DataFrame) -> DataFrame:
    post_features_df = deduplicate_posts(
        filter_authored_posts(posts),
        "username",
        coalesce(length("content"), lit(0)).alias("length"),
        (array_size("hashtags") > 0).alias("is_tagged"),
        col("in_reply_to_id").isNotNull().alias("is_reply"),
    )
    post_count = count("*")
    return post_features_df.groupBy("username").agg(
        post_count.alias("posts"),
        log1p(post_count).alias("volume"),
        log1p(avg("length")).alias("verbosity"),
        (count_if("is_tagged") / post_count).alias("tagging"),
        (count_if("is_reply") / post_count).alias("replying"),
    )


def _standardise_features(users: Saved) -> DataFrame:
    """Add a ``features`` vector of z-scores. Zero-variance features are set to 0."""
    z_scores = [
        try_divide(
            col(feature) - users.figures[f"{feature}_mean"],
            lit(users.figures[f"{feature}_spread"]),
        )
        for feature in _FEATURE_COLUMNS
    ]
    features = array(*(coalesce(z_score, lit(0.0)) for z_score in z_scores))
    return users.rows.withColumn("features", array_to_vector(features))
