"""Scalability tests for large, skewed data: scan pruning, shuffle counts and task balance."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, nullif, spark_partition_id, when

from feedtide.graphs.communities import tag_communities
from feedtide.graphs.components import connected_components
from feedtide.graphs.threads import threads
from feedtide.ml.features import Vocabulary, tfidf
from feedtide.ml.sentiment import Trainer
from feedtide.ml.topics import fit_topics
from feedtide.operators.joins import salted_join_group_stats
from feedtide.operators.messages import get_valid_messages
from feedtide.plans import archive, sentiment
from feedtide.session import default_settings
from feedtide.sources.dataset import ensure_min_parallelism, read_table
from tests.support import (
    get_query_plan,
    make_post,
    create_posts_df,
    collect_sorted_rows,
)


def count_plan_operators(df: DataFrame, operator_name: str) -> int:
    return len(
        re.findall(rf"^\(\d+\) {operator_name}\b", get_query_plan(df), re.MULTILINE)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(1_500_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    )
    sizes_df = skewed_df.groupBy("key").agg(F.count("*").alias("size"))
    with default_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = salted_join_group_stats(
            skewed_df, sizes_df, "key", size="size", spread_by="id"
        )
        partition_stats = collect_sorted_rows(
            joined_df.groupBy(spark_partition_id()).agg(
                F.count("*"), F.sum(1 / col("size"))
            )
        )
    assert sum(count for _, count, _ in partition_stats) == 1_500_000
    assert sum(groups for _, _, groups in partition_stats) == pytest.approx(5001)
    assert max(count for _, count, _ in partition_stats) < 1.5 * 1_500_000 / 8


@pytest.mark.parametrize("job", [connected_components, threads, tag_communities])
def test_aqe_splits_skewed_joins_on_high_degree_vertex(spark, job):
    target = when(col("id") % 3 == 0, 0).otherwise(-col("id"))
    edge_cols = {
        "a": target,
        "b": col("id"),
        "in_reply_to_id": nullif(target, "id"),
        "post_id": col("id"),
    }
    edge_cols["hashtags"] = array(target, "id").cast("array<string>")
    low_threshold_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_executed_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in map(executions.apply, range(executions.size()))
        }

    previous_plans = get_executed_plans()
    with default_settings(spark, low_threshold_settings):
        job(
            spark.range(30_000)
            .withColumns(edge_cols)
            .filter((col("id") % 3 == 0) | (col("id") < 3000))
        )
    assert any(
        "skew=true" in plan
        for execution_id, plan in get_executed_plans().items()
        if execution_id not in previous_plans
    )


def test_each_message_is_parsed_once(spark, datasets):
    english_df = get_valid_messages(
        read_table(spark, datasets["sample"], "feed_messages"), lang="en"
    )
    assert get_query_plan(english_df).count("from_json(") == 1


def test_each_tweet_is_cleaned_once(spark, datasets):
    assert (
        get_query_plan(sentiment.clean_tweets(spark, datasets["sample"])).count(
            "regexp_replace("
        )
        == 3
    )


def test_tfidf_does_not_shuffle(spark, datasets):
    tokenized_df = Trainer([]).tokenize(
        sentiment.clean_tweets(spark, datasets["sample"])
    )
    assert (
        count_plan_operators(
            tfidf(tokenized_df, Vocabulary.learn(tokenized_df), "row_id"), "Exchange"
        )
        == 0
    )


def test_ensure_min_parallelism_repartitions_only_with_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=cores)
    assert ensure_min_parallelism(partitioned_df) is partitioned_df
    assert ensure_min_parallelism(
        spark.range(100, numPartitions=1)
    ).rdd.getNumPartitions() == min(cores, 4)


@pytest.mark.parametrize(
    "plan", [sentiment.tfidf_features, archive.approx_frequent_terms]
)
def test_each_text_is_tokenized_and_filtered_once(spark, datasets, plan):
    assert get_query_plan(plan(spark, datasets["sample"])).count("UDF(") == 2


@pytest.mark.parametrize(
    "plan",
    [archive.top_posts_daily, archive.top_hashtags_daily, archive.trending_hashtags],
)
def test_top_n_plans_limit_before_shuffle_and_prune_content_column(
    spark, datasets, plan
):
    ranked_df = plan(spark, datasets["sample"])
    assert count_plan_operators(ranked_df, "WindowGroupLimit") == 2
    assert "content" not in get_query_plan(ranked_df)


def test_language_filter_is_pushed_down(spark, datasets):
    assert "EqualTo(lang,en)" in get_query_plan(
        archive.approx_frequent_terms(spark, datasets["sample"])
    )


def test_topic_inference_uses_arrow_batches_without_shuffle(spark):
    posts_df = create_posts_df(
        spark,
        [
            make_post(post_id, content=("soup bread", "goal match")[post_id % 2])
            for post_id in range(40)
        ],
    )
    topic_weights_df, _ = fit_topics(posts_df, [], topics=2, passes=2)
    assert (
        count_plan_operators(topic_weights_df, "MapInArrow"),
        count_plan_operators(topic_weights_df, "Exchange"),
    ) == (1, 0)
    assert sorted(collect_sorted_rows(topic_weights_df, "post_id")) == [
        (post_id,) for post_id in range(40)
    ]
