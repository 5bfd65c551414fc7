"""Test sketches, segmentation, topic modelling and forecasting against exact results or held-out data."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, lit, rand, timestamp_add, when

from feedtide import schemas
from feedtide.functions.text import tag_set
from feedtide.ml.features import default_stop_words
from feedtide.ml.forecast import backtest_last_week
from feedtide.ml.segments import segment_users
from feedtide.ml.topics import compute_daily_topics, fit_topics
from feedtide.operators import sketches
from feedtide.plans import archive, live, sql
from feedtide.sources.dataset import read_table
from feedtide.sources.literals import create_arrow_dataframe
from tests import brute_force
from tests.support import (
    NOON,
    assert_rows_equal,
    at,
    connect_duckdb,
    make_post,
    create_posts_df,
    collect_sorted_rows,
)

ALL_DATASETS = pytest.mark.parametrize("data", ["sample", "awkward", "empty"])


def run_exact_query(data_dir: str, query_name: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql.load_statement(query_name)).fetchall()


def assert_estimates(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the last column is within 3% of the expected value and all other columns match exactly."""
    assert len(actual) == len(expected)
    estimates = {row[:-1]: row[-1] for row in actual}
    assert estimates == pytest.approx({row[:-1]: row[-1] for row in expected}, rel=0.03)


@ALL_DATASETS
def test_active_users_per_period(spark, datasets, data):
    actual = collect_sorted_rows(archive.approx_active_users(spark, datasets[data]))
    assert_estimates(actual, run_exact_query(datasets[data], "exact_active_users"))


def test_user_sketches_have_bounded_size_and_count_returning_users_once(spark):
    posts = spark.range(300_000).select(
        col("id").alias("post_id"),
        (col("id") % 100_001).cast("string").alias("username"),
        timestamp_add("DAY", col("id") % 2, lit(str(NOON)).cast("timestamp_ntz")).alias(
            "created_at"
        ),
        lit("en").alias("lang"),
    )
    daily_sketches = sketches.daily_user_summaries(posts)
    assert daily_sketches.agg(F.max(length("sketch"))).first()[0] < 17_000
    weekly_estimates = sketches.estimate_active_users(daily_sketches).filter(
        "grain = 'week'"
    )
    assert_estimates(
        collect_sorted_rows(weekly_estimates, "posts", "users"), [(300_000, 100_001)]
    )


@ALL_DATASETS
def test_hashtag_reach(spark, datasets, data):
    actual = collect_sorted_rows(live.stream_hashtag_reach(spark, datasets[data]))
    assert_estimates(actual, run_exact_query(datasets[data], "exact_hashtag_reach"))


@ALL_DATASETS
def test_length_percentiles(spark, datasets, data):
    lengths_by_lang = dict(run_exact_query(datasets[data], "lengths_per_language"))
    actual = collect_sorted_rows(
        archive.approx_length_percentiles(spark, datasets[data])
    )
    assert len(actual) == len(lengths_by_lang)
    for lang, post_count, *estimates, max_length in actual:
        lengths = np.array(lengths_by_lang[lang])
        assert (post_count, max_length) == (len(lengths), lengths.max())
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in lengths
            assert (
                (lengths < estimate).sum() - 1
                <= quantile * post_count
                <= (lengths <= estimate).sum() + 1
            )


def assert_frequent_terms(actual: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {term for term, count in exact_counts.items() if count >= 0.002 * total} <= {
        term for term, _, _ in actual
    }
    for term, estimate, actual_total in actual:
        assert (
            actual_total == total
            and exact_counts[term] >= (0.002 - 2 * sketches.TERM_ERROR) * total
        )
        assert abs(estimate - exact_counts[term]) <= sketches.TERM_ERROR * total


@ALL_DATASETS
def test_frequent_terms(spark, datasets, data):
    exact_counts = Counter(dict(run_exact_query(datasets[data], "exact_term_counts")))
    assert_frequent_terms(
        collect_sorted_rows(archive.approx_frequent_terms(spark, datasets[data])),
        exact_counts,
    )


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    term = when(col("id") % 2 == 0, -col("id")).otherwise(
        floor(F.pow(rand(0), 2) * 400)
    )
    occurrences = spark.range(400_000, numPartitions=7).select(
        term.cast("string").alias("term")
    )
    exact_counts = Counter(occurrences.toArrow()["term"].to_pylist())
    assert_frequent_terms(
        collect_sorted_rows(sketches.estimate_frequent_terms(occurrences)), exact_counts
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_segmentation_cost_is_close_to_best_of_ten_kmeans_runs(spark, datasets, data):
    users = sorted(run_exact_query(datasets[data], "user_habits"))
    actual = sorted(collect_sorted_rows(archive.user_segments(spark, datasets[data])))
    assert [row[:2] for row in actual] == [row[:2] for row in users]

    features = np.array([row[2:] for row in users])
    labels = np.array([row[2] for row in actual])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    distances = brute_force.squared_distances(points, labels)
    assert (
        set(labels) == {0, 1, 2, 3, 4}
        and (distances.argmin(axis=1) == labels).mean() >= 0.98
    )
    assert distances[
        np.arange(len(labels)), labels
    ].sum() <= 1.3 * brute_force.best_kmeans_cost(points, 5)


@pytest.mark.parametrize("users", [0, 1, 3])
def test_users_with_identical_features_share_a_segment(spark, users):
    posts = create_posts_df(
        spark, [make_post(i, username=f"user{i}") for i in range(users)]
    )
    assert_rows_equal(segment_users(posts), [(f"user{i}", 1, 0) for i in range(users)])


def test_daily_topics_recover_two_topics_and_their_shares(spark):
    rng = Random(0)
    vocabularies = ("soup bread salt oven".split(), "goal match team score".split())
    assignments = [(0, 0)] * 45 + [(0, 1)] * 15 + [(1, 0)] * 10 + [(1, 1)] * 50
    posts = [
        make_post(
            post_id,
            created_at=at(days=day),
            content=" the ".join(rng.choices(vocabularies[topic], k=12)),
        )
        for post_id, (day, topic) in enumerate(assignments)
    ]
    edge_cases = [
        posts[0],
        make_post(-1, content="the"),
        make_post(-2, content=None),
        make_post(-3, created_at=None),
        make_post(-4, lang="de"),
    ]
    actual = collect_sorted_rows(
        compute_daily_topics(
            create_posts_df(spark, posts + edge_cases), ["the"], topics=2
        )
    )

    expected = Counter(
        (at(days=day).date(), frozenset(vocabularies[topic]))
        for day, topic in assignments
    )
    assert {
        (day, frozenset(terms[:4])): count for day, _, terms, count, _ in actual
    } == expected
    assert [share for *_, share in actual] == pytest.approx(
        [row[3] / 60 for row in actual], abs=0.05
    )


def test_posts_with_same_hashtag_tend_to_share_a_topic(spark, datasets):
    posts = read_table(spark, datasets["sample"], "posts")
    topic_weights, _ = fit_topics(posts, default_stop_words())
    dominant_topic = {
        post_id: np.argmax(weights)
        for post_id, weights in collect_sorted_rows(topic_weights, "post_id", "weights")
    }
    topic_counts_by_tag = defaultdict(Counter)
    for post_id, tags in collect_sorted_rows(
        posts.select("post_id", tag_set("hashtags")).distinct()
    ):
        for tag in tags or [] if post_id in dominant_topic else []:
            topic_counts_by_tag[tag][dominant_topic[post_id]] += 1

    def compute_agreement(*groups: Counter) -> float:
        matching_pairs = sum(
            count * (count - 1) for group in groups for count in group.values()
        )
        return matching_pairs / sum(
            group.total() * (group.total() - 1) for group in groups
        )

    topic_counts_by_tag.pop("news")
    assert compute_agreement(*topic_counts_by_tag.values()) > 1.5 * compute_agreement(
        Counter(dominant_topic.values())
    )


@ALL_DATASETS
def test_topic_shares_sum_to_one_per_date(spark, datasets, data):
    topics = archive.feed_topics(spark, datasets[data])
    daily_counts = Counter(
        time.date()
        for _, time, _, words in run_exact_query(datasets[data], "post_words")
        if time and words
    )
    expected = [(date, post_count, 1.0) for date, post_count in daily_counts.items()]
    assert_rows_equal(
        topics.groupBy("date").agg(F.sum("posts"), F.sum("share")), expected
    )


@pytest.mark.parametrize(("hours", "rows"), [(0, 0), (335, 0), (336, 168)])
def test_forecast_requires_one_week_of_history_and_does_not_leak_holdout_week(
    spark, hours, rows
):
    starts = [datetime(2025, 2, 24, 5) + timedelta(hours=step) for step in range(hours)]
    counts = [
        (start, start, "en", start.hour if step < 168 else 999)
        for step, start in enumerate(starts)
    ]
    forecast = backtest_last_week(
        create_arrow_dataframe(spark, counts, schemas.COUNT_HISTORY)
    )
    assert_rows_equal(
        forecast, [(start, 999, float(start.hour)) for start in starts[168:][:rows]]
    )
