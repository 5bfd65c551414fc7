"""Test graph jobs against brute-force results, using the test datasets and pathological graphs."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest

from feedtide.graphs.communities import tag_communities
from feedtide.graphs.mentions import mutual_mention_components, influence
from feedtide.graphs.pagerank import pagerank
from feedtide.graphs.threads import threads
from feedtide.operators import tag_pairs
from feedtide.operators.tag_pairs import find_frequent_pairs
from feedtide.plans import sql
from feedtide.sources.dataset import read_table
from feedtide.sources.literals import create_arrow_dataframe
from feedtide.storage.scratch import save
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    make_post,
    create_posts_df,
    collect_sorted_rows,
)


def create_tagged_posts_df(spark, tag_lists):
    return create_posts_df(
        spark,
        [make_post(post_id, hashtags=tags) for post_id, tags in enumerate(tag_lists)],
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_influence_is_within_one_percent_of_exact_pagerank(spark, datasets, data):
    query = sql.prepend_shared_ctes(
        "SELECT source, target, count(*) FROM post_mentions GROUP BY ALL"
    )
    with connect_duckdb(datasets[data]) as connection:
        edges = connection.sql(query).fetchall()
    scores = collect_sorted_rows(influence(read_table(spark, datasets[data], "posts")))

    assert {name: score for name, _, score in scores} == pytest.approx(
        brute_force.exact_pagerank(edges), rel=0.01
    )
    assert Counter({name: in_degree for name, in_degree, _ in scores}) == Counter(
        target for _, target, _ in edges
    )
    assert sum(score for _, _, score in scores) == pytest.approx(1)


@pytest.mark.parametrize("links_per_shard", [1, 100])
def test_pagerank_converges_on_oscillating_graph(spark, links_per_shard):
    edges = [(f"fan{i}", "a", 1) for i in range(30)]
    edges += [("a", "b", 1), ("b", "a", 99), ("b", "quiet", 1)]
    edges_df = create_arrow_dataframe(
        spark, edges, "source string, target string, weight long"
    )
    scores = collect_sorted_rows(pagerank(edges_df, links_per_shard=links_per_shard))
    assert {name: score for name, _, score in scores} == pytest.approx(
        brute_force.exact_pagerank(edges), rel=0.01
    )


def test_pagerank_recomputes_cached_edges_lost_between_iterations(spark, monkeypatch):
    java_context = spark.sparkContext._jsc
    evicted_rdd_ids = []

    def evict_cache_and_save(*args, **kwargs):
        for rdd_id in java_context.getPersistentRDDs():
            java_context.sc().env().blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        return save(*args, **kwargs)

    monkeypatch.setattr("feedtide.graphs.pagerank.save", evict_cache_and_save)
    edges = [
        ("a", "c", 3),
        *((source, target, 1) for source, target in pairwise("abcdef")),
    ]
    scores = collect_sorted_rows(
        pagerank(
            create_arrow_dataframe(
                spark, edges, "source string, target string, weight long"
            )
        )
    )
    assert evicted_rdd_ids
    assert {name: score for name, _, score in scores} == pytest.approx(
        brute_force.exact_pagerank(edges), rel=0.01
    )


def test_long_mutual_mention_chain_forms_one_connected_component(spark):
    names = [f"user{i:03}" for i in range(200)]
    mentions = [
        *pairwise(names),
        *pairwise(reversed(names)),
        ("x", "Y"),
        ("Y", "x"),
        ("x", names[5]),
        ("x", "x"),
    ]
    posts = [
        make_post(post_id, username=author, content=f"@{name}!")
        for post_id, (author, name) in enumerate(mentions)
    ]
    expected_chain = [
        (name, 1 if name in (names[0], names[-1]) else 2, names[0], 200)
        for name in names
    ]
    assert_rows_equal(
        mutual_mention_components(create_posts_df(spark, posts)),
        [*expected_chain, ("x", 1, "Y", 2), ("Y", 1, "Y", 2)],
    )


def test_threads_resolve_deep_chains_and_return_null_for_cycles(spark):
    chain = [make_post(post_id, in_reply_to_id=post_id - 1) for post_id in range(1025)]
    cyclic_parents = {2000: 2001, 2001: 2002, 2002: 2000, 2003: 2002, 2004: 2004}
    posts = chain + [
        make_post(post_id, in_reply_to_id=parent_id)
        for post_id, parent_id in cyclic_parents.items()
    ]
    expected = [(post_id, 0, post_id, 1025) for post_id in range(1025)]
    assert_rows_equal(
        threads(create_posts_df(spark, posts)),
        expected + [(post_id, None, None, None) for post_id in cyclic_parents],
    )


def test_threads_match_sql_when_replies_exceed_broadcast_threshold(
    spark, datasets, monkeypatch
):
    monkeypatch.setattr("feedtide.graphs.threads._BROADCAST_IDS", 0)
    actual = threads(read_table(spark, datasets["awkward"], "posts"))
    assert_matches_sql(actual, sql.load_statement("reply_threads"), datasets["awkward"])


@pytest.mark.parametrize("crowded_above", [2, 6])
def test_frequent_pairs_are_independent_of_tags_per_post_threshold(
    spark, datasets, crowded_above
):
    posts = read_table(spark, datasets["sample"], "posts")
    pairs = find_frequent_pairs(posts, crowded_above=crowded_above)
    assert_matches_sql(pairs, sql.load_statement("hashtag_pairs"), datasets["sample"])


def test_pair_counts_are_exact_for_posts_with_hundreds_of_tags(spark):
    rng = Random(0)
    all_tags = [f"tag{i}" for i in range(300)]
    tag_lists = [rng.sample(all_tags, size) for size in [300, 200, 150, 70, *[5] * 300]]
    tag_lists.append(tag_lists[3])
    pair_counts = Counter(
        pair for tags in tag_lists for pair in combinations(sorted(tags), 2)
    )
    assert_rows_equal(
        find_frequent_pairs(create_tagged_posts_df(spark, tag_lists)).select(
            "tag_a", "tag_b", "together"
        ),
        [(*pair, count) for pair, count in pair_counts.items() if count >= 3],
    )


def test_tags_sharing_the_same_heavily_tagged_posts_are_grouped_before_pairing(
    spark, monkeypatch
):
    count_pairs, pair_dfs = tag_pairs._count_pairs, []
    monkeypatch.setattr(
        tag_pairs,
        "_count_pairs",
        lambda blocks: pair_dfs.append(count_pairs(blocks)) or pair_dfs[-1],
    )
    groups = {
        post_ids: [f"{post_ids}{i}" for i in range(36)]
        for post_ids in combinations(range(12), 3)
    }
    tag_lists = [
        [
            tag
            for post_ids, tags in groups.items()
            if post_id in post_ids
            for tag in tags
        ]
        for post_id in range(12)
    ]
    pairs = find_frequent_pairs(create_tagged_posts_df(spark, tag_lists)).select(
        "tag_a", "tag_b", "together"
    )
    assert_rows_equal(
        pairs,
        [
            (*pair, 3)
            for tags in groups.values()
            for pair in combinations(sorted(tags), 2)
        ],
    )
    assert sum(df.count() for df in pair_dfs) < 20_000


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_community_modularity_is_close_to_louvain(spark, datasets, data):
    posts = read_table(spark, datasets[data], "posts")
    graph = brute_force.build_tag_graph(
        dict(collect_sorted_rows(posts, "post_id", "hashtags")).values()
    )
    actual = collect_sorted_rows(tag_communities(posts))

    assert {tag: strength for tag, strength, _ in actual} == {
        tag: edges.total() for tag, edges in graph.items()
    }
    community_by_tag = {tag: label for tag, _, label in actual}
    assert all(
        community_by_tag[label] == label <= tag
        for tag, label in community_by_tag.items()
    )
    assert brute_force.modularity(
        graph, community_by_tag
    ) >= 0.9 * brute_force.louvain_modularity(graph)


def test_communities_separate_disconnected_tags_regardless_of_row_order(spark):
    tag_lists = [
        ["a", "B", "c"],
        ["b", "c", "d"],
        ["a", "d"],
        ["x", "y", "Y", None, ""],
        ["alone"],
        None,
    ]
    expected = [
        ("a", 3, "a"),
        ("b", 4, "a"),
        ("c", 4, "a"),
        ("d", 3, "a"),
        ("x", 1, "x"),
        ("y", 1, "x"),
    ]
    assert_rows_equal(
        tag_communities(create_tagged_posts_df(spark, tag_lists)), expected
    )
    assert_rows_equal(
        tag_communities(create_tagged_posts_df(spark, tag_lists[::-1]).repartition(3)),
        expected,
    )


@pytest.mark.parametrize("job", [influence, tag_communities])
def test_posts_without_edges_produce_no_rows(spark, job):
    assert_rows_equal(
        job(create_posts_df(spark, [make_post(1, content="@ann", hashtags=["alone"])])),
        [],
    )
