"""Tests for consistent-hash sharding: load balance, clockwise overflow, and minimal reassignment when the ring changes."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from feedtide.llm import plans
from feedtide.llm.sharding import Ring, with_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_numbered_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def count_rows_per_shard(assignments: list[tuple]) -> Counter:
    """Return the row count per shard, asserting that each shard's slots are contiguous from 0."""
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    return shard_sizes


@pytest.mark.parametrize("rows", [0, 3, 10_007])
def test_shard_sizes_differ_by_at_most_one(spark, rows):
    shard_sizes = count_rows_per_shard(
        collect_sorted_rows(
            with_shards(spark.range(rows), "id", Ring(16)), "shard", "slot"
        )
    )
    assert shard_sizes.total() == rows and {
        shard_sizes[shard] for shard in range(16)
    } <= {rows // 16, rows // 16 + 1}


def test_clockwise_assignment_skips_only_full_shards(spark):
    ring = Ring(8, virtual_nodes=2, slack=0.25)
    sharded_df = with_shards(spark.range(4000), "id", ring)
    assignments = collect_sorted_rows(
        sharded_df.select(pmod(xxhash64("id"), lit(ring.ring_points)), "shard", "slot")
    )
    shard_sizes = count_rows_per_shard([assignment[1:] for assignment in assignments])
    skipped_shards = set()
    for point, shard, _ in assignments:
        clockwise_shards = [
            owner
            for _, owner in sorted(
                ring.nodes(), key=lambda node: (node[0] - point) % ring.ring_points
            )
        ]
        skipped_shards.update(clockwise_shards[: clockwise_shards.index(shard)])
    assert max(shard_sizes.values()) == 625 and {
        shard_sizes[shard] for shard in skipped_shards
    } == {625}


@pytest.mark.parametrize("slack, most_moved", [(0.0, 2 / 17), (0.5, 1.25 / 17)])
def test_adding_shard_reassigns_few_keys(spark, slack, most_moved):
    before, after = (
        dict(
            collect_sorted_rows(
                with_shards(spark.range(20_000), "id", Ring(n_shards, slack=slack)),
                "id",
                "shard",
            )
        )
        for n_shards in (16, 17)
    )
    assert sum(before[key] != after[key] for key in before) < most_moved * len(before)


def test_hot_key_assignment_is_balanced_and_independent_of_partitioning(spark):
    skewed_df = spark.range(3000).withColumn(
        "source", when(col("id") % 3 > 0, col("id"))
    )
    first, second = (
        collect_sorted_rows(
            with_shards(skewed_df.repartition(n_partitions), "source", Ring(6), 100)
        )
        for n_partitions in (1, 7)
    )
    assert first == second
    assert set(count_rows_per_shard([row[2:] for row in first]).values()) == {500}


def test_writes_edge_case_and_duplicate_rows_with_conflicting_columns_in_slot_order(
    spark, tmp_path
):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x" * 10**6),
        (None, "same"),
        (None, "same"),
        (1, "tie"),
    ]
    sharded_df = with_shards(
        with_conflicting_columns(
            create_documents_df(spark, input_rows), "shard", "slot", "cell"
        ),
        "doc_id",
        Ring(2),
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(
        written_df.select("doc_id", "text", "cell"),
        [(*row, "mine") for row in input_rows],
    )
    assert count_rows_per_shard(collect_sorted_rows(written_df, "shard", "slot")) == {
        0: 7,
        1: 7,
    }


def test_manifest_reports_sizes_and_checksums(spark, tmp_path):
    create_numbered_documents(spark, [None, "é"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    manifest_df = plans.document_shards(spark, str(tmp_path)).drop("shard")
    assert_rows_equal(
        manifest_df, [(0, 1, 0, "rows", 0, None), (1, 3, 235179326, "rows", 0, None)]
    )


def test_ring_rejects_zero_shards():
    with pytest.raises(ValueError, match="needs shards"):
        Ring(0)
