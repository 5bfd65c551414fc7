"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from feedtide.storage.scratch import materialize, save


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for undirected edges ``a``, ``b``. A component's id is one of its nodes.

    Each iteration orders the nodes by a reseeded hash and merges every node into the minimum of itself and its
    neighbours. The graph shrinks by a constant fraction each time, so the number of iterations is logarithmic
    in its size, regardless of its diameter.
    """
    remaining = save(links.select("a", "b"), "links")
    merge_mappings: list[DataFrame] = []
    while remaining.count or not merge_mappings:
        merge_mappings.append(
            materialize(
                _merge_targets(remaining.rows, seed=len(merge_mappings)), "merges"
            )
        )
        previous = remaining
        remaining = save(_contract_edges(remaining.rows, merge_mappings[-1]), "links")
        previous.discard()

    components = merge_mappings.pop()
    for mapping in reversed(merge_mappings):
        final_labels = components.select(
            col("node").alias("component"), col("component").alias("final")
        )
        components = mapping.join(final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return materialize(components, "components")


def _merge_targets(links: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("turn"), col(node_col).alias("node")
        )

    return (
        links.select(
            explode(array("a", "b")).alias("node"),
            least(sort_key("a"), sort_key("b")).alias("first"),
        )
        .groupBy("node")
        .agg(F.min("first")["node"].alias("component"))
    )


def _contract_edges(links: DataFrame, merge_targets: DataFrame) -> DataFrame:
    return (
        links.join(merge_targets.toDF("a", "merged_a"), "a")
        .join(merge_targets.toDF("b", "merged_b"), "b")
        .filter(col("merged_a") != col("merged_b"))
        .select(
            least("merged_a", "merged_b").alias("a"),
            greatest("merged_a", "merged_b").alias("b"),
        )
        .distinct()
    )
