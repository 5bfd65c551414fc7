"""Weighted PageRank with a per-node error bound.

Scores are scaled so that the teleport term is 1 per node in each step, and are normalised at the end.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from feedtide.operators.joins import salted_join_group_stats
from feedtide.storage.scratch import Saved, cached, save

_STEPS_PER_PASS = 4
_EXTRAPOLATED_PASS = 4
_MAX_PASSES = 200


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    links_per_shard: int = 100_000,
) -> DataFrame:
    """Return ``node``, ``in_degree`` and ``score`` for distinct edges ``source``, ``target``, ``weight``.

    Scores sum to 1, and dangling nodes distribute their score evenly across all nodes. ``tolerance`` bounds
    the relative error of each score. To limit skew, a source with more than ``links_per_shard`` edges has them
    sharded across several tasks.
    """
    with save(edges, "edges") as saved_edges, _save_scores(
        _degrees(saved_edges.rows, links_per_shard)
    ) as initial:
        if not initial.count:
            return initial.rows.select("node", "in_degree", "score").limit(0)
        keys = (
            ["source", "shard"]
            if initial.figures["most_edges"] > links_per_shard
            else ["source"]
        )
        with cached(
            _transition_edges(saved_edges.rows, initial, damping)
            .repartition(*keys)
            .sortWithinPartitions(keys)
        ) as links:
            converged = _iterate_until_converged(
                _RandomWalk(links, keys, damping), initial, tolerance
            )
    return converged.rows.select(
        "node", "in_degree", (col("score") / converged.figures["total"]).alias("score")
    )


@dataclass(frozen=True)
class _RandomWalk:
    """Power iteration over edges pre-partitioned by ``keys``, so that each step shuffles only the scores."""

    links: DataFrame
    keys: list[str]
    damping: float

    def next_pass(self, current: Saved, extrapolate: bool) -> DataFrame:
        """Run ``_STEPS_PER_PASS`` steps and return the scores with each node's ``change`` in the last step.

        Closed subgraphs (rank sinks) converge slowest: their error decays by exactly the damping factor per
        step. Extrapolation removes that error term at once (Haveliwala et al., 2003).
        """
        teleport = (
            current.figures["total"] - self.damping * current.figures["passed_on"]
        ) / current.count
        scores = current.rows.withColumns(
            dict.fromkeys(("score", "initial"), col("score") / teleport)
        )
        for _ in range(_STEPS_PER_PASS):
            scores = self._step(scores)
        if not extrapolate:
            return scores
        decay = self.damping**_STEPS_PER_PASS
        return scores.withColumn(
            "score", (col("score") - decay * col("initial")) / (1 - decay)
        )

    def _step(self, scores: DataFrame) -> DataFrame:
        source_scores = scores.withColumnRenamed("node", "source")
        if "shard" in self.keys:
            source_scores = source_scores.withColumn(
                "shard", explode(sequence(lit(0), col("shards") - 1))
            )
        contributions = self.links.join(source_scores.hint("merge"), self.keys)
        return contributions.groupBy(col("target").alias("node")).agg(*self._received)

    @cached_property
    def _received(self) -> list[Column]:
        def self_loop_value(name: str) -> Column:
            return F.max(when(col("share").isNull(), col(name)))

        score = coalesce(F.sum(col("share") * col("score")), lit(0.0)) + 1
        node_attrs = [
            self_loop_value(name).alias(name)
            for name in ("in_degree", "out_degree", "shards", "initial")
        ]
        return [
            *node_attrs,
            score.alias("score"),
            F.abs(score - self_loop_value("score")).alias("change"),
        ]


def _iterate_until_converged(
    walk: _RandomWalk, initial: Saved, tolerance: float
) -> Saved:
    """Iterate to convergence. If a step changes no score by more than *e*, each relative error is at most *e*."""
    current = initial
    for pass_number in range(1, _MAX_PASSES + 1):
        extrapolate = pass_number == _EXTRAPOLATED_PASS
        previous = current
        current = _save_scores(walk.next_pass(current, extrapolate))
        if previous is not initial:
            previous.discard()
        if not extrapolate and current.figures["change"] <= tolerance / (2 + tolerance):
            return current
    raise RuntimeError(
        f"scores have not settled after {_MAX_PASSES * _STEPS_PER_PASS} steps"
    )


def _degrees(edges: DataFrame, links_per_shard: int) -> DataFrame:
    endpoints = edges.select(col("source").alias("node"), "weight").unionByName(
        edges.select(col("target").alias("node")), allowMissingColumns=True
    )
    return endpoints.groupBy("node").agg(
        count_if(col("weight").isNull()).alias("in_degree"),
        count("weight").alias("out_degree"),
        F.sum("weight").alias("out_weight"),
        greatest(ceil(count("weight") / links_per_shard), lit(1)).alias("shards"),
        lit(1.0).alias("score"),
        lit(0.0).alias("change"),
    )


def _transition_edges(edges: DataFrame, nodes: Saved, damping: float) -> DataFrame:
    """Compute each edge's ``share``: the fraction of the source's score that it contributes to the target.

    Each node also gets a self-loop with a null share, which carries its attributes into the next step.
    """
    sources = nodes.rows.select(
        col("node").alias("source"), "out_degree", "out_weight", "shards"
    )
    enriched_edges = salted_join_group_stats(
        edges,
        sources,
        "source",
        size="out_degree",
        spread_by="target",
        largest=nodes.figures["most_edges"],
    )
    self_loops = sources.select(
        "source", lit(0).alias("shard"), col("source").alias("target")
    )
    return enriched_edges.select(
        "source",
        pmod(xxhash64("target"), col("shards")).alias("shard"),
        "target",
        (damping * col("weight") / col("out_weight")).alias("share"),
    ).unionByName(self_loops, allowMissingColumns=True)


def _save_scores(scores: DataFrame) -> Saved:
    return save(
        scores,
        "scores",
        total=F.sum("score"),
        passed_on=F.sum(when(col("out_degree") > 0, col("score"))),
        change=F.max("change"),
        most_edges=F.max("out_degree"),
    )
