"""Hashtag community detection by modularity maximization, without materializing the edge list.

The edge weight between two tags is the number of posts in which they co-occur. The edge count is quadratic in
the number of tags per post, so the algorithm uses (tag set, tag) rows instead: a tag's edge weight to a community
is the number of co-occurring tags from that community, summed over its posts. In each iteration, the two most
frequent communities in a tag set are the move candidates for its tags. Two iterations that merge whole communities
alternate with one that reassigns individual tags, as in the Louvain method (Blondel et al., 2008).

Moves are heuristic, but modularity is computed exactly for every iteration, and the best assignment is returned.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from feedtide.operators.hashtags import count_tag_sets
from feedtide.operators.joins import salted_join_group_stats
from feedtide.storage.scratch import Saved, materialize, save

# The unit reassigned in an iteration, as (key column, weighted degree column).
_COMMUNITY_LEVEL = ("community", "volume")
_TAG_LEVEL = ("tag", "strength")
_SCHEDULE = (_COMMUNITY_LEVEL, _COMMUNITY_LEVEL, _TAG_LEVEL)


def tag_communities(posts: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Return ``tag``, ``strength`` (weighted degree) and ``community`` for each tag that co-occurs with another.

    Each community is labelled with its lexicographically smallest tag. The search stops when two consecutive
    iterations yield a relative modularity gain of at most ``min_gain``. The result is deterministic.
    """
    occurrences = materialize(
        count_tag_sets(posts)
        .filter(size("tags") > 1)
        .select(
            "set_id", "posts", size("tags").alias("size"), explode("tags").alias("tag")
        ),
        "tag-uses",
    )
    strengths = occurrences.groupBy("tag").agg(
        F.sum(col("posts") * (col("size") - 1)).alias("strength")
    )
    initial = save(
        strengths.withColumn("community", col("tag")),
        "communities",
        total=F.sum("strength"),
    )
    members = (
        _optimize_modularity(occurrences, initial, min_gain)
        if initial.count
        else initial.rows
    )

    labels = members.groupBy("community").agg(
        F.min("tag").alias("name"), count("*").alias("tags")
    )
    labelled = salted_join_group_stats(
        members,
        labels,
        "community",
        size="tags",
        spread_by="tag",
        largest=initial.count,
    )
    return labelled.select("tag", "strength", col("name").alias("community"))


def _optimize_modularity(
    occurrences: DataFrame, initial: Saved, min_gain: float
) -> DataFrame:
    total_weight = initial.figures["total"]
    members = initial.rows
    membership_history = []
    modularities = []
    for unit_col, weight_col in cycle(_SCHEDULE):
        moves = save(
            _select_moves(
                _community_edge_weights(
                    occurrences,
                    _with_volumes(members, initial.count),
                    unit_col,
                    weight_col,
                ),
                total_weight,
                merging=unit_col == "community",
            ),
            "moves",
            inside=F.sum("inside"),
            squared_volumes=F.sum(col("weight").cast("decimal(19)") * col("volume")),
        )
        membership_history.append(members)
        modularities.append(
            moves.figures["inside"] / total_weight
            - int(moves.figures["squared_volumes"]) / total_weight**2
        )
        if _has_converged(modularities, min_gain):
            break
        with_targets = members.join(
            moves.rows.select(col("unit").alias(unit_col), "target"), unit_col
        )
        members = materialize(
            with_targets.select(
                "tag", "strength", coalesce("target", "community").alias("community")
            ),
            "communities",
        )
        moves.discard()
    return membership_history[modularities.index(max(modularities))]


def _has_converged(modularities: list[float], min_gain: float) -> bool:
    earlier = modularities[:-2]
    latest = modularities[-2:]
    return bool(earlier) and max(latest) - max(earlier) <= min_gain * abs(max(earlier))


def _with_volumes(members: DataFrame, tag_count: int) -> DataFrame:
    volumes = members.groupBy("community").agg(
        F.sum("strength").alias("volume"), count("*").alias("tags")
    )
    return salted_join_group_stats(
        members, volumes, "community", size="tags", spread_by="tag", largest=tag_count
    )


def _community_edge_weights(
    occurrences: DataFrame, members: DataFrame, unit_col: str, weight_col: str
) -> DataFrame:
    """Compute each unit's edge weight to its own community and to the top two communities in each of its tag sets."""
    tag_set_window = Window.partitionBy("set_id")
    community_tag_count = count("*").over(
        tag_set_window.orderBy("community").rangeBetween(0, 0)
    )
    own_community = struct(
        "present", "volume", _tie_breaker("community").alias("lot"), "community"
    )
    with_top_communities = (
        occurrences.join(members, "tag")
        .withColumn("present", community_tag_count)
        .withColumn("own", own_community)
        .withColumn("first", F.max("own").over(tag_set_window))
        .withColumn(
            "second",
            F.max(when(col("own") != col("first"), col("own"))).over(tag_set_window),
        )
    )
    candidates = [
        when(col(column) != col("own"), col(column)) for column in ("first", "second")
    ]
    is_own_community = col("puller.community") == col("community")
    return (
        with_top_communities.withColumn("puller", explode(array("own", *candidates)))
        .filter(col("puller").isNotNull())
        .groupBy(
            col(unit_col).alias("unit"),
            col(weight_col).alias("weight"),
            "community",
            "volume",
            col("puller.community").alias("target"),
            col("puller.volume").alias("target_volume"),
        )
        .agg(
            F.sum(
                col("posts") * (col("puller.present") - is_own_community.cast("int"))
            ).alias("pull")
        )
    )


def _select_moves(
    edge_weights: DataFrame, total_weight: int, merging: bool
) -> DataFrame:
    """Return each unit's intra-community edge weight (``inside``) and the ``target`` community to move to, if any.

    A community only merges into a larger one, which prevents swaps. Merge gains are penalized by the target's
    volume so that a very frequent tag does not absorb other communities before they have formed.
    """
    is_own_community = col("target") == col("community")
    weight_fraction = col("weight") / total_weight
    gain = col("pull") - weight_fraction * col("target_volume")
    score = gain / sqrt("target_volume") if merging else gain
    candidate = struct(
        score.alias("appeal"),
        _community_sort_key("target_volume", "target").alias("standing"),
    )
    best_candidates = edge_weights.groupBy("unit", "weight", "community", "volume").agg(
        F.sum(when(is_own_community, col("pull"))).alias("inside"),
        F.max(when(~is_own_community, candidate)).alias("best"),
    )
    if merging:
        should_move = (col("best.appeal") > 0) & (
            col("best.standing") > _community_sort_key("volume", "community")
        )
    else:
        should_move = col("best.appeal") > col("inside") - weight_fraction * (
            col("volume") - col("weight")
        )
    target = when(should_move, col("best.standing.community"))
    return best_candidates.select(
        "unit", "weight", "volume", "inside", target.alias("target")
    )


def _community_sort_key(volume_col: str, community_col: str) -> Column:
    return struct(
        col(volume_col).alias("volume"),
        _tie_breaker(community_col).alias("lot"),
        col(community_col).alias("community"),
    )


def _tie_breaker(community_col: str) -> Column:
    """Break ties by hash. Ordering by name would merge a chain of tied communities only one link per iteration."""
    return xxhash64(community_col)
