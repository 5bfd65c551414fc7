"""Hashtag co-occurrence counts, which are exact regardless of the number of tags per post.

The number of pairs is quadratic in a post's tag count, so candidates that cannot reach the minimum support
are pruned before pairs are generated:

* posts with identical tag sets are processed once, weighted by their post count;
* tags below the minimum support are dropped;
* a tag that occurs in too few posts with a *large* tag set (the ``crowded`` column) is not paired within those
  sets. Any frequent pair containing it also occurs in a small set, and its count is completed afterwards by
  looking up those few large sets;
* tags that occur in the same large sets are paired as one group, which is expanded only for frequent pairs.

The remaining tags of a large set are split into blocks to distribute pair generation across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from feedtide.operators.hashtags import count_tag_sets
from feedtide.operators.joins import salted_join_group_stats
from feedtide.storage.scratch import materialize, save

_PAIR_COLUMNS = ["tag_a", "tag_b", "posts_a", "posts_b"]


def find_frequent_pairs(
    posts: DataFrame, min_support: int = 3, crowded_above: int = 64
) -> DataFrame:
    """Return the tag pairs that co-occur in at least ``min_support`` posts, with their ``lift``.

    Sets with more than ``crowded_above`` tags are treated as large. This affects only the counting strategy,
    never the result.
    """
    tag_sets = save(
        count_tag_sets(posts),
        "tag-sets",
        tagged=F.sum("posts"),
        widest=F.max(F.size("tags")),
    )
    members = _explode_frequent_tags(tag_sets.rows, min_support, crowded_above)
    if tag_sets.count and tag_sets.figures["widest"] > crowded_above:
        pair_counts = _count_pairs_with_large_sets(members, min_support, crowded_above)
    else:
        pair_counts = _count_pairs(
            _collect_set_members(members).withColumn("partners", col("members"))
        )
    support_product = col("posts_a").cast("double") * col("posts_b")
    return pair_counts.filter(col("together") >= min_support).select(
        "tag_a",
        "tag_b",
        "together",
        "posts_a",
        "posts_b",
        (
            col("together").cast("double")
            * lit(tag_sets.figures["tagged"])
            / support_product
        ).alias("lift"),
    )


def _explode_frequent_tags(
    tag_sets: DataFrame, min_support: int, crowded_above: int
) -> DataFrame:
    """Return one row per set and frequent tag, with the tag's post count across all sets in ``tag_posts``."""
    members = tag_sets.select(
        "set_id",
        "posts",
        (F.size("tags") > crowded_above).alias("crowded"),
        explode("tags").alias("tag"),
    )
    tag_stats = members.groupBy("tag").agg(
        count("*").alias("sets"),
        F.sum("posts").alias("tag_posts"),
        F.sum(when(col("crowded"), col("posts"))).alias("crowded_posts"),
    )
    frequent_tags = materialize(
        tag_stats.filter(col("tag_posts") >= min_support), "frequent-tags"
    )
    return salted_join_group_stats(
        members, frequent_tags, "tag", size="sets", spread_by="set_id"
    )


def _collect_set_members(members: DataFrame) -> DataFrame:
    return (
        members.groupBy("set_id", "posts")
        .agg(sort_array(collect_list(struct("tag", "tag_posts"))).alias("members"))
        .filter(F.size("members") > 1)
    )


def _count_pairs(blocks: DataFrame) -> DataFrame:
    """Sum ``posts`` per pair ``tag_a < tag_b`` from ``members`` and ``partners``. Both arrays must be small."""
    return (
        blocks.select("posts", "partners", inline("members").alias("tag_a", "posts_a"))
        .select(
            "posts", "tag_a", "posts_a", inline("partners").alias("tag_b", "posts_b")
        )
        .filter(col("tag_a") < col("tag_b"))
        .groupBy(_PAIR_COLUMNS)
        .agg(F.sum("posts").alias("together"))
    )


def _count_pairs_with_large_sets(
    members: DataFrame, min_support: int, block_size: int
) -> DataFrame:
    is_deferred = col("crowded_posts") < min_support
    large_set_members = materialize(members.filter("crowded"), "crowded-sets")
    small_set_pairs = _count_pairs(
        _collect_set_members(members.filter(~col("crowded"))).withColumn(
            "partners", col("members")
        )
    )
    small_set_pairs = materialize(small_set_pairs, "ordinary-pairs")
    large_set_pairs = _count_pairs_by_group(
        large_set_members.filter(~is_deferred), small_set_pairs, min_support, block_size
    )
    pair_counts = materialize(small_set_pairs.unionByName(large_set_pairs), "pairs")
    deferred_members = large_set_members.filter(is_deferred)

    def find_shared_sets(deferred_column: str, other_column: str) -> DataFrame:
        candidates = pair_counts.join(
            deferred_members.select(
                col("tag").alias(deferred_column), "set_id", "posts"
            ),
            deferred_column,
        )
        matched = candidates.join(
            large_set_members.withColumnRenamed("tag", other_column),
            ["set_id", other_column],
            "semi",
        )
        return matched.select(*_PAIR_COLUMNS, "set_id", col("posts").alias("together"))

    deferred_counts = (
        find_shared_sets("tag_a", "tag_b")
        .union(find_shared_sets("tag_b", "tag_a"))
        .distinct()
        .drop("set_id")
    )
    return (
        pair_counts.unionByName(deferred_counts)
        .groupBy(_PAIR_COLUMNS)
        .agg(F.sum("together").alias("together"))
    )


def _count_pairs_by_group(
    members: DataFrame, candidate_pairs: DataFrame, min_support: int, block_size: int
) -> DataFrame:
    """Count large-set co-occurrences for ``candidate_pairs`` and for pairs that are frequent in large sets alone."""
    membership_hash = struct(
        *(bit_xor(xxhash64(lit(seed), "set_id")) for seed in range(2))
    )
    tag_groups = members.groupBy("tag", "tag_posts", "crowded_posts").agg(
        membership_hash.cast("string").alias("group")
    )
    tag_groups = materialize(tag_groups, "tag-groups")
    set_groups = (
        members.join(tag_groups, "tag").select("set_id", "posts", "group").distinct()
    )
    groups_as_tags = set_groups.withColumns({"tag": col("group"), "tag_posts": lit(0)})
    inter_group = _count_pairs(
        _build_block_pairs(_collect_set_members(groups_as_tags), block_size)
    ).select("tag_a", "tag_b", "together")
    intra_group = (
        tag_groups.select("group", "group", "crowded_posts")
        .toDF(*inter_group.columns)
        .distinct()
    )
    group_pairs = materialize(
        inter_group.union(intra_group).toDF("group_a", "group_b", "together"),
        "group-pairs",
    )

    group_members = tag_groups.groupBy("group").agg(
        sort_array(collect_list(struct("tag", "tag_posts"))).alias("members")
    )
    group_members = group_members.withColumn("first", _block_starts(block_size))
    group_members = materialize(
        group_members.select(
            "group", F.slice("members", "first", block_size).alias("members")
        ),
        "group-blocks",
    )
    left, right = col("one"), col("other")
    low = least(left, right)
    high = greatest(left, right)
    expanded_pairs = (
        group_pairs.filter(col("together") >= min_support)
        .join(group_members.toDF("group_a", "members"), "group_a")
        .join(group_members.toDF("group_b", "partners"), "group_b")
        .repartition(col("members")[0], col("partners")[0])
        .withColumn("one", explode("members"))
        .withColumn("other", explode("partners"))
        .filter((col("group_a") != col("group_b")) | (left < right))
        .select(
            low["tag"], high["tag"], low["tag_posts"], high["tag_posts"], "together"
        )
    )
    candidate_counts = (
        candidate_pairs.drop("together")
        .join(
            tag_groups.select(col("tag").alias("tag_a"), col("group").alias("one")),
            "tag_a",
        )
        .join(
            tag_groups.select(col("tag").alias("tag_b"), col("group").alias("other")),
            "tag_b",
        )
        .withColumns({"group_a": low, "group_b": high})
        .join(group_pairs.filter(col("together") < min_support), ["group_a", "group_b"])
    )
    return candidate_counts.select(*_PAIR_COLUMNS, "together").union(expanded_pairs)


def _build_block_pairs(tag_sets: DataFrame, size: int) -> DataFrame:
    """Pair each block of a set's sorted members with itself and with every later block."""
    return (
        tag_sets.withColumn("first", _block_starts(size))
        .withColumn("members", F.slice("members", "first", F.size("members")))
        .repartition("set_id", "first")
        .withColumn("second", _block_starts(size))
        .select(
            "posts", F.slice("members", 1, size), F.slice("members", "second", size)
        )
        .toDF("posts", "members", "partners")
    )


def _block_starts(size: int) -> Column:
    return explode(sequence(lit(1), F.size("members"), lit(size)))
