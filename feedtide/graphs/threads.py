"""Reply thread reconstruction by pointer jumping: a thread of depth *d* takes about log2(*d*) passes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, lit, struct

from feedtide.operators.joins import salted_join_group_stats
from feedtide.operators.posts import deduplicate_posts
from feedtide.storage.scratch import Saved, materialize, save

# Maximum number of ids to broadcast. Broadcasting avoids shuffling all resolved replies in the final passes.
_BROADCAST_IDS = 1_000_000


def threads(posts: DataFrame) -> DataFrame:
    """Return each post's ``root_id``, ``depth`` and ``thread_size``.

    A post is a root if it has no parent or its parent is not in the table. All three values are null for
    a post whose ancestor chain contains a cycle.
    """
    nodes = materialize(
        deduplicate_posts(posts, col("in_reply_to_id").alias("ancestor")), "posts"
    )
    replies = _resolve_roots(
        nodes.join(nodes.select(col("post_id").alias("ancestor")), "ancestor", "semi")
    )

    resolved = replies.filter("at_root").select(
        "post_id", col("ancestor").alias("root_id"), "depth"
    )
    sizes = materialize(
        resolved.groupBy("root_id").agg((count("*") + 1).alias("thread_size")),
        "thread-sizes",
    )
    roots = (
        nodes.join(replies, "post_id", "anti")
        .select("post_id", col("post_id").alias("root_id"), lit(0).alias("depth"))
        .join(sizes, "root_id", "left")
        .fillna({"thread_size": 1})
    )
    return (
        salted_join_group_stats(
            resolved, sizes, "root_id", size="thread_size", spread_by="post_id"
        )
        .unionByName(roots)
        .unionByName(
            replies.filter(~col("at_root")).select("post_id"), allowMissingColumns=True
        )
        .select("post_id", "root_id", col("depth").cast("int"), "thread_size")
    )


def _resolve_roots(replies: DataFrame) -> DataFrame:
    """Advance each reply's ``ancestor`` until it is ``at_root``, accumulating the ``depth``.

    Depths are contiguous, so once a pass resolves no replies, none of the remaining ones has a root.
    """
    current = _save_pass(
        replies.withColumns({"depth": lit(1).cast("long"), "at_root": lit(False)})
    )
    resolved: list[DataFrame] = []
    while unresolved_count := current.count - current.figures["arrived"]:
        all_replies = reduce(DataFrame.unionByName, resolved, current.rows)
        resolved.append(current.rows.filter("at_root"))
        current = _save_pass(
            _pointer_jump(
                current.rows.filter(~col("at_root")), unresolved_count, all_replies
            )
        )
        if not current.figures["arrived"]:
            break
    return reduce(DataFrame.unionByName, resolved, current.rows)


def _pointer_jump(
    unresolved: DataFrame, unresolved_count: int, all_replies: DataFrame
) -> DataFrame:
    """Point each unresolved reply at its ancestor's ancestor. An ancestor not in ``all_replies`` is a root."""
    ancestors = all_replies.select(
        col("post_id").alias("ancestor"),
        struct("ancestor", "depth", "at_root").alias("above"),
    )
    if unresolved_count <= _BROADCAST_IDS:
        ancestors = ancestors.join(
            broadcast(unresolved.select("ancestor")), "ancestor", "semi"
        )
    return unresolved.join(ancestors, "ancestor", "left").select(
        "post_id",
        coalesce("above.ancestor", "ancestor").alias("ancestor"),
        (col("depth") + coalesce("above.depth", lit(0))).alias("depth"),
        coalesce("above.at_root", lit(True)).alias("at_root"),
    )


def _save_pass(replies: DataFrame) -> Saved:
    return save(replies, "ancestors", arrived=count_if("at_root"))
