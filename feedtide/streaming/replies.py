"""Join replies to their parent posts, regardless of arrival order or lateness.

Spark's stream-stream join is a poor fit. It cannot spread the replies to a viral post across tasks without
replicating every post in state, and it drops rows that arrive behind the watermark. Instead, each micro-batch
uses a regular batch join against a narrow Parquet projection of the posts seen so far.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count

from feedtide import schemas
from feedtide.functions.times import SECOND, epoch_micros, period_number
from feedtide.operators.joins import salted_join_group_stats
from feedtide.operators.posts import deduplicate_posts
from feedtide.storage.folders import Folder
from feedtide.storage.scratch import save
from feedtide.streaming.memory import TimeSlotStateStore

_POST_STATE_SCHEMA = (
    "post_id long, parent_id long, username string, micros long, slot long"
)


@contextmanager
def new_matches(
    posts: DataFrame, load_id: str, seen: Folder, within_seconds: int = 3600
) -> Iterator[DataFrame]:
    """Yield the batch's new reply-parent matches, and record its posts in ``seen`` after the matches are written.

    A reply matches if it was created at most ``within_seconds`` after its parent. Posts are stored in time slots of
    that length, so a batch reads state only for its own slots and the adjacent ones.
    """
    state_store = TimeSlotStateStore(seen, _POST_STATE_SCHEMA)
    window_micros = within_seconds * SECOND
    with ExitStack() as stack:
        batch = stack.enter_context(
            save(
                _to_state_rows(posts, window_micros),
                "arrivals",
                slots=collect_set("slot"),
            )
        )
        state_df = state_store.recall(
            {slot + offset for slot in batch.figures["slots"] for offset in (-1, 0, 1)}
        )
        # Running the semi join first lets Spark broadcast a small batch, which the anti join alone would not allow.
        duplicates_df = state_df.join(batch.rows, "post_id", "semi")
        new_posts_df = stack.enter_context(
            save(batch.rows.join(duplicates_df, "post_id", "anti"), "fresh-posts")
        ).rows

        pending_replies_df = state_df.join(
            new_posts_df.select(col("post_id").alias("parent_id")), "parent_id", "semi"
        )
        replies = new_posts_df.unionByName(pending_replies_df).filter(
            col("parent_id") != col("post_id")
        )
        replies = stack.enter_context(save(replies, "replies"))
        parents_df = stack.enter_context(
            save(
                _find_parent_posts(replies.rows, new_posts_df.unionByName(state_df)),
                "parents",
            )
        ).rows
        pairs_df = salted_join_group_stats(
            replies.rows,
            parents_df,
            "parent_id",
            "replies",
            "post_id",
            largest=replies.count,
        )
        delay_micros = col("micros") - col("parent_micros")
        yield (
            pairs_df.filter(delay_micros.between(0, window_micros))
            .select(
                "post_id", "parent_id", "username", "parent_user", delay_micros / SECOND
            )
            .toDF(*schemas.QUICK_REPLY.names)
        )
        state_store.remember(new_posts_df, load_id)


def _to_state_rows(posts: DataFrame, slot_micros: int) -> DataFrame:
    return deduplicate_posts(
        posts.filter(col("created_at").isNotNull()),
        col("in_reply_to_id").alias("parent_id"),
        "username",
        epoch_micros("created_at").alias("micros"),
        period_number("created_at", slot_micros).alias("slot"),
    )


def _find_parent_posts(replies: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the parent posts of the given replies, with each post's reply count in the ``replies`` column."""
    candidates_df = posts.select("post_id", "username", "micros").toDF(
        "parent_id", "parent_user", "parent_micros"
    )
    return (
        replies.groupBy("parent_id")
        .agg(count("*").alias("replies"))
        .join(candidates_df, "parent_id")
    )
