"""Incremental merge logic for applying new data to stored tables.

The upsert functions return only the changed rows, and no rows if the data has already been applied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from feedtide import schemas
from feedtide.functions.columns import or_unknown
from feedtide.functions.times import MINUTE, floor_time
from feedtide.operators.messages import get_valid_messages
from feedtide.operators.reports import add_user_totals
from feedtide.operators.statuses import DELETE
from feedtide.storage.scratch import materialize

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"
DELETED = "deleted"

MINUTE_KEYS = ["window_start", "lang"]

_MUTABLE_COLUMNS = ("username", "content", "lang", "hashtags")


def compute_user_total_upserts(
    stored_totals: DataFrame, load_totals: DataFrame
) -> DataFrame:
    """Return the updated totals for the users present in a load."""
    load_totals = materialize(load_totals, "load-totals")
    return add_user_totals(
        stored_totals.join(load_totals, "username", "semi").unionByName(load_totals)
    )


def build_initial_minute_counts(counts: DataFrame) -> DataFrame:
    """Aggregate stored counts to one row per minute and language, with ``added`` initialized to 0."""
    return counts.groupBy(MINUTE_KEYS).agg(
        F.sum("toots").alias("toots"),
        lit(0).cast("long").alias("added"),
        lit(KEPT).alias("outcome"),
    )


def extract_message_minutes(entries: DataFrame) -> DataFrame:
    """Return the ``message_id``, minute and language of each valid message, regardless of language or lateness."""
    return get_valid_messages(entries, schemas.MESSAGE_HEAD).select(
        "message_id",
        floor_time("created_at", MINUTE).alias("window_start"),
        or_unknown("lang").alias("lang"),
    )


def compute_minute_count_upserts(
    stored_counts: DataFrame, merged_messages: DataFrame
) -> DataFrame:
    """Return upserts for the minutes whose ``added`` differs from their count in ``merged_messages``.

    ``merged_messages`` must contain all messages for those minutes, not just the new ones.
    """
    expected_counts = materialize(
        merged_messages.groupBy(MINUTE_KEYS).agg(count("*").alias("messages")),
        "due-counts",
    )
    return (
        expected_counts.join(
            stored_counts.join(expected_counts, MINUTE_KEYS, "semi"),
            MINUTE_KEYS,
            "left",
        )
        .filter(~col("messages").eqNullSafe(col("added")))
        .select(
            *MINUTE_KEYS,
            (coalesce(col("toots") - col("added"), lit(0)) + col("messages")).alias(
                "toots"
            ),
            col("messages").alias("added"),
            _outcome_after_change(col("outcome")).alias("outcome"),
        )
    )


def build_initial_archive(posts: DataFrame) -> DataFrame:
    """Build the initial archive from deduplicated posts, before any event is applied."""
    return (
        posts.select(schemas.POST.names)
        .distinct()
        .withColumns(
            {
                "edited_at": lit(None).cast(schemas.UTC_TIME),
                "event_id": lit(None).cast("long"),
                "outcome": lit(KEPT),
            }
        )
    )


def compute_post_upserts(archive: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the archive rows that valid status events insert, update or delete.

    Deletes take precedence, followed by the latest edit time, then the highest event id. Rows store these
    fields and deleted posts remain as tombstones, so the merge is idempotent and handles out-of-order
    events.
    """
    precedence = _merge_precedence(
        col("kind") == DELETE, col("edited_at"), col("event_id")
    )
    top_event = F.max(
        struct(precedence.alias("rank"), "received_at", "created_at", *_MUTABLE_COLUMNS)
    )
    deduped_changes = materialize(
        changes.groupBy(col("status_id").alias("post_id")).agg(top_event.alias("new")),
        "winning-events",
    )
    matched = archive.join(deduped_changes, "post_id", "semi").select(
        "post_id", struct("*").alias("old")
    )
    new, old = col("new"), col("old")
    old_precedence = _merge_precedence(
        old["outcome"] == DELETED, old["edited_at"], old["event_id"]
    )
    is_deleted = new["rank"]["deleted"]
    merged_values = {
        name: old[name] for name in schemas.POST.names if name != "post_id"
    }
    merged_values |= {
        name: coalesce(old[name], new[name]) for name in ("received_at", "created_at")
    }
    merged_values |= {name: new[name] for name in _MUTABLE_COLUMNS}
    return (
        deduped_changes.join(matched, "post_id", "left")
        .filter(old.isNull() | (new["rank"] > old_precedence))
        .select(
            "post_id",
            *(
                when(~is_deleted, value).alias(name)
                for name, value in merged_values.items()
            ),
            new["rank"]["edited_at"].alias("edited_at"),
            new["rank"]["event_id"].alias("event_id"),
            when(is_deleted, DELETED)
            .otherwise(_outcome_after_change(old["outcome"]))
            .alias("outcome"),
        )
    )


def drop_tombstones(archive: DataFrame) -> DataFrame:
    """Filter out the tombstone rows that mark deleted posts."""
    return archive.filter(col("outcome") != DELETED)


def _merge_precedence(
    is_deleted: Column, edited_at: Column, event_id: Column
) -> Column:
    """Build the sort key that resolves merge conflicts. Structs compare field by field, with null lowest."""
    return struct(
        is_deleted.alias("deleted"),
        edited_at.alias("edited_at"),
        event_id.alias("event_id"),
    )


def _outcome_after_change(previous_outcome: Column) -> Column:
    """Return a changed row's outcome relative to the initial table, so inserted rows stay ``inserted``."""
    return when(previous_outcome.isin(KEPT, UPDATED), UPDATED).otherwise(INSERTED)
