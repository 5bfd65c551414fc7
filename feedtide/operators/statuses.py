"""Parsing, validation and flattening of status events into posts. Supports batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, coalesce, col, json_object_keys, when

from feedtide import schemas
from feedtide.functions.columns import UNKNOWN, pushdown_barrier
from feedtide.functions.json_objects import decode_object
from feedtide.functions.times import parse_iso_time
from feedtide.operators.messages import BAD_TIME, NOT_JSON

NEW_POST = "update"
EDIT = "status.update"
DELETE = "delete"

NO_ACCOUNT, NO_TAGS = "no_account", "no_tags"
PUBLISH_REJECT_REASONS = (NOT_JSON, NO_ACCOUNT, NO_TAGS, BAD_TIME)


def parse_new_posts(events: DataFrame) -> DataFrame:
    """Parse new-post events into post fields, with a reject reason in ``problem`` if they cannot be published.

    A payload must be a complete JSON object with an account object, a tags array and a valid timestamp.
    """
    reject_reason = (
        _payload_reject_reason()
        .when(col("hashtags").isNull(), NO_TAGS)
        .when(col("created_at").isNull(), BAD_TIME)
    )
    return _with_reject_reason(events.filter(col("kind") == NEW_POST), reject_reason)


def parse_post_changes(events: DataFrame) -> DataFrame:
    """Parse all events into post fields, setting ``problem`` if they cannot be applied to an archive.

    A delete needs only a status id. A new post or an edit also needs a payload with an account object.
    """
    reject_reason = (
        when(col("status_id").isNull(), "no_status_id")
        .when(col("kind").isin(NEW_POST, EDIT), _payload_reject_reason())
        .when(col("kind") != DELETE, "unknown_kind")
    )
    return _with_reject_reason(events, reject_reason)


def rejected_events(checked: DataFrame) -> DataFrame:
    """Return the events that failed validation, with their original columns and ``problem``."""
    return checked.filter(col("problem").isNotNull()).select(
        *schemas.STATUS_EVENT.names, "problem"
    )


def filter_valid_events(checked: DataFrame) -> DataFrame:
    """Return the events that passed validation (``problem`` is null)."""
    return checked.filter(col("problem").isNull()).drop("payload", "problem")


def _with_reject_reason(events: DataFrame, reject_reason: Column) -> DataFrame:
    """Flatten events and add ``problem``. Only rejected events keep the payload, to avoid storing data twice."""
    payload = when(col("problem").isNotNull(), col("payload"))
    return (
        _flatten(events)
        .withColumn("problem", reject_reason)
        .withColumn("payload", payload)
        .drop("status")
    )


def _flatten(events: DataFrame) -> DataFrame:
    """Extract the payload fields. ``lang`` is ``unknown`` only if its key is missing; explicit nulls stay null."""
    is_language_missing = ~array_contains(json_object_keys("payload"), "language")
    parsed = events.withColumn(
        "status", pushdown_barrier(decode_object(col("payload"), schemas.STATUS))
    )
    return parsed.withColumns(
        {
            "username": col("status.account.username"),
            "server": col("status.account.server"),
            "is_bot": col("status.account.bot").eqNullSafe("true"),
            "content": col("status.content"),
            "lang": coalesce("status.language", when(is_language_missing, UNKNOWN)),
            "created_at": parse_iso_time("status.created_at"),
            "edited_at": parse_iso_time("status.edited_at"),
            "hashtags": col("status.tags.name"),
        }
    )


def _payload_reject_reason() -> Column:
    return when(col("status").isNull(), NOT_JSON).when(
        col("status.account").isNull(), NO_ACCOUNT
    )
