"""Encoding and decoding of the message log's wire format. Supports batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from feedtide import schemas
from feedtide.functions.columns import pushdown_barrier
from feedtide.functions.json_objects import (
    decode_object,
    encode_object,
    may_contain_string,
    utf8_text,
)
from feedtide.functions.times import epoch_micros, format_time, parse_time

ENGLISH = "en"

OK = "ok"
NOT_JSON = "not_json"
BAD_TIME = "bad_time"


def encode_entries(posts: DataFrame, id_column: str) -> DataFrame:
    """Serialize each post to a log entry: a UTF-8 JSON object with the five message keys, including nulls."""
    body = encode_object(
        "username",
        "content",
        "lang",
        format_time("created_at").alias("created_at"),
        "hashtags",
    )
    return posts.select(
        col(id_column).alias("message_id"),
        col("received_at").alias("logged_at"),
        body.cast("binary").alias("body"),
    )


def decode_fields(entries: DataFrame, schema: StructType) -> DataFrame:
    """Return each entry's id, log position and raw body fields, which are null if the body is not a JSON object."""
    metadata_columns = entries.drop("logged_at", "body").columns
    return entries.withColumn("message", _parse_body(schema)).select(
        *metadata_columns, "message.*"
    )


def decode_messages(
    entries: DataFrame, schema: StructType = schemas.MESSAGE
) -> DataFrame:
    """Add the parsed body fields, with ``created_at`` as a UTC timestamp, and a ``status`` column.

    The status is ``not_json`` if the body is not one complete UTF-8 JSON object, ``bad_time`` if its timestamp
    is missing or invalid, and ``ok`` otherwise. Malformed bodies never raise, and each body is parsed once.
    """
    status = when(col("message").isNull(), NOT_JSON).when(
        col("created_at").isNull(), BAD_TIME
    )
    return (
        entries.withColumn("message", _parse_body(schema))
        .select("*", "message.*")
        .withColumn("created_at", pushdown_barrier(parse_time("created_at")))
        .withColumn("status", status.otherwise(OK))
        .drop("message")
    )


def get_valid_messages(
    entries: DataFrame,
    schema: StructType = schemas.STREAM_MESSAGE,
    lang: str | None = None,
) -> DataFrame:
    """Return the id, arrival time and fields of messages with a valid timestamp.

    If ``lang`` is given, keep only messages whose language matches it exactly.
    """
    predicate = col("created_at").isNotNull()
    if lang is not None:
        entries = entries.filter(may_contain_string("body", lang))
        predicate &= col("lang") == lang
    return (
        decode_messages(entries, schema)
        .filter(predicate)
        .select("message_id", "logged_at", *schema.names)
    )


def lag_micros() -> Column:
    """Return a valid message's ingestion lag in microseconds; negative if the sender's clock runs ahead."""
    return epoch_micros("logged_at") - epoch_micros("created_at")


def _parse_body(schema: StructType) -> Column:
    return pushdown_barrier(decode_object(utf8_text("body"), schema))
