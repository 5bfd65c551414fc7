"""Explicit schemas for all job inputs. Schemas are never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
UTC_TIME = TimestampNTZType()
TEXT_LIST = ArrayType(TEXT)


def build_struct(**fields: DataType) -> StructType:
    """Build a struct type with the given nullable fields, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Raw status payload from the social network.
STATUS = build_struct(
    account=build_struct(username=TEXT, server=TEXT, bot=TEXT),
    content=TEXT,
    language=TEXT,
    created_at=TEXT,
    edited_at=TEXT,
    tags=ArrayType(build_struct(name=TEXT)),
)

# Log message schemas: as published, as read by the streaming job, and as read by the tail job.
MESSAGE = build_struct(
    username=TEXT, content=TEXT, lang=TEXT, created_at=TEXT, hashtags=TEXT_LIST
)
STREAM_MESSAGE = build_struct(username=TEXT, content=TEXT, lang=TEXT, created_at=TEXT)
TAIL_MESSAGE = build_struct(
    id=TEXT,
    timestamp=TEXT,
    username=TEXT,
    content=TEXT,
    hashtags=TEXT_LIST,
    favourites=TEXT,
    reblogs=TEXT,
)
# Pruned schemas that avoid parsing the content field.
MESSAGE_HEAD = build_struct(lang=TEXT, created_at=TEXT)
MESSAGE_AUTHOR = build_struct(username=TEXT, lang=TEXT, created_at=TEXT)
MESSAGE_TAGS = build_struct(username=TEXT, created_at=TEXT, hashtags=TEXT_LIST)

LOG_ENTRY = build_struct(message_id=LONG, logged_at=UTC_TIME, body=BinaryType())
PARTITIONED_ENTRY = StructType(
    [*LOG_ENTRY, *build_struct(log_partition=LONG, log_offset=LONG)]
)
CHECKED_MESSAGE = build_struct(
    message_id=LONG,
    status=TEXT,
    username=TEXT,
    content=TEXT,
    lang=TEXT,
    created_at=UTC_TIME,
    hashtags=TEXT_LIST,
)
STATUS_EVENT = build_struct(
    event_id=LONG, received_at=UTC_TIME, kind=TEXT, status_id=LONG, payload=TEXT
)
POST = build_struct(
    post_id=LONG,
    received_at=UTC_TIME,
    created_at=UTC_TIME,
    username=TEXT,
    content=TEXT,
    lang=TEXT,
    hashtags=TEXT_LIST,
    in_reply_to_id=LONG,
    favourites=LONG,
    reblogs=LONG,
)
UNIQUE_POST = build_struct(username=TEXT, created_at=UTC_TIME, lang=TEXT, content=TEXT)
QUICK_REPLY = build_struct(
    reply_id=LONG,
    parent_id=LONG,
    reply_user=TEXT,
    parent_user=TEXT,
    delay_seconds=DoubleType(),
)

# The streaming job's two output tables. The count column is named `toots` in long-term storage.
COUNT_WINDOW = build_struct(
    window_start=UTC_TIME, window_end=UTC_TIME, lang=TEXT, count=LONG
)
COUNT_HISTORY = build_struct(
    window_start=UTC_TIME, window_end=UTC_TIME, lang=TEXT, toots=LONG
)
LENGTH_WINDOW = build_struct(
    window_start=UTC_TIME, window_end=UTC_TIME, username=TEXT, avg_len=DoubleType()
)

LABELLED_LINE = build_struct(
    target=IntegerType(),
    ids=LONG,
    tweet_date=TEXT,
    flag=TEXT,
    tweet_user=TEXT,
    tweet=TEXT,
)
LABELLED_TWEET = StructType([StructField("row_id", LONG), *LABELLED_LINE])
RAW_LINE = build_struct(line_id=LONG, raw_line=BinaryType())
STOP_WORD = build_struct(word=TEXT)
SENTENCE = build_struct(sentence_id=LONG, sentence=TEXT)
