"""Tables maintained by streaming queries, in addition to those of the stream job.

Each function takes a stream of log entries or posts and defines one table. Any number of views can be run
together: ``runner.run(*(view.flow(warehouse) for view in views))``.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from feedtide import schemas
from feedtide.ml.sentiment import SentimentModel
from feedtide.operators.messages import ENGLISH, get_valid_messages
from feedtide.operators.posts import clean_english_texts
from feedtide.sources.dataset import stream_parquet
from feedtide.storage.folders import Folder
from feedtide.storage.warehouse import Warehouse
from feedtide.streaming import totals, windows
from feedtide.streaming.redeliveries import first_deliveries
from feedtide.streaming.replies import new_matches
from feedtide.streaming.runner import Flow


@dataclass(frozen=True)
class LiveView:
    """A stream and its target table. Rows are upserted by ``keys`` if given, otherwise appended."""

    table: str
    rows: DataFrame
    keys: Sequence[str] = ()

    def flow(self, warehouse: Warehouse) -> Flow:
        """Return the flow that keeps the table up to date."""
        if self.keys:
            return Flow.upserting(self.rows, warehouse, self.table, self.keys)
        return Flow.appending(self.rows, warehouse, self.table)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the current contents of the table."""
        table = (
            warehouse.keyed_table(self.table, self.keys)
            if self.keys
            else warehouse.table(self.table)
        )
        return table.read(self.rows.schema)


@dataclass(frozen=True)
class RememberingView:
    """Like a :class:`LiveView`, but keeps its state in a checkpoint subfolder instead of Spark's state store.

    ``news`` takes a batch, its load id and that folder, and yields the rows to append.
    """

    table: str
    rows: DataFrame
    news: Callable[[DataFrame, str, Folder], AbstractContextManager[DataFrame]]
    schema: StructType

    def flow(self, warehouse: Warehouse) -> Flow:
        """Return the flow that keeps the table up to date."""

        def append_new_rows(
            checkpoint_dir: Folder, batch: DataFrame, load_id: str
        ) -> bool:
            with self.news(batch, load_id, checkpoint_dir / "seen") as new_rows:
                warehouse.table(self.table).append(new_rows, load_id)
            return True

        return Flow(
            self.table,
            self.rows,
            lambda checkpoint_dir: partial(append_new_rows, checkpoint_dir),
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the current contents of the table."""
        return warehouse.table(self.table).read(self.schema)


def language_hours(entries: DataFrame) -> LiveView:
    """Define a view of hourly volume and mean length per language, updated as late messages arrive."""
    return LiveView(
        "language_hours",
        totals.language_hours(get_valid_messages(entries)),
        ("hour_start", "lang"),
    )


def user_totals(entries: DataFrame) -> LiveView:
    """Define a view of running totals for users with more than three English messages."""
    messages = get_valid_messages(entries, lang=ENGLISH)
    return LiveView(
        "live_user_totals", totals.aggregate_active_user_totals(messages), ("username",)
    )


def new_users(entries: DataFrame, lengths: DataFrame, checkpoints: Folder) -> LiveView:
    """Define a view of authors of English messages who were not in the length table when the view first started."""
    users = lengths.select("username").distinct()
    checkpoints.publish("known_users", users.write.parquet)
    known_users = stream_parquet(
        entries.sparkSession, (checkpoints / "known_users").path, users.schema
    )
    messages = get_valid_messages(entries, schemas.MESSAGE_AUTHOR, ENGLISH)
    return LiveView(
        "new_users", totals.detect_new_users(messages, known_users), ("username",)
    )


def hashtag_reach(entries: DataFrame) -> LiveView:
    """Define a view of the estimated number of distinct users per hashtag and hour."""
    messages = get_valid_messages(entries, schemas.MESSAGE_TAGS)
    return LiveView(
        "hashtag_reach", totals.estimate_tag_reach(messages), ("hour_start", "tag")
    )


def hashtag_windows(entries: DataFrame) -> LiveView:
    """Define a view of hashtag counts in ten-minute windows that slide every five minutes."""
    return LiveView(
        "hashtag_windows",
        windows.count_per_tag(get_valid_messages(entries, schemas.MESSAGE_TAGS)),
    )


def user_sessions(entries: DataFrame) -> LiveView:
    """Define a view of each user's closed posting sessions."""
    messages = get_valid_messages(entries, schemas.MESSAGE_AUTHOR)
    return LiveView("user_sessions", windows.sessionize_messages(messages))


def sentiment_windows(entries: DataFrame, model: SentimentModel) -> LiveView:
    """Define a view of the per-minute sentiment of English messages."""
    scored = model.score(clean_english_texts(get_valid_messages(entries, lang=ENGLISH)))
    return LiveView("sentiment_windows", windows.aggregate_sentiment_per_window(scored))


def unique_posts(entries: DataFrame) -> RememberingView:
    """Define a view of the log's posts, deduplicated across redeliveries."""
    messages = get_valid_messages(entries).select(schemas.UNIQUE_POST.names)
    return RememberingView(
        "unique_posts", messages, first_deliveries, schemas.UNIQUE_POST
    )


def quick_replies(posts: DataFrame) -> RememberingView:
    """Define a view of replies created within an hour of their parent post."""
    projected = posts.select("post_id", "in_reply_to_id", "username", "created_at")
    return RememberingView("quick_replies", projected, new_matches, schemas.QUICK_REPLY)
