"""Deduplication of posts that the message log delivers more than once."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sha2, unhex

from feedtide import schemas
from feedtide.functions.json_objects import encode_object
from feedtide.functions.times import HOUR, epoch_micros, period_number
from feedtide.storage.folders import Folder
from feedtide.storage.scratch import save
from feedtide.streaming.memory import TimeSlotStateStore


@contextmanager
def first_deliveries(
    messages: DataFrame, load_id: str, seen: Folder
) -> Iterator[DataFrame]:
    """Yield the distinct posts not seen in earlier batches, and record them in ``seen`` after the caller writes them.

    Messages with the same user, time, language and content are duplicates. Each post's SHA-256 digest is retained
    indefinitely under its event-time hour. Duplicates share that hour, so a batch reads state only for the hours
    it contains, and there is no lateness limit for either new posts or duplicates.
    """
    state_store = TimeSlotStateStore(seen, "digest binary, slot long")
    dedup_key = encode_object(
        "username", "lang", "content", epoch_micros("created_at").alias("micros")
    )
    state_columns = {
        "digest": unhex(sha2(dedup_key, 256)),
        "slot": period_number("created_at", HOUR),
    }
    posts_df = (
        messages.select(schemas.UNIQUE_POST.names).distinct().withColumns(state_columns)
    )
    with save(posts_df, "arrivals", slots=collect_set("slot")) as batch:
        # Duplicates are rare, so finding them first lets Spark broadcast them instead of shuffling post content.
        duplicates_df = state_store.recall(batch.figures["slots"]).join(
            batch.rows, "digest", "semi"
        )
        new_posts_df = batch.rows.join(duplicates_df, "digest", "anti")
        yield new_posts_df.select(schemas.UNIQUE_POST.names)
        state_store.remember(new_posts_df.select(*state_columns), load_id)
