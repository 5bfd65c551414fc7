"""Helpers for building small test inputs and comparing results row by row."""

import io
import json
import math
import os
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from feedtide import schemas
from feedtide.sources.literals import create_arrow_dataframe
from feedtide.sources.message_log import FolderLog
from feedtide.storage.warehouse import Warehouse

NOON = datetime(2025, 3, 5, 12)


def get_dataset_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample datasets sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(minutes: float = 0, seconds: float = 0, days: float = 0) -> datetime:
    """Return the timestamp at the given offset from `NOON`, the tests' reference time."""
    return NOON + timedelta(days=days, minutes=minutes, seconds=seconds)


def make_message_body(created_at: datetime | str | None = NOON, **fields) -> bytes:
    """Build a JSON message body. Defaults to an English message by `ann`; `fields` override the defaults."""
    timestamp = (
        f"{created_at}+00:00" if isinstance(created_at, datetime) else created_at
    )
    message = {
        "username": "ann",
        "content": "hi",
        "lang": "en",
        "created_at": timestamp,
        "hashtags": [],
    }
    return json.dumps(message | fields).encode()


def create_log_entries_df(
    spark: SparkSession,
    bodies: Iterable[bytes | None],
    first_id: int = 1,
    logged_at=NOON,
) -> DataFrame:
    rows = [
        (message_id, logged_at, value)
        for message_id, value in enumerate(bodies, start=first_id)
    ]
    return create_arrow_dataframe(spark, rows, schemas.LOG_ENTRY)


def append_messages(
    log: FolderLog, *bodies: bytes | None, logged_at: datetime = NOON
) -> None:
    """Append a batch of messages to a log. Message ids in batch n (zero-based) start at 1000 * n + 1."""
    batch_index = len(log.folder.names())
    log.append(
        create_log_entries_df(
            log.folder.spark, bodies, 1000 * batch_index + 1, logged_at
        ),
        str(batch_index),
    )


@dataclass(frozen=True)
class FailingWarehouse:
    """Warehouse wrapper that raises when a given batch is appended to a given table, before or after the write."""

    warehouse: Warehouse
    name: str
    batch: int
    after_writing: bool = False

    def table(self, name: str):
        return (
            SimpleNamespace(append=self._append)
            if name == self.name
            else self.warehouse.table(name)
        )

    def _append(self, df: DataFrame, load_id: str) -> bool:
        table = self.warehouse.table(self.name)
        if not load_id.endswith(f"-{self.batch}"):
            return table.append(df, load_id)
        if self.after_writing:
            table.append(df, load_id)
        raise OSError("the table is down")


def make_status_payload(created_at: datetime | str = NOON, **fields) -> str:
    """Build a JSON status payload. Defaults to an English status by `ann`; `fields` override the defaults."""
    timestamp = (
        f"{created_at.isoformat()}Z" if isinstance(created_at, datetime) else created_at
    )
    payload = {
        "account": {"username": "ann"},
        "content": "hi",
        "language": "en",
        "tags": [],
    }
    return json.dumps(payload | {"created_at": timestamp} | fields)


def create_status_events_df(
    spark: SparkSession, events: Iterable[tuple], first_id: int = 1
) -> DataFrame:
    """Create a DataFrame of status events from (kind, status id, payload) tuples."""
    rows = [
        (event_id, NOON, *event)
        for event_id, event in enumerate(events, start=first_id)
    ]
    return create_arrow_dataframe(spark, rows, schemas.STATUS_EVENT)


def make_post(post_id: int, **fields) -> dict:
    defaults = {
        "received_at": NOON,
        "created_at": NOON,
        "username": "ann",
        "content": "hi",
        "lang": "en",
    }
    return {"post_id": post_id} | defaults | fields


def create_posts_df(spark: SparkSession, posts: Iterable[dict]) -> DataFrame:
    return create_arrow_dataframe(
        spark, [tuple(map(row.get, schemas.POST.names)) for row in posts], schemas.POST
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    table = df.select(*(columns or ["*"])).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_row_sort_key,
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each Parquet table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as out:
        df.explain("formatted")
    return out.getvalue()


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that `df` has exactly the expected rows, ignoring order and comparing floats to nine significant digits."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        assert (
            df.columns == expected.columns
        ), f"{df.columns} are not {expected.columns}"
        assert_rows_equal(df, expected.fetchall())


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
