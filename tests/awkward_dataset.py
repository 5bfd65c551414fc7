"""Generate a small dataset of edge cases. All data, including the malformed text, is synthetic.

Values are sampled from short lists, so ties, duplicates and boundary values are frequent. Timestamps span midnight,
a Monday and the start of daylight saving time in the test session's time zone.
"""

import json
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from itertools import count, cycle
from pathlib import Path
from random import Random

import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema

from feedtide.sources.dataset import TABLE_SCHEMAS, table_path

START = datetime(2025, 3, 8, 22)
NAMES = ["bot"] * 8 + [
    "ann",
    "Ann",
    "bo",
    "cy_1",
    "dee",
    "unknown",
    "",
    " ann",
    "zoë",
    "😀",
    "ｚ",
    None,
]
LANGS = ["en"] * 9 + ["de", "de", "EN", "en-GB", "", "unknown", None]
TAGS = [
    "news",
    "news",
    "News",
    "CAFÉ",
    "café",
    "погода",
    "art",
    " art",
    "a",
    "b",
    "😀",
    "ｚ",
    "",
    None,
]
WORDS = [
    *(
        "good",
        "Great",
        "love!",
        "bad",
        "AWFUL",
        "sad",
        "the",
        "The",
        "don't",
        "tea",
        "rain",
        "42",
        "é",
        "😀",
    ),
    *(
        "",
        "",
        "\t",
        "\x0b",
        "\xa0",
        "&amp;",
        "<p>",
        "</p>",
        "a<b",
        '"hi",',
        "back\\slash",
    ),
    *("@ann", "@Ann", "@bo", "@bot", "@cy_1!", "me@dee", "@ghost", "@"),
    *(
        "http://A.example/x",
        "HTTPS://a.example..",
        "http://",
        "https://...",
        "http://http://b.example",
        "xhttpy",
    ),
]
BROKEN_JSON = [
    None,
    "",
    "ping",
    "42",
    "null",
    "[]",
    '[{"lang":"en"}]',
    "{}",
    '{"lang":"en"',
    '{"a":1} x',
    "{'a':1}",
]
BROKEN_LINES = [
    *(
        "",
        " ",
        '"target","ids","date","flag","user","text"',
        '"0","1"',
        '"0","1","","","","a","b"',
    ),
    *(
        '"0","n/a","","","","a"',
        '"2147483648","1","","","","a"',
        '"0","1","","","","a"b"',
        '"0"," 1","","","","a"',
    ),
]


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    rng = Random(seed)
    return _write(
        folder,
        posts=_generate_posts(rng),
        status_events=_generate_status_events(rng),
        feed_messages=_generate_log_entries(rng),
        count_history=_windows(rng, LANGS, [0, 1, 1, 2, 5, 30]),
        length_history=_windows(rng, NAMES, [None, 0.0, 1.5, 7.0, 20000.0]),
        labelled_tweets=[(row_id, *_random_tweet(rng)) for row_id in range(-20, 280)],
        labelled_csv=enumerate(
            _random_csv_line(rng).encode("latin-1", "ignore") for _ in range(200)
        ),
        stop_words=[("the",), ("dont",), ("RAIN",)],
        probe_sentences=[(1, "GOOD tea"), (2, "good!"), (3, "zzz")],
        partitioned_messages=_generate_partitioned_entries(rng),
    )


def write_empty_dataset(folder: Path) -> str:
    return _write(folder)


def _write(folder: Path, **tables: Iterable[tuple]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pyarrow.Table.from_pylist(rows, to_arrow_schema(schema))
        pyarrow.parquet.write_table(table, table_path(str(folder), name))
    return str(folder)


def _random_time(rng: Random) -> datetime:
    return START + timedelta(
        days=rng.choice([0] * 8 + [-1, -6, -7, -8, -15, -70, 1, 2]),
        hours=rng.choice([0, 1, 2, 4, 4, 4, 4]),
        minutes=rng.choice([0, 0, 0, 1, 1, 2, 15, 16, 30, 31, 59]),
        milliseconds=rng.choice([0, 0, 0, 1, 30_000, 59_999]),
    )


def _random_text(rng: Random) -> str | None:
    return _maybe_corrupt(rng, " ".join(rng.choices(WORDS, k=rng.randint(0, 9))))


def _random_tags(rng: Random) -> list[str | None]:
    return rng.choices(TAGS, k=rng.randint(0, 5))


def _maybe_corrupt(rng: Random, value, *replacements):
    return value if rng.random() < 0.9 else rng.choice(replacements or [None])


def _generate_posts(rng: Random) -> Iterator[tuple]:
    for post_id in range(-5, 600):
        parent_id = rng.choice(
            [
                None,
                None,
                None,
                7,
                post_id,
                post_id - 1,
                post_id + 1,
                rng.randint(0, 700),
            ]
        )
        created_at = _maybe_corrupt(
            rng, _random_time(rng) + timedelta(microseconds=rng.choice([0, 0, 0, 1]))
        )
        post_fields = (
            rng.choice(NAMES),
            _random_text(rng),
            rng.choice(LANGS),
            _maybe_corrupt(rng, _random_tags(rng)),
        )
        row = (
            post_id,
            START,
            created_at,
            *post_fields,
            parent_id,
            *rng.choices([None, 0, 1, 5], k=2),
        )
        yield from [row] * rng.choice([1, 1, 1, 1, 2, 5])


def _generate_status_events(rng: Random) -> Iterator[tuple]:
    def random_timestamp() -> str | None:
        return _maybe_corrupt(
            rng,
            _random_time(rng).isoformat(timespec="milliseconds") + "Z",
            None,
            "pending",
        )

    account_fields = cycle(
        [
            {"server": "a.example", "bot": True},
            {"server": "a.example", "bot": False},
            {"server": None},
            {},
        ]
    )
    for event_id in range(400):
        status = {
            "created_at": random_timestamp(),
            "edited_at": rng.choice([None, random_timestamp()]),
            "account": _maybe_corrupt(
                rng,
                {"username": rng.choice(NAMES), **next(account_fields)},
                None,
                {},
                "ann",
                [],
            ),
            "content": _random_text(rng),
            "tags": _maybe_corrupt(
                rng,
                [{"name": tag} for tag in _random_tags(rng)],
                None,
                "news",
                {},
                [{}, 7],
            ),
            "card": {"language": "xx"},
        } | _maybe_corrupt(rng, {"language": rng.choice(LANGS)}, {})
        event_type = rng.choice(
            ["update"] * 6 + ["status.update"] * 3 + ["delete", "notification"]
        )
        payload = _maybe_corrupt(rng, json.dumps(status), *BROKEN_JSON)
        yield event_id * 3, START, event_type, _maybe_corrupt(
            rng, rng.randint(540, 660)
        ), payload


def _generate_log_entries(rng: Random) -> Iterator[tuple]:
    payloads = [
        b'{"username": "\xff"}',
        b'{"lang": "de", "": 1.5, "extra": true, "lang": null}',
    ]
    for _ in range(600):
        ts = _random_time(rng)
        timestamp_variants = [
            f"{ts}+00:00",
            f"{ts}",
            f"{ts.isoformat()}Z",
            f"{ts + timedelta(minutes=330)}+05:30",
        ]
        message = {
            "username": _maybe_corrupt(
                rng, rng.choice(NAMES), 4711, f"new{rng.randint(1, 9)}"
            ),
            "content": _maybe_corrupt(
                rng, _random_text(rng), {"b": [1, None], "a": "é"}, True
            ),
            "lang": _maybe_corrupt(rng, rng.choice(LANGS), ["en"]),
            "created_at": _maybe_corrupt(
                rng,
                rng.choice(timestamp_variants),
                None,
                "",
                "2025",
                2025,
                "2025-02-30 00:00:00",
            ),
            "hashtags": _maybe_corrupt(
                rng, _random_tags(rng), None, "news", '["news"]', {}, [7, True]
            ),
        } | _maybe_corrupt(
            rng, {}, {"id": 7, "favourites": "7", "timestamp": "soon"}, {"LANG": "fr"}
        )
        text = _maybe_corrupt(
            rng, json.dumps(message, ensure_ascii=rng.random() < 0.5), *BROKEN_JSON
        )
        payloads.append(
            _maybe_corrupt(
                rng, None if text is None else text.encode(), rng.choice(payloads)
            )
        )
    for index, value in enumerate(payloads):
        yield index * 7 - 100, _random_time(rng), value


def _generate_partitioned_entries(rng: Random) -> Iterator[tuple]:
    """Yield one message per minute overnight. Partition 2 is active only 00:00-01:00; partition 3 starts at 01:00."""
    offsets = {0: count(2**40), 1: count(7), 2: count(), 3: count()}
    for minute, (message_id, _, value) in enumerate(_generate_log_entries(rng)):
        partition = rng.choice(
            [0, 0, 1, *[2] * (360 <= minute < 420), *[3] * (minute >= 420)]
        )
        logged_at = datetime(2025, 3, 5, 18) + timedelta(minutes=minute)
        yield message_id, logged_at, value, partition, next(offsets[partition])


def _windows(rng: Random, keys: list[str | None], values: list) -> Iterator[tuple]:
    for _ in range(400):
        start = _random_time(rng).replace(second=0, microsecond=0)
        key = rng.choice([key for key in keys if key is not None])
        yield start, start + timedelta(minutes=1), key, rng.choice(values)


def _random_tweet(rng: Random) -> tuple:
    text = _random_text(rng)
    target = _maybe_corrupt(
        rng,
        0 if any(word in (text or "") for word in ("bad", "sad", "AWFUL")) else 4,
        0,
        2,
        None,
    )
    created_at = _maybe_corrupt(
        rng, f"Mon Jul {rng.randint(15, 28)} 00:00:00 UTC 2024", None, "yesterday"
    )
    return (
        target,
        _maybe_corrupt(rng, rng.randint(1, 99)),
        created_at,
        "NO_TOPIC",
        rng.choice(NAMES),
        text,
    )


def _random_csv_line(rng: Random) -> str:
    fields = (
        "" if value is None else str(value).replace('"', '""')
        for value in _random_tweet(rng)
    )
    return _maybe_corrupt(
        rng,
        ",".join(f'"{field}"' for field in fields),
        "4,,,, plain ,good tea",
        *BROKEN_LINES,
    )
