"""Tests for the URL filter's as-of join against a per-capture replay of the filter list. All URLs are synthetic."""

import random
from datetime import datetime

from feedtide.llm.url_filter import ACTIONS, validity_intervals, with_url_verdicts
from feedtide.sources.literals import create_arrow_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, at, get_query_plan


def create_filter_entries_df(spark, rows):
    return create_arrow_dataframe(
        spark, rows, "pattern string, action string, listed_at timestamp_ntz"
    )


def create_captures_df(spark, rows):
    return create_arrow_dataframe(spark, rows, "url string, fetched_at timestamp_ntz")


def test_builds_validity_intervals_and_prefers_block_on_ties(spark):
    history = [
        ("A.example.", "block", None),
        ("a.example", "remove", at(1)),
        ("a.example/", "allow", at(days=9)),
    ]
    tied_entries = [("b.example", action, at(0)) for action in (*ACTIONS, "block")]
    invalid_entries = [
        (None, "block", at()),
        ("/path", "block", at()),
        ("a.example", None, at()),
        ("a.example", "?", at()),
    ]
    intervals_df = validity_intervals(
        with_conflicting_columns(
            create_filter_entries_df(spark, history + tied_entries + invalid_entries),
            "valid_to",
            "day",
        )
    )
    expected = [
        ("a.example", "block", None, at(1)),
        ("a.example", "allow", at(days=9), None),
    ]
    assert_rows_equal(intervals_df, [*expected, ("b.example", "block", at(0), None)])


def test_verdicts_match_reference_for_random_histories(spark):
    rng = random.Random(1)
    host_paths = [
        (host, path)
        for host in ("example", "a.example", "b.a.example")
        for path in ("", "/x", "/x/y")
    ]

    def generate_timestamp() -> datetime:
        return at(
            seconds=rng.randrange(-9, 9) * rng.choice([0.25, 16, 4096, 10**6, 10**9])
        )

    entries = [
        ("".join(rng.choice(host_paths)), rng.choice(ACTIONS), generate_timestamp())
        for _ in range(200)
    ]
    captures = [(rng.choice(host_paths), generate_timestamp()) for _ in range(600)]

    def compute_reference_verdict(host: str, path: str, fetched_at: datetime) -> tuple:
        for pattern in (
            h + p
            for h, p in reversed(host_paths)
            if host.endswith(h) and path.startswith(p)
        ):
            history = [
                (listed_at, ACTIONS.index(action))
                for entry_pattern, action, listed_at in entries
                if entry_pattern == pattern
            ]
            prior_entries = [entry for entry in history if entry[0] <= fetched_at]
            if prior_entries and (action := ACTIONS[max(prior_entries)[1]]) != "remove":
                return action == "block", pattern
        return False, None

    rows = [
        (f"https://{host}{path}", fetched_at) for (host, path), fetched_at in captures
    ]
    verdicts_df = with_url_verdicts(
        create_captures_df(spark, rows), create_filter_entries_df(spark, entries)
    )
    expected = [
        (*row, *compute_reference_verdict(*host_path, fetched_at))
        for row, (host_path, fetched_at) in zip(rows, captures)
    ]
    assert_rows_equal(
        verdicts_df.select("url", "fetched_at", "blocked", "pattern"), expected
    )
    assert "Python" not in get_query_plan(verdicts_df)


def test_handles_edge_case_urls_null_timestamps_duplicate_rows_and_conflicting_columns(
    spark,
):
    entries = [
        ("bad.example", "block", at(0)),
        ("bad.example/ok", "allow", None),
        ("[::1]", "block", None),
    ]
    cases = [
        (" HTTPS://user:word@WWW.Bad.Example.:8080/?ok#ok", at(0), True),
        ("bad.example/okay", datetime.max, True),
        ("//" + "a." * 50_000 + "bad.example" + "/b" * 50_000, at(0), True),
        ("http://[::1]:80/", datetime.min, True),
        ("bad.example", None, True),
        ("bad.example", None, True),
        ("bad.example", at(seconds=-1e-6), False),
        ("bad.example//OK/page", at(0), False),
        ("http://notbad.example/bad.example", at(0), False),
        ("http://bad.example@good.example", at(0), False),
        ("", at(0), False),
        (None, None, False),
    ]
    captures_df = with_conflicting_columns(
        create_captures_df(spark, [case[:2] for case in cases]),
        "blocked",
        "pattern",
        "capture",
        "slot",
    )
    verdicts_df = with_url_verdicts(
        captures_df, create_filter_entries_df(spark, entries)
    )
    assert_rows_equal(
        verdicts_df.select("url", "fetched_at", "blocked", "capture"),
        [(*case, "mine") for case in cases],
    )


def test_handles_empty_input(spark):
    captures_df = create_captures_df(spark, [("a.example", at(0))])
    entries_df = create_filter_entries_df(spark, [("a.example", "block", None)])
    assert_rows_equal(
        with_url_verdicts(captures_df, entries_df.limit(0)),
        [("a.example", at(0), False, None, None, None, None)],
    )
    assert_rows_equal(with_url_verdicts(captures_df.limit(0), entries_df), [])
