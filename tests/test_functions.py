"""Test column expressions on hand-picked values. The malformed inputs are synthetic."""

import json
from datetime import datetime
from random import Random

import pytest
from pyspark.sql.functions import col

from feedtide import schemas
from feedtide.functions import columns, json_objects, text, times
from feedtide.sources.literals import create_arrow_dataframe


@pytest.fixture
def check(spark):
    """Assert that an expression maps each input value to its expected output."""

    def assert_cases(
        expression, cases: list[tuple], value_type: str = "string"
    ) -> None:
        input_df = create_arrow_dataframe(
            spark, [(value,) for value, _ in cases], f"value {value_type}"
        )
        results = (
            input_df.select(expression(col("value"))).toArrow().column(0).to_pylist()
        )
        assert [
            (*case, result)
            for case, result in zip(cases, results, strict=True)
            if result != case[1]
        ] == []

    return assert_cases


def test_parse_time_normalizes_to_utc(check):
    check(
        times.parse_time,
        [
            ("2025-01-01 12:00:00+02:00", datetime(2025, 1, 1, 10)),
            ("2025-01-01T23:30:00.25-00:45", datetime(2025, 1, 2, 0, 15, 0, 250000)),
            ("2025-01-01T12:00:00.123456789Z", datetime(2025, 1, 1, 12, 0, 0, 123456)),
            ("2025-03-09 02:30:00", datetime(2025, 3, 9, 2, 30)),
        ],
    )


def test_parse_time_returns_null_for_partial_or_invalid_timestamps(check):
    invalid = [
        None,
        "",
        "2025",
        "2025-01-01",
        "12:00:00",
        "2025-1-1 1:00:00",
        "2025-02-30 00:00:00",
    ]
    invalid += [
        "2025-01-01 24:00:00",
        " 2025-01-01 12:00:00",
        "2025-01-01 12:00:00\n",
        "2025-01-01 12:00:00 UTC",
    ]
    check(times.parse_time, [(value, None) for value in invalid])


def test_format_time_writes_six_fractional_digits_or_none(check):
    cases = [
        (datetime(2025, 3, 9, 2, 30), "2025-03-09 02:30:00+00:00"),
        (datetime(2025, 1, 1, 0, 0, 0, 250000), "2025-01-01 00:00:00.250000+00:00"),
        (datetime(2025, 1, 1, 0, 0, 0, 1), "2025-01-01 00:00:00.000001+00:00"),
        (None, None),
    ]
    check(times.format_time, cases, "timestamp_ntz")


def test_flooring_and_instant_conversion_ignore_dst_and_work_before_epoch(check):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    floor_cases = [
        (timestamp, timestamp.replace(minute=0, second=0, microsecond=0))
        for timestamp in timestamps
    ]
    check(
        lambda value: times.floor_time(value, times.HOUR), floor_cases, "timestamp_ntz"
    )
    round_trip_cases = [(timestamp, timestamp) for timestamp in timestamps]
    check(
        lambda value: times.to_utc(times.to_instant(value)),
        round_trip_cases,
        "timestamp_ntz",
    )


def test_parse_tweet_date_respects_time_zone(check):
    check(
        times.parse_tweet_date,
        [
            ("Mon Jul 22 08:05:00 UTC 2024", datetime(2024, 7, 22, 8, 5)),
            ("Sun Jul 21 20:00:00 PDT 2024", datetime(2024, 7, 22, 3)),
            ("Mon Jul 32 08:05:00 UTC 2024", None),
            ("Mon Jul 22 08:05:00 UTC 2024 or so", None),
            ("yesterday", None),
            (None, None),
        ],
    )


def test_decode_object_requires_exactly_one_complete_object(check):
    schema = schemas.build_struct(a=schemas.TEXT)
    invalid = [
        None,
        "",
        "null",
        "7",
        "[]",
        '[{"a":"x"}]',
        '{"a":"x"',
        '{"a":"x"} y',
        '{"a":"x"}{}',
        '{"a":"x"},{}',
    ]
    invalid += [
        "{'a':'x'}",
        '{"a":NaN}',
        '{"a":"x",}',
        '{"a":"x"}]',
        '{"a":"x","b":"\\q"}',
        '{"a":"x\ty"}',
    ]
    cases = [(value, None) for value in invalid] + [
        ("{}", {"a": None}),
        (' {"a":"x"}\n', {"a": "x"}),
    ]
    check(lambda value: json_objects.decode_object(value, schema), cases)


def test_json_injection_cannot_close_or_replace_wrapper_array(check):
    suffixes = [
        ",null]} junk",
        ',null],"x":[1',
        '],"items":[{"lang":"en"}',
        ",{}]}",
        ',{"x":[1',
    ]
    cases = [
        (prefix + suffix, None)
        for prefix in ('{"lang":"en"}', '{"hashtags":7}')
        for suffix in suffixes
    ]
    check(lambda value: json_objects.decode_object(value, schemas.MESSAGE_HEAD), cases)
    check(lambda value: json_objects.decode_object(value, schemas.MESSAGE), cases)
    check(json_objects.member_types, cases)


def test_duplicate_nested_key_with_type_mismatch_decodes_without_session_config(check):
    payload = '{"account": {"username": "a", "username": "b"}, "tags": "[]", "language": {"x": 1, "x": 2}}'
    check(
        lambda value: json_objects.decode_object(value, schemas.STATUS)["account"][
            "username"
        ],
        [(payload, "b")],
    )
    check(
        lambda value: json_objects.decode_object(value, schemas.STATUS)["tags"],
        [(payload, None)],
    )


def test_parse_iso_time_accepts_missing_seconds_and_short_offsets(check):
    valid = [
        "2025-02-03T10:00:00+0100",
        "2025-02-03T09:00Z",
        "2025-02-03T07:00:00.0-02",
        "2025-02-03T10:30+01:30",
    ]
    cases = [(value, datetime(2025, 2, 3, 9)) for value in valid]
    check(
        times.parse_iso_time,
        [*cases, ("2025-02-03", None), ("2025-02-03T10:000Z", None), (None, None)],
    )


def test_json_validation_matches_strict_parser_on_fuzzed_messages(check):
    rng = Random(0)
    valid_json = '{"lang": "e\\u006e", "x": {"a": [1.5, null]}, "hashtags": ["a", true], "content": "\\"", "username": -7}'

    def fuzz_message() -> str:
        characters = list(valid_json)
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(characters) + 1)
            characters[index : index + rng.randint(0, 3)] = rng.choices(
                '{}[],:"\\ 0e', k=rng.randint(0, 2)
            )
        return "".join(characters)

    def is_json_object(value: str) -> bool:
        try:
            return isinstance(json.loads(value), dict)
        except ValueError:
            return False

    cases = [
        (value, is_json_object(value))
        for value in (fuzz_message() for _ in range(5000))
    ]
    check(
        lambda value: json_objects.decode_object(value, schemas.MESSAGE).isNotNull(),
        cases,
    )
    check(lambda value: json_objects.member_types(value).isNotNull(), cases)


def test_type_mismatch_does_not_affect_other_fields(check):
    schema = schemas.build_struct(a=schemas.TEXT, tags=schemas.TEXT_LIST)
    check(
        lambda value: json_objects.decode_object(value, schema),
        [
            ('{"tags": "x", "a": 7}', {"a": "7", "tags": None}),
            (
                '{"a": {"z": [1, "é"], "b": null}, "tags": "[\\"x\\"]"}',
                {"a": '{"z":[1,"é"],"b":null}', "tags": None},
            ),
            (
                '{"A": "x", "tags": ["x", null, "x", 7]}',
                {"a": None, "tags": ["x", None, "x", "7"]},
            ),
            (
                '{"a": "x", "tags": ["x"], "a": "\\u00e9", "tags": 0}',
                {"a": "é", "tags": None},
            ),
        ],
    )


def test_language_prefilter_accepts_literal_and_escaped_codes(check):
    payloads = [
        b'{"lang":"en"}',
        b'{"lang":"\\u0065n"}',
        b'{"lang":"e\\u006E"}',
        b'\xff{"lang":"en"}',
    ]
    cases = [(value, True) for value in payloads] + [
        (b'{"lang":"de","content":"sch\\u00f6n"}', False),
        (None, None),
    ]
    check(lambda value: json_objects.may_contain_string(value, "en"), cases, "binary")
    check(
        lambda value: json_objects.may_contain_string(value, "a/b"),
        [(b'{"lang":"a\\/b"}', True)],
        "binary",
    )


def test_member_types_distinguishes_strings_from_other_json_types(check):
    def make_types(**members: str) -> list[dict]:
        return [
            {"field": field, "json_type": json_type}
            for field, json_type in members.items()
        ]

    check(
        json_objects.member_types,
        [
            (
                '{"a":"7","b":-7e2,"c":"\\"","d":"\\\\"}',
                make_types(a="string", b="number", c="string", d="string"),
            ),
            (
                '{"a":[],"b":{"x":1,"x":2},"c":false,"d":null}',
                make_types(a="array", b="object", c="boolean", d="null"),
            ),
            ('{"a":1,"b":"","a":"[]"}', make_types(b="string", a="string")),
            ('{"a":"' + '\\"' * 50_000 + '"}', make_types(a="string")),
            ('{"a":"x', None),
        ],
    )


def test_clean_text_removes_links_then_mentions_then_non_letters(check):
    check(
        text.clean_text,
        [
            ("@bob hi http://a.b/c?d rest!", " hi  rest"),
            ("@bob http://x", " "),
            ("é ça\xa0123", " a"),
            ("xhttpy HTTP://a http", "x HTTPa http"),
            ("@http://a b\x0b\tc", " b\x0b\tc"),
            (None, None),
        ],
    )


def test_tag_set_deduplicates_and_lowercases_tags(check):
    cases = [
        (["News", "news", None, "", " a", "ПОГОДА"], [" a", "news", "погода"]),
        ([], []),
        (None, None),
    ]
    check(text.tag_set, cases, "array<string>")


def test_value_counts_are_computed_per_array(check):
    def make_counts(*pairs: tuple[str, int]) -> list[dict]:
        return [{"value": value, "count": count} for value, count in pairs]

    cases = [
        (["b", "", "a", "b", ""], make_counts(("", 2), ("a", 1), ("b", 2))),
        (["a"] * 50_000, make_counts(("a", 50_000))),
    ]
    check(columns.value_counts, [*cases, ([], []), (None, None)], "array<string>")


def test_linked_hosts_matches_urls_at_any_position(check):
    check(
        text.linked_hosts,
        [
            ('<a href="HTTPS://A.example/x">http://a.example..</a>', ["a.example"]),
            ("http://http://b.example:80", ["http", "b.example"]),
            ("http:// https://... ftp://c.example", []),
        ],
    )
