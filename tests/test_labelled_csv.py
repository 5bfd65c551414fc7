"""Test loading labelled tweets from CSV files. All lines, including the malformed ones, are synthetic."""

import csv
import io
from random import Random

from feedtide.jobs.sentiment import REJECTED_LINES, load_labelled_csv
from tests.support import assert_rows_equal


def test_parses_valid_lines_and_quarantines_invalid_lines(spark, tmp_path, warehouse):
    invalid_lines = {
        b'"target","ids","date","flag","user","text"': "malformed",
        b'"0","1","d","f","u"': "malformed",
        b'"0","1","d","f","u","t","extra"': "malformed",
        b'"0","1","d","f","u","stray " quote"': "malformed",
        b'"0","1","d","f","u","never closed': "malformed",
        b'"0.5","1","d","f","u","t"': "malformed",
        b'"2147483648","1","d","f","u","t"': "out_of_range",
        b'"0","9223372036854775808","d","f","u","t"': "out_of_range",
    }
    valid_lines = [
        b'"4","1","d","f","u"," caf\xe9, ""ok"" \\"',
        b'0,-2,,"", u ,\x85\x00',
        b'"","","","","","a\rb"\r',
    ]
    (tmp_path / "tweets.csv").write_bytes(
        b"\n".join([*invalid_lines, b"", *valid_lines, valid_lines[1]])
    )

    assert_rows_equal(
        load_labelled_csv(spark, str(tmp_path / "tweets.csv"), warehouse),
        [
            (4, 1, "d", "f", "u", ' café, "ok" \\'),
            *[(0, -2, None, None, " u ", "\x85\x00")] * 2,
            (None, None, None, None, None, "a\rb"),
        ],
    )
    assert_rows_equal(warehouse.table(REJECTED_LINES).read(), invalid_lines.items())


def test_csv_writer_output_round_trips(spark, tmp_path, warehouse):
    rng = Random(0)

    def make_field() -> str | None:
        return "".join(rng.choices('"",,\\ \t\r\0#aÿ', k=rng.randint(0, 6))) or None

    rows = [
        (4, tweet_id, make_field(), make_field(), make_field(), make_field())
        for tweet_id in range(5000)
    ]
    rows.append((0, 5000, None, None, None, '"long", ' * 20_000))
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    (tmp_path / "tweets.csv").write_bytes(buffer.getvalue().encode("latin-1"))

    assert_rows_equal(
        load_labelled_csv(spark, str(tmp_path / "tweets.csv"), warehouse), rows
    )
