"""Tests for batched word splitting against per-text regex matches of the split pattern."""

import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from feedtide.llm.word_split import SPLIT_PATTERN, build_word_splitter
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

split = build_word_splitter()

edge_case_texts = st.text(
    "' stmdrevlS\n\t1²é語.!\x1c\x85\u00a0\u2003😀\U00031350", max_size=12
)
unicode_texts = st.text(st.characters(exclude_categories=["Cn", "Cs"]), max_size=8)


def matches(text: str) -> list[bytes]:
    return [word.encode() for word in regex.findall(SPLIT_PATTERN, text)]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(edge_case_texts | unicode_texts, min_size=2, max_size=6))
@example([text or "" for text in EDGE_CASE_TEXTS])
@example(
    ["", "", "it'", "s", "we'l", "l ", "x  ", "'s's're", " 's", "!'s", "\n'sx", ""]
)
@example(["", ""])
def test_split_matches_regex_for_full_and_sliced_batches(texts):
    assert split(pa.array(texts)).to_pylist() == list(map(matches, texts))
    assert split(pa.array(texts)[1:]).to_pylist() == list(map(matches, texts[1:]))


def test_splits_long_texts_with_64_bit_offsets():
    texts = ["skipped", prose(0, 100_000), " " * 100_000]
    assert split(pa.array(texts, pa.large_string())[1:]).to_pylist() == list(
        map(matches, texts[1:])
    )


@pytest.mark.parametrize(
    ("kind", "member"), [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\t")]
)
def test_character_classes_match_tiktoken(kind, member):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=kind, mergeable_ranks=byte_ranks, special_tokens={}
    )
    n_words = (
        split(pa.array([member + character for character in characters]))
        .value_lengths()
        .to_numpy()
    )
    same_class_characters = {
        character for character, count in zip(characters, n_words) if count == 1
    }
    assert same_class_characters == set(
        encoding.decode(encoding.encode_ordinary("".join(characters)))
    )
