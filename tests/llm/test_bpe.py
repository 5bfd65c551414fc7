"""Test that BPE encoding matches tiktoken and that decoding round-trips exactly."""

import hashlib
import random
import string
from itertools import pairwise

import numpy as np
import pytest
import tiktoken

from feedtide.llm import plans
from feedtide.llm.bpe import Vocabulary, with_token_ids
from feedtide.llm.word_split import SPLIT_PATTERN
from feedtide.sources.literals import create_arrow_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_numbered_documents,
    prose,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_dataset_path


@pytest.fixture(scope="module")
def tiny(spark):
    return Vocabulary(
        spark, [*(bytes([byte]) for byte in range(256)), b"aa", b"ab", b"aaaa", b" ab"]
    )


@pytest.fixture(scope="module")
def vocabulary(spark):
    return plans.load_multilingual_vocabulary(spark)


@pytest.fixture(scope="module")
def encode(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_edge_case_random_and_long_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, encode
):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aab  e'st\n1é語.", k=rng.randrange(60)))
        for _ in range(300)
    ]
    token_sequences = [
        b"".join(rng.choices(vocabulary.tokens, k=30)) for _ in range(99)
    ]
    unspaced_texts = [
        sequence.decode(errors="ignore").replace(" ", "")
        for sequence in token_sequences
    ]
    letters = "".join(rng.choices(string.ascii_lowercase, k=20_000))
    long_words = ["a" * 50_001, " " * 20_000 + "x", "ha" * 9_999, letters]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *unspaced_texts,
        *long_words,
        prose(0, 50_000),
    ]
    encoded = with_token_ids(create_numbered_documents(spark, texts), vocabulary)
    expected = [
        (doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        encoded.select("doc_id", "token_ids", vocabulary.decode("token_ids")), expected
    )


def test_punctuation_runs_continue_merging_after_high_rank_token(
    spark, vocabulary, encode
):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("'\"?!.,)-", k=rng.randrange(3, 12))) for _ in range(3000)
    ]
    encoded = with_token_ids(create_numbered_documents(spark, texts), vocabulary)
    assert_rows_equal(
        encoded.select("doc_id", "token_ids"), enumerate(map(encode, texts))
    )


def test_vocabulary_merge_ranks_are_monotonic(vocabulary):
    """No merge enables a lower-rank merge, so merging all pairs of a rank at once equals merging them sequentially."""
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    for token in ranks:
        parts, applied_ranks = [bytes([byte]) for byte in token], []
        while candidates := [
            (ranks[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            rank, pos = min(candidates)
            parts[pos : pos + 2] = [vocabulary.tokens[rank]]
            applied_ranks.append(rank)
        assert applied_ranks == sorted(applied_ranks) and parts == [token]


@pytest.mark.parametrize("frequent_words", [0, 100])
def test_handles_duplicates_null_ids_and_column_conflicts_for_any_lookup_size(
    spark, tiny, frequent_words
):
    df = with_conflicting_columns(
        create_documents_df(spark, [(None, "aaaaaaab ab")] * 2 + [(1, None)]),
        "token_ids",
        "word",
        "count",
    )
    encoded = with_token_ids(df, tiny, frequent_words).select(
        "doc_id", "token_ids", "word"
    )
    assert_rows_equal(
        encoded, [(None, [258, 256, 257, 259], "mine")] * 2 + [(1, [], "mine")]
    )


def test_invalid_utf8_is_encoded_as_replacement_character(spark, tiny):
    # The text is deliberately corrupted for this test.
    malformed_df = create_arrow_dataframe(
        spark, [(b"aa\xffab",)], "text binary"
    ).selectExpr("CAST(text AS string) AS text")
    assert_rows_equal(
        with_token_ids(malformed_df, tiny).select("token_ids"),
        [([256, 0xEF, 0xBF, 0xBD, 257],)],
    )


def test_empty_input_returns_no_rows(spark, tiny):
    assert_rows_equal(with_token_ids(create_numbered_documents(spark, []), tiny), [])


def test_decode_preserves_partial_utf8_and_skips_unknown_ids(spark, tiny):
    ids = create_arrow_dataframe(
        spark, [([0xC3, 257],), ([None, -1, 999, 256],), (None,)], "ids array<int>"
    )
    assert_rows_equal(ids.select(tiny.decode("ids")), [(b"\xc3ab",), (b"aa",), (None,)])


def test_sample_token_digests_match_tiktoken(spark, encode):
    def compute_digests(text: str) -> tuple:
        ids = np.array(encode(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (row["doc_id"], *compute_digests(row["text"]))
        for row in read_sample_table("documents", "sf0.001")
    ]
    assert_rows_equal(plans.token_digests(spark, get_dataset_path("sf0.001")), expected)
