"""Tests for the language model: exact unigram statistics, normalization, and held-out gain over the unigram baseline."""

import math
import random
import zlib
from collections import Counter

import pytest

from feedtide.llm import plans
from feedtide.llm.language_model import fit_language_model, score_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    split_lowercase_words,
    create_numbered_documents,
    prose,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_dataset_path, collect_sorted_rows


def build_unigram_scorer(train_texts: list[str | None]):
    """Return a function that computes a text's token count, known-token count and add-0.1 smoothed log10 probability."""
    counts = Counter(
        token for text in train_texts for token in [*split_lowercase_words(text), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)

    def score_text(text: str | None) -> tuple:
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            math.fsum(math.log10((count + 0.1) / total) for count in token_counts),
        )

    return score_text


def chain(seed: int) -> str:
    """Generate text from a Markov chain in which each word has only two possible successors."""
    rng, word_ids = random.Random(seed), [seed % 40]
    for _ in range(60):
        word_ids.append((7 * word_ids[-1] + rng.choice([1, 2])) % 40)
    return " ".join(f"w{word_id}" for word_id in word_ids)


@pytest.fixture(scope="module")
def chain_model(spark):
    return fit_language_model(create_numbered_documents(spark, map(chain, range(400))))


@pytest.mark.parametrize("broadcast_words", [0, 20])
def test_counts_are_exact_for_edge_case_and_long_texts_regardless_of_broadcast_size(
    spark, broadcast_words
):
    train_texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(1), "x" * 10**5]
    rows = [
        *enumerate([*train_texts, prose(2, 150_000), "unseen " * 9]),
        (None, "one"),
        (None, "one"),
    ]
    model = fit_language_model(
        with_conflicting_columns(create_numbered_documents(spark, train_texts), "word"),
        1,
        broadcast_words=broadcast_words,
    )
    scored_df = score_texts(
        with_conflicting_columns(
            create_documents_df(spark, rows), "row", "score", "rare"
        ),
        model,
    )
    unigram_scorer = build_unigram_scorer(train_texts)
    assert_rows_equal(
        scored_df.drop("score"),
        [(doc_id, *unigram_scorer(text)) for doc_id, text in rows],
    )
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_rows(scored_df, "score")
    )


def test_model_learns_word_order(spark, chain_model):
    words = chain(1000).split()
    scored_df = score_texts(
        create_numbered_documents(spark, [" ".join(words), " ".join(sorted(words))]),
        chain_model,
    )
    (_, base_score, original_score), (_, _, reordered_score) = collect_sorted_rows(
        scored_df, "doc_id", "base_score", "score"
    )
    assert reordered_score < base_score < 2 * original_score


def test_text_probabilities_sum_to_one(spark):
    model = fit_language_model(
        create_numbered_documents(
            spark, [" " * (i % 50) + "a " * (i % 3) for i in range(30_000)]
        )
    )
    scores = collect_sorted_rows(
        score_texts(
            create_numbered_documents(spark, ["a " * length for length in range(60)]),
            model,
        ),
        "score",
    )
    assert 0.995 < sum(10**score for (score,) in scores) <= 1.00001


def test_model_is_independent_of_partitioning(spark, chain_model):
    refit_model = fit_language_model(
        create_numbered_documents(spark, map(chain, reversed(range(400)))).repartition(
            3
        )
    )
    assert (
        abs(refit_model.softmaxes.weights - chain_model.softmaxes.weights).max() < 1e-4
    )


def test_handles_empty_training_and_scoring_input(spark):
    model = fit_language_model(create_numbered_documents(spark, []), steps=1)
    assert_rows_equal(
        score_texts(create_numbered_documents(spark, ["a b"]), model).drop("score"),
        [(0, 3, 0, 0.0)],
    )
    assert_rows_equal(score_texts(create_numbered_documents(spark, []), model), [])


def test_held_out_perplexity_beats_unigram_baseline_on_sample(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_table("documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    unigram_scorer = build_unigram_scorer(train_texts)
    train_tokens = sum(len(split_lowercase_words(text)) + 1 for text in train_texts)

    scores_df = plans.language_model_scores(spark, get_dataset_path("sf0.01"))
    expected = [
        (doc_id, doc_id in held_out_ids, train_tokens, *unigram_scorer(text))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        scores_df.select(
            "doc_id", "held_out", "train_tokens", "n_tokens", "n_known", "base_score"
        ),
        expected,
    )
    ((n_tokens, base_score, score),) = collect_sorted_rows(
        scores_df.filter("held_out").groupBy().sum("n_tokens", "base_score", "score")
    )
    assert 10 ** ((base_score - score) / n_tokens) < 0.7
