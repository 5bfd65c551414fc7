"""Tests for the compression-based toxicity classifier on held-out texts. The insults are synthetic test data."""

import random

import pytest
from pyspark.sql import functions as F

from feedtide.llm import plans
from feedtide.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity
from feedtide.sources.literals import create_arrow_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_numbered_documents,
    prose,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_dataset_path, collect_sorted_rows

INSULTS = "grumbler dunce nitwit blockhead oaf".split()


def rude(seed: int) -> str:
    words = prose(seed).split()
    rng = random.Random(seed)
    for index in rng.sample(range(len(words)), 4):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


def create_labels_df(spark, rows):
    return create_arrow_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        rude(seed) if seed % 4 == 0 else prose(seed) + " blockade grumbling"
        for seed in range(400)
    ]
    return create_numbered_documents(spark, texts), create_labels_df(
        spark, [(seed, int(seed % 4 == 0)) for seed in range(400)]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


@pytest.fixture(scope="module")
def sample_model(spark):
    return plans.toxicity_model(spark, get_dataset_path("sf0.1"))


def get_labelled_words(language: str, toxic: int) -> list[str]:
    """Return the words of all sample documents with the given language and toxicity label."""
    doc_ids = {
        row["doc_id"]
        for row in read_sample_table("labels", "sf0.1")
        if row["toxic"] == toxic
    }
    rows = read_sample_table("documents", "sf0.1")
    return " ".join(
        row["text"]
        for row in rows
        if row["doc_id"] in doc_ids and row["lang"] == language
    ).split()


def test_distinguishes_unseen_toxic_texts_from_clean_and_similarly_spelled_texts(
    spark, model
):
    toxic_texts = [*map(rude, range(1000, 1020)), rude(1020).upper().replace(" ", ", ")]
    clean_texts = [
        *map(prose, range(1000, 1020)),
        "blockade grumbling " * 40,
        *EDGE_CASE_TEXTS,
    ]
    scores = dict(
        collect_sorted_rows(
            with_toxicity(
                create_numbered_documents(spark, toxic_texts + clean_texts), model
            ),
            "text",
            "score",
        )
    )
    assert all(0.5 <= scores[text] <= 1 for text in toxic_texts) and all(
        0 <= scores[text] < 0.5 for text in clean_texts
    )
    assert model.dictionaries.toxic and model.dictionaries.ordinary


def test_score_increases_with_insult_count_within_window(spark, model):
    texts = [
        " ".join([*INSULTS[:count], prose(1000, 120 - count)]) for count in (1, 2, 3)
    ]
    scored_rows = collect_sorted_rows(
        with_toxicity(create_numbered_documents(spark, texts), model),
        "doc_id",
        "n_toxic_windows",
        "score",
    )
    _, toxic_window_counts, (score_1, score_2, score_3) = zip(*scored_rows)
    assert toxic_window_counts == (1, 1, 1) and score_1 < score_2 < score_3


def test_ordinary_dictionary_learns_words_typical_of_clean_texts(spark, training):
    _, labels_df = training
    texts = [
        rude(seed) if seed % 4 == 0 else prose(seed) + " kindest regards"
        for seed in range(400)
    ]
    model = fit_toxicity(create_numbered_documents(spark, texts), labels_df)
    scored_df = with_toxicity(
        create_numbered_documents(spark, ["dunce", "dunce kindest regards"]), model
    )
    assert collect_sorted_rows(scored_df, "doc_id", "n_toxic_windows") == [
        (0, 1),
        (1, 0),
    ]


def test_long_text_is_scored_in_full_and_empty_text_has_no_windows(spark, model):
    scored_df = with_toxicity(
        create_numbered_documents(spark, [prose(0, 160_000) + " dunce", "", None]),
        model,
    )
    assert collect_sorted_rows(scored_df, "doc_id", "n_windows", "n_toxic_windows") == [
        (0, 10_001, 1),
        (1, 0, 0),
        (2, 0, 0),
    ]


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(
    spark, model
):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [(None, prose(1)), (None, prose(1)), (2, rude(2))]),
        "score",
        "toxic",
    )
    assert collect_sorted_rows(
        with_toxicity(documents_df, model).select(F.round("score"), "toxic")
    ) == [(0, "mine")] * 2 + [(1, "mine")]
    assert_rows_equal(
        drop_toxic(documents_df, model), [(None, prose(1), "mine", "mine")] * 2
    )
    assert_rows_equal(with_toxicity(documents_df.limit(0), model), [])


def test_fit_is_unaffected_by_partitioning_duplicates_and_invalid_labels(
    spark, training, model
):
    documents_df, labels_df = training
    invalid_labels_df = create_labels_df(spark, [(None, 1), (1, None), (2, 7), (0, 0)])
    documents_df = with_conflicting_columns(
        documents_df.union(documents_df).repartition(5), "toxic"
    )
    assert (
        fit_toxicity(documents_df, labels_df.union(labels_df).union(invalid_labels_df))
        == model
    )


def test_fit_does_not_truncate_long_texts(spark):
    texts = [
        f"{prose(seed, 7_000)} {rude(-seed) if seed % 2 else ''} {'dunce' * (seed % 2)}"
        for seed in range(60)
    ]
    model = fit_toxicity(
        create_numbered_documents(spark, texts),
        create_labels_df(spark, [(seed, seed % 2) for seed in range(50)]),
    )
    held_out_df = create_numbered_documents(spark, texts).filter("doc_id >= 50")
    assert collect_sorted_rows(drop_toxic(held_out_df, model), "doc_id") == [
        (seed,) for seed in range(50, 60, 2)
    ]


@pytest.mark.parametrize("language", ["de", "es", "fr"])
def test_keeps_long_text_unless_it_contains_toxic_passage(
    spark, sample_model, language
):
    clean_words = get_labelled_words(language, 0)[:100_000]
    toxic_words = get_labelled_words(language, 1)
    texts = [
        clean_words,
        clean_words * 10,
        clean_words + toxic_words[:500],
        clean_words[:50_000] + toxic_words[:500] + clean_words[50_000:],
        toxic_words,
    ]
    assert len(clean_words) == 100_000
    assert collect_sorted_rows(
        drop_toxic(
            create_numbered_documents(spark, map(" ".join, texts)), sample_model
        ),
        "doc_id",
    ) == [(0,), (1,)]


def test_classifies_correctly_with_capped_training_sample(spark, training):
    model = fit_toxicity(*training, max_toxic=40, max_ordinary=60)
    assert collect_sorted_rows(
        drop_toxic(create_numbered_documents(spark, [rude(1000), prose(1000)]), model),
        "doc_id",
    ) == [(1,)]


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 0), (2, 0), (3, 0)]]
)
def test_keeps_all_documents_when_training_data_is_insufficient(spark, labels):
    documents_df = create_numbered_documents(spark, EDGE_CASE_TEXTS)
    assert drop_toxic(
        documents_df, fit_toxicity(documents_df, create_labels_df(spark, labels))
    ).count() == len(EDGE_CASE_TEXTS)


def test_held_out_recall_and_precision_exceed_thresholds_on_sample(spark):
    scores_df = plans.toxicity_scores(spark, get_dataset_path("sf0.1")).filter(
        "held_out"
    )
    predictions = dict(collect_sorted_rows(scores_df, "doc_id", "predicted"))
    labels = [
        row
        for row in read_sample_table("labels", "sf0.1")
        if row["doc_id"] in predictions
    ]
    true_positives = sum(row["toxic"] and predictions[row["doc_id"]] for row in labels)
    assert true_positives / sum(row["toxic"] for row in labels) > 0.85
    assert true_positives / sum(predictions[row["doc_id"]] for row in labels) > 0.95
