"""Tests for quality metrics against a reference implementation, and for rules against labels and handwritten cases."""

import random
from collections import Counter

from feedtide.llm import plans
from feedtide.llm.quality import Rule, drop_low_quality, with_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_numbered_documents,
    prose,
    read_sample_table,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_dataset_path,
    get_query_plan,
    collect_sorted_rows,
)

METRIC_COLUMNS = [
    f"figures.{name}"
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
]


def compute_reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_for_edge_case_random_and_long_texts(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "#\n", " \n", "é\t"], k=rng.randrange(80)))
        for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a b c d e",
        "a a a a a a",
        prose(1, 100_000) + " " + prose(1, 70),
        "x" * 10**6,
    ]
    metrics_df = with_quality(create_numbered_documents(spark, texts)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_rows_equal(
        metrics_df,
        [
            (doc_id, *compute_reference_metrics(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_rules_reject_violations_and_accept_boundary_values(spark):
    lines = [prose(seed, 12) for seed in range(10)]
    cases = {
        prose(0): [],
        prose(0, 10): [],
        prose(0, 45) + " " + prose(0, 5): [],
        None: ["too_short"],
        prose(0, 9): ["too_short"],
        prose(0).replace("a", "a" * 30): ["word_length"],
        prose(0).replace(" ", " | "): ["symbols"],
        prose(0).replace(" ", " 31415926535 "): ["non_letters"],
        prose(0).upper(): ["shouting"],
        prose(0).replace(" ", "x "): ["few_stop_words"],
        prose(0) + "\nhome" * 4: ["duplicate_lines"],
        "\n".join(f"- {line}" for line in lines): ["bullet_lines"],
        "\n".join(f"{line}..." for line in lines): ["ellipsis_lines"],
        prose(0, 44) + " " + prose(0, 5): ["repeated_words"],
    }
    result_df = with_quality(create_numbered_documents(spark, cases)).select(
        "text", "broken_rules", "kept"
    )
    assert_rows_equal(
        result_df,
        [(text, violations, not violations) for text, violations in cases.items()],
    )


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_custom_rules(spark):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [(None, "a b"), (1, "a"), (1, "a")]),
        "kept",
        "figures",
        "words",
    )
    rules = [Rule("wordy", "n_words", at_most=1)]
    result_df = with_quality(documents_df, rules).select("doc_id", "kept", "words")
    assert_rows_equal(
        result_df, [(None, False, "mine"), (1, True, "mine"), (1, True, "mine")]
    )
    assert_rows_equal(
        drop_low_quality(documents_df, rules), [(1, "a", "mine", "mine", "mine")] * 2
    )
    assert drop_low_quality(documents_df, []).count() == 3
    assert_rows_equal(with_quality(documents_df.limit(0)), [])


def test_sample_verdicts_match_sql_and_labels(spark):
    verdicts_df = plans.quality_verdicts(spark, get_dataset_path("sf0.01"))
    assert_matches_sql(
        verdicts_df, plans.QUALITY_VERDICTS_SQL, get_dataset_path("sf0.01")
    )
    predictions = dict(
        collect_sorted_rows(verdicts_df.filter("NOT base_failed"), "doc_id", "kept")
    )
    label_matches = [
        predictions[row["doc_id"]] == row["quality"]
        for row in read_sample_table("labels")
        if row["doc_id"] in predictions
    ]
    assert sum(label_matches) / len(label_matches) > 0.98


def test_filter_splits_text_once_without_shuffle_or_python_udf(spark):
    plan = get_query_plan(
        with_quality(
            plans.read_corpus_table(spark, get_dataset_path("sf0.01"), "documents")
        ).filter("kept")
    )
    assert plan.count("split(") == 1
    assert "Exchange" not in plan and "Python" not in plan
