"""Tests for the corpus pipeline on a synthetic corpus with bad documents for each stage, and on edge-case and empty input."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from feedtide.llm.html_extraction import main_text
from feedtide.sources.literals import create_arrow_dataframe
from tests.llm.corpus import create_documents_df, prose, with_conflicting_columns
from tests.llm.test_toxicity import create_labels_df, rude
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = prose(-1, 30).replace("a", "y")
CLEAN_DOCS = [
    *((seed, prose(seed)) for seed in range(60)),
    (None, prose(60)),
    (61, prose(61, 40_000)),
]
INJECTED_BAD_DOCS = [
    *((seed, rude(seed)) for seed in range(100, 130)),
    (200, prose(200).replace(" ", " | ")),
    (201, None),
    (202, ""),
    (203, prose(1)),
    (2, prose(2)),
    (204, prose(61, 40_001)),
    (205, f"{prose(205)} {BENCHMARK_ITEM.replace(' ', ' very ', 1)}"),
]
CONFLICTING_COLUMN_NAMES = (
    "kept",
    "figures",
    "score",
    "fingerprint",
    "key",
    "distance",
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": with_conflicting_columns(
            create_documents_df(spark, CLEAN_DOCS + INJECTED_BAD_DOCS),
            *CONFLICTING_COLUMN_NAMES,
            "token_ids",
        ),
        "labels": create_labels_df(
            spark, [(seed, int(seed >= 100)) for seed in range(130)]
        ),
        "benchmark": create_arrow_dataframe(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_drops_bad_documents_and_tokenizes_clean_documents(spark, corpus):
    result_df = corpus_pipeline.run(spark, corpus)
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "token_ids",
        "round_trip",
    ]
    actual = collect_sorted_rows(result_df.drop("token_ids"))
    assert sorted(actual, key=str) == sorted(
        ((*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES), True) for row in CLEAN_DOCS),
        key=str,
    )


@pytest.mark.parametrize(
    "stage, wordless_kept",
    list(zip(dict(corpus_pipeline.STAGES).values(), [0, 3, 1, 3, 3])),
)
def test_each_stage_handles_blank_texts_duplicate_rows_and_empty_input(
    spark, corpus, stage, wordless_kept
):
    blank_docs_df = create_documents_df(spark, [(None, None), (None, None), (1, "")])
    assert (
        len(collect_sorted_rows(stage(spark, blank_docs_df, corpus))) == wordless_kept
    )
    assert collect_sorted_rows(stage(spark, blank_docs_df.limit(0), corpus)) == []


def test_pickled_function_runs_without_feedtide_installed(tmp_path):
    script = "import pickle, sys; sys.modules['feedtide'] = None; print(pickle.load(sys.stdin.buffer)('<p>hi'))"
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(main_text),
        cwd=tmp_path,
        capture_output=True,
    )
    assert result.stdout == b"hi\n", result.stderr
