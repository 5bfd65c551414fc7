"""Test benchmark leak detection against a brute-force edit distance over all item-document pairs."""

import random

from hypothesis import given
from hypothesis import strategies as st

from feedtide.llm import plans
from feedtide.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    edit_distances,
    find_leaks,
    find_occurrences,
)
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

BENCHMARK_ITEM = prose(7, 20)


def reference_edit_distances(pattern, text, anchored: bool = False) -> list[int]:
    column = list(range(len(pattern) + 1))
    distances = []
    for word in text:
        prev_column = column
        column = [column[0] + anchored]
        for row, pattern_word in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_word != word),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        distances.append(column[-1])
    return distances


def create_items_df(spark, rows):
    return create_arrow_dataframe(spark, rows, "item_id long, text string")


@given(
    st.text("abc", min_size=1, max_size=80),
    st.text("abcd", max_size=120),
    st.booleans(),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text, anchored):
    assert list(edit_distances(pattern, text, anchored)) == reference_edit_distances(
        pattern, text, anchored
    )


def test_finds_all_matches_within_distance_threshold_for_any_block_size(spark):
    rng = random.Random(1)
    items = [rng.choices("abcde", k=rng.randrange(8, 30)) for _ in range(25)]

    def mutate_and_pad(words: list[str]) -> list[str]:
        words = list(words)
        for _ in range(rng.randrange(8)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = rng.choices(
                "abcde", k=rng.randrange(2)
            )
        return (
            rng.choices("abcde", k=rng.randrange(15))
            + words
            + rng.choices("abcde", k=rng.randrange(15))
        )

    texts = [mutate_and_pad(rng.choice(items)) for _ in range(150)]
    expected = [
        (doc_id, item_id, min_distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (min_distance := min(reference_edit_distances(item, text))) <= len(item) // 5
    ]
    documents = create_numbered_documents(spark, map(" ".join, texts))
    benchmark = create_items_df(spark, enumerate(map(" ".join, items)))
    for block_bytes in (10**6, 600):
        leaks = find_leaks(documents, benchmark, block_bytes=block_bytes)
        assert_rows_equal(leaks.select("doc_id", "item_id", "distance"), expected)


def test_span_covers_passage_regardless_of_case_punctuation_and_offset(spark):
    passage = BENCHMARK_ITEM.upper().replace(" ", ",\n")
    prefix = "İß😀 " + prose(1, 200_000) + ". "
    unspaced = "今日は晴れですが明日は雨が降るでしょう"
    documents = create_numbered_documents(
        spark,
        [f"{prefix}{passage}! the end", f"予報：{unspaced.replace('雨', '雪')}。"],
    )
    leaks = find_leaks(
        documents, create_items_df(spark, [(1, BENCHMARK_ITEM), (2, unspaced)])
    ).drop("key")
    assert_rows_equal(
        leaks, [(0, 1, 0, 20, len(prefix), len(prefix + passage)), (1, 2, 1, 19, 3, 22)]
    )


def test_short_and_empty_items_do_not_match_substrings(spark):
    benchmark = create_items_df(
        spark, [(1, None), (2, ""), (3, "?!"), (4, "two words")]
    )
    leaks = find_leaks(
        create_numbered_documents(spark, [*EDGE_CASE_TEXTS, "just two words"]),
        benchmark,
    )
    assert collect_sorted_rows(leaks, "doc_id", "item_id") == [
        (EDGE_CASE_TEXTS.index("Two WORDS"), 4)
    ]


def test_short_item_occurrences_are_counted_separately_from_leaks(spark, tmp_path):
    short_item = "who wrote the long letter"
    texts = [
        f"So, {short_item.upper()}? {short_item}? Ada",
        "so who wrote the short letter, Adam",
        short_item,
        f"{short_item} {BENCHMARK_ITEM}",
    ]
    create_numbered_documents(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_items_df(
        spark, [(1, short_item), (2, "Ada"), (3, BENCHMARK_ITEM)]
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    report = plans.contaminated_documents(spark, str(tmp_path)).drop(
        "distance", "start", "end"
    )
    assert_rows_equal(
        report,
        [
            (0, False, 0, None, 2),
            (1, False, 0, None, 0),
            (2, True, 1, 1, 0),
            (3, True, 1, 3, 1),
        ],
    )


def test_finds_short_item_occurrences_and_drops_matching_documents(spark):
    documents = create_numbered_documents(
        spark, ["Just two, words: two words", "two more words"]
    )
    occurrences = find_occurrences(
        documents,
        create_items_df(spark, [(1, "two words"), (2, "just"), (3, "words two")]),
    )
    assert_rows_equal(
        occurrences.drop("key"),
        [
            (0, 1, 0, 2, 5, 15, True),
            (0, 2, 0, 1, 0, 4, True),
            (0, 3, 0, 2, 10, 20, True),
        ],
    )
    assert collect_sorted_rows(drop_contaminated(documents, occurrences), "doc_id") == [
        (1,)
    ]


def test_handles_null_ids_duplicates_ties_and_column_conflicts(spark):
    clean_rows = [(None, prose(1)), (1, prose(2)), (2, None), (2, None)]
    documents = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                *clean_rows,
                (None, BENCHMARK_ITEM),
                (1, BENCHMARK_ITEM),
                (1, BENCHMARK_ITEM),
            ],
        ),
        "key",
        "item_id",
    )
    leaks = find_leaks(
        documents,
        with_conflicting_columns(
            create_items_df(
                spark,
                [(9, BENCHMARK_ITEM), (9, BENCHMARK_ITEM), (None, BENCHMARK_ITEM)],
            ),
            "doc_id",
        ),
    )
    report = contamination_report(documents, leaks).drop("start", "end")
    assert_rows_equal(
        report,
        [(None, True, 2, 0, None), (1, True, 2, 0, None), (2, False, 0, None, None)],
    )
    assert_rows_equal(
        drop_contaminated(documents, leaks),
        [(*row, "mine", "mine") for row in clean_rows],
    )


def test_empty_tables_have_no_leaks(spark):
    assert_rows_equal(
        find_leaks(
            create_numbered_documents(spark, [BENCHMARK_ITEM]),
            create_items_df(spark, []),
        ),
        [],
    )
    assert_rows_equal(
        find_leaks(
            create_numbered_documents(spark, []),
            create_items_df(spark, [(1, BENCHMARK_ITEM)]),
        ),
        [],
    )


def test_flags_only_sample_documents_containing_benchmark_items(spark):
    items = [row["text"] for row in read_sample_table("benchmark")]
    expected = [
        (row["doc_id"], any(item in row["text"] for item in items))
        for row in read_sample_table("documents")
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows_equal(
        plans.contaminated_documents(spark, get_dataset_path("sf0.01")).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
