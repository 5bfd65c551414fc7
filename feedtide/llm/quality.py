"""Threshold-based text quality rules, compiled into a single projection of built-in Spark functions.

The rules follow those published with the Gopher models (Rae et al., 2021). Words are split on ASCII whitespace
and lines on line feeds. Blank lines are ignored.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from feedtide.functions.columns import with_value
from feedtide.llm.frames import or_empty, with_fields

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
CAPITAL = r"\p{Lu}"
NON_LETTER = r"[^\p{L}\p{M}\x20\x09-\x0D]"
BULLET_LINE = r"^[\x20\x09]*[•‣◦▪*-]"
ELLIPSIS_LINE = r"(\.\.\.|…)[\x20\x09\x0D]*\z"
REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he i in is it not of on or she that the they this to was we
    were will with you
    als auch auf aus das dem den der des die ein eine er es für ich im in ist mit nicht sich sie und von zu
    à au avec ce dans de des du elle en est et il je la le les ne par pas pour que qui se sur un une
    a al como con de del el en es la las lo los no para por que se su un una y
    """.split())


@dataclass(frozen=True)
class Rule:
    """Thresholds on the metric ``count``, or its ratio to ``per``, for texts of at least ``from_words`` words."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def is_broken(self, metrics: Column) -> Column:
        """Return whether the rule is violated. A zero denominator gives null, which is treated as a pass."""
        value = (
            try_divide(metrics[self.count], metrics[self.per])
            if self.per
            else metrics[self.count]
        )
        out_of_bounds = (value < lit(self.at_least)) | (value > lit(self.at_most))
        return (metrics["n_words"] >= self.from_words) & out_of_bounds


RULES = (
    Rule("too_short", "n_words", at_least=10),
    Rule(
        "word_length", "word_chars", "n_words", at_least=2.5, at_most=12, from_words=30
    ),
    Rule("symbols", "n_symbols", "n_words", at_most=0.15),
    Rule("non_letters", "n_non_letters", "word_chars", at_most=0.5),
    Rule("shouting", "n_capitals", "word_chars", at_most=0.35),
    Rule("few_stop_words", "n_stop_words", "n_words", at_least=0.04, from_words=50),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.5, from_words=50),
    Rule("repeated_words", "n_repeat_words", "n_words", at_most=0.2),
)


def with_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add metrics for the full ``text``, the violated rule names in ``broken_rules``, and ``kept`` (no violations).

    The ``figures`` struct holds the metrics: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_capitals``, ``n_non_letters``, ``n_stop_words``, ``n_lines``, ``n_dup_lines`` (duplicates of an earlier line),
    ``n_bullet_lines``, ``n_ellipsis_lines`` and ``n_repeat_words`` (words covered by a duplicate 5-gram).

    Rows are evaluated independently, with no filtering, deduplication or shuffle. All metrics are zero for null or
    empty text. Values equal to a threshold pass. Existing columns with the three output names are overwritten.
    """
    return with_fields(documents, _evaluate_rules(rules, stop_words))


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that :func:`with_quality` marks as ``kept``, with their columns unchanged."""
    return documents.filter(_evaluate_rules(rules, stop_words)["kept"])


def _evaluate_rules(rules: Sequence[Rule], stop_words: Collection[str]) -> Column:
    def apply_rules(metrics: Column) -> Column:
        names = array(
            *(when(rule.is_broken(metrics), rule.name) for rule in rules)
        ).cast("array<string>")
        failed = array_compact(names)
        return struct(
            metrics.alias("figures"),
            failed.alias("broken_rules"),
            (size(failed) == 0).alias("kept"),
        )

    return with_value(_text_metrics(or_empty("text"), stop_words), apply_rules)


def _text_metrics(text: Column, stop_words: Collection[str]) -> Column:
    def compute_metrics(parsed: Column) -> Column:
        words = parsed["words"]
        lines = parsed["lines"]
        stripped = parsed["unusual"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(stripped, lit(SYMBOL)),
            "n_capitals": regexp_count(stripped, lit(CAPITAL)),
            "n_non_letters": regexp_count(stripped, lit(NON_LETTER)),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(sorted(stop_words)))
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
            "n_repeat_words": _repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    words = regexp_extract_all(text, lit(WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    # Strip a-z and spaces once: they make up most of the text and match none of the three character patterns.
    stripped = regexp_replace(text, "[a-z ]+", "")
    return with_value(
        struct(words.alias("words"), lines.alias("lines"), stripped.alias("unusual")),
        compute_metrics,
    )


def _ends_in_ellipsis(line: Column) -> Column:
    return (line.contains("...") | line.contains("…")) & line.rlike(ELLIPSIS_LINE)


def _repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Sorting makes duplicates adjacent. Most texts skip the sort because all their n-gram hashes are distinct.
    """
    n_windows = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(1), n_windows)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def build_ngram(start: Column) -> Column:
        return struct(
            array_join(F.slice(words, start, REPEAT_WINDOW), " ").alias("words"),
            start.alias("start"),
        )

    def find_dup_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(dup_starts: Column) -> Column:
        increments = transform(
            dup_starts,
            lambda start, i: least(start - get(dup_starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(
            with_value(
                with_value(sort_array(transform(starts, build_ngram)), find_dup_starts),
                count_covered,
            )
        )
    )
