"""Detect benchmark items in documents, allowing for word substitutions, insertions and deletions.

An item that allows k edits is split into k + 1 pieces. By the pigeonhole principle, every match contains at least
one piece unchanged, so an exact multi-pattern search finds every candidate. The words around each hit are then
verified with Myers' bit-parallel edit distance (1999). Edits are counted in words, ignoring case and punctuation.
Short items allow no edits and are indexed as a single piece.
"""

import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice, pairwise

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, inline, lit, octet_length, struct, when

from feedtide.functions.columns import sum_or_zero
from feedtide.llm.frames import document_key, filter_by_keys, map_texts, or_empty
from feedtide.storage.scratch import save

ERROR_RATE = 0.2
MIN_ITEM_WORDS = 8
BLOCK_BYTES = 4 << 20

_ITEM_OVERHEAD_BYTES = 32
# Kana and Chinese characters are written without spaces, so each counts as a word.
_CJK_RANGES = "぀-ヿ㐀-鿿"
_WORD = re.compile(f"[^\\W{_CJK_RANGES}]+|[{_CJK_RANGES}]")
_LEAKS_SCHEMA = "array<struct<item_id: long, distance: int, item_words: int, start: long, end: long, short_quote: boolean>>"

Item = tuple[int | None, bytes]


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_words: int = MIN_ITEM_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Run :func:`find_occurrences`, filter out ``short_quote`` matches and drop that column."""
    occurrences = find_occurrences(
        documents, benchmark, error_rate, min_item_words, block_bytes
    )
    return occurrences.filter(~col("short_quote")).drop("short_quote")


def find_occurrences(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_words: int = MIN_ITEM_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text``) and benchmark item (``item_id``, ``text``) found in it.

    The output has the document's ``key`` and ``doc_id``, ``item_id``, the minimum edit ``distance``, ``item_words``,
    and the code point offsets ``start`` and ``end`` (exclusive) of the first match at that distance. An item of n
    words allows ``floor(error_rate * n)`` edits. Items shorter than ``min_item_words`` must match exactly, and are
    flagged as ``short_quote`` inside a longer text, where the match may be coincidental. Null texts and texts without
    words never match. Items are deduplicated but documents are not. Null ids are preserved; other columns are ignored.

    Items are broadcast in blocks of ``block_bytes``, and each block requires one scan of the documents.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")

    def match_block(block: list[Item]) -> DataFrame:
        items = documents.sparkSession.sparkContext.broadcast(block)
        leaks = map_texts(
            "text",
            lambda: _Matcher(items.value, error_rate, min_item_words).leaks,
            _LEAKS_SCHEMA,
        )
        return documents.select(document_key().alias("key"), "doc_id", inline(leaks))

    return reduce(
        DataFrame.union, map(match_block, _iter_item_blocks(benchmark, block_bytes))
    )


def contamination_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Report ``contaminated``, ``n_items`` and the closest match (or nulls) per distinct ``doc_id``, including null.

    If ``leaks`` comes from :func:`find_occurrences`, short quotes are counted separately in ``n_short_quotes``.
    """
    has_quote_column = "short_quote" in leaks.columns
    is_quote = col("short_quote") if has_quote_column else lit(False)
    is_leak = col("distance").isNotNull() & ~is_quote
    closest = F.min(when(is_leak, struct("distance", "item_id", "start", "end")))
    report = (
        documents.select("doc_id")
        .unionByName(leaks.drop("key").distinct(), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            count_if(is_leak).alias("n_items"),
            closest.alias("closest"),
            count_if(is_quote).alias("n_short_quotes"),
        )
        .select(
            "doc_id",
            (col("n_items") > 0).alias("contaminated"),
            "n_items",
            "closest.*",
            "n_short_quotes",
        )
    )
    return report if has_quote_column else report.drop("n_short_quotes")


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents matched by :func:`find_leaks`, preserving all columns and duplicates among the rest.

    If ``leaks`` comes from :func:`find_occurrences`, documents that quote a short item are also dropped.
    """
    return filter_by_keys(
        documents, save(leaks.select("key").distinct(), "leaks"), keep=False
    )


def edit_distances(
    pattern: Sequence[str], text: Iterable[str], anchored: bool = False
) -> Iterator[int]:
    """For each word in ``text``, yield the minimum edit distance between ``pattern`` and any span ending there.

    If ``anchored`` is true, the span must start at the beginning of the text.
    """
    # Myers bit vectors: vp/vn and hp/hn mark +1/-1 vertical and horizontal deltas; d0 marks zero diagonal deltas.
    match_masks: dict[str, int] = {}
    for index, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << index
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    for word in text:
        match_mask = match_masks.get(word, 0)
        d0 = ((match_mask & vp) + vp ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        hp, hn = hp << 1 | anchored, hn << 1
        vp = (hn | ~(d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
        yield distance


class _Matcher:
    """Approximate matcher for a block of benchmark items, backed by an Aho-Corasick index of their pieces."""

    def __init__(self, items: Iterable[Item], error_rate: float, min_item_words: int):
        self.error_rate = error_rate
        self.min_item_words = min_item_words
        self.ids: dict[str, set[int | None]] = defaultdict(set)
        for item_id, text in items:
            if (normalized := _normalize_text(text.decode(errors="replace"))).strip():
                self.ids[normalized].add(item_id)
        postings_by_piece = defaultdict(list)
        for normalized in self.ids:
            words = normalized.split()
            n_pieces = self._budget(words) + 1
            for start, end in pairwise(
                len(words) * index // n_pieces for index in range(n_pieces + 1)
            ):
                postings_by_piece[f" {' '.join(words[start:end])} "].append(
                    (normalized, end)
                )
        self.pieces = ahocorasick.Automaton()
        for piece, postings in postings_by_piece.items():
            self.pieces.add_word(piece, postings)
        self.pieces.make_automaton()

    def leaks(self, content: bytes) -> list[tuple]:
        text = content.decode(errors="replace")
        normalized = _normalize_text(text)
        candidates = self._candidates(normalized)
        words = normalized.split() if candidates else []
        matches = []
        offsets = array("q")
        word_iter = _WORD.finditer(text)
        for item, starts in candidates.items():
            pattern = item.split()
            if best_match := _closest_passage(
                pattern, words, starts, self._budget(pattern)
            ):
                distance, start_word, end_word = best_match
                # Compute each word's offsets only once, regardless of how many items match.
                offsets.extend(
                    pos
                    for m in islice(word_iter, max(end_word - len(offsets) // 2, 0))
                    for pos in m.span()
                )
                start, end = offsets[2 * start_word], offsets[2 * end_word - 1]
                is_short_quote = len(pattern) < min(self.min_item_words, len(words))
                matches += [
                    (item_id, distance, len(pattern), start, end, is_short_quote)
                    for item_id in self.ids[item]
                ]
        return matches

    def _candidates(self, normalized: str) -> dict[str, set[int]]:
        """Map each item with a matching piece to its candidate start word indices, assuming no edits."""
        starts = defaultdict(set)
        prev_end = word_count = 0
        for end, postings in self.pieces.iter(normalized) if len(self.pieces) else ():
            word_count = word_count + normalized.count(" ", prev_end, end)
            prev_end = end
            for item, piece_end in postings:
                starts[item].add(word_count - piece_end)
        return starts

    def _budget(self, words: Sequence[str]) -> int:
        return (
            int(self.error_rate * len(words))
            if len(words) >= self.min_item_words
            else 0
        )


def _closest_passage(
    pattern: Sequence[str], words: Sequence[str], starts: Iterable[int], max_edits: int
) -> tuple[int, int, int] | None:
    """Return the distance, start and end word index of the best match near ``starts``, or None if over ``max_edits``.

    Overlapping search windows are merged so that no word is verified twice.
    """
    windows: list[list[int]] = []
    for start in sorted(starts):
        low, high = max(start - max_edits, 0), start + len(pattern) + max_edits
        if windows and low <= windows[-1][1]:
            windows[-1][1] = high
        else:
            windows.append([low, high])
    distance, end = min(
        (distance, end)
        for low, high in windows
        for end, distance in enumerate(
            edit_distances(pattern, words[low:high]), start=low + 1
        )
    )
    if distance > max_edits:
        return None
    reversed_words = reversed(words[max(end - len(pattern) - max_edits, 0) : end])
    length = (
        list(edit_distances(pattern[::-1], reversed_words, anchored=True)).index(
            distance
        )
        + 1
    )
    return distance, end - length, end


def _normalize_text(text: str) -> str:
    """Return the case-folded words joined by spaces, with a leading and a trailing space."""
    return f" {' '.join(_WORD.findall(text))} ".casefold()


def _iter_item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[Item]]:
    """Yield one or more blocks of items, each at most ``block_bytes``. An oversized item gets its own block."""
    block, block_size = [], 0
    items = benchmark.select(
        col("item_id").cast("long"), or_empty("text").cast("binary").alias("text")
    )
    total_bytes = items.agg(
        sum_or_zero(octet_length("text") + _ITEM_OVERHEAD_BYTES)
    ).first()[0]
    for item_id, text in (
        items.distinct().repartition(total_bytes // block_bytes + 1).toLocalIterator()
    ):
        if block and block_size + len(text) + _ITEM_OVERHEAD_BYTES > block_bytes:
            yield block
            block, block_size = [], 0
        block.append((item_id, bytes(text)))
        block_size += len(text) + _ITEM_OVERHEAD_BYTES
    yield block
