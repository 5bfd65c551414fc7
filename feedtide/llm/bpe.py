"""Byte-level byte-pair encoding and decoding with Spark's higher-order functions.

Each word is split into bytes, and ``aggregate`` applies the merges in rank order, looking up symbol pairs in a
literal rank map. Each distinct frequent word in the corpus is encoded once. The resulting lookup table is bounded
in size, so it is broadcast and no text is shuffled; rare words missing from the table are encoded inline.
"""

import base64
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    crc32,
    expr,
    flatten,
    get,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_128_hexdigest

from feedtide.functions.columns import as_column, pushdown_barrier, with_value
from feedtide.llm.frames import (
    iter_bounded_slices,
    most_frequent,
    or_empty,
    temp_column_name,
)
from feedtide.llm.word_split import WordSplitter, build_word_splitter
from feedtide.sources.literals import create_arrow_dataframe
from feedtide.storage.scratch import save

FREQUENT_WORDS = 1 << 19
FREQUENT_WORD_BYTES = 32

# Spark map lookups are linear scans, so the rank map is split into this many hash buckets.
_RANK_BUCKETS = 1 << 15
# During merging each token is one code point: the byte value for a single byte, or this offset plus the token's rank.
_FIRST_MERGED_SYMBOL = 0xE000
_LONG_WORD_BYTES = 64
_TEXTS_PER_OUTPUT_BATCH = 256


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id. Tokens are numbered in merge order, so an id is also a merge rank."""

    spark: SparkSession
    tokens: Sequence[bytes | None]

    @classmethod
    def from_rank_file(cls, spark: SparkSession, path: str | Path) -> "Vocabulary":
        """Read a local ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(spark, [tokens.get(rank) for rank in range(max(tokens) + 1)])

    def encode(self, words: Column) -> Column:
        """Encode an array of non-empty binary words, returning one array of token ids per word."""
        byte_ids = expr(
            f"array{tuple(self._ranks[bytes([byte])] for byte in range(256))}"
        )

        def to_token_id(symbol: Column) -> Column:
            return coalesce(
                get(byte_ids, F.ascii(symbol)), F.ascii(symbol) - _FIRST_MERGED_SYMBOL
            )

        def encode_word(word: Column, rank_map: Column) -> Column:
            symbols = F.decode(word, "ISO-8859-1")
            split_runs = regexp_extract_all(symbols, lit(self._run_pattern), 0)
            runs = when(octet_length(word) > _LONG_WORD_BYTES, split_runs).otherwise(
                array(symbols)
            )
            merged = array_join(
                transform(runs, lambda run: _apply_merges(run, rank_map)), ""
            )
            return transform(split(merged, ""), to_token_id)

        return with_value(
            self._rank_map,
            lambda rank_map: transform(words, lambda word: encode_word(word, rank_map)),
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null array returns null; null or unknown ids are skipped."""
        return concat_pieces(self.spark, ids, self.tokens)

    @cached_property
    def _rank_map(self) -> Column:
        """Map each mergeable symbol pair to the merged symbol followed by the pair, so that values sort by rank."""
        buckets: list[dict[str, str]] = [{} for _ in range(_RANK_BUCKETS)]
        symbols = {
            token: chr(token[0] if len(token) == 1 else _FIRST_MERGED_SYMBOL + rank)
            for token, rank in self._ranks.items()
        }
        for token, symbol in symbols.items():
            for split_pos in range(1, len(token)):
                left = symbols.get(token[:split_pos], symbol)
                right = symbols.get(token[split_pos:], symbol)
                if left < symbol and right < symbol:
                    buckets[zlib.crc32(f"{left}{right}".encode()) % _RANK_BUCKETS][
                        left + right
                    ] = (symbol + left + right)
        return _large_literal(self.spark, buckets, "array<map<string,string>>")

    @cached_property
    def _run_pattern(self) -> str:
        """Regex that splits a word between bytes that are not adjacent in any token, since no merge can span them.

        Each merge step rescans its entire input, so very long words are merged one run at a time.
        """
        successors = defaultdict(str)
        for left, right in sorted(
            {pair for token in self._ranks for pair in pairwise(token)}
        ):
            successors[left] += f"\\x{right:02x}"
        return "(?s)(?:{})*+.".format(
            "|".join(
                f"\\x{left:02x}(?=[{chars}])" for left, chars in successors.items()
            )
        )

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self.tokens) if token}


def with_token_ids(
    documents: DataFrame, vocabulary: Vocabulary, frequent_words: int = FREQUENT_WORDS
) -> DataFrame:
    """Add a ``token_ids`` column encoding the full ``text``, without special tokens.

    All rows are preserved, including duplicates. Null or empty text produces no ids, and invalid UTF-8 is replaced
    with U+FFFD. An existing ``token_ids`` column is overwritten. ``frequent_words`` limits the size of the broadcast
    lookup table; it affects performance but never the ids.
    """
    splitter = build_word_splitter()
    text = make_valid_utf8(or_empty("text")).alias("text")
    lookup_table = _frequent_word_ids(
        documents.select(text), splitter, vocabulary, frequent_words
    )
    broadcast_table = documents.sparkSession.sparkContext.broadcast(lookup_table)

    @arrow_udf("known array<array<int>>, rare array<binary>")
    def lookup_token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known_words, known_ids = (
            column.combine_chunks() for column in broadcast_table.value.columns
        )
        for batch in iter_bounded_slices(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            words = splitter(batch["text"])
            indices = pa.ListArray.from_arrays(
                words.offsets, pc.index_in(words.values, known_words)
            )
            for start in range(0, len(words), _TEXTS_PER_OUTPUT_BATCH):
                row_slice = slice(start, start + _TEXTS_PER_OUTPUT_BATCH)
                yield _split_known_and_rare(
                    words[row_slice], indices[row_slice], known_ids
                )

    temp_col = temp_column_name()
    rare_ids = vocabulary.encode(col(temp_col)["rare"])
    id_chunks = zip_with(
        col(temp_col)["known"],
        rare_ids,
        lambda ids, rare: coalesce(concat(ids, rare), ids),
    )
    with_lookup = documents.withColumn(temp_col, lookup_token_ids(text))
    return with_lookup.withColumn(
        "token_ids", pushdown_barrier(flatten(id_chunks))
    ).drop(temp_col)


def concat_pieces(
    spark: SparkSession, ids: Column | str, pieces: Sequence[bytes | None]
) -> Column:
    """Look up ``ids`` in ``pieces`` and concatenate the results into one binary value."""
    # Only strings can be joined in one step. Casting between binary and string preserves the bytes.
    lookup_table = _large_literal(
        spark, list(pieces), "array<binary>", cast_to="array<string>"
    )
    selected = with_value(
        lookup_table,
        lambda table: transform(as_column(ids), lambda index: get(table, index)),
    )
    return array_join(selected, "").cast("binary").alias("bytes")


def _apply_merges(symbols: Column, rank_map: Column) -> Column:
    """Apply BPE merges to a run of bytes. Each step applies the lowest-ranked merge from left to right."""

    def make_state(symbols: Column, done: bool) -> Column:
        return struct(symbols.alias("symbols"), lit(done).alias("done"))

    def merge_step(acc: Column, _: Column) -> Column:
        current = acc["symbols"]
        # Each match consumes a symbol: after an empty match, Java would resume in the middle of a surrogate pair.
        pairs = regexp_extract_all(current, lit("(?s)(?=(..))."), 1)
        merges = transform(
            pairs,
            lambda pair: rank_map[crc32(pair).bitwiseAND(_RANK_BUCKETS - 1)][pair],
        )

        def apply_merge(merge: Column) -> Column:
            merged = replace(current, substring(merge, 2, 2), substring(merge, 1, 1))
            return when(merge.isNull(), make_state(current, True)).otherwise(
                make_state(merged, False)
            )

        return when(acc["done"], acc).otherwise(
            with_value(array_min(merges), apply_merge)
        )

    return aggregate(
        array_repeat(lit(0), length(symbols)), make_state(symbols, False), merge_step
    )["symbols"]


def _frequent_word_ids(
    texts: DataFrame, splitter: WordSplitter, vocabulary: Vocabulary, limit: int
) -> pa.Table:
    """Build a lookup table of ``word`` and ``ids`` for up to ``limit`` of the most frequent words in the corpus."""

    def count_batch_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_slices(batches):
            yield pa.record_batch(
                splitter(batch["text"]).values.value_counts().flatten(),
                names=["word", "count"],
            )

    num_partitions = texts.sparkSession.sparkContext.defaultParallelism
    partial_counts = texts.mapInArrow(count_batch_words, "word binary, count long")
    word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    with save(word_counts.filter(col("count") > 1), "word-counts") as repeated_words:
        top_words = most_frequent(
            repeated_words.rows, limit, FREQUENT_WORD_BYTES
        ).repartition(num_partitions)
        return top_words.select(
            "word", vocabulary.encode(array("word"))[0].alias("ids")
        ).toArrow()


def _split_known_and_rare(
    words: pa.ListArray, indices: pa.ListArray, ids: pa.ListArray
) -> pa.StructArray:
    """Split each text into ``rare`` words, which have no entry in ``ids``, and the ``known`` token ids around them.

    ``known`` has one list before each rare word and one after the last, so Spark does no work per frequent word.
    """
    offsets = pc.subtract(words.offsets, words.offsets[0]).to_numpy()
    word_ids = ids.take(indices.flatten())
    rare_idx = np.flatnonzero(word_ids.is_null())
    rare_offsets = rare_idx.searchsorted(offsets)
    runs = pa.ListArray.from_arrays(
        word_ids.offsets.take(np.insert(rare_idx, rare_offsets, offsets)),
        word_ids.values,
    )
    return pc.make_struct(
        pa.ListArray.from_arrays(rare_offsets + np.arange(len(offsets)), runs),
        pa.ListArray.from_arrays(rare_offsets, words.flatten().take(rare_idx)),
        field_names=["known", "rare"],
    )


def _large_literal(
    spark: SparkSession, value: list, spark_type: str, cast_to: str | None = None
) -> Column:
    """Create a multi-megabyte constant through a session variable named after its content hash.

    Spark constant-folds the variable into a literal in its compact row format. A literal built with ``lit`` or
    ``from_json`` would create a million objects in every task and be printed in full in every query plan string.
    """
    name = f"feedtide_{xxh3_128_hexdigest(f'{cast_to}{value}'.encode())}"
    df = create_arrow_dataframe(spark, [(value,)], f"value {spark_type}").select(
        col("value").cast(cast_to or spark_type)
    )
    spark.sql(f"DECLARE OR REPLACE VARIABLE {name} {cast_to or spark_type}")
    spark.sql(f"SET VARIABLE {name} = (SELECT value FROM {{row}})", row=df)
    return col(name)
