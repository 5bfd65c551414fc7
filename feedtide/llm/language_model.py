"""A hashed maximum-entropy language model, trained on a full corpus and used to score texts.

A token's probability comes from a hierarchical softmax over its class, subclass and output unit (Goodman, 2001).
Each frequent word has its own unit; rarer words share a unit by prefix and split its probability in proportion to
their counts. The logits are sums of weights for n-gram and skip-gram features of the preceding words, hashed into
one fixed-size table (Mikolov et al., 2011). With all weights zero, the model reduces to the smoothed unigram model.

Training is one epoch of synchronous steps: tasks compute partial gradients for a mini-batch, Spark aggregates
them, and the updated weights are rebroadcast. The model is therefore independent of partitioning, and failed tasks
can safely be retried.

Texts are split on ASCII whitespace, A-Z are lowercased, and one end token is appended to each text.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    rpad,
    spark_partition_id,
    substring,
    xxhash64,
)

from feedtide.functions.columns import sum_or_zero
from feedtide.llm.frames import iter_bounded_slices, most_frequent, or_empty
from feedtide.storage.scratch import materialize

SMOOTHING = 0.1
# Backward offsets of the context words in each feature: a bigram, a trigram and two skip-bigrams.
FEATURES = ((1,), (1, 2), (2,), (3,))
LEVELS, CHOICE_BITS = 3, 4
SHARED_UNITS = 509
TABLE_BITS = 15
TRAINING_STEPS = 4
STEP_SIZE = 0.35
# Pseudocount added to each weight's observed and expected counts, to damp updates for rare features.
PRIOR_COUNT = 4.0
BROADCAST_WORDS = 1 << 19
BROADCAST_WORD_BYTES = 32

_CHOICES = 1 << CHOICE_BITS
_UNITS = _CHOICES**LEVELS
_TOKENS_PER_BATCH = 1 << 13
_TABLE_BLOCKS = 64
_REDUCE_FAN_IN = 1024
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class _Tokens:
    """A batch of texts, dictionary-encoded as one sequence of indices into ``words``. The end token is empty."""

    words: pa.Array
    sequence: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(texts.cast(pa.string())), "", " "
        )
        token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
        encoded = token_lists.values.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.binary()),
            encoded.indices.to_numpy(),
            token_lists.offsets.to_numpy(),
        )

    def per_text(self, values: np.ndarray, dtype: type) -> np.ndarray:
        return np.add.reduceat(values, self.bounds[:-1], dtype=dtype)

    def outer_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's two-byte prefix, packed into an integer, and its last byte."""
        padded = pc.binary_join_element_wise(b"", self.words, b"", b"\0\0")
        _, offsets, data = padded.buffers()
        offsets, data = np.frombuffer(
            offsets, np.int32, len(padded) + 1
        ), np.frombuffer(data, np.uint8)
        starts, ends = offsets[:-1] + 2, offsets[1:] - 2
        first, second, last = (
            data[indices].astype(np.uint32)
            for indices in (starts, starts + 1, ends - 1)
        )
        return first << 8 | second, last


@dataclass(frozen=True)
class HierarchicalSoftmax:
    """The fixed-size model parameters: the words with their own unit, the unigram logits and the hashed weights."""

    unit_words: pa.Array
    priors: np.ndarray
    weights: np.ndarray

    def units(self, tokens: _Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the output unit and the context symbol of each distinct word."""
        word_ids = pc.index_in(tokens.words, self.unit_words).fill_null(-1).to_numpy()
        prefix, last_byte = tokens.outer_bytes()
        units = np.where(
            word_ids >= 0, word_ids + SHARED_UNITS, prefix % SHARED_UNITS
        ).astype(np.uint32)
        return units, np.where(
            word_ids >= 0, units, _UNITS + (prefix << 8 | last_byte)
        ) + np.uint32(1)

    def log10_unit_probabilities(self, tokens: _Tokens) -> np.ndarray:
        log_probs = np.zeros(len(tokens.sequence))
        for batch, _, targets, probabilities in self._decisions(tokens):
            log_probs[batch] += np.log10(
                probabilities[np.arange(len(targets)), targets]
            )
        return log_probs

    def add_gradient(
        self, tokens: _Tokens, observed: np.ndarray, expected: np.ndarray
    ) -> None:
        """Accumulate observed and expected counts in place. Their difference is the log-likelihood gradient."""
        # Treating adjacent floats as one complex number halves the number of scatter-adds.
        expected_pairs = expected.reshape(-1).view(np.complex128)
        pair_offsets = np.arange(_CHOICES // 2)
        for _, feature_rows, targets, probabilities in self._decisions(tokens):
            prob_pairs = (
                probabilities.astype(np.float64).reshape(-1).view(np.complex128)
            )
            for rows in feature_rows:
                np.add.at(observed.reshape(-1), rows * _CHOICES + targets, 1.0)
                np.add.at(
                    expected_pairs,
                    np.add.outer(rows * (_CHOICES // 2), pair_offsets).reshape(-1),
                    prob_pairs,
                )

    def _decisions(
        self, tokens: _Tokens
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the batch slice, weight row indices, targets and softmax output for each token batch and level."""
        units, symbols = (per_word[tokens.sequence] for per_word in self.units(tokens))
        contexts = _context_hashes(symbols, tokens.bounds)
        hash_shift = np.uint32(33 - len(self.weights).bit_length())
        ones = np.ones((_CHOICES, _CHOICES), np.float32)
        for start in range(0, len(units), _TOKENS_PER_BATCH):
            batch = slice(start, start + _TOKENS_PER_BATCH)
            for level in range(LEVELS):
                path = units[batch] >> CHOICE_BITS * (LEVELS - 1 - level)
                nodes = _first_node(level) + (path >> CHOICE_BITS)
                targets = path % _CHOICES
                feature_rows = (
                    _mix_hash(contexts[:, batch] + nodes) >> hash_shift
                ).astype(np.intp)
                logits = self.priors.take(nodes, axis=0)
                for rows in feature_rows:
                    logits += self.weights.take(rows, axis=0)
                probabilities = np.exp(logits, out=logits)
                probabilities /= probabilities @ ones
                yield batch, feature_rows, targets, probabilities


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the softmax, exact ``counts`` of all training words, and a bounded broadcast of the top ones."""

    softmaxes: HierarchicalSoftmax
    unit_counts: np.ndarray
    counts: DataFrame
    frequent: Broadcast
    train_tokens: int
    distinct_tokens: int


def fit_language_model(
    documents: DataFrame,
    steps: int = TRAINING_STEPS,
    table_bits: int = TABLE_BITS,
    broadcast_words: int = BROADCAST_WORDS,
) -> LanguageModel:
    """Train a model on all tokens in the ``text`` column. The weight table has ``2 ** table_bits`` rows.

    Null text is treated as empty and contributes only an end token. Rows are not deduplicated. Empty input gives
    a model with an empty vocabulary. Other columns are ignored.
    """
    sc = documents.sparkSession.sparkContext
    texts = documents.select(or_empty("text").alias("text"))
    partial_counts = texts.mapInArrow(_word_counts, "word binary, count long")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    top_words = most_frequent(counts, broadcast_words, BROADCAST_WORD_BYTES).toArrow()
    top_words = top_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    ).combine_chunks()
    softmax, unit_counts, distinct_tokens, train_tokens = _unigram_model(
        counts, top_words, table_bits
    )

    # Each task returns a full gradient table, so give it about one input split's worth of text per step.
    cores = sc.defaultParallelism
    n_tasks = (
        cores * max(math.ceil(texts.rdd.getNumPartitions() / steps / cores), 1)
        if steps
        else 0
    )
    for step in range(steps):
        minibatch = texts.filter(pmod(xxhash64("text"), lit(steps)) == step).coalesce(
            n_tasks
        )
        observed, expected = _gradient(minibatch, softmax, n_tasks)
        # Scale the gradient as in generalised iterative scaling, which needs no tuning for corpus size.
        update = STEP_SIZE * np.log((observed + PRIOR_COUNT) / (expected + PRIOR_COUNT))
        softmax = replace(softmax, weights=softmax.weights + update)
    return LanguageModel(
        softmax,
        unit_counts,
        counts,
        sc.broadcast(top_words),
        train_tokens,
        distinct_tokens,
    )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row's ``text``, returning ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the full text under the model. ``base_score`` is the same under a unigram
    baseline with add-0.1 smoothing and one unknown word. Null text is treated as empty. Rows with null or duplicate
    ids are scored independently, empty input gives empty output, and other columns are ignored.

    Counts come from the broadcast for frequent words and from a join for the rest, so all counts are exact.
    """
    softmax = model.softmaxes
    log_unit_counts = np.log10(model.unit_counts)
    top_words = model.frequent

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = (column.combine_chunks() for column in top_words.value.columns)
        for batch in iter_bounded_slices(batches):
            tokens = _Tokens.of(batch["text"])
            word_counts = (
                counts.take(pc.index_in(tokens.words, words)).fill_null(0).to_numpy()
            )
            is_rare = (word_counts == 0)[tokens.sequence]
            n_tokens = np.diff(tokens.bounds).astype(np.int64)
            n_rare = tokens.per_text(is_rare, np.int32)
            log_counts = np.where(
                word_counts > 0, np.log10(word_counts + SMOOTHING), 0
            )[tokens.sequence]
            log_scales = softmax.log10_unit_probabilities(tokens)
            log_scales -= log_unit_counts[softmax.units(tokens)[0]][tokens.sequence]
            rare = pa.ListArray.from_arrays(
                np.append(0, n_rare.cumsum()),
                tokens.words.take(tokens.sequence[is_rare]),
            )
            metrics = {
                "n_tokens": n_tokens,
                "n_known": n_tokens - n_rare,
                "count_logs": tokens.per_text(log_counts, np.float64),
                "scale_logs": tokens.per_text(log_scales, np.float64),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **metrics, "rare": rare})

    schema = "doc_id long, n_tokens long, n_known long, count_logs double, scale_logs double, rare array<binary>"
    texts = documents.select(col("doc_id").cast("long"), or_empty("text").alias("text"))
    scored = materialize(
        texts.mapInArrow(score_partition, schema).withColumn(
            "row", monotonically_increasing_id()
        ),
        "scores",
    )
    rare_word_stats = (
        scored.select("row", explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + SMOOTHING)).alias("rare_logs"),
        )
    )
    n_known = col("n_known") + coalesce("rare_known", lit(0))
    unknown_log_sum = (col("n_tokens") - n_known) * math.log10(SMOOTHING)
    log_count_sum = (
        col("count_logs") + coalesce("rare_logs", lit(0.0)) + unknown_log_sum
    )
    log_total = math.log10(model.train_tokens + SMOOTHING * (model.distinct_tokens + 1))
    return scored.join(
        materialize(rare_word_stats, "rare-words"), "row", "left"
    ).select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        (log_count_sum - col("n_tokens") * log_total).alias("base_score"),
        (log_count_sum + col("scale_logs")).alias("score"),
    )


def _unigram_model(
    counts: DataFrame, top_words: pa.Table, table_bits: int
) -> tuple[HierarchicalSoftmax, np.ndarray, int, int]:
    """Return a zero-weight softmax, the smoothed unit counts, and the distinct and total training token counts."""
    vocab = top_words.slice(0, _UNITS - SHARED_UNITS).sort_by("word")
    words = vocab["word"].combine_chunks()
    vocab_counts = vocab["count"].to_numpy() + SMOOTHING
    unit_stats = (
        counts.groupBy(_prefix_code("word") % SHARED_UNITS)
        .agg(count("*"), sum_or_zero("count"))
        .collect()
    )

    # Each shared unit reserves smoothing mass for one unknown word.
    unit_counts = np.where(
        np.arange(_UNITS) < SHARED_UNITS, SMOOTHING, np.finfo(np.float32).eps
    )
    for unit, n_distinct, total in unit_stats:
        unit_counts[unit] += total + SMOOTHING * n_distinct
    prefixes, _ = _Tokens(words, np.arange(0), np.arange(1)).outer_bytes()
    np.subtract.at(unit_counts, prefixes % SHARED_UNITS, vocab_counts)
    unit_counts[SHARED_UNITS : SHARED_UNITS + len(words)] = vocab_counts

    nodes = np.concatenate(
        [
            unit_counts.reshape(_CHOICES**level, _CHOICES, -1).sum(axis=2)
            for level in range(LEVELS)
        ]
    )
    priors = np.log(nodes / nodes.sum(axis=1, keepdims=True)).astype(np.float32)
    softmax = HierarchicalSoftmax(
        words, priors, np.zeros((1 << table_bits, _CHOICES), np.float32)
    )
    return (
        softmax,
        unit_counts,
        sum(row[1] for row in unit_stats),
        sum(row[2] for row in unit_stats),
    )


def _prefix_code(word_col: str) -> Column:
    """Pack a word's first two bytes into an integer, matching :meth:`_Tokens.outer_bytes`."""
    return conv(rpad(F.hex(substring(word_col, 1, 2)), 4, "0"), 16, 10).cast("int")


def _gradient(
    texts: DataFrame, softmax: HierarchicalSoftmax, n_tasks: int
) -> np.ndarray:
    """Compute observed and expected counts for all weights, tree-reducing the per-task tables block by block."""
    shape = (2, *softmax.weights.shape)
    params_bc = texts.sparkSession.sparkContext.broadcast(
        (softmax.unit_words, softmax.priors, softmax.weights)
    )

    def compute_partial_gradient(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = HierarchicalSoftmax(*params_bc.value)
        totals = np.zeros(shape)
        for batch in iter_bounded_slices(batches):
            model.add_gradient(_Tokens.of(batch["text"]), *totals)
        if totals.any():
            yield _block_batch(dict(enumerate(totals.reshape(_TABLE_BLOCKS, -1))))

    schema = "block long, values binary"
    blocks = texts.mapInArrow(compute_partial_gradient, schema)
    while n_tasks > 1:
        n_tasks = math.ceil(n_tasks / _REDUCE_FAN_IN)
        blocks = blocks.withColumn(
            "branch", spark_partition_id() % n_tasks
        ).repartition("branch", "block")
        blocks = blocks.mapInArrow(_block_sums, schema)
    totals = np.zeros(shape, np.float32)
    for block_id, values in blocks.collect():
        totals.reshape(_TABLE_BLOCKS, -1)[block_id] += np.frombuffer(values, np.float32)
    params_bc.destroy()
    return totals


def _block_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block_id, values in zip(batch["block"].to_pylist(), batch["values"]):
            sums[block_id] = sums.get(block_id, np.float64(0)) + np.frombuffer(
                values.as_buffer(), np.float32
            )
    if sums:
        yield _block_batch(sums)


def _block_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    values = [block.astype(np.float32).tobytes() for block in blocks.values()]
    return pa.record_batch({"block": list(blocks), "values": values})


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_bounded_slices(batches):
        tokens = _Tokens.of(batch["text"])
        yield pa.record_batch(
            {"word": tokens.words, "count": np.bincount(tokens.sequence)}
        )


def _context_hashes(symbols: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Hash each token's context for every feature. Positions before the start of a text are padded with 0."""
    positions = np.arange(len(symbols), dtype=np.int32) - np.repeat(
        text_offsets[:-1], np.diff(text_offsets)
    )
    hashes = np.empty((len(FEATURES), len(symbols)), np.uint32)
    for feature, distances in enumerate(FEATURES):
        hashed = _mix_hash(np.array([feature + 1], np.uint32))
        for distance in distances:
            hashed = _mix_hash(
                hashed + np.roll(symbols, distance) * (positions >= distance)
            )
        hashes[feature] = hashed
    return hashes


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> 15) * _HASH_MULTIPLIER


def _first_node(level: int) -> int:
    return (_CHOICES**level - 1) // (_CHOICES - 1)
