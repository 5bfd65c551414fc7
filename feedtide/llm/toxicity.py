"""Compression-based toxicity classifier using zstandard dictionaries of toxic and non-toxic (ordinary) text.

One dictionary is trained per class. A text is split into windows and each window is compressed with both
dictionaries. Its savings are the non-toxic compressed size minus the toxic one, and it is flagged as toxic if they
reach a calibrated threshold. Logistic regression maps two features to a probability: the savings of flagged windows
averaged over all windows, and the savings of the most toxic span above a length-adjusted chance baseline.

Two steps keep random matches from masking the few words that make a text toxic. Words are compressed as
fixed-width hashes, so only whole stems and words can match. Each dictionary is also trained only on the
discriminative words of its class plus, for the non-toxic class, benign words that share a stem with toxic ones.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, sha2, xxhash64

from feedtide.llm.frames import map_texts, or_empty, with_fields
from feedtide.sources.dataset import ensure_min_parallelism
from feedtide.storage.scratch import save

TOXICITY_THRESHOLD = 0.5
WINDOW_WORDS = 16
STEM_BYTES = 5
DICTIONARY_BYTES = 1 << 16
CALIBRATION_FOLDS = 5
# Minimum between-class frequency ratio and G-test statistic for a word or stem to count as discriminative.
MIN_FREQUENCY_RATIO = 10
MIN_SIGNIFICANCE_SCORE = 16

_STEM, _WORD = 0, 1
_CODE_BYTES = 16
_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SKETCH_SIZE = 16
_MIN_TRAINING_WINDOWS = 8
_THRESHOLDS = range(2, _CODE_BYTES)
_RIDGE = 0.1
_NEWTON_STEPS = 30
# zstandard stores a block uncompressed unless it shrinks enough, which would hide small savings without padding.
_PADDING = bytes(48)
# Lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps all other bytes to spaces.
_WORD_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


@dataclass(frozen=True)
class Dictionaries:
    """Raw bytes of the toxic and non-toxic zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def comparer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps word hashes to the extra bytes the toxic dictionary saves in each window."""
        compress_toxic = _make_compressor(self.toxic).compress
        compress_ordinary = _make_compressor(self.ordinary).compress

        def compute_savings(hashes: np.ndarray) -> np.ndarray:
            return np.array(
                [
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in _windows(hashes, _PADDING)
                ]
            )

        return compute_savings


@dataclass(frozen=True)
class ChanceBaseline:
    """Byte savings attributed to chance, per window of a span and per doubling of the text length."""

    per_window: float
    per_doubling: float

    def excess(self, savings: np.ndarray) -> float:
        """Return the maximum savings above the baseline over all contiguous spans of windows."""
        prefix_sums = np.append(0, np.cumsum(savings - self.per_window))
        max_span_sum = (prefix_sums - np.minimum.accumulate(prefix_sums)).max()
        return max(
            max_span_sum - self.per_doubling * math.log2(max(len(savings), 1)), 0.0
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted dictionaries, per-window savings threshold, chance baseline and logistic regression weights."""

    dictionaries: Dictionaries
    threshold: int
    chance: ChanceBaseline
    weights: tuple[float, ...]

    def scorer(self) -> Callable[[bytes], tuple[float, int, int]]:
        """Return a function that maps a text to its score, window count and toxic window count."""
        compute_savings = self.dictionaries.comparer()
        weights = np.array(self.weights)

        def score(text: bytes) -> tuple[float, int, int]:
            savings = compute_savings(_hash_words(text))
            n_toxic_windows = np.count_nonzero(savings >= self.threshold)
            return (
                _sigmoid(
                    weights
                    @ _calibration_features(savings, self.threshold, self.chance)
                ),
                len(savings),
                n_toxic_windows,
            )

        return score


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_toxic: int = 2_000,
    max_ordinary: int = 4_000,
) -> ToxicityModel:
    """Fit a model on the ``documents`` (``doc_id``, ``text``) labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Up to ``max_toxic`` and ``max_ordinary`` labels are sampled by hash, and their texts are never truncated. Texts
    are processed in parallel. A single task then collects each text's distinct words to train the dictionaries, and
    another collects the per-window savings to calibrate the scores to the class balance of the full label set.

    Null ids and labels are ignored, an id with conflicting labels is toxic, and texts are deduplicated by id. If
    either class has no examples, every text scores the smoothed toxic prior, which is 0.25 if there are no labels.
    """
    labels_df = labels.where(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    labels_df = labels_df.groupBy("doc_id").agg(
        (F.max(col("toxic").cast("int")) == 1).alias("toxic")
    )
    class_counts = Counter(dict(labels_df.groupBy("toxic").count().collect()))
    toxic_prior = (class_counts[True] + 0.5) / (class_counts.total() + 2)

    def sample_class(is_toxic: bool, limit: int) -> DataFrame:
        return (
            labels_df.where(col("toxic") == is_toxic)
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(limit)
        )

    examples = (
        documents.select("doc_id", or_empty("text").alias("text"))
        .join(
            broadcast(
                sample_class(True, max_toxic).union(sample_class(False, max_ordinary))
            ),
            "doc_id",
        )
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .select(
            concat(col("toxic").cast("string"), sha2("text", 256)).alias("key"),
            "toxic",
            "text",
        )
    )
    with save(examples, "toxicity-examples") as saved:
        return _fit_model(ensure_min_parallelism(saved.rows), toxic_prior)


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_windows`` and ``n_toxic_windows`` for the full ``text``, without a shuffle.

    All rows are preserved and scored independently. A null or empty text has no windows and gets the same score as
    any text with no toxic windows. Existing columns with these names are overwritten.
    """
    return with_fields(documents, _scores(model))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    score_threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Keep the rows that :func:`with_toxicity` scores below ``score_threshold``, leaving the schema unchanged."""
    return documents.where(_scores(model)["score"] < score_threshold)


def _scores(model: ToxicityModel) -> Column:
    return map_texts(
        "text", model.scorer, "score double, n_windows long, n_toxic_windows long"
    )


def _fit_model(examples: DataFrame, toxic_prior: float) -> ToxicityModel:
    features_df = with_fields(
        examples,
        map_texts("text", lambda: _extract_features, "sketch binary, words binary"),
    ).drop("text")
    dictionary_rows = _run_in_single_task(
        features_df,
        _train_fold_dictionaries,
        "toxic binary, ordinary binary, unseen array<string>",
    )
    if not dictionary_rows:
        odds = toxic_prior / (1 - toxic_prior)
        return ToxicityModel(
            Dictionaries(b"", b""),
            _THRESHOLDS[0],
            ChanceBaseline(0.0, 0.0),
            (math.log(odds), 0.0, 0.0),
        )
    *fold_dictionaries, final_dictionaries = (
        Dictionaries(bytes(row.toxic), bytes(row.ordinary)) for row in dictionary_rows
    )
    fold_by_key = {
        key: fold for fold, row in enumerate(dictionary_rows) for key in row.unseen
    }

    # Evaluate each example with dictionaries that were not trained on it, to avoid leakage.
    def compute_out_of_fold_savings(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        comparers = [dictionaries.comparer() for dictionaries in fold_dictionaries]
        for batch in batches:
            savings = [
                (
                    comparers[fold_by_key[key]](_hash_words(text.as_py()))
                    .astype(np.int16)
                    .tobytes()
                    if key in fold_by_key
                    else None
                )
                for key, text in zip(batch["key"].to_pylist(), batch["text"])
            ]
            yield batch.select(["key", "toxic"]).append_column(
                "savings", pa.array(savings, pa.binary())
            ).drop_null()

    binary_text_df = examples.withColumn("text", col("text").cast("binary"))
    ((threshold, per_window, per_doubling, weights),) = _run_in_single_task(
        binary_text_df.mapInArrow(
            compute_out_of_fold_savings, "key string, toxic boolean, savings binary"
        ),
        lambda rows: [_calibrate(rows, toxic_prior)],
        "threshold long, per_window double, per_doubling double, weights array<double>",
    )
    return ToxicityModel(
        final_dictionaries,
        threshold,
        ChanceBaseline(per_window, per_doubling),
        tuple(weights),
    )


def _run_in_single_task(
    examples: DataFrame, func: Callable[[list[dict]], list[dict]], schema: str
) -> list[Row]:
    """Deduplicate and sort the examples by ``key``, apply ``func`` in a single task, and collect the result."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        by_key = {
            example["key"]: example
            for batch in batches
            for example in batch.to_pylist()
        }
        if by_key and (rows := func([by_key[key] for key in sorted(by_key)])):
            yield pa.RecordBatch.from_pylist(rows)

    return examples.repartition(1).mapInArrow(process_partition, schema).collect()


def _extract_features(text: bytes) -> tuple[bytes, bytes]:
    """Return a text's training features: a bottom-k sketch of its word trigrams and its distinct word hashes."""
    hashes = _hash_words(text)
    words = hashes[:, _WORD]
    sketch = np.unique(
        _mix_hash(_mix_hash(_mix_hash(words[:-2]) + words[1:-1]) + words[2:])
    )[:_SKETCH_SIZE]
    return sketch.tobytes(), hashes[np.unique(words, return_index=True)[1]].tobytes()


def _train_fold_dictionaries(examples: Sequence[dict]) -> list[dict]:
    """Return each fold's dictionaries and held-out keys, followed by the dictionaries trained on all examples.

    The result is empty if either class is missing.
    """
    toxic, ordinary = (
        _deduplicate_examples(row for row in examples if row["toxic"] == label)
        for label in (True, False)
    )
    if not toxic or not ordinary:
        return []
    (toxic_words, toxic_folds), (ordinary_words, ordinary_folds) = _vocabularies(
        toxic
    ), _vocabularies(ordinary)
    fold_rows = []
    for fold in range(CALIBRATION_FOLDS):
        dictionaries = _train_dictionaries(
            toxic_words[toxic_folds != fold], ordinary_words[ordinary_folds != fold]
        )
        held_out = toxic[fold::CALIBRATION_FOLDS] + ordinary[fold::CALIBRATION_FOLDS]
        fold_rows.append(
            vars(dictionaries) | {"unseen": [example["key"] for example in held_out]}
        )
    return [
        *fold_rows,
        vars(_train_dictionaries(toxic_words, ordinary_words)) | {"unseen": []},
    ]


def _calibrate(examples: Sequence[dict], toxic_prior: float) -> dict:
    """Return the threshold that minimises log loss, with its chance baseline and logistic regression weights."""
    savings = [np.frombuffer(example["savings"], np.int16) for example in examples]
    is_toxic = np.array([example["toxic"] for example in examples])
    sample_weights = np.where(
        is_toxic,
        toxic_prior / is_toxic.mean(),
        (1 - toxic_prior) / (1 - is_toxic.mean()),
    )

    def fit_at_threshold(
        threshold: int,
    ) -> tuple[float, int, ChanceBaseline, list[float]]:
        baseline = _estimate_chance_baseline(savings, is_toxic, threshold)
        features = np.array(
            [
                _calibration_features(doc_savings, threshold, baseline)
                for doc_savings in savings
            ]
        )
        loss, weights = _fit_logistic_regression(features, is_toxic, sample_weights)
        return loss, threshold, baseline, weights.tolist()

    _, threshold, baseline, weights = min(map(fit_at_threshold, _THRESHOLDS))
    return {"threshold": threshold, **vars(baseline), "weights": weights}


def _estimate_chance_baseline(
    savings: Sequence[np.ndarray], is_toxic: np.ndarray, threshold: int
) -> ChanceBaseline:
    """Estimate penalties that make a span's savings proportional to its toxic-versus-chance log-likelihood ratio.

    Doubling the text length doubles the positions where a span can match by chance, so the maximum likelihood ratio
    doubles too (Karlin and Altschul, 1990). False matches cluster in some languages, so the chance rate is estimated
    from the windows after the first match in each non-toxic text.
    """

    def estimate_rate(matches: Sequence[np.ndarray], prior_rate: float) -> float:
        return (sum(map(np.count_nonzero, matches)) + 1) / (
            sum(map(len, matches)) + 1 / prior_rate
        )

    toxic_matches, ordinary_matches = (
        [doc >= threshold for doc in compress(savings, mask)]
        for mask in (is_toxic, ~is_toxic)
    )
    chance_rate = estimate_rate(
        [doc[doc.argmax() + 1 :] for doc in ordinary_matches if doc.any()],
        estimate_rate(ordinary_matches, 0.5),
    )
    # Keep the penalties positive and finite even when matches do not predict the labels.
    toxic_rate = max(estimate_rate(toxic_matches, 0.5), 2 * chance_rate)
    mean_match_savings = np.concatenate(
        [[threshold], *(doc[doc >= threshold] for doc in compress(savings, ~is_toxic))]
    ).mean()
    scale = mean_match_savings / math.log(toxic_rate / chance_rate)
    return ChanceBaseline(scale * (toxic_rate - chance_rate), scale * math.log(2))


def _deduplicate_examples(examples: Iterable[dict]) -> list[dict]:
    """Drop near-duplicates of earlier examples, which would make all their words appear discriminative."""
    seen_hashes, unique_examples = set(), []
    for example in examples:
        sketch = np.frombuffer(example["sketch"], np.uint64).tolist()
        if 2 * len(seen_hashes.intersection(sketch)) <= _SKETCH_SIZE:
            unique_examples.append(example)
            seen_hashes.update(sketch)
    return unique_examples


def _vocabularies(examples: Sequence[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate each example's distinct word hashes and return them with the fold index of each row."""
    word_hashes = [
        np.frombuffer(example["words"], np.uint64).reshape(-1, 2)
        for example in examples
    ]
    return np.concatenate(word_hashes), np.repeat(
        np.arange(len(word_hashes)) % CALIBRATION_FOLDS, list(map(len, word_hashes))
    )


def _train_dictionaries(toxic: np.ndarray, ordinary: np.ndarray) -> Dictionaries:
    is_toxic_term = _make_discriminative_matcher(toxic, ordinary)
    is_ordinary_term = _make_discriminative_matcher(ordinary, toxic)
    toxic_terms = toxic[is_toxic_term(toxic)]
    shares_toxic_stem = _isin(ordinary[:, _STEM], toxic_terms[:, _STEM])
    ordinary_terms = ordinary[
        (is_ordinary_term(ordinary) | shares_toxic_stem) & ~is_toxic_term(ordinary)
    ]
    return Dictionaries(
        _train_zstd_dictionary(toxic_terms), _train_zstd_dictionary(ordinary_terms)
    )


def _make_discriminative_matcher(
    target: np.ndarray, background: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that flags hashed words whose stem or full form is discriminative for ``target``."""
    stems, words = (
        _discriminative_terms(target[:, column], background[:, column])
        for column in (_STEM, _WORD)
    )
    return lambda hashes: _isin(hashes[:, _STEM], stems) | _isin(
        hashes[:, _WORD], words
    )


def _discriminative_terms(target: np.ndarray, background: np.ndarray) -> np.ndarray:
    """Return the terms overrepresented in ``target`` relative to ``background``, by frequency ratio and G-test."""

    def log_likelihood(counts: np.ndarray, total: int) -> np.ndarray:
        return sum(
            count * np.log(np.maximum(count, 1) / max(total, 1))
            for count in (counts, total - counts)
        )

    terms, counts = np.unique(target, return_counts=True)
    background = np.sort(background)
    background_counts = background.searchsorted(
        terms, "right"
    ) - background.searchsorted(terms, "left")
    unpooled_log_likelihood = log_likelihood(counts, len(target)) + log_likelihood(
        background_counts, len(background)
    )
    g_statistic = 2 * (
        unpooled_log_likelihood
        - log_likelihood(counts + background_counts, len(target) + len(background))
    )
    return terms[
        (
            counts * len(background)
            >= MIN_FREQUENCY_RATIO * background_counts * len(target)
        )
        & (g_statistic >= MIN_SIGNIFICANCE_SCORE)
    ]


def _isin(terms: np.ndarray, lookup_terms: np.ndarray) -> np.ndarray:
    return pd.Index(terms).isin(lookup_terms)


def _train_zstd_dictionary(hashes: np.ndarray) -> bytes:
    """Train a zstandard dictionary on word hashes, falling back to the raw bytes if there are too few to train on."""
    windows = _windows(hashes)
    if len(windows) < _MIN_TRAINING_WINDOWS:
        return hashes.tobytes()
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, windows, k=4 * _CODE_BYTES, d=8, split_point=1.0
    ).as_bytes()


def _make_compressor(dictionary_bytes: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_DFAST,
        min_match=6,
        window_log=17,
        hash_log=17,
        chain_log=17,
    )
    # Load as raw content so that the dictionaries' entropy tables do not affect the comparison.
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_bytes + b"\xff" * _CODE_BYTES, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _windows(hashes: np.ndarray, padding: bytes = b"") -> list[bytes]:
    data = hashes.tobytes()
    window_bytes = WINDOW_WORDS * _CODE_BYTES
    return [
        data[start : start + window_bytes] + padding
        for start in range(0, len(data), window_bytes)
    ]


def _hash_words(text: bytes) -> np.ndarray:
    """Return a row of two hashes per word: one of its stem, and one of its length and first and last eight bytes."""
    padded = b" " + text.translate(_WORD_BYTE_TABLE) + b" " * 8
    boundaries = (
        np.flatnonzero(np.diff(np.frombuffer(padded, np.uint8) != ord(" "))) + 1
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    word_masks = _BYTE_MASKS[np.minimum(ends - starts, 8)]
    prefixes = uint64_view[starts] & word_masks
    suffixes = uint64_view[np.maximum(ends - 8, starts)] & word_masks
    word_hashes = _mix_hash(_mix_hash(prefixes) + suffixes) + (ends - starts).astype(
        np.uint64
    )
    return _mix_hash(
        np.stack([prefixes & _BYTE_MASKS[STEM_BYTES], word_hashes], axis=1)
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 32) * _HASH_MULTIPLIER
    return values ^ values >> 32


def _calibration_features(
    savings: np.ndarray, threshold: int, baseline: ChanceBaseline
) -> np.ndarray:
    """Build the logistic regression feature vector.

    Windows are weighted by their savings, so one with several toxic words outweighs a chance match.
    """
    toxic_savings = np.where(savings >= threshold, savings, 0)
    words_per_window = toxic_savings.sum() / _CODE_BYTES / max(len(toxic_savings), 1)
    return np.array(
        [
            1,
            math.log1p(baseline.excess(toxic_savings) / _CODE_BYTES),
            math.sqrt(words_per_window),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit an L2-regularised logistic regression with Newton's method and return its log loss and weights."""
    weights = np.zeros(features.shape[1])
    ridge = _RIDGE * np.eye(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (scores - is_toxic)) + ridge @ weights
        weights -= np.linalg.solve(
            (features.T * sample_weights * scores * (1 - scores)) @ features + ridge,
            gradient,
        )
    return (
        sample_weights
        @ np.logaddexp(0, np.where(is_toxic, -1, 1) * (features @ weights)),
        weights,
    )
