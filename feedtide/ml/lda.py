"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010), for many short documents.

Uses the same algorithm and random draws as MLlib's ``LDA``, so a given seed produces the same topics in both. MLlib
runs inference one document at a time, which is slow for short documents. Here each task runs vectorised inference
on blocks of documents, and Spark aggregates the partial results.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    monotonically_increasing_id,
    spark_partition_id,
    unwrap_udt,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from feedtide.storage.scratch import cached

# Pickle this module by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEARNING_OFFSET, _LEARNING_DECAY = 1.0, 0.51
# A document has converged once the mean absolute change in its topic counts is at most this value.
_TOLERANCE = 1e-3
_GAMMA_SHAPE = 100.0
# The seed a fitted MLlib model uses to initialise inference, regardless of its training seed.
_INFERENCE_SEED = 1_421_925_485
# Input bytes a task buckets by document length at a time, and (term, topic) cells per inference block.
_CHUNK_BYTES, _BLOCK_CELLS = 8 << 20, 1 << 18


@dataclass(frozen=True)
class TopicModel:
    """An LDA model. ``words`` is the term-by-topic matrix and ``prior`` is each topic's pseudocount per document."""

    words: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        vocab_size: int,
        topics: int,
        passes: int,
        prior: float,
        seed: int,
    ) -> "TopicModel":
        """Fit a model to the ``features`` column, which must hold non-empty sparse vectors of size ``vocab_size``.

        Each pass samples the whole corpus with replacement, drawing each document once on average. The samples
        depend on the partitioning of ``texts`` and the row order within each partition.
        """
        if topics < 2 or passes < 0:
            raise ValueError(
                "a topic model needs at least 2 topics and 0 or more passes"
            )
        spark = texts.sparkSession
        rng = spark._jvm.java.util.Random(seed)
        num_updates = 0
        model = cls(
            _sample_gamma(spark, rng.nextLong(), 1, topics * vocab_size)
            .reshape(topics, vocab_size)
            .T,
            prior,
        )
        id_columns = spark_partition_id().alias(
            "part"
        ), monotonically_increasing_id().alias("row")
        with cached(texts.select(*id_columns, *_sparse_features())) as documents_df:
            num_partitions = (documents_df.agg(F.max("part")).first()[0] or 0) + 1
            sample_seed = rng.nextLong()
            for _ in range(passes):
                init_seed = rng.nextLong()
                sample_df = documents_df.sample(
                    withReplacement=True, fraction=1.0, seed=sample_seed
                )
                stats = model._assigned_words(
                    sample_df, _sample_gamma(spark, init_seed, num_partitions, topics)
                )
                if not stats.any():
                    # A tiny corpus can yield an empty sample. Skip the update and resample with the unused seed.
                    sample_seed = init_seed
                    continue
                sample_seed, num_updates = rng.nextLong(), num_updates + 1
                learning_rate = (_LEARNING_OFFSET + num_updates) ** -_LEARNING_DECAY
                model = cls(
                    (1 - learning_rate) * model.words
                    + learning_rate * (stats + 1 / topics),
                    prior,
                )
        return model

    def transform(self, texts: DataFrame, *keep: Column | str) -> DataFrame:
        """Return the ``keep`` columns and each document's ``topic_shares``, which include the prior and sum to 1."""
        spark = texts.sparkSession
        prior = self.prior
        topics = self.words.shape[1]
        likelihoods_bc = spark.sparkContext.broadcast(self._likelihoods())
        (initial_gamma,) = _sample_gamma(spark, _INFERENCE_SEED, 1, topics)

        def append_topic_shares(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _iter_chunks(batches):
                shares = np.empty((len(chunk), topics))
                for rows, term_ids, counts in _iter_padded_blocks(
                    chunk, np.arange(len(chunk)), topics
                ):
                    shares[rows] = _infer_topic_counts(
                        likelihoods_bc.value[term_ids], counts, initial_gamma, prior
                    )
                shares /= shares.sum(axis=1, keepdims=True)
                shares_array = pa.FixedSizeListArray.from_arrays(
                    shares.ravel(), topics
                ).cast(pa.list_(pa.float64()))
                yield chunk.drop_columns(["indices", "values"]).append_column(
                    "topic_shares", shares_array
                )

        schema = StructType(
            [
                *texts.select(*keep).schema,
                StructField("topic_shares", ArrayType(DoubleType())),
            ]
        )
        return texts.select(*keep, *_sparse_features()).mapInArrow(
            append_topic_shares, schema
        )

    def top_terms(self, limit: int) -> np.ndarray:
        """Return one row per topic with the indices of its top terms, in descending order of probability."""
        return np.argsort(-self.words, axis=0, kind="stable")[:limit].T

    def _likelihoods(self) -> np.ndarray:
        """Return the geometric mean of each term's probability in each topic."""
        return np.ascontiguousarray(
            _exp_digamma(self.words) / _exp_digamma(self.words.sum(axis=0))
        )

    def _assigned_words(
        self, sample_df: DataFrame, initial_gammas: np.ndarray
    ) -> np.ndarray:
        """Compute the sample's expected term-topic counts (E-step). Repeated draws of a document are inferred once."""
        (vocab_size, topics), prior = self.words.shape, self.prior
        likelihoods = self._likelihoods()
        likelihoods_bc = sample_df.sparkSession.sparkContext.broadcast(likelihoods)
        topic_cols = [f"topic_{topic}" for topic in range(topics)]

        def compute_partition_stats(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((topics, vocab_size))
            for chunk in _iter_chunks(batches):
                initial_gamma = initial_gammas[chunk["part"][0].as_py()]
                _, unique_rows, draw_counts = np.unique(
                    chunk["row"].to_numpy(), return_index=True, return_counts=True
                )
                for rows, term_ids, counts in _iter_padded_blocks(
                    chunk, unique_rows, topics
                ):
                    term_likelihoods = likelihoods_bc.value[term_ids]
                    topic_weights = _exp_digamma(
                        _infer_topic_counts(
                            term_likelihoods, counts, initial_gamma, prior
                        )
                    )
                    ratios = (
                        _count_likelihood_ratios(
                            term_likelihoods, counts, topic_weights
                        )
                        * draw_counts[rows, None]
                    )
                    for total, weights in zip(totals, topic_weights.T):
                        np.add.at(
                            total, term_ids.ravel(), (ratios * weights[:, None]).ravel()
                        )
            seen_terms = np.flatnonzero(totals.any(axis=0))
            yield pa.record_batch(
                [seen_terms, *totals[:, seen_terms]], ["term", *topic_cols]
            )

        stats_df = sample_df.mapInArrow(
            compute_partition_stats,
            ", ".join(["term long", *(f"{name} double" for name in topic_cols)]),
        )
        seen_terms, *sums = (
            column.to_numpy()
            for column in stats_df.groupBy("term").sum(*topic_cols).toArrow().columns
        )
        likelihoods_bc.destroy()
        stats = np.zeros((vocab_size, topics))
        stats[seen_terms] = np.column_stack(sums)
        return stats * likelihoods


def _sparse_features() -> list[Column]:
    return [unwrap_udt("features")[name].alias(name) for name in ("indices", "values")]


def _sample_gamma(
    spark: SparkSession, first_seed: int, rows: int, size: int
) -> np.ndarray:
    """Sample rows of ``size`` gamma variates near 1 with MLlib's generator, using consecutive seeds for the rows."""
    jvm = spark._jvm
    rng = jvm.org.apache.commons.math3.random.MersenneTwister()
    distributions = jvm.breeze.stats.distributions
    gamma = distributions.Gamma(
        _GAMMA_SHAPE, 1 / _GAMMA_SHAPE, distributions.RandBasis(rng)
    )
    # Py4J would pass a small seed as an int, which seeds differently, and would fetch an array element by element.
    seed_ints = spark.sparkContext._gateway.new_array(jvm.int, 2)
    byte_buffer = jvm.java.nio.ByteBuffer.allocate(8 * rows * size)
    double_buffer = byte_buffer.asDoubleBuffer()
    double_tag = jvm.scala.reflect.ClassTag.Double()
    for seed in range(first_seed, first_seed + rows):
        seed_ints[0], seed_ints[1] = np.array([seed], ">i8").view(">i4").tolist()
        rng.setSeed(seed_ints)
        double_buffer.put(gamma.sample(size).toArray(double_tag))
    return np.frombuffer(byte_buffer.array(), ">f8").astype(float).reshape(rows, size)


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine ``batches`` into record batches of about ``_CHUNK_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _iter_padded_blocks(
    chunk: pa.RecordBatch, rows: np.ndarray, topics: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield blocks of similar-length documents as (indices into ``rows``, term ids, zero-padded term counts)."""
    term_ids = chunk["indices"].flatten().to_numpy()
    counts = chunk["values"].flatten().to_numpy()
    lengths = chunk["indices"].value_lengths().to_numpy()
    offsets = (np.cumsum(lengths) - lengths)[rows]
    lengths = lengths[rows]
    length_buckets = np.ceil(4 * np.log2(lengths))
    for bucket in np.unique(length_buckets):
        bucket_rows = np.flatnonzero(length_buckets == bucket)
        positions = np.arange(lengths[bucket_rows].max())
        block_size = max(1, _BLOCK_CELLS // (len(positions) * topics))
        for block_start in range(0, len(bucket_rows), block_size):
            block = bucket_rows[block_start : block_start + block_size]
            is_term = positions < lengths[block, None]
            flat_indices = offsets[block, None] + positions * is_term
            yield block, term_ids[flat_indices].astype(np.intp), counts[
                flat_indices
            ] * is_term


def _infer_topic_counts(
    likelihoods: np.ndarray, counts: np.ndarray, start: np.ndarray, prior: float
) -> np.ndarray:
    """Update each document's topic counts (the variational parameter gamma) until that document converges."""
    result, active_rows = np.empty((len(counts), len(start))), np.arange(len(counts))
    gamma, topic_weights = start, np.broadcast_to(_exp_digamma(start), result.shape)
    while len(active_rows):
        prev_gamma, gamma = (
            gamma,
            np.einsum(
                "dtk,dt->dk",
                likelihoods,
                _count_likelihood_ratios(likelihoods, counts, topic_weights),
            )
            * topic_weights
            + prior,
        )
        is_active = np.abs(gamma - prev_gamma).sum(axis=1) > _TOLERANCE * len(start)
        if not is_active.all():
            result[active_rows[~is_active]] = gamma[~is_active]
            active_rows, gamma, likelihoods, counts = (
                x[is_active] for x in (active_rows, gamma, likelihoods, counts)
            )
        topic_weights = _exp_digamma(gamma)
    return result


def _count_likelihood_ratios(
    likelihoods: np.ndarray, counts: np.ndarray, topic_weights: np.ndarray
) -> np.ndarray:
    """Divide each term's count by its likelihood under the document's ``topic_weights``."""
    return counts / (np.einsum("dtk,dk->dt", likelihoods, topic_weights) + 1e-100)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute exp(digamma(x)) for x > 0, matching MLlib: the asymptotic series at x + 6, minus 1/x + ... + 1/(x + 5).

    This function dominates training time, so it uses in-place operations.
    """
    # With p = x(x + 5), the six fractions sum to (2x + 5)(3p^2 + 20p + 24) / (p^3 + 10p^2 + 24p).
    correction = x + 5
    p = correction * x
    correction += x
    acc = p * -3
    acc -= 20
    acc *= p
    acc -= 24
    correction *= acc
    np.add(p, 10, out=acc)
    acc *= p
    acc += 24
    acc *= p
    correction /= acc
    shifted_x = x + 5.5
    inverse_square = np.reciprocal(np.square(shifted_x, out=p), out=p)
    np.multiply(inverse_square, -1414477 / 67092480, out=acc)
    for coefficient in (511 / 67584, -127 / 30720, 31 / 8064, -7 / 960, 1 / 24):
        acc += coefficient
        acc *= inverse_square
    acc += correction
    # MLlib's digamma is low by 1 / (60z^4), where z is x incremented to at least 49. The error grows over the passes.
    z = np.subtract(x, np.floor(x, out=p), out=p)
    z += 49
    np.maximum(z, x, out=z)
    z *= z
    z *= z
    acc -= np.divide(1 / 60, z, out=z)
    return np.multiply(np.exp(acc, out=acc), shifted_x, out=acc)
