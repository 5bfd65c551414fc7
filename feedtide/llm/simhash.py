"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (Pagh, 2016).

For a Hamming radius r there are 2^(r+1) - 1 bit masks such that any r bits are all excluded by at least one mask.
Two fingerprints within the radius therefore match under some mask, so only fingerprints that share a mask and
bucket need comparing. There are no false negatives, and each candidate pair is verified by its Hamming distance.

Identical fingerprints are deduplicated first. Oversized buckets are split recursively on the bits in which their
members can differ, until all are within the size limit. Each bucket emits a spanning forest instead of all pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from feedtide.graphs.components import connected_components
from feedtide.llm.frames import (
    document_key,
    filter_by_keys,
    broadcast_if_small,
    map_texts,
    temp_column_name,
)
from feedtide.operators.joins import salted_join_group_stats
from feedtide.storage.scratch import materialize, save

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET = 1024
HASH_SEED = 42

_BITS = 64
_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text: the bits set in more than half of its shingles' XXH64 hashes.

    A-Z are lowercased and words are split on ASCII whitespace. Shingles are not deduplicated. Text with fewer than
    ``shingle_words`` words forms a single shingle, and null or blank text has fingerprint 0.
    """
    return map_texts(
        text, lambda: partial(_fingerprint, shingle_words=shingle_words), "long"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Cluster rows by ``text``, returning ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    Rows are connected if their fingerprints are within Hamming distance ``max_distance``. A connected component's
    id is its smallest ``doc_id``, or null if all are null. Blank texts share fingerprint 0. Duplicate rows are
    preserved, empty input gives empty output, and other columns are ignored.
    """
    clustered = _assign_components(documents, shingle_words, max_distance, max_bucket)
    return clustered.select(
        "key.doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Deduplicate to one row per component of :func:`near_duplicate_groups`, preserving all columns.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by a hash of the text; if both are
    equal, an arbitrary one of the tied rows is kept.
    """
    clustered = _assign_components(
        documents, shingle_words, max_distance, max_bucket
    ).filter(col("component_size") > 1)
    key_counts = clustered.groupBy(
        "key", (col("key") == col("leader")).alias("leads")
    ).count()
    dup_keys = save(
        key_counts.filter(~col("leads") | (col("count") > 1)),
        "surplus",
        leaders=count_if("leads"),
    )
    unique_docs = filter_by_keys(documents, dup_keys, keep=False)
    if not dup_keys.figures["leaders"]:
        return unique_docs
    key_col = temp_column_name()
    canonical_copies = filter_by_keys(
        documents, save(dup_keys.rows.filter("leads"), "leaders"), keep=True
    )
    return unique_docs.union(
        canonical_copies.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return edges (``a``, ``b``) that transitively connect all distinct fingerprints within ``max_distance`` bits."""
    if max_bucket < 2**max_distance:
        raise ValueError(
            f"buckets cannot always be made smaller than {2**max_distance}"
        )

    @arrow_udf("array<long>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        return pa.array(
            [covering_masks(max_distance, mask) for mask in masks.to_pylist()],
            pa.list_(pa.int64()),
        )

    @arrow_udf("array<struct<a: long, b: long>>")
    def build_spanning_forests(buckets: pa.Array) -> pa.Array:
        edges = [
            list(_spanning_forest(bucket.values.to_numpy(), max_distance))
            for bucket in buckets
        ]
        return pa.array(edges, pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64()})))

    def assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
        exploded = df.select("fingerprint", explode(masks).alias("mask"))
        return exploded.withColumn("bucket", col("fingerprint").bitwiseAND(col("mask")))

    bucketed = assign_buckets(
        fingerprints, lit(covering_masks(max_distance)).cast("array<long>")
    )
    is_oversized = col("count") > max_bucket
    edges_by_level = []
    while True:
        bucket_sizes = bucketed.groupBy("mask", "bucket").count()
        candidate_buckets = save(
            bucket_sizes.filter(col("count") > 1),
            "buckets",
            crowded=count_if(is_oversized),
        )
        members = bucketed.join(
            broadcast_if_small(candidate_buckets), ["mask", "bucket"]
        )
        small_buckets = (
            members.filter(~is_oversized)
            .groupBy("mask", "bucket")
            .agg(collect_list("fingerprint").alias("all"))
        )
        edges_by_level.append(
            small_buckets.select(inline(build_spanning_forests("all")))
        )
        if not candidate_buckets.figures["crowded"]:
            return reduce(DataFrame.union, edges_by_level).distinct()
        bucketed = materialize(
            assign_buckets(
                members.filter(is_oversized), refine_masks("mask")
            ).distinct(),
            "entries",
        )


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return covering masks, as signed integers, for fingerprints already known to match on ``fixed_bits``.

    Each remaining bit is labelled with a non-zero vector of ``radius + 1`` bits, and a vector's mask selects the
    bits whose label is not orthogonal to it. For any ``radius`` labels, some vector is orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    labels = dict(
        zip((bit for bit in range(_BITS) if not fixed_bits >> bit & 1), cycle(vectors))
    )
    masks = (
        sum(
            1 << bit
            for bit, label in labels.items()
            if (label & vector).bit_count() % 2
        )
        for vector in vectors
    )
    return [
        fixed_bits | int.from_bytes(mask.to_bytes(8, "little"), "little", signed=True)
        for mask in masks
    ]


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint``, ``component_size`` and its component's canonical key, ``leader``."""
    keyed = documents.select(
        document_key().alias("key"), simhash("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(keyed, "fingerprints")

    def min_nulls_last(key_col: str) -> Column:
        return F.min(struct(col(key_col)["doc_id"].isNull(), key_col))[key_col]

    per_fingerprint = fingerprints.groupBy("fingerprint").agg(
        min_nulls_last("key").alias("first"), count("*").alias("copies")
    )
    distinct = save(per_fingerprint, "distinct", most_copies=F.max("copies"))
    node_components = connected_components(
        near_duplicate_edges(distinct.rows, max_distance, max_bucket)
    )
    members = materialize(
        distinct.rows.join(
            node_components.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        ).withColumn("component", coalesce("component", "fingerprint")),
        "members",
    )
    components = members.groupBy("component").agg(
        min_nulls_last("first").alias("leader"),
        F.sum("copies").alias("component_size"),
        count("*").alias("fingerprints"),
    )
    components = save(components, "leaders", most_fingerprints=F.max("fingerprints"))
    labelled = salted_join_group_stats(
        members,
        components.rows,
        "component",
        "fingerprints",
        "fingerprint",
        components.figures["most_fingerprints"],
    )
    labelled = materialize(
        labelled.select("fingerprint", "copies", "leader", "component_size"), "labelled"
    )
    return salted_join_group_stats(
        fingerprints,
        labelled,
        "fingerprint",
        "copies",
        "key",
        distinct.figures["most_copies"],
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _spanning_forest(bucket: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    unvisited, stack = np.sort(bucket), []
    while len(unvisited):
        if not stack:
            stack = [int(unvisited[0])]
            unvisited = unvisited[1:]
        node = stack.pop()
        is_neighbour = np.bitwise_count((unvisited ^ node).view(np.uint64)) <= radius
        neighbours, unvisited = (
            unvisited[is_neighbour].tolist(),
            unvisited[~is_neighbour],
        )
        stack += neighbours
        yield from (
            (min(node, neighbour), max(node, neighbour)) for neighbour in neighbours
        )
