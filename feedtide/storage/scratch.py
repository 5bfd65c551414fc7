"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss.

Lineage is truncated by writing Parquet instead of calling ``DataFrame.checkpoint``: downstream steps then read
only the columns they need, and Spark plans joins from actual file sizes rather than from estimates that
compound with every loop iteration.
"""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.session import default_settings
from feedtide.storage.folders import Folder, TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Without this, AQE skips skew join optimization whenever the next operator could reuse the join's partitioning.
_SKEW_JOIN_CONFIG = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Maps each checkpoint directory to this process's scratch subdirectory.
_process_scratch_folders: dict[str, TemporaryFolder] = {}


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Return a new scratch directory under the session's checkpoint directory."""
    root = _get_checkpoint_root(spark)
    process_folder = _process_scratch_folders.setdefault(
        root, TemporaryFolder(Folder(spark, root), "feedtide")
    )
    return TemporaryFolder(Folder(spark, process_folder.path), purpose)


def clear_scratch() -> None:
    """Delete this process's scratch data. DataFrames that still depend on it become unreadable."""
    while _process_scratch_folders:
        _, process_folder = _process_scratch_folders.popitem()
        process_folder.remove()


@dataclass(frozen=True)
class Saved:
    """A DataFrame materialized to scratch space. When used as a context manager, its files are deleted on exit."""

    rows: DataFrame
    folder: TemporaryFolder
    aggregates: Mapping[str, Column]

    def __enter__(self) -> "Saved":
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    @cached_property
    def figures(self) -> dict[str, Any]:
        """The aggregate values, computed from the written files on first access.

        ``DataFrame.observe`` would avoid this second, column-pruned scan, but in Spark 4.1 it leaves the session
        unable to apply any newly fitted MLlib model.
        """
        return (
            self.rows.agg(*(expr.alias(name) for name, expr in self.aggregates.items()))
            .first()
            .asDict()
        )

    @property
    def count(self) -> int:
        return self.figures["count"]

    def discard(self) -> None:
        """Delete the scratch files. ``rows`` and any DataFrame derived from it become unreadable."""
        self.folder.remove()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` so that multiple downstream steps can read them without recomputation."""
    return save(rows, purpose).rows


def save(rows: DataFrame, purpose: str, **aggregates: Column) -> Saved:
    """Materialize ``rows`` and return a handle that exposes their count and the given ``aggregates``."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, purpose)
    with default_settings(spark, _SKEW_JOIN_CONFIG):
        rows.write.parquet(folder.path)
    return Saved(
        spark.read.schema(rows.schema).parquet(folder.path),
        folder,
        {"count": F.count("*"), **aggregates},
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedtide-"))
    return sc.getCheckpointDir()
