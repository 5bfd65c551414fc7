"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Keys and the shards' virtual nodes are hashed onto a ring of ``ring_points`` points. A key maps to the first
virtual node clockwise; if that shard is full, it overflows to the next one with spare capacity. No shard exceeds
its capacity, and adding a shard moves few keys beyond those assigned to the new shard.

Spark counts the rows at each point. The assignment plan is built from those counts, whose number does not grow
with the data, and each row is then joined to the plan by its rank within its point.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from feedtide.llm.frames import temp_column_name
from feedtide.sources.literals import create_arrow_dataframe

ROWS_PER_TASK = 1_000_000

# A point is hot if its row count exceeds the mean per point by this factor.
_HOT_FACTOR = 64

Cell = tuple[int, int]


@dataclass(frozen=True)
class Ring:
    """A consistent hash ring with bounded shard sizes.

    ``slack`` is the fraction by which a shard may exceed the mean. With no slack, row counts differ by at most one.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0
    ring_points: int = 1 << 16

    def __post_init__(self):
        if min(self.shards, self.virtual_nodes, self.ring_points) < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs shards, virtual nodes and points, and its slack cannot be negative"
            )

    def nodes(self) -> list[tuple[int, int]]:
        """Return the (point, shard) of each virtual node, in clockwise order."""
        hashes = (
            (xxh64_intdigest(f"{shard}/{node}".encode()), shard)
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )
        return [
            (node_hash * self.ring_points >> 64, shard)
            for node_hash, shard in sorted(hashes)
        ]

    def capacities(self, n_rows: int) -> list[int]:
        if self.slack:
            return [math.ceil((1 + self.slack) * n_rows / self.shards)] * self.shards
        return [
            n_rows // self.shards + (shard < n_rows % self.shards)
            for shard in range(self.shards)
        ]

    def plan(
        self, counts: Mapping[Cell, int]
    ) -> Iterator[tuple[Cell, int, int, int, int]]:
        """Yield (cell, first rank, end rank, shard, first slot) assignments from row counts per (point, salt) cell.

        Every cell tries its primary shard before any overflow is placed, so only rows that do not fit are moved.
        """
        points, node_shards = zip(*self.nodes())
        capacities = self.capacities(sum(counts.values()))
        loads = [0] * self.shards
        pending = [(cell, 0, bisect_left(points, cell[0])) for cell in sorted(counts)]
        while pending:
            overflow = []
            for cell, offset, node in pending:
                shard = node_shards[node % len(node_shards)]
                if n_assigned := min(
                    counts[cell] - offset, capacities[shard] - loads[shard]
                ):
                    yield cell, offset, offset + n_assigned, shard, loads[shard]
                    loads[shard] += n_assigned
                if offset + n_assigned < counts[cell]:
                    overflow.append((cell, offset + n_assigned, node + 1))
            pending = overflow


def with_shards(
    df: DataFrame, key: str, ring: Ring, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Add each row's ``shard`` and ``slot`` (contiguous from 0 per shard), independently of input partitioning.

    Shards are balanced by row count. Null is a valid key, and rows with the same key, including duplicates, are
    co-located until their shard is full. Hot keys are salted by row hash and ranked in groups of about
    ``rows_per_task``. Empty input gives empty output, and existing ``shard`` or ``slot`` columns are overwritten.
    ``df`` is evaluated more than once.
    """
    point = pmod(xxhash64(key), lit(ring.ring_points))
    row_hash = xxhash64(struct("*").cast("string"))

    def build_cell(salts_per_point: Mapping[int, int]) -> Column:
        n_salts = (
            map_from_arrays(
                lit(list(salts_per_point)), lit(list(salts_per_point.values()))
            )[point]
            if salts_per_point
            else lit(None)
        )
        return struct(
            point.alias("point"),
            coalesce(pmod(row_hash, n_salts), lit(0)).alias("lane"),
        )

    def count_by_cell(cell: Column) -> dict[Cell, int]:
        columns = (
            df.select(cell.alias("cell"))
            .groupBy("cell.point", "cell.lane")
            .count()
            .toArrow()
            .to_pydict()
        )
        return dict(zip(zip(columns["point"], columns["lane"]), columns["count"]))

    counts = count_by_cell(build_cell({}))
    max_rows = max(
        rows_per_task, _HOT_FACTOR * sum(counts.values()) // ring.ring_points
    )
    salts_per_point = {
        point: math.ceil(count / max_rows)
        for (point, _), count in counts.items()
        if count > max_rows
    }
    if salts_per_point:
        counts = count_by_cell(build_cell(salts_per_point))

    cell_col = temp_column_name()
    rank_col = temp_column_name()
    plan_col = temp_column_name()
    schema = "cell struct<point: long, lane: long>, first long, end long, shard int, first_slot long"
    plan = create_arrow_dataframe(df.sparkSession, ring.plan(counts), schema).select(
        struct("*").alias(plan_col)
    )
    salted = df.withColumns({cell_col: build_cell(salts_per_point), rank_col: row_hash})
    ranked = salted.withColumn(
        rank_col,
        row_number().over(Window.partitionBy(cell_col).orderBy(key, rank_col)) - 1,
    )
    entry, rank = col(plan_col), col(rank_col)
    return (
        ranked.join(
            broadcast(plan),
            (col(cell_col) == entry["cell"])
            & (rank >= entry["first"])
            & (rank < entry["end"]),
        )
        .withColumns(
            {
                "shard": entry["shard"],
                "slot": entry["first_slot"] + rank - entry["first"],
            }
        )
        .drop(cell_col, rank_col, plan_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet directory partitioned by shard. Each file holds a sorted, contiguous range of slots."""
    sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(path, partitionBy="shard")
