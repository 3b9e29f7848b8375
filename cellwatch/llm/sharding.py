"""Uniform random shuffle into shards of exact sizes, with one exchange and no global sort.

Under a uniform random permutation, the row counts sent from each source partition to each target
follow a multivariate hypergeometric distribution, so this transfer matrix is sampled first. Each
source then permutes its rows and routes them according to its row of the matrix, and each target
permutes the rows it receives. Every permutation of the table is equally likely (Gustedt, 2008).

Each target is a *cell*: a contiguous range of one shard, about the size of a source. Parallelism
therefore matches that of the input, even when there are few shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.llm.words import sizes_to_offsets
from cellwatch.runtime import stage

# A source is a contiguous chunk of at most 2^20 rows from one input partition.
_SOURCE_BITS = 20
_MATRIX, _LOCAL_ORDER = range(2)


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, 0-based ``slot`` in it, and order rows by both.

    Shard sizes differ by at most one row, with the larger shards first. Assignment ignores column
    values, so nulls, long texts and duplicates are treated like any other row, and duplicates are
    not colocated. The result is deterministic for a given seed and input partitioning. The input is
    materialized once with row IDs so that retried tasks produce the same assignment.
    """
    if shards < 1 or seed < 0:
        raise ValueError("shards must be positive and seed must not be negative")
    payload_df = rows.drop("shard", "slot")
    temp_cols = [f"column_{idx}" for idx in range(len(payload_df.columns))]
    staged_df = stage(
        payload_df.toDF(*temp_cols).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    source_counts = (
        staged_df.groupBy(F.shiftright("serial", _SOURCE_BITS).alias("source"))
        .count()
        .toArrow()
    )
    source_ids, source_sizes = (
        column.to_numpy() for column in source_counts.sort_by("source").columns
    )

    cells_per_shard = max(-(-len(source_ids) // shards), 1)
    shard_sizes = _split_evenly(int(source_sizes.sum()), shards)
    cell_sizes = np.array(
        [_split_evenly(size, cells_per_shard) for size in shard_sizes]
    )
    first_slots = (cell_sizes.cumsum(axis=1) - cell_sizes).ravel()

    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=1)
        def get_target_cells(source_idx: int) -> np.ndarray:
            counts = sample_transfer_counts(
                source_sizes, cell_sizes.ravel(), source_idx, seed
            )
            cells = np.repeat(np.arange(cell_sizes.size, dtype=np.int32), counts)
            return np.random.default_rng([seed, _LOCAL_ORDER, source_idx]).permutation(
                cells
            )

        for row_ids in batches:
            row_sources, positions = np.divmod(row_ids.to_numpy(), 1 << _SOURCE_BITS)
            cells = np.empty(len(row_ids), np.int32)
            for source_id in np.unique(row_sources):
                mask = row_sources == source_id
                cells[mask] = get_target_cells(
                    int(np.searchsorted(source_ids, source_id))
                )[positions[mask]]
            yield pa.StructArray.from_arrays(
                [cells, first_slots[cells]], ["cell", "first_slot"]
            )

    target = F.arrow_udf(assign_cells, "cell int, first_slot long")("serial")
    cell_window = Window.partitionBy("cell").orderBy(F.xxhash64(F.lit(seed), "serial"))
    return (
        staged_df.select("*", target.alias("target"))
        .select(*staged_df.columns, "target.*")
        .repartitionById(cell_sizes.size, "cell")
        .select(
            *temp_cols,
            F.expr(f"int(cell DIV {cells_per_shard})"),
            F.col("first_slot") + F.row_number().over(cell_window) - 1,
        )
        .toDF(*payload_df.columns, "shard", "slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order gives slot order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_transfer_counts(
    source_sizes: np.ndarray, target_sizes: np.ndarray, source_idx: int, seed: int
) -> np.ndarray:
    """Sample the number of rows that one source sends to each target.

    The sources are bisected recursively, and the target slots are split between the two halves at
    each level. Every split uses its own seeded random stream, so all sources agree on the same
    transfer matrix without materializing it in full.
    """
    offsets = sizes_to_offsets(source_sizes)
    low = 0
    high = len(source_sizes)
    slot_counts = target_sizes
    while high - low > 1:
        mid = (low + high) // 2
        rng = np.random.default_rng([seed, _MATRIX, mid])
        left_counts = draw_hypergeometric(
            slot_counts, int(offsets[mid] - offsets[low]), rng
        )
        low, high, slot_counts = (
            (low, mid, left_counts)
            if source_idx < mid
            else (mid, high, slot_counts - left_counts)
        )
    return slot_counts


def draw_hypergeometric(
    category_sizes: np.ndarray, n_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``n_draws`` items without replacement and return the count for each category.

    NumPy's multivariate hypergeometric sampler is limited to a billion items. This instead takes a
    Bernoulli sample, which is a uniform subset of roughly the right size, then adds or removes
    random items to reach the exact size.
    """
    sample_counts = rng.binomial(
        category_sizes, n_draws / max(int(category_sizes.sum()), 1)
    )
    shortfall = n_draws - int(sample_counts.sum())
    cum_candidates = (
        category_sizes - sample_counts if shortfall > 0 else sample_counts
    ).cumsum()
    item_indices = rng.choice(int(cum_candidates[-1]), abs(shortfall), replace=False)
    categories = np.searchsorted(cum_candidates, item_indices, side="right")
    return sample_counts + np.sign(shortfall) * np.bincount(
        categories, minlength=len(category_sizes)
    )


def _split_evenly(total: int, parts: int) -> np.ndarray:
    return total // parts + (np.arange(parts) < total % parts)
