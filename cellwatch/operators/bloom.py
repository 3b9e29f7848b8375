"""Prefilter a large table by the keys of a smaller one, without shuffling the large table.

The filter is a split-block Bloom filter (Putze, Sanders and Singler, 2007) stored as a table: each
key hashes to one row, and to one bit in each of that row's eight words. It is built by an
aggregation and probed by a broadcast join, so both steps stay in whole-stage codegen.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import fingerprint
from cellwatch.operators.joins import get_broadcast_limit
from cellwatch.runtime import stage

_WORDS_PER_BLOCK = 8
# Size of one block's row in the broadcast hash table.
_BLOCK_BYTES = 128
_KEYS_PER_BLOCK_CANDIDATES = (64, 48, 32, 24, 16, 12, 8, 4, 2, 1)
# At this many keys per block, the false positive rate is about 50%.
_SATURATED_BLOCK_KEYS = 160


def apply_bloom_filter(
    probe_df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    false_share: float = 1e-3,
    n_build_rows: int | None = None,
    max_scans: int = 1,
) -> DataFrame:
    """Keep the rows of ``probe_df`` whose ``keys`` occur in ``build_df``, plus false positives.

    ``false_share`` is the target false positive rate. Key matching is null-safe. ``build_df`` is
    counted unless ``n_build_rows`` is given. A filter larger than ``get_broadcast_limit`` is applied
    in slices of that size, each with its own scan of ``probe_df``. If that would exceed
    ``max_scans``, a smaller filter is used or filtering is skipped. The extra false positives are
    left to the exact join or aggregation that must follow in any case.
    """
    n_build_rows = build_df.count() if n_build_rows is None else n_build_rows
    keys_per_block = next(
        (
            n
            for n in _KEYS_PER_BLOCK_CANDIDATES
            if false_positive_rate(n) <= false_share
        ),
        1,
    )
    blocks_per_scan = max(get_broadcast_limit(probe_df.sparkSession) // _BLOCK_BYTES, 1)
    n_blocks = min(
        max(math.ceil(n_build_rows / keys_per_block), 1), max_scans * blocks_per_scan
    )
    if n_build_rows > _SATURATED_BLOCK_KEYS * n_blocks:
        return probe_df

    def hash_keys(df: DataFrame) -> DataFrame:
        hashed = df.select(F.struct("*").alias("row"), fingerprint(keys).alias("hash"))
        return hashed.selectExpr(
            "row", f"pmod(hash, {n_blocks}) AS block", "xxhash64(hash) AS h"
        )

    masks = {
        f"word_{i}": f"shiftleft(1L, int(shiftright(h, {6 * i}) & 63))"
        for i in range(_WORDS_PER_BLOCK)
    }
    blocks = (
        hash_keys(
            build_df.select(
                *(
                    F.col(key).cast(dtype)
                    for key, dtype in probe_df.select(*keys).dtypes
                )
            )
        )
        .groupBy(F.expr("block AS filled"))
        .agg(*(F.expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items()))
    )
    join_condition = " AND ".join(
        ["block = filled", *(f"({word} & {mask}) <> 0" for word, mask in masks.items())]
    )

    def probe(filter_df: DataFrame) -> DataFrame:
        return (
            hash_keys(probe_df)
            .join(F.broadcast(filter_df), F.expr(join_condition), "semi")
            .select("row.*")
        )

    n_slices = math.ceil(n_blocks / blocks_per_scan)
    if n_slices == 1:
        return probe(blocks)
    blocks = stage(blocks)
    slices = (blocks.where(f"filled % {n_slices} = {i}") for i in range(n_slices))
    return reduce(
        DataFrame.union, (stage(probe(filter_slice)) for filter_slice in slices)
    )


def false_positive_rate(keys_per_block: float) -> float:
    """Estimate the false positive rate, assuming a Poisson-distributed number of keys per block."""
    pmf, rate = math.exp(-keys_per_block), 0.0
    for n_keys in range(1, 4 * math.ceil(keys_per_block) + 32):
        pmf *= keys_per_block / n_keys
        rate += pmf * (1 - (63 / 64) ** n_keys) ** _WORDS_PER_BLOCK
    return rate
