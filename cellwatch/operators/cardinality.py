"""Exact cardinalities of dimension pairs and larger combinations. Null counts as a value."""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.layout import CELL_KEY, MAX_CARDINALITY, DimensionPair
from cellwatch.operators.keys import null_safe_join_condition
from cellwatch.operators.pairs import explode_combinations, rank_pairs
from cellwatch.operators.ranking import top_k_per_group
from cellwatch.runtime import (
    create_local_df,
    session_setting,
    get_shuffle_partitions,
    stage,
)

# A dimension with at most this many distinct values is tracked as a bitmask.
_LOW_CARDINALITY_LIMIT = 127
_WORD_BITS = 64

# Worst-case groups per task, when no two rows share a group. Each takes about 200 bytes.
_GROUPS_PER_TASK = 2_000_000


class DimensionProfile(NamedTuple):
    """A dimension's distinct, null and row counts.

    For a low-cardinality dimension, ``literals`` holds its non-null values as SQL literals.
    """

    n_values: int
    n_null_rows: int
    literals: list[str] | None
    n_rows: int


def profile_dimensions(
    facts: DataFrame, names: Iterable[str]
) -> dict[str, DimensionProfile]:
    """Profile all the dimensions in one pass."""
    names = list(names)
    # The sketch is exact when all values fit. Unlike collect_list, its memory use is bounded.
    top_k_expr = f"approx_top_k(hex(val_1), {_LOW_CARDINALITY_LIMIT}, {4 * _LOW_CARDINALITY_LIMIT})"
    summary = (
        explode_combinations(facts, dict(enumerate(zip(names))), id_column="place")
        .groupBy("place", "val_1")
        .count()
        .groupBy("place")
        .agg(
            F.count("*"),
            F.expr("sum(nvl2(val_1, 0, count))"),
            F.expr(f"{top_k_expr}.item"),
            F.sum("count"),
        )
    )
    profiles = dict.fromkeys(names, DimensionProfile(0, 0, None, 0))
    for index, n_values, n_null_rows, hex_values, n_rows in summary.collect():
        literals = [
            f"string(X'{hex_value}')"
            for hex_value in hex_values
            if hex_value is not None
        ]
        low_cardinality_literals = (
            literals if literals and n_values <= _LOW_CARDINALITY_LIMIT else None
        )
        profiles[names[index]] = DimensionProfile(
            n_values, n_null_rows, low_cardinality_literals, n_rows
        )
    return profiles


def compute_combination_cardinalities(
    facts: DataFrame, profiles: Mapping[str, DimensionProfile], size: int
) -> DataFrame:
    """Return ``col_1``, ``col_2``, ... and ``cardinality`` per combination of ``size`` dimensions.

    A combination with a low-cardinality dimension is split into that dimension (``leaf``) and a
    grouping set of the others (``stem``). Rows are aggregated by grouping set only, and each group
    records the values of every low-cardinality dimension in a bitmask. Many combinations share one
    grouping set, so several times fewer rows are hashed and shuffled.

    When the grouping sets can produce very many groups, parallelism is raised on both sides of the
    shuffle to bound the number of groups per task.
    """
    bitmasks = {
        name: _bitmask_exprs(name, p.literals)
        for name, p in profiles.items()
        if p.literals
    }
    grouping_sets: dict[tuple[str, ...], int] = {}
    combination_rows = []
    for dims in combinations(profiles, size):
        smallest_dim = min(dims, key=lambda name: profiles[name].n_values)
        bitmask_dim = smallest_dim if smallest_dim in bitmasks else None
        set_id = grouping_sets.setdefault(
            tuple(name for name in dims if name != bitmask_dim), len(grouping_sets)
        )
        combination_rows.append((*dims, set_id, [None, *bitmasks].index(bitmask_dim)))

    spark = facts.sparkSession
    n_map_tasks, n_reduce_tasks = _estimate_task_counts(grouping_sets, profiles)
    n_cores = spark.sparkContext.defaultParallelism
    if n_map_tasks > n_cores and n_map_tasks > facts.rdd.getNumPartitions():
        # Salt with the input partition ID so that even exact duplicates are spread across tasks.
        salted = facts.select(
            *profiles, F.spark_partition_id().alias("input partition")
        )
        facts = salted.repartition(n_map_tasks, *salted.columns)

    mask_cols = {
        word: F.expr(sql) for words in bitmasks.values() for word, sql in words.items()
    }
    exploded = explode_combinations(
        facts.withColumns(mask_cols),
        dict(enumerate(grouping_sets)),
        *mask_cols,
        id_column="stem",
    )
    # Zero out the bitmasks that no combination uses, so that they compress well in the shuffle.
    uses_masks = F.col("stem").isin(
        [i for group_cols, i in grouping_sets.items() if len(group_cols) < size]
    )
    exploded = exploded.withColumns(
        {word: F.when(uses_masks, F.col(word)).otherwise(0) for word in mask_cols}
    )
    bit_count_exprs = (
        f"sum({' + '.join(f'bit_count({w})' for w in words)})"
        for words in bitmasks.values()
    )
    counts = (
        exploded.groupBy(
            *(column for column in exploded.columns if column not in mask_cols)
        )
        .agg(F.count("*"), *(F.bit_or(word).alias(word) for word in mask_cols))
        .groupBy("stem")
        .agg(F.expr(f"array({', '.join(['count(*)', *bit_count_exprs])}) AS counts"))
    )
    if n_reduce_tasks > get_shuffle_partitions(spark):
        with session_setting(spark, "spark.sql.shuffle.partitions", n_reduce_tasks):
            counts = stage(counts)
    columns = [f"col_{i}" for i in range(1, size + 1)]
    schema = ", ".join(
        [*(f"{column} string" for column in columns), "stem int", "leaf int"]
    )
    return (
        create_local_df(spark, combination_rows, schema)
        .join(counts, "stem", "left")
        .selectExpr(*columns, "coalesce(counts[leaf], 0) AS cardinality")
    )


def _estimate_task_counts(
    grouping_sets: Iterable[Sequence[str]], profiles: Mapping[str, DimensionProfile]
) -> tuple[int, int]:
    """Estimate the numbers of map and reduce tasks needed to aggregate by all grouping sets."""
    n_rows = max(profile.n_rows for profile in profiles.values())
    max_cardinalities = [
        math.prod(profiles[name].n_values for name in dims) for dims in grouping_sets
    ]

    def max_groups(row_count: int) -> int:
        return sum(min(row_count, cardinality) for cardinality in max_cardinalities)

    rows_per_task = max(
        bisect(range(1, n_rows + 1), _GROUPS_PER_TASK, key=max_groups), 1
    )
    return math.ceil(n_rows / rows_per_task), math.ceil(
        max_groups(n_rows) / _GROUPS_PER_TASK
    )


def _bitmask_exprs(name: str, literals: Sequence[str]) -> dict[str, str]:
    """Build SQL expressions that one-hot encode the row's value as a bitmask; bit 0 is null."""
    bit_index = (
        f"int(coalesce(array_position(array({', '.join(literals)}), {name}), 0))"
    )
    return {
        f"{name}_bits_{word}": f"shiftleft(bigint({bit_index} DIV {_WORD_BITS} = {word}), {bit_index})"
        for word in range(len(literals) // _WORD_BITS + 1)
    }


def compute_pair_cardinalities(facts: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``col_1``, ``col_2`` and ``cardinality`` for every dimension pair, in two passes."""
    return compute_combination_cardinalities(facts, profile_dimensions(facts, names), 2)


def compute_retained_pair_cardinalities(
    facts: DataFrame,
    profiles: Mapping[str, DimensionProfile],
    max_cardinality: int = MAX_CARDINALITY,
) -> dict[DimensionPair, int]:
    """Map each pair below the limit to its cardinality. Pair IDs match the full pair table.

    A dimension that reaches the limit by itself cannot be in such a pair, so it is skipped.
    """
    eligible = {name: p for name, p in profiles.items() if p.n_values < max_cardinality}
    if len(eligible) < 2:
        return {}
    ranked = rank_pairs(
        compute_combination_cardinalities(facts, eligible, 2), max_cardinality
    )
    return {
        DimensionPair(*row[:3]): row.cardinality
        for row in sorted(ranked.where("kept").collect())
    }


def kept_pairs(
    facts: DataFrame, names: Iterable[str], max_cardinality: int = MAX_CARDINALITY
) -> list[DimensionPair]:
    """Return the numbered pairs below the limit, skipping dimensions that reach it on their own."""
    return list(
        compute_retained_pair_cardinalities(
            facts, profile_dimensions(facts, names), max_cardinality
        )
    )


def find_first_seen_updates(
    incoming: DataFrame, history: DataFrame | None
) -> DataFrame:
    """Return the ``incoming`` cells that are not in ``history`` or have an earlier ``first_seen``.

    ``is_new`` distinguishes the two cases, and ``corrects`` holds the superseded ``first_seen``.
    """
    earliest = stage(
        incoming.groupBy(*CELL_KEY).agg(F.min("first_seen").alias("first_seen"))
    )
    join_condition = null_safe_join_condition("known", "seen", CELL_KEY)
    existing = (
        (earliest.where("false") if history is None else history)
        .alias("known")
        .join(earliest.alias("seen"), join_condition, "semi")
        .groupBy(*CELL_KEY)
        .agg(F.min("first_seen").alias("corrects"))
    )
    return (
        earliest.alias("seen")
        .join(existing.alias("known"), join_condition, "left")
        .selectExpr("seen.*", "known.pair_id IS NULL AS is_new", "corrects")
        .where("is_new OR least(first_seen, corrects) IS DISTINCT FROM corrects")
    )


def compute_pair_growth(
    updates: DataFrame,
    pairs: Sequence[DimensionPair],
    max_cardinality: int = MAX_CARDINALITY,
) -> DataFrame:
    """Compute each pair's cardinality and the time at which it reached the limit.

    ``updates`` is all output of ``find_first_seen_updates`` so far. Each task pre-aggregates it to
    counts per pair and time, so individual cells are never shuffled.
    """
    new_cell_counts = stage(
        updates.selectExpr(
            "pair_id", "stack(2, first_seen, 1, corrects, -int(NOT is_new))"
        )
        .groupBy("pair_id", F.col("col0").alias("first_seen"))
        .agg(F.sum("col1").alias("n_cells"))
        .where("n_cells > 0")
    )
    limit_reached = (
        top_k_per_group(
            new_cell_counts,
            ["pair_id"],
            [F.asc("first_seen")],
            max_cardinality,
            "arrival",
        )
        .selectExpr(
            "*", "sum(n_cells) OVER (PARTITION BY pair_id ORDER BY arrival) AS so_far"
        )
        .where(f"so_far - n_cells < {max_cardinality} AND {max_cardinality} <= so_far")
        .selectExpr("pair_id", "first_seen AS outgrown_at")
    )
    return (
        create_local_df(
            updates.sparkSession, pairs, "pair_id int, col_1 string, col_2 string"
        )
        .join(
            new_cell_counts.groupBy("pair_id").agg(F.sum("n_cells").alias("count")),
            "pair_id",
            "left",
        )
        .join(limit_reached, "pair_id", "left")
        .withColumn("cardinality", F.zeroifnull("count"))
        .withColumn("kept", F.col("cardinality") < max_cardinality)
        .select("col_1", "col_2", "cardinality", "kept", "outgrown_at")
    )
