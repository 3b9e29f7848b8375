"""Look up each series' cell for every dimension pair, minimizing shuffles within memory limits."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.layout import CELL_KEY, DimensionPair
from cellwatch.operators.joins import (
    estimate_lookup_bytes,
    get_broadcast_limit,
    salted_left_join,
)
from cellwatch.operators.pairs import get_clustering_columns, explode_pairs
from cellwatch.runtime import create_local_df

_ROWS_PER_TASK = 250_000
# More joins do not fit in one codegen stage, and a generator per join could then overflow the stack.
_MAX_FUSED_PAIRS = 12


def attach_cell_measures(
    rows: DataFrame,
    cells: DataFrame,
    pairs: Sequence[DimensionPair],
    measures: Sequence[str],
    daily: bool = False,
) -> DataFrame:
    """Join each distinct row to its cell's ``measures`` for every pair, per day if ``daily``.

    Adds ``cell_<pair_id>``, an array of doubles. It is null where ``cells`` has no matching row.
    Null cell values and null days never match.

    ``cells`` should be materialized, since an initial scan compares its size with
    ``get_broadcast_limit`` to choose the join strategy:

    * If the whole table fits, one broadcast is reused for all pairs and ``rows`` is not shuffled.
    * If each day fits, ``rows`` is counted and then shuffled once into day-based partitions.
    * Otherwise the rows are exploded by pair, joined with hot cells salted, and regrouped.
    """
    if not pairs:
        return rows
    extra_keys = ["day"] if daily else []
    measures_expr = (
        f"array({', '.join(f'double({measure})' for measure in measures)}) AS measures"
    )
    lookup = cells.dropna(subset=[*CELL_KEY, *extra_keys]).selectExpr(
        *CELL_KEY,
        f"{_cell_key_expr(*CELL_KEY)} AS cell_key",
        *extra_keys,
        measures_expr,
    )
    # Safe to collect: one row per calendar day, regardless of the number of cells.
    day = F.unix_date("day") if daily else F.lit(None)
    sizes = dict(
        lookup.groupBy(day)
        .agg(estimate_lookup_bytes(["cell_key"], len(measures)))
        .collect()
    )
    broadcast_limit = get_broadcast_limit(rows.sparkSession)
    if sum(sizes.values()) <= broadcast_limit:
        join_fn = (
            _join_by_fused_broadcast
            if len(pairs) <= _MAX_FUSED_PAIRS
            else _join_by_broadcast
        )
        return join_fn(rows, lookup, pairs, extra_keys)
    if max(sizes.values()) <= broadcast_limit:
        return _join_by_day(rows, lookup, pairs, sizes)
    return _join_by_cell(rows, lookup, pairs, extra_keys)


def _cell_key_expr(pair_id: object, one: str, other: str) -> str:
    # The length prefix prevents key collisions, whatever characters the two values contain.
    return f"concat({pair_id}, ':', octet_length({one}), ':', {one}, {other})"


def _join_by_broadcast(
    rows: DataFrame,
    lookup: DataFrame,
    pairs: Sequence[DimensionPair],
    extra_keys: Sequence[str],
) -> DataFrame:
    # The join key includes the pair ID, so Spark reuses one broadcast for all joins.
    for pair in pairs:
        build_side = F.broadcast(
            lookup.drop(*CELL_KEY).toDF("cell_key", *extra_keys, f"cell_{pair.pair_id}")
        )
        rows = rows.withColumn("cell_key", F.expr(_cell_key_expr(*pair)))
        rows = rows.join(build_side, ["cell_key", *extra_keys], "left")
    return rows.drop("cell_key")


def _join_by_fused_broadcast(
    rows: DataFrame,
    lookup: DataFrame,
    pairs: Sequence[DimensionPair],
    extra_keys: Sequence[str],
) -> DataFrame:
    """Broadcast join on the raw dimension values, so a dozen joins fit in one codegen stage.

    The pair ID is one of the join keys, so Spark reuses one broadcast for all joins.
    """
    cells = F.broadcast(lookup.select(*CELL_KEY, *extra_keys, "measures"))
    for pair_id, *dimensions in pairs:
        key_aliases = {
            key: f"cell_{pair_id}_{key}"
            for key in ("cell_key", *dimensions, *extra_keys)
        }
        build_side = cells.toDF(*key_aliases.values(), f"cell_{pair_id}")
        condition = F.expr(
            " AND ".join(f"{key} = {alias}" for key, alias in key_aliases.items())
        )
        # A plain literal would become a filter on the build side and prevent broadcast reuse.
        rows = rows.withColumn("cell_key", F.explode(F.lit([pair_id])))
        rows = rows.join(build_side, condition, "left").drop(
            "cell_key", *key_aliases.values()
        )
    return rows


def _join_by_day(
    rows: DataFrame,
    lookup: DataFrame,
    pairs: Sequence[DimensionPair],
    sizes: Mapping[int, int],
) -> DataFrame:
    """Co-partition rows and cells by day, then run one hash join per pair.

    Every join includes the partition ID (``task``) in its keys, so each side is shuffled only once.
    Rows are sorted within partitions while still narrow, so adjacent rows look up mostly the same
    cells.
    """
    spark = rows.sparkSession
    row_counts = dict(rows.groupBy(F.unix_date("day")).count().collect())
    rows_per_core = (
        sum(row_counts.values()) // spark.sparkContext.defaultParallelism + 1
    )
    assignments = list(
        _assign_days_to_partitions(
            row_counts,
            sizes,
            min(rows_per_core, _ROWS_PER_TASK),
            get_broadcast_limit(spark),
        )
    )
    assignments_df = F.broadcast(
        create_local_df(
            spark, assignments, "day_number int, first_task int, n_tasks int"
        )
    )
    n_partitions = max((first + count for _, first, count in assignments), default=1)

    def repartition_by_day(df: DataFrame, partition_expr: str) -> DataFrame:
        with_assignment = df.join(
            assignments_df, F.expr("unix_date(day) <=> day_number")
        )
        with_partition_id = with_assignment.selectExpr(
            *df.columns, f"{partition_expr} AS task"
        )
        return with_partition_id.repartitionById(n_partitions, "task")

    cells = repartition_by_day(
        lookup, "explode(sequence(first_task, first_task + n_tasks - 1))"
    )
    rows = repartition_by_day(
        rows, f"first_task + pmod(hash({', '.join(rows.columns)}), n_tasks)"
    )
    rows = rows.sortWithinPartitions("day", *get_clustering_columns(pairs))
    # The optimizer removes a sort that feeds a join unless there is a generator between them.
    rows = rows.withColumn("cell_key", F.explode(F.lit([""])))
    for pair in pairs:
        # A filter would be pushed below the shuffle and prevent exchange reuse across pairs.
        measures_expr = f"explode(IF(pair_id = {pair.pair_id}, array(measures), NULL)) AS cell_{pair.pair_id}"
        build_side = cells.selectExpr("task", "day", "cell_key", measures_expr).hint(
            "shuffle_hash"
        )
        rows = rows.withColumn("cell_key", F.expr(_cell_key_expr(*pair)))
        rows = rows.join(build_side, ["task", "day", "cell_key"], "left")
    return rows.drop("task", "cell_key")


def _assign_days_to_partitions(
    row_counts: Mapping[int | None, int],
    sizes: Mapping[int, int],
    max_rows: int,
    max_bytes: int,
) -> Iterator[tuple[int | None, int, int]]:
    """Yield ``(day, first partition ID, partition count)``, packing small days and splitting large ones."""
    partition_id = -1
    current_rows = max_rows
    current_bytes = 0
    for day in sorted(row_counts, key=lambda day: (day is None, day)):
        n_partitions = math.ceil(row_counts[day] / max_rows)
        day_bytes = sizes.get(day, 0)
        if (
            n_partitions > 1
            or current_rows >= max_rows
            or current_bytes + day_bytes > max_bytes
        ):
            partition_id = partition_id + 1
            current_rows = 0
            current_bytes = 0
        yield day, partition_id, n_partitions
        partition_id = partition_id + n_partitions - 1
        current_rows = current_rows + row_counts[day]
        current_bytes = current_bytes + day_bytes


def _join_by_cell(
    rows: DataFrame,
    lookup: DataFrame,
    pairs: Sequence[DimensionPair],
    extra_keys: Sequence[str],
) -> DataFrame:
    def join_key_expr(cell_expr: str) -> str:
        return f"concat({', '.join([*(f'string({column})' for column in extra_keys), cell_expr])}) AS cell_key"

    input_columns = rows.columns
    exploded = explode_pairs(rows, pairs, *input_columns).selectExpr(
        *input_columns, "pair_id", join_key_expr(_cell_key_expr(*CELL_KEY))
    )
    joined = salted_left_join(
        exploded, lookup.selectExpr(join_key_expr("cell_key"), "measures"), "cell_key"
    )
    return (
        joined.groupBy(*input_columns)
        .agg(
            F.expr("map_from_entries(collect_list(struct(pair_id, measures))) AS cells")
        )
        .selectExpr(
            *input_columns,
            *(f"cells[{pair.pair_id}] AS cell_{pair.pair_id}" for pair in pairs),
        )
    )
