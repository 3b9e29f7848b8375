"""Approximate aggregations that use mergeable sketches to avoid large shuffles."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import fingerprint
from cellwatch.layout import ACCOUNT_COL, MAX_CARDINALITY, SERIES_KEY, DimensionPair
from cellwatch.operators.pairs import enumerate_pairs

# 2**14 HyperLogLog buckets give a standard error of 0.8%, a sixth of the documented error margin.
_HLL_LG_CONFIG_K = 14
_COUNT_MARGIN_PERCENT = 5

# A KLL sketch of this size has a normalized rank error well under 0.05%.
_QUANTILE_SKETCH_SIZE = 20_000

_MERGE_GROUPS = 512


def aggregate_sketches(
    df: DataFrame,
    sketches: Mapping[str, str],
    merge_func: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the named ``sketches`` and the row count ``n_rows``, grouped by ``group_cols``.

    A plain aggregation would send every task's sketches to a single task per group. To avoid that
    bottleneck, they are merged in two stages with the SQL aggregate function ``merge_func``.
    """
    return (
        df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy(*group_cols, "merge_group")
        .agg(
            F.count("*").alias("n_rows"),
            *(F.expr(f"{expr} AS {name}") for name, expr in sketches.items()),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(F.expr(f"{merge_func}({name}) AS {name}") for name in sketches),
        )
    )


def estimate_frequent_items(
    df: DataFrame, exprs: Sequence[str], k: int, max_tracked: int
) -> DataFrame:
    """Estimate the ``k`` most frequent values of each SQL expression.

    Each row has the expression's index ``place``, the ``item`` and its ``count``. Counts are never
    underestimated, and are overestimated by less than ``4 * n_rows / max_tracked``.
    """
    sketches = {
        f"top_{index}": f"approx_top_k_accumulate({expr}, {max_tracked})"
        for index, expr in enumerate(exprs)
    }
    top_k_exprs = ", ".join(f"approx_top_k_estimate({name}, {k})" for name in sketches)
    # Group by a constant so that empty input yields no rows rather than an empty sketch.
    single_group = df.withColumn("whole", F.lit(0))
    return (
        aggregate_sketches(single_group, sketches, "approx_top_k_combine", ["whole"])
        .selectExpr("n_rows", f"posexplode(array({top_k_exprs})) AS (place, items)")
        .selectExpr("n_rows", "place", "inline(items)")
    )


def estimate_pair_cardinalities(
    facts: DataFrame,
    dimensions: Collection[str],
    max_cardinality: int = MAX_CARDINALITY,
) -> DataFrame:
    """Estimate each pair's cardinality within 5%.

    ``verdict`` is ``keep``, ``drop``, or ``recount`` if an exact count is needed to decide.
    """
    pairs = enumerate_pairs(dimensions)
    sketches = {
        f"cells_{n}": _hll_sketch_expr(f"xxhash64({col_1}, {col_2})")
        for n, col_1, col_2 in pairs
    }
    estimate_exprs = ", ".join(
        f"struct('{col_1}', '{col_2}', hll_sketch_estimate(cells_{n}))"
        for n, col_1, col_2 in pairs
    )
    percent_of_limit = F.col("estimate") * 100 / max_cardinality
    verdict = (
        F.when(percent_of_limit < 100 - _COUNT_MARGIN_PERCENT, "keep")
        .when(percent_of_limit >= 100 + _COUNT_MARGIN_PERCENT, "drop")
        .otherwise("recount")
    )
    hashed = facts.select(*(fingerprint([name]).alias(name) for name in dimensions))
    return (
        aggregate_sketches(hashed, sketches, "hll_union_agg")
        .selectExpr(f"inline(array({estimate_exprs})) AS (col_1, col_2, estimate)")
        .withColumn("verdict", verdict)
    )


def estimate_active_counts(
    facts: DataFrame, keys: Sequence[str] = SERIES_KEY, period_days: int = 30
) -> DataFrame:
    """Count orders and estimate distinct series and accounts over a trailing ``period_days`` window.

    Returns one row per day with orders. Each day is sketched once, and only the sketches, not the
    orders, are replicated across windows.
    """
    dated_orders = facts.where("day IS NOT NULL").select(
        "day", fingerprint(keys).alias("key"), ACCOUNT_COL
    )
    sketches = {
        "series": _hll_sketch_expr("key"),
        "accounts": _hll_sketch_expr(
            f"nvl2({ACCOUNT_COL}, xxhash64({ACCOUNT_COL}), NULL)"
        ),
    }
    return (
        aggregate_sketches(dated_orders, sketches, "hll_union_agg", ["day"])
        .selectExpr("*", f"explode(sequence(0, {period_days - 1})) AS age")
        .groupBy(F.expr("day + age AS day"))
        .agg(
            F.expr("min(age) AS latest"),
            F.expr("sum(n_rows) AS n_orders"),
            F.expr("hll_sketch_estimate(hll_union_agg(series)) AS series_estimate"),
            F.expr("hll_sketch_estimate(hll_union_agg(accounts)) AS account_estimate"),
        )
        .where("latest = 0")
        .drop("latest")
    )


def estimate_score_quantiles(
    scored: DataFrame, key: str, per_milles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate quantiles of ``mse_auto`` for each value of the ``key`` dimension."""
    scores = scored.select(f"series.{key}", "mse_auto")
    sketch = {"scores": f"kll_sketch_agg_double(mse_auto, {_QUANTILE_SKETCH_SIZE})"}
    quantile_exprs = ", ".join(
        f"struct({n}, kll_sketch_get_quantile_double(scores, {n / 1000}D))"
        for n in per_milles
    )
    return (
        aggregate_sketches(scores, sketch, "kll_merge_agg_double", [key])
        .selectExpr("*", f"inline(array({quantile_exprs})) AS (per_mille, estimate)")
        .selectExpr(key, "per_mille", "n_rows AS n_scored", "estimate")
    )


def estimate_frequent_cells(
    facts: DataFrame,
    pairs: Sequence[DimensionPair],
    min_share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Find non-null cells with at least ``min_share`` of all rows, with a row count ``estimate``.

    Counts are never underestimated, and are overestimated by less than ``error`` times the total
    row count, so cells up to ``error`` below ``min_share`` may also be returned. Runs in a single
    pass and shuffles only sketches.
    """
    k = round(1 / (min_share - error)) + 1
    # The length prefix makes the encoding unambiguous, whatever characters the values contain.
    cell_exprs = [
        f"concat(length({col_1}), ':', {col_1}, {col_2})" for _, col_1, col_2 in pairs
    ]
    col_1_names, col_2_names = (
        F.lit([pair[n] for pair in pairs]).cast("array<string>") for n in (1, 2)
    )
    return (
        estimate_frequent_items(
            facts, cell_exprs or ["string(NULL)"], k, max(k, round(4 / error))
        )
        .where(f"item IS NOT NULL AND count >= {min_share} * n_rows")
        .selectExpr(
            "*",
            "int(substring_index(item, ':', 1)) AS cut",
            "substring(item, instr(item, ':') + 1) AS both_values",
        )
        .select(
            F.get(col_1_names, "place").alias("col_1"),
            F.get(col_2_names, "place").alias("col_2"),
            F.expr("left(both_values, cut) AS val_1"),
            F.expr("substring(both_values, cut + 1) AS val_2"),
            F.col("count").alias("estimate"),
        )
    )


def _hll_sketch_expr(expr: str) -> str:
    return f"hll_sketch_agg({expr}, {_HLL_LG_CONFIG_K})"
