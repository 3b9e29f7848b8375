"""Exact ranks and order statistics that avoid shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.runtime import stage

# The relative rank error of an approximate percentile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 10_000
_MAX_SINGLE_TASK_ROWS = 10_000


def top_k_rows(
    df: DataFrame, order_by: Sequence[Column], k: int, rank_column: str
) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, with a one-based rank in ``rank_column``."""
    if k > _MAX_SINGLE_TASK_ROWS:
        return _top_k_by_range_sort(df, [], order_by, k, rank_column)
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn(
        rank_column, F.row_number().over(Window.orderBy(*order_by))
    )


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return each group's top ``k`` rows by ``order_by``, with a one-based rank in ``rank_column``.

    Up to the window group limit threshold, Spark keeps only ``k`` rows per group in each task before
    the shuffle. Above it, Spark would send whole groups to one task, so a range sort is used instead.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            rank_column,
            F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
        )
        return ranked.where(F.col(rank_column) <= k)
    return _top_k_by_range_sort(df, group_by, order_by, k, rank_column)


def _top_k_by_range_sort(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_column: str,
) -> DataFrame:
    top_rows = rank_rows(df, order_by, group_by).where(f"row_rank < {k}")
    return top_rows.selectExpr(*df.columns, f"int(row_rank + 1) AS {rank_column}")


def rank_rows(
    df: DataFrame, order_by: Sequence[Column | str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add the zero-based ``row_rank`` within each group and the group size ``n_ranked``.

    This is a distributed ``row_number`` for a few very large groups. Rows are range partitioned and
    numbered within each partition, then offset by the cumulative partition sizes. ``order_by``
    should include a tie-breaker so that a frequent value can span several partitions. Scans ``df``
    twice, once to sample the range boundaries.
    """
    group_expr = f"struct({', '.join([*group_by, '0'])}) AS rank_group"
    sorted_df = stage(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .selectExpr(
            "*",
            group_expr,
            "spark_partition_id() AS range_id",
            "monotonically_increasing_id() AS serial",
        )
    )
    # One row per range partition and group.
    offsets = (
        sorted_df.groupBy("rank_group", "range_id")
        .agg(F.expr("count(*) AS size"), F.expr("max(serial) AS last_serial"))
        .selectExpr(
            "rank_group",
            "range_id",
            "sum(size) OVER (PARTITION BY rank_group ORDER BY range_id) - last_serial - 1 AS shift",
            "sum(size) OVER (PARTITION BY rank_group) AS n_ranked",
        )
    )
    return sorted_df.join(offsets, ["rank_group", "range_id"], "left").selectExpr(
        *df.columns, "serial + shift AS row_rank", "n_ranked"
    )


def exact_percentile(
    df: DataFrame, value_column: str, id_columns: Sequence[str], percentile: int
) -> Column:
    """Return the exact nearest-rank ``percentile`` (0-100) of ``value_column``, or null if empty.

    ``id_columns`` must uniquely identify rows. An approximate percentile with guaranteed accuracy
    gives lower and upper bounds, and only the rows between those bounds are ranked.
    """
    quantiles = (
        min(max(percentile / 100 + sign * 4 / _SKETCH_ACCURACY, 0), 1)
        for sign in (-1, 1)
    )
    bounds_expr = F.percentile_approx(
        value_column, [float(q) for q in quantiles], _SKETCH_ACCURACY
    )
    summary = df.agg(
        F.count(value_column), bounds_expr, F.min(value_column), F.max(value_column)
    )
    ((n_rows, bounds, min_value, max_value),) = summary.collect()
    target_rank = (percentile * n_rows + 99) // 100
    if target_rank <= 1 or target_rank == n_rows:
        return F.lit(min_value if target_rank <= 1 else max_value).cast(
            df.schema[value_column].dataType
        )
    n_below = df.where(F.col(value_column) < bounds[0]).select(F.count("*")).scalar()
    ranked = _rank_values(
        df.where(F.col(value_column).between(*bounds)), value_column, id_columns
    )
    return (
        ranked.where(F.col("row_rank") + 1 + n_below == target_rank)
        .select(value_column)
        .scalar()
    )


def exact_medians(
    df: DataFrame, value_column: str, id_columns: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Compute ``median_<value_column>`` per group, averaging the middle two for even counts."""
    return (
        _rank_values(df, value_column, id_columns, group_by)
        .where("row_rank IN ((n_ranked - 1) DIV 2, n_ranked DIV 2)")
        .groupBy(*group_by)
        .agg(F.avg(value_column).alias(f"median_{value_column}"))
    )


def _rank_values(
    df: DataFrame,
    value_column: str,
    id_columns: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    projected = df.select(
        *group_by, value_column, F.xxhash64(*id_columns).alias("tie_break")
    )
    return rank_rows(projected, [value_column, "tie_break"], group_by)
