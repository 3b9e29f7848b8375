"""Join strategies for data with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.operators.sketches import estimate_frequent_items
from cellwatch.runtime import get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.cellwatch.maxLookupBytes"
_DEFAULT_BROADCAST_LIMIT = 128 * 2**20
_ROW_OVERHEAD_BYTES = 128

_MAX_HOT_KEYS = 100
_MAX_TRACKED_KEYS = 10_000


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a join's build side, broadcast or held by one task."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def estimate_lookup_bytes(
    string_columns: Sequence[str], n_numeric_columns: int
) -> Column:
    """Return an aggregate that estimates the hash table size for string and numeric columns."""
    length_expr = " + ".join(f"octet_length({column})" for column in string_columns)
    return F.expr(
        f"coalesce(sum({length_expr} + {_ROW_OVERHEAD_BYTES + 8 * n_numeric_columns}), 0) AS bytes"
    )


def adaptive_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    right_is_unique: bool = True,
    cluster_by: str | None = None,
) -> DataFrame:
    """Left join numeric columns on a string ``key``, broadcasting if small and salting otherwise.

    Shuffling on ``key`` destroys the existing clustering. If the result will be aggregated by
    ``cluster_by``, reclustering on that column costs less than it saves in partial aggregation.
    """
    ((right_bytes,),) = right.select(
        estimate_lookup_bytes([key], len(right.columns) - 1)
    ).collect()
    if right_bytes <= get_broadcast_limit(left.sparkSession):
        return left.join(F.broadcast(right.where(f"{key} IS NOT NULL")), key, "left")
    if cluster_by is None:
        return salted_left_join(left, right, key, right_is_unique)
    key_salts, cluster_salts = compute_salt_counts(left, key, cluster_by)
    joined = salted_left_join(left, right, key, right_is_unique, key_salts)
    cluster_key = F.hash(cluster_by, F.spark_partition_id() % cluster_salts)
    return (
        joined.withColumn("cluster", cluster_key)
        .hint("rebalance", "cluster")
        .drop("cluster")
    )


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    right_is_unique: bool = True,
    n_salts: Column | None = None,
) -> DataFrame:
    """Left join on ``key``, salting each hot key (including null) across several tasks.

    If ``n_salts`` is not given, salt counts are estimated from a frequent-items sketch of ``left``.
    Adaptive query execution handles any remaining skew.
    """
    n_salts = compute_salt_counts(left, key)[0] if n_salts is None else n_salts
    left, right = _salt_hot_keys(
        left, right.where(f"{key} IS NOT NULL"), n_salts, "left_salt"
    )
    if right_is_unique:
        return left.join(right, [key, "left_salt"], "left").drop("left_salt")
    # Salting the right side replicates left rows, and a replica may have no match for its salt.
    # Only keys present on the right are replicated, so unmatched replicas are safe to drop.
    (n_salts,) = compute_salt_counts(right, key)
    right, left = _salt_hot_keys(
        right, left.withColumn("is_copy", n_salts > 1), n_salts, "right_salt"
    )
    return (
        left.join(
            right.selectExpr("*", "true AS met"),
            [key, "left_salt", "right_salt"],
            "left",
        )
        .where("met OR NOT is_copy")
        .drop("left_salt", "right_salt", "is_copy", "met")
    )


def compute_salt_counts(df: DataFrame, *keys: str) -> list[Column]:
    """Return one expression per key column that gives the number of salts for each value.

    Counts are chosen so that no salted value fills more than half a shuffle partition.
    All keys are processed in a single pass over ``df``.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    n_salts_expr = f"int(least(count, ceil({2 * n_partitions} * (count / n_rows))))"
    # Frequent values for all keys are returned in one column, so cast them to a common type.
    key_exprs = [f"string({key})" for key in keys]
    frequent_items = estimate_frequent_items(
        df.select(*keys), key_exprs, _MAX_HOT_KEYS, _MAX_TRACKED_KEYS
    )
    salt_counts = [F.when(F.lit(False), 1) for _ in keys]
    for key_index, value, salt_count in frequent_items.selectExpr(
        "place", "item", n_salts_expr
    ).collect():
        if salt_count > 1:
            salt_counts[key_index] = salt_counts[key_index].when(
                F.expr(key_exprs[key_index]).eqNullSafe(value), salt_count
            )
    return [n_salts.otherwise(1) for n_salts in salt_counts]


def _salt_hot_keys(
    skewed_df: DataFrame, replicated_df: DataFrame, n_salts: Column, salt_column: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys on the skewed side and replicate the other side for each salt."""
    # Salt by input partition ID, which separates even exact duplicates and is stable on retry.
    return (
        skewed_df.withColumn(salt_column, F.spark_partition_id() % n_salts),
        replicated_df.withColumn(
            salt_column, F.explode(F.sequence(F.lit(0), n_salts - 1))
        ),
    )
