"""Helpers to pack, label, join and validate series keys. Null is a valid key value throughout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import fold_key
from cellwatch.layout import SERIES_KEY


def normalize_keys(df: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Normalize the values of the key columns to their canonical form."""
    return df.withColumns({key: fold_key(key) for key in keys})


def pack_series(df: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Pack the key columns into a leading struct column named ``series``."""
    non_key_columns = [column for column in df.columns if column not in keys]
    return df.selectExpr(f"struct({', '.join(keys)}) AS series", *non_key_columns)


def unpack_series(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` (all by default), flattening ``series`` into its key columns."""
    return df.selectExpr(
        *("series.*" if c == "series" else c for c in columns or df.columns)
    )


def series_sort_order(df: DataFrame) -> list[Column]:
    """Return the sort order that breaks ties between series: each key field, nulls last."""
    return [
        F.asc_nulls_last(f"series.{key}") for key in df.schema["series"].dataType.names
    ]


def fill_missing_keys(
    df: DataFrame, keys: Sequence[str] = SERIES_KEY, value: str = "-1"
) -> DataFrame:
    """Fill null key columns with a placeholder ``value``. Distinct series may then share a key."""
    return df.fillna(value, list(keys))


def series_label(
    keys: Sequence[str] = SERIES_KEY, null_replacement: str = "-1"
) -> Column:
    """Format the packed key as a slash-separated string, for display only."""
    return F.array_join(
        F.array(*(f"series.{key}" for key in keys)), "/", null_replacement
    )


def null_safe_join_condition(
    left_alias: str, right_alias: str, keys: Sequence[str]
) -> Column:
    """Build a null-safe equi-join condition between two aliased DataFrames."""
    return F.expr(
        " AND ".join(f"{left_alias}.{key} <=> {right_alias}.{key}" for key in keys)
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """The keys that occur more than once, with ``n_rows`` and any further aggregates."""
    return (
        df.groupBy(*keys)
        .agg(F.expr("count(*) AS n_rows"), *extra_aggs)
        .where("n_rows > 1")
    )
