"""Explode rows into dimension-pair cells and select the pairs to monitor.

All pairs are processed in a single pass over the fact table, regardless of their number.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.layout import MAX_CARDINALITY, DimensionPair


def enumerate_pairs(dimensions: Iterable[str]) -> list[DimensionPair]:
    """Return every unordered pair of dimensions, with provisional IDs in registry order."""
    return [
        DimensionPair(index, *pair)
        for index, pair in enumerate(combinations(dimensions, 2))
    ]


def explode_combinations(
    df: DataFrame,
    columns_by_id: dict[int, Sequence[str]],
    *keep_columns: str,
    id_column: str = "pair_id",
) -> DataFrame:
    """Explode each row into one row per combination of columns.

    The output contains the combination ID, ``val_1``, ``val_2``, ... and ``keep_columns``.
    Shorter combinations are padded with nulls. Rows are exploded over a constant array of
    indices, which keeps the generated code small even for hundreds of combinations.
    """
    max_size = max(map(len, columns_by_id.values()))
    padded = {
        n: [*columns, *["string(NULL)"] * (max_size - len(columns))]
        for n, columns in columns_by_id.items()
    }
    dimensions = list(
        dict.fromkeys(name for columns in padded.values() for name in columns)
    )
    index_structs = ", ".join(
        f"struct({combination_id}, {', '.join(str(dimensions.index(name)) for name in columns)})"
        for combination_id, columns in padded.items()
    )
    return (
        df.selectExpr(
            *keep_columns, f"array({', '.join(dimensions)}) AS dimension_values"
        )
        .selectExpr("*", f"inline(array({index_structs}))")
        .selectExpr(
            f"col1 AS {id_column}",
            *(
                f"dimension_values[col{n + 1}] AS val_{n}"
                for n in range(1, max_size + 1)
            ),
            *keep_columns,
        )
    )


def explode_pairs(
    df: DataFrame, pairs: Sequence[DimensionPair], *keep_columns: str
) -> DataFrame:
    """Explode each row by pair into ``pair_id``, ``val_1``, ``val_2`` and ``keep_columns``."""
    if not pairs:
        cell_exprs = ("0 AS pair_id", "string(NULL) AS val_1", "string(NULL) AS val_2")
        return df.where("false").selectExpr(*cell_exprs, *keep_columns)
    return explode_combinations(
        df, {pair.pair_id: pair[1:] for pair in pairs}, *keep_columns
    )


def rank_pairs(pairs: DataFrame, max_cardinality: int = MAX_CARDINALITY) -> DataFrame:
    """Assign pair IDs from 1 by ascending cardinality and flag pairs strictly below the limit."""
    # There is only one row per registry pair, so an unpartitioned window is safe.
    cardinality_window = Window.orderBy("cardinality", "col_1", "col_2")
    return pairs.withColumn(
        "pair_id", F.row_number().over(cardinality_window)
    ).selectExpr(
        "pair_id",
        "col_1",
        "col_2",
        "cardinality",
        f"cardinality < {max_cardinality} AS kept",
    )


def filter_pairs(
    pairs: DataFrame, max_cardinality: int = MAX_CARDINALITY
) -> list[DimensionPair]:
    """Collect the ranked pairs strictly below the cardinality limit, ordered by ID."""
    retained_pairs = pairs.where(f"cardinality < {max_cardinality}").select(
        *DimensionPair._fields
    )
    return sorted(DimensionPair(*row) for row in retained_pairs.collect())


def select_pair(cells: DataFrame, pair_id: int | None) -> DataFrame:
    """Filter a cell table to one pair. The result is empty if ``pair_id`` is None."""
    return cells.where(F.col("pair_id") == pair_id)


def get_retained_dimensions(
    dimensions: Iterable[str], retained_pairs: Iterable[DimensionPair]
) -> list[str]:
    """Return the dimensions in any retained pair, in registry order. They form the series key."""
    used_dimensions = {
        name for pair in retained_pairs for name in (pair.col_1, pair.col_2)
    }
    return [name for name in dimensions if name in used_dimensions]


def get_dropped_dimensions(
    dimensions: Collection[str], retained_pairs: Iterable[DimensionPair]
) -> list[str]:
    """Return the dimensions excluded by the cardinality limit, in registry order."""
    retained_dimensions = get_retained_dimensions(dimensions, retained_pairs)
    return [name for name in dimensions if name not in retained_dimensions]


def get_clustering_columns(pairs: Iterable[DimensionPair]) -> list[str]:
    """Return the dimensions by descending pair count. Sorting by them clusters rows by cell."""
    pair_counts = Counter(name for pair in pairs for name in (pair.col_1, pair.col_2))
    return [name for name, _ in pair_counts.most_common()]
