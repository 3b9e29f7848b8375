"""Compute how a cardinality limit affects the series tables before building them."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.layout import MAX_CARDINALITY
from cellwatch.operators.cardinality import (
    compute_retained_pair_cardinalities,
    profile_dimensions,
)
from cellwatch.operators.pairs import (
    get_dropped_dimensions,
    explode_combinations,
    get_retained_dimensions,
)
from cellwatch.runtime import create_local_df


def summarize_dimension_retention(
    facts: DataFrame,
    dimensions: Collection[str],
    max_cardinality: int = MAX_CARDINALITY,
) -> DataFrame:
    """Return each dimension's distinct, null and retained pair counts, and its retention flag."""
    profiles = profile_dimensions(facts, dimensions)
    retained_pairs = compute_retained_pair_cardinalities(
        facts, profiles, max_cardinality
    )
    dropped_dims = get_dropped_dimensions(dimensions, retained_pairs)
    return create_local_df(
        facts.sparkSession,
        [
            (
                name,
                n_values,
                n_null_rows,
                sum(name in pair for pair in retained_pairs),
                name not in dropped_dims,
            )
            for name, (n_values, n_null_rows, *_) in profiles.items()
        ],
        "dimension string, n_values long, n_null_rows long, kept_pairs int, retained boolean",
    )


def sweep_cardinality_limits(
    facts: DataFrame, dimensions: Collection[str], limits: Sequence[int]
) -> DataFrame:
    """Count the retained pairs, dimensions, cells, series and series days for each limit."""
    cardinalities = compute_retained_pair_cardinalities(
        facts, profile_dimensions(facts, dimensions), max(limits)
    )
    rows, keys_by_length = [], {}
    for limit in limits:
        retained_pairs = {
            pair: n_cells for pair, n_cells in cardinalities.items() if n_cells < limit
        }
        retained_dims = get_retained_dimensions(dimensions, retained_pairs)
        rows.append(
            (
                limit,
                len(retained_pairs),
                len(retained_dims),
                sum(retained_pairs.values()),
            )
        )
        if retained_dims:
            # Raising the limit only adds dimensions, so a key's length uniquely identifies it.
            keys_by_length[len(retained_dims)] = retained_dims
    summary = create_local_df(
        facts.sparkSession,
        rows,
        "max_cardinality int, n_pairs int, n_dimensions int, n_cells long",
    )
    if not keys_by_length:
        return summary.selectExpr("*", "0L AS n_series", "0L AS n_series_days")
    series_days = explode_combinations(
        facts, keys_by_length, "day", id_column="n_dimensions"
    ).distinct()
    counts = (
        series_days.groupBy(
            *(column for column in series_days.columns if column != "day")
        )
        .count()
        .groupBy("n_dimensions")
        .agg(F.expr("count(*) AS n_series"), F.expr("sum(count) AS n_series_days"))
    )
    return (
        summary.join(counts, "n_dimensions", "left")
        .select(*summary.columns, "n_series", "n_series_days")
        .fillna(0)
    )
