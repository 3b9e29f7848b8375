"""Queries that derive order dimensions and select the dimension pairs to monitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwatch.layout import MAX_CARDINALITY
from cellwatch.operators import cardinality, dimensions, pairs, sizing, sketches
from cellwatch.plans.generate import store_pairs
from cellwatch.queries.common import Dataset

SWEEP_LIMITS = (100, 500, 1000, 5000, 50000)


def derive_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the day and the ten normalized dimensions for each order row."""
    data = Dataset(spark, data_dir)
    facts = dimensions.derive_dimensions(data.orders, data.dimensions)
    return facts.selectExpr("order_id", "day", *data.dimensions)


def build_pair_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dimension pairs, ranked by cardinality and flagged if below the limit."""
    data = Dataset(spark, data_dir)
    return store_pairs(data.new_run("pairs"), data.facts, data.dimensions)


def custom_dimension_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pair table with the bank branch and full postcodes as additional dimensions."""
    registry = dimensions.get_order_dimensions(detailed=True)
    facts = dimensions.derive_dimensions(
        Dataset(spark, data_dir).spread_orders, registry
    )
    return pairs.rank_pairs(cardinality.compute_pair_cardinalities(facts, registry))


def triple_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact cardinality of every combination of three dimensions."""
    data = Dataset(spark, data_dir)
    profiles = cardinality.profile_dimensions(data.facts, data.dimensions)
    triples = cardinality.compute_combination_cardinalities(data.facts, profiles, 3)
    return triples.selectExpr("*", f"cardinality < {MAX_CARDINALITY} AS kept")


def dimension_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which dimensions are retained in the series key under the cardinality limit."""
    data = Dataset(spark, data_dir)
    return sizing.summarize_dimension_retention(data.facts, data.dimensions)


def cardinality_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of the series tables for each cardinality limit in ``SWEEP_LIMITS``."""
    data = Dataset(spark, data_dir)
    return sizing.sweep_cardinality_limits(data.facts, data.dimensions, SWEEP_LIMITS)


def approx_pair_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pair's cardinality and flag whether that suffices to retain or drop it."""
    data = Dataset(spark, data_dir)
    return sketches.estimate_pair_cardinalities(data.facts, data.dimensions)


def heavy_cells_of_dropped_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmonitored heavy hitters (cells with 0.5% of all orders) in pairs over the limit."""
    data = Dataset(spark, data_dir)
    retained_pairs = {pair[1:] for pair in data.kept_pairs}
    dropped_pairs = [
        pair
        for pair in pairs.enumerate_pairs(data.dimensions)
        if pair[1:] not in retained_pairs
    ]
    return sketches.estimate_frequent_cells(data.facts, dropped_pairs)
