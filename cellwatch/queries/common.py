"""Inputs and helpers shared across queries."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import cached_property

from pyspark.sql import DataFrame

from cellwatch.layout import CELL_KEY, PANEL_PAIRS, DimensionPair
from cellwatch.models.autoencoder import SequenceAutoencoderModel
from cellwatch.models.base import DEFAULT_MODEL
from cellwatch.operators import peers
from cellwatch.operators.cardinality import kept_pairs
from cellwatch.operators.cells import compute_cell_daily_stats
from cellwatch.operators.dimensions import (
    Dimensions,
    derive_dimensions,
    get_order_dimensions,
)
from cellwatch.operators.panel import load_series
from cellwatch.operators.risk import summarize_accounts
from cellwatch.operators.scoring import score_panel
from cellwatch.plans.runs import Run
from cellwatch.runtime import run_concurrently, new_shared_path, stage
from cellwatch.sources.readers import InputTables


class Dataset(InputTables):
    """The input tables in one directory, plus commonly used derived DataFrames."""

    @cached_property
    def dimensions(self) -> Dimensions:
        return get_order_dimensions()

    @cached_property
    def facts(self) -> DataFrame:
        """Orders with derived day and dimension columns."""
        return derive_dimensions(self.spread_orders, self.dimensions)

    @cached_property
    def kept_pairs(self) -> list[DimensionPair]:
        return kept_pairs(self.facts, self.dimensions)

    @cached_property
    def accounts(self) -> DataFrame:
        """Risk summary per account, materialized because joins check its size before reading it."""
        return stage(summarize_accounts(self.risk))

    def cell_inputs(self) -> tuple[DataFrame, DataFrame, list[DimensionPair]]:
        """Return the facts, accounts and retained pairs, computing the last two concurrently."""
        return self.facts, *run_concurrently(
            self.spark, lambda: self.accounts, lambda: self.kept_pairs
        )

    def panel_daily_stats(self, *statistics: str) -> DataFrame:
        """Compute and materialize the given daily statistics for the panel's cells."""
        stats = compute_cell_daily_stats(self.facts, self.accounts, PANEL_PAIRS)
        return stage(stats.selectExpr(*CELL_KEY, "day", *statistics))

    @cached_property
    def series(self) -> DataFrame:
        """The loaded panel for all series in the catalog."""
        return load_series(self.panel, self.catalog)

    @cached_property
    def scores(self) -> DataFrame:
        """Every row of ``series`` scored by the production model."""
        return score_panel(self.series, self.model())

    @property
    def scored(self) -> DataFrame:
        """Scores excluding zero-filled edge rows and trailing rows not covered by a window."""
        return self.scores.where("is_scored")

    @property
    def accepted_forecasts(self) -> DataFrame:
        return peers.accepted_forecasts(peers.validate_deliveries(self.forecasts))

    def model(self, name: str = DEFAULT_MODEL) -> SequenceAutoencoderModel:
        return SequenceAutoencoderModel.from_rows(self.weights, name)

    def new_run(self, prefix: str) -> Run:
        return Run(self.spark, new_shared_path(self.spark, prefix))


def padded_dimension_columns(
    names: Iterable[str], retained: Collection[str]
) -> list[str]:
    """Return a select expression per dimension, null if dropped, to keep the schema stable."""
    return [name if name in retained else f"string(NULL) AS {name}" for name in names]
