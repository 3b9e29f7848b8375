"""Column names and default settings shared by all jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple


class DimensionPair(NamedTuple):
    """Two dimensions whose value combinations (cells) are monitored together."""

    pair_id: int
    col_1: str
    col_2: str


def add_suffix(columns: Iterable[str], suffix: str) -> tuple[str, ...]:
    """Append a suffix to each column name: ``add_suffix(["a"], "n")`` returns ``("a_n",)``."""
    return tuple(f"{column}_{suffix}" for column in columns)


# The dimensions that identify a modelled series, in key order.
SERIES_KEY = (
    "end_sales_context_sales_ch",
    "concat_type_order",
    "departement",
    "logistics_delivery_mode",
    "device_brand_label",
    "departement_livraison",
)

# The panel has one channel per pair of key dimensions, unless both are high-cardinality.
_HIGH_CARDINALITY_DIMENSIONS = {
    "departement",
    "device_brand_label",
    "departement_livraison",
}
PANEL_PAIRS = tuple(
    DimensionPair(channel, *names)
    for channel, names in enumerate(
        names
        for names in combinations(SERIES_KEY, 2)
        if not _HIGH_CARDINALITY_DIMENSIONS.issuperset(names)
    )
)

ACCOUNT_COL = "idnt_comp_fact"
# Salt that spreads the orders of a skewed account across buckets.
ACCOUNT_SALT_COL = "account_salt"
PRICE_COL = "total_price_ttc"

CELL_KEY = ("pair_id", "val_1", "val_2")

# Per-cell statistics, in schema order.
STATISTIC_COLUMNS = (
    "count_tot",
    "price_sum",
    "price_avg",
    "price_std",
    "price_rsd",
    "price_min",
    "price_max",
    "frisk_tot_sum",
    "frisk_tot_neg",
    "frisk_tot_pos",
    "frisk_tot_avg",
    "frisk_avg_neg",
    "frisk_avg_pos",
)

# Maps each ratio column to the statistic that is divided by its overall daily value.
RATIOS = {
    "p_sum": "price_sum",
    "p_avg": "price_avg",
    "p_max": "price_max",
    "c_tot": "count_tot",
}

COUNT_CHANNELS = tuple(f"fs_{pair.pair_id}" for pair in PANEL_PAIRS)
PRICE_CHANNELS = tuple(f"fp_{pair.pair_id}" for pair in PANEL_PAIRS)
CHANNELS = COUNT_CHANNELS + PRICE_CHANNELS

SIGNAL_COLUMNS = ("mean_count", "mean_price")
RESIDUAL_COLUMNS = add_suffix(SIGNAL_COLUMNS, "r")
RECONSTRUCTION_COLUMNS = add_suffix(SIGNAL_COLUMNS, "f_ae")
FORECAST_COLUMNS = add_suffix(SIGNAL_COLUMNS, "f")

# Prefixes of the error columns: MSE, median absolute error, MAE, R-squared and MAPE.
METRICS = ("mse", "mde", "mae", "r2s", "map")
AUTOENCODER_ERROR_COLUMNS = add_suffix(METRICS, "auto")
SCORE_COLUMNS = (
    *RESIDUAL_COLUMNS,
    *RECONSTRUCTION_COLUMNS,
    *AUTOENCODER_ERROR_COLUMNS,
    "is_scored",
)

# The other models that have columns in the results table, in schema order.
PEER_MODELS = ("var", "expsm", "rnn", "gru", "stckgru", "lstm", "stck")

# Job defaults.
MAX_CARDINALITY = 1000
HISTORY_DAYS = 367
TOP_SERIES = 200
ANALYSIS_START = dt.date(2021, 6, 1)
SEASONAL_PERIOD = 7
WINDOW_LENGTH = 5
ROLLING_WINDOW = 15


@dataclass(frozen=True)
class SignalSettings:
    """The model's window length, the seasonal period and the rolling mean window, all in rows."""

    window_length: int = WINDOW_LENGTH
    period: int = SEASONAL_PERIOD
    rolling_window: int = ROLLING_WINDOW

    def __post_init__(self) -> None:
        if min(self.window_length, self.rolling_window) < 1 or self.period < 2:
            raise ValueError(f"invalid signal settings: {self}")
