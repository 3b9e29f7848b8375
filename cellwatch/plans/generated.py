"""Read the output of one series generation run by table, pair or date range."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.layout import RATIOS, DimensionPair
from cellwatch.operators.keys import pack_series, unpack_series
from cellwatch.operators.pairs import get_retained_dimensions, select_pair
from cellwatch.sources.months import MONTH_COLUMN, filter_date_range, on_days
from cellwatch.sources.snapshots import Snapshot

_PERIOD_STATISTICS = ("count_tot", "price_sum")
_PERIOD_RATIOS = ("c_tot", "p_sum", "p_avg", "p_max")


@dataclass(frozen=True)
class GeneratedSeries:
    """Immutable view of one completed run's tables, isolated from later runs, complete or not.

    The *daily* tables are ``cell_daily_stats``, ``series_days`` and ``shares``.
    """

    snapshot: Snapshot

    @classmethod
    def load(
        cls, spark: SparkSession, target: str, number: int | None = None
    ) -> GeneratedSeries:
        """Load the latest completed run under ``target``, or the run at snapshot ``number``."""
        snapshot = Snapshot.open(spark, target, number)
        if "pairs" not in snapshot.runs:
            raise FileNotFoundError(
                f"no run of series building has finished under {target}"
            )
        return cls(snapshot)

    @property
    def spark(self) -> SparkSession:
        return self.snapshot.spark

    @cached_property
    def pairs(self) -> list[DimensionPair]:
        """The retained pairs, sorted by ID."""
        retained_df = self.table("pairs").where("kept").select(*DimensionPair._fields)
        return sorted(DimensionPair(*row) for row in retained_df.collect())

    @cached_property
    def keys(self) -> list[str]:
        """The dimensions that make up the series key."""
        return get_retained_dimensions(self.table("series").columns, self.pairs)

    def table(self, name: str) -> DataFrame:
        return self.snapshot.table(name).read().drop(MONTH_COLUMN)

    def between(
        self, name: str, start: dt.date | Column | None, end: dt.date | Column | None
    ) -> DataFrame:
        """Read a daily table from ``start`` to ``end`` inclusive, with month partition pruning."""
        return filter_date_range(self.snapshot.table(name).read(), start, end)

    def on_days(self, name: str, days: DataFrame) -> DataFrame:
        """Read a daily table for the ``day`` values in ``days``, with month partition pruning."""
        return on_days(self.snapshot.table(name).read(), days)

    def pair(
        self,
        dim_1: str,
        dim_2: str,
        start: dt.date | None = None,
        end: dt.date | None = None,
    ) -> DataFrame:
        """Return the statistics for a dimension pair, or no rows if the pair was not retained.

        ``grain`` is ``daily`` for per-day rows, optionally limited to a date range, and ``overall``
        for each cell's all-time row, which has a null day.
        """
        pair_ids = {frozenset(pair[1:]): pair.pair_id for pair in self.pairs}

        def select_with_grain(grain: str, stats: DataFrame) -> DataFrame:
            pair_stats = select_pair(stats, pair_ids.get(frozenset((dim_1, dim_2))))
            return pair_stats.selectExpr(
                "pair_id", f"'{grain}' AS grain", "* EXCEPT (pair_id)"
            )

        daily = select_with_grain("daily", self.between("cell_daily_stats", start, end))
        overall = select_with_grain("overall", self.table("cell_stats"))
        return daily.unionByName(overall, allowMissingColumns=True)

    def period(self, start: dt.date, end: dt.date) -> DataFrame:
        """Return every series day from ``start`` to ``end`` with the series-level ``somme_bool``.

        The cells' count, price total and four ratios are returned as arrays in pair order.
        """

        def array_expr(name: str, columns: Iterable[str]) -> str:
            return f"CAST(array({', '.join(columns)}) AS array<double>) AS {name}"

        def select_with_key(df: DataFrame, *columns: str) -> DataFrame:
            return pack_series(df, self.keys).selectExpr("series", *columns)

        pair_indices = range(len(self.pairs))
        stats = (
            array_expr(s, (f"p{n + 1}_{s}" for n in pair_indices))
            for s in _PERIOD_STATISTICS
        )
        ratios = (
            array_expr(r, (f"{r}_{n}" for n in pair_indices)) for r in _PERIOD_RATIOS
        )
        # The ratios are the widest input, so join them last to shuffle them only once.
        joined_df = (
            select_with_key(self.between("series_days", start, end), "day", *stats)
            .join(select_with_key(self.table("series"), "somme_bool"), "series")
            .join(
                select_with_key(self.between("shares", start, end), "day", *ratios),
                ["series", "day"],
            )
        )
        measures = (*_PERIOD_STATISTICS, *_PERIOD_RATIOS)
        return unpack_series(joined_df, "day", "series", "somme_bool", *measures)

    def control_totals(self) -> DataFrame:
        """Return control totals per retained pair, which reconcile only for consistent tables.

        ``n_cells`` must equal ``cardinality``. ``n_cell_days`` counts the daily statistics rows.
        ``active_days`` is summed over all series, and the two totals over all dated series days.
        """

        def count_by_pair(table: str, alias: str) -> DataFrame:
            return self.table(table).groupBy("pair_id").agg(F.count("*").alias(alias))

        def sum_by_pair(
            df: DataFrame, column_template: str, alias: str, data_type: str
        ) -> DataFrame:
            sum_exprs = ", ".join(
                f"struct({pair.pair_id}, sum({column_template.format(n, n + 1)}))"
                for n, pair in enumerate(self.pairs)
            )
            array_type = f"array<struct<pair_id: int, {alias}: {data_type}>>"
            return df.selectExpr(f"inline(CAST(array({sum_exprs}) AS {array_type}))")

        series_days, shares = (
            self.table(name).dropna(subset="day") for name in ("series_days", "shares")
        )
        report = self.table("pairs").where("kept").drop("kept")
        for totals_df in (
            count_by_pair("cell_stats", "n_cells"),
            count_by_pair("cell_daily_stats", "n_cell_days"),
            sum_by_pair(self.table("series"), "st_{0}", "active_days", "long"),
            sum_by_pair(series_days, "p{1}_count_tot", "count_total", "double"),
            sum_by_pair(shares, "c_tot_{0}", "share_total", "double"),
        ):
            report = report.join(totals_df, "pair_id", "left")
        return report.fillna(0)

    def long_shares(self) -> DataFrame:
        """Unpivot the shares to one row per series, day and ``pair_id``."""
        struct_exprs = ", ".join(
            f"struct({pair.pair_id}, {', '.join(f'{ratio}_{n} AS {ratio}' for ratio in RATIOS)})"
            for n, pair in enumerate(self.pairs)
        )
        fields = ", ".join(["pair_id: int", *(f"{ratio}: double" for ratio in RATIOS)])
        return self.table("shares").selectExpr(
            "day",
            *self.keys,
            f"inline(CAST(array({struct_exprs}) AS array<struct<{fields}>>))",
        )


def read_pair(spark: SparkSession, target: str, dim_1: str, dim_2: str) -> DataFrame:
    """Return ``GeneratedSeries.pair`` for the latest completed run under ``target``."""
    return GeneratedSeries.load(spark, target).pair(dim_1, dim_2)
