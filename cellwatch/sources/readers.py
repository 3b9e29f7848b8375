"""Readers for the input tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellwatch.functions import to_day
from cellwatch.runtime import repartition_small_scan
from cellwatch.sources import schemas
from cellwatch.sources.changes import resolve_current_rows
from cellwatch.sources.snapshots import Snapshot
from cellwatch.sources.tables import Table


def read_table(
    spark: SparkSession, source: str, schema: StructType | None = None
) -> DataFrame:
    """Read a versioned ``Table``, plain Parquet, or a catalog table (a name without ``/``).

    For a table in a multi-table snapshot, ``<target>/<name>`` resolves to the latest snapshot.
    If ``schema`` is given, the source is validated against it before any rows are read.
    """
    if "/" not in source:
        df = spark.read.table(source)
    elif (table := _open_table(spark, source)).exists():
        df = resolve_current_rows(table.read())
    else:
        df = spark.read.parquet(source)
    return df if schema is None else schemas.check_schema(df, schema)


def _open_table(spark: SparkSession, path: str) -> Table:
    target, _, name = path.rstrip("/").rpartition("/")
    is_root = target.endswith(":/")
    if not is_root and name in (snapshot := Snapshot.open(spark, target)).runs:
        return snapshot.table(name)
    return Table(spark, path)


@dataclass
class InputTables:
    """Input tables stored as ``<folder>/<table>.parquet``, each validated on first access."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    @cached_property
    def orders(self) -> DataFrame:
        return read_table(self.spark, self.path("order_facts"), schemas.ORDERS_SCHEMA)

    @cached_property
    def spread_orders(self) -> DataFrame:
        """The orders, repartitioned if needed for jobs that explode each order into many cells."""
        return repartition_small_scan(self.orders, to_day("recorded_date"))

    @cached_property
    def risk(self) -> DataFrame:
        return read_table(self.spark, self.path("account_risk"), schemas.RISK_SCHEMA)

    @cached_property
    def catalog(self) -> DataFrame:
        return read_table(
            self.spark, self.path("series_catalog"), schemas.CATALOG_SCHEMA
        )

    @cached_property
    def panel(self) -> DataFrame:
        return read_table(self.spark, self.path("series_panel"), schemas.PANEL_SCHEMA)

    @cached_property
    def forecasts(self) -> DataFrame:
        return read_table(
            self.spark, self.path("peer_forecasts"), schemas.PEER_FORECASTS_SCHEMA
        )

    @cached_property
    def weights(self) -> DataFrame:
        return read_table(
            self.spark, self.path("model_weights"), schemas.MODEL_WEIGHTS_SCHEMA
        )
