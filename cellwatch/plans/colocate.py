"""Co-located storage of orders and account risk for shuffle-free joins.

Both tables are bucketed by billing account. Orders are shuffled once, on ingestion, and a risk
refresh shuffles only the risk data. For hot keys, such as the walk-in account or null, orders are
salted across multiple buckets and the account's risk rows are replicated for each salt.
For high-fanout accounts (those with many risk rows), only the account summary is bucketed.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.files import RecordLog
from cellwatch.layout import ACCOUNT_COL, ACCOUNT_SALT_COL
from cellwatch.operators.joins import adaptive_left_join
from cellwatch.operators.risk import (
    attach_account_summaries,
    attach_risk,
    summarize_accounts,
)
from cellwatch.operators.sketches import estimate_frequent_items
from cellwatch.runtime import create_local_df, scratch, get_shuffle_partitions, stage
from cellwatch.sources.batches import Batch, AppliedBatchLog
from cellwatch.sources.buckets import Bucketing
from cellwatch.sources.schemas import ORDERS_SCHEMA, RISK_SCHEMA, check_schema

# Salts hash to arbitrary buckets, so keep each one a small fraction of a bucket to limit skew.
_SALTS_PER_BUCKET = 16
_MIN_ORDERS_PER_SALT = 16
_MAX_HOT_ACCOUNTS = 100
_MAX_TRACKED_ACCOUNTS = 10_000
_IS_HIGH_FANOUT = "nvl(matches, 0) > 1000"


@dataclass(frozen=True)
class _BucketLayout:
    """Versioned metadata: the ``parts`` of each table and the number of ``salts`` per hot account."""

    n_buckets: int
    number: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)
    salts: dict[str, int] = field(default_factory=dict)
    batches: dict = field(default_factory=dict)


class AccountBuckets:
    """Bucketed orders, risk rows and account summaries stored at ``path``. All updates are atomic.

    ``n_buckets`` defaults to the number of shuffle partitions and is fixed by the first commit.
    Pass ``orders`` and ``accounts`` to ``attach_account_summaries``, or use them to build cell
    statistics or series.
    """

    def __init__(
        self, spark: SparkSession, path: str, n_buckets: int | None = None
    ) -> None:
        self._spark = spark
        self._path = path
        self._records = RecordLog(spark, f"{path}/_layouts")
        if latest_version := self._records.last_number():
            self._layout = _BucketLayout(**self._records.read(latest_version))
        else:
            self._layout = _BucketLayout(n_buckets or get_shuffle_partitions(spark))
        if n_buckets not in (None, self._layout.n_buckets):
            raise ValueError(f"{path} has {self._layout.n_buckets} buckets")
        self._bucketing = Bucketing(
            (ACCOUNT_COL, ACCOUNT_SALT_COL), self._layout.n_buckets
        )

    def exists(self) -> bool:
        return self._layout.number > 0

    @property
    def orders(self) -> DataFrame:
        return self._read("orders")

    @property
    def accounts(self) -> DataFrame:
        """Risk summaries from ``summarize_accounts``, with one row per salt for hot accounts."""
        return self._read("accounts")

    def orders_with_risk(self) -> DataFrame:
        """Join the stored orders to their risk rows. Only high-fanout accounts may need a shuffle."""
        if not (high_fanout_parts := self._layout.parts.get("crowded")):
            return attach_risk(self.orders, self._read("risk")).drop(ACCOUNT_SALT_COL)
        enriched = attach_account_summaries(self.orders, self.accounts)
        regular_orders = enriched.where(f"NOT {_IS_HIGH_FANOUT}").select(
            *ORDERS_SCHEMA.names, ACCOUNT_SALT_COL
        )
        high_fanout_orders = stage(
            enriched.where(_IS_HIGH_FANOUT).select(*ORDERS_SCHEMA.names)
        )
        high_fanout_risk = self._spark.read.parquet(
            self._folder("crowded", *high_fanout_parts)
        )
        joined = attach_risk(regular_orders, self._read("risk")).drop(ACCOUNT_SALT_COL)
        return joined.unionByName(attach_risk(high_fanout_orders, high_fanout_risk))

    def add_orders(self, load: DataFrame, batch: Batch) -> None:
        """Append ``load`` unless ``batch`` has already been applied.

        Scans ``load`` twice and does not rewrite existing data.
        """
        layout = self._layout
        applied_batches = AppliedBatchLog(self._layout.batches)
        if applied_batches.holds(batch):
            return
        load = check_schema(load, ORDERS_SCHEMA).select(*ORDERS_SCHEMA.names)
        required_salts = self._salts_needed(load)
        # Hash the input partition ID too, so that even exact duplicates are spread across salts.
        salt = F.pmod(
            F.hash("order_id", F.spark_partition_id()), F.expr("nvl(n_salts, 1)")
        )
        salted = (
            self._with_n_salts(load, required_salts)
            .withColumn(ACCOUNT_SALT_COL, salt)
            .drop("n_salts")
        )
        new_parts = {"orders": self._write("orders", salted)}

        increased_salts = {
            a: n
            for a, n in required_salts.items()
            if a is not None and n > layout.salts.get(a, 1)
        }
        for table in (
            {"accounts", "risk"} & layout.parts.keys() if increased_salts else ()
        ):
            new_parts[table] = self._write(
                table, self._further_copies(table, increased_salts)
            )
        parts = {
            table: [*layout.parts.get(table, ()), part]
            for table, part in new_parts.items()
        }
        self._commit(
            parts,
            salts=layout.salts | increased_salts,
            batches=applied_batches.with_batch(batch),
        )

    def replace_risk(self, risk: DataFrame) -> None:
        """Replace the risk table with a new full snapshot, without reading any orders."""
        risk = (
            check_schema(risk, RISK_SCHEMA)
            .select(*RISK_SCHEMA.names)
            .dropna(subset=ACCOUNT_COL)
        )
        with scratch():
            accounts = stage(summarize_accounts(risk))
            high_fanout = accounts.where(_IS_HIGH_FANOUT).select(ACCOUNT_COL, "matches")
            parts = {"crowded": []}
            if not high_fanout.isEmpty():
                enriched = adaptive_left_join(risk, high_fanout, ACCOUNT_COL)
                part = uuid.uuid4().hex
                enriched.where(_IS_HIGH_FANOUT).write.parquet(
                    self._folder("crowded", part)
                )
                risk, parts["crowded"] = enriched.where(f"NOT {_IS_HIGH_FANOUT}").drop(
                    "matches"
                ), [part]
            for table, df in (("accounts", accounts), ("risk", risk)):
                parts[table] = [
                    self._write(table, self._copied(df, self._layout.salts))
                ]
        self._commit(parts)

    def _salts_needed(self, load: DataFrame) -> dict[str | None, int]:
        salts_by_share = (
            f"ceil({_SALTS_PER_BUCKET * self._layout.n_buckets} * (count / n_rows))"
        )
        n_salts_expr = (
            f"int(least({salts_by_share}, count DIV {_MIN_ORDERS_PER_SALT})) AS n_salts"
        )
        top_accounts = estimate_frequent_items(
            load.select(ACCOUNT_COL),
            [ACCOUNT_COL],
            _MAX_HOT_ACCOUNTS,
            _MAX_TRACKED_ACCOUNTS,
        )
        return dict(
            top_accounts.selectExpr("item", n_salts_expr).where("n_salts > 1").collect()
        )

    def _with_n_salts(self, df: DataFrame, salts: dict) -> DataFrame:
        hot_accounts = F.broadcast(
            create_local_df(self._spark, salts.items(), "hot string, n_salts int")
        )
        return df.join(hot_accounts, F.expr(f"{ACCOUNT_COL} <=> hot"), "left").drop(
            "hot"
        )

    def _copied(self, df: DataFrame, salts: dict[str, int]) -> DataFrame:
        exploded_salts = F.expr("explode(sequence(0, nvl(n_salts, 1) - 1))")
        replicated = self._with_n_salts(df, salts).withColumn(
            ACCOUNT_SALT_COL, exploded_salts
        )
        return replicated.drop("n_salts")

    def _further_copies(self, table: str, increased_salts: dict[str, int]) -> DataFrame:
        """Return the additional replica rows needed by accounts whose salt count has increased."""
        base_rows = self._read(table).where(
            F.col(ACCOUNT_COL).isin(*increased_salts) & (F.col(ACCOUNT_SALT_COL) == 0)
        )
        replicas = self._with_n_salts(
            self._copied(base_rows, increased_salts), self._layout.salts
        )
        return replicas.where(f"{ACCOUNT_SALT_COL} >= nvl(n_salts, 1)").drop("n_salts")

    def _folder(self, table: str, part: str) -> str:
        return f"{self._path}/{table}/part={part}"

    def _write(self, table: str, df: DataFrame) -> str:
        part = uuid.uuid4().hex
        self._bucketing.write(df, self._folder(table, part))
        return part

    def _read(self, table: str) -> DataFrame:
        empty_df = create_local_df(
            self._spark,
            [],
            (ORDERS_SCHEMA if table == "orders" else RISK_SCHEMA).toDDL(),
        )
        empty_df = summarize_accounts(empty_df) if table == "accounts" else empty_df
        empty_df = empty_df.withColumn(ACCOUNT_SALT_COL, F.lit(0))
        if table not in self._layout.parts:
            return empty_df
        schema = empty_df.withColumn("part", F.lit("")).schema
        partitioned_bucketing = replace(self._bucketing, folder_by="part")
        stored = partitioned_bucketing.read(
            self._spark, f"{self._path}/{table}", schema
        )
        return stored.where(F.col("part").isin(self._layout.parts[table])).drop("part")

    def _commit(self, parts: dict[str, list[str]], **changes: object) -> None:
        layout = self._layout
        layout = replace(
            layout, number=layout.number + 1, parts=layout.parts | parts, **changes
        )
        self._records.add(layout.number, asdict(layout))
        self._layout = layout
