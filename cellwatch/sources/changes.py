"""Merge-on-read upserts for tables whose updates are not clustered by partition.

Each batch appends its rows, tagged with the batch number, without reading existing data. Readers
take each key's rows from the latest batch that contains the key. Once appended rows outnumber base
rows, compaction drops the superseded ones. Amortized write amplification is therefore constant,
and readers scan only a small multiple of the current rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cellwatch.sources.batches import Batch
from cellwatch.sources.tables import Table

_CHANGE_METADATA_COLUMNS = ["change_key", "change_number"]


def upsert_changes(
    table: Table, df: DataFrame, key: Sequence[str], batch: Batch
) -> None:
    """Upsert ``df``, superseding all existing rows with a matching ``key``."""
    metadata_exprs = (
        f"struct({', '.join(key)}) AS change_key",
        f"{batch.number}L AS change_number",
    )
    changes_df = df.selectExpr(*metadata_exprs, *df.drop(*key).columns)
    base_size, *delta_sizes = table.sizes() or [0]
    if sum(delta_sizes) > base_size:
        table.materialize(
            lambda: _get_latest_changes(table.read().unionByName(changes_df)), batch
        )
    else:
        table.append(changes_df, batch)


def resolve_current_rows(df: DataFrame) -> DataFrame:
    """Return the current rows of a table written by ``upsert_changes``, with key columns first.

    Any other table is returned unchanged.
    """
    if df.columns[: len(_CHANGE_METADATA_COLUMNS)] != _CHANGE_METADATA_COLUMNS:
        return df
    return _get_latest_changes(df).select(
        "change_key.*", *df.columns[len(_CHANGE_METADATA_COLUMNS) :]
    )


def _get_latest_changes(changes_df: DataFrame) -> DataFrame:
    rank_expr = "rank() OVER (PARTITION BY change_key ORDER BY change_number DESC) AS change_rank"
    return (
        changes_df.selectExpr("*", rank_expr)
        .where("change_rank = 1")
        .drop("change_rank")
    )
