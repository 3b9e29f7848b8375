"""Unique key validation for incoming loads, with shuffle size proportional to the load only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.numeric import fingerprint
from cellwatch.operators.bloom import apply_bloom_filter

# Bloom filter false positives allowed into the exact check, as a fraction of the load's row count.
_FALSE_POSITIVE_BUDGET = 0.05
# Scanning the stored keys this many times costs about as much as shuffling them once.
_MAX_SCANS = 8


def find_candidate_duplicate_keys(
    stored: DataFrame,
    load: DataFrame,
    keys: Sequence[str],
    n_stored: int,
    n_incoming: int,
) -> DataFrame:
    """Return all stored keys that also occur in ``load``, plus some false positives.

    Only the key columns are scanned. The false positive rate of the load's Bloom filter is lowered
    as the stored table grows, which keeps the number of false positives small.
    """
    false_positive_rate = _FALSE_POSITIVE_BUDGET * n_incoming / max(n_stored, 1)
    return apply_bloom_filter(
        stored.select(*keys), load, keys, false_positive_rate, n_incoming, _MAX_SCANS
    )


def may_have_duplicates(load: DataFrame, keys: Sequence[str]) -> bool:
    """Return False only if all keys are unique. Groups by one hash, regardless of key width."""
    # Under a collation, equal keys can have different fingerprints.
    if any("collate" in dtype for _, dtype in load.select(*keys).dtypes):
        return True
    return load.groupBy(fingerprint(keys)).count().where("count > 1").count() > 0


def offending_keys(
    load: DataFrame, keys: Sequence[str], candidates: DataFrame | None = None
) -> DataFrame:
    """Return keys that are duplicated in ``load`` or shared with ``candidates`` (null-safe).

    ``n_offered`` is the key's row count in the load, and ``is_stored`` is true if the key occurs in
    ``candidates``.
    """
    flagged = load.selectExpr(*keys, "false AS is_stored")
    if candidates is not None:
        flagged = flagged.union(candidates.selectExpr(*keys, "true"))
    return (
        flagged.groupBy(*keys)
        .agg(
            F.expr("count_if(NOT is_stored) AS n_offered"),
            F.expr("any(is_stored) AS is_stored"),
        )
        .where("n_offered + int(is_stored) > 1")
    )
