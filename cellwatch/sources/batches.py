"""Tracking of the batches applied to a table, for exactly-once writes."""

from __future__ import annotations

from typing import NamedTuple


class Batch(NamedTuple):
    """Identifies a write so that replaying it is idempotent.

    ``lineage`` identifies what assigns the source's batch numbers, such as a streaming checkpoint.
    """

    source: str
    number: int = 0
    lineage: str | None = None


class BatchConflictError(ValueError):
    """Raised when either applying or skipping a batch could lose or duplicate rows."""


class AppliedBatchLog(NamedTuple):
    """Each source's ``lineage`` and its inclusive ranges of applied batch numbers (``runs``)."""

    sources: dict[str, dict]

    def holds(self, batch: Batch, in_order: bool = False) -> bool:
        """Return whether ``batch`` was applied. With ``in_order``, raise if it is out of order."""
        if (entry := self.sources.get(batch.source)) is None:
            return False
        if batch.lineage not in (None, entry["lineage"]):
            raise BatchConflictError(
                f"the table was filled by {batch.source} {entry['lineage']}, not {batch.lineage}; "
                "restore that checkpoint, or start again with a new target"
            )
        if any(first <= batch.number <= last for first, last in entry["runs"]):
            return True
        if in_order and batch.number < (latest := entry["runs"][-1][1]):
            raise BatchConflictError(
                f"{batch.source} {batch.number} comes after number {latest}"
            )
        return False

    def with_batch(self, batch: Batch | None) -> dict[str, dict]:
        if batch is None:
            return self.sources
        entry = self.sources.get(batch.source, {"lineage": batch.lineage, "runs": []})
        ranges = []
        for first, last in sorted([*entry["runs"], [batch.number, batch.number]]):
            if ranges and first <= ranges[-1][1] + 1:
                ranges[-1][1] = max(ranges[-1][1], last)
            else:
                ranges.append([first, last])
        return {**self.sources, batch.source: {**entry, "runs": ranges}}

    def of_source(self, batch: Batch | None) -> dict[str, dict]:
        """Return only the entry for ``batch``'s source, as a full overwrite invalidates others."""
        return {
            name: entry
            for name, entry in self.sources.items()
            if batch and name == batch.source
        }
