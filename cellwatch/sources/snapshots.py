"""Atomic multi-table commits with snapshot isolation.

A job's tables reference each other, for example through a ``pair_id`` that is regenerated on every
run. Each run therefore writes all of its tables to its own directory, invisible to readers, and
commits by adding one numbered record that points to that directory. Readers load the record once
and resolve every table through it, so they see a consistent run despite concurrent writes.

The catalog can update only one view at a time. Each view is therefore first redefined to select
the old or new run based on that same record, so all views switch when the record is committed.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cellwatch.files import Folder, RecordLog
from cellwatch.sources.catalog import publish_view
from cellwatch.sources.tables import Table

log = logging.getLogger(__name__)

_RUNS_DIR = "_runs"


def get_run_path(target: str, run_id: str) -> str:
    return f"{target}/{_RUNS_DIR}/{run_id}"


@dataclass(frozen=True)
class Snapshot:
    """The committed tables under ``target`` at a point in time. Snapshot 0 precedes any run.

    ``runs`` maps each table to the run that wrote it, and ``names`` to its catalog name, if any.
    """

    spark: SparkSession
    target: str
    number: int
    runs: Mapping[str, str]
    names: Mapping[str, str]

    @classmethod
    def open(
        cls, spark: SparkSession, target: str, number: int | None = None
    ) -> Snapshot:
        """Load the snapshot with the given ``number``, or the latest by default."""
        commit_log = _records(spark, target)
        number = commit_log.last_number() if number is None else number
        record = commit_log.read(number) if number else {"runs": {}, "names": {}}
        return cls(spark, target, number, **record)

    def table(self, name: str) -> Table:
        if name not in self.runs:
            raise FileNotFoundError(
                f"no finished run has stored {name} under {self.target}"
            )
        return Table(self.spark, f"{get_run_path(self.target, self.runs[name])}/{name}")

    def advance(
        self, run_id: str, tables: Collection[str], namespace: str | None = None
    ) -> Snapshot:
        """Atomically commit a run's ``tables``, leaving other jobs' tables unchanged.

        Each table keeps its catalog name unless ``namespace`` assigns a new one.
        """
        names = {table: f"{namespace}.{table}" for table in tables if namespace}
        return self._followed_by(
            {**self.runs, **dict.fromkeys(tables, run_id)}, {**self.names, **names}
        )

    def restore(self, number: int) -> Snapshot:
        """Roll back to the tables of an earlier snapshot, for example after a run on bad input."""
        earlier = Snapshot.open(self.spark, self.target, number)
        return self._followed_by({**self.runs, **earlier.runs}, self.names)

    def unused_runs(self) -> list[str]:
        """List superseded or uncommitted run directories, safe to delete once no job uses them."""
        runs_dir = Folder(self.spark, f"{self.target}/{_RUNS_DIR}")
        unused = set(runs_dir.names() if runs_dir.exists() else ()) - set(
            self.runs.values()
        )
        return sorted(get_run_path(self.target, run_id) for run_id in unused)

    def _followed_by(
        self, runs: Mapping[str, str], names: Mapping[str, str]
    ) -> Snapshot:
        """Commit a new snapshot if anything changed, and refresh the catalog views either way."""
        next_snapshot = self
        if (runs, names) != (self.runs, self.names):
            next_snapshot = Snapshot(
                self.spark, self.target, self.number + 1, runs, names
            )
            for table in self._in_catalog():
                if runs[table] != self.runs[table]:
                    self._publish(table, self._until(next_snapshot, table))
            _records(self.spark, self.target).add(
                next_snapshot.number, {"runs": runs, "names": names}
            )
            log.info("%s is now at snapshot %d", self.target, next_snapshot.number)
        for table in next_snapshot._in_catalog():
            next_snapshot._publish(table, next_snapshot.table(table).query())
        return next_snapshot

    def _in_catalog(self) -> list[str]:
        """List the registered tables whose database exists in this session's catalog.

        The session may use a different catalog from the one they were registered in.
        """
        db_exists = self.spark.catalog.databaseExists
        return [
            table
            for table, name in self.names.items()
            if db_exists(name.rpartition(".")[0])
        ]

    def _publish(self, table: str, query: str) -> None:
        publish_view(self.spark, self.names[table], query, self.table(table).describe())

    def _until(self, next_snapshot: Snapshot, table: str) -> str:
        """Build SQL that switches from this snapshot's rows to ``next_snapshot``'s on commit."""
        log_glob = _records(self.spark, self.target).pattern(
            self.number, next_snapshot.number
        )
        is_new_run = (
            f"get_json_object(value, '$.runs.{table}') = '{next_snapshot.runs[table]}'"
        )
        is_committed = f"(SELECT any({is_new_run}) FROM text.`{log_glob}`)"
        old_table = self.table(table)
        new_table = next_snapshot.table(table)
        old_cols = old_table.read().columns
        new_cols = new_table.read().columns

        def build_aligned_select(source: Table, source_cols: list[str]) -> str:
            columns = (
                c if c in source_cols else f"NULL AS {c}"
                for c in dict.fromkeys(old_cols + new_cols)
            )
            return f"SELECT {', '.join(columns)} FROM ({source.query()})"

        return (
            f"{build_aligned_select(old_table, old_cols)} WHERE NOT {is_committed} "
            f"UNION ALL {build_aligned_select(new_table, new_cols)} WHERE {is_committed}"
        )


def _records(spark: SparkSession, target: str) -> RecordLog:
    return RecordLog(spark, f"{target}/_snapshots")
