"""Job runs that checkpoint each stage so they can resume after an interruption."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cellwatch.sources.batches import Batch
from cellwatch.sources.snapshots import Snapshot, get_run_path
from cellwatch.sources.tables import Table


class RunStoppedError(Exception):
    """Raised when a run is stopped between stages. Rerun with the same name to resume."""


class Run:
    """Writes a job's stages as tables under ``target``, each visible as soon as it is committed.

    A run with the same ``name`` and ``settings`` as an earlier one resumes it, skipping completed
    stages. Any other run, including an unnamed one, rebuilds every stage. If ``namespace`` is set,
    each table is also registered there by name for SQL access.
    ``should_stop`` is called with the table name before each table is built.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        name: str | None = None,
        settings: object = None,
        namespace: str | None = None,
        should_stop: Callable[[str], bool] | None = None,
    ) -> None:
        self.spark = spark
        self.target = target
        self._name = name or uuid.uuid4().hex
        self._settings = settings
        self._namespace = namespace
        self._should_stop = should_stop
        if namespace:
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        self._source = f"{self._name}/{_digest(settings)[:12]}"

    def path(self, table: str) -> str:
        return f"{self.target}/{table}"

    def batch(self, step: int = 0) -> Batch:
        return Batch(self._source, step)

    def store(
        self,
        table: str,
        description: str,
        build: Callable[[], DataFrame],
        key: Sequence[str] = (),
        step: int = 0,
        rejects: DataFrame | None = None,
        **table_options: Any,
    ) -> DataFrame:
        """Write the result of ``build``, unless this run already wrote it, and read it back.

        A higher ``step`` overwrites the output of an earlier step in the same table.
        """

        def build_unless_stopped() -> DataFrame:
            if self._should_stop and self._should_stop(table):
                raise RunStoppedError(f"run {self._name} stopped before {table}")
            return build()

        qualified_name = self._name_at_once(table)
        output_table = Table(
            self.spark,
            self.path(table),
            description,
            key,
            name=qualified_name,
            **table_options,
        )
        return output_table.materialize(build_unless_stopped, self.batch(step), rejects)

    def jointly(self) -> AtomicRun:
        """Return an atomic version of this run, for tables that must be published together."""
        return AtomicRun(
            self.spark,
            self.target,
            self._name,
            self._settings,
            self._namespace,
            self._should_stop,
        )

    def _name_at_once(self, table: str) -> str | None:
        return f"{self._namespace}.{table}" if self._namespace else None


class AtomicRun(Run):
    """A run whose tables are not visible to readers until ``finish`` publishes them atomically.

    It writes to its own directory, so it is isolated from other runs, complete or not, and can
    still be resumed after them.
    """

    def path(self, table: str) -> str:
        return f"{get_run_path(self.target, self._folder)}/{table}"

    def finish(self, *tables: str) -> Snapshot:
        """Publish ``tables``, replacing their current versions. All must already be written."""
        if missing := [
            name for name in tables if not Table(self.spark, self.path(name)).exists()
        ]:
            raise FileNotFoundError(
                f"run {self._name} has not stored {', '.join(missing)}"
            )
        return Snapshot.open(self.spark, self.target).advance(
            self._folder, tables, self._namespace
        )

    @property
    def _folder(self) -> str:
        return _digest(self._source)[:32]

    def _name_at_once(self, table: str) -> None:
        return None


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()
