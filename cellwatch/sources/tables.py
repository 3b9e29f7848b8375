"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a directory before rewriting it, so a failure in between loses the
table, and a table cannot be overwritten by a query that reads from it. Here each write goes to a
new directory and is committed by a small numbered manifest listing the table's directories.
Readers see the previous version until that manifest exists. No file is ever overwritten.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from cellwatch.files import Folder, RecordLog
from cellwatch.operators.keys import null_safe_join_condition
from cellwatch.operators.uniqueness import (
    may_have_duplicates,
    offending_keys,
    find_candidate_duplicate_keys,
)
from cellwatch.runtime import limit_codegen_method_size, stage
from cellwatch.sources.batches import Batch, AppliedBatchLog
from cellwatch.sources.catalog import publish_view

log = logging.getLogger(__name__)

# A partition column value, cast to string.
Partition = str | None

# A merge compacts any directory whose fraction of live partitions falls below this threshold.
_MIN_LIVE_FRACTION = 0.25
_SOURCE_FOLDER_EXPR = (
    "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
)


class DuplicateKeyError(ValueError):
    """Raised when a write is aborted for duplicate keys. ``keys`` holds the ``offending_keys``."""

    def __init__(self, message: str, keys: DataFrame) -> None:
        super().__init__(message)
        self.keys = keys


class _WriteResult(NamedTuple):
    """A newly written data directory and the metrics observed during the write."""

    folder: str
    rows: DataFrame
    n_rows: int
    partitions: list[Partition] | None


@dataclass
class _TableVersion:
    """The manifest of one table version.

    ``folders`` maps each data directory to its live partitions, or to None if unpartitioned. For
    each directory, ``outdated`` counts its superseded partitions and ``sizes`` its total rows.
    """

    number: int = 0
    description: str = ""
    name: str | None = None
    schema: dict = field(default_factory=dict)
    partition_by: str | None = None
    folder_by: str | None = None
    folders: dict[str, list[Partition] | None] = field(default_factory=dict)
    outdated: dict[str, int] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)
    rejects: str | None = None
    batches: dict = field(default_factory=dict)

    def holds(self, batch: Batch | None, in_order: bool = False) -> bool:
        return batch is not None and AppliedBatchLog(self.batches).holds(
            batch, in_order
        )

    def scan(
        self, partitions: Collection[Partition] | None = None
    ) -> tuple[list[str], str]:
        """Return the directories and SQL predicate for reading ``partitions`` (default: all)."""
        folders = [
            folder
            for folder, live in self.folders.items()
            if partitions is None
            or live is None
            or not set(live).isdisjoint(partitions)
        ]
        if not folders:
            return list(self.folders)[:1], "false"
        cases = " ".join(
            f"WHEN '{folder}' THEN {self._among(self.folders[folder])}"
            for folder in folders
            if folder in self.outdated
        )
        is_live = (
            f"CASE {_SOURCE_FOLDER_EXPR} {cases} ELSE true END" if cases else "true"
        )
        return folders, f"({self._among(partitions)}) AND {is_live}"

    def without(self, partitions: Collection[Partition]) -> _TableVersion:
        """Return a copy of this version with ``partitions`` removed from every directory."""
        folders = {}
        outdated = {}
        removed = set(partitions)
        for folder, live in self.folders.items():
            if remaining := [value for value in live if value not in removed]:
                folders[folder] = remaining
                if (
                    n_outdated := self.outdated.get(folder, 0)
                    + len(live)
                    - len(remaining)
                ):
                    outdated[folder] = n_outdated
        return replace(self, folders=folders, outdated=outdated)

    def plus(self, result: _WriteResult) -> _TableVersion:
        folders = {**self.folders, result.folder: result.partitions}
        sizes = {name: self.sizes.get(name, 0) for name in folders}
        sizes[result.folder] = result.n_rows
        return replace(
            self, folders=folders, sizes=sizes, schema=result.rows.schema.jsonValue()
        )

    def stragglers(self) -> set[Partition]:
        """Return the partitions to compact: those still live in mostly superseded directories."""
        return {
            value
            for folder, n_outdated in self.outdated.items()
            if len(self.folders[folder])
            < _MIN_LIVE_FRACTION * (len(self.folders[folder]) + n_outdated)
            for value in self.folders[folder]
        }

    def _among(self, partitions: Collection[Partition] | None) -> str:
        if partitions is None or self.partition_by is None:
            return "true"
        column = self.partition_by
        dtype = StructType.fromJson(self.schema)[column].dataType.simpleString()
        values = sorted(
            f"CAST('{value}' AS {dtype})" for value in partitions if value is not None
        )
        predicate = f"{column} IN ({', '.join(values)})" if values else "false"
        return f"{predicate} OR {column} IS NULL" if None in partitions else predicate


@dataclass
class Table:
    """A versioned table at ``path``. Reads need only the path; the other fields configure writes.

    ``key`` columns are checked for uniqueness before each commit. ``schema`` enforces column names,
    order and types, matching columns by name. ``partition_by`` is a low-cardinality date or integer
    column, such as the day, whose partitions can be overwritten individually. Rows are sorted by
    it, followed by the ``then_by`` columns. Alternatively, ``folder_by`` applies Hive-style
    partitioning on the last column, so filters and joins can prune directories; such tables support
    only full overwrites. ``wide`` selects the fastest encoding for writing many double columns.

    ``name`` publishes the table as a catalog view with a comment, refreshed on every commit by any
    writer. With ``keep_versions``, a directory written by this instance is deleted once it has been
    unreferenced for that many versions; other directories are never deleted.
    """

    spark: SparkSession
    path: str
    description: str = ""
    key: Sequence[str] = ()
    schema: StructType | None = None
    partition_by: str | None = None
    name: str | None = None
    keep_versions: int | None = None
    folder_by: str | None = None
    then_by: Sequence[str] = ()
    wide: bool = False
    _last_used: dict[str, int] = field(default_factory=dict, init=False, repr=False)

    def exists(self) -> bool:
        return (
            Folder(self.spark, self.path).exists() and self._versions.last_number() > 0
        )

    def holds(self, batch: Batch) -> bool:
        """Return whether ``batch`` has already been applied."""
        return self._current().holds(batch)

    def describe(self) -> str:
        """Return the table's stored description."""
        return self._current().description

    def sizes(self) -> list[int]:
        """Return the row count of each data directory, oldest first, from metadata only."""
        return list(self._current().sizes.values())

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current version in a single scan, optionally restricted to ``partitions``.

        Later commits do not affect the returned DataFrame.
        """
        return self._read(self._stored(), partitions)

    def read_rejects(self) -> DataFrame:
        """Read the rejected rows that ``materialize`` stored with the current data."""
        version = self._stored()
        if version.rejects is None:
            return self._read(version).where("false")
        return self._read(replace(version, folders={version.rejects: None}))

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories, safe to delete once no job reads or writes the table."""
        version = self._stored()
        unused = set(Folder(self.spark, self.path).names()) - {
            *version.folders,
            version.rejects,
        }
        return sorted(
            f"{self.path}/{name}" for name in unused if name.startswith("data-")
        )

    def register(self, name: str) -> None:
        """Register an existing table in the catalog as ``name``."""
        self.name = name
        self._commit(self._stored(), None)

    def query(self) -> str:
        """Return SQL that reads the current version from any session."""
        return self._query(self._stored())

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        return self.materialize(lambda: rows, None)

    def materialize(
        self,
        build: Callable[[], DataFrame],
        batch: Batch | None,
        rejects: DataFrame | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``build()`` unless ``batch`` was already applied, then read it.

        This lets a restarted job skip completed stages. ``rejects`` are rows with the same columns
        to store alongside the table. Both are committed atomically.
        """
        version = self._current()
        if version.holds(batch, in_order=True):
            self._catch_up(version)
            return self._read(version)
        result = self._write(build())
        self._check_unique(result)
        rejects_result = (
            None
            if rejects is None
            else self._write(_conform_to_schema(rejects, result.rows.schema))
        )
        batches = AppliedBatchLog(version.batches).of_source(batch)
        empty_version = replace(version, folders={}, outdated={}, batches=batches)
        new_version = replace(
            empty_version.plus(result), rejects=rejects_result and rejects_result.folder
        )
        return self._read(self._commit(new_version, batch, result.folder))

    def append(self, rows: DataFrame, batch: Batch) -> None:
        """Append ``rows``, creating the table if needed. Batches may arrive in any order.

        Existing rows are neither rewritten nor compared with each other. If ``key`` includes
        ``partition_by``, the uniqueness check scans only the keys in the affected partitions.
        """
        version = self._current()
        if version.holds(batch):
            return self._catch_up(version)
        result = self._write(self._like_stored(rows, version))
        candidates_df = None
        if self.key and version.number:
            affected_partitions = (
                result.partitions if self.partition_by in self.key else None
            )
            row_counts = sum(version.sizes.values()), result.n_rows
            candidates_df = find_candidate_duplicate_keys(
                self._read(version, affected_partitions),
                result.rows,
                self.key,
                *row_counts,
            )
        self._check_unique(result, candidates_df)
        self._commit(version.plus(result), batch, result.folder)

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch,
        partitions: Collection[Partition] | None = None,
        in_order: bool = False,
    ) -> None:
        """Overwrite the partitions affected by ``rows`` with ``combine(existing_df, rows)``.

        ``existing_df`` holds the current rows of those partitions. Other partitions are neither
        read nor rewritten, except to compact a mostly superseded directory. Pass ``partitions`` if
        they are known, or if existing rows move out of partitions that are absent from ``rows``. A
        table without ``partition_by`` is treated as one partition. If the result depends on batch
        order, set ``in_order`` to reject a batch that arrives after a higher-numbered one.
        """
        version = self._current()
        if version.holds(batch, in_order):
            return self._catch_up(version)
        if self.partition_by and partitions is None:
            partitions = self.partitions_of(rows)
        existing_df = (
            self._read(version, partitions) if version.number else rows.where("false")
        )
        merged_df = self._like_stored(combine(existing_df, rows), version)
        if self.partition_by:
            if partitions_to_compact := version.without(partitions).stragglers():
                merged_df = merged_df.union(self._read(version, partitions_to_compact))
            rewritten_partitions = [*partitions, *partitions_to_compact]
            base_version = version.without(rewritten_partitions)
        else:
            rewritten_partitions = None
            base_version = replace(version, folders={})
        result = self._write(merged_df)._replace(partitions=rewritten_partitions)
        self._check_unique(result)
        self._commit(base_version.plus(result), batch, result.folder)

    def upsert(self, rows: DataFrame, on: Sequence[str], batch: Batch) -> None:
        """Insert ``rows``, replacing existing rows that match on the join keys ``on``.

        Out-of-order batches are rejected because they would overwrite newer rows.
        """

        def apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            condition = null_safe_join_condition("stored", "new", on)
            return (
                existing_df.alias("stored")
                .join(updates_df.alias("new"), condition, "anti")
                .unionByName(updates_df)
            )

        self.merge(rows, apply_updates, batch, in_order=True)

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct values of the partition column in ``rows``."""
        values_df = rows.select(self.partition_by).distinct()
        return [
            row[0]
            for row in values_df.selectExpr(f"string({self.partition_by})").collect()
        ]

    @cached_property
    def _versions(self) -> RecordLog:
        return RecordLog(self.spark, f"{self.path}/_versions")

    def _current(self) -> _TableVersion:
        latest = self._versions.last_number()
        return (
            _TableVersion(**self._versions.read(latest)) if latest else _TableVersion()
        )

    def _stored(self) -> _TableVersion:
        if not (version := self._current()).number:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        return version

    def _read(
        self, version: _TableVersion, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        folders, condition = version.scan(partitions)
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).where(
            condition
        )

    def _like_stored(self, rows: DataFrame, version: _TableVersion) -> DataFrame:
        if not version.number:
            return rows
        if version.folder_by or self.folder_by:
            raise ValueError(f"{self.path} can only be replaced whole")
        if version.partition_by != self.partition_by:
            raise ValueError(f"{self.path} is partitioned by {version.partition_by}")
        return _conform_to_schema(rows, StructType.fromJson(version.schema))

    def _write(self, rows: DataFrame) -> _WriteResult:
        if self.schema is not None:
            rows = _conform_to_schema(rows, self.schema)
        observation = Observation()
        metric_exprs = ["count(*) AS n_rows"]
        if partition_col := self.partition_by:
            # Clustering by partition value lets readers skip data using Parquet statistics.
            rows = rows.sortWithinPartitions(partition_col, *self.then_by)
            metric_exprs.append(
                f"CAST(collect_set(struct({partition_col})).{partition_col} AS array<string>) AS partitions"
            )
        folder = f"data-{uuid.uuid4().hex}"
        path = f"{self.path}/{folder}"
        observed_df = rows.observe(observation, *map(F.expr, metric_exprs))
        options = _wide_table_parquet_options(rows.schema) if self.wide else {}
        with limit_codegen_method_size(rows.sparkSession):
            observed_df.write.options(**options).parquet(
                path, partitionBy=self.folder_by
            )
        metrics = observation.get
        if self.folder_by and not metrics["n_rows"]:
            # Other readers need at least one file to infer the schema.
            rows.limit(0).write.parquet(path, mode="append")
        written_df = self.spark.read.schema(rows.schema).parquet(path)
        return _WriteResult(
            folder, written_df, metrics["n_rows"], metrics.get("partitions")
        )

    def _check_unique(
        self, result: _WriteResult, candidates_df: DataFrame | None = None
    ) -> None:
        if not self.key or (
            candidates_df is None and not may_have_duplicates(result.rows, self.key)
        ):
            return
        if n := (
            duplicates_df := offending_keys(result.rows, self.key, candidates_df)
        ).count():
            message = (
                f"{self.path} must be unique on {', '.join(self.key)}: {n} keys repeat"
            )
            error = DuplicateKeyError(message, stage(duplicates_df))
            Folder(self.spark, f"{self.path}/{result.folder}").delete()
            raise error

    def _commit(
        self, pending: _TableVersion, batch: Batch | None, folder: str | None = None
    ) -> _TableVersion:
        if folder:
            pending = replace(
                pending, partition_by=self.partition_by, folder_by=self.folder_by
            )
        version = replace(
            pending,
            number=pending.number + 1,
            description=self.description or pending.description,
            name=self.name or pending.name,
            batches=AppliedBatchLog(pending.batches).with_batch(batch),
        )
        self._versions.add(version.number, asdict(version))
        log.info("stored version %d of %s", version.number, self.path)
        self._publish(version)
        if folder and self.keep_versions:
            self._reclaim(version, folder)
        return version

    def _catch_up(self, version: _TableVersion) -> None:
        """Sync the catalog view, in case an earlier run had no name or failed before publishing."""
        if self.name in (None, version.name):
            self._publish(version)
        else:
            self._commit(version, None)

    def _publish(self, version: _TableVersion) -> None:
        if version.name:
            publish_view(
                self.spark, version.name, self._query(version), version.description
            )

    def _query(self, version: _TableVersion) -> str:
        folders, condition = version.scan()
        folder_glob = folders[0] if len(folders) == 1 else f"{{{','.join(folders)}}}"
        location = f"{Folder(self.spark, self.path).uri}/{folder_glob}"
        return f"SELECT * FROM parquet.`{location}` WHERE {condition}"

    def _reclaim(self, version: _TableVersion, new_folder: str) -> None:
        for folder in (new_folder, *self._last_used):
            if folder in version.folders:
                self._last_used[folder] = version.number
            elif version.number - self._last_used[folder] >= self.keep_versions:
                Folder(self.spark, f"{self.path}/{folder}").delete()
                del self._last_used[folder]


def _wide_table_parquet_options(schema: StructType) -> dict[str, str]:
    """Return Parquet options that use compression instead of dictionary encoding for doubles.

    Writing a row does a lookup in every column's dictionary, and a wide table's dictionaries do
    not all fit in the CPU cache, whereas compression processes one column page at a time.
    Page-skipping statistics are also disabled for doubles; key and date columns keep them.
    """
    double_cols = [column.name for column in schema if column.dataType == DoubleType()]
    return {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": "1",
        "parquet.size.statistics.enabled": "false",
        **{f"parquet.enable.dictionary#{name}": "false" for name in double_cols},
        **{
            f"parquet.column.statistics.enabled#{name}": "false" for name in double_cols
        },
    }


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    # Select first to fail on missing columns, which ``to`` alone would fill with nulls.
    return rows.selectExpr(*schema.names).to(schema)
