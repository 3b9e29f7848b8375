"""Utilities for small files on any file system that Spark is configured to access."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_OUTPUT_MARKER = "_CELLWATCH"


class Folder:
    """A folder accessed through Hadoop's file system API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.isDirectory(self._path)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, src: str, dst: str) -> None:
        if self.has(dst) or not self._fs.rename(self._child(src), self._child(dst)):
            raise FileExistsError(f"{self._child(dst)} was created by another writer")

    def delete(self) -> None:
        self._fs.delete(self._path, True)

    def _child(self, name: str) -> JavaObject:
        return self._path_class(self._path, name)


class RecordLog:
    """An append-only log of JSON records, numbered consecutively from 1.

    If two writers add the same record number, the second one fails.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def last_number(self) -> int:
        """Return the latest record number, or 0 if the log is empty.

        Uses a galloping search to avoid listing the folder.
        """
        last, step = 0, 1
        while step:
            if self._folder.has(f"{last + step}.json"):
                last, step = last + step, step * 2
            else:
                step //= 2
        return last

    def read(self, number: int) -> dict:
        if not self._folder.has(f"{number}.json"):
            raise FileNotFoundError(f"{self._folder.uri} has no record {number}")
        return json.loads(self._folder.read_text(f"{number}.json"))

    def pattern(self, *numbers: int) -> str:
        """Return a glob pattern for reading the given records in Spark, skipping missing ones."""
        return f"{self._folder.uri}/{{{','.join(map(str, numbers))}}}.json"

    def add(self, number: int, record: dict) -> None:
        self._folder.publish_text(f"{number}.json", json.dumps(record))


@contextmanager
def replacing_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` if the block succeeds.

    Previous output is renamed to ``<name>.superseded-<id>`` rather than deleted. Raises
    ``FileExistsError`` if ``path`` is non-empty and is not a previous output.
    """
    parent_path, _, name = Folder(spark, path).uri.rpartition("/")
    parent = Folder(spark, f"{parent_path}/")
    target = Folder(spark, path)
    write_id = uuid.uuid4().hex
    if (
        parent.has(name)
        and (existing_files := target.names())
        and _OUTPUT_MARKER not in existing_files
    ):
        raise FileExistsError(f"{path} holds files that are not an earlier output")
    staging_name = f"{name}.draft-{write_id}"
    yield f"{parent_path}/{staging_name}"
    Folder(spark, f"{parent_path}/{staging_name}").publish_text(_OUTPUT_MARKER, "")
    if parent.has(name):
        parent.rename(name, f"{name}.superseded-{write_id}")
        log.info("the earlier %s is now %s.superseded-%s", path, name, write_id)
    parent.rename(staging_name, name)
