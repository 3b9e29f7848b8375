"""Helpers for starting streaming queries and reading directories or tables as streams."""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cellwatch.files import Folder
from cellwatch.runtime import new_shared_path, scratch, session_setting, stage
from cellwatch.sources.batches import Batch
from cellwatch.sources.schemas import check_schema
from cellwatch.sources.tables import Table

# Readers of a streaming table must finish within this many micro-batches, before their version
# is deleted.
_RETAINED_VERSIONS = 10


def read_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``source_dir``, using the given schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.load(source_dir, "parquet", schema, **options)


def replay_as_stream(
    spark: SparkSession, path: str, schema: StructType, batches: int = 3
) -> DataFrame:
    """Replay a static Parquet table as about ``batches`` micro-batches, for a backfill.

    A table with enough files is streamed in place. Otherwise it is first split, in row order, into
    smaller files in the shared directory.
    """
    df = check_schema(spark.read.parquet(path), schema)
    if len(df.inputFiles()) < max(batches, 2):
        path = new_shared_path(spark, "replay")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            path
        )
        df = spark.read.schema(schema).parquet(path)
    return read_stream(
        spark, path, schema, max(1, round(len(df.inputFiles()) / batches))
    )


def open_streaming_table(
    spark: SparkSession,
    target: str,
    name: str,
    description: str,
    partition_by: str | None = None,
) -> Table:
    """Open a sink table with limited version retention, since streams write frequently.

    The stream cleans up the directories that its own writes have superseded.
    """
    path = f"{target}/{name}"
    return Table(
        spark,
        path,
        description,
        partition_by=partition_by,
        keep_versions=_RETAINED_VERSIONS,
    )


def start(
    stream: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, Batch], None],
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that maintains ``table`` by calling ``process_batch`` on each micro-batch.

    The callback receives only new or changed rows. With a trigger ``interval`` such as
    ``"10 minutes"`` the query keeps running. Without one it processes the available data and stops.
    ``state_partitions`` sets the number of state store partitions on the first run; each partition
    costs one commit per micro-batch, even if it is empty.
    """
    checkpoint_dir = f"{table.path}/_checkpoint"

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            Folder(table.spark, checkpoint_dir).read_text("metadata")
        )["id"]
        with scratch():
            # Even a replayed batch that every table skips must be read, to advance the state store.
            process_batch(stage(batch_df), Batch("stream", batch_id, stream_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
    )
    if state_partitions is None:
        return writer.start()
    with session_setting(
        stream.sparkSession, "spark.sql.shuffle.partitions", state_partitions
    ):
        return writer.start()
