"""Shared Spark helpers for the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwatch.operators.joins import (
    adaptive_left_join,
    estimate_lookup_bytes,
    get_broadcast_limit,
)

_SLICE_BYTES = 2**21
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 1 MB, unless a limit is already configured.

    Short rows rarely reach Spark's 64 MB default, but text rows always do, and each task holds
    several off-heap copies of a batch. Small buffers are also reused rather than reallocated.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "1m")


def iter_text_slices(*columns: pa.Array) -> Iterator[slice]:
    """Split a batch into row slices of up to about 2 MB of text to bound memory usage."""
    row_bytes = sum(
        pc.binary_length(texts).to_numpy().astype(np.int64) for texts in columns
    )
    slice_ids = np.cumsum(row_bytes) // _SLICE_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(slice_ids)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to sanitized text as an Arrow UDF. It must return one result per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    use_small_batches(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer doesn't inline it into downstream filters.
    return F.arrow_udf(apply, return_type).asNondeterministic()(sanitize_text(text))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing existing columns with the same name."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema.fields[-1].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def skew_safe_lookup(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join the numeric columns of ``lookup_df`` on ``key``, tolerating skewed join keys.

    ``lookup_df`` must be unique on its string column ``key``.
    """
    value_cols = lookup_df.drop("key").columns
    temp_col = temp_column_name()
    keyed_df = df.withColumn(temp_col, key).drop(*value_cols)
    packed_df = keyed_df.select(
        F.struct("*").alias("row"), F.col(temp_col).alias("key")
    )
    return (
        adaptive_left_join(packed_df, lookup_df, "key")
        .select("row.*", *value_cols)
        .drop(temp_col)
    )


def row_key(docs: DataFrame, *columns: str) -> Column:
    """Build a non-null join key from ``doc_id`` and a hash of ``columns``."""
    parts = [
        part
        for name in columns
        for part in (F.col(name).cast("string"), F.isnull(name))
    ]
    # Match the stored key's exact type so that joins need no cast and can reuse a shuffle.
    stored_type = f"struct<doc_id: {get_doc_id_type(docs)}, content: long>"
    return F.struct("doc_id", F.xxhash64(*parts)).cast(stored_type).alias("row_key")


def get_doc_id_type(docs: DataFrame) -> str:
    return docs.select("doc_id").schema[0].dataType.simpleString()


def to_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id``, dropping null and conflicting labels."""
    return (
        labels.select("doc_id", (F.col(column).cast("int") != 0).alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .drop("highest")
    )


def prefilter_labelled_docs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter to labelled documents to avoid processing unlabelled text.

    If the labels are too large to broadcast, return all documents to avoid a shuffle.
    """
    ((size_bytes,),) = labels.select(
        estimate_lookup_bytes(["string(doc_id)"], 0)
    ).collect()
    if size_bytes > get_broadcast_limit(docs.sparkSession):
        return docs
    return docs.join(F.broadcast(labels.select("doc_id")), "doc_id", "semi")


def add_running_total(
    df: DataFrame,
    value: str,
    groups: Sequence[str],
    bucket: str,
    order: Sequence[str],
    name: str,
) -> DataFrame:
    """Add column ``name`` with each group's running total of ``value``, excluding the current row.

    Rows are ordered by ``bucket``, then ``order``. Each bucket is summed separately and offset by
    the totals of the preceding buckets, so this scales to groups of any size.
    """
    keys = [*groups, bucket]
    window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offset = F.sum("total").over(window.partitionBy(*groups).orderBy(bucket)) - F.col(
        "total"
    )
    local_sum = F.sum(value).over(window.partitionBy(*keys).orderBy(*order)) - F.col(
        value
    )
    offsets_df = (
        df.groupBy(*keys)
        .agg(F.sum(value).alias("total"))
        .select(*keys, offset.alias(name))
    )
    return df.join(offsets_df, keys).withColumn(name, F.col(name) + local_sum)


def temp_column_name() -> str:
    return f"column_{uuid.uuid4().hex}"
