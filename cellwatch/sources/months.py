"""Monthly partitioning of daily tables, so that readers can prune the months they do not need."""

from __future__ import annotations

import datetime as dt
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.runtime import session_setting

# The partition column. It is not named "month" because that could collide with a dimension.
MONTH_COLUMN = "day_month"

_MAX_OPEN_MONTH_WRITERS = 4


def with_month(df: DataFrame) -> DataFrame:
    """Add ``MONTH_COLUMN``: ``day`` truncated to the month, or null if ``day`` is null."""
    return df.withColumn(MONTH_COLUMN, F.trunc("day", "month"))


def concurrent_month_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent writers, so tasks write rows directly to each month's file.

    Otherwise Spark first sorts each task's rows by month, which for wide rows uses most of the
    task's memory and spills. A task that exceeds the writer limit still sorts its remaining rows.
    """
    return session_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_MONTH_WRITERS
    )


def filter_date_range(
    df: DataFrame,
    start: dt.date | Column | None = None,
    end: dt.date | Column | None = None,
) -> DataFrame:
    """Return rows from ``start`` to ``end``, inclusive. Setting either bound excludes null days."""
    if start is not None:
        df = df.where((F.col("day") >= start) & (F.last_day(MONTH_COLUMN) >= start))
    if end is not None:
        df = df.where((F.col("day") <= end) & (F.col(MONTH_COLUMN) <= end))
    return df.drop(MONTH_COLUMN)


def on_days(df: DataFrame, days_df: DataFrame) -> DataFrame:
    """Return the rows whose ``day`` appears in ``days_df``, which can be any query.

    With dynamic partition pruning, Spark evaluates the days first and scans only their months.
    """
    # One row per calendar day. Dynamic partition pruning requires a filter on this join side.
    distinct_days_df = with_month(days_df.groupBy("day").count().where("count > 0"))
    matched_df = df.join(F.broadcast(distinct_days_df), [MONTH_COLUMN, "day"], "semi")
    return matched_df.select(*df.drop(MONTH_COLUMN).columns)
