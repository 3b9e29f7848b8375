"""Numeric expressions with explicit handling of nulls, zeros and non-finite values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(column: str) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return F.expr(f"IF(abs({column}) < double('infinity'), {column}, NULL)")


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def negative_part(column: str) -> Column:
    """Return the value if negative, else 0. Nulls are preserved, so averages exclude them."""
    return F.expr(f"IF({column} >= 0, 0, {column})")


def positive_part(column: str) -> Column:
    """Return the value if positive, else 0. Nulls become 0, so averages include them."""
    return F.expr(f"IF({column} > 0, {column}, 0)")


def channel_mean(channels: Sequence[str], n_active: str) -> Column:
    """Sum the channels, treating nulls as 0, and divide by the number of active channels."""
    total = " + ".join(f"coalesce({channel}, 0D)" for channel in channels)
    return safe_ratio(total or "0", n_active)


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns. Unlike plain ``xxhash64``, null positions affect it."""
    return F.expr(
        f"xxhash64({', '.join(f'isnull({column}), {column}' for column in columns)})"
    )
