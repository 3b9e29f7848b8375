"""Date conversion and parsing for timestamp and string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_FIRST_PATTERN = r"\A(\d{2})/(\d{2})/(\d{4})\z"
_YEAR_FIRST_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def to_day(value: Column | str, fmt: str | None = None) -> Column:
    """Convert a timestamp, or a string in the format ``fmt``, to a date."""
    return F.to_date(value, fmt)


def parse_day(text: Column | str) -> Column:
    """Strictly parse ``dd/MM/yyyy`` or ``yyyy-MM-dd``, ignoring leading and trailing spaces.

    Other formats and invalid dates return null, regardless of the session's time parser policy.
    """
    iso_date = F.regexp_replace(F.trim(text), _DAY_FIRST_PATTERN, "$3-$2-$1")
    return F.regexp_extract(iso_date, _YEAR_FIRST_PATTERN, 0).try_cast("date")
