"""Extraction and normalization of categorical values from free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_key(value: Column | str) -> Column:
    """Normalize a categorical value by trimming trailing spaces and converting to upper case."""
    return F.upper(F.rtrim(value))


def bank_code(iban: Column | str, with_branch: bool = False) -> Column:
    """Extract the 5-character bank code from a French IBAN, or 10 characters with the branch."""
    return F.substring(iban, 5, 10 if with_branch else 5)


def postcode(text: Column | str) -> Column:
    """Normalize a postcode to exactly five characters, left-padding with zeros."""
    return F.lpad(F.trim(text), 5, "0")


def department(text: Column | str) -> Column:
    """Extract the department code (the first two characters) from a French postcode."""
    return F.substring(postcode(text), 1, 2)


def email_domain(email: Column | str) -> Column:
    """Extract the upper-cased domain (second non-empty ``@``-separated token), or null if none."""
    return F.upper(F.get(F.array_remove(F.split(email, "@"), ""), 1))
