"""Sample documents for the corpus tests. All texts, insults and addresses are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.runtime import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

_SYLLABLES = "ba ce di fo gu ha ji ko lu me na po ri su té vö".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int) -> str:
    """Generate seeded text of random pseudo-words, with punctuation and line breaks."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 20 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return ``text`` with up to ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = words_of(text)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One two\tTHREE",
    "no\u00a0break\u2003here \x1c\x85 nul\x00byte",
    "İstanbul ΣΊΣΥΦΟΣ straße e\u0301 J\u030c 漢字 😀😀",
    "line\r\nline\r\nline\n\n \nline\n",
    "#tag *bold* $5 100% a&b a|b <i> " * 6,
    "again " * 40,
    "x" * 5000 + " " + "x" * 4999 + "y",
    generate_text("plain", 120),
    generate_text("very long", 250_000),
)


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case texts, nulls in every column, a duplicate row and an id with two texts."""
    rows = [
        (doc_id, text, "en", f"src{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_row = (100, generate_text("twice", 60), "de", "src1", 0)
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (101, generate_text("first", 50), None, None, None),
        (101, generate_text("second", 70), "de", "", -1),
        (None, generate_text("unnamed", 40), "en", "src0", 0),
        (None, None, None, None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA)


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(
        spark, [(doc_id, text, "en", "src", 0) for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names need quoting or may collide with an operator's internal columns.

    Pass any operator-specific column names as ``names``.
    """
    extra_columns = (
        "row",
        "key",
        "count",
        "size",
        "serial",
        "row_key",
        "left_salt",
        "a.b c",
        *names,
    )
    return df.withColumns({name: F.lit(["mine"]) for name in extra_columns})


def run_corpus_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the sample ``documents`` and ``benchmark`` tables."""
    conn = duckdb.connect()
    for table in ("documents", "benchmark"):
        conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return conn.sql(query).to_arrow_table()
