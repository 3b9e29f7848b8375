"""CSV exports that round-trip losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellwatch.files import replacing_folder
from cellwatch.runtime import limit_codegen_method_size

# UTF-8 with a header row. Null is written as an empty field, and an empty string as ``""``.
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str, sep: str = ";") -> DataFrame:
    """Write ``df`` to ``path`` as a plain directory of CSV files and read it back.

    The export replaces any previous one, and partial output is never visible.
    """
    with replacing_folder(df.sparkSession, path) as tmp_path, limit_codegen_method_size(
        df.sparkSession
    ):
        df.write.csv(tmp_path, sep=sep, **_LOSSLESS_CSV_OPTIONS)
    return read_csv(df.sparkSession, path, df.schema, sep)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, sep: str = ";"
) -> DataFrame:
    """Read a CSV export with the given schema."""
    # The reader also parses strings equal to ``nullValue`` as null, so use one that cannot occur.
    options = {
        **_LOSSLESS_CSV_OPTIONS,
        "sep": sep,
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.load(path, "csv", schema, **options)
