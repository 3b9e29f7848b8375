"""Catalog views that expose stored tables to SQL readers."""

from __future__ import annotations

from pyspark.sql import SparkSession


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_view(spark: SparkSession, name: str, query: str, description: str) -> None:
    """Create or update the view ``name`` over ``query``, with ``description`` as its comment."""
    if not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE VIEW {name} COMMENT {sql_string_literal(description)} AS {query}"
        )
        return
    # Alter the view in place, since replacing it would briefly remove it from the catalog.
    spark.sql(f"ALTER VIEW {name} AS {query}")
    spark.sql(
        f"ALTER VIEW {name} SET TBLPROPERTIES ('comment' = {sql_string_literal(description)})"
    )
