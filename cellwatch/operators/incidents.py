"""Group alerts into incidents, since one event raises the scores of all series in its cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.layout import CELL_KEY, PANEL_PAIRS, DimensionPair
from cellwatch.operators.components import connected_components
from cellwatch.operators.joins import salted_left_join
from cellwatch.operators.pairs import explode_pairs
from cellwatch.runtime import stage


def group_incidents(
    flagged: DataFrame, pairs: Sequence[DimensionPair] = PANEL_PAIRS
) -> DataFrame:
    """Label each flagged series and day with its incident's ID, dates, and row and series counts.

    Two alerts are linked if they share a cell with no null values and are at most one day apart. An
    incident is a connected component of linked alerts. Its ID is a hash of its first alert, so it
    is deterministic across runs.
    """
    alerts = stage(
        flagged.selectExpr("series", "day", "monotonically_increasing_id() AS node")
    )
    labelled_alerts = stage(
        alerts.join(
            connected_components(_build_alert_edges(alerts, pairs)), "node", "left"
        ).selectExpr("series", "day", "coalesce(component, node) AS component")
    )
    series_stats = labelled_alerts.groupBy("component", "series").agg(
        F.expr("min(day) AS first_day"),
        F.expr("max(day) AS last_day"),
        F.expr("count(*) AS n"),
    )
    incidents = series_stats.groupBy("component").agg(
        F.expr("sha2(to_json(min(struct(first_day, series))), 256) AS incident_id"),
        F.expr("min(first_day) AS incident_start"),
        F.expr("max(last_day) AS incident_end"),
        F.expr("sum(n) AS incident_rows"),
        F.expr("count(*) AS incident_series"),
    )
    return salted_left_join(labelled_alerts, incidents, "component").drop("component")


def _build_alert_edges(alerts: DataFrame, pairs: Sequence[DimensionPair]) -> DataFrame:
    """Build edges that connect exactly the linked alerts. The edge count is linear in the alerts.

    Alerts are bucketed by cell and sliding two-day window (the ``meeting`` key). All alerts in a
    bucket are linked to one another, so one edge from each to the bucket's lowest node is enough.
    """
    bucketed_alerts = (
        explode_pairs(alerts.select("node", "day", "series.*"), pairs, "node", "day")
        .dropna(subset=list(CELL_KEY))
        .selectExpr("*", "explode(array(day, day + 1)) AS until")
        .selectExpr("node", f"to_json(struct({', '.join(CELL_KEY)}, until)) AS meeting")
    )
    representatives = bucketed_alerts.groupBy("meeting").agg(
        F.min("node").alias("neighbour")
    )
    return salted_left_join(bucketed_alerts, representatives, "meeting").drop("meeting")
