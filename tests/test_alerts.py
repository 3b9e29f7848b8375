from __future__ import annotations

import random
import statistics
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cellwatch.layout import PANEL_PAIRS, SERIES_KEY
from cellwatch.operators import alerts, ranking
from cellwatch.operators.components import connected_components
from cellwatch.operators.incidents import group_incidents
from cellwatch.operators.keys import pack_series, unpack_series
from cellwatch.queries.alerts import group_anomaly_incidents
from cellwatch.runtime import session_setting
from tests.support import make_daily_panel, day, get_physical_plan, values


@pytest.fixture
def many_ranges(spark):
    with (
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        session_setting(spark, "spark.sql.shuffle.partitions", 9),
    ):
        yield spark


def test_ranks_span_range_partitions_and_restart_per_group(many_ranges):
    df = many_ranges.range(900).selectExpr("id", "nullif(least(id % 6, 2), 0) AS g")
    ranked = ranking.rank_rows(df, [F.desc("id")], ["g"])
    mismatch_flags = ranked.selectExpr(
        "row_rank <> row_number() OVER (PARTITION BY g ORDER BY id DESC) - 1 "
        "OR n_ranked <> count(*) OVER (PARTITION BY g)"
    )
    assert [row[0] for row in mismatch_flags.collect()] == [False] * 900


def test_medians_are_exact_with_many_ties(many_ranges):
    rng = random.Random(1)
    sizes = (1, 2, 301, 400)
    groups = {
        size: [rng.choice([0.0, rng.random()]) for _ in range(size)] for size in sizes
    }
    rows = [
        (size, n, v) for size, members in groups.items() for n, v in enumerate(members)
    ]
    df = many_ranges.createDataFrame(rows, "g int, n int, v double")
    medians = ranking.exact_medians(df, "v", ["n"], ["g"])
    assert values(medians, "median_v", order="g") == list(
        map(statistics.median, groups.values())
    )


@pytest.mark.parametrize(
    ("scores", "flagged"),
    [
        (range(200), [198, 199]),
        (range(199), [198]),
        (range(99), []),
        ([0] * 150 + [1] * 50, []),
    ],
)
def test_only_scores_above_exact_percentile_are_flagged(many_ranges, scores, flagged):
    flags = alerts.flag_scores(make_daily_panel(many_ranges, "mse_auto", {"a": scores}))
    assert values(flags.where("is_flagged"), "mse_auto") == flagged


def test_episodes_end_at_unflagged_day_and_use_earliest_tied_peak(spark):
    flagged = make_daily_panel(
        spark, "mse_auto", {None: [1, 3, 3 + 1e-12, None, 2]}
    ).dropna()
    actual = values(
        alerts.merge_alert_episodes(flagged),
        "end_day",
        "n_days",
        "peak_day",
        order="start_day",
    )
    assert actual == [(day(2), 3, day(1)), (day(4), 1, day(4))]


def group_by_label(member_labels):
    groups = {}
    for member, label in member_labels:
        groups.setdefault(label, set()).add(member)
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize("edges_per_task", [100, 10_000])
def test_connected_components_of_chain_star_and_self_loop(spark, edges_per_task):
    chain = [(n, n + 1) for n in range(500)]
    star = [(1000, n) for n in range(1001, 1500)]
    edges = [*chain, *star, (7000, 7000)]
    graph = spark.createDataFrame(edges, "node long, neighbour long")
    labels = connected_components(graph, edges_per_task)
    assert group_by_label(labels.collect()) == {
        frozenset(range(501)),
        frozenset(range(1000, 1500)),
    }


def assert_incidents_match_pairwise_search(rows):
    def are_linked(left, right):
        shared_keys = {
            key
            for key in SERIES_KEY
            if left[key] is not None and left[key] == right[key]
        }
        return abs(left.day - right.day).days <= 1 and any(
            shared_keys >= {*p[1:]} for p in PANEL_PAIRS
        )

    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and are_linked(rows[a], rows[b]):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    expected = group_by_label(enumerate(labels))
    assert (
        group_by_label((n, row.incident_id) for n, row in enumerate(rows)) == expected
    )
    assert 1 < len(expected) < len(rows)
    for members in ([rows[n] for n in group] for group in expected):
        days = [row.day for row in members]
        series = {row[: len(SERIES_KEY)] for row in members}
        assert {row[-4:] for row in members} == {
            (min(days), max(days), len(members), len(series))
        }


def test_groups_incidents_with_null_and_empty_keys(spark):
    rng = random.Random(3)
    key_values = [None, None, "", "A", "B", "AB"]
    rows = {
        (*rng.choices(key_values, k=len(SERIES_KEY)), day(rng.randrange(60)))
        for _ in range(200)
    }
    schema = ", ".join(f"{key} string" for key in SERIES_KEY) + ", day date"
    flagged = pack_series(spark.createDataFrame(list(rows), schema))
    assert_incidents_match_pairwise_search(
        unpack_series(group_incidents(flagged)).collect()
    )


def test_groups_incidents_from_sample_tables(spark, medium_dir):
    assert_incidents_match_pairwise_search(
        group_anomaly_incidents(spark, medium_dir).collect()
    )


def test_percentile_is_exact_despite_sketch_approximation_error(spark):
    df = spark.range(0, 300_000, 1, 6).selectExpr(
        "id", "double(id * 7919 % 300000) AS value"
    )
    percentile = ranking.exact_percentile(df, "value", ["id"], 99)
    assert spark.range(1).select(percentile).first()[0] == 296_999


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_per_group_avoids_shuffling_whole_group_to_one_partition(many_ranges, k):
    df = many_ranges.range(6000).selectExpr("id", "id % 3 = 0 AS kind")
    top = ranking.top_k_per_group(df, ["kind"], [F.desc("id")], k, "place")
    assert (
        values(top.where("kind"), "id", order="place") == list(range(5997, -1, -3))[:k]
    )
    assert ("row_number" in get_physical_plan(top)) == (
        "WindowGroupLimit" in get_physical_plan(top)
    )


def test_top_k_rows_avoids_single_partition_for_large_k(spark):
    top = ranking.top_k_rows(spark.range(30_000), [F.desc("id")], 20_000, "place")
    assert top.count() == top.where("id + place = 30000").count() == 20_000
    assert "TakeOrdered" not in get_physical_plan(
        top
    ) and "SinglePartition" not in get_physical_plan(top)
