from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cellwatch.layout import PANEL_PAIRS, DimensionPair
from cellwatch.operators import cardinality, pairs
from cellwatch.operators.dimensions import derive_dimensions
from cellwatch.runtime import stage
from tests.support import get_physical_plan, values

DIMENSION_NAMES = ["two", "ten", "fifty", "unique"]


@pytest.fixture(scope="module")
def facts(spark):
    return spark.range(1000).selectExpr(
        "string(id % 2) AS two",
        "string(nullif(id DIV 2 % 10, 0)) AS ten",
        "string(id DIV 20) AS fifty",
        "string(id) AS unique",
    )


def test_pair_cardinality_includes_cells_with_nulls(spark):
    rows = [("a", "x"), ("a", "x"), ("a", None), ("a", ""), (None, None)]
    facts = spark.createDataFrame(rows, "p string, q string")
    cardinalities = cardinality.compute_pair_cardinalities(facts, ["p", "q"])
    assert [tuple(row) for row in cardinalities.collect()] == [("p", "q", 4)]


@pytest.mark.parametrize(
    ("limit", "n_kept"), [(20, 0), (21, 1), (100, 1), (101, 2), (1001, 6)]
)
def test_pruned_pair_search_matches_exhaustive_search(facts, limit, n_kept):
    ranked_pairs = pairs.rank_pairs(
        cardinality.compute_pair_cardinalities(facts, DIMENSION_NAMES), limit
    )
    selected_pairs = pairs.filter_pairs(ranked_pairs, limit)
    assert len(selected_pairs) == n_kept == ranked_pairs.where("kept").count()
    assert cardinality.kept_pairs(facts, DIMENSION_NAMES, limit) == selected_pairs


@pytest.mark.parametrize("size", [2, 3, 4])
@pytest.mark.parametrize(
    "n_values", [(1, 2, 63, 64, 65), (126, 127, 128, 129), (200,) * 4]
)
def test_cardinalities_are_exact_at_bitset_boundaries(spark, n_values, size):
    rng = random.Random(0)
    names = "abcde"[: len(n_values)]
    choices = [[None, "", *map(str, range(n))][:n] for n in n_values]
    rows = [list(map(rng.choice, choices)) for _ in range(3000)]
    facts = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in names))
    profiles = cardinality.profile_dimensions(facts, names)
    columns = dict(zip(names, zip(*rows)))
    assert set(
        cardinality.compute_combination_cardinalities(facts, profiles, size).collect()
    ) == {
        (*dimensions, len(set(zip(*map(columns.get, dimensions)))))
        for dimensions in combinations(names, size)
    }


@pytest.mark.parametrize(("n_rows", "tasks"), [(500, (10, 7)), (1000, (20, 12))])
def test_partition_counts_of_both_shuffles_scale_with_cell_count(
    spark, monkeypatch, n_rows, tasks
):
    """Each row belongs to three groups, with at most 1.5 * n_rows + 250 groups in total."""
    plans = []

    def spy_stage(df):
        plans.append(get_physical_plan(df))
        return stage(df)

    monkeypatch.setattr(cardinality, "_GROUPS_PER_TASK", 150)
    monkeypatch.setattr(cardinality, "stage", spy_stage)
    facts = spark.range(n_rows).selectExpr(
        "string(id DIV 2) AS a",
        "string(nullif(id % 250, 0)) AS b",
        "string(id % 2) AS c",
    )
    cardinalities = set(cardinality.compute_pair_cardinalities(facts, "abc").collect())
    assert cardinalities == {("a", "b", n_rows), ("a", "c", n_rows), ("b", "c", 250)}
    for first_key, n_partitions in zip(("a", "stem"), tasks):
        assert re.search(
            rf"Exchange hashpartitioning\({first_key}#.*, {n_partitions}\)", plans[0]
        )


def test_select_pair_filters_cells_by_pair_id(facts):
    cells = pairs.explode_pairs(
        facts, cardinality.kept_pairs(facts, DIMENSION_NAMES, 500)
    ).distinct()
    assert [pairs.select_pair(cells, pair_id).count() for pair_id in (1, 2, 3)] == [
        20,
        100,
        0,
    ]


def test_retained_and_dropped_dimensions_keep_registry_order():
    selected_pairs = [DimensionPair(1, "ten", "fifty"), DimensionPair(2, "two", "ten")]
    assert pairs.get_retained_dimensions(DIMENSION_NAMES, selected_pairs) == [
        "two",
        "ten",
        "fifty",
    ]
    assert pairs.get_dropped_dimensions(DIMENSION_NAMES, selected_pairs) == ["unique"]


def test_panel_has_twelve_channels():
    assert [pair.pair_id for pair in PANEL_PAIRS] == list(range(12))
    assert PANEL_PAIRS[9] == DimensionPair(9, "departement", "logistics_delivery_mode")


def test_dimensions_accept_column_and_sql_expressions(odd):
    registry = {"hour": F.hour("recorded_date"), "is_return": "total_price_ttc < 0"}
    facts = derive_dimensions(odd.orders, registry)
    assert values(facts.select("hour").distinct(), "hour", order="hour") == [
        None,
        "0",
        "11",
        "23",
    ]
    assert facts.where("is_return = 'TRUE'").count() > 0


@pytest.mark.parametrize("name", ["two words", "day", "pair_id", "total_price_ttc"])
def test_invalid_dimension_names_are_rejected(odd, name):
    with pytest.raises(ValueError, match="dimension names"):
        derive_dimensions(odd.orders, {name: "iban"})
