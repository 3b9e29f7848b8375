from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cellwatch.llm import mixing
from cellwatch.llm.mixing import (
    add_capped_targets,
    mix_sources,
    round_robin_weights,
    build_source_schedule,
)
from cellwatch.llm.queries import read_corpus_table, source_mix
from cellwatch.runtime import create_local_df, session_setting, stage
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import get_physical_plan

BLOCK_WORDS = 64
WEIGHTS = {"hot": 1, "small": 3, "plain": 2, None: 1}
ROWS = [
    (n, generate_text(n, 5 + 37 * n % 150), "en", source, 0)
    for n, source in enumerate(
        ["hot"] * 90 + ["small"] * 4 + ["plain", None, "unweighted"] * 25
    )
]


def build_mix_plan(docs, seed=0):
    return mix_sources(
        docs, WEIGHTS, budget=0.8, max_epochs=2, block_words=BLOCK_WORDS, seed=seed
    )


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix_plan(documents(spark, ROWS))


@pytest.fixture(scope="module")
def usage(mix):
    return sorted(mix.usage().collect())


def reference_targets(sizes, weights):
    """Allocate 150% of the total size by weight, iteratively redistributing any excess over 2x a source's size."""
    budget, capped = 1.5 * sum(sizes.values()), set()
    while True:
        remaining = budget - sum(2 * sizes[name] for name in capped)
        uncapped_weight = sum(weights[name] for name in sizes if name not in capped)
        targets = {
            n: 2 * sizes[n] if n in capped else remaining * weights[n] / uncapped_weight
            for n in sizes
        }
        if not (
            over_cap := {name for name in sizes if targets[name] > 2 * sizes[name]}
        ):
            return targets
        capped |= over_cap


@given(
    sources=st.lists(
        st.tuples(st.integers(0, 999), st.integers(1, 5)), min_size=1, max_size=8
    )
)
@example(sources=[(3**n, 1) for n in range(8)])
@settings(max_examples=15, deadline=None)
def test_capped_targets_match_iterative_redistribution(spark, sources):
    expected = reference_targets(*(dict(enumerate(column)) for column in zip(*sources)))
    targets_df = add_capped_targets(
        create_local_df(spark, sources, "source_size long, weight long"), 1.5, 2
    )
    assert [row.target for row in targets_df.collect()] == pytest.approx(
        list(expected.values())
    )


def test_schedule_follows_van_der_corput_sequence_with_bounded_drift(spark):
    bounds = [0, 400, 400, 401, 530, 700]
    points = [int(f"{step:010b}"[::-1], 2) for step in range(1024)]
    sources = [
        int(np.searchsorted(bounds, point, "right")) - 1
        for point in points
        if point < 700
    ]
    blocks = [
        bounds[source] + sources[:slot].count(source)
        for slot, source in enumerate(sources)
    ]
    block_ranges_df = create_local_df(
        spark, zip(bounds, np.diff(bounds)), "first_block long, n_blocks long"
    )
    assert sorted(build_source_schedule(block_ranges_df, 700).collect()) == list(
        enumerate(blocks)
    )
    for source, n_blocks in enumerate(np.diff(bounds)):
        drift = np.cumsum((np.array(sources) == source) - n_blocks / 700)
        assert np.abs(drift).max() < 4


def test_sources_meet_targets_and_documents_respect_epoch_cap(usage):
    sampled_words = Counter()
    targets = {row.source: row.target for row in usage}
    for row, (_, text, *_) in zip(usage, ROWS, strict=True):
        assert row.size == len(words_of(text))
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == {
        source: round(target) for source, target in targets.items()
    }
    assert sum(targets.values()) == pytest.approx(0.8 * sum(row.size for row in usage))
    assert targets["unweighted"] == 0 and targets["hot"] == pytest.approx(targets[None])
    assert all(row.taken == 2 * row.size for row in usage if row.source == "small")


def test_slots_are_filled_by_one_source_without_gaps(mix):
    slots = defaultdict(list)
    for piece in mix.pieces.orderBy("slot", "slot_offset").collect():
        assert piece.slot_offset == sum(
            previous.length for previous in slots[piece.slot]
        )
        assert 0 <= piece.start < piece.start + piece.length <= piece.size
        slots[piece.slot].append(piece)
    assert list(slots) == list(range(mix.n_slots))
    assert all(
        len({piece.source for piece in pieces}) == 1 for pieces in slots.values()
    )
    partial_slot_sources = [
        ps[0].source
        for ps in slots.values()
        if sum(p.length for p in ps) != BLOCK_WORDS
    ]
    assert len(partial_slot_sources) == len(set(partial_slot_sources))


def test_plan_depends_on_seed_but_not_partitioning(spark, usage):
    with session_setting(spark, "spark.sql.shuffle.partitions", 9):
        repartitioned_df = documents(spark, ROWS[::-1]).repartition(5)
        assert sorted(build_mix_plan(repartitioned_df).usage().collect()) == usage
    assert (
        sorted(build_mix_plan(documents(spark, ROWS), seed=1).usage().collect())
        != usage
    )


def test_apply_returns_planned_words_in_slot_order(spark, mix, usage):
    mixed_rows = mix.apply(documents(spark, ROWS)).collect()
    word_counts = Counter()
    for row in mixed_rows:
        assert ROWS[row.doc_id][1].startswith(row.text)
        word_counts[row.doc_id] += len(words_of(row.text))
    assert word_counts == {row.doc_id: row.taken for row in usage if row.taken}
    first_slots = [usage[doc_id].first_slot for doc_id in word_counts]
    assert first_slots == sorted(first_slots)


def test_edge_case_rows_are_treated_as_separate_documents(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "taken", "target", "place", "epoch"
    )
    mix = mix_sources(docs, round_robin_weights(3, 1, 2), budget=9, max_epochs=2)
    sizes = [
        (doc_id, source, len(words_of(text)))
        for doc_id, text, _, source, _ in make_edge_case_rows()
    ]
    actual = mix.usage().select("doc_id", "source", "size", "taken").collect()
    assert Counter(actual) == Counter((*row, 2 * row[2]) for row in sizes)
    assert Counter(map(repr, mix.apply(docs).collect())) == Counter(
        repr(row) for row in docs.collect() * 2 if words_of(row.text)
    )


def test_sources_are_weighted_in_code_point_order_with_null_last(spark):
    sources = [None, "😀", "\uffff", "a", "B", ""]
    docs = documents(
        spark, [(n, "w " * 100, "en", source, 0) for n, source in enumerate(sources)]
    )
    usage = mix_sources(docs, round_robin_weights(3, 1, 2), budget=0.2).usage()
    assert [row.taken for row in sorted(usage.collect())] == [20, 10, 30, 20, 10, 30]


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_input_without_words_produces_empty_mix(spark, rows):
    mix = build_mix_plan(documents(spark, rows))
    assert [row.taken for row in mix.usage().collect()] == [0] * len(rows)
    assert mix.apply(documents(spark, rows)).isEmpty()


def test_supports_high_cardinality_sources(spark):
    columns = "id AS doc_id", "id + 1000000 AS source", "'a b c d' AS text"
    mix = mix_sources(
        spark.range(100_002).selectExpr(*columns), round_robin_weights(3, 1, 2)
    )
    assert mix.usage().where("taken <> array(6, 2, 4)[int(doc_id % 3)]").isEmpty()
    assert mix.pieces.select("slot").distinct().count() == mix.n_slots == 100_002


def test_source_mix_matches_reference_targets_on_sample_corpus(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir, "documents").collect()
    sizes = Counter(doc.source for doc in docs for _ in words_of(doc.text))
    targets = reference_targets(
        sizes, {s: (3, 1, 2)[n % 3] for n, s in enumerate(sorted(sizes))}
    )
    usage_by_id = {row.doc_id: row for row in source_mix(spark, medium_dir).collect()}
    sampled_words = Counter()
    assert len(usage_by_id) == len(docs)
    for doc in docs:
        row, size = usage_by_id[doc.doc_id], len(words_of(doc.text))
        assert row[1:4] == (size, sizes[doc.source], pytest.approx(targets[doc.source]))
        assert 0 <= row.taken <= 2 * size
        sampled_words[doc.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_word_counting_avoids_python_udf_heap_buffering(spark, monkeypatch):
    plans = []

    def spy_stage(df):
        plans.append(get_physical_plan(df))
        return stage(df)

    monkeypatch.setattr(mixing, "stage", spy_stage)
    sizes = (
        build_mix_plan(documents(spark, make_edge_case_rows()))
        .documents.select("doc_id", "size")
        .collect()
    )
    assert plans and "EvalPython" not in "".join(plans)
    expected = (
        (doc_id, len(words_of(text or "")))
        for doc_id, text, *_ in make_edge_case_rows()
    )
    assert Counter(map(tuple, sizes)) == Counter(expected)
