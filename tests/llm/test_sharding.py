from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellwatch.llm import sharding
from cellwatch.llm.queries import read_corpus_table, shard_assignment
from cellwatch.llm.sharding import (
    sample_transfer_counts,
    draw_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.samples import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import get_physical_plan


def make_random_matrix(source_sizes, target_sizes, seed):
    sizes = np.array(source_sizes), np.array(target_sizes)
    rows = (sample_transfer_counts(*sizes, n, seed) for n in range(len(source_sizes)))
    return tuple(tuple(row.tolist()) for row in rows)


def assert_exact_shards(rows, n_shards):
    sizes = [
        len(rows) // n_shards + (shard < len(rows) % n_shards)
        for shard in range(n_shards)
    ]
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert [(row.shard, row.slot) for row in rows] == expected_slots


def test_transfer_matrix_distribution_matches_uniform_permutation():
    source_sizes = [3, 1, 2]
    target_sizes = [2, 4]
    trials = 3000
    margin_factor = math.prod(
        map(math.factorial, [*source_sizes, *target_sizes])
    ) / math.factorial(6)
    observed = Counter(
        make_random_matrix(source_sizes, target_sizes, seed) for seed in range(trials)
    )
    assert len(observed) == 5
    for counts, frequency in observed.items():
        prob = margin_factor / math.prod(
            math.factorial(count) for row in counts for count in row
        )
        assert frequency == pytest.approx(
            trials * prob, abs=4 * math.sqrt(trials * prob)
        )


def test_separately_sampled_matrix_rows_have_exact_margins_at_trillion_row_scale():
    source_sizes = [4 * 10**11, 0, 1, 6 * 10**11 - 1, 7]
    target_sizes = [10**11] * 10 + [7, 0]
    counts = np.array(make_random_matrix(source_sizes, target_sizes, seed=3))
    assert (counts.sum(axis=1).tolist(), counts.sum(axis=0).tolist()) == (
        source_sizes,
        target_sizes,
    )
    assert counts.min() >= 0


def test_draws_have_hypergeometric_mean_and_variance():
    rng = np.random.default_rng(0)
    draws = [
        draw_hypergeometric(np.array([300, 700]), 800, rng)[0] for _ in range(3000)
    ]
    assert np.mean(draws) == pytest.approx(240, abs=0.5)
    assert np.var(draws) == pytest.approx(800 * 0.21 * 200 / 999, rel=0.1)


def test_shards_are_balanced_shuffled_and_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_SOURCE_BITS", 9)
    sharded = shuffle_into_shards(spark.range(0, 6001, 1, 5), 3)
    rows = sharded.withColumn("task", F.spark_partition_id()).collect()
    ids = [row.id for row in rows]
    assert_exact_shards(rows, 3)
    assert sorted(ids) == list(range(6001))
    assert max(Counter(row.task for row in rows).values()) < 500
    assert abs(np.corrcoef(ids, range(6001))[0, 1]) < 0.05
    assert abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.05
    assert get_physical_plan(sharded).count("Exchange") == 1


def test_shuffle_is_deterministic_per_seed(spark):
    baseline, same_seed, other_seed = (
        shuffle_into_shards(spark.range(99), 4, s).collect() for s in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed


@pytest.mark.parametrize(
    ("rows", "shards"),
    [([], 4), (make_edge_case_rows(), 4), (make_edge_case_rows()[:3], 16)],
)
def test_sharding_preserves_edge_case_rows(spark, rows, shards):
    docs = with_conflicting_columns(
        documents(spark, rows), "cell", "target", "column_0"
    )
    sharded = shuffle_into_shards(docs.withColumn("Shard", F.lit("old")), shards)
    actual = sharded.collect()
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert_exact_shards(actual, shards)
    assert Counter(repr(row[:-2]) for row in actual) == Counter(
        repr(row[:]) for row in docs.collect()
    )


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(0, 100, 1, 7), 2), f"{tmp_path}/out")
    for shard in range(2):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(50))


def test_shard_assignment_preserves_bytes_across_sixteen_balanced_shards(
    spark, medium_dir
):
    actual = shard_assignment(spark, medium_dir).collect()
    docs = read_corpus_table(spark, medium_dir, "documents").collect()
    encoded = {doc.doc_id: doc.text.encode() for doc in docs}
    expected = [
        (n, len(text) + 1, zlib.crc32(text), "rows") for n, text in encoded.items()
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected)
    sizes = Counter(row.shard for row in actual)
    assert (
        sorted(sizes) == list(range(16))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    expected_slots = [
        (shard, slot, None) for shard in range(16) for slot in range(sizes[shard])
    ]
    assert sorted(row[4:] for row in actual) == expected_slots
