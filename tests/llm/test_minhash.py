from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from cellwatch.llm import linking
from cellwatch.llm.hamming import MultiIndex, BBitMinHash
from cellwatch.llm.minhash import MinHashDedup
from cellwatch.llm.queries import near_copy_groups
from cellwatch.llm.statements import NEAR_COPY_GROUPS_SQL
from cellwatch.llm.words import RaggedArray
from tests.llm.near_copies import make_near_duplicate_rows, brute_force_clusters
from tests.llm.samples import (
    run_corpus_sql,
    documents,
    replace_random_words,
    make_documents_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("bits", [1, 8, 12])
@pytest.mark.parametrize(("n_shared", "n_own"), [(34, 3), (170, 15), (0, 1)])
def test_hamming_distances_follow_binomial_distribution_used_for_radius(
    bits, n_shared, n_own
):
    union = np.random.default_rng(0).integers(
        2**63, size=(4000, n_shared + 2 * n_own), dtype="u8"
    )
    offsets = np.arange(4001) * (n_shared + n_own)
    left, right = (
        BBitMinHash(bits=bits).of(RaggedArray(subset.ravel(), offsets))
        for subset in (union[:, n_own:], union[:, :-n_own])
    )
    similarity = n_shared / union.shape[1]
    distances = (left != right).sum(axis=1)
    mismatch_prob = (1 - similarity) * (1 - 2**-bits)
    assert distances.mean() == pytest.approx(128 * mismatch_prob, rel=0.02)
    assert distances.var() == pytest.approx(
        128 * mismatch_prob * (1 - mismatch_prob), rel=0.12, abs=0.01
    )
    assert np.mean(distances > BBitMinHash(bits=bits).radius(similarity, 0.01)) <= 0.014


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_signatures_within_radius_share_an_index_key(errors):
    index = MultiIndex(16, 5, errors)
    changed_positions = list(combinations(range(16), 5))
    original = np.zeros((1, 16), np.uint8)
    changed = np.zeros((len(changed_positions), 16), np.uint8)
    np.put_along_axis(changed, np.array(changed_positions), 9, axis=1)
    assert (index.keys(changed) == index.keys(original)).any(axis=1).all()
    assert index.are_close(changed, original).all()
    assert not MultiIndex(16, 4, errors).are_close(original, changed).any()


def test_rejects_signatures_too_short_for_threshold():
    with pytest.raises(ValueError, match="more hashes"):
        MinHashDedup(threshold=0.2, signatures=BBitMinHash(n_hashes=8))


@pytest.mark.parametrize(
    "dedup",
    [
        MinHashDedup(5, 0.85),
        MinHashDedup(5, 0.8, block_rows=3),
        MinHashDedup(3, 0.85, BBitMinHash(256, bits=2), chunk_errors=0, block_rows=16),
    ],
)
def test_clusters_match_brute_force(spark, dedup):
    docs = with_conflicting_columns(
        documents(spark, make_near_duplicate_rows()), "node", "sketch", "kept"
    ).repartition(3)
    clusters = brute_force_clusters(
        make_near_duplicate_rows(), dedup.ngram, Fraction(str(dedup.threshold))
    )
    expected = [
        (doc_id, size, canonical_id, doc_id == canonical_id)
        for doc_id, size, canonical_id, _ in clusters
    ]
    assert Counter(dedup.classes(docs).collect()) == Counter(expected)


def test_large_clusters_and_boilerplate_need_few_tiled_set_comparisons(spark):
    near_duplicates = [generate_text("crowd", 200)] + [
        replace_random_words(generate_text("crowd", 200), n, 3) for n in range(1200)
    ]
    templated_texts = [
        f"{generate_text('template', 120)} {generate_text(n, 80)}" for n in range(600)
    ]
    original_compare_tiles = linking.compare_tiles
    tile_row_counts = []

    def spy_compare_tiles(nodes, tiles, are_linked):
        tile_row_counts.append(tiles.count())
        return original_compare_tiles(nodes, tiles, are_linked)

    with mock.patch.object(linking, "compare_tiles", spy_compare_tiles):
        clusters_df = MinHashDedup(5, 0.85, block_rows=32).classes(
            make_documents_from_texts(spark, near_duplicates + templated_texts)
        )
    assert sorted(row.doc_id for row in clusters_df.where("kept").collect()) == [
        0,
        *range(1201, 1801),
    ]
    n_signatures, n_sets = tile_row_counts
    assert n_signatures > 0 and n_sets < 60


def test_deduplicate_keeps_one_row_per_cluster(spark):
    docs = with_conflicting_columns(
        documents(spark, make_near_duplicate_rows()), "is_first"
    )
    deduplicated_df = MinHashDedup().deduplicate(docs)
    distinct_rows = list(dict.fromkeys(make_near_duplicate_rows()))
    clusters = brute_force_clusters(distinct_rows, 5, Fraction(4, 5))
    expected = [
        row
        for row, (doc_id, _, canonical_id, _) in zip(distinct_rows, clusters)
        if doc_id == canonical_id
    ]
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:5] for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input_returns_no_clusters(spark):
    assert MinHashDedup().classes(documents(spark, [])).collect() == []


def test_clusters_match_sql_on_sample_corpus(spark, medium_dir):
    assert_same_rows(
        near_copy_groups(spark, medium_dir),
        run_corpus_sql(medium_dir, NEAR_COPY_GROUPS_SQL),
    )
