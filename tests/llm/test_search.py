from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwatch.llm import intervals, search
from cellwatch.llm.intervals import PostingLists, get_top_k_documents
from cellwatch.llm.queries import benchmark_matches
from cellwatch.llm.search import Bm25, LexicalIndex
from cellwatch.llm.statements import BENCHMARK_MATCHES_SQL
from cellwatch.llm.words import sizes_to_offsets
from cellwatch.operators.joins import BROADCAST_LIMIT_SETTING
from cellwatch.runtime import create_local_df, session_setting
from tests.llm.samples import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

QUERIES_SCHEMA = "query_id long, text string"


def count_terms(text):
    lowered = (text or "").translate(ASCII_LOWER)
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def brute_force_search(rows, queries, k, k1_tenths, b_percent):
    """Yield the top-k BM25 hits for each query by scoring every document."""
    docs = [
        (doc_id, terms) for doc_id, text, *_ in rows if (terms := count_terms(text))
    ]
    n_terms = sum(terms.total() for _, terms in docs)
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    for query_id, text in queries:
        query_terms, hits = count_terms(text), []
        for doc_id, terms in docs:
            length_norm = (
                100 - b_percent + b_percent * terms.total() * len(docs) // n_terms
            )
            score = sum(
                query_terms[term]
                * math.floor(
                    1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
                )
                * (
                    10**9
                    * terms[term]
                    // (1000 * terms[term] + k1_tenths * length_norm)
                )
                for term in query_terms.keys() & terms.keys()
            )
            hits += [(doc_id, score)] * (score > 0)
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from ((query_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1))


def make_tied_score_rows():
    """Return edge-case rows plus duplicates (a third of all rows) and short texts that tie."""
    texts = [generate_text("copied", 30)] * 80 + [
        generate_text(n, n % 40) for n in range(150)
    ]
    ids = random.Random(0).sample(range(200, 10**6), len(texts))
    return [
        *make_edge_case_rows(),
        *((n, text, "en", "src", 0) for n, text in zip([None, *ids], texts)),
    ]


def make_edge_case_queries():
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("copied", 30),
        generate_text("twice", 60),
        "unheard",
        "BA, ba; ba!",
        "É é",
    ]
    return [*enumerate(texts), (3, "one"), (3, "ce di"), (None, "fo")]


def build_posting_lists(term_impacts, n_docs):
    """Build impact-ordered posting lists from one document-to-impact mapping per term."""
    sorted_lists = [
        sorted(doc_impacts.items(), key=lambda posting: -posting[1])
        for doc_impacts in term_impacts
    ]
    docs, impacts = np.array(
        [posting for postings in sorted_lists for posting in postings]
    ).T
    return PostingLists(
        docs, impacts, sizes_to_offsets(list(map(len, sorted_lists))), n_docs
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.dictionaries(st.integers(0, 24), st.integers(0, 3), min_size=1),
            st.integers(1, 3),
        ),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 8),
)
def test_top_k_matches_brute_force_including_ties(terms, k):
    term_impacts, weights = zip(*terms)
    scores = [
        sum(w * doc_impacts.get(doc, 0) for doc_impacts, w in terms)
        for doc in range(25)
    ]
    top_docs = sorted(
        (doc for doc in range(25) if scores[doc]), key=lambda doc: -scores[doc]
    )[:k]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(intervals, "_FIRST_READ", 1)
        actual = get_top_k_documents(
            build_posting_lists(term_impacts, 25),
            np.arange(len(terms)),
            np.array(weights),
            k,
        )
    assert (actual.docs.tolist(), actual.scores.tolist()) == (
        top_docs,
        [scores[doc] for doc in top_docs],
    )


def test_top_k_terminates_early():
    term_impacts = [
        {doc: 10**6 // (doc + shift) for doc in range(50_000)} for shift in (1, 2, 3)
    ]
    actual = get_top_k_documents(
        build_posting_lists(term_impacts, 50_000), np.arange(3), np.array([5, 1, 2]), 10
    )
    assert actual.docs.tolist() == list(range(10))
    assert actual.n_read < 1000


@pytest.mark.parametrize(
    ("scoring", "k", "shard_postings", "block_size"),
    [((12, 25), 20, 2**21, 1024), ((20, 100), 3, 300, 4), ((0, 0), 1500, 1000, 9)],
)
def test_search_matches_brute_force(spark, scoring, k, shard_postings, block_size):
    docs = with_conflicting_columns(
        documents(spark, make_tied_score_rows()), "term", "shard", "score"
    ).repartition(3)
    queries = with_conflicting_columns(
        create_local_df(spark, make_edge_case_queries(), QUERIES_SCHEMA),
        "query",
        "id",
        "doc_id",
    )
    index = LexicalIndex.build(docs, Bm25(*scoring), shard_postings)
    actual = index.search(queries, k, block_size=block_size).collect()
    assert Counter(actual) == Counter(
        brute_force_search(
            make_tied_score_rows(), make_edge_case_queries(), k, *scoring
        )
    )


def test_queries_over_broadcast_limit_use_salted_join(spark, monkeypatch):
    monkeypatch.setattr(search, "_DOCS_PER_SALT", 50)
    index = LexicalIndex.build(
        documents(spark, make_tied_score_rows()), shard_postings=500
    )
    queries = [(n, generate_text(-n, 9)) for n in range(100)]
    with session_setting(spark, BROADCAST_LIMIT_SETTING, 4096):
        actual = index.search(
            create_local_df(spark, queries, QUERIES_SCHEMA), block_size=30
        ).collect()
    assert Counter(actual) == Counter(
        brute_force_search(make_tied_score_rows(), queries, 10, 12, 75)
    )


def test_frequent_term_posting_lists_are_bounded_by_shard_size(spark):
    text_expr = "repeat('the ', id % 9 + 1) AS text"
    docs = spark.range(3000, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    posting_lists = (
        LexicalIndex.build(docs, shard_postings=500)
        .lists.dropna(subset="term")
        .collect()
    )
    assert sum(len(row.docs) for row in posting_lists) == 3000
    assert all(
        len(row.docs) <= 500 and row.impacts == sorted(row.impacts)[::-1]
        for row in posting_lists
    )


@pytest.mark.parametrize(
    ("texts", "queries"),
    [([], [(1, "ba")]), ([None, "?!"], [(1, "ba")]), (["ba", "ce"], [])],
)
def test_search_returns_no_rows_when_documents_or_queries_have_no_terms(
    spark, texts, queries
):
    docs = documents(spark, [(n, text, "en", "src", 0) for n, text in enumerate(texts)])
    actual = LexicalIndex.build(docs).search(
        create_local_df(spark, queries, QUERIES_SCHEMA)
    )
    assert (actual.columns, actual.collect()) == (
        ["query_id", "rank", "doc_id", "score"],
        [],
    )


def test_benchmark_matches_agree_with_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, BENCHMARK_MATCHES_SQL)
    assert_same_rows(benchmark_matches(spark, medium_dir), expected)
