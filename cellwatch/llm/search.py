"""Ranked lexical search: exact BM25 over a table of impact-sorted posting lists.

The inverted index is split into *shards* of bounded size, each with its own posting list per term.
This bounds the list length even for the most frequent term, and lets the index be built without a
shuffle. A search joins the query terms to the index, sums the list lengths to compute IDF weights,
and groups the lists by shard and query block. Each group finds its top-k documents using score
intervals (see ``intervals``), and these are merged into the global top-k.

Scores are integers, so ranks do not depend on summation order. Terms are compared by 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.frames import (
    get_doc_id_type,
    map_texts,
    iter_text_slices,
    sanitize_text,
)
from cellwatch.llm.intervals import PostingLists, get_top_k_documents
from cellwatch.llm.words import RaggedArray, sizes_to_offsets, split_search_terms
from cellwatch.operators.bloom import apply_bloom_filter
from cellwatch.operators.joins import get_broadcast_limit
from cellwatch.operators.ranking import top_k_per_group
from cellwatch.runtime import get_shuffle_partitions, stage

_IMPACT_BITS = 20
_SHARDS_PER_TASK = 2**32
_DOCS_PER_SALT = 2**22
# Estimated hash table size, in bytes, of a term and the queries that contain it.
_QUERY_TERM_BYTES_EXPR = "128 + 32 * nvl(array_size(askers), 0)"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, with k1 (saturation) in tenths and b (length normalization) in percent."""

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must lie in [0, 100]"
            )

    def weight(self, doc_freq: Column, n_docs: int) -> Column:
        """Return the inverse document frequency of a term, in thousandths."""
        return F.floor(1000 * F.ln((2 * n_docs + 2) / (2 * doc_freq + 1)))

    def norms(self, doc_lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return the length norm, 1 - b + b * length / mean length, in percent.

        Uses Python integers because the intermediate product can overflow 64 bits.
        """
        scaled_lengths = self.b_percent * n_docs * doc_lengths.astype(object) // n_terms
        return 100 - self.b_percent + scaled_lengths.astype(np.int64)

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the impact scores, tf / (tf + k1 * norm), in millionths."""
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)


@dataclass(frozen=True)
class LexicalIndex:
    """A materialized inverted index over ``n_docs`` documents, reusable across searches.

    Each row of ``lists`` is the posting list for one ``term`` in one ``shard``, with ``docs``
    sorted by descending ``impacts``. The ``docs`` values are indices into ``doc_ids``, which is
    stored in the shard's single null-term row.

    A term is a run of ASCII letters, digits and non-ASCII code points, with A-Z lowercased.
    Documents that are null or have no terms are excluded from ``n_docs`` and never match.
    """

    lists: DataFrame
    n_docs: int
    scoring: Bm25

    @classmethod
    def build(
        cls, docs: DataFrame, scoring: Bm25 = Bm25(), shard_postings: int = 2**21
    ) -> LexicalIndex:
        """Index every term in ``docs`` (``doc_id``, ``text``). The input is scanned twice.

        A shard is closed after the document that brings its size to ``shard_postings``. This bounds
        task memory and does not affect search results.
        """
        if shard_postings < 1:
            raise ValueError("shard_postings must be positive")
        doc_length = map_texts(
            lambda texts: pa.array(_count_terms(texts)), "text", "long"
        )
        totals_df = docs.select(doc_length.alias("n")).selectExpr(
            "count_if(n > 0)", "sum(n)"
        )
        ((n_docs, n_terms),) = totals_df.collect()

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            slices = (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_text_slices(batch["text"])
            )
            parts = (_Postings.of(rows, scoring, n_docs, n_terms) for rows in slices)
            first_shard = TaskContext.get().partitionId() * _SHARDS_PER_TASK
            for shard, postings in enumerate(
                _group_into_shards(parts, shard_postings), first_shard
            ):
                yield from postings.inverted(shard)

        schema = (
            "shard long, term long, docs array<int>, impacts array<int>, "
            f"doc_ids array<{get_doc_id_type(docs)}>"
        )
        index_df = docs.select(
            "doc_id", sanitize_text("text").alias("text")
        ).mapInArrow(index_partition, schema)
        return cls(
            stage(index_df.withColumn("n_holders", F.array_size("docs"))),
            n_docs,
            scoring,
        )

    def search(
        self,
        queries_df: DataFrame,
        k: int = 10,
        id_column: str = "query_id",
        block_size: int = 1024,
    ) -> DataFrame:
        """Return the top ``k`` documents per query: query ID, 1-based ``rank``, ``doc_id``, ``score``.

        The score is the sum of weight * impact over all terms in the query's ``text``, including
        repeats. Only positive scores are returned, so a null or empty query has no results. Ties
        are broken by ascending ``doc_id``, nulls last. Duplicate documents are ranked separately,
        and duplicate queries each get their own results. Queries are batched so that about
        ``block_size`` of them share one read of the posting lists; this does not affect results.
        """
        if min(k, block_size) < 1:
            raise ValueError("k and block_size must be positive")
        terms = map_texts(
            lambda texts: _hash_terms(texts).to_arrow(), "text", "array<long>"
        )
        surrogate_key = F.monotonically_increasing_id()
        query_terms_df = stage(
            queries_df.select(surrogate_key, id_column, terms).toDF(
                "query", "id", "terms"
            )
        )

        def search_group(rows: pa.Table) -> pa.Table:
            return _search_shard(rows, k)

        # Scoring costs far more per byte than AQE assumes, so set the partition count explicitly.
        grouped = (
            self._lists_for(
                query_terms_df, math.ceil(query_terms_df.count() / block_size)
            )
            .repartition(
                get_shuffle_partitions(query_terms_df.sparkSession), "shard", "block"
            )
            .groupBy("shard", "block")
        )
        doc_id_type = self.lists.schema["doc_ids"].dataType.elementType.simpleString()
        candidates_df = grouped.applyInArrow(
            search_group, f"query long, doc_id {doc_id_type}, score long"
        )
        order_by = [F.desc("score"), F.asc_nulls_last("doc_id")]
        return (
            top_k_per_group(candidates_df, ["query"], order_by, k, "rank")
            .join(query_terms_df, "query")
            .select(F.col("id").alias(id_column), "rank", "doc_id", "score")
        )

    def _lists_for(self, query_terms_df: DataFrame, n_blocks: int) -> DataFrame:
        """Return the index rows each query ``block`` needs, with each term's queries in ``askers``.

        Terms are aggregated per block before any join, so a term common to all queries does not
        become a hot key. If they are too large to broadcast, the join is salted by shard, also to
        avoid skew.
        """
        block_terms_df = stage(
            query_terms_df.selectExpr("query", "explode(terms) AS term")
            .groupBy(
                "term", F.expr(f"pmod(xxhash64(query), {n_blocks}) AS block"), "query"
            )
            .count()
            .groupBy("term", "block")
            .agg(F.expr("collect_list(struct(query, count)) AS askers"))
        )
        weights_df = (
            apply_bloom_filter(
                self.lists.select("term", "n_holders"), block_terms_df, ["term"]
            )
            .groupBy("term")
            .agg(self.scoring.weight(F.sum("n_holders"), self.n_docs).alias("weight"))
        )
        weighted_terms_df = block_terms_df.join(weights_df.where("weight > 0"), "term")
        doc_id_lookup_df = block_terms_df.select("block").distinct()
        lookup_df = stage(
            weighted_terms_df.unionByName(doc_id_lookup_df, allowMissingColumns=True)
        )

        ((estimated_bytes,),) = lookup_df.selectExpr(
            f"nvl(sum({_QUERY_TERM_BYTES_EXPR}), 0)"
        ).collect()
        index_df = self.lists
        join_condition = "held.term <=> wanted.term"
        if estimated_bytes <= get_broadcast_limit(lookup_df.sparkSession):
            lookup_df = F.broadcast(lookup_df)
        else:
            n_salts = self.n_docs // _DOCS_PER_SALT + 1
            index_df = apply_bloom_filter(index_df, lookup_df, ["term"])
            lookup_df = lookup_df.selectExpr(
                "*", f"explode(sequence(0L, {n_salts - 1})) AS salt"
            )
            join_condition += f" AND pmod(xxhash64(shard), {n_salts}) = salt"
        joined_df = index_df.alias("held").join(
            lookup_df.alias("wanted"), F.expr(join_condition)
        )
        return joined_df.select(
            "shard", "block", "docs", "impacts", "doc_ids", "weight", "askers"
        )


class _Postings(NamedTuple):
    """Forward index for a batch of documents: each one's distinct ``terms`` and their ``impacts``."""

    doc_ids: pa.Array
    terms: RaggedArray
    impacts: np.ndarray

    @classmethod
    def of(
        cls, rows: pa.RecordBatch, scoring: Bm25, n_docs: int, n_terms: int
    ) -> _Postings:
        sorted_terms = _hash_terms(rows["text"]).sorted()
        is_first = ~sorted_terms.repeats_previous()
        terms = sorted_terms.where(is_first)
        term_freqs = np.diff(np.flatnonzero(is_first), append=len(is_first))
        norms = scoring.norms(sorted_terms.sizes, n_docs, max(n_terms, 1))
        impacts = scoring.impacts(term_freqs, np.repeat(norms, terms.sizes))
        return cls(rows["doc_id"], terms, impacts.astype(np.int32))

    @classmethod
    def joined(cls, parts: Iterable[_Postings]) -> _Postings:
        doc_ids, terms, impacts = zip(*parts)
        offsets = sizes_to_offsets(np.concatenate([part.sizes for part in terms]))
        values = np.concatenate([part.values for part in terms])
        return cls(
            pa.concat_arrays(doc_ids),
            RaggedArray(values, offsets),
            np.concatenate(impacts),
        )

    def between(self, start: int, end: int) -> _Postings:
        offsets = self.terms.offsets[start : end + 1]
        value_slice = slice(offsets[0], offsets[-1])
        terms = RaggedArray(self.terms.values[value_slice], offsets - offsets[0])
        return _Postings(self.doc_ids[start:end], terms, self.impacts[value_slice])

    def inverted(self, shard: int) -> Iterator[pa.RecordBatch]:
        """Build the shard's inverted index rows. Documents are numbered in ID order to break ties."""
        id_order = pc.array_sort_indices(self.doc_ids).to_numpy()
        doc_indices = np.repeat(np.argsort(id_order).astype(np.int32), self.terms.sizes)
        terms, term_indices, sizes = np.unique(
            self.terms.values, return_inverse=True, return_counts=True
        )
        order = np.argsort((term_indices << _IMPACT_BITS) - self.impacts)
        offsets = sizes_to_offsets(sizes)
        columns = {
            "shard": np.full(len(terms), shard),
            "term": terms.view(np.int64),
            "docs": RaggedArray(doc_indices[order], offsets).to_arrow(),
            "impacts": RaggedArray(self.impacts[order], offsets).to_arrow(),
        }
        doc_ids = pa.ListArray.from_arrays(
            [0, len(id_order)], self.doc_ids.take(id_order)
        )
        tables = [pa.table(columns), pa.table({"shard": [shard], "doc_ids": doc_ids})]
        return iter(pa.concat_tables(tables, promote_options="default").to_batches())


def _group_into_shards(
    parts: Iterable[_Postings], shard_size: int
) -> Iterator[_Postings]:
    """Group documents into shards, closing each once postings plus documents reach ``shard_size``."""
    buffer, remaining = [], shard_size
    for part in parts:
        cum_sizes = part.terms.offsets + np.arange(len(part.terms) + 1)
        start = 0
        while start < len(part.terms):
            end = min(
                int(np.searchsorted(cum_sizes, cum_sizes[start] + remaining)),
                len(part.terms),
            )
            buffer.append(part.between(start, end))
            remaining = remaining - (cum_sizes[end] - cum_sizes[start])
            start = end
            if remaining <= 0:
                yield _Postings.joined(buffer)
                buffer, remaining = [], shard_size
    if buffer:
        yield _Postings.joined(buffer)


def _search_shard(rows: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` documents in one shard for each query in one block."""
    doc_ids, rows = pc.list_flatten(rows["doc_ids"]), rows.filter(
        rows["askers"].is_valid()
    )
    docs = RaggedArray.from_arrow(rows["docs"])
    impacts = RaggedArray.from_arrow(rows["impacts"])
    postings = PostingLists(docs.values, impacts.values, docs.offsets, len(doc_ids))

    list_indices = pc.list_parent_indices(rows["askers"]).to_numpy()
    query_ids, term_freqs = (
        field.to_numpy() for field in pc.list_flatten(rows["askers"]).flatten()
    )
    weights = term_freqs * rows["weight"].to_numpy()[list_indices]
    unique_query_ids, sizes = np.unique(query_ids, return_counts=True)
    indices_by_query = RaggedArray(np.argsort(query_ids), sizes_to_offsets(sizes))
    rankings = [
        get_top_k_documents(postings, list_indices[idx], weights[idx], k)
        for idx in indices_by_query
    ]

    empty = np.empty(0, np.int64)
    return pa.table(
        {
            "query": np.repeat(
                unique_query_ids,
                np.array([len(ranking.docs) for ranking in rankings], int),
            ),
            "doc_id": doc_ids.take(
                np.concatenate([empty, *(ranking.docs for ranking in rankings)])
            ),
            "score": np.concatenate([empty, *(ranking.scores for ranking in rankings)]),
        }
    )


def _hash_terms(texts: pa.Array) -> RaggedArray:
    return split_search_terms(texts).hashes()


def _count_terms(texts: pa.Array) -> np.ndarray:
    return np.diff(split_search_terms(texts).offsets)
