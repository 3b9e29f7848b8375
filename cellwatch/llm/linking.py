"""Building blocks for similarity self-joins on shingle sets, independent of candidate generation.

Identical sets are deduplicated into one *node*, so exact duplicates add no comparisons. The caller
assigns *keys* to each node such that linked nodes share at least one. Nodes are never joined
directly on those keys, since one hot key may cover a third of them. Instead:

* If only the components are needed, large clusters of near-duplicates are first linked to a
  *leader* in the cluster.
* Nodes are sorted so that similar ones are adjacent, then split into *blocks* of bounded size.
* A *tile* is a pair of blocks, filtered to the nodes that share a key with the other block. Each
  tile is compared in one task, which returns a row per linked node rather than per pair. Nodes
  with the same leader are not compared with each other.

Shingles and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.frames import map_texts, row_key, expand_struct
from cellwatch.llm.incidence import count_overlaps
from cellwatch.llm.words import RaggedArray, shingles, split_words
from cellwatch.operators.bloom import apply_bloom_filter
from cellwatch.operators.components import connected_components, find_component_roots
from cellwatch.operators.joins import compute_salt_counts, salted_left_join
from cellwatch.operators.ranking import rank_rows
from cellwatch.runtime import get_shuffle_partitions, stage

# The number of rows per block halves each time the set size doubles beyond 2^10 shingles.
_SMALL_SET_BITS = 10
_HOT_KEYS_PER_PARTITION = 8


class JaccardThreshold(NamedTuple):
    """A Jaccard similarity threshold, stored as the exact fraction ``above / below``."""

    above: int
    below: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def reached(self, left: pa.Table, right: pa.Table) -> np.ndarray:
        """Return a boolean matrix of the row pairs whose ``shingles`` meet the threshold."""
        left_sets, right_sets = (
            RaggedArray.from_arrow(table["shingles"]) for table in (left, right)
        )
        bounds = self.above * np.add.outer(left_sets.sizes, right_sets.sizes)
        return (self.above + self.below) * count_overlaps(
            left_sets, right_sets
        ) >= bounds

    def reach(self, overlap: str) -> str:
        """Return SQL for the largest set size that can match a set of ``size`` with ``overlap``."""
        return f"({overlap}) * {self.above + self.below}L DIV {self.above} - size"


def compute_shingle_sets(texts: pa.Array, ngram: int) -> RaggedArray:
    """Return the distinct shingles of each text after ASCII lowercasing.

    A text with fewer than ``ngram`` words yields a single shingle.
    """
    word_hashes = split_words(pc.ascii_lower(texts)).hashes()
    return shingles(word_hashes, ngram, keep_short=True).distinct()


def compute_sketches(
    docs: DataFrame,
    ngram: int,
    sketch: Callable[[RaggedArray], pa.Array],
    sketch_type: str,
) -> DataFrame:
    """Return each document's ``row_key`` and its set's ``node`` hash, ``size`` and ``sketch``."""

    def sketch_texts(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, ngram)
        node_ids = np.array(
            [xxhash.xxh3_64_intdigest(row) for row in shingle_sets], np.uint64
        )
        fields = {
            "node": node_ids.view(np.int64),
            "size": shingle_sets.sizes,
            "sketch": sketch(shingle_sets),
        }
        return pa.record_batch(fields).to_struct_array()

    sketch_col = map_texts(
        sketch_texts, "text", f"node long, size long, sketch {sketch_type}"
    )
    return expand_struct(docs.select(row_key(docs, "text"), "text"), sketch_col).drop(
        "text"
    )


def deduplicate_nodes(members: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Return one row per non-empty set, with its number of ``copies`` and ``first`` row by id."""
    first_row = F.expr(
        "min(struct(isnull(row_key.doc_id) AS unnamed, row_key)) AS first"
    )
    by_set = members.where("size > 0").groupBy("node", "size", *extra_group_cols)
    return by_set.agg(F.expr("count(*) AS copies"), first_row)


def load_shingle_sets(docs: DataFrame, nodes: DataFrame, ngram: int) -> DataFrame:
    """Compute ``shingles`` for the materialized ``nodes``, filtering out other texts at the scan."""
    node_keys = nodes.select("first.row_key", "node", "size", "copies")
    shingles_col = map_texts(
        lambda texts: compute_shingle_sets(texts, ngram).to_arrow(),
        "text",
        "array<long>",
    )
    return (
        apply_bloom_filter(
            docs.select(row_key(docs, "text"), "text"), node_keys, ["row_key"]
        )
        .dropDuplicates(["row_key"])
        .join(node_keys, "row_key")
        .select("node", "size", "copies", shingles_col.alias("shingles"))
    )


def count_duplicate_keys(entries: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``key`` that occurs more than once in ``entries``."""
    return stage(entries.groupBy("key").count().where("count > 1"))


def collect_shared_keys(entries: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Collect the ``shared`` keys of each ``node`` in ``entries``, sorted by ``count``.

    Hot keys get their counts through a broadcast join to avoid skew. Their number is bounded per
    shuffle partition.
    """
    ((n_entries,),) = key_counts.selectExpr("nvl(sum(count), 0)").collect()
    max_hot_keys = _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(
        entries.sparkSession
    )
    hot_keys = F.broadcast(key_counts.where(F.col("count") > n_entries // max_hot_keys))
    cold_entries = entries.join(hot_keys, "key", "left_anti").join(key_counts, "key")
    return (
        cold_entries.unionByName(entries.join(hot_keys, "key"))
        .repartition("node")
        .groupBy("node")
        .agg(F.expr("sort_array(collect_list(struct(count, key))) AS shared"))
    )


def assign_leaders(
    rows: DataFrame,
    shingle_sets: DataFrame,
    threshold: JaccardThreshold,
    bucket_limit: int,
) -> DataFrame:
    """Add the ``leader`` each row is linked to, for buckets with more than ``bucket_limit`` rows.

    Near-duplicates tend to share their ``anchor`` keys. The leader of each key is the row with the
    highest ``centrality``, and each row is compared with the leader of its first anchor key.
    """
    leaders = stage(
        rows.selectExpr("node", "centrality", "explode(anchor) AS key")
        .groupBy("key")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("max(struct(centrality, node)).node AS leader"),
        )
        .where(f"n > {bucket_limit}")
    )
    if leaders.isEmpty():
        return rows.selectExpr("*", "bigint(NULL) AS leader")
    candidates = stage(
        apply_bloom_filter(
            rows.selectExpr("node", "anchor[0] AS key"), leaders, ["key"]
        )
    )
    candidate_sets = candidates.join(
        apply_bloom_filter(shingle_sets, candidates, ["node"]), "node"
    )
    leader_sets = shingle_sets.selectExpr("node AS leader", "shingles AS its_set")
    leaders = leaders.join(
        apply_bloom_filter(leader_sets, leaders, ["leader"]), "leader"
    )
    (n_salts,) = compute_salt_counts(candidates, "key")
    overlap = "size(array_intersect(shingles, its_set))"
    followers = (
        salted_left_join(candidate_sets, leaders, "key", n_salts=n_salts)
        .where(f"leader IS NOT NULL AND size(its_set) <= {threshold.reach(overlap)}")
        .select("node", "leader")
    )
    return stage(rows.join(followers, "node", "left"))


def get_leader_edges(rows: DataFrame) -> DataFrame:
    """Return the edges found by ``assign_leaders`` as ``node``, ``neighbour`` and ``n_links``.

    ``n_links`` is a lower bound.
    """
    return rows.where("node <> leader").selectExpr(
        "explode(array(node, leader)) AS node", "leader AS neighbour", "1L AS n_links"
    )


def plan_block_pairs(rows: DataFrame, block_rows: int) -> DataFrame:
    """Return each ``node`` with its ``block`` and every ``partner`` block to compare it with.

    ``keys`` holds each ``key`` of a row with its ``reach``, the largest set size it can match.
    Rows with the same block and key are aggregated into one bitmask, which is joined first to the
    other block groups (``clan``) and then to their blocks. Hot keys are therefore pre-aggregated
    and salted before the self-join.
    """
    rows = _assign_blocks(rows, block_rows)
    mask_words = range(math.ceil(block_rows / 64))
    row_bit = "shiftleft(1L, place % 64)"
    build_mask_sql = ", ".join(
        f"bit_or(IF(place DIV 64 = {word}, {row_bit}, 0L))" for word in mask_words
    )
    merge_masks_sql = ", ".join(f"bit_or(mask[{word}])" for word in mask_words)
    key_masks = stage(
        rows.selectExpr("*", "inline(keys)")
        .groupBy("key", "clan", "block")
        .agg(F.expr(f"array({build_mask_sql})"), F.min("size"), F.max("reach"))
        .toDF("key", "clan", "block", "mask", "low", "reach")
    )
    (n_salts,) = compute_salt_counts(key_masks, "key")
    salted = key_masks.withColumn("salt", F.pmod("block", n_salts).cast("int"))
    size_bounds = [F.expr("min(low) AS its_low"), F.expr("max(reach) AS its_reach")]

    def join_within_size_bounds(
        left: DataFrame, right: DataFrame, *extra_keys: str
    ) -> DataFrame:
        replicated = right.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        joined = left.join(replicated, ["key", "salt", *extra_keys])
        return joined.where("its_low <= reach AND low <= its_reach").drop(
            "its_low", "its_reach"
        )

    key_bounds = key_masks.groupBy("key").agg(
        *size_bounds, F.expr("min(clan) < max(clan) AS spans_clans")
    )
    cross_group_masks = stage(
        join_within_size_bounds(salted, key_bounds.where("spans_clans"))
    )
    group_bounds = cross_group_masks.groupBy("key", F.expr("clan AS other")).agg(
        *size_bounds
    )
    partner_blocks = cross_group_masks.selectExpr(
        "key",
        "clan AS other",
        "block AS partner",
        "low AS its_low",
        "reach AS its_reach",
    )
    block_pairs = (
        join_within_size_bounds(
            join_within_size_bounds(cross_group_masks, group_bounds).where(
                "clan <> other"
            ),
            partner_blocks,
            "other",
        )
        .groupBy("block", "partner")
        .agg(F.expr(f"array({merge_masks_sql}) AS mask"))
    )
    cross_block = rows.join(block_pairs, "block").where(
        f"(mask[int(place DIV 64)] & {row_bit}) <> 0"
    )
    within_block = rows.where("clan = block").select("node", "block", "block")
    return cross_block.select("node", "block", "partner").union(within_block)


def compare_tiles(
    nodes: DataFrame,
    tiles: DataFrame,
    match_fn: Callable[[pa.Table, pa.Table], np.ndarray],
) -> DataFrame:
    """Return the rows of ``tiles`` that have at least one link within their tile.

    ``match_fn`` returns a boolean match matrix for two tables of ``nodes``. Adds ``n_links``, the
    total ``copies`` of the linked nodes, and a ``neighbour`` that preserves the tile's connected
    components.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        node_ids, copies, side = (
            tile[name].to_numpy() for name in ("node", "copies", "side")
        )
        left_idx = np.flatnonzero(side <= 0)
        right_idx = np.flatnonzero(side >= 0)
        src, dst = np.nonzero(match_fn(tile.take(left_idx), tile.take(right_idx)))
        src, dst = left_idx[src], right_idx[dst]
        if not side.any():
            src, dst = src[src < dst], dst[src < dst]
        n_links = np.zeros(len(tile), np.int64)
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        columns = {name: tile[name] for name in ("node", "block", "partner")}
        columns |= {
            "neighbour": node_ids[find_component_roots(node_ids, src, dst)],
            "n_links": n_links,
        }
        return pa.table(columns).filter(n_links > 0)

    tile_assignments = tiles.selectExpr(
        *("node", "block", "partner"),
        "least(block, partner) AS left_block",
        "greatest(block, partner) AS right_block",
        "int(block > partner) - int(block < partner) AS side",
    )
    by_tile = nodes.join(tile_assignments, "node").groupBy("left_block", "right_block")
    schema = "node long, block long, partner long, neighbour long, n_links long"
    return by_tile.applyInArrow(compare_tile, schema)


def assign_components(
    members: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Join each node's connected component and link count back to its member rows."""
    linked_nodes = stage(
        nodes.join(
            edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .withColumn("n_links", F.expr("nvl(n_links, 0) + copies - 1"))
        .where("n_links > 0")
        .join(connected_components(edges.select("node", "neighbour")), "node", "left")
        .selectExpr("node", "n_links", "first", "nvl(component, node) AS component")
    )
    first_keys = linked_nodes.groupBy("component").agg(
        F.expr("min(first).row_key AS first_key")
    )
    node_components = salted_left_join(
        linked_nodes.drop("first"), first_keys, "component"
    )
    return salted_left_join(members.drop("sketch"), node_components, "node").selectExpr(
        "row_key",
        "size AS n_shingles",
        "nvl(first_key, row_key).doc_id AS component_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(first_key, row_key) = row_key AS is_first",
    )


def select_representatives(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return the ``docs`` marked ``is_first`` by ``assign_components``, deduplicated by row key."""
    representative_keys = labelled.where("is_first").select("row_key").distinct()
    keyed_docs = docs.select(row_key(docs, "text"), F.struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["row_key"])
        .join(representative_keys, "row_key")
        .select("row.*")
    )


def _assign_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Assign each node a ``block`` and a position (``place``) within it.

    Blocks with the same leader form one group (``clan``). A block without a leader is its own group.
    """
    size_level = F.expr(f"int(greatest(ceil(log2(size)) - {_SMALL_SET_BITS}, 0))")
    ranked = rank_rows(
        rows.withColumn("level", size_level), ["anchor", "node"], ["leader", "level"]
    )
    rows_per_block = f"greatest(shiftright({block_rows}, level), 1)"
    return stage(
        ranked.selectExpr(
            *("node", "size", "keys"),
            f"xxhash64(leader, level, row_rank DIV {rows_per_block}) AS block",
            "nvl(leader, block) AS clan",
            f"int(row_rank % {rows_per_block}) AS place",
        )
    )
