"""MinHash near-duplicate removal, implemented as a multi-index Hamming join on short signatures.

1. Compute a b-bit signature for each distinct shingle set. The binomial distribution gives a
   Hamming radius that contains matching pairs with high probability.
2. Split the signatures into chunks and enumerate each chunk's allowed errors as keys. By the
   pigeonhole principle, *every* pair within the radius shares a key (see ``hamming``).
3. Compute the distance between signatures that share a key, tile by tile (see ``linking``).
4. Verify the pairs within the radius against their full shingle sets.

Sets without a shared key drop out after step 2, and their text is never shuffled. Bucket sizes are
not capped: a large cluster of near-duplicates is verified against its most central member, and the
remaining pairs are compared in tiles.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.arrays import to_arrow
from cellwatch.llm import linking
from cellwatch.llm.hamming import MultiIndex, BBitMinHash
from cellwatch.llm.linking import JaccardThreshold
from cellwatch.operators.bloom import apply_bloom_filter
from cellwatch.runtime import checkpoint, scratch, stage

# Number of a signature's largest buckets to use for leader selection.
_ANCHOR_KEYS = 24
_KEYS_PER_TASK = 2**20


@dataclass(frozen=True)
class MinHashDedup:
    """Cluster documents whose ``ngram``-word shingle sets meet a Jaccard ``threshold``.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``ngram`` words
    has one shingle. A null or blank text has none and never matches.

    There are no false positives. A pair exactly at the threshold is a match, but may be missed with
    probability at most ``miss_probability``. More similar pairs are missed far less often, and
    identical sets never. ``chunk_errors`` trades keys per document against random key collisions,
    and ``block_rows`` bounds memory per task.
    """

    ngram: int = 5
    threshold: float = 0.8
    signatures: BBitMinHash = BBitMinHash()
    miss_probability: float = 1e-6
    chunk_errors: int = 1
    block_rows: int = 512
    index: MultiIndex = field(init=False)

    def __post_init__(self) -> None:
        if min(self.ngram, self.block_rows) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "ngram and block_rows must be positive, and threshold in (0, 1]"
            )
        radius = self.signatures.radius(self.threshold, self.miss_probability)
        index = MultiIndex(self.signatures.n_hashes, radius, self.chunk_errors)
        object.__setattr__(self, "index", index)

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

        ``component_id`` is the smallest non-null ``doc_id`` in the connected component. Every row
        with that id is marked ``kept``, including duplicate rows.
        """
        components = self._classify(docs).select(
            "row_key.doc_id", "n_shingles", "component_id"
        )
        return components.withColumn("kept", F.expr("doc_id <=> component_id"))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the row with the smallest ``doc_id`` in each component, with all its columns.

        Texts without words are all retained, but rows with the same id and text appear only once.
        """
        return linking.select_representatives(docs, self._classify(docs))

    def _classify(self, docs: DataFrame) -> DataFrame:
        threshold = JaccardThreshold.of(self.threshold)
        with scratch():
            members = stage(self._signed(docs))
            nodes = stage(linking.deduplicate_nodes(members, "sketch"))
            candidates = stage(self._buckets(nodes, threshold))
            shingle_sets = stage(
                linking.load_shingle_sets(docs, candidates, self.ngram)
            )
            candidates = linking.assign_leaders(
                candidates.drop("first"), shingle_sets, threshold, self.block_rows
            )
            tiles = linking.plan_block_pairs(candidates.drop("sketch"), self.block_rows)
            signature_matches = stage(self._within_radius(candidates, tiles))
            leader_edges = linking.get_leader_edges(candidates)
            sets_to_verify = apply_bloom_filter(
                shingle_sets, signature_matches, ["node"]
            )
            verified_edges = linking.compare_tiles(
                sets_to_verify, signature_matches, threshold.reached
            ).select(leader_edges.columns)
            edges = stage(leader_edges.union(verified_edges))
            return checkpoint(linking.assign_components(members, nodes, edges))

    def _signed(self, docs: DataFrame) -> DataFrame:
        """Compute the MinHash signature of each row's shingle set as its ``sketch``."""
        signatures = self.signatures
        return linking.compute_sketches(
            docs,
            self.ngram,
            lambda shingle_sets: signatures.to_arrow(signatures.of(shingle_sets)),
            "binary",
        )

    def _entries(self, nodes: DataFrame) -> DataFrame:
        """Explode each ``node`` into one row per index ``key``."""
        signatures, index = self.signatures, self.index

        def compute_keys(sketches: pa.Array) -> pa.Array:
            return to_arrow(index.keys(signatures.from_arrow(sketches)))

        keys_udf = F.arrow_udf(compute_keys, "array<long>").asNondeterministic()
        return nodes.select("node", keys_udf("sketch").alias("keys")).selectExpr(
            "node", "explode(keys) AS key"
        )

    def _buckets(self, nodes: DataFrame, threshold: JaccardThreshold) -> DataFrame:
        """Return the nodes that share ``keys`` with other nodes.

        The original of a near-duplicate cluster falls in the most and largest shared buckets, which
        gives it the highest ``centrality``.
        """
        # The exploded keys are many times larger than the signature, so partition by key count.
        n_partitions = nodes.count() * len(self.index.masks) // _KEYS_PER_TASK + 1
        repartitioned = nodes.select("node", "sketch").repartition(n_partitions, "node")
        key_counts = linking.count_duplicate_keys(self._entries(repartitioned))
        entries = stage(
            apply_bloom_filter(
                self._entries(nodes), key_counts, ["key"], false_share=0.01
            )
        )
        return (
            linking.collect_shared_keys(entries, key_counts)
            .join(nodes, "node")
            .selectExpr(
                *nodes.columns,
                f"transform(shared, s -> struct(s.key, {threshold.reach('size')} AS reach)) AS keys",
                f"slice(reverse(shared.key), 1, {_ANCHOR_KEYS}) AS anchor",
                "aggregate(shared, 0L, (total, s) -> total + s.count) AS centrality",
            )
        )

    def _within_radius(self, candidates: DataFrame, tiles: DataFrame) -> DataFrame:
        """Return the rows of ``tiles`` that match a signature in their tile within the radius.

        Only signatures are shuffled, not the full shingle sets.
        """
        signatures, index = self.signatures, self.index

        def are_within_radius(left: pa.Table, right: pa.Table) -> np.ndarray:
            return index.are_close(
                *(signatures.from_arrow(table["sketch"]) for table in (left, right))
            )

        sketches = candidates.select("node", "copies", "sketch")
        return linking.compare_tiles(sketches, tiles, are_within_radius)
