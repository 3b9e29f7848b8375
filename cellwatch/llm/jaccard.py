"""Exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

Let A have one row per distinct shingle set and one column per shingle, so that A @ A.T contains all
pairwise overlaps. At threshold t, sets of n and m shingles must share t * (n + m) / (1 + t)
shingles, which is at least ceil(t * n). These bounds keep the product sparse:

1. Prefilter: drop rows with too many shingles that appear in no other row.
2. Prefix filter: with columns sorted by ascending frequency, two matching rows must overlap in
   their *prefixes*, which exclude the last ceil(t * n) - 1 shingles (Chaudhuri et al., 2006).
   Boilerplate rarely falls in a prefix.
3. Positional filter: if two rows first overlap late in a prefix, few shingles remain to be shared,
   which bounds the size of the matching row (Xiao et al., 2008). This prunes texts that fill the
   same template with different content.
4. Verification: split the remaining product into tiles (see ``linking``), multiply each tile in one
   task, and discard pairs below their overlap bound.

Counting links among g distinct but mutually similar sets takes (g / block_rows)^2 tiles. When only
the connected components are needed, such sets are assigned to a leader and need no tiles.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm import linking
from cellwatch.llm.linking import JaccardThreshold
from cellwatch.runtime import checkpoint, scratch, stage

# Step 1 samples this multiple of (1 - threshold), the fraction of unique shingles a row may have.
_PREFILTER_MARGIN = 1.75
_ANCHOR_SHINGLES = 6


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``ngram``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``ngram`` words
    has one shingle. A text that is null or has no words has no shingles and is never linked.
    ``block_rows`` bounds memory per task and does not affect the results.
    """

    ngram: int = 5
    threshold: float = 0.8
    block_rows: int = 512

    def __post_init__(self) -> None:
        if self.ngram < 1 or self.block_rows < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "ngram and block_rows must be positive, and threshold in (0, 1]"
            )

    def classes(self, docs: DataFrame, count_links: bool = True) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` per row.

        ``component_id`` is the smallest non-null ``doc_id`` in the connected component. ``n_links``
        counts the other directly linked rows, including exact copies and duplicate rows.
        """
        columns = ["row_key.doc_id", "n_shingles", "component_id"] + [
            "n_links"
        ] * count_links
        return self._classify(docs, count_links).select(*columns)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest ``doc_id`` in each connected component.

        Texts with no words are all kept, but rows with the same id and text are kept only once.
        """
        return linking.select_representatives(
            docs, self._classify(docs, count_links=False)
        )

    def _classify(self, docs: DataFrame, count_links: bool) -> DataFrame:
        with scratch():
            members = stage(self._profiles(docs))
            nodes = stage(linking.deduplicate_nodes(members))
            sets = stage(
                linking.load_shingle_sets(
                    docs, stage(self._screen(members, nodes)), self.ngram
                )
            )
            prefixes = stage(self._prefixes(sets))
            if count_links:
                prefixes = prefixes.selectExpr("*", "bigint(NULL) AS leader")
            else:
                prefixes = linking.assign_leaders(
                    prefixes, sets, self._exact, self.block_rows
                )
            tile_edges = self._multiply(
                sets, linking.plan_block_pairs(prefixes, self.block_rows)
            )
            edges = stage(linking.get_leader_edges(prefixes).union(tile_edges))
            return checkpoint(linking.assign_components(members, nodes, edges))

    @property
    def _exact(self) -> JaccardThreshold:
        return JaccardThreshold.of(self.threshold)

    @property
    def _least_overlap(self) -> str:
        numerator, denominator = self._exact
        return f"((size * {numerator} + {denominator - 1}) DIV {denominator})"

    def _profiles(self, docs: DataFrame) -> DataFrame:
        """Identify each row's shingle set and sample it into a ``sketch`` for the prefilter."""
        max_hash = np.uint64(
            min(int(_PREFILTER_MARGIN * (1 - self.threshold) * 2**64), 2**64 - 1)
        )
        return linking.compute_sketches(
            docs,
            self.ngram,
            lambda sets: sets.where(sets.values <= max_hash).to_arrow(),
            "array<long>",
        )

    def _screen(self, members: DataFrame, nodes: DataFrame) -> DataFrame:
        """Filter to the sets that may have a match.

        A set with too many unique shingles in a sample of the columns also has too many overall.
        The sample therefore prunes most sets without any false negatives.
        """
        unique_counts = (
            members.selectExpr("node", "explode(sketch) AS shingle")
            .groupBy("shingle")
            .agg(F.min("node").alias("node"), F.max("node").alias("last"))
            .where("node = last")
            .groupBy("node")
            .count()
        )
        is_candidate = f"size - nvl(count, 0) >= {self._least_overlap}"
        return nodes.join(unique_counts, "node", "left").where(is_candidate)

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Compute each set's shared prefix shingles (``keys``), ``anchor`` and ``centrality``.

        The anchor holds the smallest hashes after the prefix, which near-duplicates tend to share.
        Centrality is the number of common shingles minus the number of rare ones, and is highest
        for the original in a group of near-duplicates.
        """
        entries = sets.selectExpr("node", "explode(shingles) AS key")
        prefix_len = f"int(size(shared) - {self._least_overlap} + 1)"
        with_reach = (
            f"(s, n) -> struct(s.key, {self._exact.reach('size(shared) - n')} AS reach)"
        )
        suffix_keys = f"sort_array(slice(shared.key, {prefix_len}, int(size)))"
        common_shingles = (
            "filter(shared, s -> 2 * s.count >= shared[int(size(shared) / 2)].count)"
        )
        return (
            linking.collect_shared_keys(entries, linking.count_duplicate_keys(entries))
            .join(sets.select("node", "size"), "node")
            .where(f"{prefix_len} > 0")
            .selectExpr(
                "node",
                "size",
                f"transform(slice(shared, 1, {prefix_len}), {with_reach}) AS keys",
                f"slice({suffix_keys}, 1, {_ANCHOR_SHINGLES}) AS anchor",
                f"2 * size({common_shingles}) - size AS centrality",
            )
        )

    def _multiply(self, sets: DataFrame, tiles: DataFrame) -> DataFrame:
        """Return ``n_links`` and a same-component ``neighbour`` for each linked set per tile."""
        edges = linking.compare_tiles(sets, tiles, self._exact.reached)
        return edges.select("node", "neighbour", "n_links")
