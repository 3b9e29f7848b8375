"""Mix sources to target weights, interleaved so that the weights hold in any contiguous range.

Each source's documents are randomly ordered, repeated as needed to reach its target, and split into
blocks with a fixed word count. A van der Corput sequence, mapped through the cumulative weights,
assigns a source to each slot of the mix, and a source's n-th slot gets its n-th block. In any range
of slots, the error in a source's count is then logarithmic in the length of the mix, whereas with
random sampling it would grow with the square root of the range's length.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.frames import (
    skew_safe_lookup,
    row_key,
    add_running_total,
    iter_text_slices,
    use_small_batches,
    sanitize_text,
)
from cellwatch.llm.words import WHITESPACE_PATTERN, WORD_CHAR_PATTERN, split_words
from cellwatch.operators.ranking import rank_rows
from cellwatch.runtime import create_local_df, get_shuffle_partitions, stage

# Number of sources a task sums, or blocks of one source it schedules, at a time.
_SCHEDULE_CHUNK_SIZE = 2**16


@dataclass(frozen=True)
class MixPlan:
    """A plan for a mix. It holds no text, so planning shuffles only a few numbers per document.

    ``documents`` has every input row's ``doc_id``, ``source``, ``size`` in words, ``source_size``
    and ``target``. Each row of ``pieces`` maps ``length`` words of a document, beginning at word
    ``start``, to ``slot_offset`` within a ``slot`` for one ``epoch`` of its source. Both identify
    input rows by the surrogate key ``serial``.
    """

    documents: DataFrame
    pieces: DataFrame
    n_slots: int

    def usage(self) -> DataFrame:
        """Return ``documents`` with the words ``taken`` across all epochs and the ``first_slot``."""
        doc_usage = self.pieces.groupBy("serial").agg(
            F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        )
        return (
            self.documents.join(doc_usage, "serial", "left")
            .fillna(0, "taken")
            .drop("serial")
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` once per epoch that uses them, ordered by start position.

        The document in which a source reaches its target is truncated after the last selected word.
        Rows with the same id, source and text are treated as interchangeable.
        """
        epoch_usage = self.pieces.groupBy("serial", "row_key", "size", "epoch").agg(
            F.sum("length").alias("taken"),
            F.min(F.struct("slot", "slot_offset")).alias("place"),
        )
        keyed_docs = docs.select(
            row_key(docs, "source", "text"), F.struct("*").alias("row")
        )
        words = F.split("row.text", f"(?<={WORD_CHAR_PATTERN})(?={WHITESPACE_PATTERN})")
        truncated_text = F.when(
            F.expr("taken < size"), F.array_join(F.slice(words, 1, F.col("taken")), "")
        )
        n_partitions = get_shuffle_partitions(docs.sparkSession)
        return (
            keyed_docs.dropDuplicates(["row_key"])
            .join(epoch_usage, "row_key")
            .select(
                "place",
                F.col("row").withField(
                    "text", truncated_text.otherwise(F.col("row.text"))
                ),
            )
            .toDF("place", "row")
            .repartitionById(
                n_partitions,
                F.expr(f"int(place.slot * {n_partitions} DIV {self.n_slots or 1})"),
            )
            .sortWithinPartitions("place")
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Column,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the word count of ``docs`` (``doc_id``, ``source``, ``text``).

    ``weights`` is either a mapping from source to weight or a column expression over ``source``,
    ``source_size`` and ``source_index``, the source's rank in code point order. Null is a valid
    source and sorts last; sources without a weight are not sampled. No source is used more than
    ``max_epochs`` times, and any shortfall is redistributed among the others. Each source
    contributes its target, rounded to a whole word. There is no limit on the number of sources.

    Texts without words have size 0 and are never selected. Duplicate rows are counted separately.
    The plan depends on the rows and the seed, not on how the input is partitioned.
    """
    if budget < 0 or max_epochs <= 0 or block_words < 1:
        raise ValueError(
            "budget must not be negative; max_epochs and block_words must be positive"
        )
    doc_sizes = stage(
        _compute_doc_sizes(docs).withColumn("serial", F.monotonically_increasing_id())
    )
    targets = add_capped_targets(
        stage(_add_source_weights(doc_sizes, weights)), budget, max_epochs
    )
    quotas = targets.selectExpr(
        *("source", "source_index", "source_size", "target"),
        f"least(bigint(bround(target)), floor({float(max_epochs)}D * source_size)) AS quota",
        f"(quota + {block_words - 1}) DIV {block_words} AS n_blocks",
        f"source_index DIV {_SCHEDULE_CHUNK_SIZE} AS run",
    )
    sources = stage(
        add_running_total(
            quotas, "n_blocks", [], "run", ["source_index"], "first_block"
        )
    )
    ((n_slots,),) = sources.selectExpr("nvl(sum(n_blocks), 0)").collect()
    join_key = F.expr("nvl(concat('=', source), '') AS key")
    documents = skew_safe_lookup(
        doc_sizes, join_key, sources.select(join_key, "*").drop("source", "run")
    )
    schedule = build_source_schedule(sources, n_slots)
    pieces = _split_into_blocks(documents, block_words, seed).join(schedule, "block")
    return MixPlan(
        documents.select(
            "serial", "row_key.doc_id", "source", "size", "source_size", "target"
        ),
        pieces.drop("block").withColumn("doc_id", F.col("row_key.doc_id")),
        n_slots,
    )


def round_robin_weights(*weights: float) -> Column:
    """Return a column for ``mix_sources`` that assigns ``weights`` round-robin to sorted sources."""
    return F.lit(list(map(float, weights)))[
        (F.col("source_index") % len(weights)).cast("int")
    ]


def add_capped_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add ``target``: a share of the budget by ``weight``, capped at ``max_epochs`` times the size.

    Each iteration scans the materialized ``sources`` and redistributes the shortfall of the capped
    ones, until no additional source reaches its cap.
    """
    max_words = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (max_words <= words_per_weight * weight)
        word_sums = F.sum("source_size"), F.sum(
            F.when(is_capped, F.col("source_size")).otherwise(0)
        )
        summary = sources.agg(
            F.count_if(is_capped), F.sum(F.when(~is_capped, weight)), *word_sums
        )
        ((n_capped, uncapped_weight, total_words, capped_words),) = summary.collect()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(words_per_weight * weight, max_words)
            )
        remaining_words = budget * total_words - max_epochs * capped_words
        words_per_weight = remaining_words / float(uncapped_weight)
        prev_n_capped = n_capped


def build_source_schedule(sources: DataFrame, n_slots: int) -> DataFrame:
    """Map each ``slot`` to a ``block``, where a source has ``n_blocks`` starting at ``first_block``.

    Scaled by 2^k, the first 2^k van der Corput points cover every integer below 2^k exactly once.
    Each source therefore gets one point per block, and points beyond the last block are skipped.
    Reversing a point's bits gives its step in the sequence, and ranks are computed from those bits
    without a sort.
    """
    bits = max(n_slots - 1, 0).bit_length()

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high, points = (column.to_numpy() for column in batch.columns)
            steps = np.zeros_like(points)
            for bit in range(bits):
                steps |= (points >> bit & 1) << (bits - 1 - bit)
            slot = _count_prior_hits(steps, points, bits, 0, n_slots)
            rank = _count_prior_hits(steps, points, bits, low, high)
            yield pa.record_batch({"slot": slot, "block": low + rank})

    return (
        sources.where("n_blocks > 0")
        .selectExpr("first_block AS low", "first_block + n_blocks AS high")
        .selectExpr(
            "*", f"explode(sequence(low, high - 1, {_SCHEDULE_CHUNK_SIZE})) AS run"
        )
        .repartition(n_slots // (16 * _SCHEDULE_CHUNK_SIZE) + 1, "run")
        .selectExpr(
            "low",
            "high",
            f"explode(sequence(run, least(run + {_SCHEDULE_CHUNK_SIZE}, high) - 1))",
        )
        .mapInArrow(assign_slots, "slot long, block long")
    )


def _count_prior_hits(
    steps: np.ndarray,
    points: np.ndarray,
    bits: int,
    low: np.ndarray | int,
    high: np.ndarray | int,
) -> np.ndarray:
    """For each step, count the earlier steps whose point falls in ``[low, high)``.

    Each set bit of a step corresponds to the earlier steps that first differ from it at that bit.
    Their points are evenly spaced, so they can be counted by division.
    """
    hits = np.zeros_like(steps)
    for bit in range(bits):
        stride = 1 << (bits - bit)
        offset = points % (stride // 2)
        hits += (steps >> bit & 1) * (
            (high - 1 - offset) // stride - (low - 1 - offset) // stride
        )
    return hits


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Pack each source's documents into blocks up to its quota, in a new random order per epoch."""
    bucket_bits = (4 * get_shuffle_partitions(documents.sparkSession)).bit_length()
    doc_epochs = (
        documents.where("size > 0 AND quota > 0")
        .selectExpr(
            "*", "explode(sequence(0, int((quota - 1) DIV source_size))) AS epoch"
        )
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "row_key"))
        .withColumn("bucket", F.shiftright("draw", 64 - bucket_bits))
    )
    order_by = ["draw", "row_key", "serial"]
    return (
        add_running_total(
            doc_epochs, "size", ["source_index", "epoch"], "bucket", order_by, "before"
        )
        .selectExpr("*", "epoch * source_size + before AS head")
        .selectExpr("*", "least(head + size, quota) AS tail")
        .where("head < quota")
        .selectExpr(
            "*",
            f"explode(sequence(head DIV {block_words}, (tail - 1) DIV {block_words})) AS rank",
        )
        .selectExpr("*", f"greatest(head, rank * {block_words}) AS cut")
        .selectExpr(
            "first_block + rank AS block",
            f"cut % {block_words} AS slot_offset",
            "cut - head AS start",
            f"least(tail, (rank + 1) * {block_words}) - cut AS length",
            *("serial", "row_key", "source", "size", "epoch"),
        )
    )


def _add_source_weights(
    doc_sizes: DataFrame, weights: Mapping[str | None, float] | Column
) -> DataFrame:
    """Return one row per source with its size, index and ``weight``.

    Weights are cast to decimal so that their sums do not depend on row order.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = rank_rows(source_sizes, [F.asc_nulls_last("source")]).selectExpr(
        "source", "source_size", "row_rank AS source_index"
    )
    if not isinstance(weights, Column):
        weights_df = create_local_df(
            doc_sizes.sparkSession, weights.items(), "name string, given double"
        )
        sources = sources.join(weights_df, F.expr("source <=> name"), "left")
        weights = F.col("given")
    validated_weight = F.when(
        weights < 0, F.raise_error("weights must not be negative")
    ).otherwise(weights)
    return sources.withColumn(
        "weight", F.nvl(validated_weight, F.lit(0)).cast("decimal(38, 16)")
    )


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's ``row_key``, ``source`` and ``size`` in words.

    Texts are streamed through ``mapInArrow``. With a scalar UDF, Spark would buffer a copy of each
    text on the heap until its result returned, allocating a full memory page per task.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            sizes = [
                np.diff(split_words(texts[text_slice]).offsets)
                for text_slice in iter_text_slices(texts)
            ]
            yield batch.drop_columns("text").append_column(
                "size", pa.array(np.concatenate(sizes))
            )

    use_small_batches(docs.sparkSession)
    keyed_docs = docs.select(
        row_key(docs, "source", "text"),
        F.col("source").cast("string"),
        sanitize_text("text").alias("text"),
    )
    return keyed_docs.mapInArrow(
        count_words, keyed_docs.drop("text").schema.add("size", "long")
    )
