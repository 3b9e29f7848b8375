"""Pack examples into training sequences under multiple capacity constraints.

Each example consumes capacity in three dimensions: tokens, segments and loss tokens. Sequences are
filled one at a time using the dot-product heuristic for vector bin packing (Panigrahy et al.,
2011). Among the examples that fit, it selects the one whose demand vector has the largest dot
product with the remaining capacity, with each dimension weighted by its scarcity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellwatch.llm.frames import (
    get_doc_id_type,
    iter_text_slices,
    use_small_batches,
    sanitize_text,
)
from cellwatch.llm.tokens import TOKEN_DTYPE, make_encoder
from cellwatch.llm.words import RaggedArray

# Controls how strongly the scarcest dimension is weighted over those with spare capacity.
_SCARCITY_EXPONENT = 4
# Flush a pool at this many tokens, even if it has fewer than pool_size segments.
_POOL_TOKENS = 2**23
_BATCH_TOKENS = 2**18
_SEQUENCES_PER_TASK = 2**33


class SequenceLimits(NamedTuple):
    """Maximum capacity of a single sequence in each dimension."""

    tokens: int = 4096
    segments: int = 4096
    loss_tokens: int = 4096


class _Segment(NamedTuple):
    doc_id: Any
    start: int
    doc_tokens: int
    loss_tokens: int
    ids: np.ndarray


def pack_examples(
    examples_df: DataFrame,
    tokenizer: str,
    end_token_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    pool_size: int = 2048,
) -> DataFrame:
    """Tokenize and pack ``examples_df`` (``doc_id``, ``text``), returning one row per sequence.

    ``tokenizer`` is the output of ``read_tokenizer``. Each example consists of the tokens of the
    optional ``prompt`` column, which are masked from the loss, followed by the text tokens and
    ``end_token_id``, which count toward it. An example is split only if it exceeds a limit on its
    own. Null texts are treated as empty, so every row, including duplicates, produces at least the
    end token.

    Each sequence has a unique ``sequence_id``, ``n_tokens``, ``loss_tokens``, its unpadded ``ids``
    encoded as little-endian uint32, and its segments in ``pieces``. A segment covers ``length`` of
    the ``doc_tokens`` tokens in example ``doc_id``, beginning at ``start``. It is located at
    ``offset`` in the sequence, and its last ``loss_tokens`` tokens count toward the loss.

    No shuffle is required. Each task packs its own partition, ``pool_size`` segments at a time, and
    carries its last, partially filled sequence over to the next pool. This leaves about one partial
    sequence per partition. The result depends on partitioning, but not on row order within a
    partition.
    """
    if min(*limits, pool_size) < 1:
        raise ValueError("the limits and pool_size must be positive")
    schema = StructType.fromDDL(
        "sequence_id long, n_tokens long, loss_tokens long, ids binary, pieces array<struct<"
        f"doc_id: {get_doc_id_type(examples_df)}, start: long, length: long, doc_tokens: long, "
        "offset: long, loss_tokens: long>>"
    )
    arrow_schema = to_arrow_schema(schema)
    tokenizer_bc = examples_df.sparkSession.sparkContext.broadcast(tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        segments = _tokenize_segments(
            batches, lambda: make_encoder(tokenizer_bc.value), end_token_id, limits
        )
        packed = chain.from_iterable(_pack_in_pools(segments, limits, pool_size))
        while sequences := list(islice(packed, max(_BATCH_TOKENS // limits.tokens, 1))):
            rows = [
                _build_sequence_row(seq_id, seq)
                for seq_id, seq in enumerate(sequences, next_id)
            ]
            next_id += len(rows)
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)
        # The Python worker is reused across tasks, so release the memory the tokenizer has freed.
        pa.system_memory_pool().release_unused()
        pa.default_memory_pool().release_unused()

    use_small_batches(examples_df.sparkSession)
    texts_df = examples_df.select(
        "doc_id",
        sanitize_text(prompt or F.lit("")).alias("prompt"),
        sanitize_text("text").alias("text"),
    )
    return texts_df.sortWithinPartitions(
        F.xxhash64(*texts_df.columns), "doc_id"
    ).mapInArrow(pack_partition, schema)


def build_instruction_examples(
    turns_df: DataFrame, response_role: str = "assistant"
) -> DataFrame:
    """Build one example per response in ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``prompt`` is the text of the previous turn, or null if that turn is missing or is also a
    response. Duplicate prompt rows are resolved by taking the maximum text. ``doc_id`` is a struct
    of ``conv_id`` and ``turn``. Adjacent turns are paired with a self-join, so a whole conversation
    is never collected into one group, regardless of its length.
    """
    is_response = F.col("role").eqNullSafe(response_role)
    prompts_df = (
        turns_df.where(~is_response)
        .groupBy("conv_id", F.try_add("turn", F.lit(1)).alias("turn"))
        .agg(F.max("text").alias("prompt"))
    )
    responses_df = turns_df.where(is_response).select("conv_id", "turn", "text")
    return responses_df.join(prompts_df, ["conv_id", "turn"], "left").selectExpr(
        "struct(conv_id, turn) AS doc_id", "prompt", "text"
    )


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Pack items into bins and return the item indices for each bin.

    ``demands`` has one row per dimension and one column per item. Ties go to the lowest index.
    """
    if (demands > capacity[:, None]).any():
        raise ValueError("an item exceeds the capacity of a bin")
    norm_demands = demands / capacity[:, None]
    total_demand = norm_demands.sum(axis=1)
    weights = (
        total_demand / max(total_demand.max(), 1e-300)
    ) ** _SCARCITY_EXPONENT / capacity
    unassigned = np.ones(demands.shape[1], bool)
    bins = []
    while unassigned.any():
        remaining = capacity.copy()
        fits = unassigned.copy()
        bins.append([])
        while fits.any():
            best_idx = int(
                np.where(fits, (weights * remaining) @ norm_demands, -1).argmax()
            )
            bins[-1].append(best_idx)
            remaining -= demands[:, best_idx]
            unassigned[best_idx] = fits[best_idx] = False
            fits &= (demands <= remaining[:, None]).all(axis=0)
    return bins


def _tokenize_segments(
    batches: Iterable[pa.RecordBatch],
    load_encoder: Callable[[], Callable[[pa.Array], RaggedArray]],
    end_token_id: int,
    limits: SequenceLimits,
) -> Iterator[_Segment]:
    encode = None
    end_token = np.array([end_token_id], TOKEN_DTYPE)
    for batch in batches:
        encode = encode or load_encoder()
        for row_slice in iter_text_slices(batch["prompt"], batch["text"]):
            doc_ids, prompts, texts = batch[row_slice].columns
            for doc_id, prompt_ids, text_ids in zip(
                doc_ids.to_pylist(), encode(prompts), encode(texts)
            ):
                yield from _split_into_segments(
                    doc_id,
                    np.concatenate([prompt_ids, text_ids, end_token]),
                    len(prompt_ids),
                    limits,
                )


def _split_into_segments(
    doc_id: Any, ids: np.ndarray, prompt_length: int, limits: SequenceLimits
) -> Iterator[_Segment]:
    """Split an example into the fewest segments that each fit in an empty sequence."""
    start = 0
    while start < len(ids):
        loss_start = max(start, prompt_length)
        end = min(len(ids), start + limits.tokens, loss_start + limits.loss_tokens)
        yield _Segment(
            doc_id, start, len(ids), max(end - loss_start, 0), ids[start:end]
        )
        start = end


def _pack_in_pools(
    segments: Iterable[_Segment], limits: SequenceLimits, pool_size: int
) -> Iterator[list[list[_Segment]]]:
    def pack_pool(pool: list[_Segment]) -> list[list[_Segment]]:
        demands = np.array(
            [(len(segment.ids), 1, segment.loss_tokens) for segment in pool]
        ).T.copy()
        return [
            [pool[idx] for idx in indices]
            for indices in pack_bins(demands, np.array(limits))
        ]

    carryover, pool, pool_tokens = [], [], 0
    for segment in segments:
        if len(pool) >= pool_size or pool_tokens >= _POOL_TOKENS:
            *completed, carryover = pack_pool(carryover + pool)
            pool, pool_tokens = [], 0
            yield completed
        pool.append(segment)
        pool_tokens += len(segment.ids)
    if pool:
        yield pack_pool(carryover + pool)


def _build_sequence_row(sequence_id: int, segments: list[_Segment]) -> dict[str, Any]:
    segment_metadata, offset = [], 0
    for doc_id, start, doc_tokens, loss_tokens, ids in segments:
        segment_metadata.append(
            (doc_id, start, len(ids), doc_tokens, offset, loss_tokens)
        )
        offset += len(ids)
    return {
        "sequence_id": sequence_id,
        "n_tokens": offset,
        "loss_tokens": sum(segment.loss_tokens for segment in segments),
        "ids": b"".join(segment.ids for segment in segments),
        "pieces": segment_metadata,
    }
