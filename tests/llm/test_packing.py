from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from cellwatch.llm import tokens
from cellwatch.llm.packing import (
    SequenceLimits,
    pack_bins,
    build_instruction_examples,
    pack_examples,
)
from cellwatch.llm.queries import (
    INSTRUCTION_LIMITS,
    TOKENIZER_FILE,
    instruction_layout,
    read_corpus_table,
    sequence_layout,
)
from cellwatch.llm.tokens import TOKEN_DTYPE, make_encoder, read_tokenizer
from cellwatch.runtime import create_local_df
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

EOS_TOKEN_ID = 2
FRAGMENTS = [
    *"aZéÉßÿ÷İΣǅŉªµ'sd.,!1 \n\x1c\x85\u00a0\u0301\u030c\u2028漢😀\x00",
    "<|endoftext|>",
    "'ll",
]


@pytest.fixture(scope="module")
def definition(spark):
    return read_tokenizer(spark, TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_within_limits(sequences, limits):
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        lengths = [piece.length for piece in sequence.pieces]
        assert [piece.offset for piece in sequence.pieces] == np.cumsum(
            [0, *lengths[:-1]]
        ).tolist()
        assert (
            len(sequence.ids) // 4 == sum(lengths) == sequence.n_tokens <= limits.tokens
        )
        assert (
            sum(piece.loss_tokens for piece in sequence.pieces) == sequence.loss_tokens
        )
        assert (
            len(lengths) <= limits.segments
            and sequence.loss_tokens <= limits.loss_tokens
        )


def flatten_packed_tokens(sequences):
    """Return a Counter of (doc_id, position, token ID, loss mask) for all packed tokens."""
    return Counter(
        (piece.doc_id, piece.start + n, token, n >= piece.length - piece.loss_tokens)
        for sequence in sequences
        for piece in sequence.pieces
        for n, token in enumerate(
            np.frombuffer(
                sequence.ids, TOKEN_DTYPE, piece.length, 4 * piece.offset
            ).tolist()
        )
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
@pytest.mark.parametrize("cache", [2**20, 8], ids=["roomy cache", "tiny cache"])
def test_encoder_matches_reference_tokenizer(spark, monkeypatch, name, cache):
    monkeypatch.setattr(tokens, "_CACHE_SLOTS", cache)
    monkeypatch.setattr(tokens, "_CACHE_TOKENS", cache)
    definition = read_tokenizer(spark, name)
    rng = random.Random(0)
    encode = make_encoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    batches = [
        ["".join(rng.choices(FRAGMENTS, k=n % 12)) for n in range(3000)]
        for _ in range(4)
    ]
    latin_texts = [f"{chr(n)}x{chr(n)}{chr(n + 1)}. A{chr(n)}," for n in range(0x300)]
    for texts in (*batches, latin_texts, [""]):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [row.tolist() for row in encode(pa.array(texts))] == expected


@pytest.mark.parametrize("normalized", [False, True])
def test_encoder_supports_added_tokens(definition, normalized):
    tokenizer = Tokenizer.from_str(definition)
    added_tokens = ["USER:", "New York", "zork", "so."]
    tokenizer.add_tokens(
        [AddedToken(token, normalized=normalized) for token in added_tokens]
    )
    # The chat turns are synthetic test data.
    texts = [
        "USER: hello",
        "user: hi",
        "in New York, NY",
        "new york",
        "a zork",
        "Zork",
        "So.",
        "",
    ]
    encode = make_encoder(tokenizer.to_str())
    for batch in (texts, texts[:1]):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [row.tolist() for row in encode(pa.array(batch))] == expected


def test_pack_bins_breaks_ties_by_input_order():
    assert pack_bins(np.ones((3, 5), int), np.array([9, 2, 9])) == [[0, 1], [2, 3], [4]]


def test_packing_preserves_parallelism_for_a_few_long_texts(spark, definition):
    docs = spark.range(0, 12, 1, 3).selectExpr(
        "id AS doc_id", "repeat('word ', 50000) AS text"
    )
    partition_ids_df = (
        pack_examples(docs, definition, EOS_TOKEN_ID)
        .select(F.spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() == 3


@given(
    st.lists(st.tuples(st.integers(1, 20), st.just(1), st.integers(0, 9)), min_size=1)
)
@settings(deadline=None)
def test_pack_bins_assigns_all_items_and_closes_bins_only_when_nothing_fits(items):
    demands = np.array(items).T
    capacity = np.array([20, 3, 9])
    bins = pack_bins(demands, capacity)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(items))
    )
    for bin_index, bin_items in enumerate(bins):
        remaining = capacity - demands[:, bin_items].sum(axis=1)
        assert (remaining >= 0).all()
        assert all(
            (demands[:, item] > remaining).any()
            for later_bin in bins[bin_index + 1 :]
            for item in later_bin
        )


def test_pack_bins_pairs_items_with_complementary_demands():
    long_prompts = [(50, 1, 5)] * 20
    long_answers = [(50, 1, 45)] * 20
    assert (
        len(pack_bins(np.array(long_prompts + long_answers).T, np.array([100, 8, 50])))
        == 20
    )


def test_instruction_packing_respects_token_segment_and_loss_limits(
    spark, definition, ids_of
):
    # The instructions and answers are synthetic test data.
    sizes = [11 * n % 30 for n in range(299)] + [219]
    rows = [
        (n, generate_text(-n, 7 * n % 45) or None, generate_text(n, size))
        for n, size in enumerate(sizes)
    ]
    examples = create_local_df(
        spark, rows, "doc_id long, ask string, text string"
    ).coalesce(2)
    limits = SequenceLimits(tokens=256, segments=4, loss_tokens=96)
    packed_df = pack_examples(
        examples, definition, EOS_TOKEN_ID, limits, prompt="ask", pool_size=120
    )
    sequences = packed_df.collect()
    assert_within_limits(sequences, limits)
    assert flatten_packed_tokens(sequences) == Counter(
        (doc_id, position, token, position >= len(ids_of(prompt)))
        for doc_id, prompt, text in rows
        for position, token in enumerate([*ids_of(prompt), *ids_of(text), EOS_TOKEN_ID])
    )
    assert (
        len(sequences)
        <= 1.1 * sum(s.loss_tokens for s in sequences) / limits.loss_tokens
    )
    piece_counts = Counter(
        piece.doc_id for sequence in sequences for piece in sequence.pieces
    )
    assert all(
        piece_counts[doc_id] == 1 for doc_id, _, text in rows if len(ids_of(text)) < 90
    )
    assert "Exchange" not in get_physical_plan(packed_df)


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_edge_case_tokens_are_packed_exactly_once(spark, definition, ids_of, rows):
    docs = with_conflicting_columns(documents(spark, rows), "prompt", "ids", "pieces")
    sequences = pack_examples(docs, definition, EOS_TOKEN_ID).collect()
    assert_within_limits(sequences, SequenceLimits())
    assert flatten_packed_tokens(sequences) == Counter(
        (doc_id, position, token, True)
        for doc_id, text, *_ in rows
        for position, token in enumerate([*ids_of(text), EOS_TOKEN_ID])
    )


def test_packing_is_independent_of_row_order(spark, definition):
    rows = [(n % 50, generate_text(n, n % 60), "en", "src", 0) for n in range(200)]
    forward_result, reversed_result = (
        pack_examples(
            docs.coalesce(1), definition, EOS_TOKEN_ID, SequenceLimits(tokens=128)
        ).collect()
        for docs in (documents(spark, rows), documents(spark, rows[::-1]))
    )
    assert forward_result == reversed_result


def test_sample_corpus_is_packed_with_little_padding(spark, medium_dir, ids_of):
    pieces = sequence_layout(spark, medium_dir).orderBy("start").collect()
    pieces_by_doc = defaultdict(list)
    for piece in pieces:
        pieces_by_doc[piece.doc_id].append(piece)
    for doc in read_corpus_table(spark, medium_dir, "documents").collect():
        ids = np.array([*ids_of(doc.text), EOS_TOKEN_ID], TOKEN_DTYPE)
        offset = 0
        for piece in pieces_by_doc[doc.doc_id]:
            checksum = zlib.crc32(ids[offset : offset + piece.length].tobytes())
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (
                offset,
                len(ids),
                checksum,
            )
            offset += piece.length
        assert offset == len(ids)
    total_capacity = 4096 * len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.99 * total_capacity


def test_instruction_examples_use_previous_turn_as_prompt(spark):
    # The chat turns are synthetic test data.
    turns = [
        *[(1, 1, "user", "q"), (1, 1, "user", "p"), (1, 2, "assistant", "a")],
        *[(1, 3, "assistant", None)] * 2,
        *[(2, 0, None, "n"), (2, 1, "assistant", "b"), (2, None, "assistant", "c")],
    ]
    turns_df = create_local_df(
        spark, turns, "conv_id long, turn int, role string, text string"
    )
    actual = build_instruction_examples(
        with_conflicting_columns(turns_df, "prompt", "doc_id")
    ).collect()
    expected = [((1, 2), "q", "a"), ((2, 1), "n", "b"), ((2, None), None, "c")]
    assert Counter(actual) == Counter([*expected, *[((1, 3), None, None)] * 2])
    assert build_instruction_examples(turns_df.limit(0)).collect() == []


def test_instruction_layout_applies_loss_to_answers_and_respects_limits(
    spark, large_dir, ids_of
):
    turns = read_corpus_table(spark, large_dir, "conversations").collect()
    texts = {row[:2]: row.text for row in turns}
    expected = {}
    for conv_id, turn, _, text in (row for row in turns if row.role == "assistant"):
        n_loss = len(ids_of(text)) + 1
        expected[conv_id, turn] = [
            len(ids_of(texts[conv_id, turn - 1])) + n_loss,
            n_loss,
        ]
    pieces = instruction_layout(spark, large_dir).toPandas().assign(segments=1)
    examples = pieces.groupby(["conv_id", "turn"])[["length", "loss_tokens"]].sum()
    assert dict(zip(examples.index, examples.to_numpy().tolist())) == expected
    usage = pieces.groupby("sequence_id")[["length", "segments", "loss_tokens"]].sum()
    assert (usage.max() <= INSTRUCTION_LIMITS).all()
    assert (usage.mean() / INSTRUCTION_LIMITS).max() > 0.9


@pytest.mark.parametrize("scarce", SequenceLimits._fields)
def test_instruction_packing_saturates_tightest_limit(
    spark, large_dir, definition, scarce
):
    examples = build_instruction_examples(
        read_corpus_table(spark, large_dir, "conversations")
    )
    limit = getattr(INSTRUCTION_LIMITS, scarce) // 2
    limits = INSTRUCTION_LIMITS._replace(**{scarce: limit})
    sequences = pack_examples(
        examples, definition, EOS_TOKEN_ID, limits, prompt="prompt"
    ).collect()
    assert_within_limits(sequences, limits)
    usages = [
        SequenceLimits(seq.n_tokens, len(seq.pieces), seq.loss_tokens)
        for seq in sequences
    ]
    assert np.mean([getattr(usage, scarce) for usage in usages]) > 0.95 * limit
