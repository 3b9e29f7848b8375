from __future__ import annotations

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwatch.llm.frames import map_texts, iter_text_slices
from cellwatch.llm.words import shingles, split_terms, split_words
from tests.llm.samples import EDGE_CASE_TEXTS, words_of

TEXTS_STRATEGY = st.lists(st.text("abAé漢😀\x00\u00a0 \n\t.", max_size=60), max_size=6)


def assert_hashes_match_equality(hashes, items):
    """Assert that two items have the same hash if and only if they are equal."""
    pairs = set(zip(hashes, items, strict=True))
    assert len(pairs) == len(set(hashes)) == len(set(items))


@given(TEXTS_STRATEGY, st.integers(1, 4), st.booleans())
@settings(deadline=None)
def test_shingle_hashes_match_word_tuple_equality(texts, width, keep_short):
    expected = [
        [tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)]
        or [tuple(words)] * (keep_short and bool(words))
        for words in map(words_of, texts)
    ]
    actual = shingles(
        split_words(pa.array(texts, pa.string())).hashes(), width, keep_short
    )
    assert actual.sizes.tolist() == [len(row) for row in expected]
    assert_hashes_match_equality(
        actual.values.tolist(), [item for row in expected for item in row]
    )


def test_word_hash_depends_on_every_byte_regardless_of_length():
    words = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(45)
        for suffix_len in range(45)
    ] * 2
    assert_hashes_match_equality(
        split_words(pa.array([" ".join(words)])).hashes().values.tolist(), words
    )


def test_split_terms_returns_lowercase_alphanumeric_tokens_with_original_spans():
    text = "“Größe”, GRÖẞE — größe… it's 2.0\u00a0ÉTÉ 😀 漢字"
    terms = split_terms(pa.array(["first text", text]))
    matches = list(regex.finditer(r"[\p{L}\p{N}]+", text))
    assert_hashes_match_equality(
        terms.hashes()[1].tolist(), [match[0].lower() for match in matches]
    )
    spans = [
        terms.code_point_span(1, index, index) for index in range(2, 2 + len(matches))
    ]
    assert spans == [match.span() for match in matches]


def test_slices_cover_batch_in_order():
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS] * 2)
    slices = list(iter_text_slices(texts))
    assert len(slices) > 1
    assert pa.concat_arrays([texts[text_slice] for text_slice in slices]) == texts


def test_invalid_utf8_does_not_fail_job(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT CAST(X'61FF2062' AS STRING) AS text")
    term_count = map_texts(
        lambda texts: pa.array(split_terms(texts).hashes().sizes), "text", "long"
    )
    assert malformed_df.select(term_count).first()[0] == 2
