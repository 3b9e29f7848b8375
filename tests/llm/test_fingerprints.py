from __future__ import annotations

import hashlib
import struct

import pytest
from pyspark.sql import functions as F

from cellwatch.llm.fingerprints import (
    NUM_LANES,
    fingerprint,
    fingerprint_similarity,
    update_fingerprint,
)
from cellwatch.runtime import create_local_df
from tests.llm.samples import (
    documents,
    make_documents_from_texts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def reference_fingerprint(text):
    lanes = [0] * NUM_LANES
    for paragraph in filter(words_of, (text or "").split("\n")):
        vector = struct.unpack(
            f"<{NUM_LANES}h",
            hashlib.shake_128(paragraph.encode()).digest(2 * NUM_LANES),
        )
        lanes = [(lane + entry) % 2**32 for lane, entry in zip(lanes, vector)]
    return struct.pack(f"<{NUM_LANES}I", *lanes)


def generate_paragraphs(seeds):
    return "\n".join(generate_text(n, 12).replace("\n", " ") for n in seeds)


def of(text):
    return fingerprint(F.lit(text))


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_fingerprint_is_sum_of_paragraph_vectors(spark, rows):
    actual = (
        with_conflicting_columns(documents(spark, rows))
        .select("text", fingerprint("text"))
        .collect()
    )
    assert len(actual) == len(rows)
    assert all(value == reference_fingerprint(text) for text, value in actual)


def test_fingerprint_ignores_only_paragraph_order_and_blank_lines(spark):
    texts = [
        "a\nb\nb",
        "b\n\n \na\nb\n",
        "a\nb",
        "a\na\nb",
        "a\nb\nB",
        "a b b",
        "a\n" * 2**16,
        "",
    ]
    original, reordered, *others = (
        make_documents_from_texts(spark, texts)
        .select(F.hex(fingerprint("text")))
        .collect()
    )
    assert original == reordered
    assert len({original, *others}) == len(others) + 1


def test_incremental_updates_match_full_recompute_in_any_order(spark):
    original = of(generate_paragraphs(range(9)))
    added = F.lit(generate_paragraphs([20, 21, 3]))
    removed = F.lit(generate_paragraphs([0, 20]))
    fingerprints_df = spark.range(1).select(
        of(generate_paragraphs([*range(1, 9), 21, 3])),
        update_fingerprint(original, added, removed),
        update_fingerprint(
            update_fingerprint(original, deleted=removed), inserted=added
        ),
        update_fingerprint(
            F.lit(None).cast("binary"),
            F.lit(generate_paragraphs([*range(1, 9), 3, 21])),
        ),
    )
    assert len(set(map(bytes, fingerprints_df.first()))) == 1


def test_similarity_estimates_paragraph_jaccard_index(spark):
    pairs = [
        (generate_paragraphs(range(40)), generate_paragraphs(range(n, n + 40)))
        for n in range(0, 41, 4)
    ]
    pairs += [(None, ""), (None, "text")]
    similarity_df = create_local_df(spark, pairs, "one string, other string").select(
        fingerprint_similarity(fingerprint("one"), fingerprint("other"))
    )
    *estimates, both_empty, one_empty = (row[0] for row in similarity_df.collect())
    assert estimates == pytest.approx(
        [(40 - n) / (40 + n) for n in range(0, 41, 4)], abs=0.15
    )
    assert (estimates[0], both_empty, one_empty) == (1, 1, 0)
    assert all(0 <= estimate < 1 for estimate in estimates[1:])
