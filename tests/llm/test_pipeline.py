from __future__ import annotations

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cellwatch.files import Folder
from cellwatch.llm.queries import TOKENIZER_FILE, read_corpus_table
from cellwatch.llm.tokens import read_tokenizer
from cellwatch.runtime import create_local_df, get_shared_folder, stage
from corpus_pipeline import COLUMNS, STAGES
from tests.llm.samples import (
    LABELS_SCHEMA,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)

# The toxic term, low-quality documents and near-duplicates are synthetic test data.
CLEAN_DOCS = {1000 + n: generate_text(n, 100 + n % 50) for n in range(300)}
TOXIC_DOCS = {
    2000 + n: f"{generate_text(-n - 1, 60)} zorkwit {generate_text(n + 0.5, 40)}"
    for n in range(60)
}
LOW_QUALITY_DOCS = {
    3000 + n: " | ".join(words_of(generate_text(f"junk {n}", 50))) for n in range(20)
}
NEAR_DUPLICATE_DOCS = {
    4000 + n: replace_random_words(CLEAN_DOCS[1000 + n % 7], n, n % 2)
    for n in range(30)
}


def write_tables(spark, folder, rows, labels):
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "kept", "node", "taken", "prompt"
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    create_local_df(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = CLEAN_DOCS | TOXIC_DOCS | LOW_QUALITY_DOCS | NEAR_DUPLICATE_DOCS
    rows = [(n, text, "en", f"src{n % 3}", len(text)) for n, text in texts.items()]
    labels = [
        (n, int(n not in LOW_QUALITY_DOCS), int(n in TOXIC_DOCS))
        for n in texts
        if n % 4
    ]
    return write_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows + make_edge_case_rows(), labels
    )


@pytest.fixture(scope="module")
def outputs(spark, folder):
    docs = read_corpus_table(spark, folder, "documents")
    rows_by_stage = {}
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, folder))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def get_synthetic_docs(rows):
    return {row.doc_id: row.text for row in rows if (row.doc_id or 0) >= 1000}


def test_each_filter_removes_only_its_target_documents(outputs):
    assert (
        get_synthetic_docs(outputs["toxicity"])
        == CLEAN_DOCS | LOW_QUALITY_DOCS | NEAR_DUPLICATE_DOCS
    )
    assert get_synthetic_docs(outputs["quality"]) == CLEAN_DOCS | NEAR_DUPLICATE_DOCS
    assert get_synthetic_docs(outputs["near_duplicates"]) == CLEAN_DOCS


def test_edge_case_rows_are_dropped_at_expected_stages(outputs):
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }
    assert [id_counts["toxicity"][doc_id] for doc_id in (0, 1, 100, 101, None)] == [
        1,
        1,
        2,
        2,
        2,
    ]
    assert [id_counts["quality"][doc_id] for doc_id in (0, 1, 100, 101, None)] == [
        0,
        0,
        2,
        2,
        1,
    ]
    assert [id_counts["near_duplicates"][doc_id] for doc_id in (100, 101, None)] == [
        1,
        2,
        1,
    ]


def test_stages_before_packing_return_document_columns(outputs):
    assert [tuple(rows[0].asDict()) for rows in outputs.values()][:-1] == [COLUMNS] * 4


def test_mix_meets_budget_and_is_fully_packed(spark, outputs):
    words_before, words_after = (
        Counter(row.source for row in outputs[name] for _ in words_of(row.text))
        for name in ("near_duplicates", "mixing")
    )
    assert words_after.total() == pytest.approx(
        1.5 * words_before.total(), abs=len(words_before)
    )
    assert all(
        words_after[source] <= 2 * words_before[source] for source in words_before
    )
    assert all(row.n_chars == len(row.text) for row in outputs["mixing"])
    tokenizer = Tokenizer.from_str(read_tokenizer(spark, TOKENIZER_FILE))
    encoded = tokenizer.encode_batch([row.text for row in outputs["mixing"]])
    assert sum(len(row.ids) // 4 for row in outputs["packing"]) == sum(
        len(e) + 1 for e in encoded
    )


@pytest.mark.parametrize("function", [function for _, function in STAGES[1:]])
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, folder, function):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "kept", "is_first", "place", "ids"
    )
    assert 0 < function(spark, docs, folder).where("doc_id = 100").count() <= 4


def test_empty_corpus_returns_no_rows_and_intermediate_stages_are_cleaned_up(
    spark, tmp_path
):
    shared_folder = Folder(spark, get_shared_folder(spark))
    existing_names = set(shared_folder.names())
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
    # Spark prefixes checkpoint directories with "rdd". The near-duplicate checkpoint contains no text.
    assert {
        name.split("-")[0] for name in set(shared_folder.names()) - existing_names
    } == {"packing", "rdd"}
