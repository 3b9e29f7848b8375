from __future__ import annotations

import zlib
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from cellwatch.llm import convnet
from cellwatch.llm.convnet import ConvSettings
from cellwatch.llm.queries import read_corpus_table, toxicity_scores
from cellwatch.llm.toxicity import ToxicityModel, fit_toxicity, flag_toxic
from cellwatch.runtime import create_local_df
from tests.llm.samples import (
    LABELS_SCHEMA,
    documents,
    make_documents_from_texts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SMALL_CONV_SETTINGS = ConvSettings(table_bits=18)
# The insults are made up for these tests.
INSULTS = ["zorkwit", "Quaxhead", "plonkworm"]
TEXTS = [
    f"{generate_text(n, n % 90)} {INSULTS[n % 3] if n % 4 == 0 else ''} {generate_text(-n, 20)}"
    for n in range(500)
]


def make_labels(spark, doc_ids):
    return create_local_df(
        spark, [(n, 1, int(n % 4 == 0)) for n in doc_ids], LABELS_SCHEMA
    )


def encode_texts(texts, settings=SMALL_CONV_SETTINGS):
    return convnet.compute_embedding_indices(pa.array(texts), settings.table_bits)


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        make_documents_from_texts(spark, TEXTS),
        make_labels(spark, range(400)),
        settings=SMALL_CONV_SETTINGS,
    )


def test_gradients_match_finite_differences():
    settings = ConvSettings(table_bits=4, dimensions=3, filters=2)
    rng = np.random.default_rng(0)
    texts = [generate_text(n, 9 + n) for n in range(6)]
    labels = np.arange(6) % 2 == 0
    encoded = encode_texts(texts, settings)
    fitted = convnet.fit(pa.array(texts), labels, settings)
    weights = {name: rng.normal(0, 0.3, value.shape) for name, value in fitted.items()}
    weights["places"] = fitted["places"]
    gradients, row_indices, row_gradients = convnet.compute_gradients(
        weights, encoded, labels
    )
    gradients["table"] = np.zeros_like(weights["table"])
    np.add.at(gradients["table"], row_indices, row_gradients)

    def compute_perturbed_loss(name, index, delta):
        perturbed = weights[name].copy()
        perturbed[index] += delta
        scores = convnet.predict(weights | {name: perturbed}, encoded)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in gradients.items():
        indices = np.ndindex(gradient.shape)
        numerical_gradient = [
            (
                compute_perturbed_loss(name, i, 1e-6)
                - compute_perturbed_loss(name, i, -1e-6)
            )
            / 2e-6
            for i in indices
        ]
        np.testing.assert_allclose(
            gradient.ravel(), numerical_gradient, atol=1e-6, err_msg=name
        )


def test_forward_pass_matches_reference_implementation(model):
    weights = model.weights
    texts = ["", "zorkwit", *TEXTS[:6]]
    width, expected = len(weights["filters"]), []
    for words in encode_texts(texts):
        embeddings = [
            sum(weights["table"][weights["places"][row]] for row in rows)
            for rows in words
        ]
        padded = [0] * width + embeddings + [0] * (width - 1)
        logit = float(weights["intercept"][0])
        for n, (bias, output_weight) in enumerate(
            zip(weights["bias"], weights["output"])
        ):
            responses = [
                sum(
                    np.sum(weights["filters"][tap, n] * padded[pos + tap])
                    for tap in range(width)
                )
                for pos in range(len(padded) - width + 1)
            ]
            logit += output_weight * max(max(responses) + bias, 0)
        expected.append(1 / (1 + np.exp(-logit)))
    assert convnet.predict(weights, encode_texts(texts)) == pytest.approx(
        expected, abs=1e-5
    )


def test_multi_word_filters_learn_toxic_phrase_of_benign_words():
    phrases = ["worm you", "you worm"]
    texts = [
        f"{generate_text(n, n % 3)} {phrases[n % 2]} {generate_text(-n, n % 5)}"
        for n in range(1200)
    ]
    labels = np.arange(1200) % 2 == 1
    weights = convnet.fit(pa.array(texts[:1000]), labels[:1000], SMALL_CONV_SETTINGS)
    assert (
        (convnet.predict(weights, encode_texts(texts[1000:])) >= 0.5) == labels[1000:]
    ).mean() > 0.95


def test_classifies_held_out_documents(spark, model):
    scored = model.score(
        make_documents_from_texts(spark, TEXTS).where("doc_id >= 400")
    ).collect()
    assert [row.score >= 0.5 for row in scored] == [
        row.doc_id % 4 == 0 for row in scored
    ]


def test_detects_single_insult_anywhere_in_long_text(model):
    words = ["bace"] * 20_000
    texts = [
        " ".join([*words[:pos], "zorkwit", *words[pos:]])
        for pos in (0, 8188, 8190, 20_000)
    ]
    *toxic_scores, clean_score = convnet.predict(
        model.weights, encode_texts([*texts, " ".join(words)])
    )
    assert min(toxic_scores) > 0.5 > clean_score


def test_score_is_independent_of_other_rows_in_batch(model):
    texts = [
        "zorkwit",
        "",
        "ba",
        "plonkworm ba zorkwit",
        "...",
        generate_text(0, 9000),
        "",
    ]
    unbatched_scores = [
        convnet.predict(model.weights, encode_texts([text]))[0] for text in texts
    ]
    assert convnet.predict(model.weights, encode_texts(texts)) == pytest.approx(
        unbatched_scores, abs=1e-6
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_documents_from_texts(spark, TEXTS)
    labels = make_labels(spark, range(500))
    baseline, repartitioned = (
        fit_toxicity(
            df, labels, max_examples=90, max_bytes=24_000, settings=SMALL_CONV_SETTINGS
        )
        for df in (docs, docs.union(docs).repartition(7))
    )
    sample_ids = [row.doc_id for row in baseline.sample.collect()]
    assert (
        30 < len(sample_ids) <= 90
        and sum(len(TEXTS[n].encode()) for n in sample_ids) <= 24_000
    )
    assert all(
        np.array_equal(baseline.weights[name], repartitioned.weights[name])
        for name in baseline.weights
    )


def test_calibrates_per_language_thresholds_on_out_of_sample_scores(spark):
    scores_by_lang = {
        "shy": (0.05, 0.21),
        "loud": (0.79, 0.95),
        None: (0.79, 0.95),
        "fitted": (0.7, 0.9),
    }
    rows = [
        (100 * lang_index + n, lang, scores[n % 4 == 0])
        for lang_index, (lang, scores) in enumerate(scores_by_lang.items())
        for n in range(60)
    ] + [(400, "rare", 0.5), (401, "rare", 0.6)]
    scored = create_local_df(spark, rows, "doc_id long, lang string, score double")
    sample = scored.where("lang = 'fitted'").selectExpr(
        "doc_id", "score - 0.59 AS unseen_score"
    )
    model = ToxicityModel({}, 0, sample)
    thresholds = model.calibrate(scored, make_labels(spark, range(402)))
    flagged = flag_toxic(
        with_conflicting_columns(scored, "threshold", "is_toxic"), thresholds
    ).collect()
    expected = {"shy": 0.2, "loud": 0.8, None: 0.5, "fitted": 0.3, "rare": 0.5}
    assert {(row.lang, row.threshold) for row in flagged} == set(expected.items())
    assert all(row.is_toxic == (row.score >= row.threshold) for row in flagged)


@pytest.mark.parametrize(
    ("rows", "labels"),
    [
        ([], [(1, 1, 1)]),
        (make_edge_case_rows(), []),
        (
            make_edge_case_rows(),
            [
                *((n, 1, n % 2) for n in range(102)),
                (3, 1, 0),
                (None, 1, 1),
                (4, 1, None),
            ],
        ),
    ],
    ids=["no documents", "no labels", "odd labels"],
)
def test_scores_every_edge_case_row(spark, rows, labels):
    docs = with_conflicting_columns(documents(spark, rows), "score", "label", "draw")
    labels_df = create_local_df(spark, labels, LABELS_SCHEMA)
    model = fit_toxicity(docs, labels_df, settings=SMALL_CONV_SETTINGS)
    scored = model.score(docs)
    flagged = flag_toxic(scored, model.calibrate(scored, labels_df)).collect()
    assert len(flagged) == len(rows)
    assert all(0 <= row.score <= 1 and (labels or not row.is_toxic) for row in flagged)
    assert len({row.score for row in flagged if not row.text}) <= 1


def test_held_out_accuracy_and_calibration_on_sample_tables(spark, large_dir):
    labels = read_corpus_table(spark, large_dir, "labels")
    with mock.patch(
        "cellwatch.llm.queries.flag_toxic", wraps=flag_toxic
    ) as flag_toxic_spy:
        rows = toxicity_scores(spark, large_dir).join(labels, "doc_id").toPandas()
    assert {row.lang for row in flag_toxic_spy.call_args.args[1].collect()} == {
        "de",
        "en",
        "es",
        "fr",
    }
    assert rows.held_out.tolist() == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in rows.doc_id
    ]
    positive_rate_by_label = rows[rows.held_out].groupby("toxic").predicted.mean()
    assert positive_rate_by_label[1] >= 0.85 and positive_rate_by_label[0] <= 0.01
    assert rows[rows.held_out & (rows.toxic == 1)].is_toxic.mean() >= 0.9


def test_held_out_labels_do_not_leak_into_scores_or_thresholds(
    spark, medium_dir, tmp_path
):
    read_corpus_table(spark, medium_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label_expr = "IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels = read_corpus_table(spark, medium_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    before, after = (
        toxicity_scores(spark, data_dir) for data_dir in (medium_dir, str(tmp_path))
    )
    assert sorted(before.collect()) == sorted(after.collect())
