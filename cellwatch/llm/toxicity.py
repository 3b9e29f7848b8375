"""Toxicity scoring with a convolutional network and per-language thresholds.

The network is trained on a bounded sample of the labelled documents and then scores every text in
full. Thresholds are calibrated on all labelled documents. Those in the training sample use
out-of-fold scores, from a network trained on neither them nor their duplicates.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm import convnet
from cellwatch.llm.convnet import ConvSettings
from cellwatch.llm.frames import (
    to_binary_labels,
    get_doc_id_type,
    skew_safe_lookup,
    map_texts,
    iter_text_slices,
    sanitize_text,
)
from cellwatch.llm.words import shingles, split_words
from cellwatch.runtime import stage

DEFAULT_THRESHOLD = 0.5

_SCORE_BINS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network, with an out-of-fold ``unseen_score`` per ``doc_id`` in its ``sample``."""

    weights: convnet.Weights
    table_bits: int
    sample: DataFrame

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``score`` in [0, 1] based only on the text. Null and empty texts are scored too.

        The weights are broadcast. ``ConvSettings`` limits their size, to 36 MiB by default.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        table_bits = self.table_bits

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                convnet.predict(
                    broadcast_weights.value,
                    convnet.compute_embedding_indices(texts, table_bits),
                )
            )

        return docs.withColumn("score", map_texts(score_batch, text_col, "double"))

    def calibrate(
        self,
        scored_docs: DataFrame,
        labels: DataFrame,
        false_positive_weight: float = 10.0,
        min_examples: int = 10,
    ) -> DataFrame:
        """Return a ``threshold`` per ``lang``, calibrated on all labelled rows of ``scored_docs``.

        The threshold minimizes the false negative rate plus ``false_positive_weight`` times the
        false positive rate. Ties go to the threshold closest to the default, then to the higher
        one. Null languages and those with fewer than ``min_examples`` of either class are omitted.
        """
        histogram = (
            scored_docs.selectExpr("doc_id", "string(lang) AS lang", "score")
            .join(F.broadcast(self.sample), "doc_id", "left")
            .selectExpr(
                "doc_id",
                "lang",
                f"int(nvl(unseen_score, score) * {_SCORE_BINS}) AS bin",
            )
            .dropna()
            .distinct()
            .join(to_binary_labels(labels, "toxic"), "doc_id")
            .groupBy("lang", "bin")
            .agg(
                F.expr("count_if(label) AS toxic"),
                F.expr("count_if(NOT label) AS clean"),
            )
        )
        error_rates = (
            histogram.selectExpr("*", f"explode(sequence(1, {_SCORE_BINS - 1})) AS cut")
            .groupBy("lang", F.expr(f"cut / {_SCORE_BINS} AS threshold"))
            .agg(
                F.expr(
                    "try_divide(sum(IF(bin < cut, toxic, 0)), sum(toxic)) AS missed"
                ),
                F.expr(
                    "try_divide(sum(IF(bin < cut, 0, clean)), sum(clean)) AS flagged"
                ),
                F.expr("least(sum(toxic), sum(clean)) AS n_examples"),
            )
            .where(F.col("n_examples") >= max(min_examples, 1))
        )
        sort_key = F.struct(
            F.col("missed") + false_positive_weight * F.col("flagged"),
            F.abs(F.col("threshold") - DEFAULT_THRESHOLD),
            -F.col("threshold"),
        )
        return stage(
            error_rates.groupBy("lang").agg(
                F.min_by("threshold", sort_key).alias("threshold")
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    max_bytes: int = 32 * 2**20,
    settings: ConvSettings = ConvSettings(),
    n_folds: int = 2,
) -> ToxicityModel:
    """Train on the full texts of a sample of ``docs`` with ``labels`` (``doc_id``, ``toxic``).

    The sample is capped at ``max_examples`` documents and ``max_bytes`` of text, with a third of
    each budget reserved for the toxic class. Exact and near duplicates count once, and null or
    conflicting labels are ignored. Without labels, nothing is scored as toxic. For each of the
    ``n_folds`` folds, an additional network is trained with that fold held out and then scores it.
    Each network is trained in its own task.
    """
    if n_folds < 2:
        raise ValueError("cross-fitting needs at least two folds")
    sample_key = F.xxhash64(F.lit(settings.seed), "doc_id")
    eligible = (
        to_binary_labels(labels, "toxic")
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", sample_key)
    )
    toxic_sample = eligible.where("label").orderBy("draw").limit(max_examples // 3)
    clean_sample = (
        eligible.where("NOT label").orderBy("draw").limit(2 * max_examples // 3)
    )
    texts = stage(
        docs.select("doc_id", sanitize_text("text").alias("text"))
        .join(F.broadcast(stage(toxic_sample.union(clean_sample))), "doc_id")
        .where(F.octet_length("text") <= max_bytes // 3)
        .groupBy("doc_id", "label", "draw")
        .agg(F.max("text").alias("text"))
    )
    examples = (
        _sample_within_budget(texts, max_bytes)
        .withColumn("family", map_texts(_min_shingle_hashes, "text", "long"))
        .selectExpr("*", f"pmod(xxhash64(family), {n_folds}) + 1 AS fold")
        .selectExpr("*", f"explode(sequence(0, {n_folds})) AS left_out")
    )
    schema = f"doc_id {get_doc_id_type(texts)}, unseen_score double, weights binary"
    by_holdout_fold = examples.repartitionById(n_folds + 1, "left_out").groupBy(
        "left_out"
    )
    fold_results = stage(
        by_holdout_fold.applyInArrow(lambda table: _fit_fold(table, settings), schema)
    )
    if weight_rows := fold_results.select("weights").dropna().collect():
        weights = dict(np.load(io.BytesIO(weight_rows[0].weights)))
    else:
        weights = convnet.fit(pa.array([], pa.string()), np.zeros(0, bool), settings)
    return ToxicityModel(
        weights, settings.table_bits, fold_results.drop("weights").dropna()
    )


def flag_toxic(scored_docs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the ``threshold`` for each row's ``lang`` (or the default) and an ``is_toxic`` flag."""
    threshold_lookup = thresholds.selectExpr("lang AS key", "threshold")
    return (
        skew_safe_lookup(scored_docs, F.col("lang").cast("string"), threshold_lookup)
        .withColumn("threshold", F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)))
        .withColumn("is_toxic", F.expr("score >= threshold"))
    )


def _sample_within_budget(texts: DataFrame, max_bytes: int) -> DataFrame:
    """Take each class's texts in ``draw`` order until its share of ``max_bytes`` is used up."""
    remaining_bytes = {True: max_bytes // 3, False: 2 * max_bytes // 3}
    cutoffs = {True: None, False: None}
    sizes = texts.select("draw", "label", F.octet_length("text")).collect()
    for sample_key, label, size in sorted(sizes):
        remaining_bytes[label] -= size
        if remaining_bytes[label] >= 0:
            cutoffs[label] = sample_key
    return texts.where(
        F.col("draw") <= F.when(F.col("label"), cutoffs[True]).otherwise(cutoffs[False])
    )


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    """Return a MinHash per text, shared by exact duplicates and most likely by near duplicates."""
    hashes = shingles(split_words(texts).hashes(), 5, keep_short=True)
    return pa.array(
        np.array([row.min(initial=2**64 - 1) for row in hashes]).view(np.int64)
    )


def _fit_fold(examples: pa.Table, settings: ConvSettings) -> pa.Table:
    """Train one network and return its scores for the ``left_out`` fold.

    If ``left_out`` is 0, no fold is held out and the serialized ``weights`` are returned instead.

    Each near-duplicate cluster (``family``) belongs to a single fold, and only its first text per
    label is used for training. Otherwise every word of a heavily duplicated toxic text would look
    predictive of toxicity.
    """
    holdout_fold = examples["left_out"][0].as_py()
    labels = examples["label"].to_numpy()
    is_holdout = examples["fold"].to_numpy() == holdout_fold
    first_row_by_key = {}
    for row in np.argsort(examples["draw"].to_numpy()):
        if not is_holdout[row]:
            first_row_by_key.setdefault(
                (labels[row], examples["family"][row].as_py()), row
            )
    train_indices = np.fromiter(first_row_by_key.values(), np.int64)
    weights = convnet.fit(
        examples["text"].take(train_indices).combine_chunks(),
        labels[train_indices],
        settings,
    )

    if holdout_fold:
        ids, texts = (
            examples[name].filter(is_holdout).combine_chunks()
            for name in ("doc_id", "text")
        )
        batches = (
            convnet.compute_embedding_indices(texts[text_slice], settings.table_bits)
            for text_slice in iter_text_slices(texts)
        )
        scores = np.concatenate([convnet.predict(weights, batch) for batch in batches])
        serialized_weights = pa.nulls(len(ids), pa.binary())
    else:
        np.savez_compressed(buffer := io.BytesIO(), **weights)
        ids = pa.nulls(1, examples["doc_id"].type)
        scores = pa.nulls(1, pa.float64())
        serialized_weights = [buffer.getvalue()]
    # The worker process is reused for other tasks, so release the memory used by the text copies.
    pa.default_memory_pool().release_unused()
    return pa.table(
        {"doc_id": ids, "unseen_score": scores, "weights": serialized_weights}
    )
