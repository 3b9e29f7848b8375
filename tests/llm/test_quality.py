from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from cellwatch.llm import quality
from cellwatch.llm.quality import (
    COUNT_COLUMNS,
    CUTOFF_MULTIPLIERS,
    QualityRule,
    calibrate_rules,
    add_quality_metrics,
    clopper_pearson_upper_bound,
)
from cellwatch.llm.queries import quality_verdicts, read_corpus_table
from cellwatch.runtime import create_local_df
from tests.llm.samples import (
    LABELS_SCHEMA,
    documents,
    make_documents_from_texts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)

SIGNAL_RULES = [QualityRule("signal", "signal", 1.0)]


def reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        sum(word == next_word for word, next_word in zip(words, words[1:])),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_counts_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "b\n"], k=rng.randint(5, 90)))
        for _ in range(200)
    ]
    docs = documents(spark, make_edge_case_rows()).union(
        make_documents_from_texts(spark, texts)
    )
    metric_rows = add_quality_metrics(
        with_conflicting_columns(docs, "N_Words", "base_failed")
    ).collect()
    assert len(metric_rows) == len(make_edge_case_rows()) + len(texts)
    for row in metric_rows:
        assert tuple(
            row[name] for name in (*COUNT_COLUMNS, "base_failed")
        ) == reference_counts(row.text)
        assert row["a.b c"] == ["mine"]


@pytest.mark.parametrize(
    ("failures", "trials"), [(0, 1), (0, 59), (3, 100), (19, 20), (400, 900)]
)
def test_binomial_tail_at_clopper_pearson_bound_equals_alpha(failures, trials):
    rate = clopper_pearson_upper_bound(failures, trials, 0.01)
    terms = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(failures + 1)
    )
    assert sum(terms) == pytest.approx(0.01, rel=1e-6)


def test_false_rejection_bound_holds_across_holdouts_favoring_strict_cutoffs():
    rng = np.random.default_rng(0)
    limits = np.array(CUTOFF_MULTIPLIERS)
    bad_counts = np.full((2, len(CUTOFF_MULTIPLIERS) + 1), 10**6)
    true_rates = []
    for _ in range(300):
        bin_indices = (rng.exponential(0.34, 200)[:, None] <= limits).sum(axis=1)
        good_counts = np.tile(
            np.bincount(bin_indices, minlength=len(CUTOFF_MULTIPLIERS) + 1), (2, 1)
        )
        (limit,) = quality._choose_cutoffs(
            bad_counts, good_counts, SIGNAL_RULES, 0.05, 0.1
        ).limits
        true_rates.append(math.exp(-limit / 0.34))
    assert np.mean(np.array(true_rates) > 0.05) <= 0.1
    assert np.median(true_rates) > 0.01


def signals(spark, strata):
    """Build metrics and labels DataFrames from each stratum's (good, bad) signal values."""
    rows = [
        (lang, float(value), label)
        for lang, values_by_label in strata.items()
        for label, values in zip((1, 0), values_by_label)
        for value in values
    ]
    schema = "doc_id long, lang string, signal double, quality int, base_failed boolean"
    df = create_local_df(
        spark, [(n, *row, False) for n, row in enumerate(rows)], schema
    )
    return df.drop("quality"), df.select("doc_id", "quality")


def test_calibrates_per_stratum_with_global_fallback_for_small_strata(spark):
    metrics_df, labels = signals(
        spark,
        {
            "low": (np.linspace(0, 0.4, 200), [0.6] * 50),
            "high": (np.linspace(0, 1.9, 200), [2.2] * 50),
            "rare": ([0.1] * 5, [9] * 5),
            None: ([0.1] * 100, []),
        },
    )
    cutoffs = calibrate_rules(metrics_df, labels, rules=SIGNAL_RULES)
    bounds = dict(cutoffs.by_stratum.select("stratum", "bound").collect())
    assert bounds.keys() == {"low", "high"}
    assert bounds["low"] == pytest.approx(clopper_pearson_upper_bound(0, 200, 0.05 / 3))
    for row in cutoffs.judge(metrics_df).join(labels, "doc_id").collect():
        assert (row.kept, row.own_cutoffs) == (
            row.quality == 1,
            row.lang in ("low", "high"),
        )


def test_calibrates_many_strata_with_sufficient_labels(spark):
    metrics_df, labels = signals(
        spark, {str(n): ([0.1] * 200, [0.6] * 3) for n in range(250)}
    )
    verdicts_df = calibrate_rules(metrics_df, labels, rules=SIGNAL_RULES).judge(
        metrics_df
    )
    assert verdicts_df.where("NOT own_cutoffs OR kept <> (signal < 0.5)").isEmpty()


def test_duplicate_null_and_conflicting_labels_do_not_inflate_sample_size(spark):
    metrics_df, labels = signals(spark, {"en": ([0.1] * 90, [9] * 5)})
    noisy_labels = labels.where("doc_id < 60").selectExpr(
        "doc_id", "explode(array(0, NULL))"
    )
    cutoffs = calibrate_rules(
        metrics_df.union(metrics_df).union(metrics_df),
        labels.union(labels).union(noisy_labels),
        rules=SIGNAL_RULES,
    )
    assert cutoffs.overall == ((math.inf,), 30, 0)
    assert cutoffs.judge(metrics_df).where("NOT kept").isEmpty()


def test_rejects_low_quality_text_and_keeps_prose(spark):
    low_quality_generators = {
        "symbols": lambda n: " | ".join(words_of(generate_text(n, 40))),
        "echoed_words": lambda n: " ".join(
            word for word in words_of(generate_text(n, 20)) for _ in "123"
        ),
        "duplicate_lines": lambda n: generate_text(n, 90).replace("\n", " ")
        + "\nsee also" * 3,
    }
    texts = [generate_text(n, 80) for n in range(150)] + [
        generate(n) for generate in low_quality_generators.values() for n in range(8)
    ]
    labels = create_local_df(
        spark, [(n, int(n < 150), 0) for n in range(len(texts)) if n % 4], LABELS_SCHEMA
    )
    metrics_df = add_quality_metrics(
        with_conflicting_columns(
            make_documents_from_texts(spark, texts), "kept", "label", "stratum"
        )
    )
    verdicts = (
        calibrate_rules(metrics_df, labels)
        .judge(metrics_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in verdicts] == [True] * 150 + [False] * 24
    for i, rule in enumerate(low_quality_generators):
        assert all(rule in row.failed_rules for row in verdicts[150 + 8 * i :][:8])


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_only_base_checks_apply_without_labels(spark, rows):
    metrics_df = add_quality_metrics(documents(spark, rows))
    verdicts = (
        calibrate_rules(metrics_df, create_local_df(spark, [], LABELS_SCHEMA))
        .judge(metrics_df)
        .collect()
    )
    assert len(verdicts) == len(rows)
    assert all(row.kept is not row.base_failed for row in verdicts)


def test_quality_verdicts_match_reference_on_sample_corpus(spark, medium_dir):
    verdicts_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, medium_dir).collect()
    }
    for doc in read_corpus_table(spark, medium_dir, "documents").collect():
        *counts, _, _, base_failed = reference_counts(doc.text)
        should_keep = not base_failed and not verdicts_by_id[doc.doc_id].failed_rules
        assert verdicts_by_id[doc.doc_id][1:8] == (*counts, base_failed, should_keep)
    labels = (
        read_corpus_table(spark, medium_dir, "labels").where("quality = 1").collect()
    )
    high_quality_rows = [verdicts_by_id[row.doc_id] for row in labels]
    assert (
        np.mean([row.kept for row in high_quality_rows if not row.base_failed]) >= 0.95
    )
