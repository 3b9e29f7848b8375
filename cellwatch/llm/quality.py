"""Rule-based quality filtering with a statistical guarantee on the false rejection rate.

Cutoffs are calibrated following "Learn then Test" (Angelopoulos et al., 2021). All rules are
tightened together over a fixed grid. At each step, the number of good documents rejected from a
labelled holdout set gives an exact binomial upper bound on the false rejection rate, and the search
stops at the first step whose bound is too high. Fixed-sequence testing needs no multiple-testing
correction across steps; a Bonferroni correction is applied across strata. Loosening a rule never
rejects more documents, so each rule then uses the certified step with the fewest errors on the
labelled data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.frames import (
    to_binary_labels,
    skew_safe_lookup,
    map_texts,
    temp_column_name,
    expand_struct,
)
from cellwatch.llm.words import (
    RaggedArray,
    sizes_to_offsets,
    shingles,
    split_words,
    to_utf8_bytes,
)
from cellwatch.runtime import stage

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_echo_words",
)
BASE_FAILED_EXPR = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


class QualityRule(NamedTuple):
    """A rule that rejects a document when the SQL expression ``signal`` exceeds a cutoff.

    The cutoff is a calibrated multiple of the baseline value ``usual``.
    """

    name: str
    signal: str
    usual: float


QUALITY_RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.1),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.3),
    QualityRule("repeated_passages", "try_divide(n_repeat_words, n_words)", 0.3),
    QualityRule("echoed_words", "try_divide(n_echo_words, n_words)", 0.2),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 10.0),
    QualityRule("short_words", "try_divide(n_words, word_chars)", 1 / 3),
)

# Multipliers for the baseline cutoffs, from 4 (most lenient) down to 1/4 (strictest).
CUTOFF_MULTIPLIERS = tuple(2 ** (step / 4) for step in range(8, -9, -1))


class Cutoffs(NamedTuple):
    """Per-rule cutoffs and the certified upper ``bound`` on their combined false rejection rate."""

    limits: tuple[float, ...]
    n_good: int
    bound: float


@dataclass(frozen=True)
class QualityFilter:
    """Calibrated ``Cutoffs`` for each ``stratum`` with enough labels, plus an ``overall`` fallback."""

    rules: Sequence[QualityRule]
    stratum: str
    by_stratum: DataFrame
    overall: Cutoffs

    def judge(self, metrics_df: DataFrame) -> DataFrame:
        """Add ``failed_rules``, ``kept`` and ``own_cutoffs`` to ``add_quality_metrics`` output.

        A signal passes if it is null or exactly equal to its cutoff. ``own_cutoffs`` is false when
        the stratum is null or had too few labels. These rows fall back to the overall cutoffs,
        whose guarantee applies only to the corpus as a whole.
        """
        limits_col = temp_column_name()
        lookup_df = self.by_stratum.select("stratum", "limits").toDF("key", limits_col)
        stratum_limits = F.col(limits_col)
        limits = F.coalesce(stratum_limits, F.lit(list(self.overall.limits)))
        violations = (
            F.when(F.expr(rule.signal) > limits[idx], rule.name)
            for idx, rule in enumerate(self.rules)
        )
        return (
            skew_safe_lookup(metrics_df, F.col(self.stratum).cast("string"), lookup_df)
            .withColumn("failed_rules", F.array_compact(F.array(*violations)))
            .withColumn("own_cutoffs", stratum_limits.isNotNull())
            .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
            .drop(limits_col)
        )


def add_quality_metrics(docs_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts used by the quality rules and ``base_failed`` (too short or too repetitive).

    The counts are ``n_words``; ``word_chars`` (code points in words); ``n_symbols``; ``n_lines``
    (non-blank lines); ``n_dup_lines`` (non-blank lines that duplicate an earlier one);
    ``n_repeat_words`` (words covered by a repeated 8-gram); and ``n_echo_words`` (words equal to
    the previous word). Null or empty text gets 0 for every count and fails the base checks.
    """
    counts = map_texts(
        _compute_quality_counts,
        text_col,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )
    return expand_struct(docs_df, counts).withColumn(
        "base_failed", F.expr(BASE_FAILED_EXPR)
    )


def calibrate_rules(
    metrics_df: DataFrame,
    labels_df: DataFrame,
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> QualityFilter:
    """Calibrate cutoffs on all ``metrics_df`` rows labelled in ``labels_df`` (``doc_id``, ``quality``).

    If the labelled rows are a random sample, then with probability ``confidence`` the rules reject
    at most ``max_false_rejection`` of the good documents that pass the base checks. This holds
    simultaneously for all strata with their own cutoffs. Every stratum with enough labels to
    certify a cutoff gets its own, with no cap on the number of strata. If no cutoff can be
    certified, for example when there are no labels, the rules reject nothing.
    Null and conflicting labels are ignored, and duplicate rows count as one observation.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1")
    counts_df = stage(_tally(metrics_df, labels_df, stratum_col, rules))
    sizes_df = counts_df.where("label AND rule = 0 AND stratum IS NOT NULL").groupBy(
        "stratum"
    )
    sizes_df = sizes_df.agg(F.sum("count").alias("n_good"))
    min_good, n_strata = _find_certifiable_strata(
        sizes_df, max_false_rejection, 1 - confidence
    )
    alpha = (1 - confidence) / (n_strata + 1)

    def fit_cutoffs(table: pa.Table) -> Cutoffs:
        counts = np.zeros((2, len(rules) + 1, len(CUTOFF_MULTIPLIERS) + 1), np.int64)
        indices = tuple(
            table[name].to_numpy().astype(int) for name in ("label", "rule", "step")
        )
        counts[indices] = table["count"].to_numpy()
        return _choose_cutoffs(*counts, rules, max_false_rejection, alpha)

    def calibrate_stratum(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [{"stratum": table["stratum"][0]} | fit_cutoffs(table)._asdict()]
        )

    stratum_cutoffs_df = (
        counts_df.join(sizes_df.where(F.col("n_good") >= min_good), "stratum", "semi")
        .groupBy("stratum")
        .applyInArrow(
            calibrate_stratum,
            "stratum string, limits array<double>, n_good long, bound double",
        )
    )
    overall_counts_df = counts_df.groupBy("label", "rule", "step").agg(
        F.sum("count").alias("count")
    )
    return QualityFilter(
        rules,
        stratum_col,
        stage(stratum_cutoffs_df),
        fit_cutoffs(overall_counts_df.toArrow()),
    )


def clopper_pearson_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which P(X <= failures) is ``alpha``."""
    if failures >= trials:
        return 1.0
    # Truncate the sum: terms further below ``failures`` are negligible at double precision.
    counts = np.arange(failures, max(failures - 10 * math.isqrt(failures) - 50, -1), -1)
    log_binom_coeffs = (
        math.lgamma(trials + 1)
        - math.lgamma(failures + 1)
        - math.lgamma(trials - failures + 1)
    ) + np.concatenate([[0], np.cumsum(np.log(counts[:-1] / (trials - counts[1:])))])
    low, high = failures / trials, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        log_pmf = (
            log_binom_coeffs
            + counts * math.log(rate)
            + (trials - counts) * math.log1p(-rate)
        )
        low, high = (rate, high) if np.exp(log_pmf).sum() > alpha else (low, rate)
    return high


def _tally(
    metrics_df: DataFrame,
    labels_df: DataFrame,
    stratum_col: str,
    rules: Sequence[QualityRule],
) -> DataFrame:
    """Count labelled documents by stratum, label, rule and the first ``step`` that rejects them.

    Rule 0 represents all rules combined. A bad document is attributed only to the rules that reject
    it at the earliest step, so it does not cause other rules to be tightened.
    """
    steps = F.array(*(_count_cutoffs_passed(rule) for rule in rules))
    return (
        metrics_df.where("NOT base_failed")
        .select(
            "doc_id",
            F.col(stratum_col).cast("string").alias("stratum"),
            steps.alias("steps"),
        )
        .distinct()
        .join(to_binary_labels(labels_df, "quality"), "doc_id")
        .selectExpr(
            "*", "posexplode(array_prepend(steps, array_min(steps))) AS (rule, step)"
        )
        .where("label OR step = array_min(steps)")
        .groupBy("stratum", "label", "rule", "step")
        .count()
    )


def _count_cutoffs_passed(rule: QualityRule) -> Column:
    case_expr = F.when(F.lit(False), 0)
    for step, multiplier in enumerate(CUTOFF_MULTIPLIERS):
        case_expr = case_expr.when(F.expr(rule.signal) > rule.usual * multiplier, step)
    return case_expr.otherwise(len(CUTOFF_MULTIPLIERS))


def _find_certifiable_strata(
    sizes_df: DataFrame, max_rate: float, alpha: float
) -> tuple[int, int]:
    """Return the minimum good-label count to certify a stratum, and how many strata meet it.

    Counts are capped at a sample size that suffices for any number of strata, so the size of the
    histogram collected to the driver is bounded by ``max_rate`` and ``alpha`` alone.
    """
    size_cap = math.ceil(math.log(alpha / 2**63) / math.log1p(-max_rate))
    histogram = sizes_df.groupBy(F.least("n_good", F.lit(size_cap))).count().collect()
    min_good, n_strata = size_cap, 0
    for n_good, count in sorted(histogram, reverse=True):
        if (
            clopper_pearson_upper_bound(0, n_good, alpha / (n_strata + count + 1))
            > max_rate
        ):
            break
        min_good, n_strata = n_good, n_strata + count
    return min_good, n_strata


def _choose_cutoffs(
    bad_counts: np.ndarray,
    good_counts: np.ndarray,
    rules: Sequence[QualityRule],
    max_rate: float,
    alpha: float,
) -> Cutoffs:
    n_good = int(good_counts[0].sum())
    bounds = (
        clopper_pearson_upper_bound(n_rejected, n_good, alpha)
        for n_rejected in good_counts[0, :-1].cumsum().tolist()
    )
    certified_bounds = list(takewhile(lambda bound: bound <= max_rate, bounds))
    if not certified_bounds:
        return Cutoffs((math.inf,) * len(rules), n_good, 0.0)

    def select_multiplier(gain: np.ndarray) -> float:
        """Return the certified multiplier with the highest gain; ties go to the one nearest 1."""
        candidates = zip(gain[: len(certified_bounds)], CUTOFF_MULTIPLIERS)
        return max(
            candidates,
            key=lambda candidate: (candidate[0], -abs(math.log(candidate[1]))),
        )[1]

    gains = (bad_counts[1:] - good_counts[1:]).cumsum(axis=1)
    limits = tuple(
        rule.usual * select_multiplier(gain)
        for rule, gain in zip(rules, gains, strict=True)
    )
    return Cutoffs(limits, n_good, certified_bounds[-1])


def _compute_quality_counts(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    hashes = words.hashes()
    encoded = to_utf8_bytes(texts)
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in encoded]
    # Every whitespace character is a single byte, so the byte count equals the character count.
    n_whitespace = pc.binary_length(texts).to_numpy() - np.diff(
        sizes_to_offsets(words.lengths)[hashes.offsets]
    )
    counts = {
        "n_words": hashes.sizes,
        "word_chars": pc.utf8_length(texts).to_numpy() - n_whitespace,
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": [len(doc_lines) - len(set(doc_lines)) for doc_lines in lines],
        "n_repeat_words": _count_repeated_words(hashes),
        "n_lines": [len(doc_lines) for doc_lines in lines],
        "n_echo_words": hashes.where(hashes.repeats_previous()).sizes,
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[c], pa.int64()) for c in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _count_repeated_words(word_hashes: RaggedArray) -> np.ndarray:
    ngrams = shingles(word_hashes, REPEAT_WINDOW)
    sorted_ngrams = ngrams.sorted()
    duplicates = sorted_ngrams.where(sorted_ngrams.repeats_previous())
    counts = np.zeros(len(word_hashes), np.int64)
    for doc_idx in np.flatnonzero(duplicates.sizes):
        starts = np.flatnonzero(np.isin(ngrams[doc_idx], duplicates[doc_idx]))
        counts[doc_idx] = (
            np.minimum(np.diff(starts), REPEAT_WINDOW).sum() + REPEAT_WINDOW
        )
    return counts
