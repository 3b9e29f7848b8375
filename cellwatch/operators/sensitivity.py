"""Evaluate the detector without labels by injecting synthetic spikes of known size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import mse
from cellwatch.layout import RECONSTRUCTION_COLUMNS, RESIDUAL_COLUMNS
from cellwatch.models.autoencoder import SequenceAutoencoderModel
from cellwatch.operators.panel import SERIES_WINDOW_SPEC, FULL_SERIES_WINDOW_SPEC
from cellwatch.operators.ranking import exact_percentile
from cellwatch.operators.scoring import SCORE_TOLERANCE, score_panel
from cellwatch.operators.signals import (
    compute_residual_signals,
    get_signal_channels,
    zero_fill,
)
from cellwatch.operators.windows import align_predictions, pack_series_blocks
from cellwatch.runtime import stage
from cellwatch.sources.buckets import stage_by_series


def measure_spike_recall(
    panel: DataFrame,
    model: SequenceAutoencoderModel,
    spike_percents: Sequence[int],
    alert_percentile: int = 99,
) -> DataFrame:
    """Increase all channels on each series' middle scored day by each percentage and rescore it.

    Returns one row per series and ``spike_percent``, with that day's ``mse_before`` and
    ``mse_after``. A spike is ``detected`` if ``mse_after`` exceeds the alert ``threshold`` of the
    unmodified panel, and ``recall`` is the fraction of spikes of that size that were detected.

    The panel is staged with bucketing by series, so each spike size is scored without a shuffle.
    """
    panel = stage_by_series(panel)
    baseline_scores = stage(
        score_panel(panel, model).where("is_scored").select("series", "day", "mse_auto")
    )
    threshold = exact_percentile(
        baseline_scores, "mse_auto", ["series", "day"], alert_percentile
    )
    is_middle_expr = f"row_number() OVER ({SERIES_WINDOW_SPEC}) = (count(*) OVER ({FULL_SERIES_WINDOW_SPEC}) + 1) DIV 2"
    spike_days = stage(
        baseline_scores.withColumn("is_middle", F.expr(is_middle_expr))
        .where("is_middle")
        .selectExpr("series", "day AS spike_day", "mse_auto AS mse_before")
    )
    panel_with_spike_day = panel.join(spike_days.hint("shuffle_hash"), "series")
    spiked_panels = (
        _inject_spike(panel_with_spike_day, percent)
        for percent in sorted(set(spike_percents))
    )
    trials = stage(
        reduce(
            DataFrame.union,
            (_score_spike_days(spiked_panel, model) for spiked_panel in spiked_panels),
        )
        .withColumn("threshold", threshold)
        .withColumn("detected", F.expr(f"mse_after - threshold > {SCORE_TOLERANCE}D"))
    )
    # Safe to broadcast: one row per spike size.
    recall_by_size = trials.groupBy("spike_percent").agg(
        F.expr("avg(double(detected)) AS recall")
    )
    return trials.join(F.broadcast(recall_by_size), "spike_percent").select(
        *trials.columns, "recall"
    )


def _inject_spike(panel: DataFrame, percent: int) -> DataFrame:
    """Increase all channels by ``percent`` percent on each series' ``spike_day``."""
    factor = F.expr("IF(day = spike_day, 1 + spike_percent / 100, 1)")
    channels = chain(*get_signal_channels(panel).values())
    return panel.withColumn("spike_percent", F.lit(percent)).withColumns(
        {channel: F.col(channel) * factor for channel in channels}
    )


def _score_spike_days(
    spiked_panel: DataFrame, model: SequenceAutoencoderModel
) -> DataFrame:
    """Score each spike day, preprocessing the full series but predicting only the spike's window."""
    residuals = compute_residual_signals(spiked_panel, model.signals.period)
    trial_columns = ("series", "spike_percent", "day", "mse_before")
    rows = zero_fill(residuals.select(*trial_columns, "spike_day", *RESIDUAL_COLUMNS))
    blocks = pack_series_blocks(rows, length=model.signals.window_length)
    spike_blocks = model.predict(
        blocks.where("array_contains(rows.day, rows[0].spike_day)"), "output"
    )
    return (
        align_predictions(spike_blocks, {"output": RECONSTRUCTION_COLUMNS})
        .where("day = spike_day")
        .select(
            *trial_columns,
            mse(RESIDUAL_COLUMNS, RECONSTRUCTION_COLUMNS).alias("mse_after"),
        )
    )
