from __future__ import annotations

import numpy as np

from cellwatch.operators.sensitivity import measure_spike_recall
from cellwatch.runtime import stage
from tests.support import make_daily_panel, measured_work


def test_additional_spike_sizes_do_not_reshuffle_panel(spark, odd):
    shares = dict(zip(["a", None], np.random.default_rng(0).random((2, 60, 2))))
    panel = stage(
        make_daily_panel(spark, "fs_0 fp_0", shares).selectExpr("*", "1 AS somme_bool")
    )
    model = odd.model("candidate")
    with measured_work(spark) as single_size_metrics:
        single_size_rows = measure_spike_recall(panel, model, [50]).collect()
    with measured_work(spark) as multi_size_metrics:
        multi_size_rows = measure_spike_recall(panel, model, [10, 50, 100]).collect()
    assert len(multi_size_rows) == 6 and set(single_size_rows) < set(multi_size_rows)
    assert (
        multi_size_metrics.rows_shuffled - single_size_metrics.rows_shuffled
        < panel.count()
    )
