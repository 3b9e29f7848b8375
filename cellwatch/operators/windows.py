"""Split series into fixed-length model input windows and align predictions back to days."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cellwatch.layout import RESIDUAL_COLUMNS, WINDOW_LENGTH
from cellwatch.operators.panel import SERIES_WINDOW_SPEC, with_row_position


def build_sequence_windows(
    panel: DataFrame,
    columns: Sequence[str] = RESIDUAL_COLUMNS,
    length: int = WINDOW_LENGTH,
    stride: int | None = None,
    horizon: int = 1,
) -> DataFrame:
    """Return one row per series and window of ``length`` rows followed by ``horizon`` more rows.

    Windows start every ``stride`` rows, by default without overlap. ``x`` holds the values of
    ``columns``, row by row; ``rows`` and ``next_rows`` hold the panel rows in and after the window.
    """
    return (
        _build_spans(panel, length + horizon, stride or length)
        .where(f"span[{length + horizon - 1}] IS NOT NULL")
        .selectExpr(
            "series",
            "window_id",
            "span[0].day AS start_day",
            f"{_matrix_expr('span', length, columns)} AS x",
            f"slice(span, 1, {length}) AS rows",
            f"slice(span, {length + 1}, {horizon}) AS next_rows",
        )
    )


def with_forecast_targets(
    windows: DataFrame, columns: Sequence[str] = RESIDUAL_COLUMNS, horizon: int = 1
) -> DataFrame:
    """Add ``y``, the values of the next ``horizon`` rows, and ``target_day``, their first day."""
    return windows.selectExpr(
        "*",
        "next_rows[0].day AS target_day",
        f"{_matrix_expr('next_rows', horizon, columns)} AS y",
    )


def pack_series_blocks(
    panel: DataFrame,
    columns: Sequence[str] = RESIDUAL_COLUMNS,
    length: int = WINDOW_LENGTH,
) -> DataFrame:
    """Pack all panel rows into blocks of ``length``, so predictions can be aligned without a join.

    ``x`` is the same as in ``build_sequence_windows``. It is null for the last block of each
    series, which has no following row.
    """
    return _build_spans(panel, length + 1, length).selectExpr(
        "series",
        "window_id",
        f"IF(span[{length}] IS NULL, NULL, {_matrix_expr('span', length, columns)}) AS x",
        f"slice(span, 1, {length}) AS rows",
    )


def align_predictions(
    blocks: DataFrame, predictions: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Explode blocks or windows into panel rows, each with the predictions for its ``step``.

    ``predictions`` maps each matrix column to its output column names. Rows in a block without an
    input window default to 0 and have ``is_covered`` set to false.
    """
    prediction_exprs = (
        f"coalesce({matrix_col}[step][{index}], 0D) AS {name}"
        for matrix_col, output_cols in predictions.items()
        for index, name in enumerate(output_cols)
    )
    return (
        blocks.selectExpr(
            "series",
            "window_id",
            "x IS NOT NULL AS is_covered",
            *predictions,
            "posexplode(rows) AS (step, panel_row)",
        )
        .where("panel_row IS NOT NULL")
        .selectExpr(
            "series",
            "panel_row.*",
            "window_id",
            "step",
            *prediction_exprs,
            "is_covered",
        )
    )


def with_trailing_windows(
    panel: DataFrame,
    columns: Sequence[str] = RESIDUAL_COLUMNS,
    length: int = WINDOW_LENGTH,
) -> DataFrame:
    """Add ``x``, the window ending at each row, or null if there are too few preceding rows."""
    values_expr = f"array({', '.join(columns)})"
    window_expr = f"collect_list({values_expr}) OVER ({SERIES_WINDOW_SPEC} ROWS {length - 1} PRECEDING)"
    return panel.selectExpr(
        "*", f"IF(size({window_expr}) = {length}, {window_expr}, NULL) AS x"
    )


def _build_spans(panel: DataFrame, size: int, stride: int) -> DataFrame:
    """Collect ``size`` rows into ``span`` every ``stride`` rows, null-padded at the series' end."""
    fields = ", ".join(column for column in panel.columns if column != "series")
    lead_exprs = ", ".join(
        f"lead(panel_row, {n}) OVER ({SERIES_WINDOW_SPEC})" for n in range(1, size)
    )
    return (
        with_row_position(
            panel.selectExpr("series", "day", f"struct({fields}) AS panel_row")
        )
        .selectExpr("series", "pos", f"array(panel_row, {lead_exprs}) AS span")
        .where(f"pos % {stride} = 0")
        .selectExpr("series", f"int(pos DIV {stride}) AS window_id", "span")
    )


def _matrix_expr(array_col: str, n_rows: int, columns: Sequence[str]) -> str:
    row_exprs = (
        ", ".join(f"{array_col}[{n}].{column}" for column in columns)
        for n in range(n_rows)
    )
    return f"array({', '.join(f'array({row_expr})' for row_expr in row_exprs)})"
