"""Queries that run series generation and then the downstream jobs and readers of its output."""

from __future__ import annotations

import datetime as dt
import re
import uuid
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.layout import SCORE_COLUMNS, SIGNAL_COLUMNS, SignalSettings, add_suffix
from cellwatch.models.autoencoder import SequenceAutoencoder, SequenceAutoencoderModel
from cellwatch.operators.ranking import top_k_rows
from cellwatch.operators.signals import get_signal_channels
from cellwatch.plans import detect, generate, train
from cellwatch.plans.generated import GeneratedSeries
from cellwatch.plans.panel import Scope
from cellwatch.plans.runs import RunStoppedError
from cellwatch.queries.common import Dataset, padded_dimension_columns
from cellwatch.runtime import create_local_df, new_shared_path

# Custom configuration: an extra dimension, a lower cardinality limit and two-week seasonality.
ORDER_HOUR_DIMENSION = {"order_hour": "lpad(hour(recorded_date), 2, '0')"}
SMALL_PAIR_MAX_CARDINALITY = 500
FORTNIGHTLY_SETTINGS = SignalSettings(window_length=7, period=14, rolling_window=28)

# Two successive publish runs, each as (predicate on the input orders, scoring scope).
PUBLICATIONS = (
    ("loaded_at < TIMESTAMP_NTZ '2022-04-01'", Scope(end=dt.date(2021, 7, 31))),
    ("true", Scope()),
)

YEAR_END_PERIOD = (dt.date(2021, 12, 20), dt.date(2022, 1, 19))
N_PEAK_DAYS = 3

# Per published table, a regex for the columns summed into the control total that verifies its rows.
_CONTROL_TOTAL_COLUMNS = {
    "pairs": "cardinality",
    "series": "somme_tot",
    "cell_stats": "count_tot",
    "cell_daily_stats": "count_tot",
    "series_days": r"p\d+_count_tot",
    "shares": r"c_tot_\d+",
    "results": "mse_auto",
}


def detect_generated_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate series with an extra order-hour dimension and score them with the saved model."""
    data = Dataset(spark, data_dir)
    dimensions = data.dimensions | ORDER_HOUR_DIMENSION
    scores = detect.generate_and_detect(
        data.spread_orders,
        data.risk,
        data.model(),
        new_shared_path(spark, "series"),
        dimensions=dimensions,
        max_cardinality=SMALL_PAIR_MAX_CARDINALITY,
    )
    channel_exprs = (
        f"array({', '.join(columns)}) AS {name}"
        for name, columns in zip(("fs", "fp"), get_signal_channels(scores).values())
    )
    key_exprs = padded_dimension_columns(dimensions, scores.columns)
    return scores.selectExpr(
        *key_exprs, "day", "somme_bool", *channel_exprs, *SCORE_COLUMNS
    )


def train_generated_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate series with an extra order-hour dimension, train a model on them, and score them.

    Training uses weekly windows with two-week seasonality removed.
    """
    data = Dataset(spark, data_dir)
    output_path = new_shared_path(spark, "series")
    dimensions = data.dimensions | ORDER_HOUR_DIMENSION
    generated = generate.generate_series(
        data.spread_orders,
        data.risk,
        output_path,
        dimensions=dimensions,
        max_cardinality=SMALL_PAIR_MAX_CARDINALITY,
    )
    autoencoder = SequenceAutoencoder(signals=FORTNIGHTLY_SETTINGS)
    train.train_on_generated(generated, f"{output_path}/model", autoencoder=autoencoder)
    model = SequenceAutoencoderModel.load(f"{output_path}/model")
    scores = detect.score_generated(generated, model, output_path)
    key_exprs = padded_dimension_columns(dimensions, scores.columns)
    return scores.selectExpr(
        *key_exprs, "day", *add_suffix(SIGNAL_COLUMNS, "ma"), *SCORE_COLUMNS
    )


def publish_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish series and results as catalog tables twice, summarizing the tables after each run."""
    data = Dataset(spark, data_dir)
    output_path = new_shared_path(spark, "published")
    namespace = f"cellwatch_{uuid.uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE {namespace} LOCATION '{output_path}'")
    report_rows = []
    for run_no, (load_predicate, scope) in enumerate(PUBLICATIONS, 1):
        orders = data.spread_orders.where(load_predicate)
        generate.generate_series(orders, data.risk, output_path, namespace=namespace)
        detect.detect(
            data.panel,
            data.catalog,
            data.model(),
            output_path,
            scope,
            namespace=namespace,
        )
        report_rows += [
            (run_no, *_summarize_table(spark, namespace, table))
            for table in _CONTROL_TOTAL_COLUMNS
        ]
    schema = "run_no int, table_name string, description string, n_rows long, control_total double"
    return create_local_df(spark, report_rows, schema)


def rerun_series_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the series without the order type dimension, interrupting the first attempt.

    Return the control totals visible to readers after the interruption and after completion.
    """
    data = Dataset(spark, data_dir)
    output_path = new_shared_path(spark, "series")
    build = partial(
        generate.generate_series, data.spread_orders, data.risk, output_path
    )
    build(dimensions=data.dimensions)
    reduced_dimensions = {
        name: expr
        for name, expr in data.dimensions.items()
        if name != "concat_type_order"
    }
    rebuild = partial(
        build, dimensions=reduced_dimensions, run_name="without order types"
    )
    with suppress(RunStoppedError):
        rebuild(should_stop=lambda table: table == "shares")
    stopped_totals = GeneratedSeries.load(spark, output_path).control_totals()
    rebuild()
    finished_totals = GeneratedSeries.load(spark, output_path).control_totals()
    return stopped_totals.selectExpr("'stopped' AS moment", "*").union(
        finished_totals.selectExpr("'finished'", "*")
    )


def read_daily_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate all series and read the year-end period from its monthly partitions."""
    data = Dataset(spark, data_dir)
    output_path = new_shared_path(spark, "series")
    generate.generate_series(data.spread_orders, data.risk, output_path)
    generated = GeneratedSeries.load(spark, output_path)
    period_df = generated.period(*YEAR_END_PERIOD)
    measure_columns = period_df.drop("day", *generated.keys).columns
    return period_df.selectExpr(
        "day",
        *padded_dimension_columns(data.dimensions, generated.keys),
        *measure_columns,
    )


def read_peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate all series and read the three busiest days' cells, pruning partitions by month."""
    data = Dataset(spark, data_dir)
    output_path = new_shared_path(spark, "series")
    generated = generate.generate_series(data.spread_orders, data.risk, output_path)
    daily_totals = generated.table("daily_totals").dropna(subset="day")
    peak_days = top_k_rows(
        daily_totals, [F.desc("count_tot"), F.asc("day")], N_PEAK_DAYS, "peak_rank"
    )
    return generated.on_days("cell_daily_stats", peak_days)


def _summarize_table(
    spark: SparkSession, namespace: str, table: str
) -> tuple[str, str, int, float]:
    df = spark.table(f"{namespace}.{table}")
    measure_columns = (
        column
        for column in df.columns
        if re.fullmatch(_CONTROL_TOTAL_COLUMNS[table], column)
    )
    total_expr = " + ".join(
        ["0D", *(f"coalesce(sum({measure}), 0)" for measure in measure_columns)]
    )
    description = spark.catalog.getTable(f"{namespace}.{table}").description
    return table, description, *df.selectExpr("count(*)", total_expr).first()
