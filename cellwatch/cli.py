"""Command-line interface: ``python -m cellwatch <job> --data <folder> --target <folder>``."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import time
from collections.abc import Sequence
from dataclasses import fields, replace
from functools import partial
from typing import Any

from cellwatch import layout
from cellwatch.models.autoencoder import (
    LATENT_DIM,
    SequenceAutoencoder,
    SequenceAutoencoderModel,
)
from cellwatch.models.base import DEFAULT_MODEL
from cellwatch.models.training import SHARDS_SETTING, TrainingSettings
from cellwatch.operators.dimensions import get_order_dimensions
from cellwatch.plans import detect, generate, train
from cellwatch.plans.colocate import AccountBuckets
from cellwatch.plans.generated import GeneratedSeries
from cellwatch.plans.panel import Scope
from cellwatch.plans.runs import RunStoppedError
from cellwatch.queries.listing import all_queries
from cellwatch.runtime import build_session, scratch
from cellwatch.sources.batches import Batch
from cellwatch.sources.readers import InputTables
from cellwatch.sources.schemas import ORDERS_SCHEMA, PANEL_SCHEMA, PEER_FORECASTS_SCHEMA
from cellwatch.sources.snapshots import Snapshot
from cellwatch.sources.tables import Table
from cellwatch.streaming import orders, scores
from cellwatch.streaming.runner import read_stream

# Maps each streaming table to its source schema, streaming job and static inputs.
_STREAMS = {
    "daily_totals": (ORDERS_SCHEMA, orders.maintain_daily_totals, ()),
    "series_registry": (ORDERS_SCHEMA, orders.maintain_series_registry, ()),
    "pairs": (ORDERS_SCHEMA, orders.maintain_pair_cardinalities, ()),
    "cell_daily_shares": (ORDERS_SCHEMA, orders.maintain_cell_shares, ()),
    "cell_daily_stats": (ORDERS_SCHEMA, orders.maintain_cell_stats, ("risk",)),
    "scores": (PANEL_SCHEMA, scores.maintain_scores, ("catalog", "model")),
    "causal_scores": (
        PANEL_SCHEMA,
        scores.maintain_causal_scores,
        ("catalog", "model"),
    ),
    "daily_errors": (
        PEER_FORECASTS_SCHEMA,
        scores.maintain_forecast_errors,
        ("panel", "catalog"),
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cellwatch").setLevel(logging.INFO)
    try:
        with scratch():
            args.job(InputTables(build_session(dict(args.conf)), args.data), args)
    except RunStoppedError as exc:
        raise SystemExit(f"{exc}; pass that name as --run-name to go on") from exc


def _run_bucket(data: InputTables, args: argparse.Namespace) -> None:
    """Append a batch of orders to the account buckets at <target> and replace the risk data."""
    buckets = AccountBuckets(data.spark, args.target, args.buckets)
    buckets.add_orders(data.orders, Batch("loads", args.load))
    buckets.replace_risk(data.risk)


def _run_generate(data: InputTables, args: argparse.Namespace) -> None:
    """Build pairs, series, statistics and daily shares from orders."""
    buckets = args.from_buckets and AccountBuckets(data.spark, args.from_buckets)
    if buckets and not buckets.exists():
        raise SystemExit(f"there are no account buckets at {args.from_buckets}")
    deadline = args.stop_at and args.stop_at.timestamp()
    generate.generate_series(
        buckets.orders if buckets else data.spread_orders,
        data.risk,
        args.target,
        dimensions=get_order_dimensions() | dict(args.dimension),
        max_cardinality=args.max_cardinality,
        n_days=args.days,
        run_name=args.run_name,
        namespace=args.namespace,
        should_stop=lambda _: deadline is not None and time.time() >= deadline,
        accounts=buckets.accounts if buckets else None,
    )


def _run_restore(data: InputTables, args: argparse.Namespace) -> None:
    """Restore the tables under <target> to the snapshot of an earlier completed run."""
    Snapshot.open(data.spark, args.target).restore(args.snapshot)


def _run_train(data: InputTables, args: argparse.Namespace) -> None:
    """Train the autoencoder and save it as <target>/model."""
    settings = TrainingSettings(
        epochs=args.epochs,
        batch_size=args.batch_size,
        learning_rate=args.learning_rate,
        seed=args.seed,
        shards=args.shards,
    )
    signals = _resolve_signal_settings(layout.SignalSettings(), args)
    model_path = f"{args.target}/model"
    autoencoder = SequenceAutoencoder(args.latent_dim, settings, signals)
    scope = _build_scope(args)
    if args.from_series:
        train.train_on_generated(
            _load_generated_series(data, args), model_path, scope, autoencoder
        )
    elif args.from_orders:
        train.train_on_orders(
            data.spread_orders, args.target, scope, autoencoder, args.run_name
        )
    else:
        export_path = f"{args.target}/training_scores"
        train.train(
            data.panel, data.catalog, model_path, export_path, scope, autoencoder
        )


def _run_detect(data: InputTables, args: argparse.Namespace) -> None:
    """Score every day of the series with the highest coverage, using a saved model."""
    model = _load_model(data, args)
    job_args = (
        model.with_signals(_resolve_signal_settings(model.signals, args)),
        args.target,
        _build_scope(args),
    )
    if args.from_series:
        detect.score_generated(
            _load_generated_series(data, args), *job_args, args.namespace
        )
    elif args.from_orders:
        detect.score_orders(
            data.spread_orders, *job_args, args.run_name, args.namespace
        )
    else:
        detect.detect(data.panel, data.catalog, *job_args, namespace=args.namespace)


def _run_stream(data: InputTables, args: argparse.Namespace) -> None:
    """Incrementally update a table under <target> as Parquet files arrive in a folder."""
    schema, start_query, static_inputs = _STREAMS[args.table]
    if args.table == "causal_scores":
        if args.history_end is None:
            raise SystemExit("causal_scores needs --history-end")
        start_query = partial(start_query, history_end=args.history_end)
    inputs = (
        _load_model(data, args) if name == "model" else getattr(data, name)
        for name in static_inputs
    )
    stream_df = read_stream(data.spark, args.inbox, schema, args.files_per_batch)
    start_query(
        stream_df, *inputs, args.target, interval=args.interval
    ).awaitTermination()


def _query(data: InputTables, args: argparse.Namespace) -> None:
    """Run a predefined query and write the result to the table <target>."""
    query = all_queries()[args.name]
    Table(data.spark, args.target, query.__doc__).replace(
        query(data.spark, data.folder)
    )


def _load_model(
    data: InputTables, args: argparse.Namespace
) -> SequenceAutoencoderModel:
    return SequenceAutoencoderModel.load(
        args.model or data.path("model_weights"), args.model_name
    )


def _load_generated_series(
    data: InputTables, args: argparse.Namespace
) -> GeneratedSeries:
    return GeneratedSeries.load(data.spark, args.from_series)


def _resolve_signal_settings(
    defaults: layout.SignalSettings, args: argparse.Namespace
) -> layout.SignalSettings:
    overrides = {field.name: getattr(args, field.name) for field in fields(defaults)}
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _build_scope(args: argparse.Namespace) -> Scope:
    return Scope(args.series or None, args.start, args.end)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cellwatch", description="Anomaly detection over orders."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job, option_groups in (
        ("bucket", _run_bucket, [_add_bucket_options]),
        (
            "generate",
            _run_generate,
            [_add_run_options, _add_series_options, _add_catalog_options],
        ),
        ("restore", _run_restore, [_add_restore_options]),
        (
            "train",
            _run_train,
            [_add_run_options, _add_scope_options, _add_training_options],
        ),
        (
            "detect",
            _run_detect,
            [
                _add_run_options,
                _add_scope_options,
                _add_model_options,
                _add_catalog_options,
            ],
        ),
        ("stream", _run_stream, [_add_stream_options, _add_model_options]),
        ("query", _query, [_add_query_options]),
    ):
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=job is not _run_restore, help="folder of the inputs"
        )
        subparser.add_argument("--target", required=True, help="folder for the output")
        subparser.add_argument(
            "--conf", help="a Spark setting", **_key_value_arg_kwargs()
        )
        for add_options in option_groups:
            add_options(subparser)
    return parser


def _key_value_arg_kwargs() -> dict[str, Any]:
    return {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-name", help="give the same name again to resume a run on orders"
    )


def _add_catalog_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--namespace", help="publish the tables by name in this catalog namespace"
    )


def _add_series_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--dimension",
        help="a further dimension, as a SQL expression",
        **_key_value_arg_kwargs(),
    )
    add(
        "--max-cardinality",
        type=int,
        default=layout.MAX_CARDINALITY,
        help="cell limit of a pair",
    )
    add("--days", type=int, default=layout.HISTORY_DAYS, help="days of full coverage")
    add(
        "--from-buckets",
        metavar="FOLDER",
        help="read the orders from the bucket job's target",
    )
    add(
        "--stop-at",
        type=dt.datetime.fromisoformat,
        help="start no further table after this time",
    )


def _add_bucket_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--load",
        type=int,
        required=True,
        help="the number of this load; none is added twice",
    )
    add(
        "--buckets",
        type=int,
        help="fixed by the first load; the shuffle partitions if not given",
    )


def _add_restore_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("snapshot", type=int, help="finished runs are numbered from 1")


def _add_scope_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add_source = parser.add_mutually_exclusive_group().add_argument
    add_source(
        "--from-orders", action="store_true", help="build the panel from raw orders"
    )
    add_source(
        "--from-series",
        metavar="FOLDER",
        help="build it from the target of the generate job",
    )
    add(
        "--series",
        type=int,
        default=layout.TOP_SERIES,
        help="how many; 0 for a whole panel",
    )
    add(
        "--start",
        type=dt.date.fromisoformat,
        default=layout.ANALYSIS_START,
        help="first day",
    )
    add("--end", type=dt.date.fromisoformat, help="last day; today if not given")
    add(
        "--window-length",
        type=int,
        help="rows per window; the model's, or 5, if not given",
    )
    add("--period", type=int, help="rows per season; the model's, or 7, if not given")
    add(
        "--rolling-window",
        type=int,
        help="rows per rolling mean; the model's, or 15, if not given",
    )


def _add_training_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    defaults = TrainingSettings()
    add("--latent-dim", type=int, default=LATENT_DIM, help="encoder units")
    add("--epochs", type=int, default=defaults.epochs, help="passes over the windows")
    add("--batch-size", type=int, default=defaults.batch_size, help="windows per step")
    add(
        "--learning-rate",
        type=float,
        default=defaults.learning_rate,
        help="Adam's step size",
    )
    add("--seed", type=int, default=defaults.seed, help="fixes weights and batches")
    add(
        "--shards",
        type=int,
        help=f"tasks that train in parallel; else {SHARDS_SETTING} or 8",
    )


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--model", help="a saved model; the input's model_weights if not given"
    )
    parser.add_argument(
        "--model-name", default=DEFAULT_MODEL, help="which of the stored models"
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("table", choices=_STREAMS, metavar="TABLE", help="one of: %(choices)s")
    add(
        "--inbox",
        required=True,
        help="folder in which orders, panel rows or forecasts arrive",
    )
    add(
        "--interval",
        help="such as '10 minutes'; if not given, stop once the inbox is done",
    )
    add("--files-per-batch", type=int, help="the most files to take at once")
    add(
        "--history-end",
        type=dt.date.fromisoformat,
        help="last baseline day of causal_scores",
    )


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    queries = all_queries()
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries.items()
    )
