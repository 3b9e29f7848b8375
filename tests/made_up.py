"""Small input tables of edge-case rows. All accounts, IBANs and addresses are synthetic."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections.abc import Mapping
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellwatch.layout import CHANNELS
from cellwatch.sources import schemas

FIRST_DAY = dt.date(2021, 6, 20)
NULL_AND_NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)

# Each entry is (series key, active cell count, day offsets from FIRST_DAY).
_SERIES_SPECS = [
    (("WEB", "NEW", "75", "HOME", "ACME", "75"), 12, range(60)),
    (("WEB", "NEW", "75", "HOME", "ACME", "13"), 12, range(3, 58)),
    (("WEB", "A;B", "01", 'FAST "24H"', "E\u0301CLAIR\xa0", "01"), 12, range(0, 60, 2)),
    (
        (" WEB", "TWO\nLINES", "01", "HOME", "ACME", "01"),
        11,
        [*range(20), *range(27, 60)],
    ),
    ((None, "NEW", "75", "HOME", "ACME", "75"), 7, range(50)),
    (("", "NEW", "75", "HOME", "ACME", "75"), 12, range(30, 60)),
    (("SHOP", "NEW", "75", "-1", None, "75"), 9, range(55)),
    (("SHOP", "NEW", "75", None, None, "75"), 5, range(38, 60)),
    ((None,) * 6, 0, range(45)),
    (("TÉLÉ", "NEW", "02", "HOME", "ACME", "02"), None, range(50)),
    *(
        (("SHORT", "NEW", f"{n:02}", "HOME", "ACME", "75"), 12, range(n))
        for n in (1, 5, 6, 13, 14)
    ),
]
_CONSTANT_SERIES_KEY = ("STUCK", "NEW", "75", "HOME", "ACME", "75")
_UNLISTED_SERIES_KEY = ("UNLISTED", "NEW", "75", "HOME", "ACME", "75")
_UNSEEN_SERIES_KEY = ("UNSEEN", "NEW", "75", "HOME", "ACME", "75")


def make_edge_case_tables() -> dict[str, pa.Table]:
    """Build all six inputs with nulls, duplicates, hot keys, non-finite numbers and dirty text."""
    rng = random.Random(7)
    return {
        "order_facts": _table(_generate_order_rows(rng), schemas.ORDERS_SCHEMA),
        "account_risk": _table(_generate_risk_rows(rng), schemas.RISK_SCHEMA),
        "series_catalog": _table(_generate_catalog_rows(rng), schemas.CATALOG_SCHEMA),
        "series_panel": _table(_panel(rng), schemas.PANEL_SCHEMA),
        "peer_forecasts": _table(
            _generate_forecast_rows(rng), schemas.PEER_FORECASTS_SCHEMA
        ),
        "model_weights": _table(
            _generate_weight_rows(rng), schemas.MODEL_WEIGHTS_SCHEMA
        ),
    }


def write_tables(output_dir: Path, tables: Mapping[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _table(rows: list[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _vary_key_formatting(rng: random.Random, key: tuple) -> tuple:
    return tuple(part and rng.choice([part, part.lower(), f"{part}  "]) for part in key)


def _generate_order_rows(rng: random.Random) -> list[tuple]:
    edge_case_accounts = [None, "hot", "A1 ", "A2"]
    postcodes = ["75001", " 1000 ", "1000", "2a004", "97400-12", "", "7 5", None]
    rows = []
    for order_id in range(1500):
        offset = rng.choice([day for day in range(40) if day != 17])
        order_time = dt.datetime(2021, 5, 25) + dt.timedelta(
            offset, rng.choice([0, 40_000, 86_399])
        )
        price = (
            Decimal(rng.choice([0, -1999, 1999, 4_999_999, rng.randrange(100_000)]))
            / 100
        )
        rows.append(
            (
                order_id,
                None if order_id % 41 == 0 else order_time,
                rng.choice(
                    ["HOT", f"A{rng.randrange(60)}", rng.choice(edge_case_accounts)]
                ),
                None if order_id % 13 == 0 else price * (offset != 20),
                rng.choice(["NEW", "new ", "A;B", "x" * 300, None]),
                rng.choice(
                    [f"FR00{order_id:05}11111"] * 12
                    + ["fr00 1234 5", "FR0012", "", None]
                ),
                rng.choice(["WEB", "Web  ", " WEB", "télé", "", "  ", None]),
                rng.choice(postcodes),
                rng.choice(
                    ["a@b.test", "A@@B.TEST ", "a@b@c", "@b.test", "a@", "ab", "", None]
                ),
                rng.choice(["HOME", "home", 'FAST "24H"', "-1", None]),
                rng.choice([None, None, "P1", "p2", "1:P"]),
                f"S{rng.randrange(400)}" if order_id % 3 else "S0",
                rng.choice(["ACME", "ACME\xa0", "e\u0301clair", "Éclair", "", None]),
                rng.choice(postcodes),
                rng.choice(
                    [
                        order_time + dt.timedelta(1),
                        dt.datetime(2022, rng.choice([4, 6]), 1),
                    ]
                ),
            )
        )
    updated_rows = [
        (*row[:3], Decimal("5.00"), *row[4:-1], dt.datetime(2022, 6, 2))
        for row in rows[:30]
    ]
    return rows + updated_rows + rows[20:50] + [rows[7]] * 700


def _generate_risk_rows(rng: random.Random) -> list[tuple]:
    amounts = [0.0, -12.5, 300.25, 7.0, *NULL_AND_NON_FINITE_VALUES]
    rows = [(f"A{rng.randrange(70)}", rng.choice(amounts)) for _ in range(70)]
    return [
        *rows,
        ("HOT", 10.0),
        ("HOT", 10.0),
        ("HOT", -4.0),
        ("HOT", None),
        *[(None, 1.0)] * 2,
    ]


def _generate_catalog_rows(rng: random.Random) -> list[tuple]:
    entries = [
        *((key, active_cells) for key, active_cells, _ in _SERIES_SPECS),
        (_CONSTANT_SERIES_KEY, 12),
        (_UNSEEN_SERIES_KEY, 12),
    ]
    coverages = [1.0, 1.0, 0.5, *NULL_AND_NON_FINITE_VALUES]
    return [
        (*_vary_key_formatting(rng, key), cell_count, rng.choice(coverages))
        for key, active_cells in entries
        for cell_count in (active_cells, None)
    ]


def _panel(rng: random.Random) -> list[tuple]:
    def generate_shares(offset: int) -> list[float | None]:
        seasonal_mean = 0.2 + 0.02 * (offset % 7)
        values = [
            round(rng.gauss(seasonal_mean, 0.03) * rng.choice([1] * 40 + [4]), 5)
            for _ in CHANNELS
        ]
        return [
            rng.choice(NULL_AND_NON_FINITE_VALUES) if rng.random() < 0.02 else value
            for value in values
        ]

    def make_row(key: tuple, offset: int, values: list) -> tuple:
        return (
            FIRST_DAY + dt.timedelta(offset),
            *_vary_key_formatting(rng, key),
            *values,
        )

    rows = [
        make_row(key, offset, generate_shares(offset))
        for key, _, days in _SERIES_SPECS
        for offset in days
    ]
    rows += [
        make_row(_CONSTANT_SERIES_KEY, offset, [0.1] * 22 + [0.0, None])
        for offset in range(50)
    ]
    rows += [
        make_row(_UNLISTED_SERIES_KEY, offset, generate_shares(offset))
        for offset in range(-5, 20)
    ]
    rows += [
        make_row(_SERIES_SPECS[0][0], rng.choice([9, 44]), generate_shares(9))
        for _ in range(250)
    ]
    rows += rows[:10] + [(None, *rows[0][1:])] * 2
    rng.shuffle(rows)
    return rows


def _generate_forecast_rows(rng: random.Random) -> list[tuple]:
    malformed_dates = [
        "31/06/2021",
        "08/23/2021",
        "2021-8-2",
        "2/08/2021",
        "2021-08-02\n",
        "soon",
        "",
        None,
    ]
    date_formats = ["%d/%m/%Y", "%Y-%m-%d", " %d/%m/%Y "]
    rows = []
    for forecast_id in rng.sample(range(10_000), 900):
        day = FIRST_DAY + dt.timedelta(rng.randrange(50, 60))
        rows.append(
            (
                forecast_id,
                (
                    rng.choice(malformed_dates)
                    if rng.random() < 0.1
                    else day.strftime(rng.choice(date_formats))
                ),
                *_vary_key_formatting(
                    rng,
                    rng.choice(
                        [*(key for key, _, _ in _SERIES_SPECS[:8]), _UNSEEN_SERIES_KEY]
                    ),
                ),
                rng.choice(
                    ["var", "var", " GRU ", "lstm", "expsm", "stck", "arima", None]
                ),
                rng.choice([rng.gauss(0, 1)] * 20 + [1e6, *NULL_AND_NON_FINITE_VALUES]),
                rng.gauss(0, 1),
            )
        )
    return rows


def _generate_weight_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for model, hidden_size in (("production", 6), ("candidate", 3)):
        for layer, input_size, units in (
            ("encoder", 2, hidden_size),
            ("decoder", hidden_size, 2),
        ):
            shapes = {"kernel": [input_size], "recurrent_kernel": [units], "bias": []}
            for tensor, leading_dims in shapes.items():
                shape = [*leading_dims, 4 * units]
                values = [rng.gauss(0, 0.6) for _ in range(math.prod(shape))]
                rows.append(
                    (f"{model}/{layer}/{tensor}", model, layer, tensor, shape, values)
                )
    return rows
