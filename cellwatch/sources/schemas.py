"""Schemas of the input tables and the output statistics tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cellwatch.layout import (
    CELL_KEY,
    CHANNELS,
    FORECAST_COLUMNS,
    SERIES_KEY,
    STATISTIC_COLUMNS,
)


class SchemaMismatchError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def build_schema(columns: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable columns, in the mapping's order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


KEY_TYPES = dict.fromkeys(SERIES_KEY, StringType())

ORDERS_SCHEMA = build_schema(
    {
        "order_id": LongType(),
        "recorded_date": TimestampNTZType(),
        "idnt_comp_fact": StringType(),
        "total_price_ttc": DecimalType(18, 2),
        "concat_type_order": StringType(),
        "iban": StringType(),
        "end_sales_context_sales_ch": StringType(),
        "titulaire_zip_code": StringType(),
        "titulaire_email": StringType(),
        "logistics_delivery_mode": StringType(),
        "delivery_point_id": StringType(),
        "code_point_vente": StringType(),
        "device_brand_label": StringType(),
        "zipcode": StringType(),
        "loaded_at": TimestampNTZType(),
    }
)

RISK_SCHEMA = build_schema({"idnt_comp_fact": StringType(), "mtt_rk_12": DoubleType()})

CATALOG_SCHEMA = build_schema(
    {**KEY_TYPES, "somme_bool": IntegerType(), "avg_steps_percent": DoubleType()}
)

PANEL_SCHEMA = build_schema(
    {"recorded_date": DateType(), **KEY_TYPES, **dict.fromkeys(CHANNELS, DoubleType())}
)

PEER_FORECASTS_SCHEMA = build_schema(
    {
        "forecast_id": LongType(),
        "recorded_date": StringType(),
        **KEY_TYPES,
        "model_name": StringType(),
        **dict.fromkeys(FORECAST_COLUMNS, DoubleType()),
    }
)

MODEL_WEIGHTS_SCHEMA = build_schema(
    {
        "tensor_path": StringType(),
        "model_name": StringType(),
        "layer": StringType(),
        "tensor": StringType(),
        "shape": ArrayType(IntegerType()),
        "weights": ArrayType(FloatType()),
    }
)

_CELL_TYPES = dict(zip(CELL_KEY, (IntegerType(), StringType(), StringType())))
_STATISTIC_TYPES = {
    **dict.fromkeys(STATISTIC_COLUMNS, DoubleType()),
    **dict.fromkeys(("price_sum", "price_min", "price_max"), DecimalType(38, 2)),
    "count_tot": LongType(),
}

CELL_STATS_SCHEMA = build_schema({**_CELL_TYPES, **_STATISTIC_TYPES})

CELL_DAILY_STATS_SCHEMA = build_schema(
    {**_CELL_TYPES, "day": DateType(), **_STATISTIC_TYPES}
)


def check_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate column names and types against ``schema`` and return ``df``. Extras are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in df.schema
    }
    errors = [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if errors:
        raise SchemaMismatchError("; ".join(errors))
    return df
