"""The registry of categorical dimensions, and their derivation from orders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import (
    bank_code,
    department,
    email_domain,
    fold_key,
    postcode,
    to_day,
)
from cellwatch.layout import ACCOUNT_COL, CELL_KEY, PRICE_COL

# Maps dimension names to expressions over the order columns, as Columns or SQL strings. Ordering
# matters: the earlier dimension comes first in a pair and in a series key.
Dimensions = Mapping[str, Column | str]

# Columns that the operators need in addition to the dimensions.
_RESERVED_COLUMNS = {"day", "series", "loaded_at", ACCOUNT_COL, PRICE_COL, *CELL_KEY}

_DETAILED_DIMENSIONS = ("code_banque_guichet", "code_postal", "code_postal_livraison")


def get_order_dimensions(detailed: bool = False) -> dict[str, Column | str]:
    """Return the ten standard dimensions; ``detailed`` adds the bank branch and full postcodes."""
    registry = {
        "concat_type_order": "concat_type_order",
        "code_banque": bank_code("iban"),
        "end_sales_context_sales_ch": "end_sales_context_sales_ch",
        "code_banque_guichet": bank_code("iban", with_branch=True),
        "code_postal": postcode("titulaire_zip_code"),
        "departement": department("titulaire_zip_code"),
        "domaine_email": email_domain("titulaire_email"),
        "logistics_delivery_mode": "logistics_delivery_mode",
        "delivery_point_id": "delivery_point_id",
        "code_point_vente": "code_point_vente",
        "device_brand_label": "device_brand_label",
        "code_postal_livraison": postcode("zipcode"),
        "departement_livraison": department("zipcode"),
    }
    return {
        name: expr
        for name, expr in registry.items()
        if detailed or name not in _DETAILED_DIMENSIONS
    }


def derive_dimensions(
    orders: DataFrame, dimensions: Dimensions | None = None
) -> DataFrame:
    """Build the *facts* table by adding ``day`` and one normalized string column per dimension."""
    dimensions = get_order_dimensions() if dimensions is None else dimensions
    if invalid_names := [
        name
        for name in dimensions
        if not name.isidentifier() or name in _RESERVED_COLUMNS
    ]:
        raise ValueError(f"not usable as dimension names: {invalid_names}")
    normalized_cols = {
        name: fold_key(F.expr(expr) if isinstance(expr, str) else expr)
        for name, expr in dimensions.items()
    }
    return orders.withColumns({"day": to_day("recorded_date"), **normalized_cols})
