"""Column expressions that use only built-in Spark functions."""

from cellwatch.functions.dates import parse_day, to_day
from cellwatch.functions.metrics import ensemble_mean, mae, mape, median_ae, mse, r2
from cellwatch.functions.numeric import (
    channel_mean,
    fingerprint,
    finite,
    negative_part,
    positive_part,
    safe_ratio,
)
from cellwatch.functions.text import (
    bank_code,
    department,
    email_domain,
    fold_key,
    postcode,
)

__all__ = [
    "bank_code",
    "channel_mean",
    "department",
    "email_domain",
    "ensemble_mean",
    "fingerprint",
    "finite",
    "fold_key",
    "mae",
    "mape",
    "median_ae",
    "mse",
    "negative_part",
    "parse_day",
    "positive_part",
    "postcode",
    "r2",
    "safe_ratio",
    "to_day",
]
