"""Volume, price and risk aggregates per cell and day.

The thirteen statistics are derived from *moments*: counts, sums, minimums and maximums, which can
be merged across days or loads without rereading the orders. Price moments are exact, so merged
statistics equal those of a single pass and the standard deviation avoids catastrophic cancellation.

Prices in cents and their squares are summed digit by digit, in base one million. Those sums fit in
64 bits for 10^12 orders per cell, regardless of price. Summing wide decimals would instead allocate
objects for every order and pair, and would disable Spark's code-generated hash map.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate, zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import safe_ratio
from cellwatch.layout import CELL_KEY, PRICE_COL, STATISTIC_COLUMNS, DimensionPair
from cellwatch.operators.pairs import explode_pairs
from cellwatch.operators.risk import attach_account_summaries

_DIGIT_BASE = 10**6
# Per-digit sums, least significant first. A price has 18 decimal digits.
_CENTS_DIGIT_COLUMNS = [f"cents_{place}" for place in range(3)]
_SQUARE_DIGIT_COLUMNS = [f"squares_{place}" for place in range(6)]


def _digit_exprs(cents: str) -> list[str]:
    """Build SQL for the digits of ``cents``, least significant first, each keeping its sign."""
    return [
        f"({cents} DIV {_DIGIT_BASE**place} % {_DIGIT_BASE})"
        for place in range(len(_CENTS_DIGIT_COLUMNS))
    ]


def _square_digit_exprs(cents: str) -> list[str]:
    """Build SQL for the digits of ``cents`` squared. One carry pass keeps each below 4 * base."""
    low, middle, high = _digit_exprs(cents)
    products = [
        f"{low} * {low}",
        f"2 * {low} * {middle}",
        f"2 * {low} * {high} + {middle} * {middle}",
        f"2 * {middle} * {high}",
        f"{high} * {high}",
    ]
    adjacent_products = zip([*products, "0"], ["0", *products])
    return [
        f"(({current}) % {_DIGIT_BASE} + ({lower}) DIV {_DIGIT_BASE})"
        for current, lower in adjacent_products
    ]


def _price_sum_expr() -> Column:
    """Reconstruct the total price from the per-digit sums."""
    terms = (
        f"CAST({digit_col} AS decimal(19, 0)) * {Decimal(_DIGIT_BASE**place) / 100}"
        for place, digit_col in enumerate(_CENTS_DIGIT_COLUMNS)
    )
    return F.expr(f"CAST({' + '.join(terms)} AS decimal(38, 2))")


_PRICE_DIGIT_EXPRS = dict(
    zip(
        _CENTS_DIGIT_COLUMNS + _SQUARE_DIGIT_COLUMNS,
        _digit_exprs("price_cents") + _square_digit_exprs("price_cents"),
    )
)

# Each moment maps to its per-order expression and its aggregate function. An order is weighted by
# the number of risk rows for its account, or by 1 if there are none.
_WEIGHT_EXPR = "coalesce(matches, 1)"
_MOMENT_AGGREGATES = {
    "count_tot": (_WEIGHT_EXPR, "sum"),
    "n_prices": (f"IF({PRICE_COL} IS NULL, 0, {_WEIGHT_EXPR})", "sum"),
    **{
        name: (f"{digit} * {_WEIGHT_EXPR}", "sum")
        for name, digit in _PRICE_DIGIT_EXPRS.items()
    },
    "lowest_price": (PRICE_COL, "min"),
    "highest_price": (PRICE_COL, "max"),
    "n_risks": ("n_risks", "sum"),
    "frisk_tot_neg": ("risk_neg", "sum"),
    "frisk_tot_pos": ("coalesce(risk_pos, 0D)", "sum"),
    "last_loaded_at": ("loaded_at", "max"),
}


def compute_order_moments(
    facts: DataFrame,
    accounts: DataFrame,
    pairs: Sequence[DimensionPair],
    daily: bool = True,
) -> DataFrame:
    """Join the ``accounts`` summaries and compute each order's contribution to its cells' moments."""
    with_risk = attach_account_summaries(
        facts, accounts, cluster_by="day" if daily else None
    )
    with_cents = with_risk.withColumn(
        "price_cents", F.expr(f"bigint({PRICE_COL} * 100)")
    )
    moments = with_cents.withColumns(
        {name: F.expr(sql) for name, (sql, _) in _MOMENT_AGGREGATES.items()}
    )
    return explode_pairs(moments, pairs, *_grain_columns(daily), *_MOMENT_AGGREGATES)


def merge_moments(moments: DataFrame, daily: bool = True) -> DataFrame:
    """Aggregate moments into one row per cell, or per cell and day.

    Partial aggregation runs within each task, so the exploded rows are never shuffled.
    """
    agg_exprs = (
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, (_, agg_func) in _MOMENT_AGGREGATES.items()
    )
    return moments.groupBy(*CELL_KEY, *_grain_columns(daily)).agg(*agg_exprs)


def _grain_columns(daily: bool) -> list[str]:
    return ["day"] if daily else []


def with_statistics(moments: DataFrame) -> DataFrame:
    """Add the price and risk statistics that are derived from the moments."""
    return (
        _with_price_std(moments)
        .withColumn("price_sum", _price_sum_expr())
        .withColumns(
            {
                "price_avg": safe_ratio("price_sum", "n_prices"),
                "price_min": F.expr("CAST(lowest_price AS decimal(38, 2))"),
                "price_max": F.expr("CAST(highest_price AS decimal(38, 2))"),
                "frisk_tot_sum": F.expr("frisk_tot_neg + frisk_tot_pos"),
                "frisk_tot_avg": safe_ratio("frisk_tot_neg + frisk_tot_pos", "n_risks"),
                "frisk_avg_neg": safe_ratio("frisk_tot_neg", "n_risks"),
                "frisk_avg_pos": safe_ratio("frisk_tot_pos", "count_tot"),
            }
        )
        .withColumn("price_rsd", safe_ratio("price_std", "price_avg"))
    )


def _with_price_std(moments: DataFrame) -> DataFrame:
    """Add ``price_std``, the population standard deviation of the prices.

    The sum of squares is centred on the mean rounded to cents, using exact integer arithmetic.
    Carries are propagated before converting to double, which avoids catastrophic cancellation.
    """
    digit_terms = zip_longest(
        _SQUARE_DIGIT_COLUMNS,
        _square_digit_exprs("centre"),
        _digit_exprs("centre"),
        fillvalue="0",
    )
    centred_cols = {
        f"centred_{square_col}": F.expr(
            f"{square_col} - {mean_sq_digit} * n_prices - 2 * {mean_digit} * excess"
        )
        for square_col, mean_sq_digit, mean_digit in digit_terms
    }
    *lower_digits, top_digit = accumulate(
        centred_cols, lambda acc, column: f"({column} + {acc} DIV {_DIGIT_BASE})"
    )
    sum_squares = f"double({top_digit})"
    for digit in reversed(lower_digits):
        sum_squares = f"({sum_squares} * {_DIGIT_BASE} + {digit} % {_DIGIT_BASE})"
    variance = (
        f"try_divide({sum_squares}, n_prices) - pow(try_divide(excess, n_prices), 2)"
    )
    return (
        moments.withColumns(_rounded_mean_exprs())
        .withColumns(centred_cols)
        .selectExpr(*moments.columns, f"sqrt({variance}) / 100 AS price_std")
    )


def _rounded_mean_exprs() -> dict[str, Column]:
    """Compute the rounded mean (``centre``) and its remainder (``excess``) by long division.

    They satisfy cents = centre * n + excess, with ``excess`` as close to zero as possible.
    """
    divisor = "greatest(n_prices, 1)"
    quotient = "0"
    remainder = _CENTS_DIGIT_COLUMNS[-1]
    for digit_col in reversed(_CENTS_DIGIT_COLUMNS[:-1]):
        quotient = f"({quotient} + {remainder} DIV {divisor}) * {_DIGIT_BASE}"
        remainder = f"({remainder} % {divisor} * {_DIGIT_BASE} + {digit_col})"
    last_digit = f"bigint(rint({remainder} / {divisor}))"
    return {
        "centre": F.expr(f"{quotient} + {last_digit}"),
        "excess": F.expr(f"{remainder} - {last_digit} * {divisor}"),
    }


def compute_cell_stats(
    facts: DataFrame, accounts: DataFrame, pairs: Sequence[DimensionPair]
) -> DataFrame:
    """Compute the thirteen statistics per cell."""
    moments = merge_moments(
        compute_order_moments(facts, accounts, pairs, daily=False), daily=False
    )
    return with_statistics(moments).selectExpr(*CELL_KEY, *STATISTIC_COLUMNS)


def compute_cell_daily_stats(
    facts: DataFrame, accounts: DataFrame, pairs: Sequence[DimensionPair]
) -> DataFrame:
    """Compute the thirteen statistics per cell and day. Undated orders get a null ``day``."""
    moments = merge_moments(compute_order_moments(facts, accounts, pairs))
    return with_statistics(moments).selectExpr(*CELL_KEY, "day", *STATISTIC_COLUMNS)


def compute_cell_volumes(facts: DataFrame, pairs: Sequence[DimensionPair]) -> DataFrame:
    """Compute ``n_orders`` and ``price_sum`` per cell and day, without joining risk data."""
    return (
        explode_pairs(facts, pairs, "day", PRICE_COL)
        .groupBy(*CELL_KEY, "day")
        .agg(F.count("*").alias("n_orders"), F.sum(PRICE_COL).alias("price_sum"))
    )


def count_active_days(cell_days: DataFrame) -> DataFrame:
    """Count ``active_days`` per cell, given one row per cell and day. Null days are ignored."""
    return cell_days.groupBy(*CELL_KEY).agg(F.expr("int(count(day)) AS active_days"))


def compute_cell_active_days(
    facts: DataFrame, pairs: Sequence[DimensionPair]
) -> DataFrame:
    """Compute the exact number of distinct days on which each cell had an order.

    Days are packed into 64-bit bitmaps, so far fewer rows are shuffled than one per cell and day.
    """
    return (
        explode_pairs(facts.withColumn("day", F.unix_date("day")), pairs, "day")
        .groupBy(*CELL_KEY, F.shiftright("day", 6))
        .agg(F.expr("bit_count(bit_or(shiftleft(1L, day & 63))) AS days"))
        .groupBy(*CELL_KEY)
        .agg(F.expr("int(coalesce(sum(days), 0)) AS active_days"))
    )


def daily_totals(facts: DataFrame) -> DataFrame:
    """Compute each day's order count and price aggregates, the denominators of all shares."""
    return facts.groupBy("day").agg(
        F.expr("count(*) AS count_tot"),
        F.expr(f"double(sum({PRICE_COL})) AS price_sum"),
        safe_ratio(f"sum({PRICE_COL})", f"count({PRICE_COL})").alias("price_avg"),
        F.expr(f"double(min({PRICE_COL})) AS price_min"),
        F.expr(f"double(max({PRICE_COL})) AS price_max"),
    )


def compute_totals_from_volumes(volumes: DataFrame, pair: DimensionPair) -> DataFrame:
    """Compute each day's ``count_tot`` and ``price_sum`` by rolling up the cells of any one pair."""
    return (
        volumes.where(f"pair_id = {pair.pair_id}")
        .groupBy("day")
        .agg(
            F.expr("sum(n_orders) AS count_tot"),
            F.expr("double(sum(price_sum)) AS price_sum"),
        )
    )


def with_shares(volumes: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each cell's ``count_share`` and ``price_share`` of its day. Undated rows are dropped."""
    # Safe to broadcast: one row per calendar day, regardless of the number of orders.
    daily_totals = F.broadcast(
        totals.selectExpr("day", "count_tot AS day_count", "price_sum AS day_sum")
    )
    return volumes.join(daily_totals, "day").select(
        *volumes.columns,
        safe_ratio("n_orders", "day_count").alias("count_share"),
        safe_ratio("price_sum", "day_sum").alias("price_share"),
    )
