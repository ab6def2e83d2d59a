"""Stock positions and sales rates per product-store pair, the basis of all stock calculations.

Multiple inventory records for a pair are averaged. Means and rates are stored as a numerator and
a denominator so that comparisons and rounding are unaffected by floating-point error.
"""

import logging

from pyspark.sql import DataFrame

from shelfcast.forecasting.series import filter_valid_sales
from shelfcast.functions.formulas import all_not_null, aliased_exprs
from shelfcast.functions.periods import HistoryRange, date_literal
from shelfcast.schemas import PAIR_KEY

log = logging.getLogger(__name__)


def decimal_sum(column: str) -> str:
    """Return SQL that sums an integer column as a decimal wide enough to multiply safely."""
    return f"sum(CAST({column} AS decimal(19, 0)))"


def _floor_divide(dividend: str, divisor: str) -> str:
    """Return a SQL expression for floor division.

    Decimal division is slow, so it is only used when the dividend overflows a ``bigint``.
    """
    bigint_expr = f"try_cast({dividend} AS bigint)"
    fast_path_expr = f"{bigint_expr} div {divisor} - int({bigint_expr} % {divisor} < 0)"
    return f"coalesce({fast_path_expr}, ({dividend} - pmod({dividend}, {divisor})) div {divisor})"


def floor_mean(column: str) -> str:
    """Return a SQL aggregate for the floor of the mean (null if there are no values)."""
    return _floor_divide(decimal_sum(column), f"nullif(count({column}), 0)")


def ceil_mean(column: str) -> str:
    """Return a SQL aggregate for the ceiling of the mean (null if there are no values)."""
    return "-" + _floor_divide(f"-{decimal_sum(column)}", f"nullif(count({column}), 0)")


def stock_positions(inventory: DataFrame, **aggregates: str) -> DataFrame:
    """Compute the given inventory aggregates per pair, excluding rows with a null key."""
    return (
        inventory.filter(all_not_null(*PAIR_KEY))
        .groupBy(*PAIR_KEY)
        .agg(*aliased_exprs(**aggregates))
    )


def compute_reorder_params(inventory: DataFrame, **aggregates: str) -> DataFrame:
    """Compute integer ``stock``, ``reorder_point``, ``capacity`` and ``lead_days`` per pair.

    Pairs missing any of the four are excluded.
    """
    param_exprs = {
        "stock": floor_mean("stock_levels"),
        "reorder_point": floor_mean("reorder_point"),
        "capacity": floor_mean("warehouse_capacity"),
        "lead_days": ceil_mean("supplier_lead_time_days"),
    }
    return stock_positions(inventory, **param_exprs, **aggregates).filter(
        all_not_null(*param_exprs)
    )


def log_sales_outside_history(demand: DataFrame, history: HistoryRange) -> None:
    """Log how many sales fall outside the history range, which can reveal a stale end date."""
    out_of_range = demand.filter(f"NOT {history.covers('sales_date')}")
    after_end_expr = f"count_if(sales_date > {date_literal(history.last_day)})"
    num_excluded, num_after_end = out_of_range.selectExpr(
        "count(*)", after_end_expr
    ).first()
    if num_excluded:
        bounds = history.first_day, history.last_day
        log.warning(
            "rates omit %d sales outside %s to %s, %d of them later",
            num_excluded,
            *bounds,
            num_after_end,
        )


def with_sales_rate(
    positions: DataFrame, demand: DataFrame, history: HistoryRange
) -> DataFrame:
    """Add ``rate_units`` and ``rate_days``, the numerator and denominator of the daily sales rate.

    The rate is measured from the pair's first sale to the end of the history range. It is 0 for
    pairs with no sales or with more returns than sales.
    """
    rate_aggs = aliased_exprs(
        rate_units="greatest(sum(sales_quantity), 0)",
        rate_days=history.days_from("min(sales_date)"),
    )
    rates = filter_valid_sales(demand, history).groupBy(*PAIR_KEY).agg(*rate_aggs)
    return positions.join(rates, PAIR_KEY, "left").fillna(
        {"rate_units": 0, "rate_days": 1}
    )


def projected_units_expr(days_expr: str) -> str:
    """Return a SQL expression for projected unit sales over ``days_expr`` days, as an integer.

    Requires the columns added by ``with_sales_rate``.
    """
    return f"({days_expr} * rate_units div rate_days)"
