"""Inventory risk metrics: days of cover, safety stock and expiry exposure."""

from pyspark.sql import DataFrame

from shelfcast.forecasting.series import daily_units, filter_valid_sales
from shelfcast.functions.formulas import derive, aliased_exprs
from shelfcast.functions.periods import HistoryRange, date_literal
from shelfcast.marts.cleaning import aggregate_pricing_by_pair
from shelfcast.operators.portions import Portions
from shelfcast.schemas import PAIR_KEY
from shelfcast.stock.positions import (
    decimal_sum,
    stock_positions,
    projected_units_expr,
    with_sales_rate,
)

# Standard normal quantile (z-score) for a 95% service level.
SERVICE_FACTOR = 1.645


def stock_cover(
    demand: DataFrame, inventory: DataFrame, history: HistoryRange
) -> DataFrame:
    """Compute days of cover per pair and flag stock that runs out within the lead time.

    Negative stock is treated as zero when computing cover. ``below_reorder_point`` and
    ``runs_out_first`` are false when any of their inputs is null.
    """
    positions = stock_positions(
        inventory,
        stock_sum=decimal_sum("stock_levels"),
        stock_count="count(stock_levels)",
        lead_sum=decimal_sum("supplier_lead_time_days"),
        lead_count="count(supplier_lead_time_days)",
        reorder_sum=decimal_sum("reorder_point"),
        reorder_count="count(reorder_point)",
    )
    # Days of cover = numerator / denominator.
    numerator = "if(stock_sum < 0, 0, stock_sum) * rate_days"
    denominator = "stock_count * rate_units"
    stockout_condition = (
        f"rate_units > 0 AND {numerator} * lead_count < lead_sum * {denominator}"
    )
    return with_sales_rate(positions, demand, history).select(
        *PAIR_KEY,
        *aliased_exprs(
            stock="try_divide(double(stock_sum), stock_count)",
            lead_days="try_divide(double(lead_sum), lead_count)",
            reorder_point="try_divide(double(reorder_sum), reorder_count)",
            daily_units="rate_units / rate_days",
            cover_days=f"try_divide(double({numerator}), 1d * {denominator})",
            below_reorder_point="(stock_sum * reorder_count <= reorder_sum * stock_count) IS TRUE",
            runs_out_first=f"({stockout_condition}) IS TRUE",
        ),
    )


def safety_stock_levels(
    demand: DataFrame,
    inventory: DataFrame,
    history: HistoryRange,
    service_factor: float = SERVICE_FACTOR,
) -> DataFrame:
    """Compute safety stock and a suggested reorder point per pair, alongside the current one.

    Daily demand is measured from the pair's first sale, treating missing days as 0. Rather than
    generating those rows, the mean and variance are adjusted for the fraction of days missing.
    """
    portions = Portions.of(demand)
    sales_day_stats = (
        portions.deal(daily_units(filter_valid_sales(demand, history)), PAIR_KEY)
        .groupBy(*PAIR_KEY)
        .agg(
            *aliased_exprs(
                share=f"count(*) / {history.days_from('min(sales_date)')}",
                mean="avg(units)",
                variance="var_pop(units)",
            )
        )
    )
    demand_stats = sales_day_stats.select(
        *PAIR_KEY,
        *aliased_exprs(
            daily_mean="share * mean",
            daily_stddev="sqrt(share * (variance + (1 - share) * mean * mean))",
        ),
    )
    reorder_params = stock_positions(
        inventory,
        lead_days="avg(supplier_lead_time_days)",
        current_reorder_point="avg(reorder_point)",
    )
    safety_stock_expr = f"{service_factor}d * daily_stddev * sqrt(lead_days)"
    return derive(
        demand_stats.join(reorder_params.filter("lead_days >= 0"), PAIR_KEY),
        safety_stock=safety_stock_expr,
        suggested_reorder_point=f"greatest(daily_mean * lead_days + {safety_stock_expr}, 0d)",
    )


def find_surplus_stock(
    demand: DataFrame, inventory: DataFrame, pricing: DataFrame, history: HistoryRange
) -> DataFrame:
    """Return pairs whose stock exceeds projected sales through their earliest expiry date.

    Each row includes the sales rate, average pricing, ``days_left`` and ``expected_units``.
    """
    positions = stock_positions(
        inventory, stock="avg(stock_levels)", expiry_date="min(expiry_date)"
    )
    expiring = derive(
        positions.filter("expiry_date IS NOT NULL"),
        days_left=f"greatest(datediff(expiry_date, {date_literal(history.last_day)}), 0)",
    )
    with_rates = with_sales_rate(expiring, demand, history)
    return (
        derive(with_rates, expected_units=projected_units_expr("days_left"))
        .filter("stock > expected_units")
        .join(aggregate_pricing_by_pair(pricing), PAIR_KEY, "left")
    )


def compute_expiry_exposure(
    demand: DataFrame, inventory: DataFrame, pricing: DataFrame, history: HistoryRange
) -> DataFrame:
    """Compute the units that will expire unsold at the current sales rate, valued at list price."""
    risk_cols = aliased_exprs(
        units_at_risk="stock - expected_units",
        value_at_risk="(stock - expected_units) * price_opt",
    )
    surplus = find_surplus_stock(demand, inventory, pricing, history)
    return surplus.select(
        *PAIR_KEY, "stock", "expiry_date", "days_left", "expected_units", *risk_cols
    )
