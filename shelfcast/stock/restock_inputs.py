"""Build the restock planning inputs for each product-store pair and flag missing data."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame

from shelfcast.functions.formulas import derive, all_not_null, aliased_exprs, union_all
from shelfcast.functions.periods import HistoryRange
from shelfcast.operators.skew import lookup_join
from shelfcast.schemas import PAIR_KEY
from shelfcast.session import run_concurrently
from shelfcast.stock.positions import (
    floor_mean,
    ceil_mean,
    stock_positions,
    with_sales_rate,
)

USUAL_DAYS = 28

_STOCK_COLUMNS = ("stock", "capacity", "lead_days")
_MONETARY_COLUMNS = ("order_cost", "unit_cost", "unit_margin", "daily_storage_cost")

log = logging.getLogger(__name__)


def get_forecast_horizon(history: HistoryRange, days: int = USUAL_DAYS) -> HistoryRange:
    """Return the date range covering the ``days`` days after the history range."""
    return HistoryRange(history.next_day, history.last_day + timedelta(days=days))


def get_plan_horizon(plan: DataFrame, history: HistoryRange) -> HistoryRange:
    """Return the forecast horizon through the last plan date, with a minimum of four weeks.

    Dates after a gap of more than four weeks are ignored as placeholders (e.g. 2099-12-31).
    """
    last_plan_date = history.last_day
    for (plan_date,) in sorted(plan.select("sales_date").dropna().distinct().collect()):
        if 0 < (plan_date - last_plan_date).days <= USUAL_DAYS:
            last_plan_date = plan_date
    return get_forecast_horizon(
        history, max((last_plan_date - history.last_day).days, USUAL_DAYS)
    )


def log_unused_rows(
    inventory: DataFrame, plan: DataFrame, horizon: HistoryRange
) -> None:
    """Log counts of rows with null keys and plan rows that are undated or outside the horizon."""
    null_key_expr = f"count_if(NOT {all_not_null(*PAIR_KEY)})"
    null_date_expr = "count_if(sales_date IS NULL)"
    out_of_range_expr = f"count_if(NOT {horizon.covers('sales_date')})"
    inventory_counts, plan_counts = run_concurrently(
        plan.sparkSession,
        inventory.selectExpr(null_key_expr).first,
        plan.selectExpr(null_key_expr, null_date_expr, out_of_range_expr).first,
    )
    log.info(
        "%d inventory rows and %d plan rows lack an id",
        inventory_counts[0],
        plan_counts[0],
    )
    log.info(
        "%d plan rows are undated, and %d outside the %d days",
        *plan_counts[1:],
        horizon.days,
    )


def build_restock_inputs(
    demand: DataFrame,
    inventory: DataFrame,
    pricing: DataFrame,
    plan: DataFrame,
    supply_terms: DataFrame,
    shelf_lives: DataFrame,
    history: HistoryRange,
    horizon: HistoryRange,
) -> DataFrame:
    """Build one row with a ``status`` for every stocked or planned pair, even if data is missing.

    Values are averaged over the pair's records, clamped to 0 if negative and null if missing. A
    missing storage cost is imputed with the mean over all pricing rows. ``status`` is
    ``no_stock_data``, ``no_cost_data`` or ``ready``. ``forecast_source`` is ``plan`` if the pair
    has a plan row within the horizon; otherwise it is ``history`` and ``daily_units`` applies.
    """
    log_unused_rows(inventory, plan, horizon)
    planned_pairs = plan.select(
        *PAIR_KEY, *aliased_exprs(in_horizon=horizon.covers("sales_date"))
    )
    pairs = stock_positions(
        union_all([inventory, planned_pairs]),
        stock=floor_mean("stock_levels"),
        capacity=floor_mean("warehouse_capacity"),
        lead_days=ceil_mean("supplier_lead_time_days"),
        expiry_date="min(expiry_date)",
        forecast_source="if(bool_or(in_horizon), 'plan', 'history')",
    )
    avg_supply_terms = supply_terms.groupBy(*PAIR_KEY).agg(
        *aliased_exprs(
            **{
                name: f"avg({name})"
                for name in ("order_cost", "unit_cost", "unit_margin")
            },
            period_days="avg(storage_period_days) FILTER (WHERE storage_period_days > 0)",
        )
    )
    storage_costs = pricing.groupBy(*PAIR_KEY).agg(
        *aliased_exprs(storage_cost="avg(storage_cost)")
    )
    with_costs = (
        with_sales_rate(pairs, demand, history)
        .join(avg_supply_terms, PAIR_KEY, "left")
        .join(storage_costs, PAIR_KEY, "left")
        .withColumn(
            "usual_storage_cost", pricing.selectExpr("avg(storage_cost)").scalar()
        )
    )
    enriched = derive(
        lookup_join(with_costs, shelf_lives, ["product_id"]),
        daily_storage_cost="coalesce(storage_cost, usual_storage_cost) / period_days",
    )

    def clamp_non_negative(*names: str) -> dict[str, str]:
        return {name: f"if({name} < 0, 0, {name})" for name in names}

    return enriched.select(
        *PAIR_KEY,
        *aliased_exprs(
            **clamp_non_negative(*_STOCK_COLUMNS),
            expiry_date="expiry_date",
            **clamp_non_negative("shelf_life_days", *_MONETARY_COLUMNS),
            daily_units="rate_units / rate_days",
            forecast_source="forecast_source",
            status=f"""CASE
                WHEN NOT {all_not_null(*_STOCK_COLUMNS)} THEN 'no_stock_data'
                WHEN NOT {all_not_null(*_MONETARY_COLUMNS)} THEN 'no_cost_data'
                ELSE 'ready'
            END""",
        ),
    )
