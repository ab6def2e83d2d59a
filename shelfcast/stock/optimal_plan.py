"""Minimum-cost restock planning: order dates and quantities from a daily demand forecast.

Spark joins forecast, stock and cost data into one compact row per product-store pair. Pairs are
independent, so each task solves its own rows to optimality in vectorized batches.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfcast.functions.formulas import derive, aliased_exprs, union_all
from shelfcast.functions.periods import HistoryRange, date_literal
from shelfcast.schemas import BIGINT, DOUBLE, INT, PAIR_KEY, build_schema
from shelfcast.sources.scratch import materialize
from shelfcast.stock import lot_sizing

# Pickle the solver by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(lot_sizing)

_SOLUTION_SCHEMA = build_schema(
    forecast_units=BIGINT,
    sold_from_stock=BIGINT,
    stock_unit_days=BIGINT,
    deliveries=ArrayType(BIGINT),
    order_count=INT,
    ordered_units=BIGINT,
    supply_cost=DOUBLE,
)

_PASSTHROUGH_COLUMNS = (*PAIR_KEY, "status", "forecast_source", "lead_days")


def _collect_daily_forecasts(forecast: DataFrame, horizon: HistoryRange) -> DataFrame:
    """Collect each pair's forecast within the horizon into a sparse, sorted (day, units) array."""
    day_cols = aliased_exprs(
        day=f"datediff(sales_date, {date_literal(horizon.first_day)})"
    )
    by_day = forecast.filter(horizon.covers("sales_date")).groupBy(*PAIR_KEY, *day_cols)
    aggs = aliased_exprs(daily_forecast="sort_array(collect_list(struct(day, units)))")
    return (
        by_day.agg(*aliased_exprs(units="sum(greatest(prediction, 0d))"))
        .groupBy(*PAIR_KEY)
        .agg(*aggs)
    )


def plan_restocking(
    inputs: DataFrame, forecast: DataFrame, horizon: HistoryRange
) -> DataFrame:
    """Compute optimal daily ``deliveries`` and their cost for each ``build_restock_inputs`` row.

    ``forecast`` contains the pair key, ``sales_date`` and a ``prediction`` in units. Pairs without
    forecast rows fall back to their historical sales rate. Pairs that aren't ``ready`` keep their
    status and forecast, with null plan columns.

    Each order incurs a fixed cost, each lost sale the unit margin, and each expired unit its
    purchase cost. Deliveries cannot arrive before the lead time has elapsed, raise stock above
    capacity or be held past their shelf life, so only current stock can be wasted. Unmet demand
    is lost rather than backordered.
    """
    days = horizon.days
    as_of_date_expr = f"{date_literal(horizon.first_day)} - 1"
    pairs = inputs.join(
        _collect_daily_forecasts(forecast, horizon), PAIR_KEY, "left"
    ).select(
        *_PASSTHROUGH_COLUMNS,
        *aliased_exprs(
            daily_forecast="daily_forecast",
            daily_units="daily_units",
            stock="stock",
            capacity="capacity",
            sellable_days=f"coalesce(datediff(expiry_date, {as_of_date_expr}), {days + 1})",
            shelf_life=f"least(shelf_life_days, {days}) + 1",
            order_cost="order_cost",
            unit_holding="nanvl(daily_storage_cost, NULL)",
            unit_shortage="nanvl(unit_margin, NULL)",
            unit_waste="nanvl(unit_cost, NULL)",
        ),
    )
    # Demand is stored only as a historical rate and a sparse forecast. The solver densifies it.
    pairs = materialize(pairs, "restock-pairs")
    solved_schema = build_schema(
        pairs.drop(*lot_sizing.FORECAST_COLUMNS).schema, _SOLUTION_SCHEMA
    )
    solve = partial(lot_sizing.plan_pairs, days)
    solved = pairs.filter("status = 'ready'").mapInArrow(solve, solved_schema)
    units_expr = f"coalesce(daily_forecast.units, array_repeat(daily_units, {days}))"
    total_cols = aliased_exprs(
        forecast_units=f"bigint(rint(reduce({units_expr}, 0d, (a, b) -> a + b)))"
    )
    unplanned = pairs.filter("status != 'ready'").select(
        *_PASSTHROUGH_COLUMNS, *total_cols
    )
    return union_all([_compute_cost_breakdown(solved, days), unplanned])


def _compute_cost_breakdown(solved: DataFrame, days: int) -> DataFrame:
    with_quantities = derive(
        solved,
        unmet_by_stock="forecast_units - sold_from_stock",
        wasted_units=f"if(sellable_days <= {days}, stock - sold_from_stock, 0)",
    )
    current_stock_cost_expr = (
        "stock_unit_days * unit_holding + wasted_units * unit_waste"
    )
    return with_quantities.select(
        *_PASSTHROUGH_COLUMNS,
        "deliveries",
        "forecast_units",
        "order_count",
        "ordered_units",
        *aliased_exprs(
            lost_units="unmet_by_stock - ordered_units",
            wasted_units="wasted_units",
            plan_cost=f"{current_stock_cost_expr} + supply_cost",
            cost_without_orders=f"{current_stock_cost_expr} + unmet_by_stock * unit_shortage",
        ),
    )


def explode_planned_orders(plans: DataFrame, history: HistoryRange) -> DataFrame:
    """Explode ``plan_restocking`` output to one row per order, with the pair's total plan costs."""
    arrival_expr = f"{date_literal(history.next_day)} + day"
    date_cols = aliased_exprs(
        order_date=f"{arrival_expr} - int(lead_days)", arrival_date=arrival_expr
    )
    return (
        plans.filter("order_count > 0")
        .select("*", F.expr("posexplode(deliveries) AS (day, order_units)"))
        .filter("order_units > 0")
        .select(
            *PAIR_KEY,
            *date_cols,
            "order_units",
            "plan_cost",
            "cost_without_orders",
            "forecast_source",
        )
    )
