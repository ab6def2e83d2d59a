"""Rule-based restock schedule: order up to capacity at the reorder point."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.formulas import derive, aliased_exprs
from shelfcast.functions.periods import HistoryRange, date_literal
from shelfcast.schemas import PAIR_KEY
from shelfcast.stock.positions import (
    compute_reorder_params,
    projected_units_expr,
    with_sales_rate,
)


def restock_schedule(
    demand: DataFrame, inventory: DataFrame, history: HistoryRange, days: int = 56
) -> DataFrame:
    """Schedule orders for the ``days`` days after the history range, with one row per order.

    A pair's inventory position is its stock minus projected sales plus cumulative orders. When the
    position is at or below the reorder point and below capacity, the pair orders up to capacity.
    Pairs missing a stock level, reorder point, capacity or lead time are excluded.
    """
    positions = compute_reorder_params(inventory)
    pairs = derive(
        with_sales_rate(positions, demand, history),
        order_at="least(reorder_point, capacity - 1)",
    )
    position_expr = f"(so_far.supplied - {projected_units_expr('day')})"
    orders_expr = f"""aggregate(
        sequence(0, {days - 1}),
        struct(
            stock AS supplied,
            CAST(array() AS array<struct<day: int, position_before: bigint>>) AS orders
        ),
        (so_far, day) -> if({position_expr} > order_at, so_far, struct(
            so_far.supplied + capacity - {position_expr} AS supplied,
            array_append(so_far.orders, struct(day, {position_expr} AS position_before)) AS orders
        ))
    ).orders"""
    order_date_expr = f"{date_literal(history.next_day)} + day"
    return pairs.select(
        *PAIR_KEY, "capacity", "lead_days", F.inline(F.expr(orders_expr))
    ).select(
        *PAIR_KEY,
        *aliased_exprs(
            order_date=order_date_expr,
            position_before="position_before",
            order_units="capacity - position_before",
            arrival_date=f"{order_date_expr} + try_cast(lead_days AS int)",
        ),
    )
