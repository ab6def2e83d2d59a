"""Estimate sales lost to stockouts from the inventory feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.formulas import derive, all_not_null, aliased_exprs
from shelfcast.functions.periods import MICROS_PER_DAY, HistoryRange
from shelfcast.marts.cleaning import aggregate_pricing_by_pair
from shelfcast.operators.spells import collapse_into_runs
from shelfcast.schemas import PAIR_KEY
from shelfcast.stock.positions import with_sales_rate


def estimate_stockout_losses(
    demand: DataFrame,
    inventory_feed: DataFrame,
    pricing: DataFrame,
    history: HistoryRange,
) -> DataFrame:
    """Estimate total stockout duration and lost sales for each pair with at least one stockout.

    A stockout runs from an out-of-stock reading to the next in-stock reading, or to the pair's
    last reading if it is ``still_out``. Losses use the pair's average sales rate and list price.
    """
    readings = derive(
        inventory_feed.filter(all_not_null(*PAIR_KEY, "stock_levels")),
        is_out="stock_levels <= 0",
        last_seen="counted_at",
    )
    status_runs = collapse_into_runs(
        readings, PAIR_KEY, "counted_at", "message_id", ["is_out"], {"last_seen": F.max}
    )
    duration_expr = "unix_micros(coalesce(ends_at, last_seen)) - unix_micros(starts_at)"
    stockout_aggs = aliased_exprs(
        stockouts="count(*)",
        still_out="bool_or(ends_at IS NULL)",
        days_out=f"sum({duration_expr}) / {MICROS_PER_DAY}",
    )
    summary = status_runs.filter("is_out").groupBy(*PAIR_KEY).agg(*stockout_aggs)
    lost_units_expr = "days_out * rate_units / rate_days"
    return (
        with_sales_rate(summary, demand, history)
        .join(aggregate_pricing_by_pair(pricing), PAIR_KEY, "left")
        .select(
            *summary.columns,
            *aliased_exprs(
                lost_units=lost_units_expr,
                lost_revenue=f"{lost_units_expr} * price_opt",
            ),
        )
    )
