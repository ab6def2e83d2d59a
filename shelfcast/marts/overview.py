"""The overview mart: demand, inventory and pricing metrics per product-store pair with sales."""

from pyspark.sql import DataFrame

from shelfcast.functions import exact
from shelfcast.functions.formulas import derive, aliased_exprs
from shelfcast.schemas import PAIR_KEY

_COLUMNS = (
    *PAIR_KEY,
    "total_units_sold",
    "avg_demand_price",
    "total_revenue",
    "avg_elasticity",
    "promo_days",
    "rows_with_pricing_data",
    "total_demand_rows",
    "avg_stock_levels",
    "avg_supplier_lead_time_days",
    "avg_stockout_frequency",
    "avg_reorder_point",
    "avg_warehouse_capacity",
    "avg_listed_price",
    "avg_competitor_price",
    "avg_discount",
    "avg_pricing_elasticity",
    "has_inventory_data",
    "has_pricing_summary_data",
)


def summarize_demand(demand: DataFrame) -> DataFrame:
    """Aggregate units, mean price, revenue and row counts per pair."""
    agg_exprs = aliased_exprs(
        total_units_sold="sum(sales_quantity)",
        avg_demand_price=exact.rounded_mean("price", 2),
        total_revenue=exact.ROUNDED_REVENUE,
        promo_days="count_if(promotions)",
        total_demand_rows="count(*)",
    )
    return demand.groupBy(*PAIR_KEY).agg(*agg_exprs)


def summarize_inventory(inventory: DataFrame) -> DataFrame:
    """Return the mean stock, lead time, stockout frequency, reorder point and capacity per pair."""
    mean_exprs = aliased_exprs(
        avg_stock_levels=exact.rounded_mean("stock_levels", 1),
        avg_supplier_lead_time_days=exact.rounded_mean("supplier_lead_time_days", 1),
        avg_stockout_frequency=exact.rounded_mean("stockout_frequency", 2),
        avg_reorder_point=exact.rounded_mean("reorder_point", 1),
        avg_warehouse_capacity=exact.rounded_mean("warehouse_capacity", 1),
    )
    return inventory.groupBy(*PAIR_KEY).agg(*mean_exprs)


def summarize_pricing(pricing: DataFrame) -> DataFrame:
    """Return the mean list price, competitor price, discount and elasticity per pair."""
    mean_exprs = aliased_exprs(
        avg_listed_price=exact.rounded_mean("price", 2),
        avg_competitor_price=exact.rounded_mean("competitor_prices", 2),
        avg_discount=exact.rounded_mean("discounts", 2),
        avg_pricing_elasticity=exact.rounded_mean("elasticity_index", 3),
    )
    return pricing.groupBy(*PAIR_KEY).agg(*mean_exprs)


def product_store_overview(
    demand: DataFrame, inventory: DataFrame, pricing: DataFrame
) -> DataFrame:
    """Join the three summaries on the pair key, excluding pairs with no demand rows.

    Each table is first aggregated to one row per pair, so duplicate keys cannot cause fan-out
    and the joins reuse the partitioning of the aggregates. The two flags require a non-null
    stock level or price, not just a matching record.
    """
    joined = (
        summarize_demand(demand)
        .join(summarize_inventory(inventory), PAIR_KEY, "left")
        .join(summarize_pricing(pricing), PAIR_KEY, "left")
    )
    return derive(
        joined,
        avg_elasticity="avg_pricing_elasticity",
        rows_with_pricing_data="if(avg_listed_price IS NULL, 0, total_demand_rows)",
        has_inventory_data="avg_stock_levels IS NOT NULL",
        has_pricing_summary_data="avg_listed_price IS NOT NULL",
    ).select(*_COLUMNS)
