"""DuckDB SQL reference implementations of the mart queries."""

from shelfcast.functions.duckdb_sql import (
    FACTORS_FILLED,
    HAS_PAIR,
    MONTH,
    ROUNDED_REVENUE_SQL,
    rounded_mean_sql,
    to_micros_sql,
    rounded_divide_sql,
)

_PERIOD_TOTALS = f"""sum(sales_quantity)::BIGINT AS total_units,
    {rounded_mean_sql("price", 2)} AS avg_price,
    {ROUNDED_REVENUE_SQL} AS total_revenue,
    count(*) FILTER (promotions) AS promo_days"""


def weekly_sales_sql(sales: str) -> str:
    """Build the weekly mart SQL for any relation with the demand schema."""
    return f"""
    SELECT product_id, store_id, strftime(sales_date, '%Y-%W') AS sales_week,
        min(sales_date) AS week_start_approx, {_PERIOD_TOTALS}
    FROM {sales} GROUP BY 1, 2, 3"""


def monthly_sales_sql(sales: str, extra: str = "") -> str:
    """Build the monthly mart SQL for a demand relation, appending any ``extra`` aggregates."""
    return f"""
    SELECT product_id, store_id, sales_month, {_PERIOD_TOTALS},
        first(demand_trend ORDER BY votes DESC, demand_trend NULLS FIRST)
            FILTER ({HAS_PAIR} AND sales_month IS NOT NULL) AS dominant_demand_trend,
        {extra}
    FROM (
        SELECT *, {MONTH} AS sales_month,
            count(*) OVER (PARTITION BY product_id, store_id, {MONTH}, demand_trend) AS votes
        FROM {sales})
    GROUP BY 1, 2, 3"""


def _join_pricing_sql(sales: str, prices: str) -> str:
    return f"""(SELECT {FACTORS_FILLED} FROM {sales}) LEFT JOIN (
        SELECT product_id, store_id,
            avg(p.price) AS price_opt,
            avg(p.competitor_prices) AS competitor_prices,
            avg(p.elasticity_index) AS elasticity_index,
            sum({to_micros_sql("p.price")}) AS own_sum, count(p.price) AS own_n,
            sum({to_micros_sql("p.competitor_prices")}) AS rival_sum, count(p.competitor_prices) AS rival_n
        FROM {prices} p GROUP BY ALL) USING (product_id, store_id)"""


def clean_demand_sql(sales: str, prices: str) -> str:
    """Build the cleaned demand SQL for the given demand and pricing relations."""
    return f"""
    SELECT * EXCLUDE (own_sum, own_n, rival_sum, rival_n), price_opt NOTNULL AS has_pricing_data
    FROM {_join_pricing_sql(sales, prices)}"""


def demand_features_sql(sales: str, leading: str = "") -> str:
    """Build the feature mart SQL for a demand relation, prepending any ``leading`` columns."""
    price_micros = to_micros_sql("price")
    return f"""
    SELECT {leading} product_id, store_id, sales_date, sales_quantity, price, promotions,
        seasonality_factors, external_factors, demand_trend, customer_segments,
        price_opt, competitor_prices, elasticity_index, price_opt NOTNULL AS has_pricing_data,
        {rounded_divide_sql(f"({price_micros} * rival_n - rival_sum)", "rival_sum", 4)} AS price_vs_competitor_pct,
        {rounded_divide_sql(f"({price_micros} * own_n - own_sum)", f"({price_micros} * own_n)", 4)} AS discount_pct,
        (promotions IS TRUE)::INT AS promo_flag,
        {rounded_divide_sql(f"(sales_quantity * {price_micros})", "1000000", 2)} AS revenue,
        promo_flag * ifnull(elasticity_index, 0) + 0 AS promo_x_elasticity
    FROM {_join_pricing_sql(sales, "pricing")}"""


DEMAND_WITH_FILLED_FACTORS = f"SELECT {FACTORS_FILLED} FROM demand"

PRICING_BY_PAIR = f"""
SELECT product_id, store_id, avg(price) AS price_opt,
    avg(competitor_prices) AS competitor_prices, avg(elasticity_index) AS elasticity_index
FROM pricing WHERE {HAS_PAIR} GROUP BY ALL"""

CLEAN_DEMAND = clean_demand_sql("demand", "pricing")
WEEKLY_SALES = weekly_sales_sql("demand")
MONTHLY_SALES = monthly_sales_sql("demand")
DEMAND_FEATURES = demand_features_sql("demand")

DEMAND_SUMMARY = f"""
SELECT product_id, store_id, sum(sales_quantity)::BIGINT AS total_units_sold,
    {rounded_mean_sql("price", 2)} AS avg_demand_price, {ROUNDED_REVENUE_SQL} AS total_revenue,
    count(*) FILTER (promotions) AS promo_days, count(*) AS total_demand_rows
FROM demand GROUP BY 1, 2"""

INVENTORY_SUMMARY = f"""
SELECT product_id, store_id,
    {rounded_mean_sql("stock_levels", 1)} AS avg_stock_levels,
    {rounded_mean_sql("supplier_lead_time_days", 1)} AS avg_supplier_lead_time_days,
    {rounded_mean_sql("stockout_frequency", 2)} AS avg_stockout_frequency,
    {rounded_mean_sql("reorder_point", 1)} AS avg_reorder_point,
    {rounded_mean_sql("warehouse_capacity", 1)} AS avg_warehouse_capacity
FROM inventory GROUP BY 1, 2"""

PRICING_SUMMARY = f"""
SELECT product_id, store_id,
    {rounded_mean_sql("price", 2)} AS avg_listed_price,
    {rounded_mean_sql("competitor_prices", 2)} AS avg_competitor_price,
    {rounded_mean_sql("discounts", 2)} AS avg_discount,
    {rounded_mean_sql("elasticity_index", 3)} AS avg_pricing_elasticity
FROM pricing GROUP BY 1, 2"""

PRODUCT_STORE_OVERVIEW = f"""
SELECT sold.* EXCLUDE (promo_days, total_demand_rows),
    avg_pricing_elasticity AS avg_elasticity, promo_days,
    total_demand_rows * (avg_listed_price NOTNULL)::INT AS rows_with_pricing_data,
    total_demand_rows,
    stocked.* EXCLUDE (product_id, store_id), priced.* EXCLUDE (product_id, store_id),
    avg_stock_levels NOTNULL AS has_inventory_data,
    avg_listed_price NOTNULL AS has_pricing_summary_data
FROM ({DEMAND_SUMMARY}) sold
LEFT JOIN ({INVENTORY_SUMMARY}) stocked USING (product_id, store_id)
LEFT JOIN ({PRICING_SUMMARY}) priced USING (product_id, store_id)"""

DEMAND_PRICING_AS_OF = """
WITH corrected AS (
    SELECT *, make_timestamp(epoch_us(effective_at)) AS since FROM pricing_feed
    QUALIFY row_number() OVER (
        PARTITION BY product_id, store_id, effective_at ORDER BY message_id DESC) = 1)
SELECT d.product_id, d.store_id, d.sales_date, d.sales_quantity, d.price,
    m.message_id, m.price AS list_price, m.competitor_prices, m.elasticity_index
FROM demand d ASOF LEFT JOIN corrected m
    ON d.product_id = m.product_id AND d.store_id = m.store_id
    AND d.sales_date::TIMESTAMP >= m.since"""
