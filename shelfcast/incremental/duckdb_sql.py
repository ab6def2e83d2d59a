"""DuckDB SQL that computes the expected final state of the incremental tables from full feeds."""

from shelfcast.functions.duckdb_sql import HAS_PAIR
from shelfcast.marts.duckdb_sql import monthly_sales_sql

MERGED_MONTHLY_SALES = monthly_sales_sql(
    "(FROM demand UNION ALL BY NAME SELECT DISTINCT * FROM demand_feed)",
    extra="count(message_id) AS feed_rows",
)

CURRENT_INVENTORY = f"""
FROM inventory ANTI JOIN inventory_feed USING (product_id, store_id)
UNION ALL BY NAME
SELECT * EXCLUDE (message_id, sent_at), message_id FROM inventory_feed WHERE {HAS_PAIR}
QUALIFY row_number() OVER (
    PARTITION BY product_id, store_id ORDER BY counted_at DESC, message_id DESC) = 1"""

PRICE_HISTORY = f"""
WITH corrected AS (
    SELECT *, [price, competitor_prices, elasticity_index] AS terms
    FROM pricing_feed WHERE {HAS_PAIR}
    QUALIFY row_number() OVER (
        PARTITION BY product_id, store_id, effective_at ORDER BY message_id DESC) = 1),
changes AS (
    FROM corrected QUALIFY terms IS DISTINCT FROM
        lag(terms) OVER (PARTITION BY product_id, store_id ORDER BY effective_at))
SELECT product_id, store_id, (row_number() OVER pair)::INT AS version_no,
    effective_at AS valid_from, lead(effective_at) OVER pair AS valid_to,
    price, competitor_prices, elasticity_index
FROM changes WINDOW pair AS (PARTITION BY product_id, store_id ORDER BY effective_at)"""
