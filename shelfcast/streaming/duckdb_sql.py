"""DuckDB reference queries that compute the streaming jobs' final output from complete feeds."""

from shelfcast.functions.duckdb_sql import HAS_PAIR, MONTH
from shelfcast.marts.duckdb_sql import demand_features_sql, weekly_sales_sql
from shelfcast.sources.duckdb_sql import TYPED_DEMAND

_MESSAGES = "(SELECT DISTINCT * FROM demand_feed)"
_IS_COMPLETE = (
    f"({HAS_PAIR} AND sales_date NOTNULL AND sales_quantity NOTNULL AND price NOTNULL)"
)

ROUTED_DEMAND_TOTALS = f"""
SELECT if({_IS_COMPLETE}, 'accepted', 'quarantined') AS destination, {MONTH} AS sales_month,
    count(*) AS row_count, sum(sales_quantity)::BIGINT AS units,
    count(*) FILTER (promotions) AS promo_rows
FROM ({TYPED_DEMAND}) GROUP BY 1, 2"""

MESSAGE_FEATURES = demand_features_sql(_MESSAGES, leading="message_id,")

WEEKLY_MESSAGE_SALES = weekly_sales_sql(_MESSAGES)

FEED_QUALITY = f"""
SELECT store_id, sent_date, count(*) AS deliveries, count(DISTINCT message_id) AS messages,
    count(DISTINCT message_id) FILTER (sales_date < sent_date - 1) AS late_messages,
    count(DISTINCT message_id) FILTER (NOT {_IS_COMPLETE}) AS incomplete_messages,
    count(DISTINCT message_id) FILTER (least(sales_quantity, price) < 0) AS negative_messages,
    min(sales_date) AS min_date, max(sales_date) AS max_date
FROM (SELECT *, make_timestamp(epoch_us(sent_at))::DATE AS sent_date FROM demand_feed)
GROUP BY 1, 2"""

REORDER_ALERTS = f"""
WITH readings AS (
    SELECT *, stock_levels <= reorder_point AS low FROM inventory_feed
    WHERE {HAS_PAIR} AND low NOTNULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, store_id, counted_at ORDER BY message_id DESC) = 1),
until_recovery AS (
    SELECT *, min(counted_at) FILTER (NOT low)
        OVER (PARTITION BY product_id, store_id ORDER BY counted_at DESC) AS closed_at
    FROM readings)
SELECT product_id, store_id, min(counted_at) AS opened_at, closed_at,
    count(*) AS low_readings, min(stock_levels) AS min_stock
FROM until_recovery WHERE low GROUP BY ALL"""

STOCK_POSITIONS = f"""
WITH newest AS (
    FROM inventory_feed WHERE {HAS_PAIR} AND stock_levels NOTNULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, store_id ORDER BY counted_at DESC, message_id DESC) = 1)
SELECT newest.product_id, newest.store_id, counted_at, stock_levels,
    count(sales_quantity) AS sales_since, ifnull(sum(sales_quantity), 0)::BIGINT AS units_since,
    stock_levels - units_since AS estimated_stock
FROM newest LEFT JOIN {_MESSAGES} AS sales
    ON sales.product_id = newest.product_id AND sales.store_id = newest.store_id
    AND sales_date > make_timestamp(epoch_us(counted_at))::DATE
    AND sales_date <= make_timestamp(epoch_us(sales.sent_at))::DATE
GROUP BY 1, 2, 3, 4"""
