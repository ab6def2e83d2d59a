"""DuckDB SQL reference implementations of the stock queries."""

from shelfcast.functions.duckdb_sql import HAS_PAIR, HISTORY_SALES
from shelfcast.marts.duckdb_sql import PRICING_BY_PAIR

_SALES_RATES = f"""(
    SELECT product_id, store_id, sum(sales_quantity) AS net,
        DATE '2025-01-27' - min(sales_date) AS span
    FROM {HISTORY_SALES} GROUP BY 1, 2)"""

_STOCK_POSITIONS = f"""(
    SELECT * EXCLUDE (net, span), greatest(net, 0) AS sold, ifnull(span, 1) AS elapsed
    FROM (
        SELECT product_id, store_id, avg(stock_levels) AS stock,
            avg(supplier_lead_time_days) AS lead_days, avg(reorder_point) AS threshold,
            avg(warehouse_capacity) AS capacity, min(expiry_date) AS expires,
            sum(stock_levels) AS stock_sum, count(stock_levels) AS stock_n,
            sum(supplier_lead_time_days) AS lead_sum, count(supplier_lead_time_days) AS lead_n
        FROM inventory WHERE {HAS_PAIR} GROUP BY 1, 2
    ) LEFT JOIN {_SALES_RATES} USING (product_id, store_id))"""

STOCK_COVER = f"""
SELECT product_id, store_id, stock, lead_days, threshold AS reorder_point,
    sold / elapsed AS daily_units,
    if(stock < 0, 0, stock) / nullif(daily_units, 0) AS cover_days,
    ifnull(stock <= threshold, false) AS below_reorder_point,
    cover_days NOTNULL AND lead_days NOTNULL
        AND greatest(stock_sum, 0) * elapsed * lead_n < lead_sum * sold * stock_n AS runs_out_first
FROM {_STOCK_POSITIONS}"""

SAFETY_STOCK_LEVELS = f"""
WITH calendar AS (
    SELECT product_id, store_id, unnest(
        generate_series(min(sales_date), DATE '2025-01-26', INTERVAL 1 DAY))::DATE AS sales_date
    FROM {HISTORY_SALES} GROUP BY 1, 2),
daily AS (
    SELECT product_id, store_id, sales_date, ifnull(sum(sales_quantity), 0) AS units
    FROM calendar LEFT JOIN demand USING (product_id, store_id, sales_date) GROUP BY ALL)
SELECT product_id, store_id, daily_mean, daily_stddev, lead_days,
    threshold AS current_reorder_point, 1.645 * daily_stddev * sqrt(lead_days) AS safety_stock,
    greatest(daily_mean * lead_days + safety_stock, 0) AS suggested_reorder_point
FROM (
    SELECT product_id, store_id, avg(units) AS daily_mean, stddev_pop(units) AS daily_stddev
    FROM daily GROUP BY ALL
) JOIN {_STOCK_POSITIONS} USING (product_id, store_id) WHERE lead_days >= 0"""

EXPIRY_EXPOSURE = f"""
SELECT product_id, store_id, stock, expires AS expiry_date,
    greatest(expires - DATE '2025-01-26', 0)::INT AS days_left,
    (days_left * sold // elapsed)::BIGINT AS expected_units,
    stock - expected_units AS units_at_risk, units_at_risk * list_price AS value_at_risk
FROM {_STOCK_POSITIONS} LEFT JOIN (
    SELECT product_id, store_id, avg(price) AS list_price FROM pricing GROUP BY ALL
) USING (product_id, store_id)
WHERE expires NOTNULL AND units_at_risk > 0"""

MARKDOWN_PLAN = f"""
SELECT product_id, store_id, stock, (expires - DATE '2025-01-26')::INT AS days_left,
    days_left * sold / elapsed AS units_at_list,
    least(1 - (stock / units_at_list) ** (-1 / elasticity_index), 0.5) AS discount,
    price_opt * (1 - discount) AS markdown_price,
    if(discount < 0.5, stock, units_at_list * 2 ** elasticity_index) AS units_at_markdown,
    markdown_price * units_at_markdown - price_opt * units_at_list AS extra_revenue
FROM {_STOCK_POSITIONS} JOIN ({PRICING_BY_PAIR}) USING (product_id, store_id)
WHERE elasticity_index > 1 AND price_opt > 0 AND units_at_list > 0 AND stock > units_at_list"""

STOCKOUT_LOSSES = f"""
WITH readings AS (
    SELECT product_id, store_id, epoch_us(counted_at) AS t,
        arg_max(stock_levels, message_id) <= 0 AS bare
    FROM inventory_feed WHERE {HAS_PAIR} AND stock_levels NOTNULL GROUP BY ALL),
steps AS (
    SELECT *, lead(t) OVER pair - t AS held, lag(bare) OVER pair AS was_bare
    FROM readings WINDOW pair AS (PARTITION BY product_id, store_id ORDER BY t)),
pairs AS (
    SELECT product_id, store_id, count(*) FILTER (was_bare IS NOT TRUE) AS stockouts,
        count(held) < count(*) AS still_out, ifnull(sum(held), 0) / 86400e6 AS days_out
    FROM steps WHERE bare GROUP BY ALL)
SELECT pairs.*, days_out * greatest(net / span, 0) AS lost_units,
    lost_units * price_opt AS lost_revenue
FROM pairs LEFT JOIN {_SALES_RATES} USING (product_id, store_id)
LEFT JOIN ({PRICING_BY_PAIR}) USING (product_id, store_id)"""

RESTOCK_SCHEDULE = f"""
WITH RECURSIVE terms AS MATERIALIZED (
    FROM {_STOCK_POSITIONS} WHERE stock + threshold + capacity + lead_days NOTNULL),
walk AS (
    SELECT product_id, store_id, -1 AS d, 0::BIGINT AS earlier, 0::BIGINT AS level, 0::BIGINT AS buy
    FROM terms
    UNION ALL
    SELECT product_id, store_id, d + 1, earlier + buy,
        floor(stock)::BIGINT - (d + 1) * sold // elapsed + earlier + buy AS today,
        if(today <= floor(threshold), greatest(floor(capacity)::BIGINT - today, 0), 0)
    FROM walk JOIN terms USING (product_id, store_id) WHERE d < 55)
SELECT product_id, store_id, DATE '2025-01-27' + d AS order_date, level AS position_before,
    buy AS order_units, order_date + ceil(lead_days)::INT AS arrival_date
FROM walk JOIN terms USING (product_id, store_id) WHERE buy > 0"""

_REORDER_PARAMS = f"""(
    SELECT product_id, store_id, sold, elapsed, expires, floor(stock)::BIGINT AS stock,
        floor(threshold)::BIGINT AS threshold, floor(capacity)::BIGINT AS capacity,
        ceil(lead_days)::BIGINT AS lead_days
    FROM {_STOCK_POSITIONS})"""

_COMPLETE_REORDER_PARAMS = (
    f"(FROM {_REORDER_PARAMS} WHERE stock + threshold + capacity + lead_days NOTNULL)"
)

STOCK_TRANSFERS = f"""
WITH stores AS (
    SELECT product_id, store_id, if(expires < DATE '2025-01-27', 0, greatest(stock, 0)) AS held,
        (greatest(lead_days, 0) * sold + elapsed - 1) // elapsed AS wanted,
        least(wanted, greatest(capacity, 0)) - held AS need,
        held - greatest(wanted, threshold, 0) AS spare
    FROM {_COMPLETE_REORDER_PARAMS}),
takers AS (
    SELECT *, sum(need) OVER (PARTITION BY product_id ORDER BY need DESC, store_id) AS through
    FROM stores WHERE need > 0),
givers AS (
    SELECT *, sum(spare) OVER (PARTITION BY product_id ORDER BY spare DESC, store_id) AS through
    FROM stores WHERE spare > 0)
SELECT product_id, givers.store_id AS from_store_id, takers.store_id AS to_store_id,
    (least(givers.through, takers.through)
        - greatest(givers.through - givers.spare, takers.through - takers.need))::BIGINT
        AS transfer_units
FROM givers JOIN takers USING (product_id) WHERE transfer_units > 0"""

RESTOCK_INPUTS = f"""
WITH pairs AS (
    SELECT product_id, store_id FROM inventory UNION SELECT product_id, store_id FROM demand_plan),
figures AS (
    SELECT *, ifnull(storage, (SELECT avg(storage_cost) FROM pricing)) / days AS daily_storage_cost
    FROM (FROM pairs WHERE {HAS_PAIR})
    LEFT JOIN {_REORDER_PARAMS} USING (product_id, store_id)
    LEFT JOIN {_SALES_RATES} USING (product_id, store_id)
    LEFT JOIN product_shelf_life USING (product_id)
    LEFT JOIN (
        SELECT product_id, store_id, avg(storage_cost) AS storage FROM pricing GROUP BY ALL
    ) USING (product_id, store_id)
    LEFT JOIN (
        SELECT product_id, store_id, avg(order_cost) AS order_cost, avg(unit_cost) AS unit_cost,
            avg(unit_margin) AS unit_margin,
            avg(storage_period_days) FILTER (storage_period_days > 0) AS days
        FROM supply_terms GROUP BY ALL
    ) USING (product_id, store_id)
    LEFT JOIN (
        SELECT DISTINCT product_id, store_id, 'plan' AS planned FROM demand_plan
        WHERE sales_date BETWEEN DATE '2025-01-27' AND DATE '2025-02-23'
    ) USING (product_id, store_id))
SELECT product_id, store_id, if(stock < 0, 0, stock) AS stock,
    if(capacity < 0, 0, capacity) AS capacity, if(lead_days < 0, 0, lead_days) AS lead_days,
    expires AS expiry_date, if(shelf_life_days < 0, 0, shelf_life_days) AS shelf_life_days,
    if(order_cost < 0, 0, order_cost) AS order_cost, if(unit_cost < 0, 0, unit_cost) AS unit_cost,
    if(unit_margin < 0, 0, unit_margin) AS unit_margin,
    if(daily_storage_cost < 0, 0, daily_storage_cost) AS daily_storage_cost,
    greatest(net / span, 0) AS daily_units, ifnull(planned, 'history') AS forecast_source,
    CASE
        WHEN stock + capacity + lead_days ISNULL THEN 'no_stock_data'
        WHEN order_cost + unit_cost + unit_margin + daily_storage_cost ISNULL THEN 'no_cost_data'
        ELSE 'ready'
    END AS status
FROM figures"""
