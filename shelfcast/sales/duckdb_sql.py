"""DuckDB reference SQL for the sales analysis queries."""

from shelfcast.functions.duckdb_sql import (
    FACTORS_FILLED,
    HAS_PAIR,
    LABEL_COLUMNS,
    MONTH,
    REVENUE_MICROS,
    to_micros_sql,
    union_all_sql,
)
from shelfcast.marts.duckdb_sql import DEMAND_FEATURES

_DEMAND_WITH_QUANTITY = f"(FROM demand WHERE {HAS_PAIR} AND sales_quantity NOTNULL)"
_HAS_REVENUE_FIELDS = (
    "store_id NOTNULL AND sales_date NOTNULL AND sales_quantity * price NOTNULL"
)

SALES_ROLLUP = f"""
SELECT ['store+month+segment', 'store+month', 'store+segment', 'store', 'month+segment', 'month',
        'segment', 'total'][grouping(store_id, sales_month, customer_segments) + 1] AS grain,
    store_id, sales_month, customer_segments, count(*) AS row_count,
    sum(sales_quantity)::BIGINT AS units, {REVENUE_MICROS} / 1e6 AS revenue,
    count(DISTINCT product_id) AS product_count
FROM (SELECT *, {MONTH} AS sales_month FROM demand)
GROUP BY CUBE (store_id, sales_month, customer_segments) HAVING count(*) > 0"""

STORE_MONTHLY_GROWTH = f"""
WITH months AS (
    SELECT store_id, date_trunc('month', sales_date) AS starts, {REVENUE_MICROS} AS amount
    FROM demand WHERE {_HAS_REVENUE_FIELDS} GROUP BY 1, 2)
SELECT now.store_id, strftime(now.starts, '%Y-%m') AS sales_month, now.amount / 1e6 AS revenue,
    m.amount / 1e6 AS previous_month_revenue, y.amount / 1e6 AS previous_year_revenue,
    if(m.amount > 0, (now.amount - m.amount) / m.amount, NULL) AS month_growth,
    if(y.amount > 0, (now.amount - y.amount) / y.amount, NULL) AS year_growth,
    sum(now.amount) OVER (PARTITION BY now.store_id, year(now.starts) ORDER BY now.starts) / 1e6
        AS year_to_date_revenue
FROM months now
LEFT JOIN months m ON m.store_id = now.store_id AND m.starts = now.starts - INTERVAL 1 MONTH
LEFT JOIN months y ON y.store_id = now.store_id AND y.starts = now.starts - INTERVAL 1 YEAR"""

TOP_PRODUCTS_PER_STORE = f"""
SELECT store_id, sales_month,
    (row_number() OVER (shelf ORDER BY amount DESC, product_id))::INT AS revenue_rank,
    product_id, units, amount / 1e6 AS revenue,
    if(sum(amount) OVER shelf > 0, amount / sum(amount) OVER shelf, NULL) AS revenue_share
FROM (
    SELECT store_id, {MONTH} AS sales_month, product_id,
        sum(sales_quantity)::BIGINT AS units, {REVENUE_MICROS} AS amount
    FROM demand WHERE product_id NOTNULL AND {_HAS_REVENUE_FIELDS} GROUP BY 1, 2, 3)
WINDOW shelf AS (PARTITION BY store_id, sales_month) QUALIFY revenue_rank <= 10"""

PRODUCT_ABC_CLASSES = f"""
SELECT product_id, amount / 1e6 AS revenue, row_number() OVER best AS revenue_rank,
    sum(amount) OVER best / sum(amount) OVER () AS cumulative_share,
    CASE WHEN 5 * (sum(amount) OVER best - amount) < 4 * sum(amount) OVER () THEN 'A'
        WHEN 20 * (sum(amount) OVER best - amount) < 19 * sum(amount) OVER () THEN 'B'
        ELSE 'C' END AS abc_class
FROM (SELECT product_id, {REVENUE_MICROS} AS amount FROM demand GROUP BY 1)
WHERE product_id NOTNULL AND amount > 0 WINDOW best AS (ORDER BY amount DESC, product_id)"""

BEST_SELLERS = f"""
SELECT store_id, product_id, sum(sales_quantity)::BIGINT AS approx_units,
    (sum(sum(sales_quantity)) OVER (PARTITION BY store_id))::BIGINT AS store_units
FROM {_DEMAND_WITH_QUANTITY} WHERE sales_quantity > 0 GROUP BY 1, 2 QUALIFY 50 * approx_units >= store_units"""

PROMO_UPLIFT = f"""
SELECT product_id, count(*) AS store_count, sum(promoted)::BIGINT AS promo_rows,
    sum(regular)::BIGINT AS regular_rows, sum(sold)::BIGINT AS promo_units,
    round(sum(promoted * usual), 11) AS baseline_units,
    if(baseline_units > 0, promo_units / baseline_units, NULL) AS uplift_ratio
FROM (
    SELECT product_id, count(*) FILTER (promotions) AS promoted, count(*) - promoted AS regular,
        sum(sales_quantity) FILTER (promotions) AS sold,
        avg(sales_quantity) FILTER (promotions IS NOT TRUE) AS usual
    FROM {_DEMAND_WITH_QUANTITY} GROUP BY product_id, store_id)
WHERE promoted > 0 AND regular > 0 GROUP BY 1"""

_UNPIVOTED_LABELS = union_all_sql(
    f"SELECT '{name}' AS factor, {name} AS label, sales_quantity, usual FROM sales"
    for name in LABEL_COLUMNS
)

FACTOR_EFFECTS = f"""
WITH sales AS (
    SELECT {FACTORS_FILLED}, avg(sales_quantity) OVER (PARTITION BY product_id, store_id) AS usual
    FROM {_DEMAND_WITH_QUANTITY})
SELECT factor, label, count(*) AS row_count, sum(sales_quantity)::BIGINT AS units,
    round(fsum(usual), 11) AS expected_units,
    if(expected_units > 0, units / expected_units, NULL) AS demand_index
FROM ({_UNPIVOTED_LABELS}) GROUP BY 1, 2"""

COMPETITOR_PRICE_POSITION = f"""
SELECT store_id,
    CASE WHEN abs(price_vs_competitor_pct) <= 0.05 THEN 'level'
        WHEN price_vs_competitor_pct > 0 THEN 'above'
        WHEN price_vs_competitor_pct < 0 THEN 'below' ELSE 'unknown' END AS price_band,
    count(*) AS row_count, count(DISTINCT product_id) AS product_count,
    sum(promo_flag)::BIGINT AS promo_rows, sum(sales_quantity)::BIGINT AS units,
    sum({to_micros_sql("revenue")}) / 1e6 AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS row_share
FROM ({DEMAND_FEATURES}) GROUP BY 1, 2"""

PRICE_ELASTICITY = f"""
WITH centred AS (
    SELECT product_id, store_id, ln(price) - avg(ln(price)) OVER pair AS x,
        ln(sales_quantity) - avg(ln(sales_quantity)) OVER pair AS y
    FROM demand WHERE {HAS_PAIR} AND price > 0 AND sales_quantity > 0
    WINDOW pair AS (PARTITION BY product_id, store_id) QUALIFY count(DISTINCT price) OVER pair > 1)
SELECT product_id, count(*) AS row_count, count(DISTINCT store_id) AS store_count,
    round(-sum(x * y) / sum(x * x), 6) AS fitted_elasticity,
    (SELECT avg(elasticity_index) FROM pricing WHERE pricing.product_id = centred.product_id)
        AS listed_elasticity
FROM centred GROUP BY product_id HAVING count(*) >= 20"""

DEMAND_OUTLIERS = f"""
SELECT product_id, store_id, sales_date, sales_quantity, median_quantity, median_deviation,
    (sales_quantity - median_quantity) / median_deviation AS score
FROM demand JOIN (
    SELECT product_id, store_id, median(sales_quantity::DOUBLE) AS median_quantity,
        mad(sales_quantity::DOUBLE) AS median_deviation
    FROM {_DEMAND_WITH_QUANTITY} GROUP BY 1, 2 HAVING count(*) >= 10) USING (product_id, store_id)
WHERE median_deviation > 0 AND abs(sales_quantity - median_quantity) > 6 * median_deviation"""

SALES_GAPS = f"""
WITH steps AS (
    SELECT *, sales_date - lag(sales_date) OVER pair - 1 AS gap,
        lag(sales_date) OVER pair + 1 AS silent_from
    FROM (
        SELECT DISTINCT product_id, store_id, sales_date FROM {_DEMAND_WITH_QUANTITY}
        WHERE sales_quantity > 0 AND sales_date NOTNULL)
    WINDOW pair AS (PARTITION BY product_id, store_id ORDER BY sales_date)),
numbered AS (
    SELECT *, count(*) FILTER (gap IS DISTINCT FROM 0)
        OVER (PARTITION BY product_id, store_id ORDER BY sales_date) AS streak FROM steps),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY product_id, store_id, streak) AS length FROM numbered)
SELECT product_id, store_id, count(*) AS selling_days, max(streak) AS streak_count,
    max(length) AS longest_streak, ifnull(max(gap), 0) AS longest_gap,
    first(silent_from ORDER BY gap DESC, sales_date) FILTER (gap > 0) AS gap_start,
    (SELECT avg(i.stockout_frequency) FROM inventory i
        WHERE i.product_id = sized.product_id AND i.store_id = sized.store_id) AS stockout_frequency
FROM sized GROUP BY product_id, store_id"""
