"""DuckDB reference SQL for the forecasting queries."""

from shelfcast.functions.duckdb_sql import HAS_PAIR, HISTORY_SALES

_WEEKLY_SALES = f"""(
    SELECT product_id, store_id, date_trunc('week', sales_date)::DATE AS week_start,
        sum(sales_quantity) AS sold, avg(price) AS mean_price
    FROM {HISTORY_SALES} GROUP BY ALL)"""


def _week_spine_sql(last_week: str) -> str:
    return f"""(
        SELECT product_id, store_id,
            unnest(generate_series(min(week_start), {last_week}, INTERVAL 7 DAY))::DATE AS week_start
        FROM {_WEEKLY_SALES} GROUP BY 1, 2
    ) LEFT JOIN {_WEEKLY_SALES} USING (product_id, store_id, week_start)"""


LAG_ROLLING_FEATURES = f"""
WITH daily AS (
    SELECT product_id, store_id, sales_date, sum(sales_quantity)::BIGINT AS units,
        (sales_date - lag(sales_date)
            OVER (PARTITION BY product_id, store_id ORDER BY sales_date))::INT AS since
    FROM demand WHERE {HAS_PAIR} AND sales_date NOTNULL AND sales_quantity NOTNULL GROUP BY 1, 2, 3)
SELECT d.product_id, d.store_id, d.sales_date, d.units,
    max(e.units) FILTER (d.sales_date - e.sales_date = 1) AS lag_1,
    max(e.units) FILTER (d.sales_date - e.sales_date = 7) AS lag_7,
    avg(e.units) FILTER (d.sales_date - e.sales_date <= 7) AS mean_7,
    avg(e.units) AS mean_28, count(e.units)::INT AS known_days_28, d.since AS days_since_previous
FROM daily d LEFT JOIN daily e ON d.product_id = e.product_id AND d.store_id = e.store_id
    AND e.sales_date BETWEEN d.sales_date - 28 AND d.sales_date - 1
GROUP BY ALL"""

WEEKLY_SERIES = f"""
SELECT product_id, store_id, week_start, ifnull(sold, 0)::BIGINT AS units, sold NOTNULL AS observed,
    last_value(mean_price IGNORE NULLS)
        OVER (PARTITION BY product_id, store_id ORDER BY week_start) AS price
FROM {_week_spine_sql("max(week_start)")}"""

DEMAND_PATTERN_CLASSES = f"""
SELECT product_id, store_id, n::INT AS active_weeks, span::INT AS span_weeks,
    span / n AS mean_interval, spread / level AS size_cv2,
    if(n < 3, 'sparse', ['smooth', 'erratic', 'intermittent', 'lumpy']
        [1 + 2 * (25 * span >= 33 * n)::INT + (100 * spread >= 49 * level)::INT]) AS pattern
FROM (
    SELECT product_id, store_id, count(*) AS n, (DATE '2025-01-27' - min(week_start)) // 7 AS span,
        sum(sold) * sum(sold) AS level, count(*) * sum(sold * sold) - level AS spread
    FROM {_WEEKLY_SALES} WHERE sold > 0 GROUP BY 1, 2)"""

BASELINE_BACKTEST = f"""
WITH series AS (
    SELECT min(w) AS opening, map(list(w), list(units)) AS sold,
        [ifnull(sold[k], 0) FOR k IN range(1, 109)] AS y
    FROM (
        SELECT product_id, (sales_date - DATE '2023-01-02') // 7 + 1 AS w,
            sum(sales_quantity)::DOUBLE AS units
        FROM {HISTORY_SALES} GROUP BY ALL)
    GROUP BY product_id),
trials AS (
    SELECT w, y[w] AS actual, unnest(['last_week', 'mean_4', 'last_year']) AS method,
        unnest([y[w - 1], list_avg(y[w - 4:w - 1]), y[w - 52]]) - y[w] AS miss
    FROM series JOIN range(53, 109) targets(w) ON w > opening)
SELECT method, DATE '2023-01-02' + 7 * (w::INT - 1) AS week_start, count(*) AS product_count,
    avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    100 * sum(abs(miss)) / nullif(sum(abs(actual)), 0) AS wape, avg(miss) AS bias
FROM trials GROUP BY ALL"""

# Each state is [level, trend].
SMOOTHED_WEEKLY_FORECAST = f"""
WITH states AS (
    SELECT product_id, store_id, list_reduce(
        list([ifnull(sold, 0)::DOUBLE, 0] ORDER BY week_start),
        lambda s, y: [
            0.3 * y[1] + 0.7 * (s[1] + s[2]),
            0.1 * (0.3 * y[1] + 0.7 * (s[1] + s[2]) - s[1]) + 0.9 * s[2]]) AS state
    FROM {_week_spine_sql("DATE '2025-01-20'")} GROUP BY 1, 2)
SELECT product_id, store_id, weeks_ahead, DATE '2025-01-20' + 7 * weeks_ahead AS week_start,
    if(state[1] + weeks_ahead * state[2] < 1e-6, 0, state[1] + weeks_ahead * state[2])
        AS forecast_units
FROM (SELECT *, unnest([1, 2, 3, 4]) AS weeks_ahead FROM states)"""

INTERMITTENT_FORECAST = f"""
SELECT product_id, store_id, len(dates) AS demand_days, dates[-1] AS last_demand_date,
    list_reduce(sizes, lambda old, x: 0.1 * x + 0.9 * old) AS smoothed_size,
    list_reduce([(dates[k + 1] - dates[k])::DOUBLE FOR k IN range(1, len(dates))],
        lambda old, x: 0.1 * x + 0.9 * old) AS smoothed_interval,
    smoothed_size / smoothed_interval AS daily_forecast
FROM (
    SELECT product_id, store_id, list(sales_date ORDER BY sales_date) AS dates,
        list(units ORDER BY sales_date) AS sizes
    FROM (
        SELECT product_id, store_id, sales_date, sum(sales_quantity)::DOUBLE AS units
        FROM {HISTORY_SALES} GROUP BY ALL)
    WHERE units > 0 GROUP BY 1, 2 HAVING count(*) > 1)"""
