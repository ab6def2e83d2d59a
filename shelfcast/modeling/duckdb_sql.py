"""DuckDB reference SQL for the modelling queries that don't need a fitted model."""

from shelfcast.functions.duckdb_sql import (
    FACTORS_FILLED,
    HAS_PAIR,
    LABEL_COLUMNS,
    union_all_sql,
)
from shelfcast.marts.duckdb_sql import demand_features_sql


def cutoff_date_sql(relation: str) -> str:
    """Return a subquery for the cutoff: the 80th percentile of ``sales_date``, nulls last."""
    return f"""(
        SELECT sales_date FROM {relation}
        QUALIFY row_number() OVER (ORDER BY sales_date NULLS LAST) - 1 = 4 * count(*) OVER () // 5
    )"""


def time_split_sql(relation: str) -> str:
    """Return a subquery that drops null dates and adds the train/test ``side`` column."""
    return f"""(
        SELECT *, if(sales_date < {cutoff_date_sql(relation)}, 'train', 'test') AS side
        FROM {relation} WHERE sales_date NOTNULL)"""


_SPLIT_DEMAND = time_split_sql("demand")

FEATURES_BY_SPLIT = demand_features_sql(_SPLIT_DEMAND, leading="side,")

SPLIT_CUTOFFS = """
WITH ordered AS (
    SELECT sales_date, row_number() OVER (ORDER BY sales_date) - 1 AS place,
        rank() OVER (ORDER BY sales_date) - 1 AS train_rows, count(*) OVER () AS dated_rows
    FROM demand WHERE sales_date NOTNULL)
SELECT train_pct, sales_date AS cutoff_date, train_rows, dated_rows
FROM (SELECT *, unnest([50, 60, 70, 80, 90]) AS train_pct FROM ordered)
WHERE place = train_pct * dated_rows // 100"""

SHARED_DATES = f"""
SELECT sales_date, train_rows, test_rows, ifnull(pairs, 0) AS shared_pairs
FROM (SELECT sales_date, count(*) AS train_rows FROM demand GROUP BY 1)
JOIN (SELECT sales_date, count(DISTINCT message_id) AS test_rows FROM demand_feed GROUP BY 1)
    USING (sales_date)
LEFT JOIN (
    SELECT sales_date, count(*) AS pairs FROM (
        SELECT sales_date, product_id, store_id FROM demand
        INTERSECT SELECT sales_date, product_id, store_id FROM demand_feed)
    WHERE {HAS_PAIR} GROUP BY 1) USING (sales_date)"""

TOP_NULL_COLUMNS = rf"""
SELECT column_name, count(*) FILTER (absent) AS null_count, null_count / count(*) AS null_share,
    (row_number() OVER (ORDER BY null_count DESC, column_name))::INT AS null_rank
FROM (
    UNPIVOT (SELECT COLUMNS('(.*)') IS NULL AS "\1" FROM ({FEATURES_BY_SPLIT}) WHERE side = 'train')
    ON COLUMNS(*) INTO NAME column_name VALUE absent)
GROUP BY column_name HAVING bool_or(absent) QUALIFY null_rank <= 10"""

_UNPIVOTED_LABELS = union_all_sql(
    f"SELECT '{name}' AS column_name, {name} AS label, side FROM filled"
    for name in LABEL_COLUMNS
)

ALIGNED_CATEGORIES = f"""
WITH filled AS (SELECT {FACTORS_FILLED} FROM {_SPLIT_DEMAND}),
counts AS (
    SELECT column_name, label, count(*) FILTER (side = 'train') AS train_rows,
        count(*) FILTER (side = 'test') AS test_rows
    FROM ({_UNPIVOTED_LABELS}) GROUP BY ALL)
SELECT column_name, label, label_code, train_rows, test_rows
FROM counts LEFT JOIN (
    SELECT column_name, label,
        (row_number() OVER (PARTITION BY column_name ORDER BY label))::INT - 1 AS label_code
    FROM counts WHERE train_rows > 0 AND label NOTNULL) USING (column_name, label)"""

BASELINE_METRICS = f"""
WITH known AS (SELECT *, sales_quantity AS y FROM {_SPLIT_DEMAND} WHERE sales_quantity NOTNULL),
train AS (FROM known WHERE side = 'train'),
means AS (
    SELECT y, overall,
        coalesce(product, overall) AS by_product, coalesce(pair, product, overall) AS by_pair
    FROM (SELECT *, (SELECT avg(train.y) FROM train) AS overall FROM known)
    LEFT JOIN (SELECT product_id, avg(y) AS product FROM train GROUP BY 1) USING (product_id)
    LEFT JOIN (SELECT product_id, store_id, avg(y) AS pair FROM train GROUP BY 1, 2)
        USING (product_id, store_id)
    WHERE side = 'test')
""" + union_all_sql(
    f"""SELECT '{name}' AS predictor, count(*) AS test_rows, avg(abs({pred_col} - y)) AS mae,
        sqrt(avg(({pred_col} - y) ** 2)) AS rmse, 100 * avg(abs({pred_col} / nullif(y, 0) - 1)) AS mape,
        100 * sum(abs({pred_col} - y)) / nullif(sum(abs(y)), 0) AS wape FROM means"""
    for name, pred_col in [
        ("overall_mean", "overall"),
        ("product_mean", "by_product"),
        ("pair_mean", "by_pair"),
    ]
)


def _drift_sql(column: str, distance_expr: str) -> str:
    return f"""
    SELECT '{column}' AS column_name,
        avg(({column} IS NULL)::INT) FILTER (side = 'train') AS train_null_share,
        avg(({column} IS NULL)::INT) FILTER (side = 'test') AS test_null_share,
        (SELECT {distance_expr} FROM (
            SELECT gap, sum(gap) OVER (ORDER BY v) AS gap_so_far FROM (
                SELECT v, a / nullif(sum(a) OVER (), 0) - b / nullif(sum(b) OVER (), 0) AS gap
                FROM (
                    SELECT {column} AS v, count(*) FILTER (side = 'train') AS a,
                        count(*) FILTER (side = 'test') AS b
                    FROM sides WHERE {column} NOTNULL GROUP BY 1)))) AS distance
    FROM sides"""


FEATURE_DRIFT = f"WITH sides AS {_SPLIT_DEMAND} " + union_all_sql(
    [_drift_sql(name, "max(abs(gap_so_far))") for name in ("sales_quantity", "price")]
    + [_drift_sql(name, "sum(abs(gap)) / 2") for name in ("promotions", *LABEL_COLUMNS)]
)
