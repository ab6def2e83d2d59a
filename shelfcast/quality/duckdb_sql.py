"""DuckDB reference SQL for the data quality queries."""

from pyspark.sql.types import StructField

from shelfcast.functions.duckdb_sql import HAS_PAIR, rounded_divide_sql, union_all_sql
from shelfcast.functions.parsing import MISSING_TOKENS
from shelfcast.quality.violations import ACCEPTED_LABELS
from shelfcast.schemas import DEMAND, INVENTORY, PRICING
from shelfcast.sources.duckdb_sql import cast_sql_by_column

_TABLES = {"demand": DEMAND, "inventory": INVENTORY, "pricing": PRICING}
_KEYS = {
    "demand": "product_id,store_id,sales_date",
    "inventory": "product_id,store_id",
    "pricing": "product_id,store_id",
}


def _field_profile_sql(
    table: str, source: str, position: int, field: StructField
) -> str:
    data_type = field.dataType.simpleString()
    negative_count = (
        f"count(*) FILTER ({field.name} < 0)"
        if data_type in ("bigint", "double")
        else "NULL"
    )
    date_expr = field.name if data_type == "date" else "NULL::DATE"
    return f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, {position} AS column_position,
        '{data_type}' AS data_type, count(*) AS row_count,
        count(*) FILTER ({field.name} IS NULL) AS null_count,
        ({negative_count})::BIGINT AS negative_count, min({date_expr}) AS min_date, max({date_expr}) AS max_date
    FROM {source}"""


def column_profile_sql(prefix: str) -> str:
    """Build the column profile query for the demand, inventory and pricing tables named with ``prefix``."""
    return union_all_sql(
        _field_profile_sql(table, prefix + table, position, field)
        for table, schema in _TABLES.items()
        for position, field in enumerate(schema, start=1)
    )


def quality_findings_sql(prefix: str) -> str:
    """Build the findings query for the demand, inventory and pricing tables named with ``prefix``."""
    duplicates_sql = " UNION ALL ".join(f"""SELECT '{table}', 'duplicate_rows', '*',
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {prefix}{table})),
            NULL, NULL, NULL FROM {prefix}{table}""" for table in _TABLES)
    return f"""
    WITH profile AS ({column_profile_sql(prefix)}),
    products AS (
        SELECT count(*) AS sold, count(*) FILTER (product_id NOT IN (
            SELECT product_id FROM {prefix}pricing WHERE product_id NOTNULL)) AS unknown
        FROM (SELECT DISTINCT product_id FROM {prefix}demand WHERE product_id NOTNULL))
    SELECT table_name, 'nulls' AS check_name, column_name, null_count AS n,
        {rounded_divide_sql("(100 * null_count)", "row_count", 1)} AS pct,
        NULL::DATE AS min_date, NULL::DATE AS max_date FROM profile WHERE null_count > 0
    UNION ALL SELECT table_name, 'negatives', column_name, negative_count, NULL, NULL, NULL
        FROM profile WHERE negative_count > 0
    UNION ALL SELECT table_name, 'date_range', column_name, NULL, NULL, min_date, max_date
        FROM profile WHERE data_type = 'date'
    UNION ALL SELECT table_name, 'rows', '*', max(row_count), NULL, NULL, NULL
        FROM profile GROUP BY 1
    UNION ALL SELECT table_name, 'columns', '*', count(*), NULL, NULL, NULL FROM profile GROUP BY 1
    UNION ALL SELECT 'demand', 'missing_in_pricing', 'product_id', products.unknown,
        {rounded_divide_sql("(100 * products.unknown)", "sold", 1)}, NULL, NULL FROM products
    UNION ALL {duplicates_sql}"""


def assertion_result_sql(table: str, test: str, column: str, failures_sql: str) -> str:
    """Build the result query for an assertion, counting each row of ``failures_sql`` as a failure."""
    return f"""
    SELECT '{table}' AS table_name, '{test}' AS test_name, '{column}' AS column_name,
        count(*) AS failures, count(*) = 0 AS passed FROM ({failures_sql})"""


COLUMN_PROFILE = column_profile_sql("")
QUALITY_FINDINGS = quality_findings_sql("")

SOURCE_ASSERTIONS = union_all_sql(
    [
        assertion_result_sql(
            table, "not_null", column, f"FROM {table} WHERE {column} IS NULL"
        )
        for table, key in _KEYS.items()
        for column in key.split(",")
    ]
    + [
        assertion_result_sql(
            table,
            "unique",
            key,
            f"SELECT 1 FROM {table} GROUP BY {key} HAVING count(*) > 1",
        )
        for table, key in _KEYS.items()
    ]
    + [
        assertion_result_sql(
            "demand",
            "accepted_values",
            column,
            f"SELECT DISTINCT {column} FROM demand WHERE {column} NOT IN {labels}",
        )
        for column, labels in ACCEPTED_LABELS.items()
    ]
)

_NULLED_CELLS = union_all_sql(
    f"""SELECT '{table}_raw' AS table_name, '{name}' AS column_name, {name} AS cell
    FROM {table}_raw WHERE {cast_expr} IS NULL"""
    for table, schema in _TABLES.items()
    for name, cast_expr in cast_sql_by_column(schema).items()
)

COERCION_LOSSES = f"""
SELECT table_name, column_name, (sum(uses) FILTER (lost))::BIGINT AS lost_cells,
    ifnull(sum(uses) FILTER (NOT lost), 0)::BIGINT AS missing_cells,
    count(*) FILTER (lost) AS distinct_texts,
    first(cell ORDER BY uses DESC, cell) FILTER (lost) AS top_text,
    max(uses) FILTER (lost) AS top_count
FROM (
    SELECT *, (cell NOT IN {MISSING_TOKENS}) IS TRUE AS lost, count(*) AS uses
    FROM ({_NULLED_CELLS}) GROUP BY ALL)
GROUP BY 1, 2 HAVING bool_or(lost)"""

JOIN_COVERAGE = """
SELECT count(*) AS demand_rows,
    count(*) - count(seasonality_factors) AS filled_seasonality,
    count(*) - count(external_factors) AS filled_external,
    count(*) FILTER (NOT priced) AS rows_without_pricing,
    count(DISTINCT product_id) AS demand_products,
    count(DISTINCT product_id) FILTER (NOT listed) AS products_without_pricing
FROM (
    SELECT *,
        EXISTS (FROM pricing p WHERE p.product_id = d.product_id AND p.store_id = d.store_id
            AND p.price NOTNULL) AS priced,
        EXISTS (FROM pricing p WHERE p.product_id = d.product_id AND p.store_id NOTNULL) AS listed
    FROM demand d)"""

MISSING_PRODUCTS = """
SELECT product_id, count(*) AS demand_rows, count(DISTINCT store_id) AS store_count,
    sum(sales_quantity)::BIGINT AS units, max(sales_date) AS last_date
FROM demand ANTI JOIN pricing USING (product_id) WHERE product_id NOTNULL GROUP BY 1"""

HISTORY_DEPTH_PROFILE = f"""
WITH pairs AS (
    SELECT count(DISTINCT sales_date) AS observed_days, count(*) AS n
    FROM demand WHERE {HAS_PAIR} GROUP BY product_id, store_id)
SELECT observed_days, count(*) AS pair_count, sum(n)::BIGINT AS row_count,
    (SELECT avg((other.observed_days >= pairs.observed_days)::INT) FROM pairs other)
        AS share_at_least
FROM pairs GROUP BY observed_days"""

DUPLICATE_ROWS = (
    "FROM (SELECT *, count(*) AS copies FROM demand GROUP BY ALL) WHERE copies > 1"
)

DUPLICATE_KEYS = union_all_sql(
    f"""SELECT '{table}' AS table_name, {key}, count(*) AS row_count,
        count(DISTINCT whole_row) AS distinct_rows
    FROM {table} whole_row GROUP BY {key} HAVING count(*) > 1"""
    for table, key in _KEYS.items()
)

FEATURE_ROW_VIOLATIONS = """
SELECT *, concat_ws(',',
    if(product_id ISNULL, 'product_id', NULL), if(store_id ISNULL, 'store_id', NULL),
    if(sales_date ISNULL, 'sales_date', NULL), if(sales_quantity ISNULL, 'sales_quantity', NULL),
    if(sales_quantity * price ISNULL, 'revenue', NULL)) AS failed_columns
FROM demand WHERE failed_columns <> ''"""

LABEL_VIOLATIONS = union_all_sql(
    f"""SELECT '{column}' AS column_name, {column} AS label, count(*) AS row_count,
        min(sales_date) AS first_date, max(sales_date) AS last_date
    FROM demand WHERE {column} NOT IN {labels} GROUP BY {column}"""
    for column, labels in ACCEPTED_LABELS.items()
)
