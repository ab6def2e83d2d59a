"""DuckDB SQL reference queries for the batch job outputs."""

from pyspark.sql.types import StructType

from shelfcast.functions.duckdb_sql import LABEL_COLUMNS, to_micros_sql, union_all_sql
from shelfcast.functions.parsing import MISSING_TOKENS
from shelfcast.marts import duckdb_sql as marts
from shelfcast.modeling.duckdb_sql import (
    FEATURES_BY_SPLIT,
    cutoff_date_sql,
    time_split_sql,
)
from shelfcast.quality.duckdb_sql import (
    column_profile_sql,
    quality_findings_sql,
    assertion_result_sql,
)
from shelfcast.schemas import DEMAND, INVENTORY, PRICING
from shelfcast.sources.duckdb_sql import (
    TYPED_DEMAND,
    TYPED_INVENTORY,
    TYPED_PRICING,
    cast_sql_by_column,
)

_WITH_EXTRACTS = f"""WITH
    typed_demand AS MATERIALIZED ({TYPED_DEMAND}),
    typed_inventory AS MATERIALIZED ({TYPED_INVENTORY}),
    typed_pricing AS MATERIALIZED ({TYPED_PRICING})
"""

_WITH_MARTS = f"""WITH
    weekly_sales AS MATERIALIZED ({marts.WEEKLY_SALES}),
    monthly_sales AS MATERIALIZED ({marts.MONTHLY_SALES}),
    product_store_overview AS MATERIALIZED ({marts.PRODUCT_STORE_OVERVIEW}),
    demand_features AS MATERIALIZED ({marts.DEMAND_FEATURES})
"""

LOADED_COLUMNS = f"""{_WITH_EXTRACTS}
SELECT table_name, column_name, column_position, data_type, row_count,
    row_count - null_count AS filled_count
FROM ({column_profile_sql("typed_")})"""

EXTRACT_FINDINGS = f"{_WITH_EXTRACTS} FROM ({quality_findings_sql('typed_')})"

CLEAN_EXTRACT_DEMAND = _WITH_EXTRACTS + marts.clean_demand_sql(
    "typed_demand", "typed_pricing"
)

MART_TOTALS = _WITH_MARTS + union_all_sql(
    f"""SELECT '{mart}' AS mart, count(*) AS row_count,
        count(DISTINCT (product_id, store_id)) AS pair_count, sum({units_col})::BIGINT AS units,
        sum({to_micros_sql(revenue_col)}) / 1e6 AS revenue, sum({promo_col})::BIGINT AS promo_rows
    FROM {mart}"""
    for mart, units_col, revenue_col, promo_col in [
        ("weekly_sales", "total_units", "total_revenue", "promo_days"),
        ("monthly_sales", "total_units", "total_revenue", "promo_days"),
        ("product_store_overview", "total_units_sold", "total_revenue", "promo_days"),
        ("demand_features", "sales_quantity", "revenue", "promo_flag"),
    ]
)

_NOT_NULL_COLUMNS = {
    "weekly_sales": ["total_units"],
    "monthly_sales": ["total_units"],
    "product_store_overview": ["total_units_sold"],
    "demand_features": ["sales_date", "sales_quantity", "revenue", "promo_flag"],
}
_INVALID_PROMO_FLAGS = (
    "SELECT DISTINCT promo_flag FROM demand_features WHERE promo_flag NOT IN (0, 1)"
)
_DUPLICATE_PAIRS = """SELECT DISTINCT product_id, store_id FROM product_store_overview
    QUALIFY count(*) OVER (PARTITION BY product_id, store_id) > 1"""
_ASSERTION_QUERIES = [
    assertion_result_sql(
        "demand_features", "accepted_values", "promo_flag", _INVALID_PROMO_FLAGS
    ),
    assertion_result_sql(
        "product_store_overview", "unique", "product_id,store_id", _DUPLICATE_PAIRS
    ),
    *(
        assertion_result_sql(
            mart, "not_null", column, f"FROM {mart} WHERE {column} IS NULL"
        )
        for mart, columns in _NOT_NULL_COLUMNS.items()
        for column in ["product_id", "store_id", *columns]
    ),
]

MART_ASSERTION_RESULTS = f"{_WITH_MARTS} SELECT * RENAME (table_name AS mart) FROM ({union_all_sql(_ASSERTION_QUERIES)})"

_VOCABULARIES = ", ".join(
    f"(SELECT list(DISTINCT {name} ORDER BY {name}) FROM features WHERE {name} NOTNULL)"
    f" AS all_{name}"
    for name in LABEL_COLUMNS
)
_ONE_HOT_BITS = ", ".join(
    f"array_to_string([if(label = {name}, '1', '0') FOR label IN all_{name}], '')"
    for name in LABEL_COLUMNS
)

ENCODED_FEATURES = f"""
WITH features AS MATERIALIZED ({marts.DEMAND_FEATURES})
SELECT product_id, store_id, sales_date, sales_quantity, price_opt, concat({_ONE_HOT_BITS}) AS indicators
FROM (SELECT *, {_VOCABULARIES} FROM features)"""

SPLIT_SUMMARY = f"WITH sides AS MATERIALIZED ({FEATURES_BY_SPLIT}) " + union_all_sql(
    f"""SELECT '{split_name}' AS side, {cutoff_date_sql("demand")} AS cutoff_date, count(*) AS row_count,
        19 AS column_count, min(sales_date) AS min_date, max(sales_date) AS max_date,
        sum(sales_quantity)::BIGINT AS units, count(price_opt) AS priced_rows,
        (SELECT count(*) FROM (
            SELECT 1 FROM sides GROUP BY sales_date HAVING count(DISTINCT sides.side) > 1)
        ) AS overlap_dates
    FROM sides WHERE sides.side = '{split_name}'"""
    for split_name in ("train", "test")
)

_SPLIT_EXTRACT_DEMAND = time_split_sql("typed_demand")

REFRESH_ROW_COUNTS = _WITH_EXTRACTS + union_all_sql(
    f"SELECT '{name}' AS output_name, count(*) AS row_count FROM {relation}"
    for name, relation in {
        "demand": "typed_demand",
        "inventory": "typed_inventory",
        "pricing": "typed_pricing",
        "quality_findings": f"({quality_findings_sql('typed_')})",
        "demand_clean": "typed_demand",
        "weekly_sales": f"({marts.weekly_sales_sql('typed_demand')})",
        "monthly_sales": f"({marts.monthly_sales_sql('typed_demand')})",
        "product_store_overview": "(SELECT DISTINCT product_id, store_id FROM typed_demand)",
        "demand_features": "typed_demand",
        "mart_tests": f"range({len(_ASSERTION_QUERIES)})",
        "demand_features_encoded": "typed_demand",
        "train": f"{_SPLIT_EXTRACT_DEMAND} WHERE side = 'train'",
        "test": f"{_SPLIT_EXTRACT_DEMAND} WHERE side = 'test'",
        "predictions": f"{_SPLIT_EXTRACT_DEMAND} WHERE side = 'test' AND sales_quantity NOTNULL",
    }.items()
)


def _replay_outcomes_sql(
    table: str, schema: StructType, date_col: str | None, units_col: str
) -> str:
    default_casts = cast_sql_by_column(schema)
    replay_casts = cast_sql_by_column(schema)
    if date_col:
        replay_casts[date_col] = f"""ifnull({default_casts[date_col]}, if(
            regexp_full_match(trim({date_col}, ' '), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}'),
            try_strptime(trim({date_col}, ' '), '%d/%m/%Y')::DATE, NULL))"""

    def is_parseable_sql(casts: dict[str, str], missing_tokens: tuple[str, ...]) -> str:
        return " AND ".join(
            f"(ifnull({name}, '') IN {missing_tokens} OR {cast_expr} NOTNULL)"
            for name, cast_expr in casts.items()
        )

    return f"""
    SELECT '{table}' AS table_name,
        CASE
            WHEN {is_parseable_sql(default_casts, MISSING_TOKENS)} THEN 'loaded'
            WHEN {is_parseable_sql(replay_casts, (*MISSING_TOKENS, "pending", "tbd", "ask"))} THEN 'recovered'
            ELSE 'quarantined'
        END AS outcome,
        strftime({replay_casts.get(date_col, "NULL::DATE")}, '%Y-%m') AS date_month,
        count(*) AS row_count, sum({replay_casts[units_col]})::BIGINT AS units
    FROM {table}_raw GROUP BY 1, 2, 3"""


REPLAY_OUTCOMES = union_all_sql(
    [
        _replay_outcomes_sql("demand", DEMAND, "sales_date", "sales_quantity"),
        _replay_outcomes_sql("inventory", INVENTORY, "expiry_date", "stock_levels"),
        _replay_outcomes_sql("pricing", PRICING, None, "sales_volume"),
    ]
)
