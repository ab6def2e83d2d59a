"""Shared SQL fragments for the DuckDB reference queries.

Each package's ``duckdb_sql`` module implements its queries in plain single-node SQL, and the tests
compare the results with Spark's. The reference queries share no code with the Spark jobs: they use
128-bit integers for money, fill in every missing day, and evaluate recurrences iteratively.
"""

from collections.abc import Iterable

HAS_PAIR = "product_id IS NOT NULL AND store_id IS NOT NULL"
IN_HISTORY = "sales_date BETWEEN DATE '2023-01-02' AND DATE '2025-01-26'"
HISTORY_SALES = (
    f"(FROM demand WHERE {HAS_PAIR} AND sales_quantity IS NOT NULL AND {IN_HISTORY})"
)
LABEL_COLUMNS = (
    "seasonality_factors",
    "external_factors",
    "demand_trend",
    "customer_segments",
)
MONTH = "strftime(sales_date, '%Y-%m')"
FACTORS_FILLED = """* REPLACE (
    ifnull(seasonality_factors, 'Unknown') AS seasonality_factors,
    ifnull(external_factors, 'Unknown') AS external_factors)"""


def to_micros_sql(value: str) -> str:
    """Convert a number to integer micros (millionths)."""
    return f"round(({value})::DOUBLE * 1e6)::HUGEINT"


def rounded_divide_sql(numerator: str, denominator: str, places: int) -> str:
    """Divide two integers, rounding half away from zero; null when the denominator is 0."""
    magnitude = f"(2 * {10**places} * abs({numerator}) + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return f"((sign({numerator}) * sign({denominator}) * ({magnitude}))::DOUBLE / {10**places})"


def rounded_mean_sql(value: str, places: int) -> str:
    """Build an aggregate for the exact mean, rounded once."""
    return rounded_divide_sql(
        f"sum({to_micros_sql(value)})", f"(count({value}) * 1000000::HUGEINT)", places
    )


def union_all_sql(statements: Iterable[str]) -> str:
    """Combine statements with ``UNION ALL BY NAME``."""
    return " UNION ALL BY NAME ".join(f"({statement})" for statement in statements)


REVENUE_MICROS = f"sum(sales_quantity * {to_micros_sql('price')})"
ROUNDED_REVENUE_SQL = rounded_divide_sql(REVENUE_MICROS, "1000000", 2)
