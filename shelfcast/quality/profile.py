"""Column profiling for any table. Each profile takes one scan, regardless of the column count."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from shelfcast.functions.formulas import (
    derive,
    quoted,
    explode_records,
    text_literal,
    union_all,
)
from shelfcast.operators.ranking import rank_globally
from shelfcast.schemas import PAIR_KEY

PERCENTILES = (1, 25, 50, 75, 99)

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 4_000


def run_check_per_table(
    tables: Mapping[str, DataFrame], check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``check`` on each table and union the results, with ``table_name`` as the first column."""
    return union_all(
        check(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def _column_stats_exprs(field: StructField, position: int) -> dict[str, str]:
    column = quoted(field.name)
    is_numeric = isinstance(field.dataType, NumericType)
    is_date = isinstance(field.dataType, DateType | TimestampType | TimestampNTZType)
    return {
        "column_name": text_literal(field.name),
        "column_position": str(position),
        "data_type": text_literal(field.dataType.simpleString()),
        "row_count": "count(*)",
        "null_count": f"count(*) - count({column})",
        "negative_count": f"count_if({column} < 0)" if is_numeric else "bigint(NULL)",
        "min_date": f"date(min({column}))" if is_date else "date(NULL)",
        "max_date": f"date(max({column}))" if is_date else "date(NULL)",
    }


def column_profile(table: DataFrame) -> DataFrame:
    """Return one row per column with its data type, null count, negative count and date range."""
    fields = enumerate(table.schema, start=1)
    return table.agg(
        explode_records(
            _column_stats_exprs(field, position) for position, field in fields
        )
    )


def top_null_columns(table: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` columns by null count, excluding columns with no nulls."""
    with_nulls = column_profile(table).filter("null_count > 0")
    null_shares = derive(with_nulls, null_share="null_count / row_count")
    ranked = rank_globally(
        null_shares, "null_rank", F.desc("null_count"), "column_name"
    )
    return ranked.filter(f"null_rank <= {limit}").select(
        "column_name", "null_count", "null_share", "null_rank"
    )


def measure_percentiles(
    table: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute the exact min and max and approximate percentiles of every numeric non-ID column.

    Each estimate is a value that occurs in the column. Empty or all-null columns produce no rows.
    """
    fractions = (
        f"array({', '.join(f'{percentile / 100}d' for percentile in percentiles)})"
    )

    def build_summary_exprs(name: str) -> dict[str, str]:
        value = f"double({quoted(name)})"
        return {
            "column_name": text_literal(name),
            "value_count": f"count({value})",
            "min_value": f"min({value})",
            "max_value": f"max({value})",
            "estimates": f"approx_percentile({value}, {fractions}, {PERCENTILE_ACCURACY})",
        }

    measure_cols = [
        field.name
        for field in table.schema
        if isinstance(field.dataType, NumericType) and field.name not in PAIR_KEY
    ]
    estimates = explode_records(
        {"pct": str(percentile), "approx_value": f"estimates[{index}]"}
        for index, percentile in enumerate(percentiles)
    )
    return (
        table.agg(explode_records(map(build_summary_exprs, measure_cols)))
        .filter("value_count > 0")
        .select("*", estimates)
        .select(
            "column_name",
            "pct",
            "value_count",
            "min_value",
            "max_value",
            "approx_value",
        )
    )
