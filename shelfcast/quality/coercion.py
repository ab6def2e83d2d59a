"""Detect non-missing values that lenient casting silently converts to null."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfcast.functions.formulas import (
    aliased_exprs,
    quoted,
    explode_records,
    text_literal,
)
from shelfcast.functions.parsing import (
    DEFAULT_PARSE_OPTIONS,
    ParseOptions,
    is_missing,
    parse_as,
)
from shelfcast.schemas import STRING


def _non_string_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if field.dataType != STRING]


def _is_lost(schema: StructType, options: ParseOptions) -> dict[str, str]:
    return {
        field.name: f"({parse_as(quoted(field.name), field.dataType, options)} IS NULL"
        f" AND NOT {is_missing(quoted(field.name), options)})"
        for field in _non_string_fields(schema)
    }


def cast_failure_condition(
    schema: StructType, options: ParseOptions = DEFAULT_PARSE_OPTIONS
) -> str:
    """Build a SQL predicate matching raw rows with a value that can't be cast to its column's type."""
    return f"({' OR '.join(_is_lost(schema, options).values())})"


def find_rows_with_cast_failures(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the raw rows with cast failures, listing the affected columns in ``lost_columns``."""
    conditions = _is_lost(schema, DEFAULT_PARSE_OPTIONS)
    name_exprs = ", ".join(
        f"if({failed}, {text_literal(name)}, NULL)"
        for name, failed in conditions.items()
    )
    failed_df = raw_df.filter(cast_failure_condition(schema))
    return failed_df.withColumn(
        "lost_columns", F.expr(f"array_compact(array({name_exprs}))")
    )


def summarize_cast_failures(
    raw_df: DataFrame, failed_df: DataFrame, schema: StructType
) -> DataFrame:
    """Return failed and missing counts and the most frequent invalid value per column with failures.

    ``failed_df`` is the result of ``find_rows_with_cast_failures``. Pass a materialized copy to
    avoid casting the extract a second time.
    """
    columns = [field.name for field in _non_string_fields(schema)]
    raw_values = explode_records(
        {"column_name": text_literal(name), "text": quoted(name)} for name in columns
    )
    failure_stats = (
        failed_df.select("lost_columns", raw_values)
        .filter("array_contains(lost_columns, column_name)")
        .groupBy("column_name", "text")
        .agg(*aliased_exprs(uses="count(*)"))
        .groupBy("column_name")
        .agg(
            *aliased_exprs(
                lost_cells="sum(uses)",
                distinct_texts="count(*)",
                top_text="min(struct(-uses, text)).text",
                top_count="max(uses)",
            )
        )
    )
    missing_counts = explode_records(
        {
            "column_name": text_literal(name),
            "missing_cells": f"count_if{is_missing(quoted(name))}",
        }
        for name in columns
    )
    return failure_stats.join(raw_df.agg(missing_counts), "column_name").select(
        "column_name",
        "lost_cells",
        "missing_cells",
        "distinct_texts",
        "top_text",
        "top_count",
    )
