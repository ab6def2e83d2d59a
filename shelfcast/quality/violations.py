"""Find demand rows and labels that fail validation, with the details needed to fix them."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfcast.functions.formulas import (
    derive,
    aliased_exprs,
    explode_records,
    text_literal,
)

ACCEPTED_LABELS = {
    "seasonality_factors": (
        "Off Season",
        "Holiday",
        "Festival",
        "Back to School",
        "Unknown",
    ),
    "external_factors": ("Weather", "Local Event", "Economy", "Roadworks", "Unknown"),
    "demand_trend": ("Decreasing", "Stable", "Increasing"),
    "customer_segments": ("Budget", "Regular", "Premium"),
}

# Maps each non-nullable feature column to the condition on a demand row that would make it null.
_FEATURE_NULL_CONDITIONS = {
    "product_id": "product_id IS NULL",
    "store_id": "store_id IS NULL",
    "sales_date": "sales_date IS NULL",
    "sales_quantity": "sales_quantity IS NULL",
    "revenue": "sales_quantity IS NULL OR price IS NULL",
}

# SQL predicate matching demand rows with a null ID, date, quantity or price.
IS_INCOMPLETE = f"({' OR '.join(_FEATURE_NULL_CONDITIONS.values())})"


class DemandValidationResult(NamedTuple):
    """Demand split into valid and invalid rows. Together they contain every input row."""

    passing: DataFrame
    violating: DataFrame


def validate_demand(demand: DataFrame) -> DemandValidationResult:
    """Split demand into rows that would pass and fail the feature mart's not-null assertions.

    Violating rows include ``failed_columns``, a comma-separated list of the columns that fail.
    """
    name_exprs = ", ".join(
        f"if({is_null}, '{name}', NULL)"
        for name, is_null in _FEATURE_NULL_CONDITIONS.items()
    )
    return DemandValidationResult(
        passing=demand.filter(f"NOT {IS_INCOMPLETE}"),
        violating=derive(
            demand.filter(IS_INCOMPLETE), failed_columns=f"concat_ws(',', {name_exprs})"
        ),
    )


def find_label_violations(
    demand: DataFrame, accepted_labels: Mapping[str, Sequence[str]] = ACCEPTED_LABELS
) -> DataFrame:
    """Return each non-null label outside its column's accepted values, with row count and date range."""
    invalid_conditions = {
        column: f"{column} NOT IN ({', '.join(map(text_literal, labels))})"
        for column, labels in accepted_labels.items()
    }
    invalid_labels = explode_records(
        {
            "column_name": text_literal(column),
            "label": f"if({condition}, {column}, NULL)",
        }
        for column, condition in invalid_conditions.items()
    )
    agg_exprs = aliased_exprs(
        row_count="count(*)", first_date="min(sales_date)", last_date="max(sales_date)"
    )
    return (
        demand.filter(" OR ".join(invalid_conditions.values()))
        .select("sales_date", invalid_labels)
        .filter("label IS NOT NULL")
        .groupBy("column_name", "label")
        .agg(*agg_exprs)
    )
