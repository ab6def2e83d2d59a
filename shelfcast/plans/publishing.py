"""Jobs that publish and validate the marts."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfcast.functions import exact
from shelfcast.functions.formulas import aliased_exprs, union_all
from shelfcast.marts.features import derive_features
from shelfcast.marts.overview import product_store_overview
from shelfcast.marts.periodic import monthly_sales, weekly_sales
from shelfcast.marts.staging import Staging
from shelfcast.quality.assertions import (
    AcceptedValues,
    Assertion,
    NotNull,
    Unique,
    check_tables,
)
from shelfcast.schemas import PAIR_KEY
from shelfcast.sources.warehouse import Warehouse

_KEY_ASSERTIONS = [NotNull("product_id"), NotNull("store_id")]

MART_ASSERTIONS: dict[str, list[Assertion]] = {
    "weekly_sales": [*_KEY_ASSERTIONS, NotNull("total_units")],
    "monthly_sales": [*_KEY_ASSERTIONS, NotNull("total_units")],
    "product_store_overview": [
        *_KEY_ASSERTIONS,
        NotNull("total_units_sold"),
        Unique(tuple(PAIR_KEY)),
    ],
    "demand_features": [
        *_KEY_ASSERTIONS,
        NotNull("sales_date"),
        NotNull("sales_quantity"),
        NotNull("revenue"),
        NotNull("promo_flag"),
        AcceptedValues("promo_flag", (0, 1)),
    ],
}

MARTS = tuple(MART_ASSERTIONS)

# Each mart's columns for units, revenue and promotion row count.
_MEASURES = {
    "weekly_sales": ("total_units", "total_revenue", "promo_days"),
    "monthly_sales": ("total_units", "total_revenue", "promo_days"),
    "product_store_overview": ("total_units_sold", "total_revenue", "promo_days"),
    "demand_features": ("sales_quantity", "revenue", "promo_flag"),
}

log = logging.getLogger(__name__)


class MartCheckResult(NamedTuple):
    """One result row per assertion, and whether all assertions passed."""

    verdicts: DataFrame
    passed: bool


def rebuild_marts(
    staging: Staging, warehouse: Warehouse, sales: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Publish the staging views, overwrite the four marts, and return the stored tables.

    Only the feature mart depends on the cleaning step. When staged demand is a view that joins
    pricing on every read, pass the source demand as ``sales`` so the other three marts skip that join.
    """
    staging.publish()
    sales = staging.demand if sales is None else sales
    overview_df = product_store_overview(sales, staging.inventory, staging.pricing)
    return warehouse.replace_all(
        {
            "weekly_sales": weekly_sales(sales),
            "monthly_sales": monthly_sales(sales),
            "product_store_overview": overview_df,
            "demand_features": derive_features(staging.demand),
        }
    )


def _compute_mart_totals(name: str, mart_df: DataFrame) -> DataFrame:
    units_col, revenue_col, promo_col = _MEASURES[name]
    return mart_df.agg(
        *aliased_exprs(
            mart=f"'{name}'",
            row_count="count(*)",
            pair_count=f"count(DISTINCT struct({', '.join(PAIR_KEY)}))",
            units=f"sum({units_col})",
            revenue=exact.total(revenue_col),
            promo_rows=f"sum({promo_col})",
        )
    )


def reconcile_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return totals per mart. Pairs, units and promo rows must match; revenue differs by rounding."""
    return union_all(
        _compute_mart_totals(name, mart_df) for name, mart_df in marts.items()
    )


def check_marts(
    marts: Mapping[str, DataFrame],
    warehouse: Warehouse,
    assertions: Mapping[str, Sequence[Assertion]] = MART_ASSERTIONS,
) -> MartCheckResult:
    """Run all assertions without stopping on failure, and overwrite the ``mart_tests`` table."""
    results_df = check_tables(marts, assertions).withColumnRenamed("table_name", "mart")
    stored_df = warehouse.replace("mart_tests", results_df)
    failed_results = stored_df.filter("NOT passed").collect()
    for result in failed_results:
        log.warning(
            "%(mart)s: %(test_name)s on %(column_name)s has %(failures)d failures",
            result.asDict(),
        )
    return MartCheckResult(stored_df, passed=not failed_results)
