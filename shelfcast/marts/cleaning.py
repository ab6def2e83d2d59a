"""Demand cleaning: impute missing factors and join mean pricing per product-store pair."""

from pyspark.sql import DataFrame

from shelfcast.functions import exact
from shelfcast.functions.formulas import all_not_null, aliased_exprs, quoted
from shelfcast.operators.skew import HotKeys
from shelfcast.schemas import (
    BOOLEAN,
    DEMAND,
    DOUBLE,
    FACTOR_COLUMNS,
    PAIR_KEY,
    build_schema,
)

UNKNOWN = "Unknown"

ATTACHED_PRICING = build_schema(
    price_opt=DOUBLE,
    competitor_prices=DOUBLE,
    elasticity_index=DOUBLE,
    has_pricing_data=BOOLEAN,
)
CLEAN_DEMAND = build_schema(DEMAND, ATTACHED_PRICING)


def fill_unknown_factors(demand: DataFrame) -> DataFrame:
    """Replace null seasonality and external factors with ``Unknown``.

    Nulls are too frequent to drop the rows. Unlike imputing the mode, a separate category lets
    a model learn from the fact that a value is missing.
    """
    return demand.fillna(UNKNOWN, FACTOR_COLUMNS)


def aggregate_pricing_by_pair(pricing: DataFrame) -> DataFrame:
    """Return the mean list price (``price_opt``), competitor price and elasticity per pair."""
    mean_exprs = aliased_exprs(
        price_opt=exact.mean("price"),
        competitor_prices=exact.mean("competitor_prices"),
        elasticity_index=exact.mean("elasticity_index"),
    )
    return pricing.filter(all_not_null(*PAIR_KEY)).groupBy(*PAIR_KEY).agg(*mean_exprs)


def attach_pricing(
    demand: DataFrame,
    pair_pricing: DataFrame,
    hashed: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join the output of ``aggregate_pricing_by_pair`` to demand, preserving the row count.

    ``has_pricing_data`` requires a non-null price, not just a matching pricing record. If ``hot``
    is not provided, hot keys are detected from ``demand``.
    """
    if hot is None:
        hot = HotKeys.for_join(demand, pair_pricing, PAIR_KEY, hashed)
    return hot.join(demand, pair_pricing, "left", hashed=hashed).select(
        *map(quoted, demand.columns),
        "price_opt",
        "competitor_prices",
        "elasticity_index",
        *aliased_exprs(has_pricing_data="price_opt IS NOT NULL"),
    )


def clean_demand(
    demand: DataFrame, pricing: DataFrame, hashed: bool = False
) -> DataFrame:
    """Impute missing factors and add the pair's mean pricing to every demand row."""
    return attach_pricing(
        fill_unknown_factors(demand), aggregate_pricing_by_pair(pricing), hashed
    )
