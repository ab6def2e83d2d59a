"""The feature mart: demand rows enriched with price and promotion features for modeling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions import exact
from shelfcast.functions.formulas import aliased_exprs
from shelfcast.marts.cleaning import CLEAN_DEMAND, clean_demand
from shelfcast.schemas import (
    DOUBLE,
    INT,
    PAIR_KEY,
    PAIR_KEY_SCHEMA,
    build_schema,
    without,
)

_PASSTHROUGH_SCHEMA = build_schema(PAIR_KEY_SCHEMA, without(CLEAN_DEMAND, *PAIR_KEY))
DEMAND_FEATURES = build_schema(
    _PASSTHROUGH_SCHEMA,
    price_vs_competitor_pct=DOUBLE,
    discount_pct=DOUBLE,
    promo_flag=INT,
    revenue=DOUBLE,
    promo_x_elasticity=DOUBLE,
)


def derive_features(cleaned_demand: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Derive one feature row per cleaned demand row, with the ``keep`` columns first.

    Despite their names, both ``_pct`` columns are fractions. ``discount_pct`` compares the price
    paid with the mean list price, so it is negative for a discount.
    """
    competitor_col = "competitor_prices"
    feature_exprs = aliased_exprs(
        price_vs_competitor_pct=exact.rounded_relative_diff(
            "price", competitor_col, base=competitor_col, places=4
        ),
        discount_pct=exact.rounded_relative_diff(
            "price", "price_opt", base="price", places=4
        ),
        promo_flag="if(promotions, 1, 0)",
        revenue=exact.round_to_cents(
            exact.REVENUE_CENTS, exact.REVENUE_REMAINDER_MICROS
        ),
        promo_x_elasticity="if(promotions, coalesce(elasticity_index, 0d), 0d)",
    )
    return cleaned_demand.select(*keep, *_PASSTHROUGH_SCHEMA.names, *feature_exprs)


def demand_features(
    demand: DataFrame,
    pricing: DataFrame,
    keep: Sequence[str] = (),
    hashed: bool = False,
) -> DataFrame:
    """Clean raw demand and derive its features.

    Joining a large pricing table sorts the rows by pair, which improves compression on write. For
    rows passed directly to a model, set ``hashed`` to get the same result without the sort.
    """
    return derive_features(clean_demand(demand, pricing, hashed), keep)
