"""Pricing coverage of demand, and history depth per product-store pair.

Demand is aggregated to pairs before any join, so best-selling products don't cause skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.formulas import all_not_null, aliased_exprs
from shelfcast.schemas import PAIR_KEY


def _flag_matched_keys(
    df: DataFrame, lookup_df: DataFrame, join_key: list[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``: true where the row's join key exists in ``lookup_df``, null otherwise."""
    return df.join(
        lookup_df.select(*join_key).distinct().withColumn(flag_col, F.lit(True)),
        join_key,
        "left",
    )


def join_coverage(demand: DataFrame, pricing: DataFrame) -> DataFrame:
    """Return a one-row summary of the null factors and unpriced demand that cleaning must handle.

    A row has no pricing when its pair has no price. A product has none when no store lists it.
    """
    pair_counts = demand.groupBy(*PAIR_KEY).agg(
        *aliased_exprs(
            demand_rows="count(*)",
            filled_seasonality="count_if(seasonality_factors IS NULL)",
            filled_external="count_if(external_factors IS NULL)",
        )
    )
    count_exprs = {
        "demand_rows": "sum(demand_rows)",
        "filled_seasonality": "sum(filled_seasonality)",
        "filled_external": "sum(filled_external)",
        "rows_without_pricing": "sum(if(is_priced, 0, demand_rows))",
    }
    product_counts = (
        _flag_matched_keys(
            pair_counts, pricing.filter("price IS NOT NULL"), PAIR_KEY, "is_priced"
        )
        .groupBy("product_id")
        .agg(*aliased_exprs(**count_exprs))
    )
    store_listings = pricing.filter("store_id IS NOT NULL")
    return _flag_matched_keys(
        product_counts, store_listings, ["product_id"], "is_listed"
    ).agg(
        *aliased_exprs(
            **{name: f"coalesce(sum({name}), 0)" for name in count_exprs},
            demand_products="count(product_id)",
            products_without_pricing="count_if(product_id IS NOT NULL AND is_listed IS NULL)",
        )
    )


def count_missing_products(demand: DataFrame, pricing: DataFrame) -> DataFrame:
    """Return one row with the number of products ``sold`` and how many are ``missing`` from pricing."""
    sold_products = demand.select("product_id").dropna().distinct()
    return _flag_matched_keys(sold_products, pricing, ["product_id"], "is_listed").agg(
        *aliased_exprs(sold="count(*)", missing="count_if(is_listed IS NULL)")
    )


def find_missing_products(demand: DataFrame, pricing: DataFrame) -> DataFrame:
    """Return the sold products that have no pricing row, with their sales totals."""
    pair_totals = (
        demand.filter("product_id IS NOT NULL")
        .groupBy(*PAIR_KEY)
        .agg(
            *aliased_exprs(
                row_count="count(*)",
                units="sum(sales_quantity)",
                last_date="max(sales_date)",
            )
        )
    )
    product_totals = pair_totals.groupBy("product_id").agg(
        *aliased_exprs(
            demand_rows="sum(row_count)",
            store_count="count(store_id)",
            units="sum(units)",
            last_date="max(last_date)",
        )
    )
    return product_totals.join(
        pricing.select("product_id").distinct(), "product_id", "left_anti"
    )


def profile_history_depth(demand: DataFrame) -> DataFrame:
    """Count pairs by number of observed days, to assess whether time-series models are viable.

    ``share_at_least`` is the fraction of pairs with that many days or more. The final unpartitioned
    windows hold one row per distinct day count, so their size is bounded by the date range.
    """
    depth_histogram = (
        demand.filter(all_not_null(*PAIR_KEY))
        .groupBy(*PAIR_KEY)
        .agg(
            *aliased_exprs(
                observed_days="count(DISTINCT sales_date)", row_count="count(*)"
            )
        )
        .groupBy("observed_days")
        .agg(*aliased_exprs(pair_count="count(*)", row_count="sum(row_count)"))
    )
    cumulative_pairs = F.sum("pair_count").over(Window.orderBy(F.desc("observed_days")))
    total_pairs = F.sum("pair_count").over(Window.partitionBy())
    return depth_histogram.withColumn("share_at_least", cumulative_pairs / total_pairs)
