"""Demand drivers: promotions, categorical factors, own prices and competitor prices.

Comparisons are made within each product-store pair, so that store traffic and product
popularity do not confound the estimated effects.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import exact
from shelfcast.functions.formulas import derive, all_not_null, aliased_exprs
from shelfcast.marts.cleaning import fill_unknown_factors
from shelfcast.operators.portions import Portions
from shelfcast.operators.skew import lookup_join
from shelfcast.schemas import LABEL_COLUMNS, PAIR_KEY
from shelfcast.sources.scratch import materialize


def compute_promo_uplift(demand: DataFrame) -> DataFrame:
    """Compute each product's ratio of promotional units sold to its non-promotional baseline.

    Only stores with both promotional and regular rows for the product are included.
    """
    pair_stats = (
        demand.filter(all_not_null(*PAIR_KEY, "sales_quantity"))
        .groupBy(*PAIR_KEY)
        .agg(
            *aliased_exprs(
                promo_rows="count_if(promotions)",
                regular_rows="count_if(promotions IS NOT TRUE)",
                promo_units="sum(if(promotions, sales_quantity, 0))",
                regular_units="sum(if(promotions, 0, sales_quantity))",
            )
        )
        .filter("promo_rows > 0 AND regular_rows > 0")
    )
    product_stats = pair_stats.groupBy("product_id").agg(
        *aliased_exprs(
            store_count="count(*)",
            promo_rows="sum(promo_rows)",
            regular_rows="sum(regular_rows)",
            promo_units="sum(promo_units)",
            baseline_units=exact.sum_with_zero_tolerance(
                "promo_rows * (regular_units / regular_rows)"
            ),
        )
    )
    return derive(
        product_stats,
        uplift_ratio=exact.ratio_if_positive("promo_units", "baseline_units"),
    )


def factor_effects(demand: DataFrame) -> DataFrame:
    """Compute a demand index per factor label: actual units over units expected from pair means."""
    sales = fill_unknown_factors(
        demand.filter(all_not_null(*PAIR_KEY, "sales_quantity"))
    )
    pair_label_aggs = aliased_exprs(row_count="count(*)", units="sum(sales_quantity)")
    portions = Portions.of(demand)
    pair_labels = materialize(
        portions.aggregate(sales, [*PAIR_KEY, *LABEL_COLUMNS], *pair_label_aggs),
        "pair-labels",
    )
    pair_means = portions.aggregate(
        pair_labels, PAIR_KEY, *aliased_exprs(usual="sum(units) / sum(row_count)")
    )
    combination_aggs = aliased_exprs(
        row_count="sum(row_count)",
        units="sum(units)",
        expected="sum(row_count * usual)",
    )
    with_means = lookup_join(pair_labels, pair_means, PAIR_KEY, "inner", portions.count)
    combinations = with_means.groupBy(*LABEL_COLUMNS).agg(*combination_aggs)
    label_aggs = aliased_exprs(
        row_count="sum(row_count)",
        units="sum(units)",
        expected_units=exact.sum_with_zero_tolerance("expected"),
    )
    label_stats = (
        combinations.unpivot(
            ["row_count", "units", "expected"], LABEL_COLUMNS, "factor", "label"
        )
        .groupBy("factor", "label")
        .agg(*label_aggs)
    )
    return derive(
        label_stats, demand_index=exact.ratio_if_positive("units", "expected_units")
    )


def compute_competitor_price_position(
    features: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Aggregate store sales by price band: ``below``, ``level`` with or ``above`` the competitor."""
    band_expr = f"""CASE
        WHEN price_vs_competitor_pct IS NULL THEN 'unknown'
        WHEN price_vs_competitor_pct < -{tolerance}d THEN 'below'
        WHEN price_vs_competitor_pct > {tolerance}d THEN 'above'
        ELSE 'level'
    END"""
    band_stats = features.groupBy("store_id", *aliased_exprs(price_band=band_expr)).agg(
        *aliased_exprs(
            row_count="count(*)",
            product_count="count(DISTINCT product_id)",
            promo_rows="sum(promo_flag)",
            units="sum(sales_quantity)",
            revenue=exact.total("revenue"),
        )
    )
    store_row_count = F.sum("row_count").over(Window.partitionBy("store_id"))
    return band_stats.withColumn("row_share", F.col("row_count") / store_row_count)


def fit_price_elasticity(
    demand: DataFrame, pricing: DataFrame, min_rows: int = 20
) -> DataFrame:
    """Estimate each product's price elasticity from sales and join the index listed in pricing.

    The estimate is the negated slope of log quantity on log price, with store fixed effects. It
    needs only each pair's variance and covariance, which are pre-aggregated before the shuffle.
    """
    pair_stats = (
        demand.filter(all_not_null(*PAIR_KEY))
        .filter("price > 0 AND sales_quantity > 0")
        .groupBy(*PAIR_KEY)
        .agg(
            *aliased_exprs(
                row_count="count(*)",
                price_varies="min(price) < max(price)",
                variance="var_pop(ln(price))",
                covariance="covar_pop(ln(price), ln(sales_quantity))",
            )
        )
        .filter("price_varies")
    )
    slope_expr = "try_divide(sum(row_count * covariance), sum(row_count * variance))"
    fit_aggs = aliased_exprs(
        row_count="sum(row_count)",
        store_count="count(*)",
        fitted_elasticity=f"round(-{slope_expr}, 6)",
    )
    fitted_df = (
        pair_stats.groupBy("product_id")
        .agg(*fit_aggs)
        .filter(f"row_count >= {min_rows}")
    )
    listed_df = pricing.groupBy("product_id").agg(
        *aliased_exprs(listed_elasticity=exact.mean("elasticity_index"))
    )
    return fitted_df.join(listed_df, "product_id", "left")
