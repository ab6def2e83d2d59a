"""Store assortment analysis: distinct product counts and best sellers."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import periods
from shelfcast.functions.formulas import all_not_null, aliased_exprs
from shelfcast.operators.ranking import top_n_per_key
from shelfcast.sales.revenue import grain_label
from shelfcast.schemas import PAIR_KEY
from shelfcast.sources.scratch import materialize

# 2^13 registers: a standard error of about 1.1%, in at most 8 KB per sketch.
SKETCH_PRECISION = 13


def assortment_sketches(demand: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of the products sold per store and month.

    Unlike distinct counts, sketches are mergeable, so rollups don't need to rescan demand.
    """
    agg_exprs = aliased_exprs(
        sales_month=periods.sales_month("min(sales_date)"),
        row_count="count(*)",
        products=f"hll_sketch_agg(product_id, {SKETCH_PRECISION})",
    )
    month = aliased_exprs(month=periods.month_start("sales_date"))
    valid_df = demand.filter(all_not_null(*PAIR_KEY, "sales_date"))
    return valid_df.groupBy("store_id", *month).agg(*agg_exprs).drop("month")


def estimate_assortment_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct product counts per store and month, per store, per month and in total."""
    dimension_labels = {"store_id": "store", "sales_month": "month"}
    agg_exprs = aliased_exprs(
        grain=grain_label(**dimension_labels),
        row_count="sum(row_count)",
        approx_products="hll_sketch_estimate(hll_union_agg(products))",
    )
    cube = sketches.cube(*dimension_labels).agg(*agg_exprs)
    return cube.select("grain", *dimension_labels, "row_count", "approx_products")


def best_sellers(demand: DataFrame, min_percent: float = 2) -> DataFrame:
    """Return the products with at least ``min_percent`` of their store's units, excluding returns.

    At most ``100 / min_percent`` products can qualify, so a task retains only that many candidates
    per store, regardless of assortment size. Unit counts are exact.
    """
    sales = demand.filter(all_not_null(*PAIR_KEY)).filter("sales_quantity > 0")
    pair_totals = materialize(
        sales.groupBy(*PAIR_KEY).agg(*aliased_exprs(units="sum(sales_quantity)")),
        "units",
    )
    max_candidates = math.ceil(100 / min_percent)
    candidates = top_n_per_key(
        pair_totals, ["store_id"], [F.desc("units")], max_candidates, "units_rank"
    )
    store_totals = pair_totals.groupBy("store_id").agg(
        *aliased_exprs(store_units="sum(units)")
    )
    return (
        candidates.join(store_totals, "store_id")
        .filter(f"100d * units >= {min_percent}d * store_units")
        .select("store_id", "product_id", "units", "store_units")
    )
