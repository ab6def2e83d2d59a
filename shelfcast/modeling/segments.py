"""Clustering of product-store pairs into segments that can share a stocking policy."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.formulas import derive, aliased_exprs
from shelfcast.marts.overview import summarize_demand, summarize_inventory
from shelfcast.schemas import PAIR_KEY
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import materialize

_FEATURE_EXPRS = {
    "log_units": "ln(total_units_sold)",
    "log_price": "ln(avg_demand_price)",
    "promo_share": "promo_days / total_demand_rows",
    "lead_days": "avg_supplier_lead_time_days",
}


def cluster_pairs(
    demand_df: DataFrame, inventory_df: DataFrame, max_clusters: int = 6, seed: int = 42
) -> DataFrame:
    """Cluster pairs by volume, price, promotion share and lead time using k-means.

    Features are standardized first, so none dominates because of its scale. Only pairs with
    positive units, a positive price and a non-null lead time are included.
    """
    pairs_df = materialize(
        summarize_demand(demand_df)
        .filter("total_units_sold > 0 AND avg_demand_price > 0")
        .join(summarize_inventory(inventory_df), PAIR_KEY)
        .select(*PAIR_KEY, *aliased_exprs(**_FEATURE_EXPRS))
        .filter("lead_days IS NOT NULL"),
        "pair-measures",
    )
    feature_stats, num_clusters = run_concurrently(
        demand_df.sparkSession,
        pairs_df.selectExpr(
            *(f"(avg({name}), stddev_pop({name}))" for name in _FEATURE_EXPRS)
        ).first,
        # MLlib fails if k exceeds the number of distinct points.
        pairs_df.select(*_FEATURE_EXPRS).distinct().limit(max_clusters).count,
    )
    if num_clusters < 2:
        return derive(pairs_df, segment="0")
    z_scores = [
        F.expr(f"({name} - {mean!r}d) / {stddev!r}d" if stddev else "0d")
        for name, (mean, stddev) in zip(_FEATURE_EXPRS, feature_stats)
    ]
    features_df = pairs_df.withColumn("features", array_to_vector(F.array(*z_scores)))
    k_means = KMeans(
        predictionCol="segment",
        k=num_clusters,
        initSteps=4,
        maxIter=100,
        tol=0.02,
        seed=seed,
    )
    return k_means.fit(features_df).transform(features_df).drop("features")
