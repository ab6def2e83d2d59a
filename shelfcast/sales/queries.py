"""Sales analysis queries over the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.marts.features import demand_features
from shelfcast.sales import anomalies, assortment, effects
from shelfcast.sources.warehouse import Warehouse, read_source, read_sources


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products per store, month and chain from stored store-month sketches."""
    sketches = assortment.assortment_sketches(read_source(spark, data_dir, "demand"))
    stored_sketches = Warehouse.for_query(spark).replace(
        "assortment_sketches", sketches
    )
    return assortment.estimate_assortment_sizes(stored_sketches)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that account for at least 2% of their store's unit sales."""
    best_sellers = assortment.best_sellers(read_source(spark, data_dir, "demand"))
    return best_sellers.withColumnRenamed("units", "approx_units")


def promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's promotional uplift over regular sales at the same stores."""
    return effects.compute_promo_uplift(read_source(spark, data_dir, "demand"))


def factor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure demand by season, event, trend and segment relative to each pair's mean."""
    return effects.factor_effects(read_source(spark, data_dir, "demand"))


def competitor_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each store's sales by price band: below, level with or above competitors."""
    features = demand_features(*read_sources(spark, data_dir, "demand", "pricing"))
    return effects.compute_competitor_price_position(features)


def price_elasticity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price elasticity fitted from sales, along with the listed index."""
    return effects.fit_price_elasticity(
        *read_sources(spark, data_dir, "demand", "pricing")
    )


def demand_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales whose quantity is an outlier for their product-store pair."""
    return anomalies.demand_outliers(read_source(spark, data_dir, "demand"))


def sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's sales streaks, longest gap between sales and recorded stockouts."""
    return anomalies.sales_gaps(*read_sources(spark, data_dir, "demand", "inventory"))
