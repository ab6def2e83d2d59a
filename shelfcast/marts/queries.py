"""Mart queries over the source tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.marts import cleaning, features, overview, periodic, point_in_time
from shelfcast.marts.staging import Staging
from shelfcast.sources.warehouse import read_source, read_sources


def impute_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand with null seasonality and external factors replaced by ``Unknown``."""
    return cleaning.fill_unknown_factors(read_source(spark, data_dir, "demand"))


def pricing_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded mean list price, competitor price and elasticity per priced pair."""
    return cleaning.aggregate_pricing_by_pair(read_source(spark, data_dir, "pricing"))


def stg_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staged demand for the marts, with factors imputed and mean pricing joined."""
    demand, inventory, pricing = read_sources(
        spark, data_dir, "demand", "inventory", "pricing"
    )
    return Staging.over(
        cleaning.clean_demand(demand, pricing), inventory, pricing
    ).demand


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly mart: units, mean price, revenue and promotion count per pair and week."""
    return periodic.weekly_sales(read_source(spark, data_dir, "demand"))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly mart: the weekly mart's measures per month, plus the dominant trend."""
    return periodic.monthly_sales(read_source(spark, data_dir, "demand"))


def demand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime units, mean price, revenue and promotion count per pair with sales."""
    return overview.summarize_demand(read_source(spark, data_dir, "demand"))


def inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean stock and supply metrics per pair, including pairs with no sales."""
    return overview.summarize_inventory(read_source(spark, data_dir, "inventory"))


def pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean prices, discount and elasticity per pair, including pairs with no sales."""
    return overview.summarize_pricing(read_source(spark, data_dir, "pricing"))


def product_store_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the overview mart: demand, inventory and pricing metrics per pair with sales."""
    tables = read_sources(spark, data_dir, "demand", "inventory", "pricing")
    return overview.product_store_overview(*tables)


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature mart: demand rows with pricing, relative price and promotion features."""
    return features.demand_features(*read_sources(spark, data_dir, "demand", "pricing"))


def demand_pricing_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each demand row to the pricing in effect on its sales date."""
    tables = read_sources(spark, data_dir, "demand", "pricing_feed")
    return point_in_time.demand_pricing_as_of(*tables)
