"""Batch job entry points. Each reads from a data directory and writes to its own warehouse."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.formulas import derive, quoted
from shelfcast.functions.parsing import ParseOptions
from shelfcast.marts.cleaning import clean_demand
from shelfcast.marts.features import DEMAND_FEATURES, demand_features
from shelfcast.marts.staging import Staging
from shelfcast.modeling.splitting import time_split
from shelfcast.operators.sizing import repartition_small_scan
from shelfcast.plans import loading, publishing, quarantine, retraining
from shelfcast.plans.refresh import Refresh
from shelfcast.schemas import PAIR_KEY
from shelfcast.sources.replay import restore_extracts
from shelfcast.sources.warehouse import Warehouse, read_sources

# Formats used by some stores: day-first dates and placeholders for values that are not yet known.
_STORE_PARSE_OPTIONS = ParseOptions(("d/M/yyyy",), ("pending", "tbd", "ask"))


def _build_marts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> dict[str, DataFrame]:
    demand_df, inventory_df, pricing_df = read_sources(
        spark, data_dir, *loading.SOURCE_TABLES
    )
    staging = Staging.over(
        clean_demand(repartition_small_scan(demand_df), pricing_df),
        inventory_df,
        pricing_df,
    )
    return publishing.rebuild_marts(staging, warehouse, sales=demand_df)


def _build_feature_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    demand_df, pricing_df = read_sources(spark, data_dir, "demand", "pricing")
    warehouse = Warehouse.for_query(spark)
    warehouse.replace(
        "demand_features",
        demand_features(repartition_small_scan(demand_df), pricing_df),
    )
    return warehouse


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three CSV extracts into typed tables and return a summary of each column."""
    tables = loading.ingest(
        restore_extracts(spark, data_dir), Warehouse.for_query(spark)
    )
    return loading.describe_tables(tables)


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three extracts, profile them before cleaning, and return one row per finding."""
    warehouse = Warehouse.for_query(spark)
    tables = loading.ingest(restore_extracts(spark, data_dir), warehouse)
    return loading.report_quality(tables, warehouse)


def clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extracts, then store and export demand with factors imputed and pricing joined."""
    warehouse = Warehouse.for_query(spark)
    tables = loading.ingest(restore_extracts(spark, data_dir), warehouse)
    return loading.clean(tables["demand"], tables["pricing"], warehouse)


def marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four marts and return their reconciliation totals."""
    return publishing.reconcile_marts(
        _build_marts(spark, data_dir, Warehouse.for_query(spark))
    )


def mart_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four marts and return the result of each declared assertion."""
    warehouse = Warehouse.for_query(spark)
    return publishing.check_marts(
        _build_marts(spark, data_dir, warehouse), warehouse
    ).verdicts


def quarantine_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable extract rows, then recover those that parse with extended options."""
    warehouse = Warehouse.for_query(spark)
    quarantine.load_with_quarantine(restore_extracts(spark, data_dir), warehouse)
    quarantine.replay_quarantines(warehouse, _STORE_PARSE_OPTIONS)
    return quarantine.summarize_outcomes(warehouse, _STORE_PARSE_OPTIONS)
