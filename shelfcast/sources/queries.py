"""Ingest queries over the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.sizing import repartition_small_scan
from shelfcast.schemas import DEMAND
from shelfcast.sources import uploads
from shelfcast.sources.extracts import (
    DEMAND_EXTRACT,
    INVENTORY_EXTRACT,
    PRICING_EXTRACT,
    ExtractFormat,
)
from shelfcast.sources.replay import restore_extracts
from shelfcast.sources.warehouse import Warehouse, read_source


def _ingest(
    spark: SparkSession, data_dir: str, extract_format: ExtractFormat
) -> DataFrame:
    return restore_extracts(spark, data_dir, [extract_format]).typed(
        spark, extract_format
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the demand CSV extract as raw strings with normalized column names."""
    return restore_extracts(spark, data_dir, [DEMAND_EXTRACT]).cells(
        spark, DEMAND_EXTRACT
    )


def ingest_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the demand CSV extract. Unparseable values become null and no rows are dropped."""
    return _ingest(spark, data_dir, DEMAND_EXTRACT)


def ingest_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inventory CSV extract, permissively casting its counts and expiry date."""
    return _ingest(spark, data_dir, INVENTORY_EXTRACT)


def ingest_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pricing CSV extract, permissively casting whichever measures are present."""
    return _ingest(spark, data_dir, PRICING_EXTRACT)


def header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and duplicate columns in the header of each store upload."""
    return uploads.audit_headers(read_source(spark, data_dir, "demand_files"))


def ingest_store_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all store uploads as typed rows, quarantining invalid files and malformed lines."""
    demand_files = read_source(spark, data_dir, "demand_files")
    return uploads.load_uploads(demand_files, Warehouse.for_query(spark)).rows
