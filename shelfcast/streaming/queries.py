"""Backfill the streaming jobs from the archived feeds in a data directory.

Each archive is replayed in several deliveries. After each one, the job resumes from its
checkpoint, processes the available files and stops, just as a scheduled run would.
"""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from shelfcast.incremental.tables import estimate_bucket_count
from shelfcast.marts.features import demand_features
from shelfcast.sources.extracts import DEMAND_EXTRACT
from shelfcast.sources.replay import deliveries, write_csv_extract, unordered_deliveries
from shelfcast.sources.warehouse import Warehouse, read_source, read_sources
from shelfcast.streaming import jobs
from shelfcast.streaming.runner import LandingZone, StreamJob

NUM_DELIVERIES = 3


def _create_workspace(spark: SparkSession) -> tuple[LandingZone, Warehouse]:
    warehouse = Warehouse.for_query(spark)
    return LandingZone(warehouse.path("landing")), warehouse


def _backfill(job: StreamJob, feed: DataFrame, landing: LandingZone) -> DataFrame:
    for delivery in deliveries(feed, NUM_DELIVERIES):
        delivery.write.mode("append").parquet(landing.folder)
        job.catch_up()
    return job.result()


def stream_ingest_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the demand CSV files and return monthly totals of accepted and quarantined rows."""
    landing, warehouse = _create_workspace(spark)
    job = jobs.ingest_demand(landing, warehouse)
    raw_df = read_source(spark, data_dir, "demand_raw")
    for delivery in unordered_deliveries(raw_df, NUM_DELIVERIES):
        write_csv_extract(delivery, DEMAND_EXTRACT, landing.folder)
        job.catch_up()
    return job.result()


def stream_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales feed and return one feature row per distinct message."""
    feed, pricing = read_sources(spark, data_dir, "demand_feed", "pricing")
    landing, warehouse = _create_workspace(spark)
    return _backfill(jobs.demand_features(landing, warehouse, pricing), feed, landing)


def stream_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales feed and return the resulting weekly mart."""
    feed = read_source(spark, data_dir, "demand_feed")
    landing, warehouse = _create_workspace(spark)
    return _backfill(jobs.weekly_sales(landing, warehouse), feed, landing)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late, incomplete and negative sales messages per store and sent date."""
    feed = read_source(spark, data_dir, "demand_feed")
    landing, warehouse = _create_workspace(spark)
    return _backfill(jobs.quality_monitor(landing, warehouse), feed, landing)


def stream_reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the inventory feed and return one alert per product, store and low-stock period."""
    feed = read_source(spark, data_dir, "inventory_feed")
    landing, warehouse = _create_workspace(spark)
    return _backfill(
        jobs.reorder_alerts(landing, warehouse, estimate_bucket_count(feed)),
        feed,
        landing,
    )


def stream_stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's latest streamed stock reading minus the streamed sales on later days."""
    readings, sales = read_sources(spark, data_dir, "inventory_feed", "demand_feed")
    landing, warehouse = _create_workspace(spark)
    sales_landing = LandingZone(warehouse.path("sales_landing"))
    job = jobs.stock_position(
        landing, warehouse, sales_landing, estimate_bucket_count(readings)
    )
    for delivery_pair in zip_longest(
        deliveries(readings, NUM_DELIVERIES), deliveries(sales, NUM_DELIVERIES)
    ):
        for delivery, target in zip(delivery_pair, (landing, sales_landing)):
            if delivery is not None:
                delivery.write.mode("append").parquet(target.folder)
        job.catch_up()
    return job.result()
