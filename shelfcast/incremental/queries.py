"""Backfills of the incremental tables from the archived feeds in a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.incremental.inventory import CurrentInventory
from shelfcast.incremental.sales_marts import MonthlySalesMart
from shelfcast.incremental.tables import estimate_bucket_count
from shelfcast.incremental.timelines import PriceHistory
from shelfcast.sources.replay import deliveries
from shelfcast.sources.warehouse import Warehouse, read_source, read_sources

BATCHES = 2


def _replay_feed(feed_df: DataFrame, apply_batch: Callable[[DataFrame], None]) -> None:
    """Replay the feed in send order, then redeliver the first batch to mimic a producer retry."""
    batches = deliveries(feed_df, BATCHES)
    for batch_df in [*batches, batches[0]]:
        apply_batch(batch_df)


def monthly_sales_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mart after merging new and late-arriving sales into the history."""
    demand_df, feed_df = read_sources(spark, data_dir, "demand", "demand_feed")
    mart = MonthlySalesMart(Warehouse.for_query(spark))
    mart.load_history(demand_df)
    _replay_feed(feed_df, mart.apply)
    return mart.read()


def inventory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory after upserting the latest reading for each pair in the feed."""
    inventory_df, feed_df = read_sources(spark, data_dir, "inventory", "inventory_feed")
    table = CurrentInventory(
        Warehouse.for_query(spark), estimate_bucket_count(inventory_df)
    )
    table.load_snapshot(inventory_df)
    _replay_feed(feed_df, table.apply)
    return table.read()


def price_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versioned price history after merging all late messages and corrections."""
    feed_df = read_source(spark, data_dir, "pricing_feed")
    history = PriceHistory(Warehouse.for_query(spark), estimate_bucket_count(feed_df))
    _replay_feed(feed_df, history.apply)
    return history.read()
