"""Streaming job definitions. All jobs accept arbitrarily late data, so none uses a watermark.

Job state is kept in warehouse tables instead of Spark's state store, which would otherwise grow
without bound.
"""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfcast.incremental.inventory import CurrentInventory
from shelfcast.incremental.sales_marts import MonthlySalesMart, WeeklySalesMart
from shelfcast.incremental.tables import MIN_BUCKETS
from shelfcast.incremental.timelines import (
    PriceHistory,
    ReorderAlerts,
    StockPositions,
    build_stock_movements,
)
from shelfcast.modeling.demand_model import DemandModel
from shelfcast.schemas import DEMAND_FEED, INVENTORY_FEED, PRICING_FEED
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.enrichment import MESSAGE_PREDICTIONS, MessageEnricher
from shelfcast.streaming.ingest import DemandRouter
from shelfcast.streaming.monitor import FeedMonitor
from shelfcast.streaming.runner import LandingZone, StreamJob


class IdempotentTable(Protocol):
    """A stored table for which reapplying a batch has no further effect."""

    def apply(self, batch: DataFrame) -> None:
        """Apply a batch of messages to the table."""

    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def compact(self) -> None:
        """Compact all stored batches into a single load."""


def _checkpoint_path(warehouse: Warehouse, name: str) -> str:
    return warehouse.path("checkpoints", name)


def _owner_file_path(warehouse: Warehouse, name: str) -> str:
    return warehouse.path("notes", name, "stream")


def _create_incremental_job(
    table: IdempotentTable, messages: DataFrame, checkpoint: str
) -> StreamJob:
    return StreamJob(
        messages,
        lambda batch, _: table.apply(batch),
        table.read,
        checkpoint,
        table.compact,
    )


def stream_into_table(
    table: IdempotentTable,
    name: str,
    landing: LandingZone,
    schema: StructType,
    warehouse: Warehouse,
) -> StreamJob:
    """Create a job that incrementally updates ``table`` from the feed messages in ``landing``."""
    messages = landing.messages(warehouse.spark, schema)
    return _create_incremental_job(table, messages, _checkpoint_path(warehouse, name))


def ingest_demand(
    landing: LandingZone, warehouse: Warehouse, line_breaks: bool = True
) -> StreamJob:
    """Ingest and cast demand CSV files as they arrive. See ``read_cells`` for ``line_breaks``."""
    router = DemandRouter(warehouse, line_breaks)
    name = "ingest_demand"
    return StreamJob(
        landing.paths(warehouse.spark),
        router.load_files,
        router.totals,
        _checkpoint_path(warehouse, name),
        owner_file=_owner_file_path(warehouse, name),
    )


def demand_features(
    landing: LandingZone, warehouse: Warehouse, pricing: DataFrame
) -> StreamJob:
    """Store one feature row per distinct sales message."""
    table = MessageEnricher(warehouse, "message_features", pricing)
    return stream_into_table(table, "demand_features", landing, DEMAND_FEED, warehouse)


def score_demand(
    landing: LandingZone, warehouse: Warehouse, pricing: DataFrame, model: DemandModel
) -> StreamJob:
    """Store the actual and predicted quantity for each distinct sales message."""
    table = MessageEnricher(
        warehouse, "message_predictions", pricing, MESSAGE_PREDICTIONS, model.predict
    )
    return stream_into_table(table, "score_demand", landing, DEMAND_FEED, warehouse)


def weekly_sales(landing: LandingZone, warehouse: Warehouse) -> StreamJob:
    """Maintain the weekly sales mart, updating past weeks when late messages arrive."""
    return stream_into_table(
        WeeklySalesMart(warehouse), "weekly_sales", landing, DEMAND_FEED, warehouse
    )


def monthly_sales(
    landing: LandingZone, warehouse: Warehouse, demand: DataFrame
) -> StreamJob:
    """Seed the monthly mart from the ``demand`` history, then apply new and late sales messages."""
    mart = MonthlySalesMart(warehouse)
    mart.load_history(demand)
    return stream_into_table(mart, "monthly_sales", landing, DEMAND_FEED, warehouse)


def quality_monitor(landing: LandingZone, warehouse: Warehouse) -> StreamJob:
    """Count duplicate, late, incomplete and negative sales messages per store and sent date."""
    monitor = FeedMonitor(warehouse)
    name = "feed_quality"
    return StreamJob(
        landing.messages(warehouse.spark, DEMAND_FEED),
        monitor.apply,
        monitor.read,
        _checkpoint_path(warehouse, name),
        monitor.compact,
        _owner_file_path(warehouse, name),
    )


def reorder_alerts(
    landing: LandingZone, warehouse: Warehouse, buckets: int = MIN_BUCKETS
) -> StreamJob:
    """Open an alert when a pair's stock falls to its reorder point, and close it on recovery."""
    alerts = ReorderAlerts(warehouse, buckets)
    return stream_into_table(
        alerts, "reorder_alerts", landing, INVENTORY_FEED, warehouse
    )


def current_inventory(
    landing: LandingZone,
    warehouse: Warehouse,
    inventory: DataFrame,
    buckets: int = MIN_BUCKETS,
) -> StreamJob:
    """Maintain the latest stock reading per product-store pair, seeded from ``inventory``."""
    table = CurrentInventory(warehouse, buckets)
    table.load_snapshot(inventory)
    return stream_into_table(
        table, "current_inventory", landing, INVENTORY_FEED, warehouse
    )


def price_history(
    landing: LandingZone, warehouse: Warehouse, buckets: int = MIN_BUCKETS
) -> StreamJob:
    """Maintain the versioned pricing history of each product-store pair."""
    history = PriceHistory(warehouse, buckets)
    return stream_into_table(history, "price_history", landing, PRICING_FEED, warehouse)


def stock_position(
    landing: LandingZone,
    warehouse: Warehouse,
    sales_landing: LandingZone,
    buckets: int = MIN_BUCKETS,
) -> StreamJob:
    """Maintain each pair's estimated stock from the readings in ``landing`` and subsequent sales."""
    spark = warehouse.spark
    movements = build_stock_movements(
        landing.messages(spark, INVENTORY_FEED),
        sales_landing.messages(spark, DEMAND_FEED),
    )
    checkpoint = _checkpoint_path(warehouse, "stock_position")
    return _create_incremental_job(
        StockPositions(warehouse, buckets), movements, checkpoint
    )
