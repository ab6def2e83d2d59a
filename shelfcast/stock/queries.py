"""Stock queries over the source tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.marts.features import demand_features
from shelfcast.settings import get_sales_history
from shelfcast.sources.warehouse import Warehouse, read_sources
from shelfcast.stock import (
    markdowns,
    optimal_plan,
    policy_replay,
    risk,
    schedule,
    stockouts,
    transfers,
)
from shelfcast.stock import restock_inputs as planning
from shelfcast.stock.positions import log_sales_outside_history

_PLANNING_TABLES = (
    "demand",
    "inventory",
    "pricing",
    "demand_plan",
    "supply_terms",
    "product_shelf_life",
)


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days of cover per pair, flagging stock that runs out within the lead time."""
    demand, inventory = read_sources(spark, data_dir, "demand", "inventory")
    return risk.stock_cover(demand, inventory, get_sales_history(spark))


def safety_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return safety stock and a suggested reorder point per pair at a 95% service level."""
    demand, inventory = read_sources(spark, data_dir, "demand", "inventory")
    return risk.safety_stock_levels(demand, inventory, get_sales_history(spark))


def expiry_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity and value of stock that will expire unsold at the current sales rate."""
    demand, inventory, pricing = read_sources(
        spark, data_dir, "demand", "inventory", "pricing"
    )
    return risk.compute_expiry_exposure(
        demand, inventory, pricing, get_sales_history(spark)
    )


def markdown_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue-maximizing discount for each pair with stock that would expire unsold."""
    demand, inventory, pricing = read_sources(
        spark, data_dir, "demand", "inventory", "pricing"
    )
    log_sales_outside_history(demand, get_sales_history(spark))
    return markdowns.plan_markdowns(
        demand, inventory, pricing, get_sales_history(spark)
    )


def stockout_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's total stockout duration and estimated lost units and revenue."""
    demand, feed, pricing = read_sources(
        spark, data_dir, "demand", "inventory_feed", "pricing"
    )
    log_sales_outside_history(demand, get_sales_history(spark))
    return stockouts.estimate_stockout_losses(
        demand, feed, pricing, get_sales_history(spark)
    )


def restock_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an eight-week schedule that orders up to capacity at the reorder point."""
    demand, inventory = read_sources(spark, data_dir, "demand", "inventory")
    orders = schedule.restock_schedule(demand, inventory, get_sales_history(spark))
    return Warehouse.for_query(spark).replace("restock_schedule", orders)


def reorder_policy_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest lost sales, orders and stock per pair under current and suggested reorder points."""
    demand, inventory = read_sources(spark, data_dir, "demand", "inventory")
    return policy_replay.replay_reorder_policies(
        demand, inventory, get_sales_history(spark)
    )


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers of surplus stock to stores that would run out within the lead time."""
    demand, inventory = read_sources(spark, data_dir, "demand", "inventory")
    return transfers.plan_stock_transfers(demand, inventory, get_sales_history(spark))


def restock_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock, supply and cost inputs and a readiness status per stocked or planned pair."""
    tables = read_sources(spark, data_dir, *_PLANNING_TABLES)
    history = get_sales_history(spark)
    return planning.build_restock_inputs(
        *tables, history, planning.get_forecast_horizon(history)
    )
