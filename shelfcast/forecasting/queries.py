"""Forecasting queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.forecasting import backtest, patterns, series, smoothing
from shelfcast.settings import get_sales_history
from shelfcast.sources.warehouse import read_source


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and rolling demand features per product, store and day, from prior days only."""
    return series.lag_rolling_features(read_source(spark, data_dir, "demand"))


def weekly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled weekly series of units and price per product-store pair."""
    demand = read_source(spark, data_dir, "demand")
    return series.weekly_series(demand, get_sales_history(spark))


def demand_pattern_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify demand per product-store pair as smooth, erratic, intermittent, lumpy or sparse."""
    demand = read_source(spark, data_dir, "demand")
    return patterns.demand_pattern_classes(demand, get_sales_history(spark))


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly errors for naive, moving-average and seasonal forecasts of product demand."""
    demand = read_source(spark, data_dir, "demand")
    return backtest.baseline_backtest(demand, get_sales_history(spark))


def smoothed_weekly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next four weeks per product-store pair using Holt's exponential smoothing."""
    demand = read_source(spark, data_dir, "demand")
    return smoothing.smoothed_weekly_forecast(demand, get_sales_history(spark))


def intermittent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the daily demand rate of slow-moving products using Croston's method."""
    demand = read_source(spark, data_dir, "demand")
    return smoothing.intermittent_forecast(demand, get_sales_history(spark))
