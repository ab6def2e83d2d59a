"""Backtests of naive weekly forecasts, the baseline for evaluating product-level forecasts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.forecasting.series import (
    fill_missing_weeks,
    filter_valid_sales,
    aggregate_weekly_units,
)
from shelfcast.functions import metrics
from shelfcast.functions.formulas import aliased_exprs
from shelfcast.functions.periods import HistoryRange, date_literal

WEEKS_PER_YEAR = 52


def baseline_backtest(demand: DataFrame, history: HistoryRange) -> DataFrame:
    """Compute error metrics for one-week-ahead product forecasts, per method and target week.

    ``last_week`` repeats the previous week, ``mean_4`` averages the previous four weeks, and
    ``last_year`` repeats the week 52 weeks earlier. Target weeks start one year into the history,
    and each product is included from the week after its first sale.
    """
    keys = ["product_id"]
    weekly = aggregate_weekly_units(filter_valid_sales(demand, history), keys)
    series = fill_missing_weeks(
        weekly, keys, last_week=date_literal(history.last_monday)
    )
    window = Window.partitionBy(*keys).orderBy("week_start")
    methods = {
        "last_week": F.lag("units").over(window),
        "mean_4": F.sum("units").over(window.rowsBetween(-4, -1)) / 4,
        "last_year": F.lag("units", WEEKS_PER_YEAR, 0).over(window),
    }
    first_target = history.first_day + timedelta(weeks=WEEKS_PER_YEAR)
    error_metrics = aliased_exprs(
        product_count="count(*)",
        mae=metrics.mae("units", "forecast"),
        rmse=metrics.rmse("units", "forecast"),
        wape=metrics.wape("units", "forecast"),
        bias="avg(forecast - units)",
    )
    return (
        series.withColumns(methods)
        .filter(f"last_week IS NOT NULL AND week_start >= {date_literal(first_target)}")
        .unpivot(["week_start", "units"], list(methods), "method", "forecast")
        .groupBy("method", "week_start")
        .agg(*error_metrics)
    )
