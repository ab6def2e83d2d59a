"""Demand classification (Syntetos, Boylan and Croston, 2005) for choosing a forecasting method."""

from pyspark.sql import DataFrame

from shelfcast.forecasting.series import filter_valid_sales, aggregate_weekly_units
from shelfcast.functions.formulas import derive, aliased_exprs
from shelfcast.functions.periods import HistoryRange
from shelfcast.schemas import PAIR_KEY

MIN_ACTIVE_WEEKS = 3

# The published cutoffs, 1.32 and 0.49, scaled by 100 for exact comparison.
INTERVAL_CUTOFF = 132
VARIATION_CUTOFF = 49


def demand_pattern_classes(demand: DataFrame, history: HistoryRange) -> DataFrame:
    """Classify each product-store pair by the frequency and variability of its weekly demand.

    A week is active when its units are positive. Frequent demand is ``smooth`` or, if its size
    varies, ``erratic``; infrequent demand is ``intermittent`` or ``lumpy``. Pairs with too few
    active weeks to classify are ``sparse``.
    """
    decimal_units = "CAST(units AS decimal(19, 0))"
    pair_stats = (
        aggregate_weekly_units(filter_valid_sales(demand, history))
        .filter("units > 0")
        .groupBy(*PAIR_KEY)
        .agg(
            *aliased_exprs(
                active_weeks="int(count(*))",
                span_weeks=f"{history.weeks_after('min(week_start)')} + 1",
                squared_sum=f"sum({decimal_units}) * sum({decimal_units})",
                sum_of_squares=f"sum({decimal_units} * {decimal_units})",
            )
        )
    )
    scaled_variance = "(active_weeks * sum_of_squares - squared_sum)"
    is_frequent = f"100 * span_weeks < {INTERVAL_CUTOFF} * active_weeks"
    has_low_variation = f"100 * {scaled_variance} < {VARIATION_CUTOFF} * squared_sum"
    return derive(
        pair_stats,
        mean_interval="span_weeks / active_weeks",
        size_cv2=f"double({scaled_variance}) / double(squared_sum)",
        pattern=f"""CASE
            WHEN active_weeks < {MIN_ACTIVE_WEEKS} THEN 'sparse'
            WHEN {is_frequent} THEN if({has_low_variation}, 'smooth', 'erratic')
            ELSE if({has_low_variation}, 'intermittent', 'lumpy')
        END""",
    ).drop("squared_sum", "sum_of_squares")
