"""Exponential smoothing, computed as weighted sums.

The smoothing recurrence is linear, so the final state is a weighted sum of the observations, with
weights that depend only on their age. A regular aggregation therefore replaces a per-series loop,
and weeks without sales contribute nothing and need no gap filling.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.forecasting.series import (
    daily_units,
    filter_valid_sales,
    aggregate_weekly_units,
)
from shelfcast.functions.formulas import derive, aliased_exprs, double_array_literal
from shelfcast.functions.periods import HistoryRange, date_literal
from shelfcast.schemas import PAIR_KEY

NEGLIGIBLE_UNITS = 1e-6


def holt_weights(
    weeks: int, alpha: float, beta: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the final-state weights for observations aged 0 to ``weeks - 1`` weeks.

    Both arrays have one (level, trend) row per age. The first applies to a series' initial week,
    which initializes the level, and the second to all subsequent weeks.
    """
    transition = np.array([[1 - alpha, 1 - alpha], [-alpha * beta, 1 - alpha * beta]])
    transition_powers = np.array(
        [np.linalg.matrix_power(transition, age) for age in range(weeks)]
    )
    return transition_powers @ [1.0, 0.0], transition_powers @ [alpha, alpha * beta]


def smoothed_weekly_forecast(
    demand: DataFrame,
    history: HistoryRange,
    weeks_ahead: int = 4,
    alpha: float = 0.3,
    beta: float = 0.1,
) -> DataFrame:
    """Forecast weekly demand per product-store pair using Holt's method.

    ``alpha`` smooths the level and ``beta`` the trend. Each series runs from the pair's first week
    to the end of the history, with missing weeks treated as 0. Negative forecasts are clipped to 0.
    """
    initial_weights, update_weights = holt_weights(history.weeks, alpha, beta)
    weekly = aggregate_weekly_units(filter_valid_sales(demand, history))
    with_age = derive(weekly, age=history.weeks_after("week_start"))

    def state_expr(component: int) -> str:
        weighted_sum = (
            f"sum(units * {double_array_literal(update_weights[:, component])}[age])"
        )
        initial_correction = double_array_literal(
            initial_weights[:, component] - update_weights[:, component]
        )
        return f"{weighted_sum} + max_by(units, age) * {initial_correction}[max(age)]"

    states = with_age.groupBy(*PAIR_KEY).agg(
        *aliased_exprs(level=state_expr(0), trend=state_expr(1))
    )
    horizon = derive(states, weeks_ahead=f"explode(sequence(1, {weeks_ahead}))")
    forecast_expr = "level + weeks_ahead * trend"
    return horizon.select(
        *PAIR_KEY,
        "weeks_ahead",
        *aliased_exprs(
            week_start=f"{date_literal(history.last_monday)} + 7 * weeks_ahead",
            forecast_units=f"if({forecast_expr} < {NEGLIGIBLE_UNITS}, 0d, {forecast_expr})",
        ),
    )


def intermittent_forecast(
    demand: DataFrame, history: HistoryRange, alpha: float = 0.1
) -> DataFrame:
    """Forecast the daily demand rate using Croston's method (smoothed size / smoothed interval).

    Only days with positive units are used, and each product-store pair needs at least two.
    """
    recency_window = Window.partitionBy(*PAIR_KEY).orderBy(F.desc("sales_date"))
    daily = (
        daily_units(filter_valid_sales(demand, history))
        .filter("units > 0")
        .withColumns(
            {
                "recency": F.row_number().over(recency_window),
                "previous": F.lead("sales_date").over(recency_window),
                "before_previous": F.lead("sales_date", 2).over(recency_window),
            }
        )
    )

    def smooth(value: str, is_initial: str) -> str:
        return f"sum({value} * pow({1 - alpha}d, recency - 1) * if({is_initial}, 1d, {alpha}d))"

    pair_stats = daily.groupBy(*PAIR_KEY).agg(
        *aliased_exprs(
            demand_days="count(*)",
            last_demand_date="max(sales_date)",
            smoothed_size=smooth("units", "previous IS NULL"),
            smoothed_interval=smooth(
                "datediff(sales_date, previous)", "before_previous IS NULL"
            ),
        )
    )
    eligible_pairs = pair_stats.filter("demand_days >= 2")
    return derive(eligible_pairs, daily_forecast="smoothed_size / smoothed_interval")
