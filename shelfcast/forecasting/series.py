"""Daily and weekly demand series.

Rows are always aggregated by day or week before sorting, so each window partition has one row per
period regardless of how many sales the product-store pair has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import exact, periods
from shelfcast.functions.formulas import derive, all_not_null, aliased_exprs
from shelfcast.functions.periods import HistoryRange
from shelfcast.operators.portions import Portions
from shelfcast.schemas import PAIR_KEY


def filter_valid_sales(demand: DataFrame, history: HistoryRange | None) -> DataFrame:
    """Return rows with non-null ids, quantity and date, restricted to ``history`` if given."""
    valid_sales = demand.filter(all_not_null(*PAIR_KEY, "sales_date", "sales_quantity"))
    return valid_sales.filter(history.covers("sales_date")) if history else valid_sales


def daily_units(sales: DataFrame, keys: Sequence[str] = PAIR_KEY) -> DataFrame:
    """Return total ``units`` per key and ``sales_date``, omitting days without rows."""
    units = aliased_exprs(units="sum(sales_quantity)")
    return Portions.of(sales).aggregate(sales, [*keys, "sales_date"], *units)


def aggregate_weekly_units(
    sales: DataFrame, keys: Sequence[str] = PAIR_KEY, **aggregates: str
) -> DataFrame:
    """Compute ``units`` and extra ``aggregates`` per key and ISO week, omitting empty weeks."""
    week = aliased_exprs(week_start=periods.iso_week_start("sales_date"))
    return sales.groupBy(*keys, *week).agg(
        *aliased_exprs(units="sum(sales_quantity)", **aggregates)
    )


def fill_missing_weeks(
    weekly: DataFrame, keys: Sequence[str], last_week: str = "week_start"
) -> DataFrame:
    """Fill in missing weeks from each key's first week through ``last_week``.

    By default, each series ends at its last observed week. Filled weeks have zero units and
    ``observed`` set to false; the other columns are forward-filled.
    """
    next_week = F.lead("week_start").over(
        Window.partitionBy(*keys).orderBy("week_start")
    )
    gap_weeks = f"int(datediff(coalesce(following - 7, {last_week}), week_start) div 7)"
    exploded = weekly.withColumn("following", next_week).withColumn(
        "weeks_on", F.expr(f"explode(sequence(0, {gap_weeks}))")
    )
    return derive(
        exploded,
        week_start="week_start + 7 * weeks_on",
        units="if(weeks_on = 0, units, 0)",
        observed="weeks_on = 0",
    ).drop("following", "weeks_on")


def weekly_series(demand: DataFrame, history: HistoryRange) -> DataFrame:
    """Build a gap-filled weekly series of units and mean price per product-store pair.

    Missing prices are forward-filled, never backfilled.
    """
    weekly = aggregate_weekly_units(
        filter_valid_sales(demand, history), price=exact.mean("price")
    )
    window = Window.partitionBy(*PAIR_KEY).orderBy("week_start")
    price_filled = weekly.withColumn(
        "price", F.last("price", ignorenulls=True).over(window)
    )
    return fill_missing_weeks(price_filled, PAIR_KEY).select(
        *PAIR_KEY, "week_start", "units", "observed", "price"
    )


def lag_rolling_features(demand: DataFrame) -> DataFrame:
    """Compute lag and rolling features per product, store and day, from prior calendar days only.

    Missing days are treated as unknown, not zero: they give null lags and are excluded from means.
    """
    daily = Portions.of(demand).deal(
        daily_units(filter_valid_sales(demand, None)), PAIR_KEY
    )
    daily = derive(daily, day_no="unix_date(sales_date)")
    window = Window.partitionBy(*PAIR_KEY).orderBy("day_no")
    features = {
        "lag_1": F.max("units").over(window.rangeBetween(-1, -1)),
        "lag_7": F.max("units").over(window.rangeBetween(-7, -7)),
        "mean_7": F.avg("units").over(window.rangeBetween(-7, -1)),
        "mean_28": F.avg("units").over(window.rangeBetween(-28, -1)),
        "known_days_28": F.count("units")
        .over(window.rangeBetween(-28, -1))
        .cast("int"),
        "days_since_previous": F.datediff(
            "sales_date", F.lag("sales_date").over(window)
        ),
    }
    return daily.withColumns(features).drop("day_no")
