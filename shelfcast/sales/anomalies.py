"""Sales anomaly detection: quantity outliers and long gaps between sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.formulas import derive, all_not_null, aliased_exprs
from shelfcast.operators.portions import Portions
from shelfcast.operators.skew import HotKeys
from shelfcast.schemas import PAIR_KEY
from shelfcast.sources.scratch import materialize


def _with_median(histogram: DataFrame, value_col: str, median_col: str) -> DataFrame:
    """Add each pair's exact median of ``value_col``, weighted by the frequency column ``uses``."""
    pair_window = Window.partitionBy(*PAIR_KEY)
    running_window = pair_window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_df = histogram.withColumns(
        {
            "through": F.sum("uses").over(running_window),
            "total": F.sum("uses").over(pair_window),
        }
    )
    # True for the one or two rows whose cumulative frequency range includes the midpoint.
    spans_midpoint = "total BETWEEN 2 * (through - uses) AND 2 * through"
    middle_value = F.expr(f"CASE WHEN {spans_midpoint} THEN {value_col} END")
    return cumulative_df.withColumn(
        median_col, F.avg(middle_value).over(pair_window)
    ).drop("through", "total")


def usual_quantities(sales: DataFrame) -> DataFrame:
    """Compute each pair's row count, median quantity, and median and maximum absolute deviation.

    Medians are computed from a histogram, so a window partition holds a pair's distinct quantities
    rather than all its rows. A pair must sell over 10^11 units to have a million distinct quantities.
    """
    histogram = sales.groupBy(*PAIR_KEY, "sales_quantity").agg(
        *aliased_exprs(uses="count(*)")
    )
    medians_df = _with_median(histogram, "sales_quantity", "median_quantity")
    deviations_df = derive(medians_df, distance="abs(sales_quantity - median_quantity)")
    return (
        _with_median(deviations_df, "distance", "median_deviation")
        .groupBy(*PAIR_KEY, "median_quantity", "median_deviation")
        .agg(*aliased_exprs(row_count="sum(uses)", max_deviation="max(distance)"))
    )


def demand_outliers(
    demand: DataFrame, min_rows: int = 10, deviations: float = 6
) -> DataFrame:
    """Return the rows whose quantity is more than ``deviations`` MADs from their pair's median.

    Pairs with fewer than ``min_rows`` rows or a median absolute deviation (MAD) of 0 are skipped.
    """
    sales = demand.filter(all_not_null(*PAIR_KEY, "sales_quantity"))
    threshold = f"{deviations}d * median_deviation"
    pair_stats = materialize(usual_quantities(sales), "usual-quantities")
    pairs_with_outliers = pair_stats.filter(
        f"row_count >= {min_rows} AND median_deviation > 0 AND max_deviation > {threshold}"
    )
    hot_keys = HotKeys.find(pair_stats, PAIR_KEY, "row_count")
    outliers = hot_keys.join(sales, pairs_with_outliers, "inner").filter(
        f"abs(sales_quantity - median_quantity) > {threshold}"
    )
    return outliers.select(
        *PAIR_KEY,
        "sales_date",
        "sales_quantity",
        "median_quantity",
        "median_deviation",
        *aliased_exprs(score="(sales_quantity - median_quantity) / median_deviation"),
    )


def sales_gaps(demand: DataFrame, inventory: DataFrame) -> DataFrame:
    """Summarize each pair's streaks of selling days, longest sales gap and stockout frequency.

    A long gap without stockouts suggests missing data rather than lost sales. ``gap_start`` is
    the first day of the longest gap, with ties broken by the earliest date.
    """
    portions = Portions.of(demand)
    pair_day_key = [*PAIR_KEY, "sales_date"]
    sales = demand.filter(f"sales_quantity > 0 AND {all_not_null(*pair_day_key)}")
    selling_days = portions.aggregate(sales, pair_day_key, F.count("*")).select(
        *pair_day_key
    )
    row_number = F.row_number().over(
        Window.partitionBy(*PAIR_KEY).orderBy("sales_date")
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    streaks = (
        portions.deal(selling_days, PAIR_KEY)
        .withColumn("streak", F.date_sub("sales_date", row_number))
        .groupBy(*PAIR_KEY, "streak")
        .agg(
            *aliased_exprs(
                start="min(sales_date)",
                days="count(*)",
                silent_from="max(sales_date) + 1",
            )
        )
    )
    next_sale_date = F.lead("start").over(
        Window.partitionBy(*PAIR_KEY).orderBy("start")
    )
    pair_stats = (
        streaks.withColumn(
            "gap", F.zeroifnull(F.datediff(next_sale_date, "silent_from"))
        )
        .groupBy(*PAIR_KEY)
        .agg(
            *aliased_exprs(
                selling_days="sum(days)",
                streak_count="count(*)",
                longest_streak="max(days)",
                longest_gap="bigint(max(gap))",
                gap_start="if(max(gap) > 0, min(struct(-gap, silent_from)).silent_from, NULL)",
            )
        )
    )
    stockout_exprs = aliased_exprs(stockout_frequency="avg(stockout_frequency)")
    stockouts = portions.aggregate(inventory, PAIR_KEY, *stockout_exprs)
    return pair_stats.join(stockouts, PAIR_KEY, "left")
