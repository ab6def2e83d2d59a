"""The weekly and monthly sales marts.

Null ids and dates form their own groups, so mart totals always reconcile with the demand table.
``promo_days`` counts promoted rows, not distinct days, and ``avg_price`` is not weighted by units.
"""

from pyspark.sql import Column, DataFrame

from shelfcast.functions import exact, periods
from shelfcast.functions.formulas import all_not_null, aliased_exprs
from shelfcast.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    PAIR_KEY,
    PAIR_KEY_SCHEMA,
    STRING,
    build_schema,
)

_MEASURES = {"total_units": BIGINT, "avg_price": DOUBLE, "total_revenue": DOUBLE}
WEEKLY_SALES = build_schema(
    PAIR_KEY_SCHEMA,
    sales_week=STRING,
    week_start_approx=DATE,
    **_MEASURES,
    promo_days=BIGINT,
)
MONTHLY_SALES = build_schema(
    PAIR_KEY_SCHEMA,
    sales_month=STRING,
    **_MEASURES,
    promo_days=BIGINT,
    dominant_demand_trend=STRING,
)
MONTHLY_SUBTOTALS = build_schema(
    PAIR_KEY_SCHEMA,
    month=DATE,
    demand_trend=STRING,
    row_count=BIGINT,
    units=BIGINT,
    price_count=BIGINT,
    price_sum=DOUBLE,
    revenue_cents=DOUBLE,
    revenue_rest=DOUBLE,
    promo_rows=BIGINT,
)


def weekly_sales(demand: DataFrame) -> DataFrame:
    """Aggregate units, mean price, revenue and promotion count per pair and week.

    ``week_start_approx`` is the pair's earliest sales date in that week.
    """
    agg_exprs = aliased_exprs(
        sales_week=periods.sales_week("min(sales_date)"),
        week_start_approx="min(sales_date)",
        total_units="sum(sales_quantity)",
        avg_price=exact.rounded_mean("price", 2),
        total_revenue=exact.ROUNDED_REVENUE,
        promo_days="count_if(promotions)",
    )
    week = aliased_exprs(week=periods.sales_week_start("sales_date"))
    return demand.groupBy(*PAIR_KEY, *week).agg(*agg_exprs).drop("week")


def compute_monthly_subtotals(demand: DataFrame) -> DataFrame:
    """Compute unrounded partial aggregates per pair, month and trend label.

    Subtotals from separate batches can be merged and passed to ``finalize_monthly_sales`` to update
    a stored mart with late-arriving rows. Amounts are in micros unless the column name says cents.
    """
    agg_exprs = aliased_exprs(
        row_count="count(*)",
        units="sum(sales_quantity)",
        price_count="count(price)",
        price_sum=exact.exact_integer_sum(exact.to_micros("price")),
        revenue_cents=f"sum({exact.REVENUE_CENTS})",
        revenue_rest=f"sum({exact.REVENUE_REMAINDER_MICROS})",
        promo_rows="count_if(promotions)",
    )
    month = aliased_exprs(month=periods.month_start("sales_date"))
    return demand.groupBy(*PAIR_KEY, *month, "demand_trend").agg(*agg_exprs)


def merge_subtotals(subtotals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum subtotals by pair, month and trend label."""
    sum_columns = (
        "row_count",
        "units",
        "price_count",
        "revenue_cents",
        "revenue_rest",
        "promo_rows",
    )
    agg_exprs = aliased_exprs(
        **{name: f"sum({name})" for name in sum_columns},
        price_sum=exact.exact_integer_sum("price_sum"),
    )
    return subtotals.groupBy(*PAIR_KEY, "month", "demand_trend").agg(
        *agg_exprs, *extra_aggs
    )


def finalize_monthly_sales(subtotals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build the monthly mart, plus ``extra_aggs``, from subtotals unique by pair, month and label.

    The dominant trend is the most frequent label, including null. Ties are broken by ascending
    label, nulls first. A group with a null product, store or month has no dominant trend.
    """
    mode_expr = "min(struct(-row_count, demand_trend)).demand_trend"
    agg_exprs = aliased_exprs(
        sales_month=periods.sales_month("month"),
        total_units="sum(units)",
        avg_price=exact.round_from_micros(
            f"try_divide({exact.exact_integer_sum('price_sum')}, sum(price_count))", 2
        ),
        total_revenue=exact.round_to_cents("sum(revenue_cents)", "sum(revenue_rest)"),
        promo_days="sum(promo_rows)",
        dominant_demand_trend=f"CASE WHEN {all_not_null(*PAIR_KEY, 'month')} THEN {mode_expr} END",
    )
    return (
        subtotals.groupBy(*PAIR_KEY, "month").agg(*agg_exprs, *extra_aggs).drop("month")
    )


def monthly_sales(demand: DataFrame) -> DataFrame:
    """Return units, mean price, revenue, promotion count and dominant trend per pair and month."""
    return finalize_monthly_sales(compute_monthly_subtotals(demand))
