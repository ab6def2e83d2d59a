"""Plan transfers of surplus stock to stores that would stock out within the supplier lead time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.formulas import derive, aliased_exprs
from shelfcast.functions.periods import HistoryRange, date_literal
from shelfcast.stock.positions import compute_reorder_params, with_sales_rate


def plan_stock_transfers(
    demand: DataFrame, inventory: DataFrame, history: HistoryRange
) -> DataFrame:
    """Return ``transfer_units`` per product, source store and destination store.

    A store's shortfall is its lead-time demand, capped at capacity, minus its stock. Its surplus is
    the stock above both its lead-time demand and its reorder point. Expired stock counts as zero.
    The largest shortfall is filled first, from the largest surplus; ties go to the lower store ID.

    Shortfalls and surpluses are matched by cumulative sum: each interval between consecutive
    running totals is one transfer. This sorts each product's stores once and avoids a self-join.
    """
    reorder_params = with_sales_rate(
        compute_reorder_params(inventory, expiry="min(expiry_date)"), demand, history
    )
    stores = derive(
        reorder_params,
        stock=f"if(expiry < {date_literal(history.next_day)}, 0, greatest(stock, 0))",
        lead_demand="(greatest(lead_days, 0) * rate_units + rate_days - 1) div rate_days",
    )
    shortfall = "least(lead_demand, capacity) - stock"
    surplus = "stock - greatest(lead_demand, reorder_point)"
    imbalances = derive(
        stores, needs=f"{shortfall} > 0", units=f"greatest({shortfall}, {surplus})"
    )

    priority_window = Window.partitionBy("product_id", "needs").orderBy(
        F.desc("units"), "store_id"
    )
    boundaries = (
        imbalances.filter("units > 0")
        .repartition("product_id")
        .withColumn("until", F.sum("units").over(priority_window))
        .groupBy("product_id", "until")
        .agg(
            *aliased_exprs(
                sender="max(store_id) FILTER (WHERE NOT needs)",
                receiver="max(store_id) FILTER (WHERE needs)",
            )
        )
    )
    descending_window = Window.partitionBy("product_id").orderBy(F.desc("until"))
    return boundaries.select(
        "product_id",
        F.last("sender", ignorenulls=True)
        .over(descending_window)
        .alias("from_store_id"),
        F.last("receiver", ignorenulls=True)
        .over(descending_window)
        .alias("to_store_id"),
        (F.col("until") - F.lead("until", default=0).over(descending_window)).alias(
            "transfer_units"
        ),
    ).filter("from_store_id IS NOT NULL AND to_store_id IS NOT NULL")
