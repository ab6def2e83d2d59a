"""Per-pair price history, alerts and stock positions that handle late messages and corrections.

A late-arriving message can split an interval or merge two, which can't be determined from the
intervals alone. All messages are therefore logged, and each affected pair's timeline is recomputed.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.formulas import derive, all_not_null, aliased_exprs, union_all
from shelfcast.functions.periods import utc_date
from shelfcast.incremental.tables import (
    MIN_BUCKETS,
    MessageBatch,
    MessageLog,
    PartitionedTable,
    pair_bucket,
)
from shelfcast.operators.ranking import latest_per_key
from shelfcast.operators.spells import collapse_into_runs
from shelfcast.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    PAIR_KEY,
    PAIR_KEY_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from shelfcast.sources.warehouse import Warehouse

_PRICING_FIELDS = {
    "price": DOUBLE,
    "competitor_prices": DOUBLE,
    "elasticity_index": DOUBLE,
}


def build_price_versions(messages_df: DataFrame) -> DataFrame:
    """Return one row per pair and period of unchanged price, competitor price and elasticity.

    Ties on ``effective_at`` are broken by the highest ``message_id``.
    ``valid_to`` is exclusive, and null for the current version.
    """
    runs_df = collapse_into_runs(
        messages_df, PAIR_KEY, "effective_at", "message_id", list(_PRICING_FIELDS)
    )
    period_exprs = aliased_exprs(
        version_no="int(spell_no)", valid_from="starts_at", valid_to="ends_at"
    )
    return runs_df.select(*PAIR_KEY, *period_exprs, *_PRICING_FIELDS)


def build_stock_status_periods(messages_df: DataFrame) -> DataFrame:
    """Return one row per pair and run of consecutive readings with the same low-stock status.

    A reading is low when its stock is at or below its own reorder point. Ties on ``counted_at``
    are broken by the highest ``message_id``.
    """
    readings_df = derive(
        messages_df,
        is_low="stock_levels <= reorder_point",
        readings="1L",
        min_stock="stock_levels",
    )
    aggregations = {"readings": F.sum, "min_stock": F.min}
    runs_df = collapse_into_runs(
        readings_df, PAIR_KEY, "counted_at", "message_id", ["is_low"], aggregations
    )
    period_exprs = aliased_exprs(opened_at="starts_at", closed_at="ends_at")
    return runs_df.select(*PAIR_KEY, *period_exprs, "is_low", *aggregations)


def build_stock_movements(readings_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Union the valid stock and sales messages, batch or streaming, tagged with a ``feed`` column.

    Sales dated after the UTC day on which they were sent are invalid and are dropped.
    """
    valid_readings_df = readings_df.filter(all_not_null("stock_levels"))
    valid_sales_df = sales_df.filter(
        f"{all_not_null('sales_quantity')} AND sales_date <= {utc_date('sent_at')}"
    )
    movements_df = union_all(
        [
            derive(valid_readings_df, feed="'stock'"),
            derive(valid_sales_df, feed="'sales'"),
        ]
    )
    return movements_df.select(*StockPositions.message_schema.names)


def estimate_stock_levels(movements_df: DataFrame) -> DataFrame:
    """Subtract units sold on later UTC days from the latest reading of each pair that has one."""
    readings_df = movements_df.filter("feed = 'stock'").drop(
        "sales_date", "sales_quantity"
    )
    latest_df = latest_per_key(readings_df, PAIR_KEY, ["counted_at", "message_id"])
    grouped_by_day = movements_df.filter("feed = 'sales'").groupBy(
        *PAIR_KEY, "sales_date"
    )
    daily_sales_df = grouped_by_day.agg(
        *aliased_exprs(sales="count(*)", units="sum(sales_quantity)")
    )
    later_sales_filter = f"FILTER (WHERE sales_date > {utc_date('counted_at')})"
    agg_exprs = aliased_exprs(
        sales_since=f"zeroifnull(sum(sales) {later_sales_filter})",
        units_since=f"zeroifnull(sum(units) {later_sales_filter})",
    )
    grouped_by_pair = latest_df.join(daily_sales_df, PAIR_KEY, "left").groupBy(
        *PAIR_KEY, "counted_at", "stock_levels"
    )
    return derive(
        grouped_by_pair.agg(*agg_exprs), estimated_stock="stock_levels - units_since"
    )


class _LogDerivedTable(ABC):
    """A message log and the table derived from it, both bucketed by product-store pair."""

    name: str
    message_schema: StructType
    needed: list[str]
    schema: StructType

    def __init__(self, warehouse: Warehouse, buckets: int = MIN_BUCKETS):
        bucket_expr = pair_bucket(buckets)
        self._messages = MessageLog(
            warehouse, f"{self.name}_messages", self.message_schema, bucket_expr
        )
        self._table = PartitionedTable(
            warehouse, self.name, self.schema, bucket_expr, PAIR_KEY, one_row=False
        )

    @abstractmethod
    def _derive(self, messages_df: DataFrame) -> DataFrame:
        """Compute rows for the messages' pairs. An existing pair must keep at least one row."""

    def apply(self, batch_df: DataFrame) -> None:
        """Ingest a batch, ignoring messages with a null in any required column."""
        self._messages.absorb(batch_df.filter(all_not_null(*self.needed)), self._update)

    def _update(self, batch: MessageBatch) -> None:
        self._table.upsert(self._derive(batch.related()))

    def compact(self) -> None:
        """Compact the table and its message log into a single load each."""
        self._table.compact()
        self._messages.compact()


class PriceHistory(_LogDerivedTable):
    """SCD Type 2 history of each pair's pricing, updated incrementally from the pricing feed."""

    name = "price_history"
    message_schema = build_schema(
        PAIR_KEY_SCHEMA, message_id=BIGINT, effective_at=TIMESTAMP, **_PRICING_FIELDS
    )
    needed = PAIR_KEY
    schema = build_schema(
        PAIR_KEY_SCHEMA,
        version_no=INT,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        **_PRICING_FIELDS,
    )

    def _derive(self, messages_df: DataFrame) -> DataFrame:
        return build_price_versions(messages_df)

    def read(self) -> DataFrame:
        """Return the price history."""
        return self._table.read()


class ReorderAlerts(_LogDerivedTable):
    """One alert per low-stock period, updated incrementally from the feed of stock readings.

    Periods of sufficient stock are stored too, so that when a pair's only alert is retracted, the
    upsert still has a row to replace it with.
    """

    name = "reorder_alerts"
    message_schema = build_schema(
        PAIR_KEY_SCHEMA,
        message_id=BIGINT,
        counted_at=TIMESTAMP,
        stock_levels=BIGINT,
        reorder_point=BIGINT,
    )
    needed = [*PAIR_KEY, "stock_levels", "reorder_point"]
    schema = build_schema(
        PAIR_KEY_SCHEMA,
        opened_at=TIMESTAMP,
        closed_at=TIMESTAMP,
        is_low=BOOLEAN,
        readings=BIGINT,
        min_stock=BIGINT,
    )

    def _derive(self, messages_df: DataFrame) -> DataFrame:
        return build_stock_status_periods(messages_df)

    def read(self) -> DataFrame:
        """Return the alerts. ``closed_at`` is null while the stock is still low."""
        alerts_df = self._table.read().filter("is_low").drop("is_low")
        return alerts_df.withColumnRenamed("readings", "low_readings")


class StockPositions(_LogDerivedTable):
    """Each pair's estimated stock between counts, updated from ``build_stock_movements`` output."""

    name = "stock_positions"
    message_schema = build_schema(
        PAIR_KEY_SCHEMA,
        feed=STRING,
        message_id=BIGINT,
        counted_at=TIMESTAMP,
        stock_levels=BIGINT,
        sales_date=DATE,
        sales_quantity=BIGINT,
    )
    needed = PAIR_KEY
    schema = build_schema(
        PAIR_KEY_SCHEMA,
        counted_at=TIMESTAMP,
        **dict.fromkeys(
            ("stock_levels", "sales_since", "units_since", "estimated_stock"), BIGINT
        ),
    )

    def _derive(self, messages_df: DataFrame) -> DataFrame:
        return estimate_stock_levels(messages_df)

    def read(self) -> DataFrame:
        """Return the stock estimates, which may be negative."""
        return self._table.read()
