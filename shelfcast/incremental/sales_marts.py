"""The weekly and monthly marts, updated incrementally from the sales feed.

Each mart has a deduplicated message log from which it recomputes the groups affected by new
messages. Stored totals are never incremented, so reprocessing a batch cannot double-count a sale.
"""

from pyspark.sql import DataFrame

from shelfcast.functions import periods
from shelfcast.functions.formulas import derive, aliased_exprs
from shelfcast.incremental.tables import (
    MessageBatch,
    MessageLog,
    PartitionedTable,
    filter_by_keys,
)
from shelfcast.marts import periodic
from shelfcast.schemas import BIGINT, DEMAND_FEED, PAIR_KEY, build_schema, without
from shelfcast.sources.warehouse import Warehouse

_UNUSED_COLUMNS = (
    "sent_at",
    "seasonality_factors",
    "external_factors",
    "customer_segments",
)
_SALE_MESSAGE_SCHEMA = without(DEMAND_FEED, *_UNUSED_COLUMNS)
_WEEKLY_KEYS = [*PAIR_KEY, "sales_week"]
_MONTHLY_KEYS = [*PAIR_KEY, "sales_month"]


class WeeklySalesMart:
    """Weekly mart of all messages received. A late-arriving message updates its original week."""

    def __init__(self, warehouse: Warehouse):
        week_expr = periods.sales_week("sales_date")
        self._messages = MessageLog(
            warehouse, "weekly_sales_messages", _SALE_MESSAGE_SCHEMA, week_expr
        )
        self._mart = PartitionedTable(
            warehouse,
            "weekly_sales_live",
            periodic.WEEKLY_SALES,
            "sales_week",
            _WEEKLY_KEYS,
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Ingest a batch of sales messages and upsert the affected weekly rows."""
        self._messages.absorb(batch_df, self._update)

    def _update(self, batch: MessageBatch) -> None:
        affected_df = batch.related(week=periods.sales_week_start("sales_date"))
        self._mart.upsert(periodic.weekly_sales(affected_df))

    def compact(self) -> None:
        """Compact the mart and its message log into a single load each."""
        self._mart.compact()
        self._messages.compact()

    def read(self) -> DataFrame:
        """Return the current weekly mart."""
        return self._mart.read()


class MonthlySalesMart:
    """Monthly mart of historical sales and subsequent messages, with ``feed_rows`` per group.

    Rounded means and the top-ranked label can't be updated incrementally, so unrounded historical
    subtotals are stored alongside the mart. The raw history is never rescanned.
    """

    def __init__(self, warehouse: Warehouse):
        month_expr = periods.sales_month("sales_date")
        self._messages = MessageLog(
            warehouse, "monthly_sales_messages", _SALE_MESSAGE_SCHEMA, month_expr
        )
        self._history = PartitionedTable(
            warehouse,
            "monthly_sales_history",
            periodic.MONTHLY_SUBTOTALS,
            periods.sales_month("month"),
            [*PAIR_KEY, "month", "demand_trend"],
        )
        mart_schema = build_schema(periodic.MONTHLY_SALES, feed_rows=BIGINT)
        self._mart = PartitionedTable(
            warehouse, "monthly_sales_live", mart_schema, "sales_month", _MONTHLY_KEYS
        )

    def load_history(self, demand_df: DataFrame) -> None:
        """Seed the mart from historical sales before the first batch. Later calls are no-ops."""
        self._history.seed(periodic.compute_monthly_subtotals(demand_df))
        subtotals_df = self._history.all_versions()
        self._mart.seed(
            periodic.finalize_monthly_sales(
                subtotals_df, *aliased_exprs(feed_rows="0L")
            )
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Ingest a batch of sales messages and upsert the affected monthly rows."""
        self._messages.absorb(batch_df, self._update)

    def _update(self, batch: MessageBatch) -> None:
        affected_keys_df = batch.news.select(
            *PAIR_KEY, *aliased_exprs(month=periods.month_start("sales_date"))
        )
        history_subtotals_df = derive(
            self._history.all_versions(batch.parts), feed_rows="0L"
        )
        feed_subtotals_df = derive(
            periodic.compute_monthly_subtotals(batch.messages), feed_rows="row_count"
        )
        affected_df = filter_by_keys(
            history_subtotals_df.unionByName(feed_subtotals_df), affected_keys_df
        )
        extra_aggs = aliased_exprs(feed_rows="sum(feed_rows)")
        updated_df = periodic.finalize_monthly_sales(
            periodic.merge_subtotals(affected_df, *extra_aggs), *extra_aggs
        )
        self._mart.upsert(updated_df)

    def compact(self) -> None:
        """Compact the mart and its message log into a single load each."""
        self._mart.compact()
        self._messages.compact()

    def read(self) -> DataFrame:
        """Return the current monthly mart."""
        return self._mart.read()
