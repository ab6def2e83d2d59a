"""The inventory table, updated incrementally from the feed of stock readings."""

from pyspark.sql import DataFrame

from shelfcast.functions import periods
from shelfcast.functions.formulas import derive, all_not_null
from shelfcast.incremental.tables import (
    MIN_BUCKETS,
    MessageLog,
    PartitionedTable,
    filter_by_keys,
    pair_bucket,
)
from shelfcast.operators.ranking import latest_per_key
from shelfcast.schemas import (
    BIGINT,
    INVENTORY,
    INVENTORY_FEED,
    PAIR_KEY,
    TIMESTAMP,
    build_schema,
)
from shelfcast.session import run_concurrently
from shelfcast.sources.warehouse import Warehouse

CURRENT_INVENTORY = build_schema(INVENTORY, counted_at=TIMESTAMP, message_id=BIGINT)


class CurrentInventory:
    """Inventory table that holds only the latest reading for each product-store pair in the feed.

    Each row stores its ``counted_at`` and ``message_id``, so stale or redelivered readings never
    overwrite it. Pairs without a reading keep their original snapshot rows.
    """

    def __init__(self, warehouse: Warehouse, buckets: int = MIN_BUCKETS):
        self._table = PartitionedTable(
            warehouse,
            "inventory_live",
            CURRENT_INVENTORY,
            pair_bucket(buckets),
            PAIR_KEY,
        )
        month_expr = periods.sales_month(periods.utc_date("sent_at"))
        self._quarantine = MessageLog(
            warehouse, "inventory_quarantine", INVENTORY_FEED, month_expr
        )

    def load_snapshot(self, inventory_df: DataFrame) -> None:
        """Load the initial inventory snapshot before the first batch. Later calls are no-ops."""
        snapshot_df = derive(
            inventory_df, counted_at="timestamp(NULL)", message_id="bigint(NULL)"
        )
        self._table.seed(snapshot_df)

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert a batch of readings, and quarantine those with a null product or store ID."""
        invalid_df = batch_df.filter(f"NOT {all_not_null(*PAIR_KEY)}")
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._upsert(
                batch_df.filter(all_not_null(*PAIR_KEY)).select(
                    *CURRENT_INVENTORY.names
                )
            ),
            lambda: self._quarantine.append(self._quarantine.unseen(invalid_df)),
        )

    def _upsert(self, readings_df: DataFrame) -> None:
        """Upsert the latest reading for each pair, only if it is newer than the stored one."""
        (min_counted_at_micros,) = readings_df.selectExpr(
            "unix_micros(min(counted_at))"
        ).first()
        if min_counted_at_micros is None:
            return
        # Predicate pushdown on the lower bound skips Parquet files with only earlier readings.
        recent_df = self._table.all_versions().filter(
            f"counted_at >= timestamp_micros({min_counted_at_micros})"
        )
        existing_df = derive(
            filter_by_keys(recent_df, readings_df.select(*PAIR_KEY)), is_stored="true"
        )
        candidates_df = derive(readings_df, is_stored="false").unionByName(existing_df)
        latest_df = latest_per_key(
            candidates_df, PAIR_KEY, ["counted_at", "message_id", "is_stored"]
        )
        self._table.upsert(latest_df.filter("NOT is_stored"))

    def compact(self) -> None:
        """Compact the table and its quarantine log into a single load each."""
        self._table.compact()
        self._quarantine.compact()

    def read(self) -> DataFrame:
        """Return the current inventory."""
        return self._table.read()

    def quarantined(self) -> DataFrame:
        """Return the deduplicated quarantined messages."""
        return self._quarantine.read()
