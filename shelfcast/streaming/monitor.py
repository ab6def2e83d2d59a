"""Continuous data quality checks on the sales feed, per store and sent date."""

from pyspark.sql import DataFrame

from shelfcast.functions import periods
from shelfcast.functions.formulas import derive, aliased_exprs, union_all
from shelfcast.incremental.tables import MessageLog, PartitionedTable, filter_by_keys
from shelfcast.quality.violations import IS_INCOMPLETE
from shelfcast.schemas import BIGINT, DATE, build_schema
from shelfcast.sources.warehouse import Warehouse

_GROUP_KEY_SCHEMA = build_schema(store_id=BIGINT, sent_date=DATE)

_CHECKS = {
    "late_messages": "datediff(sent_date, sales_date) > 1",
    "incomplete_messages": IS_INCOMPLETE,
    "negative_messages": "sales_quantity < 0 OR price < 0",
}
_COUNT_COLUMNS = ("deliveries", "messages", *_CHECKS)

_SEEN_MESSAGES_SCHEMA = build_schema(message_id=BIGINT, sent_date=DATE)
_METRICS_SCHEMA = build_schema(
    _GROUP_KEY_SCHEMA,
    **dict.fromkeys(_COUNT_COLUMNS, BIGINT),
    min_date=DATE,
    max_date=DATE,
    batch_id=BIGINT,
)


def _compute_batch_metrics(
    deliveries: DataFrame, new_messages: DataFrame, batch_id: int
) -> DataFrame:
    """Return, per group, one row of delivery counts and one of quality metrics for new messages."""
    delivery_aggs = aliased_exprs(deliveries="count(*)", batch_id=f"{batch_id}L")
    quality_aggs = aliased_exprs(
        messages="count(*)",
        **{name: f"count_if({check})" for name, check in _CHECKS.items()},
        min_date="min(sales_date)",
        max_date="max(sales_date)",
    )
    keys = _GROUP_KEY_SCHEMA.names
    return union_all(
        [
            deliveries.groupBy(keys).agg(*delivery_aggs),
            new_messages.groupBy(keys).agg(*quality_aggs),
        ]
    )


def _merge_metrics_idempotently(
    stored_metrics: DataFrame, batch_metrics: DataFrame, batch_id: int
) -> DataFrame:
    applied_keys = stored_metrics.filter(f"batch_id >= {batch_id}").select(
        *_GROUP_KEY_SCHEMA.names
    )
    merge_aggs = aliased_exprs(
        **{name: f"coalesce(sum({name}), 0)" for name in _COUNT_COLUMNS},
        min_date="min(min_date)",
        max_date="max(max_date)",
        batch_id="max(batch_id)",
    )
    combined_metrics = union_all(
        [stored_metrics, filter_by_keys(batch_metrics, applied_keys, "left_anti")]
    )
    return combined_metrics.groupBy(*_GROUP_KEY_SCHEMA.names).agg(*merge_aggs)


class FeedMonitor:
    """Counts deliveries, and the distinct messages that are late, incomplete or negative.

    Duplicate deliveries are themselves a quality issue, so Spark batch retries must be distinguished
    from producer redeliveries. Each metrics row records the last batch ID applied to it and is
    left unchanged if that batch is retried.
    """

    def __init__(self, warehouse: Warehouse):
        partition_expr = periods.iso_week_start("sent_date")
        self._messages = MessageLog(
            warehouse, "feed_quality_messages", _SEEN_MESSAGES_SCHEMA, partition_expr
        )
        self._findings = PartitionedTable(
            warehouse,
            "feed_quality",
            _METRICS_SCHEMA,
            partition_expr,
            _GROUP_KEY_SCHEMA.names,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch into the stored metrics. Batch IDs must be non-decreasing."""
        deliveries = derive(batch, sent_date=periods.utc_date("sent_at"))
        new_messages = self._messages.unseen(deliveries)
        batch_metrics = _compute_batch_metrics(deliveries, new_messages, batch_id)
        stored_metrics = self._findings.read(self._findings.parts_of(deliveries))
        affected_metrics = filter_by_keys(
            stored_metrics, deliveries.select(*_GROUP_KEY_SCHEMA.names)
        )
        self._findings.upsert(
            _merge_metrics_idempotently(affected_metrics, batch_metrics, batch_id)
        )
        self._messages.append(new_messages)

    def compact(self) -> None:
        """Compact all stored batches into a single load."""
        self._findings.compact()
        self._messages.compact()

    def read(self) -> DataFrame:
        """Return the stored quality metrics."""
        return self._findings.read().drop("batch_id")
