"""Enrich sales messages with features or model predictions, storing one row per message."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfcast.functions import periods
from shelfcast.incremental.tables import MessageLog
from shelfcast.marts.cleaning import (
    attach_pricing,
    fill_unknown_factors,
    aggregate_pricing_by_pair,
)
from shelfcast.marts.features import DEMAND_FEATURES, derive_features
from shelfcast.operators.sizing import is_auto_broadcastable
from shelfcast.operators.skew import HotKeys
from shelfcast.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    PAIR_KEY,
    PAIR_KEY_SCHEMA,
    build_schema,
)
from shelfcast.sources.scratch import materialize
from shelfcast.sources.warehouse import Warehouse

_MESSAGE_ID = build_schema(message_id=BIGINT)
MESSAGE_FEATURES = build_schema(_MESSAGE_ID, DEMAND_FEATURES)
MESSAGE_PREDICTIONS = build_schema(
    _MESSAGE_ID,
    PAIR_KEY_SCHEMA,
    sales_date=DATE,
    sales_quantity=BIGINT,
    prediction=DOUBLE,
)


class MessageEnricher:
    """Derives features for each distinct message, applies ``postprocess``, and stores the result.

    Pricing is averaged once at initialization and is not refreshed while the job runs.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        pricing: DataFrame,
        schema: StructType = MESSAGE_FEATURES,
        postprocess: Callable[[DataFrame], DataFrame] = lambda features: features,
    ):
        self._table = MessageLog(
            warehouse, name, schema, periods.sales_month("sales_date")
        )
        self._pair_pricing = materialize(
            aggregate_pricing_by_pair(pricing), "pair-pricing"
        )
        self._finish = postprocess

    def apply(self, batch: DataFrame) -> None:
        """Enrich and append the messages in ``batch`` that are not already stored."""
        messages = fill_unknown_factors(self._table.unseen(batch))
        pricing = self._pricing_for(batch)
        # Detect hot keys on ``batch``: using ``messages`` would repeat the deduplication scan.
        priced_messages = attach_pricing(
            messages, pricing, hot=HotKeys.for_join(batch, pricing, PAIR_KEY)
        )
        self._table.append(
            self._finish(derive_features(priced_messages, keep=["message_id"]))
        )

    def _pricing_for(self, batch: DataFrame) -> DataFrame:
        """Return pricing, filtered to the batch's keys when large to avoid shuffling all of it."""
        if is_auto_broadcastable(self._pair_pricing):
            return self._pair_pricing
        return self._pair_pricing.join(
            batch.select(*PAIR_KEY).distinct(), PAIR_KEY, "left_semi"
        )

    def compact(self) -> None:
        """Compact all stored batches into a single load."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return the stored rows."""
        return self._table.read()
