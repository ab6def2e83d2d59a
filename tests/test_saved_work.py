"""Tests that large jobs avoid sorts, extra passes and redundant values without changing results."""

from unittest.mock import patch

import pytest

from shelfcast.marts.features import demand_features
from shelfcast.modeling import encoding
from shelfcast.operators.sizing import estimate_input_bytes
from shelfcast.operators.skew import HotKeys
from shelfcast.settings import TASK_INPUT_BYTES, get_sales_history
from shelfcast.sources.warehouse import read_sources
from shelfcast.stock import optimal_plan
from shelfcast.stock import queries as stock
from shelfcast.stock.restock_inputs import get_forecast_horizon
from shelfcast.streaming.enrichment import MessageEnricher
from tests.support import (
    inject_storage_failure,
    get_physical_plan,
    settings,
    to_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_training_plan(module, query, spark, data_dir) -> str:
    """Return the physical plan of the training DataFrame built by a query in ``module``."""
    with inject_storage_failure(
        module, "train_demand_model"
    ) as train_mock, pytest.raises(OSError):
        query(spark, data_dir)
    return get_physical_plan(train_mock.call_args.args[0])


def uses_shuffled_hash_join(plan: str) -> bool:
    return "ShuffledHashJoin" in plan and "Sort" not in plan


def test_hash_join_scales_partitions_with_pricing_size_and_preserves_rows(
    spark, awkward_dir
):
    demand_df, pricing_df = read_sources(spark, awkward_dir, "demand", "pricing")
    with settings(
        spark, {TASK_INPUT_BYTES: str(estimate_input_bytes(pricing_df) // 20)}
    ):
        hash_joined_df = demand_features(demand_df, pricing_df, hashed=True)
    assert hash_joined_df.rdd.getNumPartitions() >= 20
    assert to_sorted_tuples(hash_joined_df) == to_sorted_tuples(
        demand_features(demand_df, pricing_df)
    )


def plan_restock_without_forecast(spark):
    """Plan restocking for a pair with no stock, no forecast and sales of two units a day."""
    inputs_df = spark.sql("""SELECT
        1L AS product_id, 10L AS store_id, 'ready' AS status, 'history' AS forecast_source,
        0L AS lead_days, 0L AS stock, 28L AS capacity, date(NULL) AS expiry_date,
        99L AS shelf_life_days, 5d AS order_cost, 0d AS daily_storage_cost, 3d AS unit_margin,
        1d AS unit_cost, 2d AS daily_units""")
    forecast_exprs = (
        "product_id",
        "store_id",
        "date(NULL) AS sales_date",
        "0d AS prediction",
    )
    horizon = get_forecast_horizon(get_sales_history(spark))
    return optimal_plan.plan_restocking(
        inputs_df, inputs_df.selectExpr(*forecast_exprs), horizon
    )


def test_historical_rate_covers_horizon_without_materializing_daily_forecast(spark):
    with patch.object(
        optimal_plan, "materialize", wraps=optimal_plan.materialize
    ) as materialize_spy:
        assert plan_restock_without_forecast(spark).first().forecast_units == 56
    assert materialize_spy.call_args.args[0].first().daily_forecast is None


def test_one_hot_encoding_looks_each_label_up_once(spark):
    df = spark.range(4).selectExpr(
        "id", "array('a', 'A', NULL, 'z')[id] AS kind", "'x' AS rare"
    )
    encoded_df = encoding.one_hot_encode(df, {"kind": ["A", "a", "b"], "rare": []})
    assert get_physical_plan(encoded_df).count("array_position") == 1
    assert to_sorted_tuples(encoded_df) == [
        (0, False, True, False),
        (1, True, False, False),
        (2, False, False, False),
        (3, False, False, False),
    ]


def test_hot_key_detection_skips_deduplication_anti_join(spark, awkward_dir, warehouse):
    feed_df, pricing_df = read_sources(spark, awkward_dir, "demand_feed", "pricing")
    enricher = MessageEnricher(warehouse, "features", pricing_df)
    with patch.object(HotKeys, "find", wraps=HotKeys.find) as find_spy:
        enricher.apply(feed_df)
    assert "LeftAnti" not in get_physical_plan(find_spy.call_args.args[0])
    assert enricher.read().count() == feed_df.select("message_id").distinct().count()


def test_order_totals_come_from_solver_without_scanning_deliveries(spark):
    totals_df = plan_restock_without_forecast(spark).select(
        "order_count", "ordered_units", "lost_units"
    )
    assert "(deliveries" not in get_physical_plan(totals_df)
    assert to_sorted_tuples(totals_df) == [(2, 56, 0)]
