"""Tests that restock planning and training optimizations apply without changing results."""

from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from shelfcast.marts.features import demand_features
from shelfcast.operators.skew import HotKeys
from shelfcast.settings import HOT_KEY_ROWS, get_sales_history
from shelfcast.sources.warehouse import read_sources
from shelfcast.stock import lot_sizing, optimal_plan
from shelfcast.stock.positions import floor_mean, ceil_mean
from shelfcast.stock.restock_inputs import get_forecast_horizon
from tests.support import get_physical_plan, settings, to_sorted_tuples

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_forecast_is_stored_sparsely_and_missing_days_have_zero_demand(spark):
    inputs_df = spark.sql("""SELECT
        1L AS product_id, 10L AS store_id, 'ready' AS status, 'plan' AS forecast_source,
        0L AS lead_days, 0L AS stock, 28L AS capacity, date(NULL) AS expiry_date,
        0L AS shelf_life_days, 5d AS order_cost, 0d AS daily_storage_cost, 3d AS unit_margin,
        1d AS unit_cost, 2d AS daily_units""")
    forecast_expr = "stack(2, DATE'2025-01-30', 7d, DATE'2025-01-28', 4d) AS (sales_date, prediction)"
    forecast_df = inputs_df.selectExpr("product_id", "store_id", forecast_expr)
    with patch.object(
        optimal_plan, "materialize", wraps=optimal_plan.materialize
    ) as materialize_spy:
        plans_df = optimal_plan.plan_restocking(
            inputs_df, forecast_df, get_forecast_horizon(get_sales_history(spark))
        )
    assert plans_df.first().deliveries == [0, 4, 0, 7] + [0] * 24
    assert materialize_spy.call_args.args[0].first().daily_forecast == [
        (1, 4.0),
        (3, 7.0),
    ]


def test_pruning_unprofitable_pairs_matches_full_search():
    rng = np.random.default_rng(3)
    net_demand = rng.poisson(0.4, (500, 9))
    free_capacity = rng.integers(0, 6, (500, 9))
    choices = {
        "order_cost": [0, 0.3, 2, 9, np.nan],
        "unit_holding": [0, 0.1, 0.7, -0.5, np.nan],
        "unit_shortage": [0, 0.1, 1, 2.5],
        "shelf_life": [1, 3, 10],
    }
    pairs_pdf = pd.DataFrame(
        {name: rng.choice(values, 500) for name, values in choices.items()}
    )
    solver = lot_sizing.least_cost_deliveries
    with patch.object(lot_sizing, "least_cost_deliveries", wraps=solver) as solver_spy:
        actual = lot_sizing._find_optimal_plans(net_demand, free_capacity, pairs_pdf)
    np.testing.assert_equal(actual, solver(net_demand, free_capacity, pairs_pdf))
    assert len(solver_spy.call_args.args[0]) < 450


def test_means_use_integer_division_and_stay_exact_when_sum_overflows_long(spark):
    groups = [
        [5, 6],
        [-5, -6],
        [-4, -4],
        [2**63 - 1, 2**63 - 2],
        [1 - 2**63, -1],
        [1 - 2**63, -2],
    ]
    records = [
        (key, value) for key, values in enumerate([*groups, [None]]) for value in values
    ]
    df = spark.createDataFrame(records, "key int, value long")
    mean_exprs = f"{floor_mean('value')}, {ceil_mean('value')}"
    means_df = spark.sql(
        f"SELECT key, {mean_exprs} FROM {{rows}} GROUP BY key ORDER BY key", rows=df
    )
    expected = [(sum(values) // 2, -(-sum(values) // 2)) for values in groups]
    assert [row[1:] for row in means_df.collect()] == [*expected, (None, None)]
    assert "AS BIGINT" in means_df.columns[1].upper()


def test_hash_join_detects_hot_key_without_counting_all_rows(
    spark, awkward_dir, as_if_large
):
    demand_df, pricing_df = read_sources(spark, awkward_dir, "demand", "pricing")
    hot_key_df = spark.createDataFrame(
        [demand_df.dropna().first()] * 5_000, demand_df.schema
    )
    skewed_df = demand_df.union(hot_key_df)
    with (
        settings(spark, {HOT_KEY_ROWS: "1000"}),
        patch.object(HotKeys, "find", wraps=HotKeys.find) as find_spy,
    ):
        hash_joined_df = demand_features(skewed_df, pricing_df, hashed=True)
    assert find_spy.call_args.args[0].count() < skewed_df.count() / 5
    assert "_salt" in get_physical_plan(hash_joined_df)
    assert to_sorted_tuples(hash_joined_df) == to_sorted_tuples(
        demand_features(skewed_df, pricing_df)
    )
