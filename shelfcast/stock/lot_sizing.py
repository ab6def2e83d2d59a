"""Vectorized lot-sizing solver: the only step of restock planning that runs in NumPy.

Implements the Wagner-Whitin (1958) dynamic program, extended with lost sales, storage capacity,
lead time and shelf life. Arrays have one row per product-store pair and one column per day, and
loops iterate over days only.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

FORECAST_COLUMNS = ("daily_forecast", "daily_units")

_COST_COLUMNS = ("order_cost", "unit_holding", "unit_shortage")
_STOCK_COLUMNS = ("stock", "capacity", "lead_days", "sellable_days")


def least_cost_deliveries(
    need: np.ndarray, room: np.ndarray, pairs: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal daily delivery quantities and the plan cost for each pair.

    ``need`` is the demand not covered by current stock, and ``room`` is the maximum delivery
    quantity per day. There is always an optimal plan in which each delivery serves a contiguous
    interval of days, so it suffices to find the best start for the interval ending on each day.
    """
    num_pairs, days = need.shape
    pair_indices = np.arange(num_pairs)
    order_cost, holding_cost, shortage_cost, shelf_life = (
        pairs[name].to_numpy()[:, None] for name in (*_COST_COLUMNS, "shelf_life")
    )
    min_cost = np.zeros((num_pairs, 1))
    # Use column-major order so NumPy's inner loops run over the many pairs, not the few days.
    need = np.asfortranarray(need)
    room = np.asfortranarray(room)
    interval_cost = np.zeros((num_pairs, days), order="F")
    interval_units = np.zeros((num_pairs, days), dtype=np.int64, order="F")
    interval_start = np.zeros((num_pairs, days), dtype=np.int64)
    lot_sizes = np.zeros((num_pairs, days), dtype=np.int64)

    for day in range(days):
        starts = slice(0, day + 1)
        age = np.arange(day, -1, -1)
        demand = need[:, [day]]
        is_unexpired = np.less(age, shelf_life, order="F")
        served = (
            np.minimum(demand, room[:, starts] - interval_units[:, starts])
            * is_unexpired
        )
        interval_cost[:, [day]] = min_cost + order_cost
        interval_cost[:, starts] += (
            served * age * holding_cost + (demand - served) * shortage_cost
        )
        interval_units[:, starts] += served

        best_start = interval_cost[:, starts].argmin(axis=1)
        cost_with_delivery = interval_cost[pair_indices, best_start][:, None]
        cost_without_delivery = min_cost + demand * shortage_cost
        should_deliver = (cost_with_delivery < cost_without_delivery)[:, 0]
        interval_start[:, day] = np.where(should_deliver, best_start, day)
        lot_sizes[:, day] = np.where(
            should_deliver, interval_units[pair_indices, best_start], 0
        )
        min_cost = np.minimum(cost_with_delivery, cost_without_delivery)

    deliveries = np.zeros((num_pairs, days), dtype=np.int64)
    backtrack_day = np.full(num_pairs, days - 1)
    for day in reversed(range(days)):
        active_pairs = np.flatnonzero(backtrack_day == day)
        deliveries[active_pairs, interval_start[active_pairs, day]] = lot_sizes[
            active_pairs, day
        ]
        backtrack_day[active_pairs] = interval_start[active_pairs, day] - 1
    return deliveries, min_cost[:, 0]


def _find_optimal_plans(
    need: np.ndarray, room: np.ndarray, pairs: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``least_cost_deliveries``, skipping pairs where ordering cannot reduce the cost.

    A pair is skipped if a single order costs at least as much as all of its lost sales.
    """
    cost_params = pairs[list(_COST_COLUMNS)].to_numpy(float)
    order_cost, _, shortage_cost = cost_params.T
    deliveries = np.zeros_like(need)
    cost = (need * shortage_cost[:, None]).cumsum(axis=1)[:, -1]
    has_valid_costs = (np.isfinite(cost_params) & (cost_params >= 0)).all(axis=1)
    should_solve = ~has_valid_costs | (cost > order_cost)
    deliveries[should_solve], cost[should_solve] = least_cost_deliveries(
        need[should_solve], room[should_solve], pairs[should_solve]
    )
    return deliveries, cost


def _build_daily_demand(batch: pa.RecordBatch, days: int) -> np.ndarray:
    """Expand sparse forecasts into a dense demand matrix, filling missing days with 0.

    Pairs without a forecast fall back to their historical sales rate.
    """
    forecasts, sales_rate = (batch[name] for name in FORECAST_COLUMNS)
    fill_values = np.where(forecasts.is_null(), sales_rate, 0.0)
    units = np.repeat(fill_values[:, None], days, axis=1)
    pair_indices = np.repeat(
        np.arange(len(batch)), forecasts.value_lengths().fill_null(0)
    )
    day_indices, predictions = map(np.asarray, forecasts.flatten().flatten())
    units[pair_indices, day_indices] = predictions
    return units


def plan_pairs(
    days: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with ``FORECAST_COLUMNS`` replaced by optimal deliveries and stock metrics.

    Current stock is sold first, until it is depleted or its ``sellable_days`` have elapsed.
    """
    for batch in batches:
        pairs = batch.select(
            [*_STOCK_COLUMNS, *_COST_COLUMNS, "shelf_life"]
        ).to_pandas()
        cum_demand = np.rint(_build_daily_demand(batch, days).cumsum(axis=1)).astype(
            np.int64
        )
        demand = np.diff(cum_demand, axis=1, prepend=0)
        stock, capacity, lead_days, sellable_days = (
            pairs[name].to_numpy()[:, None] for name in _STOCK_COLUMNS
        )
        day_indices = np.arange(days)
        on_hand = np.maximum(stock - (cum_demand - demand), 0) * (
            day_indices < sellable_days
        )
        sold = np.minimum(on_hand, demand)
        available_capacity = np.maximum(capacity - on_hand, 0) * (
            day_indices >= lead_days
        )
        deliveries, cost = _find_optimal_plans(demand - sold, available_capacity, pairs)
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * days
        passthrough = {
            name: batch[name]
            for name in batch.schema.names
            if name not in FORECAST_COLUMNS
        }
        solution = {
            "forecast_units": demand.sum(axis=1),
            "sold_from_stock": sold.sum(axis=1),
            "stock_unit_days": (on_hand - sold).sum(axis=1),
            "deliveries": pa.ListArray.from_arrays(offsets, deliveries.ravel()),
            "order_count": np.count_nonzero(deliveries, axis=1).astype(np.int32),
            "ordered_units": deliveries.sum(axis=1),
            "supply_cost": pa.array(cost, from_pandas=True),
        }
        yield pa.record_batch(passthrough | solution)
