"""Backtest the current and suggested reorder points against historical demand."""

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from shelfcast.forecasting.series import daily_units, filter_valid_sales
from shelfcast.functions.formulas import derive, aliased_exprs, explode_records
from shelfcast.functions.periods import HistoryRange, date_literal
from shelfcast.schemas import BIGINT, PAIR_KEY, PAIR_KEY_SCHEMA, STRING, build_schema
from shelfcast.sources.scratch import materialize
from shelfcast.stock.positions import compute_reorder_params
from shelfcast.stock.risk import safety_stock_levels

# Pickle the simulation code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PASSTHROUGH_SCHEMA = build_schema(
    PAIR_KEY_SCHEMA, policy=STRING, reorder_point=BIGINT, first_day=BIGINT
)
_TOTAL_COLUMNS = (
    "demand_units",
    "lost_units",
    "stockout_days",
    "order_count",
    "stock_days",
)
_PAIRS_PER_CHUNK = 2000


def _simulate_inventory(days: int, pairs: pd.DataFrame) -> np.ndarray:
    """Simulate inventory day by day, vectorized across rows, and return each row's totals.

    A pair stays at capacity and places no orders before its first sale, so all can start on day 0.
    """
    row_indices = np.arange(len(pairs))
    capacity, lead_days, reorder_point, first_day = (
        pairs[name].to_numpy()
        for name in ("capacity", "lead_days", "reorder_point", "first_day")
    )
    demand, arrivals = np.zeros((2, days + 1, len(pairs)), np.int64)
    sales_indices = np.concatenate(pairs["days"].tolist()), np.repeat(
        row_indices, pairs["days"].map(len)
    )
    demand[sales_indices] = np.concatenate(pairs["units"].tolist())

    stock = capacity.copy()
    on_order = np.zeros_like(capacity)
    totals = np.zeros((len(_TOTAL_COLUMNS), len(pairs)), np.int64)
    for day in range(days):
        stock += arrivals[day]
        lost_units = np.maximum(demand[day] - stock, 0)
        stock -= demand[day] - lost_units
        position = stock + on_order - arrivals[day]
        order_units = (capacity - position) * (position <= reorder_point)
        on_order += order_units - arrivals[day]
        arrivals[day + np.minimum(lead_days, days - day), row_indices] += order_units
        totals += (
            demand[day],
            lost_units,
            lost_units > 0,
            order_units > 0,
            stock * (day >= first_day),
        )
    return totals


def _replay_batches(
    days: int, batches: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), _PAIRS_PER_CHUNK):
            chunk = batch[start : start + _PAIRS_PER_CHUNK]
            yield chunk[_PASSTHROUGH_SCHEMA.names].assign(
                **dict(zip(_TOTAL_COLUMNS, _simulate_inventory(days, chunk)))
            )


def replay_reorder_policies(
    demand: DataFrame, inventory: DataFrame, history: HistoryRange
) -> DataFrame:
    """Simulate lost sales, order count and mean stock for each pair and ``policy``.

    Each pair starts at capacity on its first sale date, and expiry is ignored. Each day, due orders
    are received and demand is fulfilled from stock. If stock plus open orders is then at or below
    the reorder point, the pair orders up to capacity. Days with negative net sales have zero
    demand, and the minimum lead time is one day. Pairs with missing reorder parameters or no
    sales are excluded.
    """
    daily = materialize(daily_units(filter_valid_sales(demand, history)), "daily-units")
    day_expr = f"datediff(sales_date, {date_literal(history.first_day)})"
    sales_expr = f"collect_list(struct({day_expr} AS day, greatest(units, 0) AS units))"
    series = daily.groupBy(*PAIR_KEY).agg(
        *aliased_exprs(first_day=f"bigint(min({day_expr}))", sales=sales_expr)
    )
    levels = safety_stock_levels(
        derive(daily, sales_quantity="units"), inventory, history
    )
    suggested = levels.select(
        *PAIR_KEY, *aliased_exprs(suggested="floor(round(suggested_reorder_point, 6))")
    )

    policies = {"current": "reorder_point", "suggested": "suggested"}
    pairs = (
        compute_reorder_params(inventory)
        .join(series, PAIR_KEY)
        .join(suggested, PAIR_KEY)
    )
    scenarios = pairs.select(
        *PAIR_KEY,
        explode_records(
            {"policy": f"'{name}'", "reorder_point": column}
            for name, column in policies.items()
        ),
        *aliased_exprs(
            first_day="first_day",
            capacity="greatest(capacity, 0)",
            lead_days="greatest(lead_days, 1)",
            days="sales.day",
            units="sales.units",
        ),
    )
    schema = build_schema(_PASSTHROUGH_SCHEMA, **dict.fromkeys(_TOTAL_COLUMNS, BIGINT))
    return derive(
        scenarios.mapInPandas(partial(_replay_batches, history.days), schema),
        mean_stock=f"stock_days / ({history.days} - first_day)",
        fill_rate="try_divide(demand_units - lost_units, demand_units)",
    ).drop("first_day", "stock_days")
