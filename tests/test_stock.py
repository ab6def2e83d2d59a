"""Test stock decisions against hand-computed cases and restock plans against exhaustive search."""

import math
import random
import statistics
from datetime import timedelta
from functools import cache
from typing import NamedTuple

import pytest

from shelfcast.functions.periods import HistoryRange
from shelfcast.schemas import (
    DATE,
    DOUBLE,
    INVENTORY,
    PAIR_KEY,
    PAIR_KEY_SCHEMA,
    PRICING,
    SHELF_LIFE,
    SUPPLY_TERMS,
    build_schema,
)
from shelfcast.stock import markdowns, optimal_plan, queries, risk, schedule
from shelfcast.stock.policy_replay import replay_reorder_policies
from shelfcast.stock.positions import log_sales_outside_history
from shelfcast.stock.restock_inputs import (
    get_forecast_horizon,
    get_plan_horizon,
    build_restock_inputs,
)
from shelfcast.stock.transfers import plan_stock_transfers
from tests.support import (
    assert_same_rows,
    day,
    make_demand_df,
    make_df,
    record,
    sale,
    to_sorted_tuples,
)

HISTORY = HistoryRange(day("2025-01-01"), day("2025-01-26"))
HORIZON = get_forecast_horizon(HISTORY, days=7)
ORDER_COST = 4.0
FORECAST = build_schema(PAIR_KEY_SCHEMA, sales_date=DATE, prediction=DOUBLE)


def make_supply_record(price: float, **pair_key) -> dict:
    cost_fields = {
        "order_cost": ORDER_COST,
        "unit_cost": price / 2,
        "unit_margin": price / 2,
    }
    return record(**pair_key, **cost_fields, storage_period_days=1)


def compute_optimal_plans(
    spark, sales, inventory, prices, forecast, supply_terms, shelf_lives
) -> list:
    schemas = INVENTORY, PRICING, FORECAST, SUPPLY_TERMS, SHELF_LIFE
    input_dfs = [
        make_df(spark, *args)
        for args in zip(
            schemas, (inventory, prices, forecast, supply_terms, shelf_lives)
        )
    ]
    restock_inputs_df = build_restock_inputs(
        make_demand_df(spark, *sales), *input_dfs, HISTORY, HORIZON
    )
    return (
        optimal_plan.plan_restocking(restock_inputs_df, input_dfs[2], HORIZON)
        .orderBy(*PAIR_KEY)
        .collect()
    )


def test_cover_equal_to_lead_time_is_not_flagged_as_stockout(spark):
    demand_df = make_demand_df(
        spark, sale(sales_date=day("2025-01-20"), sales_quantity=9)
    )
    inventory = [
        record(stock_levels=9, supplier_lead_time_days=7),
        record(product_id=2),
    ]
    cover_df = risk.stock_cover(
        demand_df, make_df(spark, INVENTORY, inventory), HISTORY
    )
    assert 9 / (9 / 7) < 7
    actual_df = cover_df.select(
        "product_id", "cover_days", "below_reorder_point", "runs_out_first"
    )
    assert to_sorted_tuples(actual_df) == [
        (1, 7.0, False, False),
        (2, None, False, False),
    ]


def test_pair_without_sales_has_all_stock_at_risk(spark):
    inventory_df = make_df(
        spark, INVENTORY, [record(stock_levels=8, expiry_date=day("2099-12-31"))]
    )
    pricing_df = make_df(spark, PRICING, [record(price=2.0), record(price=3.0)])
    row = risk.compute_expiry_exposure(
        make_demand_df(spark), inventory_df, pricing_df, HISTORY
    ).first()
    assert (row.expected_units, row.units_at_risk, row.value_at_risk) == (0, 8.0, 20.0)


@pytest.mark.parametrize(("stock_level", "elasticity"), [(30, 2.0), (500, 1.5)])
def test_markdown_discount_maximizes_revenue(spark, stock_level, elasticity):
    demand_df = make_demand_df(
        spark, sale(sales_date=HISTORY.last_day, sales_quantity=2)
    )
    inventory = [record(stock_levels=stock_level, expiry_date=day("2025-02-05"))]
    pricing_df = make_df(
        spark, PRICING, [record(price=4.0, elasticity_index=elasticity)]
    )
    plan = markdowns.plan_markdowns(
        demand_df, make_df(spark, INVENTORY, inventory), pricing_df, HISTORY
    ).first()

    def compute_revenue(discount: float) -> float:
        return 4 * (1 - discount) * min(20 * (1 - discount) ** -elasticity, stock_level)

    best_discount = max((step / 10_000 for step in range(5_001)), key=compute_revenue)
    assert plan.discount == pytest.approx(best_discount, abs=1e-4)
    assert plan.extra_revenue == pytest.approx(
        compute_revenue(best_discount) - compute_revenue(0), rel=1e-3
    )


def test_schedule_restocks_to_capacity_at_reorder_point(spark):
    demand_df = make_demand_df(
        spark, sale(sales_date=day("2025-01-25"), sales_quantity=3)
    )
    policy_fields = {"reorder_point": 4, "warehouse_capacity": 10}
    inventory = [
        record(stock_levels=5, supplier_lead_time_days=2, **policy_fields),
        record(stock_levels=6, supplier_lead_time_days=3, **policy_fields),
    ]
    orders_df = schedule.restock_schedule(
        demand_df, make_df(spark, INVENTORY, inventory), HISTORY, days=8
    )
    assert to_sorted_tuples(orders_df) == [
        (1, 10, day("2025-01-28"), 4, 6, day("2025-01-31")),
        (1, 10, day("2025-02-01"), 4, 6, day("2025-02-04")),
    ]


class RestockSimulator(NamedTuple):
    """Day-by-day simulation of the restock planning problem for one product-store pair."""

    demand: tuple[int, ...]
    stock: int
    life_left: int
    shelf_life: int
    capacity: int
    lead_days: int
    price: float
    storage: float

    def live(
        self, day_index: int, units: tuple[int, ...], delivery_qty: int
    ) -> tuple[float, tuple]:
        """Return one day's cost and remaining units, each represented by its last sellable day."""
        on_hand = units + (day_index + self.shelf_life - 1,) * delivery_qty
        unsold = on_hand[self.demand[day_index] :]
        unexpired = tuple(expiry_day for expiry_day in unsold if expiry_day > day_index)
        lost_or_expired = (
            max(self.demand[day_index] - len(on_hand), 0) + len(unsold) - len(unexpired)
        )
        order_cost = ORDER_COST * (delivery_qty > 0)
        return (
            order_cost + self.storage * len(unsold) + self.price / 2 * lost_or_expired,
            unexpired,
        )

    def room(self, day_index: int, units: tuple[int, ...]) -> int:
        return max(self.capacity - len(units), 0) if day_index >= self.lead_days else 0

    def cost(self, deliveries: list[int] | None = None) -> float:
        """Return the cost of ``deliveries``, or the minimum over all feasible plans if omitted."""

        @cache
        def min_cost_from(day_index: int, units: tuple[int, ...]) -> float:
            if day_index == HORIZON.days:
                return 0.0
            feasible_qtys = range(self.room(day_index, units) + 1)
            assert deliveries is None or deliveries[day_index] in feasible_qtys
            candidate_qtys = (
                feasible_qtys if deliveries is None else [deliveries[day_index]]
            )
            outcomes = (self.live(day_index, units, qty) for qty in candidate_qtys)
            return min(
                cost + min_cost_from(day_index + 1, remaining)
                for cost, remaining in outcomes
            )

        if self.life_left <= 0:
            return self.price / 2 * max(self.stock, 0) + min_cost_from(0, ())
        return min_cost_from(0, (self.life_left - 1,) * self.stock)


def test_restock_plan_cost_matches_exhaustive_search(spark):
    rng = random.Random(4)
    simulators = []
    forecast = []
    inventory = []
    prices = []
    supply_terms = []
    shelf_lives = []
    for product_id in range(250):
        shelf_life = rng.randint(1, 9)
        simulator = RestockSimulator(
            demand=tuple(rng.choice([0, 0, 1, 2, 3, 6]) for _ in range(HORIZON.days)),
            stock=rng.randint(-2, 9),
            life_left=rng.randint(-1, shelf_life),
            shelf_life=shelf_life,
            capacity=rng.randint(-1, 8),
            lead_days=rng.choice([-1, 0, 1, 2, 4, 30]),
            price=rng.choice([1.0, 5.0, 20.0]),
            storage=rng.choice([0.0, 0.2, 3.0]),
        )
        simulators.append(simulator)
        pair_key = {"product_id": product_id, "store_id": 10}
        forecast += [
            {
                **pair_key,
                "sales_date": HISTORY.next_day + timedelta(days=offset),
                "prediction": units / 2,
            }
            for offset, units in enumerate([*simulator.demand, 99])
            for _ in range(2)
            if units
        ]
        inventory += [
            {
                **pair_key,
                "stock_levels": simulator.stock,
                "warehouse_capacity": simulator.capacity,
                "supplier_lead_time_days": simulator.lead_days,
                "expiry_date": HISTORY.last_day + timedelta(days=simulator.life_left),
            },
        ]
        supply_terms.append(make_supply_record(simulator.price, **pair_key))
        shelf_lives.append(
            {"product_id": product_id, "shelf_life_days": shelf_life - 1}
        )
        prices.append(
            {**pair_key, "price": simulator.price, "storage_cost": simulator.storage}
        )

    plans = compute_optimal_plans(
        spark, [], inventory, prices, forecast, supply_terms, shelf_lives
    )
    assert (
        len(plans) == len(simulators)
        and sum(plan.order_count > 1 for plan in plans) > 20
    )
    for plan in plans:
        simulator = simulators[plan.product_id]
        assert plan.plan_cost == pytest.approx(
            simulator.cost(plan.deliveries)
        ), simulator
        assert plan.plan_cost == pytest.approx(simulator.cost()), simulator
        assert plan.cost_without_orders == pytest.approx(
            simulator.cost([0] * HORIZON.days)
        ), simulator


def test_restock_plan_falls_back_to_sales_history_and_retains_all_pairs(spark):
    sales = [
        sale(sales_date=day("2025-01-25"), sales_quantity=6, product_id=n)
        for n in (1, 2)
    ]
    inventory_fields = {
        "stock_levels": 0,
        "warehouse_capacity": 50,
        "supplier_lead_time_days": 2,
    }
    inventory = [record(**inventory_fields), record(product_id=2, **inventory_fields)]
    forecast = [record(product_id=3, sales_date=HISTORY.next_day, prediction=4.0)]
    prices = [record(storage_cost=0.01)]
    plans = compute_optimal_plans(
        spark, sales, inventory, prices, forecast, [make_supply_record(10.0)], []
    )
    assert [
        (plan.status, plan.forecast_source, plan.forecast_units, plan.deliveries)
        for plan in plans
    ] == [
        ("ready", "history", 21, [0, 0, 15, 0, 0, 0, 0]),
        ("no_cost_data", "history", 21, None),
        ("no_stock_data", "plan", 4, None),
    ]


def test_plan_horizon_ignores_sentinel_dates(spark):
    dates = ["1970-01-01", "2025-02-10", "2025-03-05", "2099-12-31"]
    plan_df = make_df(
        spark, FORECAST, [{}, *({"sales_date": day(date_str)} for date_str in dates)]
    )
    assert get_plan_horizon(plan_df, HISTORY) == HistoryRange(
        day("2025-01-27"), day("2025-03-05")
    )
    assert get_plan_horizon(plan_df.limit(0), HISTORY).days == 28


def test_logs_warning_for_sales_outside_history(spark, caplog):
    log_sales_outside_history(
        make_demand_df(spark, sale(), sale(sales_date=day("2025-02-01"))), HISTORY
    )
    assert (
        "omit 2 sales outside 2025-01-01 to 2025-01-26, 1 of them later" in caplog.text
    )


def test_transfers_match_largest_deficit_with_largest_surplus(spark):
    stock_and_rate_by_store = {
        1: (0, 4),
        2: (1, 2),
        3: (9, 1),
        4: (5, 0),
        5: (50, 0),
        6: (3, 0),
    }
    policy_fields = {
        "supplier_lead_time_days": 2,
        "reorder_point": 3,
        "warehouse_capacity": 7,
    }
    inventory, sales = [], []
    for store_id, (stock_level, daily_rate) in stock_and_rate_by_store.items():
        expiry = HISTORY.last_day if store_id == 5 else None
        inventory.append(
            record(
                store_id=store_id,
                stock_levels=stock_level,
                expiry_date=expiry,
                **policy_fields,
            )
        )
        sales.append(
            sale(
                store_id=store_id,
                sales_date=HISTORY.last_day,
                sales_quantity=daily_rate,
            )
        )
    transfers_df = plan_stock_transfers(
        make_demand_df(spark, *sales), make_df(spark, INVENTORY, inventory), HISTORY
    )
    assert to_sorted_tuples(transfers_df) == [(1, 3, 1, 6), (1, 4, 1, 1), (1, 4, 2, 1)]


def simulate_reorder_policy(
    daily_demand: list[int], reorder_point: int, capacity: int, lead_days: int
) -> tuple:
    on_hand = capacity
    orders = []
    lost_sales = []
    closing_stock = []
    for day_index, demand in enumerate(daily_demand):
        on_hand += sum(units for due_day, units in orders if due_day == day_index)
        lost_sales.append(max(demand - on_hand, 0))
        on_hand = max(on_hand - demand, 0)
        stock_position = on_hand + sum(
            units for due_day, units in orders if due_day > day_index
        )
        if stock_position <= reorder_point and stock_position < capacity:
            orders.append((day_index + lead_days, capacity - stock_position))
        closing_stock.append(on_hand)
    fill_rate = 1 - sum(lost_sales) / sum(daily_demand) if sum(daily_demand) else None
    stockout_days = sum(map(bool, lost_sales))
    return (
        sum(daily_demand),
        sum(lost_sales),
        stockout_days,
        len(orders),
        statistics.fmean(closing_stock),
        fill_rate,
    )


def test_policy_replay_matches_daily_simulation(spark):
    rng = random.Random(9)
    sales = []
    inventory = []
    expected = []
    for product_id in range(80):
        daily_sales = [
            1,
            *rng.choices([0, 0, -2, 1, 3, 9], k=rng.randrange(HISTORY.days)),
        ]
        daily_sales[0] = rng.choice([1, -1])
        current_point = rng.randint(-1, 9)
        capacity = rng.randint(-1, 12)
        lead_days, last_day = rng.choice([0, 2, 5, 99]), HISTORY.last_day
        sales += [
            sale(
                product_id=product_id,
                sales_date=last_day - timedelta(offset),
                sales_quantity=units,
            )
            for offset, units in enumerate(reversed(daily_sales))
            if units
        ]
        policy_fields = {
            "warehouse_capacity": capacity,
            "supplier_lead_time_days": lead_days,
        }
        inventory.append(
            record(
                product_id=product_id,
                stock_levels=0,
                reorder_point=current_point,
                **policy_fields,
            )
        )
        suggested_point = (
            statistics.fmean(daily_sales) * lead_days
            + 1.645 * statistics.pstdev(daily_sales) * lead_days**0.5
        )
        daily_demand = [max(units, 0) for units in daily_sales]
        for policy, reorder_point in {
            "current": current_point,
            "suggested": math.floor(max(suggested_point + 1e-9, 0)),
        }.items():
            metrics = simulate_reorder_policy(
                daily_demand, reorder_point, max(capacity, 0), max(lead_days, 1)
            )
            expected.append((product_id, 10, policy, reorder_point, *metrics))
    input_dfs = make_demand_df(spark, *sales), make_df(spark, INVENTORY, inventory)
    assert_same_rows(replay_reorder_policies(*input_dfs, HISTORY), expected)
