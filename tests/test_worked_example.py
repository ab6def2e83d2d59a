"""End-to-end tests from 17 synthetic, dirty CSV rows to reports, with hand-computed results."""

import math
from datetime import date

import pytest

from shelfcast.catalog import get_all_queries
from shelfcast.plans import loading
from shelfcast.plans.refresh import Refresh
from shelfcast.schemas import DEMAND_FEED, INVENTORY_FEED
from shelfcast.sources.extracts import (
    EXTRACT_FORMATS,
    INVENTORY_EXTRACT,
    PRICING_EXTRACT,
    Extracts,
)
from shelfcast.sources.warehouse import Warehouse
from tests.support import day, make_df, utc_timestamp, record, sale, to_sorted_tuples

DEMAND_CSV = """\
Product ID,Date,Store ID,Sales Quantity,Price,Promotions,\
Seasonality Factors,External Factors,Demand Trend,Customer Segments
1,2024-01-01,10,10,20.00,Yes,Holiday,Weather,Stable,Regular
1,2024-01-07,10,5,22.00,No,None,,Increasing,Regular
1,2024-01-08,10,0,24.00,Yes,Holiday,None,Increasing,Premium
2,2024-02-01,10,4,10.00,No,,Weather,Stable,Budget
2,2024-02-01,10,4,10.00,No,,Weather,Stable,Budget
1,2024-03-04,20,8,30.00,yes,Festival,Weather,Stable,Budget
1,2024-03-05,20,-2,abc,No,Festival,Weather,Decreasing,Budget
3,2024-12-30,10,6,0.00,Yes,Holiday,Weather,,Regular
3,2024-12-30,10,3,5.00,No,Holiday,Weather,,Regular
3,2025-01-01,10,7,5.00,No,Holiday,Weather,Stable,Wholesale
"""

INVENTORY_CSV = f"""{INVENTORY_EXTRACT.header}
1,10,100,5,2,40,2024-06-01,1000,3
1,10,51,6,3,45,2024-07-01,1000,4
2,10,,7,1,20,not-a-date,500,2
"""

PRICING_CSV = f"""{PRICING_EXTRACT.header}
1,10,18.00,24.00,5,100,4,2.5,1.0,1.0
1,10,22.00,26.00,15,120,3,3.5,1.0,2.0
3,10,4.00,0.00,0,50,5,1.0,0.5,-0.5
9,10,7.00,8.00,0,10,2,0.0,0.5,1.0
"""

MARTS = {
    "weekly_sales": [
        (1, 10, "2024-01", "2024-01-01", 15, 21.0, 310.0, 1),
        (1, 10, "2024-02", "2024-01-08", 0, 24.0, 0.0, 1),
        (1, 20, "2024-10", "2024-03-04", 6, 30.0, 240.0, 0),
        (2, 10, "2024-05", "2024-02-01", 8, 10.0, 80.0, 0),
        (3, 10, "2024-53", "2024-12-30", 9, 2.5, 15.0, 1),
        (3, 10, "2025-00", "2025-01-01", 7, 5.0, 35.0, 0),
    ],
    "monthly_sales": [
        (1, 10, "2024-01", 15, 22.0, 310.0, 2, "Increasing"),
        (1, 20, "2024-03", 6, 30.0, 240.0, 0, "Decreasing"),
        (2, 10, "2024-02", 8, 10.0, 80.0, 0, "Stable"),
        (3, 10, "2024-12", 9, 2.5, 15.0, 1, None),
        (3, 10, "2025-01", 7, 5.0, 35.0, 0, "Stable"),
    ],
    "product_store_overview": [
        (1, 10, 15, 22.0, 310.0, 1.5, 2, 3, 3, 75.5, 5.5, 2.5, 42.5, 1000.0)
        + (20.0, 25.0, 10.0, 1.5, True, True),
        (1, 20, 6, 30.0, 240.0, None, 0, 0, 2, *[None] * 9, False, False),
        (2, 10, 8, 10.0, 80.0, None, 0, 0, 2, None, 7.0, 1.0, 20.0, 500.0, *[None] * 4)
        + (False, False),
        (
            3,
            10,
            16,
            3.33,
            50.0,
            -0.5,
            1,
            3,
            3,
            *[None] * 5,
            4.0,
            0.0,
            0.0,
            -0.5,
            False,
            True,
        ),
    ],
}


def safety_stock(daily_units: list[int], days: int, lead_days: float) -> float:
    variance = (
        sum(units**2 for units in daily_units) / days - (sum(daily_units) / days) ** 2
    )
    return 1.645 * math.sqrt(variance * lead_days)


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory) -> Warehouse:
    data_dir = tmp_path_factory.mktemp("example")
    for table, csv_text in zip(
        loading.SOURCE_TABLES, (DEMAND_CSV, INVENTORY_CSV, PRICING_CSV)
    ):
        (data_dir / f"{table}.csv").write_text(csv_text)
    extracts = Extracts.in_folder(str(data_dir))
    warehouse = Warehouse(spark, str(data_dir / "tables"))
    Refresh(extracts, warehouse).run(stop_after="mart_tests")

    late_sales = [
        sale(message_id=n, product_id=n, sales_date=day("2024-12-30"))
        for n in (3, 3, 4)
    ]
    stock_levels = {"01": 4, "02": 0, "03": -1, "04 12:00": 9, "07": 0}
    readings = [
        record(
            message_id=n,
            counted_at=utc_timestamp(f"2025-02-{day_and_time}"),
            stock_levels=level,
        )
        for n, (day_and_time, level) in enumerate(stock_levels.items())
    ]
    warehouse.replace_all(
        {
            "demand_feed": make_df(spark, DEMAND_FEED, late_sales),
            "inventory_feed": make_df(spark, INVENTORY_FEED, readings),
            **{
                f"{extract.table}_raw": extracts.cells(spark, extract)
                for extract in EXTRACT_FORMATS
            },
        }
    )
    return warehouse


def stringify_dates(df) -> list[tuple]:
    return [
        tuple(str(value) if isinstance(value, date) else value for value in row)
        for row in to_sorted_tuples(df)
    ]


@pytest.mark.parametrize("name", MARTS)
def test_mart_matches_expected_rows(example, name):
    assert stringify_dates(example.read(name)) == MARTS[name]


def test_only_unparseable_price_fails_mart_assertion(example):
    results_df = example.read("mart_tests")
    failed_df = results_df.filter("NOT passed").select(
        "mart", "column_name", "failures"
    )
    assert (results_df.count(), to_sorted_tuples(failed_df)) == (
        17,
        [("demand_features", "revenue", 1)],
    )


def test_load_reports_every_column_with_missing_values(example):
    profile_df = loading.describe_tables(
        {name: example.read(name) for name in loading.SOURCE_TABLES}
    )
    incomplete_df = profile_df.filter("filled_count < row_count").select(
        "column_name", "filled_count"
    )
    assert profile_df.count() == 29
    assert dict(incomplete_df.collect()) == {
        "price": 9,
        "promotions": 9,
        "seasonality_factors": 7,
        "external_factors": 8,
        "demand_trend": 8,
        "stock_levels": 2,
        "expiry_date": 2,
    }
