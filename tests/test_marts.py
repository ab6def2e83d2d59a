"""Test the marts on small inputs with hand-computed expected results."""

from shelfcast.marts import features, overview, periodic
from shelfcast.marts.cleaning import CLEAN_DEMAND, clean_demand
from shelfcast.marts.point_in_time import demand_pricing_as_of
from shelfcast.marts.staging import Staging
from shelfcast.schemas import INVENTORY, PRICING, PRICING_FEED
from tests.support import (
    day,
    make_demand_df,
    make_df,
    utc_timestamp,
    record,
    sale,
    to_sorted_tuples,
)


def test_weekly_sales_splits_week_at_year_boundary(spark):
    demand_df = make_demand_df(
        spark,
        sale(
            sales_date=day("2024-12-31"), sales_quantity=6, price=1.0, promotions=True
        ),
        sale(
            sales_date=day("2024-12-31"), sales_quantity=-3, price=1.01, promotions=True
        ),
        sale(sales_date=day("2025-01-01"), sales_quantity=None, promotions=None),
        sale(sales_date=None, price=None),
    )
    assert to_sorted_tuples(periodic.weekly_sales(demand_df)) == [
        (1, 10, None, None, 1, None, None, 0),
        (1, 10, "2024-53", day("2024-12-31"), 3, 1.01, 2.97, 2),
        (1, 10, "2025-00", day("2025-01-01"), None, 2.0, None, 0),
    ]


def test_dominant_trend_counts_nulls_and_breaks_ties_by_code_point(spark):
    trends = {
        1: ["Stable", "Stable", "Increasing"],
        2: ["stable", "Stable"],
        3: [None, "Stable"],
        4: ["😀", "ｚ"],
        None: ["Stable"],
    }
    rows = [
        sale(product_id=key, demand_trend=trend)
        for key in trends
        for trend in trends[key]
    ]
    mart_df = periodic.monthly_sales(make_demand_df(spark, *rows))
    dominant_trends = dict(
        mart_df.select("product_id", "dominant_demand_trend").collect()
    )
    assert dominant_trends == {1: "Stable", 2: "Stable", 3: None, 4: "ｚ", None: None}


def test_duplicate_join_keys_do_not_fan_out_overview_rows(spark):
    demand_df = make_demand_df(
        spark, sale(), sale(), sale(product_id=2), sale(product_id=None)
    )
    inventory_rows = [
        record(stock_levels=100),
        record(stock_levels=51),
        record(product_id=2),
    ]
    pricing_rows = [
        record(price=18.0),
        record(price=22.0),
        record(product_id=None, price=1.0),
    ]
    mart_df = overview.product_store_overview(
        demand_df,
        make_df(spark, INVENTORY, inventory_rows),
        make_df(spark, PRICING, pricing_rows),
    )
    columns = [
        "avg_stock_levels",
        "has_inventory_data",
        "avg_listed_price",
        "rows_with_pricing_data",
    ]
    assert to_sorted_tuples(mart_df.select("product_id", *columns)) == [
        (None, None, False, None, 0),
        (1, 75.5, True, 20.0, 2),
        (2, None, False, None, 0),
    ]


def test_demand_features_for_priced_unpriced_and_zero_price_sales(spark):
    demand_df = make_demand_df(
        spark,
        sale(sales_quantity=5, price=22.0, promotions=True),
        sale(product_id=2, price=0.0),
        sale(product_id=3, promotions=True),
    )
    pricing_rows = [
        record(price=18.0, competitor_prices=24.0, elasticity_index=1.0),
        record(price=22.0, competitor_prices=26.0, elasticity_index=2.0),
        record(product_id=2, price=4.0, competitor_prices=0.0, elasticity_index=-0.5),
    ]
    mart_df = features.demand_features(demand_df, make_df(spark, PRICING, pricing_rows))
    assert to_sorted_tuples(
        mart_df.select("product_id", "external_factors", *mart_df.columns[-6:])
    ) == [
        (1, "Unknown", True, -0.12, 0.0909, 1, 110.0, 1.5),
        (2, "Unknown", True, None, None, 0, 0.0, 0.0),
        (3, "Unknown", False, None, None, 1, 2.0, 0.0),
    ]


def test_price_applies_from_first_midnight_at_or_after_effective_time(spark):
    feed_rows = [
        record(message_id=1, effective_at=utc_timestamp("2024-03-02"), price=1.0),
        record(message_id=2, effective_at=utc_timestamp("2024-03-02"), price=2.0),
        record(
            message_id=0,
            effective_at=utc_timestamp("2024-03-03 00:00:00.000001"),
            price=None,
        ),
    ]
    demand_df = make_demand_df(
        spark, *(sale(sales_date=day(f"2024-03-0{n}")) for n in (1, 2, 3, 4))
    )
    priced_df = demand_pricing_as_of(
        demand_df, make_df(spark, PRICING_FEED, feed_rows)
    ).orderBy("sales_date")
    effective_prices = [(row.message_id, row.list_price) for row in priced_df.collect()]
    assert effective_prices == [(None, None), (2, 2.0), (2, 2.0), (0, None)]


def test_staging_views_have_fixed_columns(spark):
    pricing_df = make_df(spark, PRICING, []).selectExpr("*", "1 AS extra")
    clean_df = clean_demand(
        make_demand_df(spark, sale()).selectExpr("*", "1 AS `till no.`"), pricing_df
    )
    Staging.over(clean_df, make_df(spark, INVENTORY, []), pricing_df).publish()
    views = {
        "stg_demand": CLEAN_DEMAND,
        "stg_inventory": INVENTORY,
        "stg_pricing": PRICING,
    }
    assert all(
        spark.table(view).columns == schema.names for view, schema in views.items()
    )


def test_marts_match_declared_schemas(spark):
    demand_df = make_demand_df(spark)
    cases = [
        (periodic.weekly_sales(demand_df), periodic.WEEKLY_SALES),
        (periodic.monthly_sales(demand_df), periodic.MONTHLY_SALES),
        (periodic.compute_monthly_subtotals(demand_df), periodic.MONTHLY_SUBTOTALS),
        (
            features.demand_features(demand_df, make_df(spark, PRICING, [])),
            features.DEMAND_FEATURES,
        ),
    ]
    for mart_df, declared_schema in cases:
        assert mart_df.schema.simpleString() == declared_schema.simpleString()
