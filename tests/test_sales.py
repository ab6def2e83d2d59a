"""Tests for sales analysis edge cases and the accuracy of approximate counts."""

import pytest

from shelfcast.sales import anomalies, assortment, effects, queries
from shelfcast.schemas import INVENTORY, PRICING
from tests.support import (
    day,
    make_demand_df,
    make_df,
    run_duckdb,
    sale,
    to_sorted_tuples,
)


def test_outlier_detection_uses_interpolated_median(spark):
    quantities = [1, 1, 2, 2, 2, 3, 3, 4, 8, 9]
    rows = [sale(sales_quantity=units) for units in quantities]
    rows += [sale(product_id=2, sales_quantity=units) for units in quantities[1:]]
    rows += [sale(product_id=3, sales_quantity=units) for units in [5] * 10 + [500]]
    outliers_df = anomalies.demand_outliers(make_demand_df(spark, *rows)).drop(
        "store_id", "sales_date"
    )
    assert to_sorted_tuples(outliers_df) == [(1, 9, 2.5, 1.0, 6.5)]


def test_longest_sales_gap_breaks_ties_by_earliest_date(spark):
    rows = [
        sale(sales_date=day(f"2024-03-0{day_of_month}"))
        for day_of_month in (1, 2, 2, 5, 8)
    ]
    rows.append(sale(sales_date=day("2024-03-03"), sales_quantity=0))
    gaps_df = anomalies.sales_gaps(
        make_demand_df(spark, *rows), make_df(spark, INVENTORY, [])
    )
    assert to_sorted_tuples(gaps_df) == [(1, 10, 4, 3, 2, 2, day("2024-03-03"), None)]


def test_elasticity_controls_for_store_price_level(spark):
    rows = [
        sale(
            store_id=store_id,
            price=base_price * multiplier,
            sales_quantity=base_units // multiplier**2,
        )
        for store_id, base_price, base_units in [(1, 1.0, 64), (2, 50.0, 6400)]
        for multiplier in [1, 2, 4, 8] * 3
    ]
    elasticity_df = effects.fit_price_elasticity(
        make_demand_df(spark, *rows), make_df(spark, PRICING, [])
    )
    assert to_sorted_tuples(elasticity_df) == [(1, 24, 2, 2.0, None)]


def test_best_seller_threshold_includes_exactly_two_percent_share(spark):
    rows = [sale(product_id=product_id) for product_id in range(50)]
    rows += [sale(product_id=product_id, store_id=11) for product_id in range(51)]
    best_sellers_df = assortment.best_sellers(make_demand_df(spark, *rows))
    assert to_sorted_tuples(best_sellers_df) == [
        (10, product_id, 1, 50) for product_id in range(50)
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_distinct_products_is_within_tolerance_at_every_grain(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exact_counts = run_duckdb(
        data_dir,
        """SELECT ['store+month', 'store', 'month', 'total'][grouping(store_id, m) + 1],
            store_id, m, count(*), count(DISTINCT product_id)
        FROM (SELECT *, strftime(sales_date, '%Y-%m') AS m FROM demand)
        WHERE product_id NOTNULL AND store_id NOTNULL AND m NOTNULL GROUP BY CUBE (store_id, m)""",
    )
    estimates = to_sorted_tuples(queries.approx_distinct_products(spark, data_dir))
    for estimate, expected in zip(
        estimates, to_sorted_tuples(exact_counts), strict=True
    ):
        assert estimate[:4] == expected[:4]
        assert estimate[4] == pytest.approx(expected[4], rel=0.05, abs=2)


def test_total_assortment_deduplicates_products_across_stores(spark):
    demand_df = spark.range(400_000).selectExpr(
        "id div 4 AS product_id", "id % 8 AS store_id", "DATE'2024-01-01' AS sales_date"
    )
    sizes_df = assortment.estimate_assortment_sizes(
        assortment.assortment_sketches(demand_df)
    )
    for row in sizes_df.collect():
        expected = 100_000 if row.store_id is None else 50_000
        assert row.approx_products == pytest.approx(expected, rel=0.05)
