"""Test physical plans for column pruning, predicate pushdown, and scan and shuffle counts."""

import re

import pytest

from shelfcast.catalog import get_all_queries
from shelfcast.marts.features import demand_features
from shelfcast.sales import anomalies, assortment, effects
from shelfcast.sources.extracts import EXTRACT_FORMATS, cast_extract_columns
from shelfcast.sources.warehouse import read_source
from tests.support import get_physical_plan, settings


@pytest.fixture
def plan_of(spark, sample_dir):
    def get_query_plan(name: str, broadcast_bytes: int = -1) -> str:
        options = {
            "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
            "spark.sql.maxMetadataStringLength": "10000",
        }
        with settings(spark, options):
            return get_physical_plan(get_all_queries()[name](spark, sample_dir))

    return get_query_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("header_audit", 0),
        ("weekly_sales", 1),
        ("duplicate_rows", 1),
        ("monthly_sales", 2),
        ("demand_features", 2),
        ("demand_pricing_as_of", 2),
        ("lag_rolling_features", 2),
        ("weekly_series_filled", 2),
        ("intermittent_forecast", 2),
        ("smoothed_weekly_forecast", 2),
        ("stock_cover", 2),
        ("product_store_overview", 3),
        ("sales_gaps", 3),
    ],
)
def test_shuffle_count_with_broadcast_disabled(plan_of, name, expected):
    plan = plan_of(name)
    assert count_shuffles(plan) == expected and "Broadcast" not in plan


def test_demand_features_broadcasts_small_pricing_table(plan_of):
    plan = plan_of("demand_features", broadcast_bytes=10**7)
    assert count_shuffles(plan) == 1 and "BroadcastHashJoin" in plan


def test_forecast_prunes_columns_and_pushes_down_date_filter(plan_of):
    plan = plan_of("smoothed_weekly_forecast")
    columns = re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    assert (
        columns
        == "product_id:bigint,sales_date:date,store_id:bigint,sales_quantity:bigint"
    )
    assert "GreaterThanOrEqual(sales_date,2023-01-02)" in plan


def test_split_cutoff_filter_is_pushed_down(plan_of):
    assert "LessThan(sales_date," in plan_of("top_null_columns")


@pytest.mark.parametrize("name", ["approx_best_sellers"])
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .* Partial", plan_of(name))


def count_scans(df, job) -> float:
    """Count how many times ``job`` scans ``df``, using a ``mapInArrow`` step that blocks pushdown."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    job(df.mapInArrow(count_rows, df.schema)).collect()
    return rows_read.value / df.count()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (assortment.best_sellers, 1),
        (effects.factor_effects, 1),
        (anomalies.demand_outliers, 2),
    ],
)
def test_demand_scan_count(spark, sample_dir, job, expected):
    assert count_scans(read_source(spark, sample_dir, "demand"), job) == expected


@pytest.mark.parametrize("extract", EXTRACT_FORMATS, ids=lambda extract: extract.table)
def test_cast_codegen_stays_below_jit_method_size_limit(
    spark, sample_dir, extract, capsys
):
    cast_extract_columns(
        read_source(spark, sample_dir, f"{extract.table}_raw"), extract
    ).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8_000
