"""Test that large tables are repartitioned into chunks before grouping, with identical results."""

import re

import pytest
from pyspark.sql import functions as F

from shelfcast.catalog import get_all_queries
from shelfcast.operators.portions import Portions
from shelfcast.settings import HOT_KEY_ROWS, TASK_INPUT_BYTES
from shelfcast.sources.warehouse import read_source
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    settings,
    to_sorted_tuples,
)

CHUNKED_QUERIES = [
    "sales_gaps",
    "factor_effects",
    "duplicate_rows",
    "quality_report",
    "duplicate_keys",
    "safety_stock_levels",
    "lag_rolling_features",
    "source_assertions",
]


def test_chunk_count_scales_with_table_size(spark):
    small, large, larger = (
        Portions.of(spark.range(2**power)).count for power in (4, 30, 32)
    )
    assert (small, larger) == (1, 4 * large)


def test_hot_key_rows_are_pre_aggregated_before_shuffle(spark):
    df = spark.range(3_000).selectExpr("if(id % 3 = 0, id, NULL) AS `a.key`")
    with settings(spark, {HOT_KEY_ROWS: "500"}):
        repartitioned_df, hot_key_df = Portions(4).for_grouping(df, ["a.key"])
        counts_df = Portions(4).aggregate(df, ["a.key"], F.count("*"))
    assert (repartitioned_df.count(), hot_key_df.count()) == (1_000, 2_000)
    assert "Exchange" not in get_physical_plan(hot_key_df)
    assert to_sorted_tuples(counts_df) == [
        (None, 2_000),
        *((key, 1) for key in range(0, 3_000, 3)),
    ]


@pytest.mark.parametrize("name", CHUNKED_QUERIES)
def test_query_processes_large_demand_table_in_chunks(spark, awkward_dir, name):
    query = get_all_queries()[name]
    expected = to_sorted_tuples(query(spark, awkward_dir))
    with settings(spark, {TASK_INPUT_BYTES: "4000", HOT_KEY_ROWS: "3"}):
        num_chunks = Portions.of(read_source(spark, awkward_dir, "demand")).count
        result_df = query(spark, awkward_dir)
        assert num_chunks > 1 and re.search(
            rf" {num_chunks}\), REPARTITION_BY_NUM", get_physical_plan(result_df)
        )
        assert_same_rows(result_df, expected)
