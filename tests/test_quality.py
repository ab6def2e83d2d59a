"""Test that quality checks detect injected errors and estimates stay within their error bounds."""

import numpy as np
import pytest

from shelfcast.quality import coercion, queries, report, violations
from shelfcast.quality.assertions import AcceptedValues, NotNull, Unique, check_table
from shelfcast.quality.profile import measure_percentiles
from shelfcast.schemas import DEMAND, INVENTORY, PRICING, to_string_schema
from shelfcast.sources.warehouse import read_source
from tests.support import (
    as_pandas,
    assert_same_rows,
    make_demand_df,
    make_df,
    record,
    sale,
    to_sorted_tuples,
)


def test_assertions_count_violating_rows_values_and_keys(spark):
    df = make_demand_df(
        spark,
        *[sale(product_id=None, sales_quantity=7)] * 3,
        sale(product_id=2, sales_quantity=None),
        sale(product_id=3, sales_quantity=8),
    )
    assertions = [
        NotNull("product_id"),
        NotNull("price"),
        AcceptedValues("sales_quantity", (0, 1)),
        Unique(("product_id", "store_id")),
    ]
    assert to_sorted_tuples(check_table(df, assertions)) == [
        ("accepted_values", "sales_quantity", 2, False),
        ("not_null", "price", 0, True),
        ("not_null", "product_id", 3, False),
        ("unique", "product_id,store_id", 1, False),
    ]
    assert assertions[0].violations(df).count() == 3
    assert to_sorted_tuples(assertions[2].violations(df)) == [(7, 3), (8, 1)]
    assert to_sorted_tuples(assertions[3].violations(df)) == [(None, 10, 3)]


def test_validate_demand_preserves_all_rows(spark, awkward_dir):
    demand_df = read_source(spark, awkward_dir, "demand")
    valid_df, invalid_df = violations.validate_demand(demand_df)
    assert_same_rows(valid_df.union(invalid_df.drop("failed_columns")), demand_df)


def test_cast_failures_keep_raw_values_and_list_failed_columns(spark):
    # The malformed values are synthetic test data.
    rows = [{"price": "$4", "promotions": "yes"}, {"price": "N/A"}, {"price": "4"}]
    failures_df = coercion.find_rows_with_cast_failures(
        make_df(spark, to_string_schema(DEMAND), rows), DEMAND
    )
    assert to_sorted_tuples(failures_df.select("price", "lost_columns")) == [
        ("$4", ["price", "promotions"])
    ]


def test_report_has_per_table_and_cross_table_sections(spark):
    tables = {
        "demand": make_demand_df(
            spark, sale(), sale(), sale(product_id=2, price=-1.0, promotions=None)
        ),
        "inventory": make_df(spark, INVENTORY, []),
        "pricing": make_df(spark, PRICING, [record()]),
    }
    lines = report.render_markdown(
        report.quality_findings(tables).collect()
    ).splitlines()
    headings = [line for line in lines if line.startswith("## ")]
    assert headings == ["## demand", "## inventory", "## pricing", "## Across tables"]
    assert {
        "- Rows: 3",
        "- Repeats of an earlier row: 1",
        "- Nulls in `promotions`: 1 (33.3%)",
        "- Values below zero in `price`: 1",
        "- Dates in `sales_date`: 2024-03-05 to 2024-03-05",
        "- Dates in `expiry_date`: n/a to n/a",
        "- Sold products without a pricing record: 1 (50.0%)",
    } <= set(lines)


def assert_within_rank_error(values: np.ndarray, row) -> None:
    quantile, count = row.pct / 100, len(values)
    assert (row.value_count, row.min_value, row.max_value) == (
        count,
        values.min(),
        values.max(),
    )
    assert row.approx_value in values
    assert (values < row.approx_value).sum() <= (quantile + 0.001) * count
    assert (values <= row.approx_value).sum() >= (quantile - 0.001) * count


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_percentiles_of_every_measure_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = queries.approx_column_quantiles(spark, data_dir).collect()
    table_names = ("demand", "inventory", "pricing")
    sources = {
        name: as_pandas(read_source(spark, data_dir, name)) for name in table_names
    }
    assert len(estimates) == 16 * 5
    for row in estimates:
        assert_within_rank_error(
            sources[row.table_name][row.column_name].dropna().to_numpy(), row
        )


def test_percentiles_stay_within_rank_error_when_merging_many_sketches(spark):
    df = spark.range(0, 200_000, numPartitions=64).selectExpr(
        "id * id AS x", "int(NULL) AS y"
    )
    estimates = measure_percentiles(df).collect()
    assert {row.column_name for row in estimates} == {"x"}
    for row in estimates:
        assert_within_rank_error(np.arange(200_000) ** 2, row)
