"""Tests for CSV extracts, store uploads, the warehouse and scratch space.

All file contents in these tests, including malformed ones, are synthetic.
"""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from shelfcast.errors import ColumnError
from shelfcast.functions.parsing import ParseOptions
from shelfcast.schemas import DEMAND, DEMAND_FILES, DOUBLE
from shelfcast.sources import scratch
from shelfcast.sources.extracts import (
    DEMAND_EXTRACT,
    Extracts,
)
from shelfcast.sources.replay import deliveries, unordered_deliveries
from shelfcast.sources.uploads import LINES_PER_BLOCK, load_uploads, parse_uploads
from shelfcast.sources.warehouse import read_source
from tests.support import (
    assert_same_rows,
    day,
    make_demand_df,
    make_df,
    sale,
    to_sorted_tuples,
)

REQUIRED_HEADER = "Sales Date,Sales Quantity,Price,Promotions"


def make_uploads_df(spark, *csv_texts: str):
    rows = [
        {"file_id": i, "file_name": "f.csv", "csv_text": text}
        for i, text in enumerate(csv_texts)
    ]
    return make_df(spark, DEMAND_FILES, rows)


def test_extract_validates_and_maps_columns_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{REQUIRED_HEADER}\n2024-01-01,1,-999,No\n")
    (tmp_path / "b.csv").write_text(
        "Promotions,Price,(Date),Sales Quantity\nNo,3,2.1.2024,4\n"
    )
    extracts = Extracts(
        {"demand": str(tmp_path)}, spellings=ParseOptions(("d.M.yyyy",), ("-999",))
    )
    typed_df = extracts.typed(spark, DEMAND_EXTRACT).select(
        "sales_date", "sales_quantity", "price"
    )
    assert to_sorted_tuples(typed_df) == [
        (day("2024-01-01"), 1, None),
        (day("2024-01-02"), 4, 3.0),
    ]
    (tmp_path / "c.csv").write_text("Date,Price,Promotions\n")
    with pytest.raises(ColumnError, match="lacks sales_quantity"):
        extracts.typed(spark, DEMAND_EXTRACT)


def test_replace_overwrites_table_schema_and_rows(spark, warehouse):
    warehouse.replace("things", make_demand_df(spark, sale()))
    warehouse.replace("things", spark.range(2))
    assert to_sorted_tuples(warehouse.read("things")) == [(0,), (1,)]


def test_failed_write_preserves_existing_table(spark, warehouse):
    warehouse.replace("things", spark.range(2))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        warehouse.replace("things", spark.range(9).selectExpr("1 / (id - 8) AS ratio"))
    warehouse.replace("things", warehouse.read("things").selectExpr("id + 1 AS next"))
    assert to_sorted_tuples(warehouse.read("things")) == [(1,), (2,)]
    assert [entry.name for entry in Path(warehouse.root).iterdir()] == [
        "things.parquet"
    ]


def test_rejected_files_and_quarantined_lines_are_stored_with_reason(spark, warehouse):
    valid_header_csv = f'{REQUIRED_HEADER}\n2024-01-01,1,2,No\n\n1,2,3,4,5\n2024-01-02,"2\n2024-01-03,"3"\n'
    uploads_df = make_uploads_df(
        spark, valid_header_csv, "", f"{REQUIRED_HEADER}, PRICE\n1", "Price\n1"
    )
    valid_df, rejected_df, quarantined_df = load_uploads(uploads_df, warehouse)
    assert to_sorted_tuples(valid_df.select("line_no", "sales_quantity", "price")) == [
        (2, 1, 2.0),
        (6, 3, None),
    ]
    assert to_sorted_tuples(rejected_df.select("file_id", "status")) == [
        (1, "empty"),
        (2, "collision"),
        (3, "missing_required"),
    ]
    assert to_sorted_tuples(quarantined_df) == [
        (0, 4, "too_many_cells", "1,2,3,4,5"),
        (0, 5, "unclosed_quote", '2024-01-02,"2'),
    ]


def test_parse_uploads_handles_embedded_quotes(spark):
    expected_by_raw = {
        '"a,""b"""': 'a,"b"',
        '12" pizza': '12" pizza',
        '""""': '"',
        '"' + 'x""' * 9999 + '"': 'x"' * 9999,
    }
    csv_text = f"Demand Trend,{REQUIRED_HEADER}\n" + "\n".join(expected_by_raw)
    rows = (
        parse_uploads(make_uploads_df(spark, csv_text))
        .rows.orderBy("line_no")
        .collect()
    )
    assert [row.demand_trend for row in rows] == list(expected_by_raw.values())


def test_line_numbers_are_continuous_across_upload_blocks(spark):
    line_numbers = range(2, 2 * LINES_PER_BLOCK + 5)
    csv_text = "\n".join(
        [REQUIRED_HEADER, *(f",{line_no}" for line_no in line_numbers)]
    )
    parsed_df = parse_uploads(make_uploads_df(spark, csv_text)).rows
    assert to_sorted_tuples(parsed_df.select("line_no", "sales_quantity")) == [
        (n, n) for n in line_numbers
    ]


@pytest.mark.parametrize("cut", [deliveries, unordered_deliveries])
def test_replay_delivers_each_row_exactly_once(spark, awkward_dir, cut):
    feed_df = read_source(spark, awkward_dir, "demand_feed")
    batches = [to_sorted_tuples(batch_df) for batch_df in cut(feed_df, 3)]
    assert all(batches)
    assert_same_rows([row for batch in batches for row in batch], feed_df)


def test_scratch_data_is_written_to_checkpoint_dir_and_cleaned_up(spark):
    checkpoint_dir = Path(urlparse(scratch.get_checkpoint_folder(spark)).path)
    retained_df = scratch.materialize(spark.range(2), "numbers")
    with scratch.materialized(spark.range(3), "numbers") as temp_df:
        temp_file = Path(urlparse(temp_df.inputFiles()[0]).path)
        assert temp_file.is_relative_to(checkpoint_dir) and temp_df.count() == 3
    assert not temp_file.exists()
    assert retained_df.count() == 2


def test_uses_configured_checkpoint_dir():
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=None
    )
    assert scratch.get_checkpoint_folder(session) == "hdfs:///shared"


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
