"""Test that incremental tables are independent of message batching, ordering and duplication."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfcast.incremental import duckdb_sql
from shelfcast.incremental.inventory import CurrentInventory
from shelfcast.incremental.sales_marts import MonthlySalesMart, WeeklySalesMart
from shelfcast.incremental.tables import MessageLog, PartitionedTable
from shelfcast.incremental.timelines import PriceHistory, ReorderAlerts
from shelfcast.schemas import DEMAND_FEED, INVENTORY, INVENTORY_FEED, PRICING_FEED
from shelfcast.sources.warehouse import read_source
from tests.support import (
    assert_matches_duckdb,
    assert_same_rows,
    day,
    make_demand_df,
    inject_storage_failure,
    make_df,
    utc_timestamp,
    record,
    sale,
    to_sorted_tuples,
)


def apply_out_of_order(table, feed_df) -> None:
    """Apply a feed in random order as two overlapping batches, so duplicates span batches."""
    rows = feed_df.toArrow().to_pylist()
    random.Random(8).shuffle(rows)
    third = len(rows) // 3
    for batch in (rows[: 2 * third], rows[third:]):
        table.apply(make_df(feed_df.sparkSession, feed_df.schema, batch))


def list_parquet_files(warehouse) -> set[Path]:
    return set(Path(warehouse.root).rglob("part-*.parquet"))


def test_monthly_mart_is_independent_of_batching_and_order(
    spark, warehouse, awkward_dir
):
    mart = MonthlySalesMart(warehouse)
    mart.load_history(read_source(spark, awkward_dir, "demand"))
    apply_out_of_order(mart, read_source(spark, awkward_dir, "demand_feed"))
    assert_matches_duckdb(mart.read(), awkward_dir, duckdb_sql.MERGED_MONTHLY_SALES)


def test_inventory_is_independent_of_batching_and_order(spark, warehouse, awkward_dir):
    table = CurrentInventory(warehouse)
    feed_df = read_source(spark, awkward_dir, "inventory_feed")
    table.load_snapshot(read_source(spark, awkward_dir, "inventory"))
    apply_out_of_order(table, feed_df)
    table.load_snapshot(read_source(spark, awkward_dir, "inventory"))
    assert_matches_duckdb(table.read(), awkward_dir, duckdb_sql.CURRENT_INVENTORY)
    null_key_df = feed_df.filter("product_id IS NULL OR store_id IS NULL")
    assert_same_rows(table.quarantined(), null_key_df.distinct())


def test_price_history_is_independent_of_batching_and_order(
    spark, warehouse, awkward_dir
):
    history = PriceHistory(warehouse)
    apply_out_of_order(history, read_source(spark, awkward_dir, "pricing_feed"))
    assert_matches_duckdb(history.read(), awkward_dir, duckdb_sql.PRICE_HISTORY)


def test_batch_rewrites_only_affected_partitions_and_replay_is_noop(spark, warehouse):
    mart = MonthlySalesMart(warehouse)
    mart.load_history(make_demand_df(spark, sale(), sale(sales_date=day("2024-04-01"))))
    batch_df = make_df(spark, DEMAND_FEED, [sale(message_id=1)])
    files_before = list_parquet_files(warehouse)
    mart.apply(batch_df)
    files_after = list_parquet_files(warehouse)
    assert files_before != files_after and all(
        "part=2024-03" in file.parts for file in files_before ^ files_after
    )
    mart.apply(batch_df)
    mart.apply(batch_df.filter("false"))
    assert list_parquet_files(warehouse) == files_after


@pytest.mark.parametrize("step", [(PartitionedTable, "upsert"), (MessageLog, "append")])
def test_retry_completes_partially_applied_batch(spark, warehouse, step):
    first_df, second_df = (
        make_df(spark, DEMAND_FEED, [sale(message_id=message_id)])
        for message_id in (1, 2)
    )
    mart = MonthlySalesMart(warehouse)
    with inject_storage_failure(*step), pytest.raises(OSError):
        mart.apply(first_df)
    mart.apply(second_df)
    mart.apply(first_df)
    assert to_sorted_tuples(mart.read().select("total_units", "feed_rows")) == [(2, 2)]


def test_partitions_lost_in_interrupted_swap_are_restored(spark, warehouse):
    table = CurrentInventory(warehouse, buckets=1)
    table.load_snapshot(
        make_df(spark, INVENTORY, [record(product_id=2, stock_levels=7)])
    )
    reading = record(
        message_id=1, counted_at=utc_timestamp("2025-02-01"), stock_levels=3
    )
    batch_df = make_df(spark, INVENTORY_FEED, [reading])
    with inject_storage_failure(PartitionedTable, "_swap_in"), pytest.raises(OSError):
        table.apply(batch_df)
    with inject_storage_failure(PartitionedTable, "_swap_in"), pytest.raises(OSError):
        table.compact()
    shutil.rmtree(Path(warehouse.table_path("inventory_live"), "part=0"))

    restarted = CurrentInventory(warehouse, buckets=1)
    restarted.apply(batch_df)
    assert to_sorted_tuples(restarted.read().select("product_id", "stock_levels")) == [
        (1, 3),
        (2, 7),
    ]


@pytest.mark.parametrize(
    ("build", "schema"),
    [
        (CurrentInventory, INVENTORY_FEED),
        (PriceHistory, PRICING_FEED),
        (ReorderAlerts, INVENTORY_FEED),
        (WeeklySalesMart, DEMAND_FEED),
    ],
    ids=["inventory", "prices", "alerts", "weekly_sales"],
)
def test_batch_writes_are_append_only_until_compaction(spark, warehouse, build, schema):
    def make_batch(count: int, day_of_month: int):
        event_time = utc_timestamp(f"2025-02-0{day_of_month}")
        values = {
            "counted_at": event_time,
            "effective_at": event_time,
            "reorder_point": 1,
        }
        values |= {"stock_levels": day_of_month, "price": float(day_of_month)}
        rows = (
            sale(message_id=day_of_month * 10_000 + n, product_id=n, **values)
            for n in range(count)
        )
        return make_df(spark, schema, rows)

    table = build(warehouse)
    table.apply(make_batch(2000, day_of_month=1))
    files_before = list_parquet_files(warehouse)
    table.apply(make_batch(20, day_of_month=2))
    files_after = list_parquet_files(warehouse)
    assert files_before < files_after
    assert (
        sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        <= 3 * 20
    )

    expected = to_sorted_tuples(table.read())
    table.compact()
    compacted_files = list_parquet_files(warehouse)
    assert all("load=0" in file.parts for file in compacted_files)
    table.apply(
        make_batch(20, day_of_month=2).unionByName(make_batch(30, day_of_month=1))
    )
    assert (
        list_parquet_files(warehouse) == compacted_files
        and to_sorted_tuples(build(warehouse).read()) == expected
    )


def test_late_arriving_price_splits_version_and_correction_merges_it(spark, warehouse):
    history = PriceHistory(warehouse)

    def apply_messages(*messages: tuple[int, int, float]) -> list[tuple]:
        rows = [
            record(
                message_id=message_id,
                effective_at=utc_timestamp(f"2024-01-0{day_of_month}"),
                price=price,
            )
            for message_id, day_of_month, price in messages
        ]
        history.apply(make_df(spark, PRICING_FEED, rows))
        return to_sorted_tuples(
            history.read().select("version_no", "valid_to", "price")
        )

    assert apply_messages((1, 1, 5.0), (2, 9, 5.0)) == [(1, None, 5.0)]
    assert apply_messages((3, 4, 6.0)) == [
        (1, utc_timestamp("2024-01-04"), 5.0),
        (2, utc_timestamp("2024-01-09"), 6.0),
        (3, None, 5.0),
    ]
    assert apply_messages((4, 4, 5.0)) == [(1, None, 5.0)]


def test_corrected_stock_count_retracts_the_only_alert(spark, warehouse):
    alerts = ReorderAlerts(warehouse)
    reading = record(counted_at=utc_timestamp("2025-02-01"), reorder_point=5)
    alerts.apply(
        make_df(
            spark, INVENTORY_FEED, [{**reading, "message_id": 1, "stock_levels": 5}]
        )
    )
    assert to_sorted_tuples(alerts.read()) == [
        (1, 10, utc_timestamp("2025-02-01"), None, 1, 5)
    ]
    alerts.apply(
        make_df(
            spark, INVENTORY_FEED, [{**reading, "message_id": 2, "stock_levels": 6}]
        )
    )
    assert to_sorted_tuples(alerts.read()) == []


def test_table_rejects_mismatched_partitioning(spark, warehouse):
    PriceHistory(warehouse, buckets=4)
    with pytest.raises(ValueError, match="is partitioned by"):
        PriceHistory(warehouse, buckets=8)
    warehouse.replace("inventory_live", spark.range(1))
    with pytest.raises(ValueError, match="partitioned by nothing"):
        CurrentInventory(warehouse)
