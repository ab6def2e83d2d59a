"""Tests for exactly-once stream processing across crashes, restarts and redeliveries."""

import os
import random
import time
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.errors import CheckpointError
from shelfcast.incremental.tables import MessageLog
from shelfcast.marts.features import demand_features
from shelfcast.schemas import DEMAND_FEED, INVENTORY, INVENTORY_FEED, PRICING
from shelfcast.sources.extracts import DEMAND_EXTRACT
from shelfcast.sources.replay import write_csv_extract
from shelfcast.sources.warehouse import read_source, read_sources
from shelfcast.streaming import duckdb_sql, jobs, queries
from shelfcast.streaming.ingest import DemandRouter
from shelfcast.streaming.runner import LandingZone, StreamJob
from tests.support import (
    assert_matches_duckdb,
    day,
    inject_storage_failure,
    make_df,
    utc_timestamp,
    record,
    sale,
    to_sorted_tuples,
)


@pytest.fixture
def landing(tmp_path) -> LandingZone:
    return LandingZone(str(tmp_path / "landing"), files_per_batch=1)


def land_out_of_order(feed_df, landing: LandingZone) -> None:
    """Write a feed in random order, spreading duplicates and consecutive events over two files."""
    rows = feed_df.toArrow().to_pylist()
    random.Random(6).shuffle(rows)
    for batch_rows in (rows[::2], rows[1::2]):
        batch_df = make_df(feed_df.sparkSession, feed_df.schema, batch_rows).coalesce(1)
        batch_df.write.mode("append").parquet(landing.folder)


def crash_before_checkpoint_commit(job: StreamJob) -> None:
    """Write the job's first micro-batch in full, then fail before Spark commits the checkpoint."""

    def process_then_fail(batch_df, batch_id: int) -> None:
        job.handle(batch_df, batch_id)
        raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        StreamJob(job.source, process_then_fail, job.result, job.checkpoint).catch_up()


@pytest.mark.parametrize(
    ("build", "feed", "tables", "statement"),
    [
        (jobs.weekly_sales, "demand_feed", [], duckdb_sql.WEEKLY_MESSAGE_SALES),
        (jobs.demand_features, "demand_feed", ["pricing"], duckdb_sql.MESSAGE_FEATURES),
        (jobs.quality_monitor, "demand_feed", [], duckdb_sql.FEED_QUALITY),
        (jobs.reorder_alerts, "inventory_feed", [], duckdb_sql.REORDER_ALERTS),
    ],
    ids=["weekly_sales", "demand_features", "quality_monitor", "reorder_alerts"],
)
def test_restart_after_crash_does_not_double_count(
    spark, awkward_dir, warehouse, landing, build, feed, tables, statement
):
    land_out_of_order(read_source(spark, awkward_dir, feed), landing)
    static_dfs = read_sources(spark, awkward_dir, *tables)
    crash_before_checkpoint_commit(build(landing, warehouse, *static_dfs))
    restarted_job = build(landing, warehouse, *static_dfs)
    restarted_job.catch_up()
    assert_matches_duckdb(restarted_job.result(), awkward_dir, statement)


def test_quality_monitor_recovers_from_crash_between_writes(
    spark, awkward_dir, warehouse, landing
):
    land_out_of_order(read_source(spark, awkward_dir, "demand_feed"), landing)
    job = jobs.quality_monitor(landing, warehouse)
    with inject_storage_failure(MessageLog, "append"), pytest.raises(
        StreamingQueryException
    ):
        job.catch_up()
    job.catch_up()
    assert_matches_duckdb(job.result(), awkward_dir, duckdb_sql.FEED_QUALITY)


def test_csv_ingest_routes_rows_exactly_once_and_preserves_raw_values(
    spark, awkward_dir, warehouse, landing
):
    write_csv_extract(
        read_source(spark, awkward_dir, "demand_raw"), DEMAND_EXTRACT, landing.folder
    )
    job = jobs.ingest_demand(landing, warehouse)
    crash_before_checkpoint_commit(job)
    job.catch_up()
    assert_matches_duckdb(job.result(), awkward_dir, duckdb_sql.ROUTED_DEMAND_TOTALS)
    quarantined_df = DemandRouter(warehouse).read("quarantined")
    assert (
        quarantined_df.filter(
            "sales_date IS NULL AND raw.sales_date = '2024-02-30'"
        ).count()
        > 0
    )


def backdate_files_one_month(*paths: Path) -> None:
    for path in paths:
        os.utime(path, (time.time() - 31 * 86_400,) * 2)


def test_restored_file_is_processed_despite_old_modification_time(
    spark, warehouse, landing
):
    job = jobs.weekly_sales(landing, warehouse)
    landing_dir = Path(landing.folder)
    for message_id in (1, 2):
        make_df(spark, DEMAND_FEED, [sale(message_id=message_id)]).write.parquet(
            str(landing_dir), "append"
        )
        if message_id == 2:
            backdate_files_one_month(*landing_dir.iterdir())
        job.catch_up()
    assert job.result().first().total_units == 2


def test_csv_ingest_maps_columns_per_file_and_rejects_invalid_headers(
    warehouse, landing
):
    # Synthetic files; one is missing the sales quantity column.
    job = jobs.ingest_demand(LandingZone(landing.folder), warehouse)
    landing_dir = Path(landing.folder)
    (landing_dir / "a [1]%20.csv").write_text(
        f"{DEMAND_EXTRACT.header}\n1,2024-03-05,10,1,2.0,No,,,,\n"
    )
    job.catch_up()
    reordered_csv = "price,Date,STORE ID,Product ID,Promotions,Sales Quantity\n2,2024-03-06,10,1,Yes,20"
    (landing_dir / "re {ordered}.csv").write_text(reordered_csv)
    (landing_dir / "odd.csv").write_text("Date,Price,Promotions\n2024-03-05,1,No\n")
    backdate_files_one_month(landing_dir / "re {ordered}.csv")
    job.catch_up()
    assert to_sorted_tuples(job.result()) == [("accepted", "2024-03", 2, 21, 1)]
    (rejected_file,) = DemandRouter(warehouse).read("refused_files").collect()
    assert (
        rejected_file.path.endswith("odd.csv")
        and "lacks sales_quantity" in rejected_file.problem
    )


def test_tables_tracking_batch_ids_reject_different_checkpoint(
    spark, warehouse, landing, tmp_path
):
    message = sale(message_id=1, sent_at=utc_timestamp("2025-02-01"))
    make_df(spark, DEMAND_FEED, [message]).write.parquet(landing.folder)
    job = jobs.quality_monitor(landing, warehouse)
    job.catch_up()
    with pytest.raises(CheckpointError, match="another checkpoint"):
        replace(job, checkpoint=str(tmp_path / "new")).catch_up()


def test_stock_position_counts_early_arriving_sales_and_ignores_stale_readings(
    spark, warehouse, tmp_path
):
    readings_zone, sales_zone = (
        LandingZone(str(tmp_path / name)) for name in ("readings", "sales")
    )

    def ingest(zone: LandingZone, *messages: dict) -> list[tuple]:
        schema = DEMAND_FEED if zone is sales_zone else INVENTORY_FEED
        rows = [
            {**message, "sent_at": utc_timestamp("2025-02-09")} for message in messages
        ]
        make_df(spark, schema, rows).write.parquet(zone.folder, "append")
        job = jobs.stock_position(readings_zone, warehouse, sales_zone)
        job.catch_up()
        return to_sorted_tuples(
            job.result().select("stock_levels", "sales_since", "estimated_stock")
        )

    sale_dates = {1: "2025-02-02", 2: "2025-02-03", 3: "2025-02-10"}
    sales = [
        sale(message_id=n, sales_date=day(date_str), sales_quantity=7)
        for n, date_str in sale_dates.items()
    ]
    latest_reading = record(
        message_id=1, counted_at=utc_timestamp("2025-02-02 23:00"), stock_levels=5
    )
    stale_reading = record(
        message_id=2, counted_at=utc_timestamp("2025-02-01"), stock_levels=99
    )
    assert ingest(sales_zone, *sales) == []
    assert (
        ingest(readings_zone, latest_reading)
        == ingest(readings_zone, stale_reading)
        == ingest(sales_zone, *sales)
        == [(5, 1, -2)]
    )


def test_stream_without_input_files_returns_empty_result(warehouse, landing):
    job = jobs.weekly_sales(landing, warehouse)
    job.catch_up()
    assert job.result().count() == 0
