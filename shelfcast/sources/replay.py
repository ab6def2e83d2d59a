"""Replay archived extracts and feeds in their original delivery format.

Archives store raw CSV values and feed messages as Parquet tables. A backfill runs them through
the same file-based and incremental jobs that process live data. Every row is replayed unchanged.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.sizing import repartition_small_scan
from shelfcast.session import map_concurrently
from shelfcast.sources.csv_files import write_csv
from shelfcast.sources.extracts import EXTRACT_FORMATS, ExtractFormat, Extracts
from shelfcast.sources.scratch import make_scratch_folder
from shelfcast.sources.warehouse import read_source


def write_csv_extract(
    raw_df: DataFrame, extract_format: ExtractFormat, folder: str
) -> None:
    """Append archived raw rows to a folder as CSV files with the source system's header."""
    renamed_df = (
        repartition_small_scan(raw_df)
        .select(*extract_format.schema.names)
        .toDF(*extract_format.header_names)
    )
    write_csv(renamed_df, folder, mode="append")


def restore_extracts(
    spark: SparkSession,
    data_dir: str,
    formats: Sequence[ExtractFormat] = EXTRACT_FORMATS,
) -> Extracts:
    """Restore the ``<table>_raw`` archives in ``data_dir`` as CSV extracts in scratch space."""
    extracts = Extracts.in_folder(make_scratch_folder(spark, "extracts"))

    def restore_extract(extract_format: ExtractFormat) -> None:
        raw_df = read_source(spark, data_dir, f"{extract_format.table}_raw")
        write_csv_extract(
            raw_df, extract_format, extracts.locations[extract_format.table]
        )

    map_concurrently(spark, restore_extract, formats)
    return extracts


def _split_range(lower: int, upper: int, count: int) -> list[tuple[int, int]]:
    """Split ``[lower, upper]`` evenly into ``count`` inclusive ``(start, end)`` ranges."""
    boundaries = [
        lower + (upper + 1 - lower) * index // count for index in range(count + 1)
    ]
    return [(start, next_start - 1) for start, next_start in pairwise(boundaries)]


def deliveries(feed: DataFrame, count: int) -> list[DataFrame]:
    """Split an archived feed into ``count`` batches covering equal ``sent_at`` intervals."""
    min_micros, max_micros = feed.selectExpr(
        "unix_micros(min(sent_at))", "unix_micros(max(sent_at))"
    ).first()
    if min_micros is None:
        return [feed]
    return [
        feed.filter(
            f"sent_at BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
        )
        for start, end in _split_range(min_micros, max_micros, count)
    ]


def unordered_deliveries(rows: DataFrame, count: int) -> list[DataFrame]:
    """Split archived rows with no send timestamp into ``count`` similarly sized batches by hash."""
    return [
        rows.filter(f"hash(*) BETWEEN {start} AND {end}")
        for start, end in _split_range(-(2**31), 2**31 - 1, count)
    ]
