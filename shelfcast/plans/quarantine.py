"""Strict loading that quarantines unparseable rows, and replay to recover them.

The default load turns an unparseable value into null. The strict load instead writes the whole row
to ``<table>_unreadable`` as raw strings. Once the format is understood, a replay with extended
parse options moves the rows that now parse into their table, without rereading the extracts.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame

from shelfcast.functions import periods
from shelfcast.functions.formulas import derive, aliased_exprs, union_all
from shelfcast.functions.parsing import ParseOptions
from shelfcast.quality.coercion import cast_failure_condition
from shelfcast.session import map_concurrently
from shelfcast.sources import files
from shelfcast.sources.extracts import (
    EXTRACT_FORMATS,
    ExtractFormat,
    Extracts,
    cast_extract_columns,
)
from shelfcast.sources.scratch import materialized
from shelfcast.sources.warehouse import Warehouse

# Recovered rows are appended to a table as separate files, identified by this file name prefix.
_RECOVERED_PREFIX = "recovered-"

# The date expression and units column used to reconcile each table.
_RECONCILIATION_COLUMNS = {
    "demand": ("sales_date", "sales_quantity"),
    "inventory": ("expiry_date", "stock_levels"),
    "pricing": ("date(NULL)", "sales_volume"),
}

log = logging.getLogger(__name__)


def _quarantine(extract: ExtractFormat) -> str:
    return f"{extract.table}_unreadable"


def _log_row_counts(warehouse: Warehouse, extract: ExtractFormat, phase: str) -> None:
    counts = (
        warehouse.read(name).count() for name in (extract.table, _quarantine(extract))
    )
    log.info(
        "after the %s, %s has %d rows and %d in quarantine",
        phase,
        extract.table,
        *counts,
    )


def load_with_quarantine(extracts: Extracts, warehouse: Warehouse) -> None:
    """Overwrite each source table with valid rows, and its quarantine with rows that fail to cast."""
    spark = warehouse.spark
    raw_dfs = map_concurrently(
        spark, lambda extract: extracts.cells(spark, extract), EXTRACT_FORMATS
    )

    def load_extract(item: tuple[ExtractFormat, DataFrame]) -> None:
        extract, raw_df = item
        cast_failed = cast_failure_condition(extract.schema, extracts.spellings)
        with materialized(derive(raw_df, _is_lost=cast_failed), "cells") as flagged_df:
            valid_df = flagged_df.filter("NOT _is_lost").drop("_is_lost")
            warehouse.leave_note(extract.table, "replay", "")
            warehouse.replace(
                extract.table,
                cast_extract_columns(valid_df, extract, extracts.spellings),
            )
            warehouse.replace(
                _quarantine(extract), flagged_df.filter("_is_lost").drop("_is_lost")
            )
        _log_row_counts(warehouse, extract, "load")

    map_concurrently(spark, load_extract, zip(EXTRACT_FORMATS, raw_dfs))


def _replay_quarantine(
    warehouse: Warehouse, spellings: ParseOptions, extract: ExtractFormat
) -> None:
    """Stage the recovered and remaining rows, mark the replay as pending, and commit idempotently."""
    spark, table = warehouse.spark, extract.table
    recovered_path, remaining_path = (
        warehouse.path("drafts", table, subdir) for subdir in ("typed", "raw")
    )

    def commit_replay() -> None:
        files.move_contents(
            spark, recovered_path, warehouse.table_path(table), _RECOVERED_PREFIX
        )
        warehouse.replace(_quarantine(extract), spark.read.parquet(remaining_path))
        warehouse.leave_note(table, "replay", "")

    if warehouse.note(table, "replay"):
        commit_replay()
    quarantined_df = warehouse.read(_quarantine(extract))
    cast_failed = cast_failure_condition(extract.schema, spellings)
    valid_df = quarantined_df.filter(f"NOT {cast_failed}")
    if not valid_df.isEmpty():
        cast_extract_columns(valid_df, extract, spellings).write.mode(
            "overwrite"
        ).parquet(recovered_path)
        quarantined_df.filter(cast_failed).write.mode("overwrite").parquet(
            remaining_path
        )
        warehouse.leave_note(table, "replay", "drafted")
        commit_replay()
    _log_row_counts(warehouse, extract, "replay")


def replay_quarantines(warehouse: Warehouse, spellings: ParseOptions) -> None:
    """Move quarantined rows that parse with the ``spellings`` options into their tables.

    Previously loaded rows are not rewritten. An interrupted replay is completed by the next one,
    and a replay with nothing to recover writes nothing.
    """
    map_concurrently(
        warehouse.spark,
        partial(_replay_quarantine, warehouse, spellings),
        EXTRACT_FORMATS,
    )


def summarize_outcomes(warehouse: Warehouse, spellings: ParseOptions) -> DataFrame:
    """Total the ``loaded``, ``recovered`` and ``quarantined`` rows and units per table and month."""

    def summarize_table(extract: ExtractFormat) -> DataFrame:
        outcome_expr = f"if(startswith(_metadata.file_name, '{_RECOVERED_PREFIX}'), 'recovered', 'loaded')"
        stored_df = derive(warehouse.read(extract.table), outcome=outcome_expr)
        quarantined_df = cast_extract_columns(
            warehouse.read(_quarantine(extract)), extract, spellings
        )
        date_expr, units_col = _RECONCILIATION_COLUMNS[extract.table]
        return (
            union_all([stored_df, derive(quarantined_df, outcome="'quarantined'")])
            .groupBy(
                "outcome", *aliased_exprs(date_month=periods.sales_month(date_expr))
            )
            .agg(*aliased_exprs(row_count="count(*)", units=f"sum({units_col})"))
            .select(*aliased_exprs(table_name=f"'{extract.table}'"), "*")
        )

    return union_all(map(summarize_table, EXTRACT_FORMATS))
