"""Warehouse load jobs: ingestion, quality reporting and cleaning."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfcast.functions.formulas import aliased_exprs
from shelfcast.marts.cleaning import clean_demand
from shelfcast.quality.coverage import join_coverage
from shelfcast.quality.profile import column_profile, run_check_per_table
from shelfcast.quality.report import quality_findings, render_markdown
from shelfcast.session import map_concurrently, run_concurrently
from shelfcast.sources import files
from shelfcast.sources.csv_files import write_csv
from shelfcast.sources.extracts import EXTRACT_FORMATS, Extracts
from shelfcast.sources.warehouse import Warehouse

SOURCE_TABLES = tuple(extract.table for extract in EXTRACT_FORMATS)

log = logging.getLogger(__name__)


def ingest(extracts: Extracts, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite ``demand``, ``inventory`` and ``pricing`` with the typed extracts and return them.

    All file headers are validated before any table is written. A table is left unchanged if its
    extract cannot be read in full.
    """
    spark = warehouse.spark
    typed_dfs = map_concurrently(
        spark, lambda extract: extracts.typed(spark, extract), EXTRACT_FORMATS
    )
    observations = {table: Observation() for table in SOURCE_TABLES}
    observed_dfs = (
        df.observe(observation, F.count("*"))
        for df, observation in zip(typed_dfs, observations.values())
    )
    stored_tables = warehouse.replace_all(dict(zip(SOURCE_TABLES, observed_dfs)))
    for table, observation in observations.items():
        log.info("loaded %d rows into %s", *observation.get.values(), table)
    return stored_tables


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column with its position, type, row count and non-null count."""
    return run_check_per_table(tables, column_profile).select(
        "table_name",
        "column_name",
        "column_position",
        "data_type",
        "row_count",
        *aliased_exprs(filled_count="row_count - null_count"),
    )


def report_quality(tables: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Overwrite the ``quality_findings`` table and the Markdown report, and return the findings."""
    findings_df = warehouse.replace("quality_findings", quality_findings(tables))
    report_path = warehouse.report_path("data_quality")
    files.write_text(
        warehouse.spark, report_path, render_markdown(findings_df.collect())
    )
    log.info("wrote the quality report to %s", report_path)
    return findings_df


def clean(
    demand_df: DataFrame, pricing_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite ``demand_clean`` and its CSV export, and log imputed values and missing pricing."""

    def publish() -> DataFrame:
        stored_df = warehouse.replace(
            "demand_clean", clean_demand(demand_df, pricing_df)
        )
        write_csv(stored_df, warehouse.export_path("demand_clean"))
        return stored_df

    cleaned_df, coverage = run_concurrently(
        warehouse.spark, publish, join_coverage(demand_df, pricing_df).first
    )
    log.info(
        "filled %(filled_seasonality)d seasonality and %(filled_external)d external factors; "
        "%(rows_without_pricing)d rows and %(products_without_pricing)d products lack pricing",
        coverage.asDict(),
    )
    return cleaned_df
