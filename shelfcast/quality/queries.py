"""Data quality queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.formulas import union_all
from shelfcast.operators.sizing import repartition_small_scan
from shelfcast.quality import (
    coercion,
    coverage,
    duplicates,
    profile,
    report,
    violations,
)
from shelfcast.quality.assertions import AcceptedValues, NotNull, Unique, check_tables
from shelfcast.schemas import PAIR_KEY
from shelfcast.session import map_concurrently
from shelfcast.sources.extracts import EXTRACT_FORMATS, ExtractFormat
from shelfcast.sources.warehouse import Warehouse, read_source, read_sources

NATURAL_KEYS = {
    "demand": (*PAIR_KEY, "sales_date"),
    "inventory": (*PAIR_KEY,),
    "pricing": (*PAIR_KEY,),
}


def _read_warehouse_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, data_dir, name) for name in NATURAL_KEYS}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count, negative count and date range of every warehouse column."""
    return profile.run_check_per_table(
        _read_warehouse_tables(spark, data_dir), profile.column_profile
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality findings for the tables already loaded into the warehouse."""
    return report.quality_findings(_read_warehouse_tables(spark, data_dir))


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of every measure, to show value ranges and outliers."""
    return profile.run_check_per_table(
        _read_warehouse_tables(spark, data_dir), profile.measure_percentiles
    )


def source_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the source tables for non-null, unique keys and accepted label values."""
    assertions = {
        name: [*map(NotNull, key), Unique(key)] for name, key in NATURAL_KEYS.items()
    }
    assertions["demand"] += [
        AcceptedValues(*rule) for rule in violations.ACCEPTED_LABELS.items()
    ]
    return check_tables(_read_warehouse_tables(spark, data_dir), assertions)


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize silent cast failures per column and write out the affected rows for repair."""
    warehouse = Warehouse.for_query(spark)

    def audit_extract(extract: ExtractFormat) -> DataFrame:
        name = f"{extract.table}_raw"
        raw_df = read_source(spark, data_dir, name)
        failed_df = coercion.find_rows_with_cast_failures(
            repartition_small_scan(raw_df), extract.schema
        )
        stored_df = warehouse.replace(f"{name}_to_repair", failed_df)
        summary_df = coercion.summarize_cast_failures(raw_df, stored_df, extract.schema)
        return summary_df.select(F.lit(name).alias("table_name"), "*")

    return union_all(map_concurrently(spark, audit_extract, EXTRACT_FORMATS))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null factors that cleaning fills, and the rows and products with no pricing match."""
    return coverage.join_coverage(*read_sources(spark, data_dir, "demand", "pricing"))


def missing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sold products that have no pricing row at any store, with their sales totals."""
    return coverage.find_missing_products(
        *read_sources(spark, data_dir, "demand", "pricing")
    )


def history_depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product-store pairs by number of days of history."""
    return coverage.profile_history_depth(read_source(spark, data_dir, "demand"))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand rows that occur more than once, to help trace duplicate loads."""
    return duplicates.duplicate_rows(read_source(spark, data_dir, "demand"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source table's duplicate keys, distinguishing exact duplicates from conflicts."""
    duplicates_df = union_all(
        duplicates.duplicate_keys(df, NATURAL_KEYS[name]).withColumn(
            "table_name", F.lit(name)
        )
        for name, df in _read_warehouse_tables(spark, data_dir).items()
    )
    return duplicates_df.select(
        "table_name", *NATURAL_KEYS["demand"], "row_count", "distinct_rows"
    )


def feature_row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the demand rows that would fail the feature mart's not-null assertions."""
    validation = violations.validate_demand(read_source(spark, data_dir, "demand"))
    tables = {
        "demand_passing": validation.passing,
        "demand_quarantine": validation.violating,
    }
    return Warehouse.for_query(spark).replace_all(tables)["demand_quarantine"]


def label_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label outside its column's accepted values, with its row count and date range."""
    return violations.find_label_violations(read_source(spark, data_dir, "demand"))
