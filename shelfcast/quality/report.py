"""Compute data quality findings for the source tables and render them as a Markdown report."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row

from shelfcast.functions import exact
from shelfcast.functions.formulas import aliased_exprs, explode_records, union_all
from shelfcast.quality.coverage import count_missing_products
from shelfcast.quality.duplicates import count_duplicate_rows
from shelfcast.quality.profile import column_profile, run_check_per_table

_CROSS_TABLE_CHECK = "missing_in_pricing"

# Line template for each check, in the order the checks appear in the report.
_LINE_TEMPLATES = {
    "rows": "Rows: {n:,}",
    "columns": "Columns: {n}",
    "duplicate_rows": "Repeats of an earlier row: {n:,}",
    "nulls": "Nulls in `{column_name}`: {n:,} ({pct}%)",
    "negatives": "Values below zero in `{column_name}`: {n:,}",
    "date_range": "Dates in `{column_name}`: {min_date} to {max_date}",
    _CROSS_TABLE_CHECK: "Sold products without a pricing record: {n:,} ({pct}%)",
}


def _finding_exprs(check: str, column: str, **overrides: str) -> dict[str, str]:
    defaults = {
        "n": "bigint(NULL)",
        "pct": "double(NULL)",
        "min_date": "date(NULL)",
        "max_date": "date(NULL)",
    }
    return {"check_name": f"'{check}'", "column_name": column, **defaults, **overrides}


def table_findings(table: DataFrame) -> DataFrame:
    """Return one row per finding on a table's size, duplicates, nulls, negatives and date ranges."""
    is_first_column = "column_position = 1"
    candidates = [
        _finding_exprs("rows", "'*'", n="row_count", applies=is_first_column),
        _finding_exprs(
            "columns", "'*'", n=f"{len(table.columns)}L", applies=is_first_column
        ),
        _finding_exprs(
            "nulls",
            "column_name",
            n="null_count",
            pct=exact.percent("null_count", "row_count"),
            applies="null_count > 0",
        ),
        _finding_exprs(
            "negatives", "column_name", n="negative_count", applies="negative_count > 0"
        ),
        _finding_exprs(
            "date_range",
            "column_name",
            min_date="min_date",
            max_date="max_date",
            applies="data_type IN ('date', 'timestamp', 'timestamp_ntz')",
        ),
    ]
    findings_df = (
        column_profile(table)
        .select(explode_records(candidates))
        .filter("applies")
        .drop("applies")
    )
    duplicate_exprs = aliased_exprs(
        **_finding_exprs("duplicate_rows", "'*'", n="surplus_rows")
    )
    return findings_df.unionByName(count_duplicate_rows(table).select(*duplicate_exprs))


def quality_findings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the findings for every table, plus the count of sold products missing from ``pricing``."""
    missing_product_exprs = _finding_exprs(
        _CROSS_TABLE_CHECK,
        "'product_id'",
        n="missing",
        pct=exact.percent("missing", "sold"),
    )
    cross_table_df = count_missing_products(tables["demand"], tables["pricing"]).select(
        *aliased_exprs(table_name="'demand'", **missing_product_exprs)
    )
    return union_all([run_check_per_table(tables, table_findings), cross_table_df])


def _render_section(title: str, findings: Iterable[Row]) -> str:
    check_order = list(_LINE_TEMPLATES)
    bullets = []
    for finding in sorted(
        findings, key=lambda row: (check_order.index(row.check_name), row.column_name)
    ):
        display_values = {
            key: "n/a" if value is None else value
            for key, value in finding.asDict().items()
        }
        bullets.append(
            f"- {_LINE_TEMPLATES[finding.check_name].format(**display_values)}\n"
        )
    return f"## {title}\n\n{''.join(bullets)}"


def render_markdown(findings: Sequence[Row]) -> str:
    """Render the collected findings (at most three per column) as a Markdown document."""
    per_table_rows = [row for row in findings if row.check_name != _CROSS_TABLE_CHECK]
    cross_table_rows = [row for row in findings if row.check_name == _CROSS_TABLE_CHECK]
    sections = [
        _render_section(
            table, (row for row in per_table_rows if row.table_name == table)
        )
        for table in sorted({row.table_name for row in per_table_rows})
    ]
    return "\n".join(
        [
            "# Data quality\n",
            *sections,
            _render_section("Across tables", cross_table_rows),
        ]
    )
