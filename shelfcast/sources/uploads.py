"""Store uploads: many small demand CSV files, one per row, each with its own header.

Spark's CSV reader applies one header to all the files it reads, so this module splits the lines
and maps fields to columns using each file's own header.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.formulas import derive, aliased_exprs, text_literal
from shelfcast.functions.parsing import BYTE_ORDER_MARK, normalize_header_cell
from shelfcast.operators.sizing import choose_partition_count
from shelfcast.schemas import DEMAND
from shelfcast.sources.extracts import DEMAND_EXTRACT, build_cast_exprs
from shelfcast.sources.warehouse import Warehouse

LINES_PER_BLOCK = 1_000

_LINE_BLOCK_PATTERN = rf"(?:[^\n]*+\n|[^\n]++){{1,{LINES_PER_BLOCK}}}+"
_OPEN_QUOTE_PATTERN = '"((?:[^"]++|"")*+)'
# Match a quoted field, an unterminated quoted field or an unquoted field, followed by a comma.
_CSV_FIELD_PATTERN = f'(?s)({_OPEN_QUOTE_PATTERN}"[^,]*|".*|[^,]*),'


class LoadedUploads(NamedTuple):
    """The parsed rows, rejected files and quarantined lines from a set of uploads."""

    rows: DataFrame
    rejected_files: DataFrame
    quarantined_lines: DataFrame


def _split_csv_line_expr(line_expr: str) -> str:
    quote_aware_split = (
        f"regexp_extract_all({line_expr} || ',', r'{_CSV_FIELD_PATTERN}', 1)"
    )
    return f"""if(contains({line_expr}, '"'), {quote_aware_split}, split({line_expr}, ','))"""


def _unquote_expr(field_expr: str) -> str:
    stripped_expr = (
        f"""regexp_replace({field_expr}, r'^{_OPEN_QUOTE_PATTERN}"', '$1')"""
    )
    return f"""if(startswith({field_expr}, '"'), replace({stripped_expr}, '""', '"'), {field_expr})"""


def _string_array_literal(values: tuple[str, ...] | list[str]) -> str:
    return f"array({', '.join(map(text_literal, values))})"


def _with_header(uploads: DataFrame) -> DataFrame:
    """Add ``names``, the normalized column names in file order, and the header's ``status``."""
    first_line_expr = r"substring_index(csv_text, '\n', 1)"
    header_expr = rf"regexp_replace({first_line_expr}, r'^{BYTE_ORDER_MARK}|\r\z', '')"
    header_df = derive(uploads, header=header_expr)
    fields_expr = f"if(header = '', array(), {_split_csv_line_expr('header')})"
    names_df = derive(
        header_df,
        names=f"transform({fields_expr}, c -> {normalize_header_cell(_unquote_expr('c'))})",
    )
    return derive(
        names_df,
        status=f"""CASE
            WHEN size(names) = 0 THEN 'empty'
            WHEN size(array_distinct(names)) < size(names) THEN 'collision'
            WHEN size(array_except({_string_array_literal(DEMAND_EXTRACT.required)}, names)) > 0
                THEN 'missing_required'
            ELSE 'ok'
        END""",
    )


def audit_headers(uploads: DataFrame) -> DataFrame:
    """Report each file's normalized header, missing demand columns, extra columns and status.

    The status is the first match among ``empty``, ``collision`` (duplicate column name),
    ``missing_required`` (date, quantity, price or promotions is missing) and ``ok``.
    """
    expected_names = _string_array_literal(DEMAND.names)
    return _with_header(uploads).select(
        "file_id",
        "file_name",
        *aliased_exprs(
            header_names="array_join(names, ',')",
            missing_names=f"array_join(sort_array(array_except({expected_names}, names)), ',')",
            extra_names=f"array_join(sort_array(array_except(names, {expected_names})), ',')",
        ),
        "status",
    )


def _parse_data_lines(uploads: DataFrame) -> DataFrame:
    """Split the non-empty data lines of files with a valid header into fields.

    Files are repartitioned in blocks of lines, so a very large upload is parsed by many tasks.
    ``problem`` is null for a well-formed line.
    """
    position_exprs = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in DEMAND.names
    )
    # Use CASE instead of a filter: predicate pushdown would make Spark parse each header again.
    blocks_expr = f"CASE WHEN status = 'ok' THEN regexp_extract_all(csv_text, r'{_LINE_BLOCK_PATTERN}', 0) END"
    metadata_columns = ["file_id", "width", "positions"]
    lines = (
        derive(
            _with_header(uploads),
            width="size(names)",
            positions=f"array({position_exprs})",
        )
        .select(
            *metadata_columns, F.expr(f"posexplode({blocks_expr}) AS (block_no, block)")
        )
        .repartition(choose_partition_count(uploads), "file_id", "block_no")
        .select(
            *metadata_columns,
            "block_no",
            F.expr(r"posexplode(split(block, r'\r?\n')) AS (place, line)"),
        )
        .withColumn("line_no", F.expr(f"block_no * {LINES_PER_BLOCK} + place + 1"))
        .filter("line_no > 1 AND line != ''")
        .withColumn("cells", F.expr(_split_csv_line_expr("line")))
    )
    return derive(
        lines,
        problem=rf"""CASE
            WHEN contains(line, '"') AND element_at(cells, -1) RLIKE r'^{_OPEN_QUOTE_PATTERN}\z'
                THEN 'unclosed_quote'
            WHEN size(cells) > width THEN 'too_many_cells'
        END""",
    )


def parse_uploads(uploads: DataFrame) -> LoadedUploads:
    """Parse uploads into typed rows, rejecting invalid files and quarantining malformed lines.

    Unknown columns are ignored. Missing columns and missing trailing fields are null.
    ``line_no`` is the physical line number, counting the header as line 1.
    """
    lines = _parse_data_lines(uploads)
    column_exprs = {
        name: _unquote_expr(f"get(cells, positions[{index}])")
        for index, name in enumerate(DEMAND.names)
    }
    return LoadedUploads(
        rows=lines.filter("problem IS NULL")
        .select("file_id", "line_no", *aliased_exprs(**column_exprs))
        .select("file_id", "line_no", *aliased_exprs(**build_cast_exprs(DEMAND))),
        rejected_files=audit_headers(uploads).filter("status != 'ok'"),
        quarantined_lines=lines.filter("problem IS NOT NULL").select(
            "file_id", "line_no", "problem", "line"
        ),
    )


def load_uploads(uploads: DataFrame, warehouse: Warehouse) -> LoadedUploads:
    """Overwrite the three upload tables with the output of ``parse_uploads``."""
    table_names = ("uploaded_demand", "rejected_uploads", "quarantined_upload_lines")
    return LoadedUploads(*map(warehouse.replace, table_names, parse_uploads(uploads)))
