"""DuckDB reference SQL for the ingest queries."""

from pyspark.sql.types import StructType

from shelfcast.functions.parsing import MISSING_TOKENS
from shelfcast.schemas import DEMAND, INVENTORY, PRICING

_IS_NUMERIC = "regexp_full_match(trim({0}, ' '), '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([Ee][-+]?[0-9]+)?')"
_AS_DECIMAL = "TRY_CAST(trim({0}, ' ') AS DECIMAL(38, 18))"
_IS_INTEGER = f"{_IS_NUMERIC} AND {_AS_DECIMAL} = trunc({_AS_DECIMAL})"
_CAST_TEMPLATES = {
    "bigint": f"if({_IS_INTEGER}, TRY_CAST({_AS_DECIMAL} AS BIGINT), NULL)",
    "double": f"if({_IS_NUMERIC} AND isfinite(TRY({{0}}::DOUBLE)), TRY({{0}}::DOUBLE), NULL)",
    "date": """if(
        regexp_full_match(trim({0}, ' '), '[0-9]{{4}}-[-0-9]+( [:0-9]+)?'),
        try_strptime(trim({0}, ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])::DATE, NULL)""",
    "boolean": "if({0} IN ('Yes', 'No'), {0} = 'Yes', NULL)",
    "string": f"if({{0}} IN {MISSING_TOKENS}, NULL, {{0}})",
}


def cast_sql_by_column(schema: StructType) -> dict[str, str]:
    """Map each column name to the SQL expression that casts it from string to its declared type."""
    return {
        field.name: _CAST_TEMPLATES[field.dataType.simpleString()].format(field.name)
        for field in schema
    }


def _typed_projection_sql(schema: StructType) -> str:
    return ", ".join(
        f"{expr} AS {name}" for name, expr in cast_sql_by_column(schema).items()
    )


TYPED_DEMAND = f"SELECT {_typed_projection_sql(DEMAND)} FROM demand_raw"
TYPED_INVENTORY = f"SELECT {_typed_projection_sql(INVENTORY)} FROM inventory_raw"
TYPED_PRICING = f"SELECT {_typed_projection_sql(PRICING)} FROM pricing_raw"

DEMAND_CELLS = r"""SELECT nullif(COLUMNS('(.*)'), '') AS "\1" FROM demand_raw"""

EXPORTED_DEMAND = "SELECT * FROM demand"

_CSV_FIELD_PATTERN = '"([^"]|"")*"|[^",][^,]*|'


def _split_csv_line_sql(line_expr: str) -> str:
    return f"""[if(c[1] = '"', replace(c[2:-2], '""', '"'), c)
        FOR c IN regexp_extract_all({line_expr} || ',', '({_CSV_FIELD_PATTERN}),', 1)]"""


_UPLOADS = rf"""(
    SELECT *,
        string_split(replace(csv_text, e'\r\n', e'\n'), e'\n') AS lines,
        ltrim(lines[1], chr(65279)) AS header,
        if(header = '', [], {_split_csv_line_sql("header")}) AS headings,
        [replace(regexp_replace(lower(trim(h, e' \t')), '[()]', '', 'g'), ' ', '_')
            FOR h IN headings] AS names,
        CASE
            WHEN names = [] THEN 'empty'
            WHEN list_unique(names) < len(names) THEN 'collision'
            WHEN NOT list_has_all(names, ['sales_date', 'sales_quantity', 'price', 'promotions'])
                THEN 'missing_required'
            ELSE 'ok'
        END AS status
    FROM demand_files)"""

HEADER_AUDIT = f"""
SELECT file_id, file_name,
    ifnull(array_to_string(names, ','), '') AS header_names,
    ifnull(array_to_string([n FOR n IN {sorted(DEMAND.names)} IF n NOT IN names], ','), '')
        AS missing_names,
    ifnull(array_to_string(
        [n FOR n IN list_sort(list_distinct(names)) IF n NOT IN {DEMAND.names}], ','), '')
        AS extra_names,
    status
FROM {_UPLOADS}"""

_HEADER_MAPPED_COLUMNS = ", ".join(
    f"cells[list_position(names, '{name}')] AS {name}" for name in DEMAND.names
)

UPLOADED_DEMAND = f"""
WITH numbered AS (
    SELECT file_id, names, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM {_UPLOADS} WHERE status = 'ok'),
split AS (
    SELECT *, {_split_csv_line_sql("line")} AS cells FROM numbered
    WHERE line_no > 1 AND line <> '' AND regexp_full_match(line || ',', '(({_CSV_FIELD_PATTERN}),)*')),
bound AS (SELECT file_id, line_no, {_HEADER_MAPPED_COLUMNS} FROM split WHERE len(cells) <= len(names))
SELECT file_id, line_no, {_typed_projection_sql(DEMAND)} FROM bound"""
