"""Lenient parsing of string values: malformed input becomes null instead of raising an error.

Spark's built-in casts accept too much (``7d``, ``inf``, ``2024-03``, a date followed by any text)
and too little (``12.0`` as an integer), so each cast is guarded by a regex.
"""

import re
from dataclasses import dataclass

from pyspark.sql.types import DataType

from shelfcast import schemas
from shelfcast.functions.formulas import text_literal

# Null markers written by spreadsheets and data tools. Only exact matches count.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_EXPONENT = r"(?:[eE][+-]?\d+)?"
_DIGITS = r"[+-]?\d+"
_MANTISSA = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_NUMBER = _MANTISSA + _EXPONENT
# A valid integer's exponent can't be much larger than its digit count, and a huge exponent could
# stall a decimal cast for hours. Each extra exponent digit therefore requires a 10x longer string.
_BOUNDED_NUMBER = "(?:{})".format(
    "|".join(
        rf"(?=.{{{max(10 ** (digits - 1) - 100, 0)}}}){_MANTISSA}(?:[eE][+-]?0*\d{{1,{digits}}})?"
        for digits in range(3, 10)
    )
)
_ZERO = rf"[+-]?(?:0+(?:\.0*)?|\.0+){_EXPONENT}"
_DATE = r"(?!0000)\d{4}-\d\d?-\d\d?(?: (?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)?"


@dataclass(frozen=True)
class ParseOptions:
    """Source-specific date formats and missing-value tokens, accepted in addition to the defaults.

    ``date_formats`` are Spark datetime patterns such as ``d/M/yyyy``, tried in order.
    """

    date_formats: tuple[str, ...] = ()
    missing_tokens: tuple[str, ...] = ()


DEFAULT_PARSE_OPTIONS = ParseOptions()


def _matches_pattern(cell: str, pattern: str) -> str:
    anchored_pattern = rf"^ *{pattern} *\z"
    return f"{cell} RLIKE {text_literal(anchored_pattern)}"


def is_missing(cell: str, options: ParseOptions = DEFAULT_PARSE_OPTIONS) -> str:
    """Return a SQL predicate that checks whether a cell is null, empty or a missing-value token."""
    tokens = map(text_literal, MISSING_TOKENS + options.missing_tokens)
    return f"({cell} IS NULL OR {cell} IN ({', '.join(tokens)}))"


def parse_label(cell: str) -> str:
    """Convert missing-value tokens to null and leave other strings unchanged."""
    return f"if({is_missing(cell)}, NULL, {cell})"


def parse_number(cell: str) -> str:
    """Parse a finite number with an optional sign, decimal point and exponent as a double."""
    cast_expr = f"try_cast({cell} AS double)"
    return f"CASE WHEN {_matches_pattern(cell, _NUMBER)} AND abs({cast_expr}) < double('inf') THEN {cast_expr} END"


def parse_whole_number(cell: str) -> str:
    """Parse a 64-bit integer: ``12.0`` and ``1e2`` are accepted, ``3.5`` is not.

    The value is never cast to double, so long identifiers don't lose precision. A number counts
    as an integer when rounding leaves its significant digits unchanged.
    """
    rounded = f"try_cast({cell} AS decimal(20, 0))"
    significant_digits = rf"btrim(regexp_replace({cell}, r'[eE].*|\D', ''), '0')"
    return f"""CASE
        WHEN {_matches_pattern(cell, _DIGITS)} THEN try_cast({cell} AS bigint)
        WHEN {_matches_pattern(cell, _ZERO)} THEN 0L
        WHEN {_matches_pattern(cell, _BOUNDED_NUMBER)} AND {significant_digits} = btrim(string({rounded}), '-0')
            THEN try_cast({rounded} AS bigint)
    END"""


def parse_date(cell: str) -> str:
    """Parse a valid year-month-day date. A valid trailing time of day is discarded."""
    return (
        f"CASE WHEN {_matches_pattern(cell, _DATE)} THEN try_cast({cell} AS date) END"
    )


def parse_date_as(cell: str, date_format: str) -> str:
    """Parse a valid date in the given format, rejecting numeric fields with too many digits."""

    def field_to_regex(field: re.Match) -> str:
        if field[0] == "yyyy":
            return r"(?!0000)\d{4}"
        if len(field[0]) <= 2 and field[1] in "dMHhms":
            return r"\d\d?"
        return ".*" if field[1].isalpha() or field[1] in "'[]" else re.escape(field[0])

    matches_format = _matches_pattern(
        cell, re.sub(r"(.)\1*", field_to_regex, date_format)
    )
    return f"CASE WHEN {matches_format} THEN try_to_date(trim({cell}), {text_literal(date_format)}) END"


def parse_yes_no(cell: str) -> str:
    """Parse ``Yes`` as true and ``No`` as false. Only exact matches count."""
    return f"CASE {cell} WHEN 'Yes' THEN true WHEN 'No' THEN false END"


_PARSERS = {
    schemas.BIGINT: parse_whole_number,
    schemas.BOOLEAN: parse_yes_no,
    schemas.DATE: parse_date,
    schemas.DOUBLE: parse_number,
    schemas.STRING: parse_label,
}


def parse_as(
    cell: str, data_type: DataType, options: ParseOptions = DEFAULT_PARSE_OPTIONS
) -> str:
    """Return a SQL expression that parses the cell as ``data_type``."""
    if data_type not in _PARSERS:
        raise TypeError(f"text cells cannot be read as {data_type.simpleString()}")
    parsed_expr = _PARSERS[data_type](cell)
    for date_format in options.date_formats if data_type == schemas.DATE else ():
        parsed_expr = f"coalesce({parsed_expr}, {parse_date_as(cell, date_format)})"
    if options.missing_tokens:
        parsed_expr = f"if({is_missing(cell, options)}, NULL, {parsed_expr})"
    return parsed_expr


def normalize_header(name: str) -> str:
    """A header as a column name: ``' Lead Time (days)'`` becomes ``lead_time_days``."""
    stripped = name.removeprefix(BYTE_ORDER_MARK).strip()
    return stripped.lower().translate(str.maketrans(" ", "_", "()"))


def normalize_header_cell(cell: str) -> str:
    """Return ``normalize_header`` as a SQL expression, for headers that are read as data."""
    return (
        rf"translate(lower(regexp_replace({cell}, r'(?U)^\s+|\s+\z', '')), ' ()', '_')"
    )
