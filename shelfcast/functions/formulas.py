"""Helpers for building named columns from SQL expression strings.

Jobs use the DataFrame API for plan structure and SQL strings for expressions. A SQL string reads
like the business rule it implements and reaches the JVM in a single call regardless of its length.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(*columns: str) -> str:
    """Build a not-null predicate on all ``columns``. Unlike ``dropna``, it pushes down to Parquet."""
    return "(" + " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) + ")"


def aliased_exprs(**formulas: str) -> list[Column]:
    """Return one aliased column per keyword argument, for ``select``, ``groupBy`` and ``agg``."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in formulas.items()]


def derive(rows: DataFrame, /, **formulas: str) -> DataFrame:
    """Add or replace one column in ``rows`` per keyword argument."""
    return rows.withColumns({name: F.expr(expr) for name, expr in formulas.items()})


def explode_records(records: Iterable[Mapping[str, str]]) -> Column:
    """Build a generator column that emits one row per record (column name -> SQL expression)."""
    structs = (
        "struct("
        + ", ".join(f"{expr} AS {name}" for name, expr in record.items())
        + ")"
        for record in records
    )
    return F.expr(f"inline(array({', '.join(structs)}))")


def text_literal(value: str) -> str:
    """Quote and escape a Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_array_literal(values: Iterable[float]) -> str:
    """Format numbers as a SQL array of doubles at full precision."""
    return f"array({', '.join(f'{float(value)!r}d' for value in values)})"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
