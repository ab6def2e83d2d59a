"""Detect duplicate rows and keys, using null-safe equality and exact string comparison.

Rows are grouped by value, not by hash, in chunks of bounded size. Duplicates are partially
aggregated before the shuffle, so even a heavily duplicated row can't overload a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.formulas import aliased_exprs, quoted, union_all
from shelfcast.operators.portions import Portions


def _count_occurrences(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*map(quoted, rows.columns)).agg(
        *aliased_exprs(copies="count(*)")
    )


def _distinct_rows_with_counts(table: DataFrame) -> DataFrame:
    return union_all(
        map(_count_occurrences, Portions.of(table).for_grouping(table, table.columns))
    )


def duplicate_rows(table: DataFrame) -> DataFrame:
    """Return each row that occurs more than once, with its occurrence count in ``copies``."""
    return _distinct_rows_with_counts(table).filter("copies > 1")


def count_duplicate_rows(table: DataFrame) -> DataFrame:
    """Return one row with ``surplus_rows``, the number of rows that deduplication would remove."""
    return _distinct_rows_with_counts(table).agg(
        *aliased_exprs(surplus_rows="coalesce(sum(copies - 1), 0)")
    )


def duplicate_keys(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each value of ``key`` that occurs in more than one row.

    ``distinct_rows`` is 1 when the rows are exact duplicates, and greater when they conflict.
    """
    count_exprs = aliased_exprs(row_count="sum(copies)", distinct_rows="count(*)")
    chunks = Portions.of(table).for_grouping(table, key)
    key_counts = union_all(
        _count_occurrences(chunk).groupBy(*key).agg(*count_exprs) for chunk in chunks
    )
    return key_counts.filter("row_count > 1")
