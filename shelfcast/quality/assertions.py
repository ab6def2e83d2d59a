"""Declarative data quality assertions. Checks count failures and never modify a table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.formulas import (
    derive,
    aliased_exprs,
    quoted,
    explode_records,
    text_literal,
    union_all,
)
from shelfcast.operators.portions import Portions


@dataclass(frozen=True)
class NotNull:
    """Assert that a column has no nulls. Each row with a null counts as one failure."""

    test_name: ClassVar[str] = "not_null"
    column_name: str

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the rows where the column is null."""
        return df.filter(F.isnull(quoted(self.column_name)))


@dataclass(frozen=True)
class AcceptedValues:
    """Assert that a column has only ``values`` or null. Each distinct invalid value is one failure."""

    test_name: ClassVar[str] = "accepted_values"
    column_name: str
    values: tuple

    def violations(self, df: DataFrame) -> DataFrame:
        """Return each invalid value with its ``row_count``."""
        column = F.col(quoted(self.column_name))
        invalid_df = df.filter(~column.isin(*self.values))
        return invalid_df.groupBy(column).agg(*aliased_exprs(row_count="count(*)"))


@dataclass(frozen=True)
class Unique:
    """Assert that a key is unique, treating nulls as equal. Each duplicate key is one failure."""

    test_name: ClassVar[str] = "unique"
    key: tuple[str, ...]

    @property
    def column_name(self) -> str:
        """The comma-separated key column names."""
        return ",".join(self.key)

    def violations(self, df: DataFrame) -> DataFrame:
        """Return each duplicate key with its ``row_count``."""
        key_counts_df = Portions.of(df).aggregate(
            df, self.key, *aliased_exprs(row_count="count(*)")
        )
        return key_counts_df.filter("row_count > 1")


Assertion = NotNull | AcceptedValues | Unique


def _assertion_result_exprs(
    assertion: Assertion, failure_count_expr: str
) -> dict[str, str]:
    return {
        "test_name": text_literal(assertion.test_name),
        "column_name": text_literal(assertion.column_name),
        "failures": failure_count_expr,
    }


def check_table(df: DataFrame, assertions: Sequence[Assertion]) -> DataFrame:
    """Return one result row per assertion. All not-null assertions share a single scan."""
    null_count_exprs = [
        _assertion_result_exprs(
            assertion, f"count(*) - count({quoted(assertion.column_name)})"
        )
        for assertion in assertions
        if isinstance(assertion, NotNull)
    ]
    result_dfs = [df.agg(explode_records(null_count_exprs))] if null_count_exprs else []
    result_dfs += [
        assertion.violations(df).agg(
            *aliased_exprs(**_assertion_result_exprs(assertion, "count(*)"))
        )
        for assertion in assertions
        if not isinstance(assertion, NotNull)
    ]
    return derive(union_all(result_dfs), passed="failures = 0")


def check_tables(
    tables: Mapping[str, DataFrame], assertions: Mapping[str, Sequence[Assertion]]
) -> DataFrame:
    """Return the results for every table with assertions, with ``table_name`` as the first column."""
    return union_all(
        check_table(tables[name], table_assertions).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, table_assertions in assertions.items()
    )
