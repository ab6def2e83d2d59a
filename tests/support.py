"""Helpers that build small tables and compare results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import date, datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.schemas import DEMAND, SOURCE_SCHEMAS

FILES_PER_TABLE = 3

_DEFAULT_SALE = {
    "product_id": 1,
    "store_id": 10,
    "sales_date": date(2024, 3, 5),
    "sales_quantity": 1,
    "price": 2.0,
    "promotions": False,
}


def day(text: str) -> date:
    return date.fromisoformat(text)


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def sale(**values) -> dict:
    """Return a default demand row with the given values overridden."""
    return {**_DEFAULT_SALE, **values}


def record(**values) -> dict:
    """Return an inventory, pricing or feed row with the same product/store key as ``sale()``."""
    return {"product_id": 1, "store_id": 10, **values}


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from the given rows, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_demand_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, DEMAND, rows)


def write_tables(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write each source table as multiple Parquet files; omitted tables are written empty."""
    for name, schema in SOURCE_SCHEMAS.items():
        table_path = output_dir / f"{name}.parquet"
        table_path.mkdir(parents=True)
        for part in range(FILES_PER_TABLE):
            rows = tables.get(name, [])[part::FILES_PER_TABLE]
            table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
            pq.write_table(table, table_path / f"part-{part}.parquet")
    return str(output_dir)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark session configs. On exit they are unset, not restored."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def inject_storage_failure(target: object, attribute: str) -> AbstractContextManager:
    """Temporarily patch a function or method to raise ``OSError``, simulating a storage outage."""
    return patch.object(
        target, attribute, side_effect=OSError("storage is unreachable")
    )


def run_duckdb(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            table_path = Path(data_dir, f"{name}.parquet")
            pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
        return connection.sql(query).to_arrow_table()


def as_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pandas()


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0,) if v is None else (1,) if isinstance(v, float) else (2, v) for v in row
        ]
        return exact_key, [round(value, 7) for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_duckdb(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same schema and rows as the result of a DuckDB query."""
    expected = run_duckdb(data_dir, query)
    actual_schema = result_df.schema.simpleString()
    expected_schema = from_arrow_schema(expected.schema).simpleString()
    assert actual_schema == expected_schema, f"{actual_schema} is not {expected_schema}"
    assert_same_rows(result_df, expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
