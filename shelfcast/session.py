"""SparkSession defaults and helpers for small DataFrames and concurrent Spark actions."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

_ARROW_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# With any other limit, Spark recomputes the size of the whole batch after appending each row.
UNLIMITED_BATCH_BYTES = 2**31 - 1


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the package defaults. Results do not depend on these defaults."""
    options = {**DEFAULT_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("shelfcast").config(map=options).getOrCreate()


@contextmanager
def batch_bytes(spark: SparkSession, limit: int) -> Iterator[None]:
    """Temporarily cap Arrow batches at ``limit`` bytes. The row limit still applies.

    This is a no-op if the session already sets a byte limit or has no row limit.
    """
    configured_limit = spark.conf.get(_ARROW_BATCH_BYTES, None)
    if configured_limit is not None or int(spark.conf.get(_ARROW_BATCH_ROWS)) <= 0:
        yield
        return
    spark.conf.set(_ARROW_BATCH_BYTES, str(limit))
    try:
        yield
    finally:
        spark.conf.unset(_ARROW_BATCH_BYTES)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run a few independent actions concurrently to improve core utilization.

    Results are returned in input order. Each thread inherits the caller's job group and tags.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each of a few items using ``run_concurrently``."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
