"""Grouping and sorting of large tables in partitions of bounded size.

Spark runs a partial aggregation before the shuffle. When most groups have only a row or two, that
saves nothing and makes each task hold its whole split, many times its compressed size, in memory.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.formulas import quoted, union_all
from shelfcast.operators.sizing import estimate_input_bytes
from shelfcast.operators.skew import HotKeys
from shelfcast.settings import get_task_input_bytes


@dataclass(frozen=True)
class Portions:
    """The target partition count for a table. A count of 1 leaves partitioning to Spark."""

    count: int

    @classmethod
    def of(cls, df: DataFrame) -> "Portions":
        """Derive the partition count from the input size of ``df`` without triggering a job."""
        spark = df.sparkSession
        count = math.ceil(estimate_input_bytes(df) / get_task_input_bytes(spark))
        return cls(
            max(count, spark.sparkContext.defaultParallelism) if count > 1 else 1
        )

    def deal(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by ``keys`` ahead of a window, join or aggregation on those keys."""
        return df.repartition(self.count, *map(quoted, keys)) if self.count > 1 else df

    def for_grouping(self, df: DataFrame, keys: Sequence[str]) -> list[DataFrame]:
        """Split ``df`` into parts with disjoint keys, each to be grouped by ``keys`` or a superset.

        Non-skewed keys are repartitioned first. Hot keys are not, so Spark partially aggregates
        them before the shuffle and no task is overloaded with duplicates.
        """
        if self.count == 1:
            return [df]
        # Spark normalizes floating-point grouping keys, which would trigger a second shuffle.
        float_cols = {name for name, dtype in df.dtypes if dtype in ("double", "float")}
        keys = [key for key in keys if key not in float_cols] or keys
        hot_keys = HotKeys.estimate(df, list(map(quoted, keys)))
        if not hot_keys:
            return [self.deal(df, keys)]
        is_hot = F.xxhash64(*hot_keys.keys).isin(*hot_keys.slices)
        return [self.deal(df.filter(~is_hot), keys), df.filter(is_hot)]

    def aggregate(
        self, df: DataFrame, keys: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Apply ``groupBy(keys).agg(aggregates)``, optimized for nearly unique keys."""
        parts = self.for_grouping(df, keys)
        return union_all(
            part.groupBy(*map(quoted, keys)).agg(*aggregates) for part in parts
        )
