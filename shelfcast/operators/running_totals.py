"""Distributed running totals for windows that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize

_RANGE_ID_COLUMN = "_range"


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<col>``, including the current row, and ``total_<col>`` for each value column.

    Totals are partitioned by ``groups``. Group and value columns must be non-null, and
    ``order_by`` should be unique within each group.

    A plain window would process each group in a single task. Instead, rows are range-partitioned
    and summed in parallel, and only the per-range subtotals are accumulated sequentially.
    The ranges are materialized because Spark resamples their boundaries on every evaluation.
    """
    ranges_df = materialize(
        df.repartitionByRange(*groups, *order_by).withColumn(
            _RANGE_ID_COLUMN, F.spark_partition_id()
        ),
        "ranges",
    )
    subtotals_df = ranges_df.groupBy(*groups, _RANGE_ID_COLUMN).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    group_window = Window.partitionBy(*groups)
    preceding_window = group_window.orderBy(_RANGE_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = subtotals_df.select(
        *groups,
        _RANGE_ID_COLUMN,
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"_{name}")
            for name in value_cols
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in value_cols),
    )
    running_window = (
        Window.partitionBy(*groups, _RANGE_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return ranges_df.join(offsets_df, [*groups, _RANGE_ID_COLUMN]).select(
        *df.columns,
        *(
            (F.col(f"_{name}") + F.sum(name).over(running_window)).alias(
                f"running_{name}"
            )
            for name in value_cols
        ),
        *(f"total_{name}" for name in value_cols),
    )
