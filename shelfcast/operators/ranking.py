"""Ranking, top-N and latest-record operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000 Spark also applies the rank filter before the shuffle, so each task
    shuffles at most ``n`` rows per key, regardless of its input size.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(f"{rank_col} <= {n}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordering by ``recency_cols`` descending."""
    return top_n_per_key(
        df, keys, [F.desc(name) for name in recency_cols], 1, "_age"
    ).drop("_age")


def rank_globally(df: DataFrame, rank_col: str, *order_by: Column | str) -> DataFrame:
    """Number rows from 1 in a single task. Use only on small results, e.g. one row per column."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
