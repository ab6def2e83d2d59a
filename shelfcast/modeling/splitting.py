"""Time-based train/test splits, so a model is always tested on dates after its training period."""

import logging
import math
from dataclasses import dataclass
from datetime import date
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.formulas import derive, aliased_exprs, union_all
from shelfcast.functions.periods import date_literal
from shelfcast.schemas import PAIR_KEY

TRAIN_FRACTION = 0.8

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DateCounts:
    """Row counts by date, for finding cutoffs without a global sort. Holds one entry per date."""

    dated: dict[date, int]
    undated: int = 0

    @classmethod
    def of(cls, df: DataFrame) -> "DateCounts":
        """Count the rows of ``df`` by ``sales_date``."""
        counts = dict(df.groupBy("sales_date").count().collect())
        null_count = counts.pop(None, 0)
        return cls(counts, null_count)

    def before(self, cutoff: date) -> "DateCounts":
        """Return the counts for dates before ``cutoff``."""
        return DateCounts(
            {day: count for day, count in self.dated.items() if day < cutoff}
        )

    def cutoff(self, fraction: float = TRAIN_FRACTION) -> date:
        """Return the date at the ``fraction`` quantile of the rows, with null dates sorted last."""
        if not 0 <= fraction < 1:
            raise ValueError(
                f"the train fraction must be at least 0 and below 1, not {fraction}"
            )
        row_count = sum(self.dated.values()) + self.undated
        if row_count == 0:
            raise ValueError("there are no rows to split")
        position = math.floor(Fraction(str(fraction)) * row_count)
        for day in sorted(self.dated):
            position -= self.dated[day]
            if position < 0:
                return day
        raise ValueError(
            f"there is no cutoff date: {self.undated} of {row_count} rows are undated"
        )


class TimeSplit(NamedTuple):
    """Training rows before the cutoff and test rows on or after it. Null dates are excluded."""

    train: DataFrame
    test: DataFrame
    cutoff: date


def split_at(df: DataFrame, cutoff: date) -> TimeSplit:
    """Split at the ``cutoff`` date. Both filters are pushed down to the scan."""
    cutoff_sql = date_literal(cutoff)
    return TimeSplit(
        df.filter(f"sales_date < {cutoff_sql}"),
        df.filter(f"sales_date >= {cutoff_sql}"),
        cutoff,
    )


def time_split(df: DataFrame, fraction: float = TRAIN_FRACTION) -> TimeSplit:
    """Split on a date boundary, using at most the earliest ``fraction`` of rows for training."""
    return split_at(df, DateCounts.of(df).cutoff(fraction))


def add_split_column(df: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Return both ``time_split`` sets in one scan, with ``side`` set to ``train`` or ``test``."""
    cutoff_sql = date_literal(DateCounts.of(df).cutoff(fraction))
    dated_df = df.filter("sales_date IS NOT NULL")
    return derive(dated_df, side=f"if(sales_date < {cutoff_sql}, 'train', 'test')")


def compute_candidate_cutoffs(
    df: DataFrame, train_pcts: tuple[int, ...] = (50, 60, 70, 80, 90)
) -> DataFrame:
    """Compute the cutoff date and training set size for each percentage, ignoring null dates.

    All percentages share one scan of the date column. The window holds only one row per date.
    """
    counts_df = (
        df.filter("sales_date IS NOT NULL")
        .groupBy("sales_date")
        .agg(*aliased_exprs(n="count(*)"))
    )
    running_count = F.sum("n").over(Window.orderBy("sales_date"))
    cutoff_cols = aliased_exprs(cutoff_date="sales_date", train_rows="through - n")
    return (
        counts_df.withColumns(
            {
                "through": running_count,
                "dated_rows": F.sum("n").over(Window.partitionBy()),
            }
        )
        .withColumn("train_pct", F.explode(F.lit(list(train_pcts))))
        .filter(
            "train_pct * dated_rows BETWEEN 100 * (through - n) AND 100 * through - 1"
        )
        .select("train_pct", *cutoff_cols, "dated_rows")
    )


def shared_dates(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return the dates in both sets, with each set's row count and the number of shared pairs."""
    is_shared = "train_rows > 0 AND test_rows > 0"
    # Distinct dates are few enough to broadcast, which prunes most train rows before the shuffle.
    test_dates_df = F.broadcast(test_df.select("sales_date").distinct())
    tagged_dfs = [
        derive(
            train_df.join(test_dates_df, "sales_date", "left_semi"), is_train="true"
        ),
        derive(test_df.filter("sales_date IS NOT NULL"), is_train="false"),
    ]
    return (
        union_all(df.select("sales_date", *PAIR_KEY, "is_train") for df in tagged_dfs)
        .groupBy("sales_date", *PAIR_KEY)
        .agg(
            *aliased_exprs(
                train_rows="count_if(is_train)", test_rows="count_if(NOT is_train)"
            )
        )
        .groupBy("sales_date")
        .agg(
            *aliased_exprs(
                train_rows="sum(train_rows)",
                test_rows="sum(test_rows)",
                shared_pairs=f"count(product_id, store_id) FILTER (WHERE {is_shared})",
            )
        )
        .filter(is_shared)
    )


def warn_on_overlap(date_count: int) -> None:
    """Log a warning if the train and test dates overlap. An overlap never fails the job."""
    if date_count:
        log.warning("%d dates occur on both the train and the test side", date_count)
