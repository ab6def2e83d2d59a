"""As-of (point-in-time) join: match each row to the version in effect at its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.formulas import all_not_null, union_all
from shelfcast.operators.skew import SALT_COLUMN, HotKeys


def as_of_join(
    df: DataFrame, versions_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Left-join each row to the latest version of its key at or before its ``time_col``.

    ``versions_df`` must be unique on key and time. The added columns all come from the same
    version, and are null when there is no match or when the row's join key or time is null.

    Both inputs are unioned, sorted by time and forward-filled with the latest version, which
    avoids comparing each row with every version of its key. Hot keys are salted, and their
    versions are replicated to each salt bucket.
    """
    value_cols = [name for name in versions_df.columns if name not in (*keys, time_col)]
    version_structs_df = versions_df.filter(all_not_null(*keys, time_col)).select(
        *keys, time_col, F.struct(*value_cols).alias("_version")
    )
    hot_keys = HotKeys.find(df, keys)
    timeline_df = union_all(
        [hot_keys.scatter(df, time_col), hot_keys.replicate(version_structs_df)]
    )
    fill_window = (
        Window.partitionBy(*keys, SALT_COLUMN)
        .orderBy(F.asc_nulls_first(time_col), "_is_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline_df.withColumn("_is_row", F.isnull("_version"))
        .withColumn("_in_force", F.last("_version", ignorenulls=True).over(fill_window))
        .filter("_is_row")
        .select(*df.columns, "_in_force.*")
    )
