"""Feature drift between the training and test periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.formulas import derive, aliased_exprs, union_all
from shelfcast.modeling.encoding import SPLIT_COUNT_EXPRS, count_labels
from shelfcast.operators.running_totals import add_running_totals
from shelfcast.schemas import LABEL_COLUMNS


def compute_feature_drift(
    split_df: DataFrame,
    numeric_cols: Sequence[str] = ("sales_quantity", "price"),
    categorical_cols: Sequence[str] = ("promotions", *LABEL_COLUMNS),
) -> DataFrame:
    """Return each column's null rate per ``side`` and its exact train/test distance, from 0 to 1.

    Numeric columns use the Kolmogorov-Smirnov statistic and categorical columns use total variation
    distance. Both are computed from a histogram of distinct values. Its running totals are computed
    in parallel because the cardinality of prices can approach the row count.
    """
    stringified_df = derive(
        split_df, **{name: f"string({name})" for name in categorical_cols}
    )
    histograms = [
        count_labels(stringified_df, categorical_cols, **SPLIT_COUNT_EXPRS)
    ] + [
        split_df.groupBy(name).agg(
            *aliased_exprs(column_name=f"'{name}'", **SPLIT_COUNT_EXPRS)
        )
        for name in numeric_cols
    ]
    value_cols = ["label", *numeric_cols]
    is_null = " AND ".join(f"{column} IS NULL" for column in value_cols)
    counts = derive(
        union_all(histograms),
        train=f"if({is_null}, 0, train_rows)",
        test=f"if({is_null}, 0, test_rows)",
    )
    cumulative_counts = add_running_totals(
        counts, value_cols, ["train", "test"], groups=["column_name"]
    )

    def abs_proportion_diff(train_col: str, test_col: str) -> str:
        return f"abs(try_divide({train_col}, total_train) - try_divide({test_col}, total_test))"

    total_variation = f"sum({abs_proportion_diff('train', 'test')}) / 2"
    ks_statistic = f"max({abs_proportion_diff('running_train', 'running_test')})"
    return cumulative_counts.groupBy("column_name").agg(
        *aliased_exprs(
            train_null_share="try_divide(sum(train_rows - train), sum(train_rows))",
            test_null_share="try_divide(sum(test_rows - test), sum(test_rows))",
            distance=f"if(count(label) > 0, {total_variation}, {ks_statistic})",
        )
    )
