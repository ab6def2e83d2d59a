"""Mean baselines on the time-based split, which a trained model should outperform."""

from pyspark.sql import DataFrame

from shelfcast.functions import metrics
from shelfcast.functions.formulas import aliased_exprs, explode_records
from shelfcast.modeling.demand_model import LABEL, labelled
from shelfcast.modeling.splitting import TimeSplit
from shelfcast.operators.skew import HotKeys
from shelfcast.schemas import PAIR_KEY
from shelfcast.sources.scratch import materialize

# For keys missing from the training set, each predictor falls back to the next coarser mean.
_PREDICTORS = {
    "overall_mean": "overall_mean",
    "product_mean": "coalesce(product_mean, overall_mean)",
    "pair_mean": "coalesce(pair_mean, product_mean, overall_mean)",
}


def compute_baseline_metrics(split: TimeSplit) -> DataFrame:
    """Evaluate the overall, per-product and per-pair training means on the test set."""
    train = labelled(split.train)
    test = labelled(split.test)
    agg_exprs = aliased_exprs(units=f"sum({LABEL})", row_count="count(*)")
    pair_totals = materialize(train.groupBy(*PAIR_KEY).agg(*agg_exprs), "train-totals")
    mean_expr = "sum(units) / sum(row_count)"
    predictions = test
    for name, keys in (("pair_mean", PAIR_KEY), ("product_mean", ["product_id"])):
        means = pair_totals.groupBy(*keys).agg(*aliased_exprs(**{name: mean_expr}))
        predictions = HotKeys.for_join(test, means, keys).join(
            predictions, means, "left"
        )
    predictions = predictions.withColumn(
        "overall_mean", pair_totals.selectExpr(mean_expr).scalar()
    )
    metric_records = (
        {
            "predictor": f"'{name}'",
            "test_rows": "count(*)",
            **metrics.all_errors(LABEL, prediction),
        }
        for name, prediction in _PREDICTORS.items()
    )
    return predictions.agg(explode_records(metric_records))
