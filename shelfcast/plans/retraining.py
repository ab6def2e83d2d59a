"""Retrain on newer sales data, replacing the saved model only if the new one performs better."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from shelfcast.functions.formulas import aliased_exprs, union_all
from shelfcast.modeling.demand_model import (
    FULL_TREES,
    DemandModel,
    TreeSettings,
    labelled,
)
from shelfcast.modeling.splitting import TRAIN_FRACTION, split_at
from shelfcast.plans import learning
from shelfcast.schemas import BOOLEAN, build_schema
from shelfcast.session import create_small_dataframe
from shelfcast.sources.warehouse import Warehouse

_COMPARISON_COLUMNS = (
    "cutoff_date",
    "train_rows",
    "test_rows",
    "mae",
    "rmse",
    "wape",
    "baseline_rmse",
)

log = logging.getLogger(__name__)


def retrain(
    warehouse: Warehouse,
    train_fraction: float = TRAIN_FRACTION,
    settings: TreeSettings = FULL_TREES,
) -> DataFrame:
    """Re-split the stored features, train a ``candidate``, and publish it if it beats ``current``.

    To avoid data leakage, both models are evaluated on the same rows, dated on or after both
    cutoffs. The model with the lower RMSE is marked ``kept``; a tie keeps the current model.
    Returns one row per model and overwrites the ``model_comparison`` table with that result.
    """
    spark = warehouse.spark
    current_model = DemandModel.load(spark, warehouse.model_path(learning.MODEL_NAME))
    learning.export_split(warehouse, train_fraction)
    models = {
        "current": current_model,
        "candidate": learning.train_on_export(warehouse, settings),
    }

    cutoff = max(
        filter(None, (model.facts.get("cutoff_date") for model in models.values()))
    )
    test_df = labelled(
        split_at(learning.load_features(warehouse), date.fromisoformat(cutoff)).test
    )
    scores_df = union_all(
        learning.model_scores(model, model.predict(test_df)).select(
            *aliased_exprs(model_name=f"'{name}'"), *_COMPARISON_COLUMNS
        )
        for name, model in models.items()
    )
    scores = {row.model_name: row for row in scores_df.collect()}
    candidate_is_better = (
        scores["current"].test_rows > 0
        and scores["candidate"].rmse < scores["current"].rmse
    )
    best_model_name = "candidate" if candidate_is_better else "current"
    log.info(
        "keeping the %s model; RMSE: %s",
        best_model_name,
        {name: scores[name].rmse for name in scores},
    )
    if candidate_is_better:
        learning.publish_model(models[best_model_name], test_df, warehouse)
    comparison_rows = [(*row, name == best_model_name) for name, row in scores.items()]
    comparison_df = create_small_dataframe(
        spark, comparison_rows, build_schema(scores_df.schema, kept=BOOLEAN)
    )
    return warehouse.replace("model_comparison", comparison_df)
