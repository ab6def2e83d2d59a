"""Hyperparameter tuning and backtesting for the demand model, with out-of-time evaluation.

These jobs scan the features several times, so pass a materialized DataFrame.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import date
from itertools import product, zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from shelfcast.functions import metrics
from shelfcast.functions.formulas import aliased_exprs, union_all
from shelfcast.functions.periods import date_literal
from shelfcast.modeling.demand_model import (
    FULL_TREES,
    LABEL,
    DemandModel,
    TreeSettings,
    fit_models,
    growing_training_sets,
    labelled,
)
from shelfcast.modeling.splitting import DateCounts, TimeSplit, split_at
from shelfcast.schemas import BIGINT, BOOLEAN, DOUBLE, INT, build_schema
from shelfcast.session import map_concurrently, create_small_dataframe
from shelfcast.sources import files

_TRIALS_SCHEMA = build_schema(
    max_depth=INT,
    learning_rate=DOUBLE,
    fit_rows=BIGINT,
    validation_rows=BIGINT,
    validation_rmse=DOUBLE,
    baseline_rmse=DOUBLE,
    chosen=BOOLEAN,
    test_rmse=DOUBLE,
)


class TuningResult(NamedTuple):
    """The best settings, the model refitted with them, and one trial row per candidate."""

    settings: TreeSettings
    model: DemandModel
    trials: DataFrame

    def save(self, path: str) -> None:
        """Save the best model, with its settings as ``settings.json`` in the same directory."""
        self.model.save(path)
        settings_file = files.join_path(path, "settings.json")
        files.write_text(
            self.trials.sparkSession, settings_file, json.dumps(asdict(self.settings))
        )


def _score_model(model: DemandModel, df: DataFrame, baseline: float) -> Row:
    metric_exprs = aliased_exprs(
        row_count="count(*)",
        rmse=metrics.rmse(LABEL, "prediction"),
        baseline_rmse=metrics.rmse(LABEL, f"{baseline!r}d"),
    )
    return model.predict(labelled(df)).agg(*metric_exprs).first()


def tune_demand_model(
    features_df: DataFrame,
    base_settings: TreeSettings = FULL_TREES,
    depths: Sequence[int] = (3, 5),
    learning_rates: Sequence[float] = (0.05, 0.1),
) -> TuningResult:
    """Grid-search depth and learning rate, validating on the latest part of the training set.

    Ties are broken by lower depth, then lower learning rate. Only the best candidate is evaluated
    on the test set, after being refitted on the full training set.
    """
    spark = features_df.sparkSession
    date_counts = DateCounts.of(features_df)
    outer_split = split_at(features_df, date_counts.cutoff())
    inner_split = split_at(
        outer_split.train, date_counts.before(outer_split.cutoff).cutoff()
    )
    candidates = [
        replace(base_settings, max_depth=depth, learning_rate=rate)
        for depth, rate in product(sorted(depths), sorted(learning_rates))
    ]
    inner_train, full_train = growing_training_sets(
        [inner_split.train, inner_split.test]
    )
    models = fit_models(spark, [(inner_train, settings) for settings in candidates])
    validation_scores = map_concurrently(
        spark,
        lambda trial: _score_model(trial, inner_split.test, inner_train.mean_label),
        models,
    )
    if not validation_scores[0].row_count:
        raise ValueError(
            f"no train row from {inner_split.cutoff} on has a quantity to validate with"
        )
    scores = dict(zip(candidates, validation_scores))
    best_settings = min(candidates, key=lambda settings: scores[settings].rmse)

    model = full_train.fit(best_settings)
    test_rmse = _score_model(model, outer_split.test, full_train.mean_label).rmse
    trials = [
        (
            settings.max_depth,
            settings.learning_rate,
            inner_train.row_count,
            score.row_count,
            score.rmse,
            score.baseline_rmse,
            settings == best_settings,
            test_rmse if settings == best_settings else None,
        )
        for settings, score in scores.items()
    ]
    return TuningResult(
        best_settings, model, create_small_dataframe(spark, trials, _TRIALS_SCHEMA)
    )


def _compute_fold_errors(model: DemandModel, split: TimeSplit) -> DataFrame:
    metric_exprs = aliased_exprs(
        cutoff_date=date_literal(split.cutoff),
        test_rows="count(*)",
        actual_units=f"sum({LABEL})",
        predicted_units="sum(prediction)",
        mae=metrics.mae(LABEL, "prediction"),
        rmse=metrics.rmse(LABEL, "prediction"),
        wape=metrics.wape(LABEL, "prediction"),
        baseline_rmse=metrics.rmse(LABEL, f"{model.facts['train_mean']!r}d"),
    )
    return model.predict(labelled(split.test)).groupBy("store_id").agg(*metric_exprs)


def backtest_model(
    features_df: DataFrame,
    settings: TreeSettings = FULL_TREES,
    train_fractions: Sequence[float] = (0.4, 0.6, 0.8),
) -> DataFrame:
    """Run an expanding-window backtest and return error metrics per fold and store.

    Each fold trains on all rows before its cutoff and is tested up to the next cutoff.
    ``baseline_rmse`` is the error of always predicting the fold's training mean.
    """
    date_counts = DateCounts.of(features_df)
    cutoffs = [date_counts.cutoff(fraction) for fraction in sorted(train_fractions)]
    splits = [
        split_at(
            split_at(features_df, next_cutoff).train if next_cutoff else features_df,
            cutoff,
        )
        for cutoff, next_cutoff in zip_longest(cutoffs, cutoffs[1:])
    ]
    train_sets = growing_training_sets(
        [splits[0].train, *(split.test for split in splits[:-1])]
    )
    models = fit_models(
        features_df.sparkSession, [(train_set, settings) for train_set in train_sets]
    )
    fold_errors = map(_compute_fold_errors, models, splits)
    return union_all(
        df.select(*aliased_exprs(fold=str(fold)), "*")
        for fold, df in enumerate(fold_errors, start=1)
    )
