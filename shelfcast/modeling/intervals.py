"""Prediction intervals for the demand model, using split conformal calibration.

The model is fitted on the earlier training rows, and its residuals on the later, held-out rows
calibrate the intervals. Errors grow with the quantity, so residual quantiles are computed
separately for each prediction band.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.functions.formulas import derive, aliased_exprs, double_array_literal
from shelfcast.modeling.demand_model import (
    FULL_TREES,
    LABEL,
    DemandModel,
    TreeSettings,
    labelled,
    train_demand_model,
)
from shelfcast.modeling.splitting import DateCounts, split_at
from shelfcast.sources.scratch import materialize


def _band_index_expr(edges: list[float]) -> str:
    """Return SQL for the band index: the number of edges at or below the row's prediction."""
    return " + ".join(["0", *(f"if(prediction >= {edge!r}d, 1, 0)" for edge in edges)])


@dataclass(frozen=True)
class IntervalModel:
    """A demand model with lower and upper interval offsets for each prediction band."""

    model: DemandModel
    edges: list[float]
    offsets: list[list[float]]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, ``lower_units`` and ``upper_units`` to every row."""
        lower_expr, upper_expr = (
            f"prediction + {double_array_literal(band_offsets)}[{_band_index_expr(self.edges)}]"
            for band_offsets in zip(*self.offsets)
        )
        return derive(
            self.model.predict(df), lower_units=lower_expr, upper_units=upper_expr
        )


def fit_intervals(
    train_df: DataFrame,
    settings: TreeSettings = FULL_TREES,
    coverage: float = 0.8,
    num_bands: int = 10,
) -> IntervalModel:
    """Fit equal-tailed prediction intervals with the target ``coverage``.

    Raises ``ValueError`` if holding out the last 20% of the rows leaves no dates to train on.
    """
    date_counts = DateCounts.of(labelled(train_df))
    split = split_at(labelled(train_df), date_counts.cutoff())
    if split.cutoff == min(date_counts.dated):
        raise ValueError(
            f"nothing can be held out: four fifths of the rows are of {split.cutoff}"
        )
    model = train_demand_model(split.train, settings)
    residuals_df = materialize(
        model.predict(split.test).select(
            "prediction", *aliased_exprs(error=f"{LABEL} - prediction")
        ),
        "calibration",
    )
    # Each band starts at an observed prediction, so no band is empty.
    quantiles = residuals_df.approxQuantile(
        "prediction", [i / num_bands for i in range(num_bands)], 0.001
    )
    edges = sorted(set(quantiles))[1:]
    percentiles_expr = double_array_literal([(1 - coverage) / 2, (1 + coverage) / 2])
    offsets_df = residuals_df.groupBy(
        *aliased_exprs(band=f"int({_band_index_expr(edges)})")
    ).agg(*aliased_exprs(offsets=f"approx_percentile(error, {percentiles_expr})"))
    return IntervalModel(
        model, edges, [row.offsets for row in sorted(offsets_df.collect())]
    )
