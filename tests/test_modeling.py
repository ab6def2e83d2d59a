"""Test models for holdout accuracy, data leakage and agreement with reference solvers."""

import json
import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from shelfcast.marts.features import demand_features
from shelfcast.modeling import encoding, queries, splitting
from shelfcast.modeling.duckdb_sql import FEATURES_BY_SPLIT
from shelfcast.modeling.pair_effects import fit_product_store_effects
from shelfcast.modeling.segments import cluster_pairs
from shelfcast.schemas import INVENTORY, LABEL_COLUMNS, PAIR_KEY
from shelfcast.sources.warehouse import read_source
from tests.support import (
    as_pandas,
    day,
    make_demand_df,
    make_df,
    record,
    run_duckdb,
    sale,
    to_sorted_tuples,
)

NUMERIC_FEATURES = [
    *("price", "promotions", "price_opt", "competitor_prices", "elasticity_index"),
    *("has_pricing_data", "price_vs_competitor_pct", "discount_pct"),
    *("promo_flag", "promo_x_elasticity"),
]


def rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def load_train_test_split(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    features_pdf = as_pandas(run_duckdb(data_dir, FEATURES_BY_SPLIT)).dropna(
        subset="sales_quantity"
    )
    return (
        features_pdf[features_pdf.side == "train"],
        features_pdf[features_pdf.side == "test"],
    )


def make_sales_at_day_offsets(*offsets: int | None) -> list[dict]:
    start = day("2024-01-01")
    return [
        sale(sales_date=None if n is None else start + timedelta(days=n))
        for n in offsets
    ]


def test_null_dates_affect_cutoff_but_are_excluded_from_train_and_test(spark):
    split = splitting.time_split(
        make_demand_df(spark, *make_sales_at_day_offsets(*range(7), 8, 8, None))
    )
    assert (split.cutoff, split.train.count(), split.test.count()) == (
        day("2024-01-09"),
        7,
        2,
    )


@pytest.mark.parametrize(
    ("offsets", "fraction", "complaint"),
    [((), 0.8, "no rows"), ((0, None), 0.8, "undated"), ((0,), 1.0, "below 1")],
)
def test_time_split_rejects_invalid_input(spark, offsets, fraction, complaint):
    with pytest.raises(ValueError, match=complaint):
        splitting.time_split(
            make_demand_df(spark, *make_sales_at_day_offsets(*offsets)), fraction
        )


def test_train_test_date_overlap_logs_warning(spark, sample_dir, caplog):
    overlap_count = queries.split_date_overlap(spark, sample_dir).count()
    assert f"{overlap_count} dates occur on both" in caplog.text


def test_one_hot_column_names_are_unique_and_vocabulary_is_reusable(spark):
    labels = ["a", "A", "a_2", "b.c", None]
    train_df = make_demand_df(
        spark, *(sale(demand_trend=label) for label in labels)
    ).select("demand_trend")
    vocabulary = encoding.build_label_vocabulary(train_df, ["demand_trend"])
    new_df = make_demand_df(
        spark, sale(demand_trend="a"), sale(demand_trend="z")
    ).select("demand_trend")
    encoded_df = encoding.one_hot_encode(new_df, vocabulary)
    suffixes = [name.removeprefix("demand_trend_") for name in encoded_df.columns]
    assert suffixes == ["A", "a_2", "a_2_2", "b.c"]
    assert to_sorted_tuples(encoded_df) == [(False,) * 4, (False, True, False, False)]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_linear_model_rmse_matches_least_squares_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train_pdf, _ = load_train_test_split(data_dir)
    terms = {("intercept", None): np.ones(len(train_pdf))}
    terms |= {
        (name, None): train_pdf[name].astype(float).fillna(0)
        for name in NUMERIC_FEATURES
    }
    for name in LABEL_COLUMNS:
        terms |= {
            (name, label): train_pdf[name] == label
            for label in train_pdf[name].dropna().unique()
        }

    rows = queries.encoded_linear_model(spark, data_dir).collect()
    assert len(rows) == len(terms)
    design_matrix = np.column_stack([terms[row.feature, row.label] for row in rows])
    assert [row.nonzero_rows for row in rows] == list(
        np.count_nonzero(design_matrix, axis=0)
    )
    optimal_weights = np.linalg.lstsq(design_matrix, train_pdf.sales_quantity)[0]
    model_rmse = rmse(
        design_matrix @ [row.weight for row in rows] - train_pdf.sales_quantity
    )
    assert model_rmse <= 1.001 * rmse(
        design_matrix @ optimal_weights - train_pdf.sales_quantity
    )


def assert_effects_are_a_fixed_point(demand_df) -> None:
    effect_rows = fit_product_store_effects(demand_df).collect()
    effects = {(row.kind, row.entity_id): row.effect for row in effect_rows}
    sales = (
        demand_df.where("sales_quantity >= 0")
        .select(*PAIR_KEY, "sales_quantity")
        .dropna()
        .collect()
    )
    mean = np.mean([math.log1p(units) for *_, units in sales])
    residuals_by_entity = {}
    for product, store, units in sales:
        keys = [("product", product), ("store", store)]
        for key, other_key in (keys, keys[::-1]):
            residuals_by_entity.setdefault(key, []).append(
                math.log1p(units) - mean - effects[other_key]
            )
    assert len(effect_rows) == len(residuals_by_entity)
    for row in effect_rows:
        residuals = residuals_by_entity[row.kind, row.entity_id]
        assert (row.row_count, row.overall_mean) == (
            len(residuals),
            pytest.approx(mean),
        )
        assert row.effect == pytest.approx(
            sum(residuals) / (len(residuals) + 10), abs=1e-3
        )


def test_effects_converge_on_sample_data(spark, sample_dir):
    assert_effects_are_a_fixed_point(read_source(spark, sample_dir, "demand"))


@pytest.mark.usefixtures("as_if_large")
def test_effects_converge_when_one_pair_dominates_its_product_and_store(spark):
    rows = [sale(product_id=100, store_id=100, sales_quantity=300)] * 2_000
    rows += [
        sale(product_id=n % 30, store_id=n % 4 // 3, sales_quantity=n % 7)
        for n in range(200)
    ]
    rows += [sale(product_id=None), sale(sales_quantity=-1), sale(sales_quantity=None)]
    assert_effects_are_a_fixed_point(make_demand_df(spark, *rows))


def test_clusters_are_compact_and_pairs_are_assigned_to_nearest_centroid(
    spark, sample_dir
):
    pairs_pdf = as_pandas(queries.pair_segments(spark, sample_dir))
    features = pairs_pdf[["log_units", "log_price", "promo_share", "lead_days"]]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(pairs_pdf.segment).mean()
    assert list(centroids.index) == list(range(6))
    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pairs_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[pairs_pdf.index, pairs_pdf.segment].sum()
        <= 0.6 * standardized.size
    )


def test_clustering_handles_fewer_pairs_than_clusters(spark):
    demand_df = make_demand_df(
        spark, sale(), sale(product_id=2, sales_quantity=9), sale(product_id=3)
    )
    inventory_rows = [
        record(product_id=key, supplier_lead_time_days=4) for key in (1, 2)
    ]
    segments_df = cluster_pairs(demand_df, make_df(spark, INVENTORY, inventory_rows))
    assert to_sorted_tuples(segments_df.select("segment", "lead_days")) == [
        (0, 4.0),
        (1, 4.0),
    ]
    assert cluster_pairs(demand_df, make_df(spark, INVENTORY, [])).count() == 0
