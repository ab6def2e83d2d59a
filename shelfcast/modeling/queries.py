"""Modelling queries over the tables in a data directory. Training uses the quick ensemble."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.marts.cleaning import fill_unknown_factors
from shelfcast.marts.features import demand_features
from shelfcast.modeling import (
    baselines,
    drift,
    encoding,
    intervals,
    linear,
    pair_effects,
    segments,
    selection,
    splitting,
)
from shelfcast.operators.sizing import repartition_small_scan
from shelfcast.quality import profile
from shelfcast.schemas import PAIR_KEY
from shelfcast.sources.scratch import materialize
from shelfcast.sources.warehouse import Warehouse, read_source, read_sources

_SALES_COLUMNS = (*PAIR_KEY, "sales_date", "sales_quantity", "price")


def _materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    demand_df, pricing_df = read_sources(spark, data_dir, "demand", "pricing")
    return materialize(
        demand_features(repartition_small_scan(demand_df), pricing_df), "features"
    )


def _build_feature_split(
    spark: SparkSession, data_dir: str, hashed: bool = False
) -> splitting.TimeSplit:
    """Build train and test features. Demand is split first, so only the needed rows are joined.

    Test rows are never sorted. Set ``hashed`` to do the same for training rows when the estimator
    is insensitive to row order.
    """
    demand_df, pricing_df = read_sources(spark, data_dir, "demand", "pricing")
    train_df, test_df, cutoff = splitting.time_split(demand_df)
    return splitting.TimeSplit(
        demand_features(train_df, pricing_df, hashed=hashed),
        demand_features(test_df, pricing_df, hashed=True),
        cutoff,
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dated feature rows with ``side``: ``train`` for the earliest 80%, else ``test``."""
    demand_df, pricing_df = read_sources(spark, data_dir, "demand", "pricing")
    return demand_features(
        splitting.add_split_column(demand_df), pricing_df, keep=["side"]
    )


def approx_split_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cutoff date and training set size for train fractions from 50% to 90%."""
    return splitting.compute_candidate_cutoffs(read_source(spark, data_dir, "demand"))


def split_date_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates in both the history and the sales feed, where late rows would cause leakage."""
    demand_df, feed_df = read_sources(spark, data_dir, "demand", "demand_feed")
    messages_df = feed_df.select("message_id", "sales_date", *PAIR_KEY).distinct()
    overlap_df = materialize(
        splitting.shared_dates(demand_df, messages_df), "shared-dates"
    )
    splitting.warn_on_overlap(overlap_df.count())
    return overlap_df


def top_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten columns with the most nulls in the training set."""
    demand_df, pricing_df = read_sources(spark, data_dir, "demand", "pricing")
    return profile.top_null_columns(
        demand_features(splitting.time_split(demand_df).train, pricing_df)
    )


def align_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign label codes from the training set only, showing which test labels are unseen."""
    demand_df = fill_unknown_factors(read_source(spark, data_dir, "demand"))
    return encoding.align_categories(splitting.add_split_column(demand_df))


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE, MAPE and WAPE for three mean predictors on the time split."""
    return baselines.compute_baseline_metrics(
        splitting.time_split(read_source(spark, data_dir, "demand"))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in quantities, prices and labels between the train and test periods."""
    return drift.compute_feature_drift(
        splitting.add_split_column(read_source(spark, data_dir, "demand"))
    )


def encoded_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear demand model on the one-hot encoded training set and return its weights."""
    return linear.fit_linear_weights(_build_feature_split(spark, data_dir).train)


def product_store_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate additive product and store effects on log demand."""
    return pair_effects.fit_product_store_effects(
        read_source(spark, data_dir, "demand")
    )


def pair_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster product-store pairs into six segments by volume, price, promotion and lead time."""
    return segments.cluster_pairs(*read_sources(spark, data_dir, "demand", "inventory"))
