"""Collapse each key's timestamped readings into runs of the same state (gaps and islands)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.formulas import derive, aliased_exprs
from shelfcast.operators.ranking import latest_per_key
from shelfcast.operators.skew import SALT_COUNT_COLUMN, HotKeys

# Maps each measure column to its aggregate function. The function is reapplied to its own partial
# results, so it must support re-aggregation, like ``sum``, ``min`` or ``max``.
Measures = Mapping[str, Callable[[str], Column]]

_TIME_BUCKET_COLUMN = "_slice"


def collapse_into_runs(
    readings_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    revision_col: str,
    state_cols: Sequence[str],
    measures: Measures | None = None,
    bucket_seconds: int = 600,
) -> DataFrame:
    """Return one row per key and run of consecutive readings with null-safe equal ``state_cols``.

    Keys and timestamps must not be null. Readings are deduplicated on both, keeping the highest
    ``revision_col``. The result has the keys, ``spell_no`` (the 1-based run number), ``starts_at``,
    ``ends_at`` (the next run's start, null for the last), the state columns and the measures.

    Non-skewed keys need a single shuffle. Hot keys are split into time buckets, which are
    collapsed in parallel and then merged.
    """
    measures = measures or {}
    starts_at = F.col(time_col).alias("starts_at")
    states_df = readings_df.select(
        *keys, starts_at, revision_col, F.struct(*state_cols).alias("_state"), *measures
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return latest_per_key(df, [*keys, "starts_at"], [revision_col])

    hot_keys = HotKeys.find(readings_df, keys)
    marked_df = hot_keys.mark(states_df)
    runs_df = _collapse_consecutive_states(
        deduplicate(marked_df.filter(f"{SALT_COUNT_COLUMN} = 1").repartition(*keys)),
        keys,
        measures,
    )
    if hot_keys:
        time_bucket = F.expr(f"unix_seconds(starts_at) div {bucket_seconds}")
        bucketed_df = deduplicate(
            marked_df.filter(f"{SALT_COUNT_COLUMN} > 1")
        ).withColumn(_TIME_BUCKET_COLUMN, time_bucket)
        partial_runs_df = _collapse_consecutive_states(
            bucketed_df, [*keys, _TIME_BUCKET_COLUMN], measures
        )
        runs_df = runs_df.unionByName(
            _merge_runs_across_buckets(partial_runs_df, keys, measures)
        )
    return runs_df.select(
        *keys, "spell_no", "starts_at", "ends_at", "_state.*", *measures
    )


def _build_measure_aggregates(measures: Measures) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in measures.items()]


def _collapse_consecutive_states(
    readings_df: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("starts_at")
    return (
        readings_df.withColumn(
            "_opens", ~F.equal_null("_state", F.lag("_state").over(window))
        )
        .withColumn("spell_no", F.count_if("_opens").over(window))
        .groupBy(*keys, "spell_no", "_state")
        .agg(
            F.min("starts_at").alias("starts_at"), *_build_measure_aggregates(measures)
        )
        .withColumn("ends_at", F.lead("starts_at").over(window))
    )


def _merge_runs_across_buckets(
    partial_runs_df: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Renumber each key's runs across time buckets and merge those that span a bucket boundary."""
    buckets_df = partial_runs_df.groupBy(*keys, _TIME_BUCKET_COLUMN).agg(
        *aliased_exprs(
            pieces="count(*)",
            first_at="min(starts_at)",
            first_state="min_by(_state, spell_no)",
            last_state="max_by(_state, spell_no)",
        )
    )
    window = Window.partitionBy(*keys).orderBy(_TIME_BUCKET_COLUMN)
    continues_run = F.equal_null("first_state", F.lag("last_state").over(window))
    boundaries_df = buckets_df.withColumn(
        "opened", F.col("pieces") - continues_run.cast("int")
    ).select(
        *keys,
        _TIME_BUCKET_COLUMN,
        (F.sum("opened").over(window) - F.col("pieces")).alias("_offset"),
        F.lead("first_at").over(window).alias("_next_slice_at"),
    )
    renumbered_df = derive(
        partial_runs_df.join(boundaries_df, [*keys, _TIME_BUCKET_COLUMN]),
        spell_no="spell_no + _offset",
        ends_at="coalesce(ends_at, _next_slice_at)",
    )
    return renumbered_df.groupBy(*keys, "spell_no", "_state").agg(
        *aliased_exprs(
            starts_at="min(starts_at)", ends_at="max_by(ends_at, starts_at)"
        ),
        *_build_measure_aggregates(measures),
    )
