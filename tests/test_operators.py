"""Test skew-resistant operators against brute-force results and check partition balance."""

import random
from datetime import timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.as_of import as_of_join
from shelfcast.operators.ranking import latest_per_key
from shelfcast.operators.running_totals import add_running_totals
from shelfcast.operators.sizing import repartition_small_scan
from shelfcast.operators.skew import HotKeys, lookup_join
from shelfcast.operators.spells import collapse_into_runs
from shelfcast.schemas import BIGINT, STRING, TIMESTAMP, build_schema
from tests.support import assert_same_rows, make_df, utc_timestamp, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, of which half are duplicates of one row and a tenth have a null key."""
    return spark.range(0, 30_000, numPartitions=32).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 != 1 THEN id END AS key", "5L AS time"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(5_000).selectExpr("id AS key", "id * 2 AS doubled")


def largest_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    assert_same_rows(
        lookup_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_duplicate_rows_across_partitions(skewed, lookup):
    assert largest_partition_fraction(skewed.join(lookup, "key", "left")) > 0.5
    assert largest_partition_fraction(lookup_join(skewed, lookup, ["key"])) < 0.25


def test_small_lookup_join_avoids_shuffle(skewed, lookup):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        lookup_join(skewed, lookup, ["key"])
    )


def test_lookup_join_rejects_join_types_unsafe_for_salting(skewed, lookup):
    with pytest.raises(ValueError, match="full join"):
        lookup_join(skewed, lookup, ["key"], "full")


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_detection_finds_only_skewed_keys(skewed, lookup):
    assert len(HotKeys.find(skewed, ["key"]).slices) == 2
    assert not HotKeys.find(lookup, ["key"])


@pytest.mark.usefixtures("as_if_large")
def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(3)
    keys = [1] * 20 + [2, 3, 4, None]
    times = [*range(12), None]
    rows = [{"key": rng.choice(keys), "time": rng.choice(times)} for _ in range(150)]
    versions = [
        {
            "key": key,
            "time": time,
            "value": rng.choice([None, "a", "b", "c"]),
            "since": time,
        }
        for key in (1, 2, None)
        for time in (None, 3, 4, 9)
    ]

    def find_effective_version(row: dict) -> tuple:
        candidates = [
            (version["value"], version["since"])
            for version in versions
            if None not in (row["key"], row["time"], version["time"])
            and version["key"] == row["key"]
            and version["time"] <= row["time"]
        ]
        return candidates[-1] if candidates else (None, None)

    schema = build_schema(key=BIGINT, time=BIGINT)
    history_df = make_df(
        spark, build_schema(schema, value=STRING, since=BIGINT), versions
    )
    joined_df = as_of_join(make_df(spark, schema, rows), history_df, ["key"], "time")
    assert_same_rows(
        joined_df, [(*row.values(), *find_effective_version(row)) for row in rows]
    )


@pytest.mark.usefixtures("as_if_large")
def test_as_of_join_distributes_hot_key_across_partitions(skewed, lookup):
    joined_df = as_of_join(skewed, lookup.withColumn("time", F.lit(1)), ["key"], "time")
    assert (
        largest_partition_fraction(joined_df.filter("coalesce(doubled, 0) >= 0")) < 0.25
    )


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(5)
    amounts = {"a": [rng.randint(-5, 9) for _ in range(400)], "b": [4], "c": [1, 2]}
    rows = [
        {"team": team, "place": -index, "amount": amount}
        for team, values in amounts.items()
        for index, amount in enumerate(values)
    ]
    df = make_df(spark, build_schema(team=STRING, place=BIGINT, amount=BIGINT), rows)
    assert_same_rows(
        add_running_totals(df, [F.desc("place")], ["amount"], groups=["team"]),
        [
            (team, -index, values[index], running_total, sum(values))
            for team, values in amounts.items()
            for index, running_total in enumerate(accumulate(values))
        ],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("slice_seconds", [1, 7, 1_000_000])
def test_collapsed_runs_are_independent_of_time_slice_boundaries(spark, slice_seconds):
    rng = random.Random(9)
    rows = [
        {
            "key": rng.choice([1] * 40 + [2, 3]),
            "at": utc_timestamp("2025-01-01") + timedelta(seconds=rng.randrange(200)),
            "revision": revision,
            "state": rng.choice(["on"] * 4 + ["off", None]),
            "n": 1,
        }
        for revision in range(250)
    ]
    expected = []
    for key in (1, 2, 3):
        timeline = sorted(
            {row["at"]: row["state"] for row in rows if row["key"] == key}.items()
        )
        runs = [
            list(run) for _, run in groupby(timeline, key=lambda reading: reading[1])
        ]
        end_times = [run[0][0] for run in runs[1:]] + [None]
        for run_number, (run, end_time) in enumerate(zip(runs, end_times), start=1):
            expected.append((key, run_number, run[0][0], end_time, run[0][1], len(run)))

    schema = build_schema(
        key=BIGINT, at=TIMESTAMP, revision=BIGINT, state=STRING, n=BIGINT
    )
    readings_df = make_df(spark, schema, rows)
    runs_df = collapse_into_runs(
        readings_df, ["key"], "at", "revision", ["state"], {"n": F.sum}, slice_seconds
    )
    assert_same_rows(runs_df, expected)


def test_latest_per_key_prunes_rows_before_shuffle(skewed):
    plan = get_physical_plan(latest_per_key(skewed, ["key"], ["time"]))
    assert "Partial" in plan.partition("Exchange")[2]


def test_only_medium_sized_scans_are_repartitioned(spark):
    tiny_df, medium_df, large_df = (
        spark.range(0, count, 1, 1) for count in (10, 10**5, 10**9)
    )
    assert (
        repartition_small_scan(tiny_df) is tiny_df
        and repartition_small_scan(large_df) is large_df
    )
    if spark.sparkContext.defaultParallelism > 2:
        assert largest_partition_fraction(repartition_small_scan(medium_df)) < 0.5
    assert repartition_small_scan(medium_df).count() == 10**5
