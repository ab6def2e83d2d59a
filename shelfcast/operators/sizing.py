"""Partitioning and broadcast decisions based on Spark's DataFrame size estimates."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.formulas import quoted

# Spark's default minimum split size for file scans.
_MIN_SPLIT_BYTES = 4 * 1024**2

# Minimum compressed input that justifies a task, however expensive the per-row work.
_MIN_BYTES_PER_TASK = 64 * 1024

# The size the optimizer reports for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_input_bytes(df: DataFrame) -> int:
    """Sum the source sizes of ``df`` without triggering a job, skipping unknown sizes."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimate_size_bytes(df) <= threshold


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(df: DataFrame) -> int:
    """Return the session's shuffle partition count, reduced if ``df`` is too small to need it.

    Intended for expensive per-row work, where AQE sizes by bytes alone and would use too few tasks.
    """
    max_partitions = estimate_size_bytes(df) // _MIN_BYTES_PER_TASK
    return max(1, min(max_partitions, get_shuffle_partitions(df.sparkSession)))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that is too small to use every core, ahead of expensive per-row work.

    A large scan already has enough splits and is returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, choose_partition_count(df))
    num_splits = estimate_size_bytes(df) // _MIN_SPLIT_BYTES + 1
    return (
        df.repartition(num_tasks, *map(quoted, df.columns))
        if num_tasks > 2 * num_splits
        else df
    )


def repartition_unsplittable_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of large unsplittable files when there are far fewer files than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, estimate_size_bytes(df) // _MIN_SPLIT_BYTES)
    return (
        df.repartition(num_tasks)
        if num_tasks > 2 and num_tasks > 2 * len(df.inputFiles())
        else df
    )
