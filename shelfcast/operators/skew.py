"""Hot key detection and salting, so that no single task processes all rows of a skewed key.

Adaptive query execution (AQE) splits skewed joins only when both sides come directly from a
shuffle. It does not when one side is an aggregate on the join key, the common case here, and it
never splits a window partition.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.sizing import (
    estimate_input_bytes,
    is_auto_broadcastable,
    get_shuffle_partitions,
)
from shelfcast.schemas import BIGINT, INT, build_schema
from shelfcast.session import create_small_dataframe
from shelfcast.settings import get_hot_key_threshold, get_task_input_bytes

SALT_COLUMN = "_salt"
SALT_COUNT_COLUMN = "_slices"

# Limits how many keys are collected and broadcast. Any key beyond the limit holds under 0.01% of
# the rows and is processed without salting.
MAX_HOT_KEYS = 10_000

# Approximate number of rows sampled for a key that is right at the hot key threshold.
_SAMPLE_ROWS_PER_HOT_KEY = 100


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of ``keys``. ``slices`` maps each key hash to its salt count."""

    keys: Sequence[str]
    slices: dict[int, int]

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], weight_expr: str = "1"
    ) -> "HotKeys":
        """Find hot keys by row count, reading only key columns and pre-aggregating map-side.

        If the counts already exist, pass them with the count column as ``weight_expr`` to save a scan.
        """
        spark = df.sparkSession
        threshold = get_hot_key_threshold(spark)
        top_keys = (
            df.groupBy(F.xxhash64(*keys).alias("key_hash"))
            .agg(F.expr(f"sum({weight_expr}) AS count"))
            .filter(f"count > {threshold}")
            .orderBy(F.desc("count"))
            .take(MAX_HOT_KEYS)
        )
        # A few salts per shuffle partition smooth out uneven hashing; more bring no benefit.
        max_salts = 4 * get_shuffle_partitions(spark)
        return cls(
            keys,
            {
                key_hash: min(math.ceil(count / threshold), max_salts)
                for key_hash, count in top_keys
            },
        )

    @classmethod
    def estimate(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Run ``find`` on a sample, for high-cardinality keys.

        Keys near the threshold may be misclassified, which affects partitioning but never results.
        """
        sample_weight = max(
            1, get_hot_key_threshold(df.sparkSession) // _SAMPLE_ROWS_PER_HOT_KEY
        )
        return cls.find(
            df.select(*keys).sample(1 / sample_weight, seed=0), keys, str(sample_weight)
        )

    @classmethod
    def for_join(
        cls,
        df: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        hashed: bool = False,
    ) -> "HotKeys":
        """Find the join keys to salt. If Spark broadcasts ``lookup_df``, return none without a scan.

        A shuffle hash join (``hashed``) neither sorts nor buffers a key's rows, so ``estimate``
        is accurate enough.
        """
        if is_auto_broadcastable(lookup_df):
            return cls(keys, {})
        return cls.estimate(df, keys) if hashed else cls.find(df, keys)

    def __bool__(self) -> bool:
        return bool(self.slices)

    def mark(self, df: DataFrame) -> DataFrame:
        """Add ``SALT_COUNT_COLUMN``: the number of salts for the row's key, 1 if it is not hot."""
        if not self:
            return df.withColumn(SALT_COUNT_COLUMN, F.lit(1))
        schema = build_schema(**{"_key_hash": BIGINT, SALT_COUNT_COLUMN: INT})
        hot_keys_df = F.broadcast(
            create_small_dataframe(df.sparkSession, self.slices.items(), schema)
        )
        joined_df = df.join(
            hot_keys_df, F.xxhash64(*self.keys) == F.col("_key_hash"), "left"
        )
        return joined_df.drop("_key_hash").fillna({SALT_COUNT_COLUMN: 1})

    def scatter(self, df: DataFrame, *seed_cols: str) -> DataFrame:
        """Add ``SALT_COLUMN``, assigning each row one of its key's salt values.

        The salt is derived from the input partition ID and any ``seed_cols``. This spreads even
        identical rows and, unlike a random salt, is deterministic across task retries.
        """
        seed = " + ".join(
            ["spark_partition_id()", *(f"bigint(hash({name}))" for name in seed_cols)]
        )
        salt = F.expr(f"int(pmod({seed}, {SALT_COUNT_COLUMN}))") if self else F.lit(0)
        return self.mark(df).withColumn(SALT_COLUMN, salt).drop(SALT_COUNT_COLUMN)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Add ``SALT_COLUMN``, replicating each row once per salt value of its key."""
        salt = (
            F.expr(f"explode(sequence(0, {SALT_COUNT_COLUMN} - 1))")
            if self
            else F.lit(0)
        )
        return self.mark(df).withColumn(SALT_COLUMN, salt).drop(SALT_COUNT_COLUMN)

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str,
        num_partitions: int = 1,
        hashed: bool = False,
    ) -> DataFrame:
        """Join ``df`` to ``lookup_df`` on the keys, salting the hot keys.

        If greater than 1, ``num_partitions`` overrides the session's shuffle partition count.

        With ``hashed``, a shuffle hash join streams the rows instead of sorting them. Each task
        holds its lookup partition in memory, so the partition count is raised as needed to keep
        the lookup within the per-task input size.
        """
        if how not in ("left", "inner", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join would repeat the unmatched rows of a salted lookup"
            )
        keys, spark = list(self.keys), df.sparkSession
        hashed = hashed and not is_auto_broadcastable(lookup_df)
        if (
            hashed
            and (
                lookup_partitions := math.ceil(
                    estimate_input_bytes(lookup_df) / get_task_input_bytes(spark)
                )
            )
            != 1
        ):
            num_partitions = max(
                num_partitions, lookup_partitions, get_shuffle_partitions(spark)
            )
        if self:
            df = self.scatter(df)
            lookup_df = self.replicate(lookup_df)
            keys = [*keys, SALT_COLUMN]
        if num_partitions > 1:
            df = df.repartition(num_partitions, *keys)
            lookup_df = lookup_df.repartition(num_partitions, *keys)
        return df.join(
            lookup_df.hint("shuffle_hash") if hashed else lookup_df, keys, how
        ).drop(SALT_COLUMN)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    num_partitions: int = 1,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has at most one row per join key.

    If Spark can broadcast the lookup, ``df`` is not shuffled and skew does not matter. A larger
    lookup uses a shuffle join with the hot keys salted.
    """
    return HotKeys.for_join(df, lookup_df, keys).join(
        df, lookup_df, how, num_partitions
    )
