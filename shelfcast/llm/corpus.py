"""Row keys and working tables for operators that compare documents with each other."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import require_columns
from shelfcast.functions.formulas import derive, aliased_exprs, union_all
from shelfcast.operators.sizing import is_auto_broadcastable
from shelfcast.operators.skew import lookup_join
from shelfcast.sources.scratch import materialize, materialized

_CORPUS_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "12000000",
}

# Maximum number of 64-bit cells in a broadcast bitmap filter of join keys.
_FILTER_CELLS = 1 << 20

Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Corpus:
    """Documents keyed by a unique ``row_key``, with their input columns in a ``document`` struct.

    Every row is a separate document, even if its id is null or duplicated. Keys are ordered by
    ``doc_id``, nulls last, then by text. The struct prevents name collisions between the caller's
    columns and an operator's.
    """

    rows: DataFrame
    keyed_by_id: bool

    @classmethod
    def of(cls, documents: DataFrame) -> "Corpus":
        """Key by ``doc_id`` if it is unique and non-null, otherwise materialize surrogate keys."""
        require_columns(documents.columns, ["doc_id", "text"], "the document table")
        nested = documents.select(F.struct("*").alias("document"))
        n_rows, n_distinct_ids = documents.agg(
            F.count("*"), F.count_distinct("doc_id")
        ).first()
        if n_rows == n_distinct_ids:
            return cls(
                nested.withColumn("row_key", F.col("document.doc_id").cast("long")),
                True,
            )
        # Break ties by input partition so that even identical rows can go to different tasks.
        sorted_df = nested.withColumn("row_key", F.spark_partition_id()).orderBy(
            F.asc_nulls_last("document.doc_id"), "document.text", "row_key"
        )
        keyed = sorted_df.withColumn("row_key", F.monotonically_increasing_id())
        return cls(materialize(keyed, "numbered"), False)

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the documents belong to."""
        return self.rows.sparkSession

    @property
    def texts(self) -> DataFrame:
        """``row_key``, ``doc_id`` and ``text``, with null texts replaced by empty strings."""
        text = F.coalesce(F.col("document.text").cast("string"), F.lit(""))
        return self.rows.select("row_key", "document.doc_id", text.alias("text"))

    def with_doc_id(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the document id for the row key in ``key_col``."""
        if self.keyed_by_id:
            return df.withColumn(output_col, F.col(key_col))
        return lookup_join(
            df,
            self.texts.select("row_key", "doc_id").toDF(key_col, output_col),
            [key_col],
        )

    def without(self, row_keys: DataFrame) -> DataFrame:
        """Return the documents whose key is not in ``row_keys``, with their original columns."""
        excluded_keys = materialize(row_keys.toDF("row_key"), "unwanted")
        return sparse_join(self.rows, excluded_keys, "row_key", "left_anti").select(
            "document.*"
        )


def sparse_join(df: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Join large rows (``left`` or ``left_anti``) to a materialized lookup that few of them match.

    If the lookup is too large to broadcast, a bitmap filter of its keys lets rows that can't match
    skip the shuffle. The filter's size is bounded: more keys only raise its false positive rate.
    """
    if is_auto_broadcastable(lookup):
        return df.join(lookup, key, how)
    cell = f"shiftright(xxhash64({key}), 6) & {_FILTER_CELLS - 1}"
    bit = f"xxhash64({key}) & 63"
    bitmap_agg = aliased_exprs(_bits=f"bit_or(shiftleft(1L, int({bit})))")
    bitmap = lookup.groupBy(*aliased_exprs(_cell=cell)).agg(*bitmap_agg)
    with_bitmap = derive(df, _cell=cell).join(F.broadcast(bitmap), "_cell", "left")
    candidates, unmatched = (
        with_bitmap.filter(f"bit_get(zeroifnull(_bits), int({bit})) = {is_set}").select(
            *df.columns
        )
        for is_set in (1, 0)
    )
    return union_all([lookup_join(candidates, lookup, [key], how), unmatched])


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame on shared storage until the context exits.

    A materialized step is never recomputed, so eager shuffle file cleanup is enabled within the
    context. The disk then has to hold the largest step rather than the sum of all steps. The Arrow
    batch size is also reduced, because each batch is held in both the JVM and the Python worker.
    """
    with ExitStack() as stack:
        for setting, value in _CORPUS_SPARK_CONF.items():
            stack.callback(spark.conf.set, setting, spark.conf.get(setting))
            spark.conf.set(setting, value)
        yield lambda df: stack.enter_context(materialized(df, purpose))
