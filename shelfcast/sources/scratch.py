"""Scratch space on shared storage, for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# By default, Parquet writers check row group size only every 100 rows and readers batch thousands.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 * 1024**2,
    "parquet.page.size.row.check.min": 1,
}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session, whose tasks all see the same disk, may leave the setting out.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    local_temp_dir = f"file:{tempfile.gettempdir()}"
    sc.setCheckpointDir(files.make_temporary_folder(spark, local_temp_dir, "shelfcast"))
    return sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return files.make_temporary_folder(
        spark, get_checkpoint_folder(spark), f"shelfcast-{purpose}"
    )


def _materialize_to_parquet(
    rows: DataFrame, folder: str, large_rows: bool = False
) -> DataFrame:
    location = files.join_path(folder, "rows")
    rows.write.options(**(_SMALL_ROW_GROUP_OPTIONS if large_rows else {})).parquet(
        location
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize(rows: DataFrame, purpose: str, large_rows: bool = False) -> DataFrame:
    """Write ``rows`` to Parquet in scratch space and read them back, truncating the lineage.

    Unlike a cache, the result survives executor loss. Unlike ``checkpoint``, it gives the optimizer
    accurate size statistics and allows column pruning. Set ``large_rows`` for rows of about 1 MB
    to write small row groups, so that a task holds only a few rows in memory at a time.
    """
    return _materialize_to_parquet(
        rows, make_scratch_folder(rows.sparkSession, purpose), large_rows
    )


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on context exit to free space in long-running jobs."""
    spark = rows.sparkSession
    with files.passing_folder(
        spark, get_checkpoint_folder(spark), f"shelfcast-{purpose}"
    ) as folder:
        yield _materialize_to_parquet(rows, folder)
