"""Run streaming queries that load files from a landing zone into stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from shelfcast.errors import CheckpointError
from shelfcast.sources import files

# Spark skips files more than maxFileAge older than the newest, which can drop moved or restored files.
_UNLIMITED_MAX_FILE_AGE = "3650000d"


@dataclass(frozen=True)
class LandingZone:
    """A directory for incoming files. Backlogs are processed in micro-batches of bounded size."""

    folder: str
    files_per_batch: int = 10_000

    def reader(self, spark: SparkSession, schema: StructType) -> DataStreamReader:
        """Return a stream reader with the given schema, creating the directory if needed."""
        files.make_folder(spark, self.folder)
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxFileAge": _UNLIMITED_MAX_FILE_AGE,
        }
        return spark.readStream.schema(schema).options(**options)

    def paths(self, spark: SparkSession) -> DataFrame:
        """Return a stream of incoming file paths without opening the files."""
        schema_ddl = (
            "path string, modificationTime timestamp, length long, content binary"
        )
        reader = self.reader(spark, StructType.fromDDL(schema_ddl)).format("binaryFile")
        return reader.load(self.folder).select("path")

    def messages(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Return a stream of feed messages read from incoming Parquet files."""
        return self.reader(spark, schema).parquet(self.folder)


@dataclass(frozen=True)
class StreamJob:
    """A streaming source with its micro-batch handler and result reader.

    The checkpoint tracks processed files. On restart, Spark passes the uncommitted batch to
    ``handle`` again, so every handler must be idempotent.

    Batch IDs restart at 0 with a new checkpoint. Jobs whose handler relies on batch IDs set
    ``owner_file``, which ties their tables to the checkpoint that wrote them.
    """

    source: DataFrame
    handle: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    checkpoint: str
    compact: Callable[[], None] = lambda: None
    owner_file: str | None = None

    def _text_of(self, path: str) -> str:
        spark = self.source.sparkSession
        return files.read_text(spark, path) if files.exists(spark, path) else ""

    def _claim_tables(self) -> None:
        if self.owner_file is None:
            return
        owner_metadata = self._text_of(self.owner_file)
        checkpoint_metadata = self._text_of(
            files.join_path(self.checkpoint, "metadata")
        )
        if owner_metadata and owner_metadata != checkpoint_metadata:
            raise CheckpointError(
                "the tables were written under another checkpoint than the one at "
                f"{self.checkpoint}; restore that one, or start in a new warehouse"
            )
        if checkpoint_metadata and not owner_metadata:
            files.write_text(
                self.source.sparkSession, self.owner_file, checkpoint_metadata
            )

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._claim_tables()
        self.handle(batch, batch_id)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``"1 minute"``), or ``availableNow`` if unset."""
        self._claim_tables()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.source.writeStream.foreachBatch(self._run_batch).trigger(
            **trigger
        )
        return writer.option("checkpointLocation", self.checkpoint).start()

    def catch_up(self) -> None:
        """Process every file that has landed since the last run, then stop."""
        self.start().awaitTermination()
