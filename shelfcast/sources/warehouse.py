"""A file-based warehouse: named Parquet tables, exports, reports and models under one root."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import require_columns
from shelfcast.schemas import SOURCE_SCHEMAS
from shelfcast.session import map_concurrently
from shelfcast.settings import QUERY_WAREHOUSE
from shelfcast.sources import files
from shelfcast.sources.scratch import make_scratch_folder


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes tables at ``<root>/<name>.parquet`` on any file system Spark can access."""

    spark: SparkSession
    root: str

    @classmethod
    def for_query(cls, spark: SparkSession) -> "Warehouse":
        """Return the configured warehouse for a named query's tables, defaulting to scratch space."""
        return cls(
            spark,
            spark.conf.get(QUERY_WAREHOUSE, "")
            or make_scratch_folder(spark, "warehouse"),
        )

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return files.join_path(self.root, *parts)

    def table_path(self, name: str) -> str:
        """Return the path of a table."""
        return self.path(f"{name}.parquet")

    def export_path(self, name: str) -> str:
        """Return the folder path of a CSV export."""
        return self.path("exports", name)

    def report_path(self, name: str) -> str:
        """Return the file path of a Markdown report."""
        return self.path("reports", f"{name}.md")

    def model_path(self, name: str) -> str:
        """Return the folder path of a saved model."""
        return self.path("models", name)

    def read(self, name: str, required_columns: tuple[str, ...] = ()) -> DataFrame:
        """Read a table, raising a descriptive error if it or any required column is missing."""
        location = self.table_path(name)
        files.require_path(self.spark, location, f"table {name}")
        df = self.spark.read.parquet(location)
        require_columns(df.columns, required_columns, f"table {name}")
        return df

    def note(self, owner: str, key: str) -> str:
        """Read a metadata value for the table or stream ``owner``, or an empty string if unset."""
        location = self.path("notes", owner, key)
        return (
            files.read_text(self.spark, location)
            if files.exists(self.spark, location)
            else ""
        )

    def leave_note(self, owner: str, key: str, value: str) -> None:
        """Save a short metadata value for later runs."""
        files.write_text(self.spark, self.path("notes", owner, key), value)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's schema and data, and return the stored table.

        If the table exists, ``df`` is first written to a staging folder, so a failed computation
        leaves the table intact and ``df`` can safely read from it. If the final overwrite fails,
        the staged data is kept in a sibling folder with the suffix ``.unpublished``.
        """
        location = self.table_path(name)
        if files.exists(self.spark, location):
            with files.passing_folder(
                self.spark, self.root, f"_{name}"
            ) as staging_folder:
                staging_path = files.join_path(staging_folder, "rows")
                df.write.parquet(staging_path)
                try:
                    self.spark.read.parquet(staging_path).write.mode(
                        "overwrite"
                    ).parquet(location)
                except Exception:
                    files.move_contents(
                        self.spark, staging_path, f"{staging_folder}.unpublished"
                    )
                    raise
        else:
            df.write.parquet(location)
        return self.spark.read.schema(df.schema).parquet(location)

    def replace_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently and return the stored tables by name."""
        stored_tables = map_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )
        return dict(zip(tables, stored_tables))


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table from ``data_dir`` with its declared schema."""
    location = Warehouse(spark, data_dir).table_path(name)
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(location)


def read_sources(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables and return them in the order given."""
    return [read_source(spark, data_dir, name) for name in names]
