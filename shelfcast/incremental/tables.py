"""Partitioned Parquet tables where each batch of messages appends only the changed rows.

Each write is a numbered *load*: a new directory in every affected partition. Tasks write to a
private staging directory, and the output is moved into place on job commit, so failed or retried
tasks leave no partial output. Nothing is rewritten until ``compact`` is called. Concurrent writers
are not supported.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfcast.functions.formulas import derive, aliased_exprs, text_literal
from shelfcast.operators.ranking import latest_per_key
from shelfcast.operators.sizing import estimate_size_bytes
from shelfcast.operators.skew import lookup_join
from shelfcast.schemas import BIGINT, PAIR_KEY, STRING, build_schema
from shelfcast.sources import files
from shelfcast.sources.scratch import materialized
from shelfcast.sources.warehouse import Warehouse

MIN_BUCKETS = 4
_BYTES_PER_BUCKET = 1024**3

# Load ID written by seeding or compaction. Incremental load IDs start at 1.
_BASE_LOAD_ID = 0
_PARTITION_COLUMNS = {"part": STRING, "load": BIGINT}

# Batches with at most this many products push a product ID filter down to the log's Parquet scan.
_MAX_FILTER_PRODUCTS = 200


def pair_bucket(num_buckets: int) -> str:
    """Return an expression that hash-partitions by pair, for tables without a suitable date."""
    return f"pmod(xxhash64({', '.join(PAIR_KEY)}), {num_buckets})"


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate the number of buckets for a table about the size of ``df``."""
    return max(MIN_BUCKETS, estimate_size_bytes(df) // _BYTES_PER_BUCKET)


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Filter ``df`` with a null-safe semi join on all columns of ``keys``.

    With ``how="left_anti"``, return the unmatched rows instead.
    """
    key_expr = f"struct({', '.join(keys.columns)})"
    distinct_keys_df = derive(keys.distinct(), _key=key_expr).select("_key")
    return lookup_join(derive(df, _key=key_expr), distinct_keys_df, ["_key"], how).drop(
        "_key"
    )


class _PartitionedFolder:
    """A table partitioned by the SQL expression ``partition_by``, with a partition for nulls."""

    def __init__(
        self, warehouse: Warehouse, name: str, schema: StructType, partition_by: str
    ):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._name = name
        self._path = warehouse.table_path(name)
        self._draft = warehouse.path("drafts", name)
        self._schema = schema
        self._part = f"coalesce(string({partition_by}), 'none')"
        self._publish_draft()
        if not files.exists(self._spark, self._path):
            for key, value in {
                "partitioning": partition_by,
                "seeded": "",
                "load": "0",
            }.items():
                warehouse.leave_note(name, key, value)
            files.make_folder(self._spark, self._path)
        # Reads would scan the wrong partitions if the partition expression ever changed.
        stored_partition_by = warehouse.note(name, "partitioning") or "nothing"
        if stored_partition_by != partition_by:
            raise ValueError(
                f"table {name} is partitioned by {stored_partition_by}, not by {partition_by}"
            )

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        return self._loads(partitions).drop(*_PARTITION_COLUMNS)

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return df.selectExpr(f"collect_set({self._part})").first()[0]

    def compact(self) -> None:
        """Rewrite the table as one load, dropping superseded rows and sorting for data skipping.

        A crash during the overwrite would lose data, so the rows are first staged in a draft
        directory. An interrupted overwrite is completed from there when the table is next opened.
        """
        sort_columns = [
            name for name in (*PAIR_KEY, "message_id") if name in self._schema.names
        ]
        sorted_df = self._placed(self.read(), _BASE_LOAD_ID).sortWithinPartitions(
            *_PARTITION_COLUMNS, *sort_columns
        )
        self._write(sorted_df, self._draft, "static")
        self._warehouse.leave_note(self._name, "draft", "unpublished")
        self._publish_draft()

    def _publish_draft(self) -> None:
        if self._warehouse.note(self._name, "draft"):
            self._swap_in(self._scan(self._draft), "static")
            self._warehouse.leave_note(self._name, "draft", "")

    def _scan(self, path: str) -> DataFrame:
        return self._spark.read.schema(
            build_schema(self._schema, **_PARTITION_COLUMNS)
        ).parquet(path)

    def _loads(self, partitions: Sequence[str] | None = None) -> DataFrame:
        self._publish_draft()
        df = self._scan(self._path)
        if partitions is None:
            return df
        return df.filter(
            f"part IN ({', '.join(map(text_literal, partitions)) or 'NULL'})"
        )

    def _placed(self, df: DataFrame, load_id: int) -> DataFrame:
        """Add partition columns and rebalance: one task per small partition, several if skewed."""
        partitioned_df = derive(
            df.select(*self._schema.names), part=self._part, load=f"{load_id}L"
        )
        return partitioned_df.hint("rebalance", "part")

    def _write(self, partitioned_df: DataFrame, path: str, overwrite_mode: str) -> None:
        writer = partitioned_df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*_PARTITION_COLUMNS).parquet(path)

    def _swap_in(
        self, partitioned_df: DataFrame, overwrite_mode: str = "dynamic"
    ) -> None:
        self._write(partitioned_df, self._path, overwrite_mode)

    def _add_load(self, df: DataFrame) -> None:
        last_load_id = self._warehouse.note(self._name, "load")
        load_id = (
            int(
                last_load_id
                or self._loads().selectExpr("max(load)").first()[0]
                or _BASE_LOAD_ID
            )
            + 1
        )
        self._warehouse.leave_note(self._name, "load", str(load_id))
        self._swap_in(self._placed(df, load_id))


class PartitionedTable(_PartitionedFolder):
    """A merge-on-read table where each key's rows come from the latest load containing that key.

    Each key must belong to a single partition, and key comparison is null-safe. Unless ``one_row``
    is false, every load after the seed must have at most one row per key.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        partition_by: str,
        keys: Sequence[str],
        one_row: bool = True,
    ):
        super().__init__(warehouse, name, schema, partition_by)
        self._keys, self._one_row = keys, one_row

    def seed(self, df: DataFrame) -> None:
        """Write the table's initial load. Once it has succeeded, later calls are no-ops."""
        if not self._warehouse.note(self._name, "seeded"):
            self._swap_in(self._placed(df, _BASE_LOAD_ID))
            self._warehouse.leave_note(self._name, "seeded", "yes")

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, superseding all existing rows with the same keys."""
        self._add_load(df)

    def all_versions(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Return all rows, including superseded ones. Unlike ``read``, this is a plain scan."""
        return super().read(partitions)

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Return the current rows. If changes since compaction are few, only they are shuffled."""
        loads_df = self._loads(partitions)
        base_df = loads_df.filter(f"load = {_BASE_LOAD_ID}")
        changes_df = loads_df.filter(f"load > {_BASE_LOAD_ID}")
        if self._one_row:
            latest_df = latest_per_key(changes_df, self._keys, ["load"])
        else:
            latest_df = filter_by_keys(
                changes_df,
                changes_df.groupBy(*self._keys).agg(*aliased_exprs(load="max(load)")),
            )
        unchanged_df = filter_by_keys(
            base_df, changes_df.select(*self._keys), "left_anti"
        )
        return unchanged_df.unionByName(latest_df).drop(*_PARTITION_COLUMNS)


class MessageBatch(NamedTuple):
    """New messages, the partitions they affect, and all messages in those partitions."""

    news: DataFrame
    parts: list[str]
    messages: DataFrame

    def related(self, **extra_keys: str) -> DataFrame:
        """Return all messages, logged or new, matching a new one on its pair and ``extra_keys``."""
        product_rows = (
            self.news.select("product_id").distinct().take(_MAX_FILTER_PRODUCTS + 1)
        )
        messages_df = self.messages
        if len(product_rows) <= _MAX_FILTER_PRODUCTS:
            id_literals = ", ".join(
                f"{product_id}L"
                for (product_id,) in product_rows
                if product_id is not None
            )
            messages_df = messages_df.filter(
                f"product_id IN ({id_literals or 'NULL'}) OR product_id IS NULL"
            )
        affected_keys_df = self.news.select(*PAIR_KEY, *aliased_exprs(**extra_keys))
        return filter_by_keys(
            messages_df.select("*", *aliased_exprs(**extra_keys)), affected_keys_df
        )


class MessageLog(_PartitionedFolder):
    """A deduplicated log with one row per message, regardless of late or repeated delivery.

    A redelivery is an exact copy, so it belongs to the same partition as the original.
    Deduplicating a batch therefore reads only the IDs in the affected partitions, and executors
    need no unbounded state store. A ``feed`` column distinguishes IDs from different feeds.
    """

    def unseen(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate ``batch_df`` and drop messages that are already in the log."""
        bounds_exprs = [
            f"collect_set({self._part})",
            "min(message_id)",
            "max(message_id)",
        ]
        partitions, min_id, max_id = batch_df.selectExpr(*bounds_exprs).first()
        if not partitions:
            return batch_df
        # Predicate pushdown on the ID range skips Parquet files with only older messages.
        existing_df = self.read(partitions).filter(
            f"message_id BETWEEN {min_id} AND {max_id}"
        )
        join_keys = [
            name for name in ("feed", "message_id") if name in existing_df.columns
        ]
        return batch_df.distinct().join(existing_df, join_keys, "left_anti")

    def append(self, df: DataFrame) -> None:
        """Append rows built from messages that are not yet in the log."""
        self._add_load(df)

    def absorb(
        self, batch_df: DataFrame, update_table: Callable[[MessageBatch], None]
    ) -> None:
        """Apply the batch's new messages to a derived table via ``update_table``, then log them.

        The log is written last, so every logged message has been applied to the derived table. A
        batch with no new messages is therefore a no-op, and an interrupted batch is reprocessed
        when it is redelivered.
        """
        with materialized(
            self.unseen(batch_df.select(*self._schema.names)), "news"
        ) as new_df:
            partitions = self.parts_of(new_df)
            if partitions:
                update_table(
                    MessageBatch(
                        new_df, partitions, self.read(partitions).unionByName(new_df)
                    )
                )
                self.append(new_df)
