"""Route incoming demand rows to the typed table or to quarantine with exactly-once semantics."""

import logging

from pyspark.sql import DataFrame

from shelfcast.errors import ColumnError
from shelfcast.functions import periods
from shelfcast.functions.formulas import derive, aliased_exprs, union_all
from shelfcast.operators.sizing import repartition_unsplittable_scan
from shelfcast.quality.violations import IS_INCOMPLETE
from shelfcast.schemas import BIGINT, DEMAND, STRING, to_string_schema, build_schema
from shelfcast.session import create_small_dataframe
from shelfcast.sources import files
from shelfcast.sources.csv_files import files_by_header, read_under_header
from shelfcast.sources.extracts import DEMAND_EXTRACT, build_cast_exprs
from shelfcast.sources.warehouse import Warehouse

_SCHEMAS = {
    "accepted": DEMAND,
    "quarantined": build_schema(DEMAND, raw=to_string_schema(DEMAND)),
    "refused_files": build_schema(path=STRING, problem=STRING),
}

log = logging.getLogger(__name__)


class DemandRouter:
    """Accepts rows whose product ID, store ID, date, quantity and price are non-null after casting.

    Other rows are quarantined with their ``raw`` text. Rows have no unique ID to deduplicate on,
    so each batch writes its own partition in each table, which is overwritten on retry.
    """

    def __init__(self, warehouse: Warehouse, line_breaks: bool = True):
        self._spark = warehouse.spark
        self._line_breaks = line_breaks
        self._paths = {
            name: warehouse.table_path(f"demand_{name}") for name in _SCHEMAS
        }
        for path in self._paths.values():
            files.make_folder(self._spark, path)

    def load_files(self, new_files: DataFrame, batch_id: int) -> None:
        """Read each ``path`` in the batch, map its columns by header, and route its rows.

        Files with an invalid header are recorded in ``refused_files`` without failing the batch.
        """
        paths = [files.escape_glob(row.path) for row in new_files.collect()]
        raw_dfs, rejected_files = [], []
        for header, group_paths in (
            files_by_header(self._spark, paths).items() if paths else ()
        ):
            try:
                raw_df = read_under_header(
                    self._spark, header, group_paths, self._line_breaks
                )
                raw_dfs.append(DEMAND_EXTRACT.bind(raw_df).select(*DEMAND.names))
            except ColumnError as error:
                log.warning(
                    "refused %d files, such as %s: %s",
                    len(group_paths),
                    group_paths[0],
                    error,
                )
                rejected_files += [(path, str(error)) for path in group_paths]
        if rejected_files:
            rejected_df = create_small_dataframe(
                self._spark, rejected_files, _SCHEMAS["refused_files"]
            )
            self._write("refused_files", rejected_df, batch_id)
        if raw_dfs:
            self.apply(repartition_unsplittable_scan(union_all(raw_dfs)), batch_id)

    def apply(self, raw_df: DataFrame, batch_id: int) -> None:
        """Cast a batch of raw rows and write them to the accepted and quarantine tables."""
        typed_df = raw_df.select(
            *aliased_exprs(**build_cast_exprs(DEMAND), raw="struct(*)")
        )
        # Only quarantined rows need their raw text, so null it out for the rest before caching.
        routed_df = derive(typed_df, raw=f"if({IS_INCOMPLETE}, raw, NULL)").persist()
        try:
            self._write(
                "accepted", routed_df.filter("raw IS NULL").drop("raw"), batch_id
            )
            self._write("quarantined", routed_df.filter("raw IS NOT NULL"), batch_id)
        finally:
            routed_df.unpersist()

    def _write(self, destination: str, df: DataFrame, batch_id: int) -> None:
        partition_path = files.join_path(
            self._paths[destination], f"batch_id={batch_id}"
        )
        df.write.mode("overwrite").parquet(partition_path)

    def read(self, destination: str) -> DataFrame:
        """Read the ``accepted``, ``quarantined`` or ``refused_files`` table, with ``batch_id``."""
        schema = build_schema(_SCHEMAS[destination], batch_id=BIGINT)
        return self._spark.read.schema(schema).parquet(self._paths[destination])

    def totals(self) -> DataFrame:
        """Total the rows, units and promo rows by destination and month for source reconciliation."""
        stored_df = union_all(
            derive(self.read(name), destination=f"'{name}'")
            for name in ("accepted", "quarantined")
        )
        month_exprs = aliased_exprs(sales_month=periods.sales_month("sales_date"))
        agg_exprs = aliased_exprs(
            row_count="count(*)",
            units="sum(sales_quantity)",
            promo_rows="count_if(promotions)",
        )
        return stored_df.groupBy("destination", *month_exprs).agg(*agg_exprs)
