"""Format definitions and type casting for the three CSV extracts."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast import schemas
from shelfcast.errors import require_columns
from shelfcast.functions.formulas import derive, aliased_exprs, quoted
from shelfcast.functions.parsing import DEFAULT_PARSE_OPTIONS, ParseOptions, parse_as
from shelfcast.sources import files
from shelfcast.sources.csv_files import read_cells


@dataclass(frozen=True)
class ExtractFormat:
    """Schema, header, required columns and column aliases for one type of extract.

    To read a column as another type, such as the quantity of goods sold by weight, copy a
    format with ``dataclasses.replace`` and override its schema.
    """

    table: str
    schema: StructType
    header: str
    required: tuple[str, ...] = ()
    synonyms: Mapping[str, str] = field(default_factory=dict)

    @property
    def header_names(self) -> list[str]:
        """The source system's column headers, in schema order."""
        return self.header.split(",")

    def bind(self, raw_df: DataFrame) -> DataFrame:
        """Select the schema's columns by name, still as strings, followed by any extra columns.

        Missing required columns raise an error; missing optional columns are filled with null.
        """
        renames = {
            old: new for old, new in self.synonyms.items() if new not in raw_df.columns
        }
        raw_df = raw_df.withColumnsRenamed(renames)
        require_columns(raw_df.columns, self.required, f"the {self.table} extract")
        schema_exprs = {
            name: quoted(name) if name in raw_df.columns else "string(NULL)"
            for name in self.schema.names
        }
        extra_columns = [
            quoted(name) for name in raw_df.columns if name not in schema_exprs
        ]
        return raw_df.select(*aliased_exprs(**schema_exprs), *extra_columns)


DEMAND_EXTRACT = ExtractFormat(
    table="demand",
    schema=schemas.DEMAND,
    header=(
        "Product ID,Sales Date,Store ID,Sales Quantity,Price,Promotions,"
        "Seasonality Factors,External Factors,Demand Trend,Customer Segments"
    ),
    required=("sales_date", "sales_quantity", "price", "promotions"),
    synonyms={"date": "sales_date"},
)

INVENTORY_EXTRACT = ExtractFormat(
    table="inventory",
    schema=schemas.INVENTORY,
    header=(
        "Product ID,Store ID,Stock Levels,Supplier Lead Time (days),Stockout Frequency,"
        "Reorder Point,Expiry Date,Warehouse Capacity,Order Fulfillment Time (days)"
    ),
    required=tuple(
        name for name in schemas.INVENTORY.names if name not in schemas.PAIR_KEY
    ),
)

PRICING_EXTRACT = ExtractFormat(
    table="pricing",
    schema=schemas.PRICING,
    header=(
        "Product ID,Store ID,Price,Competitor Prices,Discounts,Sales Volume,"
        "Customer Reviews,Return Rate (%),Storage Cost,Elasticity Index"
    ),
    synonyms={"return_rate_%": "return_rate_pct"},
)

EXTRACT_FORMATS = (DEMAND_EXTRACT, INVENTORY_EXTRACT, PRICING_EXTRACT)


def build_cast_exprs(
    schema: StructType, parse_options: ParseOptions = DEFAULT_PARSE_OPTIONS
) -> dict[str, str]:
    """Map each column name to the SQL expression that casts it from string to its declared type."""
    return {
        column.name: parse_as(quoted(column.name), column.dataType, parse_options)
        for column in schema
    }


def cast_extract_columns(
    raw_df: DataFrame,
    extract_format: ExtractFormat,
    parse_options: ParseOptions = DEFAULT_PARSE_OPTIONS,
) -> DataFrame:
    """Align an extract's columns with its schema and cast them. No rows are dropped or merged."""
    return derive(
        extract_format.bind(raw_df),
        **build_cast_exprs(extract_format.schema, parse_options),
    )


@dataclass(frozen=True)
class Extracts:
    """Locations of one delivery's extracts: a CSV file or a folder of CSV files per table.

    ``line_breaks`` is passed through to ``read_cells``.
    """

    locations: Mapping[str, str]
    line_breaks: bool = True
    spellings: ParseOptions = DEFAULT_PARSE_OPTIONS

    @classmethod
    def in_folder(cls, folder: str, **names: str) -> "Extracts":
        """Locate extracts at ``<folder>/<table>.csv``; ``names`` overrides file names per table."""
        default_names = {fmt.table: f"{fmt.table}.csv" for fmt in EXTRACT_FORMATS}
        table_files = (default_names | names).items()
        return cls(
            {table: files.join_path(folder, name) for table, name in table_files}
        )

    def fingerprint(self, spark: SparkSession) -> str:
        """Return a fingerprint for detecting a new delivery at the same locations."""
        return "+".join(
            files.fingerprint(spark, location) for location in self.locations.values()
        )

    def cells(self, spark: SparkSession, extract_format: ExtractFormat) -> DataFrame:
        """Read an extract as strings, validating each file's header and mapping columns by name."""
        return read_cells(
            spark,
            self.locations[extract_format.table],
            self.line_breaks,
            extract_format.bind,
        )

    def typed(self, spark: SparkSession, extract_format: ExtractFormat) -> DataFrame:
        """Read an extract and cast its columns to their declared types."""
        return cast_extract_columns(
            self.cells(spark, extract_format), extract_format, self.spellings
        )
