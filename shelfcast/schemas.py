"""Declared schemas of the source tables, and the column groups that jobs share.

A *pair* is one product at one store. Every column is nullable and no key is enforced.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()

PAIR_KEY = ["product_id", "store_id"]
FACTOR_COLUMNS = ["seasonality_factors", "external_factors"]
LABEL_COLUMNS = [*FACTOR_COLUMNS, "demand_trend", "customer_segments"]


def build_schema(*leading: StructType, **column_types: DataType) -> StructType:
    """Concatenate the ``leading`` schemas and append one nullable field per keyword argument."""
    leading_fields = [field for schema in leading for field in schema]
    return StructType(
        leading_fields
        + [StructField(name, dtype) for name, dtype in column_types.items()]
    )


def without(schema: StructType, *names: str) -> StructType:
    """Return a copy of the schema with the named fields dropped."""
    return StructType([field for field in schema if field.name not in names])


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same column names, all typed as strings."""
    return build_schema(**dict.fromkeys(schema.names, STRING))


PAIR_KEY_SCHEMA = build_schema(product_id=BIGINT, store_id=BIGINT)

DEMAND = build_schema(
    product_id=BIGINT,
    sales_date=DATE,
    store_id=BIGINT,
    sales_quantity=BIGINT,
    price=DOUBLE,
    promotions=BOOLEAN,
    seasonality_factors=STRING,
    external_factors=STRING,
    demand_trend=STRING,
    customer_segments=STRING,
)

INVENTORY = build_schema(
    product_id=BIGINT,
    store_id=BIGINT,
    stock_levels=BIGINT,
    supplier_lead_time_days=BIGINT,
    stockout_frequency=BIGINT,
    reorder_point=BIGINT,
    expiry_date=DATE,
    warehouse_capacity=BIGINT,
    order_fulfillment_time_days=BIGINT,
)

PRICING = build_schema(
    product_id=BIGINT,
    store_id=BIGINT,
    price=DOUBLE,
    competitor_prices=DOUBLE,
    discounts=DOUBLE,
    sales_volume=BIGINT,
    customer_reviews=BIGINT,
    return_rate_pct=DOUBLE,
    storage_cost=DOUBLE,
    elasticity_index=DOUBLE,
)

# Feeds use at-least-once delivery: rows with the same message_id are exact duplicates.
ENVELOPE = build_schema(message_id=BIGINT, sent_at=TIMESTAMP)
DEMAND_FEED = build_schema(ENVELOPE, DEMAND)
INVENTORY_FEED = build_schema(ENVELOPE, build_schema(counted_at=TIMESTAMP), INVENTORY)
PRICING_FEED = build_schema(ENVELOPE, build_schema(effective_at=TIMESTAMP), PRICING)

DEMAND_FILES = build_schema(file_id=BIGINT, file_name=STRING, csv_text=STRING)
DEMAND_PLAN = build_schema(
    build_schema(plan_id=BIGINT), without(DEMAND, "sales_quantity")
)

SUPPLY_TERMS = build_schema(
    PAIR_KEY_SCHEMA,
    order_cost=DOUBLE,
    unit_cost=DOUBLE,
    unit_margin=DOUBLE,
    storage_period_days=BIGINT,
)
SHELF_LIFE = build_schema(product_id=BIGINT, shelf_life_days=BIGINT)

SOURCE_SCHEMAS = {
    "demand": DEMAND,
    "inventory": INVENTORY,
    "pricing": PRICING,
    "demand_raw": to_string_schema(DEMAND),
    "inventory_raw": to_string_schema(INVENTORY),
    "pricing_raw": to_string_schema(PRICING),
    "demand_files": DEMAND_FILES,
    "demand_feed": DEMAND_FEED,
    "inventory_feed": INVENTORY_FEED,
    "pricing_feed": PRICING_FEED,
    "demand_plan": DEMAND_PLAN,
    "supply_terms": SUPPLY_TERMS,
    "product_shelf_life": SHELF_LIFE,
}
