"""Declared schemas of the marketplace extracts.

Each table has a fixed column order and types, the columns its source declares non-null, a key
(inferred from the column names; it is not enforced) and the CSV options it needs.  The nine
source tables are listed in their default load order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class TableSpec:
    """A table definition: name, schema (with declared nullability) and reader settings.

    ``batch_column`` names a column that tells extracts apart: an extract holds few of its values.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    multiline_csv: bool = False
    value_ranges: dict[str, tuple[int, int]] = field(default_factory=dict)
    batch_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def not_null_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if not f.nullable]

    @property
    def nullable_schema(self) -> StructType:
        """The schema with every column nullable, as a permissive reader returns it."""
        return StructType([StructField(f.name, f.dataType, True) for f in self.schema.fields])


def _schema(*cols: tuple[str, DataType, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in cols])


CUSTOMERS = TableSpec(
    "customers",
    _schema(
        ("customer_id", StringType(), False),
        ("customer_unique_id", StringType(), False),
        ("customer_zip_code_prefix", StringType(), False),
        ("customer_city", StringType(), False),
        ("customer_state", StringType(), False),
    ),
    key=("customer_id",),
    multiline_csv=True,
)

GEOLOCATION = TableSpec(
    "geolocation",
    _schema(
        ("geolocation_zip_code_prefix", StringType(), False),
        ("geolocation_lat", FloatType(), False),
        ("geolocation_lng", FloatType(), False),
        ("geolocation_city", StringType(), False),
        ("geolocation_state", StringType(), False),
    ),
    multiline_csv=True,
)

SHOP_ORDERS = TableSpec(
    "shop_orders",
    _schema(
        ("order_id", StringType(), False),
        ("customer_id", StringType(), False),
        ("order_status", StringType(), False),
        ("order_purchase_timestamp", TimestampType(), False),
        ("order_approved_at", TimestampType(), True),
        ("order_delivered_carrier_date", TimestampType(), True),
        ("order_delivered_customer_date", TimestampType(), True),
        ("order_estimated_delivery_date", DateType(), False),
    ),
    key=("order_id",),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    _schema(
        ("order_id", StringType(), False),
        ("order_item_id", StringType(), False),
        ("product_id", StringType(), False),
        ("seller_id", StringType(), False),
        ("shipping_limit_date", TimestampType(), False),
        ("price", FloatType(), False),
        ("freight_value", FloatType(), False),
    ),
    key=("order_id", "order_item_id"),
)

ORDER_PAYMENTS = TableSpec(
    "order_payments",
    _schema(
        ("order_id", StringType(), False),
        ("payment_sequential", ByteType(), False),
        ("payment_type", StringType(), False),
        ("payment_installments", ByteType(), False),
        ("payment_value", FloatType(), False),
    ),
    key=("order_id", "payment_sequential"),
)

ORDER_REVIEWS = TableSpec(
    "order_reviews",
    _schema(
        ("review_id", StringType(), False),
        ("order_id", StringType(), False),
        ("review_score", ByteType(), False),
        ("review_comment_title", StringType(), True),
        ("review_comment_message", StringType(), True),
        ("review_creation_date", DateType(), False),
        ("review_answer_timestamp", TimestampType(), False),
    ),
    key=("review_id", "order_id"),
    multiline_csv=True,
    value_ranges={"review_score": (1, 5)},
)

PRODUCTS = TableSpec(
    "products",
    _schema(
        ("product_id", StringType(), False),
        ("product_category_name", StringType(), True),
        ("product_name_length", ByteType(), False),
        ("product_description_length", ShortType(), True),
        ("product_photos_qty", ByteType(), True),
        ("product_weight_g", IntegerType(), False),
        ("product_length_cm", ShortType(), False),
        ("product_height_cm", ShortType(), False),
        ("product_width_cm", ShortType(), False),
    ),
    key=("product_id",),
)

CATEGORY_TRANSLATION = TableSpec(
    "product_category_name_translation",
    _schema(
        ("product_category_name", StringType(), False),
        ("product_category_name_english", StringType(), False),
    ),
    key=("product_category_name",),
)

SELLERS = TableSpec(
    "sellers",
    _schema(
        ("seller_id", StringType(), False),
        ("seller_zip_code_prefix", StringType(), False),
        ("seller_city", StringType(), False),
        ("seller_state", StringType(), False),
    ),
    key=("seller_id",),
    multiline_csv=True,
)

ORDER_STATUS_LOG = TableSpec(
    "order_status_log",
    _schema(
        ("order_id", StringType(), False),
        ("batch_id", LongType(), False),
        ("order_status", StringType(), False),
        ("extracted_at", TimestampType(), False),
    ),
    key=("order_id", "batch_id"),
    batch_column="batch_id",
)

# The nine source tables, in their default load order.
SOURCE_TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in (
        CUSTOMERS,
        GEOLOCATION,
        SHOP_ORDERS,
        ORDER_ITEMS,
        ORDER_PAYMENTS,
        ORDER_REVIEWS,
        PRODUCTS,
        CATEGORY_TRANSLATION,
        SELLERS,
    )
}

ALL_TABLES: dict[str, TableSpec] = {**SOURCE_TABLES, ORDER_STATUS_LOG.name: ORDER_STATUS_LOG}


def resolve(names: list[str] | tuple[str, ...] | None, catalog: dict[str, TableSpec] | None = None) -> list[TableSpec]:
    """Specs for the chosen names, all source tables when the selection is empty.

    Every name is checked before any is returned, so a bad name fails a job before it writes.
    """
    catalog = SOURCE_TABLES if catalog is None else catalog
    if not names:
        return list(catalog.values())
    unknown = [n for n in names if n not in catalog]
    if unknown:
        raise ValueError(f"unknown table name(s): {', '.join(unknown)}; known: {', '.join(catalog)}")
    return [catalog[n] for n in names]
