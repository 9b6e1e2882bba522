"""Shared link tables between the extracts.

Analytics queries attach attributes to order lines through these small projections, each the
distinct pairs of its columns, so a changed order or customer row contributes each distinct value
once and several values give one copy each.  Distinct projections are computed with map-side
partial aggregation, which collapses hot keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.calendar import local_date, year_month
from emporia.functions.geo import valid_coordinates
from emporia.plans.marts import category_lookup, english_category
from emporia.sources.snapshot import lake_rows, read_extract


def lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order lines."""
    return lake_rows(spark, root, "order_items")


def orders(spark: SparkSession, root: str) -> DataFrame:
    """Distinct shop_orders rows."""
    return lake_rows(spark, root, "shop_orders")


def order_months(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (order_id, purchase_month) of orders with a purchase time; month as UTC 'yyyy-MM'."""
    o = read_extract(spark, root, "shop_orders").where(F.col("order_purchase_timestamp").isNotNull())
    return o.select("order_id", year_month("order_purchase_timestamp").alias("purchase_month")).dropDuplicates()


def order_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (order_id, day) of orders with a purchase time; day as the UTC date."""
    o = read_extract(spark, root, "shop_orders").where(F.col("order_purchase_timestamp").isNotNull())
    return o.select("order_id", local_date("order_purchase_timestamp").alias("day")).dropDuplicates()


def order_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (order_id, customer_id)."""
    return read_extract(spark, root, "shop_orders").select("order_id", "customer_id").dropDuplicates()


def customer_attr(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Distinct (customer_id, *cols) of customers."""
    return read_extract(spark, root, "customers").select("customer_id", *cols).dropDuplicates()


def seller_attr(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Distinct (seller_id, *cols) of sellers."""
    return read_extract(spark, root, "sellers").select("seller_id", *cols).dropDuplicates()


def order_customer_states(spark: SparkSession, root: str) -> DataFrame:
    """(order_id, customer_state) through distinct order-customer and customer-state links; an
    order without a customer row gets a null state."""
    return order_customers(spark, root).join(customer_attr(spark, root, "customer_state"), "customer_id", "left").select(
        "order_id", "customer_state"
    )


def product_category_english(spark: SparkSession, root: str) -> DataFrame:
    """(product_id, category_english) per distinct product: the lookup's English name, else the
    category itself, else 'unknown'."""
    lookup = category_lookup(read_extract(spark, root, "product_category_name_translation"))
    return (
        read_extract(spark, root, "products")
        .select("product_id", "product_category_name")
        .dropDuplicates()
        .join(lookup, "product_category_name", "left")
        .select("product_id", english_category().alias("category_english"))
        .dropDuplicates()
    )


def with_category(df: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    """Add ``category_english`` to rows with a ``product_id``; products missing from products are
    'unknown'.  Products with several category versions give one copy per version."""
    cats = product_category_english(spark, root)
    return df.join(cats, "product_id", "left").withColumn("category_english", F.coalesce("category_english", F.lit("unknown")))


def purchases(spark: SparkSession, root: str) -> DataFrame:
    """(order_id, customer_unique_id, order_purchase_timestamp): distinct purchases with a time,
    linked to persons through distinct (customer_id, customer_unique_id); unlinked ones are left out."""
    p = (
        read_extract(spark, root, "shop_orders")
        .where(F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", "customer_id", "order_purchase_timestamp")
        .dropDuplicates()
    )
    persons = customer_attr(spark, root, "customer_unique_id").where(F.col("customer_unique_id").isNotNull())
    return p.join(persons, "customer_id").select("order_id", "customer_unique_id", "order_purchase_timestamp")


def zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    """(zip, lat, lng, sightings): mean coordinates over a zip prefix's distinct valid sightings."""
    g = lake_rows(spark, root, "geolocation").where(valid_coordinates(F.col("geolocation_lat"), F.col("geolocation_lng")))
    return g.groupBy(F.col("geolocation_zip_code_prefix").alias("zip")).agg(
        F.avg(F.col("geolocation_lat").cast("double")).alias("lat"),
        F.avg(F.col("geolocation_lng").cast("double")).alias("lng"),
        F.count(F.lit(1)).alias("sightings"),
    )
