"""Warehouse marts built from lake rows: the orders fact, item, payment and review facts, and
the customer and product dimensions.

Each builder takes the lake rows of its tables as DataFrames, so it works on any lake, snapshot
or test frame.  The lake keeps old versions of changed rows, and the marts describe exactly the
rows they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.calendar import local_date, with_calendar_parts
from emporia.functions.money import cents, sum_cents
from emporia.sources.snapshot import lake_rows, read_extract
from emporia.specs import SHOP_ORDERS


def orders_by_purchase_time(orders: DataFrame) -> DataFrame:
    """All rows ordered by purchase time ascending, missing times first; ties in any order.

    A global sort: Spark samples the key, range-partitions and sorts each range.
    """
    return orders.orderBy(F.col("order_purchase_timestamp").asc_nulls_first())


def calendar_parts(orders: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add integer ``year``, ``month`` and ``day`` of the purchase time in zone ``tz``."""
    return with_calendar_parts(orders, "order_purchase_timestamp", tz)


def fct_orders(orders: DataFrame, tz: str = "UTC") -> DataFrame:
    """The orders fact: every lake order row (old versions included), its eight columns, then
    ``year``, ``month``, ``day`` of the purchase in ``tz``, sorted by purchase time."""
    return orders_by_purchase_time(calendar_parts(orders.select(*SHOP_ORDERS.columns), tz))


def fct_order_items(items: DataFrame) -> DataFrame:
    """Order lines with money in exact cents and ``item_total = price + freight_value``."""
    price, freight = cents("price"), cents("freight_value")
    return items.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        price.alias("price"),
        freight.alias("freight_value"),
        (price + freight).cast("decimal(13,2)").alias("item_total"),
    )


def fct_order_payments(payments: DataFrame) -> DataFrame:
    """One row per order: payments, distinct payment types, most installments, total paid in cents."""
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.countDistinct("payment_type").alias("payment_type_count"),
        F.max("payment_installments").alias("max_installments"),
        sum_cents("payment_value").alias("total_paid"),
    )


def fct_order_reviews(reviews: DataFrame) -> DataFrame:
    """Review rows with ``has_comment`` (any non-null message) and ``days_to_answer`` (UTC answer
    date minus creation date, negative if the answer came first)."""
    return reviews.withColumns(
        {
            "has_comment": F.col("review_comment_message").isNotNull(),
            "days_to_answer": F.datediff(local_date("review_answer_timestamp"), F.col("review_creation_date")).cast("int"),
        }
    )


def dim_customers(customers: DataFrame) -> DataFrame:
    """Customer rows with ``customer_id_count``: distinct customer ids sharing the row's person.

    The count is computed per (person, id) pair first, so a person with a huge number of rows is
    pre-aggregated map side; the join back uses adaptive skew handling for such a person.
    """
    counts = (
        customers.select("customer_unique_id", "customer_id")
        .dropDuplicates()
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("customer_id_count"))
    )
    return customers.join(counts, "customer_unique_id", "left").select(
        *customers.columns, F.coalesce("customer_id_count", F.lit(0)).cast("bigint").alias("customer_id_count")
    )


def category_lookup(translation: DataFrame) -> DataFrame:
    """One English name per category: the smallest, so duplicated lookup rows cannot multiply joins."""
    return translation.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("product_category_name_english")
    )


def english_category(name_col: str = "product_category_name", english_col: str = "product_category_name_english"):
    """The English name, else the original category, else 'unknown'."""
    return F.coalesce(F.col(english_col), F.col(name_col), F.lit("unknown"))


def dim_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Product rows with ``product_category_name_english``; the join never adds or drops rows."""
    lookup = category_lookup(translation)
    return products.join(lookup, "product_category_name", "left").select(
        *products.columns, english_category().alias("product_category_name_english")
    )


# --- queries over an extract snapshot folder -------------------------------------------------


def orders_by_purchase_time_query(spark: SparkSession, root: str) -> DataFrame:
    """Every shop_orders row, repeats kept, globally sorted by purchase time."""
    return orders_by_purchase_time(read_extract(spark, root, "shop_orders"))


def calendar_parts_query(spark: SparkSession, root: str) -> DataFrame:
    """Every shop_orders row, repeats kept, with UTC year, month and day of purchase."""
    return calendar_parts(read_extract(spark, root, "shop_orders"))


def fct_order_items_query(spark: SparkSession, root: str) -> DataFrame:
    """Order-line mart over the distinct order_items rows: money in cents and the line total."""
    return fct_order_items(lake_rows(spark, root, "order_items"))


def fct_order_payments_query(spark: SparkSession, root: str) -> DataFrame:
    """Payment mart over the distinct order_payments rows: one row per order."""
    return fct_order_payments(lake_rows(spark, root, "order_payments"))


def fct_order_reviews_query(spark: SparkSession, root: str) -> DataFrame:
    """Review mart over the distinct order_reviews rows: comment flag and days to answer."""
    return fct_order_reviews(lake_rows(spark, root, "order_reviews"))


def dim_customers_query(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension over the distinct customers rows: ids sharing each person."""
    return dim_customers(lake_rows(spark, root, "customers"))


def dim_products_query(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension over the distinct products rows with the English category name."""
    return dim_products(lake_rows(spark, root, "products"), read_extract(spark, root, "product_category_name_translation"))


# --- reference SQL (DuckDB, over views named after the tables) -----------------------------

ORDERS_BY_PURCHASE_TIME_SQL = """
SELECT * FROM shop_orders ORDER BY order_purchase_timestamp ASC NULLS FIRST
"""

CALENDAR_PARTS_SQL = """
SELECT *,
       CAST(year(order_purchase_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(order_purchase_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(day(order_purchase_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS day
FROM shop_orders
"""

FCT_ORDER_ITEMS_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
       TRY_CAST(price AS DECIMAL(12,2)) AS price,
       TRY_CAST(freight_value AS DECIMAL(12,2)) AS freight_value,
       CAST(TRY_CAST(price AS DECIMAL(12,2)) + TRY_CAST(freight_value AS DECIMAL(12,2)) AS DECIMAL(13,2)) AS item_total
FROM (SELECT DISTINCT * FROM order_items)
"""

FCT_ORDER_PAYMENTS_SQL = """
SELECT order_id,
       count(*) AS payment_count,
       count(DISTINCT payment_type) AS payment_type_count,
       max(payment_installments) AS max_installments,
       CAST(sum(TRY_CAST(payment_value AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS total_paid
FROM (SELECT DISTINCT * FROM order_payments)
GROUP BY order_id
"""

FCT_ORDER_REVIEWS_SQL = """
SELECT *,
       review_comment_message IS NOT NULL AS has_comment,
       CAST(date_diff('day', review_creation_date, CAST(review_answer_timestamp AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_to_answer
FROM (SELECT DISTINCT * FROM order_reviews)
"""

DIM_CUSTOMERS_SQL = """
WITH c AS (SELECT DISTINCT * FROM customers),
     n AS (SELECT customer_unique_id, count(DISTINCT customer_id) AS customer_id_count FROM c GROUP BY 1)
SELECT c.*, coalesce(n.customer_id_count, 0) AS customer_id_count
FROM c LEFT JOIN n ON c.customer_unique_id = n.customer_unique_id
"""

DIM_PRODUCTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM products),
     t AS (SELECT product_category_name, min(product_category_name_english) AS en
           FROM product_category_name_translation GROUP BY 1)
SELECT p.*, coalesce(t.en, p.product_category_name, 'unknown') AS product_category_name_english
FROM p LEFT JOIN t ON p.product_category_name = t.product_category_name
"""
