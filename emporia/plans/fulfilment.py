"""Fulfilment analytics: order milestones, funnels, cancellations and delivery performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.calendar import days_between, hours_between, local_date, year_month
from emporia.functions.money import cents
from emporia.plans import links
from emporia.plans.reference_sql import CATEGORIES, LINES
from emporia.plans.reference_sql import cents as _c

CANCELED = ("canceled", "unavailable")


def order_lifecycle_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct order row: hours to approval, days to carrier hand-over and to customer, and
    delivery date against the estimate in whole days (positive is late)."""
    o = links.orders(spark, root)
    return o.select(
        "order_id",
        "order_status",
        hours_between("order_purchase_timestamp", "order_approved_at").alias("hours_to_approve"),
        days_between("order_approved_at", "order_delivered_carrier_date").alias("days_to_carrier"),
        days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("days_to_customer"),
        F.datediff(local_date("order_delivered_customer_date"), F.col("order_estimated_delivery_date")).cast("int").alias("days_vs_estimate"),
    )


def _orders_by_month(spark: SparkSession, root: str) -> DataFrame:
    return links.orders(spark, root).where(F.col("order_purchase_timestamp").isNotNull()).withColumn(
        "purchase_month", year_month("order_purchase_timestamp")
    )


def _distinct_orders_where(cond) -> F.Column:
    return F.countDistinct(F.when(cond, F.col("order_id")))


def status_funnel_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase month: distinct orders placed, approved, handed to a carrier, delivered, canceled."""
    return _orders_by_month(spark, root).groupBy("purchase_month").agg(
        F.countDistinct("order_id").alias("placed"),
        _distinct_orders_where(F.col("order_approved_at").isNotNull()).alias("approved"),
        _distinct_orders_where(F.col("order_delivered_carrier_date").isNotNull()).alias("shipped"),
        _distinct_orders_where(F.col("order_delivered_customer_date").isNotNull()).alias("delivered"),
        _distinct_orders_where(F.col("order_status").isin(*CANCELED)).alias("canceled"),
    )


def cancellation_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase month: orders, canceled or unavailable orders, and their share."""
    agg = _orders_by_month(spark, root).groupBy("purchase_month").agg(
        F.countDistinct("order_id").alias("orders"),
        _distinct_orders_where(F.col("order_status").isin(*CANCELED)).alias("canceled"),
    )
    return agg.withColumn("cancel_rate", F.col("canceled") / F.col("orders"))


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Distinct delivered order rows with purchase and delivery times, their customer state (null
    when none; one copy per distinct state) and ``days`` from purchase to delivery."""
    d = links.orders(spark, root).where(
        (F.col("order_status") == "delivered")
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
    )
    return d.join(links.customer_attr(spark, root, "customer_state"), "customer_id", "left").withColumn(
        "days", days_between("order_purchase_timestamp", "order_delivered_customer_date")
    )


def delivery_performance_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per (customer state, purchase month): deliveries, mean days, late deliveries and late share."""
    d = deliveries(spark, root).withColumn("purchase_month", year_month("order_purchase_timestamp"))
    late = local_date("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    agg = d.groupBy("customer_state", "purchase_month").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg("days").alias("avg_delivery_days"),
        F.count_if(late).alias("late_orders"),
    )
    return agg.withColumn("late_share", F.col("late_orders") / F.col("delivered_orders"))


def approx_delivery_days_percentiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per customer state: exact deliveries and approximate p50, p90, p99 of delivery days.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about 1/accuracy) and
    merges sketches map side, so a huge state costs no more memory than a small one.
    """
    d = deliveries(spark, root)
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("customer_state").agg(F.count(F.lit(1)).alias("deliveries"), q.alias("q")).select(
        "customer_state", "deliveries", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def order_items_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct line with its order (one copy per distinct order row), customer, English
    category and seller state; missing matches give nulls ('unknown' category)."""
    o = links.orders(spark, root).select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    c = links.customer_attr(spark, root, "customer_unique_id", "customer_state")
    s = links.seller_attr(spark, root, "seller_state")
    enriched = (
        links.lines(spark, root)
        .join(o, "order_id", "left")
        .join(c, "customer_id", "left")
        .join(s, "seller_id", "left")
    )
    enriched = links.with_category(enriched, spark, root)
    return enriched.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        cents("price").alias("price"),
        cents("freight_value").alias("freight_value"),
        "order_status",
        "order_purchase_timestamp",
        "customer_unique_id",
        "customer_state",
        "category_english",
        "seller_state",
    )




# --- reference SQL (DuckDB, over views named after the tables) -----------------------------

_DAYS = "(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0"
_MONTH = "strftime(order_purchase_timestamp AT TIME ZONE 'UTC', '%Y-%m')"
_LATE = "CAST(order_delivered_customer_date AT TIME ZONE 'UTC' AS DATE) > order_estimated_delivery_date"

ORDER_LIFECYCLE_DURATIONS_SQL = """
SELECT order_id, order_status,
       (epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 3600000000.0 AS hours_to_approve,
       (epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) / 86400000000.0 AS days_to_carrier,
       (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS days_to_customer,
       CAST(date_diff('day', order_estimated_delivery_date, CAST(order_delivered_customer_date AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_vs_estimate
FROM (SELECT DISTINCT * FROM shop_orders)
"""

STATUS_FUNNEL_BY_MONTH_SQL = f"""
SELECT {_MONTH} AS purchase_month,
       count(DISTINCT order_id) AS placed,
       count(DISTINCT order_id) FILTER (WHERE order_approved_at IS NOT NULL) AS approved,
       count(DISTINCT order_id) FILTER (WHERE order_delivered_carrier_date IS NOT NULL) AS shipped,
       count(DISTINCT order_id) FILTER (WHERE order_delivered_customer_date IS NOT NULL) AS delivered,
       count(DISTINCT order_id) FILTER (WHERE order_status IN ('canceled', 'unavailable')) AS canceled
FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1
"""

CANCELLATION_RATE_BY_MONTH_SQL = f"""
SELECT purchase_month, orders, canceled, canceled / orders AS cancel_rate FROM (
  SELECT {_MONTH} AS purchase_month, count(DISTINCT order_id) AS orders,
         count(DISTINCT order_id) FILTER (WHERE order_status IN ('canceled', 'unavailable')) AS canceled
  FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1)
"""

_DELIVERIES = f"""(SELECT o.*, cs.customer_state, {_DAYS} AS days
  FROM (SELECT DISTINCT * FROM shop_orders) o
  LEFT JOIN (SELECT DISTINCT customer_id, customer_state FROM customers) cs ON o.customer_id = cs.customer_id
  WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL)"""

DELIVERY_PERFORMANCE_BY_STATE_SQL = f"""
SELECT customer_state, purchase_month, delivered_orders, avg_delivery_days, late_orders,
       late_orders / delivered_orders AS late_share FROM (
  SELECT customer_state, {_MONTH} AS purchase_month, count(*) AS delivered_orders, avg(days) AS avg_delivery_days,
         count(*) FILTER (WHERE {_LATE}) AS late_orders
  FROM {_DELIVERIES} GROUP BY 1, 2)
"""

ORDER_ITEMS_ENRICHED_SQL = f"""
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id,
       {_c('l.price')} AS price, {_c('l.freight_value')} AS freight_value,
       o.order_status, o.order_purchase_timestamp, c.customer_unique_id, c.customer_state,
       coalesce(cat.category_english, 'unknown') AS category_english, s.seller_state
FROM {LINES} l
LEFT JOIN (SELECT DISTINCT * FROM shop_orders) o ON l.order_id = o.order_id
LEFT JOIN (SELECT DISTINCT customer_id, customer_unique_id, customer_state FROM customers) c ON o.customer_id = c.customer_id
LEFT JOIN (SELECT DISTINCT seller_id, seller_state FROM sellers) s ON l.seller_id = s.seller_id
LEFT JOIN {CATEGORIES} cat ON l.product_id = cat.product_id
"""


def delivery_time_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per customer state: deliveries, the share delivered on or before the estimated date, and
    exact p10, p50 and p90 of delivery days - the distribution the delivery models learn from."""
    from emporia.operators.quantiles import exact_percentiles

    d = deliveries(spark, root)
    on_time = local_date("order_delivered_customer_date") <= F.col("order_estimated_delivery_date")
    share = d.groupBy("customer_state").agg(F.avg(F.coalesce(on_time, F.lit(False)).cast("double")).alias("on_time_share"))
    pct = exact_percentiles(d, ["customer_state"], "days", {"p10_days": 0.1, "p50_days": 0.5, "p90_days": 0.9}, count_col="deliveries")
    return pct.join(share, pct.customer_state.eqNullSafe(share.customer_state)).select(
        pct.customer_state, "deliveries", "on_time_share", "p10_days", "p50_days", "p90_days"
    )


DELIVERY_TIME_PROFILES_SQL = f"""
SELECT customer_state, count(*) AS deliveries,
       avg(CASE WHEN coalesce(CAST(order_delivered_customer_date AT TIME ZONE 'UTC' AS DATE) <= order_estimated_delivery_date, false) THEN 1.0 ELSE 0.0 END) AS on_time_share,
       quantile_cont(days, 0.1) AS p10_days, quantile_cont(days, 0.5) AS p50_days, quantile_cont(days, 0.9) AS p90_days
FROM {_DELIVERIES} GROUP BY 1
"""
