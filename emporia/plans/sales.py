"""Sales analytics: revenue by month, category, state and seller; payments; daily series.

Money is summed in exact cents.  Lines are the distinct order_items rows, so both versions of a
repriced line count.  Attributes reach lines through the distinct link tables of ``links``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.functions.calendar import local_date, wall_clock
from emporia.functions.money import WIDE_CENTS, cents, sum_cents
from emporia.operators.ranking import top_k_per_group
from emporia.plans import links
from emporia.plans.reference_sql import CATEGORIES, LINES, ORDER_CUSTOMER_STATES, ORDER_DAYS, ORDER_MONTHS
from emporia.plans.reference_sql import cents as _c
from emporia.sources.snapshot import lake_rows, read_extract

PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase month: distinct orders, lines, item revenue and freight."""
    lm = links.lines(spark, root).join(links.order_months(spark, root), "order_id")
    return lm.groupBy("purchase_month").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        sum_cents("price").alias("revenue"),
        sum_cents("freight_value").alias("freight"),
    )


def revenue_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Lines and item revenue per (purchase month, English category)."""
    lm = links.with_category(links.lines(spark, root).join(links.order_months(spark, root), "order_id"), spark, root)
    return lm.groupBy("purchase_month", "category_english").agg(
        F.count(F.lit(1)).alias("lines"), sum_cents("price").alias("revenue")
    )


def lines_with_customer_state(spark: SparkSession, root: str) -> DataFrame:
    """Lines with the customer state of their order (null when a link is missing)."""
    return links.lines(spark, root).join(links.order_customer_states(spark, root), "order_id", "left")


def revenue_rollup_state_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per (customer state, category) with state subtotals and a grand total."""
    lc = links.with_category(lines_with_customer_state(spark, root), spark, root)
    level = F.grouping("customer_state") + F.grouping("category_english")
    return lc.rollup("customer_state", "category_english").agg(
        level.cast("int").alias("grouping_level"),
        F.count(F.lit(1)).alias("lines"),
        sum_cents("price").alias("revenue"),
    ).select("grouping_level", "customer_state", "category_english", "lines", "revenue")


def payment_type_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Paid value per purchase month with one column per payment type and 'other'."""
    pm = lake_rows(spark, root, "order_payments").join(links.order_months(spark, root), "order_id")
    cols = [F.coalesce(sum_cents(F.when(F.col("payment_type") == t, F.col("payment_value"))), F.lit(0)).cast("decimal(22,2)").alias(t) for t in PAYMENT_TYPES]
    known = F.col("payment_type").isin(*PAYMENT_TYPES)
    other = F.coalesce(sum_cents(F.when(F.col("payment_type").isNull() | ~known, F.col("payment_value"))), F.lit(0)).cast("decimal(22,2)").alias("other")
    return pm.groupBy("purchase_month").agg(*cols, other)


def installments_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Payments and paid value per (payment type, installments); nulls form their own groups."""
    return lake_rows(spark, root, "order_payments").groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"), sum_cents("payment_value").alias("total_value")
    )


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each order's payments against its lines' price plus freight, classified."""
    items = links.lines(spark, root).groupBy("order_id").agg(
        (F.coalesce(sum_cents("price"), F.lit(0)) + F.coalesce(sum_cents("freight_value"), F.lit(0)))
        .cast("decimal(22,2)")
        .alias("items_total")
    )
    paid = lake_rows(spark, root, "order_payments").groupBy("order_id").agg(
        F.coalesce(sum_cents("payment_value"), F.lit(0)).cast("decimal(22,2)").alias("paid_total"),
        F.lit(True).alias("_paid"),
    )
    both = items.withColumn("_items", F.lit(True)).join(paid, "order_id", "full_outer")
    diff = (F.col("paid_total") - F.col("items_total")).cast("decimal(23,2)")
    status = (
        F.when(F.col("_items").isNull(), F.lit("no_items"))
        .when(F.col("_paid").isNull(), F.lit("no_payments"))
        .when(F.abs(diff) <= F.lit(0.05).cast("decimal(3,2)"), F.lit("match"))
        .when(diff > 0, F.lit("overpaid"))
        .otherwise(F.lit("underpaid"))
    )
    return both.select("order_id", "items_total", "paid_total", diff.alias("difference"), status.alias("status"))


def delivered_late_flags(spark: SparkSession, root: str) -> DataFrame:
    """(order_id, late) per order with a delivered row that has a delivery time; late when any
    such row was delivered (UTC date) after its estimated date."""
    o = links.orders(spark, root).where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    )
    late = local_date("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    return o.groupBy("order_id").agg(F.max(F.coalesce(late, F.lit(False))).alias("late"))


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: orders, lines, revenue, mean review score of its orders, late share of deliveries.

    Lines are reduced once to one row per (seller, order) with its line count and revenue; the
    seller totals, the review join and the delivery join all start from that table.
    """
    seller_orders = links.lines(spark, root).groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"), sum_cents("price").alias("_revenue")
    )
    base = seller_orders.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").alias("lines"),
        F.sum("_revenue").cast("decimal(22,2)").alias("revenue"),
    )
    pairs = seller_orders.select("seller_id", "order_id")
    reviews = (
        read_extract(spark, root, "order_reviews")
        .select("review_id", "order_id", "review_score")
        .where(F.col("review_score").between(1, 5))
        .dropDuplicates()
    )
    scores = pairs.join(reviews, "order_id").groupBy("seller_id").agg(F.avg("review_score").alias("avg_review_score"))
    late = (
        pairs.join(delivered_late_flags(spark, root), "order_id")
        .groupBy("seller_id")
        .agg(F.avg(F.col("late").cast("double")).alias("late_share"))
    )
    return base.join(scores, "seller_id", "left").join(late, "seller_id", "left")


def top_sellers_per_state(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the most item revenue in each seller state."""
    rev = links.lines(spark, root).groupBy("seller_id").agg(
        F.coalesce(sum_cents("price"), F.lit(0)).cast("decimal(22,2)").alias("revenue")
    )
    ranked = rev.join(links.seller_attr(spark, root, "seller_state"), "seller_id", "left")
    top = top_k_per_group(ranked, ["seller_state"], [F.col("revenue").desc(), F.col("seller_id").asc()], k, spread_col="seller_id")
    return top.select("seller_state", "rank", "seller_id", "revenue")


def top_categories_per_month(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` English categories with the most order lines in each purchase month."""
    counts = revenue_by_category_month(spark, root).select("purchase_month", "category_english", "lines")
    top = top_k_per_group(
        counts, ["purchase_month"], [F.col("lines").desc(), F.col("category_english").asc()], k, spread_col="category_english"
    )
    return top.select("purchase_month", "rank", "category_english", "lines")


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """(day, revenue) for days with lines; revenue in cents, 0 when all prices are null."""
    ld = links.lines(spark, root).join(links.order_days(spark, root), "order_id")
    return ld.groupBy("day").agg(F.coalesce(sum_cents("price"), F.lit(0)).cast("decimal(22,2)").alias("revenue"))


def daily_revenue_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar day from the first to the last day with a line, with revenue (0 on days
    without lines) and the trailing seven-day mean.

    The day series has one row per calendar day, so its window runs in one small task.
    """
    rev = daily_revenue(spark, root)
    span = rev.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    series = days.join(rev, "day", "left").select("day", F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"))
    w = Window.orderBy("day").rowsBetween(-6, 0)
    return series.withColumn("ma7", F.avg(F.col("revenue").cast("double")).over(w))


def seller_cumulative_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per seller and purchase day with lines: revenue and the running total up to that day."""
    ld = links.lines(spark, root).join(links.order_days(spark, root), "order_id")
    daily = ld.groupBy("seller_id", "day").agg(F.coalesce(sum_cents("price"), F.lit(0)).cast("decimal(22,2)").alias("revenue"))
    w = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_revenue", F.sum("revenue").over(w).cast("decimal(22,2)"))


def state_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Order lines and freight per (seller state, customer state)."""
    lc = lines_with_customer_state(spark, root).join(links.seller_attr(spark, root, "seller_state"), "seller_id", "left")
    return lc.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("lines"),
        sum_cents("freight_value").alias("freight"),
        (sum_cents("freight_value") / F.count(cents("freight_value", WIDE_CENTS))).cast("double").alias("avg_freight"),
    )


def orders_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    """Orders per UTC weekday (1 = Monday .. 7 = Sunday) and hour of purchase."""
    o = (
        read_extract(spark, root, "shop_orders")
        .where(F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", "order_purchase_timestamp")
        .dropDuplicates()
    )
    wc = wall_clock("order_purchase_timestamp")
    weekday = ((F.dayofweek(wc) + 5) % 7 + 1).cast("int")
    return o.groupBy(weekday.alias("weekday"), F.hour(wc).cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("orders"))


# --- reference SQL (DuckDB, over views named after the tables) -----------------------------

MONTHLY_REVENUE_SQL = f"""
SELECT m.purchase_month, count(DISTINCT l.order_id) AS orders, count(*) AS lines,
       CAST(sum({_c('l.price')}) AS DECIMAL(22,2)) AS revenue,
       CAST(sum({_c('l.freight_value')}) AS DECIMAL(22,2)) AS freight
FROM {LINES} l JOIN {ORDER_MONTHS} m ON l.order_id = m.order_id
GROUP BY 1
"""

REVENUE_BY_CATEGORY_MONTH_SQL = f"""
SELECT m.purchase_month, coalesce(c.category_english, 'unknown') AS category_english, count(*) AS lines,
       CAST(sum({_c('l.price')}) AS DECIMAL(22,2)) AS revenue
FROM {LINES} l JOIN {ORDER_MONTHS} m ON l.order_id = m.order_id
LEFT JOIN {CATEGORIES} c ON l.product_id = c.product_id
GROUP BY 1, 2
"""

REVENUE_ROLLUP_STATE_CATEGORY_SQL = f"""
WITH x AS (
  SELECT s.customer_state, coalesce(c.category_english, 'unknown') AS category_english, l.price
  FROM {LINES} l LEFT JOIN {ORDER_CUSTOMER_STATES} s ON l.order_id = s.order_id
  LEFT JOIN {CATEGORIES} c ON l.product_id = c.product_id)
SELECT CAST(grouping(customer_state) + grouping(category_english) AS INTEGER) AS grouping_level,
       customer_state, category_english, count(*) AS lines, CAST(sum({_c('price')}) AS DECIMAL(22,2)) AS revenue
FROM x GROUP BY ROLLUP (customer_state, category_english)
"""

PAYMENT_TYPE_MIX_BY_MONTH_SQL = f"""
SELECT m.purchase_month,
       {", ".join(f"CAST(coalesce(sum({_c('p.payment_value')}) FILTER (WHERE p.payment_type = '{t}'), 0) AS DECIMAL(22,2)) AS {t}" for t in PAYMENT_TYPES)},
       CAST(coalesce(sum({_c('p.payment_value')}) FILTER (WHERE p.payment_type IS NULL OR p.payment_type NOT IN ({", ".join(f"'{t}'" for t in PAYMENT_TYPES)})), 0) AS DECIMAL(22,2)) AS other
FROM (SELECT DISTINCT * FROM order_payments) p JOIN {ORDER_MONTHS} m ON p.order_id = m.order_id
GROUP BY 1
"""

INSTALLMENTS_HISTOGRAM_SQL = f"""
SELECT payment_type, payment_installments, count(*) AS payments,
       CAST(sum({_c('payment_value')}) AS DECIMAL(22,2)) AS total_value
FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1, 2
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH i AS (SELECT order_id, coalesce(sum({_c('price')}), 0) + coalesce(sum({_c('freight_value')}), 0) AS items_total
           FROM {LINES} GROUP BY 1),
     p AS (SELECT order_id, coalesce(sum({_c('payment_value')}), 0) AS paid_total
           FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
     j AS (SELECT coalesce(i.order_id, p.order_id) AS order_id, i.order_id IS NOT NULL AS has_items,
                  p.order_id IS NOT NULL AS has_payments,
                  CAST(i.items_total AS DECIMAL(22,2)) AS items_total, CAST(p.paid_total AS DECIMAL(22,2)) AS paid_total
           FROM i FULL OUTER JOIN p ON i.order_id = p.order_id)
SELECT order_id, items_total, paid_total, CAST(paid_total - items_total AS DECIMAL(23,2)) AS difference,
       CASE WHEN NOT has_items THEN 'no_items' WHEN NOT has_payments THEN 'no_payments'
            WHEN abs(paid_total - items_total) <= 0.05 THEN 'match'
            WHEN paid_total - items_total > 0 THEN 'overpaid' ELSE 'underpaid' END AS status
FROM j
"""

SELLER_SCORECARD_SQL = f"""
WITH l AS {LINES},
     so AS (SELECT DISTINCT seller_id, order_id FROM l),
     r AS (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews WHERE review_score BETWEEN 1 AND 5),
     d AS (SELECT order_id, bool_or(coalesce(CAST(order_delivered_customer_date AT TIME ZONE 'UTC' AS DATE) > order_estimated_delivery_date, false)) AS late
           FROM (SELECT DISTINCT * FROM shop_orders)
           WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL GROUP BY 1),
     base AS (SELECT seller_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
                     CAST(sum({_c('price')}) AS DECIMAL(22,2)) AS revenue FROM l GROUP BY 1),
     sc AS (SELECT so.seller_id, avg(r.review_score) AS avg_review_score FROM so JOIN r ON so.order_id = r.order_id GROUP BY 1),
     lt AS (SELECT so.seller_id, avg(CAST(d.late AS DOUBLE)) AS late_share FROM so JOIN d ON so.order_id = d.order_id GROUP BY 1)
SELECT base.*, sc.avg_review_score, lt.late_share
FROM base LEFT JOIN sc ON base.seller_id = sc.seller_id LEFT JOIN lt ON base.seller_id = lt.seller_id
"""

TOP_SELLERS_PER_STATE_SQL = f"""
WITH rev AS (SELECT seller_id, CAST(coalesce(sum({_c('price')}), 0) AS DECIMAL(22,2)) AS revenue FROM {LINES} GROUP BY 1),
     x AS (SELECT s.seller_state, rev.seller_id, rev.revenue
           FROM rev LEFT JOIN (SELECT DISTINCT seller_id, seller_state FROM sellers) s ON rev.seller_id = s.seller_id),
     r AS (SELECT *, row_number() OVER (PARTITION BY seller_state ORDER BY revenue DESC, seller_id ASC) AS rank FROM x)
SELECT seller_state, CAST(rank AS INTEGER) AS rank, seller_id, revenue FROM r WHERE rank <= 10
"""

TOP_CATEGORIES_PER_MONTH_SQL = f"""
WITH c AS ({REVENUE_BY_CATEGORY_MONTH_SQL}),
     r AS (SELECT purchase_month, category_english, lines,
                  row_number() OVER (PARTITION BY purchase_month ORDER BY lines DESC, category_english ASC) AS rank FROM c)
SELECT purchase_month, CAST(rank AS INTEGER) AS rank, category_english, lines FROM r WHERE rank <= 5
"""

DAILY_REVENUE_MOVING_AVERAGE_SQL = f"""
WITH rev AS (SELECT d.day, CAST(coalesce(sum({_c('l.price')}), 0) AS DECIMAL(22,2)) AS revenue
             FROM {LINES} l JOIN {ORDER_DAYS} d ON l.order_id = d.order_id GROUP BY 1),
     days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM rev),
     s AS (SELECT days.day, CAST(coalesce(rev.revenue, 0) AS DECIMAL(22,2)) AS revenue FROM days LEFT JOIN rev ON days.day = rev.day)
SELECT day, revenue, avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7 FROM s
"""

SELLER_CUMULATIVE_REVENUE_SQL = f"""
WITH d AS (SELECT l.seller_id, d.day, CAST(coalesce(sum({_c('l.price')}), 0) AS DECIMAL(22,2)) AS revenue
           FROM {LINES} l JOIN {ORDER_DAYS} d ON l.order_id = d.order_id GROUP BY 1, 2)
SELECT seller_id, day, revenue,
       CAST(sum(revenue) OVER (PARTITION BY seller_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS cumulative_revenue
FROM d
"""

STATE_FLOW_MATRIX_SQL = f"""
SELECT s.seller_state, cs.customer_state, count(*) AS lines,
       CAST(sum({_c('l.freight_value')}) AS DECIMAL(22,2)) AS freight,
       CAST(sum({_c('l.freight_value')}) AS DOUBLE) / count({_c('l.freight_value')}) AS avg_freight
FROM {LINES} l
LEFT JOIN (SELECT DISTINCT seller_id, seller_state FROM sellers) s ON l.seller_id = s.seller_id
LEFT JOIN {ORDER_CUSTOMER_STATES} cs ON l.order_id = cs.order_id
GROUP BY 1, 2
"""

ORDERS_BY_WEEKDAY_HOUR_SQL = """
SELECT CAST(isodow(order_purchase_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
       CAST(hour(order_purchase_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS orders
FROM (SELECT DISTINCT order_id, order_purchase_timestamp FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL)
GROUP BY 1, 2
"""
