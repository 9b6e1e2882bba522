"""Customer analytics per person (``customer_unique_id``): RFM scores, cohorts, lifetime value,
approximate buyer counts, k-means segments and buyer-seller components."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.calendar import local_date, year_month
from emporia.functions.money import SUMMED_CENTS, WIDE_CENTS, cents, sum_cents
from emporia.lineage import materialize
from emporia.operators.graph import connected_components
from emporia.operators.ranking import count_below
from emporia.plans import links
from emporia.plans.reference_sql import PURCHASES
from emporia.plans.reference_sql import cents as _c
from emporia.sources.snapshot import lake_rows

REFERENCE_DATE = dt.date(2024, 7, 1)


def paid_per_person(purchases: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    """(customer_unique_id, first_purchase, last_purchase, orders, total_paid) per person.

    ``total_paid`` is in cents over distinct payment rows of the person's orders, null when there are
    none.  Purchases and payments are first brought to one row per order, so that one join and one
    grouping by person give all values.
    """
    time = "order_purchase_timestamp"
    person_orders = purchases.groupBy("customer_unique_id", "order_id").agg(F.min(time).alias("first"), F.max(time).alias("last"))
    pay = lake_rows(spark, root, "order_payments").groupBy("order_id").agg(F.sum(cents("payment_value", WIDE_CENTS)).alias("paid"))
    return person_orders.join(pay, "order_id", "left").groupBy("customer_unique_id").agg(
        F.min("first").alias("first_purchase"),
        F.max("last").alias("last_purchase"),
        F.count("order_id").alias("orders"),
        sum_cents("paid", SUMMED_CENTS).alias("total_paid"),
    )


def rfm_values(spark: SparkSession, root: str, reference_date: dt.date = REFERENCE_DATE) -> DataFrame:
    """(customer_unique_id, recency_days, frequency, monetary) per person."""
    p = links.purchases(spark, root)
    base = p.groupBy("customer_unique_id").agg(
        F.datediff(F.lit(reference_date), F.max(local_date("order_purchase_timestamp"))).cast("int").alias("recency_days"),
        F.countDistinct("order_id").alias("frequency"),
    )
    paid = paid_per_person(p, spark, root)
    return base.join(paid, "customer_unique_id", "left").select(
        "customer_unique_id",
        "recency_days",
        "frequency",
        F.coalesce("total_paid", F.lit(0)).cast("decimal(22,2)").alias("monetary"),
    )


def customer_rfm_scores(spark: SparkSession, root: str, reference_date: dt.date = REFERENCE_DATE) -> DataFrame:
    """RFM values with quintile scores 1-5 from the share of persons with a strictly smaller value;
    equal values get equal scores."""
    v = rfm_values(spark, root, reference_date).transform(materialize)
    n = v.count()
    for col, out in (("recency_days", "_br"), ("frequency", "_bf"), ("monetary", "_bm")):
        v = count_below(v, col, out)

    def quint(below: str) -> F.Column:
        return F.least(F.lit(4), F.expr(f"(5 * {below}) div {n}"))

    return v.select(
        "customer_unique_id",
        "recency_days",
        "frequency",
        "monetary",
        (F.lit(5) - quint("_br")).cast("int").alias("r_score"),
        (F.lit(1) + quint("_bf")).cast("int").alias("f_score"),
        (F.lit(1) + quint("_bm")).cast("int").alias("m_score"),
    )


def _month_index(month: F.Column) -> F.Column:
    return F.year(F.to_date(month, "yyyy-MM")) * 12 + F.month(F.to_date(month, "yyyy-MM"))


def repeat_purchase_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Per first-purchase month and month offset: active persons, cohort size and retention."""
    pm = links.purchases(spark, root).select("customer_unique_id", year_month("order_purchase_timestamp").alias("m")).dropDuplicates()
    first = pm.groupBy("customer_unique_id").agg(F.min("m").alias("cohort_month"))
    joined = pm.join(first, "customer_unique_id").withColumn(
        "month_offset", (_month_index(F.col("m")) - _month_index(F.col("cohort_month"))).cast("int")
    )
    active = joined.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_month").withColumn("retention", F.col("active") / F.col("cohort_size"))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per person: first and last purchase, orders, total paid and mean paid per order."""
    total = F.coalesce("total_paid", F.lit(0)).cast("decimal(22,2)")
    return paid_per_person(links.purchases(spark, root), spark, root).select(
        "customer_unique_id",
        "first_purchase",
        "last_purchase",
        "orders",
        total.alias("total_paid"),
        F.round(total / F.col("orders"), 2).cast("decimal(22,2)").alias("avg_order_value"),
    )


def approx_distinct_customers_by_state_month(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per (customer state, purchase month): HyperLogLog++ estimate of distinct buyers.

    Sketches merge map side, so the cost per group is bounded whatever the group's size.
    """
    o = links.orders(spark, root).where(F.col("order_purchase_timestamp").isNotNull())
    c = lake_rows(spark, root, "customers").select("customer_id", "customer_state", "customer_unique_id")
    joined = o.select("customer_id", year_month("order_purchase_timestamp").alias("purchase_month")).join(c, "customer_id")
    return joined.groupBy("customer_state", "purchase_month").agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("buyers_estimate")
    )


def customer_segments_kmeans(spark: SparkSession, root: str, k: int = 5, seed: int = 7) -> DataFrame:
    """Five segments of persons by standardised log recency, frequency and monetary value.

    Spark's distributed k-means fits the centres; a few Lloyd steps in DataFrames then check the
    result is a fixed point (every centre the mean of its members, every person at a nearest centre).
    """
    v = rfm_values(spark, root)
    feats = v.select(
        "customer_unique_id",
        F.log1p(F.col("recency_days").cast("double")).alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.col("monetary").cast("double")).alias("m"),
    )
    stats = feats.agg(*[F.avg(c).alias(f"{c}_mu") for c in "rfm"], *[F.stddev_pop(c).alias(f"{c}_sd") for c in "rfm"]).first()
    z = feats.select(
        "customer_unique_id",
        *[((F.col(c) - stats[f"{c}_mu"]) / (stats[f"{c}_sd"] or 1.0)).alias(c) for c in "rfm"],
    ).transform(materialize)
    vec = VectorAssembler(inputCols=["r", "f", "m"], outputCol="features").transform(z)
    model = KMeans(k=k, seed=seed, maxIter=300, tol=1e-9, featuresCol="features", predictionCol="segment").fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = _assign(z, centres)
    # each round lowers the total distance, so the rounds end; the limit only catches rounding errors
    for _ in range(1000):
        new_centres = _centres(assigned, k, centres)
        reassigned = _assign(z, new_centres).transform(materialize)
        moved = reassigned.join(assigned.withColumnRenamed("segment", "_old"), "customer_unique_id").where(
            F.col("segment") != F.col("_old")
        )
        if moved.isEmpty():
            return reassigned.select("customer_unique_id", F.col("segment").cast("int"))
        assigned, centres = reassigned, new_centres
    raise RuntimeError("the segments did not settle")


def _assign(z: DataFrame, centres: list[list[float]]) -> DataFrame:
    dists = [sum((F.col(c) - F.lit(cv)) ** 2 for c, cv in zip("rfm", centre)) for centre in centres]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return z.withColumn("segment", best)


def _centres(assigned: DataFrame, k: int, previous: list[list[float]]) -> list[list[float]]:
    rows = {r["segment"]: [r["r"], r["f"], r["m"]] for r in assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in "rfm"]).collect()}
    empty = [i for i in range(k) if i not in rows]
    if empty:
        # an empty segment starts again at the persons farthest from their centres
        centre = F.array(*(F.array(*(F.lit(v) for v in p)) for p in previous))[F.col("segment")]
        far = sum((F.col(c) - centre[i]) ** 2 for i, c in enumerate("rfm"))
        seeds = assigned.select(*"rfm", far.alias("far")).distinct().orderBy(F.desc("far"), *"rfm").limit(len(empty)).collect()
        rows |= {i: [p["r"], p["f"], p["m"]] for i, p in zip(empty, seeds)}
    return [rows.get(i, previous[i]) for i in range(k)]


def customer_seller_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of persons ('c:' ids) and sellers ('s:' ids) linked by purchases."""
    edges = (
        links.lines(spark, root)
        .select("order_id", "seller_id")
        .dropDuplicates()
        .join(links.order_customers(spark, root), "order_id")
        .join(links.customer_attr(spark, root, "customer_unique_id"), "customer_id")
        .where(F.col("customer_unique_id").isNotNull() & F.col("seller_id").isNotNull())
        .select(F.concat(F.lit("c:"), "customer_unique_id").alias("src"), F.concat(F.lit("s:"), "seller_id").alias("dst"))
        .dropDuplicates()
    )
    comp = connected_components(edges)
    node_type = F.when(F.col("node").startswith("c:"), F.lit("customer")).otherwise(F.lit("seller"))
    return comp.select("node", node_type.alias("node_type"), "component")


# --- reference SQL (DuckDB, over views named after the tables) -----------------------------

_PAID = f"""(SELECT po.customer_unique_id, sum({_c('pay.payment_value')}) AS total_paid
  FROM (SELECT DISTINCT customer_unique_id, order_id FROM {PURCHASES}) po
  JOIN (SELECT DISTINCT * FROM order_payments) pay ON po.order_id = pay.order_id GROUP BY 1)"""

_RFM = f"""(SELECT b.customer_unique_id, b.recency_days, b.frequency,
         CAST(coalesce(paid.total_paid, 0) AS DECIMAL(22,2)) AS monetary
  FROM (SELECT customer_unique_id,
               CAST(date_diff('day', max(CAST(order_purchase_timestamp AT TIME ZONE 'UTC' AS DATE)), DATE '2024-07-01') AS INTEGER) AS recency_days,
               count(DISTINCT order_id) AS frequency
        FROM {PURCHASES} GROUP BY 1) b
  LEFT JOIN {_PAID} paid ON b.customer_unique_id = paid.customer_unique_id)"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH v AS {_RFM}, n AS (SELECT count(*) AS n FROM v)
SELECT customer_unique_id, recency_days, frequency, monetary,
       CAST(5 - least(4, (5 * (rank() OVER (ORDER BY recency_days) - 1)) // n) AS INTEGER) AS r_score,
       CAST(1 + least(4, (5 * (rank() OVER (ORDER BY frequency) - 1)) // n) AS INTEGER) AS f_score,
       CAST(1 + least(4, (5 * (rank() OVER (ORDER BY monetary) - 1)) // n) AS INTEGER) AS m_score
FROM v, n
"""

REPEAT_PURCHASE_COHORTS_SQL = f"""
WITH pm AS (SELECT DISTINCT customer_unique_id, date_trunc('month', order_purchase_timestamp AT TIME ZONE 'UTC') AS m FROM {PURCHASES}),
     f AS (SELECT customer_unique_id, min(m) AS c FROM pm GROUP BY 1),
     sz AS (SELECT c, count(*) AS cohort_size FROM f GROUP BY 1),
     a AS (SELECT f.c, CAST(date_diff('month', f.c, pm.m) AS INTEGER) AS month_offset, count(*) AS active
           FROM pm JOIN f ON pm.customer_unique_id = f.customer_unique_id GROUP BY 1, 2)
SELECT strftime(a.c, '%Y-%m') AS cohort_month, a.month_offset, a.active, sz.cohort_size,
       a.active / sz.cohort_size AS retention
FROM a JOIN sz ON a.c = sz.c
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH b AS (SELECT customer_unique_id, min(order_purchase_timestamp) AS first_purchase,
                  max(order_purchase_timestamp) AS last_purchase, count(DISTINCT order_id) AS orders
           FROM {PURCHASES} GROUP BY 1)
SELECT b.*, CAST(coalesce(p.total_paid, 0) AS DECIMAL(22,2)) AS total_paid,
       CAST((CAST(round(coalesce(p.total_paid, 0) * 100) AS HUGEINT) * 2 + b.orders) // (2 * b.orders) AS DECIMAL(22,0)) * 0.01 AS avg_order_value
FROM b LEFT JOIN {_PAID} p ON b.customer_unique_id = p.customer_unique_id
"""
