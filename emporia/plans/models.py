"""Delivery models: days from purchase to customer, and whether an order arrives late.

Inputs are only what is known at purchase: the customer's state, the purchase time and the
promised (estimated) delivery date.  Delivery time depends mostly on where the customer lives, so
the model learns one delivery-time profile per customer state from the training orders: a
quantile sketch of delivery days (``percentile_approx`` over a fixed grid), merged map side, so a
state with a third of all orders costs no more than a small one.

* the regressor predicts the state's median delivery time (the value that minimises absolute
  error within the state);
* the late classifier scores an order by the share of its state's past deliveries that took
  longer than the time it was promised.

States never seen in training fall back to the profile of all training orders.  Rows whose key
ends in hex digit 0, 1 or 2 are held out; the profiles learn from the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.calendar import date_start_instant, days_between, local_date
from emporia.plans import links
from emporia.plans.reviews import key_in_test

# Quantile levels of a delivery-time profile: 0.1%, 0.2%, ..., 99.9%.
PROFILE_GRID = [i / 1000 for i in range(1, 1000)]
PROFILE_ACCURACY = 10_000


def delivered_orders(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders with purchase and delivery times whose order_id has exactly one such row,
    with the customer's state (first distinct state by text when several), ``days`` taken and
    ``promised_days`` (start of the estimated date, UTC, minus purchase time)."""
    o = links.orders(spark, root).where(
        (F.col("order_status") == "delivered")
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
    )
    single = o.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).select("order_id")
    states = links.customer_attr(spark, root, "customer_state").groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    return (
        o.join(single, "order_id", "left_semi")
        .join(states, "customer_id", "left")
        .select(
            "order_id",
            "customer_state",
            "order_purchase_timestamp",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
            days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("days"),
            days_between("order_purchase_timestamp", date_start_instant("order_estimated_delivery_date")).alias("promised_days"),
        )
    )


def delivery_profiles(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-state profiles, overall profile): quantile arrays ``q`` of training delivery days."""
    q = F.percentile_approx("days", PROFILE_GRID, PROFILE_ACCURACY).alias("q")
    per_state = train.groupBy("customer_state").agg(q)
    overall = train.agg(q.alias("q_all"))
    return per_state, overall


def _with_profile(test: DataFrame, train: DataFrame) -> DataFrame:
    """Attach each test order's state profile ``q``; unseen states get the overall profile,
    a fixed-size array fetched once and inlined as a literal."""
    per_state, overall = delivery_profiles(train)
    joined = test.join(per_state, test.customer_state.eqNullSafe(per_state.customer_state), "left").drop(per_state.customer_state)
    q_all = overall.first()["q_all"] or []
    fallback = F.array(*[F.lit(float(v)) for v in q_all]) if q_all else F.lit(None).cast("array<double>")
    return joined.withColumn("q", F.coalesce("q", fallback))


def delivery_days_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Predicted days to delivery: the median of the customer state's training deliveries."""
    d = delivered_orders(spark, root)
    train, test = d.where(~key_in_test("order_id")), d.where(key_in_test("order_id"))
    median = F.col("q")[PROFILE_GRID.index(0.5)]
    return _with_profile(test, train).select("order_id", F.col("days").alias("actual"), median.cast("double").alias("predicted"))


def late_delivery_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Lateness score: the share of the state's training deliveries slower than this order's
    promised time; label 1 when delivered (UTC date) after the estimated date."""
    d = delivered_orders(spark, root)
    train, test = d.where(~key_in_test("order_id")), d.where(key_in_test("order_id"))
    late = local_date("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    label = F.coalesce(late, F.lit(False)).cast("int")
    slower = F.size(F.filter(F.col("q"), lambda v: v > F.col("promised_days"))) / F.lit(float(len(PROFILE_GRID)))
    return _with_profile(test, train).select("order_id", label.alias("label"), slower.cast("double").alias("score"))
