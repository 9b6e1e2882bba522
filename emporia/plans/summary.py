"""A monthly sales summary per seller that follows the lake as orders and lines arrive.

The summary is a table of its own.  Each update looks at the lake's loads that no earlier one has
covered, finds the purchase months their rows touch, computes these months afresh from the whole lake
and adds them as a new revision.  Untouched months are neither computed nor written, and readers take
each month's newest revision.  An order may come before or after its lines: whichever side arrives
later touches the month.

The loads covered are noted after the revision is written.  An update stopped in between is repeated by
the next one, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from emporia.functions.calendar import year_month
from emporia.functions.money import sum_cents
from emporia.operators.setops import new_records
from emporia.plans.reference_sql import LINES, ORDER_MONTHS
from emporia.sources import lake
from emporia.specs import SOURCE_TABLES

SUMMARY = "seller_id string, orders long, lines long, revenue decimal(22,2), freight decimal(22,2), revision long, purchase_month string"
LOADS = StructType([StructField("table_name", StringType()), StructField("load", StringType())])


def _with_loads(spark: SparkSession, lake_root: str, table: str) -> DataFrame:
    """A lake table's rows with the load that brought each."""
    name = lake.LOAD.rstrip("=")
    schema = StructType(SOURCE_TABLES[table].nullable_schema.fields).add(name, "string")
    return lake.lake_scan_or_empty(spark, f"{lake_root.rstrip('/')}/{table}", schema).withColumnRenamed(name, "_load")


def seller_months(orders: DataFrame, items: DataFrame) -> DataFrame:
    """(purchase_month, seller_id, orders, lines, revenue, freight) from distinct lines and (order_id, purchase_month)."""
    each = items.join(orders, "order_id").groupBy("purchase_month", "seller_id", "order_id")
    by_order = each.agg(F.count(F.lit(1)).alias("lines"), sum_cents("price").alias("revenue"), sum_cents("freight_value").alias("freight"))
    money = [F.coalesce(F.sum(c), F.lit(0)).cast("decimal(22,2)").alias(c) for c in ("revenue", "freight")]
    return by_order.groupBy("purchase_month", "seller_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"), *money)


def update_sales_summary(spark: SparkSession, lake_root: str, summary_root: str) -> list[str]:
    """Bring the summary at ``summary_root`` up to date with the lake; returns the months written, of which there may be none."""
    covered_path, summary_path = f"{summary_root.rstrip('/')}/covered_loads", f"{summary_root.rstrip('/')}/sales"
    loads = [(t, load) for t in ("shop_orders", "order_items") for load in lake.loads(spark, f"{lake_root.rstrip('/')}/{t}")]
    pending = new_records(spark.createDataFrame(loads, LOADS), lake.lake_scan_or_empty(spark, covered_path, LOADS))
    new = [tuple(r) for r in pending.collect()]
    if not new:
        return []
    orders, items = (_with_loads(spark, lake_root, t) for t in ("shop_orders", "order_items"))
    dated = orders.where("order_purchase_timestamp IS NOT NULL").select("order_id", year_month("order_purchase_timestamp").alias("purchase_month"), "_load")
    fresh = lambda df, table: df.where(F.col("_load").isin([load for t, load in new if t == table]))
    by_lines = dated.join(fresh(items, "order_items").select("order_id").distinct(), "order_id", "left_semi")
    touched = fresh(dated, "shop_orders").select("purchase_month").union(by_lines.select("purchase_month")).distinct()
    months = sorted(r.purchase_month for r in touched.collect())
    if months:
        in_months = dated.where(F.col("purchase_month").isin(months)).select("order_id", "purchase_month").distinct()
        last = lake.lake_scan_or_empty(spark, summary_path, StructType.fromDDL(SUMMARY)).agg(F.max("revision")).first()[0]
        made = seller_months(in_months, items.drop("_load")).withColumn("revision", F.lit((last or 0) + 1).cast("long"))
        lake.append_staged(made.hint("rebalance", F.col("purchase_month")), summary_path, ["purchase_month"])
    lake.append_staged(spark.createDataFrame(new, LOADS).coalesce(1), covered_path)
    return months


def sales_summary(spark: SparkSession, summary_root: str) -> DataFrame:
    """(purchase_month, seller_id, orders, lines, revenue, freight): each month as of its newest revision."""
    rows = lake.lake_scan_or_empty(spark, f"{summary_root.rstrip('/')}/sales", StructType.fromDDL(SUMMARY))
    newest = rows.groupBy("purchase_month").agg(F.max("revision").alias("revision"))
    return rows.join(newest, ["purchase_month", "revision"], "left_semi").select("purchase_month", "seller_id", "orders", "lines", "revenue", "freight")


# --- reference SQL (DuckDB, over views named after the tables) -----------------------------

SALES_SUMMARY_SQL = f"""
SELECT m.purchase_month, l.seller_id, count(DISTINCT l.order_id) AS orders, count(*) AS lines,
       CAST(coalesce(sum(TRY_CAST(l.price AS DECIMAL(28,2))), 0) AS DECIMAL(22,2)) AS revenue,
       CAST(coalesce(sum(TRY_CAST(l.freight_value AS DECIMAL(28,2))), 0) AS DECIMAL(22,2)) AS freight
FROM {LINES} l JOIN {ORDER_MONTHS} m ON l.order_id = m.order_id
GROUP BY 1, 2
"""
