"""Rebuilding the warehouse from the lake as catalog tables.

The warehouse root is separate from the lake root, so an overwrite can never touch lake files.
The orders fact is partitioned by ``year`` and ``month``, each file sorted by purchase time; a reader
filtering on a month then lists and scans only that partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.plans import marts
from emporia.sources import lake
from emporia.specs import SOURCE_TABLES, resolve



def orders_by_month(orders: DataFrame) -> DataFrame:
    """The orders fact laid out for its partitions: few files per month, large months split, each sorted."""
    parts = [F.col("year"), F.col("month")]
    return marts.calendar_parts(orders).hint("rebalance", *parts).sortWithinPartitions(*parts, "order_purchase_timestamp")


#: Each warehouse table: how it is built, the lake tables it is built from, and its partition columns.
WAREHOUSE_TABLES = {
    "fct_orders": (orders_by_month, ["shop_orders"], ["year", "month"]),
    "fct_order_items": (marts.fct_order_items, ["order_items"], []),
    "fct_order_payments": (marts.fct_order_payments, ["order_payments"], []),
    "fct_order_reviews": (marts.fct_order_reviews, ["order_reviews"], []),
    "dim_customers": (marts.dim_customers, ["customers"], []),
    "dim_products": (marts.dim_products, ["products", "product_category_name_translation"], []),
}
#: Lake tables the warehouse is built from.
WAREHOUSE_INPUTS = [name for _, inputs, _ in WAREHOUSE_TABLES.values() for name in inputs]


def warehouse_load(
    spark: SparkSession, lake_root: str, warehouse_root: str, database: str, tables: list[str] | None = None
) -> DataFrame:
    """Overwrite the chosen warehouse tables (all by default) in ``database`` at ``warehouse_root``.

    Every name is checked before anything is written.  Returns ``(table_name, row_count)``, counted
    by reading each table back from the catalog.
    """
    lake_root, warehouse_root = lake_root.rstrip("/"), warehouse_root.rstrip("/")
    if f"{warehouse_root}/".startswith(f"{lake_root}/"):
        raise ValueError("the warehouse root must lie outside the lake root")
    unknown = set(tables or []) - set(WAREHOUSE_TABLES)
    if unknown:
        raise ValueError(f"unknown warehouse table(s): {', '.join(sorted(unknown))}; known: {', '.join(WAREHOUSE_TABLES)}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    counts = []
    for name in tables or WAREHOUSE_TABLES:
        build, inputs, parts = WAREHOUSE_TABLES[name]
        rows = build(*(lake.lake_scan(spark, f"{lake_root}/{i}", SOURCE_TABLES[i].nullable_schema) for i in inputs))
        writer = rows.write.mode("overwrite").format("parquet").option("path", f"{warehouse_root}/{name}")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.saveAsTable(f"`{database}`.`{name}`")
        counts.append((name, spark.table(f"`{database}`.`{name}`").count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def load_for_sources(
    spark: SparkSession, lake_root: str, warehouse_root: str, database: str, sources: list[str] | None = None
) -> DataFrame:
    """Overwrite the warehouse tables that the chosen source tables feed (all by default); others keep their rows.

    The category lookup alone feeds none, nor do sources without a warehouse table.  Unknown names
    fail before anything is written.  Returns ``(table_name, row_count)`` of the tables written.
    """
    chosen = {spec.name for spec in resolve(sources)}
    tables = [name for name, (_, inputs, _) in WAREHOUSE_TABLES.items() if inputs[0] in chosen]
    if not tables:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return warehouse_load(spark, lake_root, warehouse_root, database, tables)
