"""Warehouse tables, JDBC round trips, and the streaming jobs on small hand-built streams."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from emporia.plans import ingest, warehouse
from emporia.sources.snapshot import lake_rows, read_extract
from emporia.specs import SOURCE_TABLES
from tests.frames import data_dir


def test_warehouse_load_counts_and_prunes_by_month(spark, workdir):
    root = data_dir("sf0.001")
    lake_root = os.path.join(workdir, "lake")
    for name in warehouse.WAREHOUSE_INPUTS:
        ingest.incremental_ingest(read_extract(spark, root, name), f"{lake_root}/{name}", SOURCE_TABLES[name])
    db = f"wh_{uuid.uuid4().hex[:8]}"
    counts = dict(warehouse.warehouse_load(spark, lake_root, os.path.join(workdir, "warehouse"), db).collect())
    assert counts["fct_orders"] == lake_rows(spark, root, "shop_orders").count()
    assert counts["fct_order_payments"] == read_extract(spark, root, "order_payments").select("order_id").distinct().count()
    again = dict(warehouse.warehouse_load(spark, lake_root, os.path.join(workdir, "warehouse"), db).collect())
    assert again == counts
    month = spark.table(f"{db}.fct_orders").where((F.col("year") == 2023) & (F.col("month") == 5))
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(year" in plan
    files = spark.table(f"{db}.fct_orders").select(F.input_file_name().alias("file"), "year", "month").distinct()
    assert files.groupBy("year", "month").count().where("count > 1").isEmpty()
    chosen = warehouse.warehouse_load(spark, lake_root, os.path.join(workdir, "warehouse"), db, ["dim_customers"])
    assert dict(chosen.collect()) == {"dim_customers": counts["dim_customers"]}
    with pytest.raises(ValueError):
        warehouse.warehouse_load(spark, lake_root, os.path.join(workdir, "warehouse"), db, ["dim_nothing"])
    with pytest.raises(ValueError):
        warehouse.warehouse_load(spark, lake_root, os.path.join(lake_root, "wh"), db)


SCHEMA = "order_id string, batch_id long, order_status string, extracted_at timestamp, arrival_seq long"


def _t(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 2, 0, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


def _brute_accepted(rows):
    out, newest = [], None
    for r in rows:
        late = newest is not None and r[3] < newest - dt.timedelta(days=35)
        if not late:
            out.append(r)
        newest = r[3] if newest is None else max(newest, r[3])
    return out
