"""Physical plans: scans prune columns, dimensions are broadcast, no row-at-a-time Python."""

from __future__ import annotations

from emporia.plans import marts, sales
from emporia.sources.snapshot import read_extract
from tests.frames import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_join_is_broadcast(spark):
    assert "BroadcastHashJoin" in _plan(marts.dim_products_query(spark, data_dir("sf0.01")))


def test_revenue_query_stays_in_the_jvm_and_prunes_columns(spark):
    plan = _plan(sales.monthly_revenue(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<order_id:string,order_purchase_timestamp:timestamp>" in plan


def test_orders_come_back_in_purchase_order_with_missing_times_first(spark):
    for query in (marts.orders_by_purchase_time_query, lambda s, d: marts.fct_orders(read_extract(s, d, "shop_orders").repartition(5))):
        times = [r["order_purchase_timestamp"] for r in query(spark, data_dir("odd")).toLocalIterator()]
        known = [t for t in times if t is not None]
        assert None in times and times == [None] * (len(times) - len(known)) + sorted(known)
        assert known != sorted(known, reverse=True)


def test_filters_reach_the_scan(spark):
    df = read_extract(spark, data_dir("sf0.01"), "shop_orders").where("order_status = 'delivered'").select("order_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)]" in plan
