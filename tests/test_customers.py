"""What each person bought and paid, over odd rows and in one pass."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from emporia.plans import customers
from emporia.sources.snapshot import extract_path
from emporia.specs import SOURCE_TABLES


def _write(spark, root: str, table: str, columns: str, rows: list[tuple]) -> None:
    """Write rows of the named columns as one table's extract; its other columns are null."""
    named = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    spark.createDataFrame(named, SOURCE_TABLES[table].nullable_schema).write.parquet(extract_path(root, table))


def test_lifetime_value_counts_each_order_and_payment_row_once(spark, workdir):
    day = [dt.datetime(2024, 1, n) for n in range(1, 5)]
    # c1 and c2 are one person, c4 has no person
    people = [("c1", "u1", "x"), ("c1", "u1", "y"), ("c2", "u1", "x"), ("c3", "u2", "x"), ("c4", None, "x"), ("c5", "u3", "x")]
    _write(spark, workdir, "customers", "customer_id customer_unique_id customer_city", people)
    # o1 changed its time, o3 has two buyers, one order has no id, o4 no payment, o5 no time, o7 an unknown customer
    orders = [("o1", "c1", day[0]), ("o1", "c1", day[2]), ("o1", "c2", day[2]), ("o2", "c2", day[1]), ("o3", "c1", day[1]), ("o3", "c3", day[1])]
    orders += [(None, "c3", day[3]), ("o4", "c5", day[0]), ("o5", "c5", None), ("o6", "c4", day[0]), ("o7", "c9", day[0])]
    _write(spark, workdir, "shop_orders", "order_id customer_id order_purchase_timestamp", orders + orders[:2])
    paid = [("o1", 1, 10.0), ("o1", 1, 10.0), ("o1", 2, 10.0), ("o1", 3, None), ("o2", 1, 0.1), ("o3", 1, 5.55), ("o3", 2, float("nan"))]
    # a total too large for its type does not matter on an order that belongs to no person
    paid += [(None, 1, 100.0), ("o5", 1, 50.0), ("o6", 1, 1e22), ("o8", 1, 1.0)]
    _write(spark, workdir, "order_payments", "order_id payment_sequential payment_value", paid)

    found = customers.customer_lifetime_value(spark, workdir)
    assert sorted(map(tuple, found.collect())) == [
        ("u1", day[0], day[2], 3, Decimal("25.65"), Decimal("8.55")),
        ("u2", day[1], day[3], 1, Decimal("5.55"), Decimal("5.55")),
        ("u3", day[0], day[0], 1, Decimal("0.00"), Decimal("0.00")),
    ]
    # orders, customers and payments are each read once
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 3
