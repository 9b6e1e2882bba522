"""The sales summary follows loads that bring orders and lines at different times."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from emporia.plans import ingest, summary
from emporia.sources import lake
from emporia.specs import SOURCE_TABLES


def _load(spark, root, table, rows):
    spec = SOURCE_TABLES[table]
    return ingest.incremental_ingest(spark.createDataFrame(rows, spec.nullable_schema), f"{root}/{table}", spec)


def _order(order, month):
    return (order, "c", "delivered", month and dt.datetime(2023, month, 5, tzinfo=dt.timezone.utc), None, None, None, None)


def _line(order, seller, price, number="1"):
    return (order, number, "p", seller, None, price, 1.0)


def test_only_touched_months_are_written_whichever_side_comes_late(spark, workdir, monkeypatch):
    root, out = os.path.join(workdir, "lake"), os.path.join(workdir, "summary")
    update = lambda: summary.update_sales_summary(spark, root, out)
    rows = lambda: sorted(tuple(r) for r in summary.sales_summary(spark, out).collect())
    assert update() == [] and rows() == []
    # a line before its order, and an order before its line
    _load(spark, root, "order_items", [_line("o1", "s1", 10.0), _line("o2", "s1", 5.004)])
    _load(spark, root, "shop_orders", [_order("o1", 1), _order("o3", 3)])
    assert update() == ["2023-01", "2023-03"] and rows() == [("2023-01", "s1", 1, 1, Decimal("10.00"), Decimal("1.00"))]
    _load(spark, root, "order_items", [_line("o3", "s2", float("nan")), _line("o3", "s2", None, "2")])
    assert update() == ["2023-03"]
    _load(spark, root, "shop_orders", [_order("o2", 2), _order("o4", None)])
    # stopped after the months are written: the next update repeats them
    with monkeypatch.context() as m:
        append, calls = lake.append_staged, []
        m.setattr(lake, "append_staged", lambda *a: 1 / 0 if calls else calls.append(append(*a)))
        with pytest.raises(ZeroDivisionError):
            update()
    assert update() == ["2023-02"]
    files = lake.data_files(spark, f"{out}/sales")
    assert _load(spark, root, "shop_orders", [_order("o2", 2)]) == 0 and update() == []
    assert lake.data_files(spark, f"{out}/sales") == files
    # an order seen in a second month counts in both
    _load(spark, root, "shop_orders", [_order("o1", 4)])
    assert update() == ["2023-04"]
    one = lambda month, seller, lines, money, freight: (month, seller, 1, lines, Decimal(money), Decimal(freight))
    assert rows() == [
        one("2023-01", "s1", 1, "10.00", "1.00"),
        one("2023-02", "s1", 1, "5.00", "1.00"),
        one("2023-03", "s2", 2, "0.00", "2.00"),
        one("2023-04", "s1", 1, "10.00", "1.00"),
    ]
