"""Operators against brute-force versions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporia.functions.calendar import local_date, wall_clock, with_calendar_parts
from emporia.functions.money import sum_cents
from emporia.functions.text import standard_city, words
from emporia.operators.graph import connected_components
from emporia.operators.quantiles import exact_percentiles
from emporia.operators.ranking import count_below, top_k_per_group
from emporia.plans.status import current_state, extract_diff, status_changes, status_history_scd2


@pytest.mark.parametrize("values_per_range", [8, 1_000_000])
def test_count_below_matches_brute_force(spark, values_per_range):
    rng = random.Random(1)
    vals = [rng.choice([None, 0, 1, 1, 2, 5, 5, 5]) if i % 7 else rng.randint(-50, 50) for i in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v int")
    got = {r["id"]: r["below"] for r in count_below(df, "v", values_per_range=values_per_range).collect()}
    present = [v for v in vals if v is not None]
    for i, v in enumerate(vals):
        assert got[i] == (None if v is None else sum(1 for x in present if x < v))


def test_count_below_spreads_a_value_that_nearly_all_rows_share(spark):
    df = spark.range(20_000, numPartitions=8).withColumn("v", F.when(F.col("id") % 50 == 0, F.col("id")).otherwise(1))
    below = count_below(df, "v").withColumn("task", F.spark_partition_id())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_task = below.groupBy("task").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(r["count"] for r in per_task) < 10_000
    assert {r["below"] for r in below.where("v = 1").select("below").distinct().collect()} == {1}


def test_sums_of_money_count_amounts_of_ten_billion_and_more(spark):
    df = spark.createDataFrame([(2.0**34,), (0.25,), (None,), (float("nan"),)], "v float")
    assert df.select(sum_cents("v")).first()[0] == Decimal("17179869184.25")


def test_top_k_per_group_matches_sorting(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "b", None]), f"s{i:03d}", rng.randint(0, 5)) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, s string, v int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("s").asc()], 3, spread_col="s", spread=4).collect()
    for g in ("a", "b", None):
        want = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:3]
        have = sorted([r for r in got if r["g"] == g], key=lambda r: r["rank"])
        assert [(r["s"], r["rank"]) for r in have] == [(w[1], i + 1) for i, w in enumerate(want)]


@pytest.mark.parametrize("band_rows", [2_000_000, 15])
def test_exact_percentiles_match_numpy_linear(spark, band_rows):
    rng = np.random.default_rng(3)
    data = {g: [float(x) for x in rng.integers(0, 20, n)] for g, n in (("a", 1), ("b", 2), ("c", 101), ("d", 57), (None, 33))}
    rows = [(g, v) for g, vs in data.items() for v in vs] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, band_rows=band_rows).collect()}
    for g, vs in data.items():
        assert got[g]["n"] == len(vs)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert abs(got[g][name] - float(np.quantile(vs, q, method="linear"))) < 1e-9


def test_connected_components_match_union_find(spark):
    rng = random.Random(4)
    edges = [(f"c{rng.randint(0, 40)}", f"s{rng.randint(0, 15)}") for _ in range(45)] + [("c99", "s99")]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    nodes = {n for e in edges for n in e}
    assert set(got) == nodes
    for n in nodes:
        members = [m for m in nodes if find(m) == find(n)]
        assert got[n] == min(members)


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = spark.range(1, 1500).selectExpr("id AS src", "id - 1 AS dst")
    hub = spark.range(2001, 2500).selectExpr("2000 AS src", "id AS dst")
    loop = spark.createDataFrame([(9000, 9000), (None, 5), (7, None)], "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(chain.union(hub).union(loop)).collect()}
    assert got == {n: 0 for n in range(1500)} | {n: 2000 for n in range(2000, 2500)} | {9000: 9000}


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_status_changes_follow_batch_order_not_arrival(spark):
    ts = dt.datetime(2024, 1, 1)
    rows = [("o1", 3, "A", ts), ("o1", 1, "A", ts), ("o1", 2, "B", ts), ("o1", 2, "B", ts), ("o2", 5, "X", ts), ("o2", 9, "X", ts)]
    log = spark.createDataFrame(rows, "order_id string, batch_id long, order_status string, extracted_at timestamp")
    ch = sorted(tuple(r) for r in status_changes(log).collect())
    assert ch == [("o1", 1, None, "A"), ("o1", 2, "A", "B"), ("o1", 3, "B", "A"), ("o2", 5, None, "X")]
    scd = sorted(tuple(r) for r in status_history_scd2(log).collect())
    assert scd == [("o1", "A", 1, 2, False), ("o1", "A", 3, None, True), ("o1", "B", 2, 3, False), ("o2", "X", 5, None, True)]
    cur = sorted(tuple(r)[:3] for r in current_state(log).collect())
    assert cur == [("o1", "A", 3), ("o2", "X", 9)]
    diff = sorted(tuple(r) for r in extract_diff(log).collect())
    assert diff == [(2, "o1", "changed", "A", "B"), (3, "o1", "changed", "B", "A"), (5, "o1", "vanished", "A", None), (5, "o2", "new", None, "X")]


def test_calendar_parts_use_the_given_zone_not_the_session(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1, 1, 0, tzinfo=dt.timezone.utc),), (None,)], "order_purchase_timestamp timestamp")
    utc = [tuple(r)[1:] for r in with_calendar_parts(df).collect()]
    sp = [tuple(r)[1:] for r in with_calendar_parts(df, tz="America/Sao_Paulo").collect()]
    assert utc == [(2021, 1, 1), (None, None, None)]
    assert sp == [(2020, 12, 31), (None, None, None)]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert [tuple(r)[1:] for r in with_calendar_parts(df).collect()] == utc
        assert df.select(local_date("order_purchase_timestamp")).first()[0] == dt.date(2021, 1, 1)
        assert df.select(F.hour(wall_clock("order_purchase_timestamp"))).first()[0] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_words_are_unicode_letter_and_digit_runs(spark):
    df = spark.createDataFrame([("Não  CHEGOU!!\r\nprodutо 10/10 😀 nao",), (None,)], "m string")
    got = [r[0] for r in df.select(words("m")).collect()]
    assert got[0] == ["não", "chegou", "produtо", "10", "10", "nao"] and got[1] is None


def test_standard_city_laws(spark):
    raw = ["São Paulo", "sao paulo", "  SAO   PAULO ", "São Paulo / SP", "Sao  Paulo / sp", "x@y.com", None]
    got = [r[0] for r in spark.createDataFrame([(c,) for c in raw], "c string").select(standard_city("c")).collect()]
    assert got == ["sao paulo"] * 5 + [None, None]


def test_co_purchase_counts_match_brute_force_with_large_baskets(spark):
    from itertools import combinations

    from emporia.plans.products import co_purchase_counts

    rng = random.Random(5)
    baskets = {f"o{i}": set(rng.sample(range(12), rng.randint(1, 4))) for i in range(60)}
    baskets.update({f"big{i}": set(rng.sample(range(12), 9)) | {20, 21} for i in range(3)})
    baskets["huge"] = set(range(30))
    rows = [(o, f"p{p:02d}") for o, ps in baskets.items() for p in ps]
    want = {}
    for ps in baskets.values():
        for a, b in combinations(sorted(f"p{p:02d}" for p in ps), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    want = {k: v for k, v in want.items() if v >= 2}
    df = spark.createDataFrame(rows, "order_id string, product_id string")
    for threshold in (5, 1000):
        got = {(r[0], r[1]): r[2] for r in co_purchase_counts(df, 2, large_basket=threshold).collect()}
        assert got == want


@pytest.mark.parametrize("rows_per_range", [1_000_000, 7])
def test_max_before_matches_prefix_maximum(spark, rows_per_range):
    from emporia.operators.ranking import max_before

    rng = random.Random(6)
    rows = [(i * 3 + rng.randint(0, 2), rng.choice([None, rng.randint(0, 100)])) for i in range(80)]
    df = spark.createDataFrame(rows, "seq long, v int")
    got = {r["seq"]: r["m"] for r in max_before(df, "seq", "v", "m", rows_per_range=rows_per_range).collect()}
    best = None
    for seq, v in sorted(rows):
        assert got[seq] == best
        if v is not None:
            best = v if best is None else max(best, v)
