"""Queries without a fixed answer, checked by their stated guarantees on the small scale."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from emporia.plans import customers, fulfilment, models, products, reviews
from tests.frames import data_dir

SCALE = "sf0.01"


def test_sentiment_classifier_beats_majority(spark):
    df = reviews.review_sentiment_classifier(spark, data_dir(SCALE)).toPandas()
    acc = (df.label == df.prediction).mean()
    majority = max(df.label.mean(), 1 - df.label.mean())
    assert acc >= 0.80 and acc >= majority + 0.05
    assert ((df.probability > 0.5) == (df.prediction == 1)).all()
    assert df.review_id.str[-1].isin(["0", "1", "2"]).all()


def test_delivery_regressor_beats_training_mean(spark):
    root = data_dir(SCALE)
    df = models.delivery_days_regressor(spark, root).toPandas()
    d = models.delivered_orders(spark, root)
    train_mean = d.where(~reviews.key_in_test("order_id")).agg(F.avg("days")).first()[0]
    mae = (df.actual - df.predicted).abs().mean()
    assert mae <= 0.9 * (df.actual - train_mean).abs().mean()


def test_late_classifier_auc(spark):
    df = models.late_delivery_classifier(spark, data_dir(SCALE)).toPandas()
    pos, neg = df[df.label == 1].score, df[df.label == 0].score
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) >= 0.65


def test_kmeans_result_is_a_fixed_point(spark):
    root = data_dir(SCALE)
    seg = customers.customer_segments_kmeans(spark, root)
    v = customers.rfm_values(spark, root)
    feats = v.select("customer_unique_id", *[F.log1p(F.col(c).cast("double")).alias(n) for c, n in (("recency_days", "r"), ("frequency", "f"), ("monetary", "m"))])
    stats = feats.agg(*[F.avg(c).alias(f"{c}mu") for c in "rfm"], *[F.stddev_pop(c).alias(f"{c}sd") for c in "rfm"]).first()
    z = feats.select("customer_unique_id", *[((F.col(c) - stats[f"{c}mu"]) / stats[f"{c}sd"]).alias(c) for c in "rfm"])
    pdf = z.join(seg, "customer_unique_id").toPandas()
    assert sorted(pdf.segment.unique()) == list(range(5))
    centres = pdf.groupby("segment")[["r", "f", "m"]].mean()
    d = {s: ((pdf[["r", "f", "m"]] - centres.loc[s]) ** 2).sum(axis=1) for s in centres.index}
    own = [d[s][i] for i, s in enumerate(pdf.segment)]
    best = [min(d[s][i] for s in centres.index) for i in range(len(pdf))]
    assert all(o <= b + 1e-9 for o, b in zip(own, best))


def test_approx_distinct_buyers_within_bounds(spark):
    root = data_dir(SCALE)
    got = {(r[0], r[1]): r[2] for r in customers.approx_distinct_customers_by_state_month(spark, root).collect()}
    con = duckdb.connect()
    exact = con.execute(f"""
      SELECT c.customer_state, strftime(o.order_purchase_timestamp AT TIME ZONE 'UTC', '%Y-%m'), count(DISTINCT c.customer_unique_id)
      FROM (SELECT DISTINCT * FROM read_parquet('{root}/shop_orders.parquet') WHERE order_purchase_timestamp IS NOT NULL) o
      JOIN (SELECT DISTINCT * FROM read_parquet('{root}/customers.parquet')) c ON o.customer_id = c.customer_id GROUP BY 1, 2""").fetchall()
    assert len(exact) == len(got)
    for s, m, n in exact:
        est = got[(s, m)]
        assert abs(est - n) <= (3 if n < 20 else 0.15 * n)


def test_approx_delivery_percentiles_are_group_values_near_rank(spark):
    root = data_dir(SCALE)
    got = {r["customer_state"]: r for r in fulfilment.approx_delivery_days_percentiles(spark, root).collect()}
    days = fulfilment.deliveries(spark, root).select("customer_state", "days").toPandas()
    for state, grp in days.groupby("customer_state", dropna=False):
        vals = sorted(grp.days)
        n = len(vals)
        row = got[None if isinstance(state, float) and math.isnan(state) else state]
        assert row["deliveries"] == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - row[name]) < 1e-9]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters_meet_the_error_bounds(spark):
    root = data_dir(SCALE)
    got = {r[0]: r[1] for r in products.approx_top_products(spark, root).collect()}
    lines = spark.read.parquet(f"{root}/order_items.parquet").dropDuplicates()
    counts = Counter({r[0]: r[1] for r in lines.groupBy("product_id").count().collect()})
    total = sum(counts.values())
    for p, c in counts.items():
        if c >= 0.005 * total:
            assert p in got
        if c < 0.004 * total:
            assert p not in got
    assert all(abs(got[p] - counts[p]) <= 0.001 * total for p in got)


def test_stratified_sample_is_reproducible_and_near_rate(spark):
    root = data_dir("sf0.1")
    a = reviews.stratified_review_sample(spark, root, seed=7)
    b = reviews.stratified_review_sample(spark, root, seed=7)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    pop = spark.read.parquet(f"{root}/order_reviews.parquet").dropDuplicates().where(F.col("review_score").between(1, 5))
    sizes = {r[0]: r[1] for r in pop.groupBy("review_score").count().collect()}
    got = {r[0]: r[1] for r in a.groupBy("review_score").count().collect()}
    for s, n in sizes.items():
        assert abs(got.get(s, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * 0.99 * n) + 1


def test_frequent_itemsets_match_brute_force(spark):
    root = data_dir(SCALE)
    got = {tuple(r["items"]): r["freq"] for r in products.frequent_category_itemsets(spark, root).collect()}
    from emporia.plans import links

    cats = links.with_category(links.lines(spark, root).select("order_id", "product_id"), spark, root)
    baskets = [frozenset(r[1]) for r in cats.groupBy("order_id").agg(F.collect_set("category_english")).collect()]
    threshold = max(2, math.ceil(0.0005 * len(baskets)))
    singles = Counter(c for b in baskets for c in b)
    pairs = Counter(tuple(sorted((a, c))) for b in baskets for a in b for c in b if a < c)
    want = {(c,): n for c, n in singles.items() if n >= threshold}
    want.update({p: n for p, n in pairs.items() if n >= threshold})
    assert {k: v for k, v in got.items() if len(k) <= 2} == want
    assert all(v >= threshold for v in got.values())


def test_recommendations_are_new_distinct_and_at_most_k(spark):
    root = data_dir("sf0.01")
    recs = products.product_recommendations(spark, root, k=10)
    per = recs.groupBy("customer_unique_id").agg(F.count("*").alias("n"), F.countDistinct("product_id").alias("d")).collect()
    assert per and all(r["n"] == r["d"] <= 10 for r in per)
    owned = products.purchase_strengths(spark, root).select("customer_unique_id", "product_id")
    assert recs.join(owned, ["customer_unique_id", "product_id"]).isEmpty()


def test_recommendations_hit_held_out_next_purchases(spark):
    from pyspark.sql import Window

    from emporia.plans import links

    root = data_dir("sf0.1")
    p = links.purchases(spark, root)
    basket = links.lines(spark, root).select("order_id", "product_id").dropDuplicates()
    orders = p.select("customer_unique_id", "order_id", "order_purchase_timestamp").dropDuplicates()
    w = Window.partitionBy("customer_unique_id").orderBy(F.col("order_purchase_timestamp").desc(), F.col("order_id").desc())
    ranked = orders.withColumn("r", F.row_number().over(w)).withColumn("n", F.count("*").over(Window.partitionBy("customer_unique_id")))
    last = ranked.where("r = 1 AND n >= 2").select("customer_unique_id", "order_id")
    bought = p.join(basket, "order_id")
    test = bought.join(last, ["customer_unique_id", "order_id"]).select("customer_unique_id", "product_id").distinct()
    train = (
        bought.join(last, ["customer_unique_id", "order_id"], "left_anti")
        .groupBy("customer_unique_id", "product_id")
        .agg(F.countDistinct("order_id").cast("float").alias("strength"))
    )
    recs = products.popular_unowned_recommendations(train, 10)
    users = test.select("customer_unique_id").distinct().count()
    hits = test.join(recs, ["customer_unique_id", "product_id"]).select("customer_unique_id").distinct().count()
    assert hits / users >= 0.15


def test_components_match_union_find_on_purchases(spark):
    import pyarrow.parquet as pq

    root = data_dir("sf0.01")
    items = pq.read_table(f"{root}/order_items.parquet", columns=["order_id", "seller_id"]).to_pylist()
    orders = pq.read_table(f"{root}/shop_orders.parquet", columns=["order_id", "customer_id"]).to_pylist()
    people = pq.read_table(f"{root}/customers.parquet", columns=["customer_id", "customer_unique_id"]).to_pylist()
    by_order, by_customer = {}, {}
    for r in orders:
        by_order.setdefault(r["order_id"], set()).add(r["customer_id"])
    for r in people:
        by_customer.setdefault(r["customer_id"], set()).add(r["customer_unique_id"])
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in items:
        for c in by_order.get(r["order_id"], ()):
            for u in by_customer.get(c, ()):
                a, b = find("c:" + u), find("s:" + r["seller_id"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
    got = {r["node"]: r["component"] for r in customers.customer_seller_components(spark, root).collect()}
    assert set(got) == set(parent)
    smallest = {}
    for n in parent:
        root_n = find(n)
        smallest[root_n] = min(smallest.get(root_n, n), n)
    assert all(got[n] == smallest[find(n)] for n in parent)
