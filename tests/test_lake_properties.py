"""Property: after any sequence of loads the lake is the distinct union of the loaded batches,
whatever their order, and replaying any batch changes no file."""

from __future__ import annotations

import math
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import FloatType, StringType, StructField, StructType

from emporia.plans import ingest
from emporia.sources import lake
from emporia.specs import TableSpec

KV = TableSpec("kv", StructType([StructField("k", StringType()), StructField("v", FloatType())]))

ROW = st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([None, 0.0, -0.0, 1.5, float("nan")]))
BATCHES = st.lists(st.lists(ROW, min_size=0, max_size=6), min_size=1, max_size=3)


def _key(row):
    k, v = row
    if v is None:
        return (k, "null")
    if math.isnan(v):
        return (k, "nan")
    return (k, v + 0.0)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches=BATCHES, order_seed=st.randoms(use_true_random=False))
def test_lake_is_distinct_union_in_any_order(spark, batches, order_seed):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "kv")
    order = list(range(len(batches)))
    order_seed.shuffle(order)
    for i in order:
        ingest.incremental_ingest(spark.createDataFrame(batches[i], KV.schema), path, KV)
    want = {_key(r) for b in batches for r in b}
    got_rows = lake.lake_scan_or_empty(spark, path, KV.schema).collect()
    got = [_key(tuple(r)) for r in got_rows]
    assert len(got) == len(set(got)) and set(got) == want
    files = lake.data_files(spark, path)
    for b in batches:
        assert ingest.incremental_ingest(spark.createDataFrame(b, KV.schema), path, KV) == 0
    assert lake.data_files(spark, path) == files
