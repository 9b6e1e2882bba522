"""The lake: CSV parsing laws, row identity, commit markers, appends and incremental loads."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DateType, FloatType, StringType, StructField, StructType, TimestampType

from emporia.operators.setops import new_records
from emporia.plans import ingest
from emporia.sources import lake
from emporia.sources.csv import csv_typed_scan, write_csv_extract
from emporia.specs import ORDER_STATUS_LOG, SOURCE_TABLES, TableSpec, resolve

KN = TableSpec("kn", StructType([StructField("k", StringType(), False), StructField("n", ByteType(), False)]))
DT = TableSpec("dt", StructType([StructField("d", DateType(), True), StructField("t", TimestampType(), True)]))
KV = TableSpec("kv", StructType([StructField("k", StringType()), StructField("v", FloatType())]))


def _csv(workdir: str, text: str, name: str = "x.csv", mode: str = "w") -> str:
    path = os.path.join(workdir, name)
    with open(path, mode, encoding="utf-8" if mode == "w" else None, newline="") as f:
        f.write(text)
    return path


def test_csv_scan_keeps_rows_and_nulls_bad_values(spark, workdir):
    # made-up records exercising overflow, junk, missing and extra fields
    path = _csv(workdir, "x,y\n007,1\n,2\nb,128\nc,abc\nd\ne,5,extra\n  sp  ,3\n\nf,4.0\n")
    got = [tuple(r) for r in csv_typed_scan(spark, path, KN).collect()]
    assert got == [("007", 1), (None, 2), ("b", None), ("c", None), ("d", None), ("e", 5), ("  sp  ", 3), ("f", None)]


def test_csv_scan_bom_and_crlf(spark, workdir):
    path = os.path.join(workdir, "bom.csv")
    with open(path, "wb") as f:
        f.write("﻿k,n\r\na,1\r\nb,2".encode("utf-8"))
    assert [tuple(r) for r in csv_typed_scan(spark, path, KN).collect()] == [("a", 1), ("b", 2)]


def test_csv_dates_and_timestamps(spark, workdir):
    path = _csv(workdir, "d,t\n2020-02-29,2020-03-01\nbad,bad\n")
    got = [tuple(r) for r in csv_typed_scan(spark, path, DT).collect()]
    assert str(got[0][0]) == "2020-02-29" and got[0][1].hour == 0
    assert got[1] == (None, None)


def test_csv_round_trip_of_quoted_multiline_text(spark, workdir):
    spec = SOURCE_TABLES["order_reviews"]
    # made-up review text with a quoted line break, doubled quotes, commas and padding
    rows = [("r1", "o1", 5, None, 'say "hi", ok\r\nsecond line', None, None), ("r2", "o2", None, " t ", "  padded  ", None, None)]
    df = spark.createDataFrame(rows, spec.nullable_schema)
    path = os.path.join(workdir, "reviews.csv")
    write_csv_extract(df, path)
    back = sorted(tuple(r) for r in csv_typed_scan(spark, path, spec).collect())
    assert back == sorted(rows)


def test_csv_round_trip_of_city_names_with_line_breaks_and_empty_strings(spark, workdir):
    # made-up customers
    rows = [("c1", "u1", "01234", "two\nlines", "AB"), ("c2", "u2", "", None, "AB")]
    spec = SOURCE_TABLES["customers"]
    path = os.path.join(workdir, "customers.csv")
    write_csv_extract(spark.createDataFrame(rows, spec.nullable_schema), path)
    assert sorted(tuple(r) for r in csv_typed_scan(spark, path, spec).collect()) == rows


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_large_csv_file_with_line_breaks_is_read_by_many_tasks(spark, workdir, monkeypatch, end):
    # made-up customers: line breaks, doubled and stray quotes, blank lines, and a field longer than a chunk of lines
    odd = ['"two\nlines, ""AB"""', '"a\r\nb"', 'st"ray', '"x"y"z', '""', "", " pad ", '"' + "long\n" * 40 + '"', "é"]
    lines = [f"c{i},u{i},{odd[i % len(odd)]},{odd[i // 3 % len(odd)]},AB" for i in range(60)]
    lines[5:5] = ["", "short", "c,u,z,c,s,extra"]
    path = _csv(workdir, end.join(["a,b,c,d,e", *lines]))
    spec = SOURCE_TABLES["customers"]
    whole = sorted(map(str, csv_typed_scan(spark, path, spec).collect()))
    monkeypatch.setattr("emporia.sources.csv.WHOLE_FILE_BYTES", 0)
    settings = {"spark.sql.files.maxPartitionBytes": "400", "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = csv_typed_scan(spark, path, spec)
        assert rows.rdd.getNumPartitions() > 1
        assert sorted(map(str, rows.collect())) == whole
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(whole) == 62


def test_new_records_row_identity(spark):
    incoming = spark.createDataFrame(
        [("a", None), ("a", None), ("b", 1.0), ("b", 1.0), ("n", float("nan")), ("z", -0.0), ("c", 2.0)], KV.schema
    )
    existing = spark.createDataFrame([("a", None), ("n", float("nan")), ("z", 0.0)], KV.schema)
    assert sorted(tuple(r) for r in new_records(incoming, existing).collect()) == [("b", 1.0), ("c", 2.0)]


def test_new_records_against_empty_lake_dedups_without_a_join(spark):
    incoming = spark.createDataFrame([("a", 1.0), ("a", 1.0)], KV.schema)
    out = new_records(incoming, lake.empty_frame(spark, KV.schema))
    assert out.count() == 1
    assert "Join" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_lake_states(spark, workdir):
    path = os.path.join(workdir, "t")
    assert lake.lake_state(spark, path) == "absent"
    os.makedirs(os.path.join(path, "_staging"))
    assert lake.lake_state(spark, path) == "empty"
    assert lake.lake_scan_or_empty(spark, path, KV.schema).count() == 0
    spark.createDataFrame([("a", 1.0)], KV.schema).write.parquet(os.path.join(workdir, "u"))
    assert lake.lake_state(spark, os.path.join(workdir, "u")) == "committed"
    os.remove(os.path.join(workdir, "u", "_SUCCESS"))
    with pytest.raises(lake.UncommittedLakeError):
        lake.lake_state(spark, os.path.join(workdir, "u"))


def test_append_if_nonempty_writes_nothing_for_empty_input(spark, workdir):
    path = os.path.join(workdir, "t")
    first = lake.append_if_nonempty(spark.createDataFrame([("a", 1.0), ("b", 2.0)], KV.schema), path)
    files = lake.data_files(spark, path)
    stamp = {f: os.path.getmtime(os.path.join(path, f)) for f in os.listdir(path)}
    second = lake.append_if_nonempty(lake.empty_frame(spark, KV.schema), path)
    assert (first.rows_added, second.rows_added, second.files_added) == (2, 0, 0)
    assert lake.data_files(spark, path) == files
    assert {f: os.path.getmtime(os.path.join(path, f)) for f in os.listdir(path)} == stamp
    assert sorted(os.listdir(workdir)) == ["t"]


def test_incremental_ingest_is_a_distinct_union_and_reruns_add_nothing(spark, workdir):
    path = os.path.join(workdir, "lake", "kv")
    b1 = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", None)], KV.schema)
    b2 = spark.createDataFrame([("a", 2.0), ("b", None), ("c", float("nan"))], KV.schema)
    assert ingest.incremental_ingest(b1, path, KV) == 2
    assert ingest.incremental_ingest(b2, path, KV) == 2
    files = lake.data_files(spark, path)
    assert ingest.incremental_ingest(b2, path, KV) == 0
    assert ingest.incremental_ingest(b1, path, KV) == 0
    assert lake.data_files(spark, path) == files
    rows = sorted((k, None if v is None or math.isnan(v) else v) for k, v in lake.lake_scan(spark, path, KV.schema).collect())
    assert rows == [("a", 1.0), ("a", 2.0), ("b", None), ("c", None)]


def test_ingest_fails_on_uncommitted_data(spark, workdir):
    path = os.path.join(workdir, "kv")
    spark.createDataFrame([("a", 1.0)], KV.schema).write.parquet(path)
    os.remove(os.path.join(path, "_SUCCESS"))
    with pytest.raises(lake.UncommittedLakeError):
        ingest.incremental_ingest(spark.createDataFrame([("b", 1.0)], KV.schema), path, KV)


def test_stopped_append_is_not_counted_and_rerun_completes(spark, workdir):
    path = os.path.join(workdir, "kv")
    rows = spark.createDataFrame([("a", 1.0), ("b", 2.0)], KV.schema)
    lake.stage(rows, path)  # a load stopped before its commit leaves only a staging folder
    assert lake.lake_state(spark, path) in ("absent", "empty")
    assert ingest.incremental_ingest(rows, path, KV) == 2
    assert ingest.incremental_ingest(rows, path, KV) == 0


def test_resolve_checks_every_name_first():
    assert [s.name for s in resolve(None)] == list(SOURCE_TABLES)
    assert [s.name for s in resolve([])] == list(SOURCE_TABLES)
    with pytest.raises(ValueError):
        resolve(["customers", "order_products"])


def test_multi_table_ingest_rejects_unknown_names_before_writing(spark, workdir):
    with pytest.raises(ValueError):
        ingest.multi_table_ingest(spark, workdir, os.path.join(workdir, "lake"), ["customers", "nope"])
    assert not os.path.exists(os.path.join(workdir, "lake"))


def test_sql_over_lake_registers_and_rejects(spark, workdir):
    root = os.path.join(workdir, "lake")
    spec = SOURCE_TABLES["sellers"]
    rows = spark.createDataFrame([("s1", "01234", "x", "AB"), ("s1", "01234", "x", "AB")], spec.nullable_schema)
    ingest.incremental_ingest(rows, f"{root}/sellers", spec)
    assert ingest.sql_over_lake(spark, root, ["sellers"], "SELECT * FROM sellers").count() == 1
    with pytest.raises(ValueError):
        ingest.sql_over_lake(spark, root, ["sellers", "nope"], "SELECT 1")
    with pytest.raises(FileNotFoundError):
        ingest.register_lake_views(spark, root, ["customers"])


def test_partitioned_ingest_reads_only_touched_partitions(spark, workdir):
    spec = SOURCE_TABLES["shop_orders"]
    path = os.path.join(workdir, "orders")
    import datetime as dt

    def mk(oid, ts):
        return (oid, "c", "delivered", ts, None, None, None, None)

    t1, t2 = dt.datetime(2023, 1, 5, 23, 30), dt.datetime(2023, 2, 1, 0, 30)
    b1 = spark.createDataFrame([mk("1", t1), mk("2", None)], spec.nullable_schema)
    b2 = spark.createDataFrame([mk("1", t1), mk("3", t2), mk("2", None)], spec.nullable_schema)
    assert ingest.partitioned_incremental_ingest(b1, path, spec) == 2
    assert ingest.partitioned_incremental_ingest(b2, path, spec) == 1
    assert ingest.partitioned_incremental_ingest(b2, path, spec) == 0
    parts = {part for file in lake.data_files(spark, path) for part in file.split("/")}
    assert "purchase_month=2023-01" in parts and "purchase_month=2023-02" in parts
    assert any("__HIVE_DEFAULT_PARTITION__" in p for p in parts)
    scan = lake.lake_scan(spark, path, spec.nullable_schema.add("purchase_month", "string")).where(F.col("purchase_month") == "2023-02")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2023-02" in plan


def test_compaction_keeps_rows_and_reduces_files(spark, workdir):
    path = os.path.join(workdir, "kv")
    for i in range(4):
        ingest.incremental_ingest(spark.createDataFrame([(str(i), float(i))], KV.schema), path, KV)
    before = sorted(tuple(r) for r in lake.lake_scan(spark, path, KV.schema).collect())
    n_before, n_after = ingest.compact_lake(spark, path, KV, target_files=1)
    assert n_before >= 4 and n_after == 1
    assert sorted(tuple(r) for r in lake.lake_scan(spark, path, KV.schema).collect()) == before
    assert lake.lake_state(spark, path) == "committed"
    assert ingest.incremental_ingest(spark.createDataFrame([("0", 0.0)], KV.schema), path, KV) == 0


def test_upsert_updates_inserts_keeps_and_is_idempotent(spark, workdir):
    schema = "id string, v string"
    target = spark.createDataFrame([("1", "a"), ("2", "b")], schema)
    updates = spark.createDataFrame([("2", "B"), ("3", "C")], schema)
    once = ingest.upsert_by_key(target, updates, ["id"])
    twice = ingest.upsert_by_key(once, updates, ["id"])
    assert sorted(tuple(r) for r in once.collect()) == [("1", "a"), ("2", "B"), ("3", "C")]
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_quarantine_splits_rows_and_counts_rules(spark, workdir):
    from emporia.plans.quality import quarantine

    spec = SOURCE_TABLES["order_reviews"]
    import datetime as dt

    day, ts = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    rows = [
        ("r1", "o1", 5, None, "ok", day, ts),
        ("r1", "o1", 5, None, "ok", day, ts),
        ("r2", None, 0, None, None, day, ts),
        (None, "o3", None, None, None, None, ts),
        ("r4", "o4", 7, None, None, day, None),
    ]
    df = spark.createDataFrame(rows, spec.nullable_schema)
    result = quarantine(df, spec, os.path.join(workdir, "lake"), os.path.join(workdir, "quarantine"))
    assert result.good_rows == 1
    bad = sorted((r["review_id"] or "", tuple(r["failed_rules"])) for r in result.bad_rows.collect())
    assert bad == [
        ("", ("review_id_null", "review_score_null", "review_creation_date_null")),
        ("r2", ("order_id_null", "review_score_range")),
        ("r4", ("review_answer_timestamp_null", "review_score_range")),
    ]
    counts = {r["rule"]: r["count"] for r in result.rule_counts.collect()}
    assert counts == {"review_id_null": 1, "review_score_null": 1, "review_creation_date_null": 1, "order_id_null": 1,
                      "review_score_range": 2, "review_answer_timestamp_null": 1}
    assert lake.lake_scan(spark, os.path.join(workdir, "lake"), spec.nullable_schema).count() == 1


def test_lake_scan_reads_missing_columns_as_null(spark, workdir):
    path = os.path.join(workdir, "kv")
    spark.createDataFrame([("a", 1.0)], KV.schema).write.parquet(path)
    spark.createDataFrame([("b",)], "k string").write.mode("append").parquet(path)
    rows = sorted(tuple(r) for r in lake.lake_scan(spark, path, KV.schema).collect())
    assert rows == [("a", 1.0), ("b", None)]


def _kv(spark, *keys):
    return spark.createDataFrame([(k, 1.0) for k in keys], KV.nullable_schema)


def _keys(spark, path):
    return sorted(r["k"] for r in lake.lake_scan_or_empty(spark, path, KV.nullable_schema).collect())


def _watch_renames(monkeypatch, see, stop_at=None):
    """Call ``see`` around each rename of a commit; make one of them fail, as if the job had died there."""
    rename, calls = lake._rename, []

    def watched(*args):
        calls.append(args)
        see()
        if len(calls) == stop_at:
            raise KeyboardInterrupt
        rename(*args)
        see()

    monkeypatch.setattr(lake, "_rename", watched)
    return calls


def test_readers_see_an_append_whole_or_not_at_all(spark, workdir, monkeypatch):
    path, seen = os.path.join(workdir, "kv"), []
    with monkeypatch.context() as m:
        _watch_renames(m, lambda: seen.append(_keys(spark, path)))
        lake.append_staged(_kv(spark, "a", "b").repartition(2), path)
        lake.append_staged(_kv(spark, "c", "d", "e").repartition(3), path)
    assert [x for i, x in enumerate(seen) if i == 0 or x != seen[i - 1]] == [[], ["a", "b"], ["a", "b", "c", "d", "e"]]


@pytest.mark.parametrize("first", [True, False])
def test_an_append_stopped_at_any_step_leaves_the_table_as_it_was(spark, workdir, monkeypatch, first):
    path = os.path.join(workdir, "kv")
    before = [] if first else ["a"]
    if not first:
        lake.append_staged(_kv(spark, "a"), path)
    for step in (1, 2) if first else (1,):
        with monkeypatch.context() as m:
            _watch_renames(m, lambda: None, step)
            with pytest.raises(KeyboardInterrupt):
                lake.append_staged(_kv(spark, "b", "c", "d").repartition(3), path)
        assert _keys(spark, path) == before
    ingest.incremental_ingest(_kv(spark, "b", "c", "d", "e"), path, KV)
    assert _keys(spark, path) == [*before, "b", "c", "d", "e"]


@pytest.mark.parametrize("stop", [1, 2, None])
def test_readers_see_old_or_new_files_during_compaction(spark, workdir, monkeypatch, stop):
    path, seen = os.path.join(workdir, "kv"), []
    for k in "abc":
        lake.append_staged(_kv(spark, k), path)
    old, files = lake.lake_scan(spark, path, KV.nullable_schema), len(lake.data_files(spark, path))
    with monkeypatch.context() as m:
        _watch_renames(m, lambda: seen.append((_keys(spark, path), len(lake.data_files(spark, path)))), stop)
        if stop:
            with pytest.raises(KeyboardInterrupt):
                ingest.compact_lake(spark, path, KV, target_files=1)
        else:
            ingest.compact_lake(spark, path, KV, target_files=1)
    assert all(keys == ["a", "b", "c"] for keys, _ in seen) and seen[-1][1] == (files if stop else 1)
    # a reader that began before the switch can finish
    assert old.count() == 3
    ingest.incremental_ingest(_kv(spark, "a", "d"), path, KV)
    assert _keys(spark, path) == ["a", "b", "c", "d"]


def test_a_table_written_by_spark_alone_is_read_and_extended(spark, workdir):
    path = os.path.join(workdir, "kv")
    _kv(spark, "a", "b").write.parquet(path)
    assert _keys(spark, path) == ["a", "b"]
    assert ingest.incremental_ingest(_kv(spark, "b", "c"), path, KV) == 1
    assert _keys(spark, path) == ["a", "b", "c"]


def test_a_replay_moves_no_lake_rows(spark):
    wide = [(f"{i}-" + "x" * 200, float(i)) for i in range(50)]
    rows = spark.createDataFrame(wide, KV.schema)
    # made-up rows whose values sit in different columns, or differ only in which is null
    pairs = spark.createDataFrame([("a", None), (None, "a"), (None, None), ("", None)], "k string, v string")
    assert new_records(rows, rows).count() == 0
    assert sorted(map(str, new_records(pairs, pairs.limit(1)).collect())) == sorted(map(str, pairs.collect()[1:]))
    plan = new_records(rows, rows.repartition(3))._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and plan.rindex("xxhash64") > plan.index("LeftAnti")


def test_compacted_partitioned_lake_keeps_all_rows_after_the_next_load(spark, workdir):
    path = os.path.join(workdir, "kv")
    load = lambda *keys: ingest.partitioned_incremental_ingest(_kv(spark, *keys), path, KV, "first", lambda: F.substring("k", 1, 1))
    load("a1", "b1")
    load("a2")
    ingest.compact_lake(spark, path, KV)
    assert load("a1", "b2", "c1") == 2
    assert _keys(spark, path) == ["a1", "a2", "b1", "b2", "c1"]


def test_upsert_that_changes_nothing_keeps_the_files(spark, workdir):
    path = os.path.join(workdir, "kv")
    ingest.write_upserted(spark, _kv(spark, "a", "b"), path)
    before = lake.data_files(spark, path)
    assert ingest.write_upserted(spark, _kv(spark, "b", "a"), path) == 2
    assert lake.data_files(spark, path) == before


def test_a_load_is_compared_only_with_the_batches_it_brings(spark, workdir, monkeypatch):
    path, compared, added = f"{workdir}/lake/order_status_log", [], []
    monkeypatch.setattr(ingest, "new_records", lambda rows, known: compared.append(known.count()) or new_records(rows, known))
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # made-up sightings, some without a batch
    for batch in (1, 2, None, 3, 2, None):
        rows = [(f"o{o}", batch, "created", at) for o in range(5)]
        incoming = spark.createDataFrame(rows, ORDER_STATUS_LOG.nullable_schema)
        added.append(ingest.incremental_ingest(incoming, path, ORDER_STATUS_LOG))
    assert added == [5, 5, 5, 5, 0, 0]
    assert compared == [0, 0, 0, 0, 5, 5]
