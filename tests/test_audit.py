"""Audits count surplus, missing and retired rows; repairs leave sound tables alone."""

from __future__ import annotations

import os

from emporia.plans import audit
from emporia.sources import lake
from emporia.specs import SOURCE_TABLES


def test_repairs_what_the_audit_finds_and_nothing_else(spark, workdir):
    spec = SOURCE_TABLES["geolocation"]
    frame = lambda rows: spark.createDataFrame(rows, spec.nullable_schema)
    a, b, c, d = ("1", 0.0, float("nan"), None, "AB"), ("2", 1.0, 2.0, "x", "AB"), ("3", 1.0, 2.0, None, None), ("4", None, None, None, None)
    same_as_a = ("1", -0.0, float("nan"), None, "AB")
    path = os.path.join(workdir, "geolocation")
    run = lambda *rows: tuple(audit.audit_and_repair(spark, workdir, {"geolocation": frame(list(rows))}).first())[1:]
    assert run(a, same_as_a, b) == (0, 0, 2, 0, 2)
    files = lake.data_files(spark, path)
    assert run(same_as_a, b) == (2, 0, 0, 0, 2) and lake.data_files(spark, path) == files
    # only missing rows: the old files stay
    assert run(a, b, c) == (2, 0, 1, 0, 3) and set(files) < set(lake.data_files(spark, path))
    lake.append_staged(frame([same_as_a, b, b]), path)
    assert run(a, c, d) == (6, 3, 1, 1, 4)
    assert run(a, c, d) == (4, 0, 0, 1, 4)


def test_a_new_version_reads_the_table_once_and_the_extract_only_for_missing_rows(spark, workdir, monkeypatch):
    spec = SOURCE_TABLES["sellers"]
    frame = lambda *rows: spark.createDataFrame(rows, spec.nullable_schema)
    a, b, c, d = ("1", "x", None, "AB"), ("2", None, None, None), ("3", "y", "", "AB"), ("4", None, "z", "AB")
    path, extract, plans = os.path.join(workdir, "sellers"), os.path.join(workdir, "extract"), []
    frame(a, a, c, d, d).write.parquet(extract)
    stage = lake.stage
    monkeypatch.setattr(lake, "stage", lambda df, *rest: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or stage(df, *rest))
    run = lambda: tuple(audit.audit_and_repair(spark, workdir, {"sellers": spark.read.schema(spec.nullable_schema).parquet(extract)}).first())[1:]
    held = lambda: sorted(map(tuple, lake.lake_scan(spark, path, spec.nullable_schema).collect()))
    lake.append_staged(frame(a, a, b, b, b), path)
    assert run() == (5, 3, 2, 1, 4) and held() == [a, b, c, d]
    lake.append_staged(frame(b, c), path)
    assert run() == (6, 2, 0, 1, 4) and held() == [a, b, c, d]
    # the plans of the two loads stand between those of the repairs
    assert [plans[i].count("Relation [") for i in (1, 3)] == [2, 1]
