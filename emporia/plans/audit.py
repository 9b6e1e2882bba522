"""Auditing lake tables against their source extracts by how often each row occurs, and repairing them.

A sound table holds every extract row exactly once, and may hold rows that the source has dropped
since.  The audit moves 16 bytes a row: both sides are reduced to row digests and counted together.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.setops import new_records, row_digest
from emporia.sources import lake
from emporia.specs import SOURCE_TABLES

AUDIT = "lake_rows long, surplus_rows long, missing_rows long, retired_rows long"


def audit(held: DataFrame, extract: DataFrame) -> DataFrame:
    """One row (lake_rows, surplus_rows, missing_rows, retired_rows) comparing a table with its extract.

    Surplus rows are copies beyond the first, missing ones are distinct extract rows that the table
    lacks, and retired ones are distinct rows that only the table has.  Null equals null, NaN equals
    NaN and -0.0 equals 0.0.
    """
    side = lambda df, in_lake: df.select(row_digest(held.columns).alias("digest"), F.lit(in_lake).alias("held"))
    rows = side(held, 1).union(side(extract.select(*held.columns), 0)).groupBy("digest").agg(F.sum("held").alias("copies"), F.min("held").alias("only_held"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return rows.agg(
        total(F.col("copies")).alias("lake_rows"),
        total(F.greatest(F.col("copies") - 1, F.lit(0))).alias("surplus_rows"),
        F.count_if(F.col("copies") == 0).alias("missing_rows"),
        F.count_if(F.col("only_held") == 1).alias("retired_rows"),
    )


def audit_and_repair(spark: SparkSession, lake_root: str, extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Audit the lake table of each extract and repair it; one row per table with what was found and its rows now.

    Missing rows are added.  Surplus copies need a new version of the table, which starts empty, takes
    the distinct rows of the table and its extract, and replaces the old one in one step.  So retired
    rows stay, and an extract without missing rows need not be read again.  Sound tables are not written.
    """
    found = []
    for table, extract in extracts.items():
        spec, path = SOURCE_TABLES[table], f"{lake_root.rstrip('/')}/{table}"
        held, rows = lake.lake_scan_or_empty(spark, path, spec.nullable_schema), extract.select(*spec.columns)
        counts = audit(held, rows).first()
        if counts.surplus_rows:
            whole = held.union(rows) if counts.missing_rows else held
            fresh = new_records(whole, lake.empty_frame(spark, spec.nullable_schema))
            lake.replace(spark, lake.stage(fresh, path), path)
        elif counts.missing_rows:
            lake.append_staged(new_records(rows, held), path)
        found.append((table, *counts, lake.lake_scan_or_empty(spark, path, spec.nullable_schema).count()))
    return spark.createDataFrame(found, f"table_name string, {AUDIT}, repaired_rows long")
