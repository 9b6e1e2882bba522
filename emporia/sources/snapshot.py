"""Extract snapshots: a folder holding one Parquet dataset per table, named ``<table>.parquet``.

Queries read their inputs from such a folder.  ``lake_rows`` gives what a lake built from the
snapshot holds: its distinct rows, with null equal to null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.specs import ALL_TABLES, TableSpec


def extract_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_extract(spark: SparkSession, root: str, table: str | TableSpec) -> DataFrame:
    """Every row of one table's extract, repeated rows kept, with the declared column types."""
    spec = table if isinstance(table, TableSpec) else ALL_TABLES[table]
    return spark.read.schema(spec.nullable_schema).parquet(extract_path(root, spec.name))


def lake_rows(spark: SparkSession, root: str, table: str | TableSpec) -> DataFrame:
    """The distinct rows of one table's extract (repeated rows collapse, null equals null)."""
    return read_extract(spark, root, table).dropDuplicates()
