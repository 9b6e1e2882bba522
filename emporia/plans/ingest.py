"""Loading extracts into the Parquet lake.

The lake of a table is the distinct union of every extract loaded so far: each load appends the
typed rows the lake does not hold yet (compared on all columns), so a rerun of the same extract
adds nothing and a changed row lands beside its old version.  Tables load one at a time and commit
separately; a stopped load is resumed by running it again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporia.functions.calendar import year_month
from emporia.operators.setops import new_records
from emporia.sources import lake
from emporia.sources.csv import csv_typed_scan
from emporia.specs import SOURCE_TABLES, TableSpec, resolve


def incremental_ingest(incoming: DataFrame, lake_path: str, spec: TableSpec) -> int:
    """Append the rows of ``incoming`` that the lake at ``lake_path`` lacks; returns rows added.

    The lake is read only if committed; a folder without data counts as empty and data without a
    commit marker raises ``UncommittedLakeError``.  The difference is evaluated once, written to a
    staging folder and committed only if it holds rows, so nothing is written when nothing is new.

    Equal rows have the same batch.  So a table with a batch column is only compared within the range
    of batches that is arriving, and a load costs the same however many the lake holds.
    """
    spark = incoming.sparkSession
    existing = lake.lake_scan_or_empty(spark, lake_path, spec.nullable_schema)
    if spec.batch_column:
        existing = existing.where(_in_range_of(incoming, spec.batch_column))
    delta = new_records(incoming.select(*spec.columns), existing)
    return lake.append_staged(delta, lake_path).rows_added


def _in_range_of(incoming: DataFrame, column: str) -> Column:
    """A condition that every row equal to an incoming one meets, by the values of ``column``."""
    c = F.col(column)
    low, high, nulls = incoming.agg(F.min(c), F.max(c), F.count_if(c.isNull())).first()
    inside = F.lit(False) if low is None else c.between(low, high)
    return inside | c.isNull() if nulls else inside


def ingest_csv(spark: SparkSession, csv_path: str, lake_path: str, spec: TableSpec) -> int:
    """Read one CSV extract with the table's fixed schema and load it incrementally."""
    return incremental_ingest(csv_typed_scan(spark, csv_path, spec), lake_path, spec)


def multi_table_ingest(
    spark: SparkSession,
    csv_paths: Mapping[str, str] | str,
    lake_root: str,
    tables: list[str] | None = None,
) -> DataFrame:
    """Load the chosen source tables (all nine by default, in declaration order), one at a time.

    ``csv_paths`` maps table names to extract paths, or is a folder holding ``<table>.csv``.
    Every name is checked before anything is written.  Returns ``(table_name, rows_added)``.
    """
    specs = resolve(tables)
    paths = (
        {s.name: f"{csv_paths.rstrip('/')}/{s.name}.csv" for s in specs}
        if isinstance(csv_paths, str)
        else {s.name: csv_paths[s.name] for s in specs}
    )
    results = []
    for spec in specs:
        added = ingest_csv(spark, paths[spec.name], f"{lake_root.rstrip('/')}/{spec.name}", spec)
        results.append((spec.name, added))
    return spark.createDataFrame(results, "table_name string, rows_added bigint")


def lake_row_counts(spark: SparkSession, lake_root: str, tables: list[str] | None = None) -> DataFrame:
    """``(table_name, lake_rows)`` for the chosen lake tables; uncommitted tables count 0 rows."""
    rows = []
    for spec in resolve(tables):
        path = f"{lake_root.rstrip('/')}/{spec.name}"
        rows.append((spec.name, lake.lake_scan_or_empty(spark, path, spec.nullable_schema).count()))
    return spark.createDataFrame(rows, "table_name string, lake_rows bigint")


def register_lake_views(spark: SparkSession, lake_root: str, tables: list[str]) -> None:
    """Expose each chosen lake table to SQL under its own name for this session.

    Unknown names fail before any view is made; a table never loaded fails when registered.
    """
    specs = resolve(tables, SOURCE_TABLES) if tables else []
    if not tables:
        raise ValueError("choose at least one lake table")
    for spec in specs:
        path = f"{lake_root.rstrip('/')}/{spec.name}"
        if lake.lake_state(spark, path) != "committed":
            raise FileNotFoundError(f"lake table {spec.name} has not been loaded at {path}")
        lake.lake_scan(spark, path, spec.nullable_schema).createOrReplaceTempView(spec.name)


def sql_over_lake(spark: SparkSession, lake_root: str, tables: list[str], query: str) -> DataFrame:
    """Register the chosen lake tables as views and run ``query`` over them."""
    register_lake_views(spark, lake_root, tables)
    return spark.sql(query)


# --- partitioned lakes -------------------------------------------------------------------------

PURCHASE_MONTH = "purchase_month"


def purchase_month(ts: str = "order_purchase_timestamp") -> Column:
    """UTC purchase month as 'yyyy-MM', null when the timestamp is null."""
    return year_month(ts, "UTC")


def partitioned_incremental_ingest(
    incoming: DataFrame,
    lake_path: str,
    spec: TableSpec,
    partition_col: str = PURCHASE_MONTH,
    derive: Callable[[], Column] = purchase_month,
) -> int:
    """Incremental load into a lake partitioned by a value derived from each row.

    Equal rows derive the same partition value, so comparing the extract only with the partitions
    it touches is exact.  Those partitions (a small list: one value per month) are collected and
    pushed into the lake scan as a partition filter; a null value has its own partition.
    """
    spark = incoming.sparkSession
    rows = incoming.select(*spec.columns).withColumn(partition_col, derive())
    schema = rows.schema
    if lake.lake_state(spark, lake_path) == "committed":
        touched = [r[0] for r in rows.select(partition_col).distinct().collect()]
        values = [v for v in touched if v is not None]
        cond = F.col(partition_col).isin(values) if values else F.lit(False)
        if len(values) < len(touched):
            cond = cond | F.col(partition_col).isNull()
        existing = lake.lake_scan(spark, lake_path, schema).where(cond)
    else:
        existing = lake.empty_frame(spark, schema)
    # few files per partition; adaptive execution splits large partitions
    delta = new_records(rows, existing).hint("rebalance", F.col(partition_col))
    return lake.append_staged(delta, lake_path, partition_by=[partition_col]).rows_added


# --- maintenance --------------------------------------------------------------------------------


def compact_lake(
    spark: SparkSession,
    lake_path: str,
    spec: TableSpec,
    target_files: int | None = None,
    target_file_bytes: int = 256 * 1024 * 1024,
) -> tuple[int, int]:
    """Rewrite a committed lake folder into fewer files with exactly the same rows.

    The number of files is ``target_files``, or else the folder's size on disk divided by
    ``target_file_bytes`` (at least one).

    A partitioned lake keeps its partition folders.  The new files are complete before they replace
    the old ones (see ``lake.replace``).  Returns (files before, files after).
    """
    if lake.lake_state(spark, lake_path) != "committed":
        raise ValueError(f"{lake_path} is not a committed lake table")
    before = len(lake.data_files(spark, lake_path))
    lfs = lake.LakeFs(spark, lake.current(spark, lake_path))
    if target_files is None:
        size = lfs.fs.getContentSummary(lfs.root).getLength()
        target_files = max(1, -(-size // target_file_bytes))
    folders, schema = lake.partition_columns(spark, lake_path), StructType(spec.nullable_schema.fields)
    for folder in folders:
        schema = schema.add(folder, "string")
    rows = lake.lake_scan(spark, lake_path, schema)
    lake.replace(spark, lake.stage(rows.repartition(target_files, *folders), lake_path, folders), lake_path)
    return before, len(lake.data_files(spark, lake_path))


def upsert_by_key(target: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Merge ``updates`` into ``target`` on ``key``: matches take the update row, new keys are
    inserted, unmatched target rows stay.  ``updates`` must hold one row per key.

    This is a full outer join on the key, so both sides shuffle once by key; applying the same
    updates again gives the same table.
    """
    cols = target.columns
    t = target.alias("_t")
    u = updates.select(*cols).withColumn("_hit", F.lit(True)).alias("_u")
    joined = t.join(u, key, "full_outer")
    return joined.select(
        *[F.col(k) for k in key],
        *[
            F.when(F.col("_u._hit"), F.col(f"_u.`{c}`")).otherwise(F.col(f"_t.`{c}`")).alias(c)
            for c in cols
            if c not in key
        ],
    ).select(*cols)


def write_upserted(spark: SparkSession, merged: DataFrame, table_path: str) -> int:
    """Commit a merged table in place of the one at ``table_path``; returns its rows.

    A merge that changes no row leaves the table's files as they are.
    """
    staging = lake.stage(merged, table_path)
    rows = lake.staged_rows(spark, staging)
    new, old = (lake.lake_scan_or_empty(spark, path, merged.schema) for path in (staging, table_path))
    if lake.has_data(spark, table_path) and rows == old.count() and new.exceptAll(old).isEmpty():
        lake.discard(spark, staging)
    else:
        lake.replace(spark, staging, table_path)
    return rows
