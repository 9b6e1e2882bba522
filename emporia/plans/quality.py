"""Data-quality reports over the extracts: declared-schema violations, quarantine of bad rows,
references that point at nothing, and keys with several row versions.

None of them drops or alters an input row; each scans its inputs once where it can.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.lineage import materialize
from emporia.operators.setops import new_records
from emporia.sources import lake
from emporia.sources.snapshot import read_extract
from emporia.specs import SOURCE_TABLES, TableSpec


def contract_rules(spec: TableSpec) -> list[tuple[str, str, F.Column]]:
    """(column, rule, violation predicate) for one table: not_null per declared non-null column,
    range_<lo>_<hi> per declared value range."""
    rules = [(c, "not_null", F.col(c).isNull()) for c in spec.not_null_columns]
    for c, (lo, hi) in spec.value_ranges.items():
        rules.append((c, f"range_{lo}_{hi}", F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi))))
    return rules


def schema_contract_report(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, column_name, rule, violations) for every rule of ``spec``, zeros included.

    All rules are counted in one aggregate over one scan, then unpivoted into rows.
    """
    rules = contract_rules(spec)
    aggs = [F.count_if(pred).alias(f"r{i}") for i, (_, _, pred) in enumerate(rules)]
    wide = df.agg(*aggs)
    stacked = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"r{i}").cast("bigint").alias("violations"))
                    for i, (c, r, _) in enumerate(rules)
                ]
            )
        ).alias("v")
    )
    return stacked.select(F.lit(spec.name).alias("table_name"), "v.column_name", "v.rule", "v.violations")


def schema_contract_report_query(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations for all nine source tables, every row counted (repeats included)."""
    parts = [schema_contract_report(read_extract(spark, root, s), s) for s in SOURCE_TABLES.values()]
    return reduce(DataFrame.unionByName, parts)


@dataclass
class QuarantineResult:
    good_rows: int
    bad_rows: DataFrame
    rule_counts: DataFrame


def failed_rules(spec: TableSpec) -> F.Column:
    """Array of the rule names a row breaks, in rule order: <column>_null, then <column>_range."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"{c}_null")) for c in spec.not_null_columns]
    for c, (lo, hi) in spec.value_ranges.items():
        checks.append(F.when(F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi)), F.lit(f"{c}_range")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def quarantine(df: DataFrame, spec: TableSpec, lake_path: str, quarantine_path: str) -> QuarantineResult:
    """Split an extract by its declared rules: passing rows are loaded into the lake (only rows it
    lacks), failing rows it lacks are appended with their ``failed_rules`` to the quarantine folder.

    Each row is classified once; the tagged rows are checkpointed so the two writes do not
    re-read the extract.
    """
    from emporia.plans.ingest import incremental_ingest

    tagged = df.select(*spec.columns).withColumn("failed_rules", failed_rules(spec)).transform(materialize)
    good = tagged.where(F.size("failed_rules") == 0).drop("failed_rules")
    bad = tagged.where(F.size("failed_rules") > 0)
    added = incremental_ingest(good, lake_path, spec)
    # rows that repeat within the extract are all kept; rows set aside by an earlier run are not stored again
    unseen = new_records(bad, spark_read_or_empty(bad, quarantine_path)).alias("unseen")
    same = [F.col(f"bad.{c}").eqNullSafe(F.col(f"unseen.{c}")) for c in bad.columns]
    lake.append_staged(bad.alias("bad").join(unseen, same, "left_semi"), quarantine_path)
    counts = bad.select(F.explode("failed_rules").alias("rule")).groupBy("rule").count()
    stored = spark_read_or_empty(bad, quarantine_path)
    return QuarantineResult(added, stored, counts)


def spark_read_or_empty(like: DataFrame, path: str) -> DataFrame:
    spark = like.sparkSession
    return lake.lake_scan_or_empty(spark, path, like.schema)


# Relations between extracts, written child.column>parent.column.
RELATIONS = (
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("products", "product_category_name", "product_category_name_translation", "product_category_name"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
)


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """(orphan_rows, orphan_values): child rows whose non-null value matches no parent value.

    Child values are pre-counted per value, so a hot value costs one row in the anti join.
    """
    values = child.where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(parent_col).alias("v")).where(F.col("v").isNotNull()).distinct()
    missing = values.join(keys, "v", "left_anti")
    return missing.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_values")
    )


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per relation with its orphan rows and distinct orphan values."""
    parts = []
    for child, ccol, parent, pcol in RELATIONS:
        rel = f"{child}.{ccol}>{parent}.{pcol}"
        o = orphans(read_extract(spark, root, child), ccol, read_extract(spark, root, parent), pcol)
        parts.append(o.select(F.lit(rel).alias("relation"), "orphan_rows", "orphan_values"))
    return reduce(DataFrame.unionByName, parts)


# Keyed extracts and their keys, in report order.
KEYED_TABLES = (
    "customers",
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "product_category_name_translation",
)


def duplicate_keys(rows: DataFrame, table: str, key: list[str]) -> DataFrame:
    """(table_name, key_value, versions) for keys with two or more distinct row versions."""
    key_value = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])
    return (
        rows.dropDuplicates()
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
        .select(F.lit(table).alias("table_name"), key_value.alias("key_value"), "versions")
    )


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the keyed extracts that occur in two or more distinct row versions."""
    parts = [duplicate_keys(read_extract(spark, root, t), t, list(SOURCE_TABLES[t].key)) for t in KEYED_TABLES]
    return reduce(DataFrame.unionByName, parts)


# --- reference SQL (DuckDB, over views named after the tables) -----------------------------


def _schema_contract_sql() -> str:
    parts = []
    for spec in SOURCE_TABLES.values():
        for c in spec.not_null_columns:
            parts.append(f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {spec.name}")
        for c, (lo, hi) in spec.value_ranges.items():
            parts.append(
                f"SELECT '{spec.name}', '{c}', 'range_{lo}_{hi}', count(*) FILTER (WHERE {c} IS NOT NULL AND ({c} < {lo} OR {c} > {hi})) FROM {spec.name}"
            )
    return "\nUNION ALL\n".join(parts)


SCHEMA_CONTRACT_REPORT_SQL = _schema_contract_sql()


def _referential_integrity_sql() -> str:
    parts = []
    for child, ccol, parent, pcol in RELATIONS:
        parts.append(
            f"SELECT '{child}.{ccol}>{parent}.{pcol}' AS relation, count(*) AS orphan_rows, count(DISTINCT c.{ccol}) AS orphan_values "
            f"FROM {child} c WHERE c.{ccol} IS NOT NULL AND c.{ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)"
        )
    return "\nUNION ALL\n".join(parts)


REFERENTIAL_INTEGRITY_REPORT_SQL = _referential_integrity_sql()


def _duplicate_key_sql() -> str:
    parts = []
    for t in KEYED_TABLES:
        key = SOURCE_TABLES[t].key
        kv = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in key)
        parts.append(
            f"SELECT '{t}' AS table_name, {kv} AS key_value, count(*) AS versions "
            f"FROM (SELECT DISTINCT * FROM {t}) GROUP BY {', '.join(key)} HAVING count(*) > 1"
        )
    return "\nUNION ALL\n".join(parts)


DUPLICATE_KEY_REPORT_SQL = _duplicate_key_sql()
