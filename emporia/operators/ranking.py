"""Top-k per group, ranks and running maxima without funnelling many rows through one window task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.lineage import materialize

# Sub-groups a group is split into before the first ranking pass.
SPREAD = 64


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
    spread_col: str | None = None,
    spread: int = SPREAD,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order), ranked 1..k without gaps.

    Rows are first ranked within ``spread`` hash sub-groups of each group and cut to ``k`` there,
    so no window sees more than a sub-group's rows plus ``k * spread`` survivors per group.  The
    hash is taken on ``spread_col`` (default: the first column not in the group).
    """
    spread_on = spread_col or next(c for c in df.columns if c not in group_cols)
    sub = F.pmod(F.xxhash64(F.col(spread_on)), F.lit(spread))
    survivors = df.withColumn("_sub", sub).withColumn("_r1", F.row_number().over(
        Window.partitionBy(*[F.col(c) for c in group_cols], F.col("_sub")).orderBy(*order)
    )).where(F.col("_r1") <= k).drop("_sub", "_r1")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(w2).cast("int")).where(F.col(rank_col) <= k)


def in_ranges(df: DataFrame, order_col: str, n: int, rows_per_range: int) -> DataFrame:
    """Add ``_range``: the ``n`` rows cut at approximate quantiles into ranges of about ``rows_per_range``."""
    ranges = -(-n // rows_per_range)
    if ranges <= 1:
        return df.withColumn("_range", F.lit(0.0))
    cuts = sorted(set(df.approxQuantile(order_col, [i / ranges for i in range(1, ranges)], 1.0 / (4 * ranges))))
    bucketizer = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="_o", outputCol="_range")
    return bucketizer.transform(df.withColumn("_o", F.col(order_col).cast("double"))).drop("_o")


def count_below(df: DataFrame, value_col: str, out_col: str = "below", values_per_range: int = 1_000_000) -> DataFrame:
    """Add, for each row, the number of rows whose ``value_col`` is strictly smaller (null for a null value).

    Rows are first counted per distinct value, so a value that most rows share is one row from then
    on.  The distinct values are cut into ranges; each range takes a running total on its own, and
    the totals of lower ranges come from a table with one row per range.
    """
    present = df.where(F.col(value_col).isNotNull())
    values = materialize(present.groupBy(F.col(value_col).alias("_value")).agg(F.count(F.lit(1)).alias("_n")))
    ranged = in_ranges(values, "_value", values.count(), values_per_range)
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    lower = ranged.groupBy("_range").agg(F.sum("_n").alias("_size")).select(
        "_range", F.sum("_size").over(before(Window.orderBy("_range"))).alias("_lower")
    )
    within = ranged.withColumn("_within", F.sum("_n").over(before(Window.partitionBy("_range").orderBy("_value"))))
    totals = within.join(lower, "_range").select("_value", (F.coalesce("_lower", F.lit(0)) + F.coalesce("_within", F.lit(0))).alias(out_col))
    return df.join(totals, F.col(value_col) == F.col("_value"), "left").drop("_value")


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str, rows_per_range: int = 1_000_000) -> DataFrame:
    """Add the largest ``value_col`` among rows that come earlier by ``order_col`` (null for the first).

    ``order_col`` must be unique.  Rows are cut into ranges; each range takes a running maximum on
    its own, and the maxima of all earlier ranges come from a table with one row per range.
    """
    tagged = in_ranges(df, order_col, df.count(), rows_per_range)
    range_max = tagged.groupBy("_range").agg(F.max(value_col).alias("_rmax"))
    earlier_ranges = range_max.select(
        "_range", F.max("_rmax").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev")
    )
    w = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = tagged.withColumn("_within", F.max(value_col).over(w))
    return (
        within.join(earlier_ranges, "_range")
        .withColumn(out_col, F.greatest("_prev", "_within"))
        .drop("_range", "_prev", "_within")
    )
