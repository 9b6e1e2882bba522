"""Exact percentiles by linear interpolation between closest ranks.

For sorted values v_0..v_{n-1}, percentile q is the value at position q(n-1), interpolated
between its neighbours.  Equal values are first collapsed into (value, count) pairs with a
map-side aggregate.

No task sorts a whole large group.  Groups of at most ``band_rows`` values are ranked directly.
For larger groups a quantile sketch (``percentile_approx``, whose accuracy is chosen from the
largest group) brackets each needed rank by two values; the exact number of values below the
bracket is counted with an aggregate, and only the values inside the bracket - at most about
``band_rows`` - are sorted to find the exact value.  A bracket that misses its rank (which the
sketch's error bound rules out) is detected and that group is ranked directly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.lineage import materialize


def _join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` with null equal to null, so a null group is a group like any other."""
    lt, rt = left.alias("_l"), right.alias("_r")
    cond = reduce(lambda a, b: a & b, [F.col(f"_l.`{c}`").eqNullSafe(F.col(f"_r.`{c}`")) for c in cols])
    joined = lt.join(rt, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    extra = [c for c in right.columns if c not in cols]
    return joined.select(*[F.col(f"_l.`{c}`").alias(c) for c in left.columns], *[F.col(f"_r.`{c}`").alias(c) for c in extra])


def _pick(ranked: DataFrame, keys: list[str], qs: dict[str, float], n_col: str) -> DataFrame:
    """From rows (keys, v, _lo, _hi, n) where a value covers 0-based ranks [_lo, _hi), take the
    values at floor/ceil of q(n-1) and interpolate."""
    aggs = [F.max(n_col).alias(n_col)]
    for name, q in qs.items():
        pos = F.lit(q) * (F.col(n_col) - 1)
        lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
        at_lo = (F.col("_lo") <= lo_rank) & (lo_rank < F.col("_hi"))
        at_hi = (F.col("_lo") <= hi_rank) & (hi_rank < F.col("_hi"))
        aggs += [
            F.max(F.when(at_lo, F.col("_v"))).alias(f"_{name}_lo"),
            F.max(F.when(at_hi, F.col("_v"))).alias(f"_{name}_hi"),
            F.max(F.when(at_lo, pos - lo_rank)).alias(f"_{name}_f"),
        ]
    out = ranked.groupBy(*keys).agg(*aggs)
    for name in qs:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        out = out.withColumn(name, lo + (hi - lo) * frac).drop(f"_{name}_lo", f"_{name}_hi", f"_{name}_f")
    return out


def _direct(vals: DataFrame, group_cols: list[str], counts: DataFrame, qs: dict[str, float], count_col: str) -> DataFrame:
    """Rank every distinct value of each group (groups known to be small enough)."""
    w = Window.partitionBy(*group_cols).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = vals.withColumn("_hi", F.sum("_c").over(w)).withColumn("_lo", F.col("_hi") - F.col("_c"))
    ranked = _join(ranked, counts, group_cols)
    return _pick(ranked, group_cols, qs, count_col)


def exact_percentiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    qs: dict[str, float],
    count_col: str = "n",
    band_rows: int = 2_000_000,
) -> DataFrame:
    """One row per group: ``count_col`` (non-null values) and one double column per entry of ``qs``."""
    vals = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, F.col(value_col).cast("double").alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
        .transform(materialize)
    )
    counts = vals.groupBy(*group_cols).agg(F.sum("_c").alias(count_col))
    n_max = counts.agg(F.max(count_col)).first()[0] or 0
    if n_max <= band_rows:
        return _direct(vals, group_cols, counts, qs, count_col)

    big_counts = counts.where(F.col(count_col) > band_rows)
    small_counts = counts.where(F.col(count_col) <= band_rows)
    small_part = _direct(_join(vals, small_counts.select(*group_cols), group_cols, "left_semi"), group_cols, small_counts, qs, count_col)

    accuracy = int(min(10_000_000, max(10_000, 8 * n_max // band_rows)))
    delta = 2.0 / accuracy
    big_vals = _join(vals, big_counts.select(*group_cols), group_cols, "left_semi")
    probes: list[float] = []
    for q in qs.values():
        probes += [max(0.0, q - delta), min(1.0, q + delta)]
    raw = df.where(F.col(value_col).isNotNull()).select(*group_cols, F.col(value_col).cast("double").alias("_v"))
    raw = _join(raw, big_counts.select(*group_cols), group_cols, "left_semi")
    bounds = raw.groupBy(*group_cols).agg(F.percentile_approx("_v", probes, accuracy).alias("_b"))

    parts = []
    for i, (name, q) in enumerate(qs.items()):
        lo_b, hi_b = F.col("_b")[2 * i], F.col("_b")[2 * i + 1]
        framed = _join(big_vals, bounds.select(*group_cols, lo_b.alias("_L"), hi_b.alias("_U")), group_cols)
        below = framed.groupBy(*group_cols).agg(F.coalesce(F.sum(F.when(F.col("_v") < F.col("_L"), F.col("_c"))), F.lit(0)).alias("_below"))
        band = framed.where((F.col("_v") >= F.col("_L")) & (F.col("_v") <= F.col("_U")))
        w = Window.partitionBy(*group_cols).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
        ranked = _join(band.withColumn("_cum", F.sum("_c").over(w)), below, group_cols)
        ranked = _join(
            ranked.withColumn("_hi", F.col("_below") + F.col("_cum")).withColumn("_lo", F.col("_hi") - F.col("_c")),
            big_counts,
            group_cols,
        )
        picked = _pick(ranked, group_cols, {name: q}, count_col)
        parts.append(picked)
    big_part = reduce(lambda a, b: _join(a, b.drop(count_col), group_cols), parts)
    missed = big_part.where(reduce(lambda a, b: a | b, [F.col(name).isNull() for name in qs]))
    if not missed.isEmpty():
        redo = missed.select(*group_cols)
        fixed = _direct(_join(vals, redo, group_cols, "left_semi"), group_cols, _join(big_counts, redo, group_cols, "left_semi"), qs, count_col)
        big_part = _join(big_part, redo, group_cols, "left_anti").unionByName(fixed)
    return small_part.unionByName(big_part.select(*small_part.columns))
