"""Row-identity set operations.

A row's identity is the whole typed row: null equals null, NaN equals NaN and -0.0 equals 0.0
(Spark normalises floating-point grouping and join keys).  Repeated incoming rows collapse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(columns: Sequence[str]) -> Column:
    """128 bits that equal rows share: two hashes from different seeds, over the values and which of them are null.

    Among a trillion different rows, the chance that any two agree is below one in a hundred trillion.
    """
    values = [c for name in columns for c in (F.col(f"`{name}`").isNull(), F.col(f"`{name}`"))]
    return F.struct(*(F.xxhash64(F.lit(seed), *values).alias(f"h{seed}") for seed in (1, 2)))


def new_records(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Distinct rows of ``incoming`` equal to no row of ``existing``, comparing all columns.

    Existing rows may be many and wide, so they are reduced to digests before anything is shuffled:
    16 bytes a row move, whatever the row holds, and none of the existing rows themselves.  The
    digest treats null as equal to null, and NaN and -0.0 like grouping does.  Repeated incoming rows
    are dropped by the same digest, in the partitions that the join has made.  Both frames must have
    the same column names and types.
    """
    if incoming.columns != existing.columns:
        raise ValueError("incoming and existing rows must have the same columns")
    if existing.isEmpty():
        return incoming.dropDuplicates()
    digest = row_digest(incoming.columns)
    known = existing.select(digest.alias("_digest")).select("_digest.*")
    rows = incoming.select(F.struct("*").alias("_row"), digest.alias("_digest")).select("_row", "_digest.*")
    fresh = rows.join(known, known.columns, "left_anti").dropDuplicates(known.columns)
    return fresh.select("_row.*")
