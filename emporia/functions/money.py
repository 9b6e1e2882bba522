"""Money as exact cents.

The extracts store money as 32-bit floats, which lose cents above about 131,072.  Arithmetic on
money therefore first converts each value to ``DECIMAL(12,2)``, the nearest cent of the float's
value; a value too large for that type becomes null instead of failing the job.  Sums count such
values too, in a wider type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

CENTS = DecimalType(12, 2)
WIDE_CENTS = DecimalType(28, 2)
SUMMED_CENTS = DecimalType(38, 2)


def cents(c: str | Column, kind: DecimalType = CENTS) -> Column:
    """The nearest cent of a float money column; NaN, infinities and overflow give null."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(kind)


def sum_cents(c: str | Column, kind: DecimalType = WIDE_CENTS) -> Column:
    """Sum of the cent values of ``c`` (``DECIMAL(22,2)``), nulls ignored; a total beyond that type fails.

    ``SUMMED_CENTS`` is the type of values that are themselves sums of ``WIDE_CENTS``.
    """
    return F.sum(cents(c, kind)).cast("decimal(22,2)")
