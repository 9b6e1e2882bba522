"""Text expressions: words of review messages and standard city names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A word is a maximal run of Unicode letters and digits (Java regex classes).
WORD_PATTERN = r"[\p{L}\p{N}]+"


def words(message: str | Column) -> Column:
    """Array of the words of ``message`` after Unicode lower-casing; null message gives null."""
    col = F.col(message) if isinstance(message, str) else message
    return F.regexp_extract_all(F.lower(col), F.lit(WORD_PATTERN), 0)


def standard_city(raw: str | Column) -> Column:
    """Standard form of a city spelling.

    Unicode NFKD with combining marks removed, lower case, runs of white space collapsed to one
    space, trimmed, and a trailing ' / ' followed by letters (a state suffix) removed.  Values
    holding '@' are e-mail addresses typed in place of a city and become null.
    """
    col = F.col(raw) if isinstance(raw, str) else raw
    folded = F.regexp_replace(nfkd(col), r"\p{M}+", "")
    lowered = F.lower(folded)
    spaced = F.trim(F.regexp_replace(lowered, r"\s+", " "))
    unsuffixed = F.regexp_replace(spaced, r" / \p{L}+$", "")
    return F.when(col.contains("@"), F.lit(None).cast("string")).otherwise(unsuffixed)


@F.pandas_udf(StringType())
def nfkd(values: pd.Series) -> pd.Series:
    """Unicode NFKD decomposition (Spark has no built-in for it), Arrow-batched."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFKD", v))
