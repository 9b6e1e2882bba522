"""Places of pattern matches in whole texts, with SQL functions alone.

A span is a struct (start, end, text) in code points, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,text:string>>"
#: Matches are numbered in blocks of this size, so a text with a million matches costs no square of them.
BLOCK = 256


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression over a value that is computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def find(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern that matches no empty string."""

    def follow(state: Column, step: Column) -> Column:
        start = state["end"] + step["gap"]
        end = start + F.length(step["text"])
        return F.struct(end.alias("end"), F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), step["text"].alias("text")))).alias("spans"))

    def begin(end: Column, kind: str) -> Column:
        return F.struct(end.cast("int").alias("end"), F.array().cast(kind).alias("spans"))

    def follow_block(state: Column, block: Column) -> Column:
        inside = F.aggregate(block, begin(state["end"], SPAN), follow)
        return bind(inside, lambda made: F.struct(made["end"].alias("end"), F.concat(state["spans"], F.array(made["spans"])).alias("spans")))

    def placed(matches: Column) -> Column:
        # the text between the matches gives their distances
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
        steps = F.zip_with(gaps, matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("text")))
        blocks = bind(steps, lambda s: F.transform(F.sequence(F.lit(1), F.size(s), F.lit(BLOCK)), lambda i: F.slice(s, i, BLOCK)))
        return F.flatten(F.aggregate(blocks, begin(F.lit(0), f"array<{SPAN}>"), follow_block)["spans"])

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return bind(matches, lambda m: F.when(F.size(m) > 0, placed(m)).otherwise(F.array().cast(SPAN)))


def named(spans: Column, kind: str, rank: int) -> Column:
    """Spans with their kind and its rank among the kinds."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind")))


def listed(spans: Column, *order: str) -> Column:
    """Named spans as kind:start:end, comma-joined, in the order of the given fields."""
    by = F.transform(spans, lambda s: F.struct(*(s[field].alias(f"by_{field}") for field in order), s["end"].alias("end"), s["start"].alias("start"), s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(by), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def overlaps(span: Column, others: Column) -> Column:
    """Whether a span shares a character with any of the others."""
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))
