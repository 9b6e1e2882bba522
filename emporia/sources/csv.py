"""Headed CSV extracts read into a table's fixed schema.

Columns bind by position (the header line is skipped, not matched), every record is kept and a
value that does not parse as its column's type becomes null (Spark's PERMISSIVE mode).  An empty
field is null, a quoted empty one an empty string.  Quoted
fields may hold commas, doubled quotes and line breaks; tables with free text are read with
``multiLine``.

Spark reads such a file in one task.  One larger than ``WHOLE_FILE_BYTES`` is therefore read as
lines by many tasks, and stored in the session's shared folder in chunks of consecutive lines.  A
first pass notes for every chunk whether a quoted field is open at its end, both if one was open at
its start and if none was.  Followed through a file, this tells where each chunk really starts.  A
second pass puts the lines together into records; those that stand in several chunks are joined from
their pieces.  Rows are the same as from Spark's own reader, but for a quoted field that is never
closed: it runs to the end of the file either way, and here loses the line end that closes the file.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from emporia.lineage import stage
from emporia.specs import TableSpec

# Writer settings for extracts: ISO-8601 instants in UTC with microseconds, dates as yyyy-MM-dd,
# nulls as empty fields, quotes doubled inside quoted fields, spaces around values kept.
EXTRACT_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# What the reader takes an unquoted empty field for: a value no text holds, so that "" stays an empty string.
NULL_FIELD = "\0"


def csv_read_options(spec: TableSpec) -> dict[str, str]:
    """Reader options for one table's extracts."""
    return {
        "header": "true",
        "enforceSchema": "true",
        "mode": "PERMISSIVE",
        "escape": '"',
        "quote": '"',
        "nullValue": NULL_FIELD,
        "multiLine": "true" if spec.multiline_csv else "false",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
    }


#: Larger files with line breaks in fields are read in blocks by many tasks.
WHOLE_FILE_BYTES = 64 << 20

# A quoted text up to its closing quote and on to the next comma; a field; and lines that end outside
# quotes, from the start of a record and from inside a quoted field.
_QUOTED = rb'[^"]*+(?:""[^"]*+)*+"[^,]*+'
_FIELD = rb'(?:"' + _QUOTED + rb'|[^",][^,]*+|)'
_ENDS_RECORD = {
    False: re.compile(_FIELD + rb"(?:," + _FIELD + rb")*+"),
    True: re.compile(_QUOTED + rb"(?:," + _FIELD + rb")*+"),
}


def still_open(line: bytes, inside: bool) -> bool:
    """Whether a quoted field is open at the end of a line, given whether one is at its start."""
    return inside if b'"' not in line else not _ENDS_RECORD[inside].fullmatch(line)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of every batch as one text, numbered within the part of the file that Spark reads at once."""
    last, number = None, 0
    for batch in batches:
        for part, group in groupby(_rows([batch]), key=itemgetter(1, 2)):
            last, number = part, number + 1 if part == last else 0
            text = b"\n".join(map(itemgetter(0), group))
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*part, number, text)], ["file", "start", "number", "text"])


def _chunk_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per chunk, what its end is like for either start, and the carriage returns of its first line."""
    for file, start, number, text in _rows(batches):
        after_none, after_open, closes = False, True, False
        lines = text.split(b"\n")
        for line in lines:
            after_none, after_open = still_open(line, after_none), still_open(line, after_open)
            closes = closes or not after_open
        row = {"file": file, "start": start, "number": number, "after_none": after_none, "after_open": after_open, "closes": closes}
        yield pa.RecordBatch.from_pylist([{**row, "crlf": lines[0].endswith(b"\r"), "cr": b"\r" in lines[0][:-1]}])


@dataclass(frozen=True)
class _Place:
    """A chunk's place in its file, that of the chunk where the record open at its start begins, and the file's line ends."""

    place: int
    since: int | None
    crlf: bool


def _places(ends: list[Row]) -> dict[tuple[str, int, int], _Place]:
    found = {}
    for file, group in groupby(sorted(ends, key=itemgetter("file", "start", "number")), key=itemgetter("file")):
        chunks, since = list(group), None
        for place, chunk in enumerate(chunks):
            # as in Spark's own reader, the first line tells how the lines of a file end
            found[file, chunk.start, chunk.number] = _Place(place, since, chunks[0].crlf)
            if not (chunk.after_none if since is None else chunk.after_open):
                since = None
            elif since is None or chunk.closes:
                since = place
    return found


def _records(places: dict[tuple[str, int, int], _Place], whole: bool, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records that stand in one chunk, without headers and blank lines, or the pieces of the others."""
    for file, start, number, text in _rows(batches):
        at = places[file, start, number]
        since, header, record, made = at.since, at.place == 0, [], []
        inside = since is not None
        for line in text.split(b"\n"):
            record.append(line.removesuffix(b"\r") if at.crlf else line)
            inside = still_open(line, inside)
            if inside:
                continue
            if since is not None:
                made += [] if whole else [(b"\n".join(record), since)]
            elif record != [b""]:
                made += [(b"\n".join(record), at.place)] if whole and not header else []
                header = False
            since, record = None, []
        if record and not whole:
            made.append((b"\n".join(record), at.place if since is None else since))
        if made:
            texts, starts = zip(*made)
            columns = [pa.array(texts, pa.binary()), pa.array([file] * len(made)), pa.array(starts, pa.int64()), pa.array([at.place] * len(made))]
            yield pa.RecordBatch.from_arrays(columns, ["record", "file", "since", "place"])


def _split_scan(lines: DataFrame, spec: TableSpec, options: dict[str, str]) -> DataFrame | None:
    """The typed rows of headed CSV files given as lines; None if carriage returns alone end the lines."""
    located = lines.select(F.col("value").cast("binary"), "_metadata.file_path", "_metadata.file_block_start")
    # stored, because Spark may cut the files elsewhere when it reads them again
    chunks = stage(located.mapInArrow(_chunks, "file string, start long, number long, text binary"), "csv-lines")
    flags = ", ".join(f"{name} boolean" for name in ("after_none", "after_open", "closes", "crlf", "cr"))
    ends = chunks.mapInArrow(_chunk_ends, f"file string, start long, number long, {flags}").collect()
    if any(end.cr for end in ends if end.start == end.number == 0):
        return None
    places = _places(ends)
    whole, pieces = (
        chunks.mapInArrow(partial(_records, places, w), "record binary, file string, since long, place long").withColumn(
            "record", F.col("record").cast("string")
        )
        for w in (True, False)
    )
    joined = pieces.groupBy("file", "since").agg(F.array_sort(F.collect_list(F.struct("place", "record"))).alias("pieces"))
    records = whole.select("record").unionByName(joined.select(F.array_join("pieces.record", "\n").alias("record")))
    row = F.from_csv("record", spec.nullable_schema.simpleString(), {**options, "lineSep": "\n"})
    return records.select(row.alias("row")).select("row.*")


def csv_typed_scan(spark: SparkSession, path: str, spec: TableSpec, **overrides: str) -> DataFrame:
    """Read the CSV extract at ``path`` (a file, folder or glob) with the table's fixed schema.

    With ``overrides`` of the reader's options, a file with line breaks in fields is read in one task.
    """
    options = {**csv_read_options(spec), **overrides}
    if spec.multiline_csv and not overrides:
        largest = spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0]
        lines = spark.read.text(path, lineSep="\n")
        if (largest or 0) > WHOLE_FILE_BYTES and lines.columns == ["value"]:
            rows = _split_scan(lines, spec, options)
            if rows is not None:
                return rows
    return spark.read.schema(spec.nullable_schema).options(**options).csv(path)


def write_csv_extract(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``df`` as a headed CSV extract folder in the format ``csv_typed_scan`` reads back exactly."""
    df.write.mode(mode).options(**EXTRACT_WRITE_OPTIONS).csv(path)
