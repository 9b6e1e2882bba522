"""Reading documents and running batch functions over their whole texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How a declared column type travels between Spark and a task.
ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
    "array<binary>": pa.list_(pa.binary()),
}
#: Texts handed to a function at a time, so that a task holds few of them as Python objects.
TEXTS_AT_ONCE = 256

#: Bytes with the letters A-Z lowered; other bytes stay.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def map_texts(
    docs: DataFrame,
    start: Callable[[], Callable[..., Sequence[Sequence]]],
    columns: dict[str, str],
    *extra: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: its id and the columns a function makes from its text.

    ``start`` runs once per task and returns a function that takes a list of texts as UTF-8 bytes
    (null texts are empty) and, for each name in ``extra``, the list of that column's values.  It
    returns one list per entry of ``columns``, which maps names to types.  Other columns of
    ``docs`` are not read, so their names cannot clash.
    """
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    given = docs.select(F.col(id_column), text.alias("text"), *(F.col(c) for c in extra))
    types = [ARROW_TYPES[t] for t in columns.values()]
    names = [id_column, *columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answer = start()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                made = answer(*(column.to_pylist() for column in part.columns[1:]))
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(m, t) for m, t in zip(made, types))], names)

    id_type = docs.schema[id_column].dataType.simpleString()
    return given.mapInArrow(run, f"`{id_column}` {id_type}, " + ", ".join(f"`{n}` {t}" for n, t in columns.items()))


def replace_text(docs: DataFrame, new_text: str) -> DataFrame:
    """The documents with ``text`` taken from another column, which goes, and ``n_chars`` brought up to date."""
    new = {"text": F.col(new_text)} | ({"n_chars": F.length(new_text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return docs.withColumns(new).drop(new_text)
