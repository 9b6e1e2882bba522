"""The Parquet lake: one append-only folder per table, in which every commit becomes visible in one step.

A table's folder holds versions, and a version holds loads::

    sellers/lake_version=0/_SUCCESS
    sellers/lake_version=0/lake_load=<id>/part-*.parquet

Readers take the newest version.  Spark first writes every load into an invisible staging folder on
the lake's own file system.  An append is one rename of that folder into the newest version; a
replacement of all rows is one rename of a complete new version into the table.  So a reader sees a
commit whole or not at all, a query that began before a replacement can finish on the old files, and
a job stopped at any point leaves nothing but staging files.  Removing old versions is left to the
owner's retention policy.  Each table has one writer at a time.

A folder that Spark wrote directly, without versions, is read as it is, and copied into a first
version by the first append to it.  A table is in one of three states:

* absent, or present without visible data files: it holds no rows;
* committed: a ``_SUCCESS`` marker is present and the visible files are its rows;
* broken: visible data files but no marker - a write that never committed.  Reading it as empty
  would let the next load append everything again, so it is an error.

Files and folders whose names start with ``_`` or ``.`` are invisible to Spark's readers.  The marker
is sought on the file system of the table's own URI, not the default one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MARKER = "_SUCCESS"
VERSION, LOAD = "lake_version=", "lake_load="


class UncommittedLakeError(RuntimeError):
    """A lake folder holds data files without a commit marker."""


@dataclass
class LakeFs:
    """Hadoop file system handle for one path, resolved from that path's own URI."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        jvm = self.spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.root = self._Path(self.path)
        self.fs = self.root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def p(self, *parts: str):
        return self._Path("/".join([self.path.rstrip("/"), *parts]))

    def exists(self, path=None) -> bool:
        return bool(self.fs.exists(self.root if path is None else path))


def _visible(name: str) -> bool:
    return not (name.startswith("_") or name.startswith("."))


def _has_visible_data(lfs: LakeFs) -> bool:
    """True if the folder holds any visible data file, partition folders included."""
    stack = [lfs.root]
    while stack:
        for st in lfs.fs.listStatus(stack.pop()):
            name = st.getPath().getName()
            if not _visible(name):
                continue
            if st.isDirectory():
                stack.append(st.getPath())
            else:
                return True
    return False


def current(spark: SparkSession, path: str) -> str:
    """The folder of the table's newest version; the table's own folder if it has none."""
    lfs = LakeFs(spark, path)
    names = [st.getPath().getName() for st in lfs.fs.listStatus(lfs.root)] if lfs.exists() else []
    versions = [int(name.removeprefix(VERSION)) for name in names if name.startswith(VERSION)]
    return f"{path.rstrip('/')}/{VERSION}{max(versions)}" if versions else path.rstrip("/")


def lake_state(spark: SparkSession, path: str) -> str:
    """``'absent'``, ``'empty'`` or ``'committed'``; raises ``UncommittedLakeError`` for a broken folder."""
    lfs = LakeFs(spark, current(spark, path))
    if not lfs.exists():
        return "absent"
    if lfs.exists(lfs.p(MARKER)):
        return "committed"
    if _has_visible_data(lfs):
        raise UncommittedLakeError(f"{lfs.path} holds data files but no {MARKER} marker")
    return "empty"


def lake_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of a lake table read with the declared schema; columns absent from a file read as null.

    The schema may name columns that the table is partitioned by; filters on them skip files.
    """
    return spark.read.schema(schema).parquet(current(spark, path)).select(*schema.names)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty DataFrame of ``schema`` that the optimizer knows is empty (so joins with it vanish)."""
    return spark.createDataFrame([], schema).limit(0)


def lake_scan_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The lake's rows if it is committed, an empty table of the same schema if it holds no data."""
    if lake_state(spark, path) == "committed":
        return lake_scan(spark, path, schema)
    return empty_frame(spark, schema)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The data files of the table's newest version, as paths relative to the table's folder."""
    folder = current(spark, path)
    lfs = LakeFs(spark, folder)
    if not lfs.exists():
        return []
    out: list[str] = []
    inner = folder.removeprefix(path.rstrip("/")).lstrip("/")
    stack = [(f"{inner}/" if inner else "", lfs.root)]
    while stack:
        prefix, folder = stack.pop()
        for st in lfs.fs.listStatus(folder):
            name = st.getPath().getName()
            if not _visible(name):
                continue
            rel = f"{prefix}{name}"
            if st.isDirectory():
                stack.append((rel + "/", st.getPath()))
            else:
                out.append(rel)
    return sorted(out)


def loads(spark: SparkSession, path: str) -> list[str]:
    """The ids of the loads in the table's newest version; ``lake_load`` names them when it is in a scan's schema."""
    lfs = LakeFs(spark, current(spark, path))
    names = [st.getPath().getName() for st in lfs.fs.listStatus(lfs.root)] if lfs.exists() else []
    return sorted(name.removeprefix(LOAD) for name in names if name.startswith(LOAD))


def partition_columns(spark: SparkSession, path: str) -> list[str]:
    """The columns that folders of the table's newest version are named for."""
    folders = [part for file in data_files(spark, path)[:1] for part in file.split("/")[:-1]]
    return [part.partition("=")[0] for part in folders if not part.startswith((VERSION, LOAD))]


def _staging_path(path: str) -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_staging-{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet into a fresh invisible folder beside the lake folder; return its path."""
    staging = _staging_path(path)
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    return staging


def staged_rows(spark: SparkSession, staging: str, schema: StructType | None = None) -> int:
    """Rows written to a staging folder, counted from Parquet footers (no schema inference when
    the schema is given)."""
    lfs = LakeFs(spark, staging)
    if not _has_visible_data(lfs):
        return 0
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(staging).count()


def discard(spark: SparkSession, staging: str) -> None:
    """Delete a staging folder this process created."""
    lfs = LakeFs(spark, staging)
    if lfs.exists():
        lfs.fs.delete(lfs.root, True)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, to = LakeFs(spark, source), LakeFs(spark, target)
    parent = to.root.getParent()
    if parent is not None and not fs.fs.exists(parent):
        fs.fs.mkdirs(parent)
    if not fs.fs.rename(fs.root, to.root):
        raise RuntimeError(f"could not rename {source} to {target}")


def commit(spark: SparkSession, staging: str, path: str) -> int:
    """Add staged files to the table in one step; returns how many."""
    files, folder = len(data_files(spark, staging)), current(spark, path)
    if folder == path.rstrip("/"):
        replace(spark, staging, path)
    else:
        _rename(spark, staging, f"{folder}/{LOAD}{uuid.uuid4().hex}")
    return files


def replace(spark: SparkSession, staging: str, path: str) -> None:
    """Put staged files in place of all the table's files in one step; the old version stays on disk, unread."""
    folder, whole = current(spark, path), LakeFs(spark, _staging_path(path))
    newest = int(folder.rpartition(VERSION)[2]) if folder != path.rstrip("/") else -1
    _rename(spark, staging, f"{whole.path}/{LOAD}{uuid.uuid4().hex}")
    whole.fs.create(whole.p(MARKER), True).close()
    _rename(spark, whole.path, f"{path.rstrip('/')}/{VERSION}{newest + 1}")


def adopt(spark: SparkSession, path: str, partition_by: list[str] | None = None) -> None:
    """Copy the rows of a committed table without versions into its first one."""
    if current(spark, path) == path.rstrip("/") and lake_state(spark, path) == "committed":
        replace(spark, stage(spark.read.option("mergeSchema", True).parquet(path), path, partition_by), path)


@dataclass
class AppendResult:
    rows_added: int
    files_added: int


def append_staged(df: DataFrame, path: str, partition_by: list[str] | None = None) -> AppendResult:
    """Append ``df`` to the lake through a staging folder; nothing reaches the lake if it is empty.

    ``df`` is evaluated once: the staged files are counted from their footers, then either
    committed or discarded.
    """
    spark = df.sparkSession
    staging = stage(df, path, partition_by)
    rows = staged_rows(spark, staging, None if partition_by else df.schema)
    if rows == 0:
        discard(spark, staging)
        return AppendResult(0, 0)
    adopt(spark, path, partition_by)
    files = commit(spark, staging, path)
    return AppendResult(rows, files)


def append_if_nonempty(df: DataFrame, path: str, partition_by: list[str] | None = None) -> AppendResult:
    """Append ``df`` to the lake folder, writing nothing at all when ``df`` has no rows.

    Emptiness is checked first (a one-row probe), so an empty input creates no file, not even a
    staging one.  Existing files are never overwritten.
    """
    if df.isEmpty():
        return AppendResult(0, 0)
    return append_staged(df, path, partition_by)


def has_data(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists and holds a visible data file (any commit protocol)."""
    lfs = LakeFs(spark, path)
    return lfs.exists() and _has_visible_data(lfs)
