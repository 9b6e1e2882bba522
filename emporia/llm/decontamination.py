"""Finding and removing passages of evaluation benchmarks in training documents.

Texts are normalised to lower-case words.  A benchmark item's windows are its runs of ``width``
consecutive words (a shorter item is one window).  The windows form a hash set that is broadcast to
the tasks, which hash every word window of the documents, verify each hit word for word, and mark
the words it covers.

The broadcast is bounded: a benchmark with more than ``windows_at_once`` windows is dealt into
blocks by hash, and the documents are scanned once per block, each scan adding to the last.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.lineage import stage
from emporia.llm.texts import map_texts, read_documents, replace_text

WINDOW_WORDS = 10
WINDOWS_AT_ONCE = 1_000_000

#: Bytes that separate words; digits, letters and all non-ASCII characters belong to words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWERED = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """(window, item): the distinct windows of each item, words joined by a blank.

    Items without words have none.  Items without an id keep a null item; repeated ids are one item.
    """
    words = F.filter(F.split(F.translate("text", UPPER, LOWERED), SEPARATORS), lambda w: w != "")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    windows = F.transform(starts, lambda s: F.array_join(F.slice("words", s, width), " "))
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words.alias("words")).where(F.size("words") > 0)
    return items.select(F.explode(windows).alias("window"), "item").distinct()


def byte_spans(text: bytes, runs: list[int]) -> list[int]:
    """Flat [start, end) byte positions of runs given in word positions."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(WORD_BYTES))]
    return [p for start, end in zip(runs[::2], runs[1::2]) for p in (places[start][0], places[end - 1][1])]


class WindowSet:
    """A hash set of word windows with the items each occurs in."""

    def __init__(self, pairs: list[tuple[str, str | None]]):
        self.words: dict[bytes, int] = {}
        self.items: dict[bytes, set[str]] = defaultdict(set)
        hashes = defaultdict(set)
        for window, item in pairs:
            ids = np.array([self.words.setdefault(w, len(self.words) + 1) for w in window.encode().split()], np.int32)
            self.items[ids.tobytes()] |= {item} - {None}
            hashes[len(ids)].add(int(self.rolled(ids, np.zeros(1, np.int64), len(ids))[0]))
        self.items = dict(self.items)
        self.hashes = {n: np.array(sorted(h), np.uint64) for n, h in hashes.items()}

    @staticmethod
    def rolled(ids: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
        total = np.zeros(len(starts), np.uint64)
        for i in range(width):
            total = total * np.uint64(0x9E3779B97F4A7C15) + ids[starts + i].astype(np.uint64)
        return total

    def find(self, ids: np.ndarray) -> list[tuple[int, int, set[str]]]:
        """(start, width, items) of each window in a sequence of word ids, where 0 is any other word."""
        place = np.arange(len(ids))
        ends = np.minimum.accumulate(np.where(ids == 0, place, len(ids))[::-1])[::-1]
        found = []
        for width, hashes in self.hashes.items():
            starts = np.flatnonzero(ends - place >= width)
            starts = starts[np.isin(self.rolled(ids, starts, width), hashes)]
            for start in starts.tolist():
                items = self.items.get(ids[start : start + width].tobytes())
                if items is not None:
                    found.append((start, width, items))
        return found

    def scan(self, texts: list[bytes], runs: list[list[int]], items: list[list[str]]) -> tuple[list, ...]:
        """Per text: its words, the hit words among them, the hit runs in words and in bytes, and the items found.

        ``runs`` and ``items`` hold what earlier scans of the same texts found.
        """
        words = [t.translate(WORD_BYTES).split() for t in texts]
        known = self.words.get
        # a 0 after each text keeps windows from crossing into the next
        ids = np.fromiter((i for text in words for i in (*(known(w, 0) for w in text), 0)), np.int32)
        firsts = np.cumsum([0, *(len(w) + 1 for w in words)])
        edges = np.zeros(len(ids) + 1, np.int64)
        every = [set(i) for i in items]
        for first, before in zip(firsts.tolist(), runs):
            for start, end in zip(before[::2], before[1::2]):
                edges[first + start] += 1
                edges[first + end] -= 1
        for start, width, of in self.find(ids):
            edges[start] += 1
            edges[start + width] -= 1
            every[int(np.searchsorted(firsts, start, "right")) - 1] |= of
        turns = np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False))
        owners = np.searchsorted(firsts, turns, "right") - 1
        merged = [[] for _ in texts]
        for turn, owner in zip(turns.tolist(), owners.tolist()):
            merged[owner].append(turn - int(firsts[owner]))
        hits = [sum(m[1::2]) - sum(m[::2]) for m in merged]
        spans = [byte_spans(t, m) if m else [] for t, m in zip(texts, merged)]
        return [len(w) for w in words], hits, merged, spans, [sorted(e) for e in every]


def _scanner(pairs: Broadcast, keep_text: bool) -> Callable[..., tuple]:
    scan = WindowSet(pairs.value).scan
    return (lambda texts, runs, items: (*scan(texts, runs, items), texts)) if keep_text else scan


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, windows_at_once: int = WINDOWS_AT_ONCE) -> DataFrame:
    """(doc_id, n_words, n_hit, items, runs, spans) for every document.

    ``n_hit`` counts the words inside any window that occurs; ``items`` lists the ids, as sorted
    strings, of the benchmark items with such windows.  ``runs`` and ``spans`` give the hit passages
    as flat [start, end) pairs, in words and in bytes of the text.  A null text has no words; an
    empty benchmark hits nothing.
    """
    windows = stage(benchmark_windows(benchmark, width), "windows")
    blocks = max(1, -(-windows.count() // windows_at_once))
    found = docs.select("doc_id", "text", F.array().cast("array<long>").alias("runs"), F.array().cast("array<string>").alias("items"))
    columns = {"n_words": "long", "n_hit": "long", "runs": "array<long>", "spans": "array<long>", "items": "array<string>"}
    for block in range(blocks):
        pairs = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast([tuple(p) for p in pairs])
        more = block < blocks - 1
        found = map_texts(found, partial(_scanner, shared, more), columns | ({"text": "binary"} if more else {}), "runs", "items")
        found = stage(found, "scanned") if more else found
    return found


def without_passages(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """The documents, all columns, with every benchmark passage cut out of their texts.

    Clean documents stay byte for byte; a document that was nothing but a passage keeps an empty text.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    found = contamination(rows, benchmark, width).select(F.col("doc_id").alias("row"), "spans")
    text, cuts = F.col("row.text").cast("binary"), F.concat(F.array(F.lit(0).cast("long")), "spans", F.array(F.octet_length("row.text").cast("long")))
    kept = F.transform(
        F.sequence(F.lit(1), F.size(cuts), F.lit(2)),
        lambda i: text.substr(F.element_at(cuts, i).cast("int") + 1, (F.element_at(cuts, i + 1) - F.element_at(cuts, i)).cast("int")).cast("string"),
    )
    cut = F.when(F.size("spans") > 0, F.array_join(kept, "")).otherwise(F.col("row.text"))
    return replace_text(found.select("row", cut.alias("_cut")).select("row.*", "_cut"), "_cut")


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its hit words and the benchmark items found in it."""
    found = contamination(read_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "items",
        "spans",
    )
