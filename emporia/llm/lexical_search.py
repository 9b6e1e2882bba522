"""Ranked lexical search with the roles reversed: the queries are indexed, and the documents stream by.

The terms of the search items make an inverted index, which every task holds.  Each document sends
its term counts through it: a term's postings name the items that hold it, and the document's score
for an item is the sum over their common terms.  A task keeps a bounded heap of its best documents
per item, and the heaps of all tasks are merged.  So a document is read once for all items, and
only ``depth`` rows per item and task move between machines.

Scores follow BM25 with integer arithmetic, so they do not depend on the order of additions:

    weight of a term   w = floor(1000 ln((2N + 2) / (2 df + 1)))
    length measure     m = 25 + (75 n N) div L
    score              sum of w ((10^9 tf) div (1000 tf + 8 m)) over the item's terms, repeats included

N counts the documents with a term, L all their terms, n those of one document, df the documents
that hold the term, and tf its occurrences in the document.

The index is bounded: items with more than ``terms_at_once`` terms in all are searched in blocks.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.lineage import stage
from emporia.llm.decontamination import LOWERED, SEPARATORS, UPPER, WORD_BYTES
from emporia.llm.texts import map_texts, read_documents
from emporia.operators.ranking import top_k_per_group

DEPTH = 10
#: Distinct terms per item, over all items, that one index holds.
TERMS_AT_ONCE = 2_000_000


def item_terms(items: DataFrame) -> DataFrame:
    """(item, term, times): each item's terms, ASCII letters lowered; items without an id or without terms have none.

    Repeated rows are one item; different texts that share an id are one item with the terms of all.
    """
    words = F.filter(F.split(F.translate("text", UPPER, LOWERED), SEPARATORS), lambda w: w != "")
    each = items.where("item_id IS NOT NULL").select("item_id", "text").distinct().select(F.col("item_id").alias("item"), F.explode(words).alias("term"))
    return each.groupBy("item", "term").agg(F.count(F.lit(1)).alias("times"))


def _counter(numbers: Broadcast) -> Callable[[list[bytes]], tuple]:
    number = numbers.value

    def answer(texts: list[bytes]) -> tuple[list, list, list]:
        sizes, terms, times = [], [], []
        for text in texts:
            words = text.translate(WORD_BYTES).split()
            known = Counter(map(number.get, words))
            known.pop(None, None)
            sizes.append(len(words))
            terms.append(list(known))
            times.append(list(known.values()))
        return sizes, terms, times

    return answer


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, times): each document's number of terms, and how often it holds the numbered ones."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)
    return map_texts(docs, partial(_counter, shared), {"n": "long", "terms": "array<int>", "times": "array<int>"})


class ReversedIndex:
    """Postings from terms to items, and the best documents seen so far for each item."""

    def __init__(self, postings: dict[int, list[tuple[int, int]]], weights: dict[int, int], items: int, depth: int):
        self.items = {t: np.array([i for i, _ in of]) for t, of in postings.items()}
        # an item's repeats of a term multiply its weight
        self.weights = {t: np.array([weights[t] * times for _, times in of], np.int64) for t, of in postings.items()}
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(items)]
        self.least = np.zeros(items, np.int64)
        self.depth = depth

    def add(self, doc: int, length: int, terms: list[int], times: list[int]) -> None:
        """Score a document for all items and keep it where it is among the best; ties go to the smaller id."""
        scores = np.zeros(len(self.heaps), np.int64)
        for term, tf in zip(terms, times):
            if term in self.items:
                scores[self.items[term]] += self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length))
        # a full heap's least score can still win by its id
        for item in np.flatnonzero((scores > 0) & (scores >= self.least)).tolist():
            heap, entry = self.heaps[item], (int(scores[item]), -doc)
            if len(heap) < self.depth:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == self.depth:
                self.least[item] = heap[0][0]


def _searcher(index: Broadcast, depth: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (doc_id, m, terms, times) to the task's best (item, doc_id, score)."""
    ids, postings, weights = index.value
    best = ReversedIndex(postings, weights, len(ids), depth)
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            best.add(*row)
    rows = [(ids[i], -doc, score) for i, heap in enumerate(best.heaps) for score, doc in heap]
    columns = zip(*rows) if rows else [[]] * 3
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])


def search(docs: DataFrame, items: DataFrame, depth: int = DEPTH, terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """(item_id, rank, doc_id, score): each item's ``depth`` best documents with a score above 0, best first.

    Equal scores are ranked by ascending id.  A null or empty text has no terms.  Documents without
    an id count in the statistics but are never returned; repeated rows are documents of their own.
    Items without a document that shares a term have no row, and an empty table of either kind gives none.
    """
    wanted = stage(item_terms(items), "item-terms")
    blocks = max(1, -(-wanted.count() // terms_at_once))
    parts = [_search_block(docs, wanted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == b), depth) for b in range(blocks)]
    found = parts[0]
    for more in parts[1:]:
        found = found.unionByName(more)
    return found.select(F.col("item").alias("item_id"), "rank", "doc_id", "score")


def _search_block(docs: DataFrame, wanted: DataFrame, depth: int) -> DataFrame:
    """The best documents of items whose terms fit one index."""
    spark = docs.sparkSession
    rows = wanted.collect()
    terms = sorted({r.term for r in rows})
    number = {term.encode(): i for i, term in enumerate(terms)}
    counts = stage(term_counts(docs, number), "term-counts")
    total, words = counts.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = {r.term: math.floor(1000 * math.log((2 * total + 2) / (2 * r["count"] + 1))) for r in holding}
    ids = sorted({r.item for r in rows})
    place, postings = {item: i for i, item in enumerate(ids)}, {}
    for r in rows:
        term = number[r.term.encode()]
        if term in weights:
            postings.setdefault(term, []).append((place[r.item], r.times))
    index = spark.sparkContext.broadcast((ids, postings, weights))
    measure = F.lit(25) + F.expr(f"(75 * n * {total}L) div {max(words, 1)}L")
    scored = counts.where("doc_id IS NOT NULL AND size(terms) > 0").select(F.col("doc_id").cast("long").alias("doc_id"), measure.alias("m"), "terms", "times")
    best = scored.mapInArrow(partial(_searcher, index, depth), "item long, doc_id long, score long")
    return top_k_per_group(best, ["item"], [F.desc("score"), F.asc("doc_id")], depth, spread_col="doc_id")


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
