"""Stupid-backoff language-model scores from n-gram count tables partitioned by hash.

A word scores how often it follows the words before it, relative to how often those occur.  If that
n-gram occurs nowhere else, the word scores a fixed fraction of what it does after one word less, and
so on down to its own relative frequency.  A document's score is the mean logarithm over its words.

Documents are dealt into blocks of bounded size.  A block counts its own n-grams and sends each one
once, with its count, to the table that holds the n-gram's hash range.  The tables add the counts up
over the whole corpus, and each block joins the totals back to the n-grams of its documents.  So the
work per table does not depend on how often an n-gram occurs, and an n-gram crosses the network once
per block, not once per occurrence.

An n-gram occurs at most as often as the two in it that are a word shorter.  So longer n-grams are
counted after the shorter ones, a length at a time, and a block sends only those that may be known.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.texts import read_documents

#: What a word loses with each n-gram that is unknown, or too long for the words before it.
BACKOFF = 0.4
#: Occurrences from which an n-gram counts as known; a single one is the scored text itself.
LEAST_COUNT = 2
#: N-grams of up to so many words are counted at once.
SHORT = 2
SPACE = r"[\x20\x09-\x0D]+"
#: Bytes of text in a block, on average.  A task needs about 30 times as much memory.  Blocks and hash
#: ranges grow in number with the corpus, so larger executors should take larger blocks.
BLOCK_BYTES = 8 << 20
#: The key of the n-gram without words, whose count is the number of all words.
NO_WORDS = np.zeros(1, np.uint64)


def packed(values: np.ndarray) -> bytes:
    """64-bit integers in fewer bytes: all lowest bytes, then all second ones and so on, each lot compressed by itself."""
    return b"".join(pa.compress(lot.tobytes(), "zstd", asbytes=True) for lot in values.view(np.uint8).reshape(-1, 8).T)


def unpacked(data: pa.ChunkedArray, sizes: np.ndarray) -> list[np.ndarray]:
    """The integers that each value of ``data`` packs, ``sizes`` of them."""
    lots = (pa.decompress(d.as_buffer(), 8 * int(n), "zstd") for d, n in zip(data, sizes))
    return [np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel() for x in lots]


def ngrams(words: pa.ListArray, order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The keys of a block's n-grams by length, each word's place in its text, and each text's length.

    The keys are those of no word, of each word, of each pair and so on up to ``order`` words, in the
    order of the texts.
    """
    lengths = np.diff(words.offsets.to_numpy())
    flat = words.flatten().to_numpy().view(np.uint64)
    places = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    keys, last = [NO_WORDS, flat], flat
    for n in range(1, order):
        # words are hashes already, so an odd multiple of one plus the other spreads as well as they do
        last = last[:-1] * np.uint64(0x9E3779B97F4A7C15) + flat[n:]
        keys.append(last[places[n:] >= n])
    return keys, places, lengths


def candidates(n: int, found: list[np.ndarray], places: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of a block's n-grams of ``n`` words that may be known, and the numbers of their last words.

    ``times`` tells how often the corpus holds the n-gram a word shorter that ends at each word.
    """
    ends = np.flatnonzero(places >= n - 1)
    known = times >= LEAST_COUNT
    maybe = known[ends] & known[ends - 1]
    return found[n][maybe], ends[maybe]


def block_totals(order: int, found: list[np.ndarray], places: np.ndarray, counted: pa.Table) -> list[np.ndarray]:
    """The number of all words, then for each length up to ``order`` how often the corpus holds the n-gram that ends at each word.

    It is 0 where the text has too few words before, and for longer n-grams that cannot be known.
    """
    counted = counted.sort_by([("longest", "ascending"), ("range", "ascending")])
    totals = np.concatenate(unpacked(counted["totals"], counted["size"].to_numpy())).view(np.int64)
    short = found[: min(order, SHORT) + 1]
    keys, which = np.unique(np.concatenate(short), return_inverse=True)
    words, *parts = np.split(totals[which], np.cumsum([len(part) for part in short])[:-1])
    times = [words]
    for n, part in enumerate(parts, 1):
        times.append(np.zeros(len(places), np.int64))
        times[n][places >= n - 1] = part
    for n in range(len(short), order + 1):
        totals = totals[len(keys) :]
        asked, ends = candidates(n, found, places, times[-1])
        keys, which = np.unique(asked, return_inverse=True)
        times.append(np.zeros(len(places), np.int64))
        times[n][ends] = totals[which]
    return times


def cells(ranges: int, block: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """(range, block, size, keys, counts): distinct n-grams in order of their keys, cut at the hash ranges.

    Each key is sent as its distance from the one before, which is shorter.
    """
    edges = np.searchsorted(keys, np.arange(ranges, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // ranges))
    cut = [(i, cell, counts[start : start + len(cell)]) for i, (start, cell) in enumerate(zip(edges, np.split(keys, edges[1:]))) if len(cell)]
    columns = [
        pa.array([i for i, _, _ in cut], pa.int64()),
        pa.array([block] * len(cut), pa.int64()),
        pa.array([len(cell) for _, cell, _ in cut], pa.int64()),
        pa.array([packed(np.diff(cell, prepend=np.uint64(0))) for _, cell, _ in cut], pa.binary()),
        pa.array([packed(times) for _, _, times in cut], pa.binary()),
    ]
    return pa.table(columns, ["range", "block", "size", "keys", "counts"])


def short_counts(ranges: int, order: int, block: pa.Table) -> pa.Table:
    """The cells of a block's n-grams of up to ``order`` words, with their counts in the block."""
    found, places, _ = ngrams(block["words"].combine_chunks(), order)
    keys, counts = np.unique(np.concatenate(found), return_counts=True)
    counts[0] = len(places)
    return cells(ranges, block["block"][0].as_py(), keys, counts)


def longer_counts(ranges: int, n: int, block: pa.Table, counted: pa.Table) -> pa.Table:
    """The cells of a block's n-grams of ``n`` words that may be known, given the totals of all shorter ones."""
    found, places, _ = ngrams(block["words"].combine_chunks(), n)
    keys, _ = candidates(n, found, places, block_totals(n - 1, found, places, counted)[-1])
    return cells(ranges, block["block"][0].as_py(), *np.unique(keys, return_counts=True))


def corpus_counts(sent: pa.Table) -> pa.Table:
    """(range, block, size, totals): what all blocks together counted of each n-gram that a block sent."""
    sizes = sent["size"].to_numpy()
    keys = np.concatenate([np.cumsum(steps, dtype=np.uint64) for steps in unpacked(sent["keys"], sizes)])
    _, place = np.unique(keys, return_inverse=True)
    # sums of integers below 2**53 are exact as floats
    totals = np.bincount(place, np.concatenate(unpacked(sent["counts"], sizes)))[place].astype(np.int64)
    parts = pa.array([packed(part) for part in np.split(totals, np.cumsum(sizes)[:-1])], pa.binary())
    return pa.table([sent["range"], sent["block"], sent["size"], parts], ["range", "block", "size", "totals"])


def block_scores(order: int, block: pa.Table, counted: pa.Table) -> pa.Table:
    """(doc_id, n_words, score) of a block's documents, from the totals of its n-grams."""
    found, places, lengths = ngrams(block["words"].combine_chunks(), order)
    total, before, *longer = block_totals(order, found, places, counted)
    chances = before / max(total[0], 1)
    for times in longer:
        chances = np.where(times >= LEAST_COUNT, times / np.append(1, before[:-1])[: len(before)].clip(1), BACKOFF * chances)
        before = times
    logs = np.log(chances)
    sums = np.bincount(np.repeat(np.arange(len(lengths)), lengths), logs, len(lengths))
    scores = pa.array(sums / np.maximum(lengths, 1), pa.float64(), mask=lengths == 0)
    return pa.table([block["doc_id"], pa.array(lengths, pa.int64()), scores], ["doc_id", "n_words", "score"])


def language_scores(docs: DataFrame, block_bytes: int = BLOCK_BYTES, order: int = 2) -> DataFrame:
    """(doc_id, n_words, score) for every document: its words, and their mean log score.

    ``order`` is the number of words in the longest n-grams.  A null or blank text has no words and a null score.  Repeated rows count as often as they occur.
    An empty table gives an empty result.
    """
    blocks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).repartition("block")
    # words are hashed after the shuffle, which moves the texts once for both uses
    words = F.transform(F.array_remove(F.split(F.lower("text"), SPACE), ""), lambda w: F.xxhash64(w))
    block = dealt.select("block", "doc_id", words.alias("words")).groupBy("block")
    cell = "range long, block long, size long, keys binary, counts binary"

    def totals(sent: DataFrame, longest: int) -> DataFrame:
        made = sent.groupBy("range").applyInArrow(corpus_counts, "range long, block long, size long, totals binary")
        return made.withColumn("longest", F.lit(longest))

    short = min(order, SHORT)
    counted = totals(block.applyInArrow(lambda part: short_counts(blocks, short, part), cell), short)
    for n in range(short + 1, order + 1):
        sent = block.cogroup(counted.groupBy("block")).applyInArrow(partial(longer_counts, blocks, n), cell)
        counted = counted.union(totals(sent, n))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return block.cogroup(counted.groupBy("block")).applyInArrow(partial(block_scores, order), f"doc_id {id_type}, n_words long, score double")


def document_language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's mean log score under a model of the whole corpus, with n-grams of up to three words."""
    return language_scores(read_documents(spark, sf_dir), order=3)
