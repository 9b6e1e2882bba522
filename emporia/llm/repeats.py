"""Removing repeated passages with a sparse suffix array.

A byte goes when some string of ``length`` bytes that covers it also starts elsewhere in the corpus.
Sorting all suffixes would bring equal strings together, but a corpus has as many suffixes as
bytes.  So only suffixes at anchors are sorted: in every run of ``length // 2 + 1`` overlapping
grams of ``length // 2`` bytes, the gram with the smallest hash is an anchor.  The choice depends on
the bytes alone, so equal strings hold equal anchors at equal places, and no repeat is missed.

Spark deals the anchors by gram and keeps the grams that occur twice.  Inside a task, the suffixes
of a gram are sorted deep-shallow: multikey quicksort orders them by the first bytes after those they
share, and groups that still agree at a fixed depth are finished by blind tries.  The reversed bytes
before the anchors are sorted likewise.  The common prefixes of neighbours in the two orders tell
which strings around the anchors are equal, which gives the exact bytes to remove.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.lineage import stage
from emporia.llm.texts import map_texts, read_documents

LENGTH = 400
#: Bytes that multikey quicksort looks at before blind tries take over.
SHALLOW = 16
#: Strings around the anchors of one gram that are compared at a time.
PLACES_AT_ONCE = 1 << 20
#: Texts are hashed in stretches of this many bytes, which overlap.
STRETCH = 1 << 20
PLACE = np.uint64((1 << 21) - 1)
BASE = 0x9E3779B97F4A7C15


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


UP, DOWN = powers(BASE, STRETCH + 4096), powers(pow(BASE, -1, 1 << 64), STRETCH + 4096)


def mixed(h: np.ndarray) -> np.ndarray:
    """Well-spread hashes from polynomial ones."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` bytes, the same wherever the run stands."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * UP[: len(data)], out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * DOWN[: len(data) - size + 1])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size, low = 1, values
    while size * 2 <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    n = len(values) - width + 1
    return np.minimum(low[:n], low[width - size :][:n])


def anchors(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """The places of a text's anchors and the hashes of their grams."""
    gram, places, hashes = length // 2, [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    data = np.frombuffer(text, np.uint8)
    for at in range(0, max(len(data) - length + 1, 0), STRETCH):
        found = gram_hashes(data[at : at + STRETCH + length - 1], gram)
        # the place in the low bits makes the first of equal grams win
        keys = (found & ~PLACE) | np.arange(len(found), dtype=np.uint64)
        chosen = np.unique(sliding_min(keys, length - gram + 1) & PLACE).astype(np.int64)
        places.append(chosen + at)
        hashes.append(found[chosen].view(np.int64))
    place, first = np.unique(np.concatenate(places), return_index=True)
    return place, np.concatenate(hashes)[first]


def common(a: bytes, b: bytes, start: int = 0) -> int:
    """The length of the common prefix of two strings that agree up to ``start``."""
    n = min(len(a), len(b))
    if a[start:n] == b[start:n]:
        return n
    while True:
        step = next((s for s in (64, 8, 1) if a[start : start + s] == b[start : start + s]), 0)
        if not step:
            return start
        start += step


def blind_trie_order(strings: list[bytes], depth: int) -> list[bytes]:
    """Distinct strings that agree up to ``depth``, in order.

    A node (place, branches) of the trie keeps only the place where its strings first differ and the
    byte of each branch there.  A new string goes down blindly to some leaf, one comparison with
    that leaf tells where it really differs, and a second way down finds the node to split.
    """

    def byte(s: bytes, place: int) -> int:
        return s[place] if place < len(s) else -1

    root: bytes | tuple[int, dict] = strings[0]
    for new in strings[1:]:
        node = root
        while isinstance(node, tuple):
            node = node[1].get(byte(new, node[0])) or next(iter(node[1].values()))
        place = common(new, node, depth)
        old = byte(node, place)
        above, node = None, root
        while isinstance(node, tuple) and node[0] < place:
            above, node = node, node[1][byte(new, node[0])]
        if isinstance(node, tuple) and node[0] == place:
            node[1][byte(new, place)] = new
            continue
        split = (place, {old: node, byte(new, place): new})
        if above is None:
            root = split
        else:
            above[1][byte(new, above[0])] = split
    ordered, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node, tuple):
            waiting.extend(node[1][b] for b in sorted(node[1], reverse=True))
        else:
            ordered.append(node)
    return ordered


def suffix_order(strings: list[bytes], shallow: int = SHALLOW) -> list[bytes]:
    """Distinct strings in order: past the bytes that all share, multikey quicksort to a shallow depth, and blind tries below it."""
    start = min((common(strings[0], s) for s in strings[1:]), default=0)
    ordered, waiting = [], [(strings, start)]
    while waiting:
        group, depth = waiting.pop()
        if len(group) < 2:
            ordered.extend(group)
        elif depth >= start + shallow:
            ordered.extend(blind_trie_order(group, depth))
        else:
            keys = [s[depth : depth + 1] for s in group]
            pivot = sorted(keys)[len(keys) // 2]
            less, same, more = ([s for s, k in zip(group, keys) if (k > pivot) - (k < pivot) == side] for side in (-1, 0, 1))
            # strings that end here are equal, and distinct ones are alone
            waiting += [(more, depth), (same, depth + 1), (less, depth)]
    return ordered


class Prefixes:
    """Which of some strings share their first bytes, told by the common prefixes of neighbours in their order."""

    def __init__(self, strings: list[bytes]):
        ordered = suffix_order(list(set(strings)))
        places = {s: i for i, s in enumerate(ordered)}
        self.place = np.array([places[s] for s in strings])
        self.size = np.array([len(s) for s in strings])
        self.shared = np.array([0, *map(common, ordered, ordered[1:])])

    def groups(self, least: np.ndarray) -> np.ndarray:
        """A row for each string: for each number in ``least``, the group of strings that share so many bytes; 0 if it is shorter."""
        numbers = np.cumsum(self.shared[:, None] < least, axis=0) + 1
        return np.where(self.size[:, None] >= least, numbers[self.place], 0)


def _anchor_rows(length: int) -> Callable[[list[bytes]], tuple]:
    def answer(texts: list[bytes]) -> tuple[list, list]:
        found = [anchors(t, length) for t in texts]
        return [places for places, _ in found], [grams for _, grams in found]

    return answer


def _contexts(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (doc_id, text, doc, places, grams) to one row per anchor with the bytes before and from it."""
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            texts, docs, places, grams = (c.to_pylist() for c in batch.slice(at, 64).columns[1:])
            rows = [
                (gram, doc, place, text[max(0, place - length + length // 2) : place], text[place : place + length])
                for text, doc, of, hashes in zip(texts, docs, places, grams)
                for place, gram in zip(of, hashes)
            ]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["gram", "doc", "place", "before", "suffix"])


def repeated_around(contexts: list[tuple[bytes, bytes]], length: int) -> dict[int, tuple[int, int]]:
    """For distinct contexts (before, suffix) of one gram, by number: how far before and from the anchor
    the strings reach that another of them has at the same place."""
    n = len(contexts)
    before, suffixes = Prefixes([b[::-1] for b, _ in contexts]), Prefixes([s for _, s in contexts])
    least, most = np.full(n, length), np.full(n, -1)
    step = max(1, PLACES_AT_ONCE // n)
    for at in range(0, length - length // 2 + 1, step):
        # a string that starts so many bytes before the anchor repeats if another context shares both its parts
        ahead = np.arange(at, min(at + step, length - length // 2 + 1))
        left, right = before.groups(ahead), suffixes.groups(length - ahead)
        _, which, counts = np.unique((ahead * (n + 2) + left) * (n + 2) + right, return_inverse=True, return_counts=True)
        twice = (counts[which].reshape(left.shape) > 1) & (left > 0) & (right > 0)
        least = np.minimum(least, np.where(twice, ahead, length).min(1))
        most = np.maximum(most, np.where(twice, ahead, -1).max(1))
    # all these strings cover the anchor, so together they are one stretch
    return {int(i): (int(most[i]), length - int(least[i])) for i in np.flatnonzero(most >= 0)}


def covered(places: list[int], before: list[bytes], suffixes: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """(member, start, end) of the repeated strings around each anchor of one gram.

    Anchors with equal contexts repeat each other as far as these go.  One of each kind is compared
    with the other kinds.
    """
    contexts = list(zip(before, suffixes))
    members = Counter(contexts)
    reach = {}
    if len(members) > 1:
        kinds = list(members)
        reach = {kinds[i]: far for i, far in repeated_around(kinds, length).items()}
    for context, n in members.items():
        if n > 1 and len(context[0]) + len(context[1]) >= length:
            reach[context] = (len(context[0]), len(context[1]))
    return [(i, place - reach[c][0], place + reach[c][1]) for i, (place, c) in enumerate(zip(places, contexts)) if c in reach]


def _repeats(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From contexts in the order of their grams to the stretches (doc, start, end) to remove."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found: list[tuple[int, int, int]] = []

    def made() -> pa.RecordBatch:
        columns = zip(*found) if found else [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc", "start", "end"])

    for _, group in groupby(rows, key=itemgetter(0)):
        _, docs, *of = zip(*group)
        found.extend((docs[i], start, end) for i, start, end in covered(*of, length))
        if len(found) > 10_000:
            yield made()
            found.clear()
    yield made()


def repeated_stretches(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc, start, end) of repeated strings, in bytes, from (doc_id, text, doc); stretches may overlap.

    The texts are joined with all three columns, so a caller who joins them by ``doc`` again shares
    their shuffle.
    """
    marks = stage(map_texts(docs, partial(_anchor_rows, length), {"places": "array<long>", "grams": "array<long>"}, id_column="doc"), "anchors")
    each = marks.select("doc", F.explode(F.arrays_zip("places", "grams")).alias("anchor")).select("doc", "anchor.places", "anchor.grams")
    twice = each.groupBy("grams").count().where("count > 1").select("grams")
    kept = each.join(twice, "grams", "left_semi").groupBy("doc").agg(F.collect_list(F.struct("places", "grams")).alias("anchors"))
    texts = docs.join(kept, "doc").select("doc_id", F.col("text").cast("binary").alias("text"), "doc", "anchors.places", "anchors.grams")
    contexts = texts.mapInArrow(partial(_contexts, length), "gram long, doc long, place long, before binary, suffix binary")
    return contexts.repartition("gram").sortWithinPartitions("gram").mapInArrow(partial(_repeats, length), "doc long, start long, end long")


def cut(text: bytes, stretches: list[int] | None) -> tuple[bytes, list[int]]:
    """A text without the given stretches, flat [start, end) pairs ordered by start, and those merged."""
    spans: list[int] = []
    for start, end in zip((stretches or [])[::2], (stretches or [])[1::2]):
        if spans and start <= spans[-1]:
            spans[-1] = max(spans[-1], end)
        else:
            spans += [start, end]
    edges = [0, *spans, len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), spans


def _cutter() -> Callable[[list[bytes], list[list[int]]], tuple]:
    return lambda texts, stretches: tuple(zip(*map(cut, texts, stretches)))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, remaining, spans) for every document: the bytes left, and the runs removed.

    A null text is empty and texts shorter than ``length`` stay whole.  Repeated rows are copies of
    each other.  Documents without an id are treated like others.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("doc"))
    found = repeated_stretches(keyed, length).distinct()
    stretches = found.groupBy("doc").agg(F.flatten(F.array_sort(F.collect_list(F.array("start", "end")))).alias("stretches"))
    rows = keyed.join(stretches, "doc", "left").select(F.struct("doc_id", F.octet_length("text").alias("n_bytes")).alias("doc_id"), "text", "stretches")
    made = map_texts(rows, _cutter, {"remaining": "binary", "spans": "array<long>"}, "stretches")
    return made.select("doc_id.doc_id", F.col("doc_id.n_bytes").cast("long").alias("n_bytes"), "remaining", "spans")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's size, what was removed from it, and a digest of what is left."""
    return without_repeats(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("remaining")).alias("n_removed"),
        (F.size("spans") / 2).cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
        "spans",
    )
