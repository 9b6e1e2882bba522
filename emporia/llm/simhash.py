"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits; bit i is the majority vote of bit i over the XXH64 hashes of a text's
word shingles.  Documents link when their fingerprints differ in at most ``distance`` bits, and
linked documents form a group.

Finding every such pair without comparing all pairs uses a covering family of bit masks.  Each of
the 64 positions gets a nonzero vector of ``distance + 1`` bits, and each nonzero vector v gives a
mask that keeps the positions whose vector has an odd product with v.  Any ``distance`` differing
positions leave some v orthogonal to them all, so that mask hides every difference and the two
fingerprints share a bucket there: no pair within the radius is missed.

Only distinct fingerprints are bucketed, so exact copies cost nothing.  Buckets of near copies are
reduced to stars (each member linked to one root), never to all their pairs, and a bucket that
grows past a fixed size is first divided by finer masks that still cover every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.lineage import stage
from emporia.llm.texts import LOWER, map_texts, read_documents
from emporia.operators.graph import connected_components

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Distinct fingerprints that one bucket may hold before finer masks divide it.
BUCKET_LIMIT = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as a signed 64-bit integer; 0 for a text without words.

    A text with fewer words than a shingle counts as one shingle.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8")
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        votes += np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every document."""

    def start():
        return lambda texts: ([fingerprint(t, shingle_words) for t in texts],)

    return map_texts(docs, start, {"fp": "long"})


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def covering_masks(distance: int) -> list[int]:
    """Masks of which at least one hides any ``distance`` positions; each keeps about half the bits."""
    vectors = (1 << (distance + 1)) - 1
    return [sum(1 << i for i in range(BITS) if (i % vectors + 1 & v).bit_count() % 2) for v in range(1, vectors + 1)]


def finer_masks(mask: int, distance: int) -> list[int]:
    """Masks that keep ``mask`` and half of the other bits, and still cover any ``distance`` of those."""
    free = [i for i in range(BITS) if not mask >> i & 1]
    blocks = [sum(1 << i for i in free[b :: 2 * distance]) for b in range(2 * distance)]
    return [mask | sum(kept) for kept in combinations(blocks, distance)]


def buckets(fps: DataFrame, distance: int, limit: int) -> DataFrame:
    """(mask, key, fp): fingerprints that agree on a mask's bits share a key."""
    masks = covering_masks(distance)
    keyed = fps.select("fp", F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in masks))).alias("mask", "key"))
    crowded = stage(keyed.groupBy("mask", "key").count().where(F.col("count") > limit).select("mask", "key"), "crowded")
    if crowded.isEmpty():
        return keyed
    finer = F.array(*(F.array(*(F.lit(_signed(m)) for m in finer_masks(mask, distance))) for mask in masks))
    divided = keyed.join(crowded, ["mask", "key"], "left_semi").select(
        "fp", "mask", F.posexplode(F.transform(F.element_at(finer, F.col("mask") + 1), lambda m: F.col("fp").bitwiseAND(m))).alias("part", "key")
    )
    width = len(finer_masks(masks[0], distance))
    rest = keyed.join(crowded, ["mask", "key"], "left_anti").select("mask", "key", "fp")
    return rest.union(divided.select(len(masks) + F.col("mask") * width + F.col("part"), "key", "fp"))


def stars(members: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each fingerprint of a bucket to the root of its linked group; roots have none.

    The groups grow from a root by comparing each new member with those not yet reached, so the
    work keeps no list of pairs.
    """
    ends, roots = [], []
    rest = members
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        fresh = [root]
        while fresh and len(rest):
            # of a signed value, bitwise_count would count the bits of its magnitude
            near = np.bitwise_count((rest ^ fresh.pop()).view(np.uint64)) <= distance
            if near.any():
                fresh.extend(rest[near])
                ends.append(rest[near])
                roots.append(np.full(near.sum(), root))
                rest = rest[~near]
    none = np.empty(0, members.dtype)
    return np.concatenate([none, *ends]), np.concatenate([none, *roots])


def _bucket_links(distance: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column(0)
        values, offsets = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy()).cumsum()[:-1]
        found = [stars(bucket, distance) for bucket in np.split(values, offsets)]
        src, dst = (np.concatenate([pair[side] for pair in found]) if found else np.empty(0, np.int64) for side in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """(doc_id, fp, component_id) for every document.

    ``component_id`` is the smallest doc_id of the documents reachable over links.  Null, empty and
    blank texts have fingerprint 0 and link like any other.  An empty table gives an empty result.
    """
    prints = stage(fingerprints(docs, shingle_words), "fingerprints")
    fps = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    shared = buckets(fps.select("fp"), distance, bucket_limit).groupBy("mask", "key").agg(F.collect_list("fp").alias("fps"))
    links = shared.where(F.size("fps") > 1).select("fps").mapInArrow(partial(_bucket_links, distance), "src long, dst long")
    groups = connected_components(links)
    grouped = stage(
        fps.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select("fp", "first", F.coalesce("component", "fp").alias("group")), "groups"
    )
    named = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    return prints.join(grouped.join(named, "group").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of each near-duplicate group, with all its columns.

    It is the one with the smallest doc_id, and among rows that share this id, with the smallest hash of
    its text.  Rows without an id come last.  Of rows equal in id and text any one is kept.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle_words, distance)
    # repeated rows are reduced before the shuffle
    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row")).groupBy("key").agg(F.first("row").alias("row"))
    return rows.join(groups.select(F.col("component_id").alias("key")).distinct(), "key", "left_semi").select("row.*")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint in hex and its near-duplicate group."""
    found = near_duplicates(read_documents(spark, sf_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
