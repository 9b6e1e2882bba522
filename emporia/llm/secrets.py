"""Secrets in texts: fixed patterns, and character Markov models for strings that no pattern names.

Two first-order models give the chance of each character after the one before it: one for random
strings such as keys, one for ordinary identifiers and words.  A string's log-likelihood ratio is
the sum over its characters of how much likelier the first model makes them.  Strings with strong
evidence are reported besides the pattern matches.

Both models are trained from labelled samples.  All work is SQL functions; a model is a table of a
few thousand numbers, whatever the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.lineage import stage
from emporia.llm.spans import bind, find, listed, named, overlaps
from emporia.llm.texts import read_documents

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
#: Strings the models judge: 16 characters or more, with a letter.  Random keys need not hold a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{16,}+"
#: Characters with a place in the models; position 0 stands for any other.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-."
SYMBOLS = len(ALPHABET) + 1
#: Natural-log evidence from which a string is reported: e^12 to 1, which outweighs how rare secrets are.
EVIDENCE = 12.0
#: Most documents, those with the smallest hash of their id, that give ordinary words to train on.
SAMPLE_DOCUMENTS = 2000


def base_spans(text: Column) -> dict[str, Column]:
    """Matches of the fixed patterns, by kind."""
    return {
        "assign": F.filter(find(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["text"], ASSIGN, 1)) >= 6),
        "access": find(text, ACCESS),
        "hex": find(text, HEX),
    }


def pairs(string: Column) -> Column:
    """The numbers of a string's neighbouring pairs of characters."""
    places = F.transform(F.sequence(F.lit(1), F.length(string)), lambda i: F.instr(F.lit(ALPHABET), F.substring(string, i, F.lit(1))))
    return bind(places, lambda p: F.zip_with(F.slice(p, 1, F.size(p) - 1), F.slice(p, 2, F.size(p)), lambda a, b: a * SYMBOLS + b))


def log_ratios(samples: DataFrame) -> list[float]:
    """For each pair of characters, the log-ratio of its chances in random and in ordinary strings.

    ``samples`` has columns string and label (1 for random, 0 for ordinary).  Every pair counts half
    an occurrence more than seen, so without samples all ratios are 0.
    """
    long_enough = samples.where(F.length("string") > 1)
    seen = long_enough.select("label", F.explode(pairs(F.col("string"))).alias("pair")).groupBy("label", "pair").agg(F.count(F.lit(1)).alias("n"))
    counts = [[0.5] * SYMBOLS**2 for _ in range(2)]
    for label, pair, n in seen.collect():
        counts[label][pair] += n
    totals = [[sum(c[at : at + SYMBOLS]) for at in range(0, SYMBOLS**2, SYMBOLS)] for c in counts]
    chances = [[n / total[p // SYMBOLS] for p, n in enumerate(c)] for c, total in zip(counts, totals)]
    return [math.log(random / ordinary) for ordinary, random in zip(*chances)]


def evidence(string: Column, ratios: list[float]) -> Column:
    """The log-likelihood ratio of a string."""
    model = F.split(F.lit(",".join(f"{r:.6g}" for r in ratios)), ",").cast("array<double>")
    return F.aggregate(pairs(string), F.lit(0.0), lambda total, pair: total + F.get(model, pair))


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, assign, access, hex, candidates): the matches in each whole text; a null text has none."""
    text = F.coalesce("text", F.lit(""))
    found = base_spans(text) | {"candidates": find(text, CANDIDATE)}
    return docs.select("doc_id", *(spans.alias(kind) for kind, spans in found.items()))


def labelled_samples(docs: DataFrame, scanned: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """(string, label): what the fixed patterns found as random strings, and plain words of some documents."""
    value = F.transform("assign", lambda s: F.regexp_extract(s["text"], ASSIGN, 1))
    secrets = F.concat(value, F.transform("access", lambda s: s["text"]), F.transform("hex", lambda s: s["text"]))
    some = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(some.distinct()), "doc_id", "left_semi")
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z_]{4,}"), F.lit(0))).alias("string"), F.lit(0).alias("label"))
    return scanned.select(F.explode(secrets).alias("string"), F.lit(1).alias("label")).union(words)


def secret_spans(docs: DataFrame, samples: DataFrame | None = None, least_evidence: float = EVIDENCE) -> DataFrame:
    """(doc_id, assign, access, hex, random) for every document, each an array of spans.

    ``random`` holds the strings the models call random, without those that a fixed pattern found.
    The models learn from ``samples`` (string, label), by default from the documents themselves.
    """
    scanned = stage(scan(docs), "scanned")
    ratios = log_ratios(labelled_samples(docs, scanned) if samples is None else samples)
    known = F.concat("assign", "access", "hex")
    random = F.filter("candidates", lambda s: ~overlaps(s, known) & (evidence(s["text"], ratios) >= least_evidence))
    return scanned.select("doc_id", "assign", "access", "hex", random.alias("random"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's secrets: counts and a digest of the pattern matches, and all spans."""
    found = secret_spans(read_documents(spark, sf_dir))
    spans = [named(F.col(kind), kind, rank) for rank, kind in enumerate(("assign", "access", "hex", "random"))]
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(F.concat(*spans[:3]), "start", "rank"), 256).alias("base_sha256"),
        listed(F.concat(*spans), "start", "rank").alias("spans"),
    )
