"""License scans: ordered signature rules over normalised words.

A text becomes its lower-case words joined by single blanks.  One pass of a keyword automaton tells
which rules of ``license_rules`` can match at all; only their patterns run.  Where detections lie
inside each other, the stronger kind of evidence stays, and of equal kinds the longer detection, so
"Licensed under the Apache License, Version 2.0" is one detection and not also a bare "Apache License".

Besides, every place where a plain phrase such as "mit license" stands is reported under the
phrase's own label, whatever the rules make of it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.decontamination import WORD_BYTES
from emporia.llm.license_rules import KINDS, RULES
from emporia.llm.texts import map_texts, read_documents

#: Phrases whose every occurrence is reported, and the label they stand for.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


@dataclass(frozen=True)
class Rule:
    """A pattern over normalised words, tried only in texts that hold its keyword."""

    kind: str
    label: str
    keyword: str
    pattern: str


def read_rules(lines: str = RULES) -> list[Rule]:
    """Rules from lines of ``kind | label | keyword | pattern``; the pattern may hold further bars."""
    return [Rule(*(field.strip() for field in line.split(" | ", 3))) for line in lines.strip().splitlines()]


@dataclass(frozen=True)
class Detection:
    """A rule's match in a text of blank-joined words, in bytes; ``rank`` is the place of its kind, 0 the strongest."""

    start: int
    end: int
    rank: int
    order: int
    label: str


def strongest(detections: Sequence[Detection]) -> list[Detection]:
    """The detections, by place, that no other one suppresses.

    Of two where one lies inside the other, the weaker kind goes; of equal kinds the shorter one; of
    equal stretches the later rule.  Detections that overlap only partly both stay.
    """
    ordered = sorted(detections, key=lambda d: (d.start, -d.end, d.rank, d.order))
    ranks = 1 + max((d.rank for d in ordered), default=0)
    around, inside, gone = [-1] * ranks, [float("inf")] * ranks, set()
    for i, d in enumerate(ordered):
        if max(around[: d.rank + 1]) >= d.end:
            gone.add(i)
        around[d.rank] = max(around[d.rank], d.end)
    for i in range(len(ordered) - 1, -1, -1):
        d = ordered[i]
        if min(inside[: d.rank], default=d.end + 1) <= d.end:
            gone.add(i)
        inside[d.rank] = min(inside[d.rank], d.end)
    return [d for i, d in enumerate(ordered) if i not in gone]


class LicenseScanner:
    """All rules behind one keyword automaton."""

    def __init__(self, rules: Sequence[Rule], phrases: dict[str, str]):
        kinds, gates = list(KINDS), defaultdict(list)
        for order, rule in enumerate(rules):
            whole_words = re.compile(rb"(?<= )(?:" + rule.pattern.encode() + rb")(?= )")
            gates[rule.keyword].append((whole_words, kinds.index(rule.kind), order, rule.label))
        self.confidence = list(KINDS.values())
        self.phrases = {f" {phrase} ".encode(): label for phrase, label in phrases.items()}
        self.keywords = ahocorasick.Automaton()  # bytes stand as Latin-1 characters
        for keyword, gated in gates.items():
            self.keywords.add_word(keyword.encode().decode("latin-1"), gated)
        self.keywords.make_automaton()

    def detections(self, words: bytes) -> list[Detection]:
        """The rules' matches in blank-joined words that start and end with a blank."""
        possible = {id(gated): gated for _, gated in self.keywords.iter(words.decode("latin-1"))}
        found = [
            Detection(match.start(), match.end(), rank, order, label)
            for gated in possible.values()
            for pattern, rank, order, label in gated
            for match in pattern.finditer(words)
        ]
        return strongest(found) if found else found

    def mentions(self, words: bytes) -> list[tuple[int, str]]:
        """(place, label) of every phrase, by place; neighbouring phrases may share a blank."""
        found = []
        for phrase, label in self.phrases.items():
            at = words.find(phrase)
            while at >= 0:
                found.append((at + 1, label))
                at = words.find(phrase, at + 1)
        return sorted(found)

    def scan(self, texts: list[bytes]) -> tuple[list, ...]:
        """The columns of ``license_scan`` for some texts."""
        rows = []
        for text in texts:
            each = text.translate(WORD_BYTES).split()
            words = b" %b " % b" ".join(each)
            found, mentions = self.detections(words), self.mentions(words)
            # a place's word number is the number of blanks before it
            blanks = np.flatnonzero(np.frombuffer(words, np.uint8) == 32) if found or mentions else []
            starts, ends, places = (np.searchsorted(blanks, at) - 1 for at in ([d.start for d in found], [d.end for d in found], [p for p, _ in mentions]))
            score = max((self.confidence[d.rank] for d in found), default=self.confidence[-1] if mentions else 0.0)
            rows.append((len(each), [d.label for d in found], starts, ends + 1, [label for _, label in mentions], places, score))
        return tuple(zip(*rows))


def _scanner(rules: list[Rule], phrases: dict[str, str]) -> Callable[[list[bytes]], tuple]:
    return LicenseScanner(rules, phrases).scan


def license_scan(docs: DataFrame, rules: str = RULES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """(doc_id, n_words, found, starts, ends, mentioned, places, score) for every document.

    ``found`` lists the labels of the detections by place, ``starts`` and ``ends`` their words, end
    exclusive.  ``mentioned`` and ``places`` give each plain phrase's label and first word.  ``score``,
    from 0 to 1, is the strength of the best evidence.  A null or empty text has no words and scores
    0; repeated rows and rows without an id are scanned like others.
    """
    columns = {
        "n_words": "long",
        "found": "array<string>",
        "starts": "array<long>",
        "ends": "array<long>",
        "mentioned": "array<string>",
        "places": "array<long>",
        "score": "double",
    }
    return map_texts(docs, partial(_scanner, read_rules(rules), phrases), columns)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's license phrases, the licenses its rules detect, and how sure they are."""

    def listed(labels: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return license_scan(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        listed(F.col("mentioned")).alias("base_labels"),
        listed(F.concat("mentioned", "found")).alias("labels"),
        "score",
        "found",
        "starts",
        "ends",
    )
