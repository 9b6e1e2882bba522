"""Lexical search against brute force, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from emporia.llm.lexical_search import search


def terms(text):
    return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, depth):
    each = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in each]
    n_docs, n_terms = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in each for t in c)
    found = []
    for item, text in items:
        scores = []
        for (doc, counts), n in zip(each, sizes):
            if doc is None:
                continue
            m = 100 - 75 + 75 * n * n_docs // max(n_terms, 1)
            score = 0
            for t in terms(text):
                if counts[t]:
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:depth], 1)]
    return sorted(found)


@pytest.mark.parametrize("at_once", [1_000_000, 5])
def test_search_matches_brute_force(spark, at_once):
    draw = random.Random(6)
    vocabulary = ["the", "The", "sea", "Éa", "éa", "x1", "wind", "Sail", "mast", "x-ray"]
    docs = [(i, " ".join(draw.choice(vocabulary) for _ in range(draw.randint(0, 12)))) for i in range(200)]
    # copies tie, and one text is very long
    docs += [(i + 500, docs[i][1]) for i in range(60)]
    docs += [(900, None), (901, ""), (902, " .. "), (903, "sea " * 200_000), (904, "rare"), (None, "rare sea")]
    items = [(1, "The sea, the wind"), (2, "rare éa ÉA sail"), (3, "unknown"), (4, None), (5, "!"), (-6, "x ray mast mast mast")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'a' AS terms", "1 AS score", "2 AS n").repartition(7)
    given = spark.createDataFrame([*items, items[0], (None, "sea")], "item_id long, text string").selectExpr("*", "0 AS item", "0 AS term")
    got = sorted(map(tuple, search(frame, given, depth=10, terms_at_once=at_once).collect()))
    assert got == brute_force(docs, items, 10)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "sea")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "sea")], "item_id long, text string")
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0
