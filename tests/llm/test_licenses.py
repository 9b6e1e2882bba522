"""License scans against brute force, on notices made up for the tests."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from emporia.llm.license_rules import KINDS
from emporia.llm.licenses import PHRASES, Detection, LicenseScanner, license_scan, read_rules, strongest

RULES = read_rules()


def test_rules_are_well_formed():
    assert len(RULES) > 200 and {r.kind for r in RULES} == set(KINDS)
    assert all(r.label == r.label.lower() and r.keyword and r.pattern for r in RULES)


@settings(max_examples=400, deadline=None)
@given(st.sampled_from(RULES).flatmap(lambda r: st.tuples(st.just(r), st.from_regex(re.compile(r.pattern, re.ASCII), fullmatch=True))))
def test_every_match_holds_its_keyword(case):
    rule, text = case
    assert rule.keyword in text


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 8), st.integers(1, 6), st.integers(0, 3)), max_size=9))
def test_suppression_is_pairwise(made):
    all_of = [Detection(s, s + n, rank, i, str(i)) for i, (s, n, rank) in enumerate(made)]

    def suppressed(d, other):
        around, inside = other.start <= d.start and d.end <= other.end, d.start <= other.start and other.end <= d.end
        if around and inside:
            return (other.rank, other.order) < (d.rank, d.order)
        return around and other.rank <= d.rank or inside and other.rank < d.rank

    kept = {d.order for d in all_of if not any(suppressed(d, o) for o in all_of if o is not d)}
    assert {d.order for d in strongest(all_of)} == kept


def test_phrases_match_brute_force():
    draw = random.Random(5)
    scanner = LicenseScanner(RULES, PHRASES)
    vocabulary = " ".join(PHRASES).split() + ["x", "é"]
    for _ in range(300):
        words = [draw.choice(vocabulary) for _ in range(draw.randint(0, 40))]
        if draw.random() < 0.8:
            words += "CC BY mit license apache license".split()
        text = "".join(w + draw.choice([" ", "\n * ", "-", ", "]) for w in words)
        lower = [w.lower() for w in words]
        expected = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if lower[i : i + len(phrase.split())] == phrase.split())
        n, _, _, _, labels, places, _ = (column[0] for column in scanner.scan([text.encode()]))
        assert n == len(words) and list(zip(places, labels)) == expected


def test_documents_of_all_kinds(spark):
    notice = "/* Licensed under the Apache\n * License, Version 2.0. */ Fonts: SIL Open Font License 1.1. SPDX-License-Identifier: MIT"
    texts = [notice, "permitted licenses", None, "", "This work is licensed under the GNU General Public License, version 3.", "word " * 300_000 + "see the BSD license"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, notice), (0, notice)], "doc_id long, text string").selectExpr("*", "1 as score", "2 as found")
    rows = license_scan(docs).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == 8 and got[None].found == got[0].found == ["apache-2.0", "ofl-1.1", "mit"]
    assert got[0].mentioned == ["apache"] and got[0].places == [3] and (got[0].starts[0], got[0].ends[0]) == (0, 8)
    assert got[1].score == got[2].score == got[3].score == 0 and got[2].n_words == 0
    assert got[4].found == ["gpl-3.0"] and got[4].score == 1
    assert got[5].found == ["bsd"] and got[5].starts == [300_002] and got[5].n_words == 300_004
    assert license_scan(docs.limit(0)).count() == 0
