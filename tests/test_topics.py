"""Complaint topics tell words apart, and are described by the words most typical of them."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from emporia.functions.text import words
from emporia.plans import topics
from tests.frames import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_topics_share_information_with_words(spark, scale):
    rows = topics.complaint_topics(spark, data_dir(scale)).withColumn("words", words("review_comment_message")).collect()
    pairs = Counter((r.topic, w) for r in rows for w in set(r.words))
    n, by_topic, by_word = pairs.total(), Counter(), Counter()
    for (t, w), c in pairs.items():
        by_topic[t] += c
        by_word[w] += c
    bits = sum(c / n * math.log2(c * n / (by_topic[t] * by_word[w])) for (t, w), c in pairs.items())
    assert len(rows) > 100 and bits > 0.9 and {r.topic for r in rows} == set(range(8))
    assert len({(r.review_comment_message, r.topic) for r in rows}) == len({r.review_comment_message for r in rows})
    sizes, everywhere = Counter(r.topic for r in rows), Counter(w for r in rows for w in set(r.words))
    for topic in range(8):
        excess = {w: pairs[topic, w] * len(rows) - everywhere[w] * sizes[topic] for w in everywhere}
        typical = sorted((w for w in excess if excess[w] > 0), key=lambda w: (-excess[w], w))[:5]
        assert {tuple(r.topic_words) for r in rows if r.topic == topic} == {tuple(typical)}


def test_messages_without_words_have_a_topic(spark):
    messages = spark.createDataFrame([("!", [], 2), ("?", [], 1)], "message string, words array<string>, weight long")
    assert {r.topic for r in topics.assign_topics(messages).collect()} == {0}
    assert topics.assign_topics(messages.limit(0)).count() == 0
