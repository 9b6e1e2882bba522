"""The corpus pipeline from raw documents to token ids, on rows made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from emporia.llm import bpe


def test_all_stages_take_odd_rows_and_their_decisions_hold(spark, tmp_path):
    draw = random.Random(10)
    prose = lambda n: " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(3, 9))) for _ in range(n))
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(i, prose(40) + " vile scum" * (i % 4 == 0)) for i in range(400)]
    long_text = "start " + prose(200_000)
    copies = prose(50)
    rows += [(500, None), (501, ""), (502, f"before {passage} after"), (503, "mail me at someone@mail.example"), (504, long_text), (505, copies), (506, copies), (505, copies)]
    docs = spark.createDataFrame([(*r, "en", "web", len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i % 4 == 0)) for i in range(0, 400) if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r.doc_id: r.token_ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    coder = bpe.coder_for(bpe.read_ranks())
    text = lambda i: coder.decode(got[i]).decode()
    # null and empty texts are copies of each other
    assert set(got) == {i for i in range(400) if i % 4} | {500, 502, 503, 504, 505}
    assert got[500] == [] and text(502) == "before  after" and text(503) == "mail me at [EMAIL]" and text(504) == long_text and text(505) == copies
