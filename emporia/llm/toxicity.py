"""Toxicity scores by non-negative positive-unlabelled learning.

Confirmed toxic documents are the positive class.  All other training texts are unlabelled: most are
clean, some are toxic.  The classifier minimises the class-prior-corrected risk

    prior * R(positives as toxic) + max(0, R(unlabelled as clean) - prior * R(positives as clean))

whose second part estimates the risk on clean text without any clean label.  The part is held at
zero or above, so a flexible model cannot profit from driving it negative.

The model is a linear one over the words a text contains and the beginnings of its words, so it also
knows insults in forms it never saw.  It is fitted with numpy on the driver from a bounded sample, and
scores all documents in the tasks.  The sample's words are found and counted in tasks too; the driver
only gets the telling ones, and for each sampled text which of them it holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.lineage import stage
from emporia.llm.texts import LOWER, map_texts, read_documents

#: Most texts fitted on, for the toxic and for the unlabelled ones: those with the smallest hash of their id.
SAMPLE_TEXTS = 4000
#: Words and beginnings the model looks at: those whose share of texts differs most between the two samples.
WORDS = 1000
#: Bytes of the beginnings that count besides whole words.
BEGINNINGS = (4, 5, 6, 7)
FOLDS = 5

#: Punctuation ends words; letters of all alphabets, digits and apostrophes belong to them.
WORD_BYTES = bytes(b if chr(b).isalnum() and b < 128 or b == 39 or b >= 128 else 32 for b in LOWER)


def marks_of(text: bytes) -> set[bytes]:
    """A text's words, and the beginnings of longer ones, which end with a star."""
    words = set(text.translate(WORD_BYTES).split())
    return words.union(*({w[:n] + b"*" for w in words if len(w) > n} for n in BEGINNINGS))


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each telling word or beginning, and a bias."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: bytes) -> float:
        """From 0 to 1; 0.5 and more means toxic."""
        z = self.bias + sum(self.weights[w] for w in self.weights.keys() & marks_of(text))
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def fit(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and a bias from the share of toxic texts, and for texts of both kinds which marks they hold.

    Each text is a row of zeros and ones.
    """
    # of the same type as the weights, or each step would copy them
    x = [np.column_stack([rows, np.ones(len(rows))]).astype(float) for rows in (toxic, unlabelled)]
    w, mean, square = (np.zeros(toxic.shape[1] + 1) for _ in range(3))
    w[-1] = -1
    for step in range(1, steps + 1):
        # the sigmoid loss s(-z) of calling a text toxic, s(z) of calling it clean; both slopes are s(z) s(-z)
        chance = [1 / (1 + np.exp(-np.clip(rows @ w, -30, 30))) for rows in x]
        slope = [(c * (1 - c)) @ rows / len(rows) for c, rows in zip(chance, x)]
        clean_risk = chance[1].mean() - prior * chance[0].mean()
        clean_slope = slope[1] - prior * slope[0]
        # below zero the clean part is pushed back up instead of down
        gradient = -prior * slope[0] + clean_slope if clean_risk >= 0 else -clean_slope
        gradient[:-1] += 1e-4 * w[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w[:-1], float(w[-1]) - cutoff(*(rows @ w for rows in x), prior)


def cutoff(toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> float:
    """The margin to call toxic from that has the least prior-corrected share of errors; of equals, the middle."""
    edges = np.unique(np.concatenate([toxic, unlabelled]))
    middles = (edges[1:] + edges[:-1]) / 2
    if not len(middles):
        return 0.0
    found, flagged = (1 - np.searchsorted(np.sort(z), middles) / len(z) for z in (toxic, unlabelled))
    risk = prior * (1 - found) + np.maximum(0, flagged - prior * found)
    best = np.flatnonzero(risk <= risk.min() + 1e-12)
    return float((edges[best[0]] + edges[best[-1] + 1]) / 2)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fold whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def _marker() -> Callable[[list[bytes]], tuple]:
    return lambda texts: ([list(marks_of(t)) for t in texts],)


def _presence(marks: list[bytes], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (toxic, marks) to one bit for each of the given marks."""
    place = {mark: i for i, mark in enumerate(marks)}
    for batch in batches:
        rows = np.zeros((batch.num_rows, len(marks)), bool)
        for row, held in zip(rows, batch.column(1)):
            row[[place[m] for m in place.keys() & held.as_py()]] = True
        bits = pa.array([row.tobytes() for row in np.packbits(rows, axis=1)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), bits], ["toxic", "bits"])


def telling_marks(sampled: DataFrame, toxic: int, unlabelled: int, most: int = WORDS) -> list[bytes]:
    """The marks whose share of the (toxic, marks) rows is significantly higher or lower among the toxic ones."""
    counts = sampled.select("toxic", F.explode("marks").alias("mark")).groupBy("mark").agg(F.count_if("toxic").alias("p"), F.count_if(~F.col("toxic")).alias("u"))
    share = (F.col("p") + F.col("u")) / (toxic + unlabelled)
    spread = F.sqrt(share * (1 - share) * (1 / toxic + 1 / unlabelled)) + 1e-9
    z = F.abs(F.col("p") / toxic - F.col("u") / unlabelled) / spread
    # ties are broken by the mark, so equal samples give equal models
    found = counts.where("p + u >= 3").select("mark", z.alias("z")).where("z > 3").orderBy(F.desc("z"), "mark").limit(most)
    return [bytes(r.mark) for r in found.collect()]


def learn(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel:
    """A model from the labels (doc_id, toxic) outside the held-out fold.

    The class prior is the share of toxic labels there.  Missing labels are ignored.  Equal texts
    count once.  Without toxic or unlabelled texts, or anything that tells them apart, every score is
    the prior.
    """
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    prior = min(max(known.agg(F.avg("toxic")).first()[0] or 0.0, 1e-3), 1 - 1e-3)

    def sample(ids: DataFrame, toxic: bool) -> DataFrame:
        return ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_texts).select("doc_id", F.lit(toxic).alias("toxic"))

    chosen = sample(known.where("toxic = 1").select("doc_id"), True).union(sample(docs.where(~held_out()).select("doc_id"), False))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["toxic", "text"])
    sampled = stage(map_texts(texts, _marker, {"marks": "array<binary>"}, id_column="toxic"), "toxicity-sample")
    sizes = {r.toxic: r["count"] for r in sampled.groupBy("toxic").count().collect()}
    marks = telling_marks(sampled, sizes[True], sizes[False]) if len(sizes) == 2 else []
    if not marks:
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))
    rows = sampled.mapInArrow(partial(_presence, marks), "toxic boolean, bits binary").collect()
    held = [np.array([np.unpackbits(np.frombuffer(r.bits, np.uint8), count=len(marks)) for r in rows if r.toxic == side]) for side in (True, False)]
    weights, bias = fit(*held, prior)
    return ToxicityModel(dict(zip(marks, weights.tolist())), bias)


def _scorer(model: Broadcast) -> Callable[[list[bytes]], tuple]:
    return lambda texts: (list(map(model.value.score, texts)),)


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every document, from its whole text; a null text scores as an empty one."""
    return map_texts(docs, partial(_scorer, docs.sparkSession.sparkContext.broadcast(model)), {"score": "double"})


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents, all columns, that score below 0.5."""
    scored = toxicity(docs.select(F.struct(*docs.columns).alias("doc_id"), "text"), model)
    return scored.where(F.col("score") < 0.5).select("doc_id.*")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's score and prediction, and whether its label was kept from the model."""
    docs = read_documents(spark, sf_dir)
    scored = toxicity(docs, learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
