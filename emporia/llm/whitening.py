"""Whitening embeddings by an incremental eigendecomposition.

Vectors are rounded down to whole multiples of 1/256, so counts and sums are exact.  The
decomposition is fitted on the distinct vectors, in three steps:

1. Every partition keeps the eigenvalues and eigenvectors of its own scatter and takes in vectors in
   blocks.  A block is centred and reduced, by an orthogonal transformation, to no more vectors than
   they have entries, with the same scatter.  Each of these, and the distance between the block's mean
   and the mean so far, changes the scatter by a matrix of rank one; the new eigenvalues are the roots
   of a secular equation between the old ones.  Directions that an update does not touch, and equal
   eigenvalues, are deflated first.
2. The partitions' results are combined in a tree.  One scatter joins another as a series of rank-one
   updates too: its scaled eigenvectors, and the distance between the two means.
3. The eigenvectors found span the whole space up to rounding errors.  One more pass takes the
   covariance within that basis, and the eigenvectors of this nearly diagonal matrix turn the basis
   into the final components (Rayleigh-Ritz).

Only matrices of the embedding's width leave the partitions, never vectors.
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

#: Steps into which a unit is cut.
STEPS = 256
COMPONENTS = 4
#: Vectors taken in at a time, for each of their entries.
BLOCK = 32
#: Spectra that one task combines.
FAN_IN = 8
EPS = np.finfo(float).eps
#: Secular steps after which roots are taken as they are; they settle in about five.
MOST_STEPS = 40
SPECTRUM = "part long, n long, sums array<long>, values array<double>, vectors array<double>"


def secular_roots(d: np.ndarray, z2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues of diag(d) + z z', and their distances d[j] - root[i] as a matrix.

    ``d`` ascends strictly and ``z2``, the squares of z, are positive.  Root i lies between d[i] and
    d[i + 1], the last one at most the sum of ``z2`` above the last d.  Each is kept as a distance
    from the nearer of its two ends, so that close roots keep their digits.
    """
    ends = np.append(d[1:], d[-1] + 2 * z2.sum())
    middle = (ends - d) / 2
    right = 1 + (1 / (d - (d + middle)[:, None])) @ z2 < 0
    right[-1] = False
    origin = np.where(right, ends, d)
    low, high = np.where(right, -middle, 0.0), np.where(right, 0.0, middle)
    high[-1] *= 2
    gaps, left_poles = d - origin[:, None], np.tri(len(d))
    at = (low + high) / 2
    for _ in range(MOST_STEPS):
        inverse = 1 / (gaps - at[:, None])
        value = 1 + inverse @ z2
        inverse *= inverse
        slope, left_slope = inverse @ z2, (inverse * left_poles) @ z2
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        # a function with the two nearest poles and the same value and slopes has its root near by
        to_left, to_right = d - origin - at, ends - origin - at
        c = value - left_slope * to_left - (slope - left_slope) * to_right
        a, b = (to_left + to_right) * value - to_left * to_right * slope, to_left * to_right * value
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            new = at + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        # each step doubles the digits, so a root that hardly moves is exact afterwards
        settled = np.abs(new - at) <= 1e-8 * np.abs(at)
        at = np.where(settled | (new > low) & (new < high), new, (low + high) / 2)
        if settled.all():
            break
    return origin + at, gaps - at[:, None]


class Spectrum:
    """Number, sums and eigendecomposed scatter of some vectors of whole numbers."""

    def __init__(self, sums: np.ndarray, n: int = 0, values: np.ndarray | None = None, vectors: np.ndarray | None = None):
        self.sums, self.n = sums, n
        self.values = np.zeros(0) if values is None else values
        self.vectors = np.zeros((len(sums), 0)) if vectors is None else vectors

    def take_in(self, n: int, sums: np.ndarray, rows: np.ndarray) -> None:
        """Add n vectors, given their sums and any rows with the same scatter about zero as theirs about their mean."""
        if self.n and n:
            self.update((sums / n - self.sums / self.n) * np.sqrt(self.n * (n / (self.n + n))))
        for row in rows:
            self.update(row)
        self.sums, self.n = self.sums + sums, self.n + n

    def add(self, block: np.ndarray) -> None:
        """Take in some vectors, one a row."""
        sums = block.sum(0)
        self.take_in(len(block), sums, np.linalg.qr(block - sums / len(block), "r"))

    def join(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum."""
        self.take_in(other.n, other.sums, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)

    def update(self, v: np.ndarray) -> None:
        """The decomposition of the scatter plus v v'."""
        z = self.vectors.T @ v
        if len(self.values) < len(v):
            rest = v - self.vectors @ z
            rest -= self.vectors @ (self.vectors.T @ rest)
            size = np.linalg.norm(rest)
            if size > 1e-10 * np.linalg.norm(v):
                self.vectors = np.column_stack([self.vectors, rest / size])
                self.values, z = np.append(self.values, 0.0), np.append(z, size)
        if not z.any():
            return
        order = np.argsort(self.values, kind="stable")
        d, z, vectors = self.values[order], z[order], self.vectors[:, order]
        least = 8 * EPS * max(d[-1], z @ z)
        # of two equal eigenvalues, one can be turned away from v
        for i in np.flatnonzero(np.diff(d) <= least):
            length = np.hypot(z[i], z[i + 1])
            if length > 0:
                c, s = z[i + 1] / length, z[i] / length
                vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
                z[i], z[i + 1] = 0.0, length
        touched = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > least)
        if len(touched):
            poles = d[touched]
            roots, gaps = secular_roots(poles, z[touched] ** 2)
            # weights that fit the rounded roots exactly give orthogonal eigenvectors
            between = poles[:, None] - poles
            np.fill_diagonal(between, 1.0)
            weights = np.copysign(np.sqrt(np.abs(np.prod(gaps / between, axis=0))), z[touched])
            turn = weights / gaps
            turn /= np.linalg.norm(turn, axis=1)[:, None]
            vectors[:, touched] = vectors[:, touched] @ turn.T
            d[touched] = roots
        self.values, self.vectors = d, vectors

    def row(self, part: int) -> tuple:
        return part, self.n, self.sums, self.values, self.vectors.ravel()


def _spectra(spectra: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.float64())]
    columns = list(zip(*spectra)) if spectra else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], ["part", "n", "sums", "values", "vectors"])


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The rows of an array column as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _decompose(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (part, x) to one spectrum of all vectors of the task."""
    spectrum, part = Spectrum(np.zeros(width, np.int64)), 0
    for batch in batches:
        vectors = matrix(batch.column(1), width)
        for at in range(0, len(vectors), BLOCK * width):
            spectrum.add(vectors[at : at + BLOCK * width])
        part = batch.column(0)[0].as_py() if batch.num_rows else part
    yield _spectra([spectrum.row(part)] if spectrum.n else [])


def _combiner(width: int) -> Callable[[pa.Table], pa.Table]:
    def combine(table: pa.Table) -> pa.Table:
        """One spectrum from all that share a part."""
        whole = Spectrum(np.zeros(width, np.int64))
        for row in table.to_pylist():
            values = np.array(row["values"])
            whole.join(Spectrum(np.array(row["sums"]), row["n"], values, np.array(row["vectors"]).reshape(width, len(values))))
        return pa.Table.from_batches([_spectra([whole.row(table["part"][0].as_py())])])

    return combine


def _products(shared: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From vectors to the task's sum of products of their coordinates, centred first, in a given basis."""
    mean, basis = shared.value
    total = np.zeros((basis.shape[1], basis.shape[1]))
    for batch in batches:
        coordinates = (matrix(batch.column(0), len(mean)) - mean) @ basis
        total += coordinates.T @ coordinates
    yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["products"])


def covariance(vectors: DataFrame, n: int, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The covariance, over the n ``vectors``, of their coordinates in a basis; tasks add up their parts entry by entry."""
    shared = vectors.sparkSession.sparkContext.broadcast((mean, basis))
    sums = vectors.mapInArrow(partial(_products, shared), "products array<double>").select(F.posexplode("products")).groupBy("pos").agg(F.sum("col").alias("total"))
    flat = np.zeros(basis.shape[1] ** 2)
    for row in sums.collect():
        flat[row.pos] = row.total
    return flat.reshape(basis.shape[1], -1) / n


@dataclass(frozen=True)
class Whitening:
    """Unit eigenvectors by falling eigenvalue, as columns, with what their fit measured."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float


def steps_of(vector: str) -> Column:
    """A vector in whole steps, rounded down; null if it is null or holds null or non-finite entries."""
    entry = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return F.when(~F.exists(vector, entry), F.transform(vector, lambda c: F.floor(STEPS * c.cast("double"))))


def fit(vectors: DataFrame, width: int, components: int = COMPONENTS) -> Whitening | None:
    """The leading components of distinct vectors ``x`` of whole numbers; null without any spread."""
    numbered = vectors.select(F.spark_partition_id().cast("long").alias("part"), "x")
    spectra = stage(numbered.mapInArrow(partial(_decompose, width), SPECTRUM), "spectra")
    while spectra.count() > 1:
        # neighbours meet, so each round leaves a fraction of the spectra
        grouped = spectra.withColumn("part", F.floor(F.col("part") / FAN_IN))
        spectra = stage(grouped.groupBy("part").applyInArrow(_combiner(width), SPECTRUM), "spectra")
    whole = spectra.first()
    if whole is None or not whole["values"]:
        return None
    n, sums = whole.n, np.array(whole.sums)
    mean, basis = sums / n, np.array(whole.vectors).reshape(width, -1)
    within, turn = np.linalg.eigh(covariance(vectors, n, mean, basis))
    kept = [i for i in range(len(within))[::-1] if within[i] > width * EPS * within[-1]][:components]
    chosen, values = basis @ turn[:, kept], within[kept]
    # of the two signs, the one that makes the largest entry positive
    chosen /= np.linalg.norm(chosen, axis=0) * np.sign(chosen[np.abs(chosen).argmax(0), range(len(kept))])
    error = np.abs(covariance(vectors, n, mean, chosen / np.sqrt(values)) - np.eye(len(kept))).max()
    return Whitening(n, sums, chosen, values, float(within.sum()), float(error))


def _whitener(model: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (id, x) to one row per vector and component."""
    fitted: Whitening = model.value
    scaled, k = fitted.components / np.sqrt(fitted.eigenvalues), len(fitted.eigenvalues)
    for batch in batches:
        x = matrix(batch.column(1), len(fitted.sums))
        from_mean = fitted.n * x - fitted.sums
        columns = [
            batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
            pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
            pa.array(np.repeat((from_mean * from_mean).sum(1), k)),
            pa.array(((x - fitted.sums / fitted.n) @ scaled).ravel()),
            pa.array(np.tile(fitted.eigenvalues / fitted.trace, len(x))),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["id", "component", "deviation", "whitened", "explained"])


def whiten(rows: DataFrame, id_column: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) for every vector and leading component.

    ``whitened`` is the vector's distance from the mean along the component, in standard deviations;
    ``explained`` is the component's share of the variance.  ``n`` counts the distinct vectors fitted
    on, and ``deviation`` is the squared distance from their mean times n squared, in whole steps.

    Vectors that are null, or hold null or non-finite entries, have no rows, nor have vectors whose
    length differs from that of most distinct ones.  Repeated rows and rows without an id are whitened like others
    but fitted on once.  Components without spread are left out, so equal vectors alone give no rows.
    """
    spark = rows.sparkSession
    points = rows.select(F.col(id_column).alias("id"), steps_of(vector).alias("x")).where("x IS NOT NULL")
    vectors = stage(points.select("x").distinct(), "vectors")
    common = vectors.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = common.width if common else 0
    points, vectors = (frame.where(F.size("x") == width) for frame in (points, vectors))
    fitted = fit(vectors, width, components) if width else None
    kind = rows.schema[id_column].dataType.simpleString()
    if fitted is None:
        made = spark.createDataFrame([], f"id {kind}, component int, deviation long, whitened double, explained double")
        n, error = 0, 0.0
    else:
        model = spark.sparkContext.broadcast(fitted)
        made = points.mapInArrow(partial(_whitener, model), f"id {kind}, component int, deviation long, whitened double, explained double")
        n, error = fitted.n, fitted.identity_error
    measured = [F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error")]
    return made.select(F.col("id").alias(id_column), "component", *measured)


def embedding_whitening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's coordinates along the four leading components, whitened."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
