"""Embedding whitening: components without correlation and of equal spread.

Tasks add up the vectors and then their centred products; only sums, whose size depends on the number of
dimensions alone, leave them. The covariance is taken apart by spectral divide and conquer: the polar
factor of the covariance less a shift tells the directions of more variance than the shift from those of
less, and each side is split again until single components are left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
#: Entries become whole numbers of this many steps a unit, counted from ``ORIGIN``.
STEPS, ORIGIN = 64, 1_000_000
#: Components with less than this part of the largest one's variance have none but rounding.
NO_VARIANCE = 1e-12


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix by dynamically weighted Halley steps on QR factors.

    Each step maps singular values in [low, 1] as near to 1 as a rational function of degree three can.
    """
    size = len(a)
    x, low = a / max(np.linalg.norm(a), np.finfo(float).tiny), np.finfo(float).eps
    for _ in range(20):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        factor = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(size)]))[0]
        step = (q / r) * x + (p - q / r) / np.sqrt(r) * factor[:size] @ factor[size:].T
        moved, x, low = np.linalg.norm(step - x), (step + step.T) / 2, min(low * (p + q * low**2) / (1 + r * low**2), 1.0)
        if moved < 1e-8 and low > 1 - 1e-8:
            break
    return x


def split_spectrum(a: np.ndarray) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first columns span the larger eigenvalues of ``a``, and how many they are."""
    diagonal = np.sort(np.diag(a))
    shifts = [np.median(diagonal), np.mean(diagonal), *np.linspace(diagonal[0], diagonal[-1], 7)[1:-1]]
    best = None
    for shift in shifts:
        projector = (polar_factor(a - shift * np.eye(len(a))) + np.eye(len(a))) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < len(a):
            continue
        # The projector's own columns, the longest first, span its range.
        order = np.argsort(-np.diag(projector))
        basis = np.linalg.qr(projector[:, order[:rank]])[0]
        basis = np.linalg.qr(projector @ basis)[0]
        basis = np.linalg.qr(np.hstack([basis, np.eye(len(a))]))[0]
        leak = np.linalg.norm(basis[:, rank:].T @ a @ basis[:, :rank])
        if best is None or leak < best[0]:
            best = leak, basis, rank
        if leak <= 1e-14 * np.linalg.norm(a) * len(a):
            break
    return best[1:] if best else (np.eye(len(a)), 1)


def components(a: np.ndarray, scale: float | None = None) -> np.ndarray:
    """Unit eigenvectors of a symmetric matrix as columns, by falling eigenvalue."""
    scale = np.linalg.norm(a) if scale is None else scale
    if len(a) == 1 or np.linalg.norm(a - np.diag(np.diag(a))) <= 1e-15 * scale:
        return np.eye(len(a))[:, np.argsort(-np.diag(a), kind="stable")]
    if len(a) == 2:
        turn = np.arctan2(2 * a[0, 1], a[0, 0] - a[1, 1]) / 2
        return np.array([[np.cos(turn), -np.sin(turn)], [np.sin(turn), np.cos(turn)]])
    basis, rank = split_spectrum(a)
    sides = [basis[:, :rank], basis[:, rank:]]
    return np.hstack([side @ components(side.T @ a @ side, scale) for side in sides])


def whole_numbers(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * flat).astype(np.int64).reshape(-1, size) + ORIGIN


def summed(vectors: DataFrame, size: int, terms: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """The sum of ``terms`` over blocks of vectors: each task gives one row for each row of its own sum."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = terms(whole_numbers(batch.column(0), size))
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total)), pa.int32()), "sums": pa.array(list(total))})

    number = "long" if kind is int else "double"
    rows = vectors.select("embedding").mapInArrow(of_task, f"row int, sums array<{number}>")
    sums = rows.select("row", F.posexplode("sums").alias("place", "value")).groupBy("row", "place").agg(F.sum("value").alias("value"))
    found = sorted(tuple(r) for r in sums.collect())
    return np.array([value for _, _, value in found], kind).reshape(found[-1][0] + 1, -1)


@dataclass
class Whitening:
    """What whitens a vector: ``(x - total / count) @ projection``."""

    count: int
    total: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.count * x - self.total) / self.count

    @classmethod
    def fit(cls, vectors: DataFrame, size: int, keep: int = COMPONENTS) -> Whitening:
        """Fit to all vectors; the passes give the mean, the covariance and the covariance of the whitened vectors."""
        first = summed(vectors, size, lambda x: np.vstack([x.sum(axis=0), np.full(size, len(x))]), int)
        count, total = int(first[1, 0]), first[0]
        fitted = cls(count, total, np.eye(size), np.ones(size), 0.0)

        def products(x: np.ndarray) -> np.ndarray:
            centred = fitted.centred(x) @ fitted.projection
            return centred.T @ centred

        covariance = summed(vectors, size, products, float) / count
        covariance = (covariance + covariance.T) / 2
        basis = components(covariance)
        variance = np.einsum("ij,ij->j", basis, covariance @ basis)
        order = np.argsort(-variance, kind="stable")[:keep]
        basis, variance = basis[:, order], variance[order]
        varied = variance > NO_VARIANCE * max(variance[0], 0)
        fitted.projection = basis * np.where(varied, 1 / np.sqrt(np.where(varied, variance, 1)), 0)
        fitted.explained = variance / (np.trace(covariance) or 1)
        whitened = summed(vectors, size, products, float) / count
        fitted.identity_error = float(np.abs(whitened - np.diag(varied.astype(float))).max())
        return fitted


def deviations(x: np.ndarray, count: int, total: np.ndarray) -> pa.Array:
    """Sum over the dimensions of ``(count * x - total)^2``, exact; null where it does not fit 64 bits."""
    apart = count * x - total
    fits = np.square(apart.astype(np.float64)).sum(axis=1) < 2.0**63 * 0.999
    return pa.array(np.square(apart).sum(axis=1), pa.int64(), mask=~fits)


def usable_vectors(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """``vec_id, embedding`` of the rows whose vector has only finite entries and the most common length, and that length."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    vectors = embeddings.select("vec_id", "embedding").where(finite & (F.size("embedding") > 0))
    common = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    return vectors.where(F.size("embedding") == size), size


def whiten(embeddings: DataFrame, keep: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each vector's ``keep`` largest components.

    The model is fitted to every usable vector. Null vectors, those with a null or non-finite entry and those
    of an unusual length are left out; repeated rows count as often as they occur. A component without
    variance is 0 for all rows. ``identity_error`` is the largest difference between the covariance of the whitened vectors,
    measured on all of them, and the identity. An empty table gives an empty result; other columns are ignored.
    """
    spark = embeddings.sparkSession
    vectors, size = usable_vectors(embeddings)
    schema = "vec_id long, n long, deviation long, whitened array<double>"
    if size == 0:
        fitted = Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    else:
        fitted = Whitening.fit(vectors, size, keep)
    sent = spark.sparkContext.broadcast(fitted)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            x = whole_numbers(batch.column(1), size)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.full(len(x), model.count)),
                    deviations(x, model.count, model.total),
                    pa.array(list(model.centred(x) @ model.projection), pa.list_(pa.float64())),
                ],
                ["vec_id", "n", "deviation", "whitened"],
            )

    explained = F.array(*[F.lit(float(e)) for e in fitted.explained])
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(apply, schema)
    return rows.select("vec_id", "n", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).cast("double").alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
