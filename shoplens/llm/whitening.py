"""Whitens vectors: centred, turned onto their principal components and scaled to unit variance.

The spectrum of the vectors' scatter is kept up to date one vector at a time.
Adding ``u u'`` to a matrix with known eigenvalues moves them to the roots of a
secular equation, one between each two old ones; eigenvalues that ``u`` doesn't
touch, or that are equal, are set aside first (deflation).  Each task follows its
own vectors, spectra are joined by the same update, and a last pass over all
vectors (Rayleigh-Ritz) removes what rounding has added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.workers import prepare_workers

EPS = float(np.finfo(float).eps)
#: Tasks that join the spectra of all others; the driver joins theirs.
JOINERS = 16
SPECTRUM = "n long, sums array<double>, mean array<double>, spread array<double>, axes array<double>"


@np.errstate(divide="ignore", invalid="ignore")
def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots x of ``1 + sum(weights / (poles - x)) = 0`` for rising poles and positive weights.

    Also returns ``poles - root`` as a matrix, a row for each root.  A root is
    found as its distance from the nearer pole, so these differences keep
    their precision however close it lies.
    """
    k = len(poles)
    at, ends = np.arange(k), np.append(poles[1:], poles[-1] + weights.sum())
    half = (ends - poles) / 2
    right = 1 + (weights / (poles - (poles + half)[:, None])).sum(1) < 0
    right[-1] = False
    origin = np.where(right, ends, poles)
    low, high = np.where(right, -half, 0), np.where(right, 0, half)
    high[-1] *= 2
    from_origin, end = poles - origin[:, None], ends - origin
    lower, ones = np.tri(k), np.ones(k)
    x = np.where(right, low, high)
    for _ in range(80):
        apart = from_origin - x[:, None]
        terms = weights / apart
        value = 1 + terms @ ones
        terms /= apart
        below, slope = (terms * lower) @ ones, terms @ ones
        high, low = np.where(value > 0, x, high), np.where(value > 0, low, x)
        # Interpolates with the two poles around the root; their weights match the slopes on either side.
        left, after = apart[at, at], end - x
        both = left * after
        a, b, c = (left + after) * value - both * slope, both * value, value - left * below - after * (slope - below)
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        moved = x + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        moved = np.where((moved == x) | ((moved > low) & (moved < high)), moved, (low + high) / 2)
        step, x = np.abs(moved - x), moved
        # Steps shrink quadratically, so the next one would be below the precision of numbers.
        if (step <= 1e-8 * np.abs(x)).all():
            break
    return origin + x, from_origin - x[:, None]


class Spectrum:
    """Number, sums, mean and scatter of vectors, the scatter as ``spread`` (rising) along ``axes`` (columns)."""

    def __init__(self, width: int):
        self.n, self.sums, self.mean = 0, np.zeros(width), np.zeros(width)
        self.spread, self.axes = np.zeros(width), np.eye(width)

    def stretch(self, u: np.ndarray) -> None:
        """Adds ``u u'`` to the scatter."""
        part = u @ self.axes
        rise = part @ part
        if not rise:
            return
        least = 8 * EPS * (self.spread[-1] + rise)
        # Equal values: within their common space, one axis is turned towards u and the others away from it.
        near = np.diff(self.spread) <= least
        if near.any():
            edges = np.flatnonzero(np.diff(np.concatenate([[False], near, [False]]).astype(int)))
            for first, last in zip(edges[::2], edges[1::2] + 1, strict=True):
                mirror = part[first:last].copy()
                length = np.sqrt(mirror @ mirror)
                if length:
                    sign = 1.0 if mirror[0] >= 0 else -1.0
                    mirror[0] += sign * length
                    self.axes[:, first:last] -= np.outer(self.axes[:, first:last] @ mirror, mirror) * (2 / (mirror @ mirror))
                    part[first:last] = 0
                    part[first] = -sign * length
        moving = np.flatnonzero(np.abs(part) * np.sqrt(rise) > least)
        if not len(moving):
            return
        poles = self.spread[moving]
        roots, apart = secular_roots(poles, part[moving] ** 2)
        # Weights for which these roots are exact, so that the new axes are orthogonal.
        between = poles[:, None] - poles
        np.fill_diagonal(between, 1)
        weights = np.sqrt(np.abs(np.prod(apart / between, axis=0)))
        turned = np.copysign(weights, part[moving]) / apart
        turned /= np.sqrt((turned * turned).sum(1))[:, None]
        self.axes[:, moving] = self.axes[:, moving] @ turned.T
        self.spread[moving] = roots
        order = np.argsort(self.spread, kind="stable")
        if (order[1:] < order[:-1]).any():
            self.spread, self.axes = self.spread[order], self.axes[:, order]

    def add(self, vector: np.ndarray) -> None:
        apart = vector - self.mean
        self.n += 1
        self.sums += vector
        self.mean = self.mean + apart / self.n
        self.stretch(apart * np.sqrt((self.n - 1) / self.n))

    def join(self, other: Spectrum) -> None:
        """Takes in the vectors of ``other``."""
        n = self.n + other.n
        if other.n:
            for length, axis in zip(np.sqrt(np.maximum(other.spread, 0)), other.axes.T, strict=True):
                self.stretch(length * axis)
            apart = other.mean - self.mean
            self.stretch(apart * np.sqrt(self.n / n * other.n))
            self.n, self.sums, self.mean = n, self.sums + other.sums, self.mean + apart * (other.n / n)

    def record(self) -> pa.RecordBatch:
        parts = (self.sums, self.mean, self.spread, self.axes.ravel())
        return pa.RecordBatch.from_arrays([pa.array([self.n], pa.int64()), *(pa.array([p], pa.list_(pa.float64())) for p in parts)], ["n", "sums", "mean", "spread", "axes"])

    @staticmethod
    def of(n: int, sums: list, mean: list, spread: list, axes: list) -> Spectrum:
        out = Spectrum(len(sums))
        out.n, out.sums, out.mean, out.spread, out.axes = n, np.array(sums), np.array(mean), np.array(spread), np.array(axes).reshape(len(sums), -1)
        return out


def usable(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors with ``width`` finite entries as a matrix, and the places where they stand."""
    fits = np.asarray(pc.fill_null(pc.equal(pc.list_value_length(vectors), width or -1), False))
    entries = vectors.filter(pa.array(fits)).flatten().cast(pa.float64(), safe=False)
    matrix = entries.to_numpy(zero_copy_only=False).reshape(int(fits.sum()), width)
    finite = np.isfinite(matrix).all(1)
    return matrix[finite], np.flatnonzero(fits)[finite]


@dataclass
class Whitening:
    """What turns vectors into white ones; ``axes`` has a column for each component, by falling ``variances``."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    def apply(self, table: DataFrame, vector: str, components: int | None = None) -> DataFrame:
        """``table`` with ``whitened``, the vector's first components; rows without a usable vector go.

        A component without variance is null.  A column that is already called
        ``whitened`` is replaced.
        """
        prepare_workers(table.sparkSession)
        mean, width = self.mean, len(self.sums)
        kept = slice(components)
        flat = self.variances[kept] <= EPS * width * self.variances.sum()
        turn = self.axes[:, kept] / np.sqrt(np.where(flat, np.inf, self.variances[kept]))

        @F.arrow_udf("array<double>")
        def whitened(vectors: pa.Array) -> pa.Array:
            matrix, places = usable(vectors, width)
            white = ((matrix - mean) @ turn).ravel()
            values = pa.array(white, mask=np.tile(flat, len(matrix)))
            rows = pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1) * turn.shape[1], pa.int32()), values)
            wanted = np.full(len(vectors), -1)
            wanted[places] = np.arange(len(places))
            return rows.take(pa.array(wanted, mask=wanted < 0))

        return table.withColumn("whitened", whitened(F.col(vector))).where("whitened IS NOT NULL")


def fit_whitening(table: DataFrame, vector: str) -> Whitening:
    """The whitening of all usable vectors in an array column.

    A vector is usable if all its entries are finite numbers and it has as many
    as most vectors have; others, and null ones, are passed over.  Repeated
    rows count as often as they occur.  A table without a usable vector gives a
    whitening of width 0, which keeps no row.  The work for a vector grows with
    the cube of its width.
    """
    spark = table.sparkSession
    prepare_workers(spark)
    vectors = table.select(F.col(vector).alias("vector"))
    widths = vectors.where(F.size("vector") > 0).groupBy(F.size("vector").alias("width")).count()
    most = widths.orderBy(F.desc("count"), "width").first()
    width = most["width"] if most else 0

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum(width)
        for batch in batches:
            for row in usable(batch.column(0), width)[0]:
                spectrum.add(row)
        if spectrum.n:
            joiner = pa.array([TaskContext.get().partitionId() % JOINERS], pa.int32())
            yield spectrum.record().append_column("joiner", joiner)

    def joined(_: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum(width)
        for batch in batches:
            for row in batch.to_pylist():
                row.pop("joiner")
                spectrum.join(Spectrum.of(**row))
        yield spectrum.record()

    total = Spectrum(width)
    if width:
        spectra = vectors.mapInArrow(follow, f"{SPECTRUM}, joiner int").groupBy("joiner").applyInArrow(joined, SPECTRUM)
        for row in sorted(spectra.collect()):
            total.join(Spectrum.of(*row))
    if not total.n:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    mean, axes = total.sums / total.n, np.linalg.qr(total.axes)[0]

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((width, width))
        for batch in batches:
            part = (usable(batch.column(0), width)[0] - mean) @ axes
            scatter += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array([scatter.ravel()], pa.list_(pa.float64()))], ["scatter"])

    cells = vectors.mapInArrow(turned, "scatter array<double>").select(F.posexplode("scatter")).groupBy("pos").agg(F.sum("col").alias("cell"))
    scatter = np.array([cell for _, cell in sorted(cells.collect())]).reshape(width, width)
    variances, turn = np.linalg.eigh((scatter + scatter.T) / 2 / total.n)
    return Whitening(total.n, total.sums, np.maximum(variances[::-1], 0), axes @ turn[:, ::-1])
