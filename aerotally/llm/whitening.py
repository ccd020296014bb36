"""Whitens vectors of whole numbers by a singular value decomposition.

Tasks centre their rows exactly and reduce them, block by block, to a triangular
factor R; the factors are merged in a tree, so only one of them reaches the
driver.  Householder reflections make R bidiagonal, the dqds algorithm finds its
singular values to high relative accuracy, and twisted factorisations give the
directions that belong to them.  The covariance itself, whose condition is the
square of R's, is never formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.batches import share_package

_EPS = np.finfo(float).eps
_TINY = np.finfo(float).tiny

# Transforms of one segment before it is given up.
_MAX_TRANSFORMS = 10_000

# Neighbouring values closer than this share of their size get vectors that are
# made orthogonal to each other.
_CLUSTER = 1e-5


def _reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """A unit vector v and the value s with (I - 2 v v') x = s e1."""
    size = np.linalg.norm(x)
    if size == 0:
        return np.zeros_like(x), 0.0
    value = -size if x[0] >= 0 else size
    v = x.copy()
    v[0] -= value
    return v / np.linalg.norm(v), value


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor W with r = Q B W'."""
    r, width = r.copy(), r.shape[1]
    right = np.eye(width)
    diagonal, upper = np.zeros(width), np.zeros(max(width - 1, 0))
    for k in range(width):
        v, diagonal[k] = _reflector(r[k:, k])
        r[k:, k + 1:] -= 2 * np.outer(v, v @ r[k:, k + 1:])
        if k + 1 < width:
            v, upper[k] = _reflector(r[k, k + 1:])
            r[k:, k + 1:] -= 2 * np.outer(r[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return diagonal, upper, right


def _transform(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, int]:
    """One dqds step, and the first place where the shift proved too large (or -1)."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return q, e, i
        new_q[i] = max(d + e[i], _TINY)
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
    new_q[-1] = d
    return new_q, new_e, len(e) if d < 0 else -1


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, largest first."""
    found, segments = [], [(diagonal ** 2, upper ** 2, 0.0)]
    while segments:
        q, e, shifted = segments.pop()
        for _ in range(_MAX_TRANSFORMS):
            cut = np.flatnonzero(e <= (10 * _EPS) ** 2 * (q[1:] + shifted))
            if len(cut) or len(q) == 1:
                break
            # the smaller eigenvalue of the last two rows is close to the smallest of all
            mean = (q[-2] + e[-1] + q[-1]) / 2
            shift = q[-2] * q[-1] / (mean + np.sqrt(max(mean * mean - q[-2] * q[-1], 0)))
            while True:
                new_q, new_e, failed = _transform(q, e, shift)
                if failed < 0:
                    break
                shift = shift / 4 if shift > _EPS * shifted + _TINY else 0.0
            q, e, shifted = new_q, new_e, shifted + shift
        else:
            raise ArithmeticError("singular values did not converge")
        if len(q) == 1:
            found.append(q[0] + shifted)
            continue
        edges = [0, *(cut + 1), len(q)]
        segments += [(q[a:b], e[a:b - 1], shifted) for a, b in zip(edges, edges[1:])]
    return np.sort(np.maximum(found, 0))[::-1]


class Twisted:
    """Twisted factorisation of B'B - value for a bidiagonal B."""

    def __init__(self, diagonal: np.ndarray, upper: np.ndarray, value: float):
        count = len(diagonal)
        d = np.maximum(diagonal ** 2, _TINY)
        link = upper * diagonal[:-1] / d[:-1]
        self.down, self.up = np.zeros(count - 1), np.zeros(count - 1)
        pivots_down, pivots_up = np.zeros(count), np.zeros(count)
        top, low = np.zeros(count), np.zeros(count)
        top[0], low[-1] = -value, d[-1] - value

        def pivot(x: float) -> float:  # moved by a rounding error of the value, if need be
            return x if abs(x) > _EPS * value else _EPS * value

        for i in range(count - 1):
            pivots_down[i] = pivot(top[i] + d[i])
            self.down[i] = d[i] * link[i] / pivots_down[i]
            top[i + 1] = self.down[i] * link[i] * top[i] - value
        for i in range(count - 2, -1, -1):
            pivots_up[i + 1] = pivot(d[i] * link[i] ** 2 + low[i + 1])
            ratio = d[i] / pivots_up[i + 1]
            self.up[i] = link[i] * ratio
            low[i] = low[i + 1] * ratio - value
        twist = top + low + value
        self.at = int(np.argmin(np.abs(twist)))
        self.pivots = np.where(np.arange(count) < self.at, pivots_down, pivots_up)
        self.pivots[self.at] = pivot(twist[self.at])

    def _outwards(self, x: np.ndarray) -> np.ndarray:
        for i in range(self.at - 1, -1, -1):
            x[i] -= self.down[i] * x[i + 1]
        for i in range(self.at, len(x) - 1):
            x[i + 1] -= self.up[i] * x[i]
        return x / np.linalg.norm(x)

    def vector(self) -> np.ndarray:
        """The vector that the smallest pivot belongs to."""
        start = np.zeros(len(self.pivots))
        start[self.at] = 1
        return self._outwards(start)

    def solve(self, x: np.ndarray) -> np.ndarray:
        """A step of inverse iteration from ``x``."""
        x = x.copy()
        for i in range(self.at):
            x[i + 1] -= self.down[i] * x[i]
        for i in range(len(x) - 2, self.at - 1, -1):
            x[i] -= self.up[i] * x[i + 1]
        x = x / self.pivots
        return self._outwards(x / np.abs(x).max())


def principal_directions(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues above rounding of r'r, and their unit vectors."""
    diagonal, upper, right = bidiagonalise(r)
    values = squared_singular_values(diagonal, upper)
    values = values[:count][values[:count] > (len(values) * _EPS) ** 2 * values[0]]
    vectors: list[np.ndarray] = []
    rng = np.random.default_rng(0)
    for at, value in enumerate(values):
        factors = Twisted(diagonal, upper, value)
        vector = factors.vector()
        near = [v for v, other in zip(vectors, values[:at]) if other - value <= _CLUSTER * value]
        if near:
            basis = np.array(near)
            for _ in range(3):
                rest = vector - basis.T @ (basis @ vector)
                if np.linalg.norm(rest) < 0.1:  # found before: start elsewhere
                    rest = rng.normal(size=len(vector))
                    rest -= basis.T @ (basis @ rest)
                vector = factors.solve(rest / np.linalg.norm(rest))
            for _ in range(2):
                vector = vector - basis.T @ (basis @ vector)
                vector /= np.linalg.norm(vector)
        vectors.append(vector)
    return values, right @ np.array(vectors).reshape(len(values), len(diagonal)).T


@dataclass(frozen=True)
class Centre:
    """Number of rows and the exact sum of each of their dimensions."""

    count: int
    sums: np.ndarray

    def deviations(self, batch: pa.RecordBatch) -> np.ndarray:
        """count * x - sums for every row x: its distance from the mean, as whole numbers."""
        flat = batch.column("x").flatten().to_numpy()
        return self.count * flat.reshape(batch.num_rows, -1) - self.sums


def _merged(blocks: Iterator[np.ndarray]) -> np.ndarray | None:
    factor = None
    for block in blocks:
        stacked = block if factor is None else np.concatenate([factor, block])
        factor = np.linalg.qr(stacked, mode="r")
    return factor


def triangular_factor(rows: DataFrame, block: Callable[[pa.RecordBatch], np.ndarray],
                      width: int) -> np.ndarray:
    """The square R of a QR decomposition of all rows, which ``block`` turns into matrices."""
    def pack(factor: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        if factor is not None:
            yield pa.RecordBatch.from_arrays([pa.array([factor.tobytes()], pa.binary())], ["r"])

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from pack(_merged(block(b) for b in batches if b.num_rows))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from pack(_merged(np.frombuffer(r, float).reshape(-1, width)
                                for b in batches for r in b.column("r").to_pylist()))

    factors = rows.mapInArrow(reduce_rows, "r binary")
    for tasks in (16, 1):
        factors = factors.repartition(tasks).mapInArrow(merge, "r binary")
    factor = np.frombuffer(factors.first()["r"], float).reshape(-1, width)
    return np.concatenate([factor, np.zeros((width - len(factor), width))])


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """Each vector in terms of the directions along which all vectors vary most.

    ``vectors`` has ``vec_id`` and ``x``, an array of whole numbers.  Returns per
    row and component ``vec_id``, ``component`` (from 1, by falling variance),
    ``n`` (number of rows), ``deviation`` (squared length of n * x - sum of all,
    exact), ``whitened`` (the projection of x - mean, scaled to variance one),
    ``explained`` (share of the whole variance) and ``identity_error``, the
    largest entry by which the covariance of ``whitened`` differs from the identity.

    Null or empty arrays and arrays with nulls take no part, nor do arrays of
    another length than most have (the longer one on a tie).  Repeated rows and
    null ids count like others.  Directions without variance have no rows, so
    equal vectors alone, or none, give an empty table.
    """
    spark = vectors.sparkSession
    share_package(spark)
    rows = vectors.where(F.forall("x", lambda v: v.isNotNull()) & (F.size("x") > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("x").cast("array<long>").alias("x"))
    schema = ("vec_id long, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    common = (rows.groupBy(F.size("x").alias("width")).count()
              .orderBy(F.desc("count"), F.desc("width")).first())
    if common is None:
        return spark.createDataFrame([], schema)
    width, count = common
    rows = rows.where(F.size("x") == width)
    sums = rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect()
    centre = Centre(count, np.array([total for _, total in sorted(sums)], np.int64))

    factor = triangular_factor(rows, lambda b: centre.deviations(b) / count, width)
    variances, directions = principal_directions(factor / np.sqrt(count), components)
    if not len(variances):
        return spark.createDataFrame([], schema)
    scaled = directions / np.sqrt(variances)
    explained = variances / ((factor ** 2).sum() / count)

    spread = triangular_factor(rows, lambda b: centre.deviations(b) / count @ scaled,
                               len(variances))
    error = float(np.abs(spread.T @ spread / count - np.eye(len(variances))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            deviations = centre.deviations(batch)
            if (deviations.astype(float) ** 2).sum(axis=1).max() > 9.2e18:
                raise OverflowError("squared deviations pass 64 bits")
            each, size = len(variances), batch.num_rows * len(variances)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(batch.num_rows), each))),
                pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(size, count)),
                pa.array(np.repeat((deviations ** 2).sum(axis=1), each)),
                pa.array((deviations / count @ scaled).ravel()),
                pa.array(np.tile(explained, batch.num_rows)),
                pa.array(np.full(size, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained",
                 "identity_error"])

    return rows.mapInArrow(project, schema)
