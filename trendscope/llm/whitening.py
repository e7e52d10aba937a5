"""Whitening vectors: turning them so that their parts are uncorrelated and of equal spread.

The directions are the right singular vectors of the centred vectors.  Each task reduces its vectors to
a small triangle by QR, block after block, and triangles reduce each other, so whatever the number of
vectors one triangle of their length is left.  Its singular values and vectors come from:

1. Householder reflections, which turn the triangle into a bidiagonal matrix;
2. dqds, a quotient-difference iteration with shifts, which finds even tiny singular values to full
   relative accuracy;
3. twisted factorisations, which give the vector of each value without iterating.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendscope.workspace import stored

#: Entries are rounded down to whole multiples of one part in so many.
STEPS = 256
#: Triangles left for the driver to join.
LAST_TRIANGLES = 16
TINY = np.finfo(float).tiny
EPS = np.finfo(float).eps


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor V of ``r = U B V'``, by Householder reflections."""
    b, n = r.astype(float), len(r)
    v = np.eye(n)

    def mirror(x: np.ndarray) -> np.ndarray:
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        return u / (np.linalg.norm(u) or 1)

    for k in range(n):
        u = mirror(b[k:, k])
        b[k:, k:] -= 2 * np.outer(u, u @ b[k:, k:])
        if k < n - 2:
            u = mirror(b[k, k + 1:])
            b[k:, k + 1:] -= 2 * np.outer(b[k:, k + 1:] @ u, u)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ u, u)
    return b.diagonal().copy(), b.diagonal(1).copy(), v


def dqds(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first."""
    q, e = (diagonal ** 2).tolist(), [*(upper ** 2).tolist(), 0.0]
    found, total = [], 0.0  # total: the shifts taken off so far
    while q:
        n = len(q)
        if n == 1 or e[n - 2] <= EPS ** 2 * (total + q[-1]) or e[n - 2] <= TINY:
            found.append(total + q.pop())
            e = [*e[:n - 2], 0.0]
            if len(q) > 1 and 1.5 * q[0] < q[-1]:  # small values belong at the end
                q, e = q[::-1], [*e[len(q) - 2::-1], 0.0]
            continue
        # The smaller eigenvalue of the last two rows is a good shift unless it is too large.
        a, b, c = q[-2] + (e[n - 3] if n > 2 else 0.0), q[-2] * e[n - 2], q[-1] + e[n - 2]
        shift = max(0.0, (a + c) / 2 - np.hypot((a - c) / 2, np.sqrt(b)))
        while True:
            new_q, new_e, d = [], [], q[0] - shift
            for k in range(n - 1):
                if d < 0:
                    break
                new_q.append(max(d + e[k], TINY))
                ratio = q[k + 1] / new_q[k]
                new_e.append(e[k] * ratio)
                d = d * ratio - shift
            if d >= 0:
                break
            shift = shift / 4 if shift > EPS * (total + q[-1]) else 0.0  # without a shift this never fails
        q, e, total = [*new_q, d], [*new_e, 0.0], total + shift
    return np.sort(found)[::-1]


def twisted(diagonal: np.ndarray, upper: np.ndarray, value: float, others: np.ndarray) -> np.ndarray:
    """Unit eigenvector of ``B'B`` for an eigenvalue, at right angles to ``others`` (columns).

    The matrix less the value is factorised from the top and from the bottom.  Where the two meet,
    at a row of least remainder, both halves of the vector follow by substitution.  Of equal
    eigenvalues, the row is taken that leads furthest away from the vectors found before.
    """
    n, floor = len(diagonal), EPS * np.abs(diagonal).max()
    a = np.where(np.abs(diagonal) > floor, diagonal, floor)
    d, ratio = a ** 2, np.append(upper / a[:-1], 0.0)
    top, bottom = np.full(n, -value), np.full(n, d[-1] - value)
    down, up = np.zeros(n), np.zeros(n)
    for k in range(n - 1):
        pivot = top[k] + d[k] or floor ** 2
        down[k] = d[k] * ratio[k] / pivot
        top[k + 1] = down[k] * ratio[k] * top[k] - value
    for k in range(n - 2, -1, -1):
        below = bottom[k + 1] or floor ** 2
        pivot = d[k] * ratio[k] ** 2 + below or floor ** 2
        up[k] = d[k] * ratio[k] / pivot
        bottom[k] = below * d[k] / pivot - value
    best, length = np.zeros(n), 0.0
    for meet in np.argsort(np.abs(top + bottom + value), kind="stable")[:2 * others.shape[1] + 1]:
        z = np.zeros(n)
        z[meet] = 1.0
        for k in range(meet - 1, -1, -1):
            z[k] = -down[k] * z[k + 1]
        for k in range(meet, n - 1):
            z[k + 1] = -up[k] * z[k]
        z /= np.linalg.norm(z)
        for _ in range(2):
            z -= others @ (others.T @ z)
        if np.linalg.norm(z) > length:
            best, length = z / np.linalg.norm(z), np.linalg.norm(z)
        if length > 0.5:
            break
    return best


def directions(triangle: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of ``R'R`` and their vectors as columns; none for values of 0."""
    diagonal, upper, v = bidiagonal(triangle)
    values = dqds(diagonal, upper)[:count]
    values = values[values > len(v) * EPS * values.max(initial=0)]
    found = np.zeros((len(v), 0))
    for value in values:
        found = np.column_stack([found, twisted(diagonal, upper, value, found)])
    return values, v @ found


@dataclass(frozen=True)
class Whitening:
    """How to whiten vectors in steps: size and sums of the fitted list, and its directions."""

    n: int
    sums: np.ndarray
    values: np.ndarray  # eigenvalues of the covariance, largest first
    vectors: np.ndarray  # a column for each value
    trace: float

    def parts(self, steps: np.ndarray) -> np.ndarray:
        """Whitened parts of the vectors in the rows of ``steps``."""
        return (self.n * steps - self.sums) / self.n @ self.vectors / np.sqrt(self.values)


def in_steps(vector: str) -> F.Column:
    """Entries rounded down to whole steps; null if there are none or any is null or not finite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def rows_in(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def triangles(vectors: DataFrame, shift: np.ndarray) -> DataFrame:
    """The rows of one triangle for each task: QR of all its ``vectors``, less ``shift``."""
    length = len(shift)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, length))
        for batch in batches:
            r = np.linalg.qr(np.vstack([r, rows_in(batch.column(0), length) - shift]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array(r.tolist(), pa.list_(pa.float64()))], ["vector"])

    return vectors.mapInArrow(reduce, "vector array<double>")


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Whitening by the stored column ``x`` of different vectors of one length; None without vectors."""
    sums = vectors.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("col").alias("n"))
    sums = sums.orderBy("pos").collect()  # one row for each dimension
    if not sums:
        return None
    n, total = sums[0]["n"], np.array([r["sum"] for r in sums])
    small = triangles(vectors, total / n).repartition(LAST_TRIANGLES)
    rows = [r["vector"] for r in triangles(small, np.zeros(len(total))).collect()]
    r = np.zeros((len(total), len(total)))
    last = np.linalg.qr(np.array(rows), mode="r")
    r[:len(last)] = last
    values, found = directions(r, components)
    return Whitening(n, total, values / n, found, float((r ** 2).sum() / n))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened ``vectors`` and the identity."""
    k = len(model.values)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            parts = model.parts(rows_in(batch.column(0), len(model.sums)))
            total += parts.T @ parts
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k)), pa.array(total.ravel())], ["at", "sum"])

    sums = vectors.mapInArrow(products, "at long, sum double").groupBy("at").agg(F.sum("sum").alias("sum")).collect()
    covariance = np.zeros(k * k)
    for row in sums:
        covariance[row["at"]] = row["sum"] / model.n
    return float(np.abs(covariance.reshape(k, k) - np.eye(k)).max(initial=0))


def whiten(rows: DataFrame, id: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error``: up to ``components`` rows a vector.

    Entries are first rounded down to whole steps of 1/256.  The directions are fitted on the list of all
    different vectors, ``n`` in number, so copies do not weigh.  Component 1 has the largest variance;
    ``whitened`` is the vector's part along it, centred and divided by its spread, and ``explained``
    its share of all variance.  ``deviation`` is the squared distance of ``n`` times the vector from the sum of
    the list, in steps: exact, or null where it does not fit a long.  ``identity_error`` tells how far the
    covariance of the whitened list is from the identity.

    Vectors that are null or empty, or hold null or non-finite entries, are left out, and so are those shorter
    than the longest.  Directions without variance are no components: a single vector, or
    copies of one, give no rows.  Rows that repeat have equal results.
    """
    id_type = rows.schema[id].dataType
    read = stored(rows.select(F.col(id).alias("id"), in_steps(vector).alias("x")).where("x is not null"), "whitening_steps")
    length = read.agg(F.max(F.size("x"))).first()[0] or 0
    read = read.where(F.size("x") == length)
    different = stored(read.select("x").distinct(), "whitening_list")
    schema = (f"id {id_type.simpleString()}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    model = fit_whitening(different, components)
    if model is None or not len(model.values):
        return rows.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id)
    error, k = identity_error(different, model), len(model.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps, count = rows_in(batch.column(1), length), batch.num_rows
            away = model.n * steps - model.sums
            fits = (away.astype(float) ** 2).sum(1) < 2.0 ** 63
            deviation = pa.array((away ** 2).sum(1), mask=~fits)
            each = np.repeat(np.arange(count), k)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0).take(pa.array(each)), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), count),
                "n": np.full(count * k, model.n), "deviation": deviation.take(pa.array(each)),
                "whitened": model.parts(steps).ravel(), "explained": np.tile(model.values / model.trace, count),
                "identity_error": np.full(count * k, error)})

    return read.mapInArrow(project, schema).withColumnRenamed("id", id)


def whitened_embeddings(spark, folder: str) -> DataFrame:
    """The ``embeddings`` table along its four directions of largest variance."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
