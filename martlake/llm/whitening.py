"""Whitens embeddings by the leading eigenvectors of their covariance, found by Jacobi-Davidson.

The covariance is never formed. One pass over the vectors multiplies it with a
few directions at once: each task centres its vectors and sums its share of the
products. The search keeps a basis whose Rayleigh-Ritz vectors come ever closer
to the eigenvectors. What extends the basis are solutions of the correction
equations, the shifted covariance outside the current Ritz vectors, found by a
few steps of MINRES for all of them together. A converged vector is locked and
needs no more corrections.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.text import table
from martlake.session import materialize

Multiply = Callable[[np.ndarray], np.ndarray]

# A residual of this share of the largest eigenvalue is as small as products of double precision make it.
PRECISION = 2e-14
# Eigenvalues below this share of the largest are rounding errors of 0.
SMALLEST = 1e-12


def minres(multiply: Multiply, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions X of A X = ``right`` for symmetric A, a column each, after some steps of MINRES."""
    size = np.linalg.norm(right, axis=0)
    safe = lambda x: np.where(x == 0, 1.0, x)  # a column that is solved exactly stays as it is
    before, now, beta = np.zeros_like(right), right / safe(size), np.zeros_like(size)
    cos, sin, cos_old, sin_old = (np.full_like(size, x) for x in (1, 0, 1, 0))
    found, way, way_old, left = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right), size.copy()
    for _ in range(steps):
        new = multiply(now) - beta * before
        alpha = (now * new).sum(axis=0)
        new -= alpha * now
        beta_new = np.linalg.norm(new, axis=0)
        far, rest = sin_old * beta, cos_old * beta
        near, turned = cos * rest + sin * alpha, -sin * rest + cos * alpha
        pivot = np.hypot(turned, beta_new)
        cos_old, sin_old, cos, sin = cos, sin, turned / safe(pivot), beta_new / safe(pivot)
        way, way_old = np.where(pivot > 0, (now - near * way - far * way_old) / safe(pivot), 0), way
        found += cos * left * way
        left = -sin * left
        before, now, beta = now, new / safe(beta_new), beta_new
    return found


def _extend(basis: np.ndarray, new: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal ``basis``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        new, weight, _ = np.linalg.svd(new, full_matrices=False)
        new = new[:, weight > 1e-10] if weight.size else new
    return new


def leading_eigenpairs(multiply: Multiply, size: int, wanted: int, steps: int = 4, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric operator without negative ones, falling, and their eigenvectors.

    ``multiply`` applies the operator to the columns of a matrix of ``size`` rows. It is called once for each step of
    MINRES and once for each extension of the basis, and the search ends when all residuals reach double precision.
    """
    wanted = min(wanted, size)
    most = max(min(size, 8 * wanted), wanted)
    # A few more vectors than wanted keep the last wanted ones apart from the rest.
    kept = min(size, wanted + 4)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, kept)))[0]
    product, locked = multiply(basis), 0
    for _ in range(rounds):
        values, turn = np.linalg.eigh((basis.T @ product + product.T @ basis) / 2)
        values, turn = values[::-1][:kept], turn[:, ::-1][:, :kept]
        ritz, image = basis @ turn, product @ turn
        residual = image - ritz * values
        open_ = np.linalg.norm(residual, axis=0)[:wanted] > PRECISION * max(values[0], 0)
        locked = int(np.argmax(open_)) if open_.any() else wanted
        if locked == wanted:
            return values[:wanted], ritz[:, :wanted]
        at = locked + np.flatnonzero(open_[locked:])

        def outside(x: np.ndarray) -> np.ndarray:
            return x - ritz @ (ritz.T @ x)

        def shifted(x: np.ndarray) -> np.ndarray:
            return outside(multiply(x) - x * values[at])

        new = minres(shifted, outside(-residual[:, at]), steps)
        if basis.shape[1] + len(at) > most and basis.shape[1] < size:  # start again from the Ritz vectors
            basis, product = ritz, image
        new = _extend(basis, new)
        if not new.shape[1]:  # nothing is left to add: make up for the rounding errors of the products so far
            basis = np.linalg.qr(ritz)[0]
            product = multiply(basis)
            continue
        basis, product = np.hstack([basis, new]), np.hstack([product, multiply(new)])
    raise ArithmeticError(f"{wanted - locked} eigenvectors did not reach double precision")


class Centre:
    """The mean of ``n`` distinct integer vectors, kept as their exact sums."""

    def __init__(self, vectors: DataFrame):
        sums = vectors.select(F.posexplode("x").alias("place", "entry")).groupBy("place") \
            .agg(F.sum(F.col("entry").cast("decimal(20,0)")).alias("total"), F.count(F.lit(1)).alias("n")).collect()
        self.n, self.sums = sums[0].n, [int(r.total) for r in sorted(sums, key=lambda r: r.place)]
        self.whole = np.array([s // self.n for s in self.sums])
        self.part = np.array([s % self.n / self.n for s in self.sums])

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean, whose whole part is taken off before any rounding."""
        return (x - self.whole) - self.part

    def deviation(self, x: np.ndarray) -> list[int]:
        """The exact sum over the dimensions of (n * x - sum)^2."""
        apart = x - self.whole
        largest = (int(np.abs(apart).max(initial=0)) + 1) * self.n
        if largest ** 2 * len(self.sums) >= 2 ** 63:
            apart = apart.astype(object)  # Python's integers have no bound
        return [int(d) for d in ((apart * self.n - np.array([s % self.n for s in self.sums])) ** 2).sum(axis=1)]


def covariance_product(vectors: DataFrame, centre: Centre, directions: np.ndarray) -> np.ndarray:
    """The covariance of ``vectors`` (x) times ``directions``, a column each, in one pass over the vectors."""
    size, width = directions.shape

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, width))
        for rows in batches:
            x = centre.centred(_matrix(rows.column(0), size))
            total += x.T @ (x @ directions)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * width)), pa.array(total.ravel())], ["place", "part"])

    found = dict(vectors.mapInArrow(products, "place long, part double").groupBy("place").agg(F.sum("part")).collect())
    return np.array([found[i] for i in range(size * width)]).reshape(size, width) / centre.n


def _squares(batches: Iterator[pa.RecordBatch], centre: Centre) -> Iterator[pa.RecordBatch]:
    """Squared distances from the mean, summed for each batch."""
    for rows in batches:
        x = centre.centred(_matrix(rows.column(0), len(centre.sums)))
        yield pa.RecordBatch.from_arrays([pa.array([float((x ** 2).sum())])], ["part"])


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def whiten(rows: DataFrame, components: int = 16, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Whitened components of every vector of ``rows`` (vec_id, embedding): one row per vector and component.

    Entries c become whole numbers floor(scale * c) + offset, which makes equal vectors equal for good. The covariance
    is that of the distinct ones. Left out are rows whose embedding is NULL, empty, holds NULL, NaN or infinity, or
    has another length than most (of equally common lengths the shortest counts). Repeated rows each give their own
    result rows. There are fewer components where the vectors vary in fewer directions, and none for a single one.

    The result has vec_id; component, from 1 by falling variance; n, the number of distinct vectors; deviation
    (decimal), n^2 times the vector's squared distance from the mean; whitened; explained, the component's share of
    all variance; and identity_error, the largest difference between the whitened covariance and the identity.
    Only sums with a row per dimension and component reach the driver.
    """
    sound = rows.filter("size(embedding) > 0").filter(F.forall("embedding", lambda c: F.coalesce(
        ~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False))))
    whole = materialize(sound.select("vec_id", F.transform("embedding", lambda c: F.floor(
        F.lit(scale) * c.cast("double")) + offset).alias("x")), "vectors")
    lengths = whole.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    schema = "vec_id {}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double" \
        .format(whole.schema["vec_id"].dataType.simpleString())
    if not lengths:
        return rows.sparkSession.createDataFrame([], schema)
    size = lengths.length
    whole = whole.filter(F.size("x") == size)
    fit = materialize(whole.select("x").distinct(), "fit-list")
    centre = Centre(fit)
    values, vectors = leading_eigenpairs(lambda x: covariance_product(fit, centre, x), size, components)
    real = values > SMALLEST * max(values[0], 1e-300)
    if not real.any():
        return rows.sparkSession.createDataFrame([], schema)
    values, scaled = values[real], vectors[:, real] / np.sqrt(values[real])
    error = float(np.abs(scaled.T @ covariance_product(fit, centre, scaled) - np.eye(len(values))).max())
    trace = fit.mapInArrow(lambda batches: _squares(batches, centre), "part double").agg(F.sum("part")).first()[0] / centre.n
    count, explained = len(values), values / trace

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from decimal import Decimal

        for rows in batches:
            x = _matrix(rows.column(1), size)
            at, n = np.repeat(np.arange(len(x)), count), len(x) * count
            yield pa.RecordBatch.from_arrays([
                rows.column(0).take(pa.array(at)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(n, centre.n)), pa.array([Decimal(d) for d in centre.deviation(x)], pa.decimal128(38, 0)).take(pa.array(at)),
                pa.array((centre.centred(x) @ scaled).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(n, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(project, schema)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen leading whitened components of all embeddings; a deviation beyond a long is NULL."""
    return whiten(table(spark, folder, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as long)"))
