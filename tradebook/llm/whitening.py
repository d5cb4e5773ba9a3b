"""Whitening of embeddings: centred, turned onto their principal components, and scaled to variance 1.

The components come from a shifted Cholesky QR factorisation. The centred vectors stay spread over the
cluster; a pass over them sums their Gram matrix, which is as small as the vectors are long. Its
Cholesky factor turns the vectors into nearly orthogonal ones by a triangular solve, and the next pass
does the same with these. A shift keeps the first factor from failing on vectors that are almost
dependent. The product of the factors is the R of the whole table, and its singular vectors and values
are the components and their spreads, without the loss of digits that a covariance matrix brings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.session import work_dir

STEPS = 256
"""Vectors are rounded down to this many steps a unit, so that sums over them are exact."""
COMPONENTS = 4
PASSES = 3
LEAST_SPREAD = 1e-10
"""A component whose spread is a smaller part of the largest one is rounding error, and left out."""


@dataclass
class Whitening:
    """What is needed to whiten a vector: `rows` and exact `sums` of the fitted vectors, the unit
    `components` by falling variance, their `variances` and `explained` shares of the total one. Over
    the fitted vectors, no covariance of the whitened values is further than `identity_error` from
    that of independent values of variance 1."""

    rows: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - np.array(self.sums, float) / self.rows) @ self.components.T / np.sqrt(self.variances)


def stepped_vectors(embeddings: DataFrame, steps: int = STEPS, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """vec_id and x, the vector in whole steps, of each row whose vector is neither null nor empty
    and holds no null, infinite or undefined component."""
    rows = embeddings.select(F.col(id_column).alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    sound = F.forall("v", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return rows.where(sound & (F.size("v") > 0)).select("vec_id", F.transform("v", lambda c: F.floor(c * steps)).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(vectors: DataFrame, of_batch: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of a small array, added up within each task and then by Spark."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of_batch(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["place", "value"])

    summed = vectors.select("x").mapInArrow(add, f"place int, value {kind}").groupBy("place")
    total = F.sum(F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value"))
    return np.array([r[1] for r in summed.agg(total).orderBy("place").collect()])


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper triangular R with RᵀR = gram, shifted only if it must be."""
    for extra in (0.0, 1.0, 100.0, 10_000.0):
        try:
            return np.linalg.cholesky(gram + extra * shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            continue
    raise ValueError("the vectors are too large to be whitened in double precision")


def _triangular_factor(vectors: DataFrame, mean: np.ndarray, rows: int) -> np.ndarray:
    """The R of the centred vectors: each pass orthogonalises what the factors so far have left."""
    size, whole = len(mean), np.eye(len(mean))
    for turn in range(PASSES):

        def gram(x: np.ndarray, factor: np.ndarray = whole) -> np.ndarray:
            left = np.linalg.solve(factor.T, (x - mean).T)
            return left @ left.T

        found = _summed(vectors, gram, "double").reshape(size, size)
        largest = np.trace(found)
        if largest == 0:
            return np.zeros((size, size))
        rounding = 11 * np.finfo(float).eps * largest
        if turn == 0:
            found = found + min(rows * size + size * (size + 1), 1 / np.finfo(float).eps**0.5) * rounding * np.eye(size)
        whole = _factor(found, size * rounding) @ whole
    return whole


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """A whitening fitted to each different vector x of a table once, with up to `components`
    components; None if the table is empty. Vectors should be of one length."""
    work_dir(vectors.sparkSession)
    known = vectors.select("x").distinct().checkpoint()
    rows = known.count()
    if not rows:
        return None
    sums = [int(s) for s in _summed(known, lambda x: x.sum(axis=0), "long")]
    mean = np.array(sums, float) / rows
    _, spreads, turned = np.linalg.svd(_triangular_factor(known, mean, rows))
    real = (spreads > LEAST_SPREAD * spreads[0])[:components]
    variances = spreads**2 / rows
    found = Whitening(rows, sums, turned[: len(real)][real], variances[: len(real)][real], (variances / max(variances.sum(), 1e-300))[: len(real)][real])
    count = len(found.variances)
    if count:

        def moments(x: np.ndarray) -> np.ndarray:
            white = np.column_stack([found.apply(x), np.ones(len(x))])
            return white.T @ white

        white = _summed(known, moments, "double").reshape(count + 1, count + 1) / rows
        covariance = white[:count, :count] - np.outer(white[count, :count], white[count, :count])
        found.identity_error = float(np.abs(covariance - np.eye(count)).max())
    return found


def _deviations(x: np.ndarray, model: Whitening) -> list[int]:
    """The sum of (rows * x - sums)² of each vector, exactly."""
    if x.size and model.rows * float(np.abs(x).max()) < 2.0**52 and max(map(abs, model.sums)) < 2**52:
        away = x * model.rows - np.array(model.sums, np.int64)
        if x.shape[1] * float(np.abs(away).max()) ** 2 < 2.0**62:
            return (away * away).sum(axis=1).tolist()
    return (((x.astype(object) * model.rows - np.array(model.sums, object)) ** 2).sum(axis=1)).tolist()


def whitened(embeddings: DataFrame, components: int = COMPONENTS, steps: int = STEPS, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The whitened embeddings, as one row for each vector and component: vec_id, component (from 1, by
    falling variance), n (different vectors that the whitening is fitted to), deviation (how far the
    vector is from their mean: the exact sum of squares of n * x - sum, for x in steps; null beyond 38
    digits), whitened, explained (the component's share of the variance) and identity_error.

    Rows that `stepped_vectors` leaves out are missing, as are vectors of another length than most
    (ties: the shorter). Ids may be null or repeat. Vectors that do not differ have no component, and
    those that vary in fewer than `components` directions have only as many.
    """
    spark = embeddings.sparkSession
    rows = stepped_vectors(embeddings, steps, id_column, vector)
    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation string, whitened double, explained double, identity_error double"
    usual = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    model = None
    if usual is not None:
        rows = rows.where(F.size("x") == usual["length"])
        model = fit_whitening(rows, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(model.variances)
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            x = _matrix(batch.column(1))
            row, component = np.repeat(np.arange(len(x)), count), np.tile(np.arange(count), len(x))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row)),
                    pa.array(component + 1, pa.int32()),
                    pa.array(np.full(len(row), model.rows)),
                    pa.array([str(d) for d in _deviations(x, model)]).take(pa.array(row)),
                    pa.array(model.apply(x).ravel()),
                    pa.array(model.explained[component]),
                    pa.array(np.full(len(row), model.identity_error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    found = spark.createDataFrame([], schema) if model is None else rows.mapInArrow(project, schema)
    return found.withColumn("deviation", F.col("deviation").try_cast("decimal(38,0)"))
