"""Whitening of vectors: centre them, turn them to their principal components and scale these to unit variance.

The components are eigenvectors of the covariance matrix, which is never formed:
the vectors stay where they are, and each step multiplies it with a few
directions in one distributed pass.  The search is a block Jacobi-Davidson
iteration.  Rayleigh-Ritz takes the best approximations out of the directions
tried so far; each that is not exact yet is improved by the solution of its
correction equation, which MINRES finds with further passes; those that are
exact are locked and kept out of what follows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.config import fresh_work_dir
from viewtally.llm.vectors import matrix, write_vectors

EPSILON = np.finfo(float).eps

#: Directions tried at first beyond the components wanted, and the most that are held, as a multiple of these.
SPARE = 8
HELD = 4
#: Steps of MINRES in one correction, and the share of the residual at which it ends earlier.
CORRECTION_STEPS = 10
CORRECTED = 0.01
MOST_ROUNDS = 200


class Centre(NamedTuple):
    """The mean of whole-number vectors, exactly: ``whole + rest / count`` in each dimension."""

    count: int
    whole: np.ndarray
    rest: np.ndarray

    def subtract(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.whole) - self.rest / self.count


def _summed(vectors: DataFrame, centre: Centre, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of what ``measure`` makes of a matrix of centred ones; tasks add up their own first."""
    length = len(centre.whole)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(centre.subtract(matrix(batch.column(0), length))) for batch in batches)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = vectors.select("vector").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    values = np.zeros(cells.num_rows)
    values[cells.column("cell").to_numpy()] = cells.column("value").to_numpy()
    return values


def _totals(vectors: DataFrame, length: int) -> tuple[int, list[int]]:
    """The number of vectors and their exact sum in each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [0] * (length + 1)
        for batch in batches:
            rows = matrix(batch.column(0), length)
            totals = [a + b for a, b in zip(totals, [*rows.sum(0).tolist(), len(rows)])]
        yield pa.RecordBatch.from_arrays([pa.array(range(length + 1), pa.int32()), pa.array(map(str, totals))], names=["cell", "value"])

    cells = vectors.select("vector").mapInArrow(run, "cell int, value string")
    sums = dict(cells.groupBy("cell").agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect())
    return int(sums.get(length, 0)), [int(sums.get(cell, 0)) for cell in range(length)]


def _orthonormal(new: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Directions that the new ones add to the others, of unit length and at right angles to all."""
    known = np.hstack(others)
    size = np.linalg.norm(new, axis=0)
    new = new[:, size > 0] / size[size > 0]
    for _ in range(3):
        new = new - known @ (known.T @ new)
        left, size, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, size > 1e-8]
    return new


def _corrections(product: Callable[[np.ndarray], np.ndarray], values: np.ndarray, residuals: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Solutions of the projected correction equations, one in each column, by MINRES in step with each other."""

    def project(x: np.ndarray) -> np.ndarray:
        return x - known @ (known.T @ x)

    def safe(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, x, 1)

    right = -project(residuals)
    solution, zero = np.zeros_like(right), np.zeros(right.shape[1])
    beta = first = np.linalg.norm(right, axis=0)
    v, v_before = right / safe(beta), np.zeros_like(right)
    w, w_before = np.zeros_like(right), np.zeros_like(right)
    cosine, sine, cosine_before, sine_before, rest = zero - 1, zero, zero - 1, zero, beta
    link = zero
    for _ in range(CORRECTION_STEPS):
        image = project(product(v) - v * values) - v_before * link
        alpha = (v * image).sum(0)
        image -= v * alpha
        beta = np.linalg.norm(image, axis=0)
        # The new column of the tridiagonal matrix, turned by the two rotations before and by a new one.
        third = sine_before * link
        turned = -cosine_before * link
        second = cosine * turned + sine * alpha
        diagonal = sine * turned - cosine * alpha
        length = np.hypot(diagonal, beta)
        cosine_before, sine_before = cosine, sine
        cosine, sine = diagonal / safe(length), beta / safe(length)
        w_before, w = w, (v - w_before * third - w * second) / safe(length)
        solution += w * (cosine * rest)
        rest = sine * rest
        v_before, v, link = v, image / safe(beta), beta
        if (np.abs(rest) <= CORRECTED * first).all():
            break
    return project(solution)


def principal_components(product: Callable[[np.ndarray], np.ndarray], length: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their eigenvectors, to double precision.

    ``product`` multiplies the matrix with the columns it is given.
    """
    wanted = min(wanted, length)
    locked, values = np.empty((length, 0)), np.empty(0)
    tried = _orthonormal(np.random.default_rng(0).standard_normal((length, min(length, wanted + SPARE))), locked)
    images = product(tried)
    for _ in range(MOST_ROUNDS):
        inner = tried.T @ images
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        tried, images = tried @ turn, images @ turn
        left = wanted - len(values)
        residuals = images[:, :left] - tried[:, :left] * ritz[:left]
        exact = np.linalg.norm(residuals, axis=0) <= 4 * EPSILON * length * max(*ritz[:1], *values[:1], 0)
        whole = len(values) + tried.shape[1] == length  # nothing is left to try
        done = left if whole else int(np.argmin([*exact, False]))
        locked, values = np.hstack([locked, tried[:, :done]]), np.append(values, ritz[:done])
        if done == left:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        tried, images, ritz, residuals = tried[:, done:], images[:, done:], ritz[done:], residuals[:, done:]
        left -= done
        held = left + SPARE
        if tried.shape[1] > HELD * held:
            tried, images = tried[:, :held], images[:, :held]
        new = _corrections(product, ritz[:left], residuals, np.hstack([locked, tried[:, :left]]))
        new = _orthonormal(new, locked, tried)
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(len(values)).standard_normal((length, 1)), locked, tried)
        tried, images = np.hstack([tried, new]), np.hstack([images, product(new)])
    raise ArithmeticError("the components did not settle")


def whiten(spark: SparkSession, rows: DataFrame, entry: Callable[[Column], Column], components: int = 32) -> DataFrame:
    """Every usable row's ``vector`` whitened: ``row`` (all other columns) and one value for each component.

    ``entry`` turns an entry of a vector, as double, into the whole number
    that is used for it.  Rows that ``write_vectors`` leaves out give no row;
    repeated rows count as often as they are there.  Components without any
    variance can't be scaled and are left out, so equal vectors give no rows.

    Returned are ``component`` from 1 on, ``n`` (the vectors in use),
    ``deviation`` (the squared distance to the mean, times ``n`` squared, as
    an exact whole number), ``whitened``, ``explained`` (the component's share
    of the variance) and ``identity_error`` (how far the covariance of all
    whitened values is from the identity matrix at most).
    """
    others = [F.col(f"`{c}`") for c in rows.columns if c != "vector"]
    packed = rows.select(F.struct(*others).alias("row"), "vector")
    table, length = write_vectors(spark, packed, "vector", entry, f"{fresh_work_dir(spark, 'whitening')}/vectors")
    count, totals = _totals(table, length)
    mean = [divmod(total, count) for total in totals] if count else []
    centre = Centre(count, np.array([m[0] for m in mean], np.int64), np.array([m[1] for m in mean], np.int64))

    def product(directions: np.ndarray) -> np.ndarray:
        return _summed(table, centre, lambda x: x.T @ (x @ directions)).reshape(directions.shape) / count

    values, vectors, variance = np.empty(0), np.empty((length, 0)), 0.0
    if count and length:
        variance = _summed(table, centre, lambda x: np.square(x).sum(0)).sum() / count
        values, vectors = principal_components(product, length, components)
        varies = values > 16 * EPSILON * length * values[0]
        values, vectors = values[varies], vectors[:, varies]
    scaled, used = vectors / np.sqrt(values), len(values)
    error = 0.0
    if used:
        sums = _summed(table, centre, lambda x: np.vstack([(x @ scaled).T @ (x @ scaled), (x @ scaled).sum(0)])).reshape(used + 1, used) / count
        error = float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(used)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), length)
            distance = (x - centre.whole).astype(object) * count - centre.rest
            if int(np.abs(x - centre.whole).max(initial=0) + 1) ** 2 * count ** 2 * length < 1 << 63:
                distance = distance.astype(np.int64)
            deviation = np.square(distance).sum(1)
            values = pa.array((centre.subtract(x) @ scaled).ravel())
            whitened = pa.FixedSizeListArray.from_arrays(values, used).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(str, deviation.tolist())), whitened], names=["row", "deviation", "values"])

    schema = table.select("row").schema.add("deviation", T.StringType()).add("values", T.ArrayType(T.DoubleType()))
    done = (table if used else table.limit(0)).mapInArrow(run, schema)
    share = F.array(*(F.lit(float(v)) for v in values / variance)) if used else F.lit(None).cast("array<double>")
    return done.select("row", F.lit(count).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)"),
                       F.posexplode("values").alias("at", "whitened")).select(
        "row", (F.col("at") + 1).cast("int").alias("component"), "n", "deviation", "whitened",
        F.get(share, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
