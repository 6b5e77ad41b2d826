"""Whitening embeddings by shifted Cholesky QR.

The centred vectors form a tall matrix.  Each pass adds up its Gram matrix over all
tasks, and the Cholesky factor of that turns the next pass's rows, by a triangular
solve, into nearly orthogonal ones.  The first pass shifts the diagonal, so that it
succeeds for ill-conditioned vectors as well; the later ones remove the shift's effect.
The factors' product R has the singular values and right vectors of the whole matrix,
so its own small decomposition gives the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.session import stored
from martlet.sources.tables import read_table

#: Steps of a vector's entries in one unit.
STEPS = 256
PASSES = 3
_ROUNDING = np.finfo(float).eps / 2


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _total(rows: DataFrame, shape: tuple[int, ...], part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part(matrix)`` over all vectors ``x``, an array of ``shape``.

    Each task adds up what its batches give; only one array per task is shuffled.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())],
                                             ["place", "value"])

    sums = rows.select("x").mapInArrow(add, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    out = np.zeros(int(np.prod(shape)), np.int64 if kind == "long" else float)
    for place, value in sums.collect():
        out[place] = value
    return out.reshape(shape)


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper Cholesky factor; directions without variance get a small one."""
    eye = np.eye(len(gram))
    while True:
        try:
            return np.linalg.cholesky(gram + shift * eye).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, len(gram) * _ROUNDING * np.trace(gram))


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (x * n - sums) / n


def triangle(rows: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """R of the QR decomposition of the centred vectors ``x``."""
    d, factors = len(sums), []

    def gram(x: np.ndarray) -> np.ndarray:
        q = _centred(x, n, sums)
        for factor in factors:
            q = np.linalg.solve(factor.T, q.T).T
        return q.T @ q

    for number in range(PASSES):
        whole = _total(rows, (d, d), gram, "double")
        if not whole.any():
            return whole
        shift = 11 * (n * d + d * (d + 1)) * _ROUNDING * np.linalg.norm(whole, 2) if number == 0 else 0.0
        factors.append(_factor(whole, shift))
    r = np.eye(d)
    for factor in factors:
        r = factor @ r
    return r


def whiten(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """Each vector's coordinates on the leading principal components, scaled to unit variance.

    Entries are rounded down to steps of 1/256.  The components are those of the distinct
    rounded vectors, so copies have no weight.  Returns ``key, component, n, deviation,
    whitened, explained, identity_error``, one row per vector and component: ``n`` distinct
    vectors with sums S, ``deviation`` the squared length of n * x - S (null beyond a long),
    ``explained`` the component's share of the variance, and ``identity_error`` how far
    the whitened covariance is from the identity.

    Left out are null vectors, those with null or non-finite entries, and those of another
    length than most.  A component without variance has null ``whitened``.  The
    matrices that reach the driver have one row and column for each dimension.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    steps = vectors.where(F.col(vector).isNotNull() & F.forall(vector, finite)).select(
        F.col(key).alias("key"), F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)).alias("x"))
    fit = stored(steps.select("x").distinct())
    kind = f"{key} {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation long, " \
           "whitened double, explained double, identity_error double"
    common = fit.groupBy(F.size("x").alias("d")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "d").first()
    if common is None or not common.d:
        return vectors.sparkSession.createDataFrame([], kind)
    d, n = common
    fit, steps = (frame.where(F.size("x") == d) for frame in (fit, steps))
    sums = _total(fit, (d,), lambda x: x.sum(axis=0), "long")
    _, singular, axes = np.linalg.svd(triangle(fit, n, sums))
    variance = singular**2 / n
    count = min(components, d)
    share = variance[:count] / (variance.sum() or 1)
    varied = share > d * _ROUNDING
    scaled = axes[:count].T / np.sqrt(np.where(varied, variance[:count], np.inf))

    def square(x: np.ndarray) -> np.ndarray:
        y = np.column_stack((_centred(x, n, sums) @ scaled[:, varied], np.ones(len(x))))
        return y.T @ y

    moments = _total(fit, (varied.sum() + 1,) * 2, square, "double") / n
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            away = n * x - sums
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**63
            white = _centred(x, n, sums) @ scaled
            each = lambda values, missing=None: pa.array(np.repeat(values, count), mask=missing)
            across = lambda values, missing=None: pa.array(np.tile(values, len(x)), mask=missing)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(each(np.arange(len(x)))), across(np.arange(1, count + 1, dtype=np.int32)),
                 pa.repeat(n, len(x) * count), each((away**2).sum(axis=1), np.repeat(~fits, count)),
                 pa.array(white.ravel(), mask=np.tile(~varied, len(x))),
                 across(np.where(varied, share, 0)), pa.repeat(error, len(x) * count)],
                [c.split()[0] for c in kind.split(", ")])

    return steps.mapInArrow(project, kind)


def whitened_embeddings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings on their first four components."""
    return whiten(read_table(spark, base_dir, "embeddings"))
