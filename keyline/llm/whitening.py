"""Whitening of embeddings by a shifted Cholesky factorisation.

The centred vectors are the rows of a tall matrix that stays distributed. Each
pass adds up the matrix's small Gram matrix, factors it, and makes the columns
more orthogonal by solving with the triangular factor. The factors of all
passes multiply to the matrix's own triangular factor, whose singular values
and vectors give the principal components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.rowwise import batch_function

ROUNDING = np.finfo(np.float64).eps
MOST_PASSES = 8
NO_VARIANCE = 1e-9  # of the largest singular value
INT64 = (-2.0 ** 63, 2.0 ** 63 - 1024)


def grid_points(vectors: pa.Array, scale: float) -> pa.Array:
    """Each entry times ``scale``, rounded down to a 64-bit integer. Null for a
    vector that is null or holds a null or an entry that is not finite."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.append(0, np.cumsum(lengths))
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    wrong = np.append(0, np.cumsum(~np.isfinite(values)))
    lost = (wrong[ends[1:]] > wrong[ends[:-1]]) | vectors.is_null().to_numpy(zero_copy_only=False)
    points = np.clip(np.floor(np.nan_to_num(values) * scale), *INT64).astype(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(points), mask=pa.array(lost))


def _rows(points: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the points have ``dims`` entries, and these as a matrix."""
    fits = points.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == dims
    return fits, points.filter(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def gram_matrix(points: DataFrame, mean: np.ndarray, turn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``y y'`` over all rows ``y`` that ``turn`` makes of the centred
    points. Every task sends one triangle of numbers."""
    dims = len(mean)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            y = turn(_rows(batch.column(0), dims)[1] - mean)
            total = total + y.T @ y
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "v"])

    cells = points.mapInArrow(add_up, "i bigint, j bigint, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    gram = np.zeros((max(c.j for c in cells) + 1,) * 2)
    for i, j, v in cells:
        gram[i, j] = gram[j, i] = v
    return gram


def triangular_factor(points: DataFrame, n: int, mean: np.ndarray) -> np.ndarray:
    """The factor R of the QR decomposition of the ``n`` centred points.

    The first Gram matrix is shifted by what rounding may take from it, so that
    it has a Cholesky factor however close to singular it is. Passes go on
    until all columns are orthogonal; directions without variance stay at zero.
    """
    dims = len(mean)
    whole = np.eye(dims)
    shift = min(1e-2, 11 * (n + dims + 1) * dims * ROUNDING)
    for _ in range(MOST_PASSES):
        gram = gram_matrix(points, mean, lambda rows: np.linalg.solve(whole.T, rows.T).T)
        sizes = np.linalg.eigvalsh(gram)
        if sizes[-1] <= 0:
            return np.zeros((dims, dims))
        whole = np.linalg.cholesky(gram + shift * sizes[-1] * np.eye(dims)).T @ whole
        if np.all((np.abs(sizes - 1) < 1e-9) | (sizes < 1e-9)):
            break
        shift = 100 * dims * ROUNDING
    return whole


@dataclass(frozen=True)
class Whitening:
    """Principal components of a set of distinct grid points."""

    scale: float
    n: int
    sums: list[int]
    axes: np.ndarray  # one column for each component, divided by its deviation
    explained: np.ndarray
    identity_error: float

    def apply(self, vectors: pa.Array) -> pa.Array:
        """For each vector, its ``component`` rows; none for one that is dropped."""
        dims, width = len(self.sums), self.axes.shape[1]
        fits, points = _rows(grid_points(vectors, self.scale), dims)
        far = self.n * max(map(abs, (int(points.min(initial=0)), int(points.max(initial=0))))) + max(map(abs, self.sums), default=0)
        exact = np.int64 if dims * far ** 2 < 1 << 63 else object
        apart = points.astype(exact) * self.n - np.array(self.sums, exact)
        deviation = [d if d < 10 ** 38 else None for d in (apart ** 2).sum(axis=1).tolist()]
        whitened = (points - np.array(self.sums, np.float64) / self.n) @ self.axes
        rows = len(points) * width
        table = pa.StructArray.from_arrays(
            [pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(points))),
             pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(np.repeat(np.arange(len(points)), width))),
             pa.array(whitened.reshape(rows)), pa.array(np.tile(self.explained, len(points)))],
            ["component", "deviation", "whitened", "explained"])
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(fits * width)), pa.int32()), table)


def learn(vectors: DataFrame, vector_col: str, components: int, scale: float) -> Whitening | None:
    """Components of the distinct grid points; none if there are no points."""
    on_grid = batch_function(lambda v: grid_points(v, scale), "array<bigint>")
    points = vectors.select(on_grid(F.col(vector_col)).alias("x")).distinct().checkpoint()
    lengths = points.where("x IS NOT NULL").groupBy(F.size("x").alias("dims")).agg(F.count(F.lit(1)).alias("n"))
    most = lengths.orderBy(F.desc("n"), F.desc("dims")).first()
    if most is None or not most.dims:
        return None
    points = points.where(F.size("x") == most.dims)
    sums = (points.select(F.posexplode("x").alias("i", "x")).groupBy("i")
            .agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("s")).orderBy("i").collect())
    sums = [int(row.s) for row in sums]
    mean = np.array(sums, np.float64) / most.n
    _, size, axes = np.linalg.svd(triangular_factor(points, most.n, mean))
    width = min(components, int(np.count_nonzero(size > NO_VARIANCE * size[0])))
    axes = axes[:width].T / (size[:width] / np.sqrt(most.n))
    # From the points themselves, as a check on the factorisation.
    error = np.abs(gram_matrix(points, mean, lambda rows: rows @ axes) / most.n - np.eye(width)).max() if width else 0
    return Whitening(scale, most.n, sums, axes, size[:width] ** 2 / (size ** 2).sum(), float(error))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = 4, scale: float = 256) -> DataFrame:
    """Each vector's place along the principal components, at unit variance.

    Entries are first put on a grid of ``scale`` steps a unit. Components are
    learned from each distinct grid point once, so copies carry no weight, and
    are numbered from 1 by falling variance. One row for each vector and
    component: the id, ``component``, ``n`` (distinct points), ``deviation``
    (squared distance from the mean, times ``n`` squared; exact, null beyond 38
    digits), ``whitened``, ``explained`` (the component's share of the variance)
    and ``identity_error`` (largest difference between the whitened points'
    covariance and the identity).

    Left out are vectors that are null or hold a null or an entry that is not
    finite, and those whose length is not the most common one. Directions
    without variance are no components, so equal vectors alone give no rows.
    """
    model = learn(vectors, vector_col, components, scale)
    if model is None:
        return vectors.select(id_col).where(F.lit(False)).selectExpr(
            f"`{id_col}`", *(f"cast(null as {t}) as {c}" for c, t in [
                ("component", "int"), ("n", "bigint"), ("deviation", "decimal(38,0)"), ("whitened", "double"),
                ("explained", "double"), ("identity_error", "double")]))
    place = batch_function(model.apply, "array<struct<component: int, deviation: decimal(38,0), whitened: double, explained: double>>")
    return (vectors.select(id_col, F.inline(place(F.col(vector_col))))
            .select(id_col, "component", F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened", "explained",
                    F.lit(model.identity_error).alias("identity_error")))
