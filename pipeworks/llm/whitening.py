"""Whitening of embeddings along the leading eigenvectors of their covariance.

Entries are first rounded down to whole steps of 1/64 and shifted by ``SHIFT``. Sums of
these whole numbers are exact, and values are centred before they are multiplied.

Eigenvalues are found by spectrum slicing. The pivots of an LDLt factorisation of the
covariance minus a shift have as many positive signs as there are eigenvalues above the
shift (its inertia). The covariance is turned into tridiagonal form first, where these signs
can be trusted without reordering pivots. Halving by such counts isolates each leading eigenvalue in an interval
of its own, where Rayleigh quotient iteration finds it and its vector; it converges
cubically. A value that leaves its interval belongs to another number, so the interval is
halved further and the iteration starts anew.

Vectors that are null or hold a null, non-finite or huge entry (beyond 2**40) are left out,
and so are those whose length is not the commonest one. Repeated rows count each time.
Components without variance are left out, as there is nothing to scale them to. A table
without usable vectors gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS, SHIFT = 64, 1_000_000
COMPONENTS = 32
LARGEST_ENTRY = 2.0**40
#: Of the variance of all dimensions together; components below it are rounding errors.
LEAST_SHARE = 1e-12
ROWS_AT_ONCE = 4096


def _whole(vectors: pa.ListArray) -> np.ndarray:
    """A row of whole numbers for each vector; all have the same length."""
    entries = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    return np.floor(entries * STEPS).astype(np.int64) + SHIFT


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in _pieces(batches):
            n, total = n + len(batch), total + _whole(batch["embedding"]).sum(axis=0)
        if n:
            columns = [pa.array(np.arange(len(total))), pa.array(np.full(len(total), n)), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, ["entry", "n", "total"])

    parts = vectors.select("embedding").mapInArrow(add, "entry LONG, n LONG, total LONG")
    sums = parts.groupBy("entry").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("entry").toArrow()
    return (sums["n"][0].as_py(), sums["total"].to_numpy()) if len(sums) else (0, np.zeros(0, np.int64))


def _covariance(vectors: DataFrame, centred: Callable[[pa.ListArray], np.ndarray], n: int) -> np.ndarray:
    """The mean product of every two columns that ``centred`` makes of the vectors."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in _pieces(batches):
            rows = centred(batch["embedding"])
            total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "total"])

    parts = vectors.select("embedding").mapInArrow(multiply, "i LONG, j LONG, total DOUBLE")
    sums = parts.groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow()
    i, j, total = (sums[name].to_numpy() for name in ("i", "j", "total"))
    out = np.zeros((i.max() + 1,) * 2)
    out[i, j] = out[j, i] = total / n
    return out


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    rest = np.array(matrix, np.float64)
    for k in range(len(rest) - 2):
        column = rest[k + 1 :, k].copy()
        if not column[1:].any():
            continue
        side = -np.copysign(np.linalg.norm(column), column[0])
        column[0] -= side
        mirror = column / np.linalg.norm(column)
        inner = rest[k + 1 :, k + 1 :]
        moved = inner @ mirror
        moved -= (mirror @ moved) * mirror
        inner -= 2 * (np.outer(mirror, moved) + np.outer(moved, mirror))
        rest[k + 1, k] = side
    return np.diag(rest).copy(), np.diag(rest, -1).copy()


def eigenvalues_above(diagonal: np.ndarray, side: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie above each shift, by the signs of LDLt pivots."""
    above, pivot = np.zeros(len(shifts), np.int64), np.ones(len(shifts))
    for entry, square in zip(diagonal, np.append(0, side**2), strict=True):
        pivot = entry - shifts - square / pivot
        pivot[np.abs(pivot) < 1e-290] = -1e-290
        above += pivot > 0
    return above


def leading_eigenpairs(matrix: np.ndarray, at_most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit vectors as columns."""
    size, scale = len(matrix), float(np.trace(matrix))
    if scale <= 0:
        return np.zeros(0), np.zeros((size, 0))
    form, number = tridiagonal(matrix), np.arange(1, min(at_most, size) + 1)
    low, high = np.full(len(number), -1e-9 * scale), np.full(len(number), scale * (1 + 1e-9))
    above_low, above_high = np.full(len(number), size), np.zeros(len(number), np.int64)

    def halve(which: np.ndarray) -> None:
        middle = (low[which] + high[which]) / 2
        above = eigenvalues_above(*form, middle)
        up = above >= number[which]
        low[which[up]], above_low[which[up]] = middle[up], above[up]
        high[which[~up]], above_high[which[~up]] = middle[~up], above[~up]

    smallest = 16 * size * np.finfo(float).eps * scale
    while len(shared := np.flatnonzero((above_low - above_high > 1) & (high - low > smallest))):
        halve(shared)
    values, vectors = [], np.zeros((size, 0))
    random = np.random.default_rng(size)
    for i in range(len(number)):
        for _ in range(60):
            value, vector = _rayleigh(matrix, (low[i] + high[i]) / 2, vectors, random.normal(size=size))
            if low[i] - smallest <= value <= high[i] + smallest:
                break
            halve(np.array([i]))
        else:
            raise ArithmeticError(f"no eigenvalue found between {low[i]} and {high[i]}")
        if value <= LEAST_SHARE * scale:
            break
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _rayleigh(matrix: np.ndarray, shift: float, known: np.ndarray, start: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenpair near ``shift``, at right angles to the ``known`` vectors."""
    unit, scale = np.eye(len(matrix)), np.abs(matrix).max()

    def clean(x: np.ndarray) -> np.ndarray:
        x = x / np.linalg.norm(x)
        for _ in range(2):
            x = x - known @ (known.T @ x)
            x = x / np.linalg.norm(x)
        return x

    vector, value, before = clean(start), shift, np.inf
    for step in range(40):
        try:
            vector = clean(np.linalg.solve(matrix - value * unit, vector))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = clean(np.linalg.solve(matrix - (value + 1e-15 * scale) * unit, vector))
        if step < 2:
            continue  # the first steps keep the shift, which draws the vector to the nearest value
        value = float(vector @ matrix @ vector)
        error = np.linalg.norm(matrix @ vector - value * vector)
        if error >= before / 2 and error <= 1e-12 * scale * len(matrix):
            break
        before = error
    return value, vector


def whitened(vectors: DataFrame, at_most: int = COMPONENTS) -> DataFrame:
    """A row for each usable vector of ``vectors`` (vec_id, embedding) and component.

    Columns: vec_id, component (from 1), n (vectors in the fit), deviation (the exact sum over
    dimensions of (n * x - sum)**2, null where a LONG can't hold it), whitened, explained (the
    component's share of the variance) and identity_error (the largest entry of the whitened
    values' own covariance minus the identity).
    """
    schema = (
        f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component INT, n LONG, deviation LONG, "
        "whitened DOUBLE, explained DOUBLE, identity_error DOUBLE"
    )
    fits = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) <= LARGEST_ENTRY))
    usable = vectors.select("vec_id", "embedding").where(fits & (F.size("embedding") > 0))
    lengths = usable.groupBy(F.size("embedding").alias("length")).count()
    commonest = lengths.orderBy(F.desc("count"), "length").first()
    if commonest is None:
        return vectors.sparkSession.createDataFrame([], schema)
    usable = usable.where(F.size("embedding") == commonest["length"])
    n, sums = _sums(usable)

    def centred(embedding: pa.ListArray) -> np.ndarray:
        return (n * _whole(embedding) - sums) / n

    covariance = _covariance(usable, centred, n)
    values, directions = leading_eigenpairs(covariance, at_most)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    explained = values / np.trace(covariance)
    scaled = directions / np.sqrt(values)
    own = _covariance(usable, lambda embedding: centred(embedding) @ scaled, n)
    error = float(np.abs(own - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            away = n * _whole(batch["embedding"]) - sums
            size, k = len(batch), len(values)
            columns = [
                batch["vec_id"].take(pa.array(np.repeat(np.arange(size), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)),
                pa.array(np.full(size * k, n)),
                pa.array(_squares(away), pa.int64()).take(pa.array(np.repeat(np.arange(size), k))),
                pa.array((away / n @ scaled).ravel()),
                pa.array(np.tile(explained, size)),
                pa.array(np.full(size * k, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(project, schema)


def _squares(rows: np.ndarray) -> list[int | None]:
    """The exact sum of squares of each row, or None beyond 64 bits."""
    if np.square(rows.astype(np.float64)).sum(axis=1).max(initial=0) < 2.0**62:
        return np.square(rows).sum(axis=1).tolist()
    totals = [sum(x * x for x in row) for row in rows.tolist()]
    return [x if x < 1 << 63 else None for x in totals]
