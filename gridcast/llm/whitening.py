"""Whiten vectors along the leading axes of their covariance, found by slicing its spectrum.

Vectors are laid on a grid first, and equal ones count once, so copies do not bend the axes. Tasks
sum centred products, and Spark adds up their matrices row by row. Only the covariance itself, whose
size depends on the vectors' length alone, reaches the driver. There each leading eigenvalue is
isolated by counting: the signs of the pivots of an LDLᵀ factorisation tell how many eigenvalues lie
above a shift. Rayleigh quotient iteration then converges to its axis, and two more counts certify
the number that the axis gets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.session import cut_lineage

# Below this part of the largest entry beside the diagonal, a single pivot would be unstable.
_PIVOT_SHARE = (1 + 17**0.5) / 8
_EPS = float(np.finfo(float).eps)


def count_above(matrix: np.ndarray, shift: float) -> int:
    """The number of eigenvalues of a symmetric matrix above `shift`, by the inertia of LDLᵀ.

    Pivots are the largest entries left: one on the diagonal, or else a block of two, which always
    has one eigenvalue of each sign.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        diagonal = np.abs(rest.diagonal())
        beside = np.abs(rest)
        np.fill_diagonal(beside, 0)
        row, column = divmod(int(beside.argmax()), len(rest))
        if diagonal.max() == 0 and beside[row, column] == 0:
            break
        single = diagonal.max() >= _PIVOT_SHARE * beside[row, column]
        pivot = [int(diagonal.argmax())] if single else [row, column]
        block = rest[np.ix_(pivot, pivot)]
        above += int(block[0, 0] > 0) if single else 1
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
    return above


def _refine(matrix: np.ndarray, shift: float, found: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from `shift`, kept orthogonal to the rows of `found`."""
    vector = np.cos(np.arange(1, len(matrix) + 1.0))
    best = (np.inf, shift, vector)
    for step in range(12):
        for nudge in (0, 4 * _EPS * scale):
            try:
                vector = np.linalg.solve(matrix - (shift + nudge) * np.eye(len(matrix)), vector)
                break
            except np.linalg.LinAlgError:
                continue
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
            vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if error < best[0]:
            best = (error, value, vector)
        elif step > 3:
            break
        if step:  # one step at the first shift turns the start towards the isolated axis
            shift = value
    return best[1], best[2]


def leading_axes(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of a covariance, falling, and their unit axes as rows.

    Eigenvalues that rounding cannot tell from zero are left out. Axes of equal eigenvalues are any
    orthogonal ones of their plane.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))
    slack = 16 * _EPS * size * scale
    values, axes = np.zeros(0), np.zeros((0, size))
    counts = {0.0: count_above(matrix, slack) if scale else 0, scale + slack: 0}
    for number in range(1, min(count, counts[0.0]) + 1):
        while True:
            low = max(x for x, above in counts.items() if above >= number)
            high = min(x for x, above in counts.items() if above < number)
            middle = (low + high) / 2
            if counts[low] - counts[high] == 1 or high - low <= slack:
                value, axis = _refine(matrix, middle, axes, scale)
                certain = (low - slack <= value <= high + slack and count_above(matrix, value - slack) >= number
                           and count_above(matrix, value + slack) < number)
                if certain or high - low <= slack / 64:
                    break
            counts[middle] = count_above(matrix, middle)
        values, axes = np.append(values, value), np.vstack([axes, axis])
    return values, axes


class Whitening(NamedTuple):
    """A fitted transform: the grid, the distinct vectors and their sums, and the axes as rows.

    `explained` is the part of all variance on each axis. `identity_error` is the largest difference
    between the covariance of the whitened distinct vectors and the identity.
    """

    steps: int
    n: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def on_grid(column: str, steps: int) -> Column:
    """Each entry of a vector as the whole number of grid steps below it."""
    return F.transform(column, lambda x: F.floor(x.cast("double") * steps))


def usable(column: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column as rows of equal width, padded with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    length = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), values.dtype)
    out[np.arange(width) < length[:, None]] = values
    return out


def _total(rows: DataFrame, width: int, centre: np.ndarray | None) -> np.ndarray:
    """The sum of all grid vectors or, with a centre, of the products of their centred entries.

    Each task hands over one matrix, and its rows are added up by number.
    """
    kind, dtype = ("long", np.int64) if centre is None else ("double", float)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 if centre is None else width, width), dtype)
        for batch in batches:
            part = _matrix(batch.column(0), width)
            total += part.sum(axis=0) if centre is None else (part - centre).T @ (part - centre)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total), pa.list_(pa.from_numpy_dtype(dtype)))],
            ["place", "part"])

    def add(table: pa.Table) -> pa.Table:
        return pa.table({"place": table["place"][:1], "part": [_matrix(table["part"], width).sum(axis=0)]})

    schema = f"place int, part array<{kind}>"
    found = rows.mapInArrow(partial, schema).groupBy("place").applyInArrow(add, schema).orderBy("place").toArrow()
    return _matrix(found["part"], width) if found.num_rows else np.zeros((0, width), dtype)


def fit_whitening(vectors: DataFrame, components: int = 4, steps: int = 256, column: str = "embedding") -> Whitening:
    """Fit the leading axes to all distinct vectors of a column, laid on a grid of `steps` per unit.

    Vectors that are null or hold null or non-finite entries are left out; shorter ones count as
    padded with zeros. Fewer axes are found where the vectors span fewer dimensions, and none for
    an empty table or equal vectors. Entries must stay below 2^40 in size.
    """
    rows = vectors.where(usable(column)).select(on_grid(column, steps).alias("x"))
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    padded = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x")))
    distinct = cut_lineage(rows.select(padded.alias("x")).distinct())
    n = distinct.count()
    if not n or not width:
        none = np.zeros(0)
        return Whitening(steps, n, np.zeros(width, np.int64), none, np.zeros((0, width)), none, 0.0)
    sums = _total(distinct, width, None)[0]
    covariance = _total(distinct, width, sums / n) / n
    variances, axes = leading_axes((covariance + covariance.T) / 2, components)
    model = Whitening(steps, n, sums, variances, axes, variances / max(np.trace(covariance), 1e-300), 0.0)
    if not len(variances):
        return model
    pairs = [(i, j) for i in range(len(axes)) for j in range(i, len(axes))]
    spread = _project(distinct, model, "x", 1).agg(
        *[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    return model._replace(identity_error=max(abs(x - (i == j)) for x, (i, j) in zip(spread, pairs)))


def _project(rows: DataFrame, model: Whitening, column: str, steps: int) -> DataFrame:
    source = rows.drop("whitened")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields]
    place = source.columns.index(column)
    width, turn = len(model.sums), model.axes.T / np.sqrt(model.variances)
    kind = pa.list_(pa.float64())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = np.floor(_matrix(batch.column(place), width).astype(float) * steps)
            found = (entries - model.sums / max(1, model.n)) @ turn
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), kind)],
                                             names=[*batch.schema.names, "whitened"])

    return source.mapInArrow(project, ", ".join([*fields, "whitened array<double>"]))


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Return the usable rows of `vectors` with `whitened`, one entry for each axis.

    Copies stay and get equal entries. An existing column `whitened` is replaced. Entries beyond
    the length of the fitted vectors are ignored.
    """
    return _project(vectors.where(usable(column)), model, column, model.steps)
