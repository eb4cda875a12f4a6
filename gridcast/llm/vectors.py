"""Find nearly equal vectors with an exact range join over pivot cells.

Each vector belongs to the cell of its nearest pivot. By the triangle inequality a neighbour may
lie in another cell only if the vector is close enough to the border between both pivots, and there
the vector is replicated. Every cell then joins on its own, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.links import components
from gridcast.session import cut_lineage

PIVOTS = 16
# Vectors on each side of a tile.
TILE_ROWS = 8192
# Cosines this near the threshold are computed again in double precision.
_DOUBT = 1e-5


def unit_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a list column at length one; shorter ones are padded with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    length = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), max(length, default=0)))
    out[np.arange(out.shape[1]) < length[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True, initial=0)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _fit(rows: np.ndarray, width: int) -> np.ndarray:
    """Rows padded with zeros to `width` columns."""
    return np.pad(rows, ((0, 0), (0, width - rows.shape[1])))


def _choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Pick vectors far from each other, one by one."""
    chosen = [0] if len(sample) else []
    nearest = sample @ sample[0] if len(sample) else sample
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[sorted(set(chosen))]


def link_tile(own: np.ndarray, others: np.ndarray, weights: np.ndarray, own_at: np.ndarray,
              least: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare `own` vectors with `others` by cosine.

    Returns the summed weights of the neighbours of each own vector, and for all vectors, numbered
    as in `own_at` and from 0 for the others, a number that connected ones share.
    """
    counts = np.zeros(len(own), np.int64)
    label = np.arange(max(len(others), int(own_at.max(initial=-1)) + 1))
    small, wide = others.astype(np.float32), own.astype(np.float32)
    for start in range(0, len(own), 1024):
        cosine = wide[start : start + 1024] @ small.T
        near = cosine >= least - _DOUBT
        rows = np.flatnonzero(near.any(axis=1))
        for row in rows:
            found = np.flatnonzero(near[row])
            doubt = cosine[row, found] < least + _DOUBT
            if doubt.any():
                exact = others[found[doubt]] @ own[start + row]
                found = np.sort(np.concatenate([found[~doubt], found[doubt][exact >= least]]))
            counts[start + row] = weights[found].sum()
            groups = np.unique(label[np.append(found, own_at[start + row])])
            if len(groups) > 1:
                label[np.isin(label, groups)] = groups[0]
    return counts, label


def similar_vectors(vectors: DataFrame, least: float = 0.9, pivots: int = PIVOTS,
                    tile_rows: int = TILE_ROWS) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for every row of (vec_id, embedding).

    Two vectors link when their cosine, in double precision, is `least` or more. `n_links` counts
    the other vectors linked directly, `component_id` is the smallest vec_id reachable by links and
    `kept` marks the vector of that id. Vectors that are null, all zero, or hold null or non-finite
    components link with nothing; shorter vectors count as padded with zeros. Equal vectors are
    one class, compared once and weighted by its size. A bounded sample serves to choose pivots,
    which affects speed but never the result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    same = ["low", "high"]
    rows = vectors.select(
        F.col("vec_id").cast("long"), "embedding", (valid & F.col("vec_id").isNotNull()).alias("valid"),
        F.xxhash64("embedding").alias("low"), F.xxhash64(F.lit(1), "embedding").alias("high"))
    classes = cut_lineage(rows.where("valid").groupBy(*same).agg(
        F.min("vec_id").alias("first"), F.count("*").alias("n"), F.first("embedding").alias("embedding")))
    sample = classes.orderBy(F.xxhash64("first")).select("embedding").limit(16 * pivots).toArrow()
    centres = _choose_pivots(unit_rows(sample["embedding"]), pivots)
    reach = np.sqrt(max(0.0, 2 - 2 * least)) + 1e-6

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)
        for batch in batches:
            if not batch.num_rows:
                continue
            units = unit_rows(batch.column(2))
            width = max(units.shape[1], centres.shape[1])
            cosine = _fit(units, width) @ _fit(centres, width).T
            home = cosine.argmax(axis=1)
            border = cosine.max(axis=1, keepdims=True) - cosine <= reach * apart[home]
            row, cell = np.nonzero(border)
            source = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell, pa.int32()), pa.array(cell == home[row]), *(c.take(source) for c in batch.columns)],
                ["cell", "home", "first", "n", "embedding"])

    kind = classes.schema["embedding"].dataType.simpleString()
    cells = (classes.select("first", "n", "embedding")
             .mapInArrow(deal, f"cell int, home boolean, first long, n long, embedding {kind}"))
    sizes = cells.groupBy("cell").agg(F.count("*").alias("size"), F.count_if("home").alias("homes"))
    tiles = sizes.select(F.col("cell").alias("_cell"), *(F.ceil(F.col(c) / tile_rows).cast("int").alias(c)
                                                       for c in ("size", "homes"))).where("homes > 0")
    split = F.xxhash64("first", F.lit(7))
    placed = cells.join(tiles, F.col("cell") == F.col("_cell"))
    own = placed.where("home").select(
        "cell", F.pmod(split, "homes").cast("int").alias("a"), F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("b"),
        F.lit(True).alias("own"), "first", "n", "embedding")
    others = placed.select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("homes") - 1)).alias("a"),
        F.pmod(split, "size").cast("int").alias("b"), F.lit(False).alias("own"), "first", "n", "embedding")

    def compare(table: pa.Table) -> pa.Table:
        units = unit_rows(table["embedding"])
        ids, weights = table["first"].to_numpy(), table["n"].to_numpy()
        mine = table["own"].to_numpy()
        left, right = np.flatnonzero(mine), np.flatnonzero(~mine)
        numbers = {x: i for i, x in enumerate(ids[right].tolist())}
        names = ids[right].tolist()
        at = []
        for x in ids[left].tolist():
            if x not in numbers:
                numbers[x] = len(names)
                names.append(x)
            at.append(numbers[x])
        counts, label = link_tile(units[left], units[right], weights[right], np.array(at, int), least)
        names = np.array(names, np.int64)
        moved = np.flatnonzero(label != np.arange(len(label)))
        linked = np.flatnonzero(counts)
        return pa.table({
            "id": np.concatenate([ids[left][linked], names[moved]]),
            "other": np.concatenate([ids[left][linked], names[label[moved]]]),
            "n": np.concatenate([counts[linked], np.zeros(len(moved), np.int64)])})

    found = cut_lineage(own.unionByName(others).groupBy("cell", "a", "b")
                        .applyInArrow(compare, "id long, other long, n long"))
    counts = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    groups = components(found, "id", "other").withColumnRenamed("id", "_id")
    result = (classes.select(*same, "first").join(counts, F.col("first") == F.col("id"), "left")
              .join(groups, F.col("first") == F.col("_id"), "left")
              .select(*same, F.lit(True).alias("valid"), (F.col("n_links") - 1).alias("n_links"),
                      F.coalesce("component", "first").alias("component_id")))
    return (rows.drop("embedding").join(result, [*same, "valid"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
