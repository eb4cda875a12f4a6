"""Find documents whose sets of word shingles nearly agree, without comparing all pairs.

Sets are dealt to tiles by size. Within a tile of sizes up to S, two sets similar enough differ in
at most d shingles, so if each set is split into more than d parts by hash, at least one part is the
same in both. Sets that share the hash of a part are candidates. Candidate clusters are compared
in blocks: bit counts of hashed bitmaps bound the overlap from above, and only then are the exact
sets intersected.

Most documents never get that far: a set resembles none if fewer of its shingles occur in other
documents than a similar set would have to share. Passages that many documents quote thus link nobody.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.links import components
from gridcast.llm.words import byte_runs, mix, small_batches, spaced_words
from gridcast.session import cut_lineage, materialize, run_dir

# Shingles that one side of a comparison block holds.
BLOCK_SHINGLES = 2_000_000
# Keys of documents that one task sorts.
TASK_KEYS = 1_000_000
# Size bands there may be; a power of two.
MOST_TILES = 256
_BITMAP_WORDS = 32
# Bits of a shingle by which documents without partners are told. Shingles that agree in them by
# chance only let a document through to the exact search.
_FILTER_BITS = np.uint64((1 << 48) - 1)
_SEEDS = 4


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of each text of a batch; empty without words.

    A text of fewer than `width` words has one shingle, its whole sequence.
    """
    for run in byte_runs(column):
        words = spaced_words(run)
        hashes = words.hashes
        count = max(0, len(hashes) - width + 1)
        joined = np.zeros(count, np.uint64)
        for i in range(width):
            joined = mix(joined + hashes[i : i + count]) if i else mix(hashes[:count] + np.uint64(width))
        for row, (start, stop) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
            if stop - start >= width:
                yield run.row + row, np.unique(joined[start : stop - width + 1])
            elif stop > start:
                value = np.uint64(stop - start)
                for word in hashes[start:stop]:
                    value = mix(np.array([value + word]))[0]
                yield run.row + row, np.array([value], np.uint64)
            else:
                yield run.row + row, np.zeros(0, np.uint64)


def similar(shared, left, right, percent: int):
    """Whether the Jaccard similarity of sets of these sizes reaches `percent` / 100, exactly."""
    return 100 * shared >= percent * (left + right - shared)


class Tiles:
    """Size bands, and how the sets of each band are split into parts."""

    def __init__(self, percent: int, ratio: float = 1.25, largest: int = 1 << 40):
        self.percent = percent
        # Smaller sets resemble none but their equals.
        edges = [max(1, percent // (100 - percent)) if percent < 100 else largest]
        while edges[-1] < largest:
            edges.append(max(edges[-1] + 1, int(edges[-1] * ratio)))
        self.edges = edges
        self.splits = [self._split(tile) for tile in range(len(edges) - 1)]

    def of(self, size: int) -> list[int]:
        """The tiles that hold sets of this size: its band, and the next where larger partners may be."""
        band = bisect_right(self.edges, size) - 1
        if band < 0:
            return []
        return [band, band + 1] if 100 * size >= self.percent * self.edges[band + 1] else [band]

    def _split(self, tile: int) -> tuple[int, int, int]:
        """(parts of a set, parts that may be thin, shingles below which a part is thin).

        Similar sets of this tile agree in more parts than may be thin. Thicker parts tell more,
        so the thickest bound is taken that leaves few thin parts in the smallest sets.
        """
        smallest = self.percent * self.edges[tile] / 100
        differ = 2 * (self.edges[tile + 1] - 1) * (100 - self.percent) // (100 + self.percent)
        for thick in (3, 2, 1):
            spare = 1
            for _ in range(20):
                parts = differ + 1 + spare
                mean = smallest / parts
                thin = parts * math.exp(-mean) * sum(mean**k / math.factorial(k) for k in range(thick))
                if thin + 2 * math.sqrt(thin) <= spare:
                    return parts, spare, thick
                spare = math.ceil(thin + 2 * math.sqrt(thin))
                if spare > 1 + differ // 4:
                    break
        return differ + 2 + differ // 4, 1 + differ // 4, 1

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Hashes of the parts of a set, one of which it shares with any similar set of other content.

        Thin parts are poor evidence. A set with more of them than allowed is split again with
        another seed, as is any partner with as many; after the last seed they count too. The lowest
        bits of a hash are the number of its tile.
        """
        every = []
        for tile in self.of(len(shingles)):
            found = []
            parts, spare, thick = self.splits[tile]
            for seed in range(_SEEDS):
                values = np.sort(mix(shingles + np.uint64(seed))) if seed else shingles
                part = ((values >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
                full = np.diff(starts, append=len(values)) >= thick
                salt = mix(part[starts] * np.uint64(_SEEDS) + np.uint64(seed) + (np.uint64(tile + 1) << np.uint64(44)))
                keys = mix(np.add.reduceat(values, starts) ^ salt)
                found.append(keys[full])
                if parts - int(full.sum()) <= spare:
                    break
            else:
                empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part)
                found += [keys[~full], mix(mix(empty) + np.uint64(tile))]
            every += [(x & ~np.uint64(MOST_TILES - 1)) | np.uint64(tile) for x in found]
        return np.concatenate(every) if every else np.zeros(0, np.uint64)


def link_block(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, one set that stands for its connected component among all of them.

    The search expands one set at a time against those not reached yet: bitmaps rule out most,
    and exact intersections decide the rest.
    """
    size = np.array([len(x) for x in sets])
    order = np.argsort(size, kind="stable")
    size = size[order]
    sets = [sets[i] for i in order]
    flat = np.concatenate(sets)
    bits = np.zeros((len(sets), _BITMAP_WORDS), np.uint64)
    place = flat >> np.uint64(64 - 11)
    np.bitwise_or.at(bits, (np.repeat(np.arange(len(sets)), size), (place >> np.uint64(6)).astype(int)),
                     np.uint64(1) << (place & np.uint64(63)))
    root = np.full(len(sets), -1)
    open_sets = np.arange(len(sets))
    for first in range(len(sets)):
        if root[first] >= 0:
            continue
        root[first] = first
        todo = [first]
        open_sets = open_sets[root[open_sets] < 0]
        while todo and len(open_sets):
            one = todo.pop()
            low, high = np.searchsorted(size[open_sets], [-(-percent * size[one] // 100), 100 * size[one] // percent + 1])
            others = open_sets[low:high]
            absent = np.bitwise_count(bits[one] & ~bits[others]).sum(axis=1, dtype=np.int64)
            extra = np.bitwise_count(~bits[one] & bits[others]).sum(axis=1, dtype=np.int64)
            most = np.minimum(size[one] - absent, size[others] - extra)
            others = others[similar(most, size[one], size[others], percent)]
            if not len(others):
                continue
            shared = np.array([_common(sets[one], sets[x]) for x in others])
            linked = others[similar(shared, size[one], size[others], percent)]
            root[linked] = first
            todo += linked.tolist()
            open_sets = open_sets[root[open_sets] < 0]
    back = np.empty(len(sets), int)
    back[order] = order[root]
    return back


def _common(one: np.ndarray, other: np.ndarray) -> int:
    """Shared values of two sorted sets."""
    at = np.searchsorted(one, other)
    return int((one[np.minimum(at, len(one) - 1)] == other).sum())


def _keyed(texts: DataFrame, width: int, keys: Callable[[np.ndarray], np.ndarray], by_set: bool = False) -> DataFrame:
    """(id, key) for each of the `keys` of the shingle set of each text.

    The id is the doc_id, or with `by_set` the sum of the set, which copies have in common.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_numpy()
            ids, found = [], []
            for row, shingles in shingle_sets(batch.column(1), width):
                own = keys(shingles)
                name = shingles.sum(dtype=np.uint64).view(np.int64) if by_set else names[row]
                ids.append(np.full(len(own), name, np.int64))
                found.append(own)
                if len(found) >= 512 or row == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(ids)), pa.array(np.concatenate(found).view(np.int64))], ["id", "key"])
                    ids, found = [], []

    return texts.select("doc_id", "text").mapInArrow(emit, "id long, key long")


def similar_documents(docs: DataFrame, percent: int = 80, width: int = 5,
                      block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every document.

    Two documents link when the Jaccard similarity of their sets of `width`-word shingles, words
    being lower-cased and split at white space, is `percent` / 100 or more. `component_id` is the
    smallest doc_id reachable by links. Documents without words, null texts included, have an
    empty set and stand alone; rows with a null doc_id link with nothing. Documents of equal sets
    are one class: only its first document is compared.
    """
    small_batches(docs.sparkSession)
    tiles = Tiles(percent)
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(x), int(x.sum(dtype=np.uint64)), int(mix(x).sum(dtype=np.uint64)))
                     for _, x in shingle_sets(batch.column(1), width)]
            columns = np.array(found, np.uint64).reshape(-1, 3).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns.T.copy())],
                                             ["doc_id", "n_shingles", "low", "high"])

    sets = cut_lineage(source.mapInArrow(sizes, "doc_id long, n_shingles long, low long, high long"))
    same = ["n_shingles", "low", "high"]
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy(*same).agg(F.min("doc_id").alias("first"), F.sum("n_shingles").alias("total"))
    copies = (filled.join(classes, same).where("doc_id != first").select("doc_id", F.col("first").alias("other")))

    # Sets that share too little with all others together need no search. Rows name a set by its sum, so
    # exact copies do not count as others, and no text is shuffled to leave them out.
    total = filled.agg(F.sum("n_shingles")).first()[0] or 0
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // TASK_KEYS + 1)
    named = source.where("doc_id is not null")
    everywhere = Window.partitionBy("key")
    met = (_keyed(named, width, lambda shingles: shingles & _FILTER_BITS, by_set=True).repartition(tasks, "key")
           .select(F.col("id").alias("low"), (F.min("id").over(everywhere) != F.max("id").over(everywhere)).alias("met"))
           .where("met").groupBy("low").agg(F.count("*").alias("n_met")))
    live = classes.join(met, "low").where(F.col("n_met") * 100 >= F.col("total") * percent).select(F.col("first").alias("doc_id"))
    # As a table its size is known, so that Spark broadcasts it only if it is small.
    live = materialize(live.distinct(), f"{run_dir(docs.sparkSession, 'near-copies')}/live")
    texts = cut_lineage(named.join(live, "doc_id", "left_semi"))

    # One shuffle brings the documents of a key together, in order, and each is linked to the first.
    so_far = Window.partitionBy("key").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = _keyed(texts, width, tiles.keys).withColumnRenamed("id", "doc_id").repartition(tasks, "key")
    linked = (keyed.select(F.pmod("key", F.lit(MOST_TILES)).cast("int").alias("tile"), "doc_id",
                           F.first("doc_id").over(so_far).alias("other")).where("doc_id != other").distinct())
    # Candidates are chained within a tile only, or chance links would join sets of all sizes to one cluster.
    candidates = linked.select(F.struct("tile", "doc_id").alias("own"), F.struct("tile", F.col("other").alias("doc_id")).alias("other"))
    clusters = components(candidates, "own", "other").select("id.tile", "id.doc_id", F.col("component.doc_id").alias("component"))
    members = clusters.join(classes.select("first", "n_shingles"), F.col("doc_id") == F.col("first")).drop("first")
    cluster = ["tile", "component"]
    blocks = members.groupBy(*cluster).agg(
        F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    dealt = (members.join(blocks, cluster).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(*cluster, "doc_id", "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")))

    def link(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        sets = [x for _, x in shingle_sets(pa.array(group["text"], pa.binary()), width)]
        ids = group["doc_id"].to_numpy()
        out = pd.DataFrame({"doc_id": ids, "other": ids[link_block(sets, percent)]})
        return out[out["doc_id"] != out["other"]]

    links = (texts.join(dealt, "doc_id").groupBy(*cluster, "a", "b")
             .applyInPandas(link, "doc_id long, other long"))
    groups = components(links.unionByName(copies), "doc_id", "other")
    return (sets.join(groups, sets["doc_id"] == groups["id"], "left")
            .select(sets["doc_id"], "n_shingles", F.coalesce("component", sets["doc_id"]).alias("component_id")))


def drop_similar(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Keep the first document of every group of similar ones, with its columns as they are.

    Rows that share both doc_id and text are deliveries of one document, and one of them stays. Rows
    of one doc_id with different texts, and rows without a doc_id, are not reduced.
    """
    mark = "_mark"
    while any(name.startswith(mark) for name in docs.columns):
        mark += "_"
    own, first, copies = f"{mark}_id", f"{mark}_first", f"{mark}_copies"
    groups = similar_documents(docs, percent, width).where("doc_id is not null")
    marked = cut_lineage(groups.groupBy(F.col("doc_id").alias(own)).agg(
        F.min("component_id").alias(first), F.count("*").alias(copies)).where((F.col(own) != F.col(first)) | (F.col(copies) > 1)))
    same = F.col("doc_id") == F.col(own)
    kept = docs.join(marked.where(F.col(own) != F.col(first)), same, "left_anti")
    repeated = marked.where(F.col(own) == F.col(first))
    if repeated.isEmpty():
        return kept
    once = docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same, "left_anti").unionByName(once)
