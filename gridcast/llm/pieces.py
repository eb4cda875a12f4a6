"""Encode texts with the piece table of a SentencePiece model, and decode them again.

Texts are cut into segments between characters that stand side by side in no piece, so the best
paths of the segments make up that of the text. Every distinct short segment of the corpus is encoded
once. Its lattice is a table: all substrings up to the longest piece, joined with the piece table, are
the edges, and folding the edges of a segment in order gives its best path. The encoded segments then
replace those of the texts. Long segments rarely repeat and are encoded where they stand.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.words import Run, byte_runs, small_batches, span_hashes
from gridcast.session import materialize, run_dir

# Bytes of the longest segment that the lattice table takes.
SEGMENT_BYTES = 48
# Segments whose encodings are sent to every task (about 110 MB); rarer ones are joined instead.
SHARED_SEGMENTS = 6_000_000
# Partitions of the lattice for each one that the session gives to a shuffle.
LATTICE_SPREAD = 4
SPACE = "▁"


def model_path(name: str = "piece_bpe_32k.model") -> str:
    """A model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PieceTable(NamedTuple):
    """The pieces of a model as (piece, id, score), the bytes of each id, and the id of each byte.

    `scored` holds the id and score of each piece once more, for use inside tasks.
    """

    pieces: DataFrame
    raw: list[bytes]
    byte_ids: list[int]
    scored: dict[str, tuple[int, float]]


def piece_table(spark: SparkSession, path: str) -> PieceTable:
    """Read a SentencePiece model file.

    A merge table ranks its pieces instead of scoring them. Its ranks are then read as a Zipf
    distribution, so that a score is a log-probability in either case.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    rows, raw = [], []
    byte_ids = [model.unk_id()] * 256
    for number in range(model.get_piece_size()):
        piece = model.id_to_piece(number)
        if model.is_byte(number):
            raw.append(bytes([int(piece[3:5], 16)]))
            byte_ids[raw[-1][0]] = number
        elif model.is_control(number) or model.is_unknown(number) or model.is_unused(number):
            raw.append(b"")
        else:
            raw.append(piece.replace(SPACE, " ").encode())
            rows.append((piece.replace(SPACE, " "), number, float(model.get_score(number))))
    if all(score == int(score) for *_, score in rows):
        rows = [(piece, number, -math.log(10 - score)) for piece, number, score in rows]
    return PieceTable(spark.createDataFrame(rows, "piece string, id int, score double"), raw, byte_ids,
                      {piece: (number, score) for piece, number, score in rows})


class Joints(NamedTuple):
    """Characters that stand side by side in some piece.

    `touching` tells for two bytes whether the first ends and the second begins such characters;
    `pairs` has the sorted codes of the characters themselves.
    """

    touching: np.ndarray
    pairs: np.ndarray


def piece_joints(pieces: Iterable[str]) -> Joints:
    """The joints of all pieces."""
    touching = np.zeros((256, 256), bool)
    pairs = set()
    for left, right in {pair for piece in pieces for pair in zip(piece, piece[1:])}:
        before, after = left.encode(), right.encode()
        touching[before[-1], after[0]] = True
        pairs.add(int.from_bytes(before) << 32 | int.from_bytes(after))
    return Joints(touching, np.array(sorted(pairs), np.uint64))


def _characters(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The bytes of the characters that begin at `starts`, each read as one number."""
    code = data[starts].astype(np.uint64)
    inside = np.ones(len(starts), bool)
    for step in range(1, 4):
        byte = data[np.minimum(starts + step, len(data) - 1)]
        inside &= (starts + step < len(data)) & ((byte & 0xC0) == 0x80)
        code = np.where(inside, code << np.uint64(8) | byte, code)
    return code


def segments(run: Run, joints: Joints) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, hashes) of the segments of a run, which cover its bytes.

    Texts are cut wherever no piece can span the cut.
    """
    data, size = run.data, len(run.data)
    if not size:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64)
    edge = np.zeros(size + 1, bool)
    edge[run.bounds] = True
    first = (data & 0xC0) != 0x80
    touching = joints.touching[data[:-1], data[1:]]
    edge[1:-1] |= first[1:] & ~touching
    # Bytes tell all about ASCII characters; others may share them with those of a piece.
    unsure = np.flatnonzero(touching & first[1:] & ((data[:-1] | data[1:]) > 127)) + 1
    if len(unsure):
        before = unsure - 1
        for _ in range(3):
            before = np.maximum(before - ~first[before], 0)
        pairs = _characters(data, before) << np.uint64(32) | _characters(data, unsure)
        edge[unsure[~np.isin(pairs, joints.pairs)]] = True
    starts = np.flatnonzero(edge[:-1])
    ends = np.append(starts[1:], size)
    return starts, ends, span_hashes(data, starts, ends)


_SLOTS = 1 << 18


def _first_places(hashes: np.ndarray) -> np.ndarray:
    """One place of each distinct hash, found with a table of slots instead of a sort."""
    slot = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
    table = np.full(_SLOTS, -1)
    table[slot] = np.arange(len(hashes))
    rest = np.flatnonzero(hashes[table[slot]] != hashes)
    return np.concatenate([table[table >= 0], rest[np.unique(hashes[rest], return_index=True)[1]]])


def distinct_segments(docs: DataFrame, joints: Joints) -> DataFrame:
    """Every distinct segment of the texts of up to `SEGMENT_BYTES` bytes, as (hash, segment, n).

    `n` counts the tasks that met it, a measure of how common it is. A task remembers many of the
    segments it has sent, so that it rarely sends one twice. The lattice turns each segment into
    dozens of edges where it lies, so segments are dealt to more partitions than other tables.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = np.zeros(1 << 20, np.uint64)
        for batch in batches:
            for run in byte_runs(batch.column(0)):
                found = segments(run, joints)
                short = found[1] - found[0] <= SEGMENT_BYTES
                starts, ends, hashes = (x[short] for x in found)
                places = _first_places(hashes)
                slot = (hashes[places] >> np.uint64(44)).astype(np.int64)
                new = sent[slot] != hashes[places]
                places = places[new]
                sent[slot[new]] = hashes[places]
                starts, ends, hashes = starts[places], ends[places], hashes[places]
                offsets = np.concatenate([[0], np.cumsum(ends - starts)])
                at = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
                body = pa.Array.from_buffers(pa.string(), len(hashes), [
                    None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(run.data[at])])
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), body], ["hash", "segment"])

    found = docs.select(F.col("text").cast("binary")).mapInArrow(find, "hash long, segment string")
    parts = LATTICE_SPREAD * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return found.repartition(parts, "hash", "segment").groupBy("hash", "segment").agg(F.count("*").alias("n"))


# A path step holds the start of its edge above these bits, and in them a piece id or, with the
# highest one set, the number of a character's bytes and the bytes themselves.
_STEP_BITS = 40
_BYTES_FLAG = 1 << 39


def encode_segments(found: DataFrame, table: PieceTable) -> DataFrame:
    """Return (hash, n, ids) with the piece ids of each segment's best path.

    Edges are the substrings that are pieces. A character that is no piece has an edge of its
    bytes' pieces, scored below any path without it. The path of the highest total score wins.
    """
    longest, lowest = table.pieces.agg(F.max(F.length("piece")), F.min("score")).first()
    size = F.length("segment")
    spans = (found.select("hash", "n", "segment", F.explode(F.sequence(F.lit(1), size)).alias("start"))
             .select("*", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), size - F.col("start") + 1))).alias("length"))
             .select("hash", "segment", "n", "start", "length", F.substring("segment", F.col("start"), F.col("length")).alias("piece")))
    body = F.octet_length("piece")
    in_bytes = F.lit(_BYTES_FLAG) + body * F.lit(1 << 32) + F.conv(F.hex(F.col("piece").cast("binary")), 16, 10).cast("long")
    edge = F.struct(
        (F.col("start") + F.col("length")).alias("end"), "start", F.coalesce("score", 10 * lowest * body).alias("score"),
        (F.col("start") * F.lit(1 << _STEP_BITS) + F.coalesce(F.col("id").cast("long"), in_bytes)).alias("step"))
    # Distinct segments are dealt by these keys already, so their edges stay where they are.
    lattice = (spans.join(F.broadcast(table.pieces), "piece", "left").where("id is not null or length = 1")
               .groupBy("hash", "segment").agg(F.max("n").alias("n"), F.array_sort(F.collect_list(edge)).alias("edges")))

    def reach(best, edge):
        """`best` holds, for every place up to here, the highest score and the last step to it."""
        score = best["scores"][edge["start"] - 1] + edge["score"]

        def ending(scores, steps):
            return F.struct(F.array_append(scores, score).alias("scores"), F.array_append(steps, edge["step"]).alias("steps"))

        return (F.when(F.size(best["scores"]) < edge["end"], ending(best["scores"], best["steps"]))
                .when(score > F.element_at(best["scores"], -1),
                      ending(*(F.slice(best[x], 1, F.size(best[x]) - 1) for x in ("scores", "steps"))))
                .otherwise(best))

    start = F.struct(F.array(F.lit(0.0)).alias("scores"), F.array(F.lit(0).cast("long")).alias("steps"))
    best = lattice.select("hash", "n", F.aggregate("edges", start, reach, lambda best: best["steps"]).alias("steps"))
    return best.select("hash", "n", _path_ids("steps", table.byte_ids).alias("ids"))


class PathFinder:
    """Finds the best path of a single segment, the same as `encode_segments` does for a table."""

    def __init__(self, scored: dict[str, tuple[int, float]], byte_ids: list[int]):
        self.scored, self.byte_ids = scored, byte_ids
        self.unknown = 10 * min(score for _, score in scored.values())
        lengths: dict[str, set[int]] = {}
        for piece in scored:
            lengths.setdefault(piece[0], {1}).add(len(piece))
        self.lengths = {first: sorted(found) for first, found in lengths.items()}

    def ids(self, segment: bytes) -> list[int]:
        """The piece ids of the path with the highest total score."""
        text = segment.decode("utf-8", "surrogateescape")
        scores = [0.0] + [-math.inf] * len(text)
        steps: list[tuple[int, list[int]]] = [(0, [])] * (len(text) + 1)
        for start, first in enumerate(text):
            for length in self.lengths.get(first, (1,)):
                end = start + length
                if end > len(text):
                    break
                known = self.scored.get(text[start:end])
                if known:
                    score, own = scores[start] + known[1], known[:1]
                elif length == 1:
                    body = first.encode("utf-8", "surrogateescape")
                    score, own = scores[start] + self.unknown * len(body), [self.byte_ids[x] for x in body]
                else:
                    continue
                if score > scores[end]:
                    scores[end], steps[end] = score, (start, own)
        path, at = [], len(text)
        while at:
            at, own = steps[at]
            path.append(own)
        return [x for own in reversed(path) for x in own]


def _path_ids(steps: str, byte_ids: list[int]) -> Column:
    """The piece ids along the path that ends with the last of `steps`, one per place."""
    none = F.array().cast("array<long>")
    begin = F.struct(F.size(steps).alias("place"), none.alias("path"))

    def back(at, place):
        step = F.col(steps)[place - 1]
        return F.when(at["place"] != place, at).otherwise(F.struct(
            F.shiftright(step, _STEP_BITS).cast("int").alias("place"),
            F.array_append(at["path"], step.bitwiseAND(F.lit((1 << _STEP_BITS) - 1))).alias("path")))

    places = F.when(F.size(steps) > 1, F.sequence(F.size(steps), F.lit(2), F.lit(-1))).otherwise(F.array().cast("array<int>"))
    path = F.aggregate(places, begin, back, lambda at: F.reverse(at["path"]))

    def ids(code):
        count = F.shiftright(code, 32).bitwiseAND(F.lit(7)).cast("int")
        single = F.transform(F.sequence(count - 1, F.lit(0), F.lit(-1)), lambda i: F.element_at(
            F.lit(byte_ids), _byte(code, i) + 1))
        return F.when(code < _BYTES_FLAG, F.array(code.cast("int"))).otherwise(single)

    return F.flatten(F.transform(path, ids))


def _byte(code: Column, place: Column) -> Column:
    """The byte of `code` at this place, counted from the lowest."""
    return F.floor(code.bitwiseAND(F.lit((1 << 32) - 1)) / F.pow(F.lit(256.0), place)).cast("long").bitwiseAND(F.lit(255)).cast("int")


def _packed(encoded: DataFrame, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encoded segments as sorted hashes, the number of ids of each, and all ids as `kind`.

    Spark sorts and packs them, so that the driver only joins the packed parts.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in (
                batch.column(0).to_numpy().tobytes(),
                batch.column(1).value_lengths().to_numpy(zero_copy_only=False).astype(np.uint8).tobytes(),
                batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(kind).tobytes())],
                ["hashes", "sizes", "ids"])

    # Hashes are unsigned, so those that Spark takes for negative come last.
    parts = (encoded.select("hash", "ids").orderBy(F.col("hash") < 0, "hash")
             .mapInArrow(pack, "hashes binary, sizes binary, ids binary").toArrow())
    return tuple(np.frombuffer(b"".join(x.as_buffer() for x in parts.column(i)), dtype)
                 for i, dtype in enumerate((np.uint64, np.uint8, kind)))


def _find(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of `hashes` in the sorted `known`; any place for those that are not in it.

    Equal hashes of a text are looked up once.
    """
    places = _first_places(hashes) if len(hashes) else np.zeros(0, int)
    slot = np.zeros(_SLOTS, np.int64)
    found = np.minimum(np.searchsorted(known, hashes[places]), max(0, len(known) - 1))
    own = (hashes[places] & np.uint64(_SLOTS - 1)).astype(np.int64)
    slot[own[::-1]] = found[::-1]
    at = slot[(hashes & np.uint64(_SLOTS - 1)).astype(np.int64)]
    if len(known):
        wrong = np.flatnonzero(known[at] != hashes)
        at[wrong] = np.minimum(np.searchsorted(known, hashes[wrong]), len(known) - 1)
    return at


def _starts(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes begin, and the end of the last. They fit in 32 bits."""
    starts = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=starts[1:])
    return starts


def _raw_bytes(raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all pieces in one array, and the bounds of each."""
    return np.frombuffer(b"".join(raw), np.uint8), _starts(np.array([len(x) for x in raw]))


def _join(ids: np.ndarray, texts: np.ndarray, body: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of `ids`, and the bounds in them of the texts that begin at the ids `texts`."""
    first = bounds[ids]
    size = bounds[ids + 1] - first
    total = _starts(size)
    return body[np.repeat(first - total[:-1], size) + np.arange(total[-1], dtype=np.int32)], total[texts]


def encode(docs: DataFrame, path: str, shared_segments: int = SHARED_SEGMENTS) -> DataFrame:
    """Return every row of `docs` with `ids`, the piece ids of its whole text, and `exact`.

    `exact` tells whether the ids decode to the same text. A null text has null ids and an empty one has none. The encodings of the `shared_segments`
    most frequent segments are sent to all tasks. If there are more, the others are joined to the
    rows of their texts. Existing columns of these names are replaced.
    """
    spark = docs.sparkSession
    small_batches(spark)
    docs = docs.drop("ids", "exact")
    table = piece_table(spark, path)
    joints = piece_joints(table.scored)
    finder = spark.sparkContext.broadcast(PathFinder(table.scored, table.byte_ids))
    encoded = materialize(encode_segments(distinct_segments(docs, joints), table), run_dir(spark, "segments"))
    source = docs.withColumn("_rare", F.lit(None).cast("array<struct<hash:long,ids:array<int>>>"))
    if encoded.count() > shared_segments:
        least = encoded.approxQuantile("n", [1 - shared_segments / encoded.count()], 0.001)[0]
        rare, encoded = encoded.where(F.col("n") <= least), encoded.where(F.col("n") > least)
        source = _with_rare(docs, rare, joints)
    shared = spark.sparkContext.broadcast(_packed(encoded, np.uint16 if len(table.raw) <= 1 << 16 else np.int32))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields]
    body, bounds_of = _raw_bytes(table.raw)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, ids = shared.value
        offsets = _starts(counts)
        for batch in (whole.slice(row, 512) for whole in batches for row in range(0, whole.num_rows, 512)):
            column = batch.column(batch.schema.get_field_index("text"))
            rare = {x["hash"]: x["ids"] for row in batch.column(batch.num_columns - 1).to_pylist() for x in row or ()}
            parts, sizes, exact = [], [], []
            for run in byte_runs(column.cast(pa.binary())):
                starts, stops, hashes = segments(run, joints)
                at = _find(known, hashes)
                lost = np.flatnonzero(known[at] != hashes) if len(known) else np.arange(len(hashes))
                begin, count = (offsets[at], offsets[at + 1] - offsets[at]) if len(known) else (at, at)
                extra = np.zeros(0, np.int32)
                if len(lost):
                    found = [finder.value.ids(run.data[a:b].tobytes()) if b - a > SEGMENT_BYTES else rare[x]
                             for a, b, x in zip(starts[lost], stops[lost], hashes[lost].view(np.int64).tolist())]
                    count[lost] = [len(x) for x in found]
                    begin[lost] = len(ids) + np.cumsum(count[lost]) - count[lost]
                    extra = np.array([x for own in found for x in own], np.int32)
                total = _starts(count)
                places = np.repeat(begin - total[:-1], count) + np.arange(total[-1], dtype=np.int32)
                own, late = np.empty(len(places), np.int32), places >= len(ids)
                own[~late], own[late] = ids[places[~late]], extra[places[late] - len(ids)]
                parts.append(own)
                sizes.append(np.diff(total[np.searchsorted(starts, run.bounds)]))
                joined, ends = _join(parts[-1], np.concatenate([[0], np.cumsum(sizes[-1])]), body, bounds_of)
                same = len(joined) == len(run.data) and (ends == run.bounds).all() and (joined == run.data).all()
                exact += [True] * len(sizes[-1]) if same else [
                    joined[a:b].tobytes() == run.data[c:d].tobytes()
                    for a, b, c, d in zip(ends[:-1], ends[1:], run.bounds[:-1], run.bounds[1:])]
            bounds = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
            values = pa.array(np.concatenate(parts), pa.int32())
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values, mask=column.is_null())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists, pa.array(exact, pa.bool_())],
                                             names=[*batch.schema.names[:-1], "ids", "exact"])

    return source.mapInArrow(fill, ", ".join([*fields, "ids array<int>", "exact boolean"]))


def _with_rare(docs: DataFrame, rare: DataFrame, joints: Joints) -> DataFrame:
    """Add `_rare`, the encodings of the rare segments of each text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in byte_runs(batch.column(1)):
                starts, _, hashes = segments(run, joints)
                row = np.searchsorted(run.bounds, starts, "right") - 1
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(run.row + row)),
                                                  pa.array(hashes.view(np.int64))], ["_key", "hash"])

    key = F.xxhash64("text")
    places = docs.select(key.alias("_key"), F.col("text").cast("binary")).mapInArrow(find, "_key long, hash long")
    found = (places.join(rare, "hash").groupBy("_key")
             .agg(F.collect_set(F.struct("hash", "ids")).alias("_rare")))
    return docs.withColumn("_key", key).join(found, "_key", "left").select(*docs.columns, "_rare")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """Return every row of `encoded` with `decoded`, the text that its `ids` stand for.

    Null ids have a null text. An existing column `decoded` is replaced.
    """
    source = encoded.drop("decoded")
    body, bounds = _raw_bytes(piece_table(encoded.sparkSession, path).raw)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("ids"))
            for row in range(0, batch.num_rows, 256):
                part = column.slice(row, 256)
                counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                joined, ends = _join(part.flatten().to_numpy(zero_copy_only=False),
                                     np.concatenate([[0], np.cumsum(counts)]), body, bounds)
                ends = ends.astype(np.int32)
                texts = pa.Array.from_buffers(pa.string(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(joined)])
                texts = pa.compute.if_else(part.is_valid(), texts, None)
                yield pa.RecordBatch.from_arrays([*(x.slice(row, 256) for x in batch.columns), texts],
                                                 names=[*batch.schema.names, "decoded"])

    return source.mapInArrow(join, ", ".join([*fields, "decoded string"]))
