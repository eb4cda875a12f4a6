"""Align the tokens that a byte-level merge table and a piece table give to the same texts.

A few texts at a time are aligned together on Arrow tables. Cumulative sums of token lengths give the
place where each token ends. Joining both tokenizers' ends shows where they agree, which cuts a text
into groups, and which tokens overlap. Each task counts its pairs of tokens, and Spark adds the counts.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.words import byte_runs, small_batches
from gridcast.session import cut_lineage, materialize, run_dir

# How a byte-level table splits texts before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Bytes of text that are aligned at once, unless a single text is longer. Their tokens and joins take
# some hundred times as much memory.
PART_BYTES = 1 << 18
# A pair with more than this part of all links is joined by broadcast, so at most 10,000 pairs are.
HOT_SHARE = 1e-4


class Tokenizer(NamedTuple):
    """Encodes texts to lists of ids, with the bytes that each id stands for."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: pa.Array


@functools.cache
def merge_tokenizer(vocabulary: bytes) -> Tokenizer:
    """Read a byte-level table (tokenizer JSON), whose ids rank its merges.

    Texts are encoded behind a space. Strings of special tokens are ordinary text.
    """
    import tiktoken

    # Printable bytes stand for themselves in the table, the others for characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    back = {chr(x): x for x in plain}
    back |= {chr(256 + i): x for i, x in enumerate(sorted(set(range(256)) - set(plain)))}
    content = json.loads(vocabulary)
    special = {entry["content"] for entry in content.get("added_tokens", [])}
    ranks = {bytes(back[c] for c in entry): number for entry, number in content["model"]["vocab"].items() if entry not in special}
    encoding = tiktoken.Encoding("merges", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, number in ranks.items():
        tokens[number] = token
    return Tokenizer(lambda texts: [encoding.encode_ordinary(" " + text) for text in texts], pa.array(tokens, pa.binary()))


@functools.cache
def piece_tokenizer(model: bytes) -> Tokenizer:
    """Read a SentencePiece model, which puts a space before each text by itself."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    tokens = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
              else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]
    return Tokenizer(lambda texts: pieces.encode(texts, num_threads=1), pa.array(tokens, pa.binary()))


def _joined(ids: list[list[int]], tokens: pa.Array) -> tuple[np.ndarray, memoryview]:
    """Where the bytes of each text's tokens begin and end, and the bytes of all in a row."""
    lists = pa.array(ids, pa.list_(pa.int32()))
    data = tokens.take(lists.flatten())
    offsets = np.frombuffer(data.buffers()[1], np.int32, len(data) + 1)
    return offsets[lists.offsets.to_numpy()], memoryview(data.buffers()[2] or b"").cast("B")


def faithful_ids(texts: list[bytes | None], both: tuple[Tokenizer, Tokenizer]) -> tuple[list[list[int]], list[list[int]]]:
    """The ids of each text; none if it is null or empty, or either tokenizer alters its bytes."""
    words = [(text or b"").decode(errors="replace") for text in texts]
    found = [each.encode(words) for each in both]
    keep = [bool(text) for text in texts]
    for ids, each in zip(found, both):
        bounds, data = _joined(ids, each.tokens)
        for row, text in enumerate(texts):
            keep[row] = keep[row] and data[bounds[row] : bounds[row + 1]] == b" " + text
    return tuple([own if kept else [] for own, kept in zip(ids, keep)] for ids in found)


@functools.cache
def _marked_ids(size: int) -> pa.Array:
    """The decimal ids below `size`, followed by a comma, then with a bar, a semicolon and nothing."""
    return pa.array([f"{number}{mark}" for mark in (",", "|", ";", "") for number in range(size)])


def _group_texts(first: np.ndarray, second: np.ndarray, first_group: np.ndarray, second_group: np.ndarray,
                 last: np.ndarray, tokens_until: np.ndarray) -> pa.Array:
    """Write the groups of each text as `a1,a2|b1;a3|b2,b3`.

    `last` marks the final group of a text, and `tokens_until` counts the tokens of both kinds up to
    the end of each text.
    """
    groups = len(last)
    before = np.concatenate([[0], np.cumsum(np.bincount(second_group, minlength=groups))])
    until = np.cumsum(np.bincount(first_group, minlength=groups))
    size = max(first.max(initial=0), second.max(initial=0)) + 1
    size = 1 << int(size).bit_length()
    codes = np.empty(len(first) + len(second), np.int64)
    closes = np.diff(first_group, append=-1) != 0
    codes[np.arange(len(first)) + before[first_group]] = first + size * closes
    closes = np.diff(second_group, append=-1) != 0
    codes[np.arange(len(second)) + until[second_group]] = second + size * np.where(closes, 2 + last[second_group], 0)
    text = _marked_ids(size).take(pa.array(codes))
    offsets = np.frombuffer(text.buffers()[1], np.int32, len(text) + 1)[tokens_until]
    return pa.StringArray.from_buffers(len(tokens_until) - 1, pa.py_buffer(offsets.astype(np.int32)), text.buffers()[2] or pa.py_buffer(b""))


def align(texts: list[bytes | None], both: tuple[Tokenizer, Tokenizer]) -> dict[str, pa.Array]:
    """Align the tokens of a batch of texts; see `aligned_tokens` for the columns."""
    rows = len(texts)
    lists = [pa.array(ids, pa.list_(pa.int32())) for ids in faithful_ids(texts, both)]
    counts = [x.value_lengths().to_numpy().astype(np.int64) for x in lists]
    ids = [pc.list_flatten(x) for x in lists]
    # Kept texts follow each other, so the place of an end in the batch names its text as well.
    ends = [pc.cumulative_sum(pc.binary_length(each.tokens.take(own)).cast(pa.int64())) for own, each in zip(ids, both)]
    if not len(ids[0]):
        empty = pa.array([[]] * rows, pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])))
        zero = pa.array(np.zeros(rows, np.int64))
        return {"n_a": zero, "n_b": zero, "n_groups": zero, "n_links": zero, "groups": pa.array([""] * rows), "links": empty}
    first = pa.table({"end": ends[0], "text": pc.list_parent_indices(lists[0]).cast(pa.int64()), "a": ids[0]})
    second = pa.table({"end": ends[1], "b": ids[1]})
    joined = first.join(second, "end", join_type="full outer", use_threads=False).sort_by("end")
    shared = pc.and_(joined["a"].is_valid(), joined["b"].is_valid()).to_numpy()
    common = joined["end"].to_numpy()[shared]
    # Up to the next end of its kind, a stretch lies in one token of each kind; both end with the text.
    pairs = pa.table({name: pc.fill_null_backward(joined[name]) for name in ("text", "a", "b")})
    text = pairs["text"].to_numpy()
    group_text = text[shared]
    last = np.diff(group_text, append=-1) != 0
    groups = _group_texts(ids[0].to_numpy(), ids[1].to_numpy(), *(np.searchsorted(common, x.to_numpy()) for x in ends),
                          last, np.concatenate([[0], np.cumsum(counts[0] + counts[1])]))
    linked = pairs.group_by(["text", "a", "b"], use_threads=False).aggregate([([], "count_all")]).sort_by("text")
    linked = linked.combine_chunks()
    bounds = np.searchsorted(linked["text"].to_numpy(), np.arange(rows + 1))
    links = pa.StructArray.from_arrays(
        [linked["a"].chunk(0), linked["b"].chunk(0), linked["count_all"].chunk(0).cast(pa.int32())], ["a", "b", "n"])
    return {"n_a": pa.array(counts[0]), "n_b": pa.array(counts[1]),
            "n_groups": pa.array(np.bincount(group_text, minlength=rows)), "n_links": pa.array(np.bincount(text, minlength=rows)),
            "groups": groups, "links": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), links)}


def text_parts(batch: pa.RecordBatch, size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts whose texts, in its last column, have about `size` bytes."""
    for run in byte_runs(batch.column(batch.num_columns - 1), size):
        yield batch.slice(run.row, len(run.bounds) - 1)


def aligned_tokens(docs: DataFrame, merges_path: str, pieces_path: str) -> DataFrame:
    """Align both tokenizers' tokens of every text, and return `docs` without its texts, with

    - `row`, which tells rows apart even if they repeat,
    - `n_a`, `n_b`: the tokens of the merge table and of the piece table,
    - `groups`, `n_groups`: the ids between places where tokens of both end, as `a1,a2|b1;a3|b2,b3`,
    - `links`, `n_links`: the pairs of tokens that overlap, with the number of times.

    Texts that are null or empty, or that a tokenizer would alter, have no tokens: counts of 0, an
    empty string and no links. The table is written to the shared folder. Existing columns of these
    names are replaced. Both files are read where this is called, and hold a few megabytes at most.
    """
    spark = docs.sparkSession
    small_batches(spark)
    with open(merges_path, "rb") as merges, open(pieces_path, "rb") as pieces:
        models = merges.read(), pieces.read()
    made = "row long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a:int,b:int,n:int>>"
    names = [field.split()[0] for field in made.split(", ")[1:]]
    source = docs.drop("row", *names)
    source = source.select(*[f"`{c}`" for c in source.columns if c != "text"], F.col("text").cast("binary"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = merge_tokenizer(models[0]), piece_tokenizer(models[1])
        for part in (part for batch in batches for part in text_parts(batch)):
            found = align(part.column(part.num_columns - 1).to_pylist(), both)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *(found[x] for x in names)],
                                             names=[*part.schema.names[:-1], *names])

    aligned = source.mapInArrow(run, ", ".join([*fields, made.split(", ", 1)[1]]))
    return materialize(aligned.withColumn("row", F.monotonically_increasing_id()), run_dir(spark, "alignment"))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Return (a, b, n_texts, best): how many texts link each pair of ids.

    `best` tells whether no other pair of the same `a` is linked in more texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column(0).flatten()
            table = pa.table({"a": links.field("a"), "b": links.field("b")})
            yield from table.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")]).to_batches()

    counts = cut_lineage(aligned.select("links").mapInArrow(count, "a int, b int, n long")
                         .groupBy("a", "b").agg(F.sum("n").alias("n_texts")))
    most = counts.groupBy(F.col("a").alias("own")).agg(F.max("n_texts").alias("most"))
    return counts.join(most, F.col("a") == F.col("own")).select("a", "b", "n_texts", (F.col("n_texts") == F.col("most")).alias("best"))


def link_strength(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Return (row, n_best, count_sum) for every row with links.

    `n_best` counts the links whose pair is the best of its `a`, and `count_sum` adds up the texts of
    the pairs of all links. Pairs that hold a fair part of all links join by broadcast, and the others
    by shuffle, where none of them can weigh on one task.
    """
    counts = cut_lineage(counts)
    total = counts.agg(F.sum("n_texts")).first()[0] or 0
    known = counts.withColumnsRenamed({"a": "_a", "b": "_b"})
    frequent = F.col("n_texts") > total * HOT_SHARE
    hot, rest = F.broadcast(known.where(frequent)), known.where(~frequent)
    links = aligned.select("row", F.inline("links"))
    same = (F.col("a") == F.col("_a")) & (F.col("b") == F.col("_b"))

    def add(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                        F.sum(F.col("n") * F.col("n_texts")).alias("count_sum"))

    parts = add(links.join(hot, same)).unionByName(add(links.join(hot, same, "left_anti").join(rest, same)))
    return parts.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
