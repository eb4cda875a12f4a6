"""Find and remove benchmark passages with a generalised suffix automaton.

The automaton holds every run of words of the test items. Streaming a text through it yields, at
each word, the length of the longest run ending there that also stands in some item.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.llm.words import plain_words, small_batches

WINDOW = 10
# Words of test items that one automaton holds; a larger item set is scanned in several blocks.
BLOCK_WORDS = 200_000
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class Automaton(NamedTuple):
    """Transitions, suffix links and longest lengths by state, and the items of each window state.

    `short` has the length of each item below the window size by its state, and `shorter` the
    nearest such state on the way from a state to the root (0: none).
    """

    codes: dict[bytes, int]
    moves: list[dict[int, int]]
    links: list[int]
    lengths: list[int]
    items: dict[int, frozenset[str]]
    short: dict[int, int]
    shorter: list[int]


def build_automaton(items: list[tuple[str, list[bytes]]], window: int = WINDOW) -> Automaton:
    """Index the word runs of `items`, given as (id, words).

    `items` of a state are the ids with a window that the state stands for: a run of `window`
    words, or the whole of a shorter item, whose length `short` records.
    """
    codes: dict[bytes, int] = {}
    moves: list[dict[int, int]] = [{}]
    links, lengths = [-1], [0]

    def extend(last: int, code: int) -> int:
        known = moves[last].get(code)
        if known is not None and lengths[known] == lengths[last] + 1:
            return known
        if known is None:
            state = len(moves)
            moves.append({})
            links.append(0)
            lengths.append(lengths[last] + 1)
            at = last
            while at >= 0 and code not in moves[at]:
                moves[at][code] = state
                at = links[at]
            if at < 0:
                return state
            known = moves[at][code]
            if lengths[known] == lengths[at] + 1:
                links[state] = known
                return state
        else:
            state, at = -1, last
        copy = len(moves)
        moves.append(dict(moves[known]))
        links.append(links[known])
        lengths.append(lengths[at] + 1)
        while at >= 0 and moves[at].get(code) == known:
            moves[at][code] = copy
            at = links[at]
        links[known] = copy
        if state < 0:
            return copy
        links[state] = copy
        return state

    for _, words in items:
        last = 0
        for word in words:
            last = extend(last, codes.setdefault(word, len(codes)))

    owners: dict[int, set[str]] = {}
    short: dict[int, int] = {}
    for name, words in items:
        size = min(window, len(words))
        state = length = 0
        for word in words:
            state = moves[state][codes[word]]
            length += 1
            while lengths[links[state]] >= size:
                state = links[state]
            length = min(length, lengths[state])
            if length >= size:
                owners.setdefault(state, set()).add(name)
        if 0 < size < window:
            short[state] = size
    shorter = [0] * len(moves)
    for state in sorted(range(1, len(moves)), key=lengths.__getitem__) if short else ():
        shorter[state] = state if state in short else shorter[links[state]]
    return Automaton(codes, moves, links, lengths, {k: frozenset(v) for k, v in owners.items()}, short, shorter)


def match(automaton: Automaton, words: list[bytes], window: int = WINDOW) -> tuple[list[tuple[int, int]], set[str]]:
    """Return the merged word spans [start, end) that windows cover, and the ids of their items."""
    codes, moves, links, lengths, items, short, shorter = automaton
    spans: list[tuple[int, int]] = []
    found: set[int] = set()
    state = length = 0

    def cover(start: int, end: int) -> None:
        while spans and spans[-1][1] >= start:
            start = min(start, spans.pop()[0])
        spans.append((start, end))

    for at, code in enumerate(map(codes.get, words), 1):
        if code is None:
            state = length = 0
            continue
        move = moves[state].get(code)
        while move is None and state:
            state = links[state]
            length = lengths[state]
            move = moves[state].get(code)
        if move is None:
            continue
        state, length = move, length + 1
        if length >= window:
            holder = state
            while lengths[links[holder]] >= window:
                holder = links[holder]
            found.add(holder)
            cover(at - window, at)
        if short:
            holder = shorter[state]
            while holder:
                if short[holder] <= length:
                    found.add(holder)
                    cover(at - short[holder], at)
                holder = shorter[links[holder]]
    return spans, set().union(*(items[x] for x in found)) if found else set()


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items in blocks of about `block_words` words, each of which fits in memory."""
    block: list[tuple[str, list[bytes]]] = []
    size = 0
    rows = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string"), F.col("text").cast("binary"))
    for name, text in rows.toLocalIterator():
        words = plain_words(bytes(text))
        if words:
            block.append((name, words))
            size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    yield block


_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())]))


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                    block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add `n_words`, `spans` and `items` to every document.

    `spans` lists the covered word ranges (start inclusive, stop exclusive) and `items` the ids of
    the test items found, sorted as strings. Texts are read whole, without a shuffle. Items beyond
    `block_words` words are scanned in further blocks of their own. A null text has no words;
    items without an id or words match nothing; an empty benchmark finds nothing. Existing columns
    with these three names are replaced.
    """
    small_batches(docs.sparkSession)
    out = docs.drop("n_words", "spans", "items")
    spark = docs.sparkSession
    schema = T.StructType([*out.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("spans", _SPANS),
                           T.StructField("items", T.ArrayType(T.StringType()))])
    blocks = 0
    for block in _blocks(benchmark, block_words):
        if blocks and not block:
            break
        shared = spark.sparkContext.broadcast(build_automaton(block, window))
        again = blocks > 0

        def scan(batches: Iterator[pa.RecordBatch], shared=shared, again=again) -> Iterator[pa.RecordBatch]:
            automaton = shared.value
            for batch in batches:
                counts, spans, items = [], [], []
                column = batch.column(batch.schema.get_field_index("text"))
                for row, text in enumerate(column):
                    words = plain_words((text.as_py() or "").encode())
                    covered, names = match(automaton, words, window)
                    if again:
                        covered += [(x["start"], x["stop"]) for x in batch["spans"][row].as_py()]
                        names |= set(batch["items"][row].as_py())
                    counts.append(len(words))
                    spans.append([{"start": a, "stop": b} for a, b in _merged(covered)])
                    items.append(sorted(names))
                kept = batch.columns[:-3] if again else batch.columns
                kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(counts, pa.int64()), pa.array(spans, kind),
                     pa.array(items, pa.list_(pa.string()))],
                    names=schema.names)

        out = out.mapInArrow(scan, schema)
        blocks += 1
    return out


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with touching and overlapping ones joined."""
    done: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if done and start <= done[-1][1]:
            done[-1] = (done[-1][0], max(done[-1][1], stop))
        else:
            done.append((start, stop))
    return done


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given word ranges and the white space after them."""
    raw = text.encode()
    words = [m.span() for m in _WORD.finditer(raw)]
    kept, at = [], 0
    for start, stop in spans:
        kept.append(raw[at : words[start][0]])
        at = words[stop][0] if stop < len(words) else len(raw)
    return b"".join([*kept, raw[at:]]).decode()


def remove_benchmarks(docs: DataFrame, benchmark: DataFrame, min_span: int = WINDOW,
                      max_share: float = 0.5, window: int = WINDOW) -> DataFrame:
    """Cut benchmark passages out of the texts and leave out documents that are mostly benchmark.

    A document goes if spans of any length cover more than `max_share` of its words. From the rest,
    spans of `min_span` words or more are cut, and so are items shorter than `window`, which only
    match as a whole. A single word is no passage: it counts as covered but is not cut. Other documents, null texts included, stay as they are. Returns the
    columns of `docs`, with `n_chars`, where present, counted anew for texts that changed.
    """
    def is_cut(span):
        size = span["stop"] - span["start"]
        return (size >= min_span) | ((size > 1) & (size < window))

    cuts = F.filter("spans", is_cut)
    covered = F.aggregate("spans", F.lit(0), lambda total, x: total + x["stop"] - x["start"])
    found = (benchmark_spans(docs.select(F.struct("*").alias("row"), "text"), benchmark, window)
             .withColumn("cuts", cuts).where(covered <= max_share * F.col("n_words")))

    @F.pandas_udf("string")
    def cut(texts, spans):
        return texts.combine(spans, lambda text, these: without_spans(
            text, [(x["start"], x["stop"]) for x in these]) if text is not None and len(these) else text)

    changed = F.size("cuts") > 0
    found = found.withColumn("text", F.when(changed, cut(F.when(changed, F.col("text")), "cuts")).otherwise(F.col("text")))
    columns = {c: F.col("row")[c] for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        kind = docs.schema["n_chars"].dataType
        columns["n_chars"] = F.when(changed, F.length("text").cast(kind)).otherwise(columns["n_chars"])
    return found.select(*(value.alias(name) for name, value in columns.items()))
