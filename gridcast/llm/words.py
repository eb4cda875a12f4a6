"""Words of whole texts as bytes, and vectorised 64-bit hashes of them.

The operators of this package read texts as UTF-8 bytes inside Arrow batches. A batch may hold
long texts, so hashing goes through it in runs of rows of about a megabyte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Bytes of one hashing step, unless a single text is longer.
STEP_BYTES = 1 << 20

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Everything but 0-9, a-z and bytes of non-ASCII characters separates words.
_PLAIN = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in _LOWER)
# The first two bytes of characters in scripts that put no spaces between words: Thai, Lao, Tibetan,
# Burmese, Khmer, Chinese and Japanese.
_UNSPACED = np.zeros((256, 256), bool)
for _lead, _low, _high in [(0xE0, 0xB8, 0xBF), (0xE1, 0x80, 0x82), (0xE1, 0x9E, 0x9F), (0xE2, 0xBA, 0xBF),
                           (0xE3, 0x80, 0xBF), *((x, 0x80, 0xBF) for x in range(0xE4, 0xEA)),
                           (0xEF, 0xA4, 0xAB), (0xEF, 0xBC, 0xBE), (0xF0, 0xA0, 0xB3)]:
    _UNSPACED[_lead, _low : _high + 1] = True
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: list[np.ndarray] = []


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches of 4 MB, unless the session has chosen a size itself."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key) == "67108864b":
        spark.conf.set(key, "4m")


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters; none for a null text."""
    return text.translate(_PLAIN).split() if text else []


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Run(NamedTuple):
    """Consecutive rows of a batch: their first row, joined bytes and the bounds of each text."""

    row: int
    data: np.ndarray
    bounds: np.ndarray


def byte_runs(column: pa.Array, step: int = STEP_BYTES) -> Iterator[Run]:
    """Cut a binary column into runs of rows of about `step` bytes; null texts are empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + step, "right")) - 1)
        last = min(last, len(column))
        yield Run(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same wherever the span stands."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    size = max(len(data), STEP_BYTES)
    if not _powers or len(_powers[0]) < size:
        ones = np.ones(size, np.uint64)
        _powers[:] = [np.cumprod(ones * _BASE), np.cumprod(ones * _INVERSE)]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[0][: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """Hashes of all words of a run, and where the words of each text begin (one more at the end)."""

    hashes: np.ndarray
    first: np.ndarray


def character_counts(run: Run) -> np.ndarray:
    """The number of characters of each text that are not ASCII white space."""
    total = np.zeros(len(run.data) + 1, np.int64)
    np.cumsum(~_SPACE[run.data] & ((run.data & 0xC0) != 0x80), out=total[1:])
    return np.diff(total[run.bounds])


def _character_edges(data: np.ndarray) -> np.ndarray:
    """Whether a character of a script without spaces begins or has just ended at each byte."""
    heads = np.flatnonzero(_UNSPACED[data[:-1], data[1:]])
    ends = heads + 3 + (data[heads] == 0xF0)
    edges = np.zeros(len(data), bool)
    edges[heads] = True
    edges[ends[ends < len(data)]] = True
    return edges


def spaced_words(run: Run, split_unspaced: bool = False) -> Words:
    """Hash the lower-cased words between ASCII white space.

    With `split_unspaced`, every character of a script without spaces is a word of its own.
    """
    data = np.frombuffer(_LOWER, np.uint8)[run.data]
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[run.bounds] = True
    before, after = edge.copy(), edge.copy()
    before[1:] |= np.append(~inside, True)[:-1]
    after[:-1] |= ~inside
    if split_unspaced and (data >= 0xE0).any():
        edges = _character_edges(data)
        before[:-1] |= edges
        after[:-1] |= edges
    starts = np.flatnonzero(inside & before[:-1])
    ends = np.flatnonzero(inside & after[1:]) + 1 if len(data) else starts
    return Words(span_hashes(data, starts, ends), np.searchsorted(starts, run.bounds))
