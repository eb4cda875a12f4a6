"""Score texts for quality with a factorisation machine.

Inputs are the hashed words of a text and their shapes, statistics of its structure and columns that
describe it. Each input has a weight and a short vector, and two inputs interact by the product of their vectors. The sum
over all pairs is half the square of the sum less the sum of the squares, so a text is scored in time
linear in its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.words import Run, Words, byte_runs, mix, small_batches, spaced_words
from gridcast.session import cut_lineage

# Labelled texts that the machine is fitted to.
SAMPLE_TEXTS = 12_000
WORD_INPUTS = 1 << 16
COLUMN_INPUTS = 1 << 10
# Steps of each statistic; every step is an input.
LEVELS = 16
RANK = 8

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LETTER = _UPPER | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES > 127)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_SPACE = np.isin(_CODES, [9, 10, 11, 12, 13, 32])
_KINDS = [_LETTER, _UPPER, _DIGIT, _SPACE, ~(_LETTER | _DIGIT | _SPACE), _CODES == 10]
STATISTICS = 11
# Letters, capitals and digits as one sign each; marks and white space as they are.
_SHAPE = np.where(_UPPER, 49, np.where(_LETTER, 97, np.where(_DIGIT, 48, _CODES))).astype(np.uint8)


class Inputs(NamedTuple):
    """Inputs of many texts: the text, number and value of each, ordered by text."""

    text: np.ndarray
    number: np.ndarray
    value: np.ndarray


def _shapes(run: Run) -> Run:
    """The texts with each run of letters, capitals or digits as one sign, so that words show their shape."""
    data = _SHAPE[run.data]
    kept = (np.diff(data, prepend=np.uint8(0)) != 0) | ~(_LETTER | _DIGIT)[data]
    kept[run.bounds[:-1][np.diff(run.bounds) > 0]] = True
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum(kept, out=total[1:])
    return Run(run.row, data[kept], total[run.bounds])


def _hashed(found: Words, salt: int) -> Inputs:
    """The distinct words of texts as inputs, valued by the logarithm of their number, with length one."""
    rows = len(found.first) - 1
    text = np.repeat(np.arange(rows), np.diff(found.first))
    keys = text * WORD_INPUTS + (mix(found.hashes + np.uint64(salt)) % np.uint64(WORD_INPUTS)).astype(np.int64)
    keys, count = np.unique(keys, return_counts=True)
    text, number = np.divmod(keys, WORD_INPUTS)
    value = 1 + np.log(count)
    return Inputs(text, number, value / np.sqrt(np.bincount(text, value**2, rows))[text])


def _structure(run: Run, found: Words, distinct: np.ndarray) -> np.ndarray:
    """Statistics of each text between 0 and 1: shares of kinds of bytes, and sizes on a log scale."""
    size = np.diff(run.bounds)
    shares = []
    for kind in _KINDS:
        total = np.zeros(len(run.data) + 1, np.int64)
        np.cumsum(kind[run.data], out=total[1:])
        shares.append(np.diff(total[run.bounds]))
    letters, upper, digits, space, marks, breaks = shares
    words = np.diff(found.first)
    same = np.zeros(len(found.hashes) + 1, np.int64)
    np.cumsum(np.diff(found.hashes, prepend=np.uint64(0)) == 0, out=same[1:])
    whole = np.maximum(1, size)
    return np.stack([
        letters / whole, upper / np.maximum(1, letters), np.sqrt(digits / whole), space / whole, np.sqrt(marks / whole),
        np.sqrt(breaks / np.maximum(1, space)), distinct / np.maximum(1, words), np.log2(1 + words) / 20,
        np.log2(1 + size / np.maximum(1, words)) / 8, np.log2(1 + words / (1 + breaks)) / 16,
        np.sqrt(np.diff(same[found.first]) / np.maximum(1, words))], axis=1)


def text_inputs(column: pa.Array) -> Iterator[tuple[int, int, Inputs]]:
    """(first row, rows, inputs) of the words, their shapes and the structure of runs of texts.

    The values of each of these three kinds have length one together.
    """
    for run in byte_runs(column):
        rows = len(run.bounds) - 1
        found = spaced_words(run)
        words, shapes = _hashed(found, 0), _hashed(spaced_words(_shapes(run)), 1)
        distinct = np.bincount(words.text, minlength=rows)
        levels = np.clip(_structure(run, found, distinct) * LEVELS, 0, LEVELS - 1).astype(int)
        own = WORD_INPUTS + np.arange(STATISTICS) * LEVELS + levels
        structure = Inputs(np.repeat(np.arange(rows), STATISTICS), own.ravel(), np.full(own.size, STATISTICS**-0.5))
        yield run.row, rows, _merge(words, shapes, structure)


def _merge(*parts: Inputs) -> Inputs:
    """Inputs of several kinds, ordered by text."""
    text, number, value = map(np.concatenate, zip(*parts))
    order = np.argsort(text, kind="stable")
    return Inputs(text[order], number[order], value[order].astype(np.float32))


def column_inputs(rows: DataFrame, columns: list[str]) -> Column:
    """The inputs of descriptive columns: numbers by the step of their logarithm, others by value."""
    kinds = dict(rows.dtypes)

    def step(name: str) -> Column:
        value = F.col(f"`{name}`")
        if kinds[name] in ("tinyint", "smallint", "int", "bigint", "float", "double") or kinds[name].startswith("decimal"):
            number = F.nanvl(value.cast("double"), F.lit(None).cast("double"))
            return (F.signum(number) * F.floor(2 * F.log2(1 + F.abs(number)))).cast("string")
        return value.cast("string")

    numbers = [F.pmod(F.xxhash64(F.lit(name), step(name)), F.lit(COLUMN_INPUTS)).cast("int") for name in columns]
    return F.array(*numbers).cast("array<int>")


def _with_columns(found: Inputs, rows: int, own: pa.Array) -> Inputs:
    """Add the inputs of descriptive columns to those of the texts."""
    each = np.asarray(own.flatten(), np.int64).reshape(rows, -1)
    if not each.shape[1]:
        return found
    return _merge(found, Inputs(np.repeat(np.arange(rows), each.shape[1]), each.ravel() + WORD_INPUTS + STATISTICS * LEVELS,
                                np.full(each.size, each.shape[1] ** -0.5)))


class Machine(NamedTuple):
    """A fitted machine: its bias, and for each input a weight followed by its vector."""

    bias: float
    table: np.ndarray
    columns: list[str]

    def chance(self, inputs: Inputs, rows: int) -> np.ndarray:
        """The probability of label 1 of each text, which must have one input at least."""
        own = self.table[inputs.number] * inputs.value[:, None]
        starts = np.searchsorted(inputs.text, np.arange(rows))
        total = np.add.reduceat(own, starts) if rows else own
        squares = np.add.reduceat(own[:, 1:] ** 2, starts).sum(axis=1) if rows else np.zeros(0)
        score = self.bias + total[:, 0] + ((total[:, 1:] ** 2).sum(axis=1) - squares) / 2
        return 1 / (1 + np.exp(-np.clip(score.astype(float), -30, 30)))


def train_machine(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, weight: np.ndarray, size: int,
                  steps: int = 560, batch: int = 256, rate: float = 0.02, decay: float = 1e-5) -> tuple[float, np.ndarray]:
    """Fit bias and table to the weighted log loss of texts, given as (numbers, values), by about `steps` steps of Adam."""
    rng = np.random.default_rng(5)
    table = np.zeros((size, 1 + RANK), np.float32)
    table[:, 1:] = rng.normal(0, 0.05, (size, RANK))
    mean, spread, seen = np.zeros_like(table), np.zeros_like(table), np.zeros(size, int)
    bias = float(np.log((weight @ labels + 1) / (weight @ (1 - labels) + 1)))
    for _ in range(-(-steps * batch // len(rows))):
        order = rng.permutation(len(rows))
        for first in range(0, len(rows), batch):
            chosen = order[first : first + batch]
            number = np.concatenate([rows[i][0] for i in chosen])
            value = np.concatenate([rows[i][1] for i in chosen]).astype(np.float32)
            text = np.repeat(np.arange(len(chosen)), [len(rows[i][0]) for i in chosen])
            inputs = Inputs(text, number, value)
            error = (weight[chosen] * (Machine(bias, table, []).chance(inputs, len(chosen)) - labels[chosen])).astype(np.float32)
            own = table[number] * value[:, None]
            total = np.add.reduceat(own, np.searchsorted(text, np.arange(len(chosen))))
            slope = total[text] - own
            slope[:, 0] = 1
            slope *= (error[text] * value)[:, None]
            sort = np.argsort(number, kind="stable")
            starts = np.flatnonzero(np.diff(number[sort], prepend=-1))
            active = number[sort][starts]
            slope = np.add.reduceat(slope[sort], starts) / len(chosen) + decay * table[active]
            seen[active] += 1
            mean[active] = 0.9 * mean[active] + 0.1 * slope
            spread[active] = 0.99 * spread[active] + 0.01 * slope**2
            age = seen[active][:, None]
            table[active] -= rate * (mean[active] / (1 - 0.9**age)) / (np.sqrt(spread[active] / (1 - 0.99**age)) + 1e-6)
            bias -= rate * float(error.mean())
    return bias, table


def fit_quality(labelled: DataFrame, share: float, columns: list[str] | None = None) -> Machine:
    """Learn from rows (text, label and the descriptive `columns`).

    The inputs of the rows are gathered, so the caller bounds their number. `share` is the part of
    label 1 among all, where the rows are drawn from both labels evenly. Rows without a label count
    for nothing, and without any rows every text gets `share` as its score.
    """
    small_batches(labelled.sparkSession)
    columns = columns or []
    sample = cut_lineage(labelled.where("label in (0, 1)").select(
        F.col("text").cast("binary"), F.col("label").cast("int"), column_inputs(labelled, columns).alias("own")))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows, found in text_inputs(batch.column(0)):
                found = _with_columns(found, rows, batch.column(2).slice(first, rows))
                bounds = pa.array(np.searchsorted(found.text, np.arange(rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(first, rows), pa.ListArray.from_arrays(bounds, pa.array(found.number, pa.int32())),
                     pa.ListArray.from_arrays(bounds, pa.array(found.value))], ["label", "numbers", "amounts"])

    found = sample.mapInArrow(gather, "label int, numbers array<int>, amounts array<float>").toArrow()
    size = WORD_INPUTS + STATISTICS * LEVELS + COLUMN_INPUTS
    labels = found["label"].to_numpy().astype(float)
    if not len(labels):
        return Machine(float(np.log(share / (1 - share))), np.zeros((size, 1 + RANK), np.float32), columns)
    drawn = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    weight = np.where(labels == 1, share / drawn, (1 - share) / (1 - drawn))
    rows = [(x.values.to_numpy(), y.values.to_numpy()) for x, y in zip(found["numbers"], found["amounts"])]
    return Machine(*train_machine(rows, labels, weight, size), columns)


def score_quality(docs: DataFrame, machine: Machine) -> DataFrame:
    """Return every row of `docs` with `score`, the probability that its whole text is of quality.

    Null and empty texts are scored by their structure and columns alone. An existing column `score`
    is replaced, and equal rows get equal scores.
    """
    small_batches(docs.sparkSession)
    source = docs.drop("score")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields]
    place = source.columns.index("text")
    own = "_own"
    while own in source.columns:
        own += "_"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = [machine.chance(_with_columns(found, rows, batch.column(batch.num_columns - 1).slice(first, rows)), rows)
                      for first, rows, found in text_inputs(batch.column(place).cast(pa.binary()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate(chance) if chance else np.zeros(0))],
                                             names=[*batch.schema.names[:-1], "score"])

    rows = source.withColumn(own, column_inputs(source, machine.columns))
    return rows.mapInArrow(score, ", ".join([*fields, "score double"]))
