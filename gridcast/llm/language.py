"""Identify the language of texts with a small bidirectional gated recurrent network over bytes.

The network reads windows of bytes forwards and backwards and gives every position a probability
for each language. A document's probabilities are the mean over all its positions. Training is
plain numpy: backpropagation through time with Adam, on windows of a bounded sample of texts.

Each direction has one gate: `z = sigmoid(Wz x + Uz h)`, `c = tanh(Wc x + Uc h)` and
`h' = h + z * (c - h)`. Inputs are single bytes, so `W x` is a row of a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.samples import even_sample
from gridcast.llm.words import Run, byte_runs, small_batches

UNKNOWN = "und"
HIDDEN = 8
# Bytes of a window; the network starts anew in each.
WINDOW = 64
# Labelled texts used for training, and bytes taken from each.
SAMPLE_TEXTS = 4000
SAMPLE_BYTES = 1024
_BYTES = 256

Weights = dict[str, np.ndarray]


def _start_weights(languages: int, hidden: int, rng: np.random.Generator) -> Weights:
    def normal(*shape: int, scale: float) -> np.ndarray:
        return (rng.standard_normal(shape) * scale).astype(np.float32)

    weights = {"out": normal(languages, 2 * hidden, scale=0.3), "bias": np.zeros((languages, 1), np.float32)}
    for side in ("forth", "back"):
        # Gates start mostly closed, so that states carry over many bytes.
        weights[f"{side}_in"] = normal(_BYTES, 2 * hidden, scale=0.3)
        weights[f"{side}_in"][:, :hidden] -= 1
        weights[f"{side}_state"] = normal(2 * hidden, hidden, scale=0.3)
    return weights


def _states(table: np.ndarray, state: np.ndarray, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states (step, hidden, window) after each step over `codes` (step, window)."""
    hidden = state.shape[1]
    h = np.zeros((hidden, codes.shape[1]), np.float32)
    out = np.empty((len(codes), hidden, codes.shape[1]), np.float32)
    for step, row in enumerate(codes):
        total = state @ h
        total += table[:, row]
        # sigmoid(x) = (1 + tanh(x / 2)) / 2, with the halves folded into one call.
        total[:hidden] *= 0.5
        np.tanh(total, out=total)
        gate = total[:hidden]
        gate += 1
        gate *= 0.5
        if keep is not None:
            keep.append((h, total))
        np.subtract(total[hidden:], h, out=out[step])
        out[step] *= gate
        out[step] += h
        h = out[step]
    return out


def position_scores(weights: Weights, codes: np.ndarray) -> np.ndarray:
    """Log-odds (step, language, window) of every position of the windows `codes` (step, window)."""
    forth = _states(np.ascontiguousarray(weights["forth_in"].T), weights["forth_state"], codes)
    back = _states(np.ascontiguousarray(weights["back_in"].T), weights["back_state"], codes[::-1])[::-1]
    hidden = forth.shape[1]
    return weights["out"][:, :hidden] @ forth + weights["out"][:, hidden:] @ back + weights["bias"]


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities over the second axis."""
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def gradients(weights: Weights, codes: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Mean cross-entropy over all positions and its gradient, by backpropagation through time."""
    hidden = weights["forth_state"].shape[1]
    sides = {}
    for side, own in (("forth", codes), ("back", codes[::-1])):
        steps: list = []
        states = _states(np.ascontiguousarray(weights[f"{side}_in"].T), weights[f"{side}_state"], own, steps)
        sides[side] = own, steps, states
    both = np.concatenate([sides["forth"][2], sides["back"][2][::-1]], axis=1)
    chance = _softmax(weights["out"] @ both + weights["bias"])
    windows = np.arange(codes.shape[1])
    loss = -float(np.log(chance[:, labels, windows] + 1e-9).mean())
    chance[:, labels, windows] -= 1
    chance /= codes.size
    grads = {"out": np.einsum("slw,shw->lh", chance, both, optimize=True), "bias": chance.sum(axis=(0, 2))[:, None]}
    upper = weights["out"].T @ chance
    for side, (own, steps, _) in sides.items():
        above = upper[:, :hidden] if side == "forth" else upper[::-1, hidden:]
        state = weights[f"{side}_state"]
        table, inner = np.zeros_like(weights[f"{side}_in"]), np.zeros_like(state)
        carried = np.zeros_like(above[0])
        for step in range(len(own) - 1, -1, -1):
            before, total = steps[step]
            gate, fresh = total[:hidden], total[hidden:]
            delta = above[step] + carried
            change = np.concatenate([delta * (fresh - before) * gate * (1 - gate), delta * gate * (1 - fresh * fresh)])
            inner += change @ before.T
            np.add.at(table, own[step], change.T)
            carried = delta * (1 - gate) + state.T @ change
        grads[f"{side}_in"], grads[f"{side}_state"] = table, inner
    return loss, grads


def _windows(run: Run, length: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Cut the texts of a run into windows: codes (step, window) and the row of each window.

    A text's last window is filled up from its own bytes before, or by repeating a short text.
    """
    size = np.diff(run.bounds)
    counts = -(-size // length)
    row = np.repeat(np.arange(len(size)), counts)
    number = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = np.minimum(number * length, np.maximum(size[row] - length, 0))
    at = begin[None] + np.arange(length)[:, None]
    return run.data[run.bounds[:-1][row] + at % np.maximum(size[row], 1)], row


def train(texts: list[bytes], labels: np.ndarray, languages: int, steps: int = 500, batch: int = 256,
          hidden: int = HIDDEN, seed: int = 0) -> Weights:
    """Fit the network to labelled texts with Adam."""
    rng = np.random.default_rng(seed)
    run = next(byte_runs(pa.array(texts, pa.binary()), 1 << 62))
    codes, row = _windows(run)
    labels = labels[row]
    # Every language is drawn equally often, so a rare one is not learned as an exception.
    weight = 1 / np.bincount(labels, minlength=languages)[labels]
    weight /= weight.sum()
    weights = _start_weights(languages, hidden, rng)
    first = {k: np.zeros_like(v) for k, v in weights.items()}
    second = {k: np.zeros_like(v) for k, v in weights.items()}
    for step in range(1, steps + 1):
        drawn = rng.choice(len(row), batch, p=weight)
        _, grads = gradients(weights, codes[:, drawn], labels[drawn])
        norm = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
        rate = 0.02 * (1 - step / (steps + 1))
        for name, grad in grads.items():
            grad = grad * min(1.0, 1 / (norm + 1e-9))
            first[name] += 0.1 * (grad - first[name])
            second[name] += 0.01 * (grad * grad - second[name])
            weights[name] -= rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-6)
    return weights


def _excerpt(text: Column) -> Column:
    """Windows from all over a text, drawn by a hash of doc_id; a short text as it is."""
    windows = F.ceil(F.octet_length(text) / WINDOW)
    starts = [1 + WINDOW * F.pmod(F.xxhash64("doc_id", F.lit(i)), windows) for i in range(SAMPLE_BYTES // WINDOW)]
    drawn = F.concat(*[F.substring(text, start.cast("int"), F.lit(WINDOW)) for start in starts])
    return F.when(F.octet_length(text) <= SAMPLE_BYTES, text).otherwise(drawn)


def fit_languages(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> tuple[list[str], Weights]:
    """Learn the languages of (doc_id, text, lang) from a bounded sample of its rows.

    The sample holds about `sample_texts` rows, in equal numbers per language where there are
    enough, and of each text `SAMPLE_BYTES` in windows drawn by hash from its whole length. Rows
    without text or language are ignored; repeated rows count as often as they are drawn.
    """
    rows = labelled.where("length(text) > 0")
    languages = max(1, rows.where("lang is not null").select("lang").distinct().count())
    drawn = (even_sample(rows, "lang", max(1, sample_texts // languages))
             .select(_excerpt(F.col("text").cast("binary")).alias("text"), "lang", "doc_id")
             .toPandas().sort_values(["doc_id", "lang", "text"]))
    names = sorted(drawn["lang"].unique())
    labels = np.array([names.index(x) for x in drawn["lang"]], int)
    return names, train([bytes(x) for x in drawn["text"]], labels, len(names)) if names else {}


def predict_languages(docs: DataFrame, names: list[str], weights: Weights) -> DataFrame:
    """Return every row of `docs` with `lang_pred` and `score`, the mean probability of that language.

    The whole text is read. A text that is null or has no letter gets `und` and a score of 0, as
    does every text if no language was learned. Existing columns of these names are replaced.
    """
    small_batches(docs.sparkSession)
    source = docs.drop("lang_pred", "score")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields]
    known = np.array([*names, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("text"))
            best, score = np.full(batch.num_rows, len(names)), np.zeros(batch.num_rows)
            for run in byte_runs(column.cast(pa.binary()), 1 << 19) if names else ():
                codes, row = _windows(run)
                if not len(row):
                    continue
                chance = _softmax(position_scores(weights, codes)).mean(axis=0)
                starts = np.flatnonzero(np.diff(row, prepend=-1))
                sums = np.add.reduceat(chance, starts, axis=1) / np.diff(starts, append=len(row))
                rows = run.row + row[starts]
                best[rows], score[rows] = sums.argmax(axis=0), sums.max(axis=0)
            lettered = pa.compute.fill_null(pa.compute.match_substring_regex(column, r"\pL"), False)
            silent = ~lettered.to_numpy(zero_copy_only=False)
            best[silent], score[silent] = len(names), 0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(known[best], pa.string()), pa.array(np.minimum(score, 1.0))],
                names=[*batch.schema.names, "lang_pred", "score"])

    return source.mapInArrow(predict, ", ".join([*fields, "lang_pred string", "score double"]))
