"""Score texts for toxicity with a linear classifier trained by weak supervision.

Many voters look at a text: each entry of a fixed lexicon, each word or word beginning that marks
toxic texts of a labelled sample, and a few patterns. A generative label model estimates how often
each voter fires on toxic and on clean texts and which voters repeat each other. Its posterior
labels train a linear classifier on words and word beginnings, which scores whole texts. All voters are
among its features, and one feature stands for the whole lexicon, so that insults the sample lacks count too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.words import plain_words
from gridcast.session import cut_lineage

# Labelled texts that the voters and the classifier are fitted to.
SAMPLE_TEXTS = 20_000
# Voters found in the sample, and features of the classifier besides the given voters.
VOTERS = 100
FEATURES = 1000
_STEMS = (4, 5, 6)

# Common insults; each is a voter.
LEXICON = ["idiot", "moron", "stupid", "loser", "scum", "worthless", "pathetic", "disgusting", "trash", "clown",
           "dumb", "fool", "garbage", "ugly", "bastard", "imbecile", "jerk", "vermin"]

# Patterns over the lower-cased words, joined by spaces.
PATTERNS = [re.compile(x) for x in (
            rb"\byou (are )?(all )?(an? |such )?(%s)\b" % "|".join(LEXICON).encode(),
            rb"\b(%s)( \S+){0,20} (%s)\b" % (("|".join(LEXICON).encode(),) * 2),
            rb"\b(shut up|go away|hate you|get lost)\b")]

# Features for any entry of the lexicon and for each pattern; no word looks like them.
_INSULTS = frozenset(x.encode() for x in LEXICON)
_ANY_INSULT = b"\0insult"
_PATTERN_NAMES = [b"\0pattern %d" % i for i in range(len(PATTERNS))]


def features(text: bytes | None) -> set[bytes]:
    """The distinct words of a text, their beginnings, which end in an asterisk, and the signs of insults."""
    every = plain_words(text)
    words, joined = set(every), b" ".join(every)
    found = {word[:size] + b"*" for size in _STEMS for word in words if len(word) > size}
    found.update(name for name, pattern in zip(_PATTERN_NAMES, PATTERNS) if pattern.search(joined))
    if not words.isdisjoint(_INSULTS):
        found.add(_ANY_INSULT)
    return words | found


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 10) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the generative model to a vote matrix (text, voter) and return the posterior of each text.

    Given labels start the estimates, which expectation maximisation then refines. A voter that
    does not fire abstains; one more voter, the last, fires where all others abstain. A voter that
    correlates with others within the classes repeats their evidence and counts for less.
    Returns (posterior, rates of firing by class and voter, weights of the voters).
    """
    votes = np.column_stack([votes, votes.max(axis=1, initial=0) == 0]).astype(float)
    belief = labels.astype(float)
    for _ in range(rounds):
        share = np.clip(belief.mean(), 1e-3, 1 - 1e-3)
        classes = np.stack([1 - belief, belief])
        rates = (classes @ votes + 0.1) / (classes.sum(axis=1, keepdims=True) + 1)
        rates = np.clip(rates, 1e-5, 1 - 1e-5)
        rest = votes - classes.T @ rates
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        correlation = np.clip((rest.T @ rest) / spread / spread[:, None], 0, 1)
        weights = 1 / np.maximum(1, correlation.sum(axis=1))
        fired = np.log(rates[1] / rates[0]) * weights
        belief = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + votes @ fired, -30, 30)))
    return belief, rates, weights


def train_linear(rows: list[np.ndarray], targets: np.ndarray, weight: np.ndarray, size: int,
                 ridge: float = 0.1, steps: int = 15) -> np.ndarray:
    """Logistic regression on soft labels of weighted texts, whose features `rows` list.

    Newton's method with a ridge penalty; the last weight returned is the bias.
    """
    table = np.zeros((len(rows), size + 1), np.float32)
    for row, columns in zip(table, rows):
        row[columns] = 1
    table[:, size] = 1
    penalty = np.append(np.full(size, ridge), 1e-3)

    def loss(weights: np.ndarray) -> float:
        score = table @ weights
        return float((weight * (np.logaddexp(0, score) - targets * score)).sum() + (penalty * weights**2).sum() / 2)

    weights = np.zeros(size + 1)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(table @ weights, -30, 30)))
        slope = table.T @ (weight * (chance - targets)) + penalty * weights
        curve = (table.T * (weight * chance * (1 - chance)).astype(np.float32)) @ table + np.diag(penalty)
        step, best = np.linalg.solve(curve, slope), loss(weights)
        while loss(weights - step) > best and np.abs(step).max() > 1e-6:
            step /= 2
        weights -= step
    return weights


def _marks(sample: DataFrame) -> list[tuple[bytes, int, int]]:
    """(feature, toxic texts, clean texts) of the features that tell the classes apart best."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[label].update(features(text.as_py()))
        names = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.binary()), *(pa.array([seen[k][x] for x in names], pa.int64()) for k in (1, 0))],
            ["feature", "toxic", "clean"])

    total = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    toxic, clean = F.col("toxic") / max(1, total.get(1, 0)), F.col("clean") / max(1, total.get(0, 0))
    spread = F.sqrt((F.col("toxic") + F.col("clean") + 5) / max(1, sum(total.values())))
    counts = (sample.select(F.col("text").cast("binary"), "label")
              .mapInArrow(count, "feature binary, toxic long, clean long")
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    best = counts.orderBy(F.desc(F.abs(toxic - clean) / spread), "feature").limit(FEATURES)
    return [(bytes(name), a, b) for name, a, b in best.collect()]


def fit_toxicity(labelled: DataFrame, share: float) -> dict[bytes, float]:
    """Learn the weight of each feature from rows (text, label); the bias stands under b"".

    The votes and features of the rows are gathered, so the caller bounds their number. `share` is
    the part of toxic texts among all, where the rows are drawn from both classes evenly.
    """
    sample = cut_lineage(labelled.where("label in (0, 1)").select("text", "label"))
    marks = _marks(sample)
    given = [*(x.encode() for x in LEXICON), *_PATTERN_NAMES]
    found = [name for name, a, b in marks if a > 10 * b + 3 and name != _ANY_INSULT][:VOTERS]
    voters = list(dict.fromkeys([*given, *found]))
    names = list(dict.fromkeys([*(name for name, *_ in marks), *given, _ANY_INSULT]))
    places = {name: i for i, name in enumerate(names)}

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes, own = [], []
            for text in batch.column(0):
                known = features(text.as_py())
                votes.append(bytes([x in known for x in voters]))
                own.append(sorted(places[x] for x in known & places.keys()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(votes, pa.binary()), pa.array(own, pa.list_(pa.int32()))],
                ["label", "votes", "own"])

    table = (sample.select(F.col("text").cast("binary"), F.col("label").cast("int").alias("label"))
             .mapInArrow(vote, "label int, votes binary, own array<int>").toArrow())
    if not table.num_rows:
        return {b"": -5.0}
    votes = np.frombuffer(b"".join(x.as_py() for x in table["votes"]), np.uint8).reshape(table.num_rows, -1)
    posterior, *_ = label_model(votes, table["label"].to_numpy())
    drawn = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
    weight = posterior * share / drawn + (1 - posterior) * (1 - share) / (1 - drawn)
    weights = train_linear([np.array(x.as_py(), int) for x in table["own"]], posterior, weight, len(names))
    return {name: float(w) for name, w in zip(names, weights)} | {b"": float(weights[-1])}


def score_toxicity(docs: DataFrame, weights: dict[bytes, float]) -> DataFrame:
    """Return every row of `docs` with `score`, the probability that its whole text is toxic.

    Null and empty texts get the score of a text without known words. An existing column `score`
    is replaced.
    """
    source = docs.drop("score")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = weights.keys()
        for batch in batches:
            sums = [weights[b""] + sum(weights[x] for x in features((text.as_py() or "").encode()) & known)
                    for text in batch.column(batch.schema.get_field_index("text"))]
            chance = 1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], names=[*batch.schema.names, "score"])

    return source.mapInArrow(score, ", ".join([*fields, "score double"]))
