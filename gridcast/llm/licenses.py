"""Find licence texts with a positional index of their rare words.

Each licence template is a short run of words that its notices contain in any wording. The index posts
every template word with its position. A text is looked up by its licence words of the highest
inverse document frequency: a template is proposed where postings of several words agree on the
same start, and reported once its key phrase is verified there word by word.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.words import plain_words

# Phrases that name a licence or a claim of rights on their own, and their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# The words that any notice of a licence must contain, by label. Whatever stands around them is free.
# Names without a version are left out where another version is another licence.
TEMPLATES = {
    "mit": ["mit license", "mit licence", "mit licensed", "license identifier mit",
            "free of charge to any person obtaining a copy"],
    "apache-2.0": ["apache license version 2", "apache license 2", "apache license v2", "apache 2 0 license",
                   "license identifier apache 2 0"],
    "bsd": ["redistribution and use in source and binary forms", "bsd license", "bsd 2 clause", "bsd 3 clause"],
    "mpl-2.0": ["mozilla public license v 2", "mozilla public license version 2", "mozilla public license 2",
                "license identifier mpl 2 0"],
    "gpl": ["license identifier gpl"],
    "lgpl": ["lesser general public license", "license identifier lgpl"],
    "agpl": ["affero general public license", "license identifier agpl"],
    "cc-by-nc": ["cc by nc", "creative commons attribution noncommercial"],
    "cc-by-sa": ["cc by sa", "creative commons attribution sharealike"],
    "cc0": ["cc0 1 0"],
    "unlicense": ["free and unencumbered software", "license identifier unlicense"],
}


def _phrases() -> list[tuple[str, bool, list[bytes]]]:
    """(label, base phrase?, words) of every phrase."""
    base = [(label, True, phrase.encode().split()) for phrase, label in BASE_PHRASES.items()]
    return base + [(label, False, text.encode().split()) for label, texts in TEMPLATES.items() for text in texts]


def word_rarity(docs: DataFrame) -> dict[bytes, float]:
    """Inverse document frequency, over all texts, of every word that a template uses.

    The words are those of the fixed templates, so the result stays small for any corpus.
    """
    known = frozenset(word for *_, words in _phrases() for word in words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = 0, defaultdict(int)
        for batch in batches:
            total += batch.num_rows
            for text in batch.column(0):
                for word in known.intersection(plain_words(text.as_py())):
                    seen[word] += 1
        words = [b"", *seen]
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.binary()), pa.array([total, *seen.values()], pa.int64())], ["word", "n"])

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long")
    found = {bytes(word): n for word, n in counts.groupBy("word").agg(F.sum("n")).collect()}
    total = found.get(b"", 0)
    return {word: math.log((total + 1) / (found.get(word, 0) + 1)) + 1 for word in known}


def find_licenses(words: list[bytes], postings: dict[bytes, list[tuple[int, int]]],
                  phrases: list[tuple[str, bool, list[bytes]]]) -> list[tuple[int, int]]:
    """(phrase, start word) of every place where a phrase stands, in text order.

    `postings` lists (phrase, position) under the rare words that look a phrase up. A start is
    verified only if all these words of the phrase propose it.
    """
    votes: dict[tuple[int, int], int] = defaultdict(int)
    for at in [at for at, word in enumerate(words) if word in postings]:
        for phrase, offset in postings[words[at]]:
            votes[phrase, at - offset] += 1
    out = []
    lookups = Counter(phrase for places in postings.values() for phrase, _ in places)
    for (phrase, start), agreed in sorted(votes.items(), key=lambda x: (x[0][1], x[0][0])):
        wanted = phrases[phrase][2]
        if agreed == lookups[phrase] and start >= 0 and words[start : start + len(wanted)] == wanted:
            out.append((phrase, start))
    return out


def scan_licenses(docs: DataFrame, rarity: dict[bytes, float], lookup_words: int = 2) -> DataFrame:
    """Return (doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) per row.

    `lookup_words` is how many of a phrase's rarest words are looked up. `n_base` counts all
    places of base phrases, `first_word` and `last_word` are their outermost starts, and the
    labels are distinct, sorted and joined by commas. `score` is the share of the rarity of all
    licence words in the text that the reported phrases explain; 0 without a phrase. A null text
    has no words; repeated rows give repeated results; other columns are ignored.
    """
    phrases = _phrases()
    postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
    for number, (_, _, words) in enumerate(phrases):
        rarest = sorted(range(len(words)), key=lambda i: (-rarity[words[i]], i))[:lookup_words]
        for offset in rarest:
            postings[words[offset]].append((number, offset))
    postings = dict(postings)
    schema = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = plain_words(text.as_py())
                found = find_licenses(words, postings, phrases) if not postings.keys().isdisjoint(words) else []
                base = [start for phrase, start in found if phrases[phrase][1]]
                score = 0.0
                if found:
                    inside = {i for phrase, start in found for i in range(start, start + len(phrases[phrase][2]))}
                    weight = {i: rarity[word] for i, word in enumerate(words) if word in postings or i in inside}
                    score = sum(weight[i] for i in inside) / sum(weight.values())
                rows.append((len(words), len(base), min(base, default=None), max(base, default=None),
                             ",".join(sorted({phrases[p][0] for p, _ in found if phrases[p][1]})),
                             ",".join(sorted({phrases[p][0] for p, _ in found})), min(1.0, score)))
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, kinds)],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(scan, schema)
