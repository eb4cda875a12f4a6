"""Token alignment, whitening and the quality classifier against plain computations on small made-up rows."""

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridcast.llm import alignment, jobs, quality, whitening


def _plain_alignment(texts):
    """Counts and groups of each text, token by token with the tokenizers' own libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    merges = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    merges.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    back = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(sorted(set(range(256)) - set(plain)))}

    def tokens(text):
        a = [(i, bytes(back[c] for c in merges.id_to_token(i))) for i in merges.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else
              pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]
        whole = (" " + text).encode()
        return (a, b) if b"".join(x for _, x in a) == b"".join(x for _, x in b) == whole else ([], [])

    found, links = [], []
    for text in texts:
        a, b = tokens(text) if text else ([], [])
        spans = []
        for side in (a, b):
            at, own = 0, []
            for i, token in side:
                own.append((i, at, at + len(token)))
                at += len(token)
            spans.append(own)
        common = sorted({x[2] for x in spans[0]} & {x[2] for x in spans[1]})
        groups, start = [], 0
        for end in common:
            groups.append("|".join(",".join(str(i) for i, x, y in own if start <= x and y <= end) for own in spans))
            start = end
        links.append([(i, j) for i, x, y in spans[0] for j, u, v in spans[1] if max(x, u) < min(y, v)])
        found.append([len(a), len(b), len(groups), len(links[-1]), ";".join(groups)])
    count = Counter(pair for own in links for pair in set(own))
    best = Counter()
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    for row, own in zip(found, links):
        text = row.pop()
        row += [sum(count[x] == best[x[0]] for x in own), sum(count[x] for x in own),
                hashlib.sha256(text.encode()).hexdigest() if text else ""]
    return found


def test_alignment_equals_a_token_by_token_one(spark, scratch):
    texts = ["The quick brown fox", "the  quick\tbrown\nfoxes!!", None, "", " ", "ünïcödé 漢字 🙂🙂", "<|endoftext|> and </s>",
             "a▁b", "x" * 300, "The quick brown fox", "don't we'll 12345", "\x00 odd ﻿", "word " * 400]
    rows = [(i % 11, text, i, "x") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, row int, groups string").repartition(3) \
        .write.parquet(f"{scratch}/documents.parquet")
    found = jobs.aligned_tokenizers(spark, scratch).collect()
    expected = _plain_alignment(texts)
    assert sorted(map(tuple, found)) == sorted((i % 11, *row) for i, row in enumerate(expected))


def test_rare_and_frequent_pairs_give_the_same_sums(spark, monkeypatch):
    texts = [f"common words stand here and {i} once" for i in range(40)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    aligned = alignment.aligned_tokens(frame, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    results = []
    for share in (0.0, 0.01, 1.0):
        monkeypatch.setattr(alignment, "HOT_SHARE", share)
        results.append(sorted(map(tuple, alignment.link_strength(aligned, alignment.pair_counts(aligned)).collect())))
    assert results[0] == results[1] == results[2] and len(results[0]) == 40


def test_texts_are_aligned_a_few_at_a_time():
    texts = [b"x" * size for size in (40, 70, 10, 300, 0, 20)] + [None]
    batch = pa.RecordBatch.from_arrays([pa.array(range(7)), pa.array(texts, pa.binary())], ["doc_id", "text"])
    parts = list(alignment.text_parts(batch, 100))
    assert [part.column(0).to_pylist() for part in parts] == [[0], [1, 2], [3], [4, 5, 6]]
    assert [text for part in parts for text in part.column(1).to_pylist()] == texts


def test_alignment_of_an_empty_table(spark):
    folder = os.environ["TOKENIZER_DIR"]
    empty = spark.createDataFrame([], "doc_id long, text string")
    aligned = alignment.aligned_tokens(empty, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    assert alignment.link_strength(aligned, alignment.pair_counts(aligned)).count() == 0


@pytest.mark.parametrize("spectrum", [[5, 3, 2, 1, 0.5, 0.1], [4, 4, 4, 1, 0, 0], [1, 1 - 1e-9, 1 - 2e-9, 0.5, 0.4, 0.3], [0] * 6, [2, 0, 0, 0, 0, 0]])
def test_axes_follow_a_known_spectrum(spectrum):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(6, 6)))
    matrix = (turn * spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    assert whitening.count_above(matrix, 0.45) == sum(x > 0.45 for x in spectrum)
    values, axes = whitening.leading_axes(matrix, 4)
    assert len(values) == min(4, sum(x > 0 for x in spectrum))
    assert np.allclose(values, spectrum[: len(values)], atol=1e-14)
    assert np.allclose(axes @ axes.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ axes.T, axes.T * values, atol=1e-13)


def test_whitening_equals_a_dense_decomposition(spark, scratch):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=9) * np.arange(1, 10) / 9 + 3).tolist(), 1) for i in range(300)]
    rows += [(1000 + i, rows[0][1], 2) for i in range(200)]
    odd = [(2000, None, 1), (2001, [float("nan")] + [0.0] * 8, 1), (2002, [None] + [0.0] * 8, 1), (2003, [float("inf")] * 9, 1)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n int").write.parquet(f"{scratch}/embeddings.parquet")
    found = jobs.whitened_vectors(spark, scratch).toPandas()
    assert len(found) == 4 * len(rows) and set(found.vec_id) == {r[0] for r in rows}
    grid = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    distinct = np.unique(grid, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    for component in range(1, 5):
        part = found[found.component == component].set_index("vec_id").loc[[r[0] for r in rows]]
        expected = (grid - sums / n) @ vectors[:, -component] / np.sqrt(values[-component])
        assert min(np.abs(part.whitened - expected).max(), np.abs(part.whitened + expected).max()) < 1e-9
        assert np.allclose(part.explained, values[-component] / values.sum(), rtol=1e-10)
        assert part.deviation.tolist() == ((n * grid - sums) ** 2).sum(axis=1).tolist()
    assert (found.n == n).all() and found.identity_error.max() < 1e-9


def test_whitening_takes_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>, whitened string"
    short = spark.createDataFrame([(1, [1.0], "x"), (2, [1.0, 2.0], "x"), (3, [], "x"), (None, [4.0, 2.5], None)], schema)
    model = whitening.fit_whitening(short)
    assert (model.n, len(model.variances)) == (4, 2) and whitening.whiten(short, model).count() == 4
    for rows in ([], [(1, [1.0, 2.0], "x")] * 3, [(1, None, "x")]):
        frame = spark.createDataFrame(rows, schema)
        model = whitening.fit_whitening(frame)
        assert not len(model.variances)
        assert all(r.whitened == [] for r in whitening.whiten(frame, model).collect())


def test_machine_sums_all_pairs():
    rng = np.random.default_rng(2)
    machine = quality.Machine(0.3, rng.normal(size=(20, 1 + quality.RANK)), [])
    texts = [np.array([1, 4, 7]), np.array([2]), np.array([0, 4, 9, 19])]
    values = [rng.normal(size=len(x)) for x in texts]
    inputs = quality.Inputs(np.repeat([0, 1, 2], [3, 1, 4]), np.concatenate(texts), np.concatenate(values))
    for found, number, value in zip(machine.chance(inputs, 3), texts, values):
        score = 0.3 + value @ machine.table[number, 0]
        score += sum(value[i] * value[j] * machine.table[number[i], 1:] @ machine.table[number[j], 1:]
                     for i in range(len(number)) for j in range(i))
        assert np.isclose(found, 1 / (1 + np.exp(-score)))


def test_machine_learns_an_interaction(spark):
    rng = np.random.default_rng(3)

    def rows(count):
        for i in range(count):
            left, right = rng.integers(0, 2, 2)
            text = ["red" if left else "blue", "round" if right else "square", *(f"w{x}" for x in rng.integers(0, 30, 6))]
            yield i, " ".join(text), int(left == right), "x", float("nan")

    schema = "doc_id long, text string, label int, score string, size double"
    machine = quality.fit_quality(spark.createDataFrame(list(rows(3000)), schema), 0.5, ["size"])
    scored = quality.score_quality(spark.createDataFrame(list(rows(500)), schema), machine)
    assert scored.where((F.col("score") >= 0.5).cast("int") == F.col("label")).count() > 470


def test_quality_takes_odd_texts(spark):
    schema = "doc_id long, text string, label int, _own int"
    frame = spark.createDataFrame([(1, None, 1, 1), (1, "", 0, 1), (None, "word " * 50_000, None, 1), (2, "\n", 1, None)] * 2, schema)
    for machine in (quality.fit_quality(frame, 0.9), quality.fit_quality(frame.limit(0), 0.9, ["_own"])):
        found = quality.score_quality(frame, machine).collect()
        assert len(found) == 8 and all(0 <= r.score <= 1 for r in found)
        assert len({r.score for r in found}) <= 4
    assert quality.score_quality(frame.limit(0), machine).count() == 0


def test_quality_of_held_out_documents(spark, sf01):
    scored = jobs.quality_scores(spark, sf01)
    assert scored.count() == spark.read.parquet(f"{sf01}/documents.parquet").count()
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    held = scored.where("held_out").join(labels, "doc_id").where("quality is not null")
    assert held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.93
