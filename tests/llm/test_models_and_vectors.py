"""Chat rendering, sharding, vectors, pieces and trained models on small made-up rows."""

import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm import chat, language, pieces, sharding, toxicity, vectors
from gridcast.llm.samples import even_sample


def test_render_keeps_maximal_conversations(spark):
    rng = random.Random(2)
    # Made-up chat turns: three of them, so that many conversations share their beginnings.
    logs = {i: [(rng.choice(["user", None]), rng.choice(["hello", "what is new", None])) for _ in range(rng.randrange(1, 5))]
            for i in range(60)}
    rows = [(conv, turn, role, text, "x") for conv, turns in logs.items() for turn, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows + rows[:20], "conv_id long, turn long, role string, text string, copies string")
    clean = {conv: tuple((role or "", text or "") for role, text in turns) for conv, turns in logs.items()}
    count = Counter(clean.values())
    maximal = {turns for turns in count if not any(len(x) > len(turns) and x[: len(turns)] == turns for x in count)}
    expected = {min(c for c in clean if clean[c] == turns): (
        count[turns], "".join(f"<|{role}|>\n{text}<|end|>\n" for role, text in turns)) for turns in maximal}
    for part_turns in (256, 2):
        text, copies = defaultdict(str), {}
        for row in sorted(chat.render_conversations(frame, part_turns).collect(), key=lambda r: (r.conv_id, r.part)):
            text[row.conv_id] += row.text
            copies[row.conv_id] = row.copies
        assert {conv: (copies[conv], text[conv]) for conv in text} == expected


def test_render_takes_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(None, 0, "user", "a"), (None, 1, None, None), (3, None, "user", "b"), (4, 0, "user", "")]
    assert chat.render_conversations(spark.createDataFrame(rows, schema)).count() == 3
    assert chat.render_conversations(spark.createDataFrame([], schema)).count() == 0


def test_shards_match_the_mixture(spark):
    rows = [(i, None if i % 50 == 0 else "é" * (i % 7), "big" if i % 3 else f"s{i % 4}" if i % 5 else None, 1)
            for i in range(2000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, rank int")
    found = sharding.shard_documents(frame, shards=7).collect()
    assert sorted(r.doc_id for r in found) == list(range(2000))
    assert all(r["size"] == 8 + len((rows[r.doc_id][1] or "").encode()) for r in found)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7))
    assert {len(x) for x in slots.values()} <= {2000 // 7, 2000 // 7 + 1}
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    for source, total in Counter(x[2] for x in rows).items():
        parts = Counter(r.shard for r in found if r.source == source)
        assert all(abs(parts[shard] - total / 7) <= 2 for shard in range(7))
    again = {r.doc_id: (r.shard, r.slot) for r in sharding.shard_documents(frame.repartition(5), shards=7).collect()}
    assert again == {r.doc_id: (r.shard, r.slot) for r in found}
    assert sharding.shard_documents(frame.limit(0)).count() == 0


@pytest.mark.parametrize("tile_rows", [8192, 16])
def test_similar_vectors_equal_all_pairs(spark, tile_rows):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 8))
    rows = [(centres[rng.integers(20)] + rng.standard_normal(8) * rng.choice([0.1, 0.3, 1])).tolist() for _ in range(200)]
    rows += [rows[0], rows[0], [2 * x for x in rows[1]], [0.0] * 8, None, [], [float("nan")] + [1.0] * 7,
             [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0]]
    found = vectors.similar_vectors(spark.createDataFrame(
        [(i, x, "own") for i, x in enumerate(rows)], "vec_id long, embedding array<double>, n string"), tile_rows=tile_rows)
    units = {}
    for i, x in enumerate(rows):
        if x and None not in x and np.isfinite(x).all() and any(x):
            padded = np.pad(x, (0, 8 - len(x)))
            units[i] = padded / np.linalg.norm(padded)
    near = {i: {j for j in units if j != i and i in units and units[i] @ units[j] >= 0.9} for i in range(len(rows))}
    component = {}
    for i in range(len(rows)):
        todo = [i] if i not in component else []
        while todo:
            one = todo.pop()
            if one not in component:
                component[one] = i
                todo += near[one]
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()} == {
        i: (len(near[i]), component[i], component[i] == i) for i in range(len(rows))}


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return pieces.model_path()


@pytest.mark.parametrize("shared", [1_000_000, 20])
def test_pieces_round_trip(spark, model, shared):
    texts = [None, "", " ", "   spaces  inside   ", "Straße, über 12 345 Zeilen!\n\n\tEnde", "日本語のテキスト 🙂🙂", "▁ is a mark",
             "\x00" + "65 zero", "x" * 5000, "é" * 301, "word " * 3000, "the the the"]
    frame = spark.createDataFrame([(i, x, "own") for i, x in enumerate(texts)], "doc_id int, text string, decoded string")
    encoded = pieces.encode(frame, model, shared_segments=shared)
    found = {r.doc_id: r for r in pieces.decode(encoded, model).collect()}
    assert [found[i].decoded for i in range(len(texts))] == texts
    assert found[0].ids is None and found[1].ids == []
    assert pieces.encode(frame.limit(0), model).count() == 0


def test_lattice_finds_the_best_path(spark, model):
    table = pieces.piece_table(spark, model)
    scores = {r.piece: (r.score, r.id) for r in table.pieces.collect()}
    words = [" information", " unbelievable", "tokenization", " Überraschung", "zzzz", " a"]
    found = {r.hash: r.ids for r in pieces.encode_segments(spark.createDataFrame(
        [(i, word, 1) for i, word in enumerate(words)], "hash long, segment string, n long"), table).collect()}
    value = {number: score for score, number in scores.values()}
    for i, word in enumerate(words):
        best = [0.0] + [-1e9] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(end):
                if word[start:end] in scores:
                    best[end] = max(best[end], best[start] + scores[word[start:end]][0])
        assert b"".join(table.raw[x] for x in found[i]).decode() == word
        assert sum(value[x] for x in found[i]) == pytest.approx(best[-1])


def test_texts_take_the_best_path_across_marks_and_long_runs(spark, model):
    table = pieces.piece_table(spark, model)
    texts = ["he said.” Then", "f(x);\r\n    });\r\n", "donaudampfschifffahrtsgesellschaft" * 4, "中国人民大学的学生在北京学习" * 5, "a  b   c", "=" * 70]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.ids for r in pieces.encode(frame, model).collect()}
    lowest = min(score for _, score in table.scored.values())
    value = {number: score for number, score in table.scored.values()}
    for i, text in enumerate(texts):
        best = [0.0] + [-1e9] * len(text)
        for end in range(1, len(text) + 1):
            best[end] = best[end - 1] + 10 * lowest * len(text[end - 1].encode())
            for start in range(max(0, end - 16), end):
                if text[start:end] in table.scored:
                    best[end] = max(best[end], best[start] + table.scored[text[start:end]][1])
        assert b"".join(table.raw[x] for x in found[i]).decode() == text
        assert sum(value.get(x, 10 * lowest) for x in found[i]) == pytest.approx(best[-1])


def test_packing_encoded_segments_takes_little_memory(spark):
    ids = F.array((F.col("id") % 60_000).cast("int"), F.lit(7), F.lit(8)).alias("ids")
    encoded = spark.range(300_000).select(F.xxhash64("id").alias("hash"), ids)
    tracemalloc.start()
    try:
        hashes, sizes, ids = pieces._packed(encoded, np.uint16)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 2.2 * (hashes.nbytes + sizes.nbytes + ids.nbytes)  # the parts and what they are joined to
    assert len(sizes) == 300_000 and (sizes == 3).all() and (np.diff(hashes.astype(object)) > 0).all()
    for row in encoded.limit(50).collect():
        at = 3 * np.searchsorted(hashes, np.uint64(row["hash"] % (1 << 64)))
        assert ids[at : at + 3].tolist() == row["ids"]


def test_single_segments_take_the_path_of_the_table(spark, model):
    table = pieces.piece_table(spark, model)
    words = [" information", ".”", "zzzz", "    a", "🙂", "Überraschung", "日本語"]
    found = pieces.encode_segments(spark.createDataFrame(
        [(i, word, 1) for i, word in enumerate(words)], "hash long, segment string, n long"), table).collect()
    finder = pieces.PathFinder(table.scored, table.byte_ids)
    assert {r.hash: r.ids for r in found} == {i: finder.ids(word.encode()) for i, word in enumerate(words)}


def test_language_gradients_match_differences():
    rng = np.random.default_rng(0)
    weights = {k: v.astype(float) for k, v in language._start_weights(3, 4, rng).items()}
    codes, labels = rng.integers(0, 256, (6, 5)), rng.integers(0, 3, 5)
    _, grads = language.gradients(weights, codes, labels)
    for name, values in weights.items():
        place = (codes[2, 1] if name.endswith("_in") else 0, 0)
        values[place] += 1e-3
        above = language.gradients(weights, codes, labels)[0]
        values[place] -= 2e-3
        below = language.gradients(weights, codes, labels)[0]
        values[place] += 1e-3
        assert grads[name][place] == pytest.approx((above - below) / 2e-3, rel=0.02, abs=1e-6)


def language_rows(count):
    """Made-up sentences of two invented languages."""
    rng = random.Random(5)
    words = {"aa": ["kala", "moko", "tula", "pako"], "bb": ["strin", "gredt", "schlen", "brint"]}
    return [(i, " ".join(rng.choice(words[lang]) for _ in range(rng.randrange(5, 60))), lang)
            for i, lang in enumerate(rng.choice(["aa", "bb"]) for _ in range(count))]


def test_language_network_learns_and_handles_odd_texts(spark):
    rows = language_rows(300)
    names, weights = language.fit_languages(spark.createDataFrame(rows[:200], "doc_id long, text string, lang string"))
    odd = [(1000, None, None), (1001, "", "aa"), (1002, "12 !?", None), (1003, "kala " * 20_000, None)]
    docs = spark.createDataFrame(rows[200:] + odd, "doc_id long, text string, score string")
    found = {r.doc_id: r for r in language.predict_languages(docs, names, weights).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[200:]) >= 98
    assert [found[i].lang_pred for i in range(1000, 1004)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())
    none = language.fit_languages(docs.limit(0).withColumnRenamed("score", "lang"))
    assert {r.lang_pred for r in language.predict_languages(docs, *none).collect()} == {"und"}


def test_toxicity_learns_unlisted_words(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        words = [rng.choice(["the", "house", "river", "walks", "green", "old", "stone"]) for _ in range(30)]
        label = int(rng.random() < 0.3)
        if label:
            words[rng.randrange(30)] = rng.choice(["idiot", "moron", "grumfelig", "grumfelot"])
        rows.append((i, " ".join(words), label))
    weights = toxicity.fit_toxicity(spark.createDataFrame(rows[:400], "doc_id long, text string, label int"), 0.3)
    docs = spark.createDataFrame([x[:2] for x in rows[400:]] + [(900, None), (901, "")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, weights).collect()}
    assert sum((found[i] >= 0.5) == bool(label) for i, _, label in rows[400:]) >= 196
    assert found[900] == found[901] < 0.5
    # A listed insult that the sample lacks counts by what listed ones have in common.
    unseen = spark.createDataFrame([(0, "the old vermin walks"), (1, "the old stone walks")], "doc_id long, text string")
    insult, clean = (r.score for r in toxicity.score_toxicity(unseen, weights).orderBy("doc_id").collect())
    assert insult > 2 * clean
    nothing = toxicity.fit_toxicity(spark.createDataFrame([], "doc_id long, text string, label int"), 0.1)
    assert toxicity.score_toxicity(docs, nothing).count() == 202


def test_even_sample_is_bounded_per_label(spark):
    rows = spark.range(10_000).selectExpr("id doc_id", "if(id % 10 = 0, 'rare', if(id % 7 = 0, null, 'common')) label")
    counts = {r.label: r["count"] for r in even_sample(rows, "label", 1500).groupBy("label").count().collect()}
    assert counts["rare"] == 1000 and 1300 < counts["common"] < 1700 and None not in counts
