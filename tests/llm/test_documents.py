"""Text operators against brute-force versions on small made-up documents."""

import random
import re

import pytest
from pyspark.sql import functions as F

from gridcast.llm import decontaminate, jaccard, licenses, lines

SCHEMA = "doc_id long, text string, lang string, n_words string, component int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def frame(spark, texts):
    """Documents with columns that clash with those the operators work with."""
    rows = [(i, text, None if i % 3 else "en", "own", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def made_up_texts(count, seed=1):
    """Random texts over few words, with copies, near copies, odd spacing, nulls and a long one."""
    rng = random.Random(seed)
    vocabulary = ["alpha", "Beta", "gämma", "delta", "x1", "Epsilon", "zeta", "eta", "theta", "iota", "kappa", "İo"]
    texts = [None, "", " \n\t ", "one", "two words", "!!! ???"]
    while len(texts) < count:
        words = [rng.choice(vocabulary) + str(rng.randrange(30)) for _ in range(rng.choice([4, 11, 12, 30, 60]))]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(3)):
            changed = list(words)
            changed[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "  ", " \n"]).join(changed))
        texts.append(texts[rng.randrange(len(texts))])
    return [*texts, " ".join(f"w{i}" for i in range(30_000))]


def components(ids, links):
    parent = {i: i for i in ids}
    for a, b in links:
        while parent[a] != a:
            a = parent[a]
        while parent[b] != b:
            b = parent[b]
        parent[max(a, b)] = min(a, b)

    def root(i):
        return i if parent[i] == i else root(parent[i])

    return {i: root(i) for i in ids}


@pytest.mark.parametrize("percent, width, block", [(90, 3, 2_000_000), (80, 5, 100), (80, 2, 2_000_000)])
def test_similar_documents_equal_all_pairs(spark, percent, width, block):
    texts = made_up_texts(150)
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set()))
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = components(range(len(texts)), links)
    found = jaccard.similar_documents(frame(spark, texts), percent, width, block_shingles=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(sets[i]), expected[i]) for i in range(len(texts))}


def test_benchmark_spans_equal_window_search(spark):
    texts = made_up_texts(60)
    source = [WORD.findall(text or "") for text in texts]
    items = [(str(i), " ".join(words[3:25])) for i, words in enumerate(source) if len(words) > 20]
    items += [("short", "ETA3, theta4"), ("null", None), ("none", "..."), (None, "one")]
    windows = {}
    for name, text in items:
        words = WORD.findall(lower(text))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words and name else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(name)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block in (200_000, 50):
        found = decontaminate.benchmark_spans(frame(spark, texts), benchmark, block_words=block).collect()
        for row in found:
            words = WORD.findall(lower(texts[row.doc_id]))
            hit, names = set(), set()
            for size in {len(x) for x in windows}:
                for i in range(len(words) - size + 1):
                    if tuple(words[i : i + size]) in windows:
                        hit |= set(range(i, i + size))
                        names |= windows[tuple(words[i : i + size])]
            assert row.n_words == len(words)
            assert {i for a, b in row.spans for i in range(a, b)} == hit
            assert row["items"] == sorted(names)


def test_remove_benchmarks_cuts_passages_and_keeps_the_rest(spark):
    leak = "Which river flows through the old town of the seven bridges and the mill?"
    clean = "A plain text, with its own words and marks: nothing to find here at all. "
    texts = [clean, clean * 2 + leak + " " + clean, leak, None, "", "the river"]
    benchmark = spark.createDataFrame([(1, leak), (2, "river")], "item_id int, text string")
    found = {r.doc_id: r for r in decontaminate.remove_benchmarks(frame(spark, texts), benchmark).collect()}
    assert sorted(found) == [0, 1, 3, 4, 5]
    assert [found[i].text for i in (0, 1, 3, 4, 5)] == [clean, clean * 3, None, "", "the river"]
    assert found[1].n_words == "own"
    empty = benchmark.limit(0)
    assert decontaminate.remove_benchmarks(frame(spark, texts), empty).count() == len(texts)


def test_remove_benchmarks_finds_items_shorter_than_the_window(spark):
    item = "How deep is the northern lake?"
    clean = "A plain text, with its own words and marks: nothing to find here at all. "
    benchmark = spark.createDataFrame([(1, item)], "item_id int, text string")
    texts = [item, clean + item + " " + clean, "How deep is the northern sea, and who measured it?"]
    found = {r.doc_id: r.text for r in decontaminate.remove_benchmarks(frame(spark, texts), benchmark).collect()}
    assert found == {1: clean * 2, 2: texts[2]}


def test_licenses_equal_phrase_search(spark):
    texts = made_up_texts(20) + [
        "Licensed under CC-BY 4.0. All Rights  Reserved. all rights\nreserved!", "GNU General Public License, version 3",
        "Released under the MIT License.", "all rights are reserved", "cc by cc by nc", "Licensed under CC BY-NC 4.0"]
    docs = frame(spark, texts)
    found = {r.doc_id: r for r in licenses.scan_licenses(docs, licenses.word_rarity(docs)).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(lower(text))
        starts = [(k, label) for phrase, label in licenses.BASE_PHRASES.items() for k in range(len(words))
                  if words[k : k + len(phrase.split())] == phrase.split()]
        places = [k for k, _ in starts]
        assert (found[i].n_words, found[i].n_base) == (len(words), len(starts))
        assert (found[i].first_word, found[i].last_word) == (min(places, default=None), max(places, default=None))
        assert found[i].base_labels == ",".join(sorted({label for _, label in starts}))
        assert 0 <= found[i].score <= 1
    assert found[len(texts) - 4].labels == "mit"
    assert found[len(texts) - 1].labels == "cc-by,cc-by-nc"


def test_licenses_are_found_in_any_wording(spark):
    notices = {"This tool is licensed under the terms of the MIT license.": "mit", "Apache License 2.0": "apache-2.0",
               "# SPDX-License-Identifier: MIT": "mit", "Licensed under the Apache License, Version 2.0": "apache-2.0",
               "Apache License, Version 1.1": "", "Mit freundlichen Worten": ""}
    docs = frame(spark, list(notices))
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(docs, licenses.word_rarity(docs)).collect()}
    assert [found[i] for i in range(len(notices))] == list(notices.values())


def edits(a, b):
    """Word-level edit distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_repeated_lines_equal_all_pairs(spark):
    rng = random.Random(4)
    pool = [[rng.choice("abcde") for _ in range(rng.choice([4, 5, 6, 7, 9]))] for _ in range(25)]
    texts = [None, "", "\n\n"]
    for _ in range(40):
        picked = []
        for _ in range(rng.randrange(1, 6)):
            words = list(rng.choice(pool))
            change = rng.randrange(4)
            if change == 1:
                words[rng.randrange(len(words))] = "z"
            elif change == 2:
                words.insert(rng.randrange(len(words) + 1), "a")
            picked.append(rng.choice([" ", "  "]).join(words).upper() if change == 3 else " ".join(words))
        texts.append("\n".join(picked))
    own = [(d, i, line.lower().split()) for d, text in enumerate(texts) for i, line in enumerate((text or "").split("\n"))]
    own = [x for x in own if len(x[2]) >= 5]
    expected = {x[:2] for k, x in enumerate(own) if any(edits(x[2], y[2]) <= 1 for y in own[:k])}
    found = {(r.doc_id, r.line) for r in lines.repeated_lines(frame(spark, texts)).collect()}
    assert found == expected
    left = {r.doc_id: r for r in lines.remove_repeated_lines(frame(spark, texts)).collect()}
    for d, text in enumerate(texts):
        kept = text if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if (d, i) not in expected)
        assert (left[d].text == kept and left[d].component == d) if d in left else not kept.strip()


def test_repeated_lines_in_scripts_without_spaces_and_short_lines(spark):
    texts = ["今天的天气很好我们去公园\nShare this page\n}\nวันนี้อากาศดีมาก", "今天的天气很好我们去公园\nfirst own line", "今天的天气真好我们去公园\n另一行没有重复的文字",
             "share  this page\n}\nShare that page", "วันนี้อากาศดีมาก\n版权所有 保留一切权利 2020", "版权所有 保留一切权利 2021\n天气"]
    found = {(r.doc_id, r.line) for r in lines.repeated_lines(frame(spark, texts)).collect()}
    assert found == {(1, 0), (2, 0), (3, 0), (4, 0), (5, 0)}


def test_empty_tables_and_repeated_rows(spark):
    empty = frame(spark, ["a"]).limit(0)
    assert jaccard.similar_documents(empty).count() == 0
    assert lines.remove_repeated_lines(empty).count() == 0
    assert licenses.scan_licenses(empty, licenses.word_rarity(empty)).count() == 0
    text = "the same seven words stand here twice"
    twice = frame(spark, [text]).union(frame(spark, [text]))
    assert [r.text for r in lines.remove_repeated_lines(twice).collect()] == [text, text]
    assert {r.component_id for r in jaccard.similar_documents(twice).collect()} == {0}


def test_drop_similar_keeps_one_row_of_a_repeated_delivery(spark):
    texts = ["one text of seven words stands here", "another text with other words is here", "one text of seven words stands here", None]
    docs = frame(spark, texts)
    without_id = docs.where("doc_id = 1").withColumn("doc_id", F.lit(None).cast("long"))
    twice = docs.union(docs).union(without_id).union(without_id)
    found = jaccard.drop_similar(twice).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in found if r.text) == [
        (-1, texts[1]), (-1, texts[1]), (0, texts[0]), (1, texts[1])]
    assert [r.doc_id for r in found if r.text is None] == [3]
