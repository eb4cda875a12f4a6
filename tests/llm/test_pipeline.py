"""The corpus pipeline from its first stage to its last, on made-up documents with odd rows."""

import random

import corpus_pipeline
from gridcast.llm import jaccard, language

WORDS = {"en": "the house stands near a quiet river where children often play after school and dogs run".split(),
         "de": "das Haus steht an einem ruhigen Fluss wo Kinder oft nach der Schule spielen und Hunde laufen".split()}


def _documents(rng):
    rows = []
    for i in range(120):
        lang = "en" if i % 2 else "de"
        text = "\n".join(" ".join(rng.choice(WORDS[lang]) + rng.choice(["", "s", "er", "ly"]) for _ in range(12)) for _ in range(6))
        rows.append((i, text, lang if i % 5 else None, "a", len(text), 0.5, "x"))
    copies = [(1000 + i, rows[i][1], *rows[i][2:]) for i in range(10)]
    near = [(2000 + i, rows[20 + i][1] + " again", *rows[20 + i][2:]) for i in range(5)]
    odd = [(3000, None, "en", "a", 0, None, None), (3001, "", None, None, None, 0.1, None), (3002, "123 456 !!", "en", "a", 9, 0.1, "y")]
    return rows, copies + near + odd + rows[:3]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, _id string"


def test_pipeline_keeps_one_of_each_document(spark, scratch):
    clean, others = _documents(random.Random(5))
    spark.createDataFrame(clean + others, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    item = " ".join(f"question{i}" for i in range(14))
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r.doc_id for r in found) == [r[0] for r in clean]
    assert all(r.exact and r.n_pieces == len(r.ids) > 0 for r in found)
    assert sum(r.lang == ("en" if r.doc_id % 2 else "de") for r in found) >= 115


def test_language_stage_keeps_columns_and_unlabelled_corpora(spark):
    clean, others = _documents(random.Random(6))
    docs = spark.createDataFrame(clean + others, SCHEMA)
    found = corpus_pipeline.identify_language(spark, docs, "")
    assert found.columns == docs.columns
    scores = {(r.doc_id, r.score) for r in found.select("doc_id", "score").collect()}
    assert scores <= {(r[0], r[5]) for r in clean + others} and len(scores) >= 120
    unlabelled = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.identify_language(spark, unlabelled, "").count() == 2


def test_near_copies_take_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g", 1, 2), (2, "a b c d e f g", 3, 4)], "doc_id long, text string, _id int, _mark_first int")
    assert [tuple(r) for r in jaccard.drop_similar(docs).collect()] == [(1, "a b c d e f g", 1, 2)]


def test_training_reads_whole_texts(spark):
    # the language shows only after a long opening of digits
    rows = [(i, "7 " * 3000 + " ".join(WORDS["en" if i % 2 else "de"]) * 200, "en" if i % 2 else "de") for i in range(40)]
    drawn = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    excerpts = drawn.select(language._excerpt(drawn.text.cast("binary")).alias("x")).collect()
    assert all(len(r.x) <= language.SAMPLE_BYTES and any(c in r.x for c in b"aeiou") for r in excerpts)
