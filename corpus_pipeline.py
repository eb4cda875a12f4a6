"""Prepare a document corpus for training a language model, stage by stage.

Each stage reads the documents that the one before it kept. All but the last return documents with
the columns they came with; the last returns their piece ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import decontaminate, jaccard, language, lines, pieces
from gridcast.session import materialize, run_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised, and set `lang` to it.

    Documents without letters go. The network learns from the documents that name a language; if
    none does, no language can be told and all documents stay as they are. Other columns are kept,
    even those named like the network's own results.
    """
    names, weights = language.fit_languages(docs)
    if not names:
        return docs
    clashing = {name: f"{name} (document)" for name in ("lang_pred", "score") if name in docs.columns}
    found = language.predict_languages(docs.withColumnsRenamed(clashing), names, weights)
    found = found.where(F.col("lang_pred") != language.UNKNOWN).withColumn("lang", F.col("lang_pred")).drop("lang_pred", "score")
    return found.withColumnsRenamed({new: old for old, new in clashing.items()}).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one but for a word, and documents left without text."""
    return lines.remove_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of all documents that share 80 % of their five-word shingles."""
    return jaccard.drop_similar(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut test items out of the texts, and drop documents that mostly consist of them."""
    return decontaminate.remove_benchmarks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text as piece ids and check that they decode to the same text."""
    encoded = pieces.encode(docs.select("doc_id", "lang", "source", "text"), pieces.model_path())
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_pieces"), "exact")


STAGES: list[tuple[str, Stage]] = [
    ("language", identify_language),
    ("lines", remove_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmarks", remove_benchmarks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
