"""Jobs that apply the operators of this package to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import (alignment, chat, decontaminate, jaccard, language, licenses, lines, pieces, quality, sharding,
                          toxicity, vectors, whitening)
from gridcast.llm.samples import even_sample


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Training text of every conversation that is no prefix or copy of another."""
    return chat.render_conversations(_table(spark, folder, "conversations"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document: counts, places, labels and a score."""
    docs = _table(spark, folder, "documents")
    return licenses.scan_licenses(docs, licenses.word_rarity(docs))


def _held_out() -> Column:
    """Whether a document is kept from all learning: a fifth of them, by a hash of doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = _table(spark, folder, "documents")
    names, weights = language.fit_languages(docs.where(~_held_out()))
    found = language.predict_languages(docs.select("doc_id", "text"), names, weights)
    return found.select(F.col("doc_id").cast("long"), _held_out().alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labelled ones that are not held out."""
    docs = _table(spark, folder, "documents")
    labels = (_table(spark, folder, "labels").where("toxic in (0, 1)").where(~_held_out())
              .select("doc_id", F.col("toxic").alias("label")))
    share = labels.agg(F.avg("label")).first()[0] or 0.0
    drawn = docs.join(F.broadcast(even_sample(labels, "label", toxicity.SAMPLE_TEXTS // 2)), "doc_id")
    weights = toxicity.fit_toxicity(drawn, min(max(share, 0.001), 0.999))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), weights)
    return scored.select(F.col("doc_id").cast("long"), _held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to the same text."""
    encoded = pieces.encode(_table(spark, folder, "documents").select("doc_id", "text"), pieces.model_path())
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "exact", "ids")


def mixed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 24 shards that each match the mixture of sources.

    Shards differ by one row at most, which `law` names. There is no plan for a grown number of
    shards, so `grown_shard` is null.
    """
    return sharding.shard_documents(_table(spark, folder, "documents")).select(
        F.col("doc_id").cast("long"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one but for a word at most."""
    return lines.remove_repeated_lines(_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in test items, in runs of ten words."""
    docs = _table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    found = decontaminate.benchmark_spans(docs, _table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["stop"] - x["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return jaccard.similar_documents(_table(spark, folder, "documents"), percent=90, width=3)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, and the links of each."""
    return vectors.similar_vectors(_table(spark, folder, "embeddings"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings on the four leading axes of their covariance, one row for each axis.

    Vectors lie on a grid of 1/256. `deviation` is the squared distance from the mean times n², exact;
    it is null where it exceeds a long.
    """
    rows = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(rows, components=4, steps=256)
    exact = "decimal(38,0)"
    apart = F.zip_with(whitening.on_grid("embedding", 256), F.array(*map(F.lit, model.sums.tolist())).cast("array<long>"),
                       lambda x, total: (F.coalesce(x, F.lit(0)) * F.lit(model.n).cast("decimal(19,0)") - total).cast(exact))
    deviation = F.aggregate(apart, F.lit(0).cast(exact), lambda total, x: (total + x * x).cast(exact))
    return (whitening.whiten(rows, model)
            .select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(F.array(*map(F.lit, model.explained.tolist())).cast("array<double>"), "place").alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from labelled ones that are not held out."""
    docs = _table(spark, folder, "documents")
    labels = (_table(spark, folder, "labels").where("quality in (0, 1)").where(~_held_out())
              .select("doc_id", F.col("quality").alias("label")))
    share = labels.agg(F.avg("label")).first()[0] or 0.5
    drawn = docs.join(F.broadcast(even_sample(labels, "label", quality.SAMPLE_TEXTS // 2)), "doc_id")
    machine = quality.fit_quality(drawn, min(max(share, 0.001), 0.999), ["n_chars"])
    scored = quality.score_quality(docs.select("doc_id", "text", "n_chars"), machine)
    return scored.select(F.col("doc_id").cast("long"), _held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level merge table (a) and of a piece table (b) meet in every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    aligned = alignment.aligned_tokens(docs, pieces.model_path("byte_bpe_50k.json"), pieces.model_path())
    strength = alignment.link_strength(aligned, alignment.pair_counts(aligned))
    written = aligned.select(
        "row", F.col("doc_id").cast("long"), "n_a", "n_b", "n_groups", "n_links",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
    return written.join(strength, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
