"""Remove lines that repeat an earlier line, exactly or but for one word.

Near copies are found by deletion neighbourhoods: a line emits its words' hash and the hashes of
what is left when any one word is taken out. Two lines within one word of each other share such a
variant, so equal keys replace a comparison of all pairs. In scripts that put no spaces between
words, every character counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.words import Run, byte_runs, character_counts, mix, small_batches, spaced_words
from gridcast.session import cut_lineage

# One word of five is the most that a near copy may differ by; shorter lines must be equal.
MIN_WORDS = 5
# Lines of fewer characters, white space aside, recur for good reasons (brackets, list marks) and are left alone.
MIN_CHARS = 5
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _split(run: Run) -> Run:
    """The same bytes with bounds around every line."""
    return Run(run.row, run.data, np.union1d(run.bounds, np.flatnonzero(run.data == 10) + 1))


def _lines(run: Run) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of a run, the first word of each line (one more at the end), and each line's row."""
    split = _split(run)
    words = spaced_words(split, split_unspaced=True)
    return words.hashes, words.first, np.searchsorted(run.bounds, split.bounds[:-1], "right") - 1


def _sums(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums and powers that give the hash of any run of words, whatever its place."""
    powers = np.cumprod(np.full(len(hashes) + 1, _STEP))
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:-1], out=total[1:])
    return total, powers


def _numbers(run: Run, rows: np.ndarray) -> np.ndarray:
    """The number of each line within its text."""
    return np.arange(len(rows)) - np.searchsorted(rows, rows)


_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))


def line_keys(docs: DataFrame, min_words: int = MIN_WORDS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return (doc_id, line, id, halves) for every line of `min_words` words or `min_chars` characters.

    `id` is a hash of the words. Lines within one word of each other share one of the four
    `halves`: the first or the last half, cut as for their own length and for one word less. Lines
    of fewer than `min_words` words have no halves.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in byte_runs(batch.column(1)):
                hashes, first, rows = _lines(run)
                size = np.diff(first)
                kept = np.flatnonzero((size >= min_words) | (character_counts(_split(run)) >= min_chars))
                total, powers = _sums(hashes)
                backs = np.cumprod(np.full(len(hashes) + 1, _INVERSE))
                start, stop = first[kept], first[kept + 1]

                def part(a: np.ndarray, b: np.ndarray, salt: np.ndarray) -> np.ndarray:
                    return mix((total[b] - total[a]) * backs[a] + mix(salt.astype(np.uint64)))

                own, less = size[kept], size[kept] - 1
                halves = np.stack([
                    part(start, start + own // 2, 2 * own), part(stop - (own - own // 2), stop, 2 * own + 1),
                    part(start, start + less // 2, 2 * less), part(stop - (less - less // 2), stop, 2 * less + 1)], axis=1)
                long = own >= min_words
                ends = np.concatenate([[0], np.cumsum(4 * long)])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(run.row + rows[kept])), pa.array(_numbers(run, rows)[kept], pa.int32()),
                    pa.array(part(start, stop, own).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(halves[long].ravel().view(np.int64)))],
                    ["doc_id", "line", "id", "halves"])

    small_batches(docs.sparkSession)
    return (docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary"))
            .mapInArrow(keys, "doc_id long, line int, id long, halves array<long>"))


def line_variants(texts: DataFrame) -> DataFrame:
    """Return (doc_id, line, key, place) for every variant of the lines numbered in `lines`.

    `texts` has (doc_id, row, lines), where `row` holds the text. `key` hashes the words that are left and `place` is the
    position of the word taken out, -1 for the whole line.
    """
    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            owner = np.repeat(np.arange(batch.num_rows), batch.column(2).value_lengths().to_numpy(zero_copy_only=False))
            wanted += owner << 32
            for run in byte_runs(batch.column(1).field("text").cast(pa.binary()), 1 << 18):
                hashes, first, rows = _lines(run)
                number = _numbers(run, rows)
                kept = np.flatnonzero(np.isin(((run.row + rows) << 32) + number, wanted))
                total, powers = _sums(hashes)
                backs = np.cumprod(np.full(len(hashes) + 1, _INVERSE))
                size = np.diff(first)[kept]
                line = np.repeat(kept, size + 1)
                place = np.arange(len(line)) - np.repeat(np.cumsum(size + 1) - size - 1, size + 1) - 1
                start, stop = first[line], first[line + 1]
                at, whole = start + np.maximum(place, 0), place < 0
                left = (total[at] - total[start]) * backs[start]
                right = (total[stop] - total[np.where(whole, at, at + 1)]) * backs[np.where(whole, start, start + 1)]
                key = mix(left + right + (stop - start - ~whole).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(run.row + rows[line])), pa.array(number[line], pa.int32()),
                     pa.array(key.view(np.int64)), pa.array(place, pa.int32())], ["doc_id", "line", "key", "place"])

    return texts.select("doc_id", "row", "lines").mapInArrow(
        variants, "doc_id long, line int, key long, place int")


def _packed(docs: DataFrame) -> DataFrame:
    """Documents with an id as (doc_id, row). Both joins below use this form whole, so that Spark
    shuffles the texts once for them."""
    return docs.where("doc_id is not null").select("doc_id", F.struct(*docs.columns).alias("row"))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return (doc_id, line) for every line with an earlier line within one word.

    Lines of fewer than `min_words` words repeat only their equals, and those that also have fewer
    than `min_chars` characters besides white space repeat nothing. Earlier means a smaller doc_id, then a smaller line number. Words are compared lower-cased and
    without their white space. Lines that share a variant are verified to be one edit apart: they
    lack the word at the same place, or one of them is the variant itself. Every key is reduced to
    its earliest lines before the join, so a line that fills the corpus costs no pairs.
    """
    order = F.struct("doc_id", "line")
    lines = cut_lineage(line_keys(docs, min_words, min_chars))
    firsts = lines.groupBy("id").agg(F.min(order).alias("first"), F.first("halves").alias("halves"))
    copies = (lines.select("doc_id", "line", "id").join(firsts.select("id", "first"), "id")
              .where(order > F.col("first")).select("doc_id", "line"))

    halves = firsts.select("first.*", F.explode(F.array_distinct("halves")).alias("half")).repartition("half")
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select(F.col("half").alias("common"))
    near = (halves.join(shared, F.col("half") == F.col("common"), "left_semi").groupBy("doc_id").agg(F.collect_set("line").alias("lines")))
    variants = line_variants(_packed(docs).join(near, "doc_id")).repartition("key")
    whole = F.col("place") < 0
    earliest = (variants.groupBy("key", "place").agg(F.min(order).alias("same"), F.count("*").alias("n"))
                .groupBy("key").agg(
                    F.sum("n").alias("n"),
                    F.min(F.when(whole, F.col("same"))).alias("whole"),
                    F.min(F.when(~whole, F.col("same"))).alias("cut"),
                    F.map_from_entries(F.collect_list(F.struct("place", "same"))).alias("places"))
                .where("n > 1").select(F.col("key").alias("common"), "whole", "cut", "places"))
    edits = (variants.join(earliest, F.col("key") == F.col("common"))
             .where((F.col("places")[F.col("place")] < order)
                    | (F.when(whole, F.col("cut")).otherwise(F.col("whole")) < order))
             .select("doc_id", "line"))
    return copies.unionByName(edits).distinct()


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return `docs` with only the first of all lines that are equal or one word apart.

    A document goes if nothing but white space is left of a text that had lines removed: it was
    a copy. Texts without removed lines, null and empty texts and rows with a null doc_id stay as
    they are. Rows with the same doc_id must be copies of each other. `n_chars`, where present, is
    counted anew for changed texts; other columns stay.
    """
    gone = repeated_lines(docs, min_words, min_chars).groupBy("doc_id").agg(F.collect_list("line").alias("gone"))

    @F.pandas_udf("string")
    def keep(texts, gone):
        return texts.combine(gone, lambda text, lines: text and "\n".join(
            np.delete(np.array(text.split("\n"), object), np.asarray(lines, int))))

    changed = F.col("gone").isNotNull()
    text = F.when(changed, keep(F.when(changed, F.col("row.text")), "gone")).otherwise(F.col("row.text"))
    joined = _packed(docs).join(gone, "doc_id", "left").select("row", "gone", text.alias("left"))
    columns = {c: F.col("row")[c] for c in docs.columns} | {"text": F.col("left")}
    if "n_chars" in columns:
        kind = docs.schema["n_chars"].dataType
        columns["n_chars"] = F.when(changed, F.length("left").cast(kind)).otherwise(columns["n_chars"])
    kept = joined.where(~changed | (F.trim("left") != "")).select(*(v.alias(k) for k, v in columns.items()))
    return kept.unionByName(docs.where("doc_id is null"))
