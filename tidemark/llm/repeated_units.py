"""Removal of repeated passages by hashing lines.

Every line with visible characters is a unit, however short. The longer
sentences of a line are units too, so a passage is also found when it was pasted
into running text. Units are normalised and digested, digests are grouped over
the whole corpus, the earliest occurrence stays, and later ones are removed with
their offsets in the original text retained.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.scratch import Scratch

UNIT = re.compile(r"[^\n.!?]*[^\s.!?][^\n.!?]*(?:[.!?]+(?![^\s\"')\]])[\"')\]]*|[.!?]+|\n|$)")
NOT_WORD = re.compile(r"[\W_]+")
UNITS_SCHEMA = "doc_id long, start int, stop int, digest_a long, digest_b long"


def _words(text: str) -> tuple[str, int]:
    """The words of ``text`` in lower case, and their number."""
    words = NOT_WORD.sub(" ", text.lower()).strip()
    return words, words.count(" ") + bool(words)


def text_units(text: str, min_words: int) -> Iterator[tuple[int, int, int, int]]:
    """Start, end and 128-bit digest of every line, and of sentences with at least ``min_words`` words inside a line.

    Case and spacing do not count, nor does punctuation from ``min_words`` words
    on; in shorter lines it may be all that tells two apart (``x + 1``, ``x - 1``).
    """

    def unit(start: int, stop: int, content: str) -> tuple[int, int, int, int]:
        digest = xxhash.xxh3_128_digest(content.encode("utf-8", "surrogatepass"))
        return start, stop, int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:], "big", signed=True)

    start = 0
    for line in text.split("\n"):
        stop = min(start + len(line) + 1, len(text))
        whole, n_words = _words(line)
        if n_words >= min_words:
            yield unit(start, stop, whole)
            for match in UNIT.finditer(text, start, stop):
                words, n_words = _words(match[0])
                # A sentence with all words of its line is that line.
                if n_words >= min_words and words != whole:
                    yield unit(*match.span(), words)
        elif line and not line.isspace():
            yield unit(start, stop, "\n" + " ".join(line.lower().split()))
        start = stop


def repeated_units(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """Later occurrences of every repeated unit, one row each.

    ``doc_id``, ``start`` and ``stop`` (code points of the original text) say
    what to remove; ``first_doc_id`` and ``first_start`` say which occurrence
    stays: the one with the smallest document id, then offset. A repeated line and
    the repeated sentences in it have a row each, so spans may lie in one another.
    NULL and empty texts have no units. Rows that repeat id and text count as one
    occurrence.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in UNITS_SCHEMA.split(", ")]
        for batch in batches:
            rows = [(doc, *unit) for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                    for unit in text_units(text or "", min_words)]
            if rows:
                types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    units = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, UNITS_SCHEMA)
    units = Scratch(docs.sparkSession, "repeated_units").keep(units, "units")
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), F.col("doc_id").alias("first_doc_id"), F.col("start").alias("first_start"))
    firsts = units.groupBy("digest_a", "digest_b").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = ~(F.col("doc_id").eqNullSafe(F.col("first_doc_id")) & (F.col("start") == F.col("first_start")))
    return units.join(firsts, ["digest_a", "digest_b"]).select(
        "doc_id", "start", "stop", "first.first_doc_id", "first.first_start").where(later)


def without_repeats(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """``docs`` with repeated units cut out, and ``removed``: their spans in the original text, without those inside others."""
    spans = repeated_units(docs, min_words).where("doc_id is not null").groupBy("doc_id", "start").agg(F.max("stop").alias("stop"))
    before = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("reached", F.coalesce(F.max("stop").over(before), F.lit(0))).where("stop > reached").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("removed"))
    joined = docs.join(spans, "doc_id", "left").withColumn("removed", F.coalesce("removed", F.array().cast(spans.schema["removed"].dataType)))
    starts = F.concat(F.array(F.lit(0)), F.transform("removed", lambda s: s["stop"]))
    stops = F.concat(F.transform("removed", lambda s: s["start"]), F.array(F.length("text")))
    pieces = F.transform(F.arrays_zip(starts.alias("a"), stops.alias("b")), lambda p: F.substring(F.col("text"), p["a"] + 1, p["b"] - p["a"]))
    return joined.withColumn("text", F.array_join(pieces, "")).select(*docs.columns, "removed")


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every later occurrence of a repeated passage in the ``documents`` table."""
    return repeated_units(spark.read.parquet(f"{tables_dir}/documents.parquet"))
