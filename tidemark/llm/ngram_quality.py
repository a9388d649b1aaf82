"""Quality classifier: documents that read unlike trusted text are rejected.

An interpolated modified Kneser-Ney model over character n-grams of the full
alphabet is counted on trusted documents. Its counts are sharded tables that
grow with the corpus, and the n-grams of all documents are joined to them.

Most of a text is made of n-grams that are frequent in the corpus. Those that
make up at least one in ``FREQUENT`` of all occurrences, so at most
``FREQUENT`` n-grams, are sent to every task, which sums their bits per
document. Each occurrence of another n-gram is a row that is joined to the
sharded table of bits. Texts are never shuffled.

A document's perplexity is compared with a threshold for its language: a high
quantile over trusted documents held out of the counts, plus a margin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.scratch import Scratch

#: Characters are UTF-16 units, so an n-gram of this order is one 64-bit number.
ORDER = 4
UNIT_BITS = 16
FREQUENT = 1 << 22
#: Texts are taken apart in groups of about so many characters; a longer text is a group of its own.
GROUP_CHARS = 1 << 20
#: A short text holds little evidence: it is scored as if so many characters at
#: its language's usual level stood beside it.
PRIOR_CHARS = 200
#: One in so many trusted documents is held out of the counts to set thresholds.
HELD_OUT = 4


def text_groups(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Bounds of runs of ``texts`` that are taken apart together."""
    start, held = 0, 0
    for k, text in enumerate(texts):
        if held and held + len(text or "") > GROUP_CHARS:
            yield start, k
            start, held = k, 0
        held += len(text or "")
    if start < len(texts):
        yield start, len(texts)


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at every character, and the number of its text; texts are preceded by line breaks."""
    pad = "\n" * (ORDER - 1)
    parts = [(pad + (t or "")).encode("utf-16-le", "surrogatepass") for t in texts]
    lengths = np.array([len(p) // 2 for p in parts], np.int64)
    units = np.frombuffer(b"".join(parts), np.uint16).astype(np.uint64)
    grams, inside = units.copy(), np.ones(len(units), bool)
    for k in range(1, ORDER):
        grams[k:] |= units[:-k] << np.uint64(UNIT_BITS * k)
        inside[np.cumsum(lengths) - lengths + k - 1] = False
    return grams[inside].view(np.int64), np.repeat(np.arange(len(texts)), lengths - len(pad))


def count_ngrams(texts: DataFrame) -> DataFrame:
    """``gram`` and its count ``n`` over the column ``text``, counted per group of texts before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("text").to_pylist()
            for start, stop in text_groups(own):
                grams, counts = np.unique(ngrams(own[start:stop])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts, pa.int64())], ["gram", "n"])

    return texts.select(F.col("text").cast("string")).mapInArrow(count, "gram long, n long").groupBy("gram").agg(
        F.sum("n").alias("n"))


def _ending(gram: Column, n: int) -> Column:
    """The last ``n`` characters of an n-gram."""
    return gram if n == ORDER else gram.bitwiseAND(F.lit((1 << UNIT_BITS * n) - 1))


def _context(gram: Column) -> Column:
    """An n-gram without its last character."""
    return F.shiftrightunsigned(gram, UNIT_BITS)


def _discounts(counts: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts for counts of 1, 2, and 3 or more."""
    row = counts.agg(*[F.coalesce(F.sum((F.col("n") == k).cast("long")), F.lit(0)) for k in (1, 2, 3, 4)]).first()
    base = row[0] / max(1, row[0] + 2 * row[1])
    # Small tables lack some counts; the bounds leave every n-gram, seen or not, a probability.
    return [min(k - 0.1, max(0.1, k - (k + 1) * base * row[k] / max(1, row[k - 1]))) for k in (1, 2, 3)]


def price_ngrams(asked: DataFrame, trusted: DataFrame, scratch: Scratch) -> DataFrame:
    """Add to each ``gram`` of ``asked`` the ``bits`` its last character costs after the ones before it.

    ``trusted`` has the counts of trusted text. Lower orders count in how many
    different contexts an ending occurs. A character that trusted text lacks
    has the chance of one more character in the alphabet.
    """
    orders = {ORDER: scratch.keep(trusted, f"counts{ORDER}")}
    for n in range(ORDER - 1, 0, -1):
        endings = orders[n + 1].groupBy(_ending(F.col("gram"), n).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
        orders[n] = scratch.keep(endings, f"counts{n}")
    priced = asked.withColumn("chance", F.lit(1 / (orders[1].count() + 1)))
    for n in range(1, ORDER + 1):
        one, two, more = _discounts(orders[n])
        discount = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        counts = orders[n].select(F.col("gram").alias("ending"), "n", discount.alias("discount"), _context(F.col("gram")).alias("context"))
        contexts = scratch.keep(counts.groupBy("context").agg(
            F.sum("n").alias("total"), F.sum("discount").alias("held")), f"contexts{n}")
        seen = counts.join(contexts, "context").select("ending", ((F.col("n") - F.col("discount")) / F.col("total")).alias("own"))
        backoff = F.coalesce(F.col("held") / F.col("total"), F.lit(1.0))
        ending = _ending(F.col("gram"), n)
        priced = priced.withColumn("ending", ending).withColumn("context", _context(ending)).join(seen, "ending", "left").join(
            contexts, "context", "left").select(*asked.columns, (F.coalesce("own", F.lit(0.0)) + backoff * F.col("chance")).alias("chance"))
    return scratch.keep(priced.select(*asked.columns, (-F.log2("chance")).alias("bits")), "bits")


def score_texts(docs: DataFrame, priced: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc_id``, ``lang``, ``n_chars``, ``text_key`` and the ``bits`` of the whole text for every row of ``docs``.

    ``priced`` has ``gram``, its count ``n`` in ``docs`` and its ``bits``.
    """
    total = priced.agg(F.sum("n")).first()[0] or 0
    frequent = priced.where(F.col("n") >= total / FREQUENT).select("gram", "bits").toPandas().sort_values("gram")
    shared = docs.sparkSession.sparkContext.broadcast((frequent["gram"].to_numpy(np.int64), frequent["bits"].to_numpy(np.float64)))
    names = ["row", "doc_id", "lang", "n_chars", "text_key", "gram", "bits"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, bits = shared.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, stop in text_groups(texts):
                grams, owner = ngrams(texts[start:stop])
                place = np.minimum(np.searchsorted(known, grams), max(len(known) - 1, 0))
                found = known[place] == grams if len(known) else np.zeros(len(grams), bool)
                sums = np.bincount(owner[found], bits[place[found]], minlength=stop - start).astype(np.float64)
                own = [batch.column(c).slice(start, stop - start).cast(t) for c, t in zip(names[:5], types)]
                yield pa.RecordBatch.from_arrays([*own, pa.nulls(stop - start, pa.int64()), pa.array(sums)], names)
                rare = own[0].take(pa.array(owner[~found]))
                nothing = [pa.nulls(len(rare), t) for t in types]
                yield pa.RecordBatch.from_arrays([rare, *nothing[1:5], pa.array(grams[~found]), nothing[6]], names)

    # Row numbers hold for the written table alone, which is read from here on.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("lang").cast("string"),
                       *_text_key(F.col("text")), F.col("text").cast("string"))
    found = scratch.keep(rows.mapInArrow(
        look_up, "row long, doc_id long, lang string, n_chars long, text_key long, gram long, bits double"), "lookups")
    rare = found.where("gram is not null").select("row", "gram").join(priced.select("gram", "bits"), "gram")
    rare = rare.groupBy("row").agg(F.sum("bits").alias("rare_bits"))
    bits = F.round(F.col("bits") + F.coalesce("rare_bits", F.lit(0.0)), 3)
    return found.where("gram is null").join(rare, "row", "left").select("doc_id", "lang", "n_chars", "text_key", bits.alias("bits"))


def _text_key(text: Column) -> list[Column]:
    """``n_chars`` and ``text_key``, which together tell texts apart."""
    return [F.coalesce(F.length(text.cast("string")), F.lit(0)).cast("long").alias("n_chars"), F.xxhash64(text.cast("string")).alias("text_key")]


def _score(chars: Column, bits: Column, usual: Column) -> Column:
    return (bits + PRIOR_CHARS * usual) / (chars + PRIOR_CHARS)


class QualityClassifier:
    """A model and thresholds per language, fitted on the trusted rows of ``docs``.

    ``trusted_ids`` has a column ``doc_id``. Languages without trusted
    documents (NULL included) use the thresholds over all of them; without any
    trusted document everything is accepted.
    """

    def __init__(self, docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.99, margin: float = 0.5):
        spark = docs.sparkSession
        self.scratch = Scratch(spark, "ngram_quality")
        ids = self.scratch.keep(trusted_ids.select("doc_id").where("doc_id is not null").distinct(), "trusted")
        held_out = F.pmod(F.xxhash64(F.lit("held out"), "doc_id"), F.lit(HELD_OUT)) == 0
        # Labels grow with the corpus, so they are never broadcast, and the plan is the same at every size.
        trusted = docs.select("doc_id", "text").join(ids.where(~held_out).hint("merge"), "doc_id", "left_semi")
        asked = self.scratch.keep(count_ngrams(docs), "asked")
        priced = price_ngrams(asked, count_ngrams(trusted), self.scratch)
        self.scores = self.scratch.keep(score_texts(docs, priced, self.scratch), "scores")
        own = self.scores.join(ids.where(held_out), "doc_id", "left_semi").where("n_chars > 0")
        usual = own.rollup("lang").agg(
            (F.sum("bits") / F.sum("n_chars")).alias("usual"), F.grouping("lang").alias("overall"))
        usual = self.scratch.keep(usual.where("overall = 1 or lang is not null"), "usual")
        by_lang = own.join(usual.where("overall = 0").drop("overall"), "lang")
        overall = own.join(usual.where("overall = 1").select("usual"), F.lit(True))
        high = F.percentile_approx(_score(F.col("n_chars"), F.col("bits"), F.col("usual")), quantile, 10000)
        limit = high + margin * F.greatest(high - F.max("usual"), F.lit(0.0))
        limits = by_lang.groupBy("lang", "usual").agg(limit.alias("limit")).unionByName(
            overall.groupBy(F.lit(None).cast("string").alias("lang"), "usual").agg(limit.alias("limit")))
        #: One row per language; the row without a language serves all others.
        self.limits = self.scratch.keep(limits, "limits")

    def _judged(self, scored: DataFrame) -> DataFrame:
        """Add ``perplexity``, ``threshold`` and ``kept`` to rows with ``lang``, ``n_chars`` and ``bits``."""
        own = self.limits.where("lang is not null").select(
            F.col("lang").alias("_lang"), F.col("usual").alias("_usual"), F.col("limit").alias("_limit"))
        rest = self.limits.where("lang is null").agg(F.max("usual").alias("_usual0"), F.max("limit").alias("_limit0"))
        joined = scored.join(own, F.col("lang") == F.col("_lang"), "left").join(rest, F.lit(True), "left")
        usual, limit = F.coalesce("_usual", "_usual0"), F.coalesce("_limit", "_limit0")
        score = _score(F.col("n_chars"), F.col("bits"), usual)
        return joined.select(
            *scored.columns, F.pow(F.lit(2.0), score).alias("perplexity"), F.pow(F.lit(2.0), limit).alias("threshold"),
            F.coalesce(score <= limit, F.lit(True)).alias("kept"))

    def verdicts(self) -> DataFrame:
        """One row per document. NULL and empty texts hold no evidence and are accepted."""
        return self._judged(self.scores).drop("bits", "text_key")

    def accepted(self, docs: DataFrame) -> DataFrame:
        """The accepted rows of ``docs``, the table the classifier was made for, with their own columns."""
        rejected = self.scratch.keep(
            self._judged(self.scores).where("not kept").select("n_chars", "text_key", F.col("lang").alias("_lang")).distinct(), "rejected")
        rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), F.col("lang").cast("string"), *_text_key(F.col("text")))
        same = [rows[c] == rejected[c] for c in ("n_chars", "text_key")]
        return rows.join(rejected, [*same, rows["lang"].eqNullSafe(rejected["_lang"])], "left_anti").select("row.*")


def trusted_labels(labels: DataFrame) -> DataFrame:
    """Ids labelled as good and not toxic."""
    return labels.where((F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0)).select("doc_id")


def judged_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity, threshold and verdict for every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return QualityClassifier(docs, trusted_labels(labels)).verdicts()
