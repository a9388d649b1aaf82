"""Documents joined by the Jaccard similarity of their word n-grams, as a blocked sparse product.

Documents are the rows of a sparse matrix and n-grams its columns; its product
with its own transpose holds the overlap of every two documents. Most of that
product is never formed:

* Texts with equal n-grams are one row.
* If two rows are alike, they share one of each row's first columns, whose
  number follows from the row's size. Only these enter the product, with columns
  that very many texts have placed last, so that a common passage joins nothing.
* Each column first meets its smallest row. Rows found alike there belong
  together, and the product is then formed between rows that are still apart, in
  blocks of bounded width. Overlaps are summed per pair, and a pair goes as soon
  as its sum and the columns outside the product cannot reach the wanted size.
* In columns with many rows, a pair enters the product only if the rows' outlines
  allow it: bitmaps that show at least some of what one row has and the other lacks.

Pairs left are compared on all their n-grams, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.near_duplicates import MinHash, full_sets
from tidemark.llm.scratch import Scratch

#: A column's rows are dealt to blocks of about this many.
BLOCK_ROWS = 512
#: Columns with more rows than this compare outlines, of so many 64-bit numbers.
WIDE_COLUMN = 16
OUTLINE_NUMBERS = 16


@dataclass(frozen=True)
class JaccardJoin:
    """Texts are linked when they share ``percent`` of the n-grams that either has.

    The order of columns follows a sample of about ``sample_texts`` texts; it
    changes the work to do, never the result. An n-gram counts as common if at
    least ``common_texts`` texts of the sample have it, which bounds their number.
    """

    words: int = 5
    percent: int = 80
    sample_texts: int = 4000
    common_texts: int = 4
    sets: MinHash = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "sets", MinHash(shingle_words=self.words, percent=self.percent))

    def rest(self, size: Column) -> Column:
        """Columns of a row that stay outside the product."""
        return F.ceil(size * self.percent / 100) - 1

    def possible(self, overlap: Column, a: Column, b: Column) -> Column:
        """Whether rows of sizes ``a`` and ``b`` that share at most ``overlap`` columns can be alike."""
        return F.least(overlap, a, b) >= F.ceil((a + b) * self.percent / (100 + self.percent))


def common_ngrams(docs: DataFrame, join: JaccardJoin) -> np.ndarray:
    """Sorted n-grams that many texts of a sample have."""
    texts = docs.select(F.col("text").cast("string")).where("text is not null")
    every = max(1, texts.count() // join.sample_texts)
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(every)) == 0)

    def ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                found = [join.sets.shingles(t) for t in batch.column(0).slice(start, 1000).to_pylist()]
                values, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["ngram", "texts"])

    counted = sample.mapInArrow(ngrams, "ngram long, texts long").groupBy("ngram").agg(F.sum("texts").alias("texts"))
    rows = counted.where(F.col("texts") >= join.common_texts).select("ngram").collect()
    return np.sort(np.array([r[0] for r in rows], np.int64).view(np.uint64))


def outline(ngrams: np.ndarray) -> list[int]:
    """A bitmap of the n-grams by the low bits of their hashes."""
    bits = np.zeros(64 * OUTLINE_NUMBERS, np.uint8)
    bits[(ngrams % np.uint64(len(bits))).astype(np.int64)] = 1
    return np.packbits(bits).view(np.int64).tolist()


def unmarked(size: Column, bitmap: Column) -> Column:
    """Columns of a row beyond one for each bit of its outline."""
    return size - sum((F.bit_count(F.get(bitmap, F.lit(k))) for k in range(OUTLINE_NUMBERS)), F.lit(0))


def most_shared(a: Column, unmarked_a: Column, b: Column, unmarked_b: Column) -> Column:
    """The most columns that two rows can share by their outlines: each bit only one of them has is a column the other lacks."""
    common = sum((F.bit_count(F.get(a, F.lit(k)).bitwiseAND(F.get(b, F.lit(k)))) for k in range(OUTLINE_NUMBERS)), F.lit(0))
    return common + F.least(unmarked_a, unmarked_b)


def matrix_rows(docs: DataFrame, join: JaccardJoin, common: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id``, ``outline`` and the first ``columns`` of every text's row."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = shared.value
        for batch in batches:
            sizes, ids, outlines, columns = [], [], [], []
            for text in batch.column("text").to_pylist():
                ngrams = join.sets.shingles(text)
                sizes.append(len(ngrams))
                ids.append(xxhash.xxh3_64_intdigest(ngrams.tobytes()) - (1 << 63) if len(ngrams) else None)
                outlines.append(outline(ngrams))
                if len(last) and len(ngrams):
                    late = last[np.minimum(np.searchsorted(last, ngrams), len(last) - 1)] == ngrams
                    ngrams = np.concatenate([ngrams[~late], ngrams[late]])
                outside = -(-join.percent * len(ngrams) // 100) - 1
                columns.append(ngrams[: len(ngrams) - outside] if len(ngrams) else ngrams)
            offsets = np.concatenate([[0], np.cumsum([len(c) for c in columns])]).astype(np.int32)
            values = np.concatenate([np.array([], np.uint64), *columns]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(outlines, pa.list_(pa.int64())), pa.ListArray.from_arrays(offsets, values)],
                ["doc_id", "n_shingles", "set_id", "outline", "columns"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        build, "doc_id long, n_shingles long, set_id long, outline array<long>, columns array<long>")


def blocked_pairs(cells: DataFrame, join: JaccardJoin) -> DataFrame:
    """Overlaps of rows ``a`` and ``b`` in different components, summed over the ``cells`` of the product.

    ``cells`` has a ``column``, its ``rows`` and ``main`` component, and a row
    (``node``) with its ``component`` and, in wide columns, ``size``, ``outline``
    and ``unmarked``. Rows of the main component meet the others only. Each row of a
    column has one block, which all the others visit.
    """
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS)
    homes = cells.withColumn("block", F.pmod(F.xxhash64("node"), blocks))
    visitors = cells.where("component <> main").select(
        "column", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), F.col("node").alias("visitor"),
        F.col("component").alias("from"), F.col("size").alias("other_size"), F.col("unmarked").alias("other_unmarked"), F.col("outline").alias("other_outline")).alias("v")
    shared = most_shared(F.col("outline"), F.col("unmarked"), F.col("other_outline"), F.col("other_unmarked"))
    met = homes.alias("h").join(visitors, (F.col("h.column") == F.col("v.column")) & (F.col("h.block") == F.col("v.block"))
                                & (F.col("component") != F.col("from")) & ((F.col("component") == F.col("main")) | (F.col("node") < F.col("visitor")))
                                & (F.col("size").isNull() | join.possible(shared, F.col("size"), F.col("other_size"))))
    return met.groupBy(F.least("node", "visitor").alias("a"), F.greatest("node", "visitor").alias("b")).agg(F.count(F.lit(1)).alias("overlap"))


class NgramJoin:
    """Links between the rows of ``docs`` (columns ``doc_id`` and ``text``) and their components."""

    def __init__(self, docs: DataFrame, join: JaccardJoin = JaccardJoin()):
        self.docs, self.join = docs, join
        self.scratch = Scratch(docs.sparkSession, "ngram_join")
        #: One row per text, and one per distinct set of n-grams.
        self.texts = self.scratch.keep(matrix_rows(docs, join, common_ngrams(docs, join)), "texts")
        self.classes = self.scratch.keep(self.texts.where("set_id is not null").groupBy("set_id").agg(
            F.min("doc_id").alias("first_doc"), F.max("n_shingles").alias("size"),
            F.max("outline").alias("outline"), F.max("columns").alias("columns")), "classes")
        self.components = self._components()

    def _alike(self, pairs: DataFrame, name: str) -> DataFrame:
        """The pairs whose ``overlap`` in the product leaves a chance and whose full sets are alike."""
        rows = self.classes.select("set_id", "size", "outline", unmarked(F.col("size"), F.col("outline")).alias("unmarked"))
        a, b = (rows.select(*[F.col(c).alias(f"{c}_{side}") for c in rows.columns]) for side in "ab")
        size_a, size_b = F.col("size_a"), F.col("size_b")
        outside = F.greatest(self.join.rest(size_a), self.join.rest(size_b))
        shared = F.least(F.col("overlap") + outside, most_shared(F.col("outline_a"), F.col("unmarked_a"), F.col("outline_b"), F.col("unmarked_b")))
        likely = pairs.join(a, F.col("a") == F.col("set_id_a")).join(b, (F.col("b") == F.col("set_id_b")) & self.join.possible(shared, size_a, size_b))
        likely = self.scratch.keep(likely.select("a", "b"), f"likely_{name}")
        nodes = likely.select(F.col("a").alias("set_id")).union(likely.select("b")).distinct()
        wanted = self.scratch.keep(self.classes.select("set_id", "first_doc").join(nodes, "set_id", "left_semi"), f"wanted_{name}")
        sets = self.scratch.keep(full_sets(self.docs, wanted, self.join.sets), f"sets_{name}")
        a, b = (sets.select(F.col("set_id").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
        both = F.size(F.array_intersect("of_a", "of_b"))
        union = F.size("of_a") + F.size("of_b") - both
        return self.scratch.keep(likely.join(a, "a").join(b, "b").where(100 * both >= self.join.percent * union).select("a", "b"), f"links_{name}")

    def _components(self) -> DataFrame:
        """``node`` (a class) and ``component`` of all classes with links."""
        every = self.classes.select(F.explode("columns").alias("column"), F.col("set_id").alias("node"))
        shared = every.groupBy("column").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
        cells = self.scratch.keep(every.join(shared, "column"), "cells")
        first = cells.groupBy("column").agg(F.min("node").alias("a"))
        with_first = cells.join(first, "column").where("node <> a").groupBy("a", F.col("node").alias("b")).agg(F.count(F.lit(1)).alias("overlap"))
        found = connected_components(self._alike(with_first, "first"), self.scratch, "first")

        placed = cells.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        parts = placed.groupBy("column", "component").agg(F.count(F.lit(1)).alias("n"))
        apart = parts.groupBy("column").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("parts"))
        apart = self.scratch.keep(placed.join(apart.where("parts > 1").drop("parts"), "column"), "apart")
        outlines = self.classes.select("set_id", "size", "outline", unmarked(F.col("size"), F.col("outline")).alias("unmarked"))
        apart = apart.join(outlines, (F.col("node") == F.col("set_id")) & (F.col("rows") > WIDE_COLUMN), "left").drop("set_id")
        more = self._alike(blocked_pairs(apart, self.join), "more")
        # A component stands for its links, as a star around its smallest node.
        stars = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
        return connected_components(stars.union(more), self.scratch, "all")

    def rows(self) -> DataFrame:
        """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in reach, for every row.

        Texts without words are linked with nothing and keep their own id.
        Repeated rows appear as often as they occur. An empty table has no rows.
        """
        classes = self.classes.select("set_id", "first_doc").join(self.components.withColumnRenamed("node", "set_id"), "set_id", "left")
        classes = classes.withColumn("component", F.coalesce("component", "set_id"))
        least = classes.groupBy("component").agg(F.min("first_doc").alias("component_id"))
        labels = classes.join(least, "component").select("set_id", "component_id")
        named = self.texts.select("doc_id", "n_shingles", "set_id").join(labels, "set_id", "left")
        own = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
        return named.select("doc_id", "n_shingles", own.alias("component_id"))


def joined_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of the ``documents`` table by five-word n-grams."""
    return NgramJoin(spark.read.parquet(f"{tables_dir}/documents.parquet")).rows()
