"""Near-duplicate documents by MinHash, banding and connected components.

1. Every text becomes a set of word shingles, and texts with equal sets become
   one class, so exact copies cost one row each.
2. Many universal hash minima form a signature, cut into bands. Classes with an
   equal band meet in a bucket.
3. A bucket does not emit all its pairs: its members are compared with a few
   centres. Pairs pass a check of signatures, then of the full sets.
4. Links are joined to components. Where a bucket still holds several, every
   member outside its main component is compared with all members. Both sides
   are dealt to blocks, a task compares two blocks and emits only links, so no
   bucket, however large, is capped or held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.scratch import Scratch, if_small

#: About so many members of a bucket make a block; a task compares two blocks.
BLOCK_MEMBERS = 1024


@dataclass(frozen=True)
class MinHash:
    """Texts whose shingle sets overlap by ``percent`` or more are linked.

    With 24 bands of 5 minima, a pair at 80 percent is missed with a
    probability below 0.0001, and less for each further path between the two.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 24
    rows: int = 5
    centres: int = 4
    #: Pairs are dropped when their signatures agree in so many points of a hundred less than asked for.
    slack: int = 20
    seed: int = 11

    def shingles(self, text: str | None) -> np.ndarray:
        """Distinct shingles as sorted 64-bit hashes; letters A-Z in lower case, ASCII white space between words.

        A text with fewer words is one shingle, a text without words has none.
        """
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.array([], np.uint64)
        size = min(self.shingle_words, len(words))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        out = np.full(len(words) - size + 1, size, np.uint64)
        for k in range(size):
            out = (out ^ hashes[k : k + len(out)]) * np.uint64(0x9FB21C651E98DF25)
            out ^= out >> np.uint64(32)
        return np.unique(out)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """The smallest value of each universal hash function over the set."""
        numbers = np.random.default_rng(self.seed).integers(0, 1 << 63, (2, self.bands * self.rows), np.uint64)
        factors, shifts = (numbers[0] * np.uint64(2) + np.uint64(1))[:, None], numbers[1][:, None]
        out = np.full(self.bands * self.rows, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), 4096):
            out = np.minimum(out, (factors * shingles[start : start + 4096] + shifts).min(axis=1))
        return out >> np.uint64(24)


def set_rows(docs: DataFrame, method: MinHash) -> DataFrame:
    """``doc_id``, ``row_id``, size and digest of each text's shingle set, its signature and its bands."""
    schema = "doc_id long, row_id long, n_shingles long, set_id long, signature binary, bands array<long>"

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, signatures, bands = [], [], [], []
            for text in batch.column("text").to_pylist():
                shingles = method.shingles(text)
                sizes.append(len(shingles))
                if not len(shingles):
                    ids.append(None), signatures.append(None), bands.append(None)
                    continue
                minima = method.minima(shingles)
                ids.append(xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63))
                signatures.append(minima.astype(np.uint8).tobytes())
                bands.append([xxhash.xxh3_64_intdigest(band.tobytes(), k) - (1 << 63)
                              for k, band in enumerate(minima.reshape(method.bands, method.rows))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "row_id", "n_shingles", "set_id", "signature", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), row_id().alias("row_id")).mapInArrow(build, schema)


def row_id() -> Column:
    """Tells rows apart by id and text, as either may repeat."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def full_sets(docs: DataFrame, wanted: DataFrame, method: MinHash) -> DataFrame:
    """``set_id`` and ``shingles`` (array of long) for the classes in ``wanted`` (``set_id``, ``first_doc``)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                sets = [method.shingles(t) for t in batch.column("text").slice(start, 1000).to_pylist()]
                ids = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets]
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                values = pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), values], ["set_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = texts.join(if_small(wanted), F.col("doc_id").eqNullSafe(F.col("first_doc")), "left_semi").select("text")
    sets = texts.mapInArrow(build, "set_id long, shingles array<long>")
    return sets.join(wanted.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"])


def pairs_of_blocks(members: DataFrame) -> DataFrame:
    """Members of buckets, once for each pair of blocks (``asking_block``, ``block``) that needs them.

    ``members`` has ``bucket``, its ``size``, the number ``asking`` of its members
    outside the component ``main``, ``node`` and ``component``. Rows that ask
    (``asks``) are compared with the others of their pair of blocks.
    """
    blocks, asking_blocks = (F.ceil(F.col(c) / BLOCK_MEMBERS) for c in ("size", "asking"))

    def own(count: Column) -> Column:
        return F.pmod(F.xxhash64("node"), count)

    def each(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))

    asked = members.select("bucket", each(asking_blocks).alias("asking_block"), own(blocks).alias("block"),
                           "node", "component", F.lit(False).alias("asks"))
    asking = members.where("component <> main").select("bucket", own(asking_blocks).alias("asking_block"), each(blocks).alias("block"),
                                                       "node", "component", F.lit(True).alias("asks"))
    return asked.union(asking)


class NearDuplicates:
    """Components of near-duplicate rows of ``docs`` (columns ``doc_id`` and ``text``)."""

    def __init__(self, docs: DataFrame, method: MinHash = MinHash()):
        self.docs, self.method = docs, method
        self.scratch = Scratch(docs.sparkSession, "near_duplicates")
        self.sets = self.scratch.keep(set_rows(docs, method), "sets")
        self.classes = self.scratch.keep(
            self.sets.where("set_id is not null").groupBy("set_id").agg(
                F.min("doc_id").alias("first_doc"), F.max("signature").alias("signature"), F.max("bands").alias("bands")), "classes")
        #: ``node`` (a class) and ``component`` for all linked classes.
        self.components = self._link()

    def _shared_buckets(self) -> DataFrame:
        """Members of buckets with at least two classes, with a fixed random ``draw`` in [0, 1).

        A class has one draw for all its buckets: copies that meet in many bands
        then have the same centres in each, and their pairs are compared once.
        """
        members = self.classes.select(F.explode("bands").alias("bucket"), F.col("set_id").alias("node"))
        sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("least")).where("size > 1")
        draw = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) / float(1 << 30)
        return self.scratch.keep(members.join(sizes, "bucket").withColumn("draw", draw), "buckets")

    def _pairs_with_centres(self, buckets: DataFrame) -> DataFrame:
        """Pairs of each member with about ``centres`` others, and all pairs of buckets no larger than that."""
        central = (F.col("draw") < F.lit(float(self.method.centres)) / F.col("size")) | (F.col("node") == F.col("least"))
        middle = buckets.where(central).select("bucket", F.col("node").alias("centre"))
        pairs = buckets.join(middle, "bucket").where("node <> centre")
        return pairs.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()

    def _pairs_left(self, buckets: DataFrame, components: DataFrame) -> DataFrame:
        """Pairs alike across components, from buckets that hold several."""
        percent = self.method.percent
        labelled = buckets.where(F.col("size") > self.method.centres).join(components, "node", "left")
        labelled = labelled.select("bucket", "size", "node", F.coalesce("component", "node").alias("component"))
        shares = labelled.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
        main = shares.groupBy("bucket").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("parts"),
                                            (F.sum("n") - F.max("n")).alias("asking"))
        several = self.scratch.keep(labelled.join(main.where("parts > 1").drop("parts"), "bucket"), "several")
        nodes = several.select(F.col("node").alias("set_id")).distinct()
        wanted = self.scratch.keep(self.classes.select("set_id", "first_doc").join(nodes, "set_id", "left_semi"), "wanted_several")
        short = full_sets(self.docs, wanted, self.method).select(
            F.col("set_id").alias("node"), F.transform("shingles", lambda s: F.shiftright(s, 32).cast("int")).alias("shingles"))
        short = self.scratch.keep(short, "short_sets")

        def alike(table: pa.Table) -> pa.Table:
            sets = table.column("shingles").combine_chunks()
            sizes = np.diff(sets.offsets.to_numpy())
            numbers = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
            ends = np.cumsum(sizes)
            node, component, asks = (table.column(c).to_numpy() for c in ("node", "component", "asks"))
            found = []
            for k in np.flatnonzero(asks):
                mark = np.zeros(numbers.max() + 1, np.int32)
                mark[numbers[ends[k] - sizes[k] : ends[k]]] = 1
                both = np.add.reduceat(mark[numbers], ends - sizes)
                # Shortened hashes may collide: a point of slack, as the full sets decide.
                passed = 100 * both >= (percent - 1) * (sizes + sizes[k] - both)
                found.extend((int(node[k]), int(n)) for n in node[passed & (component != component[k]) & ~asks])
            a, b = zip(*found) if found else ((), ())
            return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        pairs = pairs_of_blocks(several).join(short, "node").groupBy("bucket", "asking_block", "block").applyInArrow(alike, "a long, b long")
        return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    def _confirmed(self, pairs: DataFrame, step: int) -> DataFrame:
        """The pairs that are alike by their signatures and then by their full sets."""
        method, hashes = self.method, self.method.bands * self.method.rows
        signatures = self.classes.select("set_id", "signature")
        a, b = (signatures.select(F.col("set_id").alias(c), F.col("signature").alias(f"of_{c}")) for c in "ab")

        def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, hashes)
                               for c in ("of_a", "of_b"))
                passed = 100 * (left == right).sum(axis=1) >= (method.percent - method.slack) * hashes
                yield batch.select(["a", "b"]).filter(pa.array(passed))

        likely = self.scratch.keep(pairs.join(a, "a").join(b, "b").mapInArrow(alike, "a long, b long"), f"likely{step}")
        nodes = likely.select("a").union(likely.select("b")).distinct().withColumnRenamed("a", "set_id")
        wanted = self.scratch.keep(self.classes.select("set_id", "first_doc").join(nodes, "set_id", "left_semi"), f"wanted{step}")
        sets = self.scratch.keep(full_sets(self.docs, wanted, method), f"full{step}")
        a, b = (sets.select(F.col("set_id").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
        both = F.size(F.array_intersect("of_a", "of_b"))
        united = F.size("of_a") + F.size("of_b") - both
        return likely.join(a, "a").join(b, "b").where(100 * both >= method.percent * united).select("a", "b")

    def _link(self) -> DataFrame:
        buckets = self._shared_buckets()
        links = self.scratch.keep(self._confirmed(self._pairs_with_centres(buckets), 0), "links0")
        components = connected_components(links, self.scratch, "components0")
        more = self.scratch.keep(self._confirmed(self._pairs_left(buckets, components), 1), "links1")
        # A component stands for its links, as a star around its smallest node.
        stars = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
        return connected_components(stars.union(more), self.scratch, "components1")

    def _labels(self) -> DataFrame:
        """``component_id`` of every class."""
        classes = self.classes.select("set_id", "first_doc").join(
            self.components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        least = classes.groupBy("component").agg(F.min("first_doc").alias("component_id"))
        return classes.join(least, "component").select("set_id", "component", "component_id")

    def rows(self) -> DataFrame:
        """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

        ``component_id`` is the smallest id in reach. Texts without words are
        linked with nothing. Rows that repeat an id and its text are both kept.
        """
        sets = self.sets.select("doc_id", "n_shingles", "set_id")
        linked = sets.where("set_id is not null").join(self._labels(), "set_id").select("doc_id", "n_shingles", "component_id")
        alone = sets.where("set_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
        return linked.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))

    def kept_documents(self) -> DataFrame:
        """One row of ``docs`` for each component, that with the smallest id, and all texts without words.

        Rows are told apart by id and text: a repeated row stays once, and
        unlike texts under one id stay both.
        """
        members = self.sets.where("set_id is not null").select("doc_id", "row_id", "set_id").join(self._labels(), "set_id")
        members = self.scratch.keep(members.groupBy("component", "row_id").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")).alias("place"), F.count(F.lit(1)).alias("rows")), "members")
        first = members.groupBy("component").agg(F.min("place")["row_id"].alias("first"))
        judged = members.join(first, "component").select("row_id", "rows", (F.col("row_id") == F.col("first")).alias("stays"))
        judged = self.scratch.keep(judged.where("not stays or rows > 1"), "judged")
        docs = self.docs.select(F.struct(*[F.col(c) for c in self.docs.columns]).alias("row"), row_id().alias("row_id"))
        single = docs.join(if_small(judged.select("row_id")), "row_id", "left_anti")
        repeated = docs.join(if_small(judged.where("stays").select("row_id")), "row_id", "left_semi").groupBy("row_id").agg(F.any_value("row").alias("row"))
        return single.select("row.*").union(repeated.select("row.*"))


def near_duplicate_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of the ``documents`` table by two-word shingles."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return NearDuplicates(docs, MinHash(shingle_words=2)).rows()
