"""Document fingerprints that tell how versions differ.

A text's paragraphs are cut into short pieces, and the pieces' digests are put
into an invertible Bloom lookup table: a few cells that hold counts and sums.
Subtracting the tables of two versions cancels what they share; peeling the
rest recovers the digests that differ. Where peeling gets stuck, both tables
are built again larger.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tidemark.llm.scratch import Scratch

PIECE_WORDS = 8
#: Each digest goes to one cell in each of three equal parts.
PARTS = 3
SALTS = np.array([[0x9E3779B97F4A7C15], [0x3C6EF372FE94F82A], [0xDAA66D2C7DDF743F]], np.uint64)
FINGERPRINT_CELLS = 24
GROWTH = 2
#: Characters of the texts that are compared at once.
GROUP_CHARS = 1 << 21
#: Documents that one task orders by id.
BUCKET_DOCUMENTS = 4096
#: Ranges of ids with about equally many documents; each is cut into equal parts.
ID_RANGES = 64


def piece_digests(text: str) -> np.ndarray:
    """Digests of each paragraph's pieces; a piece that recurs has another digest each time."""
    paragraphs = map(bytes.split, text.encode("utf-8", "surrogatepass").split(b"\n"))
    pieces = [b" ".join(words[k : k + PIECE_WORDS]) for words in paragraphs for k in range(0, len(words), PIECE_WORDS)]
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(pieces))
    digests.sort()
    again = digests[1:] == digests[:-1]
    if again.any():
        place = np.arange(len(digests))
        first = np.maximum.accumulate(np.where(np.concatenate([[True], ~again]), place, 0))
        digests = np.where(place > first, scrambled(digests, (place - first).astype(np.uint64)), digests)
    return digests


def scrambled(values: np.ndarray, salts: np.ndarray | np.uint64 = np.uint64(0)) -> np.ndarray:
    """64 well-mixed bits for each value, in a row per salt."""
    x = values + salts
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class LookupTables:
    """Tables side by side, the k-th with ``cells[k]`` cells, so that many pairs of texts are compared at once.

    A cell has a count, the xor of digests and the xor of their checks.
    """

    def __init__(self, cells: np.ndarray):
        self.cells = cells
        self.starts = np.cumsum(cells) - cells
        self.counts = np.zeros(cells.sum(), np.int32)
        self.digests = np.zeros(cells.sum(), np.uint64)
        self.checks = np.zeros(cells.sum(), np.uint64)

    def add(self, owner: np.ndarray, digests: np.ndarray, signs: np.ndarray | int = 1) -> np.ndarray:
        """Put each digest into the table ``owner``; returns the cells touched."""
        part = (self.cells // PARTS)[owner]
        at = (scrambled(digests, SALTS) % part.astype(np.uint64)).astype(np.int64)
        at = (at + np.arange(PARTS)[:, None] * part + self.starts[owner]).ravel()
        np.add.at(self.counts, at, np.tile(np.broadcast_to(np.int32(signs), len(digests)), PARTS))
        np.bitwise_xor.at(self.digests, at, np.tile(digests, PARTS))
        np.bitwise_xor.at(self.checks, at, np.tile(scrambled(digests), PARTS))
        return at

    def minus(self, others: LookupTables) -> LookupTables:
        out = LookupTables(self.cells)
        out.counts, out.digests, out.checks = (
            self.counts - others.counts, self.digests ^ others.digests, self.checks ^ others.checks)
        return out

    def pick(self, tables: np.ndarray) -> LookupTables:
        """The given tables in the given order, which may repeat; all tables have equal sizes."""
        out = LookupTables(self.cells[tables])
        for name in ("counts", "digests", "checks"):
            setattr(out, name, getattr(self, name).reshape(len(self.cells), -1)[tables].ravel())
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Table, digest and sign of all that is recovered, and which tables got stuck.

        The sign tells whether a digest is held once more (1) or once less (-1)
        than in the table subtracted.
        """
        found = [(np.array([], np.int64), np.array([], np.uint64), np.array([], np.int32))]
        near = np.arange(len(self.counts))
        for _ in range(int(self.cells.max(initial=0)) + 1):
            near = near[np.abs(self.counts[near]) == 1]
            near = near[self.checks[near] == scrambled(self.digests[near])]
            if not len(near):
                break
            owner, digests, signs = np.searchsorted(self.starts, near, side="right") - 1, self.digests[near], self.counts[near]
            # A digest may be alone in several of its cells.
            order = np.lexsort((digests, owner))
            owner, digests, signs = owner[order], digests[order], signs[order]
            new = np.concatenate([[True], (np.diff(owner) != 0) | (digests[1:] != digests[:-1])])
            found.append((owner[new], digests[new], signs[new]))
            near = self.add(owner[new], digests[new], -signs[new])
        stuck = np.zeros(len(self.cells), bool)
        stuck[np.searchsorted(self.starts, np.flatnonzero((self.counts != 0) | (self.digests != 0)), side="right") - 1] = True
        return *map(np.concatenate, zip(*found)), stuck

    def texts(self) -> list[str]:
        """Each table as text."""
        types = ("<i4", "<u8", "<u4")
        return [base64.b64encode(b"".join(column[a : a + n].astype(t).tobytes() for column, t in zip(
            (self.counts, self.digests, self.checks), types))).decode() for a, n in zip(self.starts, self.cells)]


def flat(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The number of its set beside every digest of ``sets``."""
    return np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate([np.array([], np.uint64), *sets])


def differences(
    a: list[np.ndarray], b: list[np.ndarray], tables: LookupTables
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair number, digest and sign of all that only ``a[k]`` (1) or only ``b[k]`` (-1) holds.

    ``tables`` are those of ``a`` minus those of ``b``. Pairs that get stuck are
    tried again with larger tables.
    """
    pairs, cells, out = np.arange(len(a)), tables.cells, []
    while True:
        owner, digests, signs, stuck = tables.peel()
        done = ~stuck[owner]
        out.append((pairs[owner[done]], digests[done], signs[done]))
        if not stuck.any():
            return tuple(map(np.concatenate, zip(*out)))
        pairs = pairs[stuck]
        left, right = [a[k] for k in pairs], [b[k] for k in pairs]
        # At once enough cells for texts that share nothing, with room to peel them in a few rounds.
        sizes = np.array([len(x) + len(y) for x, y in zip(left, right)])
        cells = np.maximum(cells[stuck] * GROWTH, sizes * PARTS)
        tables = LookupTables(cells)
        tables.add(*flat(left))
        tables.add(*flat(right), -1)


class Fingerprints:
    """Pieces and small lookup tables of ``texts``."""

    def __init__(self, texts: list[str]):
        known: dict[str, int] = {}
        #: Where each text stands among the distinct ones.
        self.place = np.array([known.setdefault(t, len(known)) for t in texts], np.int64)
        self.pieces = [piece_digests(t) for t in known]
        self.tables = LookupTables(np.full(len(known), FINGERPRINT_CELLS))
        self.tables.add(*flat(self.pieces))

    def likeness(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Shared pieces over all pieces of the texts number ``a[k]`` and ``b[k]``; 1 for two texts without words."""
        a, b = self.place[a], self.place[b]
        left, right = [self.pieces[k] for k in a], [self.pieces[k] for k in b]
        both = np.array([len(x) + len(y) for x, y in zip(left, right)])
        pairs = differences(left, right, self.tables.pick(a).minus(self.tables.pick(b)))[0]
        differing = np.bincount(pairs, minlength=len(a))
        return np.where(both > 0, (both - differing) / np.maximum(both + differing, 1), 1.0)


@F.pandas_udf(BinaryType())
def packed(texts: pd.Series) -> pd.Series:
    """Each text as a zstd frame, which takes less room in a shuffle."""
    frames = zstandard.ZstdCompressor()
    return pd.Series([frames.compress(t.encode("utf-8", "surrogatepass")) for t in texts], dtype=object)


def _id_bucket(doc_id: Column, bounds: list[int], rows: int) -> Column:
    """Buckets from 0 on that ascend with ``doc_id``: each range between ``bounds`` is cut into equal parts."""
    parts = 1 + rows // (ID_RANGES * BUCKET_DOCUMENTS)
    bucket = F.when(doc_id.isNull(), F.lit(None).cast("long"))
    ranges = [(a, b) for a, b in zip(bounds, bounds[1:]) if a < b]
    for k, (low, high) in reversed(list(enumerate(ranges))):
        part = F.floor((doc_id.cast("double") - float(low)) / max(float(high) - float(low), 1.0) * parts)
        bucket = bucket.when(doc_id >= low, k * parts + F.greatest(F.lit(0), F.least(part, F.lit(parts - 1))))
    return bucket.otherwise(F.lit(0))


def _unknown_bucket(tie: Column, rows: int) -> Column:
    """Buckets below 0 that ascend with ``tie``, for rows without an id."""
    parts = 1 + rows // BUCKET_DOCUMENTS
    part = F.floor((tie.cast("double") / 2.0**64 + 0.5) * parts)
    return F.least(part, F.lit(parts - 1)) - parts


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``: the text of the next smaller id, after the last the first.

    Both texts are ``packed``. Ids are ordered within buckets of an id range; a
    bucket's last row takes the first of the next bucket. Unknown ids come last,
    and ties are ordered by text. Quantiles of the ids bound the ranges, so ids
    may be any 64-bit numbers, however far apart.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    shares = [k / ID_RANGES for k in range(ID_RANGES + 1)]
    bounds, known, count = rows.agg(F.percentile_approx("doc_id", shares), F.count("doc_id"), F.count(F.lit(1))).first()
    rows = rows.withColumn("tie", F.xxhash64("text"))
    rows = rows.withColumn("bucket", F.coalesce(_id_bucket(F.col("doc_id"), bounds or [], known), _unknown_bucket(F.col("tie"), count - known)))
    place = F.struct(F.coalesce("doc_id", F.lit(-(1 << 63))), "tie")
    heads = Scratch(docs.sparkSession, "fingerprints").keep(
        rows.groupBy("bucket").agg(F.max_by("text", place).alias("head")).select("bucket", packed("head").alias("head")), "heads")
    down = Window.partitionBy(F.lit(0)).orderBy(F.desc("bucket"))
    following = heads.select("bucket", F.coalesce(
        F.lead("bucket").over(down), F.max("bucket").over(Window.partitionBy(F.lit(0)))).alias("next_bucket"))
    heads = following.join(heads.withColumnRenamed("bucket", "next_bucket"), "next_bucket").select("bucket", "head")
    within = Window.partitionBy("bucket").orderBy(F.desc_nulls_last("doc_id"), F.desc("tie"))
    rows = rows.select("doc_id", "bucket", "tie", packed("text").alias("text"))
    return rows.withColumn("next", F.lead("text").over(within)).join(heads, "bucket", "left").select(
        "doc_id", "text", F.coalesce("next", "head").alias("next_text"))


def compare_versions(pairs: DataFrame) -> DataFrame:
    """Fingerprints of each ``packed`` text and of its edited version, with likenesses.

    In the edited version the second half of the text is replaced by as much of
    the beginning of ``next_text``.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, frames = [f.split()[0] for f in schema.split(", ")], zstandard.ZstdDecompressor()
        for batch in batches:
            texts, following = ([frames.decompress(t).decode("utf-8", "surrogatepass") for t in batch.column(c).to_pylist()]
                                for c in ("text", "next_text"))
            ends = np.cumsum([len(t) + len(n) for t, n in zip(texts, following)]) // GROUP_CHARS
            bounds = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
            for start, stop in zip(bounds, bounds[1:]):
                own, after = texts[start:stop], following[start:stop]
                edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(own, after)]
                prints, k = Fingerprints([*own, *edited, *after]), np.arange(len(own))
                tables = prints.tables.texts()
                digests = [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(start, stop - start), pa.array(map(len, own), pa.int64()), pa.array(digests, pa.string()),
                    pa.array([tables[p] for p in prints.place[k]], pa.string()),
                    pa.array([tables[p] for p in prints.place[k + len(own)]], pa.string()),
                    pa.array(prints.likeness(k, k + len(own))), pa.array(prints.likeness(k, k + 2 * len(own)))], names)

    return pairs.mapInArrow(compare, schema)


def fingerprinted_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints and likenesses for every document of the ``documents`` table."""
    return compare_versions(with_next_text(spark.read.parquet(f"{tables_dir}/documents.parquet")))
