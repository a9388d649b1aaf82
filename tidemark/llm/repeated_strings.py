"""Removal of byte strings that occurred before, by suffix arrays over shared passages.

A suffix array of a whole corpus cannot be sorted in one place, so suffixes are
dealt to buckets such that equal ones meet: the smallest hash among the short
strings inside a window of ``min_bytes`` is the window's anchor, and equal
windows have equal anchors. Neighbouring windows with one anchor travel as one
segment of text.

1. Each task cuts its texts into segments. Segments it has seen before are
   removed at once, so a passage shared by very many documents leaves a task once.
2. Buckets of anchors find segments that occur elsewhere as a whole (the inside
   of a repeat), and anchors with several different segments (its ends).
3. For the latter the text is fetched. An enhanced suffix array per anchor is
   scanned with a stack: each interval of suffixes with a long common prefix is
   a repeat, and it is maximal if different bytes precede its occurrences. All
   occurrences but the earliest are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.scratch import Scratch

#: Bytes of the strings whose hashes are anchors.
ANCHOR_BYTES = 32
CHUNK_BYTES = 1 << 17
TASK_SEGMENTS = 1 << 18
#: Text whose segments one worker compares at a time; that takes about three times as much memory.
BUCKET_BYTES = 1 << 22
BUCKET_SEGMENTS = 20_000
UNKNOWN_DOC = (1 << 63) - 1

PLACES = "doc long, place long, length int"
PACKED = ["bucket", "removed", "doc", "place", "length", "anchor", "digest"]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def anchors(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the anchor of the window at every position of ``data`` lies, and the hash at every position.

    Half of the hash's bits choose the anchor, and the leftmost of equals wins:
    both depend on the window's bytes alone.
    """
    x = data.astype(np.uint64)
    for step in (1, 2, 4):
        x = x[:-step] | (x[step:] << np.uint64(8 * step))
    x = _mixed(x)
    for step in (8, 16):
        x = _mixed(x[:-step] * np.uint64(0x9E3779B97F4A7C15) + x[step:])
    hashes, low = x, np.uint64(0xFFFFFFFF)
    x = (x & ~low) | np.arange(len(x), dtype=np.uint64)
    inside, covered = min_bytes - ANCHOR_BYTES + 1, 1
    while covered < inside:
        step = min(covered, inside - covered)
        x = np.minimum(x[:-step], x[step:])
        covered += step
    return (x & low).astype(np.int64), hashes


def cut_segments(texts: list[bytes], min_bytes: int) -> tuple[np.ndarray, ...]:
    """Text number, start, length, anchor and digest of the segments of ``texts``."""
    ends = np.cumsum([len(t) for t in texts])
    starts = ends - [len(t) for t in texts]
    joined = b"".join(texts)
    if len(joined) < min_bytes:
        return tuple(np.array([], t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    anchor, hashes = anchors(np.frombuffer(joined, np.uint8), min_bytes)
    step = np.zeros(len(anchor) + 1, np.int32)
    long = ends - starts >= min_bytes
    np.add.at(step, starts[long], 1)
    np.add.at(step, ends[long] - min_bytes + 1, -1)
    at = np.flatnonzero(np.cumsum(step[:-1]) > 0)
    if not len(at):
        return cut_segments([], min_bytes)
    first = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(anchor[at]) != 0)]))
    begin, length = at[first], np.diff(np.append(first, len(at))) + min_bytes - 1
    digest = np.fromiter((xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist())), np.uint64, len(begin))
    text = np.searchsorted(ends, begin, side="right")
    return text, begin - starts[text], length, hashes[anchor[begin]], digest


def later_occurrences(digest: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by digest and occurrence, and which rows in it occur later than their digest's first."""
    order = np.lexsort((place, doc, digest))
    digest, doc, place = digest[order], doc[order], place[order]
    new = np.concatenate([[True], digest[1:] != digest[:-1]])
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    return order, (doc != doc[head]) | (place != place[head])


def joined_spans(doc: np.ndarray, place: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans with each run of touching neighbours made one."""
    order = np.lexsort((place, doc))
    doc, place, length = doc[order], place[order], length[order]
    new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (place[1:] > place[:-1] + length[:-1])]) if len(doc) else np.array([], bool)
    first = np.flatnonzero(new)
    stop = np.maximum.reduceat(place + length, first) if len(first) else place
    return doc[first], place[first], stop - place[first]


def compare_segments(table: pa.Table) -> pa.Table:
    """Spans of one bucket to remove (without ``anchor``), and its segments whose anchor has other segments too.

    The rows of ``table`` hold packed columns of segments, or of spans already ``removed``.
    """
    parts = (table.filter(mask) for mask in (table.column("removed"), pa.compute.invert(table.column("removed"))))
    gone, rest = ([b"".join(part.column(c).to_pylist()) for c in PACKED[2:]] for part in parts)
    types = (np.int64, np.int64, np.int32, np.uint64, np.uint64)
    doc, place, length, anchor, digest = (np.frombuffer(x, t) for x, t in zip(rest, types))
    order, later = later_occurrences(digest, doc, place)
    # One row per distinct segment, ordered by anchor; anchors on their own are done.
    new = np.concatenate([[True], np.diff(digest[order]) != 0])[: len(order)]
    single = order[new]
    single = single[np.argsort(anchor[single], kind="stable")]
    same = np.diff(anchor[single]) == 0
    shared = single[np.concatenate([same, [False]])[: len(single)] | np.concatenate([[False], same])[: len(single)]]
    later = order[later]
    out = [np.concatenate([np.frombuffer(g, t), c[later], c[shared]]) for g, t, c in zip(gone, types, (doc, place, length))]
    known = np.arange(len(out[0])) < len(out[0]) - len(shared)
    anchor = np.concatenate([np.zeros(len(known) - len(shared), np.uint64), anchor[shared]]).view(np.int64)
    return pa.table([*map(pa.array, out), pa.array(anchor, mask=known)], ["doc", "place", "length", "anchor"])


@dataclass(frozen=True)
class Segment:
    doc: int
    place: int
    body: bytes


def maximal_repeats(segments: list[Segment], min_bytes: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Length and all occurrences (document, place) of each maximal repeat in ``segments``.

    The suffix array holds suffixes of at least ``min_bytes``. The stack holds
    the open intervals of suffixes with a common prefix; closing one outputs it
    if its occurrences are preceded by different bytes, a segment's start counting as different.
    """
    suffixes = [(s.body[o:], s.body[o - 1] if o else -1 - k, s.doc, s.place + o)
                for k, s in enumerate(segments) for o in range(len(s.body) - min_bytes + 1)]
    if len({x[0][:min_bytes] for x in suffixes}) == len(suffixes):
        return
    suffixes.sort()
    open_intervals: list[tuple[int, int]] = []  # common prefix, first suffix
    for k in range(1, len(suffixes) + 1):
        common = common_prefix(suffixes[k - 1][0], suffixes[k][0], min_bytes) if k < len(suffixes) else 0
        first = k - 1
        while open_intervals and open_intervals[-1][0] > common:
            length, first = open_intervals.pop()
            members = suffixes[first:k]
            if len({m[1] for m in members}) > 1:
                yield length, [m[2:] for m in members]
        if common and (not open_intervals or open_intervals[-1][0] < common):
            open_intervals.append((common, first))


def common_prefix(a: bytes, b: bytes, min_bytes: int) -> int:
    """Length of the common prefix, or 0 if it is shorter than ``min_bytes``."""
    if a[:min_bytes] != b[:min_bytes]:
        return 0
    size = min(len(a), len(b))
    differing = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differing.bit_length() + 7) // 8


class RepeatedStrings:
    """Finds each byte of ``docs`` covered by a string of ``min_bytes`` that also starts earlier.

    Earlier means a smaller ``doc_id`` (unknown ids last), or the same document
    and an earlier start. NULL texts count as empty, texts shorter than
    ``min_bytes`` stay whole, and rows that repeat id and text count as one.
    """

    def __init__(self, docs: DataFrame, min_bytes: int = 100):
        self.docs, self.min_bytes = docs, min_bytes
        self.scratch = Scratch(docs.sparkSession, "repeated_strings")
        self.texts = docs.select(*self._keys(docs))
        found = self.scratch.keep(self._whole_segments(), "segments")
        ends = self._repeats_at_ends(found.where("anchor is not null"))
        self.removed = found.where("anchor is null").select("doc", "place", "length").union(ends)

    @staticmethod
    def _keys(docs: DataFrame) -> list[Column]:
        """``doc``, ``tag`` and ``body``. A place is a tag plus an offset; the tag tells texts with one id apart."""
        text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
        doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(UNKNOWN_DOC))
        tag = F.shiftleft(F.xxhash64(text).bitwiseAND(0x7FFFFFFF), 32)
        return [doc.alias("doc"), tag.alias("tag"), text.alias("body")]

    def _whole_segments(self) -> DataFrame:
        """Spans to remove (without ``anchor``), and segments whose anchor has other segments too."""
        min_bytes = self.min_bytes
        size = self.docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
        buckets = 1 + size // BUCKET_BYTES

        def packed(bucket: int, removed: bool, columns: list[np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([bucket], pa.int32()), pa.array([removed]), *[pa.array([c.tobytes()], pa.binary()) for c in columns]], PACKED)

        def dealt(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
            doc, place, length, anchor, digest = map(np.concatenate, zip(*parts))
            order, later = later_occurrences(digest, doc, place)
            gone, order = order[later], order[~later]
            if len(gone):
                spans = joined_spans(doc[gone], place[gone], length[gone])
                yield packed(int(digest[gone[0]] % np.uint64(buckets)), True, [*spans[:2], spans[2].astype(np.int32), anchor[:0], digest[:0]])
            bucket = (anchor[order] % np.uint64(buckets)).astype(np.int64)
            order = order[np.lexsort((place[order], doc[order], bucket))]
            bounds = np.searchsorted(np.sort(bucket), np.arange(buckets + 1))
            for k in np.flatnonzero(np.diff(bounds)):
                own = order[bounds[k] : bounds[k + 1]]
                yield packed(int(k), False, [doc[own], place[own], length[own].astype(np.int32), anchor[own], digest[own]])

        def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts, held = [], 0
            for batch in batches:
                docs, tags = (batch.column(c).to_numpy() for c in ("doc", "tag"))
                bodies = batch.column("body").to_pylist()
                start = 0
                while start < len(bodies):
                    stop, taken = start, 0
                    while stop < len(bodies) and (stop == start or taken + len(bodies[stop]) <= CHUNK_BYTES):
                        taken += len(bodies[stop])
                        stop += 1
                    text, begin, length, anchor, digest = cut_segments(bodies[start:stop], min_bytes)
                    parts.append((docs[start + text], tags[start + text] + begin, length, anchor, digest))
                    held, start = held + len(text), stop
                    if held >= TASK_SEGMENTS:
                        yield from dealt(parts)
                        parts, held = [], 0
            if held:
                yield from dealt(parts)

        packed_schema = "bucket int, removed boolean, doc binary, place binary, length binary, anchor binary, digest binary"
        return self.texts.mapInArrow(segments, packed_schema).groupBy("bucket").applyInArrow(compare_segments, f"{PLACES}, anchor long")

    def _repeats_at_ends(self, shared: DataFrame) -> DataFrame:
        """Later occurrences of the maximal repeats among segments with one anchor."""
        min_bytes = self.min_bytes
        buckets = 1 + shared.count() // BUCKET_SEGMENTS
        tag = F.shiftleft(F.shiftright("place", 32), 32)
        wanted = shared.groupBy("doc", tag.alias("tag")).agg(F.collect_list(F.struct("place", "length", "anchor")).alias("segments"))
        pieces = self.texts.join(wanted, ["doc", "tag"]).select("doc", F.explode(F.transform("segments", lambda s: F.struct(
            s["place"].alias("place"), s["anchor"].alias("anchor"), F.substring(F.col("body"), (s["place"] - F.col("tag") + 1).cast("int"), s["length"]).alias("body")))).alias("s"))
        pieces = pieces.select("doc", "s.*")

        def repeats(table: pa.Table) -> pa.Table:
            table = table.sort_by("anchor")
            anchor = table.column("anchor").to_numpy()
            rows = list(map(Segment, *(table.column(c).to_pylist() for c in ("doc", "place", "body"))))
            bounds = [0, *(np.flatnonzero(np.diff(anchor)) + 1).tolist(), len(rows)]
            out = []
            for a, b in zip(bounds, bounds[1:]):
                for length, places in maximal_repeats(rows[a:b], min_bytes):
                    first = min(places)
                    out.extend((*p, length) for p in places if p != first)
            doc, place, length = joined_spans(*np.array(out, np.int64).reshape(-1, 3).T)
            return pa.table([doc, place, length.astype(np.int32)], ["doc", "place", "length"])

        return pieces.withColumn("bucket", F.pmod("anchor", F.lit(buckets))).groupBy("bucket").applyInArrow(repeats, PLACES)

    def _with_spans(self, texts: DataFrame) -> DataFrame:
        """``texts`` with the ``spans`` to remove: arrays of ``start`` and ``length``, NULL if there are none."""
        tag = F.shiftleft(F.shiftright("place", 32), 32)
        spans = self.removed.groupBy("doc", tag.alias("tag")).agg(
            F.collect_list(F.struct((F.col("place") - tag).cast("int").alias("start"), "length")).alias("spans"))
        return texts.join(spans, ["doc", "tag"], "left")

    def rows(self) -> DataFrame:
        """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` (of the bytes left) for every row."""
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for doc, body, starts, lengths in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "body", "start", "length"))):
                    kept = kept_parts(body, starts, lengths)
                    left = b"".join(kept)
                    out.append((doc, len(body), len(body) - len(left), len(kept) - 1, hashlib.sha256(left).hexdigest()))
                if out:
                    types = [pa.int64()] * 4 + [pa.string()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        texts = self._with_spans(self.texts).select(
            F.when(F.col("doc") != UNKNOWN_DOC, F.col("doc")).alias("doc_id"), "body", "spans.start", "spans.length")
        return texts.mapInArrow(measure, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")

    def documents(self) -> DataFrame:
        """The rows of ``docs`` with the removed bytes cut out of ``text``.

        A character that a cut splits goes with the removed part.
        """

        @F.pandas_udf("string")
        def cut(bodies: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.Series:
            return pd.Series([b"".join(kept_parts(*row)).decode("utf-8", "ignore") for row in zip(bodies, starts, lengths)])

        # Else a filter on the text would move below the cut and repeat it, in a second Python worker for each task.
        cut = cut.asNondeterministic()
        row = F.struct(*[F.col(c) for c in self.docs.columns if c != "text"]).alias("row")
        joined = self._with_spans(self.docs.select(row, *self._keys(self.docs)))
        whole = F.col("body").cast("string")
        text = F.when(F.col("spans").isNotNull(), cut("body", "spans.start", "spans.length")).otherwise(whole)
        return joined.select("row.*", text.alias("text")).select(*self.docs.columns)


def kept_parts(body: bytes, starts: Sequence[int] | None, lengths: Sequence[int] | None) -> list[bytes]:
    """The parts of ``body`` before, between and after the removed runs; always one more than there are runs."""
    out, at, stop = [], 0, -1
    for start, length in sorted(zip(starts, lengths)) if starts is not None else ():
        if start > stop:
            if stop >= 0:
                at = stop
            out.append(body[at:start])
        stop = max(stop, start + length)
    out.append(body[max(stop, 0):])
    return out


def repeated_strings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document of the ``documents`` table without strings of 100 bytes that occurred before."""
    return RepeatedStrings(spark.read.parquet(f"{tables_dir}/documents.parquet")).rows()
