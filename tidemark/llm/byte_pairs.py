"""Byte-pair encoding and decoding with forced boundaries.

Two neighbouring bytes that stand side by side in no vocabulary token can never
end up in one token: between them a cut is certain. A text is cut at all such
places, each fragment is encoded independently (and remembered, as most
fragments recur), and the ids are concatenated. The result equals encoding the
whole text at once.

A cut must not change how the text is divided into words before merging, so
none is made after white space, before an apostrophe or inside a character.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level vocabularies of this kind divide text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WIDE_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
REMEMBERED_FRAGMENTS = 300_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file, reversed."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder for one vocabulary file, given as its JSON text."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self.tokens = {i: token for token, i in ranks.items()} | {i: t.encode() for t, i in self.special.items()}
        self.merge = tiktoken.Encoding("fragments", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.cuts, self.careful_cuts = self._certain_cuts(ranks)
        self.known: dict[bytes, bytes] = {}

    @staticmethod
    def _certain_cuts(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
        """For each pair of bytes, whether a cut between them is certain and safe.

        The second table serves texts with white space beyond ASCII: it also
        makes no cut after a byte that may end such a character.
        """
        certain = np.ones((256, 256), bool)
        for token in ranks:
            for pair in zip(token, token[1:]):
                certain[pair] = False
        certain[[*range(9, 14), *range(28, 33)], :] = False
        certain[:, ord("'")] = False
        certain[:, 0x80:0xC0] = False
        careful = certain.copy()
        careful[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF], :] = False
        return certain.ravel(), careful.ravel()

    def fragments(self, text: str) -> list[bytes]:
        raw = text.encode()
        data = np.frombuffer(raw, np.uint8)
        if len(data) < 2:
            return [raw] if raw else []
        table = self.careful_cuts if WIDE_SPACE.search(text) else self.cuts
        at = (np.flatnonzero(table[data[:-1].astype(np.uint16) << 8 | data[1:]]) + 1).tolist()
        return [raw[a:b] for a, b in zip([0, *at], [*at, len(raw)])]

    def _fragment_ids(self, fragment: bytes) -> bytes:
        ids = self.known.get(fragment)
        if ids is None:
            if len(self.known) >= REMEMBERED_FRAGMENTS:
                self.known.clear()
            ids = np.array(self.merge.encode_ordinary(fragment.decode()), np.int32).tobytes()
            if len(fragment) <= 64:
                self.known[fragment] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids; none for NULL and empty texts. Special tokens are recognised in the text."""
        parts = self.split_special.split(text or "") if self.split_special else [text or ""]
        out = []
        for part in parts:
            if part in self.special:
                out.append(np.array([self.special[part]], np.int32).tobytes())
            else:
                out.extend(map(self._fragment_ids, self.fragments(part)))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


_CODECS: dict[str, BytePairCodec] = {}


def codec_for(vocabulary: str) -> BytePairCodec:
    """One codec per worker process and vocabulary; its tables are costly to build."""
    if vocabulary not in _CODECS:
        _CODECS[vocabulary] = BytePairCodec(vocabulary)
    return _CODECS[vocabulary]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays) if arrays else np.array([], np.int32))


def encode_texts(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) for every row; other columns are ignored.

    NULL and empty texts have no ids. The vocabulary is read here and sent
    along, so workers need no file of their own.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = _lists([codec.encode(t) for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the decoded ``text`` for rows of :func:`encode_texts`."""
    with open(vocabulary_file, encoding="utf-8") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(shared.value)
        for batch in batches:
            column = batch.column("ids")
            flat, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            texts = [codec.decode(flat[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column, pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])

    return encoded.mapInArrow(decode, "doc_id long, ids array<int>, text string")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents_job(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text for every document."""
    path = vocabulary_file or default_vocabulary()
    both = decode_ids(encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), path), path)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
