"""Line-first cleaning of documents.

Each line is judged by itself: it must end like a sentence, must not look like
navigation (separators, symbol-laden or shouted words) and must not hold
boilerplate phrases. Failing lines are removed, and a document that loses too
much of its text this way is rejected. A document is one record throughout, so
the job is a single pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SENTENCE_ENDS = (".", "!", "?", ":", ";", '"', "'", "”", "»", ")", "…", "。")
BOILERPLATE = (
    "lorem ipsum", "enable javascript", "cookie policy", "use cookies", "privacy policy", "terms of use",
    "all rights reserved", "click here", "sign up", "log in", "subscribe to", "share this",
)
SYMBOLS = re.compile(r"[#*$%&|<>]")
SEPARATORS = frozenset(("|", ">", ">>", "»", "·", "•", "/", "-"))

STATS_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_failed_lines long, lost_chars long, cleaned string"
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules. Shares are of a line's words, or of a text's characters in lines."""

    max_separator_share: float = 0.2
    max_symbol_share: float = 0.3
    max_shouted_share: float = 0.7
    min_words_to_shout: int = 8
    min_words_without_end: int = 10
    max_lost_share: float = 0.4

    def passes(self, line: str) -> bool:
        """Whether a line that has words is kept."""
        words = line.split()
        n = len(words)
        if sum(w in SEPARATORS for w in words) > self.max_separator_share * n:
            return False
        if SYMBOLS.search(line) and sum(SYMBOLS.search(w) is not None for w in words) > self.max_symbol_share * n:
            return False
        if n >= self.min_words_to_shout and sum(w.isupper() for w in words) > self.max_shouted_share * n:
            return False
        if n < self.min_words_without_end and not line.rstrip().endswith(SENTENCE_ENDS):
            return False
        folded = line.lower()
        return not any(phrase in folded for phrase in BOILERPLATE)


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Words covered by windows of ``width`` words that occur at least twice in the list."""
    if len(words) <= width:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    windows = codes[: len(words) - width + 1]
    for k in range(1, width):
        # Renumbered after each word, so the codes stay small for any vocabulary.
        pairs = windows * len(ids) + codes[k : k + len(windows)]
        windows, counts = np.unique(pairs, return_inverse=True, return_counts=True)[1:]
    repeated = np.flatnonzero(counts[windows] > 1)
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[repeated + k] = True
    return int(covered.sum())


def line_statistics(text: str | None, rules: LineRules) -> tuple:
    """One text's counts and what is left of it; columns as in ``STATS_SCHEMA`` after the id."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # bytes are split at ASCII white space only
    word_chars = len(text) - sum(text.count(c) for c in " \t\n\v\f\r")
    seen: set[str] = set()
    kept, duplicates, lines, failed, lost = [], 0, 0, 0, 0
    for line in text.split("\n"):
        if not line.strip(" \t\v\f\r"):
            kept.append(line)
            continue
        lines += 1
        duplicates += line in seen
        seen.add(line)
        if rules.passes(line):
            kept.append(line)
        else:
            failed += 1
            lost += len(line)
    return (
        len(words), word_chars, len(SYMBOLS.findall(text)), duplicates, repeated_window_words(words),
        lines, failed, lost, "\n".join(kept),
    )


def clean_lines(docs: DataFrame, rules: LineRules = LineRules(), with_text: bool = True) -> DataFrame:
    """Judge the lines of every document; one row per input row.

    Reads ``doc_id`` and ``text``; other columns are ignored. ``kept`` is false
    for documents without words (NULL and empty texts included), for the base
    checks (under 50 words, or over half of the words inside repeated
    three-word windows) and where failing lines hold more than
    ``rules.max_lost_share`` of the characters. Repeated rows are judged alike.
    """
    fields = STATS_SCHEMA if with_text else STATS_SCHEMA.removesuffix(", cleaned string")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [line_statistics(t, rules) for t in batch.column("text").to_pylist()]
            columns = [pa.array(c) for c in zip(*rows)] if rows else []
            if columns:
                names = [f.split()[0] for f in fields.split(", ")]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns][: len(names)], names)

    stats = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(judge, fields)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    too_much_lost = F.col("lost_chars") > rules.max_lost_share * F.greatest("word_chars", F.lit(1))
    return stats.withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & ~too_much_lost)


def cleaned_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and the verdict for every document of the ``documents`` table."""
    return clean_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"), with_text=False)
