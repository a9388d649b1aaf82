"""From raw documents to token ids: filter, de-duplicate, mix and encode a corpus.

Each stage takes the documents its predecessor kept and is written to the
shared folder before the next one starts, so a failure repeats one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_pairs import default_vocabulary, encode_texts
from tidemark.llm.mixing import SourceMix
from tidemark.llm.near_duplicates import NearDuplicates
from tidemark.llm.ngram_quality import QualityClassifier, trusted_labels
from tidemark.llm.repeated_strings import RepeatedStrings
from tidemark.llm.scratch import Scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that read like those labelled as good."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return QualityClassifier(docs, trusted_labels(labels)).accepted(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80 percent."""
    return NearDuplicates(docs).kept_documents()


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the strings of 100 bytes that an earlier one holds; emptied documents go."""
    cut = RepeatedStrings(docs).documents().withColumn("n_chars", F.length("text").cast("long"))
    return cut.where(F.length(F.trim("text")) > 0)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources at their target weights; a document drawn twice has two rows."""
    return SourceMix(docs).documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_texts(docs, default_vocabulary())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("source mix", mix_sources),
    ("byte pairs", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, tables_dir), f"stage{number}")
    return docs
