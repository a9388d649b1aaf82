"""Mixing sources to target weights in equal-token blocks.

Documents are dealt at random (by seed) to shards of their source and ordered
at random within the shard, so a shard is one stream of words cut into blocks
of equal length. Sainte-Laguë apportionment gives every shard an integer number
of blocks: blocks go to the highest quotients ``votes / (seats + 1/2)``, where a
shard's votes are its part of the source's target. A shard gives its first
blocks in seeded order and starts over when its quota exceeds its stock.

What a shard gives is described by one row (how many full passes, and where the
last pass stops), so documents are never shuffled with their texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
#: Divisors tried in one pass over the shards, and passes.
DIVISORS = 48
DIVISOR_PASSES = 4


@dataclass(frozen=True)
class Mix:
    """Weights repeat over the sources in code-point order, a missing source last.

    Together the sources give ``share`` of all words, and none over
    ``most_repeats`` times its own. ``shard_words`` bounds what one task orders.
    """

    weights: Sequence[int] = (3, 1, 2)
    share: float = 1.5
    most_repeats: int = 2
    block_words: int = 32
    shard_words: int = 1 << 22
    seed: int = 17


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size``.

    Sources reach their ceiling in the order of ceiling over weight. Where the
    words left over, shared by the weights left over, no longer exceed the next
    ceiling, that share per weight is final.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.asc_nulls_last("source"))
    weights = F.array(*[F.lit(float(w)) for w in mix.weights])
    weighed = sizes.withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(mix.weights)))
    weighed = weighed.withColumn("ceiling", F.col("source_size") * float(mix.most_repeats))
    by_ceiling = everything.orderBy(F.col("ceiling") / F.col("weight"), F.asc_nulls_last("source"))
    before, onward = by_ceiling.rowsBetween(Window.unboundedPreceding, -1), by_ceiling.rowsBetween(0, Window.unboundedFollowing)
    left = mix.share * F.sum("source_size").over(everything) - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))
    shared = weighed.withColumn("level", left / F.sum("weight").over(onward))
    first = F.min(F.when(F.col("level") <= F.col("ceiling") / F.col("weight"), F.struct(
        F.col("ceiling") / F.col("weight"), F.col("level").alias("level")))).over(everything)
    final = first["level"]
    return shared.select(
        "source", "source_size", F.least("ceiling", F.coalesce(final * F.col("weight"), F.col("ceiling"))).alias("target"))


def apportion(shards: DataFrame, mix: Mix) -> DataFrame:
    """Add the number of ``blocks`` to rows with ``source``, ``shard`` and ``votes``, in words.

    The highest quotients are those above some divisor, at which a shard has
    its votes over the divisor, rounded, as seats. Each pass counts the seats
    at many divisors and closes in on the one that gives them all away. Only
    the seats between the last two divisors, as a rule ties, are ranked.
    """
    total, most, number = shards.agg(F.sum("votes"), F.max("votes"), F.count(F.lit(1))).first()
    seats = round((total or 0) / mix.block_words)
    if not seats:
        return shards.withColumn("blocks", F.lit(0).cast("long"))

    def at(divisor: float) -> Column:
        return F.floor(F.col("votes") / divisor + 0.5)

    low, high = total / (seats + number), 2.1 * most
    for _ in range(DIVISOR_PASSES):
        tries = [low * (high / low) ** (k / DIVISORS) for k in range(DIVISORS + 1)]
        given = shards.agg(*[F.sum(at(d)) for d in tries]).first()
        last = max(k for k in range(DIVISORS) if k == 0 or given[k] >= seats)
        low, high = tries[last], tries[last + 1]
    contested = shards.where(at(low) > at(high)).withColumn("seat", F.explode(F.sequence(at(high), at(low) - 1)))
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(
        (F.col("votes") / (F.col("seat") + 0.5)).desc(), F.asc_nulls_last("source"), "shard"))
    won = contested.withColumn("place", place).where(F.col("place") <= seats - given[last + 1]).groupBy(
        F.col("source").alias("_source"), F.col("shard").alias("_shard")).agg(F.count(F.lit(1)).alias("won"))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard"))
    return shards.join(won, same, "left").select(*shards.columns, (at(high) + F.coalesce("won", F.lit(0))).alias("blocks"))


class SourceMix:
    """The mix of ``docs`` (columns ``doc_id``, ``source``, ``text``).

    NULL texts count as empty and NULL sources as one source. Rows that repeat
    id and text are drawn alike. An empty table gives an empty mix.
    """

    def __init__(self, docs: DataFrame, mix: Mix = Mix()):
        self.mix = mix
        scratch = Scratch(docs.sparkSession, "source_mix")
        sizes = scratch.keep(docs.select(*self._drawn(docs)), "sizes")
        targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), mix)
        #: One row per source: its size, target and number of shards.
        self.sources = scratch.keep(targets.withColumn(
            "shards", F.greatest(F.ceil(F.col("source_size") / mix.shard_words), F.lit(1)).cast("long")), "sources")
        dealt = self._dealt(sizes)
        shards = dealt.groupBy("source", "shard").agg(
            F.sum("size").alias("shard_size"), F.max("source_size").alias("source_size"), F.max("target").alias("target"))
        voting = shards.where("shard_size > 0").withColumn("votes", F.col("target") * F.col("shard_size") / F.col("source_size"))
        quotas = apportion(scratch.keep(voting, "votes"), mix)
        give = F.least(F.col("blocks") * mix.block_words, F.col("shard_size") * mix.most_repeats)
        quotas = scratch.keep(quotas.select(
            F.col("source").alias("_source"), F.col("shard").alias("_shard"),
            F.floor(give / F.col("shard_size")).alias("passes"), (give % F.col("shard_size")).alias("rest")), "quotas")
        order = Window.partitionBy("source", "shard").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
        # Rows that repeat id and text have one draw and share what the last pass takes of them.
        dealt = dealt.groupBy("source", "shard", "draw").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("copies"))
        placed = dealt.select("source", "shard", "draw", "size", "copies", F.coalesce(F.sum("size").over(order), F.lit(0)).alias("start"))
        stops = placed.join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
        stops = stops.where("start <= rest and rest < start + size").groupBy("_source", "_shard", "passes").agg(
            F.min("draw").alias("stop"), F.min(F.floor((F.col("rest") - F.col("start")) / F.col("copies"))).alias("stop_words"))
        #: One row per shard: full passes, and the document and word where the last pass stops.
        self.shards = scratch.keep(stops, "stops")

    def _drawn(self, docs: DataFrame) -> list[Column]:
        text = F.col("text").cast("string")
        draw = F.xxhash64(F.lit(self.mix.seed), F.col("doc_id").cast("long"), text)
        return [F.col("doc_id").cast("long"), F.col("source").cast("string"), count_words(text).alias("size"), draw.alias("draw")]

    def _dealt(self, rows: DataFrame) -> DataFrame:
        sources = self.sources.withColumnRenamed("source", "_name")
        shard = F.pmod(F.xxhash64(F.col("draw")), F.col("shards"))
        return rows.join(sources, F.col("source").eqNullSafe(F.col("_name")), "left").withColumn("shard", shard).drop("_name", "shards")

    def taken(self, rows: DataFrame) -> DataFrame:
        """Add ``passes`` and ``part``: whole copies, and words of one more copy."""
        joined = self._dealt(rows).join(
            self.shards, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")), "left")
        part = F.when(F.col("draw") < F.col("stop"), F.col("size")).when(F.col("draw") == F.col("stop"), F.col("stop_words"))
        return joined.withColumn("part", F.coalesce(part, F.lit(0))).withColumn(
            "passes", F.coalesce("passes", F.lit(0))).drop("_source", "_shard", "stop", "stop_words")

    def amounts(self, docs: DataFrame) -> DataFrame:
        """``taken`` words, repeats counted, for every row."""
        taken = F.col("passes") * F.col("size") + F.col("part")
        return self.taken(docs.select(*self._drawn(docs))).select(
            "doc_id", "source", "size", "source_size", F.col("target").cast("double"), taken.cast("long").alias("taken"))

    def documents(self, docs: DataFrame) -> DataFrame:
        """The mixed rows with the columns of ``docs``: a row per copy, the last one cut where its shard stops."""
        row = F.struct(*[F.col(c) for c in docs.columns]).alias("row")
        taken = self.taken(docs.select(row, *self._drawn(docs)))
        copies = taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(self.mix.most_repeats)))).where(
            F.col("copy") <= F.col("passes") + (F.col("part") > 0).cast("int"))
        cut = (F.col("copy") > F.col("passes")) & (F.col("part") < F.col("size"))
        words = F.split(F.col("row.text"), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
        text = F.when(cut, F.array_join(F.slice(words, 1, F.greatest(F.col("part"), F.lit(1)).cast("int")), "")).otherwise(F.col("row.text"))
        own = {"text": text, "n_chars": F.when(cut, F.length(text)).otherwise(F.col("row.n_chars"))} if "n_chars" in docs.columns else {"text": text}
        return copies.select(*[own.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def mixed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return SourceMix(docs).amounts(docs)
