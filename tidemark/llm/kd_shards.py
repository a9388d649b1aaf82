"""Sharding by a k-d tree over document metadata.

All documents start in one node. A node is cut at the weighted median (bytes)
of its widest dimension until there are as many leaves as shards, each near the
target size. Medians are found in histograms that Spark aggregates: the driver
sees a few counts per node, never documents.

Along each dimension equal texts lie side by side and stay together, unless
their group is so large that the cut must run through it; then the copies are
divided by document id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.scratch import Scratch

#: A dimension's position is a whole number of so many bits: the value's own
#: 20 bits, then 32 of the text's checksum and 10 of the document id's.
POSITION_BITS = 62
STEP_BITS = 14
#: Bits of a position that tell equal texts apart.
COPY_BITS = 10
#: A group of equal texts is cut only if it holds more than this part of a shard.
WHOLE_GROUP = 0.1
SLOT_BLOCK_ROWS = 100_000


@dataclass
class Node:
    """A part of the space: ``shards`` leaves from ``first`` on. Inner nodes have a dimension and a cut."""

    first: int
    shards: int
    dimension: str | None = None
    cut: int = 0
    left: Node | None = None
    right: Node | None = None

    def leaf(self) -> Column:
        """Expression that gives the first shard of the leaf a row belongs to."""
        if self.left is None or self.right is None:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) < self.cut, self.left.leaf()).otherwise(self.right.leaf())

    def leaves(self) -> list[Node]:
        return [self] if self.left is None or self.right is None else self.left.leaves() + self.right.leaves()


def scaled_value(df: DataFrame, dimensions: list[str]) -> dict[str, Column]:
    """Each dimension as a number from 0 to 1: numbers between their extremes, other types by hash."""
    numeric = [c for c in dimensions if dict(df.dtypes)[c] in ("int", "bigint", "double", "float", "smallint", "tinyint")]
    ends = df.agg(F.lit(0), *[f(c).cast("double") for c in numeric for f in (F.min, F.max)]).first()[1:]
    out = {c: F.crc32(F.coalesce(F.col(c).cast("string"), F.lit(""))) / float(1 << 32) for c in dimensions if c not in numeric}
    for k, c in enumerate(numeric):
        low, high = ends[2 * k] or 0.0, ends[2 * k + 1] or 0.0
        out[c] = F.coalesce((F.col(c) - low) / max(high - low, 1e-9), F.lit(0.0))
    return out


def _cuts(rows: DataFrame, nodes: dict[int, Node], tolerance: float) -> None:
    """Set each node's cut at its weighted quantile, all nodes at once.

    Each pass counts bytes in the histogram cells of ``STEP_BITS`` more bits
    and enters the cell with the quantile, until that cell weighs little or is
    one group of equal texts that can stay whole.
    """
    below = {k: 0.0 for k in nodes}
    prefix = {k: 0 for k in nodes}
    total: dict[int, float] = {}
    open_nodes, shift = set(nodes), POSITION_BITS
    while open_nodes and shift > 0:
        size = min(STEP_BITS, shift - COPY_BITS if shift > COPY_BITS else shift)
        cell, inside = F.lit(None).cast("long"), F.lit(False)
        for k in open_nodes:
            position, own = F.col(nodes[k].dimension), F.col("node") == k
            cell = F.when(own, F.shiftright(position, shift - size)).otherwise(cell)
            inside = inside | (own & (F.shiftright(position, shift) == prefix[k]))
        shift -= size
        cells = rows.where(inside).groupBy("node", cell.alias("cell")).agg(F.sum("size").alias("size"))
        order = Window.partitionBy("node").orderBy("cell")
        running = cells.withColumn("upto", F.sum("size").over(order)).withColumn("total", F.sum("size").over(Window.partitionBy("node")))
        if not total:
            total = {r[0]: float(r[1]) for r in cells.groupBy("node").agg(F.sum("size")).collect()}
        wanted = F.lit(0.0)
        for k in open_nodes:
            left = total[k] * (nodes[k].shards // 2) / nodes[k].shards - below[k]
            wanted = F.when(F.col("node") == k, F.lit(left)).otherwise(wanted)
        found = running.where(F.col("upto") >= F.least(wanted, F.col("total"))).groupBy("node").agg(
            F.min(F.struct("cell", "upto", "size", wanted.alias("wanted"))).alias("at")).collect()
        for k, at in found:
            before = at["upto"] - at["size"]
            allowed = max(tolerance, WHOLE_GROUP / nodes[k].shards) if shift == COPY_BITS else tolerance
            if at["size"] <= allowed * total[k] or shift == 0:
                after = at["upto"] - at["wanted"] < at["wanted"] - before
                nodes[k].cut = (at["cell"] + int(after)) << shift
                open_nodes.discard(k)
            else:
                below[k] += before
                prefix[k] = at["cell"]


def build_tree(rows: DataFrame, dimensions: list[str], shards: int, tolerance: float = 0.002) -> Node:
    """Cut until there are ``shards`` leaves. ``rows`` has positions per dimension and ``size``."""
    root = Node(0, shards)
    while wide := {n.first: n for n in root.leaves() if n.shards > 1}:
        placed = rows.withColumn("node", root.leaf())
        spans = [(F.max(c) - F.min(c)).alias(c) for c in dimensions]
        spans = {r["node"]: r for r in placed.groupBy("node").agg(*spans).collect()}
        for first, node in wide.items():
            node.dimension = max(dimensions, key=lambda c: spans[first][c]) if first in spans else dimensions[0]
        _cuts(placed, {k: n for k, n in wide.items() if k in spans}, tolerance)
        for node in wide.values():
            half = node.shards // 2
            node.left, node.right = Node(node.first, half), Node(node.first + half, node.shards - half)
    return root


def shard_documents(docs: DataFrame, shards: int = 8, dimensions: tuple[str, ...] = ("size", "lang")) -> DataFrame:
    """``doc_id``, ``size`` (bytes of the text plus 1), ``text_crc32``, ``shard`` and ``slot`` for every row.

    Slots number a shard's rows from 0 without gaps. ``dimensions`` are columns
    of ``docs`` or ``size``; NULL texts have no bytes. Repeated rows lie in the
    same shard. An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "kd_shards")
    text = F.col("text").cast("string")
    named = [F.col(c).alias(f"dim_{c}") for c in dimensions if c != "size"]
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")
    rows = scratch.keep(docs.select(F.col("doc_id").cast("long"), *named, size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")), "sizes")
    rows = rows.withColumn("dim_size", F.log("size"))
    names = [f"dim_{c}" for c in dimensions]
    tie = F.shiftleft(F.coalesce("text_crc32", F.lit(0)), 10) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 10))
    top = (1 << POSITION_BITS - 42) - 1
    positions = {c: F.shiftleft((v * top).cast("long"), 42) + tie for c, v in scaled_value(rows, names).items()}
    rows = scratch.keep(rows.select("doc_id", "size", "text_crc32", *[v.alias(c) for c, v in positions.items()]), "positions")
    tree = build_tree(rows, names, shards)
    dealt = rows.select("doc_id", "size", "text_crc32", tree.leaf().cast("int").alias("shard"))
    # Rows of a shard are numbered in blocks of bounded size; a running total of the blocks makes the numbers gapless.
    blocks = max(1, rows.count() // (shards * SLOT_BLOCK_ROWS))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(blocks)))
    counts = dealt.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")) - 1
    return dealt.join(offsets, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + place).cast("long").alias("slot"))


def sharded_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near equal bytes over the ``documents`` table."""
    sharded = shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
