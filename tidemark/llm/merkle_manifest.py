"""Merkle manifest of a table: one digest that vouches for every row.

Rows are leaves of one tree per group, in a fixed order, and the groups' roots
are the leaves of a last tree. A level is built by self-joins: every node finds
the others of its run by their computed indices (its own index XOR 1 for pairs,
slot offsets within the run otherwise), and the node in slot zero of each run
emits the parent. A row's proof is the list of its siblings up to the root, so
a copy of that row can be checked without the rest of the table.

Only narrow digests are shuffled. Nodes are numbered by ranges, so neither a
group that holds most rows nor a deep tree is handled in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.scratch import Scratch


def hash_text(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the concatenated texts."""
    return F.sha2(F.concat(*parts), 256)


def record_digest(*fields: Column) -> Column:
    """Digest of a record. Each field counts as ``-`` if missing, else as its bytes' number, a colon and its text."""
    texts = [f.cast("string") for f in fields]
    return hash_text(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def hex_text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def numbered(rows: DataFrame, group: str, order: Sequence[str], scratch: Scratch, name: str) -> DataFrame:
    """Add ``place``, from 0 within ``group`` in ``order``, and the group's ``size``.

    Rows are sorted in ranges. A row's place is that in its range plus the
    group's rows in earlier ranges, of which there are few short counts.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged = scratch.keep(ranged.withColumn("_at", F.monotonically_increasing_id()), name)
    ranged = ranged.withColumn("_range", F.shiftright("_at", 33))
    counts = ranged.groupBy(group, "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(group, "_range", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_rows").over(whole).alias("size"))
    return ranged.join(counts, [group, "_range"]).withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_range", "_shift")


def with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add ``before`` and ``after``: the digests of the node's run to its left and right, concatenated."""
    slot, run = F.col("place") % fanout, F.col("place") - F.col("place") % fanout
    joined = nodes
    for shift in range(1, fanout):
        other = F.col("place").bitwiseXOR(F.lit(1)) if fanout == 2 else run + (slot + shift) % fanout
        siblings = nodes.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("digest").alias(f"_sibling{shift}"))
        joined = joined.join(siblings, (F.col("tree") == F.col("_tree")) & (other == F.col("_place")), "left").drop("_tree", "_place")
    found = F.array(*[F.col(f"_sibling{shift}") for shift in range(1, fanout)])

    def side(beside: list[Column]) -> Column:
        """The siblings in the slots where ``beside`` holds, left to right."""
        none = F.lit(b"")
        return F.concat(*[F.coalesce(F.when(b, F.get(found, F.pmod(t - slot, F.lit(fanout)) - 1)), none) for t, b in enumerate(beside)])

    both = {"before": side([slot > t for t in range(fanout)]), "after": side([slot < t for t in range(fanout)])}
    return joined.withColumns(both).drop(*[f"_sibling{shift}" for shift in range(1, fanout)])


class Forest:
    """One tree for each value of ``tree`` in ``leaves``, which have ``place``, ``size`` and a binary ``digest``."""

    def __init__(self, leaves: DataFrame, fanout: int, scratch: Scratch, name: str):
        self.fanout = fanout
        #: Nodes by level with their siblings. A tree ends where its ``size`` is 1.
        self.levels: list[DataFrame] = []
        widest = leaves.agg(F.max("size")).first()[0] or 1
        nodes = leaves
        while True:
            level = scratch.keep(with_siblings(nodes, fanout), f"{name}{len(self.levels)}")
            self.levels.append(level)
            if widest == 1:
                break
            parent = F.unhex(hash_text(hex_text(F.concat("digest", "after"))))
            nodes = level.where((F.col("size") > 1) & (F.col("place") % fanout == 0)).select(
                "tree", (F.col("place") / fanout).cast("long").alias("place"), F.ceil(F.col("size") / fanout).alias("size"),
                parent.alias("digest"))
            widest = -(-widest // fanout)

    def roots(self) -> DataFrame:
        """``tree`` and the ``digest`` that remains of it."""
        tops = [level.where("size = 1").select("tree", "digest") for level in self.levels]
        out = tops[0]
        for top in tops[1:]:
            out = out.union(top)
        return out

    def paths(self) -> DataFrame:
        """The leaves with ``path``: what lies ``before`` and ``after`` each node on the way to the root."""
        step = F.array(F.struct("before", "after"))
        paths = self.levels[-1].withColumn("path", F.slice(step, 1, 0))
        for level in reversed(self.levels[:-1]):
            above = paths.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("path").alias("_above"))
            up = (F.col("tree") == F.col("_tree")) & ((F.col("place") / self.fanout).cast("long") == F.col("_place"))
            path = F.when(F.col("size") == 1, F.slice(step, 1, 0)).otherwise(F.concat(step, "_above"))
            paths = level.join(above, up, "left").withColumn("path", path).drop("_tree", "_place", "_above")
        return paths.drop("before", "after")


def fold(leaf: Column | str, path: Column | str) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda done, step: hash_text(hex_text(step["before"]), done, hex_text(step["after"])))


def proof_digest(path: Column | str) -> Column:
    """Digest of all siblings on a path, from the leaf to the root."""
    return hash_text(F.array_join(F.transform(path, lambda step: hex_text(F.concat(step["before"], step["after"]))), ""))


def manifest(rows: DataFrame, group: str, order: Sequence[str], fanout: int = 3) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``, the siblings from each row's ``leaf`` to the root.

    ``rows`` has ``leaf`` (a hexadecimal digest), ``group`` and ``order``; other
    columns are kept. Missing groups form one group, which comes first. Rows
    equal in ``order`` follow their digests. An empty table gives no rows.
    """
    if fanout < 2:
        raise ValueError("a node has at least two children")
    scratch = Scratch(rows.sparkSession, "merkle_manifest")
    # A missing group differs from every named one and sorts before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    # Rows are read once; from here on, texts stay behind.
    keys = {f"order{k}": F.col(c) for k, c in enumerate(order)}
    leaves = scratch.keep(rows.select(F.struct(*[F.col(c) for c in rows.columns]).alias("row"), tree.alias("tree"),
                                      F.unhex("leaf").alias("digest"), *[c.alias(k) for k, c in keys.items()]), "leaves")
    placed = numbered(leaves, "tree", [*keys, "digest"], scratch, "ordered").drop(*keys)
    groups = Forest(placed, fanout, scratch, "level")
    subroots = groups.roots().select(F.lit("").alias("tree"), F.col("tree").alias("named"), "digest")
    top = Forest(numbered(subroots, "tree", ["named"], scratch, "subroots"), fanout, scratch, "top")
    ends = top.paths().select("named", hex_text(F.col("digest")).alias("subroot"), F.col("path").alias("_end"))
    root = top.roots().select(hex_text(F.col("digest")).alias("root"))
    joined = groups.paths().join(ends.crossJoin(root), F.col("tree") == F.col("named"))
    return joined.select("row.*", "subroot", "root", F.concat("path", "_end").alias("path"))


def checked_copies(docs: DataFrame, copy: str = "copy") -> DataFrame:
    """The manifest of ``docs`` by source, and whether each row's ``copy`` of its text agrees with it.

    A leaf covers ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``.
    ``folded_root`` follows from the copy and the original siblings; ``verified``
    tells whether it is the root. A row without text has a copy without text.
    """
    own = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = docs.select("doc_id", "source", record_digest(*own, F.col("text")).alias("leaf"),
                       record_digest(*own, F.col(copy)).alias("copied"))
    proved = manifest(rows, "source", ["doc_id"]).withColumn("folded_root", fold("copied", "path"))
    return proved.select("doc_id", "leaf", "subroot", "root", proof_digest("path").alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
