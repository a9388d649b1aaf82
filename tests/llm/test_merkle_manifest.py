"""The Merkle manifest against hashing by hand. All texts are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm import merkle_manifest as mm

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, copy string, size string, tree int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row, text):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def climb(nodes, fanout):
    """(root, proofs) of a list of digests; a proof lists (left, right) siblings per level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            start = place - place % fanout
            proofs[k].append(("".join(nodes[start:place]), "".join(nodes[place + 1 : start + fanout])))
            at[k] = place // fanout
        nodes = [sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


def expected(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in order:
        members = sorted(groups[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r, r[4])))
        trees[source] = (members, *climb([leaf_of(r, r[4]) for r in members], fanout))
    root, tops = climb([trees[s][1] for s in order], fanout)
    out = []
    for source, top in zip(order, tops):
        members, subroot, proofs = trees[source]
        for row, proof in zip(members, proofs):
            folded = leaf_of(row, row[5])
            for left, right in proof + top:
                folded = sha(left + folded + right)
            out.append((row[0], leaf_of(row, row[4]), subroot, root, sha("".join(a + b for a, b in proof + top)), folded, folded == root))
    return sorted(out, key=str)


def rows():
    sizes = {None: 4, "": 1, "é": 29, "a": 3, "z": 10}
    out, number = [], 100
    for source, size in sizes.items():
        for _ in range(size):
            number -= 1
            text = None if number % 11 == 0 else "" if number % 7 == 0 else f"line {number}\nñandú\n" * (number % 4)
            copy = text.replace("\n", "") if text is not None and number % 2 else text
            out.append((number, source, None if number % 5 == 0 else "es", number, text, copy, "wide", 3))
    return [*out, out[0], (None, "a", None, None, None, None, None, None)]


def test_manifest_equals_hashing_by_hand(spark):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(5)
    got = sorted((tuple(r) for r in mm.checked_copies(docs).collect()), key=str)
    assert got == expected(rows(), 3)
    assert {r[-1] for r in got} == {True, False}


@pytest.mark.parametrize("fanout", [2, 4])
def test_other_widths(spark, fanout):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(5)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    proved = mm.manifest(docs.withColumn("leaf", mm.record_digest(*fields)), "source", ["doc_id"], fanout)
    assert {"size", "tree", "copy"} < set(proved.columns)
    got = proved.select("doc_id", "leaf", "subroot", "root", mm.proof_digest("path"), mm.fold("leaf", "path")).collect()
    assert sorted((tuple(r[:5]) for r in got), key=str) == sorted((r[:5] for r in expected(rows(), fanout)), key=str)
    assert all(r[5] == r["root"] for r in got)


def test_empty_and_single_tables(spark):
    assert mm.checked_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    one = mm.checked_copies(spark.createDataFrame(rows()[:1], SCHEMA)).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["proof_sha256"] == sha("")
