"""The n-gram join against comparing all pairs. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from tidemark.llm import ngram_join as nj

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "i", "o", "u", "an", "er", "il")]


def prose(pick, n):
    return [pick.choice(WORDS) for _ in range(n)]


def made_up_texts():
    """Families of edited copies, chains of small steps, and unlike texts around one long passage."""
    pick = random.Random(4)
    passage, out = prose(pick, 60), []
    for _ in range(6):
        words = prose(pick, pick.choice([12, 70, 200]))
        for _ in range(12):
            words = list(words) if pick.random() < 0.6 else list(out[-1].split()) if out else words
            for _ in range(pick.choice([0, 1, 1, 2, 4])):
                words[pick.randrange(len(words))] = pick.choice(WORDS)
            out.append(" ".join(words))
    out += [" ".join(prose(pick, 40) + passage + prose(pick, 5)) for _ in range(40)]
    out += [" ".join(passage + prose(pick, k)) for k in range(12)]
    return out + [out[0].upper(), out[0].replace(" ", " \n"), None, "", " \t", "one", "ONE", "one two", "é " * 30, "again " * 400]


def components(texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    smallest = list(range(len(sets)))
    links = [(a, b) for a in smallest for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return {k: (len(s), smallest[k]) for k, s in enumerate(sets)}


@pytest.mark.parametrize("size, percent, common", [(5, 80, 20), (2, 60, 3)])
def test_components_equal_all_pairs(spark, monkeypatch, size, percent, common):
    monkeypatch.setattr(nj, "BLOCK_ROWS", 4)
    monkeypatch.setattr(nj, "WIDE_COLUMN", 3)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS size", "1 AS set_id", "text AS columns")
    got = nj.NgramJoin(docs.repartition(5), nj.JaccardJoin(size, percent, common_texts=common)).rows().collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == components(texts, size, percent)
    assert len(got) == len(texts)


def test_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string"
    rows = spark.createDataFrame([(3, "a b c d e f"), (3, "a b c d e f"), (2, "a b  c d e f"), (None, None)], schema)
    assert sorted(nj.NgramJoin(rows).rows().collect(), key=str) == sorted([(3, 2, 2), (3, 2, 2), (2, 2, 2), (None, 0, None)], key=str)
    assert nj.NgramJoin(spark.createDataFrame([], schema)).rows().count() == 0


def test_outlines_bound_what_two_rows_share(spark):
    from pyspark.sql import functions as F

    from tidemark.llm.ngram_join import most_shared, outline, unmarked

    rng = np.random.default_rng(5)
    pool = rng.integers(0, 1 << 63, 400).astype(np.uint64)
    pairs = [(np.unique(rng.choice(pool, 150)), np.unique(rng.choice(pool, n))) for n in (5, 80, 300)]
    rows = spark.createDataFrame([(outline(a), len(a), outline(b), len(b), len(np.intersect1d(a, b))) for a, b in pairs],
                                 "a array<long>, n_a long, b array<long>, n_b long, shared long")
    bound = most_shared(F.col("a"), unmarked(F.col("n_a"), F.col("a")), F.col("b"), unmarked(F.col("n_b"), F.col("b")))
    for (a, b), row in zip(pairs, rows.select("shared", bound.alias("bound")).collect()):
        bits_a, bits_b = ({int(x) % 1024 for x in side} for side in (a, b))
        assert row["bound"] == min(len(a) - len(bits_a - bits_b), len(b) - len(bits_b - bits_a)) >= row["shared"]
