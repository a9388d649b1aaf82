"""Corpus operators against brute-force answers on small rows. All texts are made up for the tests."""

import hashlib
import os
import random
import textwrap
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (byte_pairs, fingerprints, kd_shards, licence_rules, line_rules, mixing, near_duplicates,
                          ngram_quality, repeated_strings, repeated_units)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, bucket string, spans int"
WORDS = "amber birch cloud dune ember frost grove haze inlet jade knoll lagoon marsh nectar opal prairie quartz reef".split()


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + (". " if pick.random() < 0.1 else "") for _ in range(n)) + "."


def rows():
    base = prose(1, 300)
    edited = base.split(" ")
    edited[150] = "changed"
    texts = {0: base, 1: base, 2: " ".join(edited), 3: prose(2, 80), 4: None, 5: "", 6: " \n\t ", 7: "one", 8: "one", 9: "é" * 700,
             10: prose(3, 5000), 11: prose(4, 60) + " " + prose(5, 40) + " " + prose(6, 60),
             12: prose(7, 60) + " " + prose(5, 40) + " " + prose(8, 60), 13: "again " * 90, 14: "<|endoftext|> it's  here\n\n"}
    out = [(k, t, None if k == 3 else "en", None if k % 5 == 0 else f"s{k % 3}", None, "x", "y", k) for k, t in texts.items()]
    return [*out, out[3], (None, prose(9, 30), None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_line_statistics(docs, nothing):
    got = by_id(line_rules.clean_lines(docs))
    assert (got[13]["n_words"], got[13]["n_repeat_words"], got[13]["base_failed"]) == (90, 90, True)
    assert got[0]["kept"] and not got[4]["kept"] and got[4]["n_words"] == 0
    assert line_rules.clean_lines(nothing).count() == 0
    menu = "home | news | about | contact | jobs\n"
    stats = line_rules.line_statistics(menu * 2 + "A sentence with a few words.\n", line_rules.LineRules())
    assert stats[3] == 1 and stats[6] == 2 and stats[8] == "A sentence with a few words.\n"


def test_mix_meets_targets(docs, nothing):
    mix = mixing.SourceMix(docs, mixing.Mix(block_words=4))
    got = mix.amounts(docs).toPandas()
    assert (got.taken <= 2 * got["size"]).all()
    per_source = got.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert per_source.target.sum() == pytest.approx(1.5 * per_source["size"].sum())
    assert ((per_source.taken - per_source.target).abs() <= 0.02 * per_source.target + 84).all()
    words = mix.documents(docs).select(F.sum(mixing.count_words(F.col("text")))).first()[0]
    assert words == got.taken.sum()
    assert mixing.SourceMix(nothing).amounts(nothing).count() == 0


def test_blocks_go_to_the_highest_quotients(spark):
    votes = [("big", k, 400_000.0 / 5 + k) for k in range(5)] + [(f"tiny{k:04}", 0, 20.0) for k in range(3000)] + [(None, 0, 777.0)]
    got = mixing.apportion(spark.createDataFrame(votes, "source string, shard long, votes double"), mixing.Mix()).collect()
    seats = round(sum(v for _, _, v in votes) / mixing.Mix().block_words)
    quotients = sorted((-v / (s + 0.5), name is None, name or "", shard) for name, shard, v in votes for s in range(int(v / 10) + 2))
    expected = {(name, shard): 0 for name, shard, _ in votes}
    for _, missing, name, shard in quotients[:seats]:
        expected[None if missing else name, shard] += 1
    assert {(r["source"], r["shard"]): r["blocks"] for r in got} == expected


def test_repeated_rows_share_what_the_mix_takes(spark):
    rows = [(k, prose(k, 100), "a") for k in range(100)] + [(1000, prose(1000, 100), "b")] * 300 + [(2000, prose(7, 50), "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.SourceMix(docs).amounts(docs).toPandas()
    per_source = got.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert ((per_source.taken - per_source.target).abs() <= 0.02 * per_source.target).all()


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(docs, nothing, size):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = {r[0]: shingles(r[1]) for r in rows() if r[0] is not None}
    smallest = {k: k for k in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = near_duplicates.NearDuplicates(docs, near_duplicates.MinHash(shingle_words=size))
    got = by_id(found.rows())
    assert {k: got[k]["component_id"] for k in sets} == smallest
    assert {k: got[k]["n_shingles"] for k in sets} == {k: len(s) for k, s in sets.items()}
    assert found.kept_documents().columns == docs.columns
    assert near_duplicates.NearDuplicates(nothing).rows().count() == 0


def test_bucket_of_unlike_texts_is_compared_in_bounded_groups(spark):
    members = spark.range(5000).selectExpr("7L bucket", "5000L size", "4999L asking", "id node", "id component", "0L main")
    groups = near_duplicates.pairs_of_blocks(members).groupBy("bucket", "asking_block", "block")
    sizes = groups.agg(F.sum(F.col("asks").cast("int")).alias("asks"), F.count(F.lit(1)).alias("n"),
                       F.sum((~F.col("asks")).cast("long")).alias("asked")).toPandas()
    assert (sizes.asks * sizes.asked).sum() == 4999 * 5000
    assert sizes.n.max() < 2.4 * near_duplicates.BLOCK_MEMBERS


@pytest.mark.parametrize("block_members", [1024, 8])
def test_large_group_of_near_copies_keeps_links_beyond_the_centres(spark, monkeypatch, block_members):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", block_members)
    # Every copy changes its own words, so copies are closer to the original than to one another.
    words = [f"w{k}" for k in range(200)]
    texts = [(0, " ".join(words))]
    for k in range(1, 80):
        pick = random.Random(k)
        changed = [f"c{k}x{i}" if pick.random() < 0.045 else w for i, w in enumerate(words)]
        texts.append((k, " ".join(changed)))
    sets = {k: set(zip(t.split(), t.split()[1:])) for k, t in texts}
    linked, frontier = {0}, {0}
    while frontier:
        frontier = {b for a in frontier for b in sets if b not in linked and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
        linked |= frontier
    got = near_duplicates.NearDuplicates(spark.createDataFrame(texts, "doc_id long, text string"), near_duplicates.MinHash(2)).rows()
    assert {r["doc_id"] for r in got.collect() if r["component_id"] == 0} == linked


def test_shards_are_even_and_gapless(spark, nothing):
    texts = [(k, prose(k % 150, 20 + k % 90), "en") for k in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    for shards in (1, 3, 8):
        got = kd_shards.shard_documents(docs, shards).toPandas()
        sizes = got.groupby("shard")["size"].sum()
        assert len(sizes) == shards and sizes.max() <= 1.1 * sizes.mean()
        assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard").slot)
    assert kd_shards.shard_documents(nothing).count() == 0


def test_small_groups_of_equal_texts_share_a_shard(spark):
    texts = [(k, prose(k // 2, 100 + k // 2), "en") for k in range(400)]
    got = kd_shards.shard_documents(spark.createDataFrame(texts, "doc_id long, text string, lang string")).toPandas()
    assert (got.groupby("text_crc32").shard.nunique() == 1).all()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() <= 1.1 * sizes.mean()


def test_licences(spark, docs):
    texts = [(1, "Some prose.\nReleased under the MIT License."), (2, licence_rules.SENTENCES["mit-grant"] + "\n\n" + licence_rules.SENTENCES["mit-condition"]),
             (3, "A permission slip."), (4, licence_rules.SENTENCES["mit-condition"]), (5, None),
             (6, " ".join(licence_rules.SENTENCES[f"bsd-{k}"] for k in ("grant", "source", "binary", "names")))]
    got = by_id(licence_rules.scan_licences(spark.createDataFrame(texts, "doc_id long, text string")))
    assert {k: r["licences"] for k, r in got.items()} == {1: ["MIT"], 2: ["MIT"], 3: [], 4: [], 5: [], 6: ["BSD-3-Clause"]}
    assert licence_rules.scan_licences(docs).count() == docs.count()


def test_every_licence_rule_matches_its_own_sentences(spark):
    notices = [" ".join(licence_rules.SENTENCES[k] for k in rule) for _, _, rule in licence_rules.RULES]
    texts = [(width * 100 + k, textwrap.fill(notice, width, break_long_words=False, break_on_hyphens=False) + "\n\nOther text.")
             for k, notice in enumerate(notices) for width in (1, 30, 60, 69, 72, 78, 5000)]
    got = by_id(licence_rules.scan_licences(spark.createDataFrame(texts, "doc_id long, text string")))
    assert {k: r["licences"] for k, r in got.items()} == {k: [licence_rules.RULES[k % 100][0]] for k, _ in texts}


def left_over(texts, size):
    """Bytes not covered by a string of ``size`` bytes that starts earlier, per document."""
    seen, out = set(), {}
    for doc, text in texts:
        body = (text or "").encode()
        covered = bytearray(len(body))
        for at in range(len(body) - size + 1):
            if body[at : at + size] in seen:
                covered[at : at + size] = b"\1" * size
            seen.add(body[at : at + size])
        out[doc] = bytes(b for b, c in zip(body, covered) if not c)
    return out


def test_repeated_strings_equal_brute_force(docs, nothing):
    unique = {r[0]: r[1] for r in rows() if r[0] is not None}
    expected = left_over([*sorted(unique.items()), (None, rows()[-1][1])], 100)
    found = repeated_strings.RepeatedStrings(docs)
    got = found.rows().collect()
    assert len(got) == docs.count()
    assert all(r["kept_sha256"] == hashlib.sha256(expected[r["doc_id"]]).hexdigest() for r in got)
    texts = by_id(found.documents())
    assert all((texts[k]["text"] or "") == t.decode("utf-8", "ignore") for k, t in expected.items())
    assert repeated_strings.RepeatedStrings(nothing).rows().count() == 0


def test_filtered_texts_are_cut_once(spark):
    passage = " ".join(f"word{n}" for n in range(40))
    docs = spark.createDataFrame([(1, passage), (2, f"then {passage}"), (3, passage)], "doc_id long, text string")
    left = repeated_strings.RepeatedStrings(docs).documents().where(F.length(F.trim("text")) > 0)
    assert left._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {1: passage, 2: "then "}


def test_comparing_a_bucket_takes_little_memory():
    """Random bytes stand for text."""
    rng, rows = np.random.default_rng(1), []
    for doc in range(repeated_strings.BUCKET_BYTES >> 17):
        text, begin, length, anchor, digest = repeated_strings.cut_segments([rng.bytes(1 << 17)], 100)
        rows.append([0, False, *(c.tobytes() for c in (text + doc, begin, length.astype(np.int32), anchor, digest))])
    table = pa.table([pa.array(c) for c in zip(*rows)], repeated_strings.PACKED)
    tracemalloc.start()
    try:
        assert repeated_strings.compare_segments(table).num_rows == 0
        assert tracemalloc.get_traced_memory()[1] < 16 << 20
    finally:
        tracemalloc.stop()


def test_maximal_repeats_name_all_occurrences():
    shared = prose(20, 30).encode()
    bodies = [b"left one " + shared + b" end", b"other start " + shared + b" stop", shared]
    found = list(repeated_strings.maximal_repeats([repeated_strings.Segment(k, 0, b) for k, b in enumerate(bodies)], 100))
    assert (len(shared), [(0, 9), (1, 12), (2, 0)]) in [(n, sorted(p)) for n, p in found]


def test_fingerprints(docs, nothing):
    order = sorted((r for r in rows() if r[0] is not None), key=lambda r: -r[0])
    got = fingerprints.compare_versions(fingerprints.with_next_text(docs)).collect()
    assert len(got) == docs.count() and len({r["fingerprint"] for r in got if r["doc_id"] in (0, 1)}) == 1
    text, following = order[0][1], order[1][1]
    half = len(text) // 2
    first = next(r for r in got if r["doc_id"] == order[0][0])
    assert first["edited_sha256"] == hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in got)
    texts = [prose(1, 900), prose(1, 400) + prose(2, 500), prose(1, 899) + " end", "", prose(3, 2000), prose(1, 900)]
    prints = fingerprints.Fingerprints(texts)
    sets = [set(fingerprints.piece_digests(t).tolist()) for t in texts]
    a, b = (k.ravel() for k in np.indices((len(texts), len(texts))))
    expected = [len(sets[i] & sets[j]) / len(sets[i] | sets[j]) if sets[i] | sets[j] else 1.0 for i, j in zip(a, b)]
    assert prints.likeness(a, b).tolist() == pytest.approx(expected)
    pieces = [prints.pieces[k] for k in (0, 1)]
    tables = prints.tables.pick(np.array([0])).minus(prints.tables.pick(np.array([1])))
    _, digests, signs = fingerprints.differences(pieces[:1], pieces[1:], tables)
    assert set(digests[signs > 0].tolist()) == sets[0] - sets[1] and set(digests[signs < 0].tolist()) == sets[1] - sets[0]
    assert fingerprints.compare_versions(fingerprints.with_next_text(nothing)).count() == 0


def test_next_text_of_any_ids(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BUCKET_DOCUMENTS", 2)
    pick = random.Random(3)
    ids = [-(1 << 63), (1 << 63) - 1, *range(40), *(pick.randrange(-(1 << 63), 1 << 63) for _ in range(300))]
    for own in (ids, [7], list(range(500)), [1 << 62] + list(range(300))):
        docs = spark.createDataFrame([(k, f"text {k}") for k in own], "doc_id long, text string")
        frames = fingerprints.zstandard.ZstdDecompressor()
        got = {r["doc_id"]: frames.decompress(r["next_text"]).decode() for r in fingerprints.with_next_text(docs).collect()}
        down = sorted(own, reverse=True)
        assert got == {k: f"text {n}" for k, n in zip(down, [*down[1:], down[0]])}
    unknown = spark.createDataFrame([(None, f"text {k}") for k in range(50)], "doc_id long, text string")
    following = [frames.decompress(r["next_text"]).decode() for r in fingerprints.with_next_text(unknown).collect()]
    assert sorted(following) == sorted(f"text {k}" for k in range(50))


def test_quality_on_held_out_documents(spark, docs):
    good = [(k, prose(k, 120), "en") for k in range(300)]
    bad = [(1000 + k, " ".join(w + "###" for w in prose(k, 120).split()), "en") for k in range(20)]
    all_rows = spark.createDataFrame([*good, *bad, (2000, None, None), (2001, "", "xx")], "doc_id long, text string, lang string")
    trusted = spark.range(200).withColumnRenamed("id", "doc_id")
    judge = ngram_quality.QualityClassifier(all_rows, trusted)
    kept = {r["doc_id"]: r["kept"] for r in judge.verdicts().collect()}
    assert sum(kept[k] for k in range(200, 300)) >= 98 and not any(kept[1000 + k] for k in range(20))
    assert kept[2000] and kept[2001] and judge.accepted(all_rows).count() == sum(kept.values())
    assert ngram_quality.QualityClassifier(docs, trusted.limit(0)).verdicts().where("kept").count() == docs.count()


def test_random_letters_are_rejected_in_any_alphabet(spark):
    words = "берег ветер город дорога закат камень лодка маяк остров парус река туман".split()
    letters = sorted(set("".join(words)))

    def text(seed, choose):
        pick = random.Random(seed)
        return " ".join(choose(pick) for _ in range(120))

    good = [(k, text(k, lambda p: p.choice(words)), "ru") for k in range(300)]
    scrambled = [(1000 + k, text(k, lambda p: "".join(p.choices(letters, k=p.randint(4, 7)))), "ru") for k in range(50)]
    long = [(2000, " ".join([good[250][1]] * 3000), "ru"), (2001, " ".join([scrambled[0][1]] * 3000), "ru"), scrambled[1], scrambled[1]]
    docs = spark.createDataFrame([*good, *scrambled, *long], "doc_id long, text string, lang string").repartition(3)
    judge = ngram_quality.QualityClassifier(docs, spark.range(200).withColumnRenamed("id", "doc_id"))
    kept = [r["doc_id"] for r in judge.verdicts().where("kept").collect()]
    assert not [k for k in kept if 1000 <= k < 2000 or k == 2001]
    assert 2000 in kept and sum(200 <= k < 300 for k in kept) >= 97
    assert sorted(r["doc_id"] for r in judge.accepted(docs).collect()) == sorted(kept)


def test_chances_after_any_context_add_up_to_one(spark):
    """Every n-gram over a small alphabet is priced; those with one context share one unit of probability."""
    from tidemark.llm.scratch import Scratch

    texts = spark.createDataFrame([("abcabdabcacb",), ("bcaabbcc",), (None,), ("",)], "text string")
    units = [10, *map(ord, "abc")]
    grams = [(a << 48 | b << 32 | c << 16 | d, 1) for a in units for b in units for c in units for d in [*map(ord, "abcd"), 0x4E2D]]
    priced = ngram_quality.price_ngrams(
        spark.createDataFrame(grams, "gram long, n long"), ngram_quality.count_ngrams(texts), Scratch(spark, "chances")).toPandas()
    sums = (2.0 ** -priced.bits).groupby(priced.gram // (1 << 16)).sum()
    assert len(sums) == 64 and np.allclose(sums, 1)


def test_bits_do_not_depend_on_which_ngrams_are_frequent(spark, docs, monkeypatch):
    trusted = spark.range(3).withColumnRenamed("id", "doc_id")
    scores = []
    for frequent in (1, 300, 1 << 22):
        monkeypatch.setattr(ngram_quality, "FREQUENT", frequent)
        scores.append(sorted((str(r["doc_id"]), r["bits"]) for r in ngram_quality.QualityClassifier(docs, trusted).scores.collect()))
    for other in scores[1:]:
        assert [k for k, _ in other] == [k for k, _ in scores[0]]
        assert [b for _, b in other] == pytest.approx([b for _, b in scores[0]], abs=0.01)


def test_repeated_units(docs, nothing):
    shared = "This sentence of more than ten words stands in both of the two texts."
    texts = docs.sparkSession.createDataFrame([(2, f"Second. {shared} End."), (1, f"First.\n{shared}\nEnd."), (3, None)], "doc_id long, text string")
    found = repeated_units.repeated_units(texts).collect()
    assert [(r["doc_id"], r["first_doc_id"]) for r in found] == [(2, 1)]
    cleaned = by_id(repeated_units.without_repeats(texts))
    assert shared not in cleaned[2]["text"] and shared in cleaned[1]["text"]
    assert repeated_units.repeated_units(nothing).count() == 0
    assert repeated_units.repeated_units(docs).where("doc_id = first_doc_id and start = first_start").count() == 0


def test_repeated_lines_of_short_sentences(spark):
    line = "Rain fell. Nobody came! Was it late? The lamps burned on."
    long = "The harbour master counted nine grey boats before the evening bell rang twice."
    texts = [(1, f"{line}\nx + 1\n!!! {long}\n***"), (2, f"Above.\n{line}\nx - 1\nBelow."), (3, f"Yes. {long} So.\n***\n{line.upper()}"),
             (4, f"Yes. {long} So.\nEnd.")]
    cleaned = by_id(repeated_units.without_repeats(spark.createDataFrame(texts, "doc_id long, text string")))
    assert {k: r["text"] for k, r in cleaned.items()} == {1: texts[0][1], 2: "Above.\nx - 1\nBelow.", 3: "Yes. So.\n", 4: "End."}


def test_byte_pairs_equal_the_tokenizer(docs, nothing):
    from tokenizers import Tokenizer

    path = byte_pairs.default_vocabulary()
    whole = Tokenizer.from_file(path)
    texts = {r[0]: r[1] or "" for r in rows()}
    for r in byte_pairs.decode_ids(byte_pairs.encode_texts(docs, path), path).collect():
        expected = whole.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert list(r["ids"]) == expected and r["text"] == texts[r["doc_id"]]
    codec = byte_pairs.BytePairCodec(open(path, encoding="utf-8").read())
    parts = ["'", "s", "'ll", " ", "  ", "\n", " ", "　", "é", "中", "0", "Qz", "!", "<|endoftext|>", "\t", "\r\n"]
    for seed in range(3000):
        pick = random.Random(seed)
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 25)))
        assert codec.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids
    assert byte_pairs.encode_texts(nothing, path).count() == 0


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    """Ids and whole rows may repeat; brute force decides which texts belong together."""
    pick = random.Random(5)
    texts = [prose(40 + k, pick.choice([30, 90, 200])) for k in range(12)]
    table = [(k, t) for k, t in enumerate(texts)] + [(100 + k, t + " end") for k, t in enumerate(texts[:6])]
    table += [table[0], table[3], (5, prose(90, 50)), (None, texts[7]), (None, prose(91, 50)), (200, None), (201, ""), (201, "")]
    docs = spark.createDataFrame(table, "doc_id long, text string").withColumn("row", F.lit("own")).repartition(3)
    kept = near_duplicates.NearDuplicates(docs).kept_documents()
    assert kept.columns == docs.columns
    rest = [(5, prose(90, 50)), (None, prose(91, 50)), (200, None), (201, ""), (201, "")]
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(
        map(str, spark.createDataFrame(table[:12] + rest, "doc_id long, text string").collect()))


def test_pipeline_stages_handle_odd_and_empty_tables(spark, docs, nothing, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    for table in (docs, nothing):
        table = table.select("doc_id", "text", "lang", "source", "n_chars")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            table = stage(spark, table, folder)
            assert table.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        corpus_pipeline.STAGES[-1][1](spark, table, folder).count()
