"""Mixing, near-duplicates, sharding and quality rules against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from kitchen_ledger.llm import mixing, quality, sharding, simhash
from kitchen_ledger.llm.corpus import word_count
from tests.llm.conftest import corpus, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_word_count_under_both_sql_dialects(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(None,), ("",), (" \n",), (" two\twords ",)], "text string")
        assert [r[0] for r in df.select(word_count(F.col("text"))).collect()] == [0, 0, 0, 2]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    rng = random.Random(5)
    rows = [(k, f"s{rng.randrange(5)}" if k % 9 else None, rng.randrange(2000)) for k in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix(df, "size", ["doc_id"]).collect()
    again = mixing.mix(df.repartition(7), "size", ["doc_id"]).collect()
    assert {r.doc_id: r.copies for r in got} == {r.doc_id: r.copies for r in again}
    size = Counter()
    for _, source, n in rows:
        size[source] += n
    # shares by weight; what is beyond twice a source's size goes to the others
    weight = dict(zip(sorted(size, key=lambda s: (s is None, s)), [3, 1, 2] * 2))
    target, free, left = {}, dict(weight), 1.5 * sum(size.values())
    while True:
        unit = left / sum(free.values())
        full = [s for s in free if free[s] * unit > 2 * size[s]]
        if not full:
            break
        for s in full:
            target[s] = 2 * size[s]
            left -= target[s]
            del free[s]
    target |= {s: w * unit for s, w in free.items()}
    taken = Counter()
    for r in got:
        assert 0 <= r.copies <= 2 and r.target == pytest.approx(target[r.source]) and r.source_size == size[r.source]
        taken[r.source] += r.copies * r.size
    assert all(taken[s] == pytest.approx(target[s], rel=0.01) for s in size)


def test_longer_documents_are_taken_more_often(spark):
    df = spark.range(4000).select("id", F.lit("a").alias("source"), F.when(F.col("id") % 2 == 0, 50).otherwise(500).alias("size"))
    got = mixing.mix(df, "size", ["id"], share=0.4).groupBy("size").agg(F.avg("copies")).collect()
    share = dict(map(tuple, got))
    assert share[500] == pytest.approx(2 * share[50], rel=0.15)


def test_mixed_documents_keep_their_columns(docs, no_docs):
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixing.mix_documents(no_docs).count() == 0
    assert set(map(tuple, mixed.collect())) <= set(map(tuple, docs.collect()))


def plain_fingerprint(text):
    w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = words(w)
    grams = [" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, radius):
    left, groups = set(values), []
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            x = todo.pop()
            group.add(x)
            near = {y for y in left if bin(x ^ y).count("1") <= radius}
            left -= near
            todo += near
        groups.append(group)
    return groups


def test_fingerprints_are_majorities_of_shingle_hashes(docs):
    got = docs.select("text", simhash.fingerprint()("text").alias("fp")).collect()
    assert all(r.fp % (1 << 64) == plain_fingerprint(r.text) for r in got)


@pytest.mark.parametrize("large", [simhash.LARGE_BUCKET, 3])
def test_links_connect_all_fingerprints_within_the_radius(spark, large):
    rng = random.Random(large)
    values = {0, (1 << 64) - 1}
    for _ in range(40):
        x = rng.getrandbits(64)
        for _ in range(rng.choice([1, 3, 40])):
            values.add(x)
            for bit in rng.sample(range(64), rng.randrange(1, 6)):
                x ^= 1 << bit
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    fps = spark.createDataFrame([(v,) for v in signed.values()], "fp long")
    links = [(a % (1 << 64), b % (1 << 64)) for a, b in simhash.close_fingerprints(fps, 3, large).collect()]
    reached = {v: v for v in values}

    def root(v):
        while reached[v] != v:
            v = reached[v]
        return v

    for a, b in links:
        reached[root(a)] = root(b)
    got = defaultdict(set)
    for v in values:
        got[root(v)].add(v)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, plain_groups(values, 3)))


def test_one_document_of_each_group_stays(docs, no_docs):
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns and simhash.one_of_each_group(no_docs).count() == 0
    groups = plain_groups({plain_fingerprint(r[1]) for r in corpus()}, 3)
    of = {fp: k for k, group in enumerate(groups) for fp in group}
    ids = defaultdict(list)
    for r in corpus():
        ids[of[plain_fingerprint(r[1])]].append(r[0])
    want = sorted(min((x for x in i if x is not None), default=-1) for i in ids.values())
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == want


def test_shards_are_even_gapless_and_mostly_stay_when_one_is_added(spark):
    df = spark.range(10_007).select((F.when(F.col("id") % 3 == 0, 5).otherwise(F.col("id"))).alias("k"), F.col("id").alias("slot"))
    shards = {}
    for n in (10, 11):
        got = sharding.shard_rows(df.withColumn("v", F.col("slot")), "k", shards=n).toPandas()
        sizes = got.groupby("shard").slot.agg(["min", "max", "count", "nunique"])
        assert len(sizes) == n and sizes["count"].max() - sizes["count"].min() <= 1
        assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
        shards[n] = got[got.k != 5].set_index("v").shard
    assert (shards[10] == shards[11].reindex(shards[10].index)).mean() > 0.5


def test_sharding_takes_odd_rows(docs, no_docs):
    got = sharding.shard_rows(docs, "doc_id", shards=4)
    assert sorted(got.groupBy("shard").count().toPandas()["count"]) == sorted(len(corpus()) // 4 + (k < len(corpus()) % 4) for k in range(4))
    assert sharding.shard_rows(no_docs, "doc_id").count() == 0


def plain_counts(text):
    text, w = text or "", words(text)
    windows = Counter(zip(w, w[1:], w[2:]))
    inside = {k + d for k, win in enumerate(zip(w, w[1:], w[2:])) if windows[win] > 1 for d in range(3)}
    lines = [x for x in text.split("\n") if words(x)]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)


@pytest.mark.parametrize("text", [None, "", " \n", "a b c a b c", "x\nx\n\n y #\x0b|\u3000 z", "é a\na b c d a b c\nx", "a " * 9])
def test_quality_counts(text):
    assert quality.measures(text)[:5] == plain_counts(text)


def test_quality_counts_of_texts_longer_than_a_block():
    rng = random.Random(2)
    text = " ".join(str(rng.randrange(60_000)) for _ in range(250_000))
    assert quality.measures(text)[:5] == plain_counts(text)


def test_junk_goes_and_ordinary_documents_stay(spark, docs, no_docs):
    rows = docs.where("n_chars > 300").limit(40).collect()
    # made-up junk: every word followed by symbols
    junk = [r.asDict() | {"doc_id": 1000 + k, "text": " ".join(f"{w}###" for w in r.text.split())} for k, r in enumerate(rows[:5])]
    mixed = docs.unionByName(spark.createDataFrame([tuple(j.values()) for j in junk], docs.schema))
    kept = quality.good_documents(mixed)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and not ids & set(range(1000, 1005))
    failing = {r[0] for r in corpus() if len(words(r[1])) < 50 or 2 * plain_counts(r[1])[4] > len(words(r[1]))}
    assert ids == {r[0] for r in corpus()} - failing
    assert quality.good_documents(no_docs).count() == 0


def test_clean_text_in_a_rare_language_stays(spark, docs):
    rng = random.Random(12)
    # made-up words in Cyrillic letters
    text = lambda: " ".join("".join(rng.choice("абвгдежзиклмнопрст") for _ in range(rng.randint(2, 9))) for _ in range(80))
    rare = [(2000, text(), "ru"), (2001, text(), None)] + [(2100 + k, text(), "bg") for k in range(40)]
    # made-up junk: symbols behind every word
    rare += [(3000, text().replace(" ", "### "), "bg"), (3001, sentence(rng, "en", 80).replace(" ", "### "), None)]
    big = spark.range(10).select((F.col("id") + 5000).alias("doc_id"), F.lit(sentence(rng, "en", 60_000)).alias("text"), F.lit("en").alias("lang"))
    rows = docs.select("doc_id", "text", "lang").union(big).union(spark.createDataFrame(rare[:2], "doc_id long, text string, lang string"))
    judged = lambda df: {r.doc_id: r for r in quality.judged(df, ["doc_id"]).where("doc_id between 2000 and 4000").collect()}
    got = judged(rows)
    assert all(got[k].kept and got[k].class_distance is None for k in (2000, 2001))
    got = judged(rows.union(spark.createDataFrame(rare[2:], "doc_id long, text string, lang string")))
    assert {k for k, r in got.items() if not r.kept} == {3000, 3001} and got[2100].class_distance < 0.1


def test_distance_is_zero_for_equal_and_one_for_disjoint_counts():
    d = quality.distance(np.array([[2, 4, 0], [0, 0, 3]]), np.array([1, 2, 0]))
    assert d == pytest.approx([0, 1])
