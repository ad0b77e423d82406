"""Exact copies, importance resampling and hard negatives against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from kitchen_ledger.llm import exact_copies, hard_negatives, resampling
from tests.llm.conftest import SCHEMA, corpus


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_copies_share_the_document_that_stays(spark, docs, keep):
    # a large group of copies in many parts of the input, some in upper case, one text that only shares its start
    same = "Same start of the text " * 5
    more = [(7000 + k, same.upper() if k % 3 else same, "en", "a", 1, "x", 7, 8, 9) for k in range(300)]
    more += [(8000, same + "!", "en", "a", 1, "x", 7, 8, 9), (8001, "É", None, None, 1, "x", 7, 8, 9), (8002, "é", None, None, 1, "x", 7, 8, 9)]
    rows = corpus() + more
    got = exact_copies.copy_groups(spark.createDataFrame(rows, SCHEMA).repartition(9), keep=keep).collect()
    ids = defaultdict(list)
    for row in rows:
        ids[lower(row[1])].append(row[0])
    pick = min if keep == "smallest" else max
    want = Counter()
    for text, members in ids.items():
        stays = pick((m for m in members if m is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        want.update((m, stays, len(members), digest) for m in members)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    kept = [r for r in got if r.kept]
    assert len(kept) == len(ids) and all(r.doc_id == r.keep_id for r in kept)


def test_no_copies_in_an_empty_table(no_docs):
    assert exact_copies.copy_groups(no_docs).count() == 0
    with pytest.raises(ValueError):
        exact_copies.copy_groups(no_docs, keep="first")


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    runs = [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), Counter(crc32(run.encode()) % 10_000 for run in runs)


def test_documents_are_drawn_by_exact_weights(spark, docs):
    target = ["silver garden walking after bright", None, "", "Stone, stone; STONE: stone"]
    got = resampling.with_draw(resampling.with_importance(docs, spark.createDataFrame([(t,) for t in target], "text string")), "doc_id", percent=30)
    source, wanted = Counter(), Counter()
    for row in corpus():
        source += plain_features(row[1])[1]
    for text in target:
        wanted += plain_features(text)[1]
    s, t = source.total() + 10_000, wanted.total() + 10_000
    rows = []
    for row in corpus():
        words, features = plain_features(row[1])
        weight = sum(n * math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b, n in features.items())
        ident = "" if row[0] is None else row[0]
        noise = int(hashlib.sha256(f"42:{ident}".encode()).hexdigest()[:8], 16)
        rows.append((row[0], words, features.total(), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))))
    found = got.collect()
    assert Counter((r.doc_id, r.n_words, r.n_features, r.weight, r.score) for r in found) == Counter(rows)
    long_enough = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    drawn = sorted((r["rank"], r.doc_id) for r in found if r["rank"] is not None)
    assert drawn == [(k + 1, r[0]) for k, r in enumerate(long_enough[: len(long_enough) * 30 // 100])]


def test_features_cross_the_parts_of_a_long_text():
    rng = random.Random(4)
    text = " ".join(str(rng.randrange(50_000)) for _ in range(400_000))
    found = list(resampling.buckets(text.encode()))
    assert len(found) > 1 and Counter(np.concatenate([b for _, b in found]).tolist()) == plain_features(text)[1]


def test_resampled_documents_keep_their_columns(docs, no_docs):
    drawn = resampling.resample(docs.withColumn("weight", F.lit("old")), docs.limit(1), percent=50)
    assert set(docs.columns) < set(drawn.columns) and 0 < drawn.count() < docs.count()
    assert resampling.resample(no_docs, no_docs).count() == 0


def plain_negatives(rows):
    rows = [
        (i, label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)
    ]
    out = set()
    for anchor, own, vector in rows:
        if anchor % 10:
            continue
        scored = sorted({(-sum(a * b for a, b in zip(vector, other)), i, label) for i, label, other in rows if i != anchor})
        for positive, p, _ in [r for r in scored if r[2] == own][:5]:
            below = [r for r in scored if r[2] != own and 80 * -positive <= 100 * -r[0] <= 100 * -positive]
            out |= {(anchor, p, k + 1, i, -positive, -score) for k, (score, i, _) in enumerate(below[:5])}
    return out


@pytest.mark.parametrize("scale", [1.0, 3000.0])
def test_negatives_fill_the_windows_below_the_positives(spark, scale):
    rng = random.Random(9)
    rows = [(k, rng.randrange(3), [scale * (rng.random() - 0.2) for _ in range(4)]) for k in range(400)]
    # ties: many rows with one vector and different labels; a shorter vector and an empty one
    rows += [(k, k % 4, [scale * 0.5] * 4) for k in range(-60, 0)] + [(500, 1, [scale]), (510, 1, [])]
    rows += [(520, None, [1.0] * 4), (530, 1, None), (540, 1, [1.0, None]), (550, 1, [float("nan")]), (560, 1, [float("inf")] * 4), (None, 1, [1.0])]
    rows += [rows[10], rows[11]]
    df = spark.createDataFrame(rows, "k long, kind int, v array<float>").withColumn("score", F.lit("x")).repartition(7)
    want = plain_negatives([(r.k, r.kind, r.v) for r in df.collect()])
    got = hard_negatives.mine(df, F.col("k") % 10 == 0, "k", "kind", "v").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_no_negatives_without_anchors_or_rows(spark):
    none = spark.createDataFrame([(1, 1, [1.0]), (2, 2, [1e30]), (3, 1, [1.0])], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine(none, F.col("vec_id") == 5).count() == 0
    assert hard_negatives.mine(none, F.lit(True)).count() == 0
    assert hard_negatives.mine(none.limit(0), F.lit(True)).count() == 0
