"""Archives, licenses, languages, lines, benchmark passages and URLs against plain Python."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from kitchen_ledger.llm import decontamination, language, licenses, lines, urls, warc
from tests.llm.conftest import WORDS, sentence


def test_archives_give_every_page_back(spark, tmp_path):
    big, small = "<p>é</p>" * 40_000, "x" * 99
    htmls = [big, None, "", small, small, big, "y" * 100, "y" * 100 + "\r\n\r\nWARC/1.1", big, "y" * 100]
    rows = [(k * 7 % 10, f"http://a/{k} \n", h) for k, h in enumerate(htmls)] + [(None, None, big), (3, None, "z")]
    folder = f"file://{tmp_path}/bundles"
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    first = defaultdict(lambda: 99)
    for i, _, h in rows:
        if i is not None and len((h or "").encode()) >= 100:
            first[h] = min(first[h], i)
    want = []
    for i, _, h in rows:
        raw, refers = (h or "").encode(), first[h] if h in first and first[h] != i else None
        want.append((i, len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if refers is not None else "response", refers, None if refers is not None else raw))
    got = warc.read_archives(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload").collect()
    assert Counter((*r[:5], r[5] and bytes(r[5])) for r in got) == Counter((*w[:5], w[5] or (b"" if w[5] == b"" else None)) for w in want)
    one = warc.read_archives(index.where("page_id = 7"), folder).collect()
    assert [r.page_id for r in one] == [7]
    # ordinary tools read the bundles as one stream and skip the seek table
    data = b"".join(
        zstandard.ZstdDecompressor().stream_reader(p.read_bytes(), read_across_frames=True).read() for p in (tmp_path / "bundles").glob("*.zst")
    )
    assert data.count(b"WARC-Record-ID") == len(rows)


def test_archives_of_several_frames_keep_large_ids(spark, tmp_path):
    rng = random.Random(14)
    texts = [rng.randbytes(150_000).hex() for _ in range(12)]
    # ids that floating point can't tell apart, beside null ones; each text is on two pages
    rows = [((1 << 60) + 2 * k + 1, None, texts[k % 12]) for k in range(24)] + [(None, "http://a", "short"), (None, None, texts[0])]
    folder = f"file://{tmp_path}/b"
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), folder)
    assert index.agg(F.max("frame")).first()[0] >= 1
    got = {(r.page_id, r.refers_to, r.payload and bytes(r.payload).decode()) for r in warc.read_archives(index, folder).collect()}
    first = lambda k: rows[k % 12][0]
    want = {(i, None if i == first(k) else first(k), text if i == first(k) else None) for k, (i, _, text) in enumerate(rows[:24])}
    assert got == want | {(None, None, "short"), (None, first(0), None)}


def test_no_pages_make_an_empty_archive(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, f"file://{tmp_path}/b"), f"file://{tmp_path}/b").count() == 0


def test_increasing_is_longest():
    rng = random.Random(3)
    for _ in range(50):
        pairs = list(enumerate(rng.sample(range(20), 8)))
        got = licenses._increasing(pairs)
        assert got == sorted(got, key=lambda p: p[1]) and set(got) <= set(pairs)
        best = max(n for n in range(9) for c in itertools.combinations(pairs, n) if all(a[1] < b[1] for a, b in zip(c, c[1:])))
        assert len(got) == best


def test_licenses_are_found_with_edits_and_repeats(spark):
    mit, known = licenses.TEMPLATES["mit"], licenses.TEMPLATES
    edited = mit.replace("associated", "related").replace("merge, ", "").upper()
    rows = [(1, f"intro text {edited} tail"), (2, "Released under the\nMIT license. Released under the MIT License!"), (3, " ".join(mit.split()[:60])),
            (4, None), (5, ""), (6, "the rights of all are reserved"), (7, "words " * 5000 + known["gpl-3.0-notice"])]
    got = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()
    assert {(r.doc_id, r.license) for r in got} == {(1, "mit"), (2, "mit-notice"), (7, "gpl-3.0-notice")}
    assert {r.doc_id: r.first_word for r in got} == {1: 2, 2: 0, 7: 5000}


@pytest.mark.parametrize("name", licenses.TEMPLATES)
def test_every_license_is_found_where_it_is_quoted_whole(name):
    text, known = licenses.TEMPLATES[name], licenses.templates(licenses.TEMPLATES)
    for quoted in (text, f"some words before {text} and after", f"{text}\n{text}"):
        assert {r["license"]: r["coverage"] for r in licenses.find_licenses(quoted, known)}.get(name) == 1


@pytest.mark.parametrize("text, wrong", [
    ("Licensed under CC BY 4.0.", "cc-by-nc-4.0-notice"), ("Licensed under CC BY-SA 4.0.", "cc-by-nc-4.0-notice"),
    ("This work is licensed under the GNU General Public License, version 2.", "gpl-3.0-notice"),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", "gpl-3.0-notice"),
    ("Licensed under the Apache License, Version 1.0.", "apache-2.0-notice"),
    (licenses.TEMPLATES["gpl-3.0-header"].replace("version 3", "version 2"), "gpl-3.0-header"),
])
def test_another_variant_or_version_is_another_license(text, wrong):
    assert wrong not in {r["license"] for r in licenses.find_licenses(text, licenses.templates(licenses.TEMPLATES))}


def test_common_license_families_are_known():
    forms = licenses.all_texts()
    known = licenses.templates(forms)
    found = lambda text: {r["license"] for r in licenses.find_licenses(text, known)}
    assert [name for name, texts in forms.items() if name not in found(f"before {texts[0]} after")] == []
    for text, want in {
        "This project is licensed under the MIT License.": "mit-notice", "Distributed under the BSD 3-Clause license": "bsd-3-clause-notice",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa-4.0-notice",
        "Licensed under CC BY 4.0.": "cc-by-4.0-notice", "SPDX-License-Identifier: MPL-2.0": "mpl-2.0-notice", "released under the GPLv3": "gpl-3.0-notice",
        "under the terms of the GNU Lesser General Public License, version 2.1": "lgpl-2.1-notice", "Released under the Unlicense": "unlicense-notice",
    }.items():
        assert found(text) == {want}
    assert found(forms["bsd-2-clause"][0]) == {"bsd-2-clause"} and found(forms["bsd-3-clause"][0]) == {"bsd-3-clause"}


def plain_path(scores, penalty):
    best = None
    for path in itertools.product(range(scores.shape[1]), repeat=len(scores)):
        value = sum(scores[k, p] for k, p in enumerate(path)) - penalty * sum(a != b for a, b in zip(path, path[1:]))
        best = max(best or (value, path), (value, path))
    return best[0]


def test_paths_are_the_best_ones():
    rng = np.random.default_rng(4)
    owner = np.repeat([0, 2, 3], [6, 1, 5])  # the second text has no words
    scores = rng.normal(size=(12, 3)) * 3
    path = language.best_paths(scores, owner, 4, 2.0)
    for text in (0, 2, 3):
        s, p = scores[owner == text], path[owner == text]
        assert s[range(len(s)), p].sum() - 2.0 * (np.diff(p) != 0).sum() == pytest.approx(plain_path(s, 2.0))


def test_languages_and_spans(spark, docs, no_docs):
    model = language.train(docs.select("doc_id", "lang", "text").where("lang in ('en', 'de')"))
    rng = random.Random(8)
    mixed = sentence(rng, "en", 30) + " " + sentence(rng, "de", 20)
    rows = spark.createDataFrame([(1, mixed), (2, None), (3, "12 34 !"), (4, ""), (5, sentence(rng, "de", 40)),
                                  (6, "😀 – “12” €\u00a0。")], "doc_id long, text string")
    got = {r.doc_id: r for r in language.with_language(rows, model, ["doc_id"]).collect()}
    assert [s.lang for s in got[1].spans] == ["en", "de"] and abs(got[1].spans[0].words - 30) <= 2
    assert got[5].lang_pred == "de" and got[5].score == 1
    assert all((got[k].lang_pred, got[k].score, got[k].spans) == ("und", 0, []) for k in (2, 3, 4, 6))
    assert language.train(no_docs) is None
    assert {r.lang_pred for r in language.with_language(rows, None, ["doc_id"]).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    rng = random.Random(13)
    # made-up words over other letters
    other = lambda n: " ".join("".join(rng.choice("kuaiow") for _ in range(rng.randint(3, 8))) for _ in range(n))
    rows = [(k, "en", sentence(rng, "en", 400)) for k in range(600)] + [(1000 + k, "xx", other(200)) for k in range(4)]
    labelled = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    new = spark.createDataFrame([(1, other(50)), (2, sentence(rng, "en", 50))], "doc_id long, text string")
    model = language.train(labelled, documents=100)
    predicted = lambda model: {r.doc_id: r.lang_pred for r in language.with_language(new, model, ["doc_id"]).collect()}
    assert predicted(model) == {1: "xx", 2: "en"}
    # two hundred more languages in another script leave the scores of these as they were
    more = [(5000 + k, f"l{k:03d}", "".join(rng.choice("бвгджз ") for _ in range(300))) for k in range(200)]
    wide = language.train(labelled.union(spark.createDataFrame(more, labelled.schema)), documents=100)
    old = [wide.langs.index(lang) for lang in model.langs]
    assert (wide.scores[:, old] == model.scores).all() and predicted(wide) == {1: "xx", 2: "en"}


def test_a_language_may_have_billions_of_documents(spark, monkeypatch):
    # the sampling rule on its own: a made-up size for which whole numbers would overflow
    sizes = spark.createDataFrame([("en", 10**10)], "lang string, size long")
    monkeypatch.setattr(language, "written", lambda df, job: sizes if df.columns == ["lang", "size"] else df)
    labelled = spark.createDataFrame([(1, "en", "a text")], "doc_id long, lang string, text string")
    assert language.train(labelled, documents=10**10).langs == ["en"]


def test_held_out_accuracy(spark, sf01):
    got = language.document_languages(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet"), "doc_id")
    assert got.where("held_out and text is not null").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_lines_of_many_sites_are_cut(spark):
    rng = random.Random(6)
    texts = [("\n".join(f"line {rng.randrange(30)}" if rng.random() < 0.8 else "" for _ in range(6)), f"s{rng.randrange(9)}") for _ in range(60)]
    rows = [(k, t, s if k % 7 else None, "old") for k, (t, s) in enumerate(texts)] + [(90, None, "s1", "old"), (91, "", "s1", "old")]
    rows.append(rows[5])
    sites = defaultdict(set)
    for _, text, site, _ in rows:
        for line in (text or "").split("\n"):
            if site:
                sites[line].add(site)
    want = Counter(
        (k, None if t is None else "\n".join(x for x in t.split("\n") if not x.strip() or len(sites[x]) < 5)) for k, t, _, _ in rows
    )
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lines_removed string")
    got = lines.without_boilerplate(df).collect()
    assert Counter((r.doc_id, r.text) for r in got) == want
    before = {k: t for k, t, _, _ in rows}
    lines_in = lambda text: 0 if text is None else text.count("\n") + 1 if text else 0
    assert all(r.lines_removed == lines_in(before[r.doc_id]) - lines_in(r.text) for r in got if r.text)
    assert any(r.lines_removed for r in got)
    assert lines.without_boilerplate(df.limit(0)).count() == 0


def test_benchmark_passages_are_found_with_substitutions(spark, docs):
    rng = random.Random(11)
    item = [f"w{rng.randrange(10**6)}" for _ in range(40)]
    swapped = [w if k % 9 else "other" for k, w in enumerate(item)]
    around = sentence(rng, "en", 50)
    texts = {201: " ".join(item), 202: f"{around} {' '.join(swapped).upper()}! {around}", 203: f"{around} {' '.join(item[10:26])}",
             204: f"{around} {' '.join(item[:9])} {around}", 205: " ".join(reversed(item)), 206: "word " * 300_000 + " ".join(item)}
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (None, " ".join(item)), (1, " ".join(item))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.words for r in decontamination.overlaps(rows, items).collect()}
    assert set(got) == {(d, 1) for d in (201, 202, 203, 206)} and got[201, 1] == 40 and got[203, 1] >= 16
    kept = decontamination.without_leaks(rows, items)
    assert kept.count() == rows.count() - 4
    assert decontamination.without_leaks(rows, items.limit(0)).count() == rows.count()


def test_passages_in_scripts_without_spaces_short_items_and_large_ids(spark, no_docs):
    rng = random.Random(21)
    # made-up runs of Chinese and Thai characters
    run = lambda first, last, n: "".join(chr(rng.randint(ord(first), ord(last))) for _ in range(n))
    chinese, thai, short = run("\u4e00", "\u9000", 60), run("\u0e01", "\u0e2e", 40), "nine small red boats left the old stone harbour"
    far = 2**60 + 1
    texts = [
        (far, run("\u4e00", "\u9000", 200) + chinese[:30] + "，" + chinese[30:] + run("\u4e00", "\u9000", 90)),
        (far + 2, f"x{thai}x"), (far + 4, run("\u4e00", "\u9000", 400)), (None, chinese),
        (5, f"Then “{short}” again"), (6, short.replace("red", "blue")), (7, short.replace("red", "blue").replace("old", "new")), (8, short[:30]),
        (9, run("\u4e00", "\u9000", (1 << 20) - 30) + chinese + run("\u4e00", "\u9000", 70)),
    ]
    items = spark.createDataFrame([(1, chinese), (2, thai), (3, short), (4, "then again the")], "item_id long, text string")
    rows = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    got = {(r.doc_id, r.item_id): r.words for r in decontamination.overlaps(rows, items).collect()}
    assert got == {(far, 1): 60, (far + 2, 2): 40, (None, 1): 60, (5, 3): 9, (6, 3): 9, (9, 1): 60}
    assert decontamination.overlaps(no_docs, items).count() == 0


@pytest.mark.parametrize("words", range(decontamination.SHORTEST_ITEM, 26))
def test_a_seed_fits_wherever_words_are_replaced(words):
    replaced = words - -(-words * round(100 * decontamination.AGREEMENT) // 100)
    passages = np.array([sum(1 << k for k in places) for places in itertools.combinations(range(words), replaced)])
    for seed in decontamination.SEEDS if words >= decontamination.LEAST_WORDS else decontamination.SHORT_SEEDS:
        for start in range(words - len(seed) + 1):
            passages = passages[passages & (int(seed[::-1], 2) << start) != 0]
    assert len(passages) == 0


def test_agreeing_stretch_is_the_longest():
    rng = np.random.default_rng(5)
    for _ in range(60):
        doc, item, shift = rng.integers(0, 2, 14), rng.integers(0, 2, 9), int(rng.integers(-4, 8))
        pairs = [doc[k + shift] == item[k] for k in range(9) if 0 <= k + shift < 14]
        want = max(j - i for i in range(len(pairs) + 1) for j in range(i, len(pairs) + 1) if 5 * sum(pairs[i:j]) >= 4 * (j - i))
        assert decontamination.agreeing_stretch(doc, item, shift)[0] == want


def test_url_rules_and_models(spark):
    rng = random.Random(9)
    name = lambda: "".join(rng.choice("abcdef") for _ in range(5))
    rows = [(k, f"https://{name()}.example.net/{'en' if k % 2 else 'de'}/{k}?q=1") for k in range(400)]
    odd = {1000: None, 1001: "no address", 1002: "http://A.NET", 1003: "x://NET/a#b", 1004: "http://example.com/de/1://x", 1005: "http://notexample.com/de/",
           1006: "http://b.org/fr/é?x", 1007: f"http://{name()}.b.org/en/12", 1008: "://"}
    df = spark.createDataFrame(rows + list(odd.items()) + rows[:1], "page_id long, url string").withColumn("rule", F.lit(1))
    got = {r.page_id: r for r in urls.judged(df).collect()}
    assert urls.judged(df).count() == 410 and urls.judged(df.limit(0)).count() == 0
    assert all((got[k].rule, got[k].verdict) == (("example.net/en/", "allow") if k % 2 else ("net/", "block")) for k, _ in rows)
    assert [(got[k].host, got[k].path, got[k].rule) for k in sorted(odd) if k != 1007] == [
        ("", "", None), ("", "", None), ("a.net", "", None), ("net", "/a", "net/"), ("example.com", "/de/1://x", "example.com/de/"),
        ("notexample.com", "/de/", None), ("b.org", "/fr/é", "org/fr/"), ("", "", None)]
    assert got[1007].verdict == "allow" and got[1000].verdict == "allow"


def test_url_models_see_queries_and_urls_without_a_scheme(spark):
    rng = random.Random(14)
    name = lambda: "".join(rng.choice("abcdef") for _ in range(5))
    # made-up addresses: what tells the two kinds apart stands in the query
    rows = [(k, f"http://{name()}.{'ok' if k % 2 else 'no'}/?{'article=read' if k % 2 else 'casino=spin'}") for k in range(300)]
    rows += [(1000, "http://abc.xy/?casino=spin"), (1001, "http://abc.xy/?article=read"), (1002, "abc.xy/?casino=spin")]
    rules = [("ok", "/", "allow"), ("no", "/", "block")]
    got = {r.page_id: r for r in urls.judged(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert got[1000].verdict == got[1002].verdict == "block" and got[1000].score == got[1002].score < got[1001].score
