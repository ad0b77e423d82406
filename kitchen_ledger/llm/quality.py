"""Quality rules for documents, by counts and by distribution divergence.

Plain rules reject very short texts and texts that mostly repeat themselves.
The others are judged by how far two histograms of the text, its character
classes and its common words, lie from those of the languages in the corpus.
A language's reference is the sum over its typical documents.  A document is
held against the reference of its own language, and one without a language label
against the nearest reference.  The distance is that of Jensen and Shannon, from
0 (equal) to 1.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchen_ledger.llm.corpus import table, word_blocks
from kitchen_ledger.session import written

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
#: Common words by language: articles, conjunctions, prepositions, pronouns, auxiliaries.
COMMON_WORDS = {
    "en": "the of and to a in is that for it was on are as with be at by this have from or an not which you were his her but".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec son aux ou".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me si".split(),
}
#: Character classes by the bytes of UTF-8 that open a character: lower case, capitals,
#: digits, white space, sentence marks, other ASCII, anything outside ASCII.
CLASSES = 7
#: A text is unlike its language when both distances are beyond these, or its
#: character classes alone are beyond the third.
CLASS_DISTANCE = 0.16
WORD_DISTANCE = 0.24
SURE_CLASS_DISTANCE = 0.27
#: Distances of texts with fewer words say little and are not judged.
LEAST_JUDGED_WORDS = 50
#: A language needs so many words to serve as a reference, however large the corpus is.
LEAST_REFERENCE_WORDS = 2_000

_MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "classes array<long>, common array<long>"
)
_SPACES = " \t\n\r\v\f"


def _byte_classes() -> np.ndarray:
    out = np.zeros((256, CLASSES), dtype=np.int64)
    for b in range(256):
        c = chr(b)
        if b >= 0xC0:
            out[b, 6] = 1
        elif b < 0x80:
            kinds = (c.islower(), c.isupper(), c.isdigit(), c in _SPACES, c in ".,;:?'\"()-", True)
            out[b, kinds.index(True)] = 1
    return out


_BYTE_CLASSES = _byte_classes()
_COMMON = sorted({w for words in COMMON_WORDS.values() for w in words})
_PLACES = {form.encode(): k for k, w in enumerate(_COMMON, 1) for form in (w, w.capitalize(), w.upper())}


def measures(text: str | None) -> tuple:
    """Words, characters in words, symbols, repeated lines, words in repeated
    three-word windows, character-class counts and common-word counts of a text.

    The first common-word count is that of all other words.
    """
    text = text or ""
    raw = text.encode()
    windows, tail, n = [np.array([], dtype=np.int64)], [], 0
    common = np.zeros(len(_COMMON) + 1, dtype=np.int64)
    classes = np.zeros(256, dtype=np.int64)
    for block in word_blocks(raw):
        n += len(block)
        places = np.fromiter(map(_PLACES.get, block, repeat(0)), dtype=np.int64, count=len(block))
        common += np.bincount(places, minlength=len(common))
        block = tail + block
        windows.append(np.fromiter(map(hash, zip(block, block[1:], block[2:])), dtype=np.int64))
        tail = block[-2:]
    for start in range(0, len(raw), 1 << 20):
        classes += np.bincount(np.frombuffer(raw[start : start + (1 << 20)], dtype=np.uint8), minlength=256)
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return (
        n,
        len(text) - sum(map(text.count, _SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated(np.concatenate(windows)),
        classes @ _BYTE_CLASSES,
        common,
    )


def _repeated(windows: np.ndarray) -> int:
    """Words that lie in a window found twice or more."""
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    words = np.zeros(len(windows) + 2, dtype=bool)
    twice = order[np.append(same, False) | np.append(False, same)]
    for k in range(3):
        words[twice + k] = True
    return int(words.sum())


def _measured(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measures(t) for t in texts], columns=[part.split()[0] for part in _MEASURES.split(", ")])


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of counts to one distribution, or to that in the same row."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / np.maximum(reference.sum(axis=-1, keepdims=True), 1)
    middle = (p + q) / 2

    def part(x: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(x > 0, x * np.log2(x / middle), 0).sum(axis=1)

    return np.sqrt(np.clip((part(p) + part(q)) / 2, 0, 1))


def references(measured: DataFrame, least: int = 1) -> DataFrame:
    """``(lang, ref_classes, ref_common)``: summed counts of each language with ``least`` words or more."""

    def sums(name: str, n: int):
        return F.array(*(F.sum(F.col(name)[k]) for k in range(n))).alias(f"ref_{name}")

    by_lang = measured.where("lang is not null").groupBy("lang").agg(
        F.sum("n_words").alias("words"), sums("classes", CLASSES), sums("common", len(_COMMON) + 1)
    )
    # written, so that Spark knows its size and need not shuffle documents by language to join it
    return written(by_lang.where(F.col("words") >= least).drop("words"), "quality")


def _pairwise(classes: pd.Series, common: pd.Series, ref_classes: pd.Series, ref_common: pd.Series) -> pd.DataFrame:
    pairs = {"of_classes": (classes, ref_classes), "of_words": (common, ref_common)}
    return pd.DataFrame({k: distance(*(np.stack(x.to_list()) for x in pair)) if len(classes) else [] for k, pair in pairs.items()})


def _distances() -> Column:
    """Both distances of a row to the reference beside it; null without one."""
    # without a reference the counts stand in for it, since the function runs on every row
    beside = [F.coalesce(f"ref_{name}", name) for name in ("classes", "common")]
    found = F.pandas_udf(_pairwise, "of_classes double, of_words double")("classes", "common", *beside)
    return F.when(F.col("ref_classes").isNotNull(), found)


def typical_references(measured: DataFrame) -> DataFrame:
    """References from the half of each language's documents nearest to the sum of all,
    so that junk doesn't shift what it is compared with."""
    first = references(measured, LEAST_REFERENCE_WORDS)
    far = measured.where("n_words > 0").select("lang", "n_words", "classes", "common").join(first, "lang")
    far = written(far.select("lang", "n_words", "classes", "common", _distances()["of_classes"].alias("far")), "quality")
    middle = written(far.groupBy("lang").agg(F.percentile_approx("far", 0.5).alias("middle")), "quality")
    return references(far.join(middle, "lang").where(F.col("far") <= F.col("middle")))


def _mostly_outside_ascii(classes: str) -> Column:
    return 2 * F.col(classes)[CLASSES - 1] > F.aggregate(classes, F.lit(0).cast("long"), lambda a, b: a + b)


def _compared(measured: DataFrame) -> DataFrame:
    """``measured`` with ``far``, the distances to the language of each row.

    Rows without a label take the nearest reference among those that are, like
    them, mostly inside or mostly outside ASCII: a text in a script that no
    reference uses has nothing to be compared with.
    """
    known = typical_references(measured)
    labelled = measured.where("lang is not null").join(known, "lang", "left").withColumn("far", _distances())
    others = measured.where("lang is null")
    alike = _mostly_outside_ascii("classes") == _mostly_outside_ascii("ref_classes")
    nearest = (
        others.select("place", "classes", "common").join(known.drop("lang"), alike)
        .select("place", _distances().alias("far"))
        .groupBy("place").agg(F.min_by("far", F.col("far.of_classes") + F.col("far.of_words")).alias("far"))
    )
    columns = [*measured.columns, "far"]
    return labelled.select(columns).union(others.join(nearest, "place", "left").select(columns))


def judged(docs: DataFrame, keys: list[str], lang: str = "lang") -> DataFrame:
    """Counts and verdict for every row of ``docs``: its ``keys``, the counts,
    ``class_distance``, ``word_distance``, ``base_failed`` and ``kept``.

    A null text counts as empty and fails like every text under ``LEAST_WORDS``
    words.  Distances are null where the corpus has too few words of the document's
    language to compare with, and such documents are kept on the plain rules alone.
    """
    found = F.pandas_udf(_measured, _MEASURES)("text").alias("found")
    measured = docs.select(*keys, F.col(lang).cast("string").alias("lang"), found).select(*keys, "lang", "found.*")
    measured = written(measured.withColumn("place", F.monotonically_increasing_id()), "quality")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    unlike = (F.col("n_words") >= LEAST_JUDGED_WORDS) & (
        ((F.col("class_distance") > CLASS_DISTANCE) & (F.col("word_distance") > WORD_DISTANCE))
        | (F.col("class_distance") > SURE_CLASS_DISTANCE)
    )
    return (
        _compared(measured)
        .withColumns({"class_distance": F.col("far.of_classes"), "word_distance": F.col("far.of_words")})
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~F.coalesce(unlike, F.lit(False)))
        .drop("lang", "classes", "common", "place", "far")
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes, with their columns unchanged."""
    rows = docs.select(F.struct("*").alias("row"), F.col("lang"), F.col("text"))
    return judged(rows, ["row"]).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judged(table(spark, folder, "documents"), ["doc_id"])
