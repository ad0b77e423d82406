"""Language identification with spans for mixed-language text.

Every word gets a score per language from the byte trigrams it is made of.
The script of a word first narrows the languages that can have written it.  A
Viterbi pass over the words then finds the best sequence of languages, where
each switch costs a penalty, so single odd words don't split a span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchen_ledger.llm.corpus import table
from kitchen_ledger.session import written

#: About so many labelled documents of each language, spread over the whole corpus, train the model.
TRAINING_DOCUMENTS = 5_000
#: Trigram bins of each language, however many languages there are: 64 KB of scores for each.
BINS = 1 << 14
SWITCH_PENALTY = 12.0
#: A language can use a script that makes up this share of its training words.
LEAST_SCRIPT_SHARE = 0.001
UNKNOWN = "und"
#: Characters of text that are counted or scored at a time.
_AT_ONCE = 1 << 20
#: Characters times languages whose best paths are found at a time.
_PATHS_AT_ONCE = 1 << 26

#: First byte in UTF-8 from which each script range starts: Latin, Greek, Cyrillic,
#: Armenian and Hebrew, Arabic and Syriac, South Asian and other, kana and CJK
#: symbols, Han, Hangul and other, beyond the basic plane.
SCRIPT_STARTS = (0x00, 0xCD, 0xD0, 0xD4, 0xD8, 0xE0, 0xE3, 0xE4, 0xEA, 0xF0)

_LETTER = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
_SCRIPT = np.searchsorted(SCRIPT_STARTS, np.arange(256), side="right").astype(np.int8) - 1
_SCRIPT[0x80:0xC0] = 0  # bytes inside a character


def words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Trigram bins of all bytes, and start, end, text number and script of each word."""
    parts = [t.lower().encode() for t in texts]
    raw = np.frombuffer(b"  " + b"  ".join(parts) + b"  ", dtype=np.uint8)
    letter = _LETTER[raw]
    start = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    end = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    code = np.where(letter, raw, 32).astype(np.uint32)
    bins = np.zeros(len(raw), dtype=np.uint32)
    mixed = (code[:-2] * np.uint32(0x9E3779B1)) ^ (code[1:-1] * np.uint32(0x85EBCA6B)) ^ (code[2:] * np.uint32(0xC2B2AE35))
    bins[1:-1] = mixed >> np.uint32(32 - BINS.bit_length() + 1)
    begins = np.cumsum([2] + [len(p) + 2 for p in parts])
    script = np.maximum.reduceat(_SCRIPT[raw], start) if len(start) else np.array([], dtype=np.int8)
    return bins, start, end, np.searchsorted(begins, start, side="right") - 1, script


def _some(texts: pd.Series, at_once: int = _AT_ONCE) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of bounded size together, with the number of the first."""
    first, held, size = 0, [], 0
    for k, text in enumerate(texts):
        held.append(text or "")
        size += len(held[-1])
        if size > at_once:
            yield first, held
            first, held, size = k + 1, [], 0
    if held:
        yield first, held


def _counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trigram counts, and word counts by script (as negative bins), by language."""
    totals: dict[str, np.ndarray] = {}
    for frame in frames:
        for lang, rows in frame.groupby("lang"):
            total = totals.setdefault(lang, np.zeros(BINS + len(SCRIPT_STARTS), dtype=np.int64))
            for _, texts in _some(rows["text"]):
                bins, start, end, _, script = words_of(texts)
                inside = np.zeros(len(bins) + 1, dtype=np.int8)
                inside[start], inside[end] = 1, -1
                total[:BINS] += np.bincount(bins[np.cumsum(inside)[:-1] > 0], minlength=BINS)
                total[BINS:] += np.bincount(script, minlength=len(SCRIPT_STARTS))
    for lang, total in totals.items():
        used = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bin": used, "n": total[used]})


class Model:
    """Log-probabilities of trigrams by language, and which scripts each language uses."""

    def __init__(self, langs: list[str], counts: np.ndarray):
        trigrams = counts[:, :BINS] + np.float32(0.1)
        self.langs = langs
        self.scores = np.log(trigrams / trigrams.sum(axis=1, keepdims=True)).T.astype(np.float32)
        scripts = counts[:, BINS:].T
        self.uses = scripts >= LEAST_SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
        self.uses[~self.uses.any(axis=1)] = True  # a script that no language uses rules none out

    def word_scores(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score per word and language, the word's text and its letters."""
        scores, owners, letters = [np.zeros((0, len(self.langs)), np.float32)], [np.array([], int)], [np.array([], int)]
        for first, held in _some(texts):
            bins, start, end, owner, script = words_of(held)
            if len(start):
                of_word = np.stack([np.add.reduceat(lang[bins], np.stack([start, end], 1).ravel())[::2] for lang in self.scores.T], 1)
                scores.append(np.where(self.uses[script], of_word, of_word.min() * 2).astype(np.float32))
                owners.append(owner + first)
                letters.append(end - start)
        return np.concatenate(scores), np.concatenate(owners), np.concatenate(letters)


def best_paths(scores: np.ndarray, owner: np.ndarray, texts: int, penalty: float) -> np.ndarray:
    """Language number of every word on its text's best path.

    All texts advance together, one word per step, longest first.
    """
    count = np.bincount(owner, minlength=texts)
    first = np.cumsum(count) - count
    order = np.argsort(-count, kind="stable")
    active = np.searchsorted(-count[order], -np.arange(1, count.max(initial=0) + 1), side="right")
    came = np.zeros(scores.shape, dtype=np.int16)
    state = np.zeros((texts, scores.shape[1]), dtype=np.float64)
    stay = np.arange(scores.shape[1])
    for step, n in enumerate(active):
        at, now = first[order[:n]] + step, state[:n]
        top = now.argmax(axis=1)[:, None]
        moved = np.take_along_axis(now, top, 1) - penalty
        switch = moved > now
        came[at] = np.where(switch, top, stay)
        now[:] = np.where(switch, moved, now) + scores[at]
    path = np.zeros(len(scores), dtype=np.int16)
    last = state.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = first[order[:n]] + step
        path[at] = last[:n]
        last[:n] = came[at, last[:n]]
    return path


def _labels(model: Model, penalty: float):
    def some(texts: pd.Series) -> pd.DataFrame:
        scores, owner, letters = model.word_scores(texts)
        path = best_paths(scores, owner, len(texts), penalty)
        weight = np.zeros((len(texts), len(model.langs)))
        np.add.at(weight, (owner, path), letters)
        total = weight.sum(axis=1)
        starts = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(path, prepend=-1))
        spans: list[list] = [[] for _ in range(len(texts))]
        for k, n in zip(starts, np.diff(np.append(starts, len(path)))):
            spans[owner[k]].append({"lang": model.langs[path[k]], "words": int(n)})
        langs = np.array(model.langs, dtype=object)[weight.argmax(axis=1)]
        return pd.DataFrame({
            "lang": np.where(total > 0, langs, UNKNOWN), "score": weight.max(axis=1) / np.maximum(total, 1), "spans": spans,
        })

    def run(texts: pd.Series) -> pd.DataFrame:
        parts = [some(pd.Series(held)) for _, held in _some(texts, _PATHS_AT_ONCE // len(model.langs))]
        return pd.concat(parts or [some(texts)], ignore_index=True)

    run.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    return run


def train(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Model | None:
    """Model from ``labelled(doc_id, lang, text)``; None without a labelled text.

    Uses the whole texts of about ``documents`` rows of each language, chosen by a hash of their id.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = written(labelled.groupBy("lang").agg(F.count("*").alias("size")), "language")
    place = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1 << 30))
    labelled = labelled.join(sizes, "lang").where(place * F.col("size").cast("double") < float(documents << 30))
    counts = written(
        labelled.select("lang", "text").mapInPandas(_counted, "lang string, bin int, n long")
        .groupBy("lang", "bin").agg(F.sum("n").alias("n")),
        "language",
    )
    rows = counts.toArrow().to_pandas()
    langs = sorted(set(rows["lang"]))
    if not langs:
        return None
    table_of = np.zeros((len(langs), BINS + len(SCRIPT_STARTS)), dtype=np.float32)
    table_of[np.searchsorted(langs, rows["lang"].to_numpy(dtype=str)), rows["bin"]] = rows["n"]
    return Model(langs, table_of)


def with_language(docs: DataFrame, model: Model | None, keys: list[str], penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``keys`` of ``docs`` with ``lang_pred``, ``score`` and the ``spans`` of each text.

    ``lang_pred`` is the language with the most letters and ``score`` its share
    of them.  A text without letters (null and empty ones too) has ``und``,
    score 0 and no spans; so has every text without a model.
    """
    kind = "lang string, score double, spans array<struct<lang: string, words: int>>"
    if model is None:
        empty = F.lit(None).cast("array<struct<lang: string, words: int>>")
        return docs.select(*keys, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), empty.alias("spans"))
    # to the model every byte outside ASCII is part of a letter, also those of dashes and emoji
    letters = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    found = docs.select(*keys, F.pandas_udf(_labels(model, penalty), kind)(letters).alias("found"))
    return found.select(*keys, F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = train(docs.where("not held_out"))
    return with_language(docs, model, ["doc_id", "held_out"]).select("doc_id", "held_out", "lang_pred", "score", "spans")
