"""Benchmark decontamination by spaced-seed hashing.

A seed is a fixed mask over consecutive words; words at its blank positions do
not matter, so a passage with replaced words still shares seeds with the
original.  Seeds of benchmark items and documents are joined on their hash.
Around each hit the words of both sides are then aligned, and a document
counts as contaminated where a long enough stretch mostly agrees.

Documents first test their seeds against a filter made from the benchmark's
seeds, so only neighbourhoods of likely hits are shuffled.

Scripts written without spaces have no words to split at; each of their
characters counts as a word.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchen_ledger.llm.corpus import spare, table
from kitchen_ledger.session import written

#: Seeds: words at "1" must agree, words at "0" may differ.  Together they fit into every
#: passage of LEAST_WORDS words or more in which AGREEMENT of the words agree, wherever the
#: others are: into all of 13, 15, 20 and 25 words, and a longer one holds one of these.
SEEDS = ("11110111", "110011111", "1010111011", "11101010011", "110100101011", "111010001011")
#: Seeds for items of SHORTEST_ITEM to LEAST_WORDS - 1 words.  These count only as a whole, and
#: one of the seeds fits however the words allowed to differ are placed.
SHORT_SEEDS = ("111011", "11010011", "11111")
SHORTEST_ITEM = 8
SPAN = max(map(len, SEEDS + SHORT_SEEDS))
#: Shortest contaminated stretch in words, and the share of them that must agree.
LEAST_WORDS = 13
AGREEMENT = 0.8
#: Words kept on both sides of a hit; hits closer than this share a neighbourhood.
AROUND = 24
#: Least and most bits of the filter (2 and 128 MB).  Between them it has 16 or more for each
#: seed of the benchmark, and lets at most 2 % of other seeds pass.
FILTER_BITS = (1 << 24, 1 << 30)
#: Characters of text that are hashed at a time.
_AT_ONCE = 1 << 20

# letters, digits and everything outside ASCII make words; all else separates them
_IN_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
#: Characters that are words of their own: Thai and Lao, Burmese, Khmer, kana, Chinese characters.
ALONE = ("\u0e00\u0eff", "\u1000\u109f", "\u1780\u17ff", "\u3040\u30ff", "\u3400\u9fff", "\uf900\ufaff", "\U00020000\U0003ffff")
#: Punctuation outside ASCII: dashes and quotes, East Asian marks, full-width marks.
MARKS = ("\u2000\u203f", "\u3000\u303f", "\uff00\uff0f", "\uff1a\uff20")
_CUT = re.compile(r"[\s" + "".join(f"{first}-{last}" for first, last in ALONE) + "]")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def _among(openings: np.ndarray, ranges: tuple[str, ...]) -> np.ndarray:
    """Which characters, given by the first three bytes of their UTF-8 form, lie in a range."""
    low, high = ([int.from_bytes(r[k].encode()[:3]) for r in ranges] for k in (0, 1))
    at = np.searchsorted(low, openings, side="right") - 1
    return (at >= 0) & (openings <= np.array(high)[at])


def _word_bytes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and before which of them a new word begins in any case."""
    inside, new = _IN_WORD[raw], np.zeros(len(raw), dtype=bool)
    wide = np.flatnonzero(raw >= 0xE0)  # characters of three and four bytes
    if len(wide):
        openings = raw[wide].astype(np.int64) << 16 | raw[wide + 1].astype(np.int64) << 8 | raw[wide + 2]
        alone = wide[_among(openings, ALONE)]
        new[alone] = new[alone + 3 + (raw[alone] >= 0xF0)] = True
        marks = wide[_among(openings, MARKS)]
        for k in range(3):
            inside[marks + k] = False
    return inside, new


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word of all texts, and the number of its text."""
    parts = [t.lower().encode() for t in texts]
    raw = np.frombuffer(b" " + b" ".join(parts) + b" ", dtype=np.uint8)
    inside, new = _word_bytes(raw)
    start = np.flatnonzero(inside[1:] & (new[1:] | ~inside[:-1])) + 1
    end = np.flatnonzero(inside[:-1] & (new[1:] | ~inside[1:])) + 1
    power = np.multiply.accumulate(np.full(len(raw), _BASE))
    total = np.cumsum(raw * power, dtype=np.uint64)
    shift = np.multiply.accumulate(np.full(len(raw), _INVERSE))
    begins = np.cumsum([1] + [len(p) + 1 for p in parts])
    return _mixed((total[end - 1] - total[start - 1]) * shift[start]), np.searchsorted(begins, start, side="right") - 1


def seed_hashes(words: np.ndarray, owner: np.ndarray, numbers: Collection[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each numbered seed: its number, where it fits into one text, and its hash there."""
    for number, seed in enumerate(SEEDS + SHORT_SEEDS):
        n = len(words) - len(seed) + 1
        if n <= 0 or number not in numbers:
            continue
        h = np.full(n, number, dtype=np.uint64)
        for k, wanted in enumerate(seed):
            if wanted == "1":
                h = h * _BASE + words[k : k + n]
        at = np.flatnonzero(owner[:n] == owner[len(seed) - 1 :])
        yield number, at, _mixed(h[at])


def _item_seeds(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        words, owner = word_hashes(list(frame["text"]))
        first = np.searchsorted(owner, np.arange(len(frame)))
        size = np.bincount(owner, minlength=len(frame))
        for number, at, h in seed_hashes(words, owner, range(len(SEEDS + SHORT_SEEDS))):
            least, most = (LEAST_WORDS, np.inf) if number < len(SEEDS) else (SHORTEST_ITEM, LEAST_WORDS - 1)
            fits = (size[owner[at]] >= least) & (size[owner[at]] <= most)
            at, h = at[fits], h[fits]
            yield pd.DataFrame({
                "item_id": frame["item_id"].to_numpy()[owner[at]], "seed": h.view(np.int64), "item_at": at - first[owner[at]],
                "number": number,
            })


def _pieces(text: str) -> Iterator[str]:
    """The text in parts of bounded size that overlap by more than a neighbourhood."""
    tail = ""
    while len(text) > _AT_ONCE:
        found = _CUT.search(text, _AT_ONCE)
        cut = found.start() if found else len(text)
        yield tail + text[:cut]
        before = text[max(0, cut - _AT_ONCE) : cut]
        last = before.rsplit(None, 4 * AROUND)
        # text without spaces has few parts to choose from and overlaps by all of them
        tail = (" ".join(last[1:]) if len(last) > 4 * AROUND else before) + " "
        text = text[cut:]
    yield tail + text


def _groups(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[int], list[str]]]:
    """Row numbers and texts of some rows of a frame, bounded in characters."""
    for frame in frames:
        rows, texts, size = [], [], 0
        for row, text in enumerate(frame["text"]):
            for piece in _pieces(text):
                rows.append(row)
                texts.append(piece)
                size += len(piece)
                if size > _AT_ONCE:
                    yield frame, rows, texts
                    rows, texts, size = [], [], 0
        if rows:
            yield frame, rows, texts


def _neighbourhoods(bits: np.ndarray, numbers: Collection[int]):
    """Task that keeps the words around numbered seeds that pass the filter."""

    def passes(h: np.ndarray) -> np.ndarray:
        slots = [(h >> np.uint64(s)) % np.uint64(8 * len(bits)) for s in (0, 32)]
        return np.logical_and(*(bits[s >> np.uint64(3)] >> (s & np.uint64(7)).astype(np.uint8) & 1 for s in slots))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 33
        for frame, rows, texts in _groups(frames):
            words, owner = word_hashes(texts)
            found = [(at[ok], h[ok]) for _, at, h in seed_hashes(words, owner, numbers) for ok in [passes(h)]]
            at, h = (np.concatenate(x) for x in zip(*found)) if found else (np.array([], int),) * 2
            order = np.argsort(at, kind="stable")
            at, h = at[order], h[order]
            new = np.flatnonzero((np.diff(at) > AROUND) | (np.diff(owner[at]) != 0)) + 1
            out = []
            for mine in np.split(np.arange(len(at)), new) if len(at) else []:
                text = owner[at[mine[0]]]
                low = max(np.searchsorted(owner, text), at[mine[0]] - AROUND)
                high = min(np.searchsorted(owner, text, side="right"), at[mine[-1]] + SPAN + AROUND)
                row = frame.iloc[rows[text]]
                out.append((
                    number, row["doc_id"], row["text_a"], row["text_b"], words[low:high].view(np.int64),
                    h[mine].view(np.int64), at[mine] - low,
                ))
                number += 1
            yield pd.DataFrame(out, columns=["place", "doc_id", "text_a", "text_b", "words", "seeds", "seeds_at"])

    return run


def agreeing_stretch(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int]:
    """Longest stretch in which enough words agree, with item word ``i`` at document word ``i + shift``.

    Returns its words and how many of them agree.
    """
    low, high = max(0, -shift), min(len(item), len(doc) - shift)
    if high <= low:
        return 0, 0
    same = np.concatenate(([0], np.cumsum(doc[low + shift : high + shift] == item[low:high])))
    # whole-number form of: agreeing - AGREEMENT * words never falls below its value at the start
    score = 100 * same - round(100 * AGREEMENT) * np.arange(len(same))
    lowest = np.minimum.accumulate(score)
    begin = len(lowest) - np.searchsorted(lowest[::-1], score, side="right")
    length = np.arange(len(score)) - begin
    end = int(np.argmax(length))
    return int(length[end]), int(same[end] - same[begin[end]])


def _verified(doc: pd.Series, item: pd.Series, shift: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([agreeing_stretch(*x) for x in zip(doc, item, shift)], columns=["words", "agreeing"])


def _words_of(texts: pd.Series) -> pd.Series:
    return pd.Series([word_hashes([t])[0].view(np.int64) for t in texts])


def _filter(seeds: DataFrame) -> np.ndarray:
    """Bit set of two slots per seed, sized to the number of seeds within ``FILTER_BITS``."""
    least, most = FILTER_BITS
    size = min(max(least, 1 << (16 * seeds.count()).bit_length()), most)
    slots = seeds.select(
        F.explode(F.array(*(F.shiftrightunsigned("seed", s).bitwiseAND(size - 1) + 1 for s in (0, 32)))).alias("slot")
    )
    parts = slots.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    ).collect()
    per_part = 1 << 15
    out = np.zeros(size // 8, dtype=np.uint8)
    for part, bits in parts:  # parts and the numbers in them count from 1
        start = (part - 1) * per_part // 8
        out[start : start + len(bits)] = np.frombuffer(bytes(bits), dtype=np.uint8)
    return out


def overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark passages in documents: ``(doc_id, text_a, text_b, item_id, words, agreeing)``.

    One row per document text and item, with the longest stretch of words in
    which at least ``AGREEMENT`` of them agree, from ``LEAST_WORDS`` words (or
    the whole item) on.  Case and punctuation do not count.  ``text_a`` and
    ``text_b`` identify the document's text, also where ``doc_id`` is null or
    repeated.  Null and empty texts on either side match nothing, nor do items
    under ``SHORTEST_ITEM`` words: so few occur together by chance.
    """
    items = items.where("text is not null and item_id is not null").select("item_id", "text").distinct()
    seeds = written(items.mapInPandas(_item_seeds, "item_id long, seed long, item_at long, number int"), "decontamination")
    numbers = {r.number for r in seeds.select("number").distinct().collect()}
    texts = docs.where("text is not null").select(
        # as text, since pandas would round large numbers with a null among them
        F.col("doc_id").cast("long").cast("string").alias("doc_id"), F.xxhash64("text").alias("text_a"), F.crc32("text").alias("text_b"), "text"
    )
    near = written(
        texts.mapInPandas(
            _neighbourhoods(_filter(seeds), numbers),
            "place long, doc_id string, text_a long, text_b long, words array<long>, seeds array<long>, seeds_at array<long>",
        ),
        "decontamination",
    )
    hits = (
        near.select("place", F.explode(F.arrays_zip("seeds", "seeds_at")).alias("s"))
        .select("place", F.col("s.seeds").alias("seed"), F.col("s.seeds_at").alias("at"))
        .join(seeds.drop("number"), "seed")
        .select("place", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    item_words = items.select("item_id", F.pandas_udf(_words_of, "array<long>")("text").alias("item"))
    verified = F.pandas_udf(_verified, "words int, agreeing int")
    least = F.least(F.lit(LEAST_WORDS), F.size("item"))
    return (
        hits.join(item_words, "item_id").join(near.drop("seeds", "seeds_at"), "place")
        .withColumn("v", verified("words", "item", "shift"))
        .where(F.col("v.words") >= least)
        .groupBy("doc_id", "text_a", "text_b", "item_id")
        .agg(F.max("v").alias("v"))
        .select(F.col("doc_id").cast("long").alias("doc_id"), "text_a", "text_b", "item_id", "v.words", "v.agreeing")
    )


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a passage of an item; all others stay as they are."""
    a, b = spare(docs, "text_a", "text_b")
    leaked = written(
        overlaps(docs, items).select(F.col("text_a").alias(a), F.col("text_b").alias(b)).distinct(), "decontamination"
    )
    marked = docs.withColumns({a: F.xxhash64("text"), b: F.crc32("text")})
    return marked.join(leaked, [a, b], "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and the size of the overlap."""
    return overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark")).select(
        "doc_id", "item_id", "words", "agreeing"
    )
