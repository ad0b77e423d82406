"""Documents drawn so that their words resemble those of a target corpus.

A document's features are its runs of one to three words, hashed into ``BUCKETS``
buckets.  Each bucket has a whole-numbered gain: how much more common its features
are in the target than in the documents.  A document's weight is the sum of the gains of
its features, taken on bits: its bucket counts become one plane per binary digit, each is
ANDed with the planes of the gains, and the bits left over count by their powers
of two, so weights are exact.  Adding Gumbel noise to the weights and taking the highest
sums draws documents in proportion to their importance, without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchen_ledger.llm.corpus import table, word_blocks
from kitchen_ledger.operators.ids import dense_rank_from
from kitchen_ledger.session import written

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Percentage of the other documents that is drawn.
PERCENT = 5
SEED = 42

#: Bytes of one plane: the buckets' bits, filled up to whole 64-bit numbers.
_PLANE = -(-BUCKETS // 64) * 8
#: Letters and digits in lower case, bytes of non-ASCII characters as they are, blanks for all others.
_WORD_BYTES = bytes(
    b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256)
)


def buckets(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Words and the buckets of all features, in parts of bounded size."""
    before: list[bytes] = []
    for block in word_blocks(text.translate(_WORD_BYTES)):
        words = before + block
        joined = [b" " + word for word in words]
        one = list(map(crc32, words))
        # a checksum goes on from that of the words before
        two = list(map(crc32, joined[1:], one))
        three = list(map(crc32, joined[2:], two))
        old = len(before)
        found = one[old:] + two[max(old - 1, 0) :] + three[max(old - 2, 0) :]
        yield len(block), np.array(found, dtype=np.uint32) % BUCKETS
        before = words[-2:]


def _totals(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(BUCKETS, dtype=np.int64)
    for frame in frames:
        for text in frame["text"].dropna():
            for _, found in buckets(text):
                total += np.bincount(found, minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pd.DataFrame({"bucket": used, "n": total[used]})


def bucket_totals(texts: DataFrame) -> np.ndarray:
    """Features per bucket over the ``text`` column; at most ``BUCKETS`` rows reach the caller."""
    counts = texts.select(F.col("text").cast("binary")).mapInPandas(_totals, "bucket int, n long")
    total = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log-ratio of the smoothed shares of each bucket, rounded down."""
    s, t = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = (target + 1.0) * s / ((source + 1.0) * t)
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def planes(values: np.ndarray, digits: int) -> np.ndarray:
    """The lowest binary ``digits`` of each value, one row of bits per digit."""
    out = np.zeros((digits, _PLANE), dtype=np.uint8)
    for digit in range(digits):
        packed = np.packbits((values >> digit) & 1 != 0)
        out[digit, : len(packed)] = packed
    return out.view(np.uint64)


def _weighted(gain: np.ndarray):
    # in two's complement the highest digit counts negative
    digits = int(np.abs(gain).max(initial=0)).bit_length() + 1
    gain_planes = planes(gain, digits)
    worth = np.array([1 << k for k in range(digits - 1)] + [-(1 << digits - 1)], dtype=np.int64)

    def one(text: bytes | None) -> tuple[int, int, int]:
        words, features, counts = 0, 0, np.zeros(BUCKETS, dtype=np.int64)
        for n, found in buckets(text or b""):
            words, features = words + n, features + len(found)
            counts += np.bincount(found, minlength=BUCKETS)
        top = int(counts.max())
        count_planes = planes(counts.astype(np.min_scalar_type(top)), top.bit_length())
        both = np.bitwise_count(count_planes[:, None] & gain_planes).sum(axis=2, dtype=np.int64)
        return words, features, int((1 << np.arange(len(both))) @ both @ worth)

    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(text) for text in texts], columns=["n_words", "n_features", "weight"])

    return run


def with_importance(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight`` by the texts of ``target``.

    Words are runs of letters, digits and non-ASCII characters, A to Z in lower case.  A null
    or empty text has no features and weight 0.  Columns of the three names are replaced.
    """
    weighted = F.pandas_udf(_weighted(gains(bucket_totals(docs), bucket_totals(target))), "n_words long, n_features long, weight long")
    docs = docs.drop("n_words", "n_features", "weight")
    found = weighted(F.col("text").cast("binary"))
    return docs.select("*", found.alias("__found")).select(*docs.columns, "__found.*")


def with_draw(scored: DataFrame, ident: str, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """``scored(<ident>, n_words, weight, ...)`` with ``score`` and ``rank``; rows not drawn have no rank.

    Noise depends on the seed and the identifier alone, so reruns draw the same rows.  Equal
    scores rank by identifier, rows that repeat an identifier by their place in the input.
    """
    scored = written(scored.drop("score", "rank"), "importance")
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(ident).cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    uniform = (noise.cast("double") + 0.5) / float(1 << 32)
    scored = scored.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    ranked = dense_rank_from(scored, [enough.desc(), F.desc("score"), F.asc(ident)], "rank", F.lit(0))
    return ranked.withColumn("rank", F.when(enough & (F.col("rank") <= drawn), F.col("rank")))


def resample(docs: DataFrame, target: DataFrame, ident: str = "doc_id", percent: int = PERCENT) -> DataFrame:
    """The ``docs`` drawn towards ``target``, with their texts and ranks."""
    return with_draw(with_importance(docs, target), ident, percent).where("rank is not null")


def document_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's importance for the benchmark's domain, and its rank if it is drawn."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    weighted = with_importance(docs, table(spark, folder, "benchmark")).drop("text")
    return with_draw(weighted, "doc_id").select("doc_id", "n_features", "weight", "score", "rank")
