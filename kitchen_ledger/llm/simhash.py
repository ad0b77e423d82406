"""Near-duplicate documents by SimHash and bit-sliced comparison.

A document's 64-bit fingerprint takes each bit from the majority of its
shingles' hashes.  Fingerprints that differ in at most ``radius`` bits agree on
two of ``radius + 2`` bit blocks, so each distinct fingerprint enters one
bucket per pair of blocks and is only compared there.  Buckets that are still
large are split by a further block of the remaining bits, which loses no pair.

Inside a bucket, fingerprints are stored as vertical bit planes: one machine
word holds the same bit of 64 fingerprints.  A query's distances to all 64 grow
together in carry-save counters, and the block is abandoned as soon as every
one of them is past the radius.  A bucket returns a spanning forest of its
links, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitchen_ledger.llm.corpus import spare, table, word_blocks
from kitchen_ledger.operators.components import edge_components
from kitchen_ledger.session import written

SHINGLE = 3
RADIUS = 3
SEED = 42
#: Buckets with more fingerprints are split once more.
LARGE_BUCKET = 8192
#: Comparisons of one fingerprint with one block of 64 that are held at once.
_AT_ONCE = 1 << 16
#: Fingerprint rows gathered before their buckets are compared.
_GATHERED = 1 << 19
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def _majority(text: str | None, size: int) -> int:
    """Signed 64-bit fingerprint of a text; 0 without words."""
    ones, n, tail = np.zeros(64, dtype=np.int64), 0, []
    # lower() of bytes changes A-Z only
    for words in word_blocks((text or "").encode().lower()):
        words = tail + words
        grams = list(map(b" ".join, zip(*(words[k:] for k in range(size)), strict=False)))
        tail = words[max(0, len(words) - size + 1) :]
        if grams:
            ones += _bit_counts(grams)
            n += len(grams)
    if not n and tail:
        ones, n = _bit_counts([b" ".join(tail)]), 1
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def _bit_counts(grams: list[bytes]) -> np.ndarray:
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), dtype="<u8", count=len(grams))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.sum(axis=0, dtype=np.int64)


def fingerprint(size: int = SHINGLE):
    """Column function: text to signed 64-bit fingerprint."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([_majority(t, size) for t in texts], dtype="int64")

    return of


def _blocks(bits: list[int], n: int) -> list[int]:
    """Masks that split the given bit positions into ``n`` even blocks."""
    return [sum(1 << b for b in part) for part in np.array_split(np.array(bits, dtype=object), n)]


def bucket_masks(radius: int) -> list[tuple[int, list[int]]]:
    """For each pair of blocks its mask, and the masks that split a large bucket of it."""
    out = []
    for a, b in combinations(_blocks(list(range(64)), radius + 2), 2):
        rest = [k for k in range(64) if not (a | b) >> k & 1]
        out.append((a | b, [a | b | more for more in _blocks(rest, radius + 1)]))
    return out


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _entries(masks: list[int]):
    """Array column with one ``(mask, bucket)`` entry per mask."""
    return F.array(
        *(F.struct(F.lit(_signed(m)).alias("mask"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("bucket")) for m in masks)
    )


def _planes(values: np.ndarray) -> np.ndarray:
    """``[block, bit]``: that bit of the block's 64 values as one word."""
    padded = np.zeros(-(-len(values) // 64) * 64, dtype="<u8")
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    return np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little").view("<u8")[:, :, 0]


def _close(values, planes, query, block, wanted, bits, radius) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(query, other)`` within the radius among the ``wanted`` places of each block."""
    width = radius.bit_length()
    start = (1 << width) - 1 - radius  # counters overflow exactly beyond the radius
    counters = [np.full(len(query), _ALL if start >> k & 1 else 0, dtype=np.uint64) for k in range(width)]
    past, own = ~wanted, values[query]
    for done, bit in enumerate(bits, 1):
        carry = planes[block, bit] ^ (np.uint64(0) - (own >> np.uint64(bit) & np.uint64(1)))
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        past |= carry
        if done % 6 == 0:
            live = past != _ALL
            if not live.all():
                query, block, past, own = query[live], block[live], past[live], own[live]
                counters = [c[live] for c in counters]
            if not len(query):
                break
    found = np.unpackbits((~past).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, place = np.nonzero(found)
    return query[at], block[at] * 64 + place


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each pair; a set's label is its smallest row."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while (label[label] != label).any():
            label[:] = label[label]


def bucket_links(mask: np.ndarray, bucket: np.ndarray, fp: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all close fingerprints of each bucket, from rows sorted by bucket."""
    values, label = fp.view(np.uint64), np.arange(len(fp))
    new = np.flatnonzero((np.diff(mask) != 0) | (np.diff(bucket) != 0)) + 1
    ends = np.repeat(np.append(new, len(fp)), np.diff(np.concatenate(([0], new, [len(fp)]))))
    planes = _planes(values)
    rows = np.arange(len(fp))
    for m in np.unique(mask):
        bits = [b for b in range(64) if not int(m) >> b & 1]
        ours = rows[(mask == m) & (ends > rows + 1)]
        # blocks that each row has to be compared with: from its own to its bucket's last
        n = (ends[ours] - 1) // 64 - ours // 64 + 1
        upto = np.cumsum(n)
        for first in range(0, int(upto[-1]) if len(n) else 0, _AT_ONCE):
            task = np.arange(first, min(first + _AT_ONCE, int(upto[-1])))
            k = np.searchsorted(upto, task, side="right")
            query = ours[k]
            block = query // 64 + task - (upto[k] - n[k])
            low = np.clip(query + 1 - block * 64, 0, 64).astype(np.uint64)
            high = np.clip(ends[query] - block * 64, 0, 64).astype(np.uint64)
            wanted = _below(high) & ~_below(low)
            _join(label, *_close(values, planes, query, block, wanted, bits, radius))
    linked = np.flatnonzero(label != rows)
    return fp[linked], fp[label[linked]]


def _below(n: np.ndarray) -> np.ndarray:
    """Words whose lowest ``n`` bits are set."""
    part = (np.uint64(1) << np.minimum(n, np.uint64(63))) - np.uint64(1)
    return np.where(n >= 64, _ALL, part)


def _compare(radius: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            held.append(frame)
            if sum(map(len, held)) >= _GATHERED:
                rows = pd.concat(held, ignore_index=True)
                last = (rows["mask"] == rows["mask"].iloc[-1]) & (rows["bucket"] == rows["bucket"].iloc[-1])
                held = [rows[last]]
                yield links(rows[~last])
        if held:
            yield links(pd.concat(held, ignore_index=True))

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = bucket_links(*(rows[c].to_numpy() for c in ("mask", "bucket", "fp")), radius)
        return pd.DataFrame({"a": a, "b": b})

    return run


def close_fingerprints(distinct: DataFrame, radius: int = RADIUS, large: int = LARGE_BUCKET) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the ``fp`` values reachable in steps of up to ``radius`` bits."""
    masks = bucket_masks(radius)
    entries = distinct.select("fp", F.explode(_entries([m for m, _ in masks])).alias("e")).select("fp", "e.*")
    crowded = written(entries.groupBy("mask", "bucket").count().where(F.col("count") > large), "simhash")
    if not crowded.isEmpty():
        split = F.coalesce(*(F.when(F.col("mask") == F.lit(_signed(m)), _entries(more)) for m, more in masks))
        hot = entries.join(crowded, ["mask", "bucket"], "left_semi").select("fp", F.explode(split).alias("e"))
        entries = entries.join(crowded, ["mask", "bucket"], "left_anti").unionByName(hot.select("fp", "e.*"))
    return (
        entries.repartition("mask", "bucket")
        .sortWithinPartitions("mask", "bucket")
        .select("mask", "bucket", "fp")
        .mapInPandas(_compare(radius), "a long, b long")
    )


def near_duplicates(rows: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Add ``component_id`` to ``rows(doc_id, fp, ...)``: the smallest ``doc_id`` reachable.

    Equal fingerprints are one class, so copies are never paired.  Rows with a
    null id take part and get the id of the others, or null if none has one.
    """
    distinct = written(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash")
    linked = edge_components(close_fingerprints(distinct.select("fp"), radius))
    groups = written(
        distinct.join(linked, distinct["fp"] == linked["node"], "left").select(
            "fp", "first", F.coalesce("label", "fp").alias("group")
        ),
        "simhash",
    )
    smallest = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    named = written(groups.join(smallest, "group").select("fp", "group", "component_id"), "simhash")
    return rows.join(named, "fp")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest ``doc_id``.

    Documents without an id stay only where their whole group has none.  Of
    rows that repeat the same id and text one stays.  Texts without words form
    a group like any other.  Other columns pass unchanged.
    """
    a, b, copy = spare(docs, "row_a", "row_b", "copy")
    # two independent hashes name a row, so that the texts are shuffled once
    names = {a: F.xxhash64("doc_id", "text"), b: F.xxhash64(F.lit(1), "text", "doc_id")}
    rows = written(
        docs.select("doc_id", "text").withColumns(names).select("doc_id", a, b, fingerprint()("text").alias("fp")), "simhash"
    )
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", a, b)).alias("best")
    kept = written(near_duplicates(rows).groupBy("group").agg(best).select(f"best.{a}", f"best.{b}"), "simhash")
    return (
        docs.withColumns(names).join(kept, [a, b])
        .withColumn(copy, F.row_number().over(Window.partitionBy(a, b).orderBy(F.lit(0))))
        .where(F.col(copy) == 1)
        .select(*docs.columns)
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    rows = written(
        table(spark, folder, "documents").select("doc_id", fingerprint()("text").alias("fp")), "simhash"
    )
    return near_duplicates(rows).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
