"""Hard negatives for training embeddings: rows of other labels that score like positives.

Rows are packed into blocks of vectors, and every block is scored against the blocks
of anchors.  Only scores that can still matter leave a task: the best few of the anchor's own
label, then the best few in the window below each of these positives.  They are packed
into keys of anchor, descending score and identifier, and one shuffle brings each anchor's
keys to one task in that order.  The task reads them as a stream: a positive opens its window,
and the negatives that follow go to all open windows, so no anchor is ever held in memory.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchen_ledger.session import written

#: Positives per anchor, and negatives per positive.
POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this percentage of its positive, and at most as much.
LEAST_PERCENT = 80
#: Components are multiplied by this and rounded down, so scores are whole numbers.
SCALE = 256

#: Vectors in a block.
_BLOCK = 2048
#: Blocks of anchors whose best rows a task holds at a time.
_MOST_HELD = 64
#: Numbers up to these are exact in single and double precision.
_SINGLE, _DOUBLE = 1 << 24, 1 << 53
#: Squared length from which a vector is left out: a hundredfold score must fit into 64 bits.
_LONGEST = 1 << 56
#: Anchor, negated score, whether it is a negative, identifier; signed numbers are shifted to sort as bytes.
_KEY = struct.Struct(">QQ?Q")
_SHIFT = 1 << 63

_BLOCKS = "width int, ids binary, labels binary, vectors binary, tops binary"


def _packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole-numbered vectors of equal width in blocks."""
    for frame in frames:
        for width, rows in frame.groupby(frame["vector"].map(len)):
            for k in range(0, len(rows), _BLOCK):
                some = rows.iloc[k : k + _BLOCK]
                whole = np.floor(np.stack(some["vector"]).astype(np.float64) * SCALE)
                with np.errstate(over="ignore"):
                    valid = (whole * whole).sum(axis=1) < _LONGEST
                packed = {"width": width} | {
                    name: values[valid].tobytes()
                    for name, values in {
                        "ids": some["id"].to_numpy(np.int64), "labels": some["label"].to_numpy(np.int64),
                        "vectors": np.where(valid[:, None], whole, 0).astype(np.int32), "tops": np.stack(some["tops"]).astype(np.int64),
                    }.items()
                }
                yield pd.DataFrame([packed])


class _Block(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    length: float

    @staticmethod
    def read(width: int, ids: bytes, labels: bytes, vectors: bytes) -> _Block:
        numbers = np.frombuffer(ids, np.int64)
        matrix = np.frombuffer(vectors, np.int32).reshape(len(numbers), width).astype(np.float64)
        longest = float(np.sqrt((matrix * matrix).sum(axis=1).max(initial=0)))
        if longest * longest < _SINGLE:
            matrix = matrix.astype(np.float32)
        return _Block(numbers, np.frombuffer(labels, np.int64), matrix, longest)

    def scores(self, other: _Block) -> np.ndarray:
        """Exact inner products; a shorter vector counts as filled up with zeros."""
        width = min(self.vectors.shape[1], other.vectors.shape[1])
        a, b = self.vectors[:, :width], other.vectors[:, :width]
        # no partial sum exceeds the product of the lengths
        most = self.length * other.length
        kind = np.float32 if most < _SINGLE else np.float64 if most < _DOUBLE else np.int64
        return a.astype(kind, copy=False) @ b.astype(kind, copy=False).T


def blocks(rows: DataFrame) -> DataFrame:
    """``rows(id, label, vector, tops)`` as blocks of vectors, numbered, without invalid ones."""
    # of all numbers only finite ones give zero when taken from themselves
    finite = F.forall("vector", lambda x: F.coalesce(x - x == 0, F.lit(False)))
    valid = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    return written(valid.mapInPandas(_packed, _BLOCKS), "vectors").withColumn("number", F.monotonically_increasing_id())


class _Best:
    """The highest scores so far in each window of each anchor of a block, ties by identifier.

    ``tops`` holds the highest score that each window admits, ``least`` the lowest.
    """

    def __init__(self, anchors: np.ndarray, tops: np.ndarray, least: np.ndarray, keep: int):
        self.anchors, self.tops, self.keep = anchors, tops, keep
        # scores below a window's mark can't enter it any more
        self.marks = least.copy()
        none = np.zeros(0, np.int64)
        self.held = [(none, none, none) for _ in range(tops.shape[1])]

    def add(self, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        for k, held in enumerate(self.held):
            # scores are exact in their own precision, so rounding a limit to it changes no comparison
            mark, top = (limit[:, k, None].astype(scores.dtype) for limit in (self.marks, self.tops))
            row, column = np.nonzero(allowed & (scores >= mark) & (scores <= top))
            found = (row, -scores[row, column].astype(np.int64), ids[column])
            row, score, ident = (np.concatenate(both) for both in zip(held, found))
            order = np.lexsort((ident, score, row))
            row, score, ident = row[order], score[order], ident[order]
            new = np.ones(len(row), bool)
            new[1:] = (np.diff(row) != 0) | (np.diff(score) != 0) | (np.diff(ident) != 0)
            row, score, ident = row[new], score[new], ident[new]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            stays, last = place < self.keep, place == self.keep - 1
            self.held[k] = row[stays], score[stays], ident[stays]
            self.marks[row[last], k] = -score[last]

    def found(self) -> set[tuple[int, int, int]]:
        """Anchor, score and identifier of all that is held."""
        return {
            (anchor, -score, ident)
            for row, negated, idents in self.held
            for anchor, score, ident in zip(self.anchors[row].tolist(), negated.tolist(), idents.tolist())
        }


def _key(anchor: int, score: int, negative: bool, ident: int) -> bytes:
    return _KEY.pack(anchor + _SHIFT, _SHIFT - score, negative, ident + _SHIFT)


def _unpacked(key: bytes) -> tuple[int, int, bool, int]:
    anchor, score, negative, ident = _KEY.unpack(key)
    return anchor - _SHIFT, _SHIFT - score, negative, ident - _SHIFT


def _scan(negatives: bool, keep: int, least_percent: int):
    """Keys of the best rows for each anchor, from the pairs of blocks of one task."""

    def started(pair) -> tuple[_Block, _Best]:
        anchors = _Block.read(pair.a_width, pair.a_ids, pair.a_labels, pair.a_vectors)
        if not negatives:
            every = np.full((len(anchors.ids), 1), _LONGEST)
            return anchors, _Best(anchors.ids, every, -every, keep)
        tops = np.frombuffer(pair.a_tops, np.int64).reshape(len(anchors.ids), -1)
        return anchors, _Best(anchors.ids, tops, -(-tops * least_percent // 100), keep)

    def run(pairs: Iterator) -> Iterator[tuple[bytes, None]]:
        held: dict[int, tuple[_Block, _Best]] = {}

        def released() -> Iterator[tuple[bytes, None]]:
            for _, best in held.values():
                for anchor, score, ident in best.found():
                    yield _key(anchor, score, negatives, ident), None
            held.clear()

        number, block = None, None
        for pair in pairs:
            if pair.a_number not in held:
                if len(held) == _MOST_HELD:
                    yield from released()
                held[pair.a_number] = started(pair)
            if number != pair.number:
                number, block = pair.number, _Block.read(pair.width, pair.ids, pair.labels, pair.vectors)
            anchors, best = held[pair.a_number]
            same = anchors.labels[:, None] == block.labels
            best.add(anchors.scores(block), block.ids, ~same if negatives else same & (anchors.ids[:, None] != block.ids))
        yield from released()

    return run


def _sorted_by_anchor(keys: RDD) -> RDD:
    """``keys`` with each anchor's in one partition, in order."""
    return keys.repartitionAndSortWithinPartitions(partitionFunc=lambda key: crc32(key[:8]))


def _positives(keep: int):
    def run(keys: Iterator[tuple[bytes, None]]) -> Iterator[tuple[int, int, int]]:
        current, last, n = None, None, 0
        for key, _ in keys:
            if key == last:
                continue
            last = key
            anchor, score, _, ident = _unpacked(key)
            if anchor != current:
                current, n = anchor, 0
            if n < keep:
                yield anchor, score, ident
            n += 1

    return run


def _windows(keep: int, least_percent: int):
    """``(anchor, positive, rank, negative, scores)`` from one stream of sorted keys."""

    def run(keys: Iterator[tuple[bytes, None]]) -> Iterator[tuple[int, int, int, int, int, int]]:
        current, last, windows = None, None, []
        for key, _ in keys:
            if key == last:
                continue
            last = key
            anchor, score, negative, ident = _unpacked(key)
            if anchor != current:
                current, windows = anchor, []
            if not negative:
                windows.append([ident, score, 0])
                continue
            # later negatives score no higher, so a window that is full or passed stays closed
            windows = [w for w in windows if w[2] < keep and least_percent * w[1] <= 100 * score]
            for window in windows:
                window[2] += 1
                yield anchor, window[0], window[2], ident, window[1], score

    return run


def mine(
    rows: DataFrame, anchors: Column, ident: str = "vec_id", label: str = "label", vector: str = "embedding",
    positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Scores are inner products of the vectors in whole numbers.  Each row for which
    ``anchors`` holds is an anchor; its positives are the other rows of its label
    with the highest scores, and the negatives of a positive are the highest-scoring rows of
    other labels from ``least_percent`` of its score up to its score.  Ties go to the
    smaller identifier, which must be unique.  Rows without identifier, label or vector, with
    a component that is null or not finite, or with a vector so long that scores would not
    fit into 64 bits take no part; positives without negatives give no rows.
    """
    rows = rows.select(
        F.col(ident).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<double>").alias("vector"), F.array().cast("array<long>").alias("tops"), anchors.alias("anchor"),
    )
    everything = blocks(rows.drop("anchor"))
    chosen = rows.where("anchor").drop("anchor")

    def best(anchor_rows: DataFrame, *how) -> RDD:
        # few rows fill a block of anchors, so they are gathered from all parts of the input first
        some = blocks(anchor_rows.repartition("id"))
        # each pair holds thousands of rows on both sides: all rows are scored against the anchors block by block
        pairs = some.select(*[F.col(c).alias(f"a_{c}") for c in some.columns]).crossJoin(everything)
        return pairs.rdd.mapPartitions(_scan(*how))

    spark = rows.sparkSession
    found = _sorted_by_anchor(best(chosen, False, positives, 100)).mapPartitions(_positives(positives))
    found = written(spark.createDataFrame(found, "anchor long, score long, id long"), "positives")
    # a window below zero admits nothing and fills up the list
    tops = F.slice(F.concat(F.collect_list("score"), F.array_repeat(F.lit(-1).cast("long"), positives)), 1, positives)
    windows = found.groupBy(F.col("anchor").alias("id")).agg(tops.alias("tops"))
    below = best(chosen.drop("tops").join(windows, "id"), True, negatives, least_percent)
    opening = found.rdd.map(lambda row: (_key(row.anchor, row.score, False, row.id), None))
    mined = _sorted_by_anchor(opening.union(below)).mapPartitions(_windows(negatives, least_percent))
    return spark.createDataFrame(
        mined, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )
