"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many points on a ring, and a row belongs to the next point
clockwise of its key's hash.  Every shard has a fixed room.  Rows beyond it
continue clockwise to the first shard with room left, so the balance is
guaranteed and only the excess moves.

Rows are numbered in ring order, which makes the rows of each ring section one
range of numbers.  Who overflows where then follows from one count per section;
their number depends on shards and points alone, never on the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchen_ledger.llm.corpus import spare, table
from kitchen_ledger.operators.ids import dense_rank_from
from kitchen_ledger.session import written

SHARDS = 40
#: Points of each shard on the ring; natural loads differ by about 1/sqrt(POINTS).
POINTS = 128


def ring(shards: int, points: int = POINTS) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all virtual nodes in ring order, and the shard that owns each."""
    made = sorted(
        (xxhash.xxh64_intdigest(f"{shard}/{point}") - (1 << 63), shard)
        for shard in range(shards)
        for point in range(points)
    )
    return np.array([m[0] for m in made], dtype=np.int64), np.array([m[1] for m in made])


def rooms(rows: int, shards: int, slack: float) -> list[int]:
    """Most rows of each shard: exact parts of ``rows`` without slack, else equally more."""
    if slack:
        return [int(np.ceil(rows * (1 + slack) / shards))] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def place_sections(counts: list[int], owners: np.ndarray, room: list[int]) -> list[tuple[int, int, int]]:
    """``(first row number, shard, first slot)`` of each run of rows in ring order.

    ``counts`` are the rows before each virtual node.  First every shard takes
    what fits of its own sections, then the excess walks clockwise.
    """
    left, used, runs, excess = list(room), [0] * len(room), [], []

    def take(start: int, n: int, shard: int) -> int:
        n = min(n, left[shard])
        if n:
            runs.append((start, shard, used[shard]))
            used[shard] += n
            left[shard] -= n
        return n

    start = 0
    for node, n in enumerate(counts):
        fitted = take(start, n, owners[node])
        if n > fitted:
            excess.append((node, start + fitted, n - fitted))
        start += n
    for node, first, n in excess:
        while n:
            node = (node + 1) % len(owners)
            moved = take(first, n, owners[node])
            first, n = first + moved, n - moved
    return sorted(runs)


def shard_rows(
    df: DataFrame, key: str, shards: int = SHARDS, points: int = POINTS, slack: float = 0.0
) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) added.

    Without ``slack`` shard sizes differ by one row at most; with it no shard
    holds more than ``1 + slack`` times its equal part, and fewer rows leave
    their own section.  Null keys have one place on the ring like any other
    key.  Rows that share a key, nulls included, may be split between shards
    where a shard is full.  Columns of ``df`` named ``shard`` or ``slot`` are
    replaced; an empty table gives an empty result.
    """
    df = df.drop("shard", "slot")
    position, number, run = spare(df, "position", "number", "run")
    nodes, owners = ring(shards, points)

    @F.pandas_udf("int")
    def section(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(nodes, at.to_numpy(), side="left") % len(nodes), dtype="int32")

    # rows before the last wrap-around belong to the first node: turn the ring so that they follow on
    turned = F.when(F.col(position) > F.lit(int(nodes[-1])), F.lit(0)).otherwise(F.lit(1))
    whole_row = F.xxhash64(*[c for c, kind in df.dtypes if "map<" not in kind])
    numbered = written(
        dense_rank_from(
            df.withColumn(position, F.xxhash64(F.col(key))), [turned, position, key, whole_row], number, F.lit(-1)
        ),
        "shards",
    )
    counted = dict(numbered.groupBy(section(position)).count().collect())  # one row per virtual node
    counts = [counted.get(node, 0) for node in range(len(nodes))]
    runs = place_sections(counts, owners, rooms(sum(counts), shards, slack))
    first, shard, slot = (np.array(x, dtype=np.int64) for x in (zip(*runs) if runs else ([], [], [])))

    @F.pandas_udf("shard int, slot long")
    def placed(numbers: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for n in numbers:
            n = n.to_numpy()
            k = np.searchsorted(first, n, side="right") - 1
            yield pd.DataFrame({"shard": shard[k].astype("int32"), "slot": slot[k] + n - first[k]})

    return numbered.withColumn(run, placed(number)).select(*df.columns, f"{run}.shard", f"{run}.slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum; shard sizes differ by one row at most."""
    text = F.col("text")
    docs = table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return shard_rows(docs, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
