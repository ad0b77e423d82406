"""What the corpus operators share: table reads, word patterns, spare column names."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


_SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Bytes of text that are split into words at a time.
_BLOCK = 1 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    # unlike size(), array_size() is null for null under every setting
    return F.coalesce(F.array_size(F.split(text, WORD)) - 1, F.lit(0)).cast("long")


def spare(df: DataFrame, *names: str) -> list[str]:
    """The names, lengthened where ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def word_blocks(raw: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, in lists of bounded size."""
    start = 0
    while start < len(raw):
        end = start + _BLOCK
        if end < len(raw):
            space = _SPACE.search(raw, end)
            end = space.start() if space else len(raw)
        # for bytes, white space is exactly the ASCII white space of WORD
        yield raw[start:end].split()
        start = end
