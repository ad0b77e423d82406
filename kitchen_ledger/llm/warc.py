"""Web archives as seekable Zstandard bundles of WARC records.

Records are grouped into frames that decompress on their own.  A bundle ends
with a seek table (a skippable frame, so ordinary tools still read the file),
and an index maps each page to its bundle, frame and offset inside the frame.
A single record is read by decompressing one frame.

A payload that another page already has is stored once; later pages get a
``revisit`` record that refers to it.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchen_ledger.llm.corpus import table
from kitchen_ledger.session import new_run_folder, written

#: Smaller payloads are always stored in full.
LEAST_SHARED_BYTES = 100
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28

# seekable Zstandard format: number of the skippable frame, and mark at the end of the file
_SKIPPABLE = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _name(page_id: str | None) -> str:
    return f"<urn:page:{page_id or ''}>"


def warc_record(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record with its HTTP header; a revisit leaves the payload out."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_name(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        lines += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: {_name(refers_to)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """Headers, full payload size and stored payload of a record."""
    head, rest = data.split(b"\r\n\r\n", 1)
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[: int(headers["Content-Length"])].split(b"\r\n\r\n", 1)
    return headers, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload


class _Bundle:
    """A bundle being written under a name of its own, and renamed when complete."""

    def __init__(self, folder: str, name: str):
        self.files, root = FileSystem.from_uri(folder)
        self.files.create_dir(root)
        self.path, self.part = f"{root}/{name}", f"{root}/.{name}.{TaskContext.get().taskAttemptId()}"
        self.name, self.out = name, self.files.open_output_stream(self.part)
        self.frames: list[tuple[int, int]] = []
        self.frame = bytearray()
        self.size = 0

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        """Where the record went: bundle, frame, offset in the frame, bytes."""
        if self.frame and len(self.frame) + len(record) > FRAME_BYTES:
            self.end_frame()
        at = self.name, len(self.frames), len(self.frame), len(record)
        self.frame += record
        return at

    def end_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.frame))
        self.out.write(packed)
        self.frames.append((len(packed), len(self.frame)))
        self.size += len(packed)
        self.frame = bytearray()

    def close(self) -> None:
        if self.frame:
            self.end_frame()
        entries = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        foot = struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(entries) + len(foot)) + entries + foot)
        self.out.close()
        self.files.move(self.part, self.path)


def _writer(folder: str, date: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle, number, task = None, 0, TaskContext.get()
        # another attempt may get its rows in another order, so it writes bundles of its own
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}"
        for frame in frames:
            rows = []
            for page_id, url, html, digest, refers_to in frame.itertuples(index=False):
                if bundle is None:
                    bundle = _Bundle(folder, f"{name}-{number:04d}.warc.zst")
                record = warc_record(page_id, url, (html or "").encode(), digest, refers_to, date)
                rows.append((page_id, *bundle.add(record)))
                if bundle.size > BUNDLE_BYTES:
                    bundle.close()
                    bundle, number = None, number + 1
            yield pd.DataFrame(rows, columns=["page_id", "bundle", "frame", "offset", "bytes"])
        if bundle is not None:
            bundle.close()

    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as bundles into a new ``folder``; returns their index.

    ``folder`` must be reachable from every executor.  Of pages with equal
    payloads of at least ``LEAST_SHARED_BYTES`` bytes, that with the smallest
    ``page_id`` is stored and the others refer to it; rows that repeat its id
    are stored again.  A null ``html`` is an empty payload, a null ``url`` is
    left out, and pages without an id refer to the others where they can.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha2(payload.cast("binary"), 256).alias("digest"))
    stored = (
        pages.where(F.octet_length("html") >= LEAST_SHARED_BYTES)
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").drop("n")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    # as text, large ids stay exact in Python also where others are null
    rows = pages.join(stored, "digest", "left").select(
        F.col("page_id").cast("string"), "url", "html", "digest", refers_to.cast("string").alias("refers_to")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = rows.mapInPandas(_writer(folder, date), "page_id string, bundle string, frame int, offset long, bytes long")
    return written(index.withColumn("page_id", F.col("page_id").cast("long")), "warc-index")


def seek_table(files: FileSystem, path: str) -> list[tuple[int, int]]:
    """Start and packed size of each frame, read from the end of the file."""
    with files.open_input_file(path) as file:
        size = file.size()
        count, _, mark = struct.unpack("<IBI", file.read_at(9, size - 9))
        if mark != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        packed = [n for n, _ in struct.iter_unpack("<II", file.read_at(8 * count, size - 9 - 8 * count))]
    starts, at = [], 0
    for n in packed:
        starts.append((at, n))
        at += n
    return starts


def _page(name: str | None) -> str | None:
    return (name or "").removeprefix("<urn:page:").removesuffix(">") or None


def _reader(folder: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = FileSystem.from_uri(folder)
        at, frame = (None, None), b""
        bundle, table_of = None, []
        for wanted in frames:
            rows = []
            for name, number, offset, size in wanted.itertuples(index=False):
                if name != bundle:
                    bundle, table_of = name, seek_table(files, f"{root}/{name}")
                if at != (name, number):
                    start, n = table_of[number]
                    with files.open_input_file(f"{root}/{name}") as file:
                        frame, at = zstandard.ZstdDecompressor().decompress(file.read_at(n, start)), (name, number)
                headers, full, payload = parse_record(frame[offset : offset + size])
                digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                kind = headers["WARC-Type"]
                if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"{name}: the payload of {headers['WARC-Record-ID']} is damaged")
                rows.append((
                    _page(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), full, digest, kind,
                    _page(headers.get("WARC-Refers-To")), payload if kind == "response" else None,
                ))
            names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
            yield pd.DataFrame(rows, columns=names)

    return run


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` (whole or filtered) points at, with payloads checked against their digests."""
    places = index.select("bundle", "frame", "offset", "bytes")
    records = (
        places.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "offset")
        .mapInPandas(
            _reader(folder),
            "page_id string, url string, payload_bytes long, payload_digest string, record_type string,"
            " refers_to string, payload binary",
        )
    )
    return records.withColumns({name: F.col(name).cast("long") for name in ("page_id", "refers_to")})


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    archives = new_run_folder(spark, "warc")
    index = write_archives(table(spark, folder, "pages"), archives)
    return read_archives(index, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
