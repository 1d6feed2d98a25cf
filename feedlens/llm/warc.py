"""Web archives in seekable Zstandard bundles.

Records are grouped into frames that are compressed independently, a seek table at
the end of a bundle tells where each frame lies, and an index maps every record to
its bundle, its frame and its offset within the frame. Reading one record costs
one frame, not one bundle. Bundles can also be decompressed from end to end by any
Zstandard tool, as the seek table is a skippable frame.

A payload of at least ``LEAST_SHARED`` bytes is stored once: the page with the
largest id keeps it, and the others become revisit records that refer to it.

Tasks may run twice or be lost. Each attempt writes files of its own name, and only
files of the attempt whose index rows were stored are ever read.

Defined results: a null page counts as empty; rows that repeat the id of the page
that keeps a payload keep it too; a page without an id refers to one that has one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.hot_keys import join_summary
from feedlens.session import work_root

LEAST_SHARED = 1000
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
FRAMES_PER_TASK = 16
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, bundle string, frame int, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def with_roles(pages: DataFrame) -> DataFrame:
    """Adds ``keeper``, the id of the page that stores the payload for this one; null if this page stores it."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    shared = F.octet_length(payload) >= LEAST_SHARED
    # Pages too short to share a payload go by their own id, so that they spread over the join and match nothing.
    alone = F.concat(F.lit("page "), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    hashed = pages.drop("keeper").withColumn("_digest", F.when(shared, F.sha1(payload)).otherwise(alone))
    keepers = (
        hashed.filter(shared).groupBy("_digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("_n")).filter("_n > 1")
    )
    work_root(pages.sparkSession)
    joined = join_summary(hashed, keepers.checkpoint(), ["_digest"], "_n", F.col("page_id"))
    own = F.col("page_id").eqNullSafe(F.col("keeper"))
    return joined.withColumn("keeper", F.when(~own, F.col("keeper"))).drop("_digest", "_n")


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, html: str | None, keeper: int | None, date: str) -> bytes:
    """One WARC 1.1 record; a revisit keeps the HTTP header but not the payload."""
    payload = (html or "").encode("utf-8", "replace")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if keeper is not None else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if keeper is None else 'revisit'}", f"WARC-Record-ID: {_name(page_id)}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if keeper is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {_name(keeper)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(raw: bytes) -> tuple:
    """A record's fields in the order of ``RECORD``; the payload of a revisit is null."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: int(name[10:-1]) if name and name != _name(None) else None
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    return (
        page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], page(fields.get("WARC-Refers-To")),
        size, digest, None if revisit else payload,
    )


class BundleWriter:
    """One bundle file: call ``add`` for each record, then ``close``."""

    def __init__(self, store: fs.FileSystem, path: str):
        import zstandard

        self.out, self.zstd = store.open_output_stream(path, compression=None), zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.pending: list[bytes] = []
        self.size = self.written = 0

    def add(self, raw: bytes) -> tuple[int, int]:
        """The record's frame number and its offset there."""
        if self.size and self.size + len(raw) > FRAME_BYTES:
            self._end_frame()
        place = len(self.frames), self.size
        self.pending.append(raw)
        self.size += len(raw)
        return place

    def _end_frame(self) -> None:
        if self.pending:
            packed = self.zstd.compress(b"".join(self.pending))
            self.out.write(packed)
            self.frames.append((len(packed), self.size))
            self.written += len(packed)
            self.pending, self.size = [], 0

    def close(self) -> None:
        self._end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


def seek_table(file) -> list[tuple[int, int]]:
    """Start and compressed size of each frame, from the end of an open bundle."""
    end = file.size()
    file.seek(end - 9)
    n, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("no seek table")
    file.seek(end - 9 - 8 * n)
    table, at = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * n)):
        table.append((at, packed))
        at += packed
    return table


def write(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Archives ``pages`` (``page_id``, ``url``, ``html``, ``keeper``) under ``folder``; returns the stored index."""
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        bundle = None
        for b in batches:
            rows = []
            for page_id, url, html, keeper in b.itertuples(index=False):
                page_id, keeper = (None if pd.isna(x) else int(x) for x in (page_id, keeper))
                if bundle is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    bundle = BundleWriter(store, f"{root}/{name}")
                raw = record(page_id, url, html, keeper, date)
                frame, offset = bundle.add(raw)
                rows.append((page_id, name, frame, offset, len(raw)))
                if bundle.written > BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            yield pd.DataFrame(rows, columns=["page_id", "bundle", "frame", "offset", "length"]).astype({"page_id": "Int64"})
        if bundle is not None:
            bundle.close()

    ids = [F.col(c).cast("string").alias(c) if c in ("page_id", "keeper") else F.col(c) for c in ("page_id", "url", "html", "keeper")]
    return pages.select(*ids).mapInPandas(run, INDEX).checkpoint()


def read(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, each frame read once."""
    frames = index.groupBy("bundle", "frame").agg(F.collect_list(F.struct("offset", "length")).alias("places"))
    # A frame's row is tiny but its data is not, so the number of tasks follows the number of frames.
    tasks = max(1, index.select("bundle", "frame").distinct().count() // FRAMES_PER_TASK)
    frames = frames.repartition(tasks, "bundle", "frame")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        store, root = _store(folder)
        unpack, tables = zstandard.ZstdDecompressor(), {}
        for b in batches:
            for bundle, frame, places in b.itertuples(index=False):
                with store.open_input_file(f"{root}/{bundle}") as f:
                    if bundle not in tables:
                        tables[bundle] = seek_table(f)
                    start, size = tables[bundle][frame]
                    f.seek(start)
                    data = unpack.decompress(f.read(size))
                rows = [parse(data[p["offset"] : p["offset"] + p["length"]]) for p in places]
                found = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])
                yield found.astype({"page_id": "Int64", "refers_to": "Int64"})

    return frames.mapInPandas(run, RECORD)
