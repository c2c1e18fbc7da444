"""Archive web pages as WARC records in seekable Zstandard bundles, and read them back.

A bundle is a complete ``.warc.zst`` file held in one row: independent frames of
several records each, then a seek table (a skippable frame) with the sizes of all
frames.  An index in the same row maps record identifiers to a frame and an offset
within it, so that one record can be read by decompressing one frame.  Bundles are
rows because Spark then writes them to any store and repeats them safely when an
executor is lost.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.session import materialize
from flowlens.sources.tables import read_table

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 16 << 20
SKIPPABLE_MAGIC = 0x184D2A5E  # of the seek table's frame
SEEKABLE_MAGIC = 0x8F92EAB1  # ends the seek table

BUNDLE_SCHEMA = ("bundle string, data binary, records array<struct<page_id: bigint, record_id: string, frame: int, "
                 "offset: bigint, length: bigint>>")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, date: str, refers_to: int | None = None,
                revisit: bool = False) -> tuple[str, bytes]:
    """The record's identifier and its bytes; a revisit holds headers only."""
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}')}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    # Line breaks would end a header, so white space and controls in an address are percent-encoded.
    target = "".join(c if c > " " and c != "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "")
    headers = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", record_id), ("WARC-Date", date)]
    if target:
        headers.append(("WARC-Target-URI", target))
    headers.append(("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"))
    if page_id is not None:
        headers.append(("Page-ID", str(page_id)))
    if revisit:
        headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                    ("Refers-To-Page-ID", str(refers_to))]
    headers += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(body)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return record_id, head.encode("utf-8", "surrogatepass") + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


class _Bundle:
    def __init__(self, name: str):
        self.name, self.frames, self.sizes, self.index = name, [], [], []
        self.frame, self.in_frame, self.total = [], 0, 0

    def add(self, page_id: int | None, record_id: str, record: bytes) -> None:
        self.index.append({"page_id": page_id, "record_id": record_id, "frame": len(self.frames), "offset": self.in_frame,
                           "length": len(record)})
        self.frame.append(record)
        self.in_frame += len(record)
        self.total += len(record)
        if self.in_frame >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.frame:
            packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.frame))
            self.frames.append(packed)
            self.sizes.append((len(packed), self.in_frame))
            self.frame, self.in_frame = [], 0

    def row(self) -> pd.DataFrame:
        self.end_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE_MAGIC)
        data = b"".join([*self.frames, struct.pack("<II", SKIPPABLE_MAGIC, len(table)), table])
        return pd.DataFrame({"bundle": [self.name], "data": [data], "records": [self.index]})


def read_frame(data: bytes, frame: int) -> bytes:
    """Decompress one frame, found through the seek table at the end of the bundle."""
    count, _, magic = struct.unpack("<IBI", data[-9:])
    if magic != SEEKABLE_MAGIC:
        raise ValueError("no seek table at the end of the bundle")
    sizes = [struct.unpack_from("<II", data, len(data) - 9 - 8 * (count - k)) for k in range(count)]
    start = sum(s for s, _ in sizes[:frame])
    return zstandard.ZstdDecompressor().decompress(data[start:start + sizes[frame][0]], max_output_size=sizes[frame][1] or 1)


def write_bundles(pages: DataFrame, date: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive ``page_id, url, html`` into a table of bundles in the shared folder and return it.

    A null html is an empty payload.  Of equal payloads of ``min_revisit_bytes`` or
    more, the one with the smallest page_id is stored and the others refer to it;
    rows that repeat that page_id are stored too.  A null page_id never is the one
    referred to: its record refers to the page stored, or is stored if there is
    none.  Other columns are not archived.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    payloads = pages.select("page_id", F.sha1(F.col("html").cast("binary")).alias("sha1"), F.octet_length("html").alias("size"))
    payloads = payloads.where(F.col("size") >= min_revisit_bytes).drop("size")
    first = payloads.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1 and refers_to is not null")
    revisits = (payloads.join(first, "sha1").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
                .select(F.col("page_id").alias("of"), F.col("sha1").alias("payload"), "refers_to").distinct())
    marked = pages.withColumn("sha1", F.sha1(F.col("html").cast("binary"))).join(
        revisits, F.col("page_id").eqNullSafe(F.col("of")) & (F.col("sha1") == F.col("payload")), "left")

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, made = TaskContext.get().partitionId(), 0
        bundle = _Bundle(f"pages-{part:05d}-{made:05d}.warc.zst")
        for batch in batches:
            columns = [batch[c].astype(object).where(batch[c].notna(), None) for c in ("page_id", "url", "html", "refers_to")]
            for page_id, url, html, refers_to in zip(*columns, strict=True):
                page_id = None if page_id is None else int(page_id)
                first_id = None if refers_to is None else int(refers_to)
                bundle.add(page_id, *warc_record(page_id, url, html.encode("utf-8", "surrogatepass"), date, first_id, first_id is not None))
                if bundle.total >= BUNDLE_BYTES:
                    yield bundle.row()
                    made += 1
                    bundle = _Bundle(f"pages-{part:05d}-{made:05d}.warc.zst")
        if bundle.index:
            yield bundle.row()

    return materialize(marked.select("page_id", "url", "html", F.col("refers_to").cast("string").alias("refers_to"))
                       .withColumn("page_id", F.col("page_id").cast("string")).mapInPandas(archive, BUNDLE_SCHEMA), "warc-bundles")


def read_records(bundles: DataFrame) -> DataFrame:
    """Every record of the bundles: its identifiers, address, type, digest and payload (null for a revisit)."""

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data, index in zip(batch["data"], batch["records"], strict=True):
                rows, at, frame = [], -1, b""
                for entry in index:
                    if entry["frame"] != at:
                        if rows:
                            yield pd.DataFrame(rows).astype({"page_id": "Int64", "refers_to": "Int64"})
                        rows, at = [], entry["frame"]
                        frame = read_frame(data, at)
                    fields, http, payload = parse_record(frame[entry["offset"]:entry["offset"] + entry["length"]])
                    stored = fields["WARC-Type"] == "response"
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if stored and payload_digest(payload) != digest:
                        raise ValueError(f"payload of record {fields['WARC-Record-ID']} does not match its digest")
                    rows.append({"page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
                                 "url": fields.get("WARC-Target-URI"), "record_id": fields["WARC-Record-ID"],
                                 "record_type": fields["WARC-Type"], "payload_bytes": int(http["Content-Length"]),
                                 "payload_digest": digest, "refers_to": int(fields["Refers-To-Page-ID"]) if not stored else None,
                                 "payload": payload if stored else None})
                if rows:
                    yield pd.DataFrame(rows).astype({"page_id": "Int64", "refers_to": "Int64"})

    return bundles.select("data", "records").mapInPandas(
        records, "page_id long, url string, record_id string, record_type string, payload_bytes long, payload_digest string, "
                 "refers_to long, payload binary")


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page and list what the archives hold."""
    bundles = write_bundles(read_table(spark, root, "pages"), date="2025-01-01T00:00:00Z")
    return read_records(bundles).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "record_id", "url")
