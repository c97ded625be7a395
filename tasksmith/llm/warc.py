"""Write pages as WARC archives and read archives back.

A page's HTML is the payload of an HTTP response with chunked transfer framing.
Long responses are cut into segments: the first is a response record, the others
are continuation records that name it as their origin. Payloads that several
pages share are stored once, and the other pages revisit that one.

Reading groups continuations by origin, puts them in order of segment number,
verifies the total length that the last one states, and undoes the framing.
Archives of other writers are read as well: with a gzip member per record or not
compressed at all, with records of other types between the pages, and without the
private headers that carry page ids here.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasksmith.llm.shared import read, utf8
from tasksmith.session import fresh_root

SEGMENT_BYTES = 64 * 1024
CHUNK_BYTES = 16 * 1024
# With segments of bounded size, this bounds an archive file.
RECORDS_PER_FILE = 4000
MIN_SHARED_BYTES = 0
# Records are handed on once so many bytes are read.
BATCH_BYTES = 32 << 20
# Types of records that hold a page or a part of one.
PAGE_TYPES = ("response", "revisit", "continuation")
RECORD = ("page_id long, uri string, type string, record_id string, origin string, segment long, total long, digest string, "
          "refers_to long, block binary")
PAGE = ("page_id long, uri string, payload binary, payload_bytes long, payload_digest string, record_type string, "
        "refers_to long")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """A payload in chunked transfer framing."""
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The payload inside chunked transfer framing; extensions after a chunk's size are ignored."""
    parts, at = [], 0
    while True:
        line_end = framed.index(b"\r\n", at)
        size = int(framed[at:line_end].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        at = line_end + 2 + size
        if framed[at:at + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        parts.append(framed[line_end + 2:at])
        at += 2


def _record(kind: str, record_id: str, block: bytes, **fields) -> bytes:
    """A WARC record without the two line breaks that end it. Empty fields are left out."""
    named = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": "1970-01-01T00:00:00Z",
             **{k.replace("_", "-"): v for k, v in fields.items() if v is not None}, "Content-Length": len(block)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in named.items()).encode() + b"\r\n" + block


def page_records(page_id: int | None, uri: str | None, payload: bytes, refers_to: int | None, revisits: bool) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response with as many continuations as its length needs."""
    name = lambda: f"<urn:uuid:{uuid.uuid4()}>"
    common = {"WARC_Target_URI": quote(uri, safe=":/?#[]@!$&'()*+,;=%~") if uri else None, "X_Page_ID": page_id}
    http = "application/http; msgtype=response"
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if revisits:
        yield _record("revisit", name(), head + b"Content-Length: %d\r\n\r\n" % len(payload), **common, Content_Type=http,
                      WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                      WARC_Payload_Digest="sha1:" + digest(payload), X_Refers_To_Page=refers_to)
        return
    block, origin = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload), name()
    parts = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    for number, part in enumerate(parts, start=1):
        last = {"WARC_Segment_Total_Length": len(block)} if number == len(parts) > 1 else {}
        yield _record("response" if number == 1 else "continuation", origin if number == 1 else name(), part, **common,
                      Content_Type=http if number == 1 else None,
                      WARC_Payload_Digest="sha1:" + digest(payload) if number == 1 else None,
                      WARC_Segment_Number=number if len(parts) > 1 else None,
                      WARC_Segment_Origin_ID=origin if number > 1 else None, **last)


def write_archives(pages: DataFrame, min_shared_bytes: int = MIN_SHARED_BYTES) -> str:
    """Write ``page_id, url, html`` as gzipped WARC files in a fresh shared folder; returns its path.

    Null html is an empty payload. Of equal payloads of at least
    ``min_shared_bytes``, the page with the largest id is stored and the others
    revisit it; rows that repeat that id are stored as well.
    """
    hashed = pages.select("page_id", "url", utf8(F.col("html")).alias("payload")).withColumn("hash", F.sha2("payload", 256))
    stored = hashed.groupBy("hash").agg(F.max("page_id").alias("stored_id"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.iloc[start:start + 500].itertuples(index=False)
                yield pd.DataFrame({"record": [r for row in rows for r in page_records(
                    None if pd.isna(row.page_id) else int(row.page_id), row.url, row.payload,
                    int(row.stored_id) if row.revisits else None, row.revisits)]})

    shared = (F.octet_length("payload") >= min_shared_bytes) & F.col("stored_id").isNotNull()
    records = (hashed.join(stored, "hash")
               .select("page_id", "url", "payload", "stored_id",
                       (shared & ~F.col("page_id").eqNullSafe(F.col("stored_id"))).alias("revisits"))
               .mapInPandas(encode, "record binary"))
    path = fresh_root(pages.sparkSession, "warc")
    # The writer puts the two line breaks that end every record.
    (records.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))
    return path


def parse_archive(archive: BinaryIO) -> Iterator[tuple]:
    """The pages and parts of pages in an archive as ``RECORD`` rows, each read to the length it states."""
    while version := archive.readline():
        if not version.strip():
            continue  # Line breaks end a record.
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {version[:40]!r}")
        field = {}
        while line := archive.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            field[name.lower()] = value.strip()
        length = int(field["content-length"])
        block = archive.read(length)
        if len(block) < length:
            raise ValueError("an archive ends within a record")
        number = lambda name: int(field[name]) if name in field else None
        algorithm, _, stated = field.get("warc-payload-digest", "").partition(":")
        if field["warc-type"] in PAGE_TYPES:
            yield (number("x-page-id"), field.get("warc-target-uri", "").strip("<>") or None, field["warc-type"], field["warc-record-id"],
                   field.get("warc-segment-origin-id"), number("warc-segment-number"), number("warc-segment-total-length"),
                   stated if algorithm.lower() == "sha1" else None, number("x-refers-to-page"), block)


def decoded(kind: str, block: bytes, stated: str | None) -> tuple[bytes, int | None, str | None]:
    """Payload, length and digest of a record's block.

    A revisit has no payload; its length and digest are those that it states, if
    any. Writers differ in whether a digest covers the transfer framing, so a
    payload may match with or without it.
    """
    head, _, body = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    if kind == "revisit":
        length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", head)
        return b"", int(length[1]) if length else None, stated
    payload = unchunked(body) if re.search(rb"(?i)\r\ntransfer-encoding:\s*chunked", head) else body
    found = digest(payload)
    if stated not in (None, found) and stated != digest(body):
        raise ValueError("a payload does not match its digest")
    return payload, len(payload), found


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page in the ``.gz`` and ``.warc`` files of a folder, with its reassembled payload.

    Pages archived without an id have a null ``page_id``. Fails if segments are missing, do not add up to the stated total, or do not
    match their digest. Pages of one segment are decoded where they are read;
    only segmented ones are shuffled.
    """
    names = [part.split()[0] for part in RECORD.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                file, rows, size = io.BytesIO(content), [], 0
                for row in parse_archive(gzip.open(file) if content[:2] == b"\x1f\x8b" else file):
                    rows.append(row)
                    size += len(row[-1])
                    if len(rows) == 500 or size >= BATCH_BYTES:
                        yield _frame(rows, names)
                        rows, size = [], 0
                yield _frame(rows, names)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            payloads = list(map(decoded, batch["type"], batch["block"], batch["digest"]))
            yield batch[["page_id", "uri", "refers_to"]].assign(
                record_type=batch["type"], payload=[p[0] for p in payloads], payload_bytes=pd.array([p[1] for p in payloads], "Int64"),
                payload_digest=[p[2] for p in payloads])

    records = spark.read.format("binaryFile").option("pathGlobFilter", "*.{gz,warc}").load(path).select("content").mapInPandas(parse, RECORD)
    segmented = records.where("segment is not null")
    order = F.sort_array(F.collect_list(F.struct("segment", "block", "total")))
    whole = (segmented.groupBy(F.coalesce("origin", "record_id").alias("origin"))
             .agg(F.max("page_id").alias("page_id"), F.max("uri").alias("uri"), F.max("digest").alias("digest"), order.alias("parts"))
             .withColumn("block", F.array_join(F.transform("parts", lambda part: part["block"].cast("string")), "").cast("binary"))
             .withColumn("block", F.when(F.octet_length("block") == F.element_at("parts", -1)["total"], F.col("block"))
                         .otherwise(F.raise_error(F.lit("segments do not add up to the stated length"))))
             .select("page_id", "uri", F.lit("response").alias("type"), "digest", F.lit(None).cast("long").alias("refers_to"), "block"))
    single = records.where("segment is null").select("page_id", "uri", "type", "digest", "refers_to", "block")
    return single.unionByName(whole).mapInPandas(decode, PAGE)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names, dtype=object)
    return frame.astype({n: "Int64" for n in ("page_id", "segment", "total", "refers_to")})


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back, and return each page's payload size, digest and record type."""
    return read_archives(spark, write_archives(read(spark, root, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
