"""WARC archives of web pages: writing with revisits and segments, and reading back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.batches import map_batches, utf8

END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, origin_id string, segment int, total_length long, kind string, "
          "uri string, refers_to string, payload_digest string, block binary")
PAGE = ("record_id string, record_type string, uri string, refers_to string, "
        "payload_digest string, payload_bytes long, payload binary, problem string")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int) -> bytes:
    """`payload` in HTTP chunked transfer framing."""
    parts = [b"%x\r\n%s\r\n" % (len(payload[i:i + size]), payload[i:i + size])
             for i in range(0, len(payload), size)]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload behind chunked framing; a ValueError if the framing is broken."""
    parts, at = [], 0
    while True:
        stop = body.index(b"\r\n", at)
        size = int(body[at:stop].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = stop + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("chunk without its end")
        parts.append(body[stop + 2:at])
        at += 2


def _record(fields: dict, block: bytes) -> bytes:
    """A record without the blank lines that end it."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None),
             f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + END + block


def page_records(name: str, uri: str | None, payload: bytes, first: str | None, date: str,
                 segment_bytes: int, chunk_bytes: int) -> list[bytes]:
    """The records of one page: a response in as many segments as it needs, or, if `first`
    names the record that holds the same payload, a revisit of it."""
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<{name}>", "WARC-Date": date,
              "WARC-Target-URI": uri and re.sub(r"\s", "%20", uri),
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "Content-Type": "application/http; msgtype=response"}
    if first:
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<{first}>",
                   "WARC-Profile": REVISIT_PROFILE}
        return [_record(fields, b"HTTP/1.1 200 OK\r\nContent-Length: %d" % len(payload) + END)]
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Transfer-Encoding: chunked" + END + chunked(payload, chunk_bytes))
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(parts) == 1:
        return [_record(fields, block)]
    more = [{"WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:{i}>", "WARC-Date": date,
             "WARC-Segment-Origin-ID": f"<{name}>", "WARC-Segment-Number": i}
            for i in range(2, len(parts) + 1)]
    more[-1]["WARC-Segment-Total-Length"] = len(block)
    return [_record(f, p) for f, p in zip([fields | {"WARC-Segment-Number": 1}, *more], parts)]


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url",
                   html: str = "html", min_revisit_bytes: int = 0, segment_bytes: int = 32 << 10,
                   chunk_bytes: int = 8 << 10, records_per_file: int = 2000,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write every page as WARC records named urn:page:<key>:<row>.

    Of pages with equal payloads of at least `min_revisit_bytes` bytes the one with the
    smallest key is the response and the others revisit it; of rows that repeat a key the
    first in the table counts as smaller, and rows without a key as largest. `pages` must
    come from storage, so that a row keeps its place when it is read again. Null html is an
    empty payload. Spark's text writer puts the two line breaks behind each record,
    so the files are WARC under gzip on any storage, and at most `records_per_file` times
    `segment_bytes` large.
    """
    rows = pages.select(F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"),
                                 F.monotonically_increasing_id().alias("row")).alias("page"),
                        F.col(url).alias("url"), F.coalesce(utf8(html), F.lit(b"")).alias("payload")
                        ).withColumn("digest", F.sha1("payload"))
    name = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(F.col(f"{page}.key").cast("string"),
                                                                F.lit("")), F.lit(":"), F.col(f"{page}.row"))
    firsts = rows.groupBy("digest").agg(F.min("page").alias("first"))
    known = rows.join(firsts, "digest").select(
        name("page").alias("name"), "url", "payload",
        F.when((F.length("payload") >= min_revisit_bytes) & (F.col("page") != F.col("first")),
               name("first")).alias("first"))

    def records(batch):
        return [[r for row in zip(*(c.to_pylist() for c in batch.columns))
                 for r in page_records(*row, date, segment_bytes, chunk_bytes)]]

    (map_batches(known, records, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", END.decode()).option("maxRecordsPerFile", records_per_file)
     .option("compression", "gzip").text(path))


def parse_records(data: bytes) -> list[tuple]:
    """The records of one archive as rows of `RECORD`."""
    rows, at = [], 0
    while at < len(data):
        stop = data.index(END, at)
        lines = data[at:stop].decode("utf-8", "replace").split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        size = int(fields["content-length"])
        name = fields["warc-record-id"].strip("<>")
        total = fields.get("warc-segment-total-length")
        rows.append((name, fields.get("warc-segment-origin-id", name).strip("<>"),
                     int(fields.get("warc-segment-number", 1)), total and int(total),
                     fields["warc-type"], fields.get("warc-target-uri"),
                     fields.get("warc-refers-to", "").strip("<>") or None,
                     fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                     data[stop + 4:stop + 4 + size]))
        at = stop + 4 + size + 4
    return rows


def _reassemble(origin: str, records: list[dict]) -> tuple:
    """One row of `PAGE` from all segments of a record."""
    head = records[0]
    block = b"".join(r["block"] for r in records)
    fixed = (origin, head["kind"], head["uri"], head["refers_to"], head["payload_digest"])
    if [r["segment"] for r in records] != [*range(1, len(records) + 1)]:
        return *fixed, None, None, "segments are missing or repeated"
    if len(records) > 1 and records[-1]["total_length"] != len(block):
        return *fixed, None, None, "the total length differs"
    headers, _, body = block.partition(END)
    if head["kind"] == "revisit":
        size = re.search(rb"(?i)content-length:\s*(\d+)", headers)
        return *fixed, size and int(size[1]), None, None
    try:
        payload = unchunked(body) if re.search(rb"(?i)transfer-encoding:\s*chunked", headers) else body
    except ValueError as error:
        return *fixed, None, None, f"broken chunks: {error}"
    problem = None if payload_digest(payload) == head["payload_digest"] else "the digest differs"
    return *fixed, len(payload), payload, problem


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row of `PAGE` per archived page, whatever files its segments lie in.

    Segments are grouped by the identifier of their origin, put in the order of their
    numbers and checked against the total length; then the chunked framing is taken off and
    the payload's digest compared. A page that fails a check keeps its row, with `problem`.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    columns = [c.split()[0] for c in RECORD.split(", ")]

    def parse(batches):
        kinds = pa.schema([(c.split()[0], {"string": pa.string(), "int": pa.int32(),
                                           "long": pa.int64(), "binary": pa.binary()}[c.split()[1]])
                           for c in RECORD.split(", ")])
        for batch in batches:
            for data in batch.column(0):
                rows = parse_records(gzip.decompress(data.as_py()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(kinds)], schema=kinds)

    records = files.mapInArrow(parse, RECORD)
    pages = records.groupBy("origin_id").agg(F.sort_array(F.collect_list(
        F.struct("segment", *[c for c in columns if c not in ("segment", "origin_id")]))).alias("parts"))

    def join(batch):
        rows = [_reassemble(o.as_py(), p.as_py()) for o, p in zip(*batch.columns)]
        return [[r[i] for r in rows] for i in range(len(PAGE.split(", ")))]

    return map_batches(pages, join, PAGE)
