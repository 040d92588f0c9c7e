"""Write web pages as WARC archives, and assemble captures from archives.

A capture consists of a request, a response (or a revisit, where the same payload is already stored)
and a metadata record. The request and the metadata name the third one in WARC-Concurrent-To.
Reading joins the records by that name and gives one nested row per capture.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.rows import stored, unused_name, with_row_numbers

LEAST_PAYLOAD = 100
FILE_BYTES = 32 << 20
BROADCAST_ROWS = 1_000_000
END = "\r\n\r\n"
RECORD = (
    "record_id string, type string, concurrent_to string, refers_to string, uri string, date string,"
    " payload_digest string, payload_bytes bigint, block binary"
)


def _record(kind: str, headers: list[tuple[str, Column]], block: Column) -> Column:
    """A WARC record without the two line breaks that end it. Headers with a NULL value are left out."""
    lines = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\n")]
    lines += [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in headers]
    return F.concat(*lines, F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)


def _record_name(part: str, row: str) -> Column:
    return F.concat(F.lit("<urn:capture:"), F.col(row).cast("string"), F.lit(f":{part}>"))


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write `pages` (page_id, url, html) as gzip-compressed WARC files under `path`.

    The payload is the html in UTF-8; NULL is empty. Of pages with equal payloads of at least 100
    bytes, the one with the smallest page_id (by table order among equals, NULL last) is stored in
    full, and the others become revisit records that refer to it. Line breaks in a URL are dropped.
    Repeated rows are pages of their own. Other columns are ignored, and an empty table gives an
    archive without records. Spark's text writer makes the files, so a lost task is simply repeated.
    """
    html = F.coalesce("html", F.lit(""))
    number = unused_name(pages, "row_number")
    pages = with_row_numbers(pages, number).select(
        F.col(number).alias("row"), "page_id", F.regexp_replace("url", r"[\r\n]", "").alias("url"), html.alias("html"),
        F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("bytes"),
    )
    known = stored(pages.select("row", "page_id", "digest", "bytes"), "page-digests")
    first = F.struct(F.col("page_id").isNull().alias("unknown"), "page_id", "row")
    repeated = known.where(F.col("bytes") >= LEAST_PAYLOAD).groupBy("digest").agg(
        F.min(first)["row"].alias("first_row"), F.count("*").alias("n")
    ).where("n > 1").select("digest", "first_row")
    again = stored(
        known.join(repeated, "digest").where(F.col("row") != F.col("first_row")).select("row", "first_row"), "repeated-pages"
    )
    if again.count() <= BROADCAST_ROWS:  # 16 MB at most; the html then stays where it is read
        joined = pages.join(F.broadcast(again), "row", "left")
    else:
        files = max(1, math.ceil((known.agg(F.sum("bytes")).first()[0] or 0) / FILE_BYTES))
        joined = pages.repartition(files, "row").join(again.repartition(files, "row"), "row", "left")

    main, uri, when = _record_name("response", "row"), ("WARC-Target-URI", F.col("url")), ("WARC-Date", F.lit(date))
    shared = [uri, when, ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest"))]
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(END))
    response = _record("response", [("WARC-Record-ID", main), *shared, ("Content-Type", F.lit("application/http;msgtype=response"))], F.concat(http, F.col("html")))
    revisit = _record(
        "revisit",
        [("WARC-Record-ID", main), *shared, ("WARC-Refers-To", _record_name("response", "first_row")),
         ("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
         ("Content-Type", F.lit("application/http;msgtype=response"))],
        http,
    )
    path_of_url = F.coalesce(F.nullif(F.regexp_extract("url", r"^[a-z]+://[^/?#]*([^#]*)", 1), F.lit("")), F.lit("/"))
    host = F.coalesce(F.regexp_extract("url", r"^[a-z]+://([^/?#]*)", 1), F.lit(""))
    request = _record(
        "request",
        [("WARC-Record-ID", _record_name("request", "row")), uri, when, ("WARC-Concurrent-To", main), ("Content-Type", F.lit("application/http;msgtype=request"))],
        F.concat(F.lit("GET "), path_of_url, F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(END)),
    )
    fields = F.concat(
        F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")), F.lit("")),
        F.lit("payload-bytes: "), F.col("bytes").cast("string"), F.lit("\r\n"),
    )
    metadata = _record(
        "metadata",
        [("WARC-Record-ID", _record_name("metadata", "row")), uri, when, ("WARC-Concurrent-To", main), ("Content-Type", F.lit("application/warc-fields"))],
        fields,
    )
    other = F.col("first_row").isNotNull()
    records = joined.select(F.concat_ws(END, request, F.when(other, revisit).otherwise(response), metadata).alias("value"))
    records.write.option("lineSep", END).option("compression", "gzip").text(path)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record; blocks are cut by Content-Length."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        length = int(headers.get("content-length", 0))
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"record {headers.get('warc-record-id')} ends after {len(block)} of {length} bytes")
        yield headers, block


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the WARC files under `path`, one row each (see RECORD).

    The digest and size of a response's payload are computed anew and must match its header. Without
    `payloads`, blocks of responses stay empty.
    """

    def parse(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                raw = io.BytesIO(content.as_buffer())
                packed = raw.read(2) == b"\x1f\x8b"
                raw.seek(0)
                for headers, block in parse_records(gzip.open(raw) if packed else raw):
                    rows.append(_row(headers, block, payloads))
                    held += len(rows[-1][-1])
                    if held > 8 << 20 or len(rows) == 10_000:
                        yield _batch(rows)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(parse, RECORD)


def _row(headers: dict[str, str], block: bytes, payloads: bool) -> tuple:
    kind, digest, size = headers.get("warc-type"), headers.get("warc-payload-digest", "").rpartition(":")[2] or None, None
    if kind == "response":
        payload = memoryview(block)[block.find(b"\r\n\r\n") + 4 :]
        size, found = len(payload), hashlib.sha256(payload).hexdigest()
        if digest and len(digest) == 64 and digest != found:
            raise ValueError(f"payload of {headers.get('warc-record-id')} does not match its digest")
        digest = found
        block = block if payloads else b""
    names = ["concurrent-to", "refers-to", "target-uri", "date"]
    return headers.get("warc-record-id"), kind, *(headers.get(f"warc-{n}") for n in names), digest, size, block


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 7 + [pa.int64(), pa.binary()]
    names = [column.split()[0] for column in RECORD.split(",")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: capture_id and the nested records response, request and metadata.

    `response` holds the response or revisit record. A request or metadata record whose response is
    missing still gives a row, with a NULL response. Of several records of a kind for one response, the one
    with the smallest record id counts. All records of a capture meet in one shuffle.
    """
    record = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    is_main = F.col("type").isin("response", "revisit")
    kinds = {"response": is_main, "request": F.col("type") == "request", "metadata": F.col("type") == "metadata"}
    capture = F.when(is_main, F.col("record_id")).otherwise(F.coalesce("concurrent_to", "record_id"))
    return records.where(is_main | F.col("type").isin("request", "metadata")).groupBy(capture.alias("capture_id")).agg(
        *[F.min_by(F.when(own, record), F.when(own, F.col("record_id"))).alias(kind) for kind, own in kinds.items()]
    )
