"""Web archives: write pages as WARC records, and assemble captures from records.

A capture is what belongs to one request: its request, its response (or a
revisit that points to an earlier response with the same payload) and its
metadata, tied together by WARC-Concurrent-To.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads from this size on are stored once; further copies become revisits.
LEAST_REVISIT_BYTES = 1000
#: Records in an archive file at most, so that reading one back takes little memory.
FILE_RECORDS = 6_000
#: Bytes of payload that a reading task hands on at once.
BATCH_BYTES = 16 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORDS = (
    "record_id string, type string, concurrent_to array<string>, refers_to string, uri string, date string, "
    "http_header string, payload binary, payload_bytes bigint, payload_digest string, fields map<string,string>"
)


def _record_id(*parts: str | Column) -> Column:
    digest = F.md5(F.concat_ws("\n", *parts))
    cuts = [F.substring(digest, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def _record(headers: dict[str, Column | str | None], block: Column) -> Column:
    """A record up to the two line breaks that end it; headers that are null are left out."""
    lines = [
        F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value))
        for name, value in headers.items()
    ]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, length), F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write each page as request, response and metadata records to gzipped archives in ``folder``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    The payload is the html in UTF-8; null counts as empty. Of captures with
    equal payloads of :data:`LEAST_REVISIT_BYTES` or more, the one with the
    largest page_id (then url) holds the payload and the others refer to it.
    Rows repeated exactly write the same records again, with the same ids.
    """
    pages = pages.select(
        F.col("page_id").cast("string").alias("page_id"),
        F.col("page_id").alias("number"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumn("digest", F.sha1("html"))
    large = pages.where(F.octet_length("html") >= LEAST_REVISIT_BYTES)
    named = F.struct("number", "url", "page_id")
    shared = large.groupBy("digest").agg(F.max(named).alias("holder"), F.min(named).alias("other"))
    shared = shared.where("holder != other").select("digest", "holder")

    page_key = F.coalesce("page_id", F.lit("none"))
    own = _record_id(F.lit("response"), page_key, "url", "digest")
    holder_key = F.coalesce("holder.page_id", F.lit("none"))
    holder = F.when(F.col("holder").isNotNull(), _record_id(F.lit("response"), holder_key, "holder.url", "digest"))
    revisit = F.coalesce(holder != own, F.lit(False))
    common = {"WARC-Target-URI": F.col("url"), "WARC-Date": date}
    answer = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"), F.lit("\r\n\r\n"),
    )
    response = _record(
        {
            "WARC-Type": F.when(revisit, "revisit").otherwise("response"), "WARC-Record-ID": own, **common,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
            "WARC-Refers-To": F.when(revisit, holder), "WARC-Profile": F.when(revisit, REVISIT_PROFILE),
            "Content-Type": "application/http;msgtype=response",
        },
        F.when(revisit, answer).otherwise(F.concat(answer, "html")),
    )
    request = _record(
        {
            "WARC-Type": "request", "WARC-Record-ID": _record_id(F.lit("request"), own), **common,
            "WARC-Concurrent-To": own, "Content-Type": "application/http;msgtype=request",
        },
        F.concat(F.lit("GET "), "url", F.lit(" HTTP/1.1\r\n\r\n")),
    )
    metadata = _record(
        {
            "WARC-Type": "metadata", "WARC-Record-ID": _record_id(F.lit("metadata"), own), **common,
            "WARC-Concurrent-To": own, "Content-Type": "application/warc-fields",
        },
        F.concat(F.lit("page-id: "), F.coalesce("page_id", F.lit("")), F.lit("\r\n")),
    )
    records = pages.join(shared, "digest", "left").select(F.explode(F.array(request, response, metadata)))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option(
        "maxRecordsPerFile", FILE_RECORDS
    ).text(folder)


def parse_archive(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """Records of one unpacked archive, as tuples in the order of the record table's columns."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        lines = _fields(iter(stream.readline, b""))
        headers = dict(lines)
        block = stream.read(int(headers.get("content-length", 0)))
        kind = headers.get("warc-type")
        http, payload, fields = None, None, []
        if "application/http" in headers.get("content-type", ""):
            head, _, payload = block.partition(b"\r\n\r\n")
            http = head.decode("utf-8", "replace")
        elif headers.get("content-type") == "application/warc-fields":
            fields = _fields(iter(block.splitlines(keepends=True)))
        held = payload if kind == "response" else None
        yield (
            headers.get("warc-record-id"), kind, [value for name, value in lines if name == "warc-concurrent-to"],
            headers.get("warc-refers-to"),
            headers.get("warc-target-uri"), headers.get("warc-date"), http, held,
            None if held is None else len(held), None if held is None else hashlib.sha1(held).hexdigest(),
            list(dict(fields).items()),
        )


def _fields(lines: Iterator[bytes]) -> list[tuple[str, str]]:
    fields = []
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields.append((name.strip().lower(), value.strip()))
    return fields


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all archives in ``folder``, gzipped by file or by record, or not at all."""
    text = pa.string()
    kinds = [text] * 2 + [pa.list_(text)] + [text] * 4 + [pa.binary(), pa.int64(), text, pa.map_(text, text)]
    names = [column.split()[0] for column in _RECORDS.split(", ")]

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                stream = io.BytesIO(content.as_py())
                if stream.getvalue()[:2] == b"\x1f\x8b":
                    stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
                rows, held = [], 0
                for record in parse_archive(stream):
                    rows.append(record)
                    held += record[8] or 0
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), names)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parsed, _RECORDS)


def assemble(records: DataFrame) -> DataFrame:
    """Join the records of each capture into one nested row.

    Returns ``capture_id`` (the response's or revisit's record id) and the
    structs ``response``, ``request`` and ``metadata``; one that is missing is
    null. Either record may name the other as concurrent, as archiving tools
    differ in this, and metadata may name the request instead. Records that are
    neither a response or revisit nor tied to one are left out. A record that
    occurs again under the same id counts once; a request that several responses
    name goes to the one with the least id. Columns that ``records`` lacks are left
    out of the structs: drop ``payload`` first where it is not needed, and it
    will not be shuffled.
    """
    answer = F.col("type").isin("response", "revisit")
    parts = {"response": answer, "request": F.col("type") == "request", "metadata": F.col("type") == "metadata"}
    columns = {
        "response": ["type", "refers_to", "uri", "date", "http_header", "payload", "payload_bytes", "payload_digest"],
        "request": ["record_id", "http_header"],
        "metadata": ["record_id", "fields"],
    }
    # Each record meets those that name it, or that it names, at their ids.
    links = F.coalesce("concurrent_to", F.array().cast("array<string>"))
    met = records.withColumn("at", F.explode(F.array_distinct(F.concat(F.array("record_id"), links))))
    own = F.col("at").eqNullSafe(F.col("record_id"))
    gathered = []
    for part, names in columns.items():
        here = parts[part] & own if part == "response" else parts[part]
        fields = F.struct(*(F.col(c) for c in names if c in records.columns))
        gathered.append(F.first(F.when(here, fields), ignorenulls=True).alias(part))
    named_by = F.min(F.when(answer & ~own, F.col("record_id"))).alias("named_by")
    names_other = F.min(F.when(~answer & own, F.try_element_at(links, F.lit(1)))).alias("names_other")
    places = met.where("at is not null").groupBy("at").agg(*gathered, named_by, names_other)
    # What met at a request's id belongs to the response that the request is tied to.
    capture = F.when(F.col("response").isNotNull(), F.col("at")).otherwise(F.coalesce("named_by", "names_other"))
    whole = places.withColumn("capture_id", capture).where("capture_id is not null").groupBy("capture_id")
    return whole.agg(*(F.first(part, ignorenulls=True).alias(part) for part in columns)).where("response is not null")
