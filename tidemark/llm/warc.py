"""Web archives (WARC 1.1): writing captures, reading records, and joining
the records of one capture.

A capture is three records: the request, the response (or a revisit record
that points to an identical payload), and metadata. The request and the
metadata name the response in WARC-Concurrent-To. Every record is a gzip
member of its own, so archives can be read from any record on.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidemark.llm.common import look_up, utf8, written
from tidemark.session import run_folder
from tidemark.sources.tables import read_table

# Shorter payloads are stored again instead of being referred to.
REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"
KINDS = ("response", "request", "metadata")
# Added to the kind in the record ids of pages without an id.
UNNAMED = 16

RECORD = "record_id string, type string, concurrent_to string, refers_to string, uri string, payload_bytes long, payload_digest string, fields map<string,string>"


def record_id(kind: str, page_id: int | None, place: int = 0) -> str:
    """A record's id: a UUID of the free-form version 8 that holds the kind
    in its first digits and the page id in its last sixteen, around the
    version and variant digits. A page without an id goes by its ``place``
    in the archives."""
    number = KINDS.index(kind) + (UNNAMED if page_id is None else 0)
    digits = f"{(place if page_id is None else page_id) & (1 << 64) - 1:016x}"
    return f"<urn:uuid:{number:08x}-{digits[:4]}-8{digits[4:7]}-8{digits[7:10]}-{digits[10:]:0>12}>"


def page_of(record: str) -> int:
    """The page id in a record's id."""
    _, first, second, third, last = record.strip("<>").removeprefix("urn:uuid:").split("-")
    value = int(first + second[1:] + third[1:] + last[-6:], 16)
    return value - (1 << 64) if value >> 63 else value


def _record(headers: dict[str, str], block: bytes) -> bytes:
    lines = ["WARC/1.1", *[f"{k}: {v}" for k, v in headers.items() if v is not None], f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def capture(page_id: int | None, uri: str, payload: bytes, digest: bytes, refers_to: int | None, place: int = 0) -> bytes:
    """The three records of one page, its payload left out if it revisits."""
    uri = re.sub(r"\s", "%20", uri)
    response, path = record_id("response", page_id, place), "/" + uri.partition("://")[2].partition("/")[2]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    common = {"WARC-Date": DATE, "WARC-Target-URI": uri}
    found = common | {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": response,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "WARC-Refers-To": None if refers_to is None else record_id("response", refers_to),
        "Content-Type": "application/http; msgtype=response",
    }
    asked = common | {"WARC-Type": "request", "WARC-Record-ID": record_id("request", page_id, place), "WARC-Concurrent-To": response, "Content-Type": "application/http; msgtype=request"}
    about = common | {"WARC-Type": "metadata", "WARC-Record-ID": record_id("metadata", page_id, place), "WARC-Concurrent-To": response, "Content-Type": "application/warc-fields"}
    return b"".join(
        [
            _record(asked, f"GET {path} HTTP/1.1\r\nHost: {uri.partition('://')[2].partition('/')[0]}\r\n\r\n".encode()),
            _record(found, http + (payload if refers_to is None else b"")),
            _record(about, b"" if page_id is None else f"page-id: {page_id}\r\n".encode()),
        ]
    )


def _location(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", path) if re.match(r"(file:)?/", path) else path)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (page_id, url, html, digest, refers_to) to ``folder``,
    one archive a task. Rows that repeat a page_id get the same record ids and
    so are read back as one capture; each row without one is a capture of its
    own. An archive appears under its name only when it is
    complete, so a task that runs again replaces its own."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _location(folder)
        name = f"{base}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        part, rows, first = f"{base}/.{uuid.uuid4().hex}", 0, TaskContext.get().partitionId() << 40
        system.create_dir(base, recursive=True)
        with system.open_output_stream(part, compression=None) as out:
            for batch in batches:
                columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "refers_to")]
                for page_id, url, digest, refers_to, html in zip(*columns, utf8(batch.column("html"))):
                    out.write(capture(page_id, url or "", html, digest, refers_to, first + rows))
                    rows += 1
        system.move(part, name)
        yield pa.RecordBatch.from_pydict({"rows": pa.array([rows], pa.int64())})

    pages.mapInArrow(write, "rows long").agg(F.sum("rows")).collect()


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an uncompressed archive stream: headers (names in
    small letters) and block."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers.get("content-length", 0)))


def _described(headers: dict[str, str], block: bytes) -> dict:
    """A record as a row. The payload's size and digest are those of its
    bytes; a revisit record only states them."""
    kind, size, digest, fields = headers.get("warc-type"), None, None, {}
    if kind in ("response", "revisit"):
        head, _, payload = block.partition(b"\r\n\r\n")
        if kind == "response":
            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        else:
            stated = re.search(rb"(?im)^content-length:\s*(\d+)", head)
            size = int(stated[1]) if stated else None
            digest = base64.b32decode(headers.get("warc-payload-digest", "").removeprefix("sha1:")).hex()
    elif kind == "metadata":
        fields = dict(x.split(": ", 1) for x in block.decode("utf-8", "replace").splitlines() if ": " in x)
    return {
        "record_id": headers.get("warc-record-id"), "type": kind, "concurrent_to": headers.get("warc-concurrent-to"),
        "refers_to": headers.get("warc-refers-to"), "uri": headers.get("warc-target-uri"),
        "payload_bytes": size, "payload_digest": digest, "fields": list(fields.items()),
    }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``, without their payloads."""
    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.string()), ("refers_to", pa.string()), ("uri", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("fields", pa.map_(pa.string(), pa.string()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, name = _location(path)
                with system.open_input_stream(name, compression=None) as raw, gzip.open(raw) as stream:
                    rows = []
                    for headers, block in records(stream):
                        rows.append(_described(headers, block))
                        if len(rows) == 2000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema)

    # only the paths are read here; Spark deals the files out by size
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path")
    return files.mapInArrow(read, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit record, the
    request, and the metadata fields, joined through WARC-Concurrent-To.

    A capture without request or metadata has null there; records that name
    a response the archives lack are left out. Of several requests of one
    response the least record id counts.
    """
    whole = F.struct("record_id", "type", "refers_to", "uri", "payload_bytes", "payload_digest")
    is_response = F.col("type").isin("response", "revisit")
    of = F.when(is_response, F.col("record_id")).otherwise(F.col("concurrent_to"))
    return (
        records.where(of.isNotNull())
        .groupBy(of.alias("capture_id"))
        .agg(
            F.min(F.when(is_response, whole)).alias("response"),
            F.min(F.when(F.col("type") == "request", F.struct("record_id", "uri"))).alias("request"),
            F.min_by("fields", F.when(F.col("type") == "metadata", F.col("record_id"))).alias("metadata"),
        )
        .where(F.col("response").isNotNull())
    )


@F.arrow_udf(LongType())
def page_id_of(record_ids: pa.Array) -> pa.Array:
    return pa.array([None if r is None else page_of(r) for r in record_ids.to_pylist()], pa.int64())


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read them back, and describe each capture.

    Of pages with an equal payload of ``REVISIT_BYTES`` or more, the one
    with the largest page_id holds it and the others refer to it. A null
    html is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", html.alias("html"), F.unhex(F.sha1(html.cast("binary"))).alias("digest"))
    holders = (
        pages.where(F.octet_length("html") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("pages"))
        .where(F.col("pages") > 1)
        .select("digest", "holder")
    )
    placed = look_up(pages, written(holders, "payload-holders"), "digest", "page_id")
    refers_to = F.when(F.col("holder") != F.col("page_id"), F.col("holder"))
    folder = run_folder(spark, "archives")
    write_archives(placed.select("page_id", "url", "html", "digest", refers_to.alias("refers_to")), folder)
    captures = assemble(read_archives(spark, folder))
    return captures.select(
        F.col("metadata")["page-id"].cast("long").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        page_id_of("response.refers_to").alias("refers_to"),
    )
