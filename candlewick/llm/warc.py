"""Web archives: writing pages as compressed WARC records and reading them back in parallel."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.frames import settled

#: How a gzip member with deflate data begins.
MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 20
#: Ranges are dealt to this many tasks at most; a task takes its ranges in turn.
MAX_TASKS = 50_000
#: Higher levels save little on web pages and take several times as long.
LEVEL = 3
FILES = "path string, n_bytes long, n_records long"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "intact boolean, payload binary"
)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder, which may be a mount or an object store."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", uri))


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member of its own.

    A revisit keeps the HTTP header, with the length of the whole payload, but
    not the payload.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORDS`` from one decoded record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"(?i)content-length: (\d+)", http)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    page = lambda urn: int(m[1]) if urn and (m := re.fullmatch(r"<urn:page:(-?\d+)>", urn)) else None
    whole = fields["WARC-Type"] == "response"
    return (
        page(fields["WARC-Record-ID"]),
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        page(fields.get("WARC-Refers-To")),
        length,
        digest,
        not whole or (len(payload) == length and hashlib.sha1(payload).hexdigest() == digest),
        payload if whole else None,
    )


def records_in_range(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Decode the records whose gzip member starts in ``[start, end)``.

    The range may begin inside a record, so the first member is found by its
    magic bytes.  These also occur by chance in compressed data, so a
    candidate counts only if it decodes to the begin of a WARC record.  From
    there on each member starts where the one before it ends; the last may
    reach past ``end``.
    """
    at, held = start, b""  # held: bytes of the file from position at on
    while at < end:
        if len(held) < len(MAGIC):
            more = file.read_at(CHUNK, at + len(held))
            if not more:
                return
            held += more
        skip = held.find(MAGIC)
        if skip < 0:
            skip = max(1, len(held) - len(MAGIC) + 1)
        if skip:
            at, held = at + skip, held[skip:]
            continue
        unpacker, out, fed = zlib.decompressobj(31), [], 0
        try:
            while not unpacker.eof:
                if fed == len(held):
                    held += (more := file.read_at(CHUNK, at + fed))
                    if not more:
                        raise zlib.error("the file ends inside a member")
                out.append(unpacker.decompress(held[fed:]))
                fed = len(held)
                if sum(map(len, out[:8])) >= 5 and not b"".join(out[:8]).startswith(b"WARC/"):
                    raise zlib.error("not a record")
        except zlib.error:
            at, held = at + 1, held[1:]
            continue
        yield b"".join(out)
        used = fed - len(unpacker.unused_data)
        at, held = at + used, held[used:]


def with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``refers_to``: for repeated payloads, the page with the largest id that holds the same one.

    It is NULL for that page itself and for payloads below ``min_bytes``.
    Only repeated digests are joined back, and Spark broadcasts them if their
    stored size is small.
    """
    digest = F.sha1(F.coalesce(F.col("html").cast("binary"), F.lit(b"")))
    keyed = pages.select("page_id", "url", "html", digest.alias("digest"))
    large = keyed.where(F.octet_length("html") >= min_bytes)
    repeated = large.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = settled(repeated.drop("n"), "warc_repeated")
    later = F.when(F.col("page_id") < F.col("first"), F.col("first"))
    return keyed.join(repeated, "digest", "left").select("page_id", "url", "html", later.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 1000) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``folder``.

    Each task writes a file of its own name and reports it when it is
    complete.  Returns the reported files (``path``, ``n_bytes``,
    ``n_records``); what a lost task left behind is not among them.  A NULL
    html is an empty payload.  A NULL url is replaced by the page's own name.
    Repeated rows give repeated records.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, n_bytes, n_records, out = f"{uuid.uuid4().hex}.warc.gz", 0, 0, None
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    store, root = open_store(folder)
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                packed = record(page_id, url, html or b"", refers_to, date)
                out.write(packed)
                n_bytes += len(packed)
                n_records += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "n_bytes": n_bytes, "n_records": n_records}])

    rows = with_revisits(pages, min_revisit_bytes).withColumn("html", F.col("html").cast("binary"))
    return settled(rows.mapInArrow(write, FILES), "warc_files")


def read_archives(files: DataFrame, range_bytes: int = 8 << 20, payloads: bool = True) -> DataFrame:
    """Read every record of gzip-compressed WARC ``files`` (``path``, ``n_bytes``), whatever their size.

    A task takes byte ranges of ``range_bytes`` and owns the records that
    start inside.  ``intact`` tells whether a response's payload has the
    length and digest that its headers state.  ``payload`` is NULL for
    revisits, and for all records without ``payloads``.  Empty files have no
    records.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
            + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()), ("payload", pa.binary())]
        )
        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                store, at = open_store(path)
                rows, held = [], 0
                with store.open_input_file(at) as file:
                    for data in records_in_range(file, start, end):
                        row = parse_record(data)
                        rows.append(row if payloads else (*row[:-1], None))
                        held += len(data) if payloads else 1000
                        if held > 16 * CHUNK:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    n_ranges = files.agg(F.sum(F.ceil(F.col("n_bytes") / range_bytes))).first()[0] or 1
    starts = files.where("n_bytes > 0").select("path", F.explode(F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(range_bytes))).alias("start"))
    ranges = starts.select("path", "start", (F.col("start") + range_bytes).alias("end"))
    # a number of its own, as Spark would merge such small rows into one task
    return ranges.repartition(min(int(n_ranges), MAX_TASKS), "path", "start").mapInArrow(read, RECORDS)
