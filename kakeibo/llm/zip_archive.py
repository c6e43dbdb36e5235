"""Web archives packaged in ZIP files: WARC records with an index, written and range-read without extraction."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kakeibo.llm.storage import saved

#: A package is closed once its records take so many bytes, so that packages are read in parallel.
PACKAGE_BYTES = 64 << 20
#: Equal payloads of at least so many bytes are stored once.
REVISIT_BYTES = 1000
ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"


def _record(page: int | None, url: str | None, payload: bytes, original: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's length, and leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if original is not None else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if original is not None else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", "WARC-Date: 1970-01-01T00:00:00Z",
        *([f"WARC-Target-URI: {' '.join(url.split())}"] if url else []),
        *([f"WARC-Refers-To: <urn:page:{original}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if original is not None else []),
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}",
    ]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 4, mtime=0)


def _shared_uri(spark: SparkSession, path: str) -> str:
    """``path`` as a URI for workers outside the JVM: on Spark's default file system, with the usual name for S3."""
    if "://" not in path and not path.startswith("file:"):
        default = spark._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
        path = path if default.startswith("file:") else default.rstrip("/") + path
    uri = re.sub(r"^s3[an]://", "s3://", path)
    fs.FileSystem.from_uri(uri)  # fails here, before any work, if workers could not reach it
    return uri


def write_archives(pages: DataFrame, out_dir: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as packages under ``out_dir`` and return their paths.

    The payload is the html in UTF-8; null is an empty payload.  Of equal
    payloads of at least ``REVISIT_BYTES``, the one with the largest page id is
    stored and the others are revisits of it; pages without an id, and pages
    that repeat that largest id, are stored in full.  ``out_dir`` is a path or
    URI that every worker can reach.  An empty table writes no package.
    """
    out_dir = _shared_uri(pages.sparkSession, out_dir)
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    keyed = pages.select(F.col("page_id").cast("bigint"), "url", "html", F.when(F.octet_length(payload) >= REVISIT_BYTES, F.unhex(F.sha1(payload))).alias("digest"))
    repeated = keyed.where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("newest"), F.count("*").alias("n")).where("n > 1")
    pages = keyed.join(saved(repeated.drop("n"), "repeated-payloads"), "digest", "left")
    pages = pages.select("page_id", "url", "html", F.when(F.col("page_id") < F.col("newest"), F.col("newest")).alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(out_dir)
        store.create_dir(root, recursive=True)
        context = TaskContext.get()
        rows = (row for batch in batches for at in range(0, len(batch), 100) for row in zip(*(c.to_pylist() for c in batch.slice(at, 100).columns)))
        row, number = next(rows, None), 0
        while row:
            name = f"part-{context.partitionId():05d}-{context.taskAttemptId()}-{number}.wacz"
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                index, at = [], 0
                with package.open(zipfile.ZipInfo(ARCHIVE), "w", force_zip64=True) as member:
                    while row and at < PACKAGE_BYTES:
                        page, url, html, original = row
                        record = _record(page, url, (html or "").encode(), original)
                        member.write(record)
                        index.append(f"{url or '-'} - ".replace("\n", " ") + json.dumps({"offset": at, "length": len(record)}))
                        row, at = next(rows, None), at + len(record)
                with package.open(zipfile.ZipInfo(INDEX), "w", force_zip64=True) as member:
                    member.write("\n".join(index).encode())
            number += 1
            yield pa.RecordBatch.from_arrays([pa.array([f"{out_dir.rstrip('/')}/{name}"])], ["path"])

    return saved(pages.mapInArrow(write, "path string"), "packages")


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Start and length of each stored member of a ZIP file, from its central directory; ZIP64 fields are honoured."""
    size = file.size()
    tail = file.read_at(min(size, 65557 + 20), max(0, size - 65557 - 20))
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\6\7":
        record = file.read_at(56, struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, found = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, packed, plain, name, extra, comment, offset = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        key = directory[at + 46 : at + 46 + name].decode()
        field, stop = at + 46 + name, at + 46 + name + extra
        while field + 4 <= stop:
            kind, width = struct.unpack_from("<HH", directory, field)
            if kind == 1:  # holds, in this order, those numbers that did not fit above
                wide = iter(struct.unpack_from(f"<{width // 8}Q", directory, field + 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            field += 4 + width
        if method == 0:
            own_name, own_extra = struct.unpack("<26xHH", file.read_at(30, offset))
            found[key] = (offset + 30 + own_name + own_extra, packed)
        at += 46 + name + extra + comment
    return found


def _parsed(record: bytes) -> tuple:
    """Page id, url, type, id referred to, payload, its length and SHA-1 of one WARC record."""
    head, body = gzip.decompress(record).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = body[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    number = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    revisit = fields["WARC-Type"] == "revisit"
    length = next(int(x[16:]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length: "))
    digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    if not revisit and (length != len(payload) or digest != hashlib.sha1(payload).hexdigest()):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"), None if revisit else payload, length, digest


def read_archives(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read all records of the packages whose ``path`` is given.

    Each package's directory and index are read first; then its records are
    fetched one by one by their byte ranges.  Returns ``page_id``, ``url``,
    ``record_type``, ``refers_to``, ``payload`` (null for revisits, or if not
    wanted), ``payload_bytes`` and ``payload_digest`` of the full payload.
    """
    types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                       ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                members = stored_members(file)
                (start, _), (index, length) = members[ARCHIVE], members[INDEX]
                entries = [json.loads(line[line.rindex(" - {") + 3 :]) for line in file.read_at(length, index).decode().split("\n")]
                for at in range(0, len(entries), 200):
                    rows = [_parsed(file.read_at(e["length"], start + e["offset"])) for e in entries[at : at + 200]]
                    columns = [pa.array(c if with_payload or t.name != "payload" else [None] * len(c), t.type) for c, t in zip(zip(*rows), types)]
                    yield pa.RecordBatch.from_arrays(columns, schema=types)

    schema = "page_id bigint, url string, record_type string, refers_to bigint, payload binary, payload_bytes bigint, payload_digest string"
    # One task for each package, as the paths alone are too small for Spark to spread them.
    return packages.repartition(max(1, packages.count())).mapInArrow(read, schema)
