"""Web archives (WARC) written from pages and read back as a table of record chunks.

A payload of any size passes through as rows of at most one megabyte, on the way out and on the way in, with a running
digest, so no task holds a whole record. Records are gzip members of their own. Pages with equal payloads are stored
once: one page's record is the response, the others' are revisits that refer to it.

Null payloads count as empty. Null page ids sort last. Files are named by the attempt that wrote them; only those that a
finished task reports are read, so a lost executor leaves no half-written record in the result.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.tables import staged
from keyedflow.session import fresh_dir

CHUNK = 1 << 20
CHUNKS = (
    "record_id string, page_id long, record_type string, refers_to long, chunk_no int, last boolean, "
    "bytes_so_far long, digest_so_far string, payload_bytes long, payload_digest string, data binary"
)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path.removeprefix("file:"))


def _record_id(digest: str, page: int | None, response: bool, turn: int) -> str:
    """A response is named by its payload, so that revisits can refer to it without a lookup."""
    name = digest if response else f"{digest} {page} {turn} {uuid.uuid4()}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _head(row, response: bool, turn: int) -> bytes:
    digest = _base32(bytes.fromhex(row.digest))
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.size}\r\n\r\n".encode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if response else 'revisit'}",
        f"WARC-Record-ID: {_record_id(digest, row.page_id, response, turn)}",
        f"WARC-Target-URI: {' '.join(str(row.url or '').split())}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {row.size}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(http) + (row.size if response else 0)}",
    ]
    if row.has_page:
        lines.append(f"X-Page-ID: {row.page_id}")
    if not response:
        lines.append(f"WARC-Refers-To: {_record_id(digest, None, True, 0)}")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        if row.has_first:
            lines.append(f"X-Refers-To-Page-ID: {row.first_page}")
    return "\r\n".join([*lines, "", ""]).encode() + http


def write_archives(pages: DataFrame, row: Column, least_bytes: int = 0, root: str | None = None) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) and return the archives' paths.

    ``row`` tells rows apart that have the same page id and payload. Payloads under ``least_bytes`` are always stored.
    """
    root = root or fresh_dir(pages.sparkSession, "archives")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), row.alias("row"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    order = F.struct(F.col("page_id").isNull().alias("unknown"), "page_id", "row")
    firsts = pages.groupBy("digest").agg(F.min(order).alias("first"))
    records = pages.join(firsts, "digest").withColumn("size", F.length("payload").cast("long"))
    response = (F.col("row") == F.col("first.row")) | (F.col("size") < least_bytes)
    stored = F.when(response, F.col("size")).otherwise(0)
    parts = F.explode(F.sequence(F.lit(0), F.floor(F.greatest(stored - 1, F.lit(0)) / CHUNK).cast("int")))
    chunks = records.select(
        F.coalesce("page_id", F.lit(0)).alias("page_id"), F.col("page_id").isNotNull().alias("has_page"), "url", "digest", "size",
        response.alias("response"), F.coalesce("first.page_id", F.lit(0)).alias("first_page"), F.col("first.page_id").isNotNull().alias("has_first"),
        F.when(response, F.col("payload")).alias("payload"), parts.alias("part"),
    )
    chunks = chunks.withColumn("data", F.substring(F.coalesce("payload", F.lit(b"")), F.col("part") * CHUNK + 1, F.lit(CHUNK))).drop("payload")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = path = packer = None
        for turn, chunk in enumerate(x for batch in batches for x in batch.itertuples(index=False)):
            if out is None:
                path = f"{root}/{uuid.uuid4().hex}.warc.gz"
                system, local = _open(path)
                system.create_dir(local.rpartition("/")[0])
                out = system.open_output_stream(local, compression=None)
            if chunk.part == 0:
                if packer:
                    out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                out.write(packer.compress(_head(chunk, chunk.response, turn)))
            out.write(packer.compress(chunk.data or b""))
        if out is not None:
            out.write(packer.compress(b"\r\n\r\n") + packer.flush())
            out.close()
            yield pd.DataFrame({"path": [path]})

    return staged(chunks.mapInPandas(write, "path string"), "archive_paths")


def _records(path: str, with_data: bool) -> Iterator[tuple]:
    system, local = _open(path)
    with system.open_input_stream(local, compression=None) as raw, gzip.GzipFile(fileobj=raw) as lines:
        while version := lines.readline():
            if not version.strip():
                continue
            fields = {}
            while line := lines.readline().strip():
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            left = int(fields["content-length"])
            while left and (line := lines.readline()):
                left -= len(line)
                if not line.strip():
                    break
            number = {k: int(fields[k]) if k in fields else None for k in ("x-page-id", "x-refers-to-page-id", "x-payload-length")}
            known = fields["warc-record-id"], number["x-page-id"], fields["warc-type"], number["x-refers-to-page-id"]
            told = number["x-payload-length"], fields["warc-payload-digest"].removeprefix("sha1:")
            digest, done, part = hashlib.sha1(), 0, 0
            while part == 0 or left:
                data = lines.read(min(CHUNK, left))
                if left and not data:
                    raise ValueError(f"{path} ends inside record {known[0]}")
                digest.update(data)
                done, left = done + len(data), left - len(data)
                yield *known, part, not left, done, _base32(digest.digest()), *told, data if with_data else None
                part += 1


def read_archives(paths: DataFrame, with_data: bool = True) -> DataFrame:
    """The archives' records as chunks in order, with the bytes and digest of the payload up to each chunk.

    ``payload_bytes`` and ``payload_digest`` are what the record's header says of the full payload, also for revisits.
    """
    names = [x.split()[0] for x in CHUNKS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                rows, size = [], 0
                for record in _records(path, with_data):
                    rows.append(record)
                    size += len(record[-1] or b"") + 200
                    if size > 4 * CHUNK:
                        yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    return paths.repartition(max(1, paths.count())).mapInPandas(read, CHUNKS)
