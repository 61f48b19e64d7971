"""Web archives: write pages as WARC records, normalise one-stream archives, read records back.

Some crawlers compress a whole archive as one gzip stream, which can only be read from its
beginning.  The normaliser inflates such a file once and writes every record as a gzip member
of its own, with a sidecar index of offsets, so that any record can be read alone.

Tasks write files through Arrow's file systems.  Every attempt of a task has files of its
own, and only those that a finished task reports are read, so lost or repeated tasks do no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane import storage
from scorelane.llm.tables import saved
from scorelane.sources.tables import load_table

CHUNK = 1 << 20
_FILES = "path string, records long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record if an equal payload is already archived; the latter holds no payload.

    A page without an id gets a random record id.
    """
    own = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
    kind = "response" if refers_to is None else "revisit"
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        body += payload
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{own}>", "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {quote(url or own, safe=':/?#[]@!$&()*+,;=%~-._')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _open(path: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(path)


def _write_archive(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, base = _open(folder)
    files.create_dir(base, recursive=True)
    name, count, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
    for batch in batches:
        for page, url, html, first in zip(*(batch.column(i) for i in range(4)), strict=True):
            if out is None:
                raw = files.open_output_stream(f"{base}/{name}", compression=None)
                out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=1, mtime=0)
            page, first = page.as_py(), first.as_py()
            out.write(record(page, url.as_py(), (html.as_py() or "").encode(), None if first == page else first))
            count += 1
    if out is not None:
        out.close()
        raw.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count])], ["path", "records"])


def read_head(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header as written and parsed; None at the end of the archive."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    raw, fields = line, {}
    while (line := stream.readline()).strip():
        raw += line
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return raw + line, fields


def normalise(source: BinaryIO, archive: BinaryIO) -> list[dict]:
    """Copy a gzipped archive to ``archive`` with a gzip member per record; offset, length and id of each."""
    index, offset = [], 0
    with gzip.GzipFile(fileobj=source) as stream:
        while (head := read_head(stream)) is not None:
            raw, fields = head
            member, length = zlib.compressobj(6, zlib.DEFLATED, 31), 0
            left = int(fields["content-length"])
            length += archive.write(member.compress(raw)) or 0
            while left:
                part = stream.read(min(left, CHUNK))
                if not part:
                    raise EOFError("the archive ends inside a record")
                left -= len(part)
                length += archive.write(member.compress(part)) or 0
            length += archive.write(member.compress(b"\r\n\r\n") + member.flush()) or 0
            index.append({"offset": offset, "length": length, "id": fields["warc-record-id"]})
            offset += length
    return index


def _normalise_files(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, base = _open(folder)
    files.create_dir(base, recursive=True)
    for batch in batches:
        done = []
        for path in batch.column("path").to_pylist():
            source, at = _open(path)
            name = f"{uuid.uuid4().hex}.warc.gz"
            with source.open_input_stream(at, compression=None, buffer_size=CHUNK) as stream, files.open_output_stream(f"{base}/{name}", compression=None, buffer_size=CHUNK) as out:
                index = normalise(stream, out)
            with files.open_output_stream(f"{base}/{name}.idx", compression=None) as out:
                out.write("".join(json.dumps(entry) + "\n" for entry in index).encode())
            done.append((f"{folder}/{name}", len(index)))
        yield pa.RecordBatch.from_pylist([{"path": p, "records": n} for p, n in done], schema=pa.schema([("path", pa.string()), ("records", pa.int64())]))


def _page(urn: str) -> int | None:
    kind, _, own = urn.strip("<>").rpartition(":")
    return int(own) if kind == "urn:page" else None


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            files, at = _open(path)
            with files.open_input_stream(f"{at}.idx", compression=None) as stream:
                index = [json.loads(line) for line in stream.read().splitlines()]
            rows = []
            with files.open_input_file(at) as archive:
                for entry in index:
                    archive.seek(entry["offset"])
                    data = zlib.decompress(archive.read(entry["length"]), 31)
                    head, _, rest = data.partition(b"\r\n\r\n")
                    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
                    size, digest = int(http.rpartition(b": ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Type"] == "response" and (len(payload), payload_digest(payload)) != (size, digest):
                        raise ValueError(f"{path}: the payload of {fields['WARC-Record-ID']} is damaged")
                    first = fields.get("WARC-Refers-To")
                    rows.append((_page(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], _page(first) if first else None))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def _each_alone(files: DataFrame) -> DataFrame:
    return files.repartition(max(1, files.count()))


def write_one_stream_archives(pages: DataFrame, folder: str, min_payload: int = 0) -> DataFrame:
    """(path, records) of new archives under ``folder``, each one gzip stream, with a record per page.

    Of pages with equal payloads of at least ``min_payload`` bytes, that with the smallest page_id is a response and
    the others revisit it.  A null html is an empty payload.  Every row gets its own record: repeated rows of the
    smallest page_id are all responses, and a page without an id is a response only if no equal payload has one.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha2(html, 256).alias("digest"))
    digests = saved(pages.sparkSession, rows.where(F.octet_length(html) >= min_payload).select("page_id", "digest"), "digests")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    revisits = digests.join(firsts, "digest").where("first IS NOT NULL AND NOT page_id <=> first")
    revisits = revisits.select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "first").distinct()
    same = F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest"))
    rows = rows.join(revisits, same, "left").select("page_id", "url", "html", F.coalesce("first", "page_id").alias("first"))
    return saved(pages.sparkSession, rows.mapInArrow(lambda b: _write_archive(b, folder), _FILES), "archives")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """(path, records) of the archives, rewritten under ``folder`` with a gzip member and an index entry per record."""
    return saved(archives.sparkSession, _each_alone(archives).mapInArrow(lambda b: _normalise_files(b, folder), _FILES), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of every record, found through the indexes.

    The digest is the payload's SHA-1 in base 32; a response whose payload does not match it raises an error.
    """
    return _each_alone(archives).mapInArrow(_read_records, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives and read every record back."""
    folder = storage.fresh_dir(spark, "warc")
    archives = write_one_stream_archives(load_table(spark, data_dir, "pages"), f"{folder}/one-stream")
    return read_archives(normalise_archives(archives, f"{folder}/by-record"))
