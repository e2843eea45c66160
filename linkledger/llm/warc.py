"""WARC archives of fetched pages: a writer and a sequential reader.

An archive is a chain of gzip members with one record each.  The reader walks
the chain with one incremental decompressor at a time: it reads the record
header, takes as many block bytes as ``Content-Length`` says, checks the record's
end and the payload's digest, and goes on behind the member.  It holds a read
buffer and one payload in memory, never an archive.

Defined results: a null page is an empty payload; a payload shorter than
``min_bytes`` is never a revisit; of equal payloads the smallest page id is the
response (null ids come last, and equal smallest ids are all responses).  A
record that breaks the format is returned with ``problem`` set; what follows a
broken gzip stream cannot be framed, so that archive ends there.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.llm.storage import limit_batches, stored
from linkledger.session import run_folder
from linkledger.sources.tables import table_path

READ_BYTES = 1 << 17
ARCHIVE_BYTES = 1 << 28
RECORD_SCHEMA = ("record_type string, record_id string, target_uri string, date string, refers_to string, "
                 "payload_bytes long, payload_digest string, payload binary, problem string")


def _filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path if re.match(r"\w+:/", path) else f"file://{path}")


def record(kind: str, record_id: str, uri: str | None, date: str, payload: bytes, digest: str,
           refers_to: str | None = None) -> bytes:
    """One record as a gzip member.  A revisit keeps the payload's HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if kind == "response" else b"")
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              "WARC-Target-URI": quote(uri, safe="%/:=&?~#+!$,;'@()*[]") if uri else None,
              "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
              "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
              if kind == "revisit" else None,
              "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs if name}


class _Member:
    """The decompressed bytes of one gzip member, taken piece by piece."""

    def __init__(self, source: BinaryIO, rest: bytes):
        self._source, self._packed, self._plain = source, rest, bytearray()
        self._unpacker = zlib.decompressobj(31)

    def _more(self) -> bool:
        if self._unpacker.eof:
            return False
        self._packed = self._packed or self._source.read(READ_BYTES)
        if not self._packed:
            raise EOFError("the archive ends within a record")
        self._plain += self._unpacker.decompress(self._packed, READ_BYTES)
        self._packed = self._unpacker.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        searched = 0
        while (at := self._plain.find(mark, searched)) < 0:
            searched = max(0, len(self._plain) - len(mark))
            if not self._more():
                raise ValueError("the record has no end of header")
        taken = bytes(self._plain[:at])
        del self._plain[:at + len(mark)]
        return taken

    def take(self, size: int) -> Iterator[bytes]:
        while size:
            if not self._plain and not self._more():
                raise ValueError("the block is shorter than Content-Length")
            piece = bytes(self._plain[:size])
            del self._plain[:size]
            size -= len(piece)
            if piece:
                yield piece

    def finish(self) -> tuple[bytes, bytes]:
        """What is left of the record, and the bytes read beyond the member."""
        left = bytearray()
        while self._plain or self._more():
            left += self._plain[:8]
            self._plain.clear()
        return bytes(left), self._unpacker.unused_data


def read_records(source: BinaryIO, payloads: bool = True) -> Iterator[dict]:
    """The records of one archive in order, as dicts with the fields of ``RECORD_SCHEMA``."""
    rest = source.read(READ_BYTES)
    while rest:
        member, out, problems = _Member(source, rest), dict.fromkeys(x.split()[0] for x in RECORD_SCHEMA.split(", ")), []
        try:
            try:
                fields = _fields(member.until(b"\r\n\r\n"))
                named = {name: fields.get(f"warc-{name.replace('_', '-')}") for name in ("record_id", "refers_to")}
                out |= {name: value and value.strip("<>") for name, value in named.items()}
                out |= {"record_type": fields.get("warc-type"), "date": fields.get("warc-date"),
                        "target_uri": fields.get("warc-target-uri")}
                head, body, digest, size = bytearray(), bytearray(), hashlib.sha256(), 0
                in_head = fields.get("content-type", "").startswith("application/http")
                for piece in member.take(int(fields["content-length"])):
                    if in_head:
                        head += piece
                        if (end := head.find(b"\r\n\r\n")) < 0:
                            continue
                        in_head, piece = False, bytes(head[end + 4:])
                        del head[end:]
                    digest.update(piece)
                    size += len(piece)
                    if payloads:
                        body += piece
                said = fields.get("warc-payload-digest", "").removeprefix("sha256:")
                if out["record_type"] == "revisit":
                    out |= {"payload_bytes": int(_fields(bytes(head)).get("content-length", 0)), "payload_digest": said}
                else:
                    out |= {"payload_bytes": size, "payload_digest": digest.hexdigest(),
                            "payload": bytes(body) if payloads else None}
                    if said and said != out["payload_digest"]:
                        problems.append("the payload does not match its digest")
            except (ValueError, KeyError) as wrong:
                problems.append(str(wrong))
            left, rest = member.finish()
            if left != b"\r\n\r\n" and not problems:
                problems.append("the block is longer than Content-Length")
            rest = rest or source.read(READ_BYTES)
        except (zlib.error, EOFError) as broken:
            problems, rest = [str(broken)], b""
        yield out | {"problem": "; ".join(problems) or None}


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 100, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: str | None = None, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record per page below ``folder`` and return the archives as ``path``, ``records``, ``bytes``.

    Every task attempt writes files of its own; only those of finished attempts
    are in the returned table, so a repeated task adds no record.
    """
    limit_batches(pages.sparkSession)
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    records = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("_order"),
                           F.col(url_col).alias("url"), body.alias("payload"), F.sha2(body, 256).alias("digest"))
    first = stored(
        records.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
        .agg(F.min("_order").cast("string").alias("first"), F.count(F.lit(1)).alias("_copies"))
        .where("_copies > 1").drop("_copies"), "first-payloads")
    files, root = _filesystem(folder)
    files.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _filesystem(folder)
        out, done = None, []

        def close() -> None:
            out["stream"].close()
            done.append((out["path"], out["records"], out["bytes"]))

        for batch in batches:
            for page_id, url, payload, digest, first_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = {"path": f"{folder}/{name}", "stream": files.open_output_stream(f"{root}/{name}", compression=None),
                           "records": 0, "bytes": 0}
                again = first_id is not None and first_id != page_id
                packed = record("revisit" if again else "response", f"urn:page:{page_id or ''}", url, date, payload,
                                digest, f"urn:page:{first_id}" if again else None)
                out["stream"].write(packed)
                out["records"] += 1
                out["bytes"] += len(packed)
                if out["bytes"] >= archive_bytes:
                    close()
                    out = None
        if out:
            close()
        if done:
            yield pa.record_batch([pa.array(column) for column in zip(*done, strict=True)], ["path", "records", "bytes"])

    joined = records.join(first, "digest", "left").select("id", "url", "payload", "digest", "first")
    return stored(joined.mapInArrow(write, "path string, records long, bytes long"), "archive-list")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives named in column ``path``, one archive per task at a time."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, place = _filesystem(path)
                with files.open_input_stream(place, compression=None) as source:
                    held, size = [], 0
                    for one in read_records(source, payloads):
                        held.append(one)
                        size += len(one["payload"] or b"")
                        if len(held) >= 5000 or size >= 1 << 25:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_pylist(held, schema)

    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, RECORD_SCHEMA.split(", "))])
    tasks = max(1, archives.count())
    return archives.select("path").repartition(tasks).mapInArrow(read, RECORD_SCHEMA)


def page_archive_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list what each record holds."""
    pages = spark.read.parquet(table_path(sf_dir, "pages"))
    records = read_archives(write_archives(pages, run_folder(spark, "page-archives")), payloads=False)
    page = lambda urn: F.regexp_extract(urn, r"^urn:page:(\d+|-\d+)$", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"), "problem")
