"""WARC archives: write them, give every record a gzip member of its own, and read by index.

Some crawlers compress a whole archive as one gzip stream, which can only be read from
its start.  The normaliser inflates such a stream once, writes each record as its own
member and puts the members' offsets in a sidecar index, so that later jobs can read
any record, and many tasks can share one archive.

Tasks reach the archives through Arrow's file systems, so folders may lie on a shared
disk or in any store that Arrow knows (``file``, ``hdfs``, ``s3``, ``gs``).  A file gets
its final name when it is whole: a repeated task replaces it with the same content.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import stored

PIECE = 1 << 20
GZIP = 31  # zlib's window size for gzip members
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string"
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def _located(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path) if ":/" in path else (pafs.LocalFileSystem(), path)


def _finish(files: pafs.FileSystem, part: str, path: str) -> None:
    if isinstance(files, pafs.LocalFileSystem) or files.get_file_info(path).type == pafs.FileType.NotFound:
        files.move(part, path)
    else:  # an earlier attempt has written the same content
        files.delete_file(part)


def record_bytes(record_id: str, kind: str, uri: str | None, refers_to: str | None, digest: str, payload: bytes) -> bytes:
    """One WARC/1.1 record with an HTTP response; a revisit has its header alone."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if kind == "response":
        block += payload
    # Line breaks in an address would end the header.
    address = "".join(c if c > " " else f"%{ord(c):02X}" for c in uri or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <{record_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        *([f"WARC-Target-URI: {address}"] if address else []),
        *([f"WARC-Refers-To: <{refers_to}>"] if refers_to else []),
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_whole_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write each partition of ``pages`` as one WARC archive that is a single gzip stream.

    ``pages`` has record_id, url, html, record_type, refers_to and payload_digest.
    Returns the path of each archive; empty partitions have none.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        part, out, gz = f"{name}.{uuid.uuid4().hex}", None, zlib.compressobj(1, zlib.DEFLATED, GZIP)
        files, root = _located(folder)
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    files.create_dir(root)
                    out = files.open_output_stream(f"{root}/{part}", compression=None)
                payload = (row["html"] or "").encode()
                out.write(gz.compress(record_bytes(row["record_id"], row["record_type"], row["url"], row["refers_to"], row["payload_digest"], payload)))
        if out is not None:
            out.write(gz.flush())
            out.close()
            _finish(files, f"{root}/{part}", f"{root}/{name}")
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["archive"])

    columns = ["record_id", "url", "html", "record_type", "refers_to", "payload_digest"]
    return pages.select(*columns).mapInArrow(write, "archive string")


class _Inflated:
    """Reads a gzip file of any number of members as one stream, a piece at a time."""

    def __init__(self, source: BinaryIO) -> None:
        self.source, self.gz, self.ready = source, zlib.decompressobj(GZIP), bytearray()

    def _more(self) -> bool:
        raw = self.gz.unused_data if self.gz.eof else self.gz.unconsumed_tail
        raw = raw or self.source.read(PIECE)
        if not raw:
            if not self.gz.eof and self.ready:
                raise EOFError("the archive ends inside a gzip member")
            return False
        if self.gz.eof:
            self.gz = zlib.decompressobj(GZIP)
        self.ready += self.gz.decompress(raw, PIECE)
        return True

    def until(self, mark: bytes) -> bytes | None:
        """The bytes up to and with ``mark``; None at the end of the stream."""
        seen = 0
        while (at := self.ready.find(mark, max(0, seen - len(mark)))) < 0:
            seen = len(self.ready)
            if not self._more():
                if self.ready.strip():
                    raise EOFError("the archive ends inside a record's header")
                return None
        return self.take(at + len(mark))

    def take(self, n: int) -> bytes:
        while len(self.ready) < n:
            if not self._more():
                raise EOFError("the archive ends inside a record")
        found = bytes(self.ready[:n])
        del self.ready[:n]
        return found


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines if x)}


def _records(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Header fields, header and block of each record."""
    stream = _Inflated(source)
    while (head := stream.until(b"\r\n\r\n")) is not None:
        head = head.lstrip(b"\r\n")
        fields = _fields(head)
        yield fields, head, stream.take(int(fields["content-length"]))
        stream.take(4)


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives (column ``archive``: path) with one gzip member per record.

    Each archive is streamed by one task, holding one record at a time.  Beside each new
    archive lies its index, one JSON object per line: offset, length, record_id and
    record_type of each member.  Returns the paths of the indexes.  An archive without
    records gets an empty one and an empty index.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to, root = _located(folder)
        to.create_dir(root)
        for batch in batches:
            done = []
            for path in batch.column(0).to_pylist():
                files, own = _located(path)
                name, attempt, offset = path.rpartition("/")[2], uuid.uuid4().hex, 0
                with (
                    files.open_input_stream(own, compression=None) as source,
                    to.open_output_stream(f"{root}/{name}.{attempt}", compression=None) as out,
                    to.open_output_stream(f"{root}/{name}.index.{attempt}", compression=None) as index,
                ):
                    for fields, head, block in _records(source):
                        gz = zlib.compressobj(wbits=GZIP)
                        member = gz.compress(head + block + b"\r\n\r\n") + gz.flush()
                        entry = {
                            "archive": f"{folder}/{name}", "offset": offset, "length": len(member),
                            "record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": fields.get("warc-type"),
                        }
                        out.write(member)
                        index.write(json.dumps(entry).encode() + b"\n")
                        offset += len(member)
                _finish(to, f"{root}/{name}.{attempt}", f"{root}/{name}")
                _finish(to, f"{root}/{name}.index.{attempt}", f"{root}/{name}.index")
                done.append(f"{folder}/{name}.index")
            yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], ["index"])

    return archives.select("archive").mapInArrow(rewrite, "index string")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records of normalised archives, found through their indexes.

    ``payload_bytes`` is the length that the HTTP header states, so a revisit has that of
    the page it saw; its payload is null.  A payload that doesn't fit its digest fails.
    """
    index = spark.read.schema(INDEX_SCHEMA).json(f"{folder}/*.index")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            rows, held = [], 0
            for path, offset, length in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                if path != name:
                    files, own = _located(path)
                    name, source = path, files.open_input_file(own)
                source.seek(offset)
                record = zlib.decompress(source.read(length), GZIP)
                head, _, rest = record.partition(b"\r\n\r\n")
                fields = _fields(head)
                http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
                digest, kind = fields["warc-payload-digest"].removeprefix("sha256:"), fields["warc-type"]
                if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"{path}: the payload at {offset} doesn't fit its digest")
                rows.append(
                    {
                        "record_id": fields["warc-record-id"].strip("<>"), "record_type": kind,
                        "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
                        "payload_digest": digest, "payload_bytes": int(_fields(http)["content-length"]),
                        "payload": payload if kind == "response" else None,
                    }
                )
                held += len(payload)
                if held > 16 * PIECE:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    text = pa.string()
    schema = pa.schema(
        [("record_id", text), ("record_type", text), ("target_uri", text), ("refers_to", text), ("payload_digest", text),
         ("payload_bytes", pa.int64()), ("payload", pa.binary())]
    )
    return index.select("archive", "offset", "length").mapInArrow(read, RECORD_SCHEMA)


def with_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Mark pages whose payload another page already holds, ready for writing.

    ``pages`` has page_id, url and html; null html is an empty payload.  Of equal payloads of
    ``least_bytes`` or more, that with the smallest page_id is a response and the others
    revisit it.  Repeated rows of that page are all responses.
    """
    record_id = lambda page: F.concat(F.lit("urn:page:"), page.cast("string"))
    html = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha2(html, 256).alias("digest"), F.xxhash64(html).alias("copy"), F.octet_length(html).alias("bytes"))
    first = digests.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"))
    again = digests.join(first, "digest").where("page_id <> first").select("page_id", "copy", "first").distinct()
    # Stored, its size is known before the pages are read: a small table saves them a shuffle.
    again = stored(again, "revisits")
    revisits = F.col("first").isNotNull()
    return (
        pages.select("page_id", "url", "html", F.sha2(html, 256).alias("payload_digest"), F.xxhash64(html).alias("copy"))
        .join(again, ["page_id", "copy"], "left")
        .select(
            F.coalesce(record_id(F.col("page_id")), F.lit("urn:page:")).alias("record_id"), "url", "html", "payload_digest",
            F.when(revisits, "revisit").otherwise("response").alias("record_type"),
            F.when(revisits, record_id(F.col("first"))).alias("refers_to"),
        )
    )
