"""Writing web pages to WARC archives and reading them back.

Archives hold one gzip member per record.  A page whose payload equals an earlier
page's is a revisit record without the payload.  Reading is sequential: members
are decompressed piece by piece, framed by their content length, and checked
against their digests.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.llm.scratch import Scratch
from churnwatch.llm.words import bounded

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PIECE = 1 << 16


def _digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit, which has the HTTP header only."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(url or 'urn:unknown', safe='%/:=&?~#+!$,;@()*[]')}",
             "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{_digest(hashlib.sha1(payload))}"]
    if refers_to is None:
        block += payload
    else:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    lines.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n") + packer.compress(block + b"\r\n\r\n") + packer.flush()


def _writer(folder: str, date: str, file_bytes: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, name, count = None, "", 0

        def listed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

        for batch in bounded(batches):
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    # A name of its own: a repeated task never touches a listed archive.
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                page_id, url, html, refers_to = row
                out.write(record(page_id, url, (html or "").encode(), refers_to, date))
                count += 1
                if out.tell() >= file_bytes:
                    yield listed()
                    out = None
        if out is not None:
            yield listed()

    return run


def write_archives(pages: DataFrame, folder: str, scratch: Scratch, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   file_bytes: int = 1 << 28) -> DataFrame:
    """Write a record per page below ``folder`` and return the finished archives (path, records).

    Of pages with equal payloads of ``revisit_bytes`` or more, the one with the
    smallest id is the response and the others revisit it.  Null payloads are
    empty.  Pages without an id, and repeated rows of the smallest id, are
    responses.  Only listed archives count; a lost task can leave others.
    """
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                         F.col(payload_col).cast("string").alias("payload"))
    payload = F.coalesce("payload", F.lit(""))
    digests = pages.where(F.octet_length(payload) >= revisit_bytes).select("id", F.sha1(payload.cast("binary")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(first, "digest").where("id <> refers_to").select("id", "refers_to", "digest").distinct()
    records = pages.withColumn("digest", F.sha1(payload.cast("binary"))).join(revisits, ["id", "digest"], "left")
    return scratch.save(records.select("id", "url", "payload", "refers_to").mapInArrow(
        _writer(folder, date, file_bytes), "path string, records long"))


class _Member:
    """The bytes of one gzip member, decompressed as they are asked for."""

    def __init__(self, stream, rest: bytes):
        self.stream, self.rest, self.ready = stream, rest, b""
        self.unpack = zlib.decompressobj(31)

    def more(self) -> bool:
        while not self.unpack.eof:
            packed = self.unpack.unconsumed_tail or self.rest or self.stream.read(_PIECE)
            self.rest = b""
            if not packed:
                raise ValueError("the archive ends within a record")
            piece = self.unpack.decompress(packed, _PIECE)
            if piece:
                self.ready += piece
                return True
        return False

    def head(self) -> dict[str, str]:
        """The lines up to the next empty one, by lower-cased name."""
        while b"\r\n\r\n" not in self.ready:
            if not self.more():
                raise ValueError("a record has no end of its header")
        head, _, self.ready = self.ready.partition(b"\r\n\r\n")
        self.head_bytes = len(head) + 4
        pairs = (x.partition(":") for x in head.decode().split("\r\n")[1:])
        return {name.strip().lower(): value.strip() for name, _, value in pairs}

    def body(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.ready and not self.more():
                raise ValueError("a record is shorter than its content length")
            piece, self.ready = self.ready[:size], self.ready[size:]
            size -= len(piece)
            yield piece

    def end(self) -> bytes:
        """Check that only the record's closing lines are left; the bytes after the member."""
        while self.more():
            pass
        if self.ready != b"\r\n\r\n":
            raise ValueError("a record is longer than its content length")
        return self.unpack.unused_data


def _page(reference: str | None) -> int | None:
    number = (reference or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_records(stream, payloads: bool) -> Iterator[dict]:
    """The records of one archive in order; without ``payloads`` no payload is held in memory."""
    rest = stream.read(_PIECE)
    while rest:
        member = _Member(stream, rest)
        warc = member.head()
        http = member.head()
        sha1, kept = hashlib.sha1(), []
        for piece in member.body(int(warc["content-length"]) - member.head_bytes):
            sha1.update(piece)
            if payloads:
                kept.append(piece)
        digest = warc["warc-payload-digest"].removeprefix("sha1:")
        response = warc["warc-type"] == "response"
        if response and _digest(sha1) != digest:
            raise ValueError(f"record {warc['warc-record-id']} does not match its digest")
        yield {"id": _page(warc["warc-record-id"]), "url": warc["warc-target-uri"], "payload_bytes": int(http["content-length"]),
               "payload_digest": digest, "record_type": warc["warc-type"], "refers_to": _page(warc.get("warc-refers-to")),
               "payload": b"".join(kept).decode() if payloads and response else None}
        rest = member.end() or stream.read(_PIECE)


_RECORD = pa.schema([("id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.string())])


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives at ``path``; revisits have no payload.

    Raises an error for a truncated record, a wrong length or a wrong digest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_stream(name, compression=None) as stream:
                    for row in read_records(stream, payloads):
                        rows.append(row)
                        held += len(row["payload"] or "") + 200
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, _RECORD)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORD)

    files = max(1, archives.count())
    return archives.select("path").repartition(files).mapInArrow(
        run, "id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string")
