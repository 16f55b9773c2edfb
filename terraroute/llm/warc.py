"""Web archives: one gzip member per record, read back as a stream.

Archives are written and read by the tasks themselves through Arrow's file
systems (local and shared folders, HDFS, S3, Google Cloud), so no archive has
to fit in memory, only its largest record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terraroute.llm.common import materialise
from terraroute.session import ensure_package_on_workers, scratch_path

REVISIT_BYTES = 100  # smaller payloads are always stored
_CHUNK = 1 << 18
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "<urn:x-record:{}>"
_RECORD = "id string, record_type string, refers_to string, url string, date string, content_type string, payload binary"
_BATCH_BYTES = 1 << 24  # of payloads that go to Spark at once


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def warc_record(record_id: int, url: str | None, payload: bytes, digest: str, date: str,
                refers_to: int | None = None) -> bytes:
    """A response record, or a revisit record that names the response with the same payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _ID.format(record_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Refers-To": None if refers_to is None else _ID.format(refers_to),
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class _Content:
    """The bytes of an archive, decompressed if it is made of gzip members."""

    def __init__(self, stream):
        self.stream, self.raw, self.ready = stream, stream.read(_CHUNK), b""
        self.packed, self.member = self.raw[:2] == b"\x1f\x8b", None

    def more(self) -> bytes:
        """Some more bytes; empty at the end of the archive."""
        while True:
            self.raw = self.raw or self.stream.read(_CHUNK)
            if not self.raw:
                if self.member is not None:
                    raise ValueError("the archive ends within a record")
                return b""
            if not self.packed:
                out, self.raw = self.raw, b""
                return out
            self.member = self.member or zlib.decompressobj(wbits=31)
            out = self.member.decompress(self.raw, _CHUNK)
            self.raw = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
            if self.member.eof:
                self.member = None
            if out:
                return out

    def head(self) -> dict[str, str] | None:
        """The header lines up to the next empty line, by lower-case name; None at the end of the archive."""
        while b"\r\n\r\n" not in self.ready:
            part = self.more()
            if not part:
                if not self.ready:
                    return None
                raise ValueError("a record has no complete header")
            self.ready += part
        head, self.ready = self.ready.split(b"\r\n\r\n", 1)
        if not head.startswith(b"WARC/"):
            raise ValueError("a record does not start where the one before it ends")
        return _fields(head)

    def take(self, size: int) -> bytes:
        """Exactly ``size`` bytes."""
        parts = []
        while size > 0:
            part = self.ready or self.more()
            if not part:
                raise ValueError("a record is shorter than its content length")
            self.ready, part = part[size:], part[:size]
            size -= len(part)
            parts.append(part)
        return b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    """Header lines after the first, by lower-case name."""
    lines = [x.partition(b":") for x in head.splitlines()[1:]]
    return {k.decode("utf-8", "replace").strip().lower(): v.decode("utf-8", "replace").strip() for k, _, v in lines}


def _matches(stated: str | None, *contents: bytes) -> bool:
    """Whether a digest (algorithm:value, hexadecimal or base 32) is that of one of the contents.

    Missing digests and those of unknown algorithms match everything.
    """
    name, _, value = (stated or "").partition(":")
    name = name.lower().replace("sha-", "sha")
    if name not in ("md5", "sha1", "sha224", "sha256", "sha384", "sha512"):
        return True
    digests = [hashlib.new(name, x).digest() for x in contents]
    return any(value.lower() == d.hex() or value.upper().rstrip("=") == base64.b32encode(d).decode().rstrip("=") for d in digests)


def _joined_chunks(body: bytes) -> bytes:
    """An HTTP body without its chunk sizes; as it is if it has none or is cut off."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length + 2
    return body


def _payload(block: bytes, content_type: str) -> tuple[bytes, bytes]:
    """The payload of a block, and the same as it was sent: what follows the header of an HTTP message, else all."""
    if not content_type.lower().startswith("application/http"):
        return block, block
    end = re.search(rb"\r?\n\r?\n", block)
    head, sent = (block[:end.start()], block[end.end():]) if end else (block, b"")
    chunked = "chunked" in _fields(head).get("transfer-encoding", "").lower()
    return (_joined_chunks(sent) if chunked else sent), sent


def read_records(stream) -> Iterator[dict]:
    """The records of one archive in order, of any type, with payloads and verified digests.

    Ids are as the archive has them. A record's length comes from its header,
    never from the data. The block digest of every record is checked, and the
    payload digest where the record holds the whole payload: a revisit record
    has the digest of a payload stored elsewhere, a segment that of all
    segments. Truncated records, wrong lengths and wrong digests raise ValueError.
    """
    content = _Content(stream)
    while (warc := content.head()) is not None:
        if not re.fullmatch("[0-9]+", warc.get("content-length", "")):
            raise ValueError("a record has no content length")
        block = content.take(int(warc["content-length"]))
        if content.take(4) != b"\r\n\r\n":
            raise ValueError("a record does not end where its content length says")
        kind, content_type = warc.get("warc-type"), warc.get("content-type")
        payload, sent = _payload(block, content_type or "")
        whole = kind != "revisit" and "warc-segment-number" not in warc
        if not _matches(warc.get("warc-block-digest"), block) or whole and not _matches(warc.get("warc-payload-digest"), payload, sent):
            raise ValueError(f"{warc.get('warc-record-id')} does not match its digest")
        url = warc.get("warc-target-uri")
        yield {"id": warc.get("warc-record-id"), "record_type": kind, "refers_to": warc.get("warc-refers-to"),
               "url": url and re.sub("^<(.*)>$", r"\1", url), "date": warc.get("warc-date"), "content_type": content_type,
               "payload": payload}


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write one record per page; returns (path, records), one row per archive.

    Each task writes one archive under a name of its own, and only archives of
    tasks that succeeded are listed, so a task that runs again leaves no double
    records. Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes the
    one with the smallest id is stored and the others refer to it. A null html
    is an empty payload.
    """
    ensure_package_on_workers(pages.sparkSession)
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    # Only payloads that occur again: few enough, as a rule, to reach every task without moving pages.
    repeated = materialise(rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
                           .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
                           .select("digest", "first"), "repeated")
    rows = (rows.join(repeated, "digest", "left")
            .select("id", "url", "payload", "digest", F.when(F.col("id") != F.col("first"), F.col("first")).alias("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, count, out = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for k in range(batch.num_rows):
                if out is None:
                    system, at = _open(path)
                    system.create_dir(at.rpartition("/")[0])
                    out = system.open_output_stream(at, compression=None)
                number, url, body, digest, first = (c[k].as_py() for c in batch.columns)
                packer = zlib.compressobj(4, wbits=31)
                out.write(packer.compress(warc_record(number, url, body, digest, date, first)) + packer.flush())
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return materialise(rows.mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives listed in column ``path`` with their payloads, one task for each archive."""
    ensure_package_on_workers(archives.sparkSession)
    schema = pa.schema([(n, pa.string() if t == "string" else pa.binary())
                        for n, t in (x.split() for x in _RECORD.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, at = _open(path)
                rows, size = [], 0
                with system.open_input_stream(at, compression=None) as stream:
                    for record in read_records(stream):
                        rows.append(record)
                        size += len(record["payload"])
                        if len(rows) == 10_000 or size >= _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, _RECORD)


def page_payloads(records: DataFrame) -> DataFrame:
    """(id, payload_bytes, payload_digest, record_type, refers_to, url) of records that ``write_archives`` wrote.

    Ids are those of the pages. Sizes and SHA-256 digests are taken from the
    payloads; a revisit record has those of the record it refers to.
    """
    number = lambda name: F.regexp_extract(name, "(-?[0-9]+)>$", 1).cast("long")
    rows = materialise(records.select(
        number("id").alias("id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"), "url"), "payloads")
    revisits = rows.where("record_type = 'revisit'")
    stored = (rows.join(revisits.select(F.col("refers_to").alias("id")).distinct(), "id", "left_semi")
              .select(F.col("id").alias("refers_to"), "payload_bytes", "payload_digest"))
    return rows.where("record_type != 'revisit'").unionByName(
        revisits.drop("payload_bytes", "payload_digest").join(stored, "refers_to", "left"))


def archive_folder(pages: DataFrame) -> str:
    """A new shared folder for archives."""
    return scratch_path(pages.sparkSession, "warc")
