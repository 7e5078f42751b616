"""Web archives packaged in ZIP files, written and read in parallel.

A package is a ZIP file whose members are stored, not compressed again:

    archive/data.warc.gz   one gzip member per WARC record
    indexes/index.cdxj     a line per record: key, time, JSON with offset and length

``PackageReader`` parses the ZIP directories itself, ZIP64 included, and then
reads single records by byte range; no member is ever extracted.  Packages
live in any store that ``pyarrow.fs`` opens.
"""

from __future__ import annotations

import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from fleetgauge.session import materialize, scratch_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
# Payload bytes after which a package is closed and the next one begun.
PACKAGE_BYTES = 16 << 20
STAMP = "2024-01-01T00:00:00Z"
IN_32_BITS, IN_16_BITS = 0xFFFFFFFF, 0xFFFF


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record of an HTTP response.  A revisit (``refers_to`` given) keeps the
    HTTP header, which tells the payload's size, and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {STAMP}",
            f"WARC-Target-URI: {quote(url or '', safe=':/?&=#%+,;@~!$()*')}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict:
    """Fields of one WARC record; the digest of a response is taken from its payload."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    said = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    page = lambda name: int(v) if (v := fields.get(name, "")[len("<urn:page:"):-1]) else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response":
        if len(payload) != int(said["Content-Length"]) or hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": page("WARC-Record-ID"), "url": unquote(fields["WARC-Target-URI"]),
            "payload": payload if kind == "response" else None, "payload_bytes": int(said["Content-Length"]),
            "payload_digest": digest, "record_type": kind, "refers_to": page("WARC-Refers-To")}


class PackageReader:
    """Random access to the stored members of a ZIP file and to the records inside."""

    def __init__(self, file, size: int):
        self.file, self.size = file, size
        self.members = self._directory()

    def _read(self, at: int, length: int) -> bytes:
        self.file.seek(at)
        got = self.file.read(length)
        if len(got) != length:
            raise ValueError("truncated archive")
        return got

    def _directory(self) -> dict[str, tuple[int, int]]:
        """Name -> (offset of its local header, size)."""
        tail_at = max(0, self.size - 22 - IN_16_BITS)
        tail = self._read(tail_at, self.size - tail_at)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError("no end of central directory")
        count, length, start = struct.unpack("<10xHII", tail[end:end + 20])
        if IN_16_BITS == count or IN_32_BITS in (length, start):
            locator = self._read(tail_at + end - 20, 20)
            if locator[:4] != b"PK\x06\x07":
                raise ValueError("no ZIP64 locator")
            wide = self._read(struct.unpack("<8xQ4x", locator)[0], 56)
            count, length, start = struct.unpack("<32xQQQ", wide)
        listing, at, members = self._read(start, length), 0, {}
        for _ in range(count):
            if listing[at:at + 4] != b"PK\x01\x02":
                raise ValueError("damaged central directory")
            method, packed, full, n_name, n_extra, n_comment, offset = struct.unpack("<10xH8xIIHHH8xI", listing[at:at + 46])
            name = listing[at + 46:at + 46 + n_name].decode()
            extra = listing[at + 46 + n_name:at + 46 + n_name + n_extra]
            while len(extra) >= 4:
                tag, n = struct.unpack("<HH", extra[:4])
                if tag == 1:  # ZIP64: only the values that did not fit, in this order
                    wide = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                    full = next(wide) if full == IN_32_BITS else full
                    packed = next(wide) if packed == IN_32_BITS else packed
                    offset = next(wide) if offset == IN_32_BITS else offset
                extra = extra[4 + n:]
            if method == 0:
                members[name] = (offset, packed)
            at += 46 + n_name + n_extra + n_comment
        return members

    def read(self, member: str, at: int = 0, length: int | None = None) -> bytes:
        """Bytes ``at`` to ``at + length`` of a stored member."""
        header, size = self.members[member]
        n_name, n_extra = struct.unpack("<26xHH", self._read(header, 30))
        length = size - at if length is None else length
        if at + length > size:
            raise ValueError("range outside the member")
        return self._read(header + 30 + n_name + n_extra + at, length)

    def records(self) -> Iterator[dict]:
        """Every indexed record, each fetched by its own range."""
        for line in self.read(INDEX).decode().splitlines():
            entry = json.loads(line.split(" ", 2)[2])
            yield parse_record(zlib.decompress(self.read(DATA, entry["offset"], entry["length"]), 31))


class _Package:
    def __init__(self):
        self.data, self.index, self.payload, self.n = io.BytesIO(), [], 0, 0

    def add(self, page_id, url, payload, digest, refers_to):
        packer = zlib.compressobj(1, zlib.DEFLATED, 31)
        packed = packer.compress(warc_record(page_id, url, payload, digest, refers_to)) + packer.flush()
        self.index.append(f"{page_id} 20240101000000 " + json.dumps({"offset": self.data.tell(), "length": len(packed)}))
        self.data.write(packed)
        self.payload += len(payload)
        self.n += 1

    def save(self, folder: str) -> dict:
        # A name of its own for each attempt: a task that is run again leaves an unlisted file, never a mixed one.
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        store, inner = fs.FileSystem.from_uri(path)
        store.create_dir(inner.rpartition("/")[0], recursive=True)
        with store.open_output_stream(inner) as out:
            with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
                z.writestr(DATA, self.data.getbuffer())
                z.writestr(INDEX, "\n".join(self.index))
        return {"path": path, "records": self.n}


def write_archives(pages: DataFrame, folder: str, smallest_shared: int = 1000) -> DataFrame:
    """Write a record for every row of ``page_id``, ``url``, ``html`` into packages under
    ``folder``; returns their ``path`` and number of ``records``.

    Of rows with equal payloads of at least ``smallest_shared`` bytes, that with
    the largest page_id is stored and the others revisit it.  Rows that tie for
    the largest page_id are all stored, as are rows without a page_id.  NULL html
    is an empty payload.  Repeated rows give a record each.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = (hashed.where(F.octet_length("payload") >= smallest_shared).groupBy("digest")
              .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = (hashed.join(shared, "digest", "left")
            .withColumn("refers_to", F.when(F.col("page_id") < F.col("holder"), F.col("holder")))
            .select("page_id", "url", "payload", "digest", "refers_to"))

    def write(batches):
        package = _Package()
        for batch in batches:
            for page in zip(*(c.to_pylist() for c in batch.columns)):
                package.add(*page)
                if package.payload >= PACKAGE_BYTES:
                    yield pa.RecordBatch.from_pylist([package.save(folder)])
                    package = _Package()
        if package.n:
            yield pa.RecordBatch.from_pylist([package.save(folder)])

    return materialize(rows.mapInArrow(write, "path string, records long"), "archive-list")


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record of the packages listed in column ``path``, with its payload (NULL for revisits)."""
    schema = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long")
    fields = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, inner = fs.FileSystem.from_uri(path)
                with store.open_input_file(inner) as file:
                    held = []
                    for record in PackageReader(file, file.size()).records():
                        held.append(record)
                        if len(held) == 500:
                            yield pa.RecordBatch.from_pylist(held, fields)
                            held = []
                    yield pa.RecordBatch.from_pylist(held, fields)

    listed = packages.select("path")
    return listed.repartition(max(1, listed.count())).mapInArrow(read, schema)  # a task for each package


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive all pages in a new folder and list the records read back from there."""
    packages = write_archives(pages, scratch_dir(pages.sparkSession, "archives"))
    return read_archives(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
