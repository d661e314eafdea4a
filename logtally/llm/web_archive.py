"""Web pages in ZIP-packaged archives that are read by byte ranges.

An archive is one ZIP file with two stored (uncompressed) members: the records, each
compressed on its own, and an index of where they lie.  Because the members are stored,
a record's place in the file is the member's place plus the index entry, and one
range request reads it; nothing is extracted.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.common import written

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
# Payloads shorter than this are always stored: a reference would save nothing.
MIN_SHARED = 1000
# Compressed records after which a task starts its next archive.
ARCHIVE_BYTES = 64 << 20
# Bytes of an archive that one task reads.
RUN_BYTES = 8 << 20
_ENTRY = "archive string, offset long, length long"
_PAGE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, html string"
_ID = "urn:page:"


# ---------------------------------------------------------------- ZIP directories


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    size: int
    header: int


def _end_of_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Place, size and entries of the central directory, from the ZIP64 record where there is one."""
    size = file.size()
    start = max(0, size - 65_557)
    tail = file.read_at(size - start, start)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP file: no end-of-directory record")
    entries, length, offset = struct.unpack("<HII", tail[at + 10 : at + 20])
    if at >= 20 and tail[at - 20 : at - 16] == b"PK\x06\x07":
        (record,) = struct.unpack("<Q", tail[at - 12 : at - 4])
        entries, length, offset = struct.unpack("<QQQ", file.read_at(56, record)[32:56])
    return offset, length, entries


def zip_members(file: pa.NativeFile) -> list[Member]:
    """The central directory's entries, with ZIP64 sizes and places."""
    offset, length, entries = _end_of_directory(file)
    directory = file.read_at(length, offset)
    out, at = [], 0
    for _ in range(entries):
        if directory[at : at + 4] != b"PK\x01\x02":
            raise ValueError("damaged ZIP directory")
        method, stored, plain = (*struct.unpack("<H", directory[at + 10 : at + 12]), *struct.unpack("<II", directory[at + 20 : at + 28]))
        n_name, n_extra, n_comment = struct.unpack("<HHH", directory[at + 28 : at + 34])
        (header,) = struct.unpack("<I", directory[at + 42 : at + 46])
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, size = struct.unpack("<HH", extra[:4])
            if kind == 1:
                # Only the fields that are full in the entry itself stand here, in this order.
                wide = iter(struct.unpack(f"<{size // 8}Q", extra[4 : 4 + size // 8 * 8]))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                stored = next(wide) if stored == 0xFFFFFFFF else stored
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + size :]
        out.append(Member(name, method, stored, header))
        at += 46 + n_name + n_extra + n_comment
    return out


def member_start(file: pa.NativeFile, member: Member) -> int:
    """Where the bytes of a stored member begin."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError(f"{member.name} is compressed; only stored members can be read by range")
    n_name, n_extra = struct.unpack("<HH", file.read_at(30, member.header)[26:30])
    return member.header + 30 + n_name + n_extra


# ---------------------------------------------------------------- records


# What the format calls a revisit whose payload equals the one it refers to.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page: dict, captured: str) -> bytes:
    """One page as a record: a whole response, or a reference to one with the same payload."""
    payload = (page["html"] or "").encode()
    digest = hashlib.sha1(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    revisit = page["refers_to"] is not None
    block = http.encode() + (b"" if revisit else payload)
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_ID}{page['page_id']}>",
        "WARC-Date": captured,
        "WARC-Target-URI": json.dumps(page["url"]) if page["url"] is not None else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": f"<{_ID}{page['refers_to']}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    return {k.lower(): v for k, v in pairs}


def _page(record: bytes) -> dict:
    """What a record says about its page; the payload is checked against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    digest = warc["warc-payload-digest"].removeprefix("sha1:")
    revisit = warc["warc-type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {warc['warc-record-id']}")
    number = lambda field: None if (n := warc[field][len(_ID) + 1 : -1]) == "None" else int(n)
    return {
        "page_id": number("warc-record-id"),
        "payload_bytes": int(_fields(http)["content-length"]),
        "payload_digest": digest,
        "record_type": warc["warc-type"],
        "refers_to": number("warc-refers-to") if revisit else None,
        "url": json.loads(warc["warc-target-uri"]) if "warc-target-uri" in warc else None,
        "html": None if revisit else payload.decode(),
    }


# ---------------------------------------------------------------- jobs


def with_references(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: the page whose record holds the same payload, if another one does.

    Among equal payloads of MIN_SHARED bytes or more the largest ``page_id`` keeps its own.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.col("html").cast("string").alias("html"),
        F.when(F.octet_length(payload) >= MIN_SHARED, F.sha1(payload)).alias("_digest"),
    )
    shared = rows.where("_digest is not null").groupBy("_digest")
    shared = shared.agg(F.max("page_id").alias("_holder"), F.count("*").alias("_n")).where("_n > 1")
    # Stored, so that adaptive execution can split the join where one payload has very many pages.
    shared = written(shared.select("_digest", "_holder"), "shared-payloads")
    joined = rows.join(shared, "_digest", "left")
    return joined.select(
        "page_id", "url", "html", F.when(F.col("page_id") != F.col("_holder"), F.col("_holder")).alias("refers_to")
    )


def write_archives(pages: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page into archives below ``folder`` and return their paths (``archive``).

    ``folder`` is a path or URI that all executors reach.  A task that is run again
    writes new files; those of its lost attempt are in no returned row.  Rows without
    an id are kept, without a payload they are empty, and rows that repeat are
    written repeatedly.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        store.create_dir(root, recursive=True)
        records, index = io.BytesIO(), []

        def closed() -> Iterator[pa.RecordBatch]:
            path = f"{root}/{uuid.uuid4().hex}.wacz"
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                for name, data in ((RECORDS, records.getbuffer()), (INDEX, "\n".join(index).encode())):
                    with package.open(name, "w", force_zip64=True) as member:
                        member.write(data)
            yield pa.RecordBatch.from_pydict({"archive": [path]})

        for batch in batches:
            for i in range(batch.num_rows):
                page = batch.slice(i, 1).to_pylist()[0]
                start = records.tell()
                records.write(gzip.compress(_record(page, captured), compresslevel=3, mtime=0))
                index.append(json.dumps({"page": page["page_id"], "offset": start, "length": records.tell() - start}))
                if records.tell() >= ARCHIVE_BYTES:
                    yield from closed()
                    records, index = io.BytesIO(), []
        if index:
            yield from closed()

    return written(with_references(pages).mapInArrow(write, "archive string"), "archives")


def _store(folder: str) -> fs.FileSystem:
    return fs.FileSystem.from_uri(folder)[0] if "://" in folder or folder.startswith("file:") else fs.LocalFileSystem()


def record_places(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record: the archive, and the record's ``offset`` and ``length`` in that file."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = _store(folder)
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            with store.open_input_file(path) as file:
                members = {m.name: m for m in zip_members(file)}
                start = member_start(file, members[RECORDS])
                index = file.read_at(members[INDEX].size, member_start(file, members[INDEX]))
            entries = [json.loads(line) for line in index.decode().split("\n")]
            yield pa.RecordBatch.from_pydict(
                {
                    "archive": [path] * len(entries),
                    "offset": [start + e["offset"] for e in entries],
                    "length": [e["length"] for e in entries],
                }
            )

    return archives.select("archive").mapInArrow(locate, _ENTRY)


def read_records(places: DataFrame, folder: str) -> DataFrame:
    """Read each record by its byte range.

    Columns: ``page_id``, ``payload_bytes`` and ``payload_digest`` (of the full payload, also
    for revisits), ``record_type`` (response or revisit), ``refers_to``, ``url`` and ``html``
    (null for revisits).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path, file = _store(folder), None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                pages = []
                for entry in batch.slice(at, 256).to_pylist():
                    if entry["archive"] != path:
                        path = entry["archive"]
                        file = store.open_input_file(path)
                    pages.append(_page(gzip.decompress(file.read_at(entry["length"], entry["offset"]))))
                yield pa.RecordBatch.from_pylist(pages, _ARROW_PAGE)

    # Neighbouring records are read by one task, and a large archive by many.
    run = F.floor(F.col("offset") / RUN_BYTES)
    places = places.repartition("archive", run).sortWithinPartitions("archive", "offset")
    return places.mapInArrow(read, _PAGE)


_ARROW_PAGE = pa.schema(
    [(f.split(" ")[0], pa.int64() if f.endswith(" long") else pa.string()) for f in _PAGE.split(", ")]
)
