"""Web archives packed in ZIP files: written by tasks, read by byte ranges.

An archive holds two stored (uncompressed) members: ``archive/data.warc.gz`` with one gzip
member per WARC record, and ``indexes/index.cdx`` with the place of each record. A reader
finds the members through the ZIP's central directory, reads the index, and then fetches
single records by range; nothing is extracted.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizgleaner.llm.rows import record_batch
from bizgleaner.llm.rows import struct as schema_of
from bizgleaner.operators.relational import reuse

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"

# Compressed bytes after which a task starts another archive.
ARCHIVE_BYTES = 256 << 20

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = {
    "page_id": "long", "url": "string", "payload": "binary", "payload_bytes": "long", "payload_digest": "string",
    "record_type": "string", "refers_to": "long",
}


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    revisit = f"WARC-Refers-To: {_page_uri(refers_to)}\r\nWARC-Profile: {REVISIT}\r\n" if refers_to is not None else ""
    head = (
        f"WARC/1.1\r\nWARC-Type: {'revisit' if revisit else 'response'}\r\nWARC-Record-ID: {_page_uri(page_id)}\r\n"
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', '%20', url or '')}\r\nWARC-Date: {date}\r\n"
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}\r\n{revisit}"
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return head.encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def parse_record(record: bytes) -> tuple:
    """The values of RECORD. A revisit's payload is null; its size and digest are those of the full payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    page, other = (warc.get(k, "")[len("<urn:page:"):-1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    if warc["WARC-Type"] == "response" and payload_digest(payload) != digest:
        raise ValueError(f"the payload of page {page} is damaged")
    return (int(page) if page else None, warc.get("WARC-Target-URI"),
            payload if warc["WARC-Type"] == "response" else None, int(_fields(http)["Content-Length"]), digest,
            warc["WARC-Type"], int(other) if other else None)


def read_directory(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """(offset, size) of each stored member's bytes, from the central directory; ZIP64 included."""
    size = file.size()
    tail_at = max(0, size - 22 - 65535 - 20)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rindex(b"PK\5\6")
    entries, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":
        wide = file.read_at(56, struct.unpack_from("<Q", tail, end - 12)[0])
        entries, length, start = struct.unpack_from("<QQQ", wide, 32)
    directory, at, found = file.read_at(length, start), 0, {}
    for _ in range(entries):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode()
        extra, at = directory[at + 46 + n_name:at + 46 + n_name + n_extra], at + 46 + n_name + n_extra + n_comment
        while extra:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # holds, in this order, the values that did not fit above
                wide_values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide_values) if full == 0xFFFFFFFF else full
                packed = next(wide_values) if packed == 0xFFFFFFFF else packed
                offset = next(wide_values) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + n:]
        if method == 0:
            n_name, n_extra = struct.unpack_from("<HH", file.read_at(30, offset), 26)
            found[name] = offset + 30 + n_name + n_extra, packed
    return found


def read_records(file: pa.NativeFile) -> Iterator[tuple]:
    """Every record that the archive's index lists, each fetched by its range."""
    members = read_directory(file)
    (data, _), (index, size) = members[DATA], members[INDEX]
    for line in file.read_at(size, index).decode().splitlines():
        offset, length = map(int, line.split(" ")[1:3])
        yield parse_record(gzip.decompress(file.read_at(length, data + offset)))


def mark_revisits(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``pages`` with ``refers_to``: the largest page id with the same payload, if that is another one.

    Only payloads that occur more than once are joined back, from a written table, so that
    the copies of a very frequent one can be spread over tasks. Pages without an id never
    have others refer to them; rows that repeat the largest id are all responses.
    """
    digest = F.sha1(F.coalesce(F.col(html_col), F.lit("")).cast("binary"))
    copies = pages.select(F.col(id_col).alias("id"), digest.alias("_digest")).groupBy("_digest").agg(
        F.max("id").alias("_last"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    joined = pages.drop("refers_to").withColumn("_digest", digest).join(reuse(copies, "page-copies"), "_digest", "left")
    other = F.when(~F.col("_last").eqNullSafe(F.col(id_col)), F.col("_last"))
    return joined.withColumn("refers_to", other).drop("_digest", "_last")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a WARC record per row into ZIP-packed archives in ``folder``; returns (``archive``, ``records``).

    Equal payloads are stored once, with the largest page id; the other pages' records are
    revisits. A null page becomes an empty payload. ``folder`` is a URI that every executor
    can write to. Tasks that run twice write files of different names, and only those of
    the tasks that counted are in the returned table, which is written before this returns.
    """
    from pyarrow import fs

    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)
    fields = {"archive": "string", "records": "long"}
    rows = mark_revisits(pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                                      F.col(html_col).alias("html")), "id", "html")

    def records(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, html, other = (c[i].as_py() for c in batch.columns)
                yield page_id, gzip.compress(warc_record(page_id, url, (html or "").encode(), other, date), 6, mtime=0)

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        left = records(batches)
        record = next(left, None)
        while record:
            path, index, offset = f"{root}/{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(DATA, "w", force_zip64=True) as data:
                    while record and offset < archive_bytes:
                        page_id, packed = record
                        data.write(packed)
                        index.append(f"{'-' if page_id is None else page_id} {offset} {len(packed)}\n")
                        offset += len(packed)
                        record = next(left, None)
                archive.writestr(INDEX, "".join(index))
            yield record_batch(fields, [[path], [len(index)]])

    written = rows.select("id", "url", "html", "refers_to").mapInArrow(write, schema_of(fields))
    return reuse(written, "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records (columns of RECORD) of the archives that a table (``archive``) lists, archive by archive."""
    from pyarrow import fs

    def read(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_file(path) as file:
                    rows, held = [], 0
                    for row in read_records(file):
                        rows.append(row)
                        held += len(row[2] or b"") + 200
                        if held > 8 << 20:
                            yield record_batch(RECORD, list(zip(*rows)))
                            rows, held = [], 0
                    if rows:
                        yield record_batch(RECORD, list(zip(*rows)))

    # by number: the names are so few bytes that adaptive execution would give them all to one task
    spread = archives.select("archive").repartition(max(1, archives.count()))
    return spread.mapInArrow(read, schema_of(RECORD))
