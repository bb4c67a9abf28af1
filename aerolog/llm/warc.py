"""Web archives (WARC 1.1) as a Spark data source, written and read on the executors.

Reading plans one task per group of files. Each record's headers are parsed
first and tested against the filters Spark pushes down; payloads nobody asked
for are skipped over, not read. Writing gives one file per task, visible only
once the whole job has succeeded. Records are gzip members of their own, as the
format recommends; an extra field, which other readers ignore, states a
member's length, so that skipping one needs no decompression.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_bytes bigint, payload binary")
# Named header of each column that filters can be pushed down on.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "date": "warc-date", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
GROUP_BYTES = 64 << 20


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri(path if "://" in path else "file://" + path[len("file:"):])
    return fs.LocalFileSystem(), path


def _member(record: bytes) -> bytes:
    """A gzip member whose extra field SL holds its whole length."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = packer.compress(record) + packer.flush()
    tail = struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    head = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sH", 12, b"SL", 8)
    return head + struct.pack("<Q", len(head) + 8 + len(body) + len(tail)) + body + tail


class _Inflated(io.RawIOBase):
    """The content of the gzip member a file stands at, inflated no further than it is read."""

    def __init__(self, file):
        self.file, self.start = file, file.tell()
        self.unpacker = zlib.decompressobj(zlib.MAX_WBITS | 16)
        head = file.read(24)
        file.seek(self.start)
        self.length = struct.unpack("<Q", head[16:24])[0] if head[3:4] == b"\x04" and head[12:14] == b"SL" else None

    def readable(self) -> bool:
        return True

    def readinto(self, target) -> int:
        out = b""
        while not out and not self.unpacker.eof:
            packed = self.unpacker.unconsumed_tail or self.file.read(4096)
            if not packed:
                raise EOFError("the archive ends inside a record")
            out = self.unpacker.decompress(packed, len(target))
        target[: len(out)] = out
        return len(out)

    def skip(self) -> None:
        """Move the file to the next member."""
        if self.length is None:
            while self.read(1 << 16):
                pass
            self.length = self.file.tell() - len(self.unpacker.unused_data) - self.start
        self.file.seek(self.start + self.length)


def encode_record(row) -> bytes:
    """One response with its payload, or one revisit with the HTTP headers only."""
    payload = bytes(row["payload"] or b"")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["record_type"] == "revisit"
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": row["date"],
        "WARC-Target-URI": row["target_uri"], "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        headers["WARC-Refers-To"] = f"<{row['refers_to']}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    # A line break inside a value would end the header.
    lines = [f"{name}: {' '.join(str(value).split())}" for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return head.encode() + block + b"\r\n\r\n"


def _fields(file) -> tuple[dict[str, str], int]:
    """Header lines up to the blank one, names in lower case, and their length in bytes."""
    out, size = {}, 0
    while line := file.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()
    return out, size


def _fits(payload: bytes, digest: str) -> bool:
    """Whether a payload has its digest, in base32 or hexadecimal, SHA-1 where no algorithm is named.

    Digests of other algorithms or forms can't be judged and pass.
    """
    algorithm, _, value = digest.rpartition(":")
    algorithm = algorithm.lower().replace("-", "") or "sha1"
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(algorithm, payload).digest()
    forms = {len(form): form for form in (found.hex(), base64.b32encode(found).decode().rstrip("=").lower())}
    value = value.rstrip("=").lower()
    return forms.get(len(value), value) == value


def _record(file, wanted, payloads: bool) -> tuple[tuple | None, int] | None:
    """The next record's row, if wanted, and how many bytes of its block are left; None at the end.

    ``wanted`` tests the record's header values before its block is touched.
    """
    while (version := file.readline()) and not version.strip():
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError("no WARC record where one should begin")
    headers, _ = _fields(file)
    left = int(headers.get("content-length", 0))
    values = {column: headers.get(name) for column, name in HEADERS.items()}
    for column in ("record_id", "refers_to"):
        values[column] = values[column] and values[column].strip("<>")
    values["payload_digest"] = values["payload_digest"] and values["payload_digest"].removeprefix("sha1:")
    if not wanted(values):
        return None, left
    size = payload = None
    if "application/http" in headers.get("content-type", ""):
        left -= len(file.readline())
        http, length = _fields(file)
        left -= length
        size = int(http.get("content-length", left))
    if payloads and values["record_type"] != "revisit":
        payload, left = file.read(left), 0
        if values["payload_digest"] and not _fits(payload, values["payload_digest"]):
            raise ValueError(f"payload of {values['record_id']} doesn't have its digest")
    return (*values.values(), size, payload), left


def read_records(file, wanted, payloads: bool) -> Iterator[tuple]:
    """Rows of SCHEMA from an open archive, plain or with a gzip member for each record."""
    while head := file.read(2):
        file.seek(-len(head), io.SEEK_CUR)
        member = _Inflated(file) if head == b"\x1f\x8b" else None
        content = io.BufferedReader(member, 4096) if member else file
        found = _record(content, wanted, payloads)
        if found and found[0]:
            yield found[0]
        if member:
            member.skip()
        elif found:
            file.seek(found[1], io.SEEK_CUR)


@dataclass
class _Files(InputPartition):
    paths: tuple


class _Reader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads = path, payloads
        self.tests: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]):
        for f in filters:
            column = f.attribute[0] if getattr(f, "attribute", None) else None
            if column in HEADERS and isinstance(f, (EqualTo, In, StringStartsWith)):
                kind = "starts" if isinstance(f, StringStartsWith) else "in"
                self.tests.append((column, kind, tuple(f.value) if isinstance(f, In) else (f.value,)))
            else:
                yield f

    def wanted(self, values: dict) -> bool:
        return all(values[c] is not None and (values[c] in v if kind == "in" else values[c].startswith(v))
                   for c, kind, v in self.tests)

    def partitions(self):
        system, path = _open(self.path)
        files = [f for f in system.get_file_info(fs.FileSelector(path)) if f.path.endswith((".warc", ".warc.gz"))]
        groups, size = [[]], 0
        for f in sorted(files, key=lambda f: f.path):
            if groups[-1] and size + f.size > GROUP_BYTES:
                groups.append([])
                size = 0
            groups[-1].append(f.path)
            size += f.size
        return [_Files(tuple(g)) for g in groups]

    def read(self, partition):
        system, _ = _open(self.path)
        for path in partition.paths:
            with system.open_input_file(path) as raw, io.BufferedReader(raw, 1 << 20) as file:
                yield from read_records(file, self.wanted, self.payloads)


@dataclass
class _Written(WriterCommitMessage):
    path: str


class _Writer(DataSourceWriter):
    """Each attempt writes a hidden file of its own; the job's commit gives those that count their names."""

    def __init__(self, path: str):
        self.path, self.job = path, uuid.uuid4().hex[:12]

    def write(self, rows):
        system, path = _open(self.path)
        system.create_dir(path, recursive=True)
        out = f"{path.rstrip('/')}/.{self.job}-{uuid.uuid4().hex}"
        with system.open_output_stream(out) as file:
            for row in rows:
                file.write(_member(encode_record(row)))
        return _Written(out)

    def commit(self, messages):
        system, path = _open(self.path)
        system.create_dir(path, recursive=True)
        for i, message in enumerate(m for m in messages if m is not None):
            system.move(message.path, f"{path.rstrip('/')}/part-{i:05d}-{self.job}.warc.gz")

    def abort(self, messages):
        system, _ = _open(self.path)
        for message in messages:
            if message is not None:
                system.delete_file(message.path)


class WarcSource(DataSource):
    """Format ``warc``; option ``payloads`` (true) tells whether to read payloads."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options["path"], self.options.get("payloads", "true").lower() == "true")

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("archives are only ever added to: write with mode append")
        return _Writer(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("warc")`` and ``df.write.format("warc")`` available."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_pages(pages: DataFrame, path: str, *, page_id: str = "page_id", url: str = "url", html: str = "html",
                  min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Append one record per page to the archives in ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with
    the smallest id is a response and the others revisit it; smaller payloads
    are always responses. Null html is an empty payload. Rows that repeat the
    smallest id are responses too. A page without an id refers to one that has
    an id, or is a response where none has.
    """
    register(pages.sparkSession)
    rows = pages.select(F.col(page_id).cast("long").alias("id"), F.col(url).cast("string").alias("target_uri"),
                        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = rows.groupBy("digest").agg(F.min("id").alias("first"))
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("none")))
    again = ((F.octet_length("payload") >= min_revisit_bytes) & F.col("first").isNotNull()
             & ~F.col("id").eqNullSafe(F.col("first")))
    (rows.join(first, "digest")
     .select(name.alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
             "target_uri", F.lit(date).alias("date"),
             F.when(again, F.concat(F.lit("urn:page:"), F.col("first"))).alias("refers_to"),
             F.lit(None).cast("string").alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes"),
             "payload")
     .write.format("warc").mode("append").save(path))


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in ``path``, with the page id each was written for."""
    register(spark)
    records = spark.read.format("warc").option("payloads", str(payloads)).load(path)
    number = r"^urn:page:(-?\d+)$"
    return records.withColumn("page_id", F.regexp_extract("record_id", number, 1).try_cast("long")).withColumn(
        "refers_to_page", F.regexp_extract("refers_to", number, 1).try_cast("long"))
