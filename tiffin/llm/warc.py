"""Web archives packed in ZIP files: written by Spark tasks, read back record by record.

An archive holds two members: ``archive/data.warc.gz``, WARC records that are
compressed one by one, and ``indexes/index.cdx``, a line with offset and
length for each record.  Both are stored, not deflated, so a reader can go
from the ZIP directory at the file's end to the index and from there straight
to single records, by reading ranges of the file and unpacking nothing else.

A page whose payload equals that of a page with a smaller id is written as a
revisit record, which refers to the first one and carries no payload.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import math
import re
import struct
import sys
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.text import text_slices
from tiffin.settings import new_run_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DATA_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdx"
ARCHIVE_BYTES = 64 << 20  # a task starts a new archive beyond this size
RANGE_BYTES = 4 << 20  # neighbouring records are read together up to this size
TASK_BYTES = 128 << 20  # a reading task gets about this much, or less while cores are free
MIN_REVISIT_BYTES = 0
_MAX32, _MAX16 = 0xFFFFFFFF, 0xFFFF


def open_path(address: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path within it of an address that names its file system."""
    return pafs.FileSystem.from_uri(address)


def with_file_system(spark: SparkSession, path: Column) -> Column:
    """Paths as addresses that mean the same on every executor: those without a file system are in the session's default one."""
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///").rstrip("/")
    whole = F.concat(F.lit(default if default != "file:" else "file://"), path)
    return F.when(path.rlike(r"^[a-zA-Z][a-zA-Z0-9+.-]*:"), path).otherwise(whole)


# --- writing -------------------------------------------------------------------------------------


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record; the HTTP head tells the payload's size even where a revisit leaves it out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


class _Archive:
    """Gathers records and stores them, with their index, as one ZIP file."""

    def __init__(self, folder: str):
        self.folder, self.data, self.index = folder, io.BytesIO(), []

    def add(self, page_id: int, record: bytes) -> None:
        self.index.append(f"{page_id} {self.data.tell()} {len(record)}\n")
        self.data.write(record)

    def close(self) -> tuple[str, int]:
        # A new name each time: an attempt that was repeated or ran twice leaves a file that no one lists.
        path = f"{self.folder}/{uuid.uuid4().hex}.zip"
        files, name = open_path(path)
        with files.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            for member, data in ((DATA_MEMBER, self.data.getbuffer()), (INDEX_MEMBER, "".join(self.index).encode())):
                with archive.open(zipfile.ZipInfo(member, (1980, 1, 1, 0, 0, 0)), "w", force_zip64=True) as target:
                    target.write(data)
        return path, len(self.index)


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, name = open_path(folder)
        files.create_dir(name)
        done, archive = [], _Archive(folder)
        for batch in text_slices(batches, "payload"):
            for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                archive.add(page_id, warc_record(page_id, url, payload, refers_to, date))
                if archive.data.tell() >= ARCHIVE_BYTES:
                    done.append(archive.close())
                    archive = _Archive(folder)
        if archive.index:
            done.append(archive.close())
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], ["path", "records"]
        )

    return run


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   min_revisit_bytes: int = MIN_REVISIT_BYTES, date: dt.datetime | None = None) -> DataFrame:
    """Archive every page below ``folder`` and return (path, records) of the files.

    The payload is the page in UTF-8, empty if NULL.  Of pages with equal
    payloads of at least ``min_revisit_bytes`` the one with the smallest id is
    a response and the others revisit it.  Ids are unique whole numbers.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce(F.col(html_col).cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(
        F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload")
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    own = new_run_folder(spark, "warc")
    # Only payloads that occur again take part in the join, so usually it is small enough to be broadcast.
    rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")
    ).where("n > 1").select("digest", "first_id").write.parquet(f"{own}/repeated")
    repeated = spark.read.parquet(f"{own}/repeated")
    refers_to = F.when((F.length("payload") >= min_revisit_bytes) & (F.col("first_id") != F.col("page_id")), F.col("first_id"))
    stamp = (date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = spark.range(1).select(with_file_system(spark, F.lit(folder))).first()[0]
    rows.join(repeated, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to")).mapInArrow(
        _write(folder, stamp), "path string, records bigint"
    ).write.parquet(f"{own}/files")
    return spark.read.parquet(f"{own}/files")


# --- reading -------------------------------------------------------------------------------------


def zip_members(file: pa.NativeFile) -> dict[str, tuple[int, int, int]]:
    """name -> (offset of its data, stored size, compression method), from the ZIP directory at the file's end."""
    size = file.size()
    tail_at = max(0, size - (22 + _MAX16 + 20))
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    count, length, start = struct.unpack("<HII", tail[end + 10:end + 20])
    if count == _MAX16 or length == _MAX32 or start == _MAX32:
        locator = tail[max(0, end - 20):end]
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("no ZIP64 directory found")
        record = file.read_at(56, struct.unpack("<Q", locator[8:16])[0])
        count, length, start = struct.unpack("<QQQ", record[32:56])
    entries, at, members = file.read_at(length, start), 0, {}
    for _ in range(count):
        if entries[at:at + 4] != b"PK\x01\x02":
            raise ValueError("damaged ZIP directory")
        flags, method = struct.unpack("<HH", entries[at + 8:at + 12])
        packed, whole, name_size, extra_size, note_size = struct.unpack("<IIHHH", entries[at + 20:at + 34])
        header = struct.unpack("<I", entries[at + 42:at + 46])[0]
        name = entries[at + 46:at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = entries[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, size_of = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values stand here, in this order, for those that overflowed
                wide = iter(struct.unpack(f"<{size_of // 8}Q", extra[4:4 + size_of // 8 * 8]))
                whole = next(wide) if whole == _MAX32 else whole
                packed = next(wide) if packed == _MAX32 else packed
                header = next(wide) if header == _MAX32 else header
            extra = extra[4 + size_of:]
        local = struct.unpack("<HH", file.read_at(4, header + 26))
        members[name] = (header + 30 + sum(local), packed, method)
        at += 46 + name_size + extra_size + note_size
    return members


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each archive, ranges of the file that hold whole records, and the records' sizes."""
    for batch in batches:
        rows = []
        for path in batch.column(0).to_pylist():
            files, name = open_path(path)
            with files.open_input_file(name) as file:
                members = zip_members(file)
                (data_at, _, packed), (index_at, index_size, index_packed) = members[DATA_MEMBER], members[INDEX_MEMBER]
                if packed or index_packed:
                    raise ValueError(f"{path}: members must be stored, not deflated")
                start, sizes = data_at, []
                for line in file.read_at(index_size, index_at).splitlines():
                    _, offset, size = map(int, line.split())
                    if sizes and data_at + offset + size - start > RANGE_BYTES:
                        rows.append((path, start, sizes))
                        sizes = []
                    if not sizes:
                        start = data_at + offset
                    sizes.append(size)
                if sizes:
                    rows.append((path, start, sizes))
        columns = list(zip(*rows)) or [()] * 3
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.list_(pa.int64()))],
            ["path", "start", "sizes"],
        )


def parse_record(packed: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """(WARC fields, HTTP fields, payload) of a compressed record; field names in lower case."""
    head, _, rest = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, _fields(http), payload


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def _records(with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, sizes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                files, name = open_path(path)
                with files.open_input_file(name) as file:
                    data = memoryview(file.read_at(sum(sizes), start))
                rows, at = [], 0
                for size in sizes:
                    fields, http, payload = parse_record(data[at:at + size])
                    at += size
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    revisited = fields.get("warc-refers-to")
                    if revisited is None and (payload_digest(payload) != digest or len(payload) != int(http["content-length"])):
                        raise ValueError(f"{path}: damaged record {fields['warc-record-id']}")
                    number = lambda urn: int(urn.strip("<>").rpartition(":")[2])
                    rows.append((
                        number(fields["warc-record-id"]), fields.get("warc-target-uri"), int(http["content-length"]), digest,
                        fields["warc-type"], revisited and number(revisited), payload if with_payload else None,
                    ))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), _KINDS.values(), strict=True)], list(_KINDS)
                )

    return run


_KINDS = {
    "page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
    "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary(),
}


def read_archives(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the archives in column ``path``, one row each.

    Columns: ``page_id``, ``url``, ``payload_bytes`` and ``payload_digest`` of
    the full payload, ``record_type``, ``refers_to`` and ``payload``, which is
    empty for revisits.  Payloads of responses are checked against their
    digest; a damaged record fails the read.  The work is spread by ranges of
    records, not by files, over tasks whose number follows the records' size.
    """
    schema = (
        "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
        "payload binary"
    )
    spark = files.sparkSession
    folder = new_run_folder(spark, "warc-ranges")
    files.select(with_file_system(spark, F.col("path")).alias("path")).repartition(F.col("path")).mapInArrow(
        _ranges, "path string, start bigint, sizes array<bigint>"
    ).write.parquet(folder)
    ranges = spark.read.parquet(folder)
    size = F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda total, x: total + x))
    n, stored = ranges.select(F.count(F.lit(1)), F.coalesce(size, F.lit(0))).first()
    # A number given here stays as it is, where adaptive execution would merge such short rows into one task.
    tasks = max(1, min(n, spark.sparkContext.defaultParallelism), math.ceil(stored / TASK_BYTES))
    return ranges.repartition(tasks).mapInArrow(_records(with_payload), schema)


def page_archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Write all web pages to archives and list the records read back from them."""
    folder = f"{new_run_folder(spark, 'archives')}/pages"
    files = write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder)
    return read_archives(files, with_payload=False).drop("payload", "url")
