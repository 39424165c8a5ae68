"""CSV members read straight out of zip archives, in parallel across archives.

Spark lists the archives; each task opens its own ones in place, reads the
directory at the archive's end and inflates the wanted member as a stream.  So
neither an archive nor a member is ever held whole, whatever its size.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pandas as pd
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tiffin.sources.csv import parse_csv_lines

# The functions below run in Python workers.  Shipping this module by value
# lets workers run them even where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lines handed to Spark per Arrow batch, so memory per task stays bounded.
LINES_PER_BATCH = 50_000

READ_BYTES = 4 << 20  # an archive is read in pieces of this size


def locate(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path as Spark lists it, and the path within; one without a scheme is local."""
    scheme, _, rest = path.partition(":")
    if path.startswith("/") or scheme == "file":
        return pafs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    return pafs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


@contextmanager
def open_archive(path: str) -> Iterator[zipfile.ZipFile]:
    """The zip archive at ``path``, opened where it lies."""
    files, name = locate(path)
    with io.BufferedReader(files.open_input_file(name), READ_BYTES) as file, zipfile.ZipFile(file) as archive:
        yield archive


def _member_lines(member: str, batch_lines: int):
    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                with open_archive(path) as archive:
                    if member not in archive.namelist():
                        continue
                    with archive.open(member) as raw:
                        text = io.TextIOWrapper(raw, encoding="utf-8", newline="")
                        next(text, None)  # each piece starts with its own header line
                        chunk: list[str] = []
                        for line in text:
                            line = line.rstrip("\n").rstrip("\r")
                            if line:
                                chunk.append(line)
                            if len(chunk) >= batch_lines:
                                yield pd.DataFrame({"line": chunk})
                                chunk = []
                        if chunk:
                            yield pd.DataFrame({"line": chunk})
    return emit


def _archives(spark: SparkSession, path: str, archive_glob: str) -> DataFrame:
    """Paths of the archives; without their content, which ``binaryFile`` then doesn't load."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", archive_glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path")
    )


def _holders(member: str):
    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                with open_archive(path) as archive:
                    if member in archive.namelist():
                        yield pd.DataFrame({"holds": [True]})

    return emit


def any_archive_holds(spark: SparkSession, path: str, member: str, archive_glob: str = "*.zip") -> bool:
    """Whether some zip archive under ``path`` has ``member``; stops at the first partition that does."""
    return not _archives(spark, path, archive_glob).mapInPandas(_holders(member), "holds boolean").isEmpty()


def zip_csv_scan(
    spark: SparkSession,
    path: str,
    member: str,
    schema: T.StructType | str,
    archive_glob: str = "*.zip",
    batch_lines: int = LINES_PER_BATCH,
    **options,
) -> DataFrame:
    """Rows of the CSV ``member`` of every zip archive under ``path``.

    Archives stay untouched and other members are neither read nor inflated.
    Each member's first line is its header.  Lines are split on line breaks
    (quoted line breaks are not supported) and parsed with the same rules as
    :func:`tiffin.sources.csv.csv_scan`.  A deflated member cannot be split,
    so parallelism comes from the number of archives; their size is not
    limited.  Executors reach the archives through Arrow's file systems
    (local or mounted folders, HDFS, S3, Google Cloud Storage, Azure).
    """
    lines = _archives(spark, path, archive_glob).mapInPandas(_member_lines(member, batch_lines), "line string")
    return parse_csv_lines(lines, schema, **options)
