"""Write pages as WARC 1.1 archives and split archives into records, tolerating corrupt data."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import count
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, regexp_replace

from plaudit.llm.batches import Columns, map_batches, repartition_small_input
from plaudit.plans.lineage import store
from plaudit.sources import files

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_START = b"\x1f\x8b\x08"
_PLAIN_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FIELD = re.compile(rb"^([\w-]+):[ \t]*(.*?)\r?$", re.MULTILINE)
_READ_BYTES = 4096
_HEADER_BYTES = 1 << 16


class Extent(NamedTuple):
    """A byte range in an archive. ``fields`` holds the record's headers by lowercase name, or None if unparseable."""

    offset: int
    length: int
    fields: dict[str, str] | None


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, archive_bytes: int = 32 << 20
) -> DataFrame:
    """Write each page (page_id, url, html) as a gzip member of a .warc.gz file in a new ``folder``.

    Returns the index: archive, offset, length, record_id and page_id. Each task writes its own files and
    renames them once complete, so the write needs no shuffle and is safe to retry. A null body is stored
    as empty and a null URL as about:blank. Duplicate pages produce duplicate records.
    """
    spark = pages.sparkSession
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{folder} exists already.")
    file_system.mkdirs(hadoop_path)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write = partial(
        _write_partition,
        folder=qualify_path(spark, folder),
        date=date,
        archive_bytes=archive_bytes,
    )
    pages = pages.select(
        "page_id", make_valid_utf8("url").alias("url"), col("html").cast("binary")
    )
    schema = (
        "archive string, offset bigint, length bigint, record_id string, page_id bigint"
    )
    return store(
        map_batches(repartition_small_input(pages), write, schema), "warc-index"
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the .warc and .warc.gz files in ``folder`` as ``archive`` (relative path) and ``content``.

    Each task holds one entire file in memory at a time.
    """
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.{warc,warc.gz}"}
    archives = spark.read.format("binaryFile").options(**options).load(folder)
    n_segments = len(list(filter(None, qualify_path(spark, folder).split("/"))))
    relative_path = regexp_replace("path", f"^([^/]+/+){{{n_segments}}}", "")
    return archives.select(relative_path.alias("archive"), "content")


def iter_extents(content: bytes, is_compressed: bool) -> Iterator[Extent]:
    """Yield extents covering the entire archive. After corrupt data, parsing resumes at the next valid record."""
    magic, read_record = (
        (_GZIP_START, _read_member) if is_compressed else (_PLAIN_START, _read_plain)
    )
    prev_end, offset = 0, content.find(magic)
    while offset >= 0:
        if record := read_record(content, offset):
            if prev_end < offset:
                yield Extent(prev_end, offset - prev_end, None)
            yield record
            prev_end = offset + record.length
        offset = content.find(magic, max(prev_end, offset + 1))
    if prev_end < len(content):
        yield Extent(prev_end, len(content) - prev_end, None)


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, with the file system scheme that Spark would use."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def write_file_atomically(folder: str, name: str, content: bytes) -> None:
    """Write a hidden temporary file under the ``folder`` URI, then rename it to ``name``. Runs on executors."""
    file_system, path = FileSystem.from_uri(folder)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, f"{path}/{name}")


def build_resource_record(
    page_id: int | None, url: str | None, body: bytes, date: str
) -> tuple[str, bytes]:
    """Return the deterministic record id and serialised WARC resource record for a page."""
    digest = hashlib.sha256(body).hexdigest()
    target_uri = quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]")
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {page_id} {date} {digest}').urn}>"
    header = (
        f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: {record_id}\r\nWARC-Date: {date}\r\n"
        f"WARC-Block-Digest: sha256:{digest}\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(body)}\r\nWARC-Target-URI: {target_uri}"
    )
    return record_id, header.encode() + _BLANK_LINE + body + _BLANK_LINE


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[Columns]:
    pages = (page for batch in batches for page in zip(*batch.to_pydict().values()))
    for file_number in count():
        name = f"pages-{TaskContext.get().partitionId():06}-{file_number:04}.warc.gz"
        content = bytearray()
        index = []
        for page_id, url, body in pages:
            record_id, record = build_resource_record(page_id, url, body or b"", date)
            member = zlib.compress(record, 1, _GZIP_WBITS)
            index.append((name, len(content), len(member), record_id, page_id))
            content += member
            if len(content) >= archive_bytes:
                break
        if not index:
            return
        write_file_atomically(folder, name, content)
        yield dict(
            zip(("archive", "offset", "length", "record_id", "page_id"), zip(*index))
        )


def _read_member(content: bytes, offset: int) -> Extent | None:
    """Decompress one gzip member in chunks, verifying its CRC and keeping only the leading bytes for the header."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    head = b""
    position = offset
    while not decompressor.eof and position < len(content):
        chunk = content[position : position + _READ_BYTES]
        try:
            head += decompressor.decompress(chunk)[: _HEADER_BYTES - len(head)]
        except zlib.error:
            return None
        position += len(chunk) - len(decompressor.unused_data)
    is_record = decompressor.eof and head.startswith(_PLAIN_START)
    return (
        Extent(offset, position - offset, _fields(head.partition(_BLANK_LINE)[0]))
        if is_record
        else None
    )


def _read_plain(content: bytes, offset: int) -> Extent | None:
    header_end = content.find(_BLANK_LINE, offset, offset + _HEADER_BYTES)
    fields = _fields(content[offset : max(offset, header_end)])
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    body_end = header_end + len(_BLANK_LINE) + int(fields["content-length"])
    is_record = content.startswith(_BLANK_LINE, body_end)
    return (
        Extent(offset, body_end + len(_BLANK_LINE) - offset, fields)
        if is_record
        else None
    )


def _fields(header: bytes) -> dict[str, str]:
    return {
        name.decode().lower(): value.decode(errors="replace")
        for name, value in _HEADER_FIELD.findall(header)
    }
