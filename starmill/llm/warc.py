"""Read and write WARC files (ISO 28500) using Spark's built-in file sources."""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import islice
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmill import files
from starmill.llm.frames import utf8

FILE_BYTES = 32 * 1024**2
_MAX_HEADER_BYTES = 64 * 1024
_READ_BYTES = 16 * 1024
_RECORDS_PER_BATCH = 1024

# Magic bytes for gzip members and uncompressed records, and the header/record terminator.
_GZIP = b"\x1f\x8b\x08"
_PLAIN = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_RECORD_START = re.compile(re.escape(_GZIP) + b"|" + re.escape(_PLAIN))
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d{1,18})", re.IGNORECASE)
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.string(),
        "header": pa.string(),
        "block": pa.binary(),
    }
)


def build_response_record(
    fetched_at: datetime,
    *,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> Column:
    """Serialize a page as a binary WARC response record. ``fetched_at`` must be in UTC.

    Null HTML is treated as empty, a null URL becomes ``about:blank``, and control characters are
    stripped from URLs. The record ID is derived from the row, so task retries write the same bytes.
    """
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    row_hash = F.md5(
        F.concat_ws(" ", F.col(page_id).cast("string"), url, F.xxhash64(html))
    )
    header = F.format_string(
        "WARC/1.1\r\n"
        "WARC-Type: response\r\n"
        "WARC-Record-ID: <urn:uuid:%s>\r\n"
        f"WARC-Date: {fetched_at:%Y-%m-%dT%H:%M:%SZ}\r\n"
        "WARC-Target-URI: %s\r\n"
        "Content-Type: application/http; msgtype=response\r\n"
        "Content-Length: %d\r\n\r\n" + http_header,
        F.regexp_replace(
            row_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
        ),
        F.coalesce(F.regexp_replace(url, r"\p{Cntrl}", ""), F.lit("about:blank")),
        F.length(utf8(html)) + len(http_header),
    )
    return F.concat(header.cast("binary"), utf8(html), F.lit(_BLANK_LINE))


def write_files(archives: DataFrame, output_dir: str) -> None:
    """Write each row's gzipped ``content`` to a new file named ``file`` in ``output_dir``.

    Spark has no binary writer, but its text writer passes bytes through and commits only one
    attempt per task. It appends a line separator to every row, set here to a zero byte. That is
    also the last byte of any gzip member under 16 MiB; larger ones are padded with an empty member.
    """
    spark = archives.sparkSession
    staging_dir = f"{output_dir}/_{uuid4().hex}"
    ends_in_zero = F.substring("content", -1, 1) == F.lit(b"\0")
    padding = F.when(ends_in_zero, F.lit(b"")).otherwise(F.lit(_EMPTY_MEMBER))
    df = archives.select(
        "file", F.concat("content", padding).alias("content")
    ).selectExpr(
        "file", "string(substring(content, 1, length(content) - 1)) AS content"
    )
    df.write.partitionBy("file").text(staging_dir, compression="none", lineSep="\0")

    fs, staging_path = files.resolve_hadoop_path(spark, staging_dir)
    for part in fs.globStatus(
        files.resolve_hadoop_path(spark, f"{staging_dir}/file=*/part-*")[1]
    ):
        name = part.getPath().getParent().getName().removeprefix("file=")
        target = files.resolve_hadoop_path(spark, f"{output_dir}/{name}")[1]
        if fs.exists(target) or not fs.rename(part.getPath(), target):
            raise FileExistsError(f"{output_dir}/{name}")
    fs.delete(staging_path, True)


def write_archives(
    df: DataFrame, record: Column, output_dir: str, file_bytes: int = FILE_BYTES
) -> None:
    """Write a ``record`` per row to ``.warc.gz`` files of about ``file_bytes``, without a shuffle.

    Each record is a separate gzip member, which allows reads by offset and isolates corruption.
    """

    def compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytearray]:
        content = bytearray()
        for batch in batches:
            for value in batch[0]:
                content += zlib.compress(value.as_buffer(), 1, wbits=31)
                if len(content) >= file_bytes:
                    yield content
                    content = bytearray()
        if content:
            yield content

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index, content in enumerate(compress_records(batches)):
            name = (
                f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            )
            yield pa.record_batch(
                {"file": [name], "content": pa.array([content], pa.binary())}
            )

    records = df.select(record.alias("record"))
    write_files(
        records.mapInArrow(build_archives, "file string, content binary"), output_dir
    )


def _parse_gzipped_record(
    data: memoryview, start: int, whole: bool
) -> tuple[int, bytes] | None:
    """Return the end offset and content of the gzip member at ``start``, or None if corrupt.

    Unless ``whole`` is set, the content may be truncated to the prefix needed for the header.
    """
    decompressor = zlib.decompressobj(31)
    record = bytearray()
    stop = start
    try:
        while not decompressor.eof and stop < len(data):
            chunk = decompressor.decompress(data[stop : stop + _READ_BYTES])
            stop = min(stop + _READ_BYTES, len(data))
            if whole or len(record) < _MAX_HEADER_BYTES:
                record += chunk
    except zlib.error:
        return None
    stop -= len(decompressor.unused_data)
    if data[stop : stop + len(_EMPTY_MEMBER)] == _EMPTY_MEMBER:
        stop += len(_EMPTY_MEMBER)
    return (stop, bytes(record)) if decompressor.eof else None


def _parse_plain_record(
    data: memoryview, start: int, whole: bool
) -> tuple[int, bytes] | None:
    """Return the end offset and bytes of the uncompressed record at ``start``, or None if corrupt.

    Unless ``whole`` is set, only the bytes read to locate the header are returned.
    """
    prefix = bytes(data[start : start + _MAX_HEADER_BYTES])
    header_size = prefix.find(_BLANK_LINE)
    length_match = _CONTENT_LENGTH.search(prefix, 0, max(header_size, 0))
    if not length_match:
        return None
    stop = start + header_size + int(length_match[1]) + 2 * len(_BLANK_LINE)
    if data[stop - len(_BLANK_LINE) : stop] != _BLANK_LINE:
        return None
    return stop, bytes(data[start:stop]) if whole else prefix


def split_records(data: memoryview, with_blocks: bool = False) -> Iterator[dict]:
    """Split a file into records and unparseable spans, which together cover every byte."""
    start = 0
    while start < len(data):
        is_plain = data[start : start + len(_PLAIN)] == _PLAIN
        parsed = (_parse_plain_record if is_plain else _parse_gzipped_record)(
            data, start, with_blocks
        )
        if parsed is None:
            next_match = _RECORD_START.search(data, start + 1)
            parsed = next_match.start() if next_match else len(data), b""
        stop, record = parsed
        span = {"offset": start, "length": stop - start}
        span["sha256"] = hashlib.sha256(data[start:stop]).hexdigest()
        if record.startswith(_PLAIN):
            header, _, block = record.partition(_BLANK_LINE)
            span["header"] = header.decode(errors="replace")
            span["block"] = block.removesuffix(_BLANK_LINE) if with_blocks else None
        yield span
        start = stop


def read_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every WARC file under ``input_dir`` as ``file`` (its relative path) and ``content``.

    Each task holds one file in memory at a time. WARC files are conventionally capped at 1 GB,
    and Spark rejects files over 2 GB.
    """
    fs, path = files.resolve_hadoop_path(spark, input_dir)
    root = fs.makeQualified(path).toString()
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    archives = reader.option("pathGlobFilter", "*.{warc,warc.gz}").load(input_dir)
    return archives.select(
        F.substr("path", F.lit(len(root) + 2)).alias("file"), "content"
    )


def read_records(
    spark: SparkSession, input_dir: str, with_blocks: bool = False
) -> DataFrame:
    """Read records from all uncompressed or per-record gzipped WARC files under ``input_dir``.

    Columns: ``file``; ``offset``, ``length`` and ``sha256`` of the stored bytes; ``record_type``,
    ``record_id`` and ``target_uri``; and ``block`` if ``with_blocks`` is set. Corrupt data never
    fails the read: unparseable spans are returned as rows with nulls from ``record_type`` onward.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file"].to_pylist(), batch["content"]):
                records = split_records(
                    memoryview(content.as_buffer()).cast("B"), with_blocks
                )
                while rows := [
                    {"file": name, **r} for r in islice(records, _RECORDS_PER_BATCH)
                ]:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)

    def extract_header(name: str) -> Column:
        return F.nullif(
            F.regexp_extract("header", rf"\n(?i){name}:[ \t]*([^\r]*)", 1), F.lit("")
        )

    records = read_files(spark, input_dir).mapInArrow(
        parse_files, from_arrow_schema(_RECORDS_SCHEMA)
    )
    return records.select(
        *("file", "offset", "length", "sha256"),
        extract_header("WARC-Type").alias("record_type"),
        extract_header("WARC-Record-ID").alias("record_id"),
        extract_header("WARC-Target-URI").alias("target_uri"),
        *(["block"] if with_blocks else []),
    )
