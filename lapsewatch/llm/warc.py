"""Read plain or gzipped WARC archives (ISO 28500) into a DataFrame of records.

Each row has its source ``archive``; the ``record_id``, ``warc_type``, ``url``, ``fetched_at``, ``profile`` and
``payload_digest`` from the WARC header; a ``truncated`` flag; and, for an HTTP response, its ``status`` and
``headers``. ``payload`` is the raw response body, or the whole block for other records. Missing fields are null.

Records are streamed one at a time, so archives can be of any size. If an archive is corrupt, the preceding records
are kept, one row of type ``damaged`` is emitted, and reading resumes at the next record that can be found.
"""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

DAMAGED = "damaged"
_COLUMN_TO_HEADER = {
    "record_id": "warc-record-id",
    "warc_type": "warc-type",
    "url": "warc-target-uri",
    "fetched_at": "warc-date",
    "profile": "warc-profile",
    "payload_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["archive", *_COLUMN_TO_HEADER], pa.string()),
        "truncated": pa.bool_(),
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
    }
)
_GZIP_MAGIC = b"\x1f\x8b"
_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})[^\n]*")
_BLANK_LINE = re.compile(rb"\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_MAX_LINE_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20


def _parse_headers(header_text: str) -> list[tuple[str, str]]:
    if "\n " in header_text or "\n\t" in header_text:
        header_text = _HEADER_CONTINUATION.sub(" ", header_text)
    parts = (line.partition(":") for line in header_text.split("\n"))
    return [
        (name.strip(" \t"), value.strip(" \t\r"))
        for name, colon, value in parts
        if colon
    ]


def _read_up_to(stream: BinaryIO, size: int) -> bytes:
    """Read up to ``size`` bytes in chunks, since a corrupt content length may be too large to allocate."""
    chunks = []
    while size and (chunk := stream.read(min(size, _BATCH_BYTES))):
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)


def _read_record(stream: BinaryIO) -> dict | None:
    """Parse the record whose version line was just read. Return None if it has no valid content length."""
    lines = []
    while (line := stream.readline(_MAX_LINE_BYTES)).strip(b"\r\n"):
        lines.append(line)
    fields = {
        name.lower(): value
        for name, value in _parse_headers(b"".join(lines).decode(errors="replace"))
    }
    length = fields.get("content-length", "")
    if not (length.isdecimal() and len(length) < 19):
        return None
    block = _read_up_to(stream, int(length))
    record = {column: fields.get(name) for column, name in _COLUMN_TO_HEADER.items()}
    record |= {
        "truncated": "warc-truncated" in fields or len(block) < int(length),
        "payload": block,
    }
    if record["warc_type"] in ("response", "revisit") and (
        status_line := _STATUS_LINE.match(block)
    ):
        blank_line = _BLANK_LINE.search(block)
        header_end, body_start = (
            blank_line.span() if blank_line else (len(block), len(block))
        )
        headers = _parse_headers(
            block[status_line.end() : header_end].decode("latin-1")
        )
        record |= {
            "status": int(status_line[1]),
            "headers": headers,
            "payload": block[body_start:],
        }
    return record


def read_records(archive: BinaryIO) -> Iterator[dict]:
    """Yield the records of an open archive."""
    stream = io.BufferedReader(archive)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    in_sync = True
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if line.strip():
                record = _read_record(stream) if line.startswith(b"WARC/") else None
                if record or in_sync:
                    yield record or {"warc_type": DAMAGED}
                in_sync = record is not None
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"warc_type": DAMAGED}


def _archives_to_df(
    archives: DataFrame, open_archive: Callable[..., BinaryIO]
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for row in (row for batch in batches for row in zip(*batch.columns)):
            path, *content = (value.as_py() for value in row)
            with open_archive(path, *content) as archive:
                for record in read_records(archive):
                    records.append({"archive": path, **record})
                    buffered_bytes += len(record.get("payload", b"")) + 1024
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    records = archives.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    return records.withColumns(
        {
            "url": F.btrim("url", F.lit("<>")),
            "fetched_at": F.try_to_timestamp("fetched_at"),
        }
    )


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse a DataFrame of archive ``path`` and ``content`` into records. Null or empty content yields no rows."""
    return _archives_to_df(
        archives.select("path", "content"), lambda _, content: io.BytesIO(content)
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the archive files matching a path or glob pattern. Each task streams its own files."""

    def open_archive(uri: str) -> BinaryIO:
        filesystem, file_path = FileSystem.from_uri(uri)
        return filesystem.open_input_stream(file_path, compression=None)

    return _archives_to_df(
        spark.read.format("binaryFile").load(path).select("_metadata.file_path"),
        open_archive,
    )
