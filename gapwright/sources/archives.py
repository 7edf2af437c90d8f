"""Readers for zip archives, which Spark does not support natively."""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

# Exceptions the standard library raises for truncated, corrupt, encrypted or incorrectly encoded archives.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
PART_BYTES = 16 * 1024 * 1024
PART_FIELDS = "content string, records_before bigint, problem string"
EMPTY_LINES = ("", "\r")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read zip files from a file path, directory or glob into a DataFrame of ``path`` and ``content``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .load(path)
        .select("path", "content")
    )


def unzip_texts(
    archives: DataFrame, file_key: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Extract the single CSV file from each archive in the binary ``content`` column as UTF-8 text.

    Files of any size are streamed in parts of about ``part_bytes``, split on line boundaries. Each part starts with
    the header, and ``records_before`` counts the records in preceding parts. An archive that can't be fully read
    yields a single row with null ``content`` and the error message in ``problem``.
    """
    part_fields = StructType.fromDDL(PART_FIELDS)

    def unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = to_arrow_schema(part_fields).insert(
                0, batch.schema.field(file_key)
            )
            rows, n_characters = [], 0
            for key, archive in zip(batch[file_key], batch["content"], strict=True):
                for part in _read_archive(archive.as_py(), part_bytes):
                    rows.append({file_key: key.as_py(), **part})
                    n_characters += len(part.get("content", ""))
                    if n_characters >= part_bytes:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_characters = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    output_schema = StructType([archives.schema[file_key], *part_fields])
    return archives.select(file_key, "content").mapInArrow(unzip, output_schema)


def _read_archive(content: bytes | None, part_bytes: int) -> Iterator[dict]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = [member for member in archive.infolist() if not member.is_dir()]
            if len(members) != 1:
                yield {"problem": f"archive holds {len(members)} files instead of 1"}
                return
            if members[0].file_size > part_bytes:
                # Corruption may only surface at the end, so validate the whole file before yielding any part.
                for _ in _read_blocks(archive, members[0], part_bytes):
                    pass
            yield from _prepend_header(_read_blocks(archive, members[0], part_bytes))
    except READ_ERRORS as error:
        yield {"problem": f"unreadable archive: {error}"}


def _read_blocks(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo, n_bytes: int
) -> Iterator[str]:
    with archive.open(member) as file:
        while block := file.read(n_bytes) + file.readline():
            yield block.decode("utf-8")


def _prepend_header(blocks: Iterable[str]) -> Iterator[dict]:
    """Yield a file's blocks, prepending the header (its first non-empty line) to each subsequent block."""
    header, n_lines = "", 0
    for block_index, block in enumerate(blocks):
        yield {"content": header + block, "records_before": max(n_lines - 1, 0)}
        text = block if block_index else block.removeprefix("\ufeff")
        lines = [line for line in text.split("\n") if line not in EMPTY_LINES]
        if lines and not header:
            header = lines[0] + "\n"
        n_lines += len(lines)
