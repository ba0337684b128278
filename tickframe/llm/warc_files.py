"""Read and write web archives (WARC 1.1), one file per task and one gzip member per record."""

import gzip
import io
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, takewhile
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.errors import OccupiedOutputError
from tickframe.llm.arrays import SLICE_BYTES, iter_slices
from tickframe.sources.folders import (
    arrow_uri,
    join_path,
    list_names,
    make_folder,
    require_path,
    write_note,
)
from tickframe.sources.tables import materialize

_BLANK_LINE = b"\r\n\r\n"
_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_COMPRESSION_LEVEL = 4
_BATCH_BYTES = 4 * SLICE_BYTES
_HEADER_BYTES = 1000
_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


def build_warc_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialize a WARC record, omitting null fields and escaping line breaks in field values."""
    values = {**fields, "Content-Length": F.octet_length(block)}
    lines = []
    for name, value in values.items():
        escaped = F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D"))
        lines.append(
            F.concat(F.lit(f"{name}: "), F.replace(escaped, F.lit("\n"), F.lit("%0A")))
        )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).cast("binary")
    return F.concat(header, F.lit(_BLANK_LINE), block, F.lit(_BLANK_LINE))


def write_records(records: DataFrame, folder: str) -> None:
    """Write the ``record`` column to a new or empty folder, then add a ``_SUCCESS`` marker.

    Each task attempt writes its own hidden temporary file. Only files from attempts that Spark
    accepted are committed by renaming, so executor loss leaves no partial or duplicate archives.
    """
    spark = records.sparkSession
    if list_names(spark, folder):
        raise OccupiedOutputError(
            f"Will not write archives to {folder}: it is not empty."
        )
    make_folder(spark, folder)
    uri = arrow_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[0][row_slice].to_pylist()
            for batch in batches
            for row_slice in iter_slices(batch[0])
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        file_system, root = FileSystem.from_uri(uri)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        with file_system.open_output_stream(
            f"{root}/.{name}.open", compression=None
        ) as stream:
            for chunk in chain([first_chunk], chunks):
                members = (
                    gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)
                    for record in chunk
                )
                stream.write(b"".join(members))
        yield pa.record_batch({"name": [name]})

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name in batch["name"].to_pylist():
                if (
                    file_system.get_file_info(f"{root}/{name}").type
                    == FileType.NotFound
                ):
                    file_system.move(f"{root}/.{name}.open", f"{root}/{name}")
            yield batch

    staged_files = materialize(
        records.select("record").mapInArrow(write_partition, "name string"), "archives"
    )
    staged_files.mapInArrow(commit_files, staged_files.schema).write.format(
        "noop"
    ).mode("append").save()
    write_note(spark, join_path(folder, "_SUCCESS"), "")


def _parse_records(stream: io.BufferedIOBase, name: str) -> Iterator[dict]:
    """Parse records using their ``Content-Length``, so a block may contain arbitrary bytes."""
    for version_line in stream:
        if version_line.isspace():
            continue
        fields = {}
        for line in takewhile(lambda line: not line.isspace(), stream):
            field, _, value = line.decode(errors="replace").partition(":")
            fields[field.strip().lower()] = value.strip(" \t\r\n")
        content_length = fields.get("content-length", "")
        if not version_line.startswith(b"WARC/") or not content_length.isdigit():
            raise ValueError(f"{name} has a record without a WARC header.")
        block = stream.read(int(content_length))
        if len(block) < int(content_length):
            raise EOFError(f"{name} ends in the middle of a record.")
        body_start = 0
        if fields.get("content-type", "").startswith("application/http"):
            body_start = (
                header_end.end()
                if (header_end := _HEADER_END_PATTERN.search(block))
                else len(block)
            )
        yield {
            "fields": fields,
            "http_head": block[:body_start],
            "payload": block[body_start:],
        }


def _to_record_batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += _HEADER_BYTES + len(record["payload"])
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_ARROW_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_ARROW_SCHEMA)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from a folder's ``*.warc`` and ``*.warc.gz`` files, streaming each file.

    Returns the ``fields`` map, with lowercase keys, and the block's ``http_head`` and ``payload``.
    A corrupt or truncated file fails the job rather than silently dropping records.
    """
    require_path(spark, folder, "the web archives")
    uri = arrow_uri(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for name in chain.from_iterable(batch["name"].to_pylist() for batch in batches):
            with file_system.open_input_stream(f"{root}/{unquote(name)}") as stream:
                yield from _to_record_batches(
                    _parse_records(io.BufferedReader(stream), name)
                )

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    file_names = reader.load(folder).select(F.col("_metadata.file_name").alias("name"))
    return file_names.mapInArrow(
        read_files, "fields map<string, string>, http_head binary, payload binary"
    )
