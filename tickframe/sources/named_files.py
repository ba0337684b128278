"""Write text files with explicit names in parallel.

Spark writers generate their own file names, but price files are looked up by name. Rows are
therefore repartitioned by file, and each task streams to hidden temporary files and renames them.
Readers never see a partial file, and task retries are idempotent. Other files in the folder are
not modified.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.numeric import ColumnOrName, as_column
from tickframe.session import get_parallelism
from tickframe.sources.folders import (
    arrow_uri,
    make_folder,
    overwrite_writer,
    write_file_atomically,
)

# Characters that are unsafe in paths: separators, and glob characters that file streams expand.
_UNSAFE_CHARACTERS = "%/:\\*?[]{}\0\r\n"
# Spark treats files with these prefixes as hidden.
_HIDDEN_FILE_PREFIXES = "._"
# File name length limit on local file systems and HDFS.
_MAX_NAME_BYTES = 255

MANIFEST_SCHEMA = "stored_name string, data_lines bigint, sha256 string"


def escape_name(name: ColumnOrName) -> Column:
    """Percent-encode text for safe use as a file name, e.g. ``BRK/B`` becomes ``BRK%2FB``."""
    name = escaped = as_column(name)
    for character in _UNSAFE_CHARACTERS:
        escaped = F.replace(escaped, F.lit(character), F.lit(f"%{ord(character):02X}"))
    for character in _HIDDEN_FILE_PREFIXES:
        escaped = F.regexp_replace(
            escaped, rf"\A[{character}]", f"%{ord(character):02X}"
        )
    return F.when(name.rlike(r"\A[A-Za-z0-9][\w.-]*\z"), name).otherwise(escaped)


def unescape_name(name: ColumnOrName) -> Column:
    """Decode a percent-encoded name. Names with malformed escapes are returned unchanged."""
    name = as_column(name)
    decoded = F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(name.contains("%"), decoded), name)


def _iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    """Convert batches of ``(name, fields..., ends_file)`` rows to ``(name, text)`` chunks."""
    is_file_complete = True
    for batch in batches:
        is_file_complete = batch["ends_file"][-1].as_py()
        names, *fields = (
            column.cast(pa.large_string()) for column in batch.columns[:-1]
        )
        comma = pa.scalar(",", pa.large_string())
        lines = pc.binary_join_element_wise(
            *fields, comma, null_handling="replace"
        ).to_pylist()
        runs = pc.run_end_encode(names)
        bounds = pairwise([0, *runs.run_ends.to_pylist()])
        for name, (start, end) in zip(runs.values.to_pylist(), bounds):
            yield name, "\n".join(lines[start:end]) + "\n"
    # If the executor dies, the Python worker's input is silently truncated.
    if not is_file_complete:
        raise EOFError("The rows ended in the middle of a file.")


def _write_file(
    file_system: FileSystem, folder: str, name: str, header: str, chunks: Iterable[str]
) -> dict:
    """Write one file and return its manifest row."""
    digest, line_counts = hashlib.sha256(), []

    def iter_content() -> Iterator[str]:
        yield header
        digest.update(header.encode())
        for chunk in chunks:
            yield chunk
            digest.update(chunk.encode())
            line_counts.append(chunk.count("\n"))

    write_file_atomically(file_system, folder, name, iter_content())
    return {
        "stored_name": name,
        "data_lines": sum(line_counts),
        "sha256": digest.hexdigest(),
    }


def write_named_files(
    df: DataFrame,
    folder: str,
    order_by: str,
    fields: Sequence[ColumnOrName],
    header_fn: Callable[[str], str] = lambda name: "",
    manifest_path: str | None = None,
    partitioned_by: str | None = None,
) -> None:
    """Write one file per ``stored_name`` in ``df``: ``header_fn(name)``, then one line per row.

    Each line contains the ``fields``, comma-separated and unquoted, with numbers at full precision
    and nulls as empty strings. If ``manifest_path`` is set, that table is overwritten with one row
    per file. To skip the shuffle, set ``partitioned_by`` to a column that has one value per file
    and that ``df`` is already partitioned by.
    """
    spark = df.sparkSession
    make_folder(spark, folder)
    uri = arrow_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        manifest_rows = [
            _write_file(
                file_system, root, name, header_fn(name), map(itemgetter(1), chunks)
            )
            for name, chunks in groupby(_iter_text_chunks(batches), key=itemgetter(0))
        ]
        if manifest_rows:
            yield pa.RecordBatch.from_pylist(manifest_rows)

    field_columns = {f"field_{i}": as_column(field) for i, field in enumerate(fields)}
    partition_key = partitioned_by or "stored_name"
    next_name = F.lead("stored_name").over(
        Window.partitionBy(partition_key).orderBy(order_by)
    )
    manifest_df = (
        (
            df
            if partitioned_by
            else df.repartition(get_parallelism(spark), partition_key)
        )
        .withColumns({**field_columns, "ends_file": next_name.isNull()})
        .sortWithinPartitions(partition_key, order_by)
        .select("stored_name", *field_columns, "ends_file")
        .mapInArrow(write_partition, MANIFEST_SCHEMA)
    )
    if manifest_path:
        overwrite_writer(manifest_df, manifest_path).parquet(manifest_path)
    else:
        manifest_df.write.format("noop").mode("append").save()


def _build_stored_name(suffix: str) -> Column:
    return F.concat(escape_name("ticker"), F.lit(suffix)).alias("stored_name")


def is_valid_file_stem(suffix: str) -> Column:
    """Check that ``ticker`` is non-empty and its file name is within the length limit."""
    return (F.col("ticker") != "") & (
        F.octet_length(_build_stored_name(suffix)) <= _MAX_NAME_BYTES
    )


def write_per_ticker(
    series_df: DataFrame,
    folder: str,
    suffix: str,
    header_fn: Callable[[str], str] | None = None,
    manifest_path: str | None = None,
    partitioned_by_ticker: bool = False,
) -> None:
    """Write each ticker's numeric time series to a CSV file ``TICKER<suffix>``, sorted by date.

    ``header_fn`` maps a file name to its header lines; the default is one line of column names.
    Tickers that fail ``is_valid_file_stem`` are skipped, and the caller should report them. Set
    ``partitioned_by_ticker`` to avoid a shuffle if the input is already partitioned by ticker.
    """
    columns = [name for name in series_df.columns if name != "ticker"]
    header_fn = header_fn or (lambda name: ",".join(columns) + "\n")
    named_df = series_df.filter(is_valid_file_stem(suffix)).select(
        "*", _build_stored_name(suffix)
    )
    partitioned_by = "ticker" if partitioned_by_ticker else None
    write_named_files(
        named_df,
        folder,
        "trade_date",
        columns,
        header_fn,
        manifest_path,
        partitioned_by,
    )


def extract_ticker(file_name: ColumnOrName, suffix: str) -> Column:
    """Extract the ticker from a ``TICKER<suffix>`` file name, or null if it does not match."""
    name = as_column(file_name)
    matches = name.endswith(suffix) & (name != suffix)
    return F.when(matches, F.left(name, F.length(name) - len(suffix)))


def decode_scanned_name(name: ColumnOrName) -> Column:
    """Recover the original file name. Decodes twice because scans URI-encode the escaped name."""
    name = as_column(name)
    return F.when(name.contains("%"), unescape_name(unescape_name(name))).otherwise(
        name
    )
