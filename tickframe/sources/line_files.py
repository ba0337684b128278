"""Read and write folders of text files as ``(file_name, line_no, line_text)`` DataFrames.

No step processes a whole file at once. Large files are read in splits and written as an initial
file plus continuation files named ``NAME.from-line-N``, which the readers reassemble.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tickframe.errors import MissingInputError
from tickframe.sources.folders import absolute_path, has_entries, require_path
from tickframe.sources.generations import resolve_published_folder
from tickframe.sources.named_files import (
    escape_name,
    decode_scanned_name,
    write_named_files,
)
from tickframe.sources.tables import file_stream_reader

# About 400 years of trading days, so only malformed files need continuation files.
LINES_PER_FILE = 100_000

_CONTINUATION_MARKER = ".from-line-"
_SPLIT_KEY = ["stored_name", "split_start"]


def write_lines(
    lines_df: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Write a DataFrame of numbered lines as text files.

    Line numbers are preserved: gaps are filled with blank lines, and embedded line breaks are
    replaced with the Unicode replacement character.
    """
    line_no = F.col("line_no")
    first_line = F.col("first_line")
    base_name = F.replace(
        escape_name("file_name"), F.lit(_CONTINUATION_MARKER), F.lit("%2Efrom-line-")
    )
    continuation = F.when(
        first_line > 1, F.concat(F.lit(_CONTINUATION_MARKER), first_line)
    ).otherwise("")
    chunked_df = (
        lines_df.filter((line_no >= 1) & (F.col("file_name") != ""))
        .withColumn("first_line", line_no - (line_no - 1) % lines_per_file)
        .withColumn("stored_name", F.concat(base_name, continuation))
    )
    prev_line_no = F.lag(line_no).over(
        Window.partitionBy("stored_name").orderBy("line_no")
    )
    gap_size = line_no - F.coalesce(prev_line_no + 1, first_line)
    text = F.concat(
        F.repeat(F.lit("\n"), gap_size.cast("int")),
        F.regexp_replace("line_text", "[\r\n]", "\N{REPLACEMENT CHARACTER}"),
    )
    write_named_files(chunked_df, folder, "line_no", [text])


def _scan(
    reader: DataFrameReader | DataStreamReader, folder: str, suffix: str
) -> DataFrame:
    file_glob = f"{{*{suffix},*{suffix}{_CONTINUATION_MARKER}*[0-9]}}"
    text_df = (
        reader.schema("line_text string")
        .option("pathGlobFilter", file_glob)
        .text(folder)
    )
    return text_df.select(
        F.col("_metadata.file_name").alias("stored_name"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("split_start"),
        "line_text",
    )


def _scan_without_subfolders(
    spark: SparkSession, folder: str, suffix: str
) -> DataFrame:
    """Run ``_scan`` on top-level files only, ignoring subfolders.

    Spark would treat a nested partitioned table as partitions of the folder itself. Recursive
    lookup disables partition discovery, and a path filter prunes nested files without opening them.
    """

    def path_depth(path: Column) -> Column:
        return F.regexp_count(path, F.lit("/[^/]"))

    folder_depth = path_depth(F.lit(absolute_path(spark, folder)))
    scanned_df = _scan(spark.read.option("recursiveFileLookup", True), folder, suffix)
    return scanned_df.filter(
        path_depth(F.col("_metadata.file_path")) <= folder_depth + 1
    )


def _get_min_split_bytes(spark: SparkSession) -> int:
    """Return the size in bytes up to which Spark always reads a file as a single split."""

    def get_conf_bytes(key: str) -> int:
        number, unit = re.match(
            r"\s*(\d+)([kmgtp]?)", spark.conf.get(key).lower()
        ).groups()
        return int(number) * 1024 ** "bkmgtp".index(unit)

    return min(
        get_conf_bytes("spark.sql.files.maxPartitionBytes"),
        get_conf_bytes("spark.sql.files.openCostInBytes"),
    )


def add_line_numbers(scanned_df: DataFrame) -> DataFrame:
    """Add line numbers to raw scan output, such as a micro-batch from ``stream_lines``.

    Lines are numbered within each split, then offset by the line counts of preceding splits. Only
    files large enough to be split are rescanned to compute those counts.
    """
    preceding_splits_window = (
        Window.partitionBy("stored_name")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        scanned_df.filter(
            F.col("file_size") > _get_min_split_bytes(scanned_df.sparkSession)
        )
        .groupBy(*_SPLIT_KEY)
        .count()
        .select(
            *_SPLIT_KEY,
            F.sum("count").over(preceding_splits_window).alias("lines_before"),
        )
    )
    ranked_df = scanned_df.withColumn(
        "arrival", F.monotonically_increasing_id()
    ).withColumn(
        "rank", F.row_number().over(Window.partitionBy(*_SPLIT_KEY).orderBy("arrival"))
    )
    stored_name = F.col("stored_name")
    base_name, first_line = (
        F.substring_index(stored_name, _CONTINUATION_MARKER, side) for side in (1, -1)
    )
    continuation_offset = F.when(base_name == stored_name, 0).otherwise(
        first_line.try_cast("long") - 1
    )
    return ranked_df.join(offsets_df, _SPLIT_KEY, "left").select(
        decode_scanned_name(base_name).alias("file_name"),
        (
            continuation_offset + F.coalesce("lines_before", F.lit(0)) + F.col("rank")
        ).alias("line_no"),
        "line_text",
    )


def read_lines(
    spark: SparkSession,
    folder: str,
    suffix: str = "",
    stems: Sequence[str] | None = None,
) -> DataFrame:
    """Read numbered lines from a file, or a folder of files, with names ending in ``suffix``.

    If ``stems`` is given, only files named ``STEM<suffix>`` are opened. An empty folder returns no
    rows, but a folder with only non-matching files raises ``MissingInputError``. For a versioned
    folder, the published generation is read.
    """
    folder = resolve_published_folder(spark, folder)
    require_path(spark, folder, f"the *{suffix} files")
    scanned_df = _scan_without_subfolders(spark, folder, suffix)
    if scanned_df.isEmpty() and has_entries(spark, folder):
        raise MissingInputError(
            f"{folder} holds no *{suffix} file with any lines, only other files."
        )
    if stems is not None:
        file_name = decode_scanned_name(
            F.substring_index("stored_name", _CONTINUATION_MARKER, 1)
        )
        scanned_df = scanned_df.filter(
            file_name.isin([stem + suffix for stem in stems])
        )
    return add_line_numbers(scanned_df)


def stream_lines(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Stream lines from incoming files. Pass each micro-batch to ``add_line_numbers``.

    For a versioned folder, the stream watches the generation that is published when it starts.
    """
    folder = resolve_published_folder(spark, folder)
    require_path(spark, folder, f"the folder for *{suffix} files")
    return _scan(file_stream_reader(spark), folder, suffix)
