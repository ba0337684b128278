"""Flat price files: ``TICKER_daily.csv``, with one header line and columns in any order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.columns import BAR_KEY
from tickframe.functions.numeric import all_of
from tickframe.functions.parsing import (
    field,
    parse_date,
    parse_number,
    parse_whole_number,
    split_fields,
)
from tickframe.sources.line_files import LINES_PER_FILE, read_lines
from tickframe.sources.named_files import extract_ticker

SUFFIX = "_daily.csv"

# Maps each value column to its CSV header and parser. The date is always the first field.
FIELDS = {
    "open_price": ("Open", parse_number),
    "high_price": ("High", parse_number),
    "low_price": ("Low", parse_number),
    "close_price": ("Close", parse_number),
    "volume": ("Volume", parse_whole_number),
}


def with_layout(lines: DataFrame) -> DataFrame:
    """Add each file's ``field_count`` and the ``position`` of each value column (null if absent).

    ``second_fields`` holds the first two fields of the file's second line. The join key includes a
    chunk index derived from the line number, which avoids skew by spreading a very long file over
    many tasks.
    """
    join_keys = ["file_name", "stretch"]
    lines = lines.withColumn("stretch", F.floor(F.col("line_no") / LINES_PER_FILE))
    headers = F.transform(
        split_fields("header"), lambda text, i: F.when(i > 0, F.trim(text))
    )
    positions = [
        (F.nullif(F.array_position("headings", header), F.lit(0)) - 1)
        .cast("int")
        .alias(name)
        for name, (header, _) in FIELDS.items()
    ]
    line_numbers = {"header": 1, "second_line": 2}
    line_texts = {
        name: F.when(F.col("line_no") == n, F.col("line_text"))
        for name, n in line_numbers.items()
    }
    layouts = (
        lines.groupBy(*join_keys)
        .agg(*(F.max(text).alias(name) for name, text in line_texts.items()))
        .withColumns(
            {
                name: F.max(name).over(Window.partitionBy("file_name"))
                for name in line_numbers
            }
        )
        .withColumn("headings", headers)
        .select(
            *join_keys,
            F.size("headings").alias("field_count"),
            F.struct(*positions).alias("position"),
            F.slice(split_fields("second_line"), 1, 2).alias("second_fields"),
        )
    )
    return lines.join(layouts, join_keys, "left")


def aggregate_flat_lines(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per ticker and date, keeping the last well-formed line's values.

    Each file's header and malformed lines are grouped into one extra row with a null date, so a
    single pass serves both ``extract_flat_bars`` and ``files_without_close``.
    """
    position = F.col("position")
    is_data_line = (F.col("line_no") > 1) & (F.size("fields") == F.col("field_count"))
    trade_date = F.when(is_data_line, parse_date(field("fields", 0), allow_time=True))
    parsed_columns = {
        name: parse(field("fields", position[name]))
        for name, (_, parse) in FIELDS.items()
    }
    is_complete = all_of(
        position[name].isNull() | F.col(name).isNotNull() for name in FIELDS
    )
    return (
        with_layout(lines)
        .withColumn("fields", split_fields("line_text"))
        .withColumns({"trade_date": trade_date, **parsed_columns})
        .groupBy("file_name", "trade_date")
        .agg(
            *(F.max_by(name, "line_no").alias(name) for name in FIELDS),
            F.max_by(is_complete, "line_no").alias("complete"),
            F.bool_or(position["close_price"].isNotNull()).alias("has_close"),
        )
        .withColumn("ticker", extract_ticker("file_name", SUFFIX))
    )


def extract_flat_bars(aggregated_lines: DataFrame) -> DataFrame:
    """Extract typed bars from aggregated lines.

    ``complete`` is true when a bar is non-null in every value column present in its file.
    """
    valid_rows = aggregated_lines.filter("has_close").na.drop(subset=list(BAR_KEY))
    return valid_rows.select(*BAR_KEY, *FIELDS, "complete")


def files_without_close(aggregated_lines: DataFrame) -> DataFrame:
    """Return the files that were skipped because they have no Close column."""
    skipped_rows = aggregated_lines.filter(
        ~F.col("has_close") & F.col("ticker").isNotNull()
    )
    return skipped_rows.select("file_name").distinct()


def read_flat_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read bars from a folder of flat files, unioned by column name; see ``extract_flat_bars``."""
    return extract_flat_bars(aggregate_flat_lines(read_lines(spark, folder, SUFFIX)))
