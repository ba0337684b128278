"""Downloaded price files: ``TICKER_stock_prices.csv``, with three header lines and six fields."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.columns import BAR_KEY
from tickframe.functions.numeric import all_not_null
from tickframe.functions.parsing import (
    field,
    parse_date,
    parse_number,
    parse_whole_number,
    split_fields,
)
from tickframe.sources.folders import require_path
from tickframe.sources.generations import resolve_published_folder
from tickframe.sources.line_files import LINES_PER_FILE, read_lines
from tickframe.sources.named_files import (
    decode_scanned_name,
    extract_ticker,
    write_per_ticker,
)
from tickframe.sources.ticker_files import TickerFiles

SUFFIX = "_stock_prices.csv"

# The price file header template, and the data fields in file order, mapped to their parsers.
HEADER = "Price,Close,High,Low,Open,Volume\nTicker,{0},{0},{0},{0},{0}\nDate,,,,,\n"
FIELDS = {
    "trade_date": parse_date,
    "close_price": parse_number,
    "high_price": parse_number,
    "low_price": parse_number,
    "open_price": parse_number,
    "volume": parse_whole_number,
}
_FIELD_SCHEMA = (
    "trade_date date, close_price double, high_price double, low_price double, "
    "open_price double, volume bigint"
)
SCHEMA = f"ticker string, {_FIELD_SCHEMA}"

HEADER_LINES = HEADER.count("\n")
_VALUE_COLUMNS = tuple(FIELDS)[1:]


def parse_price_lines(lines_df: DataFrame) -> DataFrame:
    """Parse price lines, adding the ticker, typed fields and a ``fault`` code (null if valid)."""
    error_code = (
        F.when(F.col("line_no") <= HEADER_LINES, "header")
        .when(F.trim("line_text") == "", "blank")
        .when(F.size("fields") != len(FIELDS), "field_count")
        .when(F.col("trade_date").isNull(), "bad_date")
        .when(~all_not_null(*_VALUE_COLUMNS), "bad_number")
    )
    typed_columns = {
        name: parse(field("fields", i))
        for i, (name, parse) in enumerate(FIELDS.items())
    }
    return (
        lines_df.withColumn("ticker", extract_ticker("file_name", SUFFIX))
        .filter(F.col("ticker").isNotNull())
        .withColumn("fields", split_fields("line_text"))
        .withColumns(typed_columns)
        .withColumn("fault", error_code)
        .drop("fields")
    )


def aggregate_price_lines(lines_df: DataFrame) -> DataFrame:
    """Deduplicate lines by ticker and date, keeping the last valid line's number and values.

    ``data_lines`` counts the source data lines per row. Each file's invalid lines form an extra row
    with a null date, so one pass feeds ``extract_price_bars`` and ``count_loaded_and_dropped``.
    """
    valid_date = F.when(F.col("fault").isNull(), F.col("trade_date"))
    return (
        parse_price_lines(lines_df)
        .withColumn("valid_date", valid_date)
        .groupBy("ticker", "valid_date")
        .agg(
            # A filter on the grouping key would be pushed down and reparse each line many times.
            F.max("valid_date").alias("trade_date"),
            *(F.max_by(name, "line_no").alias(name) for name in _VALUE_COLUMNS),
            F.max("line_no").alias("line_no"),
            F.count_if(F.col("line_no") > HEADER_LINES).alias("data_lines"),
        )
    )


def extract_price_bars(aggregated_df: DataFrame) -> DataFrame:
    """Return the complete, typed bars from the output of ``aggregate_price_lines``."""
    return aggregated_df.filter(F.col("trade_date").isNotNull()).select(
        *BAR_KEY, *_VALUE_COLUMNS
    )


def count_loaded_and_dropped(aggregated_df: DataFrame) -> DataFrame:
    """Count loaded rows and dropped data lines for each ticker that has a file."""
    return aggregated_df.groupBy("ticker").agg(
        F.count("trade_date").alias("rows_loaded"),
        (F.sum("data_lines") - F.count("trade_date")).alias("lines_dropped"),
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return each data line that produces no bar, with the first applicable rejection reason.

    Duplicate dates are detected within chunks of lines to avoid skew when a file repeats one date
    many times. Only lines after a file's first chunk are rescanned to find cross-chunk duplicates.
    """

    def parse_lines_after(line_no: int) -> DataFrame:
        parsed_df = parse_price_lines(lines_df.filter(F.col("line_no") > line_no))
        chunk_index = F.floor((F.col("line_no") - 1) / LINES_PER_FILE)
        return parsed_df.withColumn("stretch", chunk_index)

    date_key = ["file_name", "trade_date"]
    chunk_key = ["file_name", "trade_date", "stretch"]
    last_valid_line = F.max(F.when(F.col("fault").isNull(), F.col("line_no")))
    cross_chunk_df = (
        parse_lines_after(LINES_PER_FILE)
        .withColumn("stretch", F.explode(F.array(F.lit(0), "stretch")))
        .groupBy(*chunk_key)
        .agg(last_valid_line.alias("last_overall"))
        .withColumn(
            "last_overall", F.max("last_overall").over(Window.partitionBy(*date_key))
        )
    )
    is_duplicate = F.col("line_no") < F.greatest("last_nearby", "last_overall")
    return (
        parse_lines_after(HEADER_LINES)
        .withColumn("last_nearby", last_valid_line.over(Window.partitionBy(*chunk_key)))
        .join(cross_chunk_df, chunk_key, "left")
        .withColumn(
            "reason", F.coalesce("fault", F.when(is_duplicate, "repeated_date"))
        )
        .filter(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line_text", "reason")
    )


def read_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read complete, typed bars from a folder of price files, deduplicated by ticker and date."""
    return extract_price_bars(aggregate_price_lines(read_lines(spark, folder, SUFFIX)))


def _format_header(name: str) -> str:
    return HEADER.format(" ".join(unquote(name.removesuffix(SUFFIX)).splitlines()))


def write_price_files(bars_df: DataFrame, folder: str) -> None:
    """Write one price file per ticker directly to a folder, such as a stream's source folder."""
    write_per_ticker(bars_df.select("ticker", *FIELDS), folder, SUFFIX, _format_header)


def publish_price_files(
    bars_df: DataFrame, root: str, covered_df: DataFrame | None = None
) -> None:
    """Publish one price file per ticker as a new generation; see ``TickerFiles.publish``."""
    ticker_files = TickerFiles(bars_df.sparkSession, root, SUFFIX)
    ticker_files.publish(bars_df.select("ticker", *FIELDS), _format_header, covered_df)


def read_exported_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read all bars from files written or published by this module, with empty fields as nulls.

    These files have no malformed rows or duplicates, so this is a plain CSV scan without a shuffle.
    """
    require_path(spark, folder, "the exported price files")
    reader = spark.read.schema(_FIELD_SCHEMA).option("pathGlobFilter", f"?*{SUFFIX}")
    bars_df = reader.csv(resolve_published_folder(spark, folder)).filter(
        F.col("trade_date").isNotNull()
    )
    named_df = bars_df.withColumn(
        "file_name", decode_scanned_name("_metadata.file_name")
    )
    return named_df.select(extract_ticker("file_name", SUFFIX).alias("ticker"), *FIELDS)
