"""Parse arbitrarily named price files, inferring the layout and ticker from their content.

A file whose second line begins with ``Ticker`` is parsed with the ``price_files`` layout and takes
its ticker from that line. Any other file uses the ``flat_files`` layout and has a null ticker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.numeric import all_not_null
from tickframe.functions.parsing import field, parse_date, split_fields
from tickframe.sources import flat_files, price_files

_FILE_COLUMNS = ("file_name", "layout", "ticker")


def _choose_by_layout(three_header_value: object, one_header_value: object) -> Column:
    return F.when(field("second_fields", 0) == "Ticker", three_header_value).otherwise(
        one_header_value
    )


def aggregate_lines(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per file and date, keeping the last valid line's values.

    Each file's header and invalid lines are grouped into one extra row with a null date.
    """
    position = F.col("position")
    fixed_order = list(price_files.FIELDS)
    parsed_columns = {
        name: parse(
            field("fields", _choose_by_layout(fixed_order.index(name), position[name]))
        )
        for name, (_, parse) in flat_files.FIELDS.items()
    }
    has_close = _choose_by_layout(True, position["close_price"].isNotNull())
    is_valid = (
        (F.col("line_no") > _choose_by_layout(price_files.HEADER_LINES, 1))
        & (
            F.size("fields")
            == _choose_by_layout(len(fixed_order), F.col("field_count"))
        )
        & _choose_by_layout(all_not_null(*parsed_columns), has_close)
    )
    raw_date = field("fields", 0)
    trade_date = _choose_by_layout(
        parse_date(raw_date), parse_date(raw_date, allow_time=True)
    )
    return (
        flat_files.with_layout(lines)
        .withColumn("fields", split_fields("line_text"))
        .withColumns(parsed_columns)
        .groupBy(
            "file_name",
            _choose_by_layout("three_header", "one_header").alias("layout"),
            _choose_by_layout(
                F.nullif(field("second_fields", 1), F.lit("")), None
            ).alias("ticker"),
            has_close.alias("has_close"),
            F.when(is_valid, trade_date).alias("trade_date"),
        )
        .agg(*(F.max_by(name, "line_no").alias(name) for name in parsed_columns))
    )


def imported_bars(aggregated_lines: DataFrame) -> DataFrame:
    """Extract typed bars from aggregated lines. Files that share a ticker are never merged."""
    valid_rows = aggregated_lines.filter(F.col("trade_date").isNotNull())
    return valid_rows.select(*_FILE_COLUMNS, "trade_date", *flat_files.FIELDS)


def count_rows_per_file(aggregated_lines: DataFrame) -> DataFrame:
    return aggregated_lines.groupBy(*_FILE_COLUMNS, "has_close").agg(
        F.count("trade_date").alias("rows_loaded")
    )
