"""Shared input loaders and default run dates for the query plans."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickframe.columns import SENTIMENT_CLASSES
from tickframe.models.classifiers import WordWeights
from tickframe.operators.sentiment import with_published_date
from tickframe.sources.folders import scratch_folder
from tickframe.sources.line_files import write_lines
from tickframe.sources.price_files import extract_price_bars, aggregate_price_lines
from tickframe.sources.tables import materialize, read_table, stream_table

EXPORT_START = date(2024, 7, 16)
EXPORT_END = date(2025, 7, 16)
RUN_DATE = date(2025, 8, 29)
PERIOD_MONTHS = 24
# Records received before this date form the initial load; the rest are loaded incrementally.
SECOND_LOAD_DATE = date(2025, 7, 16)
# The equivalent cutoff for the bar update feed, which starts later.
SECOND_FEED_DATE = date(2025, 8, 1)


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist")


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_bars")


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles")


def headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_published_date(read_table(spark, data_dir, "headline_scores"))


def headline_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_published_date(stream_table(spark, data_dir, "headline_scores"))


def classifier(spark: SparkSession, data_dir: str) -> WordWeights:
    return WordWeights(
        read_table(spark, data_dir, "token_weights"), labels=SENTIMENT_CLASSES
    )


def file_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived price file lines and materialize the complete bars."""
    aggregated_lines = aggregate_price_lines(
        read_table(spark, data_dir, "price_file_lines")
    )
    return materialize(extract_price_bars(aggregated_lines), "file-bars")


def _extract_archive(spark: SparkSession, data_dir: str, table_name: str) -> str:
    output_dir = scratch_folder(spark, table_name)
    write_lines(read_table(spark, data_dir, table_name), output_dir)
    return output_dir


def price_folder(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived price files with three header rows and return the new directory."""
    return _extract_archive(spark, data_dir, "price_file_lines")


def flat_folder(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived price files with one header row and return the new directory."""
    return _extract_archive(spark, data_dir, "flat_file_lines")
