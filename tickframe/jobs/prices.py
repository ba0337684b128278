"""Export, load and validate price files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickframe.errors import MissingInputError
from tickframe.operators.bars import (
    Tickers,
    adjust_prices,
    get_pushdown_tickers,
    filter_by_tickers,
    select_bars,
    ticker_table,
)
from tickframe.operators.indicators import trend_indicators
from tickframe.operators.quality import reconcile_closes
from tickframe.sources import any_files, flat_files, price_files
from tickframe.sources.folders import has_entries, join_path
from tickframe.sources.line_files import read_lines
from tickframe.sources.named_files import is_valid_file_stem
from tickframe.sources.reports import write_report
from tickframe.sources.tables import save_table
from tickframe.sources.ticker_files import TickerFiles

PRICE_FILES = "price_files"
FILE_TALLY = "price_file_tally"
INVALID_FILENAME_REPORT = "tickers_without_file_name"
INDICATOR_FILES = "indicator_files"
INDICATOR_SUFFIX = "_stock_with_indicators.csv"


def get_exported_files(spark: SparkSession, output: str) -> TickerFiles:
    return TickerFiles(spark, join_path(output, PRICE_FILES), price_files.SUFFIX)


def export_price_files(
    bars: DataFrame, tickers: Tickers, start: date, end: date, output: str
) -> DataFrame:
    """Publish each ticker's adjusted bars from ``start`` up to ``end`` as ``price_files``.

    A rerun replaces the requested tickers' files and drops those of tickers that no longer have
    bars. Other tickers' files are carried over and reported in ``other_price_files``, while
    ``price_file_changes`` compares all files with the previous run. Tickers that are not exported
    are reported in ``tickers_without_data`` or ``tickers_without_file_name``. Returns the exported
    bars as read back from the files, including incomplete ones.
    """
    spark = bars.sparkSession
    files = get_exported_files(bars.sparkSession, output)
    requested = ticker_table(spark, tickers)
    previous_generations = files.generations.published()
    adjusted_bars = adjust_prices(select_bars(bars, tickers, start, end))
    price_files.publish_price_files(adjusted_bars, files.root, requested)
    exported_tickers = read_exported_tickers(spark, output)
    has_valid_filename = is_valid_file_stem(price_files.SUFFIX)
    write_report(
        requested.filter(has_valid_filename).subtract(exported_tickers),
        output,
        "tickers_without_data",
    )
    write_report(
        requested.filter(~has_valid_filename),
        output,
        INVALID_FILENAME_REPORT,
        warn=True,
    )
    exported_bars = price_files.read_exported_bars(spark, files.root)
    if not previous_generations:
        return exported_bars
    carried_over_tickers = (
        files.manifest().filter("origin = 'carried'").select("ticker")
    )
    write_report(carried_over_tickers, output, "other_price_files")
    write_report(
        files.changes_since(previous_generations[-1]), output, "price_file_changes"
    )
    return filter_by_tickers(exported_bars, exported_tickers)


def read_exported_tickers(spark: SparkSession, output: str) -> DataFrame:
    """Return the tickers whose files were written by the latest export."""
    return (
        get_exported_files(spark, output)
        .manifest()
        .filter("origin = 'written'")
        .select("ticker")
    )


def _summarize_price_lines(
    spark: SparkSession, folder: str, tickers: Tickers | None
) -> DataFrame:
    lines = read_lines(spark, folder, price_files.SUFFIX, get_pushdown_tickers(tickers))
    return filter_by_tickers(price_files.aggregate_price_lines(lines), tickers)


def summarize_price_files(
    spark: SparkSession, folder: str, output: str, tickers: Tickers | None = None
) -> DataFrame:
    """Parse a folder of price files once, save the summary, and write the ``rows_loaded`` report."""
    summary = save_table(
        _summarize_price_lines(spark, folder, tickers), join_path(output, FILE_TALLY)
    )
    write_report(price_files.count_loaded_and_dropped(summary), output, "rows_loaded")
    return summary


def load_price_files(
    spark: SparkSession, folder: str, output: str, tickers: Tickers | None = None
) -> DataFrame:
    """Load complete, typed bars from a folder of price files, optionally filtered by ticker."""
    return price_files.extract_price_bars(
        summarize_price_files(spark, folder, output, tickers)
    )


def reconcile_price_files(folder: str, history: DataFrame, output: str) -> DataFrame:
    """Reconcile a folder of price files with the provider's history and save ``price_file_audit``."""
    file_bars = price_files.read_price_files(history.sparkSession, folder)
    return save_table(
        reconcile_closes(file_bars, history), join_path(output, "price_file_audit")
    )


def quarantine_price_lines(lines: DataFrame, output: str) -> DataFrame:
    """Save every line dropped during loading, with its reason, to the ``rejected_lines`` table."""
    return save_table(
        price_files.rejected_lines(lines), join_path(output, "rejected_lines")
    )


def load_flat_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load bars from a folder of flat files, reporting skipped files in ``files_without_close``."""
    summary = flat_files.aggregate_flat_lines(
        read_lines(spark, folder, flat_files.SUFFIX)
    )
    summary = save_table(summary, join_path(output, "flat_file_tally"))
    write_report(flat_files.files_without_close(summary), output, "files_without_close")
    return flat_files.extract_flat_bars(summary)


def import_price_files(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Import bars from a price file or a folder of them, regardless of file name or layout.

    Reports per-file row counts in ``rows_imported`` and skipped files in ``files_without_close``.
    """
    if not has_entries(spark, path):
        raise MissingInputError(f"There is no price file at {path}.")
    summary = save_table(
        any_files.aggregate_lines(read_lines(spark, path)),
        join_path(output, "import_tally"),
    )
    counts = any_files.count_rows_per_file(summary)
    write_report(counts.drop("has_close"), output, "rows_imported")
    write_report(
        counts.filter("NOT has_close").select("file_name"),
        output,
        "files_without_close",
    )
    return any_files.imported_bars(summary)


def publish_trend_indicator_report(
    spark: SparkSession, folder: str, output: str, tickers: Tickers | None = None
) -> DataFrame:
    """Compute trend indicators from a folder of price files and publish one CSV per ticker."""
    bars = price_files.extract_price_bars(
        _summarize_price_lines(spark, folder, tickers)
    )
    report = save_table(trend_indicators(bars), join_path(output, "trend_indicators"))
    files = TickerFiles(spark, join_path(output, INDICATOR_FILES), INDICATOR_SUFFIX)
    files.publish(
        report, covered=None if tickers is None else ticker_table(spark, tickers)
    )
    invalid_filename_tickers = ticker_table(spark, report).filter(
        ~is_valid_file_stem(INDICATOR_SUFFIX)
    )
    write_report(invalid_filename_tickers, output, INVALID_FILENAME_REPORT, warn=True)
    return report
