"""Plans for price file I/O, the stored price history and its data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.columns import BAR_VALUE_COLUMNS
from tickframe.functions.numeric import finite
from tickframe.jobs import panel, prices
from tickframe.jobs.bar_store import BarStore
from tickframe.operators import bars, cleaning, quality
from tickframe.operators.updates import overlay_bars, winning_versions
from tickframe.plans import inputs
from tickframe.sources.flat_files import read_flat_files
from tickframe.sources.folders import scratch_folder
from tickframe.sources.price_files import read_price_files
from tickframe.sources.tables import read_table, table_path


def export_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a year of adjusted prices as one file per watchlist ticker, and read them back."""
    return prices.export_price_files(
        inputs.bars(spark, data_dir),
        inputs.watchlist(spark, data_dir),
        inputs.EXPORT_START,
        inputs.EXPORT_END,
        scratch_folder(spark, "export"),
    )


def price_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which exported files the feed's corrections add or change, for incremental sync."""
    history = inputs.bars(spark, data_dir)
    output_dir = scratch_folder(spark, "export")
    export_args = (
        inputs.watchlist(spark, data_dir),
        inputs.EXPORT_START,
        inputs.EXPORT_END,
        output_dir,
    )
    exported_files = prices.get_exported_files(spark, output_dir)
    prices.export_price_files(history, *export_args)
    previous_folder = exported_files.folder()
    corrections = winning_versions(read_table(spark, data_dir, "bar_updates"))
    prices.export_price_files(overlay_bars(history, corrections), *export_args)
    return exported_files.changes_since(previous_folder)


def load_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed, complete bars from the downloaded price files."""
    folder = inputs.price_folder(spark, data_dir)
    return prices.load_price_files(spark, folder, scratch_folder(spark, "load"))


def reconcile_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each price file with the stored history for missing days and stale adjustments."""
    history = inputs.bars(spark, data_dir)
    folder = inputs.price_folder(spark, data_dir)
    return prices.reconcile_price_files(folder, history, scratch_folder(spark, "audit"))


def price_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price file line rejected during loading, with the rejection reason."""
    lines = read_table(spark, data_dir, "price_file_lines")
    return prices.quarantine_price_lines(lines, scratch_folder(spark, "quarantine"))


def load_flat_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the single-header price files and union them by column name."""
    folder = inputs.flat_folder(spark, data_dir)
    return prices.load_flat_files(spark, folder, scratch_folder(spark, "load")).drop(
        "complete"
    )


def import_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the archived files in both folders, inferring layout from content, not file name."""
    imported_dfs = []
    for name, prepare_folder in (
        ("price", inputs.price_folder),
        ("flat", inputs.flat_folder),
    ):
        folder = prepare_folder(spark, data_dir)
        output_dir = scratch_folder(spark, "import")
        df = prices.import_price_files(spark, folder, output_dir)
        imported_dfs.append(
            bars.add_constant_columns(df, folder=name).select("folder", *df.columns)
        )
    return bars.union_by_name(imported_dfs)


def stack_price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the adjusted stored bars with both price file formats, tagged by ``source``."""
    sources = {
        "stored": bars.adjust_prices(
            bars.deduplicate_bars(inputs.bars(spark, data_dir))
        ),
        "price_file": read_price_files(spark, inputs.price_folder(spark, data_dir)),
        "flat_file": read_flat_files(spark, inputs.flat_folder(spark, data_dir)).drop(
            "complete"
        ),
    }
    return bars.union_by_name(
        [bars.add_constant_columns(df, source=name) for name, df in sources.items()]
    )


def adjust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the watchlist's last two years of bars for splits and dividends."""
    recent_bars = bars.filter_recent_bars(
        inputs.bars(spark, data_dir), inputs.PERIOD_MONTHS
    )
    return bars.adjust_prices(
        bars.select_bars(recent_bars, inputs.watchlist(spark, data_dir))
    )


def select_stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a year of watchlist bars from a store partitioned by ticker bucket and year."""
    store = BarStore.write(
        inputs.bars(spark, data_dir), scratch_folder(spark, "bar-store")
    )
    return store.select(
        inputs.watchlist(spark, data_dir), inputs.EXPORT_START, inputs.EXPORT_END
    )


def refresh_bar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update feed into the store in two batches and return the watchlist's bars."""
    updates = read_table(spark, data_dir, "bar_updates")
    store_root = scratch_folder(spark, "bar-store")
    is_first_batch = updates["fetched_at"].cast("date") < inputs.SECOND_FEED_DATE
    BarStore.write(inputs.bars(spark, data_dir), store_root)
    BarStore.merge(updates.filter(is_first_batch), store_root)
    return BarStore.merge(updates.filter(~is_first_batch), store_root).select(
        inputs.watchlist(spark, data_dir)
    )


def validate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each watchlist ticker's history and report the reason for any failure."""
    # Read without the declared schema, which would mask problems in the stored schema.
    stored_bars = spark.read.parquet(table_path(spark, data_dir, "daily_bars"))
    return quality.validate_series(stored_bars, inputs.watchlist(spark, data_dir))


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ticker's price and news coverage and the overlap between them."""
    return quality.coverage_summary(
        inputs.bars(spark, data_dir), inputs.headlines(spark, data_dir)
    )


def clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing values in the stored bars and drop bars that remain incomplete."""
    return cleaning.clean_series(
        bars.deduplicate_bars(inputs.bars(spark, data_dir)), BAR_VALUE_COLUMNS
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows cleaning fills and removes for each ticker."""
    return quality.cleaning_report(inputs.bars(spark, data_dir))


def series_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last thirty bars of each series as a preview."""
    preview = bars.head_and_tail(bars.deduplicate_bars(inputs.bars(spark, data_dir)))
    close = finite("close_price").alias("close_price")
    return preview.select("ticker", "side", "trade_date", "row_no", close, "volume")


def trading_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trading days missing from each series, which row-based windows would hide."""
    return quality.trading_day_gaps(inputs.bars(spark, data_dir))


def prepare_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the watchlist's cleaned feature panel and save it both per ticker and combined."""
    history = inputs.bars(spark, data_dir)
    tickers = inputs.watchlist(spark, data_dir)
    return panel.prepare_panel(history, tickers, scratch_folder(spark, "panel"))


def topic_news_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the last two years of the watchlist's panel with daily market-wide news scores."""
    return panel.build_topic_news_panel(
        inputs.bars(spark, data_dir),
        inputs.articles(spark, data_dir),
        inputs.watchlist(spark, data_dir),
        inputs.classifier(spark, data_dir),
        scratch_folder(spark, "panel"),
        inputs.PERIOD_MONTHS,
    )


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected bars into the stored history and return the result."""
    output_dir = scratch_folder(spark, "history")
    panel.store_bars(inputs.bars(spark, data_dir), output_dir)
    return panel.upsert_bars(
        read_table(spark, data_dir, "bar_updates"), output_dir
    ).drop("fetched_at")


def _build_refreshed_panel(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    history = inputs.bars(spark, data_dir)
    tickers = inputs.watchlist(spark, data_dir)
    updates = read_table(spark, data_dir, "bar_updates")
    panel.prepare_panel(history, tickers, output_dir)
    merged = overlay_bars(history, winning_versions(updates), by_ticker=True)
    return panel.refresh_panel(merged, updates, tickers, output_dir, dealt=True)


def refresh_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the saved feature panel with the feed's new and corrected bars and return it."""
    return _build_refreshed_panel(spark, data_dir, scratch_folder(spark, "panel"))


def refresh_combined_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the affected partitions of the combined CSV panel and read it back."""
    output_dir = scratch_folder(spark, "panel")
    _build_refreshed_panel(spark, data_dir, output_dir)
    return panel.read_combined_panel(spark, output_dir)
