"""Build the feature panel, and incrementally update the panel and the bar history."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.columns import BAR_KEY, BAR_VALUE_COLUMNS
from tickframe.errors import MissingInputError
from tickframe.functions.numeric import nan_to_null
from tickframe.operators.bars import (
    Tickers,
    deduplicate_bars,
    filter_by_tickers,
    get_lookback_start,
    filter_recent_bars,
    select_bars,
    ticker_table,
    get_distinct_tickers,
)
from tickframe.operators.features import PANEL_VALUE_COLUMNS, build_feature_panel
from tickframe.operators.fusion import join_score_table
from tickframe.operators.news import MARKET_TOPICS, english_articles
from tickframe.operators.quality import rows_per_ticker
from tickframe.operators.scoring import Classifier, topic_columns, topic_sentiment
from tickframe.operators.updates import (
    before_first_change,
    first_changes,
    from_first_change,
    superseding_versions,
    winning_versions,
)
from tickframe.sources.csv_tables import (
    read_csv_table,
    refresh_csv_series,
    write_csv_series,
)
from tickframe.sources.folders import join_path, read_metadata_file, write_note
from tickframe.sources.keyed_table import KeyedTable
from tickframe.sources.named_files import is_valid_file_stem
from tickframe.sources.reports import write_report
from tickframe.sources.tables import BAR_SCHEMA, materialize, save_table
from tickframe.sources.ticker_files import TickerFiles

PANEL_FILES = "panel_files"
PANEL_SUFFIX = "_historical.csv"
COMBINED_PANEL = "panel_combined"

_FIRST_DAY_FILE = "_first_day"


def panel_table(spark: SparkSession, output: str) -> KeyedTable:
    value_fields = ", ".join(f"{name} double" for name in PANEL_VALUE_COLUMNS)
    schema = f"ticker string, trade_date date, {value_fields}"
    return KeyedTable(spark, join_path(output, "panel"), schema, BAR_KEY)


def bar_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the bar history table. Bars keep their source version so stale updates are ignored."""
    schema = f"{BAR_SCHEMA}, origin string, update_id bigint, fetched_at timestamp_ntz"
    return KeyedTable(spark, join_path(output, "bars"), schema, BAR_KEY)


def _require_table(table: KeyedTable, description: str) -> KeyedTable:
    if not table.exists():
        raise MissingInputError(
            f"Cannot find {description} at {table.path}. Store it before updating it."
        )
    return table


@contextmanager
def _cached_panel(bars: DataFrame) -> Iterator[DataFrame]:
    """Yield the panel, cached so that its outputs are written from the same partitions."""
    cached = build_feature_panel(bars).persist()
    try:
        yield cached
    finally:
        cached.unpersist()


def _store_panel(
    computed_panel: DataFrame, output: str, first_day: date | None
) -> DataFrame:
    table = panel_table(computed_panel.sparkSession, output)
    write_note(
        table.spark, join_path(table.path, _FIRST_DAY_FILE), str(first_day or "")
    )
    table.replace(computed_panel)
    return table.read()


def _get_panel_files(spark: SparkSession, output: str) -> TickerFiles:
    return TickerFiles(spark, join_path(output, PANEL_FILES), PANEL_SUFFIX)


def read_combined_panel(spark: SparkSession, output: str) -> DataFrame:
    """Read the panel from the ``panel_combined`` CSV table."""
    path = join_path(output, COMBINED_PANEL)
    schema = panel_table(spark, output).schema
    return read_csv_table(spark, path, schema, "the combined panel")


def _build_row_count_report(
    tickers: Tickers, bars: DataFrame, panel: DataFrame
) -> DataFrame:
    """Return each requested ticker's row counts before and after cleaning, and its ``status``."""
    requested = ticker_table(bars.sparkSession, tickers)
    rows_before = F.col("rows_before")
    rows_after = F.col("rows_after")
    status = (
        F.when(rows_before == 0, "no_data")
        .when(rows_after == 0, "too_short")
        .otherwise("ok")
    )
    counts = rows_per_ticker(requested, rows_before=bars, rows_after=panel)
    return counts.withColumns(
        {"rows_removed": rows_before - rows_after, "status": status}
    )


def prepare_panel(
    bars: DataFrame, tickers: Tickers, output: str, months: int | None = None
) -> DataFrame:
    """Store and publish the tickers' panel, built from the full history or the last ``months``.

    The ``panel_rows`` report lists each requested ticker's row counts before and after cleaning.
    Tickers without bars get the status ``no_data``, and those that are not valid file names get
    ``no_file_name``. Neither case blocks the other tickers.
    """
    first_day = None if months is None else get_lookback_start(bars, months).first()[0]
    selected_bars = select_bars(bars, tickers, first_day, by_ticker=True)
    with _cached_panel(selected_bars) as computed_panel:
        panel = _store_panel(computed_panel, output, first_day)
        _get_panel_files(bars.sparkSession, output).publish(
            computed_panel, by_ticker=True
        )
        write_csv_series(
            computed_panel, join_path(output, COMBINED_PANEL), by_ticker=True
        )
    has_invalid_filename = (F.col("status") == "ok") & ~is_valid_file_stem(PANEL_SUFFIX)
    status = F.when(has_invalid_filename, "no_file_name").otherwise(F.col("status"))
    counts = _build_row_count_report(tickers, selected_bars, panel).withColumn(
        "status", status
    )
    write_report(counts, output, "panel_rows")
    return panel


def refresh_panel(
    bars: DataFrame,
    updates: DataFrame,
    tickers: Tickers,
    output: str,
    dealt: bool = False,
) -> DataFrame:
    """Incrementally refresh the saved ``panel`` from ``bars``, which already include ``updates``.

    Only updated tickers are recomputed, and only their rows from the earliest updated date onward
    are written, as a single batch of inserts, updates and deletes. Their CSV files and their
    partitions of the combined table are refreshed too. All outputs match a full rebuild from the
    panel's original start date. Set ``dealt`` to skip the shuffle when ``bars`` is already
    partitioned by ticker, as the output of ``overlay_bars`` can be.
    """
    table = _require_table(panel_table(bars.sparkSession, output), "the panel")
    first_day = read_metadata_file(
        bars.sparkSession, join_path(table.path, _FIRST_DAY_FILE)
    )
    first_day = date.fromisoformat(first_day) if first_day else None
    # Materialize the changes so Spark knows their size and broadcasts them rather than the panel.
    changes = materialize(
        filter_by_tickers(first_changes(updates), tickers), "panel-changes"
    )
    changed_tickers = get_distinct_tickers(changes)
    stored_panel = table.read()
    with _cached_panel(
        select_bars(bars, changed_tickers, first_day, by_ticker=not dealt)
    ) as computed_panel:
        rebuilt_rows = from_first_change(computed_panel, changes)
        deleted_rows = from_first_change(stored_panel, changes).join(
            rebuilt_rows, list(BAR_KEY), "left_anti"
        )
        upserted_rows = table.upsert(rebuilt_rows, deleting=deleted_rows)
        covered_tickers = ticker_table(table.spark, changed_tickers)
        _get_panel_files(table.spark, output).publish(
            computed_panel, covered=covered_tickers, by_ticker=True
        )
    # Equivalent to rereading the table, which would shuffle every row to resolve replaced keys.
    panel = before_first_change(stored_panel, changes).unionByName(upserted_rows)
    refresh_csv_series(
        panel, join_path(output, COMBINED_PANEL), changes, by_ticker=True
    )
    return panel


def build_topic_news_panel(
    bars: DataFrame,
    articles: DataFrame,
    tickers: Tickers,
    classifier: Classifier,
    output: str,
    months: int | None = None,
    topics: Sequence[str] = MARKET_TOPICS,
) -> DataFrame:
    """Join the tickers' panel with daily news scores per topic and save it as ``topic_panel``.

    The panel is built from the full history or only the last ``months``. The ``topic_panel_rows``
    report lists every ticker, including those without data.
    """
    selected_bars = select_bars(
        bars if months is None else filter_recent_bars(bars, months), tickers
    )
    scores = topic_columns(
        topic_sentiment(english_articles(articles), classifier, topics), topics
    )
    scores = save_table(scores, join_path(output, "topic_scores"))
    joined = join_score_table(
        build_feature_panel(selected_bars), scores, "published_date"
    )
    panel = save_table(joined, join_path(output, "topic_panel"))
    write_report(
        _build_row_count_report(tickers, selected_bars, panel),
        output,
        "topic_panel_rows",
    )
    return panel


def _replace_nan_with_null(bars: DataFrame) -> DataFrame:
    return bars.withColumns({name: nan_to_null(name) for name in BAR_VALUE_COLUMNS})


def store_bars(history: DataFrame, output: str) -> DataFrame:
    """Overwrite the ``bars`` table with a provider's history, deduplicated by ticker and date."""
    version_defaults = {
        "origin": F.lit("kept"),
        "update_id": F.lit(None).cast("long"),
        "fetched_at": F.lit(None).cast("timestamp_ntz"),
    }
    table = bar_table(history.sparkSession, output)
    table.replace(
        _replace_nan_with_null(deduplicate_bars(history)).withColumns(version_defaults)
    )
    return table.read()


def upsert_bars(updates: DataFrame, output: str) -> DataFrame:
    """Upsert feed updates into the ``bars`` table, writing only the bars that change."""
    table = _require_table(bar_table(updates.sparkSession, output), "the bar history")
    table.upsert(
        superseding_versions(
            table.read(), _replace_nan_with_null(winning_versions(updates))
        )
    )
    return table.read()
