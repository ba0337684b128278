"""Streaming jobs for incoming price files and the feed of new and corrected bars."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.columns import BAR_KEY
from tickframe.functions.numeric import finite, is_finite
from tickframe.functions.series import earlier, later, simple_return, full_series_window
from tickframe.jobs.bar_store import BarStore
from tickframe.operators.bars import (
    filter_by_tickers,
    union_by_name,
    ticker_table,
    get_distinct_tickers,
)
from tickframe.operators.indicators import (
    MAX_WINDOW_ROWS,
    SMOOTHING_STATE_TYPE,
    TECHNICAL_INDICATORS,
    incremental_indicators,
)
from tickframe.operators.updates import first_changes, overlay_bars, winning_versions
from tickframe.session import get_parallelism
from tickframe.sources import price_files
from tickframe.sources.folders import join_path
from tickframe.sources.generations import VersionedFolder
from tickframe.sources.keyed_table import KeyedTable
from tickframe.sources.line_files import add_line_numbers, stream_lines
from tickframe.sources.partitions import LISTED_KEYS, HashBuckets
from tickframe.streaming.runner import start_stream

# Rows saved per series: the last ten bars plus the lookback needed by the longest window.
_TAIL_ROWS = MAX_WINDOW_ROWS - 1 + 10


def _per_ticker_table(
    spark: SparkSession, output: str, name: str, columns: str
) -> KeyedTable:
    """Return a table keyed by ticker, compacted often because a batch may update every row."""
    schema = f"ticker string, {columns}"
    return KeyedTable(
        spark, join_path(output, name), schema, ("ticker",), compact_after=3
    )


def file_bars_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of bars loaded from price files.

    Rows are versioned by line number because a large file's splits may arrive out of order.
    """
    schema = f"{price_files.SCHEMA}, line_no bigint"
    return KeyedTable(
        spark, join_path(output, "file_bars"), schema, BAR_KEY, version="line_no"
    )


def latest_bars_table(spark: SparkSession, output: str) -> KeyedTable:
    columns = (
        "trade_date date, update_id bigint, close_price double, volume bigint, "
        "previous_date date, previous_close double, daily_return double"
    )
    return _per_ticker_table(spark, output, "latest_bars", columns)


def indicators_table(spark: SparkSession, output: str) -> KeyedTable:
    value_columns = ", ".join(
        f"{name} double" for name in ("close_price", *TECHNICAL_INDICATORS)
    )
    schema = f"ticker string, trade_date date, {value_columns}"
    return KeyedTable(spark, join_path(output, "indicators"), schema, BAR_KEY)


def forecast_errors_table(spark: SparkSession, output: str) -> KeyedTable:
    columns = "scored_days bigint, bias double, mae double, rmse double"
    return _per_ticker_table(spark, output, "forecast_errors", columns)


def start_price_files(
    spark: SparkSession, folder: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that ingests each new file in ``folder`` into ``file_bars_table`` once."""
    table = file_bars_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregated = price_files.aggregate_price_lines(add_line_numbers(batch_df))
        table.upsert(
            aggregated.filter(F.col("trade_date").isNotNull()), revision=batch_id
        )

    return start_stream(
        stream_lines(spark, folder, price_files.SUFFIX), output, process_batch, interval
    )


def _feed_table(
    spark: SparkSession, output: str, buckets: HashBuckets | None = None
) -> KeyedTable:
    """Return the table holding the latest version of each bar in the feed.

    Older dates are retained because a correction can retract any close. The first ``buckets``
    provided are saved with the table, and later values are ignored.
    """
    schema = "ticker string, trade_date date, update_id bigint, close_price double, volume bigint"
    path = join_path(output, "feed_bars")
    if buckets and not HashBuckets.noted_in(spark, path):
        buckets.note_in(spark, path)
    return KeyedTable(
        spark, path, schema, BAR_KEY, buckets=HashBuckets.noted_in(spark, path)
    )


def _resolve_latest_closes(updates: DataFrame) -> DataFrame:
    """Return a stream that emits the latest version of each bar updated in a micro-batch."""
    return winning_versions(updates, values=("close_price", "volume"))


def _read_stored_closes(
    feed_table: KeyedTable, rows: DataFrame, history: BarStore | None = None
) -> DataFrame:
    """Read the feed bars for the tickers in ``rows``, overlaid on ``history`` if provided.

    Only the buckets containing these tickers are scanned, regardless of the ticker count. If there
    are no tickers, no buckets are scanned.
    """
    tickers = get_distinct_tickers(rows, LISTED_KEYS)
    tickers_df = ticker_table(feed_table.spark, tickers)
    bars = feed_table.read(feed_table.buckets.touched_by(tickers_df))
    if history is not None:
        historical_bars = history.read_buckets(history.buckets.touched_by(tickers_df))
        bars = overlay_bars(historical_bars.select(*BAR_KEY, "close_price"), bars)
    return filter_by_tickers(bars, tickers)


def start_latest_bars(
    updates: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each ticker's latest finite close and daily return in ``latest_bars_table``.

    Each batch is merged with the latest and previous closes in the ticker's current row. The stored
    feed for the ticker's bucket is read only if the batch retracts one of those closes.
    """
    spark = updates.sparkSession
    feed_table = _feed_table(
        spark, output, HashBuckets.at_least("ticker", get_parallelism(spark))
    )
    table = latest_bars_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_bars = feed_table.upsert(batch_df, revision=batch_id)
        current_bars = filter_by_tickers(table.read(), changed_bars)
        previous_bars = current_bars.selectExpr(
            "ticker", "previous_date AS trade_date", "previous_close AS close_price"
        )
        existing_bars = union_by_name(
            [current_bars.select(*feed_table.columns), previous_bars]
        )
        retracted_bars = existing_bars.join(
            changed_bars.filter(finite("close_price").isNull()), list(BAR_KEY), "semi"
        )
        recent_bars = overlay_bars(existing_bars, changed_bars).join(
            retracted_bars, "ticker", "anti"
        )
        closes = recent_bars.unionByName(
            _read_stored_closes(feed_table, retracted_bars)
        ).filter(is_finite("close_price"))
        with_returns = closes.withColumns(
            {
                "previous_date": earlier("trade_date"),
                "previous_close": earlier("close_price"),
                "daily_return": simple_return("close_price"),
                "is_latest": later("trade_date").isNull(),
            }
        )
        changed_tickers = ticker_table(table.spark, changed_bars)
        table.upsert(
            with_returns.filter("is_latest"),
            replacing=changed_tickers,
            revision=batch_id,
        )

    return start_stream(
        _resolve_latest_closes(updates), output, process_batch, interval
    )


def _tail_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of each series' trailing closes and the smoothing state at the first one.

    The state is null when the tail covers the entire series.
    """
    closes_column = "closes array<struct<trade_date: date, close_price: double>>"
    return _per_ticker_table(
        spark, output, "series_tails", f"{closes_column}, resume {SMOOTHING_STATE_TYPE}"
    )


def _get_series_to_recompute(
    changed_bars: DataFrame, tails: DataFrame, feed_table: KeyedTable, history: BarStore
) -> DataFrame:
    """Return the closes needed to recompute indicators for the changed tickers.

    Use the saved tail if it covers the lookback of every window; otherwise read the full series.
    """
    changes = first_changes(changed_bars).join(tails, "ticker", "left")
    covers_lookback = F.get("closes.trade_date", MAX_WINDOW_ROWS - 2) < F.col(
        "first_change"
    )
    can_resume = (
        F.col("closes").isNotNull() & F.col("resume").isNull()
    ) | covers_lookback
    resumable = changes.filter(can_resume)
    tail_closes = resumable.select("ticker", F.inline("closes"))
    recent_closes = overlay_bars(
        tail_closes, filter_by_tickers(changed_bars, resumable)
    )
    full_series = _read_stored_closes(
        feed_table, changes.filter(~can_resume.eqNullSafe(True)), history
    )
    initial_states = changes.select(
        "ticker", "first_change", F.when(can_resume, F.col("resume")).alias("resume")
    )
    return (
        recent_closes.unionByName(full_series)
        .filter(is_finite("close_price"))
        .join(initial_states, "ticker")
    )


def _extract_tails(indicators: DataFrame) -> DataFrame:
    tail_rows = indicators.filter(F.col("trade_date") >= F.col("tail_start"))
    initial_state = F.min_by("smoothing", "trade_date")
    return tail_rows.groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct("trade_date", "close_price"))).alias(
            "closes"
        ),
        F.when(initial_state["row_no"] > 1, initial_state).alias("resume"),
    )


def _to_bar_store(history: DataFrame | BarStore, output: str) -> BarStore:
    if isinstance(history, BarStore):
        return history
    spark = history.sparkSession
    root = join_path(output, "history_closes")
    if VersionedFolder(spark, root).published():
        return BarStore.open(spark, root)
    return BarStore.write(history.select(*BAR_KEY, "close_price"), root)


def start_indicators(
    history: DataFrame | BarStore,
    updates: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``indicators_table`` from each ticker's earliest date in the feed onward.

    Each batch rewrites a ticker's rows from its earliest changed date, so a corrected close
    propagates to all later rows. Computation resumes from each series' saved tail. ``history`` and
    the stored feed are read only for a ticker's first update or a correction older than its last
    ten bars. The tails, history and feed are partitioned by ticker, and a batch reads only the
    buckets it needs. A DataFrame ``history`` is written to ``output`` as a ``BarStore`` when the
    stream first starts.
    """
    spark = updates.sparkSession
    history_store = _to_bar_store(history, output)
    feed_table = _feed_table(spark, output, history_store.buckets)
    tail_table = replace(_tail_table(spark, output), buckets=feed_table.buckets)
    table = indicators_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_bars = feed_table.upsert(batch_df, revision=batch_id)
        tail_date = F.when(
            later("trade_date", _TAIL_ROWS).isNull(), F.col("trade_date")
        )
        saved_tails = tail_table.read(feed_table.buckets.touched_by(changed_bars))
        series = (
            _get_series_to_recompute(
                changed_bars, saved_tails, feed_table, history_store
            )
            .withColumn("tail_start", tail_date)
            .withColumn("tail_start", F.min("tail_start").over(full_series_window()))
            .withColumn("since", F.least("first_change", "tail_start"))
        )
        indicators = incremental_indicators(series, "since", "resume").persist()
        try:
            updated_rows = indicators.filter(
                F.col("trade_date") >= F.col("first_change")
            )
            # Write the tails last so that a replayed batch still reads the tails it started from.
            table.upsert(updated_rows, replacing=changed_bars, revision=batch_id)
            tail_table.upsert(
                _extract_tails(indicators),
                replacing=ticker_table(spark, changed_bars),
                revision=batch_id,
            )
        finally:
            indicators.unpersist()

    return start_stream(
        _resolve_latest_closes(updates), output, process_batch, interval
    )


def start_forecast_errors(
    forecast: DataFrame, updates: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain metrics for a stored ``(ticker, ds, yhat)`` forecast in ``forecast_errors_table``.

    ``ticker_errors`` stores each ticker's daily errors in one row, bounded in size by the forecast
    length. Each batch reads those rows and the forecast for its date range, but no earlier bars.
    """
    spark = updates.sparkSession
    error = F.col("error")
    feed_table = _feed_table(spark, output)
    table = forecast_errors_table(spark, output)
    columns = "days array<struct<trade_date: date, error: double>>"
    ticker_errors_table = _per_ticker_table(spark, output, "ticker_errors", columns)
    predictions = forecast.select("ticker", F.col("ds").alias("trade_date"), "yhat")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_bars = feed_table.upsert(batch_df, revision=batch_id)
        changed_tickers = ticker_table(spark, changed_bars)
        date_range = changed_bars.agg(F.min("trade_date"), F.max("trade_date")).first()
        joined = changed_bars.join(
            predictions.filter(F.col("trade_date").between(*date_range)), list(BAR_KEY)
        )
        new_errors = joined.withColumn("error", F.col("yhat") - finite("close_price"))
        existing_errors = filter_by_tickers(
            ticker_errors_table.read(), changed_tickers
        ).select("ticker", F.inline("days"))
        days_agg = F.sort_array(F.collect_list(F.struct("trade_date", "error"))).alias(
            "days"
        )
        merged_errors = (
            overlay_bars(existing_errors, new_errors)
            .filter(error.isNotNull())
            .groupBy("ticker")
            .agg(days_agg)
        )
        stored_errors = ticker_errors_table.upsert(
            merged_errors, replacing=changed_tickers, revision=batch_id
        )
        daily_errors = stored_errors.select("ticker", F.inline("days"))
        metrics = daily_errors.groupBy("ticker").agg(
            F.count("*").alias("scored_days"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
        table.upsert(metrics, replacing=changed_tickers, revision=batch_id)

    return start_stream(
        _resolve_latest_closes(updates), output, process_batch, interval
    )
