"""Filter, deduplicate, adjust and union price bars."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.columns import BAR_KEY, PRICE_COLUMNS, OHLCV_COLUMNS
from tickframe.functions.numeric import all_of, all_not_null, finite, is_finite
from tickframe.functions.series import row_number, series_length
from tickframe.operators.skew import top_n_per_group
from tickframe.sources.partitions import HashBuckets
from tickframe.sources.tables import small_table

# A list of tickers, or any DataFrame with a ``ticker`` column.
Tickers = DataFrame | Sequence[str]

# Number of bars, including their features, that a task can sort in memory without spilling.
_BARS_PER_TASK = 500_000
_BARS_PER_CENTURY = 25_000


def _to_ticker_list(tickers: Sequence[str]) -> list[str]:
    return [tickers] if isinstance(tickers, str) else sorted(set(tickers))


def ticker_table(spark: SparkSession, tickers: Tickers) -> DataFrame:
    """Return the distinct tickers as a DataFrame."""
    if isinstance(tickers, DataFrame):
        return tickers.select("ticker").distinct()
    return small_table(
        spark, "ticker string", [(ticker,) for ticker in _to_ticker_list(tickers)]
    )


def get_distinct_tickers(df: DataFrame, max_list_size: int = 200) -> Tickers:
    """Return the distinct tickers, as a list if there are few enough for predicate pushdown."""
    tickers_df = df.select("ticker").distinct()
    first_rows = tickers_df.take(max_list_size + 1)
    return (
        [row["ticker"] for row in first_rows]
        if len(first_rows) <= max_list_size
        else tickers_df
    )


def get_pushdown_tickers(tickers: Tickers | None) -> list[str] | None:
    """Return a ticker list for predicate pushdown, or ``None`` if all or too many are requested."""
    tickers = (
        get_distinct_tickers(tickers) if isinstance(tickers, DataFrame) else tickers
    )
    return (
        None
        if tickers is None or isinstance(tickers, DataFrame)
        else _to_ticker_list(tickers)
    )


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep one row per ticker and date, dropping null keys. Duplicates come from download retries.

    Duplicates are removed map-side before the shuffle, so a heavily duplicated bar cannot cause
    skew, and every downstream per-ticker step is bounded by the date range.
    """
    return bars.filter(all_not_null(*BAR_KEY)).dropDuplicates(list(BAR_KEY))


def nullable_close_series(bars: DataFrame) -> DataFrame:
    """Return deduplicated bars with their close, replacing non-finite values with null."""
    return deduplicate_bars(
        bars.select(*BAR_KEY, finite("close_price").alias("close_price"))
    )


def close_series(bars: DataFrame) -> DataFrame:
    """Return deduplicated bars that have a finite close."""
    return deduplicate_bars(
        bars.filter(is_finite("close_price")).select(*BAR_KEY, "close_price")
    )


def adjusted_close_series(bars: DataFrame) -> DataFrame:
    """Return deduplicated bars that have a finite, positive adjusted close."""
    is_valid = is_finite("adj_close") & (F.col("adj_close") > 0)
    return deduplicate_bars(bars.filter(is_valid).select(*BAR_KEY, "adj_close"))


def filter_complete_bars(bars: DataFrame) -> DataFrame:
    """Keep rows with finite OHLC prices and a non-null volume."""
    is_complete = all_of(map(is_finite, PRICE_COLUMNS)) & F.col("volume").isNotNull()
    return bars.filter(is_complete).select(*BAR_KEY, *OHLCV_COLUMNS)


def complete_series(bars: DataFrame, by_ticker: bool = False) -> DataFrame:
    """Return deduplicated bars with finite OHLC prices and a non-null volume.

    See ``select_bars`` for ``by_ticker``.
    """
    complete_df = filter_complete_bars(bars)
    return deduplicate_bars(bucket_by_ticker(complete_df) if by_ticker else complete_df)


def finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    return bars.withColumns({name: finite(name) for name in PRICE_COLUMNS})


def filter_by_tickers(df: DataFrame, tickers: Tickers | None) -> DataFrame:
    """Keep rows for ``tickers``, or all rows if ``None``. A list is pushed down to the scan."""
    if tickers is None:
        return df
    if isinstance(tickers, DataFrame):
        return df.join(ticker_table(df.sparkSession, tickers), "ticker", "left_semi")
    return df.filter(F.col("ticker").isin(_to_ticker_list(tickers)))


def bucket_by_ticker(bars: DataFrame, key_cols: Sequence[str] = BAR_KEY) -> DataFrame:
    """Hash-partition bars by ticker, deriving the number of buckets from the row count.

    Deduplicating on ``key_cols`` first costs an extra shuffle, so it is only done when a ticker
    has enough rows to skew its partition.
    """
    counts_df = bars.groupBy("ticker").count()
    total_rows, max_ticker_rows = (
        counts_df.agg(F.sum("count"), F.max("count")).na.fill(0).first()
    )
    num_cores = bars.sparkSession.sparkContext.defaultParallelism
    buckets = HashBuckets.at_least("ticker", total_rows // _BARS_PER_TASK, num_cores)
    is_skewed = max_ticker_rows > max(total_rows // buckets.count, _BARS_PER_CENTURY)
    prepared_df = bars.dropDuplicates(list(key_cols)) if is_skewed else bars
    return prepared_df.repartition(buckets.count, "ticker")


def select_bars(
    bars: DataFrame,
    tickers: Tickers,
    start: date | None = None,
    end: date | None = None,
    by_ticker: bool = False,
) -> DataFrame:
    """Return deduplicated bars for ``tickers`` from ``start`` (inclusive) to ``end`` (exclusive).

    With ``by_ticker``, the result is hash-partitioned by ticker, so window functions and
    per-ticker writes need no further shuffle. This triggers an eager row count.
    """
    if start is not None:
        bars = bars.filter(F.col("trade_date") >= start)
    if end is not None:
        bars = bars.filter(F.col("trade_date") < end)
    if by_ticker:
        return deduplicate_bars(bucket_by_ticker(filter_by_tickers(bars, tickers)))
    return filter_by_tickers(deduplicate_bars(bars), tickers)


def get_lookback_start(bars: DataFrame, months: int) -> DataFrame:
    """Return a single-row DataFrame with the date ``months`` months before the latest bar."""
    return bars.agg(F.add_months(F.max("trade_date"), -months))


def filter_recent_bars(bars: DataFrame, months: int) -> DataFrame:
    """Keep bars on or after the date given by ``get_lookback_start``."""
    return bars.filter(F.col("trade_date") >= get_lookback_start(bars, months).scalar())


def adjust_prices(bars: DataFrame) -> DataFrame:
    """Adjust OHLC prices for splits and dividends using ``factor = adj_close / close``."""
    factor = F.try_divide(finite("adj_close"), finite("close_price"))
    return (
        bars.withColumn("factor", factor)
        .withColumns(
            {name: finite(F.col(name) * F.col("factor")) for name in PRICE_COLUMNS}
        )
        .select(*BAR_KEY, "factor", *OHLCV_COLUMNS)
    )


def add_constant_columns(df: DataFrame, **constants: object) -> DataFrame:
    """Add constant columns, such as a source or a run date."""
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def head_rows(series: DataFrame, n: int = 5) -> DataFrame:
    """Return the earliest ``n`` rows for each ticker."""
    return top_n_per_group(series, ["ticker"], ["trade_date"], n).drop("place")


def tail_rows(series: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` rows for each ticker."""
    return top_n_per_group(series, ["ticker"], [F.desc("trade_date")], n).drop("place")


def head_and_tail(series: DataFrame, head: int = 5, tail: int = 30) -> DataFrame:
    """Return each ticker's first and last rows in a single pass, adding ``row_no`` and ``side``.

    A row in both the head and the tail appears once per side.
    """
    row_no = F.col("row_no")
    sides = F.array(
        F.when(row_no <= head, "head"), F.when(row_no > F.col("rows") - tail, "tail")
    )
    return (
        series.withColumns(
            {"row_no": row_number().cast("long"), "rows": series_length()}
        )
        .withColumn("side", F.explode(sides))
        .filter(F.col("side").isNotNull())
        .drop("rows")
    )
