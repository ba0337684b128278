"""Query plans for features, technical indicators, signals and market-wide summaries."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.columns import BAR_KEY
from tickframe.jobs import prices
from tickframe.operators import (
    features,
    indicators,
    long_series,
    market,
    signals,
    sketches,
)
from tickframe.operators.bars import (
    adjusted_close_series,
    close_series,
    deduplicate_bars,
    filter_by_tickers,
)
from tickframe.plans import inputs
from tickframe.sources.folders import scratch_folder

_TRADING_DAYS_PER_YEAR = 252


def basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, return, spreads and volatility per stored bar, before cleaning."""
    features_df = features.with_basic_features(
        deduplicate_bars(inputs.bars(spark, data_dir))
    )
    return features_df.select(*BAR_KEY, *features.BASIC_FEATURES)


def trend_indicator_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report simple and exponential moving averages and simple RSI for the price files."""
    price_dir = inputs.price_folder(spark, data_dir)
    return prices.publish_trend_indicator_report(
        spark, price_dir, scratch_folder(spark, "indicators")
    )


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, Wilder's RSI, MACD histogram, Bollinger bands and volatility."""
    return indicators.technical_indicators(close_series(inputs.bars(spark, data_dir)))


def blockwise_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the technical indicators with a parallel scan over blocks of one trading year."""
    series = close_series(inputs.bars(spark, data_dir))
    return long_series.technical_indicators(series, _TRADING_DAYS_PER_YEAR)


def rsi_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both the simple and the Wilder-smoothed relative strength index (RSI)."""
    return indicators.rsi_variants(close_series(inputs.bars(spark, data_dir)))


def moving_average_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers of the 10- and 50-bar moving averages, with their forward returns."""
    return signals.moving_average_crossings(close_series(inputs.bars(spark, data_dir)))


def macd_signal_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which the MACD line crosses its signal line."""
    return signals.macd_signal_crossings(close_series(inputs.bars(spark, data_dir)))


def bollinger_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive closes outside the Bollinger bands."""
    return signals.bollinger_breakouts(close_series(inputs.bars(spark, data_dir)))


def latest_indicator_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist ticker's latest indicators and trailing 7-day news sentiment."""
    series = close_series(inputs.bars(spark, data_dir))
    watchlist_series = filter_by_tickers(series, inputs.watchlist(spark, data_dir))
    return market.indicator_screen(watchlist_series, inputs.headlines(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advance/decline counts and mean and median returns across all tickers."""
    return market.market_breadth(close_series(inputs.bars(spark, data_dir)))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and top five losers for each day."""
    return market.daily_top_movers(adjusted_close_series(inputs.bars(spark, data_dir)))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate central and tail quantiles of daily returns for each month."""
    return sketches.monthly_return_quantiles(close_series(inputs.bars(spark, data_dir)))
