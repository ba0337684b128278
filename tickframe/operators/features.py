"""Compute price features and build the cleaned feature panel."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.columns import BAR_KEY, PRICE_COLUMNS
from tickframe.functions.numeric import finite
from tickframe.functions.series import (
    carried,
    earlier,
    moving_average,
    rolling,
    simple_return,
)
from tickframe.operators.bars import adjust_prices, finite_prices
from tickframe.operators.cleaning import clean_series

BASIC_FEATURES = (
    "volume_millions",
    "ma_10",
    "ma_50",
    "daily_return",
    "price_change",
    "high_low_spread",
    "volatility",
)
PANEL_VALUE_COLUMNS = (*PRICE_COLUMNS, *BASIC_FEATURES)


def volume_in_millions(bars: DataFrame) -> DataFrame:
    """Replace ``volume`` with ``volume_millions``. No-op if there is no ``volume`` column."""
    if "volume" not in bars.columns:
        return bars
    return bars.withColumn("volume_millions", F.col("volume") / 1_000_000).drop(
        "volume"
    )


def with_spreads(bars: DataFrame) -> DataFrame:
    """Add the open-to-close price change and the high-low spread."""
    return bars.withColumns(
        {
            "price_change": F.col("close_price") - F.col("open_price"),
            "high_low_spread": F.col("high_price") - F.col("low_price"),
        }
    )


def with_moving_averages(
    series: DataFrame, rows: Sequence[int], prefix: str = "ma"
) -> DataFrame:
    """Add ``PREFIX_N``, the N-bar moving average of the close, for each N in ``rows``."""
    return series.withColumns(
        {f"{prefix}_{n}": moving_average("close_price", n) for n in rows}
    )


def with_daily_return(series: DataFrame) -> DataFrame:
    """Add the close-to-close return. Missing closes are forward-filled, giving a zero return."""
    return (
        series.withColumn("known_close", carried("close_price"))
        .withColumn("daily_return", simple_return("known_close"))
        .withColumn("daily_return", finite("daily_return"))
        .drop("known_close")
    )


def volatility(return_col: str = "daily_return", rows: int = 20) -> Column:
    """Return the rolling sample standard deviation of returns, not annualised."""
    return rolling(F.stddev_samp, return_col, rows)


def with_lags(
    series: DataFrame, column_prefixes: Mapping[str, str], lags: int = 3
) -> DataFrame:
    """Add ``PREFIX_lag_N`` for N from 1 to ``lags``, given a mapping of column name to prefix."""
    return series.withColumns(
        {
            f"{prefix}_lag_{lag}": earlier(name, lag)
            for lag in range(1, lags + 1)
            for name, prefix in column_prefixes.items()
        }
    )


def with_basic_features(series: DataFrame) -> DataFrame:
    """Add ``BASIC_FEATURES`` to every bar. A feature is null if any of its inputs is null."""
    return (
        series.transform(finite_prices)
        .transform(volume_in_millions)
        .transform(with_moving_averages, (10, 50))
        .transform(with_daily_return)
        .withColumn("volatility", volatility())
        .transform(with_spreads)
    )


def build_feature_panel(series: DataFrame) -> DataFrame:
    """Build a panel of adjusted prices and features with no missing values.

    Cleaning runs after feature computation, so moving averages never use forward-filled prices.
    Each ticker's rows before its first 50-bar average are dropped.
    """
    features_df = with_basic_features(adjust_prices(series))
    return clean_series(features_df, PANEL_VALUE_COLUMNS).select(
        *BAR_KEY, *PANEL_VALUE_COLUMNS
    )
