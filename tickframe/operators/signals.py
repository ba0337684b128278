"""Technical trading signals: moving average and MACD crossovers, and Bollinger Band breakouts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.columns import BAR_KEY
from tickframe.functions.numeric import relative_change
from tickframe.functions.series import carried, earlier, later
from tickframe.operators.features import with_moving_averages
from tickframe.operators.indicators import (
    BAND_DEVIATIONS,
    with_bollinger_bands,
    with_macd,
)

# Differences below these tolerances are floating-point noise, not signals.
MA_TOLERANCE = 1e-9
HISTOGRAM_TOLERANCE = 1e-7
BAND_TOLERANCE = 1e-6


def _detect_crossovers(
    series: DataFrame, diff: Column, tolerance: Column | float
) -> DataFrame:
    """Return the rows where ``diff`` changes sign, ignoring values within ``tolerance`` of zero."""
    direction = F.when(diff > tolerance, "up").when(diff < -tolerance, "down")
    return (
        series.withColumn("direction", direction)
        .filter(F.col("direction").isNotNull())
        .withColumn("turned", F.col("direction") != earlier("direction"))
        .filter("turned")
    )


def moving_average_crossings(
    series: DataFrame, fast: int = 10, slow: int = 50, horizon: int = 5
) -> DataFrame:
    """Return the bars where the fast and slow moving averages cross, with the forward return."""
    fast_ma = F.col(f"ma_{fast}")
    slow_ma = F.col(f"ma_{slow}")
    ma_df = with_moving_averages(series, (fast, slow)).withColumn(
        "forward_return", relative_change(later("close_price", horizon), "close_price")
    )
    tolerance = MA_TOLERANCE * F.greatest(F.abs(fast_ma), F.abs(slow_ma))
    return _detect_crossovers(ma_df, fast_ma - slow_ma, tolerance).select(
        *BAR_KEY, "direction", "close_price", fast_ma, slow_ma, "forward_return"
    )


def macd_signal_crossings(series: DataFrame) -> DataFrame:
    """Return the bars where the MACD line crosses its signal line."""
    crossovers_df = _detect_crossovers(
        with_macd(series), F.col("histogram"), HISTOGRAM_TOLERANCE
    )
    return crossovers_df.select(
        *BAR_KEY, "direction", "macd_line", "signal_line", "histogram"
    )


def bollinger_breakouts(series: DataFrame) -> DataFrame:
    """Return each run of consecutive closes beyond one band, with its length and peak z-score."""
    z = F.col("z")
    side = F.col("side")
    threshold = BAND_DEVIATIONS + BAND_TOLERANCE
    return (
        with_bollinger_bands(series)
        .withColumn(
            "z", F.try_divide(F.col("close_price") - F.col("bb_middle"), "bb_deviation")
        )
        .withColumn(
            "side", F.when(z > threshold, "above").when(z < -threshold, "below")
        )
        .withColumn("starts_run", ~side.eqNullSafe(earlier(side)))
        .withColumn(
            "start_date", carried(F.when(F.col("starts_run"), F.col("trade_date")))
        )
        .filter(side.isNotNull())
        .groupBy("ticker", "start_date", "side")
        .agg(
            F.max("trade_date").alias("end_date"),
            F.count("*").alias("bars"),
            F.max(F.abs(z)).alias("peak_z"),
        )
        .select("ticker", "start_date", "end_date", "side", "bars", "peak_z")
    )
