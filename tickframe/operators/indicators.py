"""Technical indicators for time series with one finite close per ticker and day.

Warm-up rows are retained with null values. Functions that compute several indicators apply window
functions before exponential smoothing, so that both steps share one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.columns import BAR_KEY
from tickframe.functions.series import (
    earlier,
    later,
    moving_average,
    rolling,
    simple_return,
)
from tickframe.operators.features import volatility, with_moving_averages
from tickframe.operators.smoothing import EmaSpec, with_smoothing

MAX_WINDOW_ROWS = 50
RSI_PERIOD = 14
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
BAND_ROWS, BAND_DEVIATIONS = 20, 2

TECHNICAL_INDICATORS = (
    "sma_20",
    "sma_50",
    "ema_12",
    "ema_26",
    "rsi",
    "macd",
    "bb_upper",
    "bb_lower",
    "volatility",
)

# Schema of the per-row EMA state from which smoothing can be resumed.
SMOOTHING_STATE_TYPE = (
    "struct<row_no: int, ema_12: double, ema_26: double, signal_line: double, "
    "mean_gain: double, mean_loss: double>"
)

_FAST = f"ema_{MACD_FAST}"
_SLOW = f"ema_{MACD_SLOW}"


def _close_ema_specs(spans: Sequence[int]) -> dict[str, EmaSpec]:
    return {f"ema_{span}": EmaSpec("close_price", span) for span in spans}


def _wilder_ema_specs(rows: int) -> dict[str, EmaSpec]:
    """Return EMA specs for gains and losses with Wilder's smoothing factor, ``1 / rows``."""
    return {
        f"mean_{name}": EmaSpec(name, span=2 * rows - 1) for name in ("gain", "loss")
    }


def _macd_ema_specs() -> dict[str, EmaSpec]:
    signal = EmaSpec(_FAST, MACD_SIGNAL, minus=_SLOW, first_row=MACD_SLOW)
    return {**_close_ema_specs((MACD_FAST, MACD_SLOW)), "signal_line": signal}


def indicator_ema_specs() -> dict[str, EmaSpec]:
    """Return the EMA specs required to compute ``TECHNICAL_INDICATORS``."""
    return {**_macd_ema_specs(), **_wilder_ema_specs(RSI_PERIOD)}


def _rsi(gain: Column, loss: Column) -> Column:
    return 100 * F.try_divide(gain, gain + loss)


def _wilder_rsi(rows: int) -> Column:
    gain = F.col("mean_gain")
    loss = F.col("mean_loss")
    rsi = F.when(loss == 0, 100.0).otherwise(_rsi(gain, loss))
    return F.when(F.col("row_no") >= rows, rsi)


def _macd_line() -> Column:
    return F.when(F.col("row_no") >= MACD_SLOW, F.col(_FAST) - F.col(_SLOW))


def _macd_histogram() -> Column:
    is_warmed_up = F.col("row_no") >= MACD_SLOW + MACD_SIGNAL - 1
    return F.when(is_warmed_up, _macd_line() - F.col("signal_line"))


def _bollinger_rolling_stats(rows: int) -> dict[str, Column]:
    return {
        "bb_middle": moving_average("close_price", rows),
        "bb_deviation": rolling(F.stddev_pop, "close_price", rows),
    }


def _bollinger_bands(num_std: float) -> dict[str, Column]:
    middle = F.col("bb_middle")
    width = num_std * F.col("bb_deviation")
    return {"bb_upper": middle + width, "bb_lower": middle - width}


def with_exponential_averages(series: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Add ``ema_N`` for each span, seeded with the first close and with no warm-up period."""
    return with_smoothing(series, _close_ema_specs(spans)).drop("row_no")


def with_gain_and_loss(series: DataFrame) -> DataFrame:
    """Split the change in close price into ``gain`` and ``loss``, both 0 in the first row."""
    diff = F.col("move")
    return (
        series.withColumn("move", F.col("close_price") - earlier("close_price"))
        .withColumns(
            {
                "gain": F.greatest(F.lit(0.0), diff),
                "loss": F.greatest(F.lit(0.0), -diff),
            }
        )
        .drop("move")
    )


def with_simple_rsi(gain_loss_df: DataFrame, rows: int = RSI_PERIOD) -> DataFrame:
    """Add ``rsi_simple`` from the SMAs of ``gain`` and ``loss``; null when both are zero."""
    rsi = _rsi(moving_average("gain", rows), moving_average("loss", rows))
    return gain_loss_df.withColumn("rsi_simple", rsi)


def with_wilder_rsi(gain_loss_df: DataFrame, rows: int = RSI_PERIOD) -> DataFrame:
    """Add ``rsi_wilder`` from smoothed ``gain`` and ``loss``; 100 until the first loss."""
    smoothed_df = with_smoothing(gain_loss_df, _wilder_ema_specs(rows))
    return smoothed_df.select(
        *gain_loss_df.columns, _wilder_rsi(rows).alias("rsi_wilder")
    )


def with_macd(series: DataFrame) -> DataFrame:
    """Add ``macd_line`` (fast EMA minus slow EMA), ``signal_line`` and ``histogram``."""
    smoothed_df = with_smoothing(series, _macd_ema_specs())
    return smoothed_df.select(
        *series.columns,
        _macd_line().alias("macd_line"),
        "signal_line",
        _macd_histogram().alias("histogram"),
    )


def with_bollinger_bands(
    series: DataFrame, rows: int = BAND_ROWS, num_std: float = BAND_DEVIATIONS
) -> DataFrame:
    """Add the close's rolling mean and population standard deviation, and both Bollinger Bands."""
    return series.withColumns(_bollinger_rolling_stats(rows)).withColumns(
        _bollinger_bands(num_std)
    )


def trend_indicators(series: DataFrame) -> DataFrame:
    """Add the 10- and 50-bar simple and exponential moving averages, and the simple ``rsi``."""
    return (
        series.transform(with_moving_averages, (10, 50))
        .transform(with_gain_and_loss)
        .transform(with_simple_rsi)
        .drop("gain", "loss")
        .transform(with_exponential_averages, (10, 50))
        .withColumnRenamed("rsi_simple", "rsi")
        .select(*series.columns, "ma_10", "ma_50", "ema_10", "ema_50", "rsi")
    )


def _with_rolling_indicators(series: DataFrame) -> DataFrame:
    rolling_cols = {
        "sma_50": moving_average("close_price", MAX_WINDOW_ROWS),
        "volatility": volatility("change"),
        **_bollinger_rolling_stats(BAND_ROWS),
    }
    return (
        series.withColumn("change", simple_return("close_price"))
        .withColumns(rolling_cols)
        .withColumns(_bollinger_bands(BAND_DEVIATIONS))
        .withColumnRenamed("bb_middle", "sma_20")
        .drop("bb_deviation", "change")
    )


def _with_smoothed_indicators(
    series: DataFrame, resume: str | None = None
) -> DataFrame:
    ema_specs = indicator_ema_specs()
    return (
        with_gain_and_loss(series)
        .transform(with_smoothing, ema_specs, resume)
        .withColumns({"rsi": _wilder_rsi(RSI_PERIOD), "macd": _macd_histogram()})
        .withColumn("smoothing", F.struct("row_no", *ema_specs))
        .select(*series.columns, _FAST, _SLOW, "rsi", "macd", "smoothing")
    )


def technical_indicators(
    series: DataFrame, resume: str | None = None, windows_last: bool = False
) -> DataFrame:
    """Add ``TECHNICAL_INDICATORS``, where ``rsi`` is Wilder's RSI and ``macd`` is the histogram.

    See ``with_smoothing`` for ``resume``, and ``long_series`` for series too large for one task.

    A window function applied after smoothing requires another shuffle. Callers that add one anyway
    should set ``windows_last``, so the rolling columns skip both the Python step and that shuffle.
    """
    if windows_last:
        indicators_df = _with_rolling_indicators(
            _with_smoothed_indicators(series, resume)
        )
    else:
        indicators_df = _with_smoothed_indicators(
            _with_rolling_indicators(series), resume
        )
    return indicators_df.select(*series.columns, *TECHNICAL_INDICATORS)


def incremental_indicators(
    series: DataFrame, since: str, resume: str | None = None
) -> DataFrame:
    """Add ``smoothing`` state and ``TECHNICAL_INDICATORS``, valid from the date column ``since``.

    Earlier rows are retained only as lookback for the rolling windows. The input may be the tail of
    a longer series, provided it includes those lookback rows and the ``resume`` column holds the
    ``smoothing`` state of its first row.
    """
    lead_date = later("trade_date", MAX_WINDOW_ROWS - 1)
    flagged_df = series.withColumn(
        "needed", lead_date.isNull() | (lead_date >= F.col(since))
    )
    return _with_rolling_indicators(
        _with_smoothed_indicators(flagged_df, resume).filter("needed")
    )


def technical_indicators_since(series: DataFrame, since: str) -> DataFrame:
    """Compute ``technical_indicators`` for rows on or after each ticker's date in column ``since``.

    Smoothing still covers the full history, but the more expensive rolling windows are computed
    only over the requested rows and their lookback.
    """
    recent_df = incremental_indicators(series, since).filter(
        F.col("trade_date") >= F.col(since)
    )
    return recent_df.select(*series.drop(since).columns, *TECHNICAL_INDICATORS)


def rsi_variants(series: DataFrame) -> DataFrame:
    """Return the gain, loss, simple RSI and Wilder's RSI for each bar."""
    rsi_df = with_wilder_rsi(with_simple_rsi(with_gain_and_loss(series)))
    return rsi_df.select(*BAR_KEY, "gain", "loss", "rsi_simple", "rsi_wilder")
