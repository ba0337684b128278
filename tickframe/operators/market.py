"""Market-wide views across all tickers.

Rows per day grow with the number of tickers, so no step moves a whole day to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.columns import BAR_KEY
from tickframe.functions.numeric import relative_change
from tickframe.functions.series import (
    earlier,
    moving_average,
    simple_return,
    full_series_window,
)
from tickframe.operators.indicators import technical_indicators_since
from tickframe.operators.sentiment import daily_net_scores, mean_score
from tickframe.operators.signals import MA_TOLERANCE
from tickframe.operators.skew import median_per_day, top_n_per_group

SCREEN_INDICATORS = ("sma_20", "sma_50", "rsi", "macd", "bb_upper", "bb_lower")


def market_breadth(series: DataFrame) -> DataFrame:
    """Count advancing, declining and above-SMA-50 tickers per day, with mean and median returns."""
    close = F.col("close_price")
    prev_close = F.col("previous_close")
    ma_50 = F.col("ma_50")
    # Repartition before deriving any columns so the counts and medians reuse the same shuffle.
    returns_df = (
        series.repartition("ticker")
        .withColumns(
            {"previous_close": earlier(close), "ma_50": moving_average(close, 50)}
        )
        .withColumn("daily_return", relative_change(close, prev_close))
    )
    counts = returns_df.groupBy("trade_date").agg(
        F.count("*").alias("tickers"),
        F.count_if(close > prev_close).alias("advancing"),
        F.count_if(close < prev_close).alias("declining"),
        F.count(ma_50).alias("with_ma_50"),
        F.count_if(close - ma_50 > MA_TOLERANCE * F.abs(ma_50)).alias("above_ma_50"),
        F.avg("daily_return").alias("mean_return"),
    )
    medians = median_per_day(returns_df, "trade_date", "daily_return")
    return counts.join(
        medians.withColumnRenamed("median", "median_return"), "trade_date", "left"
    )


def daily_top_movers(adjusted_df: DataFrame, n: int = 5) -> DataFrame:
    """Return each day's top ``n`` gainers and losers by ``adj_close`` return."""
    change = F.col("daily_return")
    movers_df = (
        adjusted_df.withColumn("daily_return", simple_return("adj_close"))
        .filter(change != 0)
        .withColumn("side", F.when(change > 0, "gainer").otherwise("loser"))
    )
    top_df = top_n_per_group(
        movers_df, ["trade_date", "side"], [F.abs(change).desc(), "ticker"], n
    )
    return top_df.select("trade_date", "side", "place", "ticker", "daily_return")


def indicator_screen(
    series: DataFrame, headlines: DataFrame, news_days: int = 7
) -> DataFrame:
    """Return each ticker's latest indicators and mean sentiment over the trailing ``news_days``."""
    output_cols = [*BAR_KEY, "close_price", *SCREEN_INDICATORS]
    dated_df = series.withColumn(
        "last_date", F.max("trade_date").over(full_series_window())
    )
    latest_df = technical_indicators_since(dated_df, "last_date")
    news_df = daily_net_scores(headlines).withColumnsRenamed(
        {"ticker": "news_ticker", "trade_date": "news_date"}
    )
    join_condition = (F.col("ticker") == F.col("news_ticker")) & F.datediff(
        "trade_date", "news_date"
    ).between(0, news_days - 1)
    return (
        latest_df.join(news_df, join_condition, "left")
        .groupBy(*output_cols)
        .agg(
            F.coalesce(F.sum("headlines"), F.lit(0)).alias("headlines"),
            mean_score(F.sum("score_total"), F.sum("headlines")).alias("sentiment"),
        )
    )
