"""Backtest forecasts with a long-only strategy, ignoring transaction costs and interest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.columns import BAR_KEY
from tickframe.functions.series import later, so_far


def simulate_long_only_strategy(series: DataFrame, predictions: DataFrame) -> DataFrame:
    """Backtest one unit of capital per ticker over the bars that have a ``predicted`` close.

    The strategy is ``invested`` until the next bar whenever the close is positive and the
    prediction exceeds it. ``strategy_value`` is the portfolio value after that bar, ``hold_value``
    is the buy-and-hold benchmark, and ``drawdown`` is the strategy's decline from its peak. The
    return is treated as zero if the current or next close is not positive.
    """
    close = F.col("close_price")
    next_close = F.col("next_close")
    growth = 1 + F.col("next_return")
    equity = F.col("strategy_value")
    next_return = F.when(
        (close > 0) & (next_close > 0), next_close / close - 1
    ).otherwise(0.0)
    equity_cols = {
        "hold_value": F.product(growth).over(so_far()),
        "strategy_value": F.product(
            F.when(F.col("invested"), growth).otherwise(1)
        ).over(so_far()),
    }
    return (
        series.select(*BAR_KEY, close, later(close).alias("next_close"))
        .join(predictions.select(*BAR_KEY, "predicted"), list(BAR_KEY))
        .withColumn(
            "invested", ((close > 0) & (F.col("predicted") > close)).eqNullSafe(True)
        )
        .withColumn("next_return", next_return)
        .withColumns(equity_cols)
        .withColumn(
            "drawdown",
            1 - equity / F.greatest(F.lit(1.0), F.max(equity).over(so_far())),
        )
        .drop("next_close")
    )


def summarise_trading_results(backtest_df: DataFrame) -> DataFrame:
    """Aggregate ``simulate_long_only_strategy`` output by ticker.

    Returns the final values, maximum drawdown, and total and invested bar counts.
    """
    final_values = (
        F.max_by(c, "trade_date").alias(c) for c in ("strategy_value", "hold_value")
    )
    return backtest_df.groupBy("ticker").agg(
        *final_values,
        F.max("drawdown").alias("max_drawdown"),
        F.count("*").alias("bars"),
        F.count_if("invested").alias("bars_invested"),
    )
