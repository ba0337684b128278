"""Reference SQL for the plans in ``tickframe.plans.indicators`` with exact results."""

from tickframe.plans.inputs_sql import (
    BARS,
    CLOSE_RETURNS,
    CLOSE_SERIES,
    NET_SCORES,
    WINDOW_CLAUSE,
    rolling_aggregate,
    exponential_moving_average,
)
from tickframe.plans.prices_sql import LOAD_PRICE_FILES, with_basic_features


def _with_rsi(series_sql: str) -> str:
    return f"""
    WITH moves AS (
        SELECT *, row_number() OVER w AS row_no,
               close_price / nullif(lag(close_price) OVER w, 0) - 1 AS daily_return,
               greatest(close_price - lag(close_price) OVER w, 0) AS gain,
               greatest(lag(close_price) OVER w - close_price, 0) AS loss
        FROM ({series_sql}) {WINDOW_CLAUSE}),
    means AS (
        SELECT *, {rolling_aggregate("avg", "gain", 14)} AS plain_gain,
               {rolling_aggregate("avg", "loss", 14)} AS plain_loss,
               {exponential_moving_average("gain", "1 / 14")} AS g, {exponential_moving_average("loss", "1 / 14")} AS l
        FROM moves {WINDOW_CLAUSE})
    SELECT *, 100 * plain_gain / nullif(plain_gain + plain_loss, 0) AS rsi_simple,
           CASE WHEN row_no < 14 THEN NULL WHEN l = 0 THEN 100
                ELSE 100 * g / (g + l) END AS rsi_wilder
    FROM means
    """


def _with_macd(series_sql: str) -> str:
    return f"""
    WITH averages AS (
        SELECT *, {exponential_moving_average("close_price", "2 / 13")} AS ema_12,
               {exponential_moving_average("close_price", "2 / 27")} AS ema_26
        FROM ({series_sql}) {WINDOW_CLAUSE}),
    lines AS (
        SELECT *, if(row_number() OVER w >= 26, ema_12 - ema_26, NULL) AS macd_line
        FROM averages {WINDOW_CLAUSE}),
    signals AS (SELECT *, {exponential_moving_average("macd_line", "2 / 10")} AS signal_line FROM lines {WINDOW_CLAUSE})
    SELECT *, if(row_number() OVER w >= 34, macd_line - signal_line, NULL) AS histogram
    FROM signals {WINDOW_CLAUSE}
    """


def build_indicators_sql(series_sql: str) -> str:
    return f"""
    SELECT ticker, trade_date, close_price, {rolling_aggregate("avg", "close_price", 20)} AS sma_20,
           {rolling_aggregate("avg", "close_price", 50)} AS sma_50, ema_12, ema_26,
           rsi_wilder AS rsi, histogram AS macd,
           sma_20 + 2 * stddev_pop(close_price) OVER last_20 AS bb_upper,
           sma_20 - 2 * stddev_pop(close_price) OVER last_20 AS bb_lower,
           {rolling_aggregate("stddev_samp", "daily_return", 20)} AS volatility
    FROM ({_with_macd(_with_rsi(series_sql))}) {WINDOW_CLAUSE}
    """


BASIC_FEATURES = f"""
SELECT * EXCLUDE (open_price, high_price, low_price, close_price) FROM ({with_basic_features(BARS)})
"""

TREND_INDICATOR_REPORT = f"""
SELECT ticker, trade_date, close_price, high_price, low_price, open_price, volume,
       {rolling_aggregate("avg", "close_price", 10)} AS ma_10, {rolling_aggregate("avg", "close_price", 50)} AS ma_50,
       {exponential_moving_average("close_price", "2 / 11")} AS ema_10, {exponential_moving_average("close_price", "2 / 51")} AS ema_50,
       rsi_simple AS rsi
FROM ({_with_rsi(LOAD_PRICE_FILES)}) {WINDOW_CLAUSE}
"""

TECHNICAL_INDICATORS = build_indicators_sql(CLOSE_SERIES)

BLOCKWISE_INDICATORS = TECHNICAL_INDICATORS

RSI_VARIANTS = f"""
SELECT ticker, trade_date, gain, loss, rsi_simple, rsi_wilder FROM ({_with_rsi(CLOSE_SERIES)})
"""

MOVING_AVERAGE_CROSSINGS = f"""
WITH averaged AS (
    SELECT *, {rolling_aggregate("avg", "close_price", 10)} AS ma_10,
           {rolling_aggregate("avg", "close_price", 50)} AS ma_50,
           lead(close_price, 5) OVER w / nullif(close_price, 0) - 1 AS forward_return
    FROM ({CLOSE_SERIES}) {WINDOW_CLAUSE})
SELECT ticker, trade_date, if(ma_10 > ma_50, 'up', 'down') AS direction,
       close_price, ma_10, ma_50, forward_return
FROM averaged WHERE abs(ma_10 - ma_50) > 1e-9 * greatest(abs(ma_10), abs(ma_50)) {WINDOW_CLAUSE}
QUALIFY direction <> lag(direction) OVER w
"""

MACD_SIGNAL_CROSSINGS = f"""
SELECT ticker, trade_date, if(histogram > 0, 'up', 'down') AS direction,
       macd_line, signal_line, histogram
FROM ({_with_macd(CLOSE_SERIES)}) WHERE abs(histogram) > 1e-7 {WINDOW_CLAUSE}
QUALIFY direction <> lag(direction) OVER w
"""

BOLLINGER_BREAKOUTS = f"""
WITH scored AS (
    SELECT *, row_number() OVER w AS row_no,
           (close_price - {rolling_aggregate("avg", "close_price", 20)})
               / nullif(stddev_pop(close_price) OVER last_20, 0) AS z
    FROM ({CLOSE_SERIES}) {WINDOW_CLAUSE}),
outside AS (
    SELECT *, row_no - row_number() OVER (PARTITION BY ticker, z > 0 ORDER BY trade_date) AS run
    FROM scored WHERE abs(z) > 2.000001)
SELECT ticker, min(trade_date) AS start_date, max(trade_date) AS end_date,
       if(z > 0, 'above', 'below') AS side, count(*) AS bars, max(abs(z)) AS peak_z
FROM outside GROUP BY ticker, side, run
"""

LATEST_INDICATOR_SCREEN = f"""
WITH latest AS (
    SELECT ticker, trade_date, close_price, sma_20, sma_50, rsi, macd, bb_upper, bb_lower
    FROM ({TECHNICAL_INDICATORS}) WHERE ticker IN (SELECT ticker FROM watchlist)
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker))
SELECT l.*, count(score) AS headlines, coalesce(avg(score), 0) AS sentiment
FROM latest l LEFT JOIN ({NET_SCORES}) n
  ON n.ticker = l.ticker AND published_date BETWEEN trade_date - 6 AND trade_date
GROUP BY ALL
"""

MARKET_BREADTH = f"""
WITH moves AS (
    SELECT *, lag(close_price) OVER w AS previous, {rolling_aggregate("avg", "close_price", 50)} AS ma_50
    FROM ({CLOSE_RETURNS}) {WINDOW_CLAUSE})
SELECT trade_date, count(*) AS tickers, count(*) FILTER (close_price > previous) AS advancing,
       count(*) FILTER (close_price < previous) AS declining, count(ma_50) AS with_ma_50,
       count(*) FILTER (close_price - ma_50 > 1e-9 * abs(ma_50)) AS above_ma_50,
       avg(daily_return) AS mean_return, median(daily_return) AS median_return
FROM moves GROUP BY trade_date
"""

DAILY_TOP_MOVERS = f"""
WITH moves AS (
    SELECT *, adj_close / lag(adj_close) OVER w - 1 AS daily_return
    FROM ({BARS}) WHERE isfinite(adj_close) AND adj_close > 0 {WINDOW_CLAUSE})
SELECT trade_date, if(daily_return > 0, 'gainer', 'loser') AS side,
       row_number() OVER (
           PARTITION BY trade_date, side ORDER BY abs(daily_return) DESC, ticker)::INT AS place,
       ticker, daily_return
FROM moves WHERE daily_return <> 0 QUALIFY place <= 5
"""
