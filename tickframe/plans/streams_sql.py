"""Batch SQL equivalents of the final tables in ``tickframe.plans.streams``, over the full input."""

from tickframe.plans.forecasts_sql import LINEAR_TREND_FORECAST
from tickframe.plans.indicators_sql import build_indicators_sql
from tickframe.plans.inputs_sql import (
    DAILY_SCORES,
    MERGED_BARS,
    NET_SCORES,
    WINDOW_CLAUSE,
    LATEST_UPDATES,
    finite_or_null,
)
from tickframe.plans.news_sql import SCORED_MENTIONS
from tickframe.plans.prices_sql import LOAD_PRICE_FILES

STREAM_PRICE_FILES = LOAD_PRICE_FILES

STREAM_NEWS_SCORING = SCORED_MENTIONS

STREAM_LATEST_BARS = f"""
SELECT ticker, trade_date, update_id, close_price, volume, lag(trade_date) OVER w AS previous_date,
       lag(close_price) OVER w AS previous_close,
       close_price / nullif(previous_close, 0) - 1 AS daily_return
FROM ({LATEST_UPDATES}) WHERE isfinite(close_price) {WINDOW_CLAUSE}
QUALIFY trade_date = max(trade_date) OVER whole
"""

_MERGED_CLOSES = f"SELECT * FROM ({MERGED_BARS}) WHERE isfinite(close_price)"

STREAM_INDICATORS = f"""
SELECT * FROM ({build_indicators_sql(_MERGED_CLOSES)}) i
WHERE trade_date >= (SELECT min(trade_date) FROM bar_updates u WHERE u.ticker = i.ticker)
"""

STREAM_FORECAST_ERRORS = f"""
SELECT f.ticker, count(*) AS scored_days, avg(yhat - close_price) AS bias,
       avg(abs(yhat - close_price)) AS mae, sqrt(avg((yhat - close_price) ** 2)) AS rmse
FROM ({LINEAR_TREND_FORECAST}) f
JOIN ({LATEST_UPDATES}) u ON u.ticker = f.ticker AND trade_date = ds
WHERE is_future AND isfinite(close_price) GROUP BY f.ticker
"""

STREAM_DAILY_SENTIMENT = f"""
SELECT d.ticker, trade_date AS published_date, headlines, d.score AS sentiment,
       count(*) AS week_headlines, avg(n.score) AS week_sentiment
FROM ({DAILY_SCORES}) d
JOIN ({NET_SCORES}) n ON n.ticker = d.ticker AND trade_date - n.published_date BETWEEN 0 AND 6
GROUP BY ALL
"""

STREAM_BARS_WITH_SENTIMENT = f"""
SELECT ticker, trade_date, {finite_or_null("COLUMNS('_price')")}, volume,
       coalesce(headlines, 0) AS headlines, coalesce(score, 0) AS sentiment
FROM ({LATEST_UPDATES}) LEFT JOIN ({DAILY_SCORES}) USING (ticker, trade_date)
"""
