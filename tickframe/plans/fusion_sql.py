"""Reference SQL for the plans in ``tickframe.plans.fusion``."""

from tickframe.plans.inputs_sql import (
    BARS,
    CLOSE_RETURNS,
    DAILY_SCORES,
    HEADLINES,
    NET_SCORES,
    STORED_CLOSES,
    WINDOW_CLAUSE,
    finite_or_null,
)
from tickframe.plans.news_sql import DAILY_SENTIMENT
from tickframe.plans.prices_sql import FLAT_BARS_WITH_HEADERS

_FORWARD_FILLED_SCORE = "coalesce(last_value(score IGNORE NULLS) OVER so_far, 0.5)"

_LAG_COLUMNS = ", ".join(
    f"lag(close_price, {n}) OVER w AS close_lag_{n}, "
    f"lag(sentiment, {n}) OVER w AS sentiment_lag_{n}"
    for n in (1, 2, 3)
)

FUSED_FEATURES = f"""
WITH scores AS (
    SELECT score_date AS trade_date, avg(DISTINCT sentiment) AS score
    FROM market_sentiment WHERE isfinite(sentiment) GROUP BY score_date),
carrying AS (
    SELECT * EXCLUDE (score), {_FORWARD_FILLED_SCORE} AS sentiment
    FROM ({FLAT_BARS_WITH_HEADERS}) LEFT JOIN scores USING (trade_date) {WINDOW_CLAUSE})
SELECT * EXCLUDE (headings) FROM (SELECT *, {_LAG_COLUMNS} FROM carrying {WINDOW_CLAUSE})
WHERE COLUMNS('close') IS NOT NULL
  AND (open_price IS NOT NULL OR 'Open' NOT IN headings)
  AND (high_price IS NOT NULL OR 'High' NOT IN headings)
  AND (low_price IS NOT NULL OR 'Low' NOT IN headings)
  AND (volume IS NOT NULL OR 'Volume' NOT IN headings)
"""

FUSED_TICKER_FEATURES = f"""
WITH carrying AS (
    SELECT ticker, trade_date, {finite_or_null("COLUMNS('_price')")}, volume, {_FORWARD_FILLED_SCORE} AS sentiment
    FROM ({BARS}) LEFT JOIN ({DAILY_SCORES}) USING (ticker, trade_date) {WINDOW_CLAUSE})
SELECT * FROM (SELECT *, {_LAG_COLUMNS} FROM carrying {WINDOW_CLAUSE}) WHERE COLUMNS(*) IS NOT NULL
"""

JOIN_SENTIMENT_PRIOR = f"""
SELECT b.*, coalesce(headlines, 0) AS headlines, coalesce(neg, 0.33) AS sentiment_neg,
       coalesce(neu, 0.33) AS sentiment_neu, coalesce(pos, 0.33) AS sentiment_pos
FROM ({STORED_CLOSES}) b
LEFT JOIN ({DAILY_SENTIMENT}) d ON d.ticker = b.ticker AND published_date = trade_date
"""

JOIN_SENTIMENT_NET = f"""
SELECT b.*, coalesce(headlines, 0) AS headlines, coalesce(score, 0) AS sentiment
FROM ({STORED_CLOSES}) b LEFT JOIN ({DAILY_SCORES}) USING (ticker, trade_date)
"""

JOIN_SENTIMENT_CARRY = f"""
SELECT b.*, coalesce(score, 0.5) AS sentiment, s.trade_date AS score_date
FROM ({STORED_CLOSES}) b
ASOF LEFT JOIN (SELECT * FROM ({DAILY_SCORES}) SEMI JOIN daily_bars USING (ticker, trade_date)) s
  ON s.ticker = b.ticker AND s.trade_date <= b.trade_date
"""

JOIN_STORED_SENTIMENT = f"""
SELECT ticker, trade_date, net.close_price, net.headlines AS scored, net.sentiment,
       classes.* EXCLUDE (ticker, trade_date, close_price),
       carry.sentiment AS carried_sentiment, score_date
FROM ({JOIN_SENTIMENT_NET}) net
JOIN ({JOIN_SENTIMENT_PRIOR}) classes USING (ticker, trade_date)
JOIN ({JOIN_SENTIMENT_CARRY}) carry USING (ticker, trade_date)
"""

JOIN_EACH_HEADLINE = f"""
SELECT b.ticker, trade_date, headline_id, headline, {finite_or_null("close_price")} AS close_price,
       {finite_or_null("close_price")} - {finite_or_null("open_price")} AS price_change,
       coalesce({finite_or_null("pos")} - {finite_or_null("neg")}, 0) AS sentiment
FROM ({BARS}) b LEFT JOIN ({HEADLINES}) h ON h.ticker = b.ticker AND published_date = trade_date
"""

JOIN_SCORES_BY_DATE = f"""
SELECT ticker, trade_date, {finite_or_null("close_price")} AS close_price,
       score_date IS NOT NULL AS matched, if(NOT isnan(sentiment), sentiment, 0.33) AS sentiment
FROM daily_bars LEFT JOIN market_sentiment ON score_date = trade_date
"""

JOIN_MARKET_WIDE_NEWS = f"""
SELECT b.*, count(score) AS market_headlines, coalesce(avg(score), 0) AS market_mood,
       count(score) FILTER (n.ticker <> b.ticker) AS other_headlines,
       coalesce(avg(score) FILTER (n.ticker <> b.ticker), 0) AS other_mood
FROM ({STORED_CLOSES}) b LEFT JOIN ({NET_SCORES}) n ON published_date = trade_date GROUP BY ALL
"""

SENTIMENT_NEXT_SESSION = f"""
WITH credited AS (
    SELECT n.ticker, trade_date, published_date, score
    FROM ({NET_SCORES}) n
    ASOF JOIN ({BARS}) b ON b.ticker = n.ticker AND published_date <= trade_date)
SELECT b.*, count(score) AS headlines,
       count(score) FILTER (published_date < trade_date) AS rolled_headlines,
       coalesce(avg(score), 0) AS sentiment
FROM ({STORED_CLOSES}) b LEFT JOIN credited USING (ticker, trade_date) GROUP BY ALL
"""

SENTIMENT_RETURN_CORRELATION = f"""
WITH numbered AS (
    SELECT *, row_number() OVER w AS row_no
    FROM ({CLOSE_RETURNS}) LEFT JOIN ({DAILY_SCORES}) USING (ticker, trade_date) {WINDOW_CLAUSE}),
paired AS (
    SELECT a.ticker, lag_rows, if(b.daily_return IS NULL, NULL, a.score) AS x,
           if(a.score IS NULL, NULL, b.daily_return) AS y
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS lag_rows FROM numbered) a
    LEFT JOIN numbered b ON b.ticker = a.ticker AND b.row_no = a.row_no + lag_rows)
SELECT ticker, lag_rows, count(x) AS pairs,
       if(pairs >= 3 AND max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9, corr(x, y), NULL)
           AS correlation
FROM paired GROUP BY ticker, lag_rows
"""
