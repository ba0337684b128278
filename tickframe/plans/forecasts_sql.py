"""Reference SQL for the plans in ``tickframe.plans.forecasts`` with closed-form results."""

from tickframe.plans.inputs_sql import CLOSE_SERIES, WINDOW_CLAUSE

_DATED_SERIES = f"""
SELECT *, trade_date - DATE '2024-01-01' AS day, row_number() OVER w AS row_no
FROM ({CLOSE_SERIES}) {WINDOW_CLAUSE}
"""

REGRESSION_METRICS = f"""
WITH series AS ({_DATED_SERIES}),
scored AS (
    SELECT a.ticker, horizon, b.close_price AS actual, a.close_price - b.close_price AS miss
    FROM (SELECT *, unnest([1, 5]) AS horizon FROM series) a
    JOIN series b ON b.ticker = a.ticker AND b.row_no = a.row_no + horizon
    QUALIFY row_number() OVER (PARTITION BY a.ticker, horizon ORDER BY a.row_no DESC)
        <= ceil(count(*) OVER (PARTITION BY a.ticker, horizon) / 5))
SELECT ticker, horizon, count(*) AS test_rows, avg(miss * miss) AS mse, sqrt(mse) AS rmse,
       avg(abs(miss)) AS mae,
       CASE WHEN test_rows < 2 THEN NULL WHEN min(actual) = max(actual) THEN if(mae = 0, 1, 0)
            ELSE 1 - mse / var_pop(actual) END AS r2
FROM scored GROUP BY ticker, horizon
"""

LINEAR_TREND_FORECAST = f"""
WITH series AS ({_DATED_SERIES}),
lines AS (
    SELECT ticker, max(trade_date) AS last_date, regr_intercept(close_price, day) AS intercept,
           regr_slope(close_price, day) AS daily_slope
    FROM series GROUP BY ticker HAVING count(*) >= 2),
days AS (
    SELECT ticker, trade_date AS ds, close_price AS actual FROM series
    UNION ALL
    SELECT ticker, last_date + unnest(range(1, 31))::INT, NULL FROM lines)
SELECT ticker, ds, ds > last_date AS is_future, actual,
       intercept + daily_slope * (ds - DATE '2024-01-01') AS yhat, daily_slope
FROM days JOIN lines USING (ticker)
"""

WALK_FORWARD_BACKTEST = f"""
WITH series AS ({_DATED_SERIES}),
cutoffs AS (
    SELECT * FROM series
    QUALIFY row_no >= 50
        AND row_no = max(row_no) OVER (PARTITION BY ticker, date_trunc('month', trade_date))),
lines AS (
    SELECT c.ticker, c.trade_date AS cutoff_date, c.close_price AS naive, count(*) AS train_rows,
           regr_intercept(s.close_price, s.day) AS a, regr_slope(s.close_price, s.day) AS b
    FROM cutoffs c JOIN series s ON s.ticker = c.ticker AND s.row_no <= c.row_no GROUP BY ALL)
SELECT l.ticker, cutoff_date, train_rows, count(*) AS test_rows,
       sqrt(avg((a + b * day - close_price) ** 2)) AS trend_rmse,
       avg(abs(a + b * day - close_price)) AS trend_mae,
       sqrt(avg((naive - close_price) ** 2)) AS naive_rmse,
       avg(abs(naive - close_price)) AS naive_mae
FROM lines l JOIN series s ON s.ticker = l.ticker AND trade_date - cutoff_date BETWEEN 1 AND 30
GROUP BY ALL
"""
