"""Shared subqueries and expression builders for the reference SQL."""

TICKER_WINDOW_SPEC = "PARTITION BY ticker ORDER BY trade_date"

WINDOW_CLAUSE = f"""
WINDOW w AS ({TICKER_WINDOW_SPEC}),
       so_far AS ({TICKER_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING),
       last_10 AS ({TICKER_WINDOW_SPEC} ROWS 9 PRECEDING),
       last_14 AS ({TICKER_WINDOW_SPEC} ROWS 13 PRECEDING),
       last_20 AS ({TICKER_WINDOW_SPEC} ROWS 19 PRECEDING),
       last_50 AS ({TICKER_WINDOW_SPEC} ROWS 49 PRECEDING),
       whole AS (PARTITION BY ticker)
"""


def finite_or_null(expr: str) -> str:
    return f"if(isfinite({expr}), {expr}, NULL)"


def rolling_aggregate(agg_func: str, expr: str, window_size: int) -> str:
    over_clause = f"OVER last_{window_size}"
    return f"if(count({expr}) {over_clause} = {window_size}, {agg_func}({expr}) {over_clause}, NULL)"


def exponential_moving_average(expr: str, alpha: str) -> str:
    """Build a brute-force EMA expression that reduces all non-null values up to each row."""
    values_expr = f"list({expr}) FILTER ({expr} IS NOT NULL) OVER so_far"
    return f"list_reduce({values_expr}, lambda y, x: (1 - {alpha}) * y + {alpha} * x)"


BARS = "SELECT DISTINCT * FROM daily_bars"

STORED_CLOSES = f"SELECT ticker, trade_date, {finite_or_null('close_price')} AS close_price FROM ({BARS})"

CLOSE_SERIES = f"SELECT * FROM ({STORED_CLOSES}) WHERE close_price IS NOT NULL"

CLOSE_RETURNS = f"""
SELECT *, close_price / nullif(lag(close_price) OVER w, 0) - 1 AS daily_return
FROM ({CLOSE_SERIES}) {WINDOW_CLAUSE}
"""

COMPLETE_SERIES = f"""
SELECT ticker, trade_date, open_price, high_price, low_price, volume, close_price
FROM ({BARS})
WHERE isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price)
  AND isfinite(close_price) AND volume IS NOT NULL
"""

LATEST_UPDATES = """
SELECT * FROM bar_updates
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, update_id DESC) = 1
"""

MERGED_BARS = f"""
SELECT * EXCLUDE (update_id, fetched_at) FROM ({LATEST_UPDATES})
UNION ALL BY NAME
SELECT * FROM ({BARS}) ANTI JOIN bar_updates USING (ticker, trade_date)
"""

HEADLINES = (
    "SELECT DISTINCT *, published_at::DATE AS published_date FROM headline_scores"
)

NET_SCORES = f"""
SELECT *, pos - neg AS score FROM ({HEADLINES}) WHERE isfinite(pos) AND isfinite(neg)
"""

DAILY_SCORES = f"""
SELECT ticker, published_date AS trade_date, count(*) AS headlines, avg(score) AS score
FROM ({NET_SCORES}) GROUP BY ALL
"""
