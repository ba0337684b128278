"""SQL equivalents of the plans in ``tickframe.plans.prices``."""

from tickframe.plans.inputs_sql import (
    BARS,
    CLOSE_SERIES,
    HEADLINES,
    MERGED_BARS,
    WINDOW_CLAUSE,
    LATEST_UPDATES,
    finite_or_null,
    rolling_aggregate,
)
from tickframe.plans.news_sql import TOPIC_NEWS_SENTIMENT

_VALUE_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adj_close",
    "volume",
)
_PRICES_WITHOUT_NAN = (
    "if(isnan(COLUMNS('_price|adj_close')), NULL, COLUMNS('_price|adj_close'))"
)


def _parse_number(expr: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"if(regexp_full_match({expr}, '{pattern}'), {finite_or_null(f'try({expr}::DOUBLE)')}, NULL)"


def _parse_integer(expr: str) -> str:
    return rf"""if(regexp_full_match({expr}, '[+-]?\d+\.?\d*'),
                   try(split_part({expr}, '.', 1)::BIGINT), try(trunc({_parse_number(expr)})::BIGINT))"""


def _parse_date(expr: str, time_pattern: str = "") -> str:
    is_well_formed = rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d{time_pattern}') AND {expr}[:4] <> '0000'"
    return f"if({is_well_formed}, try({expr}[:10]::DATE), NULL)"


def _split_fields(table: str, suffix: str) -> str:
    return f"""
    SELECT *, file_name[:-{len(suffix) + 1}] AS ticker,
           [trim(field, ' ') FOR field IN string_split(line_text, ',')] AS f
    FROM {table} WHERE ends_with(file_name, '{suffix}') AND file_name <> '{suffix}'
    """


def _adjust_bars(bars_sql: str, tickers: str = "watchlist") -> str:
    return f"""
    SELECT ticker, trade_date,
           {finite_or_null("adj_close")} / nullif({finite_or_null("close_price")}, 0) AS factor,
           {finite_or_null("open_price * factor")} AS open_price,
           {finite_or_null("high_price * factor")} AS high_price,
           {finite_or_null("low_price * factor")} AS low_price,
           {finite_or_null("close_price * factor")} AS close_price, volume
    FROM ({bars_sql}) WHERE ticker IN (SELECT ticker FROM {tickers})
    """


def with_basic_features(bars_sql: str) -> str:
    return f"""
    WITH present AS (
        SELECT ticker, trade_date, {finite_or_null("COLUMNS('_price')")}, volume / 1e6 AS volume_millions
        FROM ({bars_sql})),
    padded AS (
        SELECT *, last_value(close_price IGNORE NULLS) OVER so_far AS known FROM present {WINDOW_CLAUSE}),
    featured AS (
        SELECT * EXCLUDE (known),
               {rolling_aggregate("avg", "close_price", 10)} AS ma_10,
               {rolling_aggregate("avg", "close_price", 50)} AS ma_50,
               known / nullif(lag(known) OVER w, 0) - 1 AS daily_return,
               close_price - open_price AS price_change, high_price - low_price AS high_low_spread
        FROM padded {WINDOW_CLAUSE})
    SELECT *, {rolling_aggregate("stddev_samp", "daily_return", 20)} AS volatility FROM featured {WINDOW_CLAUSE}
    """


def _build_panel(bars_sql: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT last_value(COLUMNS(*) IGNORE NULLS) OVER so_far
        FROM ({with_basic_features(_adjust_bars(bars_sql))}) {WINDOW_CLAUSE})
    WHERE COLUMNS(*) IS NOT NULL
    """


_PRICE_LINES = f"""
WITH parsed AS (
    SELECT *, {_parse_date("f[1]")} AS trade_date, {_parse_number("f[2]")} AS close_price,
           {_parse_number("f[3]")} AS high_price, {_parse_number("f[4]")} AS low_price,
           {_parse_number("f[5]")} AS open_price, {_parse_integer("f[6]")} AS volume
    FROM ({_split_fields("price_file_lines", "_stock_prices.csv")}) WHERE line_no > 3),
checked AS (
    SELECT *, CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
                   WHEN len(f) <> 6 THEN 'field_count'
                   WHEN trade_date IS NULL THEN 'bad_date'
                   WHEN close_price IS NULL OR high_price IS NULL OR low_price IS NULL
                     OR open_price IS NULL OR volume IS NULL THEN 'bad_number' END AS fault
    FROM parsed)
SELECT *, coalesce(fault, if(line_no < max(line_no) OVER (PARTITION BY ticker, trade_date, fault),
                             'repeated_date', NULL)) AS reason
FROM checked
"""

LOAD_PRICE_FILES = f"""
SELECT ticker, trade_date, close_price, high_price, low_price, open_price, volume
FROM ({_PRICE_LINES}) WHERE reason IS NULL
"""

RECONCILE_PRICE_FILES = f"""
WITH files AS (SELECT ticker, trade_date, close_price FROM ({LOAD_PRICE_FILES})),
kept AS (SELECT ticker, trade_date, adj_close FROM ({BARS}) WHERE isfinite(adj_close)),
spans AS (SELECT ticker, min(trade_date) AS head, max(trade_date) AS tail FROM files GROUP BY ALL),
days AS (
    SELECT *, if(close_price > 0 AND adj_close > 0, close_price / adj_close, NULL) AS ratio,
           CASE WHEN adj_close IS NULL THEN 'file_only' WHEN close_price IS NOT NULL THEN 'shared'
                WHEN trade_date < head THEN 'older' WHEN trade_date < tail THEN 'missing'
                ELSE 'newer' END AS kind
    FROM files FULL JOIN kept USING (ticker, trade_date) LEFT JOIN spans USING (ticker))
SELECT ticker, count(close_price) AS file_bars, count(adj_close) AS stored_bars,
       count(*) FILTER (kind = 'shared') AS shared_days,
       count(*) FILTER (kind = 'file_only') AS file_only_days,
       count(*) FILTER (kind = 'older') AS older_days,
       count(*) FILTER (kind = 'missing') AS missing_days,
       count(*) FILTER (kind = 'newer') AS newer_days,
       min(ratio) AS min_ratio, median(ratio) AS median_ratio, max(ratio) AS max_ratio
FROM days GROUP BY ticker
"""

PRICE_LINE_REJECTS = f"""
SELECT file_name, line_no, line_text, reason FROM ({_PRICE_LINES}) WHERE reason IS NOT NULL
"""

_OPTIONAL_TIME_PATTERN = r"( \d\d:\d\d:\d\d)?"

FLAT_BARS_WITH_HEADERS = f"""
WITH lines AS ({_split_fields("flat_file_lines", "_daily.csv")}),
picked AS (
    SELECT l.ticker, l.line_no, {_parse_date("l.f[1]", _OPTIONAL_TIME_PATTERN)} AS trade_date, h.f[2:] AS headings,
           l.f[1 + list_position(headings, 'Open')] AS o,
           l.f[1 + list_position(headings, 'High')] AS hi,
           l.f[1 + list_position(headings, 'Low')] AS lo,
           l.f[1 + list_position(headings, 'Close')] AS c,
           l.f[1 + list_position(headings, 'Volume')] AS v
    FROM lines l JOIN lines h ON h.ticker = l.ticker AND h.line_no = 1
    WHERE l.line_no > 1 AND len(l.f) = len(h.f))
SELECT ticker, trade_date, {_parse_number("o")} AS open_price, {_parse_number("hi")} AS high_price,
       {_parse_number("lo")} AS low_price, {_parse_number("c")} AS close_price,
       {_parse_integer("v")} AS volume, headings
FROM picked WHERE trade_date IS NOT NULL AND 'Close' IN headings
QUALIFY line_no = max(line_no) OVER (PARTITION BY ticker, trade_date)
"""

LOAD_FLAT_FILES = f"SELECT * EXCLUDE (headings) FROM ({FLAT_BARS_WITH_HEADERS})"

_ALL_FILE_LINES = """
SELECT *, [trim(field, ' ') FOR field IN string_split(line_text, ',')] AS f,
       max(f) FILTER (line_no = 1) OVER file AS line_1,
       max(f) FILTER (line_no = 2) OVER file AS line_2
FROM (SELECT 'price' AS folder, * FROM price_file_lines
      UNION ALL SELECT 'flat', * FROM flat_file_lines)
WINDOW file AS (PARTITION BY folder, file_name)
"""


def _field_by_header(header: str) -> str:
    return f"f[1 + list_position(line_1[2:], '{header}')]"


IMPORT_PRICE_FILES = f"""
WITH three AS (
    SELECT folder, file_name, 'three_header' AS layout, nullif(line_2[2], '') AS ticker,
           {_parse_date("f[1]")} AS trade_date, {_parse_number("f[5]")} AS open_price,
           {_parse_number("f[3]")} AS high_price, {_parse_number("f[4]")} AS low_price,
           {_parse_number("f[2]")} AS close_price, {_parse_integer("f[6]")} AS volume, line_no
    FROM ({_ALL_FILE_LINES}) WHERE line_2[1] = 'Ticker' AND line_no > 3 AND len(f) = 6),
one AS (
    SELECT folder, file_name, 'one_header', NULL, {_parse_date("f[1]", _OPTIONAL_TIME_PATTERN)},
           {", ".join(_parse_number(_field_by_header(header)) for header in ("Open", "High", "Low", "Close"))},
           {_parse_integer(_field_by_header("Volume"))}, line_no
    FROM ({_ALL_FILE_LINES})
    WHERE line_2[1] IS DISTINCT FROM 'Ticker' AND line_no > 1 AND len(f) = len(line_1)
      AND list_contains(line_1[2:], 'Close'))
SELECT * EXCLUDE (line_no)
FROM (FROM three WHERE COLUMNS('_price|volume') IS NOT NULL UNION ALL FROM one)
WHERE trade_date IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY folder, file_name, trade_date)
"""

STACK_PRICE_SOURCES = f"""
SELECT *, 'stored' AS source FROM ({_adjust_bars(BARS, tickers="daily_bars")})
UNION ALL BY NAME
SELECT *, 'price_file' AS source FROM ({LOAD_PRICE_FILES})
UNION ALL BY NAME
SELECT *, 'flat_file' AS source FROM ({LOAD_FLAT_FILES})
"""


def _select_export_bars(bars_sql: str) -> str:
    return f"""
    SELECT ticker, trade_date, close_price, high_price, low_price, open_price, volume
    FROM ({_adjust_bars(bars_sql)}) WHERE trade_date >= '2024-07-16' AND trade_date < '2025-07-16'
    """


EXPORT_PRICE_FILES = _select_export_bars(BARS)

_FILE_CONTENT_COLUMNS = (
    "ticker, count(*) AS bars, list(bar::VARCHAR ORDER BY trade_date) AS lines"
)

PRICE_FILE_CHANGES = f"""
WITH earlier AS (SELECT {_FILE_CONTENT_COLUMNS} FROM ({EXPORT_PRICE_FILES}) bar GROUP BY ticker),
later AS (SELECT {_FILE_CONTENT_COLUMNS} FROM ({_select_export_bars(MERGED_BARS)}) bar GROUP BY ticker)
SELECT ticker,
       CASE WHEN earlier.bars IS NULL THEN 'added' WHEN later.bars IS NULL THEN 'removed'
            WHEN earlier.lines = later.lines THEN 'unchanged' ELSE 'changed' END AS change,
       coalesce(earlier.bars, 0) AS rows_before, coalesce(later.bars, 0) AS rows_after
FROM earlier FULL JOIN later USING (ticker)
"""

_RECENT_BARS = f"""
{BARS} WHERE trade_date >= (SELECT max(trade_date) - INTERVAL 2 YEAR FROM daily_bars)
"""

ADJUST_PRICES = _adjust_bars(_RECENT_BARS)

SELECT_STORED_BARS = f"""
{BARS} WHERE ticker IN (SELECT ticker FROM watchlist)
  AND trade_date >= '2024-07-16' AND trade_date < '2025-07-16'
"""

REFRESH_BAR_STORE = f"""
SELECT ticker, trade_date, {", ".join(_VALUE_COLUMNS)}
FROM ({MERGED_BARS}) WHERE ticker IN (SELECT ticker FROM watchlist)
"""

VALIDATE_SERIES = """
WITH stored AS (
    SELECT *, count(*) OVER (PARTITION BY ticker, trade_date) AS copies FROM daily_bars)
SELECT ticker, count(trade_date) AS stored_rows, count(DISTINCT trade_date) AS bar_days,
       count(DISTINCT trade_date) FILTER (copies > 1) AS repeated_days,
       count(DISTINCT trade_date) FILTER (isfinite(close_price)) AS close_days,
       CASE WHEN stored_rows = 0 THEN 'no_data' WHEN close_days = 0 THEN 'no_close'
            WHEN close_days < 50 THEN 'too_short' WHEN repeated_days > 0 THEN 'repeated_dates'
            ELSE 'ok' END AS status
FROM (SELECT DISTINCT ticker FROM watchlist) LEFT JOIN stored USING (ticker) GROUP BY ticker
"""

COVERAGE_SUMMARY = f"""
SELECT coalesce(b.ticker, h.ticker) AS ticker, count(DISTINCT trade_date) AS bars,
       min(trade_date) AS first_bar, max(trade_date) AS last_bar, count(headline_id) AS headlines,
       min(published_date) AS first_headline, max(published_date) AS last_headline,
       count(DISTINCT trade_date) FILTER (headline_id IS NOT NULL) AS bars_with_news,
       count(headline_id) FILTER (trade_date IS NULL) AS headlines_without_bar
FROM ({BARS}) b FULL JOIN ({HEADLINES}) h ON b.ticker = h.ticker AND trade_date = published_date
GROUP BY 1
"""

_BARS_WITH_NULL_COUNTS = f"""
SELECT *, ({" + ".join(f"({name} IS NULL)::INT" for name in _VALUE_COLUMNS)}) AS filled_cells
FROM (SELECT ticker, trade_date, {_PRICES_WITHOUT_NAN}, volume
      FROM ({BARS}))
"""

CLEAN_SERIES = f"""
SELECT * FROM (
    SELECT last_value(COLUMNS(*) IGNORE NULLS) OVER so_far FROM ({_BARS_WITH_NULL_COUNTS}) {WINDOW_CLAUSE})
WHERE COLUMNS(*) IS NOT NULL
"""

CLEANING_REPORT = f"""
SELECT ticker, (SELECT count(*) FROM daily_bars d WHERE d.ticker = b.ticker) - count(*) AS repeats,
       count(*) AS rows_before, count(*) FILTER (b.filled_cells > 0) AS rows_incomplete,
       count(*) FILTER (c.filled_cells > 0) AS rows_filled,
       count(*) - count(c.filled_cells) AS rows_removed, count(c.filled_cells) AS rows_after
FROM ({_BARS_WITH_NULL_COUNTS}) b LEFT JOIN ({CLEAN_SERIES}) c USING (ticker, trade_date) GROUP BY b.ticker
"""

SERIES_HEAD_TAIL = f"""
WITH numbered AS (
    SELECT ticker, trade_date, row_number() OVER w AS row_no,
           {finite_or_null("close_price")} AS close_price, volume
    FROM ({BARS}) {WINDOW_CLAUSE})
SELECT ticker, 'head' AS side, * EXCLUDE (ticker) FROM numbered WHERE row_no <= 5
UNION ALL
SELECT ticker, 'tail', * EXCLUDE (ticker) FROM numbered
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) <= 30
"""

TRADING_DAY_GAPS = f"""
WITH steps AS (
    SELECT ticker, trade_date AS last_seen, lead(trade_date) OVER w AS next_seen
    FROM ({CLOSE_SERIES}) {WINDOW_CLAUSE})
SELECT s.ticker, last_seen, next_seen, count(*) AS missed_days, count(b.ticker) AS blank_days
FROM steps s
JOIN (SELECT DISTINCT trade_date FROM daily_bars) m
  ON m.trade_date > last_seen AND m.trade_date < next_seen
LEFT JOIN ({BARS}) b ON b.ticker = s.ticker AND b.trade_date = m.trade_date
GROUP BY ALL
"""

PREPARE_PANEL = _build_panel(BARS)

REFRESH_PANEL = _build_panel(MERGED_BARS)

REFRESH_COMBINED_PANEL = REFRESH_PANEL

_TOPIC_COLUMNS = ", ".join(
    f"""coalesce(max(sentiment) FILTER (term = '{topic.replace("_", " ")}'), 0.33) {topic}_sentiment,
        max(article_count) FILTER (term = '{topic.replace("_", " ")}') {topic}_articles"""
    for topic in ("stock_market", "economy", "finance", "earnings")
)

TOPIC_NEWS_PANEL = f"""
SELECT p.*, {_TOPIC_COLUMNS}
FROM ({_build_panel(_RECENT_BARS)}) p LEFT JOIN ({TOPIC_NEWS_SENTIMENT}) ON published_date = trade_date
GROUP BY ALL
"""

UPSERT_BARS = f"""
SELECT ticker, trade_date, {_PRICES_WITHOUT_NAN}, volume,
       CASE WHEN update_id IS NULL THEN 'kept' WHEN was_stored THEN 'updated'
            ELSE 'inserted' END AS origin, update_id
FROM ({MERGED_BARS})
LEFT JOIN (SELECT ticker, trade_date, update_id FROM ({LATEST_UPDATES})) USING (ticker, trade_date)
LEFT JOIN (SELECT ticker, trade_date, true AS was_stored FROM ({BARS})) USING (ticker, trade_date)
"""
