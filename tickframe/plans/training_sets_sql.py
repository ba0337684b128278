"""SQL equivalents of the plans in ``tickframe.plans.training_sets``."""

from tickframe.plans.indicators_sql import TECHNICAL_INDICATORS
from tickframe.plans.inputs_sql import (
    TICKER_WINDOW_SPEC,
    COMPLETE_SERIES,
    DAILY_SCORES,
    WINDOW_CLAUSE,
)


def _split_train_test(labelled_sql: str) -> str:
    return f"""
    SELECT *, if(row_number() OVER w > count(*) OVER whole - ceil(count(*) OVER whole / 5),
                 'test', 'train') AS split
    FROM (SELECT * FROM ({labelled_sql}) WHERE COLUMNS(*) IS NOT NULL) {WINDOW_CLAUSE}
    QUALIFY count(*) OVER whole >= 2
    """


def _standardize(expr: str, fit_window: str, zero_check: str) -> str:
    stddev = f"stddev_pop({expr}) {fit_window}"
    return (
        f"({expr} - avg({expr}) {fit_window}) / if({stddev} {zero_check}, 1, {stddev})"
    )


def _min_max_scale(expr: str, fit_window: str, zero_check: str) -> str:
    value_range = f"(max({expr}) {fit_window} - min({expr}::DOUBLE) {fit_window})"
    return f"({expr} - min({expr}::DOUBLE) {fit_window}) / if({value_range} {zero_check}, 1, {value_range})"


_TICKER_TRAIN_WINDOW = "FILTER (split = 'train') OVER (PARTITION BY ticker)"
_POOLED_TRAIN_WINDOW = "FILTER (split = 'train') OVER ()"

_LABELLED_INDICATORS = f"""
SELECT i.*, coalesce(score, 0.33) AS sentiment, lead(close_price) OVER w AS target
FROM ({TECHNICAL_INDICATORS}) i LEFT JOIN ({DAILY_SCORES}) USING (ticker, trade_date) {WINDOW_CLAUSE}
"""

_STANDARDIZED_INDICATORS = ", ".join(
    f"{_standardize(name, _TICKER_TRAIN_WINDOW, '< 1e-9')} AS {name}_z"
    for name in ("sma_20", "sma_50", "rsi", "macd", "bb_upper", "bb_lower", "sentiment")
)

ENGINEERED_TRAINING_SET = f"""
SELECT ticker, trade_date, split, {_STANDARDIZED_INDICATORS}, target,
       {_min_max_scale("target", _TICKER_TRAIN_WINDOW, "< 1e-9")} AS target_scaled
FROM ({_split_train_test(_LABELLED_INDICATORS)})
"""

_LABELLED_BARS = f"""
SELECT *, lead(close_price, 5) OVER w AS target, lead(trade_date, 5) OVER w AS target_date
FROM ({COMPLETE_SERIES}) {WINDOW_CLAUSE}
"""

FOREST_TRAINING_SET = f"""
SELECT *, split = 'train' AND target_date >= min(trade_date) FILTER (split = 'test') OVER whole
              AS target_in_test
FROM ({_split_train_test(_LABELLED_BARS)}) {WINDOW_CLAUSE}
"""

SCALER_PARAMETERS = f"""
WITH cells AS (
    SELECT ticker,
           unnest(['open_price', 'high_price', 'low_price', 'volume', 'close_price', 'target'])
               AS feature,
           unnest([open_price, high_price, low_price, volume, close_price, target]) AS x
    FROM ({FOREST_TRAINING_SET}) WHERE split = 'train')
SELECT ticker, feature, count(*) AS train_rows, avg(x) AS mean_value, stddev_pop(x) AS std_value,
       min(x) AS min_value, max(x) AS max_value, if(min(x) = max(x), 1, std_value) AS std_divisor,
       if(min(x) = max(x), 1, max(x) - min(x)) AS range_divisor
FROM cells GROUP BY ticker, feature
"""

SCALE_TRAIN_TEST_POOLED = f"""
SELECT ticker, trade_date, split,
       {_standardize("open_price", _POOLED_TRAIN_WINDOW, "= 0")} AS open_z,
       {_standardize("high_price", _POOLED_TRAIN_WINDOW, "= 0")} AS high_z,
       {_standardize("low_price", _POOLED_TRAIN_WINDOW, "= 0")} AS low_z,
       {_standardize("volume", _POOLED_TRAIN_WINDOW, "= 0")} AS volume_z,
       {_standardize("close_price", _POOLED_TRAIN_WINDOW, "= 0")} AS close_z,
       {_min_max_scale("target", _POOLED_TRAIN_WINDOW, "= 0")} AS target_scaled
FROM ({FOREST_TRAINING_SET})
"""

SCALE_FRAME_MINMAX = f"""
SELECT ticker, trade_date,
       {_min_max_scale("close_price", "OVER whole", "< 1e-9")} AS close_scaled,
       {_min_max_scale("high_price", "OVER whole", "< 1e-9")} AS high_scaled,
       {_min_max_scale("low_price", "OVER whole", "< 1e-9")} AS low_scaled,
       {_min_max_scale("open_price", "OVER whole", "< 1e-9")} AS open_scaled,
       {_min_max_scale("volume", "OVER whole", "< 1e-9")} AS volume_scaled,
       {_min_max_scale("coalesce(score, 0)", "OVER whole", "< 1e-9")} AS sentiment_scaled
FROM ({COMPLETE_SERIES}) LEFT JOIN ({DAILY_SCORES}) USING (ticker, trade_date) {WINDOW_CLAUSE}
"""

SEQUENCE_WINDOWS = f"""
WITH samples AS (
    SELECT ticker, trade_date, lag(trade_date, 30) OVER w AS first_date,
           list([close_scaled, high_scaled, low_scaled, open_scaled, volume_scaled,
                 sentiment_scaled])
               OVER ({TICKER_WINDOW_SPEC} ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS feature_rows,
           close_scaled AS target, row_number() OVER w - 30 AS i, count(*) OVER whole - 30 AS n
    FROM ({SCALE_FRAME_MINMAX}) {WINDOW_CLAUSE})
SELECT ticker, trade_date, first_date,
       CASE WHEN i > n - ceil(n / 5) THEN 'test'
            WHEN 10 * i > 9 * (n - ceil(n / 5)) THEN 'validation' ELSE 'fit' END AS split,
       feature_rows, target
FROM samples WHERE i >= 1
"""
