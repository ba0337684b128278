"""Window expressions partitioned by ticker and ordered by trade date.

All frames are row-based, not date-based, and share the same partitioning and ordering, so any
number of them cost a single shuffle and sort. They expect one row per ticker and day, which bounds
the partition size: a century of trading is about 25,000 rows, regardless of the table size.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tickframe.functions.numeric import ColumnOrName, relative_change


def ticker_date_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("trade_date")


def so_far() -> WindowSpec:
    """Return the expanding window from a ticker's first row through the current row."""
    return ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def full_series_window() -> WindowSpec:
    return ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def row_number() -> Column:
    """Return the one-based row number within the ticker's series."""
    return F.row_number().over(ticker_date_window())


def series_length() -> Column:
    return F.count("*").over(full_series_window())


def earlier(value: ColumnOrName, offset: int = 1) -> Column:
    return F.lag(value, offset).over(ticker_date_window())


def later(value: ColumnOrName, offset: int = 1) -> Column:
    return F.lead(value, offset).over(ticker_date_window())


def carried(value: ColumnOrName) -> Column:
    """Forward-fill nulls with the last non-null value, with no lookback limit."""
    return F.last(value, ignorenulls=True).over(so_far())


def simple_return(price: ColumnOrName) -> Column:
    """Return the relative change from the previous row; null for the first row and after a zero."""
    return relative_change(price, earlier(price))


def rolling(
    aggregate: Callable[[Column], Column], value: ColumnOrName, window_size: int
) -> Column:
    """Compute a rolling sum, mean or standard deviation over the last ``window_size`` rows.

    The result is null if the window is incomplete or has a missing value.
    """
    if window_size < 1:
        raise ValueError(f"A rolling window needs at least one row, not {window_size}.")
    window = ticker_date_window().rowsBetween(1 - window_size, Window.currentRow)
    # Aggregates skip nulls but propagate NaN, so filling with NaN avoids an extra count per frame.
    result = aggregate(F.coalesce(value, F.lit(math.nan))).over(window)
    return F.when(row_number() >= window_size, F.nanvl(result, F.lit(None)))


def moving_average(value: ColumnOrName, window_size: int) -> Column:
    return rolling(F.sum, value, window_size) / window_size
