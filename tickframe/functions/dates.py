"""Date arithmetic expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickframe.functions.numeric import ColumnOrName, as_column


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date. No time zone conversion applies to ``timestamp_ntz`` values."""
    return as_column(timestamp).cast("date")


def month_start(date_col: ColumnOrName) -> Column:
    return F.trunc(date_col, "month")


def next_calendar_days(date_col: ColumnOrName, num_days: int) -> Column:
    """Return an array of the next ``num_days`` calendar days, including weekends."""
    if num_days < 1:
        raise ValueError(f"The horizon must be at least one day, not {num_days}.")
    return F.sequence(F.date_add(date_col, 1), F.date_add(date_col, num_days))
