"""Strict parsing of CSV fields. Malformed values become null instead of failing the job.

Spark's casts alone are too permissive: they parse ``7d`` as a number and ``2024`` as a date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickframe.functions.numeric import ColumnOrName, finite

_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
# Fast path: these common formats cannot overflow, so they skip the range checks.
_PLAIN_NUMBER = r"\A\d{1,18}+\.?\d*+\z"
_PLAIN_WHOLE_NUMBER = r"\A\d{1,18}+\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?: \d\d:\d\d:\d\d)?"


def split_fields(line: ColumnOrName) -> Column:
    """Split an unquoted CSV line into an array of fields."""
    return F.split(line, ",")


def field(fields: ColumnOrName, index: Column | int) -> Column:
    """Return the trimmed field at a zero-based index, or null if the index is out of bounds."""
    return F.trim(F.get(fields, index))


def parse_date(text: Column, allow_time: bool = False) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date. ``allow_time`` permits a trailing ``HH:MM:SS``."""
    pattern = _DATE_PATTERN + (_TIME_PATTERN if allow_time else "") + r"\z"
    return F.when(text.rlike(pattern), F.substring(text, 1, 10).try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    number = text.try_cast("double")
    return F.when(text.rlike(_PLAIN_NUMBER), number).when(
        text.rlike(_NUMBER_PATTERN), finite(number)
    )


def parse_whole_number(text: Column) -> Column:
    """Parse the integer part of a decimal number as an exact long, or null on overflow."""
    magnitude = F.abs(parse_number(text))
    return (
        F.when(text.rlike(_PLAIN_WHOLE_NUMBER), text.try_cast("long"))
        .when(magnitude < 1, 0)
        .when(magnitude < 1e19, text.try_cast("decimal(38,19)").try_cast("long"))
    )
