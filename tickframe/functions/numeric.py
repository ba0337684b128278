"""Numeric expressions that return null, never NaN or an error, for missing or undefined values."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def total(terms: Iterable[Column]) -> Column:
    return reduce(add, terms)


def all_not_null(*columns: str) -> Column:
    """Return true if all of the columns are non-null.

    Spark infers this filter on join keys. Applying it explicitly at the scan keeps the subplans
    identical across branches, so Spark can reuse them instead of recomputing them.
    """
    return all_of(F.col(name).isNotNull() for name in columns)


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite values, using a range predicate that pushes down to Parquet scans.

    The range also excludes NaN, which Spark sorts above infinity.
    """
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, preserving the data type and infinite values."""
    return F.when(~F.isnan(value), as_column(value))


def relative_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return ``new / old - 1``, or null when ``old`` is zero."""
    return F.try_divide(new, old) - 1


def softmax(logits: Sequence[Column]) -> list[Column]:
    """Convert logits to probabilities with a numerically stable softmax."""
    max_logit = F.greatest(*logits)
    weights = [
        F.when(logit == max_logit, 1.0).otherwise(F.exp(logit - max_logit))
        for logit in logits
    ]
    return [weight / total(weights) for weight in weights]
