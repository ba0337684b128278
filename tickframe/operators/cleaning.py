"""Fill and drop missing values. Null and NaN count as missing; zeros and infinities do not."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tickframe.functions.numeric import nan_to_null, total
from tickframe.functions.series import carried


def count_missing_values(columns: Sequence[str]) -> Column:
    """Count the missing values in each row across the given numeric columns."""
    return total(nan_to_null(name).isNull().cast("int") for name in columns)


def forward_fill(series: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Forward-fill missing numeric values within each ticker. Leading gaps stay null."""
    return series.withColumns({name: carried(nan_to_null(name)) for name in columns})


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any of ``columns`` (all columns by default)."""
    return df.na.drop("any", subset=columns and list(columns))


def fill_constant(df: DataFrame, value: float, name_contains: str) -> DataFrame:
    """Fill missing values in numeric columns whose name has the given case-sensitive substring."""
    return df.na.fill(value, [name for name in df.columns if name_contains in name])


def clean_series(series: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Forward-fill, then drop rows still incomplete. ``filled_cells`` counts the fills per row."""
    counted_df = series.withColumn("filled_cells", count_missing_values(columns))
    return drop_incomplete(forward_fill(counted_df, columns), columns)
