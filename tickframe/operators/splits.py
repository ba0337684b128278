"""Target labels and dataset splits. Splits are chronological, not random, to avoid data leakage."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.series import later, row_number, series_length
from tickframe.operators.cleaning import drop_incomplete

TEST_SHARE = 0.2
VALIDATION_SHARE = 0.1


def count_after_holdout(row_count: Column, holdout_share: float) -> Column:
    """Return the number of rows left after holding out ``ceil(holdout_share * row_count)``."""
    if not 0 <= holdout_share < 1:
        raise ValueError(
            f"A held-out share must be at least 0 and below 1, not {holdout_share}."
        )
    # Use Decimal because floating-point error can push an integer product just off its exact value.
    return F.floor(row_count * F.lit(1 - Decimal(str(holdout_share)))).cast("long")


def with_target(series: DataFrame, horizon: int) -> DataFrame:
    """Label each row with the close ``horizon`` rows later, then drop rows missing any value."""
    if horizon < 1:
        raise ValueError(f"The horizon must be at least one row, not {horizon}.")
    labels = {
        "target": later("close_price", horizon),
        "target_date": later("trade_date", horizon),
    }
    return drop_incomplete(series.withColumns(labels))


def split_train_test(
    series: DataFrame, test_share: float = TEST_SHARE, min_train_rows: int = 1
) -> DataFrame:
    """Add a ``split`` column labeling each ticker's latest rows ``test`` and the rest ``train``.

    ``test_position`` is 0 at the first test row and negative before it. Tickers with fewer than
    ``min_train_rows`` training rows are dropped.
    """
    return (
        series.withColumns({"row_no": row_number(), "rows": series_length()})
        .withColumn("train_rows", count_after_holdout(F.col("rows"), test_share))
        .filter(F.col("train_rows") >= min_train_rows)
        .withColumn(
            "test_position", (F.col("row_no") - F.col("train_rows") - 1).cast("int")
        )
        .withColumn(
            "split", F.when(F.col("test_position") < 0, "train").otherwise("test")
        )
        .drop("row_no", "rows", "train_rows")
    )


def split_fit_validation_test(
    series: DataFrame,
    test_share: float = TEST_SHARE,
    validation_share: float = VALIDATION_SHARE,
    warm_up: int | Column = 0,
    min_fit_rows: int = 0,
) -> DataFrame:
    """Split each ticker's rows chronologically into ``fit``, ``validation`` and ``test``.

    ``validation_share`` applies to the rows left after the test holdout. The first ``warm_up`` rows
    serve only as lookback: they are excluded from the split sizes and their ``split`` is null.
    Tickers with fewer than ``min_fit_rows`` fit rows are dropped.
    """
    position = F.col("position")
    fit_rows = F.col("fit_rows")
    train_rows = F.col("train_rows")
    split = (
        F.when(position < 1, None)
        .when(position <= fit_rows, "fit")
        .when(position <= train_rows, "validation")
        .otherwise("test")
    )
    return (
        series.withColumns(
            {"position": row_number() - warm_up, "rows": series_length() - warm_up}
        )
        .withColumn(
            "train_rows", count_after_holdout(F.greatest("rows", F.lit(0)), test_share)
        )
        .withColumn("fit_rows", count_after_holdout(train_rows, validation_share))
        .filter(fit_rows >= min_fit_rows)
        .withColumn("split", split)
        .drop("position", "rows", "train_rows", "fit_rows")
    )


def in_split(*names: str) -> Column:
    """Return whether a row belongs to one of the named splits; never null."""
    return F.coalesce(F.col("split").isin(*names), F.lit(False))
