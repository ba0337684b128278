"""Fit one small model per ticker, in parallel.

Each group is a single series with one row per day, so its size is bounded by the date range.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickframe.session import get_parallelism


def repartition_by_ticker(df: DataFrame, num_buckets: int | None = None) -> DataFrame:
    """Hash-partition by ticker into ``num_buckets`` partitions.

    Defaults to the cluster's parallelism, regardless of data size. Input that is already bucketed
    this way is not shuffled.
    """
    return df.repartition(num_buckets or get_parallelism(df.sparkSession), "ticker")


def raise_malloc_threshold() -> None:
    """Stop the C allocator from releasing every large temporary array back to the OS.

    malloc retains blocks up to the largest size freed so far. Freeing one large block up front
    avoids nearly all page faults in a training loop and cuts its runtime by about 20%.
    """
    np.empty(30_000_000, np.uint8)


def fit_per_ticker(
    df: DataFrame,
    fit_fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    tasks_per_core: int = 1,
    num_buckets: int | None = None,
) -> DataFrame:
    """Call ``fit_fn`` on each ticker's rows in date order. Its output must match ``schema``.

    Adds ``ticker`` and ``failure`` columns. An ``ArithmeticError`` or ``ValueError`` does not fail
    the job: that ticker gets a single row with the error message in ``failure``.

    Fit time is proportional to row count, so tickers are range-partitioned to balance rows across
    tasks. A higher ``tasks_per_core`` reduces both straggler time and the work lost when an
    executor fails. If ``num_buckets`` is set, each task fits one ``ModelTable`` bucket instead.
    """
    output_schema = StructType.fromDDL(f"ticker string, {schema}, failure string")
    columns = output_schema.fieldNames()

    def fit_group(series_pdf: pd.DataFrame) -> pd.DataFrame:
        raise_malloc_threshold()
        ticker = series_pdf["ticker"].iloc[0]
        try:
            result_pdf = fit_fn(series_pdf.sort_values("trade_date", ignore_index=True))
        except (ArithmeticError, ValueError) as error:
            failure_row = dict.fromkeys(columns) | {
                "ticker": ticker,
                "failure": str(error),
            }
            return pd.DataFrame([failure_row])
        return (
            result_pdf
            if result_pdf.empty
            else result_pdf.assign(ticker=ticker, failure=None)[columns]
        )

    if num_buckets:
        partitioned_df = repartition_by_ticker(df, num_buckets)
    else:
        partitioned_df = df.repartitionByRange(
            tasks_per_core * get_parallelism(df.sparkSession), "ticker"
        )
    return partitioned_df.groupBy("ticker").applyInPandas(fit_group, output_schema)


def apply_model_per_ticker(
    df: DataFrame,
    models_df: DataFrame,
    apply_fn: Callable[[pd.DataFrame, pd.Series], pd.DataFrame],
    schema: StructType,
    num_buckets: int | None = None,
) -> DataFrame:
    """Call ``apply_fn`` with each ticker's rows in date order and its row from ``models_df``.

    A cogroup sends each model to its task once, whereas a join would copy it onto every row.
    Tickers missing from either side produce no output. If the models come from a ``ModelTable``
    with ``num_buckets`` buckets, only ``df`` is shuffled.
    """

    def apply_to_group(
        series_pdf: pd.DataFrame, model_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if series_pdf.empty or model_pdf.empty:
            return pd.DataFrame()
        result_pdf = apply_fn(
            series_pdf.sort_values("trade_date", ignore_index=True), model_pdf.iloc[0]
        )
        return result_pdf[schema.fieldNames()]

    # Rename the key to avoid an ambiguous column reference when both sides share lineage.
    keyed_models_df = repartition_by_ticker(models_df, num_buckets).withColumnRenamed(
        "ticker", "model_ticker"
    )
    cogrouped = (
        repartition_by_ticker(df, num_buckets)
        .groupBy("ticker")
        .cogroup(keyed_models_df.groupBy("model_ticker"))
    )
    return cogrouped.applyInPandas(apply_to_group, schema)


def successful_fits(results_df: DataFrame) -> DataFrame:
    """Return the output of ``fit_per_ticker``, excluding failed fits."""
    return results_df.where(F.col("failure").isNull()).drop("failure")


def failed_fits(results_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the tickers whose fit failed, with any ``extra_cols`` and the failure ``reason``."""
    failed_df = results_df.where(F.col("failure").isNotNull())
    return failed_df.select("ticker", *extra_cols, F.col("failure").alias("reason"))


def skipped_tickers(expected_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return rows of ``expected_df`` (one per ticker) with no successful fit, and the ``reason``."""
    outcomes_df = results_df.select(
        "ticker", "failure", F.lit(True).alias("tried")
    ).distinct()
    reason = (
        F.when(F.col("tried"), F.col("failure")).otherwise("too_short").alias("reason")
    )
    joined_df = expected_df.join(outcomes_df, "ticker", "left").select(
        *expected_df.columns, reason
    )
    return joined_df.where(F.col("reason").isNotNull())
