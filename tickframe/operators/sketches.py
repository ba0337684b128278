"""Approximate aggregations. Each task builds a small sketch and only the sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.dates import month_start
from tickframe.functions.series import simple_return
from tickframe.operators.sentiment import select_scored_headlines

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14


def _approx_percentiles(
    value_col: str, percentiles: Sequence[int], accuracy: int
) -> list[Column]:
    """Return ``pNN`` columns from one shared sketch, with rank error at most ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        value_col, [pct / 100 for pct in percentiles], accuracy
    )
    return [quantiles[i].alias(f"p{pct:02d}") for i, pct in enumerate(percentiles)]


def _approx_distinct_count(*columns: str) -> Column:
    """Estimate the distinct count of ``columns``, ignoring rows where the first is null."""
    # Hash the values first because the HLL sketch ignores empty strings.
    hashed = F.when(F.col(columns[0]).isNotNull(), F.xxhash64(*columns))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _DISTINCT_PRECISION))


def monthly_return_quantiles(series: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the median and tail percentiles of daily returns per month across all tickers."""
    returns_df = series.withColumn("change", simple_return("close_price"))
    return (
        returns_df.filter(F.col("change").isNotNull())
        .groupBy(month_start("trade_date").alias("month_start"))
        .agg(
            F.count("*").alias("return_count"),
            *_approx_percentiles("change", (1, 5, 50, 95, 99), accuracy),
        )
    )


def sentiment_quantiles(headlines: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate percentiles of the net headline score for each ticker."""
    return (
        select_scored_headlines(headlines)
        .distinct()
        .groupBy("ticker")
        .agg(
            F.count("*").alias("headlines"),
            *_approx_percentiles("sentiment", (5, 25, 50, 75, 95), accuracy),
        )
    )


def monthly_news_coverage(headlines: DataFrame) -> DataFrame:
    """Estimate the number of distinct tickers, ticker-days and headline texts per month."""
    return headlines.groupBy(month_start("published_date").alias("month_start")).agg(
        F.count("*").alias("delivered_rows"),
        _approx_distinct_count("ticker").alias("tickers"),
        _approx_distinct_count("ticker", "published_date").alias("ticker_days"),
        _approx_distinct_count("headline").alias("texts"),
    )


def most_covered_tickers(headlines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the tickers with at least ``min_share`` of a month's rows, including duplicates.

    The frequent-items sketch has an error below ``0.1 * min_share`` and the threshold is
    ``0.75 * min_share``. Every qualifying ticker is therefore included, and every ticker below
    ``0.5 * min_share`` is excluded.
    """
    top_k = F.call_function(
        "approx_top_k",
        F.col("ticker"),
        F.lit(int(2 / min_share)),
        F.lit(int(40 / min_share)),
    )
    return (
        headlines.groupBy(month_start("published_date").alias("month_start"))
        .agg(F.count("*").alias("month_rows"), top_k.alias("top"))
        .select(
            "month_start",
            "month_rows",
            F.inline("top").alias("ticker", "estimated_rows"),
        )
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("month_rows"))
        .select("month_start", "ticker", "month_rows", "estimated_rows")
    )
