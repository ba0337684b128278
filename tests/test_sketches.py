"""Approximate aggregates stay within their error bounds of the exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import day, run_sql_to_pandas
from tickframe.operators import sketches
from tickframe.plans import indicators, inputs, inputs_sql, news

RETURNS_SQL = f"""
SELECT date_trunc('month', trade_date)::DATE AS grouped, daily_return AS x
FROM ({inputs_sql.CLOSE_RETURNS}) WHERE daily_return IS NOT NULL
"""
SCORES_SQL = f"SELECT ticker AS grouped, score AS x FROM ({inputs_sql.NET_SCORES})"


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("plan", "sql", "rank_error"),
    [
        pytest.param(
            indicators.approx_return_quantiles, RETURNS_SQL, 0.001, id="returns"
        ),
        pytest.param(news.approx_sentiment_quantiles, SCORES_SQL, 0.01, id="scores"),
    ],
)
def test_approx_quantiles_are_within_rank_error(
    spark, request, tables, plan, sql, rank_error
):
    data_dir = request.getfixturevalue(tables)
    groups = {
        key: np.sort(x)
        for key, x in run_sql_to_pandas(data_dir, sql).groupby("grouped")["x"]
    }
    result = plan(spark, data_dir).collect()
    assert {row[0]: row[1] for row in result} == {
        key: len(x) for key, x in groups.items()
    }
    for row in result:
        values = groups[row[0]]
        assert list(row[2:]) == sorted(row[2:])
        for name in row.__fields__[2:]:
            ranks = np.flatnonzero(values == row[name]) + 1
            rank_distance = np.abs(ranks - int(name[1:]) / 100 * len(values)).min()
            assert rank_distance <= rank_error * len(values) + 1


@pytest.fixture(params=["awkward", "wide"])
def archive(request, spark, awkward_dir):
    """Return the edge-case headlines, or a month with ticker cardinality far above sketch size."""
    if request.param == "awkward":
        return inputs.headlines(spark, awkward_dir)
    bucket = F.col("id") % 1000
    ticker = (
        F.when(bucket < 330, "HOT")
        .when(bucket < 340, "ON_THE_LINE")
        .when(bucket < 344, "UNDER")
    )
    return spark.range(200_000, numPartitions=8).select(
        ticker.otherwise((F.col("id") % 50_021).cast("string")).alias("ticker"),
        F.date_add(F.lit(day(0)), (F.col("id") % 29).cast("int")).alias(
            "published_date"
        ),
        (F.col("id") % 120_000).cast("string").alias("headline"),
    )


def group_by_month(headlines):
    pdf = headlines.toPandas()
    return dict(
        list(pdf.groupby(pdf["published_date"].map(lambda d: d.replace(day=1))))
    )


def test_distinct_counts_are_within_five_percent(archive):
    months = group_by_month(archive)
    result = sketches.monthly_news_coverage(archive).collect()
    assert {row[0]: row[1] for row in result} == {
        key: len(month) for key, month in months.items()
    }
    for row in result:
        month = months[row["month_start"]]
        ticker_days = len(month[["ticker", "published_date"]].drop_duplicates())
        exact_counts = (
            month["ticker"].nunique(),
            ticker_days,
            month["headline"].nunique(),
        )
        assert row[2:] == pytest.approx(exact_counts, rel=0.05)


def test_most_covered_tickers_include_heavy_hitters_and_exclude_rare_tickers(archive):
    result = sketches.most_covered_tickers(archive).collect()
    for month_start, month in group_by_month(archive).items():
        frequencies = month["ticker"].value_counts(normalize=True)
        heavy_hitters = {
            row.ticker: row for row in result if row.month_start == month_start
        }
        assert (
            set(frequencies.index[frequencies >= 0.01])
            <= set(heavy_hitters)
            <= set(frequencies.index[frequencies >= 0.005])
        )
        for ticker, row in heavy_hitters.items():
            assert row.month_rows == len(month)
            assert row.estimated_rows / len(month) == pytest.approx(
                frequencies[ticker], abs=0.005
            )
