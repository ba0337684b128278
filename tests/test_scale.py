"""Skewed keys produce correct results, and physical plans keep their scalability properties."""

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    bars,
    closes,
    day,
    get_physical_plan,
    write_price_folder,
    rows,
    run_sql,
    session_settings,
)
from tickframe.functions.series import row_number
from tickframe.models.per_ticker import fit_per_ticker
from tickframe.operators import skew
from tickframe.operators.bars import (
    filter_by_tickers,
    select_bars,
    get_distinct_tickers,
)
from tickframe.plans import (
    forecasts,
    fusion,
    fusion_sql,
    indicators,
    news,
    news_sql,
    prices,
)

NO_BROADCAST_CONF = {
    skew.BROADCAST_LIMIT_CONF_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in rows(df.groupBy(F.spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 100)
    return spark.range(20_000, numPartitions=64).withColumn("key", key)


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["distinct", "copies"]
)
def test_lookup_join_without_broadcast_spreads_hot_key_across_partitions(
    spark, hot_rows, columns
):
    hot_rows = hot_rows.select(*columns)
    lookup = spark.range(50).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        joined = skew.join_lookup(hot_rows, lookup, ["key"], "left")
        assert "Broadcast" not in get_physical_plan(joined)
        assert max_partition_fraction(joined) < 0.25
        assert_same_rows(joined, hot_rows.join(lookup, "key", "left"))


def test_prefilter_for_large_inner_lookup_join_keeps_all_matches(spark):
    facts = spark.range(100_000)
    lookup = spark.range(-30_000, 150_000, 3)
    with session_settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(
            skew.join_lookup(facts, lookup, ["id"]), spark.range(0, 100_000, 3)
        )


def test_one_to_many_join_spreads_hot_key_across_partitions(spark, hot_rows):
    parents = spark.range(50).withColumnRenamed("id", "key")
    with session_settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "32"}
    ):
        joined = skew.join_one_to_many(parents, hot_rows, ["key"], "id")
        assert max_partition_fraction(joined) < 0.15
        assert_same_rows(joined, parents.join(hot_rows, "key", "left"))


def test_fit_per_ticker_stays_parallel_on_small_input(spark):
    def get_partition_id(series: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"task": [TaskContext.get().partitionId()]})

    series = closes(spark, **{f"T{i}": [1, 2] for i in range(64)}).withColumn(
        "n", row_number()
    )
    fitted = fit_per_ticker(series, get_partition_id, "task int")
    assert len({row.task for row in fitted.collect()}) >= 8


def test_tickers_over_limit_stay_a_dataframe_and_filter_like_a_list(spark):
    series = closes(spark, A=[1], B=[1], C=[1], D=[2])
    ticker_list, ticker_df = (
        get_distinct_tickers(series.where("close_price = 1"), limit) for limit in (3, 2)
    )
    assert sorted(ticker_list) == ["A", "B", "C"] and not isinstance(ticker_df, list)
    assert rows(filter_by_tickers(series, ticker_df)) == rows(
        filter_by_tickers(series, ticker_list)
    )


def test_medians_are_exact_beyond_sketch_capacity(spark):
    rng = np.random.default_rng(0)
    daily_values = [rng.normal(size=n) for n in (1, 2, 3, 4, 150_000, 150_001)]
    daily_values += [
        np.repeat([0.0, 1.0], 40_000),
        rng.integers(3, size=50_000).astype(float),
    ]
    data = np.vstack(
        [np.column_stack([np.full(len(x), i), x]) for i, x in enumerate(daily_values)]
    )
    medians = skew.median_per_day(spark.createDataFrame(data, ["day", "x"]), "day", "x")
    assert dict(rows(medians)) == {i: np.median(x) for i, x in enumerate(daily_values)}


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        pytest.param(news.news_sentiment, news_sql.NEWS_SENTIMENT, id="news"),
        pytest.param(
            fusion.join_scores_by_date, fusion_sql.JOIN_SCORES_BY_DATE, id="scores"
        ),
        pytest.param(
            fusion.join_each_headline, fusion_sql.JOIN_EACH_HEADLINE, id="headlines"
        ),
    ],
)
def test_results_match_reference_sql_with_broadcast_disabled(
    spark, awkward_dir, plan, sql
):
    with session_settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(plan(spark, awkward_dir), run_sql(awkward_dir, sql))


@pytest.mark.parametrize(
    "plan",
    [
        prices.clean_series,
        prices.cleaning_report,
        indicators.basic_features,
        indicators.technical_indicators,
        indicators.bollinger_breakouts,
        forecasts.regression_metrics,
        forecasts.linear_trend_forecast,
    ],
)
def test_series_are_shuffled_once_after_deduplication(spark, tiny_dir, plan):
    physical_plan = get_physical_plan(plan(spark, tiny_dir))
    assert physical_plan.count("Exchange") == 2
    assert (
        "SinglePartition" not in physical_plan
        and "BatchEvalPython" not in physical_plan
    )


@pytest.mark.parametrize("plan", [indicators.daily_top_movers, news.extreme_headlines])
def test_top_n_limit_is_applied_before_shuffle(spark, tiny_dir, plan):
    assert "row_number(), 5, Partial" in get_physical_plan(plan(spark, tiny_dir))
