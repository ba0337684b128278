"""Tests for features, indicators and signals on series with known expected values."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    bars,
    closes,
    collect_column,
    day,
    rows,
    session_settings,
)
from tickframe.operators import cleaning, features, indicators, signals
from tickframe.operators.bars import (
    head_rows,
    filter_recent_bars,
    union_by_name,
    add_constant_columns,
    tail_rows,
)

SAWTOOTH = [100 + i + 3 * (7 * i % 5) for i in range(60)]


def test_indicator_values_at_warm_up_boundaries(spark):
    series = closes(spark, AAA=SAWTOOTH, OTHER=[5, 1, 9])
    columns = ("sma_20", "sma_50", "ema_12", "rsi", "macd", "bb_upper", "volatility")
    expected = {
        13: (None, None, 113.043891, None, None, None, None),
        14: (None, None, 113.498677, 56.080854, None, None, None),
        20: (115.5, None, 119.958428, 59.682275, None, 130.632746, None),
        21: (116.5, None, 119.964823, 53.742836, None, 129.953624, 0.064962),
        33: (128.5, None, 133.039153, 60.423352, None, 143.632746, 0.059003),
        34: (129.5, None, 133.494668, 55.324317, 0.205664, 143.817821, 0.058445),
        50: (145.5, 130.5, 149.956912, 58.343294, 0.253150, 160.632746, 0.052036),
    }
    result = indicators.technical_indicators(series).orderBy("ticker", "trade_date")
    result = result.select(*columns).collect()
    for row_no, values in expected.items():
        assert tuple(result[row_no - 1]) == pytest.approx(values, abs=1e-6)


def test_ema_is_seeded_with_first_close(spark):
    series = closes(spark, AAA=[10, 11, 13, 12, 12, 15])
    ema_df = indicators.with_exponential_averages(series, [3])
    assert collect_column(ema_df, "ema_3") == [
        10,
        10.5,
        11.75,
        11.875,
        11.9375,
        13.46875,
    ]


def test_simple_and_wilder_rsi_differ_on_flat_series(spark):
    rsi_df = indicators.rsi_variants(closes(spark, FLAT=[5] * 14, RISE=range(14)))
    tail_df = rsi_df.filter(F.col("trade_date") >= day(12)).select(
        "ticker", "rsi_simple", "rsi_wilder"
    )
    assert set(rows(tail_df)) == {
        ("FLAT", None, None),
        ("FLAT", None, 100.0),
        ("RISE", None, None),
        ("RISE", 100.0, 100.0),
    }


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(0.01, 1e6), min_size=55, max_size=70))
def test_indicators_are_independent_of_future_bars_other_tickers_and_batch_size(
    spark, values
):
    expected = indicators.technical_indicators(closes(spark, AAA=values[:52])).toArrow()
    conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, conf):
        result = indicators.technical_indicators(
            closes(spark, A=SAWTOOTH, AAA=values, B=[1])
        )
        assert_same_rows(
            result.filter(f"ticker = 'AAA' and trade_date < '{day(52)}'"), expected
        )
    assert all(0 <= value <= 100 for value in expected["rsi"].drop_null().to_pylist())


def test_daily_return_treats_null_close_as_unchanged(spark):
    returns = features.with_daily_return(closes(spark, AAA=[10, None, 14, 0, 5]))
    assert collect_column(returns, "daily_return") == pytest.approx(
        [None, 0, 0.4, -1, None]
    )


def test_forward_fill_preserves_leading_nulls_and_infinities(spark):
    series = closes(spark, AAA=[None, 1, NAN, INF, None], BBB=[None])
    filled = cleaning.forward_fill(series, ["close_price"])
    assert collect_column(filled, "close_price") == [None, 1, 1, INF, INF, None]


def test_feature_panel_starts_at_fiftieth_bar(spark):
    panel = features.build_feature_panel(
        bars(spark, SHORT=range(1, 50), LONG=range(1, 51))
    )
    assert rows(panel.select("ticker", "trade_date", "ma_50")) == [
        ("LONG", day(49), 25.5)
    ]


def test_volume_in_millions_is_noop_without_volume_column(spark):
    series = closes(spark, AAA=[1])
    assert features.volume_in_millions(series).columns == series.columns


@pytest.mark.parametrize(
    "find",
    [
        signals.moving_average_crossings,
        signals.macd_signal_crossings,
        signals.bollinger_breakouts,
    ],
)
def test_flat_series_produces_no_signals(spark, find):
    assert find(closes(spark, SMALL=[0.1] * 90, LARGE=[654321.77] * 90)).isEmpty()


def test_lookback_from_leap_day_starts_on_february_28(spark):
    dates_df = spark.createDataFrame(
        [("2022-02-27",), ("2022-02-28",), ("2024-02-29",)], "text string"
    )
    recent = filter_recent_bars(
        dates_df.withColumn("trade_date", F.to_date("text")), months=24
    )
    assert rows(recent.select("text")) == [("2022-02-28",), ("2024-02-29",)]


def test_union_by_name_aligns_columns_and_keeps_duplicates(spark):
    series = closes(spark, AAA=[1, 2, 3])
    tail_df = tail_rows(series, 2).select("close_price", "ticker")
    union_df = union_by_name(
        [add_constant_columns(head_rows(series, 2), side="head"), tail_df]
    )
    assert rows(union_df.select("close_price", "side")) == [
        (1.0, "head"),
        (2.0, "head"),
        (2.0, None),
        (3.0, None),
    ]
