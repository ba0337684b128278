"""Tests that the parallel scan splits a series across tasks and matches a sequential scan."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, closes, session_settings
from tickframe.operators import indicators, long_series
from tickframe.operators.smoothing import EmaSpec


def test_long_minute_series_is_split_across_partitions_and_matches_sequential_scan(
    spark,
):
    series = spark.range(60_000).selectExpr(
        "'AAA' AS ticker",
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, int(id)) AS trade_date",
        "100 + 20 * sin(id / 700) + sin(id * id) AS close_price",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = long_series.technical_indicators(series, block_rows=600)
        result = result.withColumn("task", F.spark_partition_id()).toArrow()
    assert np.bincount(result["task"]).max() < 60_000 / 4
    assert_same_rows(
        result.drop_columns("task"), indicators.technical_indicators(series)
    )


def test_series_ending_at_any_block_offset_match_sequential_scan(spark):
    noise = np.random.default_rng(0).uniform(1, 9, 200)
    series = {
        f"LEN{n}": noise[:n] for n in (1, 26, 48, 49, 50, 97, 98, 99, 147, 148, 200)
    }
    # State from the single early loss and the huge first close must propagate through every block.
    series |= {
        "FLAT": [0.5] * 160,
        "ONE_LOSS": [9, 1] + [1] * 160,
        "CRASH": [1e15, *noise],
    }
    df = closes(spark, **series)
    expected = indicators.technical_indicators(df)
    assert_same_rows(long_series.technical_indicators(df, block_rows=49), expected)
    assert long_series.technical_indicators(df.limit(0)).collect() == []


def test_chained_emas_carry_state_across_blocks_much_shorter_than_span(spark):
    values = pd.Series(np.random.default_rng(1).normal(size=90))
    ema_specs = {
        "slow": EmaSpec("close_price", 500),
        "gap": EmaSpec("close_price", 40, minus="slow", first_row=3),
        "twice": EmaSpec("gap", 7, first_row=3),
    }
    result = long_series.with_smoothing(
        closes(spark, AAA=values), ema_specs, block_rows=3
    )
    result = result.toPandas().sort_values("trade_date")
    gap = (
        (values - values.ewm(span=500, adjust=False).mean())[2:]
        .ewm(span=40, adjust=False)
        .mean()
    )
    np.testing.assert_allclose(
        result["twice"][2:], gap.ewm(span=7, adjust=False).mean(), 1e-12
    )
    assert result["row_no"].tolist() == list(range(1, 91))


def test_rejects_block_size_too_small_for_longest_window(spark):
    with pytest.raises(ValueError, match="at least 49 rows"):
        long_series.technical_indicators(closes(spark), block_rows=48)
