"""Tests that panel jobs shuffle the input bars once and never shuffle the wider feature rows."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    bars,
    day,
    measured_work,
    rows,
    session_settings,
)
from tickframe.jobs import panel
from tickframe.operators.bars import select_bars
from tickframe.operators.features import build_feature_panel
from tickframe.sources.tables import materialize

TICKERS, DAYS = 40, 500
BYTES_PER_BAR = 75
# Simulate a large dataset, where the ticker list is small enough to broadcast but the bars are not.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "20k"}


@pytest.fixture
def history(spark):
    price_columns = "open_price", "high_price", "low_price", "close_price", "adj_close"
    bars_df = spark.range(TICKERS * DAYS).selectExpr(
        f"concat('T', id div {DAYS}) AS ticker",
        f"date'{day(0)}' + int(id % {DAYS}) AS trade_date",
        *(
            f"round(100 + sin(id * {i}), 2) AS {name}"
            for i, name in enumerate(price_columns, 1)
        ),
        "id AS volume",
    )
    return materialize(bars_df, "market")


def test_refresh_shuffles_bars_once_and_returns_saved_panel(spark, history, output):
    is_new = (F.col("trade_date") >= day(DAYS - 40)) & (F.col("ticker") != "T0")
    tickers = [f"T{i}" for i in range(TICKERS)]
    panel.prepare_panel(history.filter(~is_new), tickers, output)
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF), measured_work(
        spark
    ) as metrics:
        refreshed = panel.refresh_panel(
            history, history.filter(is_new), tickers, output
        ).toArrow()
    assert metrics["bytes_shuffled"] < BYTES_PER_BAR * TICKERS * DAYS
    assert_same_rows(refreshed, panel.panel_table(spark, output).read(), tolerance=0)
    assert_same_rows(refreshed, build_feature_panel(history))


def test_bars_are_deduplicated_before_repartitioning_by_ticker(spark):
    series = materialize(bars(spark, AAA=[1, 2], BBB=[3]), "series")
    duplicated_df = spark.range(200_000).crossJoin(series).drop("id")
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF), measured_work(
        spark
    ) as metrics:
        assert rows(select_bars(duplicated_df, ["AAA", "BBB"], by_ticker=True)) == rows(
            series
        )
    assert metrics["bytes_shuffled"] < 20_000


def test_combined_panel_is_written_as_sorted_files_without_extra_shuffle(
    spark, history, output
):
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF), measured_work(
        spark
    ) as metrics:
        prepared = panel.prepare_panel(
            history, [f"T{i}" for i in range(TICKERS)], output
        )
    assert metrics["bytes_shuffled"] < BYTES_PER_BAR * TICKERS * DAYS
    assert_same_rows(panel.read_combined_panel(spark, output), prepared, tolerance=0)
    for path in Path(output, panel.COMBINED_PANEL).rglob("*.csv"):
        keys = [line.split(",")[:2] for line in path.read_text().splitlines()[1:]]
        assert keys == sorted(keys)
