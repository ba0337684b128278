"""Streaming results match batch regardless of arrival order, batching, duplicates and restarts."""

import os
import random
import shutil
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    bars,
    day,
    measured_work,
    rows,
    run_sql,
    session_settings,
)
from tickframe.errors import OccupiedOutputError
from tickframe.operators.bars import close_series, add_constant_columns
from tickframe.operators.indicators import technical_indicators
from tickframe.plans import streams_sql
from tickframe.sources.tables import (
    SCHEMAS,
    materialize,
    read_table,
    small_table,
    stream_table,
)
from tickframe.streaming import news, prices

NUM_BATCHES = 3


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def test_stream_with_trigger_interval_keeps_running_and_picks_up_new_files(
    spark, awkward_dir, tmp_path, output
):
    source_dir = tmp_path / "bar_updates.parquet"
    source_dir.mkdir()
    updates = pq.read_table(f"{awkward_dir}/bar_updates.parquet")
    stream_df = stream_table(spark, str(tmp_path), "bar_updates")
    query = prices.start_latest_bars(stream_df, output, interval="200 milliseconds")
    try:
        # The second file's mtime is decades before the first's, as with a restored backup.
        for mtime, batch in (
            (1_700_000_000, updates[:100]),
            (1_000_000_000, updates[100:]),
        ):
            pq.write_table(batch, source_dir / ".partial")
            os.utime(source_dir / ".partial", (mtime, mtime))
            (source_dir / ".partial").rename(source_dir / f"{mtime}.parquet")
            # The first call may return after a file listing that started before the file existed.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    expected = run_sql(awkward_dir, streams_sql.STREAM_LATEST_BARS)
    assert_same_rows(prices.latest_bars_table(spark, output).read(), expected)


@pytest.mark.parametrize(
    "broadcast_bytes", ["-1", "10m"], ids=["shuffled", "broadcast"]
)
@pytest.mark.parametrize("forecast_days", [0, 1])
def test_close_updated_to_null_removes_ticker_from_forecast_errors(
    spark, tmp_path, output, broadcast_bytes, forecast_days
):
    schema = "ticker string, ds date, yhat double"
    forecast = small_table(spark, schema, [("AAA", day(0), 5.0)] * forecast_days)

    def get_errors_after_update(update_id: int, close: float | None) -> list:
        bar = (day(0), *[close] * 5, 1, datetime(2024, 1, 1))
        updates = [
            (update_id + i, ticker, *bar) for i, ticker in enumerate(["AAA", *"BCDEF"])
        ]
        updates_df = spark.createDataFrame(updates, SCHEMAS["bar_updates"])
        updates_df.write.mode("append").parquet(str(tmp_path / "bar_updates.parquet"))
        stream_df = stream_table(spark, str(tmp_path), "bar_updates")
        prices.start_forecast_errors(forecast, stream_df, output).awaitTermination()
        return rows(prices.forecast_errors_table(spark, output).read())

    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        assert (
            get_errors_after_update(10, 7.0)
            == [("AAA", 1, -2.0, 2.0, 2.0)] * forecast_days
        )
        assert get_errors_after_update(20, None) == []


@pytest.mark.parametrize("name", ["latest_bars", "indicators", "forecast_errors"])
def test_appending_one_day_for_many_tickers_reads_small_fraction_of_stored_rows(
    spark, tmp_path, output, name
):
    num_tickers, num_days = 250, 300
    updates = spark.range(num_tickers * (num_days + 1)).selectExpr(
        "id AS update_id",
        f"concat('T', id % {num_tickers}) AS ticker",
        f"date'{day(0)}' + int(id / {num_tickers}) AS trade_date",
        "100 + sin(id * id) AS close_price",
        "timestamp_ntz'2025-01-01' AS fetched_at",
    )
    forecast = updates.selectExpr("ticker", "trade_date AS ds", "100d AS yhat")
    forecast = materialize(
        forecast.filter(forecast.ds > day(num_days - 10)), "forecast"
    )
    static_inputs = {
        "latest_bars": [],
        "indicators": [updates.limit(0)],
        "forecast_errors": [forecast],
    }[name]

    def ingest_and_count_rows_read(batch) -> int:
        batch.write.mode("append").parquet(str(tmp_path / "bar_updates.parquet"))
        stream_df = stream_table(spark, str(tmp_path), "bar_updates")
        with measured_work(spark) as metrics:
            getattr(prices, f"start_{name}")(
                *static_inputs, stream_df, output
            ).awaitTermination()
        return metrics["rows_read"]

    assert (
        ingest_and_count_rows_read(updates.filter(updates.trade_date < day(num_days)))
        > num_tickers * num_days
    )
    assert (
        ingest_and_count_rows_read(updates.filter(updates.trade_date == day(num_days)))
        < num_tickers * num_days / 8
    )
    result = getattr(prices, f"{name}_table")(spark, output).read()
    if name == "indicators":
        assert_same_rows(result, technical_indicators(close_series(updates)))
    else:
        assert {row[1] for row in result.collect()} == {
            10 if static_inputs else day(num_days)
        }


def test_stream_fails_to_start_after_checkpoint_reset(spark, tiny_dir, output):
    stream_df = stream_table(spark, tiny_dir, "bar_updates")
    prices.start_latest_bars(stream_df, output).awaitTermination()
    shutil.copytree(
        output,
        copied_output := f"{output} moved",
        ignore=shutil.ignore_patterns("_checkpoint"),
    )
    with pytest.raises(OccupiedOutputError, match="was reset"):
        prices.start_latest_bars(stream_df, copied_output)
