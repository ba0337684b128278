"""Tests for keyed tables, bar upserts and panel refreshes, including interrupted runs."""

import os
import shutil
from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    bars,
    day,
    published,
    report,
    rows,
    run_sql,
)
from tickframe.errors import MissingInputError
from tickframe.jobs import panel
from tickframe.plans import inputs, prices_sql
from tickframe.sources.csv_tables import read_csv_table
from tickframe.sources.tables import read_table


@pytest.fixture
def pairs(spark):
    return lambda **values: spark.createDataFrame(
        list(values.items()), "key string, value int"
    )


def test_out_of_order_upserts_produce_same_history_and_panel(
    spark, awkward_dir, output
):
    history = inputs.bars(spark, awkward_dir)
    tickers = inputs.watchlist(spark, awkward_dir)
    updates = read_table(spark, awkward_dir, "bar_updates")
    panel.prepare_panel(panel.store_bars(history, output), tickers, output)
    is_recent = F.col("fetched_at") >= "2025-08-03"
    for batch in (
        updates.where(is_recent),
        updates.where(~is_recent),
        updates.where(~is_recent),
    ):
        merged = panel.upsert_bars(batch, output)
        refreshed = panel.refresh_panel(merged, batch, tickers, output)
    assert_same_rows(
        merged.drop("fetched_at"), run_sql(awkward_dir, prices_sql.UPSERT_BARS)
    )
    assert_same_rows(refreshed, run_sql(awkward_dir, prices_sql.REFRESH_PANEL))
    panel_tickers = {
        ticker for (ticker,) in rows(refreshed.select("ticker").distinct())
    }
    assert "LEN49" in panel_tickers and "LEN52" not in panel_tickers

    panel.prepare_panel(merged, tickers, rebuilt_output := f"{output} rebuilt")
    combined = read_csv_table(
        spark, f"{output}/{panel.COMBINED_PANEL}", refreshed.schema
    )
    assert_same_rows(combined, refreshed)
    actual_files, expected_files = (
        {
            path.name: pd.read_csv(path)
            for path in published(spark, output_dir, panel.PANEL_FILES).iterdir()
        }
        for output_dir in (output, rebuilt_output)
    )
    for name, expected_pdf in expected_files.items():
        pd.testing.assert_frame_equal(actual_files.pop(name), expected_pdf, rtol=1e-9)
    assert "LEN52_historical.csv" not in expected_files and not actual_files


def test_panel_excludes_bars_before_lookback_period_on_prepare_and_refresh(
    spark, output
):
    history = bars(spark, **dict.fromkeys(["AAA", "L" * 250], range(1, 201)))
    prepared = rows(panel.prepare_panel(history, history, output, months=2))
    assert min(row[1] for row in prepared) == day(199 - 61 + 49)
    assert [row[-1] for row in report(spark, output, "panel_rows")] == [
        "ok",
        "no_file_name",
    ]
    assert rows(panel.refresh_panel(history, history, history, output)) == prepared


def test_upsert_requires_stored_history(spark, awkward_dir, output):
    with pytest.raises(MissingInputError, match="bar history"):
        panel.upsert_bars(read_table(spark, awkward_dir, "bar_updates"), output)


def test_prepare_panel_is_idempotent(spark, output):
    history = bars(spark, AAA=range(1, 53), SHORT=range(1, 9))
    for _ in range(2):
        prepared = panel.prepare_panel(history, ["AAA", "SHORT", "NONE"], output)
    combined = read_csv_table(
        spark, f"{output}/{panel.COMBINED_PANEL}", prepared.schema
    )
    assert rows(combined) == rows(prepared)
    folder = published(spark, output, panel.PANEL_FILES)
    assert os.listdir(folder) == ["AAA_historical.csv"]
    assert len((folder / "AAA_historical.csv").read_text().splitlines()) == 1 + 3
    assert report(spark, output, "panel_rows") == [
        ("AAA", "52", "3", "49", "ok"),
        ("NONE", "0", "0", "0", "no_data"),
        ("SHORT", "8", "0", "8", "too_short"),
    ]
