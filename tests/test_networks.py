"""Tests for recurrent networks: numerics against brute force, and jobs on held-out rows."""

from dataclasses import replace

import numpy as np
import pytest

from tests.support import (
    bars,
    write_price_folder,
    rows,
    run_sql_to_pandas,
)
from tickframe.operators.datasets import bars_with_sentiment
from tickframe.plans import forecasts, prices_sql, training_sets_sql
from tickframe.sources.price_files import read_price_files

SINE_WAVE = 50 + 10 * np.sin(np.arange(251) * 2 * np.pi / 20)


def test_networks_beat_mean_baseline_on_synthetic_prices(spark, tiny_dir):
    loaded = run_sql_to_pandas(tiny_dir, prices_sql.LOAD_PRICE_FILES).sort_values(
        "trade_date"
    )
    result = (
        forecasts.sequence_forecast(spark, tiny_dir)
        .toPandas()
        .sort_values("trade_date")
    )
    for ticker, closes in loaded.groupby("ticker")["close_price"]:
        labels = ((closes - closes.min()) / np.ptp(closes)).to_numpy()[30:]
        train, held_out = np.split(labels, [len(labels) * 4 // 5])
        test = result[result["ticker"] == ticker]
        np.testing.assert_allclose(test["actual"], held_out)
        assert np.sum((test["predicted"] - held_out) ** 2) < np.sum(
            (train.mean() - held_out) ** 2
        )


def test_training_halves_loss_and_predicted_close_is_near_last_close(spark, tiny_dir):
    history = forecasts.sequence_training_history(spark, tiny_dir).where(
        "fit_samples >= 100"
    )
    loss = history.toPandas().pivot(index="ticker", columns="epoch", values="loss")
    assert (loss[50] < loss[1] / 2).mean() >= 0.5
    predictions = forecasts.sequence_next_close(spark, tiny_dir).toPandas()
    assert (predictions["predicted_close"] / predictions["last_close"]).between(
        0.85, 1.15
    ).mean() >= 0.5


def test_best_model_rmse_is_within_five_times_naive_baseline(spark, tiny_dir):
    best = (
        forecasts.model_comparison(spark, tiny_dir)
        .where("best AND test_rows >= 34")
        .toPandas()
    )
    assert (best["rmse"] < 5 * best["naive_rmse"]).mean() >= 0.5


def test_pooled_network_predicts_all_test_windows_and_beats_mean_baseline(
    spark, sample_dir
):
    sql = f"SELECT ticker, trade_date, split, target FROM ({training_sets_sql.SEQUENCE_WINDOWS})"
    sort_keys = ["ticker", "trade_date"]
    samples = run_sql_to_pandas(sample_dir, sql).sort_values(sort_keys)
    result = (
        forecasts.sequence_pooled_forecast(spark, sample_dir)
        .toPandas()
        .sort_values(sort_keys)
    )
    np.testing.assert_allclose(
        result["actual"], samples.query("split == 'test'")["target"]
    )
    baseline_mse = np.mean(
        (result["actual"] - samples.query("split == 'fit'")["target"].mean()) ** 2
    )
    assert np.mean((result["actual"] - result["predicted"]) ** 2) < baseline_mse / 4
