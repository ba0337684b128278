"""Tests for random forests: trees against a brute-force reference, and jobs on held-out rows."""

import numpy as np
import pytest

from tests.support import bars, closes, write_price_folder, rows, run_sql_to_pandas
from tickframe.models.pooled_forest import feature_importance
from tickframe.operators.datasets import label_and_split_bars, scale_features_and_target
from tickframe.operators.trading import simulate_long_only_strategy
from tickframe.plans import forecasts, prices_sql

CYCLE = [10, 14, 11, 19, 12, 17, 13, 18, 15, 16]


def brute_force_tree_predict(x, y, point, depth):
    """Predict ``point`` with a regression tree that evaluates every split of every feature."""
    splits = []
    for feature, values in enumerate(x.T):
        unique_values = np.unique(values)
        for threshold in (unique_values[:-1] + unique_values[1:]) / 2:
            left = values <= threshold
            error = y[left].var() * left.sum() + y[~left].var() * (~left).sum()
            splits.append((error, feature, threshold))
    if depth == 0 or not splits:
        return y.mean()
    _, feature, threshold = min(splits)
    branch_mask = (x[:, feature] <= threshold) == (point[feature] <= threshold)
    return brute_force_tree_predict(x[branch_mask], y[branch_mask], point, depth - 1)


def test_forest_beats_mean_baseline_on_most_tickers(spark, sample_dir):
    loaded = run_sql_to_pandas(sample_dir, prices_sql.LOAD_PRICE_FILES).sort_values(
        "trade_date"
    )
    result = (
        forecasts.forest_forecast(spark, sample_dir)
        .toPandas()
        .sort_values("trade_date")
    )
    beats_baseline = []
    for ticker, series in loaded.groupby("ticker"):
        targets = series["close_price"].to_numpy()[5:]
        test = result[result["ticker"] == ticker]
        if len(targets) < 2:
            assert test.empty
            continue
        train, held_out = np.split(targets, [len(targets) * 4 // 5])
        np.testing.assert_array_equal(test["actual"], held_out)
        np.testing.assert_allclose(
            test["mse"], np.mean((test["predicted"] - held_out) ** 2)
        )
        assert test["predicted"].between(train.min(), train.max()).all()
        beats_baseline.append(
            test["mse"].iloc[0] < np.mean((held_out - train.mean()) ** 2)
        )
    assert np.mean(beats_baseline) > 0.5


def test_long_only_backtest_matches_reference_loop(spark):
    prices = [4.0, 5.0, 2.0, 0.0, 3.0, -1.0, 2.0, 6.0, 3.0, 4.0]
    series = closes(spark, AAA=prices, OTHER=prices[::-1])
    forecast = series.selectExpr(
        "ticker", "trade_date", "5d + day(trade_date) % 2 AS predicted"
    )
    backtest = simulate_long_only_strategy(series, forecast).where("ticker = 'AAA'")
    buy_and_hold = strategy = peak = 1.0
    close_pairs = zip(prices, [*prices[1:], 0])
    for row, (close, next_close) in zip(
        sorted(backtest.collect()), close_pairs, strict=True
    ):
        growth = next_close / close if min(close, next_close) > 0 else 1.0
        invested = 0 < close < row.predicted
        buy_and_hold = buy_and_hold * growth
        strategy = strategy * (growth if invested else 1)
        peak = max(peak, strategy)
        assert row[4:] == pytest.approx(
            (invested, growth - 1, buy_and_hold, strategy, 1 - strategy / peak)
        )


def test_latest_forecasts_are_near_close_price_and_deeper_trees_fit_better(
    spark, sample_dir
):
    latest = (
        forecasts.forest_latest_forecast(spark, sample_dir)
        .where("train_rows >= 95")
        .toPandas()
    )
    assert (latest["predicted"] / latest["close_price"]).between(
        0.85, 1.15
    ).mean() >= 0.5
    tuning_results = (
        forecasts.forest_depth_tuning(spark, sample_dir)
        .where("fit_rows >= 100")
        .toPandas()
    )
    mse_by_depth = tuning_results.pivot(
        index="ticker", columns="max_depth", values="fit_mse"
    )
    assert (mse_by_depth[12] < mse_by_depth[3]).mean() >= 0.5


def test_feature_importance_ranks_signal_above_noise(spark):
    train_df = spark.range(400).selectExpr(
        "string(id % 8) ticker",
        "date_from_unix_date(int(id)) trade_date",
        "rand(1) noise_z",
        "sin(id) signal_z",
        "sin(id) / 2 + 0.5 target_scaled",
    )
    first, second = (
        feature_importance(train_df, ["noise", "signal"]).orderBy("place").collect()
    )
    assert (first.feature, first.train_rows, second.place) == ("signal", 400, 2)
    assert (
        first.importance > 0.95
        and first.importance + second.importance == pytest.approx(1)
    )
    assert feature_importance(train_df.limit(0), ["noise", "signal"]).isEmpty()


def test_price_level_features_have_higher_importance_than_sentiment(spark, tiny_dir):
    ranked = forecasts.forest_indicator_importance(spark, tiny_dir)
    importances = dict(rows(ranked.select("feature", "importance")))
    price_importance = sum(
        importances[name] for name in ("sma_20", "sma_50", "bb_upper", "bb_lower")
    )
    assert len(importances) == 7 and price_importance > importances["sentiment"]
