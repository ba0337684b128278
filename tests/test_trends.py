"""Tests for additive and linear models: synthetic signals, optimality and holdout accuracy."""

import numpy as np
import pandas as pd
import pytest

from tests.support import write_price_folder, rows, run_sql_to_pandas
from tickframe.models.linear import fit_least_squares
from tickframe.plans import forecasts, inputs_sql, prices_sql


def planted(t):
    return 100 + 0.5 * t + 3 * np.sin(2 * np.pi * t / 7)


def to_ordinals(dates) -> np.ndarray:
    return np.array([value.toordinal() for value in dates], float)


def load_series_by_ticker(data_dir: str) -> dict[str, pd.DataFrame]:
    series = run_sql_to_pandas(data_dir, inputs_sql.CLOSE_SERIES).sort_values(
        "trade_date"
    )
    return dict(list(series.groupby("ticker")))


def test_components_sum_to_yhat_and_outperform_linear_fit(spark, sample_dir):
    result = (
        forecasts.additive_components(spark, sample_dir).toPandas().sort_values("ds")
    )
    np.testing.assert_allclose(
        result["yhat"], result[["trend", "weekly", "yearly"]].sum(axis=1)
    )
    expected = {
        key: len(bars) + 30 for key, bars in load_series_by_ticker(sample_dir).items()
    }
    assert dict(result["ticker"].value_counts()) == {
        k: n for k, n in expected.items() if n > 31
    }
    for _, components in result.groupby("ticker"):
        history = components[:-30]
        future = components[-30:]
        tolerance = 1e-9 * components["actual"].max()
        assert abs(future["weekly"][:7].sum()) <= tolerance
        assert np.abs(np.diff(future["trend"], 2)).max() <= tolerance
        if len(history) >= 100 and history["actual"].nunique() > 1:
            t = to_ordinals(history["ds"])
            actual = history["actual"]
            linear_fit = np.polyval(np.polyfit(t, actual, 1), t)
            assert np.sum((history["yhat"] - actual) ** 2) < np.sum(
                (linear_fit - actual) ** 2
            )
            assert future["weekly"].abs().max() < 0.1 * actual.mean()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_trend_segments_have_near_zero_duality_gap(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = (
        forecasts.additive_trend_segments(spark, data_dir)
        .toPandas()
        .sort_values("segment")
    )
    series = {
        key: bars
        for key, bars in load_series_by_ticker(data_dir).items()
        if len(bars) >= 33
    }
    assert set(result["ticker"]) == set(series)
    for ticker, segments in result.groupby("ticker"):
        bars = series[ticker]
        days, y = to_ordinals(bars["trade_date"]), bars["close_price"].to_numpy()
        starts = to_ordinals(segments["start_date"])
        slopes = segments["daily_slope"].to_numpy()
        assert list(starts) == [
            days[round(j * (len(y) * 4 // 5 - 1) / 25)] for j in range(26)
        ]
        hinge_basis = np.maximum(days[:, None] - starts, 0)
        trend = segments["start_value"].iloc[0] + hinge_basis @ np.diff(
            slopes, prepend=0
        )
        np.testing.assert_allclose(
            np.interp(starts, days, trend), segments["start_value"]
        )

        y_scale, t_scale = np.abs(y).max(), np.ptp(days)
        t, residual, y = (days - days[0]) / t_scale, (y - trend) / y_scale, y / y_scale
        l1_penalty = 40 * np.var(y - np.polyval(np.polyfit(t, y, 1), t))
        objective = (
            residual @ residual
            + l1_penalty * np.abs(np.diff(slopes)).sum() * t_scale / y_scale
        )
        dual = residual - np.polyval(np.polyfit(t, residual, 1), t)
        dual *= min(
            1, l1_penalty / (2 * np.abs(dual @ hinge_basis / t_scale).max() or 1)
        )
        assert objective <= (2 * dual @ y - dual @ dual) * (1 + 1e-5) + 1e-12


def test_most_backtest_forecasts_are_near_actual_close(spark, sample_dir):
    result = forecasts.additive_backtest(spark, sample_dir).toPandas()
    assert (
        (result["yhat"] - result["actual"]).abs() <= 0.2 * result["actual"]
    ).mean() > 0.6


def test_collinear_features_get_minimum_norm_coefficients(spark):
    rng = np.random.default_rng(0)
    a, y = rng.normal(size=(2, 50))
    design = np.column_stack([np.ones(50), a, 2 * a, np.zeros(50), np.full(50, 3)])
    train_df = spark.createDataFrame(np.column_stack([design[:, 1:], y]), list("abcdy"))
    prediction = fit_least_squares(train_df, "y", {"all": list("abcd")})["all"]
    test_df = spark.createDataFrame([(5.0, -1.0, 7.0, 2.0)], list("abcd"))
    expected = np.linalg.lstsq(design, y, rcond=None)[0] @ [1, 5, -1, 7, 2]
    assert test_df.select(prediction).first()[0] == pytest.approx(expected)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_sentiment_ablation_matches_numpy_least_squares(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    series = run_sql_to_pandas(
        data_dir,
        f"""
        SELECT ticker, adj_close, coalesce(score, 0) AS score
        FROM ({inputs_sql.BARS}) LEFT JOIN ({inputs_sql.DAILY_SCORES}) USING (ticker, trade_date)
        WHERE isfinite(adj_close) AND adj_close > 0 ORDER BY trade_date
        """,
    )
    samples = {"train": [], "test": []}
    for _, bars in series.groupby("ticker"):
        returns = bars["adj_close"].pct_change().to_numpy()
        scores = bars["score"].to_numpy()
        for i in range(4, len(bars)):
            split = "train" if i - 4 < (len(bars) - 4) * 4 // 5 else "test"
            samples[split].append(
                [returns[i], 1, *returns[i - 3 : i], *scores[i - 3 : i]]
            )
    samples = {split: np.array(data) for split, data in samples.items()}
    result = {
        row[:2]: row[2:] for row in rows(forecasts.sentiment_ablation(spark, data_dir))
    }
    assert len(result) == 4
    for model, end_col in (("prices", 5), ("prices_and_news", 8)):
        weights = np.linalg.lstsq(
            samples["train"][:, 1:end_col], samples["train"][:, 0], rcond=None
        )[0]
        for split, data in samples.items():
            error = data[:, 1:end_col] @ weights - data[:, 0]
            expected = (len(data), np.mean(error**2), np.mean(np.abs(error)))
            assert result[model, split] == pytest.approx(expected, rel=1e-9)


def test_first_weekday_forecast_is_near_last_close(spark, sample_dir):
    prices = run_sql_to_pandas(sample_dir, prices_sql.LOAD_PRICE_FILES).sort_values(
        "trade_date"
    )
    last_close = (
        prices.groupby("ticker")["close_price"]
        .agg(["last", "size"])
        .query("size >= 100")["last"]
    )
    weekday_forecasts = (
        forecasts.additive_forecast(spark, sample_dir)
        .where("weekday(ds) < 5")
        .toPandas()
    )
    first_forecast = (
        weekday_forecasts.sort_values("ds").groupby("ticker")["yhat"].first()
    )
    assert (first_forecast[last_close.index] / last_close).between(
        0.85, 1.15
    ).mean() >= 0.5
