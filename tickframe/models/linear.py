"""Least-squares models. All of them are fitted by aggregation, without Python tasks."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickframe.columns import BAR_KEY
from tickframe.functions.dates import next_calendar_days, month_start
from tickframe.functions.numeric import total
from tickframe.functions.series import (
    later,
    row_number,
    simple_return,
    so_far,
    full_series_window,
)
from tickframe.models.additive import FORECAST_DAYS
from tickframe.operators.cleaning import drop_incomplete
from tickframe.operators.features import with_lags
from tickframe.operators.fusion import join_sentiment_net
from tickframe.operators.metrics import regression_metrics
from tickframe.operators.splits import in_split, split_train_test
from tickframe.sources.tables import materialize


def _with_linear_trend(series: DataFrame, frame: WindowSpec) -> DataFrame:
    """Add the line of close against calendar days through the frame; no slope under two rows."""
    dated = series.withColumn("day", F.unix_date("trade_date").cast("double"))
    return dated.withColumns(
        {
            "mean_day": F.avg("day").over(frame),
            "mean_close": F.avg("close_price").over(frame),
            "daily_slope": F.regr_slope("close_price", "day").over(frame),
        }
    )


def _predict_trend(day: str) -> Column:
    return F.col("mean_close") + F.col("daily_slope") * (
        F.unix_date(day) - F.col("mean_day")
    )


def with_future_days(series: DataFrame, horizon: int = FORECAST_DAYS) -> DataFrame:
    """Add ``ds``, the row's date, and repeat each ticker's last row for the days that follow."""
    future = F.when(
        later("trade_date").isNull(), next_calendar_days("trade_date", horizon)
    )
    return (
        series.withColumn(
            "days", F.concat(F.array("trade_date"), future.otherwise(F.array()))
        )
        .withColumn("ds", F.explode("days"))
        .withColumn("is_future", F.col("ds") > F.col("trade_date"))
        .drop("days")
    )


def linear_trend_forecast(series: DataFrame, horizon: int = FORECAST_DAYS) -> DataFrame:
    """Each ticker's straight line on the dates of its history and on the days after it."""
    fitted = with_future_days(_with_linear_trend(series, full_series_window()), horizon)
    return fitted.filter(F.col("daily_slope").isNotNull()).select(
        "ticker",
        "ds",
        "is_future",
        F.when(~F.col("is_future"), F.col("close_price")).alias("actual"),
        _predict_trend("ds").alias("yhat"),
        "daily_slope",
    )


def walk_forward_backtest(
    series: DataFrame, horizon: int = FORECAST_DAYS, min_train_rows: int = 50
) -> DataFrame:
    """From every month's last bar, the errors of the line so far and of the unchanged close.

    Running aggregates give all of a ticker's lines in one pass over its series.
    """
    ends_month = month_start(later("trade_date")) > month_start("trade_date")
    forecasts = (
        _with_linear_trend(series, so_far())
        .withColumns(
            {"train_rows": row_number().cast("long"), "ends_month": ends_month}
        )
        .filter(F.col("ends_month") & (F.col("train_rows") >= min_train_rows))
        .withColumnsRenamed({"trade_date": "cutoff_date", "close_price": "naive"})
        .withColumn("trade_date", F.explode(next_calendar_days("cutoff_date", horizon)))
        .withColumn("trend", _predict_trend("trade_date"))
    )
    scores = []
    for model in ("trend", "naive"):
        error = F.col(model) - F.col("close_price")
        scores.append(F.sqrt(F.avg(error * error)).alias(f"{model}_rmse"))
        scores.append(F.avg(F.abs(error)).alias(f"{model}_mae"))
    return (
        forecasts.join(series, list(BAR_KEY))
        .groupBy("ticker", "cutoff_date", "train_rows")
        .agg(F.count("*").alias("test_rows"), *scores)
    )


def _solve_min_norm(gram: np.ndarray, moment: np.ndarray) -> np.ndarray:
    """Solve normal equations; of several solutions, take the one nearest zero."""
    # Rank is judged at unit scale, so a feature with tiny values is not taken for a redundant one.
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    strengths, directions = np.linalg.eigh(gram / np.outer(scale, scale))
    directions = directions / scale[:, None]
    real = strengths > 1e-12 * strengths.max()
    solution = directions[:, real] @ (moment @ directions[:, real] / strengths[real])
    free = np.linalg.qr(directions[:, ~real])[0]
    return solution - free @ (solution @ free)


def fit_least_squares(
    training: DataFrame, target: str, models: Mapping[str, Sequence[str]]
) -> dict[str, Column]:
    """Fit each named list of features, with an intercept, and return its prediction expression.

    One aggregation gives the sums of products for all models. Without rows there are no models.
    """
    features = sorted({name for names in models.values() for name in names})
    terms = [F.lit(1.0), *map(F.col, features), F.col(target)]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = training.agg(*(F.sum(terms[i] * terms[j]) for i, j in pairs)).first()
    if sums[0] is None:
        return {}
    products = np.empty((len(terms), len(terms)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value
    predictions = {}
    for model, names in models.items():
        used = [0, *(1 + features.index(name) for name in names)]
        weights = _solve_min_norm(products[np.ix_(used, used)], products[used, -1])
        predictions[model] = total(
            terms[i] * weight for i, weight in zip(used, weights.tolist())
        )
    return predictions


def sentiment_ablation(
    adjusted: DataFrame, headlines: DataFrame, lags: int = 3
) -> DataFrame:
    """The errors of one market-wide model of returns, without and with earlier sentiment."""
    returns = join_sentiment_net(adjusted, headlines).withColumn(
        "change", simple_return("adj_close")
    )
    lagged = with_lags(returns, {"change": "change", "sentiment": "sentiment"}, lags)
    features = [name for name in lagged.columns if "_lag_" in name]
    split = split_train_test(drop_incomplete(lagged), min_train_rows=0)
    samples = materialize(split.select("split", "change", *features), "return-samples")
    models = {
        "prices": [name for name in features if name.startswith("change")],
        "prices_and_news": features,
    }
    fitted = fit_least_squares(samples.filter(in_split("train")), "change", models)
    predictions = samples.withColumns(
        {model: fitted.get(model, F.lit(None).cast("double")) for model in models}
    ).unpivot(["split", "change"], list(models), "model", "predicted")
    return regression_metrics(predictions, ["model", "split"], actual="change").select(
        "model", "split", F.col("test_rows").alias("samples"), "mse", "mae"
    )
