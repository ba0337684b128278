"""Query plans for forecasts, backtests and model diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.jobs import (
    current_forecasts,
    fits,
    forests,
    full_run,
    networks,
    pooled_network,
    trends,
)
from tickframe.models import additive, linear, pooled_forest, sequence
from tickframe.operators import metrics
from tickframe.operators.bars import (
    adjusted_close_series,
    close_series,
    filter_complete_bars,
    complete_series,
)
from tickframe.operators.datasets import INDICATOR_FEATURES
from tickframe.operators.splits import in_split
from tickframe.operators.updates import overlay_bars, winning_versions
from tickframe.plans import inputs
from tickframe.plans.training_sets import engineered_training_set
from tickframe.sources.folders import scratch_folder
from tickframe.sources.tables import materialize, read_table

# Minimum series length for each of the 25 changepoints to fall on a distinct row in the first 80%.
_MIN_SEGMENTED_BARS = 33


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the naive (no-change) baseline at 1- and 5-bar horizons."""
    baseline = metrics.no_change_forecasts(close_series(inputs.bars(spark, data_dir)))
    return metrics.regression_metrics(baseline, by=["ticker", "horizon"])


def linear_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per ticker and predict over its history and the next 30 days."""
    return linear.linear_trend_forecast(close_series(inputs.bars(spark, data_dir)))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 30-day linear trend forecast against the naive baseline at each month end."""
    return linear.walk_forward_backtest(close_series(inputs.bars(spark, data_dir)))


def sentiment_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether lagged news sentiment improves a linear model of returns."""
    series = adjusted_close_series(inputs.bars(spark, data_dir))
    return linear.sentiment_ablation(series, inputs.headlines(spark, data_dir))


def forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out closes five bars ahead with per-ticker random forest predictions."""
    price_dir = inputs.price_folder(spark, data_dir)
    return forests.forest_forecast(spark, price_dir, scratch_folder(spark, "forest"))


def forecast_trading_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare buy-and-hold with holding each ticker only while its forest predicts a rise."""
    price_dir = inputs.price_folder(spark, data_dir)
    return forests.trading_backtest(spark, price_dir, scratch_folder(spark, "forest"))


def forest_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a random forest per ticker, then forecast the next five closes."""
    series = inputs.file_bars(spark, data_dir)
    output_dir = scratch_folder(spark, "forest")
    forests.train_forests(series, output_dir)
    return forests.forecast_with_saved_forests(series, output_dir)


def refresh_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bar updates, retrain only the affected forests and forecast the next five closes."""
    history = inputs.bars(spark, data_dir)
    output_dir = scratch_folder(spark, "forest")
    forests.train_forests(complete_series(history), output_dir)
    merged = overlay_bars(
        history, winning_versions(read_table(spark, data_dir, "bar_updates"))
    )
    series = materialize(filter_complete_bars(merged), "merged-series")
    refresh_actions = forests.refresh_forests(series, output_dir)
    return forests.forecast_with_saved_forests(series, output_dir).join(
        refresh_actions, "ticker"
    )


def forest_depth_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth per ticker on a validation set that precedes the test period."""
    return forests.tune_depth(
        inputs.file_bars(spark, data_dir), scratch_folder(spark, "forest")
    )


def forest_pooled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out closes five bars ahead with predictions from one forest for all tickers."""
    output_dir = scratch_folder(spark, "pooled-forest")
    return forests.pooled_forest_forecast(inputs.bars(spark, data_dir), output_dir)


def forest_indicator_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature importance of each indicator and sentiment in a next-close forest."""
    train_df = engineered_training_set(spark, data_dir).filter(in_split("train"))
    return pooled_forest.feature_importance(train_df, INDICATOR_FEATURES)


def sequence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out next closes with per-ticker neural network predictions, in scaled units."""
    price_dir = inputs.price_folder(spark, data_dir)
    headlines = inputs.headlines(spark, data_dir)
    return networks.sequence_forecast(
        price_dir, headlines, scratch_folder(spark, "networks")
    )


def sequence_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's training and validation loss by epoch.

    Useful for diagnosing failed training or overfitting.
    """
    series = inputs.file_bars(spark, data_dir)
    headlines = inputs.headlines(spark, data_dir)
    models = networks.train_networks(
        series, headlines, scratch_folder(spark, "networks")
    )
    return sequence.training_history(models)


def sequence_next_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a network per ticker, then predict the next close in price units."""
    series = inputs.file_bars(spark, data_dir)
    output_dir = scratch_folder(spark, "networks")
    networks.train_networks(series, inputs.headlines(spark, data_dir), output_dir)
    return networks.predict_next_closes(series, None, output_dir)


def sequence_pooled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out next closes with predictions from one network for all tickers."""
    return pooled_network.pooled_sequence_forecast(
        inputs.bars(spark, data_dir),
        inputs.headlines(spark, data_dir),
        scratch_folder(spark, "pooled-network"),
    )


def sequence_pooled_next_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the pooled network, then predict each ticker's next close in price units."""
    history = inputs.bars(spark, data_dir)
    headlines = inputs.headlines(spark, data_dir)
    output_dir = scratch_folder(spark, "pooled-network")
    pooled_network.train_pooled_network(history, headlines, output_dir)
    return pooled_network.predict_pooled_next_closes(history, None, output_dir)


def refresh_pooled_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pooled network's predictions of the latest closes before and after fine-tuning."""
    history = inputs.bars(spark, data_dir)
    headlines = inputs.headlines(spark, data_dir)
    updates = read_table(spark, data_dir, "bar_updates")
    output_dir = scratch_folder(spark, "pooled")
    pooled_network.train_pooled_network(history, headlines, output_dir)
    merged = overlay_bars(history, winning_versions(updates))
    return pooled_network.refresh_pooled_network(merged, headlines, output_dir)


def additive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days past the end of each price file from its trend and seasonality."""
    price_dir = inputs.price_folder(spark, data_dir)
    return trends.additive_forecast(spark, price_dir, scratch_folder(spark, "additive"))


def refresh_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the saved 30-day forecasts with new and corrected bars and report the changes."""
    history = inputs.bars(spark, data_dir)
    output_dir = scratch_folder(spark, "additive")
    updates = read_table(spark, data_dir, "bar_updates")
    current_forecasts.store_forecasts(history, output_dir)
    merged = overlay_bars(history, winning_versions(updates))
    return current_forecasts.refresh_forecasts(merged, updates, output_dir)


def additive_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each ticker's history and forecast into trend, weekly and yearly components."""
    series = close_series(inputs.bars(spark, data_dir))
    output_dir = scratch_folder(spark, "additive")
    trends.train_additive(series, output_dir)
    return trends.saved_components(series, output_dir)


def additive_trend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's trend changepoints and their slope changes."""
    series = close_series(inputs.bars(spark, data_dir))
    output_dir = scratch_folder(spark, "additive")
    models = trends.train_additive(
        series, output_dir, additive.TREND_ONLY, _MIN_SEGMENTED_BARS
    )
    return additive.trend_segments(models)


def additive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the additive model by holding out each ticker's last 30 days."""
    series = close_series(inputs.bars(spark, data_dir))
    return trends.backtest_additive(series, scratch_folder(spark, "additive"))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest, network and additive models on the same holdout of each price file."""
    series = inputs.file_bars(spark, data_dir)
    headlines = inputs.headlines(spark, data_dir)
    return fits.model_comparison(series, headlines, scratch_folder(spark, "comparison"))


def full_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, from export to forecast, and report results per watchlist ticker."""
    return full_run.full_forecast_run(
        inputs.bars(spark, data_dir),
        inputs.articles(spark, data_dir),
        inputs.watchlist(spark, data_dir),
        inputs.classifier(spark, data_dir),
        full_run.RunSettings(inputs.EXPORT_START, inputs.EXPORT_END, inputs.RUN_DATE),
        scratch_folder(spark, "run"),
    )
