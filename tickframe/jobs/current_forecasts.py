"""Incrementally refresh additive forecasts, refitting only the series whose closes changed.

Each ticker's model, forecast and input checksum are stored in one row of a keyed table. They are
updated in a single write, so an interrupted refresh is always safe to rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.errors import MissingInputError
from tickframe.jobs.fits import save_fits
from tickframe.models import additive
from tickframe.models.per_ticker import skipped_tickers, successful_fits
from tickframe.operators.bars import (
    Tickers,
    close_series,
    filter_by_tickers,
    ticker_table,
)
from tickframe.sources.folders import join_path
from tickframe.sources.keyed_table import KeyedTable
from tickframe.sources.reports import write_report
from tickframe.sources.tables import materialize

_SERIES_SIGNATURE_COLUMNS = ["ticker", "fit_rows", "closes_digest"]


def forecast_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = (
        f"ticker string, fit_rows bigint, closes_digest bigint, {additive.MODEL_SCHEMA}, "
        "action string, days array<struct<ds: date, previous_yhat: double, yhat: double>>"
    )
    return KeyedTable(
        spark, join_path(output_dir, "current_forecasts"), schema, ("ticker",)
    )


def _explode_forecast_days(stored_forecasts: DataFrame) -> DataFrame:
    exploded = stored_forecasts.select("ticker", "action", "fit_rows", F.inline("days"))
    return exploded.select(
        "ticker", "ds", "action", "fit_rows", "previous_yhat", "yhat"
    )


def _compute_series_signatures(series: DataFrame) -> DataFrame:
    digest = F.bit_xor(F.xxhash64("trade_date", "close_price")).alias("closes_digest")
    return series.groupBy("ticker").agg(F.count("*").alias("fit_rows"), digest)


def _fit_models(
    series: DataFrame, expected_tickers: DataFrame, output_dir: str
) -> DataFrame:
    models = save_fits(additive.fit_additive(series), output_dir, "latest_fits")
    write_report(
        skipped_tickers(expected_tickers, models),
        output_dir,
        "tickers_without_forecast",
    )
    return models


def _build_forecast_rows(
    series: DataFrame, models: DataFrame, forecast: DataFrame
) -> DataFrame:
    days = F.sort_array(F.collect_list(F.struct("ds", "previous_yhat", "yhat"))).alias(
        "days"
    )
    fitted_models = successful_fits(models).join(
        _compute_series_signatures(series), "ticker"
    )
    return fitted_models.join(forecast.groupBy("ticker").agg(days), "ticker")


def store_forecasts(bars: DataFrame, output_dir: str) -> DataFrame:
    """Fit every series and overwrite the ``current_forecasts`` table with the results."""
    series = close_series(bars)
    table = forecast_table(bars.sparkSession, output_dir)
    models = _fit_models(series, ticker_table(table.spark, bars), output_dir)
    forecast = additive.forecast(models).withColumn("previous_yhat", F.col("yhat"))
    table.replace(
        _build_forecast_rows(series, models, forecast).withColumn(
            "action", F.lit("kept")
        )
    )
    return _explode_forecast_days(table.read())


def refresh_forecasts(
    bars: DataFrame, updated_tickers: Tickers, output_dir: str
) -> DataFrame:
    """Refit and upsert the forecasts of the ``updated_tickers`` whose closes in ``bars`` changed.

    ``action`` is ``new``, ``refitted`` or ``kept`` (unchanged since the initial load), and
    ``previous_yhat`` is the prediction that was replaced. If a series has become too short, its
    forecast is deleted and the ticker is reported in ``tickers_without_forecast``.
    """
    table = forecast_table(bars.sparkSession, output_dir)
    if not table.exists():
        raise MissingInputError(
            f"Cannot find the forecasts at {table.path}. Store them first."
        )
    stored_forecasts = table.read()
    series = filter_by_tickers(close_series(bars), updated_tickers)
    unchanged_tickers = (
        _compute_series_signatures(series)
        .join(stored_forecasts, _SERIES_SIGNATURE_COLUMNS, "semi")
        .select("ticker")
    )
    changed_tickers = materialize(
        ticker_table(table.spark, updated_tickers).subtract(unchanged_tickers),
        "changed-series",
    )
    series = materialize(filter_by_tickers(series, changed_tickers), "changed-closes")

    models = _fit_models(series, changed_tickers, output_dir)
    previous_forecast = _explode_forecast_days(stored_forecasts).selectExpr(
        "ticker", "ds", "yhat AS previous_yhat"
    )
    forecast = additive.forecast(models).join(
        previous_forecast, ["ticker", "ds"], "left"
    )
    existing_tickers = stored_forecasts.select(
        "ticker", F.lit("refitted").alias("action")
    )
    upserts = _build_forecast_rows(series, models, forecast).join(
        existing_tickers, "ticker", "left"
    )
    table.upsert(upserts.na.fill("new", ["action"]), replacing=changed_tickers)
    return _explode_forecast_days(table.read())
