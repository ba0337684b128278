"""Plans that label, split and scale model inputs."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.columns import BAR_KEY
from tickframe.errors import require_rows
from tickframe.jobs import training_sets
from tickframe.models.sequence import sequence_steps
from tickframe.operators import datasets
from tickframe.operators.bars import filter_complete_bars, complete_series
from tickframe.operators.datasets import BAR_FEATURES
from tickframe.operators.scaling import NOISE_FLOOR, fit_scaling, scaling_by_feature
from tickframe.operators.splits import in_split
from tickframe.plans import inputs
from tickframe.sources.folders import scratch_folder


def _load_labelled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.label_and_split_bars(complete_series(inputs.bars(spark, data_dir)))


def _load_bars_with_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    series = complete_series(inputs.bars(spark, data_dir))
    return datasets.bars_with_sentiment(series, inputs.headlines(spark, data_dir))


def engineered_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training set of indicators and sentiment, with the next close as the target.

    Scaling is fitted on the training rows only.
    """
    return training_sets.build_engineered_training_set(
        inputs.bars(spark, data_dir),
        inputs.headlines(spark, data_dir),
        scratch_folder(spark, "training-set"),
    )


def forest_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label complete bars with the close five bars ahead and split them chronologically."""
    return _load_labelled_bars(spark, data_dir).drop("test_position")


def scaler_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the scaling statistics, and return one row per ticker and feature."""
    labelled_bars = _load_labelled_bars(spark, data_dir)
    path = scratch_folder(spark, "scaling")
    return scaling_by_feature(
        training_sets.fit_and_save_scaling(labelled_bars, BAR_FEATURES, path)
    )


def scale_train_test_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the labelled bars with a single scaler fitted on the training rows of all tickers."""
    labelled_bars = _load_labelled_bars(spark, data_dir)
    scaling_stats = fit_scaling(
        labelled_bars.filter(in_split("train")), [*BAR_FEATURES, "target"], by=()
    )
    feature_columns = (datasets.scaled_column_name(name, "z") for name in BAR_FEATURES)
    scaled_bars = datasets.scale_features_and_target(
        labelled_bars, scaling_stats, BAR_FEATURES
    )
    return scaled_bars.select(*BAR_KEY, "split", *feature_columns, "target_scaled")


def scale_frame_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each ticker's prices, volume and sentiment to the range 0 to 1."""
    require_rows(
        filter_complete_bars(inputs.bars(spark, data_dir)),
        "the bars joined with sentiment",
    )
    return datasets.scale_numeric_columns(_load_bars_with_sentiment(spark, data_dir))


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled 30-bar sequences of scaled prices and sentiment, split chronologically."""
    bars_with_sentiment = _load_bars_with_sentiment(spark, data_dir)
    timesteps = sequence_steps(
        bars_with_sentiment, min_fit_samples=0, min_divisor=NOISE_FLOOR
    )
    return datasets.build_sequence_windows(timesteps)
