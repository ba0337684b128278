"""Build model inputs and save their fitted scaling parameters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickframe.columns import BAR_KEY
from tickframe.operators.bars import close_series
from tickframe.operators.datasets import (
    INDICATOR_FEATURES,
    scaled_column_name,
    labelled_indicators,
    scale_features_and_target,
)
from tickframe.operators.fusion import build_market_features
from tickframe.operators.scaling import NOISE_FLOOR, fit_scaling
from tickframe.operators.splits import in_split
from tickframe.sources.flat_files import read_flat_files
from tickframe.sources.folders import join_path
from tickframe.sources.sentiment_files import read_market_scores
from tickframe.sources.tables import save_table

INDICATOR_SCALING = "indicator_scaling"


def fused_features(
    spark: SparkSession, price_path: str, sentiment_path: str
) -> DataFrame:
    """Join flat price files with a CSV of daily market scores and add three lags of each."""
    return build_market_features(
        read_flat_files(spark, price_path), read_market_scores(spark, sentiment_path)
    )


def fit_and_save_scaling(
    labelled_df: DataFrame, features: Sequence[str], path: str, min_divisor: float = 0.0
) -> DataFrame:
    """Fit per-ticker feature and target scaling on the training split, and save the parameters."""
    train_df = labelled_df.filter(in_split("train"))
    return save_table(
        fit_scaling(train_df, [*features, "target"], min_divisor=min_divisor), path
    )


def build_engineered_training_set(
    bars: DataFrame, headlines: DataFrame, output: str
) -> DataFrame:
    """Build standardised indicator and sentiment features, split chronologically.

    The target is the next close. The unscaled rows are saved as ``labelled_indicators`` and the
    scaling parameters as ``indicator_scaling``.
    """
    labelled_df = save_table(
        labelled_indicators(close_series(bars), headlines),
        join_path(output, "labelled_indicators"),
    )
    scaling_params = fit_and_save_scaling(
        labelled_df,
        INDICATOR_FEATURES,
        join_path(output, INDICATOR_SCALING),
        NOISE_FLOOR,
    )
    feature_columns = (scaled_column_name(name, "z") for name in INDICATOR_FEATURES)
    scaled_df = scale_features_and_target(
        labelled_df, scaling_params, INDICATOR_FEATURES
    )
    return scaled_df.select(
        *BAR_KEY, "split", *feature_columns, "target", "target_scaled"
    )
