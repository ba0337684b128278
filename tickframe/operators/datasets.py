"""Build model-ready datasets: labelled rows, engineered features and sequences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.columns import BAR_KEY
from tickframe.functions.series import ticker_date_window, earlier
from tickframe.operators.fusion import CLASS_PRIOR, join_sentiment_net
from tickframe.operators.indicators import technical_indicators
from tickframe.operators.scaling import (
    NOISE_FLOOR,
    min_max_scaled,
    numeric_columns,
    standardized,
    with_scaling,
    with_series_range,
)
from tickframe.operators.splits import TEST_SHARE, split_train_test, with_target

# Input features for each model type, in the order the model expects them.
BAR_FEATURES = ("open_price", "high_price", "low_price", "volume", "close_price")
INDICATOR_FEATURES = (
    "sma_20",
    "sma_50",
    "rsi",
    "macd",
    "bb_upper",
    "bb_lower",
    "sentiment",
)
SEQUENCE_FEATURES = (
    "close_price",
    "high_price",
    "low_price",
    "open_price",
    "volume",
    "sentiment",
)

FORECAST_HORIZON = 5
SEQUENCE_LENGTH = 30


def scaled_column_name(feature: str, suffix: str) -> str:
    """Return a feature's scaled column name, e.g. ``close_z`` for ``close_price`` and ``z``."""
    return f"{feature.removesuffix('_price')}_{suffix}"


def label_and_split_bars(
    series: DataFrame,
    horizon: int = FORECAST_HORIZON,
    test_fraction: float = TEST_SHARE,
) -> DataFrame:
    """Add the close ``horizon`` bars ahead to complete bars as ``target``, then split by time.

    The last training labels are closes from the test period. ``target_in_test`` flags those rows
    so callers can drop them to avoid data leakage.
    """
    labelled_df = with_target(series.select(*BAR_KEY, *BAR_FEATURES), horizon)
    target_in_test = F.col("test_position").between(-horizon, -1)
    return split_train_test(labelled_df, test_fraction).withColumn(
        "target_in_test", target_in_test
    )


def labelled_indicators(
    series: DataFrame,
    headlines: DataFrame,
    horizon: int = 1,
    test_fraction: float = TEST_SHARE,
) -> DataFrame:
    """Build a train/test dataset of technical indicators and daily sentiment.

    Indicator warm-up rows are excluded. ``target`` is the close ``horizon`` bars ahead.
    """
    joined_df = join_sentiment_net(series, headlines, default=CLASS_PRIOR).drop(
        "headlines"
    )
    indicators_df = technical_indicators(joined_df, windows_last=True)
    labelled_df = split_train_test(with_target(indicators_df, horizon), test_fraction)
    return labelled_df.select(*BAR_KEY, "split", *INDICATOR_FEATURES, "target")


def scale_features_and_target(
    labelled_df: DataFrame, scaling_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add standardised features as ``NAME_z`` and the min-max scaled ``target_scaled``."""
    scaled_cols = {
        scaled_column_name(name, "z"): standardized(name) for name in features
    }
    return with_scaling(labelled_df, scaling_df).withColumns(
        {**scaled_cols, "target_scaled": min_max_scaled("target")}
    )


def bars_with_sentiment(series: DataFrame, headlines: DataFrame) -> DataFrame:
    """Return ``SEQUENCE_FEATURES`` for complete bars. Sentiment is 0 on days without news."""
    return join_sentiment_net(series, headlines).select(*BAR_KEY, *SEQUENCE_FEATURES)


def scale_numeric_columns(series: DataFrame) -> DataFrame:
    """Min-max scale each numeric column over its ticker's full series, as ``NAME_scaled``."""
    features = numeric_columns(series)
    scaled_cols = (
        min_max_scaled(name).alias(scaled_column_name(name, "scaled"))
        for name in features
    )
    return with_series_range(series, features, min_divisor=NOISE_FLOOR).select(
        *BAR_KEY, *scaled_cols
    )


def scaled_features() -> Column:
    """Return the min-max scaled ``SEQUENCE_FEATURES`` as an array. Needs a ``scaling`` column."""
    return F.array(*map(min_max_scaled, SEQUENCE_FEATURES))


def build_sequence_windows(
    timesteps_df: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Collect the ``features`` of the preceding ``length`` rows for each row, oldest first.

    The current row's first feature is the ``target``. Sliding windows are built after the shuffle,
    so each row is sent over the network only once.
    """
    lookback_window = ticker_date_window().rowsBetween(-length, -1)
    return timesteps_df.select(
        *BAR_KEY,
        earlier("trade_date", length).alias("first_date"),
        "split",
        F.collect_list("features").over(lookback_window).alias("feature_rows"),
        F.col("features")[0].alias("target"),
    ).filter(F.col("first_date").isNotNull())
