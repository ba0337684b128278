"""A single MLlib random forest trained across all tickers, on data scaled per ticker."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.columns import BAR_KEY
from tickframe.models.forest import ForestSettings
from tickframe.models.per_ticker import repartition_by_ticker
from tickframe.operators.datasets import scaled_column_name
from tickframe.operators.scaling import unscaled
from tickframe.sources.tables import small_table

# Limit the depth: each tree level needs a full pass over the data, and trees are sent to every task.
POOLED_FOREST_SETTINGS = ForestSettings(max_depth=6)
IMPORTANCE_SCHEMA = "feature string, train_rows bigint, importance double, place int"

_MAX_BINS = 64


def fit_pooled_forest(
    train_df: DataFrame,
    features: Sequence[str],
    settings: ForestSettings = POOLED_FOREST_SETTINGS,
) -> PipelineModel:
    """Fit ``target_scaled`` on the standardised features from ``scale_features_and_target``."""
    if settings.max_depth is None:
        raise ValueError("A pooled forest needs a max_depth.")
    input_cols = [scaled_column_name(name, "z") for name in features]
    forest = RandomForestRegressor(
        labelCol="target_scaled",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=_MAX_BINS,
        featureSubsetStrategy="all",
        seed=settings.seed,
    )
    # Bootstrap sampling depends on row order. Sort so lost partitions recompute deterministically.
    sorted_df = repartition_by_ticker(train_df).sortWithinPartitions(*BAR_KEY)
    pipeline = Pipeline(
        stages=[VectorAssembler(inputCols=input_cols, outputCol="features"), forest]
    )
    return pipeline.fit(sorted_df)


def predict_prices(scaled_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Return ``actual`` and ``predicted`` targets on each ticker's original price scale."""
    target_stats = F.col("scaling")["target"]
    price = unscaled("prediction", "target")
    # Leaf values are means of training targets, so only rounding error can exceed the training max.
    upper_bound = F.when(
        target_stats["max_value"] > target_stats["min_value"], target_stats["max_value"]
    )
    return model.transform(scaled_df).select(
        *BAR_KEY,
        F.col("target").alias("actual"),
        F.least(price, upper_bound).alias("predicted")
    )


def feature_importance(
    train_df: DataFrame,
    features: Sequence[str],
    settings: ForestSettings = POOLED_FOREST_SETTINGS,
) -> DataFrame:
    """Fit a forest and rank the features by importance (share of squared-error reduction)."""
    train_count, ranking = train_df.count(), []
    if train_count:
        importances = (
            fit_pooled_forest(train_df, features, settings)
            .stages[-1]
            .featureImportances
        )
        pairs = zip(features, importances.toArray().tolist())
        ranking = sorted(pairs, key=lambda pair: (-pair[1], pair[0]))
    rows = [
        (name, train_count, importance, rank)
        for rank, (name, importance) in enumerate(ranking, 1)
    ]
    return small_table(train_df.sparkSession, IMPORTANCE_SCHEMA, rows)
