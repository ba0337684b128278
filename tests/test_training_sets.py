"""Tests for labels, train/test splits, scaling and accuracy metrics."""

import pytest
from pyspark.sql import functions as F

from tests.support import bars, collect_column, rows
from tickframe.operators import datasets
from tickframe.operators.splits import count_after_holdout


def count_rows_by_split(df) -> dict:
    return dict(rows(df.groupBy("split").count()))


def test_count_after_holdout_is_exact_for_every_length(spark):
    train_counts = spark.range(3000).select(
        "id",
        *(count_after_holdout(F.col("id"), fraction) for fraction in (0.2, 0.1, 0.07))
    )
    assert sorted(rows(train_counts)) == [
        (n, 4 * n // 5, 9 * n // 10, 93 * n // 100) for n in range(3000)
    ]


def test_splits_one_year_of_bars_into_train_and_test(spark):
    labelled = datasets.label_and_split_bars(
        bars(spark, AAA=range(250), SHORT=range(6))
    )
    assert count_rows_by_split(labelled) == {"train": 196, "test": 49}
    assert collect_column(labelled.filter("target_in_test"), "target") == [
        196,
        197,
        198,
        199,
        200,
    ]
