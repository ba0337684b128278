"""Tests for computing a training set's rolling indicators after its final shuffle."""

import numpy as np

from tests.support import assert_same_rows, closes
from tickframe.operators.indicators import technical_indicators

RANDOM_WALK = 100 + np.random.default_rng(0).normal(size=120).cumsum()


def test_windows_last_does_not_change_indicator_values(spark):
    series = closes(spark, AAA=RANDOM_WALK, FLAT=[0] * 60, SHORT=RANDOM_WALK[:5])
    expected, actual = (
        technical_indicators(series, windows_last=enabled) for enabled in (False, True)
    )
    assert_same_rows(actual, expected, tolerance=0)
