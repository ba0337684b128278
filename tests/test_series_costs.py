"""Bars partitioned by ticker are deduplicated and labelled in a single shuffle."""

from tests.support import NAN, assert_same_rows, bars, get_physical_plan
from tickframe.operators.bars import complete_series
from tickframe.operators.datasets import label_and_split_bars


def test_complete_bars_are_labelled_in_one_shuffle(spark):
    unique_bars = bars(
        spark, AAA=[*range(20), None, NAN, *range(9)], BBB=range(12), SHORT=range(3)
    )
    history = unique_bars.unionByName(unique_bars)
    labelled = label_and_split_bars(complete_series(history, by_ticker=True))
    assert get_physical_plan(labelled).count("Exchange") == 1
    assert_same_rows(
        labelled, label_and_split_bars(complete_series(history)), tolerance=0
    )
