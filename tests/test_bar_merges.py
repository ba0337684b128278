"""Tests that partition-level upserts into the bar store match a full rebuild."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import bars, collect_column, day
from tickframe.jobs import bar_store
from tickframe.jobs.bar_store import BarStore
from tickframe.operators.bars import select_bars
from tickframe.operators.indicators import technical_indicators
from tickframe.sources.generations import VersionedFolder
from tickframe.sources.tables import read_table
from tickframe.streaming import prices


def make_bar_update(spark, ticker: str, offset: int, close: float | None, hour: int):
    """Build a single-bar update, using the fetch hour as its ``update_id``."""
    fetched_at = F.lit(datetime(2026, 1, 1, hour).isoformat()).cast("timestamp_ntz")
    columns = {"trade_date": F.lit(day(offset)), "update_id": F.lit(hour).cast("long")}
    return bars(spark, **{ticker: [close]}).withColumns(
        {**columns, "fetched_at": fetched_at}
    )


def test_correction_reads_and_writes_only_one_partition(spark, output):
    store = BarStore.write(
        bars(spark, **{f"T{i}": [1] * 800 for i in range(8)}), output, buckets=4
    )
    correction = make_bar_update(spark, "T3", 400, 2, hour=1)
    [bucket] = store.buckets.touched_by(correction)
    target_partition = (f"bucket={bucket}", "year=2025")
    # Corrupt the other partitions so that reading any of them fails.
    for path in Path(store.folder).glob("*/*/part-*"):
        if path.parts[-3:-1] != target_partition:
            path.write_bytes(b"not Parquet")
    merged = BarStore.merge(correction, output)
    [merge_dir] = merged.replaced.values()
    assert [path.parts[-3:-1] for path in Path(merge_dir).glob("*/*/part-*")] == [
        target_partition
    ]
    year_df = merged.select(["T3"], date(2025, 1, 1), date(2026, 1, 1))
    assert collect_column(year_df, "close_price") == [1] * 34 + [2] + [1] * 330


def test_stale_update_is_ignored_and_superseded_merge_is_unpublished(spark, output):
    BarStore.write(bars(spark, AAA=[1, 1]), output)
    first = BarStore.merge(make_bar_update(spark, "AAA", 1, 2, hour=5), output)
    assert BarStore.merge(make_bar_update(spark, "AAA", 1, 3, hour=4), output) == first
    BarStore.merge(make_bar_update(spark, "NEW", 400, 4, hour=6), output)
    last = BarStore.merge(make_bar_update(spark, "AAA", 0, None, hour=7), output)
    assert collect_column(last.read(), "close_price") == [None, 2, 4]
    assert VersionedFolder(spark, output).superseded() == list(first.replaced.values())
    assert collect_column(first.read(), "close_price") == [1, 2]


def test_failed_merge_leaves_store_unchanged_and_empty_store_accepts_updates(
    spark, output, monkeypatch
):
    def fail(*args):
        raise OSError("planted")

    empty_store = BarStore.write(bars(spark), output)
    update = make_bar_update(spark, "AAA", 0, 2, hour=1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="planted"):
        patch.setattr(bar_store, "write_note", fail)
        BarStore.merge(update, output)
    assert BarStore.merge(update.limit(0), output) == empty_store
    assert collect_column(BarStore.merge(update, output).read(), "close_price") == [2]
