"""Incremental daily totals match a full recompute; each load reads only its own rows and dates."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, day, measured_work, rows, run_sql
from tickframe.jobs.sentiment_totals import SentimentTotals
from tickframe.operators.bars import nullable_close_series
from tickframe.operators.fusion import join_daily_scores_ffill
from tickframe.operators.sentiment import (
    daily_sentiment_from_totals,
    daily_sentiment,
    net_scores_from_totals,
)
from tickframe.plans import fusion_sql, inputs, news_sql
from tickframe.sources.generations import VersionedFolder
from tickframe.sources.tables import materialize


@pytest.fixture
def totals(spark, output):
    return SentimentTotals(spark, output)


def test_totals_match_full_recompute_after_late_duplicate_failed_and_compacted_loads(
    spark, awkward_dir, totals, monkeypatch
):
    def simulate_crash(*args):
        raise RuntimeError("simulated crash")

    headlines = inputs.headlines(spark, awkward_dir)
    assert totals.add(headlines.filter("headline_id % 3 = 0")) == 500
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated crash"
    ):
        patch.setattr(VersionedFolder, "point_to", simulate_crash)
        totals.add(headlines)
    batches = headlines.filter("headline_id >= 900"), headlines, headlines
    assert [totals.add(batch) for batch in batches] == [400, 600, 0]
    assert_same_rows(
        daily_sentiment_from_totals(totals.read()),
        run_sql(awkward_dir, news_sql.DAILY_SENTIMENT),
    )

    totals.compact()
    assert totals.add(headlines) == 0 and len(totals.loads.published()) == 1
    series = nullable_close_series(inputs.bars(spark, awkward_dir))
    forward_filled = join_daily_scores_ffill(
        series, net_scores_from_totals(totals.read())
    )
    assert_same_rows(
        forward_filled, run_sql(awkward_dir, fusion_sql.JOIN_SENTIMENT_CARRY)
    )


def test_incremental_load_reads_only_its_batch_and_keys_for_affected_dates(
    spark, totals
):
    headlines = spark.range(91 * 2000).select(
        F.col("id").alias("headline_id"),
        F.expr("concat('T', id % 7)").alias("ticker"),
        F.date_add(F.lit(day(0)), F.expr("int(id / 2000)")).alias("published_date"),
        *(
            F.expr(f"abs(sin(id + {i})) AS {name}")
            for i, name in enumerate(("neg", "neu", "pos"))
        ),
    )
    is_new = F.col("published_date") == day(90)
    is_late = F.col("headline_id") == 30_001
    totals.add(headlines.filter(~is_new & ~is_late))
    for condition, expected_added, max_rows_read in (
        (is_new, 2000, 12_000),
        (is_late, 1, 5000),
    ):
        batch = materialize(headlines.filter(condition), "delivery")
        with measured_work(spark) as metrics:
            assert totals.add(batch) == expected_added
        assert metrics["rows_read"] < max_rows_read
    expected = daily_sentiment(headlines.filter(F.col("published_date") >= day(15)))
    assert_same_rows(daily_sentiment_from_totals(totals.read(since=day(15))), expected)
