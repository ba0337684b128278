"""Tests that news index searches match a full archive scan and read only the required data."""

from datetime import date

import pytest

from tests.support import assert_same_rows, rows, run_sql
from tickframe.errors import MissingInputError
from tickframe.jobs import news_index
from tickframe.jobs.news_index import NewsIndex
from tickframe.plans import inputs, news_sql
from tickframe.sources import partitions


@pytest.fixture
def index(spark, output):
    return NewsIndex(spark, output)


def generate_articles(spark, start: int, end: int):
    """Generate synthetic articles that all contain "the", with three consecutive IDs per ticker."""
    return spark.range(start, end).selectExpr(
        "id AS article_id",
        "named_struct('outlet_name', 'The Example') AS outlet",
        "concat('the T', id DIV 3, ' ', md5(string(id))) AS title",
        "'the story' AS description",
        "'en' AS lang",
        "timestamp_ntz'2025-07-01' AS published_at",
    )


def test_index_is_consistent_after_failed_loads_repeated_loads_and_compaction(
    spark, awkward_dir, index, monkeypatch
):
    articles = inputs.articles(spark, awkward_dir)
    original_write = news_index.write_buckets
    expected = run_sql(awkward_dir, news_sql.INDEX_NEWS_ARCHIVE)

    def write_then_fail(*args):
        original_write(*args)
        raise RuntimeError("simulated crash")

    index.add(articles.filter("article_id % 3 = 1"))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated crash"
    ):
        patch.setattr(news_index, "write_buckets", write_then_fail)
        index.add(articles)
    assert index.add(articles.filter("article_id > 200")) > 0 < index.add(articles)
    assert index.add(articles) == 0 and len(index.loads.published()) == 3
    assert_same_rows(index.postings(), expected)
    index.compact(keep=1)
    assert len(index.loads.published()) == 2
    assert_same_rows(index.postings(), expected)

    monkeypatch.setattr(partitions, "LISTED_KEYS", 2)
    matches = index.search(inputs.watchlist(spark, awkward_dir))
    assert_same_rows(matches, run_sql(awkward_dir, news_sql.SEARCH_HEADLINES))


def test_search_rejects_missing_index_but_allows_empty_index(spark, index):
    with pytest.raises(MissingInputError, match="news index"):
        index.search(["T1"])
    assert index.add(generate_articles(spark, 0, 0)) == 0
    assert index.postings().count() == index.search(["T1"]).count() == 0
    index.add(generate_articles(spark, 0, 6))
    assert rows(index.search(["t1"]).select("article_id")) == [(3,), (4,), (5,)]
    assert index.search(["T1"], end=date(2025, 6, 30)).count() == 0
