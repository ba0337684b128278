"""A persistent inverted index of the news archive, built incrementally.

Each load is a generation with two tables: ``postings`` (one row per term and article, bucketed by
term) and ``titles`` (one row per article, bucketed by id). A search reads only the buckets for its
terms and the matching articles, so its cost scales with the result size, not the archive size.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.bars import Tickers
from tickframe.operators.news import (
    MENTION_COUNTS,
    english_articles,
    term_postings,
    ticker_terms,
)
from tickframe.operators.skew import join_lookup
from tickframe.sources.folders import join_path
from tickframe.sources.generations import VersionedFolder
from tickframe.sources.partitions import (
    HashBuckets,
    read_folders,
    read_matching_buckets,
    write_buckets,
)
from tickframe.sources.tables import materialize

log = logging.getLogger(__name__)

NEWS_INDEX = "news_index"

_POSTINGS, _TITLES = "postings", "titles"
_SCHEMAS = {
    _POSTINGS: (
        "term string, article_id bigint, published_date date, title_mentions int, "
        "description_mentions int"
    ),
    _TITLES: "article_id bigint, headline string, published_date date, outlet_name string",
}

# Both values yield buckets of a few tens of megabytes.
_ARTICLES_PER_TERM_BUCKET = 200_000
_ARTICLES_PER_TITLE_BUCKET = 1_000_000
_MIN_BUCKETS = 8


@dataclass(frozen=True)
class NewsIndex:
    """The index stored under ``root``. Results do not depend on how articles are split into loads."""

    spark: SparkSession
    root: str

    @property
    def loads(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.root)

    def add(self, articles: DataFrame) -> int:
        """Index the ``english_articles`` that are not yet indexed and return their count.

        Only ids within the incoming id range are read from previous loads. A load becomes visible
        only once it is complete, so an interrupted load can safely be rerun.
        """
        previous_loads = self.loads.published()
        english_df = english_articles(articles)
        new_articles = english_df.dropDuplicates(["article_id"])
        if previous_loads:
            id_range = english_df.agg(F.min("article_id"), F.max("article_id")).first()
            indexed = self._whole(previous_loads, _TITLES).filter(
                F.col("article_id").between(*id_range)
            )
            new_articles = new_articles.join(indexed, "article_id", "anti")
        num_added = new_articles.count()
        if num_added or not previous_loads:
            self._publish(
                term_postings(new_articles),
                new_articles.drop("description"),
                num_added,
                previous_loads,
            )
        log.info("Added %d articles to %s.", num_added, self.root)
        return num_added

    def compact(self, keep: int = 0) -> None:
        """Merge all loads after the first ``keep`` into one, so that searches open fewer files."""
        loads = self._required()
        if len(to_merge := loads[keep:]) > 1:
            titles = self._whole(to_merge, _TITLES)
            self._publish(
                self._whole(to_merge, _POSTINGS), titles, titles.count(), loads[:keep]
            )

    def postings(self) -> DataFrame:
        """Return all postings, one row per term and article containing it."""
        return self._whole(self._required(), _POSTINGS)

    def search(
        self, tickers: Tickers, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Return ``search_headlines`` results for articles from ``start`` to ``end``, inclusive."""
        loads = self._required()
        query_terms = ticker_terms(self.spark, tickers)
        postings = self._matching(loads, _POSTINGS, query_terms.select("term"))
        if start is not None:
            postings = postings.filter(F.col("published_date") >= start)
        if end is not None:
            postings = postings.filter(F.col("published_date") <= end)
        hits = materialize(
            join_lookup(postings.drop("published_date"), query_terms, ["term"]), "hits"
        )
        titles = self._matching(loads, _TITLES, hits.select("article_id"))
        return hits.join(titles, "article_id").select(
            "ticker", *titles.columns, *MENTION_COUNTS
        )

    def _required(self) -> list[str]:
        return self.loads.require("the news index")

    def _whole(self, loads: list[str], table: str) -> DataFrame:
        return read_folders(
            self.spark, [join_path(load, table) for load in loads], _SCHEMAS[table]
        )

    def _matching(self, loads: list[str], table: str, keys: DataFrame) -> DataFrame:
        return read_matching_buckets(
            keys, [join_path(load, table) for load in loads], _SCHEMAS[table]
        )

    def _publish(
        self,
        postings: DataFrame,
        titles: DataFrame,
        articles: int,
        retained_loads: list[str],
    ) -> None:
        def make_buckets(key: str, articles_per_bucket: int) -> HashBuckets:
            return HashBuckets.at_least(
                key, articles // articles_per_bucket, _MIN_BUCKETS
            )

        with self.loads.publishing(retained_loads) as load:
            term_buckets = make_buckets("term", _ARTICLES_PER_TERM_BUCKET)
            write_buckets(
                postings, join_path(load, _POSTINGS), term_buckets, "article_id"
            )
            id_buckets = make_buckets("article_id", _ARTICLES_PER_TITLE_BUCKET)
            write_buckets(titles, join_path(load, _TITLES), id_buckets)
