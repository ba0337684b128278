"""Daily sentiment totals, maintained incrementally instead of re-aggregated for every join.

Counts and sums are additive, so each load stores only the ``totals`` of its new headlines, plus
their keys in ``seen``. A duplicate has the same date as its original, so a load is deduplicated
only against the keys for its own dates. The totals therefore match a full aggregation of the
archive exactly, even with late-arriving and duplicate rows.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.sentiment import (
    DAY_KEY,
    HEADLINE_KEY,
    TOTALS_SCHEMA,
    merge_daily_totals,
    aggregate_daily_totals,
    deduplicate_scores,
)
from tickframe.sources.folders import join_path, scratch_scope
from tickframe.sources.generations import VersionedFolder
from tickframe.sources.partitions import (
    MONTH,
    truncate_to_month,
    list_partition_paths,
    partitioned_writer,
    read_folders,
)
from tickframe.sources.tables import materialize

log = logging.getLogger(__name__)

SENTIMENT_TOTALS = "sentiment_totals"

_TOTALS, _SEEN = "totals", "seen"
_SCHEMAS = {
    _TOTALS: TOTALS_SCHEMA,
    _SEEN: "ticker string, published_date date, headline_id bigint",
}


@dataclass(frozen=True)
class SentimentTotals:
    """The daily totals stored under ``root``. Join them to bars with ``fusion.join_daily_totals``."""

    spark: SparkSession
    root: str

    @property
    def loads(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.root)

    def add(self, headlines: DataFrame) -> int:
        """Add previously unseen scored headlines to the totals and return their count.

        Ids must be stable across batches. Rows with a null id, ticker or date are dropped. A load
        becomes visible only once it is complete, so an interrupted load can safely be rerun.
        """
        new_headlines = deduplicate_scores(headlines).dropna(subset=HEADLINE_KEY)
        if previous_loads := self.loads.published():
            seen_keys = self._seen_on_days_of(headlines, previous_loads)
            new_headlines = new_headlines.join(seen_keys, list(HEADLINE_KEY), "anti")
        with scratch_scope(self.spark, "sentiment-load"):
            new_headlines = materialize(new_headlines, "new-headlines")
            num_added = new_headlines.count()
            if num_added or not previous_loads:
                self._publish(
                    aggregate_daily_totals(new_headlines),
                    new_headlines.select(*HEADLINE_KEY),
                    previous_loads,
                )
        log.info("Added %d headlines to %s.", num_added, self.root)
        return num_added

    def compact(self, keep: int = 0) -> None:
        """Merge all loads after the first ``keep`` into one, so that readers open fewer files."""
        loads = self._required()
        if len(to_merge := loads[keep:]) > 1:
            totals = merge_daily_totals(self._whole(to_merge, _TOTALS))
            self._publish(totals, self._whole(to_merge, _SEEN), loads[:keep])

    def read(self, since: date | None = None) -> DataFrame:
        """Return ``aggregate_daily_totals`` of all added headlines, optionally from ``since`` on."""
        totals = self._whole(self._required(), _TOTALS)
        return merge_daily_totals(
            totals.filter(F.col("published_date") >= since) if since else totals
        )

    def _required(self) -> list[str]:
        return self.loads.require("the sentiment totals")

    def _whole(self, loads: list[str], table: str) -> DataFrame:
        return read_folders(
            self.spark, [join_path(load, table) for load in loads], _SCHEMAS[table]
        )

    def _seen_on_days_of(self, headlines: DataFrame, loads: list[str]) -> DataFrame:
        """Read the previously seen keys for the dates in ``headlines``.

        Months prune partitions and dates prune Parquet pages. Both lists are bounded by the
        calendar, so they are safe to collect.
        """
        dates = headlines.select(
            "published_date", truncate_to_month("published_date")
        ).dropna()
        month_by_date = dict(dates.distinct().collect())
        paths = [
            path
            for load in loads
            for path in list_partition_paths(
                self.spark, join_path(load, _SEEN), MONTH, month_by_date.values()
            )
        ]
        seen_keys = read_folders(self.spark, paths, _SCHEMAS[_SEEN])
        return seen_keys.filter(F.col("published_date").isin(list(month_by_date)))

    def _publish(
        self, totals: DataFrame, seen_keys: DataFrame, retained_loads: list[str]
    ) -> None:
        month = truncate_to_month("published_date")
        sort_columns = DAY_KEY[::-1]
        with self.loads.publishing(retained_loads) as load:
            for name, df in ((_TOTALS, totals), (_SEEN, seen_keys)):
                folder = join_path(load, name)
                partitioned_writer(df, folder, [month], sort_columns).parquet(folder)
