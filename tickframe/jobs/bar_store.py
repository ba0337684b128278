"""Price history partitioned for queries by ticker and date range.

A provider's table is in download order, so every query needs a full scan. The store is partitioned
by ticker hash bucket, then by year. A query lists only the buckets of its tickers, and Spark prunes
the year partitions. Updates are merged copy-on-write: only the changed partitions are rewritten,
into a new version folder.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.columns import BAR_KEY
from tickframe.operators.bars import (
    Tickers,
    deduplicate_bars,
    filter_by_tickers,
    ticker_table,
    get_distinct_tickers,
)
from tickframe.operators.updates import VERSION, winning_versions
from tickframe.sources.folders import join_path, read_metadata_file, write_note
from tickframe.sources.generations import VersionedFolder
from tickframe.sources.partitions import (
    BUCKET,
    LISTED_KEYS,
    HashBuckets,
    list_partition_paths,
    partitioned_writer,
    read_folders,
)
from tickframe.sources.tables import BAR_SCHEMA, materialize, small_table

BAR_STORE = "bar_store"

# Target about 100 MB of Parquet per bucket. The minimum keeps pruning effective for small stores.
_TARGET_BARS_PER_BUCKET = 4_000_000
_MIN_BUCKETS = 16

_REPLACED_MARKER = "_replaced"
# Historical bars have null version columns, so any update from the feed supersedes them.
_VERSIONED_SCHEMA = f"{BAR_SCHEMA}, fetched_at timestamp_ntz, update_id bigint"

# (bucket, year). The partition count is bounded by buckets times years, regardless of row count.
_Partition = tuple[int, int]


def _partition_columns(buckets: HashBuckets) -> list[Column]:
    return [buckets.number(), F.year("trade_date").alias("year")]


def _partition_filter(partitions: Iterable[_Partition]) -> Column:
    buckets_by_year = defaultdict(list)
    for bucket, year in partitions:
        buckets_by_year[year].append(str(bucket))
    predicates = [
        f"year = {year} AND {BUCKET} IN ({','.join(ids)})"
        for year, ids in buckets_by_year.items()
    ]
    return F.expr(" OR ".join(predicates) or "false")


@dataclass(frozen=True)
class BarStore:
    """A snapshot of the store as of when it was opened, isolated from later writes and merges.

    ``folder`` is the base version with the full history. ``replaced`` maps each partition rewritten
    by a merge to the version folder that holds its current data.
    """

    spark: SparkSession
    folder: str
    buckets: HashBuckets
    replaced: Mapping[_Partition, str]

    @classmethod
    def write(
        cls, bars: DataFrame, root: str, buckets: int | None = None
    ) -> "BarStore":
        """Deduplicate the bars and publish them under ``root``.

        The bucket count is derived from the row count by default. Value columns missing from
        ``bars`` are read back as null.
        """
        min_bucket_counts = (
            [buckets]
            if buckets
            else [bars.count() // _TARGET_BARS_PER_BUCKET, _MIN_BUCKETS]
        )
        spark = bars.sparkSession
        bucketing = HashBuckets.at_least("ticker", *min_bucket_counts)
        with VersionedFolder(spark, root).publishing() as folder:
            writer = partitioned_writer(
                deduplicate_bars(bars), folder, _partition_columns(bucketing), BAR_KEY
            )
            writer.parquet(folder)
            bucketing.note_in(spark, folder)
        return cls(spark, folder, bucketing, {})

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "BarStore":
        base_folder, *merge_folders = VersionedFolder(spark, root).require(
            "the bar store"
        )
        replaced = {
            (bucket, year): merge_folder
            for merge_folder in merge_folders
            for bucket, year in json.loads(
                read_metadata_file(spark, join_path(merge_folder, _REPLACED_MARKER))
            )
        }
        return cls(
            spark, base_folder, HashBuckets.noted_in(spark, base_folder), replaced
        )

    @classmethod
    def merge(cls, updates: DataFrame, root: str) -> "BarStore":
        """Upsert the latest version of each updated bar into the store under ``root``.

        Only partitions present in ``updates`` are read, and only those with newer rows are
        rewritten. Row versions are stored, so batches may arrive late, twice or out of order. An
        earlier merge's folder is unpublished once all of its partitions have been superseded.
        """
        store = cls.open(updates.sparkSession, root)
        latest_updates = materialize(winning_versions(updates), "winning-versions")
        existing_bars = store._versions_in(store._partitions_of(latest_updates))
        stored_versions = existing_bars.filter("update_id IS NOT NULL")
        stored_versions = stored_versions.select(
            *BAR_KEY, F.struct(*VERSION).alias("known")
        )
        is_newer = F.col("known").isNull() | (F.struct(*VERSION) > F.col("known"))
        upserts = (
            latest_updates.join(stored_versions, list(BAR_KEY), "left")
            .filter(is_newer)
            .drop("known")
        )
        upserts = materialize(upserts, "newer-versions")
        if not (changed_partitions := store._partitions_of(upserts)):
            return store

        unchanged_bars = store._versions_in(changed_partitions).join(
            upserts, list(BAR_KEY), "anti"
        )
        live_folders = {
            store.folder,
            *(
                path
                for partition, path in store.replaced.items()
                if partition not in changed_partitions
            ),
        }
        versioned_folder = VersionedFolder(store.spark, root)
        partition_cols = _partition_columns(store.buckets)
        retained_folders = [
            folder for folder in versioned_folder.published() if folder in live_folders
        ]
        with versioned_folder.publishing(retained_folders) as folder:
            partitioned_writer(
                unchanged_bars.unionByName(upserts), folder, partition_cols, BAR_KEY
            ).parquet(folder)
            write_note(
                store.spark,
                join_path(folder, _REPLACED_MARKER),
                json.dumps(sorted(changed_partitions)),
            )
        return cls.open(store.spark, root)

    def _partitions_of(self, bars: DataFrame) -> set[_Partition]:
        return set(
            map(
                tuple,
                bars.select(_partition_columns(self.buckets)).distinct().collect(),
            )
        )

    def _scan(
        self,
        bucket_ids: Collection[int],
        rewritten: list[_Partition],
        predicate: Column,
    ) -> DataFrame:
        """Read the partitions of the given buckets that match ``predicate``.

        The ``rewritten`` partitions are read from their merge folders instead of the base folder.
        """
        bars = small_table(self.spark, _VERSIONED_SCHEMA)
        if paths := list_partition_paths(self.spark, self.folder, BUCKET, bucket_ids):
            reader = self.spark.read.schema(_VERSIONED_SCHEMA).option(
                "basePath", self.folder
            )
            bars = (
                reader.parquet(*paths)
                .filter(predicate & ~_partition_filter(rewritten))
                .drop(BUCKET, "year")
            )
        paths = [
            join_path(self.replaced[b, y], f"{BUCKET}={b}", f"year={y}")
            for b, y in rewritten
        ]
        return bars.unionByName(read_folders(self.spark, paths, _VERSIONED_SCHEMA))

    def _versions_in(self, partitions: set[_Partition]) -> DataFrame:
        rewritten = sorted(partitions & self.replaced.keys())
        return self._scan(
            {bucket for bucket, _ in partitions},
            rewritten,
            _partition_filter(partitions),
        )

    def read_buckets(
        self,
        bucket_ids: Iterable[int],
        start: date | None = None,
        end: date | None = None,
    ) -> DataFrame:
        """Read the bars in the given buckets from ``start`` (inclusive) to ``end`` (exclusive)."""
        bucket_ids, year_filter, date_filter = set(bucket_ids), F.lit(True), F.lit(True)
        rewritten = [
            (bucket, year) for bucket, year in self.replaced if bucket in bucket_ids
        ]
        if start is not None:
            year_filter = F.col("year") >= start.year
            date_filter = F.col("trade_date") >= start
            rewritten = [
                (bucket, year) for bucket, year in rewritten if year >= start.year
            ]
        if end is not None:
            last_year = (end - timedelta(days=1)).year
            year_filter = year_filter & (F.col("year") <= last_year)
            date_filter = date_filter & (F.col("trade_date") < end)
            rewritten = [
                (bucket, year) for bucket, year in rewritten if year <= last_year
            ]
        return (
            self._scan(bucket_ids, rewritten, year_filter)
            .filter(date_filter)
            .drop(*VERSION)
        )

    def read(self) -> DataFrame:
        return self.read_buckets(range(self.buckets.count))

    def select(
        self, tickers: Tickers, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Filter the stored bars like ``select_bars``, without the deduplication step."""
        bucket_ids = self.buckets.touched_by(ticker_table(self.spark, tickers))
        requested_tickers = (
            get_distinct_tickers(tickers, LISTED_KEYS)
            if isinstance(tickers, DataFrame)
            else tickers
        )
        return filter_by_tickers(
            self.read_buckets(bucket_ids, start, end), requested_tickers
        )
