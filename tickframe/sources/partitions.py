"""Partitioned Parquet tables, laid out so that lookups list and read only a few partitions.

Tickers, terms and IDs are too high-cardinality to partition by, so keys are hashed into buckets.
Large lookups collect bucket IDs to the driver rather than the full key set. Files are sorted and
use small pages, so selective lookups also skip most of the data within each bucket.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tickframe.sources.folders import (
    join_path,
    list_names,
    overwrite_writer,
    read_metadata_file,
    write_note,
)
from tickframe.sources.tables import small_table

BUCKET, MONTH = "bucket", "month"
MAX_BUCKETS = 2**16

# Lookups with up to this many keys also push down an IN filter to skip row groups and pages.
LISTED_KEYS = 2_000

_BUCKET_METADATA_FILE = "_buckets"
_PAGE_ROWS = 1_000


@dataclass(frozen=True)
class HashBuckets:
    """A spec for hashing the ``key`` column into ``count`` buckets, with ``bucketBy`` bucket IDs.

    The count is a power of two, so each bucket maps to exactly one bucket of any coarser layout.
    """

    key: str
    count: int

    def __post_init__(self) -> None:
        if not 1 <= self.count <= MAX_BUCKETS or self.count.bit_count() != 1:
            raise ValueError(
                f"Buckets number a power of two up to {MAX_BUCKETS}: {self.count}."
            )

    @classmethod
    def at_least(cls, key: str, *min_counts: int) -> "HashBuckets":
        """Return the smallest spec that satisfies all ``min_counts``, capped at ``MAX_BUCKETS``."""
        return cls(key, min(1 << (max(*min_counts, 1) - 1).bit_length(), MAX_BUCKETS))

    @classmethod
    def noted_in(cls, spark: SparkSession, folder: str) -> "HashBuckets | None":
        metadata = read_metadata_file(spark, join_path(folder, _BUCKET_METADATA_FILE))
        return cls(**json.loads(metadata)) if metadata.endswith("}") else None

    def note_in(self, spark: SparkSession, folder: str) -> None:
        write_note(
            spark, join_path(folder, _BUCKET_METADATA_FILE), json.dumps(asdict(self))
        )

    def number(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(self.count)).alias(BUCKET)

    def touched_by(self, rows: DataFrame) -> list[int]:
        """Return the sorted, distinct bucket IDs for the keys in ``rows``."""
        return sorted(
            row[BUCKET] for row in rows.select(self.number()).distinct().collect()
        )


def truncate_to_month(day: str) -> Column:
    """Truncate a date column to the first day of its month, for use as a partition column."""
    return F.trunc(day, "month").alias(MONTH)


def rebalance_and_sort(
    rows: DataFrame, partition_cols: Sequence[str], sort_cols: Sequence[str]
) -> DataFrame:
    """Rebalance by the partition columns to reduce the file count, then sort within partitions.

    Adaptive query execution splits partitions too large for one task, such as those with a hot key.
    """
    return rows.hint("rebalance", *partition_cols).sortWithinPartitions(
        *partition_cols, *sort_cols
    )


def partitioned_writer(
    rows: DataFrame,
    folder: str,
    partition_exprs: Sequence[Column],
    sort_cols: Sequence[str],
) -> DataFrameWriter:
    """Return a writer with one partition level for each aliased expression."""
    with_partitions_df = rows.select("*", *partition_exprs)
    partition_cols = with_partitions_df.columns[len(rows.columns) :]
    writer = overwrite_writer(
        rebalance_and_sort(with_partitions_df, partition_cols, sort_cols), folder
    ).partitionBy(*partition_cols)
    return writer.option("parquet.page.row.count.limit", _PAGE_ROWS)


def write_buckets(
    rows: DataFrame, folder: str, buckets: HashBuckets, *extra_sort_cols: str
) -> None:
    """Write a hash-bucketed table and its bucket metadata for ``read_matching_buckets``."""
    partitioned_writer(
        rows, folder, [buckets.number()], [buckets.key, *extra_sort_cols]
    ).parquet(folder)
    buckets.note_in(rows.sparkSession, folder)


def list_partition_paths(
    spark: SparkSession, folder: str, column: str, values: Iterable
) -> list[str]:
    """Return existing partition paths for ``values``, or the table root if it is unpartitioned."""
    names = list_names(spark, folder)
    requested_names = {f"{column}={value}" for value in values}
    if requested_names and any(name.startswith("part-") for name in names):
        return [folder]
    return [join_path(folder, name) for name in names if name in requested_names]


def read_folders(spark: SparkSession, folders: Sequence[str], schema: str) -> DataFrame:
    """Read zero or more table or partition folders, without the partition columns."""
    if not folders:
        return small_table(spark, schema)
    return (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*folders)
    )


def read_matching_buckets(
    keys_df: DataFrame, folders: Sequence[str], schema: str
) -> DataFrame:
    """Read a superset of the rows matching ``keys_df`` from tables written by ``write_buckets``.

    ``keys_df`` must contain only the bucket key column. Bucket counts may differ between tables.
    """
    spark, [key] = keys_df.sparkSession, keys_df.columns
    finest_buckets = HashBuckets(key, MAX_BUCKETS)
    key_rows = (
        keys_df.distinct().select(key, finest_buckets.number()).take(LISTED_KEYS + 1)
    )
    use_key_filter = len(key_rows) <= LISTED_KEYS
    bucket_ids = (
        [row[BUCKET] for row in key_rows]
        if use_key_filter
        else finest_buckets.touched_by(keys_df)
    )
    paths = []
    for folder in folders:
        num_buckets = HashBuckets.noted_in(spark, folder).count
        paths += list_partition_paths(
            spark, folder, BUCKET, (bucket_id % num_buckets for bucket_id in bucket_ids)
        )
    df = read_folders(spark, paths, schema)
    return (
        df.filter(F.col(key).isin([row[key] for row in key_rows]))
        if use_key_filter
        else df
    )
