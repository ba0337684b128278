"""Read and write CSV tables with headers, using options that round-trip text losslessly."""

from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickframe.columns import BAR_KEY
from tickframe.sources.folders import (
    join_path,
    list_names,
    overwrite_writer,
    require_path,
)
from tickframe.sources.partitions import (
    BUCKET,
    MONTH,
    HashBuckets,
    rebalance_and_sort,
    truncate_to_month,
)
from tickframe.sources.tables import small_table

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default for this option drops NUL characters inside quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable across tasks, so keep them small.
ROWS_PER_FILE = 1_000_000
# With a few years of history, this gives about one full file per month and bucket.
_ROWS_PER_BUCKET = 30_000_000


def _csv_writer(df: DataFrame, path: str) -> DataFrameWriter:
    return overwrite_writer(df, path).options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )


def write_csv_table(df: DataFrame, path: str) -> None:
    """Overwrite the table at ``path`` with one CSV file per task, each with a header."""
    _csv_writer(df, path).csv(path)


def _add_partition_columns(series: DataFrame, buckets: HashBuckets) -> DataFrame:
    return series.select("*", truncate_to_month("trade_date"), buckets.number())


def _partitioned_csv_writer(
    df: DataFrame, path: str, by_ticker: bool
) -> DataFrameWriter:
    if by_ticker:
        df = df.sortWithinPartitions(MONTH, BUCKET, *BAR_KEY)
    else:
        df = rebalance_and_sort(df, [MONTH, BUCKET], BAR_KEY)
    return _csv_writer(df, path).partitionBy(MONTH, BUCKET)


def write_csv_series(
    series: DataFrame,
    path: str,
    buckets: HashBuckets | None = None,
    by_ticker: bool = False,
) -> None:
    """Overwrite a time series table, partitioned by month and ticker bucket.

    Every file has a header and all input columns, and is sorted by ticker and date. Set
    ``by_ticker`` if the input is already hash-partitioned by ticker: each task then holds few
    buckets and writes its own files without a shuffle.
    """
    buckets = buckets or HashBuckets.at_least(
        "ticker", series.count() // _ROWS_PER_BUCKET
    )
    _partitioned_csv_writer(
        _add_partition_columns(series, buckets), path, by_ticker
    ).csv(path)
    buckets.note_in(series.sparkSession, path)


def _list_stored_partitions(
    spark: SparkSession, path: str, start_month: date
) -> Iterator[tuple[date, int]]:
    for month_dir in list_names(spark, path, f"{MONTH}=*"):
        if (month := date.fromisoformat(month_dir.partition("=")[2])) >= start_month:
            for bucket_dir in list_names(
                spark, join_path(path, month_dir), f"{BUCKET}=*"
            ):
                yield month, int(bucket_dir.partition("=")[2])


def refresh_csv_series(
    series: DataFrame, path: str, changes: DataFrame, by_ticker: bool = False
) -> None:
    """Update a ``write_csv_series`` table to match ``series`` using dynamic partition overwrite.

    ``changes`` holds each changed ``ticker`` and its ``first_change`` date. Only that ticker's
    bucket is rewritten, from that month onward. The partitions to rewrite depend only on
    ``changes``, so an interrupted refresh is safe to rerun. A table whose initial write never
    completed is rewritten in full.
    """
    spark = series.sparkSession
    if not (buckets := HashBuckets.noted_in(spark, path)):
        write_csv_series(series, path, by_ticker=by_ticker)
        return
    # At most one row per bucket, so this is safe to collect and broadcast.
    start_months = dict(
        changes.groupBy(buckets.number())
        .agg(F.min(truncate_to_month("first_change")))
        .collect()
    )
    if not start_months:
        return
    earliest_month = min(start_months.values())
    start_months_df = small_table(
        spark, f"{BUCKET} int, since date", list(start_months.items())
    )
    affected_rows = (
        _add_partition_columns(
            series.filter(F.col("trade_date") >= earliest_month), buckets
        )
        .join(F.broadcast(start_months_df), BUCKET)
        .filter(F.col(MONTH) >= F.col("since"))
        .drop("since")
    )
    writer = _partitioned_csv_writer(affected_rows, path, by_ticker)
    writer.option("partitionOverwriteMode", "dynamic").csv(path)
    # Dynamic overwrite skips partitions that no longer have any rows, so clear them explicitly.
    written_partitions = set(
        map(tuple, affected_rows.select(MONTH, BUCKET).distinct().collect())
    )
    for month, bucket in (
        set(_list_stored_partitions(spark, path, earliest_month)) - written_partitions
    ):
        if month >= start_months.get(bucket, date.max):
            stale_path = join_path(path, f"{MONTH}={month}", f"{BUCKET}={bucket}")
            write_csv_table(series.limit(0), stale_path)


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    description: str = "the CSV table",
) -> DataFrame:
    """Read a CSV file or folder whose header matches the schema's columns in order.

    Empty and malformed fields are read as null. Partition columns are not inferred from folders.
    """
    require_path(spark, path, description)
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False
    )
    return reader.option("recursiveFileLookup", True).csv(path)


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    schema: str,
    aliases: Mapping[str, str],
    description: str,
) -> DataFrame:
    """Read a CSV table, matching columns by header name or ``aliases`` rather than by position.

    Columns declared in ``schema`` use its types. All others are read as strings.
    """
    require_path(spark, path, description)
    declared_types = {
        field.name: field.dataType for field in StructType.fromDDL(schema)
    }
    headers = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    renames = {old: new for old, new in aliases.items() if new not in headers}
    fields = [
        StructField(
            header, declared_types.get(renames.get(header, header), StringType())
        )
        for header in headers
    ]
    return read_csv_table(
        spark, path, StructType(fields), description
    ).withColumnsRenamed(renames)
