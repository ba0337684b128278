"""Schemas and readers for the Parquet input tables, and helpers for intermediate tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tickframe.session import get_parallelism
from tickframe.sources.folders import (
    exists,
    join_path,
    overwrite_writer,
    require_path,
    scratch_folder,
    get_shared_folder,
)

BAR_SCHEMA = (
    "ticker string, trade_date date, open_price double, high_price double, low_price double, "
    "close_price double, adj_close double, volume bigint"
)
LINE_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "watchlist": "ticker string, company string",
    "daily_bars": BAR_SCHEMA,
    "bar_updates": f"update_id bigint, {BAR_SCHEMA}, fetched_at timestamp_ntz",
    "price_file_lines": LINE_SCHEMA,
    "flat_file_lines": LINE_SCHEMA,
    "articles": (
        "article_id bigint, outlet struct<slug: string, outlet_name: string>, title string, "
        "description string, url string, lang string, published_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "headline_scores": (
        "headline_id bigint, headline string, neg double, neu double, pos double, "
        "ticker string, published_at timestamp_ntz"
    ),
    "market_sentiment": "score_date date, sentiment double",
    "token_weights": "token string, neg_weight double, neu_weight double, pos_weight double",
}

_BATCH_BYTES_PER_TASK = 128 * 1024 * 1024


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return exists(spark, join_path(data_dir, f"{name}.parquet"))


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of input table ``NAME.parquet``, which must be an existing file or folder."""
    path = join_path(data_dir, f"{name}.parquet")
    require_path(spark, path, f"the {name} table")
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(spark, data_dir, name))


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader that ingests every new file, in micro-batches sized for the cluster."""
    return spark.readStream.options(
        maxBytesPerTrigger=get_parallelism(spark) * _BATCH_BYTES_PER_TASK,
        # By default, Spark ignores new files with a timestamp over a week older than the latest.
        maxFileAge="36500d",
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream, including both existing and newly added files."""
    path = table_path(spark, data_dir, name)
    reader = file_stream_reader(spark).schema(SCHEMAS[name])
    # File streams treat a plain path as a folder, whereas a glob can also match a single file.
    return reader.parquet(path.removesuffix("parquet") + "{parquet}")


def save_table(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Overwrite a Parquet table and read it back, so downstream steps do not recompute it."""
    overwrite_writer(df, path).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_table(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Read a table that ``save_table`` wrote in an earlier run."""
    require_path(spark, path, description)
    return spark.read.parquet(path)


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Truncate lineage by writing a table to the shared folder, where it survives executor loss."""
    return save_table(df, scratch_folder(df.sparkSession, label), compression)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate lineage like ``materialize``, but preserve partitioning and row order."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def small_table(
    spark: SparkSession, schema: str, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small or empty local relation, which has size statistics and needs no Spark task."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
