"""Corpus table schemas and readers, and helpers for joining results back to the source rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.side_tables import lookup_by_input_file
from tickframe.operators.skew import fits_broadcast
from tickframe.session import get_parallelism
from tickframe.sources.tables import table_path

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGE_SCHEMA = "page_id bigint, url string, html string"
CONVERSATION_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Spark's default batches of thousands of rows suit short values. With full texts they use hundreds
# of megabytes per task, or gigabytes where long texts are clustered.
_TEXT_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "3500k",
}


def configure_text_batch_sizes(spark: SparkSession) -> None:
    """Set batch sizes suited to full texts, without overriding values already set on the session."""
    for key, value in _TEXT_BATCH_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table and apply ``configure_text_batch_sizes`` to the session."""
    configure_text_batch_sizes(spark)
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(
        table_path(spark, data_dir, "documents")
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``pages`` table and apply ``configure_text_batch_sizes`` to the session."""
    configure_text_batch_sizes(spark)
    return spark.read.schema(PAGE_SCHEMA).parquet(table_path(spark, data_dir, "pages"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``conversations`` table, which has one row per turn."""
    path = table_path(spark, data_dir, "conversations")
    return spark.read.schema(CONVERSATION_SCHEMA).parquet(path)


def null_to_empty(col_name: str) -> Column:
    """Replace nulls in a text column with empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def to_valid_utf8(col_name: str) -> Column:
    """Make a text column decodable in Python: nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(null_to_empty(col_name))


def id_as_long(col_name: str = "doc_id") -> Column:
    return F.col(col_name).cast("long").alias(col_name)


def wrap_in_row_struct(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct so their names cannot collide with ``extra_cols``.

    ``select("row.*")`` restores the original columns.
    """
    return docs.select(F.struct("*").alias("row"), *extra_cols)


def recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if the column exists, after ``text`` has changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its measured size fits; else joins shuffle it."""
    return F.broadcast(df) if fits_broadcast(df) else df


def filter_by_id(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Null-safe ``"semi"`` or ``"anti"`` join on ``doc_id`` against a materialized table of ids.

    The ids are broadcast if their measured size fits, and looked up through a side table otherwise.
    Only rows that are not read from files are ever shuffled.
    """
    lookup_df = ids_df.select(F.col("doc_id").alias("listed_id"))
    if fits_broadcast(lookup_df):
        lookup_df = F.broadcast(lookup_df)
    elif (
        entry := lookup_by_input_file(docs, ids_df.select("doc_id"), "doc_id")
    ) is not None:
        return docs.filter(entry.isNotNull() if how == "semi" else entry.isNull())
    return docs.join(lookup_df, docs["doc_id"].eqNullSafe(lookup_df["listed_id"]), how)


def left_join_by_key(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join wide rows to a materialized table with unique keys.

    Uses the same join strategies as ``filter_by_id``.
    """
    if fits_broadcast(lookup_df):
        lookup_df = F.broadcast(lookup_df)
    elif (entry := lookup_by_input_file(df, lookup_df, key)) is not None:
        return df.withColumns(
            {name: entry[name] for name in lookup_df.drop(key).columns}
        )
    return df.join(lookup_df, key, "left")


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join narrow rows with possibly skewed keys to a materialized table with one row per key.

    ``lookup_df`` is broadcast if its measured size fits. Otherwise ``df`` is salted by ``salt_by``,
    and each lookup row is replicated only for the salts in use, so the replicas never outnumber the
    rows of ``df``.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    num_salts = get_parallelism(df.sparkSession)
    salted = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    replicated = salted.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")
