"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.skew import BROADCAST_LIMIT_CONF_KEY
from tickframe.sources.tables import small_table

# Mimic a large cluster by disabling broadcast joins and partition coalescing.
CLUSTER_LIKE_CONF = {
    BROADCAST_LIMIT_CONF_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row salt key size block bucket bytes digest kept keep_id class_id listed_id place quality "
    "n_words n_tokens epochs words ids start spans host prior payload date"
).split()

_SYLLABLES = "ka lo mi ren sut vé dor pli an tes ño gu bex il or".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic text from random pseudo-words, with punctuation and line breaks."""
    rng = random.Random(seed)
    parts = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for _ in range(num_words)
    ]
    return "".join(parts).rstrip(" ,.\n") + "."


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def documents(spark, rows) -> DataFrame:
    """Build a DataFrame from (id, text) or (id, text, source) rows.

    The result is coalesced to three partitions and includes the conflicting columns.
    """
    rows = [(*row, "web")[:3] for row in rows]
    df = small_table(spark, "doc_id long, text string, source string", rows)
    return with_conflicting_columns(df.coalesce(3))


def pages(spark, rows) -> DataFrame:
    df = small_table(spark, "page_id long, url string, html string", rows)
    return with_conflicting_columns(df.coalesce(3))


def make_external_warc_record(
    warc_type: str, record_id: int, block: bytes, digest: str
) -> bytes:
    """Build a synthetic WARC record as a third-party crawler might write it."""
    header = (
        f"WARC/1.0\r\nwarc-type: {warc_type}\r\nWARC-Record-ID: <urn:old:{record_id}>\r\n"
        f"WARC-Date: 2020-01-0{record_id}T00:00:00Z\r\n"
        f"WARC-Target-URI: http://example.org/{record_id}\r\n"
        f"WARC-Payload-Digest: sha1:{digest}\r\nContent-Type: application/http\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def group_by_destination(message_tables) -> dict[int, pa.Table]:
    """Simulate a shuffle by grouping messages on their destination (the ``stop`` column)."""
    messages = pa.concat_tables(message_tables)
    destinations = messages["stop"].unique().to_pylist()
    return {dest: messages.filter(pc.field("stop") == dest) for dest in destinations}


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "labels"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
