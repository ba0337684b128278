"""Deduplicated WARC archives: each payload is stored once, and later captures become revisits.

Only headers are shuffled. They are partially aggregated per task and shuffled by payload digest, to
select the original of each payload and to join the revisits to it. Payloads are written directly
from the scan to the archives, regardless of the number of revisits.

A capture has a ``page_id``, a ``url``, an ISO 8601 ``date``, an ``http_head`` and a ``payload``.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.corpus import (
    left_join_by_key,
    broadcast_if_small,
    skew_safe_join,
    id_as_long,
    null_to_empty,
)
from tickframe.llm.warc_files import read_records, build_warc_record, write_records
from tickframe.sources.tables import materialize

# Below this size, a revisit record would be larger than the payload it replaces.
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADER_COLUMNS = ("record_id", "page_id", "url", "date")


def pages_to_captures(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Convert ``page_id``, ``url`` and ``html`` rows to UTF-8 captures; null HTML becomes empty."""
    payload = null_to_empty("html").cast("binary")
    return pages.select(
        id_as_long("page_id"),
        "url",
        F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.format_string(_HTTP_HEADER_TEMPLATE, F.octet_length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )


def _deterministic_record_id() -> Column:
    """Derive a UUID from the capture's fields, so that task retries write the same ID."""
    digest = F.sha2(
        F.to_json(F.struct("page_id", "url", "date", "payload_digest")), 256
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _first_capture_per_digest(headers: DataFrame) -> DataFrame:
    """Return the earliest capture's header and the number of ``copies`` per ``payload_digest``."""
    sort_key = F.struct(
        "date", F.isnull("page_id").alias("no_id"), "page_id", "record_id", "url"
    )
    return headers.groupBy("payload_digest").agg(
        F.min(sort_key).alias("original"), F.count("*").alias("copies")
    )


def write_deduplicated(
    captures: DataFrame, folder: str, min_bytes: int = MIN_REVISIT_BYTES
) -> None:
    """Write one WARC record per capture, with newly generated headers, to a new or empty folder.

    Among captures that share a payload of at least ``min_bytes``, the earliest is written as a
    response, with ties broken by the smallest ID. The others are revisits that refer to it.

    Null payloads are treated as empty, and long payloads are not truncated. Null IDs sort last. A
    null ID, URL or date is omitted from the header. Duplicate rows are written as identical
    records. Empty input produces a folder with no archives.
    """
    content_cols = [
        F.coalesce(name, F.lit(b"")).alias(name) for name in ("http_head", "payload")
    ]
    captures = captures.select(id_as_long("page_id"), "url", "date", *content_cols)
    captures = captures.withColumn("payload_digest", F.sha2("payload", 256))
    captures = captures.withColumn("record_id", _deterministic_record_id())

    large_captures = captures.filter(F.octet_length("payload") >= min_bytes)
    headers = materialize(
        large_captures.select(*_HEADER_COLUMNS, "payload_digest"), "capture-headers"
    )
    originals = materialize(
        _first_capture_per_digest(headers).filter("copies > 1").drop("copies"),
        "shared-payloads",
    )
    resolved = skew_safe_join(headers, originals, ["payload_digest"], "record_id")
    revisits = resolved.filter("record_id != original.record_id").select(
        "record_id", "original"
    )
    revisits = materialize(revisits.distinct(), "revisits")

    is_revisit = F.col("original").isNotNull()
    block = F.when(is_revisit, F.col("http_head")).otherwise(
        F.concat("http_head", "payload")
    )
    is_http = F.octet_length("http_head") > 0
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE_URI),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.col("original.date"),
        "WARC-Truncated": F.when(is_revisit, "length"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "payload_digest"),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.when(is_http, "application/http; msgtype=response"),
    }
    blocks = left_join_by_key(captures, revisits, "record_id").withColumn(
        "block", block
    )
    write_records(
        blocks.select(build_warc_record(fields, F.col("block")).alias("record")), folder
    )


def _read_responses_and_revisits(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records. ``stated_digest`` keeps the archive's own format."""
    get_field = F.col("fields").getItem
    return (
        read_records(spark, folder)
        .filter(get_field("warc-type").isin("response", "revisit"))
        .select(
            get_field("warc-record-id").alias("record_id"),
            get_field("page-id").try_cast("long").alias("page_id"),
            get_field("warc-target-uri").alias("url"),
            get_field("warc-date").alias("date"),
            get_field("warc-type").alias("record_type"),
            get_field("warc-payload-digest").alias("stated_digest"),
            "http_head",
            "payload",
        )
    )


def _join_to_responses(
    records: DataFrame, revisits: DataFrame, *columns: str
) -> DataFrame:
    """Join materialized revisits to ``columns`` of the earliest response with the same digest."""
    digests = materialize(
        revisits.select("stated_digest").distinct(), "revisited-digests"
    )
    responses = records.filter("record_type = 'response'")
    responses = responses.join(broadcast_if_small(digests), "stated_digest", "semi")
    sort_key = F.struct("date", F.isnull("page_id").alias("no_id"), "page_id", *columns)
    originals = responses.groupBy("stated_digest").agg(
        F.min(sort_key).alias("original")
    )
    originals = materialize(originals, "revisited-responses")
    return skew_safe_join(revisits, originals, ["stated_digest"], "record_id", "left")


def resolve_revisits(spark: SparkSession, folder: str) -> DataFrame:
    """List the responses and revisits in a folder of archives, scanning the files once.

    Returns ``page_id``, the ``payload_bytes`` and SHA-256 ``payload_digest`` computed from the full
    payload, ``record_type``, the ID that a revisit ``refers_to``, and ``url``. If a revisit's
    response is not in the folder, all columns derived from the response are null.
    """
    metrics = {"payload_bytes": F.octet_length("payload").cast("long")}
    metrics["payload_digest"] = F.sha2("payload", 256)
    with_metrics = (
        _read_responses_and_revisits(spark, folder)
        .withColumns(metrics)
        .drop("http_head", "payload")
    )
    headers = materialize(with_metrics, "record-headers")
    revisits = _join_to_responses(
        headers, headers.filter("record_type = 'revisit'"), *metrics
    )
    original_metrics = {name: F.col("original")[name] for name in metrics}
    revisits = revisits.withColumns(
        original_metrics | {"refers_to": F.col("original.page_id")}
    )
    records = headers.filter("record_type = 'response'").unionByName(revisits, True)
    return records.select("page_id", *metrics, "record_type", "refers_to", "url")


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read captures from a folder of archives, restoring each revisit's payload from its response.

    The payload is null if that response is missing. To deduplicate existing archives, pass the
    captures with non-null payloads to ``write_deduplicated``.
    """
    records = _read_responses_and_revisits(spark, folder)
    revisits = materialize(records.filter("record_type = 'revisit'"), "revisit-records")
    restored = _join_to_responses(records, revisits, "payload")
    restored = restored.withColumn("payload", F.col("original.payload")).drop(
        "original"
    )
    captures = records.filter("record_type = 'response'").unionByName(restored)
    return captures.select("page_id", "url", "date", "http_head", "payload")
