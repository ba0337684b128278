"""Predefined queries over a data directory's ``documents`` and ``pages``, with default settings.

Where an operator returns text, token IDs or spans, these queries return a checksum instead, so the
results are small enough to store and compare across runs.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import (
    exact_dedup,
    language_id,
    mixing,
    near_dedup,
    packing,
    personal_data,
    quality,
    revisits,
    suffix_dedup,
    token_counts,
)
from tickframe.llm.corpus import read_documents, read_pages
from tickframe.llm.prefix_sums import Source
from tickframe.sources.folders import scratch_folder

STANDARD_WEIGHTS = (1, 2, 3)


def standard_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign weights to the sources in the given order, cycling through 1, 2, 3."""
    return dict(zip(sources, cycle(STANDARD_WEIGHTS)))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the ID and size of its exact-duplicate group."""
    return exact_dedup.exact_duplicates(read_documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated web archives, then read back and return the records."""
    archive_dir = scratch_folder(spark, "web-archives")
    captures = revisits.pages_to_captures(
        read_pages(spark, data_dir), datetime.now(UTC)
    )
    revisits.write_deduplicated(captures, archive_dir)
    return revisits.resolve_revisits(spark, archive_dir).drop("url")


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document token length, its quantile and what a cutoff at that length retains."""
    return token_counts.length_histogram(read_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, quality probability and whether it passes the filter."""
    return quality.score_quality(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its near-duplicate cluster."""
    return near_dedup.near_duplicates(read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in sequences that match the corpus's source mix."""
    return packing.pack_mixture(read_documents(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates an earlier one, and a digest of the remainder."""
    removed_bytes = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return suffix_dedup.remove_repeated_passages(
        read_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page, using a text model trained on the labelled documents."""
    model = language_id.fit_text_model(read_documents(spark, data_dir))
    return language_id.identify_languages(read_pages(spark, data_dir), model)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mixture."""
    return mixing.plan_mixture(read_documents(spark, data_dir), standard_weights)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, formatted as ``kind:start:end``.

    The per-type counts and ``base_sha256`` cover only unobfuscated spans. ``spans`` also includes
    the obfuscated ones, which are counted in ``n_disguised``.
    """

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_plain_spans(pii_type: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span.kind == pii_type)).cast(
            "long"
        )

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return personal_data.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            count_plain_spans(pii_type).alias(f"n_{pii_type}")
            for pii_type in personal_data.PII_TYPES
        ),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )
