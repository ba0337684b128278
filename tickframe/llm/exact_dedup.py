"""Deduplicate documents by exact text match, shuffling only the candidate duplicates.

Each partition counts its text fingerprints in counting quotient filters, one per shard of the
fingerprint space. The filters are merged per shard, and documents whose fingerprint occurs more
than once are compared byte by byte. This handles skew: a text with a billion duplicates takes one
counter per filter, and one row per task in the comparison.
"""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.arrays import map_texts, is_run_start
from tickframe.llm.corpus import (
    wrap_in_row_struct,
    filter_by_id,
    skew_safe_join,
    id_as_long,
    null_to_empty,
)
from tickframe.llm.quotient_filter import CountingQuotientFilter
from tickframe.operators.skew import top_n_per_group
from tickframe.session import get_parallelism
from tickframe.sources.tables import materialize

FINGERPRINT_BITS = 48

_FINGERPRINTS_PER_SHARD = 500_000


def _to_lowercase_bytes(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(texts).cast(pa.binary())


def _normalise_text(text_col: str) -> Column:
    """Return the text as bytes, with ASCII letters lowercased."""
    return map_texts(_to_lowercase_bytes, "binary", null_to_empty(text_col))


def _compute_normalised_digests(texts: pa.Array) -> pa.Array:
    return pa.array(
        [sha256(text).digest() for text in _to_lowercase_bytes(texts).to_pylist()],
        pa.binary(),
    )


def _compute_fingerprints(docs: DataFrame, bits: int) -> DataFrame:
    """Materialize ``doc_id`` and the normalised text's ``digest``, and add its ``fingerprint``."""
    if not 2 <= bits <= 63:
        raise ValueError("A fingerprint has from 2 to 63 bits.")
    digest = map_texts(_compute_normalised_digests, "binary", null_to_empty("text"))
    digests = materialize(
        docs.select(id_as_long(), digest.alias("digest")), "text-digests"
    )
    return digests.withColumn(
        "fingerprint", F.shiftrightunsigned(F.xxhash64("digest"), 64 - bits)
    )


def repeated_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Return the ``fingerprint`` values that occur more than once in a materialized DataFrame."""
    num_shards = max(
        get_parallelism(fingerprints.sparkSession),
        fingerprints.count() // _FINGERPRINTS_PER_SHARD + 1,
    )
    # The high bits select the shard, and its filters store the remaining low bits.
    low_bits = max(bits - (num_shards - 1).bit_length(), 2)

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.concatenate(
            [np.empty(0, np.int64), *(batch[0] for batch in batches)]
        )
        values.sort()
        shard_starts = np.flatnonzero(is_run_start(values >> low_bits))
        filters = [
            CountingQuotientFilter.of(shard_values, low_bits).to_bytes()
            for shard_values in np.split(values & ((1 << low_bits) - 1), shard_starts)[
                1:
            ]
        ]
        yield pa.record_batch(
            {
                "shard": values[shard_starts] >> low_bits,
                "filter": pa.array(filters, pa.binary()),
            }
        )

    def merge_filters(shard: pa.Table) -> pa.Table:
        filters = map(CountingQuotientFilter.from_bytes, shard["filter"].to_pylist())
        values, counts = CountingQuotientFilter.merge(filters).items()
        return pa.table(
            {"fingerprint": shard["shard"][0].as_py() << low_bits | values[counts > 1]}
        )

    filters = fingerprints.select("fingerprint").mapInArrow(
        build_filters, "shard long, filter binary"
    )
    return filters.groupBy("shard").applyInArrow(merge_filters, "fingerprint long")


def _find_candidate_duplicates(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Materialize the ids of the documents that need a byte-by-byte comparison."""
    repeated = materialize(
        repeated_fingerprints(fingerprints, bits), "repeated-fingerprints"
    )
    candidates = skew_safe_join(fingerprints, repeated, ["fingerprint"], "doc_id")
    return materialize(candidates.select("doc_id"), "possible-copies")


def exact_duplicates(
    docs: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Group rows of ``doc_id`` and ``text`` whose texts are equal after ASCII lowercasing.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id in its group),
    ``group_size``, ``kept`` and the normalised text's ``text_sha256``. Lowering
    ``fingerprint_bits`` increases the number of texts compared but never changes the result.

    Null text is treated as empty, and texts of any length are compared in full. Null ids rank
    lowest. Duplicate rows are each counted and get identical results. Other columns are ignored,
    regardless of name. Empty input gives empty output.
    """
    fingerprints = _compute_fingerprints(docs, fingerprint_bits)
    candidates = _find_candidate_duplicates(fingerprints, fingerprint_bits)
    texts = filter_by_id(docs.select(id_as_long(), "text"), candidates, "semi")
    groups = texts.select("doc_id", _normalise_text("text").alias("bytes")).groupBy(
        "bytes"
    )
    verified = groups.agg(
        F.max("doc_id").alias("largest_id"), F.count("*").alias("copies")
    )
    # Groups were formed on the full bytes; from here on the digest is only a compact join key.
    duplicate_groups = verified.filter(F.col("copies") > 1).select(
        F.unhex(F.sha2("bytes", 256)).alias("digest"), "largest_id", "copies"
    )
    joined = skew_safe_join(
        fingerprints,
        materialize(duplicate_groups, "copy-groups"),
        ["digest"],
        "doc_id",
        "left",
    )
    keep_id = F.coalesce("largest_id", "doc_id")
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Keep the row with the largest id in each ``exact_duplicates`` group, with all its columns.

    If several rows tie, as duplicate rows do, only one is kept.
    """
    candidates = _find_candidate_duplicates(
        _compute_fingerprints(docs, fingerprint_bits), fingerprint_bits
    )
    rows = wrap_in_row_struct(docs, id_as_long())
    candidate_rows = filter_by_id(rows, candidates, "semi").withColumn(
        "bytes", _normalise_text("row.text")
    )
    order_by = [F.desc_nulls_last("doc_id"), F.xxhash64(F.to_json("row"))]
    deduplicated = top_n_per_group(candidate_rows, ["bytes"], order_by, 1)
    return (
        filter_by_id(rows, candidates, "anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
