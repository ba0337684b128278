"""Find all 64-bit fingerprints within a Hamming radius (Manku, Jain and Das Sarma, 2007).

When split into ``radius + 1`` blocks, two fingerprints within the radius must match in at least one
block. Each block therefore gets a table in which it is permuted to the front, and only entries with
the same prefix (a bucket) are compared. The same holds for the bits after the prefix, so a table
can be split recursively into tables with longer prefixes. Every table is initially split twice,
which for a radius of 3 gives 16 tables with 28-bit prefixes. Oversized buckets are split further
rather than truncated.

Each pair is emitted only by the table that chose the pair's first matching block at every split.
Identical fingerprints are deduplicated and counted beforehand, so they enter the tables only once.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.arrays import SLICE_BYTES, rebatch_by_key
from tickframe.llm.components import connected_components, find_component_roots
from tickframe.llm.corpus import wrap_in_row_struct, skew_safe_join, id_as_long
from tickframe.session import get_parallelism
from tickframe.sources.tables import materialize

FINGERPRINT_BITS = 64
RADIUS, MAX_RADIUS = 3, 7
BUCKET_SIZE = 512

_INITIAL_SPLITS = 2
_NOT_NULL_FILTER = "doc_id IS NOT NULL AND fingerprint IS NOT NULL"

# Maps a chunk of entries (with ``fingerprint``) and the endpoint indices of its edges to a result.
_Reducer = Callable[[pa.Table, np.ndarray, np.ndarray], pa.RecordBatch]


def _plan_splits(radius: int) -> list[tuple[int, int]]:
    """Return the block width and the number of bits after the prefix for each successive split."""
    splits, suffix_bits = [], FINGERPRINT_BITS
    while width := suffix_bits // (radius + 1):
        splits.append((width, suffix_bits := suffix_bits - width))
    return splits


def _split_into_block_tables(
    entries: DataFrame, radius: int, width: int, suffix_bits: int
) -> DataFrame:
    """Explode each row into one table per block, swapping that block with the first."""
    permuted, block_shift = F.col("permuted"), suffix_bits - F.col("block") * width
    blocks = [
        F.call_function("shiftrightunsigned", permuted, shift)
        for shift in (F.lit(suffix_bits), block_shift)
    ]
    swap_mask = blocks[0].bitwiseXOR(blocks[1]).bitwiseAND((1 << width) - 1)
    for shift in (F.lit(suffix_bits), block_shift):
        permuted = permuted.bitwiseXOR(F.call_function("shiftleft", swap_mask, shift))
    return entries.withColumn(
        "block", F.explode(F.lit(list(range(radius + 1))))
    ).select(
        (F.col("table") * (radius + 1) + F.col("block")).alias("table"),
        permuted.alias("permuted"),
        "copies",
        "first_id",
    )


def _find_edges(
    entries: pa.Table, radius: int, depth: int
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Find edges in complete buckets of tables split ``depth`` times, as ``_Reducer`` arguments."""
    buckets = entries["bucket"].to_numpy()
    tables = entries["table"].to_numpy().astype(np.uint64)
    values = entries["permuted"].to_numpy().astype(np.uint64)
    rows, candidate_pairs = np.arange(len(values)), []
    for offset in count(1):
        rows = rows[rows + offset < len(values)]
        rows = rows[buckets[rows] == buckets[rows + offset]]
        matched_rows = rows[
            np.bitwise_count(values[rows] ^ values[rows + offset]) <= radius
        ]
        candidate_pairs.append([matched_rows, matched_rows + offset])
        if not len(rows):
            break
    left, right = np.hstack(candidate_pairs)
    is_canonical = tables[left] == tables[right]
    for width, suffix_bits in reversed(_plan_splits(radius)[:depth]):
        tables, block = np.divmod(tables, radius + 1)
        block_shift, mask = suffix_bits - block * width, (1 << width) - 1
        swap_mask = (values >> suffix_bits ^ values >> block_shift) & mask
        values ^= swap_mask << suffix_bits | swap_mask << block_shift
        diff_bits = values[left] ^ values[right]
        block_matches = np.array(
            [
                diff_bits >> suffix_bits - i * width & mask == 0
                for i in range(radius + 1)
            ]
        )
        is_canonical &= block_matches.any(0) & (block_matches.argmax(0) == block[left])
    with_fingerprints = entries.append_column("fingerprint", [values.view(np.int64)])
    return with_fingerprints, left[is_canonical], right[is_canonical]


def _search_and_reduce_edges(
    distinct_df: DataFrame,
    radius: int,
    bucket_size: int,
    reducer: _Reducer,
    schema: str,
) -> DataFrame:
    """Reduce each edge between rows of ``_count_distinct_fingerprints`` exactly once."""
    if not 1 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"The radius lies between 1 and {MAX_RADIUS}, not at {radius}."
        )

    def search_buckets(entries: DataFrame, bucket: Column, depth: int) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in rebatch_by_key(batches, "bucket", SLICE_BYTES):
                yield reducer(*_find_edges(chunk, radius, depth))

        partitioned = entries.repartition(get_parallelism(entries.sparkSession), bucket)
        return (
            partitioned.select("*", bucket)
            .sortWithinPartitions("bucket")
            .mapInArrow(search_partition, schema)
        )

    results, splits = [], _plan_splits(radius)
    entries = distinct_df.selectExpr(
        "0L AS table", "fingerprint AS permuted", "copies", "first_id"
    )
    for depth, (width, suffix_bits) in enumerate(splits, 1):
        entries = _split_into_block_tables(entries, radius, width, suffix_bits)
        if depth < _INITIAL_SPLITS:
            continue
        bucket = F.xxhash64(
            "table", F.shiftrightunsigned("permuted", suffix_bits)
        ).alias("bucket")
        bucket_counts = entries.groupBy(bucket).count()
        oversized_buckets = materialize(
            bucket_counts.filter(F.col("count") > bucket_size), "crowded-buckets"
        )
        if depth == len(splits) or oversized_buckets.isEmpty():
            return reduce(
                DataFrame.union, results, search_buckets(entries, bucket, depth)
            )
        with_counts = skew_safe_join(
            entries.select("*", bucket),
            oversized_buckets,
            ["bucket"],
            "permuted",
            "left",
        )
        small_bucket_entries = with_counts.filter("count IS NULL").select(
            entries.columns
        )
        results.append(search_buckets(small_bucket_entries, bucket, depth))
        entries = materialize(
            with_counts.filter("count IS NOT NULL").select(entries.columns), "crowds"
        )


def _count_distinct_fingerprints(fingerprints: DataFrame) -> DataFrame:
    counts = fingerprints.filter(_NOT_NULL_FILTER).groupBy("fingerprint")
    counts = counts.agg(
        F.count("*").alias("copies"), F.min(id_as_long()).alias("first_id")
    )
    return materialize(counts, "distinct-fingerprints")


def find_near_fingerprint_pairs(
    fingerprints: DataFrame, radius: int = RADIUS, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return all pairs of distinct fingerprints within ``radius`` as ``low``, ``high``, ``bits``.

    ``fingerprints`` has the columns ``doc_id`` and ``fingerprint``, which map each value back to
    its documents. Rows with a null in either column are dropped, duplicate rows count once, and
    empty input gives empty output.
    """

    def edges_to_pairs(
        entries: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> pa.RecordBatch:
        values = entries["fingerprint"].to_numpy()
        return pa.record_batch(
            list(np.sort([values[left], values[right]], 0)), ["low", "high"]
        )

    pairs = _search_and_reduce_edges(
        _count_distinct_fingerprints(fingerprints),
        radius,
        bucket_size,
        edges_to_pairs,
        "low long, high long",
    )
    return pairs.withColumn("bits", F.expr("bit_count(low ^ high)"))


def _reduce_to_degrees_and_stars(
    entries: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Return one row per entry with edges: its degree ``n`` and its local component root ``hub``."""
    endpoints = np.concatenate([left, right])
    neighbours = np.concatenate([right, left])
    ids = entries["first_id"].to_numpy()
    copies = entries["copies"].to_numpy()
    stars = {
        "fingerprint": entries["fingerprint"].to_numpy(),
        "node": ids,
        "hub": ids[find_component_roots(len(ids), left, right)],
        "n": np.bincount(endpoints, copies[neighbours], len(ids)).astype(np.int64),
    }
    return pa.record_batch(stars).filter(stars["n"] > 0)


def assign_hamming_clusters(
    fingerprints: DataFrame, radius: int = RADIUS, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Add ``class_id`` and ``n_links`` to materialized, narrow ``doc_id``/``fingerprint`` rows.

    Two rows share an edge if their fingerprints differ in at most ``radius`` bits. Each cluster is
    a connected component, identified by its minimum id. Pairs are reduced within the task that
    finds them and never shuffled. ``bucket_size`` affects only how the work is partitioned.

    Rows with a null id or fingerprint are not compared, and get a null ``class_id`` and no edges.
    Duplicate rows are connected to each other. Other columns are preserved unless they have the
    name of one of the two new columns. Empty input gives empty output.
    """
    distinct_df = _count_distinct_fingerprints(fingerprints)
    schema = "fingerprint long, node long, hub long, n long"
    stars = materialize(
        _search_and_reduce_edges(
            distinct_df, radius, bucket_size, _reduce_to_degrees_and_stars, schema
        ),
        "stars",
    )
    exact_duplicates = distinct_df.filter("copies > 1").selectExpr(
        "fingerprint", "first_id", "copies - 1"
    )
    clusters = (
        stars.drop("hub")
        .union(exact_duplicates)
        .groupBy("fingerprint", "node")
        .agg(F.sum("n").alias("n"))
        .join(connected_components(stars.select("node", "hub")), "node", "left")
        .selectExpr("fingerprint", "coalesce(root, node) AS root", "n")
    )
    key_exprs = (
        f"if({_NOT_NULL_FILTER}, {name}, NULL) AS {name}"
        for name in ("doc_id", "fingerprint")
    )
    wrapped = wrap_in_row_struct(fingerprints, *map(F.expr, key_exprs))
    joined = skew_safe_join(
        wrapped, materialize(clusters, "classes"), ["fingerprint"], "doc_id", "left"
    )
    row = F.col("row").withField("class_id", F.coalesce("root", "doc_id"))
    return joined.select(
        F.inline(F.array(row.withField("n_links", F.coalesce("n", F.lit(0)))))
    )
