"""Cluster near-duplicate documents using Order MinHash, verified by banded alignment.

1. Sketch every text. Texts with identical words are represented by the one with the smallest id.
2. Bucket texts by sketch. Candidate pairs share at least ``min_shared`` buckets, so each text can
   be dropped from its ``min_shared - 1`` largest buckets without losing a candidate (prefix
   filtering). This empties the buckets caused by boilerplate.
3. Align texts within a few of their buckets, which already connects most of a large cluster.
4. Exhaustively search every bucket that still spans several clusters, in tiles of bounded size,
   skipping tiles within its largest cluster. Buckets with the same largest cluster are pooled.
   Buckets that would need too many tiles are first pruned by ``crowds``, without losing any edges.

Each tile returns a spanning forest rather than all matching pairs, and the edges are merged into
clusters by connected components.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise, takewhile
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.alignment import find_spanning_edges
from tickframe.llm.arrays import (
    SLICE_BYTES,
    map_texts,
    is_run_start,
    iter_slices,
    rebatch_by_key,
)
from tickframe.llm.components import connected_components, find_component_roots
from tickframe.llm.corpus import (
    wrap_in_row_struct,
    broadcast_if_small,
    filter_by_id,
    skew_safe_join,
    id_as_long,
    to_valid_utf8,
)
from tickframe.llm.crowds import Allowance, thinned
from tickframe.llm.order_minhash import (
    compute_order_sketches,
    split_shingle_sequences,
    hash_shingles,
)
from tickframe.operators.skew import top_n_per_group
from tickframe.session import get_parallelism
from tickframe.sources.tables import materialize

# Minimum weight of a text within a chunk. This also bounds the number of texts per tile.
_MIN_TEXT_WEIGHT = 500


def _to_decimal_fraction(share: float) -> Fraction:
    """Convert a float to its intended exact fraction, so that pairs right at a threshold match."""
    return Fraction(share).limit_denominator(10**6)


@dataclass(frozen=True)
class NearSettings:
    """Similarity thresholds and search parameters for near-duplicate detection.

    Two texts match if their shingle similarity reaches ``similarity`` or their word similarity
    reaches ``word_similarity``; ``alignment`` defines both measures. The first tolerates inserted
    or deleted passages. The second, which is clamped to at least the first, tolerates scattered
    edits, each of which changes several shingles: 0.9 corresponds to one word in 19 replaced.

    The other settings control the search. A pair right at the shingle threshold is missed with a
    probability of at most about ``miss_rate``, and settings that cannot achieve this are rejected.
    A pair right at the word threshold, with words replaced at random, is missed with a probability
    of about ``edit_miss_rate``. A tile consists of two chunks of texts, each of about
    ``chunk_words`` words. A bucket with more than ``crowd_chunks`` chunks outside its largest
    cluster is pruned first.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    sketches: int = 48
    picks: int = 3
    miss_rate: float = 1e-6
    chunk_words: int = 1_000_000
    word_similarity: float = 0.9
    edit_miss_rate: float = 0.01
    crowd_chunks: int = 4

    def __post_init__(self):
        if not (0 < self.similarity <= 1 and 0 < self.word_similarity <= 1):
            raise ValueError("A similarity lies in (0, 1].")
        if not (0 < self.miss_rate < 1 and 0 < self.edit_miss_rate < 1):
            raise ValueError("A miss rate lies in (0, 1).")
        if min(self.min_shared, self.min_shared_after_edits) < 1:
            raise ValueError("So low a similarity needs more sketches or fewer picks.")

    @property
    def thresholds(self) -> list[tuple[int, Fraction]]:
        """The (n-gram width, similarity threshold) pairs for shingles and for words."""
        word_threshold = max(self.similarity, self.word_similarity)
        return [
            (self.shingle_words, _to_decimal_fraction(self.similarity)),
            (1, _to_decimal_fraction(word_threshold)),
        ]

    @property
    def allowances(self) -> list[Allowance]:
        """How much of a text may be missing from a match, under each of the ``thresholds``."""
        shingle_params, (_, word_threshold) = self.thresholds
        return [
            Allowance.of_shingles(*shingle_params),
            Allowance.of_words(word_threshold),
        ]

    @property
    def min_shared(self) -> int:
        """The most shared sketches that can be required of a candidate pair within ``miss_rate``."""
        return self._equal_sketches(
            _to_decimal_fraction(self.similarity), self.miss_rate
        )

    @property
    def min_shared_after_edits(self) -> int:
        """Like ``min_shared``, but for word-level matches and within ``edit_miss_rate``."""
        _, threshold = self.thresholds[-1]
        intact_fraction = (2 * threshold / (1 + threshold)) ** self.shingle_words
        return self._equal_sketches(
            intact_fraction / (2 - intact_fraction), self.edit_miss_rate
        )

    def _equal_sketches(self, overlap: Fraction, miss_rate: float) -> int:
        """Return the most shared sketches that can be required without exceeding ``miss_rate``.

        For a given shingle ``overlap``, each sketch collides with a probability of about
        ``overlap ** picks``.
        """
        collision_prob = overlap**self.picks
        binomial_pmf = (
            comb(self.sketches, count)
            * collision_prob**count
            * (1 - collision_prob) ** (self.sketches - count)
            for count in range(self.sketches)
        )
        return len(
            list(
                takewhile(
                    lambda miss_prob: miss_prob <= miss_rate, accumulate(binomial_pmf)
                )
            )
        )


def _compute_sketches(texts: DataFrame, settings: NearSettings) -> DataFrame:
    """Compute each row's ``weight``, ``buckets`` and ``first_id`` (smallest id with equal words)."""

    def sketch_texts(texts: pa.Array) -> pa.Array:
        shingles = hash_shingles(texts, settings.shingle_words)
        sequences = split_shingle_sequences(shingles)
        buckets = compute_order_sketches(
            shingles, settings.sketches, settings.picks
        ).view(np.int64)
        fields = {
            "digest": pa.array(map(xxhash.xxh3_128_digest, sequences), pa.binary()),
            "weight": pa.array(
                [max(len(sequence), _MIN_TEXT_WEIGHT) for sequence in sequences],
                pa.int64(),
            ),
            "buckets": pa.array(list(buckets), pa.list_(pa.int64())),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    sketch_struct = map_texts(
        sketch_texts, "digest binary, weight long, buckets array<long>", F.col("text")
    )
    sketches = materialize(
        texts.select("doc_id", F.inline(F.array(sketch_struct))), "sketches"
    )
    digest_groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n")
    )
    representatives = materialize(
        digest_groups.filter("n > 1").drop("n"), "equal-texts"
    )
    joined = skew_safe_join(sketches, representatives, ["digest"], "doc_id", "left")
    return joined.withColumn("first_id", F.coalesce("first_id", "doc_id"))


def _find_candidates(sketches: DataFrame, min_shared: int) -> DataFrame:
    """Materialize the texts that may have a near-duplicate, with ``buckets`` sorted by size."""
    representatives = sketches.filter("doc_id = first_id")
    members = representatives.select(
        "doc_id", "weight", F.explode("buckets").alias("bucket")
    )
    bucket_sizes = materialize(
        members.groupBy("bucket").count().filter("count > 1"), "bucket-sizes"
    )
    sorted_buckets = F.sort_array(F.collect_set(F.struct("count", "bucket")))["bucket"]
    per_text = skew_safe_join(members, bucket_sizes, ["bucket"], "doc_id").groupBy(
        "doc_id"
    )
    per_text = per_text.agg(
        F.max("weight").alias("weight"), sorted_buckets.alias("buckets")
    )
    prefix_length = F.size("buckets") - (min_shared - 1)
    candidates = per_text.filter(prefix_length > 0).withColumn(
        "buckets", F.slice("buckets", 1, prefix_length)
    )
    return materialize(candidates, "candidates")


def _find_mixed_buckets(members: DataFrame) -> DataFrame:
    """Materialize the buckets that span several clusters; ``main_id`` is the largest by weight."""
    cluster_weights = members.groupBy("bucket", "class_id").agg(
        F.sum("weight").alias("weight")
    )
    buckets = cluster_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "class_id"))["class_id"].alias("main_id"),
        F.max("weight").alias("main_weight"),
        (F.sum("weight") - F.max("weight")).alias("other_weight"),
    )
    return materialize(buckets.filter("other_weight > 0"), "mixed-buckets")


def _prune_oversized_buckets(
    members: DataFrame, texts: DataFrame, settings: NearSettings
) -> tuple[DataFrame, DataFrame]:
    """Prune oversized buckets with ``thinned``, returning the members and their mixed buckets."""
    mixed_buckets = _find_mixed_buckets(members)
    chunk_words = settings.chunk_words
    oversized = mixed_buckets.filter(
        F.col("other_weight") > settings.crowd_chunks * chunk_words
    )
    if oversized.isEmpty():
        return members, mixed_buckets
    oversized = materialize(oversized.select("bucket", "main_id"), "crowded-buckets")
    flagged = skew_safe_join(members, oversized, ["bucket"], "doc_id", "left")
    oversized_members = materialize(
        flagged.filter("main_id IS NOT NULL").drop("main_id"), "crowd"
    )
    pruned = thinned(
        oversized_members,
        texts,
        settings.allowances,
        chunk_words // _MIN_TEXT_WEIGHT,
        chunk_words,
    )
    members = flagged.filter("main_id IS NULL").drop("main_id").unionByName(pruned)
    return members, _find_mixed_buckets(members)


def _pool_buckets(
    members: DataFrame, mixed_buckets: DataFrame, chunk_words: int
) -> DataFrame:
    """Merge mixed buckets with the same main cluster, so that its texts are shuffled fewer times.

    Each pool has about one chunk of members from other clusters, so it needs no more tiles than
    its buckets would separately.
    """
    pool_counts = mixed_buckets.groupBy("main_id").agg(
        F.ceil(F.sum("other_weight") / chunk_words).alias("pools")
    )
    pool_id = F.xxhash64("main_id", F.pmod("bucket", "pools")).alias("pool")
    bucket_pools = skew_safe_join(
        mixed_buckets, materialize(pool_counts, "pool-counts"), ["main_id"], "bucket"
    )
    bucket_pools = materialize(bucket_pools.select("bucket", pool_id), "pools")
    pooled = (
        skew_safe_join(members, bucket_pools, ["bucket"], "doc_id")
        .drop("bucket")
        .distinct()
    )
    return materialize(pooled.withColumnRenamed("pool", "bucket"), "pool-members")


def _chunk_index(count: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "doc_id"), count)


def _within_chunk_tiles(chunk_words: int) -> Column:
    """Return a member's tile ids for comparing texts only within each chunk of its bucket."""
    chunk = _chunk_index(F.ceil(F.expr("main_weight + other_weight") / chunk_words))
    return F.array(F.xxhash64("bucket", chunk))


def _chunk_pair_tiles(chunk_words: int) -> Column:
    """Return a member's tile ids for comparing it with all other clusters' members in its bucket."""
    main_chunks, other_chunks = (
        F.ceil(F.col(name) / chunk_words) for name in ("main_weight", "other_weight")
    )
    in_main = F.col("class_id") == F.col("main_id")
    own_chunk = F.when(in_main, other_chunks + _chunk_index(main_chunks)).otherwise(
        _chunk_index(other_chunks)
    )
    chunk_limit = F.when(in_main, other_chunks).otherwise(other_chunks + main_chunks)
    paired_chunks = F.array_remove(F.sequence(F.lit(0), chunk_limit - 1), own_chunk)
    tiles = F.transform(
        paired_chunks,
        lambda chunk: F.xxhash64(
            "bucket", F.least(own_chunk, chunk), F.greatest(own_chunk, chunk)
        ),
    )
    fits_one_tile = F.expr("main_weight + other_weight") <= 2 * chunk_words
    return F.when(fits_one_tile, F.array("bucket")).otherwise(tiles)


def _find_tile_edges(
    rows: pa.Table, settings: NearSettings
) -> Iterator[pa.RecordBatch]:
    """Yield the edges in complete tiles: by shingles, then by words between unmerged clusters."""
    texts = rows["text"].chunk(0)
    cluster_ids, labels = np.unique(rows["class_id"], return_inverse=True)
    tile_bounds = list(
        pairwise([*np.flatnonzero(is_run_start(rows["tile"].to_numpy())), None])
    )
    for width, threshold in settings.thresholds:
        sequences, edges = [], []
        for text_slice in iter_slices(texts):
            sequences += split_shingle_sequences(
                hash_shingles(texts[text_slice], width)
            )
        for start, end in tile_bounds:
            if np.ptp(labels[start:end]):
                tile_edges = find_spanning_edges(
                    sequences[start:end], labels[start:end], threshold
                )
                edges += [(start + src, start + dst) for src, dst in tile_edges]
        endpoints = np.array(edges, np.intp).reshape(-1, 2).T
        columns = [
            *np.sort(rows["doc_id"].to_numpy()[endpoints], 0),
            *cluster_ids[labels[endpoints]],
        ]
        labels = find_component_roots(len(cluster_ids), *labels[endpoints])[labels]
        yield pa.record_batch(
            columns, ["low_id", "high_id", "one_class", "other_class"]
        )


def _search_tiles(
    members: DataFrame,
    texts: DataFrame,
    assign_tiles: Callable[[int], Column],
    settings: NearSettings,
) -> DataFrame:
    """Align the members of each tile and materialize the edges that connect two clusters."""

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_key(batches, "tile", SLICE_BYTES):
            yield from _find_tile_edges(rows, settings)

    tile = F.explode(assign_tiles(settings.chunk_words)).alias("tile")
    members = skew_safe_join(
        members, _find_mixed_buckets(members), ["bucket"], "doc_id"
    )
    tile_assignments = materialize(members.select("doc_id", "class_id", tile), "tiles")
    tiled_texts = texts.join(broadcast_if_small(tile_assignments), "doc_id")
    tiles = tiled_texts.repartition(
        get_parallelism(texts.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    schema = "low_id long, high_id long, one_class long, other_class long"
    return materialize(tiles.mapInArrow(align_partition, schema), "links")


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.select("one_class", "other_class"))


def _merge_clusters(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``class_id`` with the root of its connected component."""
    roots = components.withColumnRenamed("node", "class_id")
    joined = skew_safe_join(rows, roots, ["class_id"], "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("root", "class_id")).drop("root")


def _compute_clusters_and_edges(
    docs: DataFrame, settings: NearSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the ``class_id`` of each row with a non-null id, and the edges forming the clusters."""
    texts = docs.select(id_as_long(), to_valid_utf8("text").alias("text")).filter(
        "doc_id IS NOT NULL"
    )
    sketches = _compute_sketches(texts, settings)
    candidates = _find_candidates(
        sketches, min(settings.min_shared, settings.min_shared_after_edits)
    )
    texts = materialize(filter_by_id(texts, candidates, "semi"), "candidate-texts")

    def explode_buckets(clustered: DataFrame, buckets: Column) -> DataFrame:
        return clustered.select(
            "doc_id", "class_id", "weight", F.explode(buckets).alias("bucket")
        )

    # A text's smallest bucket holds its closest matches, and its largest ones span a large cluster.
    initial_buckets = F.array_union(
        F.slice("buckets", 1, 1), F.slice(F.reverse("buckets"), 1, 2)
    )
    candidates = candidates.withColumn("class_id", F.col("doc_id"))
    initial_edges = _search_tiles(
        explode_buckets(candidates, initial_buckets),
        texts,
        _within_chunk_tiles,
        settings,
    )
    candidates = materialize(
        _merge_clusters(
            candidates, initial_components := _find_components(initial_edges)
        ),
        "candidates",
    )
    members, mixed_buckets = _prune_oversized_buckets(
        explode_buckets(candidates, F.col("buckets")), texts, settings
    )
    pooled = _pool_buckets(members, mixed_buckets, settings.chunk_words)
    remaining_edges = _search_tiles(pooled, texts, _chunk_pair_tiles, settings)

    clusters = sketches.selectExpr("doc_id", "first_id AS class_id")
    exact_edges = sketches.selectExpr("first_id AS low_id", "doc_id AS high_id")
    edges = (
        initial_edges.union(remaining_edges)
        .select(exact_edges.columns)
        .union(exact_edges)
    )
    return (
        _merge_clusters(
            _merge_clusters(clusters, initial_components),
            _find_components(remaining_edges),
        ),
        edges,
    )


def near_duplicates(
    docs: DataFrame, settings: NearSettings = NearSettings()
) -> DataFrame:
    """Assign each row of ``doc_id`` and ``text`` a cluster (``class_id``) and a ``kept`` flag.

    Two texts match if their lowercased shingles or words meet the thresholds in ``settings``. A
    cluster is a connected component of matches. Its id is its smallest ``doc_id``, and that
    document is kept.

    A text shorter than one shingle only matches texts with identical words, and null text is
    treated as empty. Long texts are sketched and aligned in full. Rows with a null id are not
    compared: they get a null ``class_id`` and are kept. Duplicate rows get identical results.
    Other columns are ignored, regardless of name. Empty input gives empty output.
    """
    clusters, _ = _compute_clusters_and_edges(docs, settings)
    clusters = clusters.unionByName(
        docs.select(id_as_long()).filter("doc_id IS NULL"), True
    )
    return clusters.selectExpr("doc_id", "class_id", "doc_id <=> class_id AS kept")


def near_duplicate_links(
    docs: DataFrame, settings: NearSettings = NearSettings()
) -> DataFrame:
    """Return the matching pairs behind ``near_duplicates``, as ``low_id`` and ``high_id``.

    Every pair either has identical words or was verified by alignment, and together the pairs
    connect each cluster. There is about one pair per cluster member rather than all possible pairs,
    and which ones are returned may depend on the partitioning. Edge cases are handled as in
    ``near_duplicates``; a document without near-duplicates has no pair.
    """
    _, edges = _compute_clusters_and_edges(docs, settings)
    return edges.filter("low_id < high_id").distinct()


def drop_near_duplicates(
    docs: DataFrame, settings: NearSettings = NearSettings()
) -> DataFrame:
    """Return the rows that ``near_duplicates`` marks as kept, with all their columns.

    Rows that share an id are kept if any of them is, and are then deduplicated by text. If they
    differ in other columns, a hash of the row content breaks the tie deterministically.
    """
    per_id = near_duplicates(docs, settings).groupBy("doc_id")
    id_stats = per_id.agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    flagged_ids = materialize(id_stats.filter("NOT kept OR rows > 1"), "near-copies")
    duplicate_id_rows = wrap_in_row_struct(
        filter_by_id(docs, flagged_ids.filter("kept"), "semi"), "doc_id", "text"
    )
    deduplicated = top_n_per_group(
        duplicate_id_rows, ["doc_id", "text"], [F.xxhash64(F.to_json("row"))], 1
    )
    return filter_by_id(docs, flagged_ids, "anti").union(deduplicated.select("row.*"))
