"""Group spelling variants by mapping each rare word to a much more frequent word one edit away.

The words of each length are indexed in a k-d tree over their letter counts, which is queried by
words of the same length and words one letter longer. The top of each tree (the routing tree) is
fitted on a bounded sample and partitions the words into evenly sized cells. A word is indexed in
one cell and probes every cell within its search range. Each cell is processed as one group, which
builds the rest of the tree and verifies the letter order of the candidates. The sample affects only
the partitioning, never the result.

Anagrams cannot be separated by letter counts. A cell that they overload, as indexed words or as
probes, is subpartitioned by word prefix and suffix instead, since a single edit leaves one half of
a word unchanged.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.arrays import mix64
from tickframe.llm.corpus import skew_safe_join, id_as_long
from tickframe.llm.kd_tree import VECTOR_BITS, KdTree, build_count_vectors
from tickframe.session import get_parallelism
from tickframe.sources.tables import materialize

WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT, MIN_RATIO = 6, 5, 5

LETTERS_PER_CELL = 200_000
MAX_SAMPLE_SIZE = 500_000

_SAMPLES_PER_CELL, _LEAST_SAMPLES_PER_CELL = 64, 4
_WORDS_PER_LEAF = 8
_ROUTING_BATCH_SIZE = 10_000
# Load added to a cell by a probe from another cell; low because such searches terminate early.
_PROBE_LOAD_FACTOR = 0.1
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Which pairs a group emits: all, those with equal prefixes, or those with only equal suffixes.
_WHOLE, _HEADS, _TAILS = range(3)
_GROUP_KEY = ("length", "cell", "half", "part")


def extract_words(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row for every match of ``pattern`` in each full ``text``.

    Only A to Z are lowercased. Null and empty texts produce no rows, and duplicate documents
    produce duplicate rows. Other columns are ignored.
    """
    token = F.col("run")
    tokens = docs.select(
        id_as_long(), F.explode(F.regexp_extract_all("text", F.lit(pattern), 0))
    )
    # For ASCII, lower() gives the same result as translate() and is much faster.
    lowered = F.when(F.octet_length(token) == F.length(token), F.lower(token))
    lowered = lowered.otherwise(
        F.translate(token, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return tokens.toDF("doc_id", "run").select("doc_id", lowered.alias("word"))


def _to_code_points(words: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    return np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4").reshape(
        -1, length
    )


def _group_by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield ``(length, rows, count vectors)`` for each word length in each batch."""
    for batch in batches:
        lengths = pc.utf8_length(batch["word"])
        for length in lengths.unique().to_pylist():
            rows = batch.filter(pc.equal(lengths, length))
            yield length, rows, build_count_vectors(
                _to_code_points(rows["word"], length)
            )


def _unpack_bit_vectors(vectors: bytes) -> np.ndarray:
    return (
        np.unpackbits(np.frombuffer(vectors, np.uint8))
        .view(bool)
        .reshape(-1, VECTOR_BITS)
    )


class _Top(NamedTuple):
    """A routing tree and the number of prefix/suffix subpartitions (``parts``) of each cell."""

    tree: KdTree
    parts: np.ndarray

    @classmethod
    def fit(cls, same_length: np.ndarray, longer: np.ndarray, leaf_size: int) -> "_Top":
        """Fit on sampled vectors of one word length and the next, as both are routed to its cells."""
        tree = KdTree.build(
            np.vstack([same_length, longer]), leaf_size, cover_space=True
        )
        load = np.diff(tree.offsets).astype(float)
        for lacking, vectors in enumerate((longer, same_length)):
            for batch in np.array_split(
                vectors, len(vectors) // _ROUTING_BATCH_SIZE + 1
            ):
                np.add.at(
                    load, tree.leaves_in_reach(batch, lacking)[1], _PROBE_LOAD_FACTOR
                )
        parts = np.ceil(load / leaf_size).astype(np.int64)
        # Subpartitioning emits every word twice, so splitting into two parts would gain nothing.
        return cls(tree, np.where(parts > 2, parts, 1))


def _build_routing_trees(vocabulary: DataFrame, cell_letters: int) -> dict[int, _Top]:
    """Fit a routing tree per length on a sample of at most ``MAX_SAMPLE_SIZE`` 16-byte vectors."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, _, vectors in _group_by_length(batches):
            yield pa.record_batch(
                {"length": [length], "vectors": [np.packbits(vectors).tobytes()]}
            )

    total_letters = vocabulary.agg(F.sum(F.length("word"))).first()[0] or 0
    letters_per_sample = max(
        cell_letters // _SAMPLES_PER_CELL, 2 * total_letters // MAX_SAMPLE_SIZE, 1
    )
    leaf_size = max(cell_letters // letters_per_sample, _LEAST_SAMPLES_PER_CELL)
    is_sampled = F.pmod(F.xxhash64("word"), F.lit(letters_per_sample)) < F.length(
        "word"
    )
    sampled_words = vocabulary.filter(is_sampled).limit(MAX_SAMPLE_SIZE)
    samples = defaultdict(bytearray)
    for length, vectors in sampled_words.mapInArrow(
        vectorize, "length long, vectors binary"
    ).collect():
        samples[length] += vectors
    return {
        length: _Top.fit(
            _unpack_bit_vectors(samples[length]),
            _unpack_bit_vectors(samples[length + 1]),
            leaf_size,
        )
        for length in {
            sampled_length - delta for sampled_length in samples for delta in (0, 1)
        }
    }


def _route_to_search_groups(
    vocabulary: DataFrame, routing_trees: Mapping[int, _Top]
) -> DataFrame:
    """Replicate each word to every group it must probe, flagged as ``resident`` in its own cell."""
    single_cell_tree = _Top.fit(_unpack_bit_vectors(b""), _unpack_bit_vectors(b""), 1)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word_length, rows, vectors in _group_by_length(batches):
            for length in range(max(word_length - 1, 1), word_length + 1):
                (tree, parts), is_same_length = (
                    routing_trees.get(length, single_cell_tree),
                    length == word_length,
                )
                word_indices, cells = tree.leaves_in_reach(
                    vectors, lacking=int(is_same_length)
                )
                probes = {
                    name: rows[name].take(word_indices) for name in ("word", "n")
                } | {
                    "length": np.full(len(word_indices), length),
                    "cell": cells,
                    "parts": parts[cells],
                    "resident": tree.holds(vectors[word_indices], cells)
                    & is_same_length,
                }
                yield pa.record_batch(probes)

    schema = "word string, n long, length long, cell long, parts long, resident boolean"
    match_modes = F.when(F.col("parts") > 1, F.lit([_HEADS, _TAILS])).otherwise(
        F.lit([_WHOLE])
    )
    prefix = F.expr("left(word, length DIV 2)")
    suffix = F.expr("right(word, length - length DIV 2)")
    blocking_key = F.when(F.col("half") == _HEADS, prefix).when(
        F.col("half") == _TAILS, suffix
    )
    return (
        vocabulary.mapInArrow(route, schema)
        .withColumn("half", F.explode(match_modes))
        .withColumn("part", F.pmod(F.xxhash64(blocking_key), "parts"))
    )


def _prefix_suffix_hashes(
    code_points: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash a prefix and a suffix of each word that together span ``length`` letters."""
    factors = mix64(np.arange(1, length + 1))
    middle = length // 2
    return (
        code_points[:, :middle] @ factors[:middle],
        code_points[:, middle - length :] @ factors[middle:],
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.logical_and.accumulate(left[:, : right.shape[1]] == right, axis=1).sum(1)


def _find_pairs_in_group(group: pa.Table) -> pa.Table:
    """Pair each indexed word with the words at edit distance 1 of equal length or one longer."""
    length = group["length"][0].as_py()
    match_mode = group["half"][0].as_py()
    target_rows = np.flatnonzero(group["resident"])
    targets = _to_code_points(group["word"].take(target_rows), length)
    tree = KdTree.build(build_count_vectors(targets), _WORDS_PER_LEAF)
    pairs = [np.empty((2, 0), np.intp)]
    for length_diff in (0, 1):
        probe_rows = np.flatnonzero(
            pc.equal(pc.utf8_length(group["word"]), length + length_diff)
        )
        probes = _to_code_points(group["word"].take(probe_rows), length + length_diff)
        affix_hashes = list(
            zip(
                _prefix_suffix_hashes(probes, length),
                _prefix_suffix_hashes(targets, length),
            )
        )
        for queries, points in tree.points_in_reach(
            build_count_vectors(probes), lacking=1 - length_diff
        ):
            is_candidate = np.logical_or(
                *(left[queries] == right[points] for left, right in affix_hashes)
            )
            queries, points = queries[is_candidate], points[is_candidate]
            prefix_len = _common_prefix_length(probes[queries], targets[points])
            suffix_len = _common_prefix_length(
                probes[queries, ::-1], targets[points, ::-1]
            )
            is_match = (
                prefix_len + suffix_len >= length
                if length_diff
                else prefix_len + suffix_len == length - 1
            )
            if match_mode != _WHOLE:
                is_match &= (prefix_len >= length // 2) == (match_mode == _HEADS)
            matches = [probe_rows[queries[is_match]], target_rows[points[is_match]]]
            # For words of equal length, the reverse pair is emitted by the other word's search.
            pairs += [matches, matches[::-1]] if length_diff else [matches]
    word_rows, neighbour_rows = np.hstack(pairs)
    neighbours = (
        group.select(["word", "n"])
        .take(neighbour_rows)
        .rename_columns(["near", "near_n"])
    )
    return neighbours.add_column(0, "word", group["word"].take(word_rows))


def find_similar_words(
    vocabulary: DataFrame, cell_letters: int = LETTERS_PER_CELL
) -> DataFrame:
    """Pair each ``word`` with every ``near`` word at edit distance 1 and its count ``near_n``.

    The vocabulary must be materialized and hold distinct, non-empty words with their counts ``n``.
    An edit inserts, deletes or substitutes one code point, so the number of pairs per word is
    bounded by its length times the alphabet size. ``cell_letters`` affects only the partitioning.
    """
    num_partitions = get_parallelism(vocabulary.sparkSession)
    repartitioned = vocabulary.select("word", "n").repartition(num_partitions, "word")
    probes = _route_to_search_groups(
        repartitioned, _build_routing_trees(vocabulary, cell_letters)
    )
    groups = probes.repartition(num_partitions, *_GROUP_KEY).groupBy(*_GROUP_KEY)
    return groups.applyInArrow(
        _find_pairs_in_group, "word string, near string, near_n long"
    )


def _with_root_forms(word_forms: DataFrame) -> DataFrame:
    """Add the ``root`` of each word's form chain by pointer jumping, doubling the hops per pass."""
    roots = word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_roots = roots.selectExpr("word AS root", "root AS next_root")
        joined = materialize(
            skew_safe_join(roots, next_roots, ["root"], "word", "left"), "word-roots"
        )
        roots = joined.selectExpr("word", "coalesce(next_root, root) AS root")
        if joined.filter("next_root IS NOT NULL").isEmpty():
            return word_forms.join(roots, "word", "left").withColumn(
                "root", F.coalesce("root", "word")
            )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_ratio: float = MIN_RATIO,
    cell_letters: int = LETTERS_PER_CELL,
) -> DataFrame:
    """Group the ``word`` values produced by ``extract_words`` into clusters of spelling variants.

    Returns one row per word that has at least ``min_length`` code points and a count ``n`` of at
    least ``min_count``. ``n_near`` is its number of neighbours among those words, as defined by
    ``find_similar_words``. ``form`` is the most frequent neighbour, provided its count ``form_n``
    is at least ``min_ratio`` times ``n``; otherwise both are null. Following ``form`` transitively
    leads to the ``root``, which identifies the group.

    Ties are broken by code point order. Null and empty words are dropped, and long words are not
    truncated. Each duplicate row counts as an occurrence. Other columns are ignored, regardless of
    name. Empty input produces empty output.
    """
    if min_ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variants: min_ratio exceeds 1."
        )
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    # Combining the length and count checks prevents predicate pushdown, so the length is tested
    # once per word rather than once per occurrence.
    is_eligible = (
        F.when(F.length("word") >= max(min_length, 1), F.col("n")) >= min_count
    )
    vocabulary = materialize(word_counts.filter(is_eligible), "vocabulary")
    most_frequent = F.min(F.struct((-F.col("near_n")).alias("rank"), "near", "near_n"))
    neighbours = find_similar_words(vocabulary, cell_letters).groupBy("word")
    neighbours = neighbours.agg(
        F.count("*").alias("n_near"), most_frequent.alias("best")
    )
    form = F.when(F.col("best.near_n") >= min_ratio * F.col("n"), F.col("best"))
    word_forms = vocabulary.join(neighbours, "word", "left").withColumns(
        {
            "form": form["near"],
            "form_n": form["near_n"],
            "n_near": F.coalesce("n_near", F.lit(0)),
        }
    )
    with_roots = _with_root_forms(materialize(word_forms.drop("best"), "word-forms"))
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")
