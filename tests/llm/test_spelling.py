"""Test spelling variant grouping against a brute-force edit search. All words are synthetic."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CLUSTER_LIKE_CONF,
    documents,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import session_settings
from tickframe.llm import spelling
from tickframe.llm.kd_tree import KdTree, build_count_vectors
from tickframe.llm.spelling import (
    find_similar_words,
    group_spelling_variants,
    extract_words,
)
from tickframe.sources.tables import small_table


def reference_near_words(words) -> dict[str, set[str]]:
    """Map each word to the words one insertion, deletion or substitution away."""
    neighbours = {word: set() for word in words}
    words_by_pattern = {}
    for word in words:
        for pos in range(len(word)):
            prefix, suffix = word[:pos], word[pos + 1 :]
            words_by_pattern.setdefault((prefix, suffix), set()).add(word)
            if prefix + suffix in neighbours:
                neighbours[word].add(prefix + suffix)
                neighbours[prefix + suffix].add(word)
    for group in words_by_pattern.values():
        for word in group:
            neighbours[word] |= group - {word}
    return neighbours


def reference_variants(counts: Counter, min_length=6, min_count=5) -> list[tuple]:
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = reference_near_words(counts)
    corrections = {}
    rows = []
    for word, n in counts.items():
        best = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        corrections[word] = best if best and counts[best] >= 5 * n else None
    for word, n in counts.items():
        root = word
        while corrections[root]:
            root = corrections[root]
        rows.append(
            (
                word,
                corrections[word],
                root,
                n,
                len(neighbours[word]),
                counts.get(corrections[word]),
            )
        )
    return sort_rows(rows)


def occurrences(spark, counts):
    df = small_table(spark, "word string, n int", list(counts.items()))
    return with_conflicting_columns(
        df.withColumn("word", F.explode(F.array_repeat("word", "n")))
    )


def test_range_search_is_exact_and_prunes_most_leaves():
    rng = np.random.default_rng(0)
    points = build_count_vectors(rng.integers(97, 113, (3000, 7)))
    tree = KdTree.build(points, 8)
    for length, max_missing in ((7, 1), (8, 0)):
        queries = build_count_vectors(rng.integers(97, 113, (600, length)))
        n_extra = queries.astype(int) @ ~points.T
        n_missing = (~queries).astype(int) @ points.T
        actual = np.hstack(list(tree.points_in_reach(queries, max_missing)))
        assert (
            sorted(actual.T.tolist())
            == np.argwhere((n_extra <= 1) & (n_missing <= max_missing)).tolist()
        )
        n_leaves = np.count_nonzero(tree.first_child == 0)
        assert (
            tree.leaves_in_reach(queries, max_missing).shape[1]
            < len(queries) * n_leaves / 10
        )


@pytest.mark.parametrize(
    ("cell_letters", "cluster"), [(200_000, {}), (40, CLUSTER_LIKE_CONF)]
)
def test_groups_match_brute_force_regardless_of_tree_partitioning(
    spark, cell_letters, cluster
):
    rng = random.Random(0)
    alphabet = "aabcá\U0001d49c"
    words = {"".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(1500)}
    words |= {
        "".join(letters)
        for word in ("defgh", "ddefgh")
        for letters in permutations(word)
    }
    words |= {
        "xy" * 1500,
        "xy" * 1500 + "z",
        "xy" * 700 + "zy" + "xy" * 799,
        "yx" * 1500,
    }
    counts = Counter(
        {word: rng.choice([1, 2, 2, 10, 10, 50, 250]) for word in sorted(words)}
    )
    with session_settings(
        spark, cluster | {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}
    ):
        result_df = group_spelling_variants(
            occurrences(spark, counts), 1, 2, cell_letters=cell_letters
        )
        assert sort_rows(result_df.collect()) == reference_variants(counts, 1, 2)


def test_handles_ties_thresholds_transpositions_and_long_chains(spark):
    chain = {"b" * i + "a" * (6 - i): 5 ** (i + 1) for i in range(6)}
    counts = Counter(
        chain, mellon=5, mellen=25, mellén=25, lemlon=99, tarnis=5, tarnish=24
    )
    counts.update({"tarni": 999, "tarniss": 4, "": 9})
    actual = group_spelling_variants(occurrences(spark, {**counts, None: 9})).collect()
    assert sort_rows(actual) == reference_variants(counts)
    assert ("mellon", "mellen", "mellen", 5, 2, 25) in actual
    assert ("tarnis", None, "tarnis", 5, 1, None) in actual
    assert {row.root for row in actual if row.word in chain} == {"bbbbba"}


def test_anagram_heavy_vocabulary_does_not_skew_search_groups(spark):
    words = ["".join(letters) for letters in permutations("abcdefg")] + [
        "abcdefx",
        "abcdef",
    ]
    vocabulary = small_table(
        spark, "word string, n long", [(word, 1) for word in words]
    )
    routed_df = spelling._route_to_search_groups(
        vocabulary, spelling._build_routing_trees(vocabulary, 2000)
    )
    assert (
        max(
            row[-1] for row in routed_df.groupBy(*spelling._GROUP_KEY).count().collect()
        )
        < 800
    )
    expected = [
        (word, other, 1)
        for word, neighbours in reference_near_words(words).items()
        for other in neighbours
    ]
    assert sort_rows(find_similar_words(vocabulary, 2000).collect()) == sort_rows(
        expected
    )


def test_extract_words_splits_on_unsupported_characters_and_lowercases_only_ascii(
    spark,
):
    docs = documents(
        spark, [(1, None), (2, ""), (3, "ÉCOLE d'Été 2xĀy"), (4, "A"), (4, "A")]
    )
    expected = [
        (3, "École"),
        (3, "d"),
        (3, "Été"),
        (3, "x"),
        (3, "y"),
        (4, "a"),
        (4, "a"),
    ]
    assert sort_rows(extract_words(docs).collect()) == sort_rows(expected)
    assert group_spelling_variants(extract_words(documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="min_ratio"):
        group_spelling_variants(extract_words(docs), min_ratio=1)
