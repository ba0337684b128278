import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    CLUSTER_LIKE_CONF,
    documents,
    sort_rows,
    generate_text,
    split_words,
)
from tests.support import rows, session_settings
from tickframe.llm.alignment import is_within_distance, find_spanning_edges
from tickframe.llm.arrays import mix64
from tickframe.llm.components import connected_components
from tickframe.llm.near_dedup import (
    NearSettings,
    drop_near_duplicates,
    near_duplicate_links,
    near_duplicates,
)
from tickframe.llm.order_minhash import compute_order_sketches, hash_shingles


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for edit in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"new{seed}x{edit}"] * rng.randint(0, 1)
    return " ".join(words)


SLIDING_WINDOW_WORDS = generate_text(7, 300).split()
ROWS = [
    # Variants above and below the similarity threshold, and a large cluster of near-duplicates.
    *((i, apply_random_edits(generate_text(i % 3, 120), i // 6, i)) for i in range(48)),
    *(
        (100 + i, apply_random_edits(generate_text(5, 100), 1 + i // 30, i))
        for i in range(40)
    ),
    # A transitive chain whose endpoints do not overlap, and texts that share only boilerplate.
    *((230 - i, " ".join(SLIDING_WINDOW_WORDS[8 * i :][:90])) for i in range(20)),
    *(
        (300 + i, generate_text(8, 50) + " " + generate_text(300 + i, 50))
        for i in range(20)
    ),
    (400, generate_text(9, 60) + " " + generate_text(10, 60)),
    (401, generate_text(10, 60) + " " + generate_text(9, 60)),
    (402, (generate_text(9, 60) + "\t\n" + generate_text(10, 60)).upper()),
    (403, None),
    (404, " "),
    (405, "two words"),
    (406, "Two  words"),
    (407, "two more words"),
    (408, "la " * 100),
    (409, "la " * 90),
    (410, "la " * 50),
    (410, "la " * 50),
    (None, generate_text(5, 100)),
]


def lcs_length(left, right) -> int:
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for j, right_item in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_item == right_item
                else max(prev_row[j + 1], row[j])
            )
    return row[-1]


def reference_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[endpoint] for endpoint in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


@pytest.fixture(scope="module")
def linked() -> set[tuple]:
    """Return the near-duplicate ID pairs in ``ROWS``, found by brute-force comparison."""
    sequences = {}
    for doc_id, text in ROWS[:-1]:
        words = split_words((text or "").lower())
        shingles = [" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]
        sequences[doc_id] = shingles, words

    def meets_threshold(left: list, right: list, threshold_tenths: int) -> bool:
        matches = lcs_length(left, right) if set(left) & set(right) else 0
        return 10 * matches >= threshold_tenths * (len(left) + len(right) - matches)

    def is_similar(pair) -> bool:
        (left, left_words), (right, right_words) = map(sequences.get, pair)
        if not set(left) & set(right):
            return False
        return meets_threshold(left, right, 8) or meets_threshold(
            left_words, right_words, 9
        )

    return set(filter(is_similar, combinations(sorted(sequences), 2)))


@pytest.fixture(scope="module")
def classes(linked) -> dict:
    return reference_components(dict(ROWS[:-1]), linked) | {None: None}


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(0, 5), min_size=1, max_size=90)] * 2)
def test_banded_alignment_matches_full_dp_table(left, right):
    distance = len(left) + len(right) - 2 * lcs_length(left, right)
    assert is_within_distance(np.array(left), np.array(right), distance)
    assert not is_within_distance(np.array(left), np.array(right), distance - 1)


def test_large_cluster_yields_spanning_tree_instead_of_all_pairs():
    sequences = [mix64(np.append(np.arange(50), 100 + i)) for i in range(500)]
    edges = list(find_spanning_edges(sequences, np.arange(500), Fraction(4, 5)))
    assert len(edges) == 499 and set(
        reference_components(range(500), edges).values()
    ) == {0}


def test_sketches_are_sensitive_to_order_and_repetition():
    words = generate_text(0, 2004).split()
    texts = [words, words[:1604], words[1000:] + words[:1000], words * 3]
    sketches = compute_order_sketches(
        hash_shingles(pa.array(map(" ".join, texts)), 5), 2000, 3
    )
    match_rates = (sketches[1:] == sketches[0]).mean(axis=1)
    np.testing.assert_allclose(
        match_rates, [0.8**3, 2 * 0.5**3, (1 / 3) ** 3], atol=0.035
    )


def test_lower_threshold_requires_fewer_matching_sketches():
    assert [NearSettings(threshold).min_shared for threshold in (0.7, 0.8, 1.0)] == [
        3,
        9,
        48,
    ]
    with pytest.raises(ValueError, match="more sketches"):
        NearSettings(0.5)


def test_finds_pairs_exactly_at_low_threshold(spark):
    # The first 54 of 104 words contain exactly half of the shingles.
    texts = [generate_text(seed, 104).split() for seed in range(60)]
    data = [(i, " ".join(words)) for i, words in enumerate(texts)]
    data += [(100 + i, " ".join(words[: 54 - i % 2])) for i, words in enumerate(texts)]
    result_df = near_duplicates(documents(spark, data), NearSettings(0.5, sketches=128))
    dropped = rows(result_df.filter("NOT kept").drop("kept"))
    assert dropped == [(100 + i, i) for i in range(0, 60, 2)]


def test_finds_duplicates_with_five_percent_of_words_replaced(spark):
    data = [(seed, generate_text(seed, 200)) for seed in range(100)]
    for seed, text in data[:100]:
        replaced = random.Random(seed).sample(range(200), 10 if seed < 80 else 20)
        words = [
            f"new{pos}" if pos in replaced else word
            for pos, word in enumerate(text.split())
        ]
        data.append((100 + seed, " ".join(words)))
    dropped = rows(
        near_duplicates(documents(spark, data)).filter("NOT kept").drop("kept")
    )
    assert (
        set(dropped) <= {(100 + seed, seed) for seed in range(80)}
        and len(dropped) >= 78
    )


def test_connected_components_of_paths_and_stars_spanning_many_chunks(spark):
    path = random.Random(0).sample(range(100, 160), 60)
    edges = [*zip(path, path[1:]), *((i, i + 1) for i in range(40))]
    edges += [(999, i) for i in range(200, 260)] + [(5, 5), (0, 1), (500, 500)]
    with session_settings(spark, CLUSTER_LIKE_CONF):
        result_df = connected_components(
            spark.createDataFrame(edges).coalesce(2), portion_bytes=100
        )
    roots = reference_components(
        {endpoint for edge in edges for endpoint in edge}, edges
    )
    assert rows(result_df) == sort_rows(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_links_are_true_matches_and_connect_every_cluster(spark, linked, classes):
    edges = rows(near_duplicate_links(documents(spark, ROWS)))
    assert set(edges) <= linked and len(edges) < 2 * len(ROWS)
    assert reference_components(classes, edges) == classes


def test_empty_input_has_no_clusters_or_links(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()
    assert near_duplicate_links(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("crowd_chunks", [1000, 1], ids=["in full", "thinned"])
def test_clusters_match_brute_force_when_buckets_are_tiled(
    spark, classes, crowd_chunks
):
    small_tile_settings = NearSettings(chunk_words=1500, crowd_chunks=crowd_chunks)
    with session_settings(spark, CLUSTER_LIKE_CONF):
        actual = rows(near_duplicates(documents(spark, ROWS), small_tile_settings))
    assert actual == sort_rows((i, classes[i], classes[i] == i) for i, _ in ROWS)
    assert (
        classes[230] == 211
        and classes[402] == 400 != classes[401]
        and classes[409] == 408
    )


def test_keeps_one_document_per_cluster_and_compares_long_texts_in_full(spark, classes):
    prefix = generate_text(20, 60_000)
    long_text = generate_text(20, 60_000) + generate_text(21, 60_000)
    data = [
        *ROWS,
        (500, long_text),
        (501, apply_random_edits(long_text, 900, 0)),
        (502, prefix + generate_text(22, 60_000)),
    ]
    docs = documents(spark, data)
    kept_ids = {*classes.values(), 500, 502}
    expected = [row for row in rows(docs.distinct()) if row[0] in kept_ids]
    assert rows(drop_near_duplicates(docs)) == expected
