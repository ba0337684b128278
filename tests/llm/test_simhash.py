"""Test SimHash against a pure-Python reference, and block tables against all-pairs comparison."""

import random
import string
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    CLUSTER_LIKE_CONF,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import session_settings
from tickframe.llm.block_tables import (
    assign_hamming_clusters,
    find_near_fingerprint_pairs,
)
from tickframe.llm.simhash import fingerprint_documents, hamming_similarity, simhash
from tickframe.sources.tables import small_table


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    terms = Counter(
        word.lower().strip(string.punctuation) or word for word in split_words(text)
    )
    votes = [0] * 64
    for term, count in terms.items():
        digest = xxhash.xxh3_64_intdigest(term.encode())
        for bit in range(64):
            votes[bit] += (
                min(len(term), 10) ** 2 * count.bit_length() * (digest >> bit & 1 or -1)
            )
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def generate_clustered_fingerprints(size: int, max_flips: int) -> list[int]:
    """Generate sparse clusters plus a dense one whose members differ in the same few bits."""
    rng = random.Random(size)
    centres = [0, 2**64 - 1, 2**63, rng.getrandbits(64)]
    flips = [rng.sample(range(64), rng.randint(0, max_flips)) for _ in range(size)]
    sparse = [rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in flips]
    dense = [0xABCD << 40 | rng.getrandbits(7) << 9 for _ in range(size // 4)]
    return [to_signed_int64(value) for value in (*sparse, *dense, rng.getrandbits(64))]


def fingerprint_table(spark, rows):
    return with_conflicting_columns(
        small_table(spark, "doc_id long, fingerprint long", rows)
    )


def test_fingerprints_match_reference_simhash(spark):
    texts = [
        None,
        "",
        " \n",
        "a b",
        "--- Émile, ÉMILE! (x)",
        "ha " * 9,
        "\U0001f600" * 50,
    ]
    texts += [
        generate_text(1, 200_000),
        generate_text(2, 80),
        generate_text(2, 80),
        generate_text(2, 80).upper(),
    ]
    rows = [*enumerate(texts), (8, texts[8])]
    actual = fingerprint_documents(documents(spark, rows)).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        (doc_id, reference_simhash(text)) for doc_id, text in rows
    )
    clusters = {row.doc_id: row[2:] for row in actual}
    assert [clusters[i] for i in (2, 3, 7, 10)] == [(0, 2), (3, 0), (7, 0), (8, 3)]


def test_similarity_decreases_with_fraction_of_words_changed(spark):
    words = generate_text(3, 3000).split()
    replacements = generate_text(4, 3000).upper().replace("A", "Y").split()
    pairs = [
        (" ".join(words), " ".join(replacements[:n] + words[n:]))
        for n in (0, 60, 1000, 3000)
    ]
    df = small_table(spark, "one string, other string", pairs)
    similarity_df = df.select(hamming_similarity(simhash("one"), simhash("other")))
    identical, few_changed, third_changed, all_changed = (
        row[0] for row in similarity_df.collect()
    )
    assert identical == 1 and few_changed > 0.85 > third_changed > all_changed > 0.3


@pytest.mark.parametrize(
    ("radius", "bucket_size"), [(1, 1), (3, 512), (3, 20), (6, 512)]
)
def test_block_tables_find_every_pair_once(spark, radius, bucket_size):
    values = generate_clustered_fingerprints(400, radius + 1)
    expected = [
        (*pair, hamming_distance(*pair))
        for pair in combinations(sorted(set(values)), 2)
    ]
    df = fingerprint_table(spark, list(enumerate([*values, None])))
    actual = find_near_fingerprint_pairs(df, radius, bucket_size).collect()
    assert sorted(actual) == [pair for pair in expected if pair[2] <= radius]


def test_clusters_and_link_counts_match_brute_force_with_shuffle_joins(spark):
    values = [*generate_clustered_fingerprints(160, 4), *[77] * 100]
    adjacency = [
        [j for j, other in enumerate(values) if hamming_distance(value, other) <= 3]
        for value in values
    ]
    cluster_ids = list(range(len(values)))
    while cluster_ids != (
        merged := [min(cluster_ids[j] for j in neighbours) for neighbours in adjacency]
    ):
        cluster_ids = merged
    expected = [
        (i, values[i], cluster_ids[i], len(adjacency[i]) - 1)
        for i in range(len(values))
    ]
    expected += [(None, 0x5555 << 20, None, 0), (999, None, None, 0)]
    df = fingerprint_table(spark, [row[:2] for row in expected])
    with session_settings(spark, CLUSTER_LIKE_CONF):
        actual = assign_hamming_clusters(df, bucket_size=30)
        assert actual.columns[: len(df.columns)] == df.columns
        actual = actual.select("doc_id", "fingerprint", "class_id", "n_links").collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_handles_empty_input_and_rejects_out_of_range_radius(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="radius"):
        find_near_fingerprint_pairs(fingerprint_table(spark, []), radius=8)
