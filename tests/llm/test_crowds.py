"""Test that near-duplicate search over templated texts scales near-linearly and loses no pairs."""

from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import CLUSTER_LIKE_CONF, documents, generate_text
from tests.llm.test_near_dedup import lcs_length, apply_random_edits
from tests.support import rows, session_settings
from tickframe.llm import near_dedup
from tickframe.llm.crowds import Allowance, thinned
from tickframe.llm.near_dedup import NearSettings, near_duplicates
from tickframe.sources.tables import materialize

TEMPLATE = generate_text(0, 80)


def page(seed: int, num_unique_words: int) -> str:
    return " ".join([TEMPLATE, *(f"own{seed}x{i}" for i in range(num_unique_words))])


def grams(words: list, width: int) -> list[tuple]:
    return [tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))]


def similarity(left: list, right: list) -> Fraction:
    matches = lcs_length(left, right)
    return Fraction(matches, len(left) + len(right) - matches)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.sampled_from("bbbbbblr")), max_size=40)
)
def test_prefix_length_exceeds_unshared_ngram_count(alignment):
    texts = [
        [0, *(word for word, side in alignment if side != other_side)]
        for other_side in "rl"
    ]
    allowances = [
        Allowance.of_words(similarity(*texts)),
        Allowance.of_shingles(3, similarity(*(grams(words, 3) for words in texts))),
    ]
    for allowance in allowances:
        for text, other_text in (texts, texts[::-1]):
            ngrams = grams(text, allowance.width)
            num_unshared = len(set(ngrams) - set(grams(other_text, allowance.width)))
            long_prefix, short_prefix = allowance.prefixes(len(ngrams))
            assert num_unshared < long_prefix and (
                num_unshared < short_prefix or len(text) > len(other_text)
            )


@pytest.mark.parametrize(
    "cluster", [{}, CLUSTER_LIKE_CONF], ids=["broadcast", "shuffled"]
)
def test_splitting_oversized_bucket_preserves_similar_pairs(spark, cluster):
    records = [
        (i, page(i, num_unique))
        for i, num_unique in enumerate([0, 2, 9, 12, 17, 18, 19, 20, 30, 60] * 2)
    ]
    records += [
        (100 + i, apply_random_edits(text, 1 + i % 7, i)) for i, text in records
    ]
    records += [
        (200, ""),
        (201, "la " * 100),
        (202, "la " * 90),
        (8, page(9, 61)),
        records[3],
    ]
    tokenized = [(doc_id, text.lower().split() or [""]) for doc_id, text in records]
    similar_pairs = {
        (left_id, right_id)
        for (left_id, left_words), (right_id, right_words) in combinations(
            sorted(tokenized), 2
        )
        if similarity(left_words, right_words) >= Fraction(9, 10)
        or similarity(grams(left_words, 5), grams(right_words, 5)) >= Fraction(4, 5)
    }
    texts_df = materialize(documents(spark, records).select("doc_id", "text"), "texts")
    bucket_df = materialize(
        texts_df.selectExpr("doc_id", "1L weight", "7L bucket").distinct(), "crowd"
    )
    with session_settings(spark, cluster):
        members_df = thinned(
            bucket_df, texts_df, NearSettings().allowances, rare_up_to=4, part_weight=2
        )
    buckets = members_df.toPandas().groupby("bucket")["doc_id"].agg(sorted)
    candidate_pairs = {pair for bucket in buckets for pair in combinations(bucket, 2)}
    assert {(0, 6), (8, 9), (9, 109), (201, 202)} <= similar_pairs
    assert similar_pairs - candidate_pairs == {(3, 3)} and not candidate_pairs & {
        (0, 9),
        (18, 19),
    }


def test_replication_factor_stays_bounded_as_bucket_grows(spark, monkeypatch):
    def materialize_spy(df, label):
        materialized_df = materialize(df, label)
        if label == "tiles":
            tile_row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(near_dedup, "materialize", materialize_spy)
    tile_row_counts, replication_factors = [], []
    for size in (400, 1600):
        records = [(i, page(i, 20 + i % 10)) for i in range(size)]
        records += [
            (size + i, apply_random_edits(records[i][1], 2, i))
            for i in range(0, size, 50)
        ]
        result_df = near_duplicates(
            documents(spark, records), NearSettings(chunk_words=5000)
        )
        expected_duplicates = {(size + i, i) for i in range(0, size, 50)}
        assert (
            set(rows(result_df.where("NOT kept").drop("kept"))) == expected_duplicates
        )
        replication_factors.append(sum(tile_row_counts[-2:]) / len(records))
    assert max(replication_factors) < 4
