from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CLUSTER_LIKE_CONF,
    documents,
    sort_rows,
    generate_text,
    split_words,
)
from tests.support import rows, session_settings
from tickframe.llm.mixing import (
    mix_sources,
    plan_mixture,
    compute_source_targets,
    round_targets,
)
from tickframe.llm.plans import source_mixture, standard_weights
from tickframe.llm.prefix_sums import random_sort_key
from tickframe.llm.tokens import Encoder

# Weights are assigned in code point order; UTF-16 order would put the emoji before the ligature.
SOURCES = ["", "Web", "books", "hot", "ﬁ", "🙂", None]
ROWS = [
    *((i, generate_text(i, 5 + i % 40), "hot") for i in range(150)),
    *(
        (200 + i, "\t" + generate_text(i, 30 + i), SOURCES[1:3][i % 2])
        for i in range(40)
    ),
    *((300 + i, generate_text(i, 20), None) for i in range(30)),
    (400, None, ""),
    (401, "", "hot"),
    (402, generate_text(0, 5000), "ﬁ"),
    (403, "said\xa0twice over", "🙂"),
    (403, "said\xa0twice over", "🙂"),
    (None, "no id", "hot"),
]


def reference_source_targets(sizes: dict, weights: dict) -> dict:
    """Cap targets at three epochs and redistribute the excess until none exceeds the cap."""
    targets = {}
    while len(targets) < len(sizes):
        uncapped = {
            source: weights[source] for source in sizes if source not in targets
        }
        per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped.values()
        )
        capped = {
            s: 3 * sizes[s] for s in uncapped if uncapped[s] * per_weight > 3 * sizes[s]
        }
        targets |= capped or {
            source: uncapped[source] * per_weight for source in uncapped
        }
    return targets


@given(st.lists(st.integers(0, 1000) | st.integers(0, 5), max_size=12))
def test_targets_match_iterative_redistribution(sizes):
    sizes = dict(enumerate(sizes))
    weights = standard_weights(sizes)
    targets = {
        source: float(n)
        for source, n in compute_source_targets(sizes, weights, 1, 3).items()
    }
    assert targets == pytest.approx(reference_source_targets(sizes, weights))


def test_unweighted_sources_get_zero_and_share_scales_other_targets():
    sizes = {"a": 100, "b": 100, "c": 200}
    assert compute_source_targets(sizes, {"a": 1, "b": 3}, 0.5, 1) == {
        "a": 100,
        "b": 100,
        "c": 0,
    }


def test_sources_are_truncated_at_budget_regardless_of_partitioning(spark):
    docs = documents(spark, ROWS)
    planned = plan_mixture(docs, standard_weights).collect()
    sizes = {
        s: sum(len(split_words(text)) for _, text, src in ROWS if src == s)
        for s in SOURCES
    }
    targets = reference_source_targets(sizes, standard_weights(SOURCES))
    ordered_docs = sorted(
        docs.select(random_sort_key(0), "doc_id", "text", "source").collect()
    )
    for source in SOURCES:
        source_rows = [row for row in planned if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(targets[source])
        remaining = sum(row.taken for row in source_rows)
        assert abs(remaining - targets[source]) <= 1
        expected = [
            [row.doc_id, len(split_words(row.text)), 0]
            for row in ordered_docs
            if row.source == source
        ]
        for allocation in expected * 3:
            allocation[2] += min(allocation[1], remaining)
            remaining -= min(allocation[1], remaining)
        assert sort_rows(
            (row.doc_id, row.size, row.taken) for row in source_rows
        ) == sort_rows(expected)
    assert sum(row.taken for row in planned) == sum(sizes.values())

    with session_settings(
        spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "17"}
    ):
        assert rows(
            plan_mixture(documents(spark, ROWS[::-1]), standard_weights)
        ) == sort_rows(planned)
    assert rows(plan_mixture(docs, standard_weights, seed=1)) != sort_rows(planned)


def test_mixture_matches_plan_and_truncates_at_most_one_row_per_source(spark):
    docs = documents(spark, ROWS).withColumn("n_chars", F.length("text").cast("long"))
    remaining_words = Counter()
    mixed_df = mix_sources(docs, standard_weights)
    for row in plan_mixture(docs, standard_weights).collect():
        remaining_words[row.doc_id] += row.taken
    assert mixed_df.dtypes == docs.dtypes
    originals = {row.doc_id: row for row in docs.collect()}
    truncated_counts = Counter()
    for row in mixed_df.collect():
        remaining_words[row.doc_id] -= len(split_words(row.text))
        truncated_counts[row.source] += row != originals[row.doc_id]
        assert originals[row.doc_id].text.startswith(row.text) and row.n_chars == len(
            row.text
        )
    assert not any(remaining_words.values()) and max(truncated_counts.values()) == 1


def test_budgets_count_tokens_when_encoder_is_given(spark):
    docs = documents(spark, ROWS)
    encoder = Encoder(spark)
    weights = {"hot": 1, "books": 1, "ﬁ": 2}
    total_tokens = sum(len(encoder.encode(text or "")) for _, text, _ in ROWS)
    planned = Counter()
    mixed = Counter()
    texts = {doc_id: text for doc_id, text, _ in ROWS}
    for row in plan_mixture(docs, weights, 0.5, encoder=encoder).collect():
        planned[row.source] += row.taken
    for row in mix_sources(docs, weights, 0.5, encoder=encoder).collect():
        mixed[row.source] += len(encoder.encode(row.text))
        assert texts[row.doc_id].startswith(row.text)
    assert mixed == +planned
    assert mixed == pytest.approx(
        {source: total_tokens * weight / 8 for source, weight in weights.items()}, abs=1
    )


@given(st.lists(st.fractions(0, 50, max_denominator=4)))
def test_rounding_error_is_bounded_per_budget_and_in_total(targets):
    budgets = round_targets(targets)
    assert all(
        abs(budget - target) < 1
        for budget, target in zip(budgets, targets, strict=True)
    )
    assert abs(sum(budgets) - sum(targets)) <= 0.5


def test_rounding_does_not_push_capped_source_past_epoch_limit(spark, tmp_path):
    docs = documents(
        spark, [(0, "a " * 500, "a"), (1, "b " * 11, "b"), (2, "c " * 500, "c")]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    planned = source_mixture(spark, str(tmp_path)).filter("doc_id = 1").first()
    assert planned.target == planned.taken == 33
    assert mix_sources(docs, standard_weights).filter("doc_id = 1").count() == 3
