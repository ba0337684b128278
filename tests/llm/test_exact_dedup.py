from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    CLUSTER_LIKE_CONF,
    documents,
    sort_rows,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows, rows, session_settings
from tickframe.llm import plans, plans_sql
from tickframe.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    repeated_fingerprints,
)
from tickframe.llm.quotient_filter import CountingQuotientFilter

LONG = generate_text(0, 200_000)
ROWS = [
    *((i, generate_text(i % 25, 8)) for i in range(40)),
    *((100 + i, "Hot Text") for i in range(30)),
    (200, "hOT tEXT"),
    (201, "École"),
    (202, "école"),
    (203, None),
    (204, ""),
    (205, " "),
    (206, LONG),
    (207, LONG),
    (208, LONG + "!"),
    (209, "twice"),
    (209, "twice"),
    (None, "twice"),
    (None, "alone"),
]


def group_duplicates(records):
    groups = defaultdict(list)
    for doc_id, text in records:
        groups[(text or "").encode().lower()].append(doc_id)
    return {
        text: (max(set(ids) - {None}, default=None), ids)
        for text, ids in groups.items()
    }


@settings(deadline=None)
@given(st.integers(2, 63), st.data())
def test_filters_of_any_size_merge_losslessly(bits, data):
    counts_strategy = st.dictionaries(
        st.integers(0, 2**bits - 1), st.integers(1, 300), max_size=40
    )
    counters = list(
        map(Counter, data.draw(st.lists(counts_strategy, min_size=1, max_size=4)))
    )
    filters = [
        CountingQuotientFilter.of(np.fromiter(c.elements(), np.int64), bits)
        for c in counters
    ]
    deserialized = [
        CountingQuotientFilter.from_bytes(cqf.to_bytes()) for cqf in filters
    ]
    merged = CountingQuotientFilter.merge(deserialized)
    assert list(zip(*merged.items())) == sorted(sum(counters, Counter()).items())


def test_million_duplicates_use_two_filter_slots():
    cqf = CountingQuotientFilter.of(np.full(1_000_000, 12345), 40)
    assert np.count_nonzero(cqf.slots) == 2 and len(cqf.to_bytes()) < 50


def test_returns_only_repeated_fingerprints(spark):
    fingerprints_df = spark.range(0, 1010, 1, 4).selectExpr(
        "id % 1000 * 1001 AS fingerprint"
    )
    assert set(rows(repeated_fingerprints(fingerprints_df, 20))) == {
        (i * 1001,) for i in range(10)
    }


@pytest.mark.parametrize("bits, cluster", [(48, {}), (4, CLUSTER_LIKE_CONF)])
def test_groups_match_brute_force_despite_fingerprint_collisions(spark, bits, cluster):
    expected = [
        (doc_id, keep_id, len(ids), doc_id == keep_id, sha256(text).hexdigest())
        for text, (keep_id, ids) in group_duplicates(ROWS).items()
        for doc_id in ids
    ]
    with session_settings(spark, cluster):
        assert rows(exact_duplicates(documents(spark, ROWS), bits)) == sort_rows(
            expected
        )


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    docs = documents(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    deduplicated = rows(deduplicated)
    assert set(deduplicated) <= set(rows(docs))
    expected = {
        text: (keep_id, [keep_id])
        for text, (keep_id, _) in group_duplicates(ROWS).items()
    }
    assert group_duplicates(row[:2] for row in deduplicated) == expected


def test_plan_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, plans_sql.EXACT_DUPLICATES)
    assert_same_rows(plans.exact_duplicates(spark, sample_dir), expected)
