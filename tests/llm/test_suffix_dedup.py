import math
import random
import tracemalloc
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CLUSTER_LIKE_CONF,
    group_by_destination,
    documents,
    sort_rows,
    generate_text,
    run_sql,
)
from tests.support import get_physical_plan, rows, session_settings
from tickframe.llm import plans, suffix_dedup
from tickframe.llm.parcels import Exchange, unpack_records
from tickframe.llm.suffix_dedup import drop_repeated_passages, remove_repeated_passages
from tickframe.llm.suffix_sorting import DIFFERENCE_COVER, COVER_PERIOD, SuffixSorter

PASSAGE = generate_text(0, 60)
LONG = generate_text(1, 30_000)
FIFTY_CHAR_TEXT = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
ROWS = [
    *(
        (
            90 - i,
            f"{generate_text(10 + i, 20)} {PASSAGE[i : 300 - 2 * i]} {generate_text(50 + i, 9)}",
        )
        for i in range(30)
    ),
    *(
        (100 + i, "".join(random.Random(i).choices(["ab" * 9, "a" * 17, "\0"], k=40)))
        for i in range(9)
    ),
    (-5, FIFTY_CHAR_TEXT),
    (200, f"<{FIFTY_CHAR_TEXT}>"),
    (201, f"({FIFTY_CHAR_TEXT[:49]}"),
    (202, f"{FIFTY_CHAR_TEXT[49:]} does not complete the one before"),
    (203, FIFTY_CHAR_TEXT * 2),
    (204, LONG),
    (205, f"{LONG[:70_000]}changed{LONG[70_010:]}"),
    (206, generate_text(2, 30) * 3),
    (207, "z" * 100_000),
    (208, "z" * 50),
    (209, generate_text(3, 30)),
    (209, generate_text(3, 30)),
    (209, generate_text(4, 30) + PASSAGE),
    (None, generate_text(3, 30)),
    (210, None),
    (211, ""),
    (212, "x" + "é" * 30),
    (213, "ĩ" + "é" * 29 + "è"),
    # A passage repeated within a document that only partly appears in an earlier document.
    (214, generate_text(5, 40)[30:140]),
    (215, generate_text(5, 40) * 6),
    (216, generate_text(5, 40) * 2),
]


def brute_force_dedup(records, min_length: int):
    docs = [
        (i, math.inf if i is None else i, (text or "").encode()) for i, text in records
    ]
    first_rank = {}
    for _, rank, text in sorted(docs, key=lambda row: row[1]):
        for offset in range(len(text) - min_length + 1):
            first_rank.setdefault(text[offset : offset + min_length], rank)
    for doc_id, rank, text in docs:
        removed = np.zeros(len(text), bool)
        for offset in range(len(text) - min_length + 1):
            if first_rank[text[offset : offset + min_length]] < rank:
                removed[offset : offset + min_length] = True
        spans = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        yield doc_id, len(text), spans.tolist(), np.frombuffer(text, np.uint8)[
            ~removed
        ].tobytes()


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abc"]), st.integers(1, 90)
        )
    )
)
def test_concatenated_buckets_match_suffix_array_with_long_common_prefixes(repeats):
    text = b"".join(pattern * count for pattern, count in repeats)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.ones(len(text), bool), size=50
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_buckets_use_less_memory_than_full_suffix_array():
    data = np.random.default_rng(0).integers(97, 123, 2**21, np.uint8)
    sorter = SuffixSorter(data)
    mask = np.ones(len(data), bool)
    tracemalloc.start()
    sizes = [len(bucket) for bucket in sorter.buckets(mask, size=2**14)]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sum(sizes) == len(data) and max(sizes) < 2**15 and peak < 3 * len(data)


def test_long_single_byte_runs_do_not_skew_shards():
    stages = suffix_dedup._DedupStages(
        50, Exchange(64), suffix_dedup.HOT_RUN_THRESHOLD, whole_characters=False
    )
    blocks = [
        pa.table({"doc_id": [i], "text": [b"=" * 200_000], "block": [i]})
        for i in range(16)
    ]
    anchor_counts = group_by_destination(map(stages.tally_anchors, blocks))
    shared_anchors = group_by_destination(
        map(stages.find_shared, anchor_counts.values())
    )
    pieces = group_by_destination(
        stages.send_pieces(blocks[block_id], messages)
        for block_id, messages in shared_anchors.items()
    )
    counts = [
        len(unpack_records(messages, suffix_dedup._PIECE_DTYPE)[0])
        for messages in pieces.values()
    ]
    assert sum(counts) > 16 * 200_000 // 65 and max(counts) < sum(counts) / 15


@pytest.mark.parametrize(
    "length, sizes, cluster",
    [
        (50, {}, {}),
        (50, {"block_bytes": 30_000, "hot_runs": 3}, CLUSTER_LIKE_CONF),
        (50, {"block_bytes": 6000, "fan_out": 7}, CLUSTER_LIKE_CONF),
        (17, {}, {}),
    ],
)
def test_passage_removal_matches_brute_force(spark, length, sizes, cluster):
    with session_settings(spark, cluster):
        actual = remove_repeated_passages(
            documents(spark, ROWS), length, **sizes
        ).collect()
    actual = [
        (i, size, list(map(list, spans)), deduped) for i, size, spans, deduped in actual
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(ROWS, length))


def test_plan_matches_brute_force_and_shuffles_text_once(spark, tiny_dir):
    columns = run_sql(tiny_dir, "SELECT doc_id, text FROM documents").to_pydict()
    result = plans.repeated_passages(spark, tiny_dir)
    assert rows(result) == sort_rows(
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for doc_id, size, spans, deduped in brute_force_dedup(
            zip(*columns.values()), 50
        )
    )
    assert get_physical_plan(result).count("ReusedExchange") == 2


def test_partition_count_scales_with_blocks_and_text_is_shuffled_once(spark):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        result = remove_repeated_passages(documents(spark, ROWS), block_bytes=6000)
        assert len(result.collect()) == len(ROWS) and result.rdd.getNumPartitions() > 3
        assert get_physical_plan(result).count("ReusedExchange") == 2


def test_drop_repeated_passages_preserves_schema_and_utf8_boundaries(spark):
    passage = generate_text(90, 40)
    # In UTF-8, "é" and "©" share their last byte, and "ñ" and "ö" share their first.
    texts = [f"é{passage}ñ", f"©{passage}ö", passage, None, "", "short"]
    expected_texts = [texts[0], "©ö", "", None, "", "short"]

    def make_docs_df(values):
        docs = documents(spark, [*enumerate(values), (1, values[1]), (None, values[2])])
        return docs.withColumns(
            {"n_chars": F.length("text"), "tags": F.array("source")}
        )

    cleaned = drop_repeated_passages(make_docs_df(texts))
    assert cleaned.dtypes == make_docs_df(texts).dtypes
    assert sort_rows(cleaned.collect()) == sort_rows(
        make_docs_df(expected_texts).collect()
    )
    assert drop_repeated_passages(documents(spark, [])).collect() == []
