"""Test that side tables too large to broadcast are applied without shuffling stored texts."""

from datetime import UTC, datetime

import pytest

from tests.llm.corpus import CLUSTER_LIKE_CONF, documents, pages, generate_text
from tests.support import measured_work, rows, session_settings
from tickframe.llm import side_tables
from tickframe.llm.corpus import filter_by_id
from tickframe.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tickframe.llm.near_dedup import drop_near_duplicates
from tickframe.llm.revisits import (
    pages_to_captures,
    resolve_revisits,
    write_deduplicated,
)
from tickframe.sources.tables import materialize, small_table

TEXTS = [generate_text(seed % 196, 2000) for seed in range(200)]
MAX_EXPECTED_BYTES = sum(map(len, TEXTS)) / 10


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(spark):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.mark.parametrize("listed", [[], [None, 3, 3, 8, 999]])
def test_file_based_filter_matches_join_based_filter(spark, monkeypatch, listed):
    monkeypatch.setattr(side_tables, "_ENTRIES_PER_BUCKET", 1)
    docs = documents(spark, [(None, "a"), (3, "b"), *((i, "c") for i in range(40))])
    docs = docs.withColumns({"doc_id": docs.doc_id.cast("int"), "_metadata": docs.text})
    ids_df = small_table(spark, "doc_id long", list(zip(listed)))
    materialized_df = materialize(docs, "docs")
    for how in ("semi", "anti"):
        assert rows(filter_by_id(materialized_df, ids_df, how)) == rows(
            filter_by_id(docs, ids_df, how)
        )


def test_exact_dedup_shuffles_only_candidate_duplicates(spark):
    docs = materialize(documents(spark, enumerate(TEXTS)), "docs")
    with measured_work(spark) as find_metrics:
        duplicates = exact_duplicates(docs).filter("NOT kept").collect()
    with measured_work(spark) as drop_metrics:
        deduplicated = drop_exact_duplicates(docs).collect()
    assert sorted(row[:2] for row in duplicates) == [(i, 196 + i) for i in range(4)]
    assert sorted(deduplicated) == sorted(docs.filter("doc_id >= 4").collect())
    assert (
        max(find_metrics["bytes_shuffled"], drop_metrics["bytes_shuffled"])
        < MAX_EXPECTED_BYTES
    )


def test_near_dedup_does_not_shuffle_unique_texts(spark):
    # Sketches are shuffled regardless of text length, so a few long texts show the savings best.
    texts = [
        *(" ".join(TEXTS[i : i + 10]) for i in range(0, 190, 10)),
        generate_text(999, 99),
    ]
    docs = materialize(
        documents(spark, enumerate([*texts, texts[-1] + " end"])), "docs"
    )
    with measured_work(spark) as metrics:
        assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == [
            *range(20)
        ]
    assert metrics["bytes_shuffled"] < MAX_EXPECTED_BYTES


def test_archive_write_does_not_shuffle_payloads(spark, output):
    materialized_df = materialize(
        pages(spark, [(i, "u", text) for i, text in enumerate(TEXTS)]), "pages"
    )
    with measured_work(spark) as metrics:
        write_deduplicated(
            pages_to_captures(materialized_df, datetime.now(UTC)), output
        )
    assert metrics["bytes_shuffled"] < MAX_EXPECTED_BYTES / 2
    revisits = resolve_revisits(spark, output).filter("record_type = 'revisit'")
    assert rows(revisits.select("page_id", "refers_to")) == [
        (196 + i, i) for i in range(4)
    ]
