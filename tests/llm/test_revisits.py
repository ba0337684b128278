import gzip
import zlib
from datetime import UTC, datetime
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from tests.llm.corpus import (
    CLUSTER_LIKE_CONF,
    make_external_warc_record,
    sort_rows,
    pages,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows, rows, session_settings
from tickframe.errors import OccupiedOutputError
from tickframe.llm import plans, plans_sql
from tickframe.llm.revisits import (
    pages_to_captures,
    read_captures,
    resolve_revisits,
    write_deduplicated,
)
from tickframe.llm.warc_files import read_records, write_records

NOON = datetime(2025, 1, 2, 12, tzinfo=UTC)
# A synthetic payload that mimics the boundary between two WARC records.
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0" + "é" * 60
ROWS = [
    *((50 - i, f"https://example.com/{i}", generate_text(1, 40)) for i in range(20)),
    (60, "https://example.com/a\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    (61, None, WARC_LIKE_PAYLOAD),
    (62, "u", "x" * 99),
    (63, "u", "x" * 99),
    (64, "u", "é" * 50),
    (65, "u", "é" * 50),
    (65, "u", "é" * 50),
    (None, "u", "é" * 50),
    (66, "u", None),
    (67, "u", ""),
    (68, "u", generate_text(2, 300_000)),
]


def expected_records():
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_html in ROWS
            if other_html == html and other_id is not None
        )
        type_and_ref = (
            ("revisit", original_id)
            if len(payload) >= 100 and original_id != page_id
            else ("response", None)
        )
        yield page_id, len(payload), sha256(payload).hexdigest(), *type_and_ref


def iter_gzip_members(folder):
    for file in Path(folder).glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            remaining = decompressor.unused_data


@pytest.mark.parametrize("cluster", [{}, CLUSTER_LIKE_CONF])
def test_pages_round_trip_through_archives(spark, output, cluster):
    with session_settings(spark, cluster):
        write_deduplicated(pages_to_captures(pages(spark, ROWS), NOON), output)
        assert rows(resolve_revisits(spark, output).drop("url")) == sort_rows(
            expected_records()
        )
        restored = rows(read_captures(spark, output).select("page_id", "payload"))
    assert restored == sort_rows((i, (html or "").encode()) for i, _, html in ROWS)

    members = list(iter_gzip_members(output))
    assert len(members) == len(ROWS)
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    assert sum(generate_text(1, 40).encode() in member for member in members) == 1
    assert (
        sum(
            b"WARC-Refers-To-Target-URI: https://example.com/19\r" in member
            for member in members
        )
        == 19
    )


def test_external_archives_are_deduplicated_with_new_headers(spark, tmp_path, output):
    http_header = b"HTTP/1.1 200 OK\r\n\r\n"
    body = bytes(range(256))
    (input_dir := tmp_path / "old").mkdir()
    (input_dir / "a b.warc").write_bytes(
        make_external_warc_record("request", 1, b"GET / HTTP/1.1\r\n\r\n", "R")
        + make_external_warc_record("response", 3, http_header + body, "A")
    )
    records = make_external_warc_record(
        "response", 2, http_header + body, "A"
    ) + make_external_warc_record("revisit", 4, http_header, "A")
    (input_dir / "c.warc.gz").write_bytes(
        gzip.compress(
            records + make_external_warc_record("revisit", 5, http_header, "B")
        )
    )

    captures = read_captures(spark, str(input_dir))
    assert rows(captures.filter("payload IS NULL").select("url")) == [
        ("http://example.org/5",)
    ]
    write_deduplicated(captures.filter("payload IS NOT NULL"), output)
    written = {
        row.fields["warc-target-uri"][-1]: row
        for row in read_records(spark, output).collect()
    }
    assert {page: row.payload for page, row in written.items()} == {
        "2": body,
        "3": b"",
        "4": b"",
    }
    new_record_id = written["2"].fields["warc-record-id"]
    assert (
        new_record_id.startswith("<urn:uuid:")
        and written["4"].fields["warc-refers-to"] == new_record_id
    )


def test_truncated_archive_raises_and_is_not_overwritten(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_external_warc_record("response", 1, b"x" * 500, "A")[:-100]
    )
    with pytest.raises(PythonException, match="middle of a record"):
        read_records(spark, str(tmp_path)).collect()
    with pytest.raises(OccupiedOutputError):
        write_records(spark.sql("SELECT binary('') AS record"), str(tmp_path))


def test_retried_task_writes_each_record_exactly_once(spark, output):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    records = spark.range(0, 60_000, 1, 2).selectExpr("binary(string(id)) AS record")
    write_records(records.mapInArrow(fail_first_attempt, records.schema), output)
    sizes = [
        len(gzip.decompress(file.read_bytes()))
        for file in Path(output).glob("*.warc.gz")
    ]
    assert len(sizes) == 2 and sum(sizes) == sum(len(str(i)) for i in range(60_000))


def test_empty_input_writes_no_records(spark, output):
    write_deduplicated(pages_to_captures(pages(spark, []), NOON), output)
    assert resolve_revisits(spark, output).collect() == []


def test_archived_pages_plan_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, plans_sql.ARCHIVED_PAGES)
    assert_same_rows(plans.archived_pages(spark, sample_dir), expected)
