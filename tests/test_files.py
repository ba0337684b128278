"""Tests for reading and writing price files, line archives and CSV tables."""

import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.awkward_market import EDGE_CASE_TEXTS
from tests.support import (
    bars,
    day,
    write_price_folder,
    published,
    report,
    rows,
    session_settings,
)
from tickframe.errors import MissingInputError, OccupiedOutputError
from tickframe.functions.parsing import parse_date, parse_number, parse_whole_number
from tickframe.jobs import prices, training_sets
from tickframe.operators.sentiment import daily_sentiment
from tickframe.sources import named_files, price_files
from tickframe.sources.csv_tables import read_csv_table, write_csv_table
from tickframe.sources.flat_files import read_flat_files
from tickframe.sources.folders import scratch_folder, get_shared_folder
from tickframe.sources.line_files import read_lines, write_lines
from tickframe.sources.tables import LINE_SCHEMA, save_table

# Synthetic price file with deliberately malformed and duplicate rows.
DIRTY_FILE = """\
Price,Close,High,Low,Open,Volume
Ticker,AAA,AAA,AAA,AAA,AAA
Date,,,,,
2024-01-02,9,11,9,9.5,100
not-a-date,10,11,9,9.5,100

2024-01-03,junk,11,9,9.5,100
2024-01-05,10,11,9,9.5
2024-01-08, 12 ,13,11,11.5,120.0
2024-01-02,10,11,9,9.5,100
2024-01-02,NaN,11,9,9.5,100
"""


@pytest.mark.parametrize(
    ("parse", "expected"),
    [
        (parse_number, {"+.5": 0.5, "5.": 5.0, "-1e2": -100.0}),
        (
            parse_number,
            dict.fromkeys(["", "7d", "NaN", "Infinity", "1e999", "0x1p3", "1\x85"]),
        ),
        (
            parse_whole_number,
            {"120.9": 120, "-1.9": -1, "1.2e+05": 120000, "1e-999999999": 0},
        ),
        (
            parse_whole_number,
            {str(2**63 - 1): 2**63 - 1, str(2**63): None, "1e300": None},
        ),
        (
            parse_date,
            {"2024-01-02": day(1), "2024-02-30": None, "2024-1-2": None, "2024": None},
        ),
    ],
)
def test_fields_are_parsed_strictly(spark, parse, expected):
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(rows(df.select("text", parse(F.col("text"))))) == expected


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_dirty_file_is_split_into_valid_bars_and_rejected_lines(
    spark, tmp_path, output, line_end
):
    (tmp_path / "AAA_stock_prices.csv").write_bytes(
        DIRTY_FILE.replace("\n", line_end).encode()
    )
    (tmp_path / "NONE_stock_prices.csv").write_text(price_files.HEADER.format("NONE"))
    loaded = prices.load_price_files(spark, str(tmp_path), output)
    assert rows(loaded) == [
        ("AAA", day(1), 10.0, 11.0, 9.0, 9.5, 100),
        ("AAA", day(7), 12.0, 13.0, 11.0, 11.5, 120),
    ]
    assert report(spark, output, "rows_loaded") == [
        ("AAA", "2", "6"),
        ("NONE", "0", "0"),
    ]
    lines = read_lines(spark, str(tmp_path), price_files.SUFFIX)
    assert dict(
        rows(prices.quarantine_price_lines(lines, output).select("line_no", "reason"))
    ) == {
        4: "repeated_date",
        5: "bad_date",
        6: "blank",
        7: "bad_number",
        8: "field_count",
        11: "bad_number",
    }


def test_line_numbers_are_preserved_across_part_files_and_input_splits(spark, tmp_path):
    lines = [
        (name, i, f"{name} line {i}")
        for name in ("a/b.txt", "c.txt")
        for i in range(1, 1001)
    ]
    write_lines(spark.createDataFrame(lines, LINE_SCHEMA), str(tmp_path), 300)
    assert len(os.listdir(tmp_path)) == 8
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert sorted(rows(read_lines(spark, str(tmp_path), ".txt"))) == lines


def test_read_lines_skips_subfolders_including_partitioned_tables(spark, tmp_path):
    for folder in (tmp_path, tmp_path / "old", tmp_path / "out" / "table" / "bucket=1"):
        folder.mkdir(parents=True, exist_ok=True)
        (folder / "a.txt").write_text(folder.name)
    assert rows(read_lines(spark, f"{tmp_path}/", ".txt")) == [
        ("a.txt", 1, tmp_path.name)
    ]


def test_duplicate_dates_far_apart_in_a_file_keep_last_valid_line(spark):
    close_by_line = {
        4: "1",
        5: "2",
        150_000: "3",
        450_000: "4",
        450_001: "5",
        900_000: "junk",
    }
    records = [
        ("A_stock_prices.csv", i, f"2024-01-01,{x},1,1,1,1")
        for i, x in close_by_line.items()
    ]
    lines = spark.createDataFrame(records, LINE_SCHEMA)
    [bar] = price_files.extract_price_bars(
        price_files.aggregate_price_lines(lines)
    ).collect()
    rejected = dict(rows(price_files.rejected_lines(lines).select("line_no", "reason")))
    assert bar.close_price == 5 and rejected.pop(900_000) == "bad_number"
    assert rejected == dict.fromkeys([4, 5, 150_000, 450_000], "repeated_date")


def test_flat_file_header_applies_to_last_line_of_long_file(spark, tmp_path):
    records = [
        ("A_daily.csv", 1, "Date,Open,Close"),
        ("A_daily.csv", 200_002, "2024-01-01,1,2"),
    ]
    write_lines(spark.createDataFrame(records, LINE_SCHEMA), str(tmp_path))
    loaded = read_flat_files(spark, str(tmp_path))
    assert rows(loaded.select("open_price", "close_price")) == [(1.0, 2.0)]


def test_task_failure_during_write_leaves_no_partial_files(spark, tmp_path):
    def flaky_header(name: str) -> str:
        # A lone surrogate cannot be encoded, so the first attempt fails with the file open.
        return (
            "\ud800"
            if name == "b" and TaskContext.get().attemptNumber() == 0
            else "top\n"
        )

    lines = spark.range(20).withColumn(
        "stored_name", F.explode(F.lit(list("abcdefghijklmnop")))
    )
    named_files.write_named_files(lines, str(tmp_path), "id", ["id"], flaky_header)
    expected = "".join(f"{line}\n" for line in ["top", *range(20)])
    assert [path.read_text() for path in tmp_path.iterdir()] == [expected] * 16


def test_input_truncated_mid_file_raises_eof_error():
    batch = pa.record_batch(
        {"name": ["a", "b"], "line": [1, 2], "ends_file": [True, False]}
    )
    with pytest.raises(EOFError):
        list(named_files._iter_text_chunks([batch]))


def test_exported_files_use_three_header_format(spark, output):
    history = bars(spark, AAA=[1, 0.1 + 0.2, None, 4], BBB=[1], OTHER=[1, 2])
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        prices.export_price_files(
            history, ["AAA", "BBB", "AAA"], day(1), day(3), output
        )
    folder = published(spark, output, "price_files")
    assert os.listdir(folder) == ["AAA_stock_prices.csv"]
    assert (folder / "AAA_stock_prices.csv").read_text().splitlines() == [
        "Price,Close,High,Low,Open,Volume",
        "Ticker,AAA,AAA,AAA,AAA,AAA",
        "Date,,,,,",
        "2024-01-02," + "0.30000000000000004," * 4 + "100",
        "2024-01-03,,,,,100",
    ]
    assert report(spark, output, "tickers_without_data") == [("BBB",)]


def test_reexport_with_narrower_date_range_loads_only_bars_in_range(spark, output):
    history = bars(spark, AAA=[1, 2, 3], BBB=[1], CCC=[1])
    folder = Path(output, "price_files")
    prices.export_price_files(history, ["AAA", "BBB", "CCC"], day(0), day(9), output)
    (unmanaged_file := folder / "MINE_stock_prices.csv").write_text(DIRTY_FILE)
    reexported = prices.export_price_files(
        history, ["AAA", "BBB", "MINE"], day(2), day(9), output
    )
    assert rows(reexported.select("ticker", "close_price")) == [("AAA", 3.0)]
    assert report(spark, output, "other_price_files") == [("CCC",)]
    assert (
        "2024-01-01" in (published(spark, folder) / "CCC_stock_prices.csv").read_text()
    )
    assert sorted(name[:3] for name in os.listdir(published(spark, folder))) == [
        "AAA",
        "CCC",
    ]
    assert report(spark, output, "price_file_changes") == [
        ("AAA", "changed", "3", "1"),
        ("BBB", "removed", "1", "0"),
        ("CCC", "unchanged", "1", "1"),
    ]

    prices.export_price_files(history, ["CCC"], day(2), day(9), output)
    loaded = prices.load_price_files(spark, str(folder), output)
    assert rows(loaded.select("ticker", "close_price")) == [("AAA", 3.0)]
    assert unmanaged_file.read_text() == DIRTY_FILE


def test_reconciliation_detects_missing_days_and_stale_price_adjustment(
    spark, tmp_path, output
):
    folder = write_price_folder(
        spark, tmp_path / "prices", AAA=[None, 4, None, 8, 5, 6, 7], FILE=[1]
    )
    history = bars(spark, AAA=[1, 2, 3, 4, 5, None, 7, 8, 9], STORED=[1, 1])
    assert rows(
        prices.reconcile_price_files(folder, history.union(history), output)
    ) == [
        ("AAA", 5, 8, 4, 1, 1, 1, 2, 1.0, 1.5, 2.0),
        ("FILE", 1, 0, 0, 1, 0, 0, 0, None, None, None),
        ("STORED", 0, 2, 0, 0, 0, 0, 2, None, None, None),
    ]
    with pytest.raises(MissingInputError, match="nowhere"):
        prices.reconcile_price_files(str(tmp_path / "nowhere"), history, output)


def test_export_skips_and_reports_tickers_with_invalid_filenames(spark, output):
    series = dict.fromkeys(["AAA", "", "L" * 250], [1])
    exported = prices.export_price_files(
        bars(spark, **series), [*series], day(0), day(9), output
    )
    assert rows(exported.select("ticker")) == [("AAA",)]
    assert report(spark, output, prices.INVALID_FILENAME_REPORT) == [
        ("L" * 250,),
        (None,),
    ]


def test_import_detects_format_from_content_regardless_of_filename(
    spark, tmp_path, output
):
    (folder := tmp_path / "downloads").mkdir()
    with pytest.raises(MissingInputError, match="no price file"):
        prices.import_price_files(spark, str(folder), output)
    (folder / "latest.txt").write_text(DIRTY_FILE)
    (folder / "volumes").write_text("Date,Volume\n2024-01-01,1\n")
    single_file_df = prices.import_price_files(
        spark, str(folder / "latest.txt"), output
    )
    assert [row[:4] for row in rows(single_file_df)] == [
        ("latest.txt", "three_header", "AAA", day(n)) for n in (1, 7)
    ]
    prices.import_price_files(spark, str(folder), output)
    assert [row[-1] for row in report(spark, output, "rows_imported")] == ["2", "0"]
    assert report(spark, output, "files_without_close") == [("volumes",)]
    with pytest.raises(MissingInputError, match=r"holds no \*_stock_prices.csv"):
        prices.load_price_files(spark, str(folder), output)


def test_flat_files_without_close_column_are_reported(spark, tmp_path, output):
    (tmp_path / "AAA_daily.csv").write_text(
        ",Volume,Close\n2024-01-01 00:00:00,5,2.5\n"
    )
    (tmp_path / "BBB_daily.csv").write_text("Date,Adj Close\n2024-01-01,1\n")
    loaded = prices.load_flat_files(spark, str(tmp_path), output)
    assert rows(loaded) == [("AAA", day(0), None, None, None, 2.5, 5, True)]
    assert report(spark, output, "files_without_close") == [("BBB_daily.csv",)]


def test_indicator_files_have_header_and_are_sorted_by_date(spark, tmp_path, output):
    folder = write_price_folder(spark, tmp_path / "prices", AAA=range(1, 13), BBB=[1])
    prices.publish_trend_indicator_report(spark, folder, output, tickers=["AAA"])
    [path] = published(spark, output, "indicator_files").iterdir()
    header, *lines = path.read_text().splitlines()
    assert path.name == "AAA_stock_with_indicators.csv"
    assert header.startswith("trade_date,close_price") and header.endswith("ema_50,rsi")
    assert [line[:10] for line in lines] == [str(day(i)) for i in range(12)]


@pytest.mark.parametrize(
    "read",
    [
        price_files.read_price_files,
        lambda spark, path: training_sets.fused_features(spark, path, path),
    ],
)
def test_missing_input_error_includes_path(spark, tmp_path, read):
    with pytest.raises(MissingInputError, match="nowhere"):
        read(spark, str(tmp_path / "nowhere"))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text(',"\\\r\n\t #\0aé', min_size=1) | st.text(min_size=1), min_size=30)
)
def test_csv_table_round_trips_arbitrary_text(spark, texts):
    df = spark.createDataFrame(
        [
            (text, i, text)
            for i, text in enumerate([*texts, *filter(None, EDGE_CASE_TEXTS)])
        ],
        "first string, id int, last string",
    )
    path = scratch_folder(spark, "texts")
    write_csv_table(df, path)
    assert rows(read_csv_table(spark, path, df.schema)) == rows(df)


@pytest.mark.parametrize("write", [write_csv_table, save_table])
def test_write_overwrites_existing_table_but_not_unrelated_files(
    spark, tmp_path, write
):
    for _ in range(2):
        write(spark.range(3), str(tmp_path))
    notes = tmp_path / "notes.txt"
    notes.write_text("keep")
    for path in (tmp_path, notes):
        with pytest.raises(OccupiedOutputError):
            write(spark.range(3), str(path))
    assert notes.read_text() == "keep"


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "a")
    second = scratch_folder(spark, "a")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
