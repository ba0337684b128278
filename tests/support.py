"""Shared test data builders and assertion helpers."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickframe.sources.generations import resolve_published_folder
from tickframe.sources.price_files import write_price_files
from tickframe.sources.reports import report_path
from tickframe.sources.tables import BAR_SCHEMA, SCHEMAS

MONDAY = date(2024, 1, 1)
NAN, INF = float("nan"), float("inf")


def day(offset: int) -> date:
    return MONDAY + timedelta(days=int(offset))


def closes(spark, **series) -> DataFrame:
    """Build a DataFrame of close prices on consecutive days from series keyed by ticker."""
    return bars(spark, **series).select("ticker", "trade_date", "close_price")


def bars(spark, **series) -> DataFrame:
    """Build bars on consecutive days, with every price column set to the given close."""
    rows = [
        (ticker, day(i), *[None if close is None else float(close)] * 5, 100)
        for ticker, values in series.items()
        for i, close in enumerate(values)
    ]
    return spark.createDataFrame(rows[::-1], BAR_SCHEMA)


def write_price_folder(spark, folder, **series) -> str:
    write_price_files(bars(spark, **series), str(folder))
    return str(folder)


def published(spark, *path_parts) -> Path:
    """Return the path of the published generation that contains a job's per-ticker files."""
    return Path(resolve_published_folder(spark, str(Path(*path_parts))))


def collect_column(df: DataFrame, name: str, by=("ticker", "trade_date")) -> list:
    return [row[name] for row in df.orderBy(*by).collect()]


def rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def report(spark, output: str, name: str) -> list[tuple]:
    return rows(spark.read.csv(report_path(output, name), header=True))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, overrides: dict):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def measured_work(spark):
    """Yield a counter set on exit to the block's ``rows_read`` from files and ``bytes_shuffled``."""
    context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        spark.sql("SELECT 1").rdd.count()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().jobsList(None).head().stageIds().head()

    metrics = Counter()
    start_stage_id = run_marker_stage()
    yield metrics
    # Spark evicts skipped stages from the status store early, so ignore missing stage IDs.
    retained_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(start_stage_id + 1, run_marker_stage()),
    )
    for stage in map(context.statusStore().lastStageAttempt, retained_stage_ids):
        metrics.update(
            rows_read=stage.inputRecords(), bytes_shuffled=stage.shuffleWriteBytes()
        )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert equal columns, rows and nulls, ignoring row order and small float differences."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sortable_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in sortable_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        while pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.type == right.type, name
        if pa.types.is_floating(left.type):
            assert left.is_null().to_pylist() == right.is_null().to_pylist(), name
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert left.to_pylist() == right.to_pylist(), name
