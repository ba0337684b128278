"""Exponential smoothing and indicators for time series that are too large for one task.

Series such as minute bars or the headlines of a heavily covered ticker are not limited to one row
per day, so they are split into fixed-size blocks. Smoothing is a linear recurrence, so a block
updates the EMA state as ``end = transition @ start + response``. The transition matrix is the same
for every block, and the response is the block's final state given a zero initial state. The
parallel scan has three steps:

1. Compute the zero-state response of every block in parallel.
2. Scan each ticker's responses, one small row per block, to get every block's initial state.
3. Apply the standard operator to every block in parallel, resuming from those states.

No history is truncated and no warm-up approximation is used, so results match a single pass up to
floating-point rounding. ``trade_date`` may be any orderable type and must be unique per ticker.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.columns import BAR_KEY
from tickframe.operators import indicators, smoothing
from tickframe.operators.smoothing import EmaSpec
from tickframe.session import get_parallelism
from tickframe.sources.tables import materialize

BLOCK_ROWS = 4096


def _with_positions(series: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` and ``series_rows`` without moving a whole series to one task.

    Rows are range-partitioned, sorted and numbered within each partition, then materialized. Only
    the per-partition row counts are summed for each ticker.
    """
    ranged_df = series.repartitionByRange(
        get_parallelism(series.sparkSession), *BAR_KEY
    )
    id_cols = {
        "key_range": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    df = materialize(
        ranged_df.sortWithinPartitions(*BAR_KEY).withColumns(id_cols), "long-series"
    )
    row_count = F.count("*")
    ticker_window = Window.partitionBy("ticker")
    preceding_rows = (
        F.sum(row_count).over(ticker_window.orderBy("key_range")) - row_count
    )
    offsets_df = df.groupBy("ticker", "key_range").agg(
        (preceding_rows - F.min("position")).alias("shift"),
        F.sum(row_count).over(ticker_window).alias("series_rows"),
    )
    joined_df = df.join(offsets_df, ["ticker", "key_range"])
    return joined_df.select(
        *series.columns, F.expr("position + shift AS position"), "series_rows"
    )


def _transition_matrix(ema_specs: Mapping[str, EmaSpec], num_rows: int) -> np.ndarray:
    """Return the transition matrix that advances the EMA state by ``num_rows`` rows."""
    coeffs = {}
    for unit_vector, (name, spec) in zip(np.eye(len(ema_specs)), ema_specs.items()):
        alpha = 2 / (spec.span + 1)
        input_coeffs = coeffs.get(spec.source, 0) - coeffs.get(spec.minus, 0)
        coeffs[name] = (1 - alpha) * unit_vector + alpha * input_coeffs
    return np.linalg.matrix_power(np.array(list(coeffs.values())), num_rows)


def _propagate_block_states(
    responses_df: DataFrame, transition: np.ndarray
) -> DataFrame:
    """Convert each block's zero-state response in ``state`` into its actual final state."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_state = None
        for batch in batches:
            states = np.array(batch["state"].flatten(), float).reshape(
                -1, len(transition)
            )
            for state, block in zip(states, batch["block"].to_pylist()):
                state += transition @ prev_state if block else 0
                prev_state = state
            yield batch.drop_columns("state").append_column(
                "state", pa.array(list(states))
            )

    sorted_df = responses_df.repartition("name").sortWithinPartitions("name", "block")
    return sorted_df.mapInArrow(
        scan_batches, "name string, block bigint, state array<double>"
    )


def _apply_blockwise(
    series: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    ema_specs: Mapping[str, EmaSpec],
    block_rows: int,
    overlap: int = 1,
    with_sources: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply a series operator to each block, keyed as its own ticker with EMA state in ``resume``.

    Each block also includes the first ``overlap`` rows of the next block and emits their results,
    since it contains their lookback. ``with_sources`` adds any EMA input columns the series lacks.
    """
    if block_rows < (
        min_rows := max(overlap, *(spec.first_row for spec in ema_specs.values()))
    ):
        raise ValueError(f"A block needs at least {min_rows} rows, not {block_rows}.")
    position = F.col("position")
    block = F.col("ticker.block")
    block_id = F.expr(f"position DIV {block_rows}")
    is_overlap = (position >= block_rows) & (position % block_rows < overlap)
    blocks_df = (
        _with_positions(series)
        .withColumn(
            "block", F.explode(F.sequence(block_id - is_overlap.cast("long"), block_id))
        )
        .withColumn("ticker", F.struct(F.col("ticker").alias("name"), "block"))
        .drop("block")
    )

    def with_resume(df: DataFrame, get_value: Callable[[int], object]) -> DataFrame:
        fields = (F.lit(get_value(i)).alias(name) for i, name in enumerate(ema_specs))
        resume_state = F.struct((block * block_rows + 1).alias("row_no"), *fields)
        return df.withColumn("resume", F.when(block > 0, resume_state))

    next_start = (block + 1) * block_rows
    zero_state_df = with_resume(
        blocks_df.filter(next_start < F.col("series_rows")), lambda i: 0.0
    )
    responses_df = (
        smoothing.with_smoothing(with_sources(zero_state_df), ema_specs, "resume")
        .filter(position == next_start)
        .select("ticker.*", F.array(*ema_specs).alias("state"))
    )
    seeds_df = _propagate_block_states(
        responses_df, _transition_matrix(ema_specs, block_rows)
    ).select(
        F.struct("name", (F.col("block") + 1).alias("block")).alias("ticker"), "state"
    )
    seeded_df = with_resume(
        blocks_df.join(seeds_df, "ticker", "left"), F.col("state").getItem
    )
    return (
        operator(seeded_df.drop("state", "series_rows"))
        .filter((block == 0) | (position >= block * block_rows + overlap))
        .withColumn("ticker", F.col("ticker.name"))
        .drop("position", "resume")
    )


def with_smoothing(
    series: DataFrame, ema_specs: Mapping[str, EmaSpec], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Apply ``smoothing.with_smoothing`` with at most one block per window partition."""

    def smooth_blocks(blocks_df: DataFrame) -> DataFrame:
        return smoothing.with_smoothing(blocks_df, ema_specs, "resume")

    return _apply_blockwise(series, smooth_blocks, ema_specs, block_rows)


def technical_indicators(series: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Apply ``indicators.technical_indicators`` with at most one block per window partition."""
    return _apply_blockwise(
        series,
        lambda blocks_df: indicators.technical_indicators(blocks_df, "resume"),
        indicators.indicator_ema_specs(),
        block_rows,
        overlap=indicators.MAX_WINDOW_ROWS - 1,
        with_sources=indicators.with_gain_and_loss,
    )
