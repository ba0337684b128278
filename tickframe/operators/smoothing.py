"""Exponential moving averages (EMAs) over the full history of each series.

Each value depends on the previous result, which a window frame cannot reference. Truncating the
history would be inexact and recomputing it for every row would be quadratic, so this is the only
indicator step that runs outside the JVM. Sorted rows are streamed in Arrow batches spanning many
tickers, and only the last value of each EMA is carried between batches.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickframe.columns import BAR_KEY
from tickframe.functions.series import row_number


@dataclass(frozen=True)
class EmaSpec:
    """Specification of an EMA seeded with its first input, with ``alpha = 2 / (span + 1)``.

    The input is ``source``, or ``source - minus`` if ``minus`` is set, starting at ``first_row``.
    """

    source: str
    span: int
    minus: str | None = None
    first_row: int = 1


def with_smoothing(
    series: DataFrame, ema_specs: Mapping[str, EmaSpec], resume: str | None = None
) -> DataFrame:
    """Add ``row_no`` and one EMA column per spec. A spec may use earlier EMAs as inputs.

    Source columns must have no missing values. The input may be the tail of a longer series if the
    struct column ``resume`` holds the ``row_no`` and EMA values of its first row in that series.
    """

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_ema = dict.fromkeys(ema_specs, np.nan)
        for batch in batches:
            row_no = batch["row_no"].to_numpy()
            is_resume_row = row_no == (
                _struct_field_to_numpy(batch[resume], "row_no") if resume else np.nan
            )
            # Index 0 holds the previous batch's last EMA, which seeds a series that spans batches.
            series_ids = np.cumsum(np.append(False, (row_no == 1) | is_resume_row))
            for name, spec in ema_specs.items():
                values = np.array(batch[spec.source], float)
                if spec.minus:
                    values -= np.array(batch[spec.minus], float)
                if resume:
                    values = np.where(
                        is_resume_row,
                        _struct_field_to_numpy(batch[resume], name),
                        values,
                    )
                values[row_no < spec.first_row] = np.nan
                grouped = pd.Series(np.append(last_ema[name], values)).groupby(
                    series_ids
                )
                smoothed = grouped.ewm(span=spec.span, adjust=False).mean().to_numpy()
                last_ema[name] = smoothed[-1]
                batch = batch.append_column(
                    name, pa.array(smoothed[1:], from_pandas=True)
                )
            yield batch

    # The row_number window also shuffles each ticker's rows into a single partition.
    row_no = row_number()
    if resume:
        row_no += F.coalesce(F.col(resume)["row_no"] - 1, F.lit(0))
    sorted_df = series.withColumn("row_no", row_no).sortWithinPartitions(*BAR_KEY)
    ema_fields = [StructField(name, DoubleType()) for name in ema_specs]
    return sorted_df.mapInArrow(
        smooth_batches, StructType([*sorted_df.schema.fields, *ema_fields])
    )


def _struct_field_to_numpy(struct_array: pa.Array, field_name: str) -> np.ndarray:
    return np.array(pc.struct_field(struct_array, field_name), float)
