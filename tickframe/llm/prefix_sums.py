"""Distributed prefix sums that spread each group across tasks, and per-source queue offsets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.corpus import id_as_long, null_to_empty
from tickframe.session import get_parallelism
from tickframe.sources.tables import materialize

# Sources are individually weighted mixture categories, so the list is collected to the driver.
MAX_SOURCES = 100_000

_KEY_BITS = 62
_RANGES_PER_TASK = 4

Source = str | None


def compute_prefix_sums(
    df: DataFrame,
    value_cols: Sequence[str],
    group_cols: Sequence[str],
    key_range: Column,
    order_by: Sequence[Column | str],
) -> tuple[DataFrame, DataFrame]:
    """Add a ``<name>_before`` column with the per-group exclusive prefix sum of each value column.

    ``key_range`` partitions each group into ranges and must be non-decreasing in ``order_by``
    order. Each range is sorted and summed independently, then offset by the materialized totals of
    the preceding ranges. Also returns a DataFrame of per-group totals. ``df`` is read twice.
    """
    ranged_df = df.withColumn(
        "key_range", F.struct(*group_cols, key_range.alias("number"))
    )
    sum_exprs = [F.sum(name).alias(name) for name in value_cols]
    range_totals_df = materialize(
        ranged_df.groupBy("key_range").agg(*sum_exprs), "range-totals"
    )

    group_keys = [F.col("key_range")[name].alias(name) for name in group_cols]
    group_window = Window.partitionBy(*group_keys or [F.lit(0)]).orderBy(
        "key_range.number"
    )
    range_offsets_df = range_totals_df.select(
        "key_range",
        *(
            (F.sum(v).over(group_window) - F.col(v)).alias(f"{v}_before")
            for v in value_cols
        ),
    )
    running_window = Window.partitionBy("key_range").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_sum_exprs = {
        f"{v}_before": F.col(f"{v}_before") + F.sum(v).over(running_window) - F.col(v)
        for v in value_cols
    }
    result_df = (
        ranged_df.join(range_offsets_df, "key_range")
        .withColumns(prefix_sum_exprs)
        .drop("key_range")
    )
    return result_df, range_totals_df.groupBy(*group_keys).agg(*sum_exprs)


def random_sort_key(seed: int) -> Column:
    """Return a uniformly distributed document sort ``key``, stable across runs and retries."""
    digest = F.xxhash64(F.lit(seed), id_as_long(), null_to_empty("text"))
    return F.shiftrightunsigned(digest, 64 - _KEY_BITS).alias("key")


def compute_source_offsets(df: DataFrame) -> tuple[DataFrame, dict[Source, int]]:
    """Add ``size_before``, each row's offset within its ``source`` in ``random_sort_key`` order.

    Also returns the total ``size`` per source, with sources sorted by code point and null last.
    Keys are uniformly distributed, so equal-width ranges are balanced without sampling, regardless
    of source size.
    """
    range_bits = (get_parallelism(df.sparkSession) * _RANGES_PER_TASK - 1).bit_length()
    key_range = F.shiftright("key", _KEY_BITS - range_bits)
    offsets_df, totals_df = compute_prefix_sums(
        df, ["size"], ["source"], key_range, ["key", "doc_id"]
    )
    source_sizes = totals_df.orderBy(F.asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(
            f"More than {MAX_SOURCES} sources; merge them into broader ones first."
        )
    return offsets_df, {source: size for source, size in source_sizes}
