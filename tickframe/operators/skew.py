"""Skew-resistant joins, rankings and medians for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.session import get_parallelism

BROADCAST_LIMIT_CONF_KEY = "spark.tickframe.broadcastLimitBytes"
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
NUM_SALTS = 64

_BITMAP_WORDS = 2**20
_SKETCH_ACCURACY = 10_000
_MEDIAN_MARGIN = 5 / _SKETCH_ACCURACY


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's size, serialized as JSON, is within the broadcast limit."""
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_CONF_KEY, str(BROADCAST_LIMIT_BYTES))
    )
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= limit_bytes


def _prefilter_by_bitmap(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most unmatched fact rows without shuffling the facts. Matching rows are always kept.

    The lookup's join keys are hashed into a fixed-size bitmap, which is safe to broadcast.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = lookup.groupBy(word_index.alias("bitmap_word")).agg(
        F.bit_or(mask).alias("bitmap_bits")
    )
    probed_df = facts.withColumn("bitmap_word", word_index).join(
        F.broadcast(bitmap), "bitmap_word"
    )
    return probed_df.filter(F.col("bitmap_bits").bitwiseAND(mask) != 0).select(
        *facts.columns
    )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join a skewed fact table to a much smaller lookup with the same key types.

    The lookup is broadcast if its measured size is within the limit. Otherwise it is replicated
    once per salt, and each fact row is salted with a hash of its values and partition ID. This
    distributes even identical rows and is deterministic across task retries.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    if how == "inner":
        facts = _prefilter_by_bitmap(facts, lookup, keys)
    row_hash = F.hash(*facts.columns, F.spark_partition_id())
    salted_df = facts.withColumn("salt", F.pmod(row_hash, F.lit(NUM_SALTS)))
    replicated_df = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def join_one_to_many(
    parents: DataFrame, children: DataFrame, keys: Sequence[str], child_id_col: str
) -> DataFrame:
    """Left join parents to children when one parent may have a large share of all children.

    Children are salted by ID. Each parent is replicated only for the salts its children use, so the
    replicas never outnumber the output rows and the salt count can match the cluster's parallelism.
    """
    num_salts = get_parallelism(parents.sparkSession)
    salted_df = children.withColumn(
        "salt", F.pmod(F.hash(child_id_col), F.lit(num_salts))
    )
    used_salts_df = salted_df.select(*keys, "salt").distinct()
    replicated_df = parents.join(used_salts_df, list(keys), "left")
    return replicated_df.join(salted_df, [*keys, "salt"], "left").drop("salt")


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in ``place``.

    Spark applies a window group limit in each task before the shuffle, so a group's final task
    receives at most ``n`` rows from each upstream task. For ``n`` above 1,000, increase
    ``spark.sql.optimizer.windowGroupLimitThreshold`` to keep this optimization.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def median_per_day(df: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` per day without moving a whole day's rows to one task.

    A quantile sketch first bounds the median, with a margin of five times the sketch's error.
    Values outside the bounds are only counted, and just the roughly 0.1% inside are ranked.
    """
    values = df.select(date_col, F.col(value_col).alias("value")).filter(
        F.col("value").isNotNull()
    )
    quantile_levels = [0.5 - _MEDIAN_MARGIN, 0.5 + _MEDIAN_MARGIN]
    bounds = values.groupBy(date_col).agg(
        F.percentile_approx("value", quantile_levels, _SKETCH_ACCURACY).alias("bracket")
    )
    # Clamping values to the bounds does not change the median.
    clamped = F.least(F.greatest("value", F.col("bracket")[0]), F.col("bracket")[1])
    # The bounds are safe to broadcast because they have one row per calendar day.
    counts = (
        values.join(F.broadcast(bounds), date_col)
        .groupBy(date_col, clamped.alias("value"))
        .count()
    )
    day_window = Window.partitionBy(date_col)
    cumulative_df = counts.withColumns(
        {
            "through": F.sum("count").over(day_window.orderBy("value")),
            "half": F.sum("count").over(day_window) / 2,
        }
    )
    is_middle = F.col("half").between(
        F.col("through") - F.col("count"), F.col("through")
    )
    return (
        cumulative_df.filter(is_middle)
        .groupBy(date_col)
        .agg(F.avg("value").alias("median"))
    )
