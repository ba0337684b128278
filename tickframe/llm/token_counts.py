"""Exact corpus token statistics, derived from a single histogram of tokenized document lengths.

Texts are tokenized once and never shuffled: each task emits one partial count per distinct length.
A corpus of T tokens has at most sqrt(2T) distinct lengths, so the histogram is small enough to
materialize, and its suffix sums give the statistics for any context limit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.prefix_sums import compute_prefix_sums
from tickframe.llm.tokens import Encoder
from tickframe.sources.tables import materialize

_LENGTHS_PER_RANGE = 64
_QUANTILE_LEVEL_TYPE = "decimal(13, 12)"


def length_histogram(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return a histogram of ``text`` lengths, with one row per distinct token count ``n_tokens``.

    ``n_docs`` is the number of documents of that length. ``docs_at_least`` and ``tokens_at_least``
    are suffix sums over that length and all greater ones, and ``total_docs`` and ``total_tokens``
    are corpus totals. ``quantile`` is the fraction of documents of at most that length, and
    ``truncated_tokens`` is the token total after truncating every document to that length.

    Null and empty texts have length 0, long texts are counted in full, and duplicate rows are each
    counted. Only ``text`` is read. Empty input produces an empty result.
    """
    length = Encoder(docs.sparkSession, tokenizer_path).count("text").alias("n_tokens")
    counts = docs.select(length).groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    bins = materialize(counts, "lengths").withColumn(
        "tokens", F.col("n_tokens") * F.col("n_docs")
    )
    length_desc = -F.col("n_tokens")
    cumulative, totals = compute_prefix_sums(
        bins,
        ["n_docs", "tokens"],
        [],
        F.floor(length_desc / _LENGTHS_PER_RANGE),
        [length_desc],
    )
    total_docs, total_tokens = (F.lit(total).cast("long") for total in totals.first())
    histogram = cumulative.select(
        "n_tokens",
        "n_docs",
        (F.col("n_docs_before") + F.col("n_docs")).alias("docs_at_least"),
        (F.col("tokens_before") + F.col("tokens")).alias("tokens_at_least"),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
        ((total_docs - F.col("n_docs_before")) / total_docs).alias("quantile"),
    )
    remaining_tokens = F.col("total_tokens") - _excess_tokens(F.col("n_tokens"))
    return histogram.withColumn("truncated_tokens", remaining_tokens)


def _excess_tokens(limit: Column) -> Column:
    """Return the total tokens over ``limit`` in documents at least as long as the row's length."""
    return F.col("tokens_at_least") - limit * F.col("docs_at_least")


def truncation_stats(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_cut`` and ``tokens_kept`` for each ``context_limit``.

    An empty histogram produces an empty result.
    """
    limit = F.col("context_limit")
    with_limits = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    exceeds_limit = F.col("n_tokens") > limit
    # Both sums reach their maximum at the smallest length above the limit.
    tokens_cut = F.max(F.when(exceeds_limit, _excess_tokens(limit)).otherwise(0))
    return with_limits.groupBy("context_limit").agg(
        F.max(F.when(exceeds_limit, F.col("docs_at_least")).otherwise(0)).alias(
            "docs_cut"
        ),
        tokens_cut.alias("tokens_cut"),
        (F.max("total_tokens") - tokens_cut).alias("tokens_kept"),
    )


def length_quantiles(histogram: DataFrame, levels: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` covering each fraction ``level`` (0 to 1) of the documents.

    An empty histogram produces an empty result.
    """
    level = F.explode(F.array(*(F.lit(q).cast(_QUANTILE_LEVEL_TYPE) for q in levels)))
    cumulative_docs = F.col("total_docs") - F.col("docs_at_least") + F.col("n_docs")
    with_levels = histogram.withColumn("level", level)
    candidates = with_levels.filter(
        cumulative_docs >= F.col("level") * F.col("total_docs")
    )
    by_level = candidates.groupBy(F.col("level").cast("double").alias("level"))
    return by_level.agg(F.min("n_tokens").alias("n_tokens"))
