"""Sample the sources of a corpus to match target weights, exact to the word or token.

Each source's documents are ordered by a pseudo-random hash key. Distributed prefix sums give each
document's offset within its source, and the sequence is truncated at the source's budget. A source
smaller than its budget is first included in full, for as many epochs as fit.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from math import floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.corpus import (
    WORD_PATTERN,
    wrap_in_row_struct,
    id_as_long,
    null_to_empty,
)
from tickframe.llm.prefix_sums import Source, compute_source_offsets, random_sort_key
from tickframe.llm.tokens import Encoder
from tickframe.sources.tables import materialize, small_table

MAX_EPOCHS = 3

# A mapping from source to weight, or a function that builds one from the list of sources (sorted
# by code point, nulls last).
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    share: float,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate ``share`` of all words by weight, capping sources at ``max_epochs`` times their size.

    Any excess over a cap is redistributed to the other sources by weight. Sources missing from
    ``weights`` have zero weight.
    """
    if share < 0 or max_epochs < 1 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "Weights and share cannot be negative, and there is at least one epoch."
        )
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_words = Fraction(share) * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    # Sources reach their cap in this order, so a single pass is enough.
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        cap = Fraction(max_epochs * sizes[source])
        targets[source] = min(
            remaining_words * active_weights[source] / remaining_weight, cap
        )
        remaining_words = remaining_words - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def round_targets(targets: Iterable[Fraction]) -> list[int]:
    """Round each target up or down, preserving the rounded total. Integer targets are unchanged.

    The running total is rounded half up, since rounding half to even could change integer targets.
    """
    totals = (floor(total + Fraction(1, 2)) for total in accumulate(targets, initial=0))
    return [end - start for start, end in pairwise(totals)]


def _sampling_columns(seed: int, encoder: Encoder | None) -> list[Column]:
    count = (
        encoder.count("text")
        if encoder
        else F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN))
    )
    size = count.cast("long").alias("size")
    return [
        id_as_long(),
        F.col("source").cast("string").alias("source"),
        random_sort_key(seed),
        size,
    ]


def _with_sample_allocation(
    rows: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Add ``epochs`` (full passes over the source) and ``extra`` (the row's partial-epoch words)."""
    with_offsets, sizes = compute_source_offsets(rows)
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = compute_source_targets(sizes, weights, share, max_epochs)
    budgets = small_table(
        rows.sparkSession,
        "budget_source string, source_size long, target double, epochs long, cut long",
        [
            (source, size, float(targets[source]), *divmod(budget, max(size, 1)))
            for (source, size), budget in zip(
                sizes.items(), round_targets(targets.values())
            )
        ],
    )
    # Small enough to broadcast: at most MAX_SOURCES rows.
    joined = with_offsets.join(
        F.broadcast(budgets), F.col("source").eqNullSafe(F.col("budget_source"))
    )
    remaining_budget = F.greatest(F.col("cut") - F.col("size_before"), F.lit(0))
    return joined.withColumn("extra", F.least(remaining_budget, "size"))


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Compute how many words to sample from each row of ``doc_id``, ``text`` and ``source``.

    Returns ``doc_id``, its ``size`` in words, its source's ``source_size`` and ``target`` (see
    ``compute_source_targets``), ``taken`` (words sampled across all epochs) and ``source``. Per
    source, ``taken`` sums to within one word of the target, and does not depend on row order or
    partitioning. If an ``encoder`` is given, all counts are in tokens instead of words.

    Null and empty texts have size 0 and are never sampled. A long text may be the one truncated.
    A null source is treated as a separate source. Rows with a null id and duplicate rows are
    treated as regular documents, and identical rows are adjacent in the sampling order. Other
    columns are ignored, regardless of name. Empty input gives empty output.
    """
    doc_sizes = materialize(
        docs.select(*_sampling_columns(seed, encoder)), "document-sizes"
    )
    sampled_size = (F.col("epochs") * F.col("size") + F.col("extra")).alias("taken")
    allocated = _with_sample_allocation(doc_sizes, weights, share, max_epochs)
    return allocated.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source"
    )


def _truncate_to_words(text: Column, count: Column) -> Column:
    words_with_whitespace = F.regexp_extract_all(
        text, F.lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    return F.array_join(F.slice(words_with_whitespace, 1, count), "")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Apply ``plan_mixture``, emitting each full row, id included, once per time it is sampled.

    At most one row per source has its text truncated, after the last word or token in the budget.
    A character that spans several tokens is never split. If there is an ``n_chars`` column, it is
    recomputed for the truncated row.
    """
    allocated = _with_sample_allocation(
        wrap_in_row_struct(docs, *_sampling_columns(seed, encoder)),
        weights,
        share,
        max_epochs,
    )
    full_epoch_sizes = F.array_repeat("size", F.col("epochs").cast("int"))
    samples = allocated.withColumn(
        "taken", F.explode(F.array_append(full_epoch_sizes, F.col("extra")))
    )
    is_truncated = F.col("taken") < F.col("size")
    truncate = encoder.first_tokens if encoder else _truncate_to_words
    text = truncate(F.when(is_truncated, F.col("row.text")), F.col("taken"))
    truncated_row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        truncated_row = truncated_row.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(is_truncated, truncated_row).otherwise(F.col("row"))
    return samples.filter(F.col("taken") > 0).select(F.inline(F.array(row)))
