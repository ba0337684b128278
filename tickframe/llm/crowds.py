"""Split oversized buckets of texts that share a template, without losing any matching pair.

Comparing all pairs in such a bucket takes quadratic time, so this module uses prefix filtering. A
match can lack only a bounded number of a text's n-grams, so if all texts sort their n-grams rarest
first, the first one that two matching texts share lies within a short prefix of both (Bayardo, Ma
and Srikant, 2007). Texts are assigned to new, small buckets keyed by the rare n-grams in their
prefixes. Only texts whose prefix includes template n-grams stay in the oversized bucket. The
shorter text of a pair needs an even shorter prefix (Xiao, Wang, Lin and Yu, 2008), so the remaining
texts only need to be compared with the bucket's core: the texts whose short prefix also includes
template n-grams.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.arrays import map_texts
from tickframe.llm.corpus import filter_by_id, skew_safe_join
from tickframe.llm.order_minhash import split_shingle_sequences, hash_shingles
from tickframe.sources.tables import materialize


class Allowance(NamedTuple):
    """The maximum fraction of a text's n-grams of ``width`` words that a matching text can lack.

    ``against_any`` applies to any match, and ``as_shorter`` to a match that is at least as long.
    ``extra`` is added to the text's n-gram count before the fractions are applied.
    """

    width: int
    against_any: Fraction
    as_shorter: Fraction
    extra: int = 0

    @classmethod
    def of_shingles(cls, width: int, similarity: Fraction) -> "Allowance":
        """Build the bounds for shingle alignment. Each shingle aligned to a gap counts as missing."""
        return cls(width, 1 - similarity, (1 - similarity) / (1 + similarity))

    @classmethod
    def of_words(cls, similarity: Fraction) -> "Allowance":
        """Build the bounds for word alignment, using bigrams as they are far rarer than words.

        An unmatched word breaks two of the text's bigrams if it is in the text itself, and at most
        one if it is in the other text.
        """
        return cls(
            2, 2 * (1 - similarity), 3 * (1 - similarity) / (1 + similarity), extra=1
        )

    def prefixes(self, num_ngrams: int) -> tuple[int, int]:
        """Return the long and short prefix lengths for a text with ``num_ngrams`` n-grams."""
        size = num_ngrams + self.extra
        return int(size * self.against_any) + 1, int(size * self.as_shorter) + 1


def _explode_ngrams(
    texts: DataFrame, allowance_index: int, allowance: Allowance
) -> DataFrame:
    """Return one row per distinct n-gram of each text, with the n-gram hashed to a ``bucket`` key."""

    def extract_ngrams(batch: pa.Array) -> pa.Array:
        sequences = split_shingle_sequences(hash_shingles(batch, allowance.width))
        long_lengths, short_lengths = np.array(
            [allowance.prefixes(len(seq)) for seq in sequences]
        ).T
        ngrams = pa.array([np.unique(seq).view(np.int64) for seq in sequences])
        return pa.StructArray.from_arrays(
            [long_lengths, short_lengths, ngrams], ["long", "short", "grams"]
        )

    ngram_struct = map_texts(
        extract_ngrams, "long long, short long, grams array<long>", F.col("text")
    )
    # Rows with the same id may have different texts, and each text has its own prefixes.
    text_hash = F.xxhash64(F.lit(allowance_index), "text").alias("reading")
    rows = texts.select("doc_id", text_hash, F.inline(F.array(ngram_struct)))
    rows = rows.withColumn("n_grams", F.size("grams")).withColumn(
        "gram", F.explode("grams")
    )
    return rows.withColumn("bucket", F.xxhash64(F.lit(allowance_index), "gram")).drop(
        "grams", "gram"
    )


def _classify_bucket_members(
    texts: DataFrame, allowances: Sequence[Allowance], rare_up_to: int
) -> DataFrame:
    """Materialize one row per id with its rare ``buckets`` and ``stays`` and ``in_core`` flags."""
    ngrams = reduce(
        DataFrame.union,
        (_explode_ngrams(texts, *item) for item in enumerate(allowances)),
    )
    counts = materialize(
        ngrams.groupBy("bucket").count().filter("count > 1"), "shared-grams"
    )
    shared_ngrams = F.collect_set(
        F.when(F.col("count") > 1, F.struct("count", "bucket"))
    )
    text_stats = skew_safe_join(ngrams, counts, ["bucket"], "doc_id", "left")
    text_stats = text_stats.groupBy("doc_id", "reading", "n_grams", "long", "short")
    text_stats = text_stats.agg(F.sort_array(shared_ngrams).alias("shared"))

    def is_rare(ngram: Column) -> Column:
        return ngram["count"] <= rare_up_to

    num_unshared = F.col("n_grams") - F.size("shared")
    rare_ngrams = F.filter("shared", is_rare)
    prefix_buckets = F.slice(
        rare_ngrams["bucket"], 1, F.greatest(F.col("long") - num_unshared, F.lit(0))
    )
    classified = text_stats.groupBy("doc_id").agg(
        F.array_distinct(F.flatten(F.collect_list(prefix_buckets))).alias("buckets"),
        F.max(num_unshared + F.size(rare_ngrams) < F.col("long")).alias("stays"),
        F.max(num_unshared + F.size(rare_ngrams) < F.col("short")).alias("in_core"),
    )
    return materialize(classified, "crowd-standings")


def thinned(
    members: DataFrame,
    texts: DataFrame,
    allowances: Sequence[Allowance],
    rare_up_to: int,
    part_weight: int,
) -> DataFrame:
    """Assign new buckets such that every matching pair that shared a ``bucket`` still shares one.

    ``members`` is a materialized table with ``bucket``, ``doc_id`` and ``weight``. An n-gram is
    rare if it occurs in at most ``rare_up_to`` texts. The members left in a bucket are split into
    sub-buckets of about ``part_weight``, or of the core's weight if that is larger, and the whole
    core is replicated to each sub-bucket. Buckets without a core are dropped.
    """
    classified = _classify_bucket_members(
        filter_by_id(texts, members, "semi"), allowances, rare_up_to
    )
    by_rare_ngram = members.drop("bucket").distinct().join(classified, "doc_id")
    by_rare_ngram = by_rare_ngram.withColumn("bucket", F.explode("buckets"))

    remaining = members.join(
        classified.filter("stays").select("doc_id", "in_core"), "doc_id"
    )
    core_weight, non_core_weight = (
        F.expr(f"sum(if({condition}, weight, 0))")
        for condition in ("in_core", "NOT in_core")
    )
    parts = F.greatest(
        F.ceil(non_core_weight / F.greatest(core_weight, F.lit(part_weight))), F.lit(1)
    )
    part_counts = (
        remaining.groupBy("bucket")
        .agg(F.when(core_weight > 0, parts).alias("parts"))
        .na.drop()
    )
    hashed_part = F.array(F.pmod(F.xxhash64("doc_id"), "parts"))
    parts = F.when(
        F.col("in_core"), F.sequence(F.lit(0), F.col("parts") - 1)
    ).otherwise(hashed_part)
    by_sub_bucket = skew_safe_join(
        remaining, materialize(part_counts, "crowd-parts"), ["bucket"], "doc_id"
    )
    by_sub_bucket = by_sub_bucket.withColumn("part", F.explode(parts))
    by_sub_bucket = by_sub_bucket.withColumn("bucket", F.xxhash64("part", "bucket"))
    rebucketed = by_rare_ngram.select(members.columns).union(
        by_sub_bucket.select(members.columns)
    )
    return materialize(rebucketed, "thinned-members")
