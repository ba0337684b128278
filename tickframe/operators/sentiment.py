"""Aggregate headline sentiment scores.

News data is skewed: one ticker, one day or one redelivered row can make up a large share of the
table. Every step here deduplicates and partially aggregates within each task before shuffling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.columns import SENTIMENT_CLASSES
from tickframe.functions.dates import to_calendar_date
from tickframe.functions.numeric import ColumnOrName, all_not_null, finite, is_finite
from tickframe.operators import long_series
from tickframe.operators.skew import top_n_per_group
from tickframe.operators.smoothing import EmaSpec

DAY_KEY = ("ticker", "published_date")
HEADLINE_KEY = (*DAY_KEY, "headline_id")

# Daily totals hold the headline count, plus the non-null count and sum of each score.
_SCORE_COLUMNS = (*SENTIMENT_CLASSES, "sentiment")
TOTALS_SCHEMA = "ticker string, published_date date, headlines bigint, " + ", ".join(
    f"{name}_count bigint, {name}_total double" for name in _SCORE_COLUMNS
)


def with_published_date(news: DataFrame) -> DataFrame:
    """Replace the ``published_at`` timestamp with its calendar date, ``published_date``."""
    return news.withColumn("published_date", to_calendar_date("published_at")).drop(
        "published_at"
    )


def net_score() -> Column:
    """Return ``pos - neg``, from -1 (negative) to 1 (positive); null unless both are finite."""
    return finite("pos") - finite("neg")


def mean_score(
    score_total: ColumnOrName, count: ColumnOrName, default: float = 0.0
) -> Column:
    """Return the mean net score, or ``default`` if there are no headlines."""
    return F.coalesce(F.try_divide(score_total, count), F.lit(default))


def select_scored_headlines(headlines: DataFrame, *extra_cols: str) -> DataFrame:
    """Select headlines that have a net score, adding it as ``sentiment``. Duplicates are kept."""
    sentiment = (F.col("pos") - F.col("neg")).alias("sentiment")
    scored_df = headlines.filter(is_finite("pos") & is_finite("neg"))
    return scored_df.select(
        "headline_id", "ticker", "published_date", *extra_cols, sentiment
    )


def daily_net_scores(headlines: DataFrame) -> DataFrame:
    """Return the count and ``score_total`` of distinct scored headlines per ticker and date."""
    return (
        select_scored_headlines(headlines)
        .filter(all_not_null("ticker", "published_date"))
        .distinct()
        .groupBy("ticker", F.col("published_date").alias("trade_date"))
        .agg(F.count("*").alias("headlines"), F.sum("sentiment").alias("score_total"))
    )


def daily_news_stats(headlines: DataFrame) -> DataFrame:
    """Return ``daily_net_scores`` plus a ``published`` count that includes unscored headlines."""
    return (
        headlines.select(
            "headline_id", "ticker", "published_date", net_score().alias("sentiment")
        )
        .distinct()
        .groupBy("ticker", F.col("published_date").alias("trade_date"))
        .agg(
            F.count("*").alias("published"),
            F.count("sentiment").alias("headlines"),
            F.sum("sentiment").alias("score_total"),
        )
    )


def deduplicate_scores(headlines: DataFrame) -> DataFrame:
    """Select each headline's key and class probabilities, dropping redelivered duplicates."""
    return headlines.select(*HEADLINE_KEY, *SENTIMENT_CLASSES).distinct()


def aggregate_daily_totals(deduplicated_df: DataFrame) -> DataFrame:
    """Aggregate ``deduplicate_scores`` output by ticker and calendar day into ``TOTALS_SCHEMA``."""
    scores = dict(zip(_SCORE_COLUMNS, [*map(finite, SENTIMENT_CLASSES), net_score()]))
    agg_exprs = (
        agg_func(score).alias(f"{name}_{suffix}")
        for name, score in scores.items()
        for suffix, agg_func in (("count", F.count), ("total", F.sum))
    )
    return deduplicated_df.groupBy(*DAY_KEY).agg(
        F.count("*").alias("headlines"), *agg_exprs
    )


def merge_daily_totals(totals: DataFrame) -> DataFrame:
    """Merge ``aggregate_daily_totals`` outputs computed from disjoint sets of headlines."""
    measure_cols = totals.drop(*DAY_KEY).columns
    return totals.groupBy(*DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )


def daily_sentiment_from_totals(totals: DataFrame) -> DataFrame:
    """Derive ``daily_sentiment`` from the output of ``aggregate_daily_totals``."""
    means = (
        F.try_divide(f"{name}_total", f"{name}_count").alias(name)
        for name in _SCORE_COLUMNS
    )
    return totals.select(
        *DAY_KEY, "headlines", F.col("sentiment_count").alias("scored"), *means
    )


def net_scores_from_totals(totals: DataFrame) -> DataFrame:
    """Derive ``daily_net_scores`` from the output of ``aggregate_daily_totals``."""
    return totals.filter(F.col("sentiment_count") > 0).select(
        "ticker",
        F.col("published_date").alias("trade_date"),
        F.col("sentiment_count").alias("headlines"),
        F.col("sentiment_total").alias("score_total"),
    )


def daily_sentiment(headlines: DataFrame) -> DataFrame:
    """Return headline counts, mean probabilities and mean net score per ticker and calendar day."""
    return daily_sentiment_from_totals(
        aggregate_daily_totals(deduplicate_scores(headlines))
    )


def top_headlines_by_sentiment(headlines: DataFrame, n: int = 5) -> DataFrame:
    """Return each ticker's top ``n`` positive and negative headlines; ties go to the lowest ID."""
    score = F.col("sentiment")
    labeled_df = (
        select_scored_headlines(headlines, "headline")
        .filter(score != 0)
        .distinct()
        .withColumn("side", F.when(score > 0, "positive").otherwise("negative"))
    )
    top_df = top_n_per_group(
        labeled_df, ["ticker", "side"], [F.abs(score).desc(), "headline_id"], n
    )
    return top_df.select(
        "ticker",
        "side",
        "place",
        "headline_id",
        "headline",
        "published_date",
        "sentiment",
    )


def headline_sentiment_ema(
    headlines: DataFrame, spans: Sequence[int] = (10, 50)
) -> DataFrame:
    """Return each scored headline with ``mood_N``, the span-N EMA of its ticker's net scores.

    Headlines are ordered by ``published_at``, then by ID. The number of headlines per ticker is
    unbounded, so they are smoothed in blocks using ``long_series``.
    """
    scored_df = headlines.withColumn("sentiment", net_score()).filter(
        F.col("sentiment").isNotNull()
    )
    sort_key = F.struct("published_at", "headline_id").alias("trade_date")
    ema_specs = {f"mood_{span}": EmaSpec("sentiment", span) for span in spans}
    series = scored_df.select("ticker", sort_key, "sentiment").distinct()
    return long_series.with_smoothing(series, ema_specs).select(
        "ticker",
        "trade_date.*",
        F.col("row_no").alias("headline_no"),
        "sentiment",
        *ema_specs,
    )
