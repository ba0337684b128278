"""Join news sentiment to price series.

Headlines are pre-aggregated to one row per ticker and date, so a spike in news volume cannot skew a
join and bars are neither dropped nor duplicated. The exceptions are ``join_each_headline`` and
``join_score_table``, which can return several rows per bar.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.columns import BAR_KEY, OHLCV_COLUMNS, SENTIMENT_CLASSES
from tickframe.functions.numeric import is_finite
from tickframe.functions.series import carried, later, simple_return
from tickframe.operators.bars import finite_prices
from tickframe.operators.cleaning import drop_incomplete, fill_constant
from tickframe.operators.features import with_lags
from tickframe.operators.sentiment import (
    daily_sentiment_from_totals,
    daily_net_scores,
    daily_sentiment,
    mean_score,
    net_score,
    net_scores_from_totals,
)
from tickframe.operators.skew import join_lookup, join_one_to_many

# Defaults for missing news: a class probability, and the initial value of a forward-filled score.
CLASS_PRIOR = 0.33
INITIAL_SENTIMENT = 0.5

_MIN_SPREAD = 1e-9


def _join_score_totals(series: DataFrame, daily_scores_df: DataFrame) -> DataFrame:
    return series.join(daily_scores_df, list(BAR_KEY), "left").na.fill(
        0, ["headlines", "score_total"]
    )


def _join_headline_totals(series: DataFrame, headlines: DataFrame) -> DataFrame:
    """Add the count and ``score_total`` of scored headlines for each ticker and date."""
    return _join_score_totals(series, daily_net_scores(headlines))


def _daily_mean_score() -> Column:
    return F.try_divide("score_total", "headlines")


def _forward_fill_sentiment(series: DataFrame, score: Column) -> DataFrame:
    return series.withColumns(
        {
            "sentiment": F.coalesce(carried(score), F.lit(INITIAL_SENTIMENT)),
            "score_date": carried(F.when(score.isNotNull(), F.col("trade_date"))),
        }
    )


def join_sentiment_prior(series: DataFrame, headlines: DataFrame) -> DataFrame:
    """Add the daily headline count and mean class probabilities (``CLASS_PRIOR`` if no news)."""
    return join_daily_priors(series, daily_sentiment(headlines))


def join_daily_priors(series: DataFrame, daily_sentiment_df: DataFrame) -> DataFrame:
    """Like ``join_sentiment_prior``, for headlines pre-aggregated by ``daily_sentiment``."""
    daily_df = daily_sentiment_df.select(
        "ticker",
        F.col("published_date").alias("trade_date"),
        "headlines",
        *(F.col(name).alias(f"sentiment_{name}") for name in SENTIMENT_CLASSES),
    )
    joined_df = series.join(daily_df, list(BAR_KEY), "left").na.fill(0, ["headlines"])
    return fill_constant(joined_df, CLASS_PRIOR, name_contains="sentiment")


def join_sentiment_net(
    series: DataFrame, headlines: DataFrame, default: float = 0.0
) -> DataFrame:
    """Add the daily count of scored headlines and their mean net score (``default`` if none)."""
    return join_daily_scores(series, daily_net_scores(headlines), default)


def join_daily_scores(
    series: DataFrame, daily_scores_df: DataFrame, default: float = 0.0
) -> DataFrame:
    """Like ``join_sentiment_net``, for headlines pre-aggregated by ``daily_net_scores``."""
    sentiment = mean_score("score_total", "headlines", default).alias("sentiment")
    return _join_score_totals(series, daily_scores_df).select(
        *series.columns, "headlines", sentiment
    )


def join_sentiment_ffill(series: DataFrame, headlines: DataFrame) -> DataFrame:
    """Forward-fill the net score from the latest bar with news, adding its date as ``score_date``.

    News on dates without a bar is ignored; use ``join_next_session`` to keep it.
    """
    return join_daily_scores_ffill(series, daily_net_scores(headlines))


def join_daily_scores_ffill(series: DataFrame, daily_scores_df: DataFrame) -> DataFrame:
    """Like ``join_sentiment_ffill``, for headlines pre-aggregated by ``daily_net_scores``."""
    return _forward_fill_sentiment(
        _join_score_totals(series, daily_scores_df), _daily_mean_score()
    ).drop("headlines", "score_total")


def join_daily_totals(series: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Apply all three fill strategies to stored ``aggregate_daily_totals`` output.

    Adds the columns of ``join_sentiment_prior``, ``join_sentiment_net`` (with its count renamed to
    ``scored``) and ``join_sentiment_ffill`` (with its score renamed to ``carried_sentiment``).
    """
    net_df = join_daily_scores(
        series, net_scores_from_totals(totals_df)
    ).withColumnRenamed("headlines", "scored")
    joined_df = join_daily_priors(
        net_df, daily_sentiment_from_totals(totals_df)
    ).withColumnRenamed("sentiment", "day_score")
    filled_df = _forward_fill_sentiment(
        joined_df, F.when(F.col("scored") > 0, F.col("day_score"))
    )
    return filled_df.withColumnsRenamed(
        {"sentiment": "carried_sentiment", "day_score": "sentiment"}
    )


def join_market_score_ffill(series: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Like ``join_sentiment_ffill``, using one mean market score per date for all tickers."""
    daily_df = (
        scores_df.filter(is_finite("sentiment"))
        .select(F.col("score_date").alias("trade_date"), "sentiment")
        .distinct()
        .groupBy("trade_date")
        .agg(F.avg("sentiment").alias("market_score"))
    )
    # Safe to broadcast: at most one row per calendar day.
    joined_df = series.join(F.broadcast(daily_df), "trade_date", "left")
    filled_df = _forward_fill_sentiment(joined_df, F.col("market_score"))
    return filled_df.select(*series.columns, "sentiment", "score_date")


def join_each_headline(series: DataFrame, headlines: DataFrame) -> DataFrame:
    """Left join headlines on ticker and date, returning one row per match or unmatched bar."""
    headline_scores_df = headlines.select(
        "ticker",
        F.col("published_date").alias("trade_date"),
        "headline_id",
        "headline",
        net_score().alias("sentiment"),
    ).distinct()
    return join_one_to_many(series, headline_scores_df, BAR_KEY, "headline_id").na.fill(
        0.0, ["sentiment"]
    )


def join_score_table(
    df: DataFrame, scores_df: DataFrame, date_col: str = "score_date"
) -> DataFrame:
    """Left join ``scores_df`` on date alone, returning one row per match or unmatched bar.

    All other columns of ``scores_df`` are included. Missing values in columns with ``sentiment``
    in their name are filled with ``CLASS_PRIOR``.
    """
    joined_df = join_lookup(
        df, scores_df.withColumnRenamed(date_col, "trade_date"), ["trade_date"], "left"
    )
    filled_df = fill_constant(joined_df, CLASS_PRIOR, name_contains="sentiment")
    return filled_df.select(*df.columns, *scores_df.drop(date_col).columns)


def join_scores_by_date(bars: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Like ``join_score_table``, but add only ``sentiment`` and a ``matched`` flag."""
    flagged_df = scores_df.select(
        "score_date", F.lit(True).alias("matched"), "sentiment"
    )
    return join_score_table(bars, flagged_df).withColumn(
        "matched", F.col("matched").isNotNull()
    )


def join_market_wide_news(series: DataFrame, headlines: DataFrame) -> DataFrame:
    """Add the daily headline count and mean sentiment for all tickers and for all other tickers.

    The latter are the market totals minus the ticker's own, which avoids a cross-ticker join.
    """
    market_df = (
        daily_net_scores(headlines)
        .groupBy("trade_date")
        .agg(
            F.sum("headlines").alias("market_headlines"),
            F.sum("score_total").alias("market"),
        )
    )
    # Safe to broadcast: at most one row per calendar day.
    joined_df = _join_headline_totals(series, headlines).join(
        F.broadcast(market_df), "trade_date", "left"
    )
    other_count = F.col("market_headlines") - F.col("headlines")
    return joined_df.na.fill(0, ["market_headlines"]).select(
        *series.columns,
        "market_headlines",
        mean_score("market", "market_headlines").alias("market_mood"),
        other_count.alias("other_headlines"),
        mean_score(F.col("market") - F.col("score_total"), other_count).alias(
            "other_mood"
        ),
    )


def join_next_session(series: DataFrame, headlines: DataFrame) -> DataFrame:
    """Assign each headline to its ticker's first bar on or after the publication date.

    This forward as-of join unions bars and daily scores into one timeline per ticker to avoid a
    range join. ``rolled_headlines`` counts the headlines rolled forward to a later session.
    """
    value_cols = [name for name in series.columns if name not in BAR_KEY]
    timeline_df = series.withColumn("session", F.col("trade_date")).unionByName(
        daily_net_scores(headlines), allowMissingColumns=True
    )
    date_desc_window = Window.partitionBy("ticker").orderBy(F.desc("trade_date"))
    rolled_count = F.when(F.col("trade_date") < F.col("session"), F.col("headlines"))
    return (
        timeline_df.withColumn("session", F.min("session").over(date_desc_window))
        .filter(F.col("session").isNotNull())
        .groupBy("ticker", "session")
        .agg(
            *(F.first(name, ignorenulls=True).alias(name) for name in value_cols),
            F.coalesce(F.sum("headlines"), F.lit(0)).alias("headlines"),
            F.coalesce(F.sum(rolled_count), F.lit(0)).alias("rolled_headlines"),
            mean_score(F.sum("score_total"), F.sum("headlines")).alias("sentiment"),
        )
        .withColumnRenamed("session", "trade_date")
    )


def _with_complete_lags(filled_df: DataFrame, lags: int) -> DataFrame:
    column_prefixes = {"close_price": "close", "sentiment": "sentiment"}
    lagged_df = with_lags(filled_df.drop("score_date"), column_prefixes, lags)
    return drop_incomplete(
        lagged_df, [name for name in lagged_df.columns if "_lag_" in name]
    )


def build_market_features(
    flat_bars: DataFrame, scores_df: DataFrame, lags: int = 3
) -> DataFrame:
    """Add the forward-filled market score and close and score lags to bars from flat files.

    Incomplete bars are dropped after lagging, so lag offsets always refer to the stored rows.
    """
    lagged_df = _with_complete_lags(join_market_score_ffill(flat_bars, scores_df), lags)
    return lagged_df.filter("complete").drop("complete")


def build_ticker_features(
    series: DataFrame, headlines: DataFrame, lags: int = 3
) -> DataFrame:
    """Return complete bars with forward-filled ticker sentiment and close and sentiment lags."""
    bars = finite_prices(series.select(*BAR_KEY, *OHLCV_COLUMNS))
    return drop_incomplete(
        _with_complete_lags(join_sentiment_ffill(bars, headlines), lags)
    )


def sentiment_return_correlation(
    series: DataFrame, headlines: DataFrame, lags: Sequence[int] = (0, 1, 2, 3)
) -> DataFrame:
    """Compute each ticker's Pearson correlation of sentiment with the return N bars later.

    Returns one row per ticker for each N in ``lags``.
    """
    forward_returns = F.array(
        *(
            F.struct(F.lit(n).alias("lag_rows"), later("change", n).alias("outcome"))
            for n in lags
        )
    )
    pairs_df = (
        _join_headline_totals(series, headlines)
        .withColumn("change", simple_return("close_price"))
        .withColumns({"score": _daily_mean_score(), "outcomes": forward_returns})
        .select("ticker", "score", F.inline("outcomes"))
    )
    score = F.when(F.col("outcome").isNotNull(), F.col("score"))
    outcome = F.when(F.col("score").isNotNull(), F.col("outcome"))
    spread = F.least(F.max(score) - F.min(score), F.max(outcome) - F.min(outcome))
    pearson = F.try_divide(
        F.covar_pop(score, outcome), F.stddev_pop(score) * F.stddev_pop(outcome)
    )
    correlation = F.when(
        (F.count(score) >= 3) & (spread >= _MIN_SPREAD),
        F.signum(pearson) * F.least(F.abs(pearson), F.lit(1.0)),
    )
    return pairs_df.groupBy("ticker", "lag_rows").agg(
        F.count(score).alias("pairs"), correlation.alias("correlation")
    )
