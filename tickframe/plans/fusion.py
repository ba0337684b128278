"""Query plans that join prices with news sentiment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.columns import BAR_KEY
from tickframe.jobs import training_sets
from tickframe.jobs.sentiment_totals import SentimentTotals
from tickframe.operators import fusion
from tickframe.operators.bars import (
    close_series,
    deduplicate_bars,
    finite_prices,
    nullable_close_series,
)
from tickframe.operators.features import with_spreads
from tickframe.plans import inputs
from tickframe.sources.csv_tables import write_csv_table
from tickframe.sources.folders import scratch_folder
from tickframe.sources.tables import read_table


def fused_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join flat price files with forward-filled market scores and add three close/score lags."""
    score_path = scratch_folder(spark, "market-scores")
    write_csv_table(read_table(spark, data_dir, "market_sentiment"), score_path)
    return training_sets.fused_features(
        spark, inputs.flat_folder(spark, data_dir), score_path
    )


def fused_ticker_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored bars with forward-filled ticker sentiment and add three close/sentiment lags."""
    series = deduplicate_bars(inputs.bars(spark, data_dir))
    return fusion.build_ticker_features(series, inputs.headlines(spark, data_dir))


def join_sentiment_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join bars with the three daily class probabilities, defaulting to 0.33 without news."""
    series = nullable_close_series(inputs.bars(spark, data_dir))
    return fusion.join_sentiment_prior(series, inputs.headlines(spark, data_dir))


def join_sentiment_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join bars with daily net sentiment, defaulting to 0 without news."""
    series = nullable_close_series(inputs.bars(spark, data_dir))
    return fusion.join_sentiment_net(series, inputs.headlines(spark, data_dir))


def join_sentiment_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill net sentiment from the latest bar with news, using 0.5 until there is one."""
    series = nullable_close_series(inputs.bars(spark, data_dir))
    return fusion.join_sentiment_ffill(series, inputs.headlines(spark, data_dir))


def join_stored_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join bars with incrementally updated daily totals, applying all three fill strategies."""
    headlines = inputs.headlines(spark, data_dir)
    headline_id = F.col("headline_id")
    # IDs increase in arrival order, so the second batch includes late-arriving earlier news.
    recent_headlines = headlines.filter(
        F.col("published_date") >= inputs.SECOND_LOAD_DATE
    )
    second_batch_start_id = recent_headlines.agg(F.min(headline_id)).first()[0] or 0
    totals = SentimentTotals(spark, scratch_folder(spark, "sentiment-totals"))
    totals.add(headlines.filter(headline_id < second_batch_start_id))
    totals.add(headlines.filter(headline_id >= second_batch_start_id))
    return fusion.join_daily_totals(
        nullable_close_series(inputs.bars(spark, data_dir)), totals.read()
    )


def join_each_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join bars to individual headlines on ticker and date, keeping bars without news."""
    series = with_spreads(finite_prices(deduplicate_bars(inputs.bars(spark, data_dir))))
    return fusion.join_each_headline(series, inputs.headlines(spark, data_dir)).select(
        *BAR_KEY, "headline_id", "headline", "close_price", "price_change", "sentiment"
    )


def join_scores_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each stored row to every market score for its date, defaulting to 0.33."""
    closes = finite_prices(inputs.bars(spark, data_dir)).select(*BAR_KEY, "close_price")
    return fusion.join_scores_by_date(
        closes, read_table(spark, data_dir, "market_sentiment")
    )


def join_market_wide_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join bars with daily market-wide sentiment, including and excluding the bar's own ticker."""
    series = nullable_close_series(inputs.bars(spark, data_dir))
    return fusion.join_market_wide_news(series, inputs.headlines(spark, data_dir))


def sentiment_next_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar with news sentiment since the previous bar, including weekends and halts."""
    series = nullable_close_series(inputs.bars(spark, data_dir))
    return fusion.join_next_session(series, inputs.headlines(spark, data_dir))


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each ticker's sentiment with the returns of the same bar and the next three."""
    series = close_series(inputs.bars(spark, data_dir))
    return fusion.sentiment_return_correlation(
        series, inputs.headlines(spark, data_dir)
    )
