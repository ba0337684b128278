"""Streaming jobs for incoming articles and scored headlines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.columns import BAR_KEY, OHLCV_COLUMNS
from tickframe.operators.bars import Tickers, finite_prices, union_by_name
from tickframe.operators.news import ARTICLE_COLUMNS, english_articles, ticker_mentions
from tickframe.operators.scoring import Classifier, score_mentions
from tickframe.operators.sentiment import select_scored_headlines
from tickframe.operators.updates import newest_version
from tickframe.sources.folders import join_path
from tickframe.sources.keyed_table import KeyedTable
from tickframe.streaming.runner import deduplicate_stream, start_stream

TRAILING_DAYS = 7


def scored_headlines_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = (
        "ticker string, article_id bigint, headline string, published_date date, "
        "neg double, neu double, pos double"
    )
    key = ("ticker", "article_id")
    return KeyedTable(spark, join_path(output_dir, "scored_headlines"), schema, key)


def daily_sentiment_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = (
        "ticker string, published_date date, headlines bigint, sentiment double, "
        "week_headlines bigint, week_sentiment double"
    )
    key = ("ticker", "published_date")
    return KeyedTable(spark, join_path(output_dir, "daily_sentiment"), schema, key)


def bars_with_sentiment_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = (
        "ticker string, trade_date date, open_price double, high_price double, low_price double, "
        "close_price double, volume bigint, headlines bigint, sentiment double"
    )
    return KeyedTable(
        spark, join_path(output_dir, "bars_with_sentiment"), schema, BAR_KEY
    )


def start_news_scoring(
    articles_df: DataFrame,
    tickers: Tickers,
    classifier: Classifier,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate, score and upsert English articles per ticker into ``scored_headlines_table``."""
    table = scored_headlines_table(articles_df.sparkSession, output_dir)
    mentions_df = ticker_mentions(english_articles(articles_df), tickers)
    deduplicated_df = deduplicate_stream(
        mentions_df.select("ticker", *ARTICLE_COLUMNS), table.key
    )

    def score_and_upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(score_mentions(batch_df, classifier), revision=batch_id)

    return start_stream(deduplicated_df, output_dir, score_and_upsert_batch, interval)


def start_daily_sentiment(
    headlines_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each ticker's daily and trailing-week sentiment into ``daily_sentiment_table``.

    Each headline contributes to the running aggregates for its publication date and the next six
    days, so late data updates only the affected rows without reading the target table.
    """
    table = daily_sentiment_table(headlines_df.sparkSession, output_dir)
    same_day_sentiment = F.when(F.col("age") == 0, F.col("sentiment"))
    daily_sentiment_df = (
        deduplicate_stream(
            select_scored_headlines(headlines_df), ["headline_id", "ticker"]
        )
        .withColumn("age", F.explode(F.lit(list(range(TRAILING_DAYS)))))
        .groupBy("ticker", F.date_add("published_date", "age").alias("published_date"))
        .agg(
            F.count(same_day_sentiment).alias("headlines"),
            F.avg(same_day_sentiment).alias("sentiment"),
            F.count("*").alias("week_headlines"),
            F.avg("sentiment").alias("week_sentiment"),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df.filter(F.col("headlines") > 0), revision=batch_id)

    return start_stream(daily_sentiment_df, output_dir, upsert_batch, interval)


def start_bars_with_sentiment(
    updates_df: DataFrame,
    headlines_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each bar's latest version and same-day sentiment into ``bars_with_sentiment_table``.

    The streams are unioned and aggregated by ticker and date. Unlike a stream-stream join, this
    keeps one state entry per key instead of every row, and updates results when either side changes.
    """
    table = bars_with_sentiment_table(updates_df.sparkSession, output_dir)
    scores_df = deduplicate_stream(
        select_scored_headlines(headlines_df), ["headline_id", "ticker"]
    )
    daily_df = (
        union_by_name(
            [updates_df, scores_df.withColumnRenamed("published_date", "trade_date")]
        )
        .groupBy(*BAR_KEY)
        .agg(
            newest_version(OHLCV_COLUMNS).alias("bar"),
            F.count("sentiment").alias("headlines"),
            F.coalesce(F.avg("sentiment"), F.lit(0.0)).alias("sentiment"),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        bars_df = batch_df.filter(F.col("bar.update_id").isNotNull()).select(
            "*", "bar.*"
        )
        table.upsert(finite_prices(bars_df), revision=batch_id)

    return start_stream(daily_df, output_dir, upsert_batch, interval)
