"""Query plans for news search, sentiment scoring and aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.columns import SENTIMENT_CLASSES
from tickframe.functions.text import words
from tickframe.jobs import news as news_jobs
from tickframe.jobs.news_index import NewsIndex
from tickframe.models.classifiers import MAX_TOKENS
from tickframe.operators import news, scoring, sentiment, sketches
from tickframe.plans import inputs
from tickframe.sources.folders import scratch_folder
from tickframe.sources.sentiment_files import (
    read_scored_headlines,
    write_scored_headlines,
)
from tickframe.sources.tables import read_table


def _score_recent_news(
    spark: SparkSession, data_dir: str, most_relevant: int | None
) -> DataFrame:
    return news_jobs.news_sentiment(
        inputs.articles(spark, data_dir),
        inputs.watchlist(spark, data_dir),
        inputs.RUN_DATE,
        inputs.classifier(spark, data_dir),
        scratch_folder(spark, "news"),
        most_relevant=most_relevant,
    )


def news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent English headlines for watchlist tickers with their class probabilities."""
    return _score_recent_news(spark, data_dir, most_relevant=None)


def relevant_news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``news_sentiment``, but limited to each ticker's 100 most relevant recent articles."""
    return _score_recent_news(spark, data_dir, most_relevant=news.PAGE_SIZE)


def search_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find English articles that mention a watchlist ticker and count the mentions."""
    english_articles = news.english_articles(inputs.articles(spark, data_dir))
    return news.search_headlines(english_articles, inputs.watchlist(spark, data_dir))


def _build_news_index(spark: SparkSession, data_dir: str) -> NewsIndex:
    index = NewsIndex(spark, scratch_folder(spark, "news-index"))
    articles = inputs.articles(spark, data_dir)
    is_initial_load = F.col("received_at") < F.lit(inputs.SECOND_LOAD_DATE).cast(
        "timestamp_ntz"
    )
    index.add(articles.filter(is_initial_load))
    index.add(articles.filter(~is_initial_load))
    return index


def index_news_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index of English articles in two batches and return its saved postings."""
    return _build_news_index(spark, data_dir).postings()


def search_news_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up recent watchlist articles in the saved index instead of scanning the archive."""
    date_range = news.lookback_start(inputs.RUN_DATE), inputs.RUN_DATE
    return _build_news_index(spark, data_dir).search(
        inputs.watchlist(spark, data_dir), *date_range
    )


def rank_headlines_by_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most relevant English articles for each watchlist ticker."""
    english_articles = news.english_articles(inputs.articles(spark, data_dir))
    return news.rank_headlines(english_articles, inputs.watchlist(spark, data_dir))


def score_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class probabilities and net sentiment for each English title from token weights."""
    articles = inputs.articles(spark, data_dir)
    token_count = F.size(words("headline"))
    return scoring.score_titles(articles, inputs.classifier(spark, data_dir)).select(
        "article_id",
        F.least(token_count, F.lit(MAX_TOKENS)).alias("tokens_used"),
        (token_count > MAX_TOKENS).alias("truncated"),
        *SENTIMENT_CLASSES,
        "sentiment",
    )


def topic_news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment for the stock market, economy, finance and earnings topics."""
    english_articles = news.english_articles(inputs.articles(spark, data_dir))
    return scoring.topic_sentiment(english_articles, inputs.classifier(spark, data_dir))


def sentiment_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored headlines to CSV, read them back and add net sentiment."""
    path = scratch_folder(spark, "scored-headlines")
    write_scored_headlines(inputs.headlines(spark, data_dir), path)
    return read_scored_headlines(spark, path).withColumn(
        "sentiment", sentiment.net_score()
    )


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment to one row per ticker and calendar day with news."""
    return sentiment.daily_sentiment(inputs.headlines(spark, data_dir))


def headline_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored headline with its ticker's 10- and 50-headline sentiment EMAs."""
    return sentiment.headline_sentiment_ema(
        read_table(spark, data_dir, "headline_scores")
    )


def extreme_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's five most positive and five most negative headlines."""
    return sentiment.top_headlines_by_sentiment(inputs.headlines(spark, data_dir))


def headline_classifier_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a lightweight classifier on scored headlines and evaluate it on the latest days."""
    output_dir = scratch_folder(spark, "classifier")
    return news_jobs.train_headline_classifier(
        inputs.headlines(spark, data_dir), output_dir
    )


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of net headline sentiment for each ticker."""
    return sketches.sentiment_quantiles(inputs.headlines(spark, data_dir))


def approx_news_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of tickers, ticker-days and headline texts by month."""
    return sketches.monthly_news_coverage(inputs.headlines(spark, data_dir))


def approx_most_covered_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which tickers account for at least 1% of each month's headlines."""
    return sketches.most_covered_tickers(inputs.headlines(spark, data_dir))
