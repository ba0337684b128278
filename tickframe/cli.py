"""Command-line interface: ``python -m tickframe JOB ...`` runs one job into an output folder."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickframe.columns import SENTIMENT_CLASSES
from tickframe.errors import InputError
from tickframe.jobs import (
    current_forecasts,
    forests,
    full_run,
    networks,
    news,
    panel,
    pooled_network,
    prices,
    training_sets,
    trends,
)
from tickframe.jobs.bar_store import BAR_STORE, BarStore
from tickframe.jobs.news_index import NEWS_INDEX, NewsIndex
from tickframe.jobs.sentiment_totals import SENTIMENT_TOTALS, SentimentTotals
from tickframe.models.additive import FORECAST_DAYS
from tickframe.models.classifiers import WordWeights, onnx_classifier
from tickframe.models.forest import ForestSettings
from tickframe.models.pooled_sequence import PooledSettings, RefreshSettings
from tickframe.models.sequence import SequenceSettings
from tickframe.operators.bars import Tickers, nullable_close_series
from tickframe.operators.datasets import FORECAST_HORIZON
from tickframe.operators.fusion import join_daily_totals
from tickframe.operators.news import MARKET_TOPICS
from tickframe.operators.scoring import Classifier
from tickframe.operators.updates import overlay_bars, winning_versions
from tickframe.plans import inputs
from tickframe.session import build_session
from tickframe.sources import price_files
from tickframe.sources.folders import join_path
from tickframe.sources.line_files import read_lines
from tickframe.sources.sentiment_files import read_scored_headlines
from tickframe.sources.tables import has_table, read_table, save_table, stream_table
from tickframe.streaming import forests as forest_streams
from tickframe.streaming import news as news_streams
from tickframe.streaming import prices as price_streams

log = logging.getLogger(__name__)

_OPTIONS = {
    "output": {"required": True, "help": "folder for results and reports"},
    "data": {"required": True, "help": "folder with the input tables"},
    "prices": {"required": True, "help": "folder with price files"},
    "scores": {"required": True, "help": "CSV of daily market scores"},
    "news": {
        "required": True,
        "help": "scored headlines: a CSV table or a table folder",
    },
    "forecast": {"required": True, "help": "output folder of the additive job"},
    "forests": {"required": True, "help": "output folder of the forest-train job"},
    "store": {
        "help": "output folder of the store-bars job, to read instead of daily_bars"
    },
    "buckets": {
        "type": int,
        "help": "how many buckets of tickers; default: by the table's size",
    },
    "tickers": {"nargs": "+", "help": "default: the watchlist, or every price file"},
    "start": {"required": True, "type": date.fromisoformat, "help": "first day"},
    "end": {"required": True, "type": date.fromisoformat, "help": "day after the last"},
    "since": {"type": date.fromisoformat, "help": "first day; default: no limit"},
    "through": {"type": date.fromisoformat, "help": "last day; default: no limit"},
    "compact": {
        "type": int,
        "metavar": "KEEP",
        "help": "then merge all but the first KEEP loads",
    },
    "months": {
        "type": int,
        "help": "use only the last so many months; default: all history",
    },
    "topics": {
        "nargs": "+",
        "default": MARKET_TOPICS,
        "help": "market-wide search terms",
    },
    "path": {"required": True, "help": "a price file of any name, or a folder of them"},
    "run-date": {
        "type": date.fromisoformat,
        "help": "last day of news; default: today",
    },
    "most-relevant": {"type": int, "help": "score only this many articles per ticker"},
    "bars-ahead": {"type": int, "default": FORECAST_HORIZON},
    "days": {
        "type": int,
        "default": FORECAST_DAYS,
        "help": "calendar days to forecast",
    },
    "word-weights": {"help": "folder of a classifier saved by train-classifier"},
    "onnx-model": {"help": "folder with model.onnx and tokenizer.json; needs --labels"},
    "labels": {
        "nargs": 3,
        "choices": SENTIMENT_CLASSES,
        "help": "the model's output order",
    },
    "resume": {
        "action": "store_true",
        "help": "go on after the last step of a stopped run",
    },
    "with-feed": {
        "action": "store_true",
        "help": "lay bar_updates over the history first",
    },
    "interval": {
        "help": "keep running at this pace, such as '1 minute'; default: catch up, stop"
    },
}
_EXPORT_OPTIONS = ("data", "store", "tickers", "start", "end")
_CLASSIFIER_OPTIONS = ("word-weights", "onnx-model", "labels")
_PLAN_MODULES = (
    "prices",
    "indicators",
    "news",
    "fusion",
    "training_sets",
    "forecasts",
    "streams",
)


class _Run:
    """The Spark session, parsed options and input loaders for a single job run."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.output = options.output

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.options.data, name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.options.data, name)

    def store(self) -> BarStore:
        return BarStore.open(self.spark, join_path(self.options.store, BAR_STORE))

    def requested_bars(self) -> DataFrame:
        """Return bars covering at least the requested tickers and date range."""
        if self.options.store:
            return self.store().select(
                self.tickers(), self.options.start, self.options.end
            )
        return self.table("daily_bars")

    def merged_bars(self) -> DataFrame:
        """Return the bar history merged with the latest version of each bar update."""
        return overlay_bars(
            self.table("daily_bars"), winning_versions(self.table("bar_updates"))
        )

    def headlines(self) -> DataFrame:
        if has_table(self.spark, self.options.news, "headline_scores"):
            return inputs.headlines(self.spark, self.options.news)
        return read_scored_headlines(self.spark, self.options.news)

    def headline_stream(self) -> DataFrame:
        return inputs.headline_stream(self.spark, self.options.data)

    def file_bars(self) -> DataFrame:
        options = self.options
        return prices.load_price_files(
            self.spark, options.prices, self.output, options.tickers
        )

    def tickers(self) -> Tickers:
        return self.options.tickers or self.table("watchlist")

    def run_date(self) -> date:
        return self.options.run_date or date.today()

    def classifier(self) -> Classifier:
        if self.options.onnx_model:
            if not self.options.labels:
                raise InputError(
                    "--onnx-model needs --labels, the order of the model's outputs."
                )
            return onnx_classifier(
                self.spark, self.options.onnx_model, self.options.labels
            )
        if self.options.word_weights:
            return WordWeights.load(self.spark, self.options.word_weights)
        return inputs.classifier(self.spark, self.options.data)

    def settings(self, settings_cls: type):
        return settings_cls(
            **{
                f.name: getattr(self.options, f.name)
                for f in dataclasses.fields(settings_cls)
            }
        )


_Job = Callable[[_Run], DataFrame | StreamingQuery]
_JOBS: dict[_Job, tuple[str | type, ...]] = {}


def _register_job(*options: str | type) -> Callable[[_Job], _Job]:
    """Register a function as a subcommand. A settings class expands to one option per field."""

    def register(job: _Job) -> _Job:
        _JOBS[job] = options
        return job

    return register


@_register_job("data", "buckets")
def store_bars(run: _Run) -> DataFrame:
    """Partition the bar history by ticker bucket and year, for jobs that take --store."""
    root = join_path(run.output, BAR_STORE)
    return BarStore.write(run.table("daily_bars"), root, run.options.buckets).read()


@_register_job("data")
def merge_bars(run: _Run) -> DataFrame:
    """Upsert bar updates into the store, rewriting only the changed partitions."""
    return BarStore.merge(
        run.table("bar_updates"), join_path(run.output, BAR_STORE)
    ).read()


@_register_job(*_EXPORT_OPTIONS)
def export_prices(run: _Run) -> DataFrame:
    """Write one file of adjusted prices per ticker."""
    period = run.options.start, run.options.end
    return prices.export_price_files(
        run.requested_bars(), run.tickers(), *period, run.output
    )


@_register_job("prices", "tickers")
def load_prices(run: _Run) -> DataFrame:
    """Parse price files into typed bars."""
    return run.file_bars()


@_register_job("path")
def import_prices(run: _Run) -> DataFrame:
    """Parse price files with arbitrary names, detecting the format from their content."""
    bars = prices.import_price_files(run.spark, run.options.path, run.output)
    return save_table(bars, join_path(run.output, "imported_bars"))


@_register_job("prices", "data")
def reconcile_prices(run: _Run) -> DataFrame:
    """Reconcile price files with the stored history to find missing days and stale adjustments."""
    return prices.reconcile_price_files(
        run.options.prices, run.table("daily_bars"), run.output
    )


@_register_job("prices")
def quarantine(run: _Run) -> DataFrame:
    """List the price file lines that are rejected during loading."""
    lines = read_lines(run.spark, run.options.prices, price_files.SUFFIX)
    return prices.quarantine_price_lines(lines, run.output)


@_register_job("prices", "tickers")
def indicators(run: _Run) -> DataFrame:
    """Add trend indicators to price files."""
    options = run.options
    return prices.publish_trend_indicator_report(
        run.spark, options.prices, run.output, options.tickers
    )


@_register_job("data", "tickers", "months")
def prepare_panel(run: _Run) -> DataFrame:
    """Store the bar history, then build and publish its feature panel."""
    history = panel.store_bars(run.table("daily_bars"), run.output)
    return panel.prepare_panel(history, run.tickers(), run.output, run.options.months)


@_register_job("data", "tickers", "months", "topics", *_CLASSIFIER_OPTIONS)
def topic_panel(run: _Run) -> DataFrame:
    """Build the feature panel with daily news scores for the given topics."""
    tables = map(run.table, ("daily_bars", "articles"))
    options = run.options
    return panel.build_topic_news_panel(
        *tables,
        run.tickers(),
        run.classifier(),
        run.output,
        options.months,
        options.topics,
    )


@_register_job("data", "tickers")
def refresh_panel(run: _Run) -> DataFrame:
    """Upsert bar updates into the stored history and panel."""
    updates = run.table("bar_updates")
    history = panel.upsert_bars(updates, run.output)
    return panel.refresh_panel(history, updates, run.tickers(), run.output)


@_register_job("data", "tickers", "run-date", "most-relevant", *_CLASSIFIER_OPTIONS)
def score_news(run: _Run) -> DataFrame:
    """Find and score recent headlines."""
    return news.news_sentiment(
        run.table("articles"),
        run.tickers(),
        run.run_date(),
        run.classifier(),
        run.output,
        most_relevant=run.options.most_relevant,
    )


@_register_job("data", "compact")
def index_news(run: _Run) -> DataFrame:
    """Add new articles to the inverted index."""
    index = NewsIndex(run.spark, join_path(run.output, NEWS_INDEX))
    index.add(run.table("articles"))
    if run.options.compact is not None:
        index.compact(run.options.compact)
    return index.postings()


@_register_job("data", "tickers", "since", "through")
def search_news(run: _Run) -> DataFrame:
    """Search the saved index for headlines matching the tickers."""
    index = NewsIndex(run.spark, join_path(run.output, NEWS_INDEX))
    matches = index.search(run.tickers(), run.options.since, run.options.through)
    return save_table(matches, join_path(run.output, "found_headlines"))


@_register_job("news")
def train_classifier(run: _Run) -> DataFrame:
    """Train a lightweight headline classifier on the scored archive."""
    return news.train_headline_classifier(run.headlines(), run.output)


@_register_job("news", "compact")
def add_sentiment(run: _Run) -> DataFrame:
    """Add a batch of scored headlines to the stored daily totals."""
    totals = SentimentTotals(run.spark, join_path(run.output, SENTIMENT_TOTALS))
    totals.add(run.headlines())
    if run.options.compact is not None:
        totals.compact(run.options.compact)
    return totals.read()


@_register_job("data")
def join_sentiment(run: _Run) -> DataFrame:
    """Join the stored daily totals to the bars without scanning the headlines."""
    totals = SentimentTotals(run.spark, join_path(run.output, SENTIMENT_TOTALS))
    joined = join_daily_totals(
        nullable_close_series(run.table("daily_bars")), totals.read()
    )
    return save_table(joined, join_path(run.output, "joined_sentiment"))


@_register_job("prices", "scores")
def fuse(run: _Run) -> DataFrame:
    """Join flat price files with market scores and add lag features."""
    features = training_sets.fused_features(
        run.spark, run.options.prices, run.options.scores
    )
    return save_table(features, join_path(run.output, "fused_features"))


@_register_job("data", "news")
def training_set(run: _Run) -> DataFrame:
    """Build the scaled training set of indicators, sentiment and next closes."""
    bars = run.table("daily_bars")
    scaled = training_sets.build_engineered_training_set(
        bars, run.headlines(), run.output
    )
    return save_table(scaled, join_path(run.output, "training_set"))


@_register_job("prices", "tickers", "bars-ahead", ForestSettings)
def forest(run: _Run) -> DataFrame:
    """Evaluate a random forest per price file on held-out bars."""
    options = run.options
    settings = run.settings(ForestSettings)
    return forests.forest_forecast(
        run.spark,
        options.prices,
        run.output,
        options.bars_ahead,
        settings,
        options.tickers,
    )


@_register_job("prices", "tickers", "bars-ahead", ForestSettings)
def forest_backtest(run: _Run) -> DataFrame:
    """Backtest going long when the random forest predicts a rise, against buy-and-hold."""
    options = run.options
    settings = run.settings(ForestSettings)
    return forests.trading_backtest(
        run.spark,
        options.prices,
        run.output,
        options.bars_ahead,
        settings,
        options.tickers,
    )


@_register_job("prices", "tickers", "bars-ahead", ForestSettings)
def forest_train(run: _Run) -> DataFrame:
    """Train and save a random forest per price file."""
    horizon = run.options.bars_ahead
    settings = run.settings(ForestSettings)
    model_table = forests.train_forests(run.file_bars(), run.output, horizon, settings)
    return model_table.read().drop("nodes")


@_register_job("prices", "tickers", "bars-ahead", ForestSettings)
def forest_refresh(run: _Run) -> DataFrame:
    """Like forest-train, but reuse each saved forest whose bars and settings have not changed."""
    horizon = run.options.bars_ahead
    settings = run.settings(ForestSettings)
    return forests.refresh_forests(run.file_bars(), run.output, horizon, settings)


@_register_job("prices", "tickers")
def forest_predict(run: _Run) -> DataFrame:
    """Forecast future closes with the saved forests."""
    forecast = forests.forecast_with_saved_forests(run.file_bars(), run.output)
    return save_table(forecast, join_path(run.output, "forest_forecast"))


@_register_job("news", "prices", "tickers", SequenceSettings)
def sequence(run: _Run) -> DataFrame:
    """Train, save and evaluate a recurrent network per price file."""
    options = run.options
    settings = run.settings(SequenceSettings)
    return networks.sequence_forecast(
        options.prices, run.headlines(), run.output, settings, options.tickers
    )


@_register_job("news", "prices", "tickers")
def sequence_predict(run: _Run) -> DataFrame:
    """Forecast the next close with the saved networks."""
    forecast = networks.predict_next_closes(
        run.file_bars(), run.headlines(), run.output
    )
    return save_table(forecast, join_path(run.output, "next_closes"))


@_register_job("data", "news", "resume", PooledSettings)
def pooled_sequence(run: _Run) -> DataFrame:
    """Train, save and evaluate one recurrent network for all tickers."""
    bars = run.table("daily_bars")
    settings = run.settings(PooledSettings)
    predictions = pooled_network.pooled_sequence_forecast(
        bars, run.headlines(), run.output, settings, run.options.resume
    )
    return save_table(predictions, join_path(run.output, "pooled_predictions"))


@_register_job("data", "news", RefreshSettings)
def pooled_refresh(run: _Run) -> DataFrame:
    """Fine-tune the pooled network on the latest bars, and publish it if it improves."""
    bars = run.merged_bars()
    settings = run.settings(RefreshSettings)
    return pooled_network.refresh_pooled_network(
        bars, run.headlines(), run.output, settings
    )


@_register_job("data", "news", "with-feed")
def pooled_predict(run: _Run) -> DataFrame:
    """Forecast every ticker's next close with the saved pooled network."""
    bars = run.merged_bars() if run.options.with_feed else run.table("daily_bars")
    return pooled_network.predict_pooled_next_closes(bars, run.headlines(), run.output)


@_register_job("prices", "tickers", "days")
def additive(run: _Run) -> DataFrame:
    """Forecast future closes with an additive trend and seasonality model."""
    options = run.options
    return trends.additive_forecast(
        run.spark, options.prices, run.output, options.days, tickers=options.tickers
    )


@_register_job("data")
def refresh_forecasts(run: _Run) -> DataFrame:
    """Initialize forecasts from the history if needed, then refit series changed by bar updates."""
    history = run.table("daily_bars")
    updates = run.table("bar_updates")
    if not current_forecasts.forecast_table(run.spark, run.output).exists():
        current_forecasts.store_forecasts(history, run.output)
    merged = overlay_bars(history, winning_versions(updates))
    return current_forecasts.refresh_forecasts(merged, updates, run.output)


@_register_job(
    *_EXPORT_OPTIONS, "run-date", "days", *_CLASSIFIER_OPTIONS, SequenceSettings
)
def run_all(run: _Run) -> DataFrame:
    """Export, score, train and forecast as one restartable pipeline."""
    options = run.options
    settings = full_run.RunSettings(
        options.start,
        options.end,
        run.run_date(),
        options.days,
        run.settings(SequenceSettings),
    )
    bars = run.requested_bars()
    articles = run.table("articles")
    return full_run.full_forecast_run(
        bars, articles, run.tickers(), run.classifier(), settings, run.output
    )


@_register_job("prices", "interval")
def watch_prices(run: _Run) -> StreamingQuery:
    """Load price files as they arrive."""
    options = run.options
    return price_streams.start_price_files(
        run.spark, options.prices, run.output, options.interval
    )


@_register_job("data", "interval")
def watch_latest(run: _Run) -> StreamingQuery:
    """Update each ticker's latest close as bars arrive."""
    updates = run.stream("bar_updates")
    return price_streams.start_latest_bars(updates, run.output, run.options.interval)


@_register_job("data", "store", "interval")
def watch_indicators(run: _Run) -> StreamingQuery:
    """Update technical indicators as bars arrive."""
    history = run.store() if run.options.store else run.table("daily_bars")
    updates = run.stream("bar_updates")
    return price_streams.start_indicators(
        history, updates, run.output, run.options.interval
    )


@_register_job("data", "forecast", "interval")
def watch_forecast(run: _Run) -> StreamingQuery:
    """Evaluate a stored forecast as actual closes arrive."""
    forecast = trends.read_forecast(run.spark, run.options.forecast)
    updates = run.stream("bar_updates")
    return price_streams.start_forecast_errors(
        forecast, updates, run.output, run.options.interval
    )


@_register_job("data", "forests", "interval")
def watch_forests(run: _Run) -> StreamingQuery:
    """Predict from saved forests as bars arrive."""
    models = forests.saved_forests(run.spark, run.options.forests)
    updates = run.stream("bar_updates")
    return forest_streams.start_forest_predictions(
        models, updates, run.output, run.options.interval
    )


@_register_job("data", "tickers", "interval", *_CLASSIFIER_OPTIONS)
def watch_news(run: _Run) -> StreamingQuery:
    """Match and score articles as they arrive."""
    return news_streams.start_news_scoring(
        run.stream("articles"),
        run.tickers(),
        run.classifier(),
        run.output,
        run.options.interval,
    )


@_register_job("data", "interval")
def watch_sentiment(run: _Run) -> StreamingQuery:
    """Update daily and weekly sentiment as headlines arrive."""
    headlines = run.headline_stream()
    return news_streams.start_daily_sentiment(
        headlines, run.output, run.options.interval
    )


@_register_job("data", "interval")
def watch_joined(run: _Run) -> StreamingQuery:
    """Join bar updates with news sentiment as they arrive."""
    streams = run.stream("bar_updates"), run.headline_stream()
    return news_streams.start_bars_with_sentiment(
        *streams, run.output, run.options.interval
    )


def _save_plan(run: _Run) -> DataFrame:
    plan = run.options.plan
    return save_table(
        plan(run.spark, run.options.data), join_path(run.output, plan.__name__)
    )


def _discover_plans() -> list[Callable[[SparkSession, str], DataFrame]]:
    modules = (import_module(f"tickframe.plans.{name}") for name in _PLAN_MODULES)
    return [
        plan
        for module in modules
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    ]


def _add_command(
    subparsers, func: Callable, options: Sequence[str | type], **defaults
) -> None:
    """Add a subcommand named after ``func``, using its docstring as the help text."""
    name = func.__name__.replace("_", "-")
    summary = func.__doc__
    command = subparsers.add_parser(
        name, help=summary.replace("%", "%%"), description=summary
    )
    command.set_defaults(**defaults)
    for option in ("output", *options):
        if isinstance(option, str):
            command.add_argument(f"--{option}", **_OPTIONS[option])
            continue
        for field in dataclasses.fields(option):
            flag = "--" + field.name.replace("_", "-")
            default = field.default
            arg_type = int if default is None else type(default)
            command.add_argument(
                flag, type=arg_type, default=default, help=f"default: {default}"
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickframe")
    job_subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in _JOBS.items():
        _add_command(job_subparsers, job, options, job=job)
    plan_parser = job_subparsers.add_parser(
        "plan", help="Save one of the ready-made results as Parquet."
    )
    plan_subparsers = plan_parser.add_subparsers(required=True, metavar="PLAN")
    for plan in _discover_plans():
        _add_command(plan_subparsers, plan, ["data"], job=_save_plan, plan=plan)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and show its first rows. Return exit status 1 if its input is invalid."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tickframe").setLevel(logging.INFO)
    try:
        result = options.job(_Run(build_session(), options))
    except InputError as error:
        log.error("%s", error)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        result.show(5)
    return 0
