"""Next-close forecasting on Spark. A TOPIC is kafka://host:port/name or a folder; @FILE reads arguments from a file."""

import argparse
import logging
import signal
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from closecast.models.evaluation import train_and_publish
from closecast.models.registry import ModelRegistry
from closecast.models.training import ForestSettings
from closecast.operators.dataset import build_examples
from closecast.operators.history import build_bar_series
from closecast.operators.refresh import BarStore, FeatureStore
from closecast.plans import catalog
from closecast.schemas import INPUT_SCHEMAS
from closecast.session import build_session
from closecast.sources.folders import Folder, materialize
from closecast.sources.stored import AppendTable
from closecast.sources.tables import read_input, stream_files
from closecast.sources.topics import Topic, open_topic
from closecast.streaming.archives import BarArchiver, PredictionConsumer
from closecast.streaming.indicators import IndicatorScorer, LiveIndicators
from closecast.streaming.job import StreamJob
from closecast.streaming.matching import ForecastMatcher
from closecast.streaming.retraining import Retrainer
from closecast.streaming.scorer import WAREHOUSE_ROW, OnError, Scorer
from closecast.streaming.summaries import (
    FeedSessions,
    LatestPredictions,
    LiveBars,
    RejectRates,
)
from closecast.streaming.system import (
    ForecastService,
    publish_history,
    train_score_consume,
)

Command = Callable[[SparkSession, argparse.Namespace], None]

# The tables that `follow` keeps up to date: the job, and the arguments that name its input streams.
LIVE_TABLES = {
    "bar-archive": (BarArchiver, ["bars"]),
    "indicators": (LiveIndicators, ["bars"]),
    "sessions": (FeedSessions, ["bars"]),
    "reject-rates": (RejectRates, ["bars"]),
    "latest-predictions": (LatestPredictions, ["predictions"]),
    "forecast-errors": (ForecastMatcher, ["predictions", "bars"]),
    "minute-bars": (LiveBars, ["trades"]),
}

_LOCATION_ARGS = {
    "history": ("PATH", "the bar history, a Parquet file or folder"),
    "bars": ("TOPIC", "the topic of bar messages"),
    "predictions": ("TOPIC", "the topic of prediction messages"),
    "trades": ("DIR", "a folder in which Parquet files of trades arrive"),
    "models": ("DIR", "the model registry"),
    "state": ("DIR", "where the job keeps its progress and its own tables"),
    "store": ("DIR", "where the current bars and their indicators are kept"),
    "data": ("DIR", "the folder of input tables"),
}


def _read_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_input(spark, args.history, "bar_history")


def _load_examples(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return materialize(build_examples(build_bar_series(_read_history(spark, args))))


def _registry(spark: SparkSession, args: argparse.Namespace) -> ModelRegistry:
    return ModelRegistry(Folder(spark, args.models))


def _build_forest_settings(args: argparse.Namespace) -> ForestSettings:
    return ForestSettings(num_trees=args.trees, max_depth=args.depth, seed=args.seed)


def _topic(spark: SparkSession, args: argparse.Namespace, name: str) -> Topic:
    return open_topic(spark, getattr(args, name), dict(args.kafka))


def _read_stream(
    spark: SparkSession, args: argparse.Namespace, source: str, ordered: bool = False
) -> DataFrame:
    if source == "trades":
        return stream_files(
            spark, args.trades, INPUT_SCHEMAS["trade_ticks"], **dict(args.option)
        )
    return _topic(spark, args, source).stream(
        ordered and source == "bars", **dict(args.option)
    )


@contextmanager
def _shutdown_event() -> Iterator[Event]:
    """An event that Ctrl-C or a termination request sets, so that streams can end cleanly."""
    stop = Event()
    previous = {
        number: signal.signal(number, lambda *_: stop.set())
        for number in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop
    finally:
        for number, handler in previous.items():
            signal.signal(number, handler)


def _run_job(job: StreamJob, args: argparse.Namespace, *sources: str) -> None:
    streams = [
        _read_stream(job.folder.spark, args, source, job.needs_bar_order)
        for source in sources
    ]
    with _shutdown_event() as stop:
        job.run(*streams, drain=args.drain, stop=stop)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the forest on the bar history, report its hold-out error and publish it."""
    train_and_publish(
        _load_examples(spark, args),
        _registry(spark, args),
        _build_forest_settings(args),
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send the history's complete bars, with their indicators, to the bar topic."""
    publish_history(
        _read_history(spark, args), _topic(spark, args, "bars"), args.in_time_order
    )


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the bar topic with the published model and publish one prediction per bar."""
    warehouse = (
        AppendTable(Folder(spark, args.warehouse), WAREHOUSE_ROW)
        if args.warehouse
        else None
    )
    topic = _topic(spark, args, "predictions")
    scorer = Scorer(
        Folder(spark, args.state),
        _registry(spark, args),
        topic,
        warehouse,
        args.on_error,
    )
    _run_job(scorer, args, "bars")


def score_recomputed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the bar topic on indicators computed from its closes, not on those the senders supply."""
    scorer = IndicatorScorer(
        Folder(spark, args.state),
        _registry(spark, args),
        _topic(spark, args, "predictions"),
    )
    _run_job(scorer, args, "bars")


def consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read the prediction topic into a typed table."""
    consumer = PredictionConsumer(
        Folder(spark, args.state), Folder(spark, args.table) if args.table else None
    )
    _run_job(consumer, args, "predictions")


def serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the scorer and the consumer running side by side."""
    table = Folder(spark, args.table) if args.table else None
    topic = _topic(spark, args, "predictions")
    service = ForecastService(
        Folder(spark, args.state), _registry(spark, args), topic, table
    )
    with _shutdown_event() as stop:
        service.run(_read_stream(spark, args, "bars"), args.drain, stop)


def retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch the live error, retrain when it rises, and publish the new model if it is better."""
    retrainer = Retrainer(
        Folder(spark, args.state),
        _registry(spark, args),
        _load_examples(spark, args),
        _build_forest_settings(args),
    )
    _run_job(retrainer, args, "bars")


def end_to_end(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, then score the bar topic and consume the predictions."""
    history = _read_history(spark, args)
    bars = _read_stream(spark, args, "bars")
    state = Folder(spark, args.state)
    topic = _topic(spark, args, "predictions") if args.predictions else None
    with _shutdown_event() as stop:
        train_score_consume(
            history, bars, state, _build_forest_settings(args), topic, args.drain, stop
        ).show()


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table up to date from live streams."""
    job_type, sources = LIVE_TABLES[args.table]
    job = job_type(Folder(spark, args.state))
    _run_job(job, args, *sources)
    job.read().show()


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one delivery of history into the stored bars, and refresh their indicators and labels."""
    store = Folder(spark, args.store)
    delivery = _read_history(spark, args)
    BarStore(store).load(delivery, args.load_id)
    FeatureStore(store / "features").update(delivery)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job over a folder of input tables."""
    result = catalog.JOBS[args.job](
        spark, args.data, **({"output": args.output} if args.output else {})
    )
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=False)


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, meaning: str
) -> None:
    parser.add_argument(
        flag,
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help=meaning,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="closecast", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    parser.add_argument(
        "--packages",
        help="Maven coordinates for Spark to fetch, such as its Kafka connector",
    )
    _add_key_value_option(
        parser, "--conf", "a Spark setting, such as spark.checkpoint.dir"
    )
    _add_key_value_option(
        parser,
        "--kafka",
        "a client setting for every Kafka topic, such as security.protocol",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the ready-made jobs.")

    fitting = argparse.ArgumentParser(add_help=False)
    fitting.add_argument("--trees", type=int, default=ForestSettings.num_trees)
    fitting.add_argument("--depth", type=int, default=ForestSettings.max_depth)
    fitting.add_argument("--seed", type=int, default=ForestSettings.seed)

    streaming = argparse.ArgumentParser(add_help=False)
    streaming.add_argument("--drain", action="store_true", help="stop once caught up")
    _add_key_value_option(
        streaming,
        "--option",
        "an option for Spark's source, such as maxOffsetsPerTrigger",
    )

    def add_location(
        command: argparse.ArgumentParser, name: str, required: bool = True
    ) -> None:
        metavar, meaning = _LOCATION_ARGS[name]
        command.add_argument(
            f"--{name}", required=required, metavar=metavar, help=meaning
        )

    def add(
        action: Command, locations: Sequence[str], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=shared
        )
        command.set_defaults(action=action)
        for location in locations:
            add_location(command, location)
        return command

    add(train, ["history", "models"], fitting)
    add(publish, ["history", "bars"]).add_argument(
        "--in-time-order", action="store_true", help="sort before sending"
    )
    scoring = add(score, ["bars", "predictions", "models", "state"], streaming)
    scoring.add_argument(
        "--warehouse", metavar="DIR", help="also append the predictions to this table"
    )
    scoring.add_argument(
        "--on-error", type=OnError, choices=list(OnError), default=OnError.FAIL
    )
    add(score_recomputed, ["bars", "predictions", "models", "state"], streaming)
    add(consume, ["predictions", "state"], streaming).add_argument(
        "--table", metavar="DIR", help="default: in --state"
    )
    serving = add(serve, ["bars", "predictions", "models", "state"], streaming)
    serving.add_argument("--table", metavar="DIR", help="default: in --state")
    add(retrain, ["history", "bars", "models", "state"], fitting, streaming)
    add_location(
        add(end_to_end, ["history", "bars", "state"], fitting, streaming),
        "predictions",
        required=False,
    )
    following = add(follow, ["state"], streaming)
    following.add_argument("table", choices=LIVE_TABLES)
    for source in ("bars", "predictions", "trades"):
        add_location(following, source, required=False)
    add(load, ["history", "store"]).add_argument(
        "--load-id", type=int, required=True, help="the same on a retry"
    )
    running = add(run, ["data"])
    running.add_argument(
        "job", choices=catalog.JOBS, metavar="JOB", help="see `closecast jobs`"
    )
    running.add_argument(
        "--output", metavar="DIR", help="where the job keeps what it stores"
    )
    running.add_argument(
        "--result",
        metavar="DIR",
        help="write the result to this new folder instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        print(
            "\n".join(
                f"{name:28} {catalog.get_job_summary(name)}" for name in catalog.JOBS
            )
        )
        return
    if args.command == "run" and args.output and not catalog.stores_output(args.job):
        parser.error(f"{args.job} stores nothing; use --result to keep its rows")
    if args.command == "follow":
        for source in LIVE_TABLES[args.table][1]:
            if not getattr(args, source):
                parser.error(f"{args.table} needs --{source}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("closecast").setLevel(logging.INFO)
    packages = {"spark.jars.packages": args.packages} if args.packages else {}
    args.action(build_session(args.master, dict(args.conf) | packages), args)
