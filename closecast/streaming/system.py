"""The end-to-end forecasting pipeline: publish bars, train a model, score the bars and consume the predictions."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from closecast.models.evaluation import train_and_publish
from closecast.models.registry import ModelRegistry
from closecast.models.training import ForestSettings
from closecast.operators.dataset import build_examples
from closecast.operators.history import build_bar_series
from closecast.operators.indicators import with_indicators
from closecast.operators.messages import bar_messages
from closecast.sources.folders import Folder, staged
from closecast.sources.topics import FolderTopic, Topic
from closecast.streaming.archives import PredictionConsumer
from closecast.streaming.job import await_any_termination
from closecast.streaming.scorer import Scorer

log = logging.getLogger(__name__)


def publish_history(
    history: DataFrame, topic: Topic, sort_by_time: bool = False
) -> int:
    """Publish every complete historical bar with its indicators, and return the number of messages sent.

    The scorer does not depend on order. ``sort_by_time`` costs a sort but makes a folder topic's offsets increase with
    event time, which the streaming indicator jobs require.
    """
    bars = with_indicators(build_bar_series(history))
    observation = Observation()
    messages = bar_messages(
        bars.orderBy("timestamp", "stock_symbol") if sort_by_time else bars
    )
    topic.send(messages.observe(observation, count("*").alias("messages")))
    log.info("Sent %d bar messages", observation.get["messages"])
    return observation.get["messages"]


class ForecastService:
    """Runs the scorer and the consumer, connected by the ``predictions`` topic. Each has its own checkpoint in ``folder``."""

    def __init__(
        self,
        folder: Folder,
        registry: ModelRegistry,
        predictions: Topic,
        table: Folder | None = None,
    ):
        self.scorer = Scorer(folder / "scorer", registry, predictions)
        self.consumer = PredictionConsumer(folder / "consumer", table)
        self._predictions = predictions

    @contextmanager
    def running(self, bars: DataFrame) -> Iterator[list[StreamingQuery]]:
        """Start and yield both queries, upstream first. They run concurrently, even when idle, until the context exits."""
        with self.scorer.running(bars) as scorer_query, self.consumer.running(
            self._predictions.stream()
        ) as consumer_query:
            yield [scorer_query, consumer_query]

    def run(
        self, bars: DataFrame, drain: bool = False, stop: Event | None = None
    ) -> None:
        """Run until ``stop`` is set or a query fails. With ``drain``, stop once both queries have caught up."""
        if drain:
            self.scorer.run(bars, drain=True, stop=stop)
            self.consumer.run(self._predictions.stream(), drain=True, stop=stop)
        else:
            with self.running(bars) as queries:
                await_any_termination(queries, stop)


def train_score_consume(
    history: DataFrame,
    bars: DataFrame,
    folder: Folder,
    settings: ForestSettings = ForestSettings(),
    predictions: Topic | None = None,
    drain: bool = True,
    stop: Event | None = None,
) -> DataFrame:
    """Train and publish a model, score the ``bars`` stream with it, and consume the predictions into a table.

    Predictions are published to the ``predictions`` topic, which defaults to one in ``folder``. Scoring starts only after
    training succeeds. Without ``drain``, the scorer and consumer run until ``stop`` is set or either fails.
    Rerunning with the same ``folder`` retrains the model and then processes only new messages.
    """
    with staged(build_examples(build_bar_series(history))) as labelled_df:
        train_and_publish(labelled_df, ModelRegistry(folder / "models"), settings)
    topic = predictions or FolderTopic(folder / "prediction_topic")
    service = ForecastService(folder, ModelRegistry(folder / "models"), topic)
    service.run(bars, drain, stop)
    return service.consumer.read()
