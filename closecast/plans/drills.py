"""Operational drills for the scorer: pauses, restarts, model swaps, a missing model and a crash.

Each drill replays the archived bar topic through the real scorer and returns its output.
"""

import math

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from closecast.models.forest import ModelUnavailable
from closecast.models.registry import ModelRegistry
from closecast.operators.messages import decode
from closecast.operators.ranks import nth_smallest
from closecast.plans import inputs
from closecast.schemas import BAR_MESSAGE, PREDICTION_MESSAGE
from closecast.sources.folders import Folder, require_unused_output_folder
from closecast.sources.replay import Replay
from closecast.sources.stored import AppendTable
from closecast.sources.tables import read_table
from closecast.sources.topics import FolderTopic
from closecast.streaming.scorer import WAREHOUSE_ROW, OnError, Scorer
from closecast.streaming.system import ForecastService


class _RehearsedCrash(OSError):
    """An error raised deliberately for fault injection."""


class _CrashingTable(AppendTable):
    """A table that raises after a successful write, simulating the worst-case timing for a crash."""

    def append(self, df: DataFrame, batch_id: int) -> list[Folder]:
        super().append(df, batch_id)
        raise _RehearsedCrash(f"lost the connection after writing batch {batch_id}")


def _is_after_first_split(messages: DataFrame, parts: int) -> Column:
    """Return a predicate matching messages after the first ``floor(n / parts)`` in offset order."""
    offset = col("msg_offset")
    return offset >= lit(
        nth_smallest(messages, offset, lambda count: count // parts + 1)
    )


def _run_until_failure(
    expected_error: type[Exception], scorer: Scorer, stream: DataFrame
) -> None:
    """Run the scorer, suppressing a query failure caused by ``expected_error``. Any other failure is raised."""
    try:
        scorer.run(stream, drain=True)
    except StreamingQueryException as error:
        if expected_error.__name__ not in str(error):
            raise


def live_forecast_service(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Send bar messages in two waves to a running scorer and consumer, at most a quarter of them per micro-batch."""
    folder = require_unused_output_folder(spark, output)
    messages = read_table(spark, data_dir, "bar_messages")
    max_batch_rows = max(1, math.ceil(messages.count() / 4))
    max_files = min(max_batch_rows, spark.sparkContext.defaultParallelism)
    bar_topic = FolderTopic(folder / "bar_topic", max_batch_rows // max_files)
    prediction_topic = FolderTopic(folder / "prediction_topic")
    service = ForecastService(
        folder,
        inputs.create_registry_with_latest_forest(data_dir, folder),
        prediction_topic,
    )
    is_second_wave = _is_after_first_split(messages, 2)
    table = service.consumer.predictions
    wave_end_batch_ids = []
    with service.running(
        bar_topic.stream(maxFilesPerTrigger=str(max_files))
    ) as queries:
        for wave in (messages.where(~is_second_wave), messages.where(is_second_wave)):
            bar_topic.send(
                wave.withColumn("key", lit(None).cast("binary")).orderBy("msg_offset")
            )
            for query in queries:
                query.processAllAvailable()
            wave_end_batch_ids.append(table.next_batch_id())
    wave_no = when(col("batch_id") < wave_end_batch_ids[0], 1).otherwise(2)
    return table.read().select(*PREDICTION_MESSAGE.fields, wave_no.alias("wave"))


def stream_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score half of the topic, restart on the rest, then restart with no new data; no bar is lost or duplicated."""
    folder = require_unused_output_folder(spark, output)
    messages = read_table(spark, data_dir, "bar_messages")
    registry = inputs.create_registry_with_latest_forest(data_dir, folder)
    warehouse = AppendTable(folder / "warehouse", WAREHOUSE_ROW)
    replay = Replay(messages, when(_is_after_first_split(messages, 2), 2).otherwise(1))
    for run_no in (1, 2, 3):
        replay.release(up_to=run_no)
        Scorer(folder / "scorer", registry, warehouse=warehouse).run(
            replay.stream(), drain=True
        )
    return warehouse.read().select("msg_offset", *PREDICTION_MESSAGE.fields, "run_no")


def stream_model_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Hot-swap the running scorer's model from the oldest forest to the latest halfway through the topic."""
    folder = require_unused_output_folder(spark, output)
    messages = read_table(spark, data_dir, "bar_messages")
    forests = inputs.forests(spark, data_dir)
    publisher = ModelRegistry(folder / "models")
    warehouse = AppendTable(folder / "warehouse", WAREHOUSE_ROW)
    replay = Replay(messages, when(_is_after_first_split(messages, 2), 2).otherwise(1))
    scorer = Scorer(
        folder / "scorer", ModelRegistry(folder / "models"), warehouse=warehouse
    )
    with scorer.running(replay.stream()) as query:
        for batch_no, forest in enumerate([forests[0], forests[-1]], 1):
            publisher.publish(forest)
            replay.play(query, up_to=batch_no)
    return warehouse.read().select(
        "msg_offset", *PREDICTION_MESSAGE.fields, "model_version"
    )


def stream_batch_guards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Exercise the skip policy with a batch sent before a model exists, an all-invalid batch and a valid batch.

    Returns the scorer's log for the three batches. Batch 1 is the first third of the topic.
    """
    folder = require_unused_output_folder(spark, output)
    messages = read_table(spark, data_dir, "bar_messages")
    registry = ModelRegistry(folder / "models")
    topic = FolderTopic(folder / "prediction_topic")
    batch_no = (
        when(~_is_after_first_split(messages, 3), 1)
        .when(isnotnull("reject_reason"), 2)
        .otherwise(3)
    )
    replay = Replay(decode(messages, BAR_MESSAGE), batch_no, columns=messages.columns)
    scorer = Scorer(folder / "scorer", registry, topic, on_error=OnError.SKIP)
    with scorer.running(replay.stream()) as query:
        replay.play(query, up_to=1)
        registry.publish(inputs.load_latest_forest(spark, data_dir))
        replay.play(query)
    source_batch_no = (
        lit(replay.numbers).cast("array<int>")[col("batch_id")].alias("batch_no")
    )
    return scorer.batches.read().select(
        source_batch_no, "messages", "status", "predictions", "mean_predicted_price"
    )


def stream_failure_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover from a missing model and then a mid-batch crash under the fail policy; the output is unaffected."""
    folder = require_unused_output_folder(spark, output)
    replay = inputs.create_bar_replay(spark, data_dir)
    registry = ModelRegistry(folder / "models")
    warehouse = AppendTable(folder / "warehouse", WAREHOUSE_ROW)

    def create_scorer(table: AppendTable) -> Scorer:
        return Scorer(
            folder / "scorer", registry, warehouse=table, on_error=OnError.FAIL
        )

    replay.release()
    _run_until_failure(ModelUnavailable, create_scorer(warehouse), replay.stream())
    registry.publish(inputs.load_latest_forest(spark, data_dir))
    _run_until_failure(
        _RehearsedCrash,
        create_scorer(_CrashingTable(warehouse.folder, WAREHOUSE_ROW)),
        replay.stream(),
    )
    create_scorer(warehouse).replay(replay)
    return warehouse.read().select("msg_offset", *PREDICTION_MESSAGE.fields)
