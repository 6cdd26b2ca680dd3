import json
from collections import Counter
from contextlib import contextmanager
from datetime import timedelta
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from closecast.models.forest import Forest
from closecast.models.registry import ModelRegistry
from closecast.operators.messages import decode
from closecast.operators.series import CHUNK_EVENTS, ChunkedSeries
from closecast.plans import sql
from closecast.schemas import (
    INDICATORS,
    INPUT_SCHEMAS,
    PREDICTION_MESSAGE,
    TREE_NODE_SCHEMA,
)
from closecast.sources.folders import staged
from closecast.sources.stored import AppendTable, VersionedTable
from closecast.sources.tables import stream_files
from closecast.sources.topics import FolderTopic
from closecast.streaming.archives import BarArchiver, PredictionConsumer
from closecast.streaming.indicators import IndicatorScorer, LiveIndicators
from closecast.streaming.job import DeduplicatedTable
from closecast.streaming.matching import ForecastMatcher
from closecast.streaming.summaries import (
    FeedSessions,
    LatestPredictions,
    LiveBars,
    RejectRates,
)
from tests.brute_force import compute_last_bar_indicators
from tests.comparing import as_tuples, assert_same_rows
from tests.made_up import (
    MINUTE,
    SECOND,
    DST_GAP_TIME,
    START,
    bar_json,
    messages,
    make_decision_stump,
    prediction_json,
    table,
)

OLD_TIMESTAMP = START - timedelta(days=400)


class AutoOffsetTopic:
    """A ``FolderTopic`` wrapper that assigns sequential offsets to messages."""

    def __init__(self, folder):
        self.topic = FolderTopic(folder)
        self._spark = folder.spark
        self._sent = 0

    def add(self, *payloads):
        self.topic.send(messages(self._spark, payloads, self._sent).coalesce(1))
        self._sent += len(payloads)
        return self.topic.stream()


class FailingTopic(FolderTopic):
    def send(self, messages, batch_id=None):
        raise OSError("the broker is down")


@pytest.fixture
def inbox(folder):
    return AutoOffsetTopic(folder / "inbox")


@pytest.fixture
def registry(spark, folder):
    """Model registry with a decision stump that predicts 1 if ``ma_5`` is at most 50, and 2 otherwise."""
    nodes = make_decision_stump(feature=9, threshold=50.0, left=1.0, right=2.0)
    model_registry = ModelRegistry(folder / "models")
    model_registry.publish(
        Forest(table(spark, nodes, TREE_NODE_SCHEMA)), {"metrics": {"mae_pct": 10.0}}
    )
    return model_registry


def simulate_crash(*_, **__):
    raise OSError("power cut")


def with_read_counter(df, read_counter):
    """Return ``df`` instrumented to increment the ``read_counter`` accumulator each time Spark reads a row."""
    return df.where(
        udf(lambda: read_counter.add(1) or True, "boolean").asNondeterministic()()
    )


def crash_then_restart(job_factory, *streams):
    """Crash a job after it handles a batch but before the checkpoint commit, then run a new instance to completion."""
    failing_job = job_factory()
    original_handle = failing_job.handle

    def handle_then_crash(batch, batch_id):
        original_handle(batch, batch_id)
        raise OSError("power cut")

    failing_job.handle = handle_then_crash
    with pytest.raises(StreamingQueryException, match="OSError: power cut"):
        failing_job.run(*streams, drain=True)
    job = job_factory()
    job.run(*streams, drain=True)
    return job


def test_consumer_resumes_after_crash(folder, inbox):
    for payloads in [
        [prediction_json(START, "A", 1, 2), b"["],
        [prediction_json("soon", "A", 3, 4)],
    ]:
        consumer = crash_then_restart(
            lambda: PredictionConsumer(folder / "job"), inbox.add(*payloads)
        )
    assert_same_rows(
        consumer.read().select("msg_offset", "bar_time"), [(0, START), (2, None)]
    )
    assert as_tuples(consumer.rejects.read().select("msg_offset")) == [(1,)]


def test_archiver_deduplicates_across_batches(folder, inbox):
    first_batch = [
        bar_json(OLD_TIMESTAMP, close=1),
        bar_json(START, rsi=None),
        bar_json("soon", close=2),
    ]
    for payloads in [
        first_batch,
        [
            bar_json(OLD_TIMESTAMP, close=3),
            bar_json(START, close=4),
            bar_json("soon", close=5),
        ],
    ]:
        archiver = crash_then_restart(
            lambda: BarArchiver(folder / "job"), inbox.add(*payloads)
        )
    assert_same_rows(archiver.read().select("close"), [(1.0,), (2.0,), (4.0,)])


def test_live_indicators_span_batches_with_bounded_state(folder, inbox):
    prices = [100.0 + i * 7 % 11 for i in range(24)]
    payloads = [
        bar_json(START + i * MINUTE, close=price) for i, price in enumerate(prices)
    ]
    for batch in [
        payloads[:3],
        payloads[3:20],
        [payloads[19], *payloads[20:], payloads[1]],
    ]:
        job = crash_then_restart(
            lambda: LiveIndicators(folder / "job"), inbox.add(*batch)
        )
    on_time = [
        (
            START + i * MINUTE,
            False,
            *compute_last_bar_indicators(prices[: i + 1]).values(),
        )
        for i in range(24)
    ]
    late = [(START + i * MINUTE, True, None, None, None, None) for i in (1, 19)]
    assert_same_rows(
        job.read().select("bar_time", "is_late", *INDICATORS), on_time + late
    )
    assert job.recent_closes.read().count() == 14


def test_indicator_scorer_recomputes_indicators_and_records_reject_reasons(
    folder, inbox, registry
):
    topic = FolderTopic(folder / "out")
    next_minute = START + MINUTE
    bar_stream = inbox.add(
        bar_json(close=10.0, ma_5=99.0),
        bar_json(),
        bar_json("soon"),
        b"[",
        bar_json(next_minute, close=0.0),
    )
    job = crash_then_restart(
        lambda: IndicatorScorer(folder / "job", registry, topic), bar_stream
    )
    assert [
        json.loads(row.value)["predicted_price"] for row in topic.read().collect()
    ] == [1.0]
    rejects_df = job.rejects.read().select("msg_offset", "reject_reason")
    assert_same_rows(
        rejects_df, [(1, "late"), (2, "untimed"), (3, "malformed"), (4, "incomplete")]
    )


@pytest.mark.parametrize("chunk_rows", [CHUNK_EVENTS, 3])
def test_indicator_scorer_reads_batch_once_and_records_all_rejects(
    spark, folder, inbox, registry, monkeypatch, chunk_rows
):
    read_counter = spark.sparkContext.accumulator(0)
    topic = FolderTopic(folder / "out")

    @contextmanager
    def stage_with_read_counter(df):
        with staged(df) as staged_df:
            yield with_read_counter(staged_df, read_counter)

    monkeypatch.setattr(
        "closecast.streaming.indicators.staged", stage_with_read_counter
    )
    monkeypatch.setattr(
        ChunkedSeries,
        "of_offsets",
        partial(ChunkedSeries.of_offsets, chunk_rows=chunk_rows),
    )
    # Deliberately invalid synthetic messages. The first is timestamped after all valid ones but must not make them late.
    invalid = [
        bar_json(START + 9 * MINUTE, open=None),
        None,
        b"[",
        bar_json(symbol=None),
        bar_json("soon"),
    ]
    valid = [
        bar_json(),
        bar_json(),
        bar_json(START + MINUTE, close=0.0),
        bar_json(START + 2 * MINUTE, close=7.0),
    ]
    job = IndicatorScorer(folder / "job", registry, topic)
    job.run(inbox.add(*invalid, *valid), drain=True)
    published_df = decode(topic.read(), PREDICTION_MESSAGE).select(
        "msg_offset", "actual_price"
    )
    assert_same_rows(published_df, [(5, 100.0), (8, 7.0)])
    reasons = [
        "missing_field",
        "missing_field",
        "malformed",
        "missing_field",
        "untimed",
    ]
    expected_rejects = [
        *zip(range(5), reasons, invalid),
        (6, "late", None),
        (7, "incomplete", None),
    ]
    assert_same_rows(
        job.rejects.read().select("msg_offset", "reject_reason", "value"),
        expected_rejects,
    )
    assert_same_rows(job.recent_closes.read().select("msg_offset"), [(5,), (7,), (8,)])
    assert read_counter.value == len(invalid + valid)


def test_indicator_scorer_preserves_input_timestamps(folder, inbox, registry):
    valid = [
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        str(DST_GAP_TIME),
        "9999-12-31 23:59:59",
    ]
    # Invalid synthetic timestamps that resemble the wire format.
    invalid = [
        "2025-01-01 24:00:00",
        "2016-12-31 23:59:60",
        "2025-02-30 00:00:00",
        "2025-01-01T00:00:00",
    ]
    topic = FolderTopic(folder / "out")
    bar_stream = inbox.add(*(bar_json(text, symbol=text) for text in valid + invalid))
    IndicatorScorer(folder / "job", registry, topic).run(bar_stream, drain=True)
    assert_same_rows(
        decode(topic.read(), PREDICTION_MESSAGE).select("timestamp", "stock_symbol"),
        zip(valid, valid),
    )


def test_indicator_scorer_handles_empty_batch(spark, folder, registry):
    topic = FolderTopic(folder / "out")
    bar_topic = FolderTopic(folder / "bars")
    messages(spark, []).write.parquet((folder / "bars/nothing").path)
    job = IndicatorScorer(folder / "job", registry, topic)
    job.run(bar_topic.stream(), drain=True)
    assert job.recent_closes.has_batch(0)
    assert topic.read().count() == job.rejects.read().count() == 0


def test_late_prediction_is_counted_but_does_not_overwrite_latest(folder, inbox):
    tied_predictions = [
        prediction_json(START, "A", 1, 1),
        prediction_json(START, "A", 2, 2),
    ]
    for payloads in [tied_predictions, [prediction_json(OLD_TIMESTAMP, "A", 3, 3)]]:
        job = crash_then_restart(
            lambda: LatestPredictions(folder / "job"), inbox.add(*payloads)
        )
    assert as_tuples(job.read()) == [("A", START, 1, 2.0, 2.0, 3)]


def test_late_message_merges_sessions_across_midnight(folder, inbox):
    def sessionize(*timestamps):
        return crash_then_restart(
            lambda: FeedSessions(folder / "job"), inbox.add(*map(bar_json, timestamps))
        ).read()

    start_ts = START + 4 * MINUTE
    end_ts = START + 14 * MINUTE
    isolated_ts = START + 19 * MINUTE + SECOND
    assert sessionize(start_ts, end_ts, isolated_ts).count() == 3
    assert_same_rows(
        sessionize(START + 9 * MINUTE),
        [("AAA", start_ts, end_ts, 3), ("AAA", isolated_ts, isolated_ts, 1)],
    )


def test_each_message_is_counted_in_four_sliding_windows(folder, inbox):
    rates_df = crash_then_restart(
        lambda: RejectRates(folder / "job"), inbox.add(bar_json(), None, bar_json())
    ).read()
    assert as_tuples(rates_df.select("messages", "rejected")) == [(3, 1)] * 4


def test_live_bars_apply_late_trades_and_ignore_duplicates(spark, folder):
    schema = INPUT_SCHEMAS["trade_ticks"]
    feed = AppendTable(folder / "feed", schema)
    duplicate = (5, START + 30 * SECOND, "A", 12.0, 3)
    for batch_id, trades in enumerate(
        [[duplicate, duplicate], [duplicate], [duplicate, (9, START, "A", 10.0, None)]]
    ):
        feed.append(table(spark, trades, schema), batch_id)
        job = crash_then_restart(
            lambda: LiveBars(folder / "job"),
            stream_files(spark, feed.folder.path, schema),
        )
    assert as_tuples(job.read()) == [("A", START, 10.0, 12.0, 10.0, 12.0, 3, 2)]


def test_live_bars_compute_affected_hour_partitions_once_per_batch(
    spark, folder, monkeypatch
):
    schema = INPUT_SCHEMAS["trade_ticks"]
    job = LiveBars(folder / "job")
    original_add = DeduplicatedTable.add
    trades = [(i, START + i % 3 * 60 * MINUTE, "A", 9.0, 1) for i in range(12)]
    job.process(table(spark, trades[:2], schema), 0)
    batch_reads, stored_reads = (spark.sparkContext.accumulator(0) for _ in range(2))
    monkeypatch.setattr(
        DeduplicatedTable,
        "add",
        lambda *args: with_read_counter(original_add(*args), stored_reads),
    )
    job.process(with_read_counter(table(spark, trades[2:], schema), batch_reads), 1)
    assert (batch_reads.value, stored_reads.value) == (2 * 10, 10)
    assert as_tuples(job.read().select("trades")) == [(4,)] * 3


def test_live_table_bounds_write_amplification_and_vacuums_on_stop(spark, folder):
    schema = INPUT_SCHEMAS["trade_ticks"]
    job = LiveBars(folder / "job")
    dedup_table = VersionedTable(folder / "job/trades")
    for batch_id in range(50):
        late_trade = (1000 + batch_id, OLD_TIMESTAMP, "A", 5.0, 1)
        trades = [
            late_trade,
            (batch_id, START + (10 + 20 * batch_id) * MINUTE, "A", 9.0, 1),
            (1000, *late_trade[1:]),
        ]
        files_before = set(job.table.read().inputFiles())
        job.process(table(spark, trades, schema).coalesce(1), batch_id)
        rewritten_files = set(job.table.read().inputFiles()) - files_before
        assert (
            sum(
                pq.read_metadata(urlparse(file).path).num_rows
                for file in rewritten_files
            )
            <= 4
        )
        assert (
            max(
                Counter(
                    Path(file).parent.name for file in dedup_table.read().inputFiles()
                ).values()
            )
            <= 8
        )
    assert tuple(job.read().selectExpr("count(*)", "sum(trades)").first()) == (51, 100)

    job.run(stream_files(spark, (folder / "silent").create().path, schema), drain=True)
    assert job.table.superseded_folders() == dedup_table.superseded_folders() == []
    assert (folder / "job/table/versions").names() == ["50.json"]
    assert LiveBars(folder / "job").read().count() == 51


def test_matcher_retains_unmatched_rows_from_both_streams_across_restarts(
    folder, inbox
):
    bar_topic = AutoOffsetTopic(folder / "bars")
    for predictions, bars in [
        (
            [prediction_json(OLD_TIMESTAMP, "A", 5, 0)],
            [bar_json(START + 90 * SECOND, "A", 20.0)],
        ),
        (
            [prediction_json(START, "A", 23, 0)],
            [
                bar_json(START + MINUTE, "A", 99.0),
                bar_json(OLD_TIMESTAMP + MINUTE, "A", 7.0),
            ],
        ),
        (
            [prediction_json(START, "B", 1, 0)],
            [bar_json(OLD_TIMESTAMP + MINUTE, "A", 8.0)],
        ),
    ]:
        job = crash_then_restart(
            lambda: ForecastMatcher(folder / "job"),
            inbox.add(*predictions),
            bar_topic.add(*bars),
        )
    assert_same_rows(
        job.read().select("prediction_offset", "bar_offset", "abs_error"),
        [(0, 2, 2.0), (1, 0, 3.0)],
    )
