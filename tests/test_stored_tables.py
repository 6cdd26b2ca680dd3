from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from closecast.operators.dataset import with_indicators_and_label
from closecast.operators.history import build_bar_series
from closecast.operators.refresh import BarStore, FeatureStore
from closecast.plans import datasets, scoring
from closecast.schemas import INPUT_SCHEMAS
from closecast.sources.folders import create_scratch_folder, staged
from closecast.sources.stored import AppendTable, VersionedTable
from closecast.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from tests.comparing import as_tuples, assert_same_rows
from tests.made_up import MINUTE, START, history_row, table

COUNTS_SCHEMA = "name string, total bigint"
HISTORY_SCHEMA = INPUT_SCHEMAS["bar_history"]


def add_up(rows):
    return rows.groupBy("name").agg(F.sum("total").alias("total"))


@pytest.mark.parametrize("partition", [None, "name"])
def test_append_is_idempotent_per_batch(spark, folder, partition):
    target = AppendTable(folder, COUNTS_SCHEMA, partition and col(partition))
    assert target.read().collect() == []
    for batch_id, rows in [
        (0, [("a", 1), ("b", 2)]),
        (1, [("a", 3)]),
        (1, [("a", 3)]),
        (2, []),
    ]:
        target.append(table(spark, rows, COUNTS_SCHEMA), batch_id)
    assert_same_rows(target.read(), [("a", 1, 0), ("b", 2, 0), ("a", 3, 1)])
    assert spark.read.parquet(folder.path).count() == 3
    assert not [
        path
        for path in Path(folder.path).rglob("*")
        if "batch_id=2" in path.name or "staging" in path.name
    ]


def test_merge_rewrites_only_affected_partitions_and_skips_replays(spark, folder):
    target = VersionedTable(folder, col("name"))
    target.merge(table(spark, [("a", 1), ("b", 2)], COUNTS_SCHEMA), add_up, batch_id=0)
    unaffected_files = target.read_partition("b").inputFiles()
    for _ in range(2):
        VersionedTable(folder, col("name")).merge(
            table(spark, [("a", 5), ("c", 7)], COUNTS_SCHEMA), add_up, batch_id=1
        )
    assert_same_rows(target.read(), [("a", 6), ("b", 2), ("c", 7)])
    assert_same_rows(target.read(version=1), [("a", 1), ("b", 2)])
    assert target.read_partition("b").inputFiles() == unaffected_files


def test_stream_vacuums_only_its_own_superseded_versions(spark, folder, monkeypatch):
    monkeypatch.setattr("closecast.sources.stored.KEPT_STREAM_VERSIONS", 2)
    VersionedTable(folder, col("name")).merge(
        table(spark, [("a", 1)], COUNTS_SCHEMA), add_up, batch_id=0
    )
    target = VersionedTable(folder, col("name"))
    for batch_id, name in enumerate("baaa", 1):
        target.merge(table(spark, [(name, 1)], COUNTS_SCHEMA), add_up, batch_id)
    assert len((folder / "data").names()) == 4
    for version, rows in {
        1: [("a", 1)],
        4: [("a", 3), ("b", 1)],
        5: [("a", 4), ("b", 1)],
    }.items():
        assert_same_rows(target.read(version), rows)


def test_failed_merge_is_atomic_and_retryable(spark, folder):
    target = VersionedTable(folder)
    df = table(spark, [("a", 1), ("b", 2)], COUNTS_SCHEMA)
    target.replace(df)
    with pytest.raises(Exception, match="executor lost"):
        target.merge(
            df,
            lambda union_df: union_df.where(
                "IF(name = 'b', raise_error('executor lost'), true)"
            ),
            batch_id=0,
        )
    assert_same_rows(target.read(), df)
    target.merge(df, add_up, batch_id=0)
    assert_same_rows(target.read(), [("a", 2), ("b", 4)])
    superseded = target.superseded_folders()
    assert superseded and not any(
        old_folder in file
        for old_folder in superseded
        for file in target.read().inputFiles()
    )


def test_bar_store_ignores_load_order_and_invalid_corrections(spark, folder):
    original = history_row(1, "A", START, 10.0)
    correction = history_row(2, "A", START, 11.0)
    invalid = history_row(3, "A", START, float("nan"))
    store = BarStore(folder)
    for load_id, rows in [
        (2, [invalid]),
        (1, [correction]),
        (0, [original, original]),
        (2, [invalid]),
    ]:
        store.load(table(spark, rows, HISTORY_SCHEMA), load_id)
    assert as_tuples(store.read().select("bar_id", "close")) == [(2, 11.0)]
    assert as_tuples(store.unusable.read().select("bar_id")) == [(3,)]


@pytest.mark.parametrize("step", [MINUTE, timedelta(hours=15)])
def test_incremental_refresh_recomputes_only_affected_rows(spark, folder, step):
    initial_rows = [
        history_row(i, "AB"[i // 50], START + i % 50 * step, 20.0 + i * 7 % 11)
        for i in range(100)
    ]
    updates = [history_row(100, "A", START + 20 * step, 99.0), initial_rows[3]]
    store = FeatureStore(folder)
    for batch in (initial_rows, updates, updates):
        store.update(table(spark, batch, HISTORY_SCHEMA))
    assert store.table.version() == 2
    assert store.table.read().where("computed_in = 2").count() == 16
    refreshed_df = store.read(since_version=1).drop("bar_state")
    rebuilt_df = with_indicators_and_label(
        build_bar_series(table(spark, initial_rows + updates, HISTORY_SCHEMA))
    )
    assert_same_rows(refreshed_df, rebuilt_df.select(refreshed_df.columns))


@pytest.mark.parametrize(
    "job", [scoring.score_history, scoring.backfill_lost_predictions]
)
def test_job_rerun_is_idempotent(spark, data_root, folder, job):
    first_result = job(spark, str(data_root / "sf0.001"), folder.path).toArrow()
    assert_same_rows(job(spark, str(data_root / "sf0.001"), folder.path), first_result)


def test_holdout_split_is_readable_as_partition(spark, data_root, folder):
    dataset_df = datasets.training_set(spark, str(data_root / "sf0.001"), folder.path)
    assert_same_rows(
        VersionedTable(folder).read_partition("test"),
        dataset_df.where("split = 'test'"),
    )


def test_staged_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with staged(spark.range(3)) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file:"))
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert (
            file.is_relative_to(checkpoint_dir.removeprefix("file:"))
            and staged_df.count() == 3
        )
    assert not file.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_folder_topic_assigns_increasing_offsets(spark, folder):
    topic = open_topic(spark, folder.path)
    for payloads in ([b"a", b"b"], [b"c"]):
        topic.send(
            table(
                spark,
                [(None, payload) for payload in payloads],
                "key binary, value binary",
            )
        )
    assert isinstance(topic, FolderTopic)
    assert [row.value for row in topic.read().orderBy("msg_offset").collect()] == [
        b"a",
        b"b",
        b"c",
    ]


def test_kafka_uri_parsing_and_record_conversion(spark):
    # The broker addresses are placeholders; no connection is made.
    topic = open_topic(spark, "kafka://one.invalid:9092,two.invalid:9092/bars")
    assert isinstance(topic, KafkaTopic)
    assert (topic.servers, topic.name) == ("one.invalid:9092,two.invalid:9092", "bars")
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://one.invalid:9092")

    broker_time = datetime(2025, 3, 9, 2, 30, 0, 123456)
    partition_offsets = [(0, 900), (1, 3), (0, 901), (1, 4), (2, 900)]
    records = [
        (b"k", b"v", partition, offset, broker_time.replace(tzinfo=UTC))
        for partition, offset in partition_offsets
    ]
    keyed_df = table(
        spark,
        records,
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    rows = as_tuples(from_kafka_records(keyed_df, ordered=True))
    offsets = [row[0] for row in rows]
    assert (
        len(set(offsets)) == 5
        and offsets[2] - offsets[0] == offsets[3] - offsets[1] == 1
    )
    assert {row[1:] for row in rows} == {(broker_time, b"k", b"v")}

    unkeyed_df = keyed_df.withColumn("key", lit(None).cast("binary"))
    assert len(from_kafka_records(unkeyed_df).collect()) == 5
    assert (
        len(
            from_kafka_records(
                unkeyed_df.where("partition = 0"), ordered=True
            ).collect()
        )
        == 2
    )
    with pytest.raises(Exception, match="key them by symbol"):
        from_kafka_records(unkeyed_df, ordered=True).collect()


def test_kafka_client_options_are_passed_to_readers_and_writer(spark):
    # The session and DataFrame are mocks and the broker is a placeholder; no connection is made.
    mock_spark, mock_df = MagicMock(), MagicMock()
    topic = open_topic(
        mock_spark, "kafka://one.invalid:9092/bars", {"security.protocol": "SSL"}
    )
    topic.stream(maxOffsetsPerTrigger="5")
    topic.read()
    topic.send(mock_df)
    common_options = {
        "kafka.bootstrap.servers": "one.invalid:9092",
        "kafka.security.protocol": "SSL",
    }
    read_options = common_options | {"subscribe": "bars", "startingOffsets": "earliest"}
    mock_spark.readStream.format().options.assert_called_once_with(
        **read_options, maxOffsetsPerTrigger="5"
    )
    mock_spark.read.format().options.assert_called_once_with(**read_options)
    mock_df.select().write.format().mode().options.assert_called_once_with(
        **common_options, topic="bars"
    )
