import logging
import os
import signal
from unittest.mock import MagicMock

import pytest

from closecast.cli import LIVE_TABLES, main
from closecast.operators.refresh import BarStore, FeatureStore
from closecast.plans import sql
from closecast.plans.catalog import JOBS
from closecast.streaming.archives import PredictionConsumer
from closecast.streaming.indicators import LiveIndicators
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def data_dir(data_root):
    return data_root / "sf0.001"


@pytest.fixture
def closecast(spark, tmp_path, data_dir):
    """Yield a CLI runner that expands ``~`` to the test's temp directory and ``$`` to the sample data directory."""
    yield lambda command: main(
        [
            arg.replace("~", str(tmp_path)).replace("$", str(data_dir))
            for arg in command.split()
        ]
    )
    logging.getLogger("closecast").setLevel(logging.NOTSET)


def test_train_publish_score_and_consume(spark, closecast, data_dir, folder, caplog):
    closecast(
        "train --history $/bar_history.parquet --models ~/models --trees 8 --depth 6"
    )
    closecast("publish --history $/bar_history.parquet --bars ~/bars --in-time-order")
    closecast(
        "score --bars ~/bars --predictions ~/out --models ~/models --state ~/scorer --warehouse ~/dwh --drain"
    )
    closecast(
        "consume --predictions ~/out --state ~/consumer --table ~/table --drain --option maxFilesPerTrigger 99"
    )
    closecast("follow indicators --bars ~/bars --state ~/live --drain")

    published = run_sql(data_dir, sql.load_statement("publish_bars")).select(
        ["timestamp", "stock_symbol", "close"]
    )
    assert f"Sent {published.num_rows} bar messages" in caplog.text
    for name in ("dwh", "table"):
        stored = spark.read.parquet((folder / name).path)
        assert_same_rows(
            stored.select("timestamp", "stock_symbol", "actual_price"), published
        )
    assert (
        LiveIndicators(folder / "live").read().where("NOT is_late").count()
        == published.num_rows
    )


END_TO_END_COMMAND = "end-to-end --history $/bar_history.parquet --bars $/bar_messages.parquet --state ~/all --trees 4"


def test_end_to_end_on_archived_topic(closecast, capsys):
    closecast(f"{END_TO_END_COMMAND} --drain")
    assert "predicted_price" in capsys.readouterr().out


def test_end_to_end_runs_until_stopped_and_publishes_to_given_topic(
    spark, closecast, folder, monkeypatch
):
    monkeypatch.setattr(
        PredictionConsumer, "process", lambda *_: os.kill(os.getpid(), signal.SIGTERM)
    )
    closecast(f"{END_TO_END_COMMAND} --predictions ~/out --option maxFilesPerTrigger 1")
    assert (
        spark.read.parquet((folder / "out").path).count() > 0
        and not spark.streams.active
    )


def test_spark_and_kafka_settings_are_passed_to_session_and_topic(
    closecast, monkeypatch
):
    mock_build_session = MagicMock()
    mock_job = MagicMock()
    monkeypatch.setattr("closecast.cli.build_session", mock_build_session)
    monkeypatch.setattr("closecast.cli.open_topic", mock_open_topic := MagicMock())
    monkeypatch.setitem(LIVE_TABLES, "indicators", (mock_job, ["bars"]))
    mock_job.return_value.needs_bar_order = LiveIndicators.needs_bar_order
    # The package coordinates and broker address are placeholders.
    settings = "--packages a:b:1 --conf spark.x y --kafka security.protocol SSL"
    closecast(
        f"{settings} follow indicators --bars kafka://host.invalid:1/bars --state ~ --option minPartitions 9"
    )
    mock_build_session.assert_called_once_with(
        None, {"spark.x": "y", "spark.jars.packages": "a:b:1"}
    )
    assert mock_open_topic.call_args.args[1:] == (
        "kafka://host.invalid:1/bars",
        {"security.protocol": "SSL"},
    )
    mock_open_topic.return_value.stream.assert_called_once_with(True, minPartitions="9")


@pytest.mark.parametrize("request_to_stop", [signal.SIGINT, signal.SIGTERM])
def test_signal_stops_running_stream_gracefully(
    spark, closecast, monkeypatch, caplog, request_to_stop
):
    monkeypatch.setattr(
        PredictionConsumer, "process", lambda *_: os.kill(os.getpid(), request_to_stop)
    )
    closecast("consume --predictions $/prediction_messages.parquet --state ~")
    assert "Stopping" in caplog.text and not spark.streams.active


def test_load_populates_bar_and_feature_stores(closecast, folder):
    closecast("load --history $/bar_history.parquet --store ~ --load-id 1")
    assert (
        BarStore(folder).read().count()
        == FeatureStore(folder / "features").table.read().count()
        > 0
    )


def test_run_reads_arguments_from_file(spark, closecast, data_dir, tmp_path):
    (tmp_path / "settings").write_text(f"--data={data_dir}\n")
    closecast("run history_gaps @~/settings --result ~/gaps")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "gaps")),
        run_sql(data_dir, sql.load_statement("history_gaps")),
    )


def test_jobs_are_listed(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


@pytest.mark.parametrize(
    "line", ["run rsi --data $ --output ~", "follow forecast-errors --bars ~ --state ~"]
)
def test_invalid_arguments_are_rejected(closecast, line):
    with pytest.raises(SystemExit):
        closecast(line)
