"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from closecast.models.scoring import score
from closecast.plans import indicators, inputs, messages, monitoring
from closecast.schemas import SOURCE_FEATURES, INPUT_SCHEMAS
from tests.made_up import MINUTE, START, history_row, table


def executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_indicators_prune_scan_and_reuse_exchange(spark, sample_dir):
    plan = executed_plan(indicators.rsi(spark, sample_dir))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert re.findall(r"(\w+)#", scanned_columns) == [
        "bar_id",
        "timestamp",
        "stock_symbol",
        "close",
    ]
    assert (
        "IsNotNull(stock_symbol)" in plan
        and "partial_max_by" in plan
        and "ReusedExchange" in plan
    )


def test_example_row_numbering_uses_single_scan(spark, sample_dir):
    assert (
        executed_plan(inputs.load_labelled_examples(spark, sample_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_examples_prune_ingestion_metadata_columns(spark, tmp_path):
    history = [history_row(i, "A", START + i * MINUTE, 100.0 + i) for i in range(20)]
    table(spark, history, INPUT_SCHEMAS["bar_history"]).write.parquet(
        str(tmp_path / "bar_history.parquet")
    )
    plan = executed_plan(inputs.load_labelled_examples(spark, str(tmp_path)))
    assert set(re.findall(r"max_by\((\w+)#", plan)) == {*SOURCE_FEATURES, "close"}


def test_scoring_parses_and_predicts_once_without_shuffle(spark, sample_dir):
    scored_df = score(
        inputs.load_timestamped_bars(spark, sample_dir),
        inputs.load_latest_forest(spark, sample_dir),
    )
    plan = executed_plan(scored_df.where("predicted_price > 0"))
    assert "Exchange" not in plan
    assert (
        plan.count("from_json(StructField(timestamp")
        == plan.count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        monitoring.worst_forecasts,
        monitoring.top_predicted_movers,
        messages.preview_predictions,
    ],
)
def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", executed_plan(job(spark, sample_dir))
    )


@pytest.mark.parametrize("job", [monitoring.feature_drift])
def test_plan_has_no_cartesian_product_nested_loop_join_or_python_udf(
    spark, sample_dir, job
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython",
        executed_plan(job(spark, sample_dir)),
    )


def test_daily_and_overall_cardinality_share_one_scan(spark, sample_dir):
    assert (
        executed_plan(messages.approx_feed_cardinality(spark, sample_dir)).count(
            "FileScan"
        )
        == 1
    )
