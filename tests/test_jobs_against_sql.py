"""Jobs expressible in plain SQL must match their reference query, including on edge-case rows."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from closecast.operators.series import ChunkedSeries
from closecast.plans import sql
from closecast.plans.catalog import JOBS
from closecast.schemas import INPUT_SCHEMAS
from tests.comparing import assert_same_rows, run_sql


@pytest.mark.parametrize("job", ["tick_indicators"])
def test_job_matches_sql_with_small_chunks(spark, awkward_dir, monkeypatch, job):
    monkeypatch.setattr(
        ChunkedSeries, "of_events", partial(ChunkedSeries.of_events, chunk_rows=40)
    )
    monkeypatch.setattr(
        ChunkedSeries, "of_offsets", partial(ChunkedSeries.of_offsets, chunk_rows=40)
    )
    assert_same_rows(
        JOBS[job](spark, awkward_dir), run_sql(awkward_dir, sql.load_statement(job))
    )


@pytest.fixture(scope="module")
def without_history(data_root, tmp_path_factory) -> str:
    target_dir = tmp_path_factory.mktemp("without_history")
    for name in INPUT_SCHEMAS:
        arrow_table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            arrow_table.slice(0, 0) if name == "bar_history" else arrow_table,
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
