import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col

from closecast.llm.batches import SLICE_SIZE, limit_arrow_batch_size, with_arrow_columns

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BYTES = 100_000


@pytest.fixture
def unbounded(spark):
    """Yield the session with the Arrow batch size unset, and unset it again on teardown."""
    spark.conf.unset(BATCH_BYTES_CONF)
    yield spark
    spark.conf.unset(BATCH_BYTES_CONF)


@pytest.fixture
def long_texts(unbounded):
    """Return a single partition of texts, some null, totalling several times ``SLICE_SIZE``."""
    text_expr = f"IF(id % 7 = 0, NULL, repeat('x', {TEXT_BYTES} - int(id))) AS text"
    return unbounded.range(150, numPartitions=1).selectExpr("id", text_expr)


def test_arrow_batches_are_limited_to_about_slice_size(unbounded, long_texts):
    limit_arrow_batch_size(unbounded)
    sizes_df = long_texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches), "n long"
    )
    sizes = [row.n for row in sizes_df.collect()]
    assert len(sizes) > 3 and max(sizes) < SLICE_SIZE + 2 * TEXT_BYTES


def test_explicit_batch_size_is_not_overridden(unbounded):
    unbounded.conf.set(BATCH_BYTES_CONF, "12345678")
    limit_arrow_batch_size(unbounded)
    assert unbounded.conf.get(BATCH_BYTES_CONF) == "12345678"


@pytest.mark.parametrize("batch_bytes", [1000, SLICE_SIZE, 64 << 20])
def test_results_align_with_input_rows_at_any_batch_size(
    unbounded, long_texts, batch_bytes
):
    unbounded.conf.set(BATCH_BYTES_CONF, str(batch_bytes))
    result_df = with_arrow_columns(
        long_texts,
        col("text"),
        "size int",
        lambda: lambda texts: [pc.binary_length(texts)],
    )
    expected = {
        row_id: TEXT_BYTES - row_id if row_id % 7 else None for row_id in range(150)
    }
    assert dict(result_df.select("id", "size").collect()) == expected
