"""Tests for deduplicating samples, keeping the first one per file, channel and timestamp."""

from signalyard.operators.dedupe import dedupe_samples
from signalyard.schemas import TABLE_SCHEMAS
from tests.support.compare import assert_rows_equal


def test_samples_are_shuffled_only_once(spark):
    records = [(7, 0.0), (7, 0.0), (3, -0.0), (3, -0.0), (9, 0.0), (4, 0.5)]
    rows = [
        ("f", name, seq, t, None, None, bytes([seq]), seq > 3)
        for name in "ab"
        for seq, t in records
    ]
    deduped_df = dedupe_samples(spark.createDataFrame(rows, TABLE_SCHEMAS["samples"]))
    assert (
        deduped_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    expected = [
        (0.0, 3, None, None, b"\x03", False, 2),
        (0.5, 4, None, None, b"\x04", True, 0),
    ]
    assert_rows_equal(
        deduped_df, [("f", name, *row) for name in "ab" for row in expected]
    )
