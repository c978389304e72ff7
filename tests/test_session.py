"""Task count scales with input size while task size stays bounded."""

import pytest

from signalyard import session
from signalyard.reports import REPORTS


class StopAfterSizing(Exception):
    """Raised to abort a report at the task sizing step."""


def test_partitions_scale_with_input_size_and_user_config_is_preserved(spark, tmp_path):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    for size_mb, expected_partitions in [
        (1, None),
        (40, "20"),
        (400, "200"),
        (40, "200"),
    ]:
        with open(
            tmp_path / "samples.parquet", "wb"
        ) as file:  # Dummy file: only its size is read
            file.truncate(size_mb << 20)
        assert (
            session.size_tasks(isolated_spark, str(tmp_path)).conf.get(
                session.INITIAL_PARTITIONS_KEY, None
            )
            == expected_partitions
        )
    assert isolated_spark.conf.get("spark.sql.files.maxPartitionBytes") == "8m"
    assert isolated_spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "8m"
    assert (
        isolated_spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        == "1m"
    )


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_sizes_tasks_before_reading(monkeypatch, name):
    def fake_size_tasks(spark, data_dir):
        raise StopAfterSizing(data_dir)

    monkeypatch.setattr(session, "size_tasks", fake_size_tasks)
    with pytest.raises(StopAfterSizing, match="fleet"):
        REPORTS[name](None, "fleet")
