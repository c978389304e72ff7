"""Tests for physical plan properties that matter on a cluster but are not visible in query results."""

import re
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from signalyard import workspace
from signalyard.jobs import staging
from signalyard.operators import bounded, series
from signalyard.operators.series import SLICE_SECONDS_KEY, series_by_offset
from signalyard.reports import REPORTS
from signalyard.sources.staged import StagedFolder
from signalyard.sources.tables import read_table
from signalyard.statements import load_statements
from tests.support.compare import assert_matches_statement, assert_rows_equal
from tests.support.naive_landing import current_uploads


def get_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    df.collect()
    return get_plan(df).partition("== Initial Plan ==")[0]


@contextmanager
def settings(spark, values):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@pytest.mark.parametrize(
    "name",
    [
        "align_channels",
        "dense_frame",
        "harsh_braking_events",
        "master_timeline",
        "resample_raster",
        "split_text_channels",
    ],
)
def test_samples_are_scanned_once_without_python_udfs(spark, odd_dir, name):
    plan = get_final_plan(REPORTS[name](spark, odd_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*\bt#", plan)) == 1
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_plan(REPORTS["engine_load_map"](spark, odd_dir))
    assert (
        len(re.findall(r"PushedFilters: \[[^\n]*In\(channel, \[Rpm,Torque\]\)", plan))
        == 3
    )
    assert "raw_bytes" not in plan
    assert "content" not in get_final_plan(REPORTS["list_landed_files"](spark, odd_dir))


@pytest.mark.parametrize(
    "name", ["align_channels", "dropped_channels", "marker_context"]
)
def test_catalogs_above_threshold_are_not_broadcast(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(bounded, "BROADCAST_ROWS", 0)
    result_df = REPORTS[name](spark, odd_dir)
    assert "Broadcast" not in get_final_plan(result_df)
    assert_matches_statement(result_df, load_statements()[name], odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "dense_frame",
        "engine_load_map",
        "harsh_braking_events",
        "resample_raster",
        "state_episodes",
        "vehicle_daily_usage",
    ],
)
def test_results_are_independent_of_slice_width(spark, odd_dir, name):
    with settings(spark, {SLICE_SECONDS_KEY: "0.7"}):
        assert series_by_offset("file").width == 0.7
        assert_matches_statement(
            REPORTS[name](spark, odd_dir), load_statements()[name], odd_dir
        )


@pytest.mark.parametrize("name", ["dense_frame", "harsh_braking_events"])
def test_results_are_independent_of_oversized_slice_splitting(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(series, "MAX_SLICE_ROWS", 25)
    assert_matches_statement(
        REPORTS[name](spark, odd_dir), load_statements()[name], odd_dir
    )


def exchanges_with_content(plan) -> list[str]:
    """Return the names of the shuffle and broadcast exchanges in a physical plan that output the `content` column."""
    plan = plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    children = plan.children()
    child_exchanges = [
        name
        for index in range(children.size())
        for name in exchanges_with_content(children.apply(index))
    ]
    return child_exchanges + [plan.nodeName()] * (
        "Exchange" in plan.nodeName() and "content#" in plan.output().toString()
    )


def test_file_content_is_never_shuffled_regardless_of_file_count(
    spark, odd_dir, tmp_path, monkeypatch
):
    files_df = read_table(spark, odd_dir, "landing_files")
    decoder_inputs = []
    original_map_in_arrow = type(files_df).mapInArrow

    def spy_map_in_arrow(df, *args):
        decoder_inputs.extend([df] * ("content" in df.columns))
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(bounded, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(type(files_df), "mapInArrow", spy_map_in_arrow)
    staging.stage(files_df.filter("path like '/in/1/%'"), f"{tmp_path}/staged")
    staging.stage(files_df, f"{tmp_path}/staged", incremental=True)
    staging.export(files_df, f"{tmp_path}/exported")
    staging.stage_dataset(files_df, f"{tmp_path}/dataset", ["Speed"])

    plans = [
        df._jdf.queryExecution().executedPlan()
        for df in [files_df.repartition("path"), *decoder_inputs]
    ]
    assert list(map(exchanges_with_content, plans)) == [["Exchange"], *[[]] * 8]
    cells_df = (
        StagedFolder(spark, f"{tmp_path}/staged")
        .cells()
        .select("output_name", "t", "channel", "value_number", "value_text")
    )
    assert_rows_equal(
        cells_df,
        [
            (file.output_name, *cell)
            for file in current_uploads(odd_dir)
            for cell in file.cells
        ],
    )


def test_branches_of_shared_dataframe_reuse_exchange(spark):
    df = bounded.mark_for_shuffle_reuse(
        spark.range(100).selectExpr("id % 7 key", "id a", "-id b").repartition("key")
    )
    assert (
        get_final_plan(df.filter("a > 5").select("a").union(df.select("b"))).count(
            "ReusedExchange"
        )
        == 1
    )


def test_read_table_does_not_modify_session_config(spark, odd_dir):
    session = spark.newSession()
    read_table(session, odd_dir, "samples")
    assert session.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_has_more_rows_short_circuits_at_limit(spark):
    assert [
        bounded.has_more_rows(spark.range(row_count), 3) for row_count in (0, 3, 4)
    ] == [False, False, True]
    fail_on_late_rows = F.when(F.col("id") < 10, True).otherwise(
        F.raise_error(F.lit("read too far"))
    )
    assert bounded.has_more_rows(
        spark.range(1000, numPartitions=100).filter(fail_on_late_rows), 3
    )


def test_long_labels_count_toward_broadcast_threshold(spark):
    labels_df = spark.createDataFrame(
        [("",), ("x" * 5 * bounded.ROW_BYTES,)], "label string"
    )
    assert bounded.weight_by_text_size(labels_df, "label").count() == 7


def test_skewed_key_is_split_when_aggregate_is_joined_back(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    df = spark.range(60_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("payload")
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(
            df.join(bounded.hint_shuffle_join(df.groupBy("key").count()), "key")
        )


def test_collect_bounded_raises_above_limit(spark):
    assert len(bounded.collect_bounded(spark.range(3), 3, "the list")) == 3
    with pytest.raises(ValueError, match="the list has more than 3 rows"):
        bounded.collect_bounded(spark.range(4), 3, "the list")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
