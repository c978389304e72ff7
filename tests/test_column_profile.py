"""Test that profiling a merged table reads sparse columns only from the partitions that contain them."""

from pyspark.sql import functions as F

from signalyard.operators import inventory
from tests.support.compare import assert_rows_equal


def test_sparse_column_scan_is_pruned_even_with_many_partitions(
    spark, tmp_path, monkeypatch
):
    outputs_df = spark.range(1000, numPartitions=2).withColumn(
        "output_name", F.format_string("o%d", "id")
    )
    has_rare_column = F.col("id") < 55
    data_df = outputs_df.select(
        "output_name", F.lit(1).alias("usual"), F.when(has_rare_column, 2).alias("rare")
    )
    data_df.filter("id < 60").write.partitionBy("output_name").parquet(
        f"{tmp_path}/wide"
    )
    layout = [
        {"channel": name, "stored_name": name, "is_label": False}
        for name in ("usual", "rare")
    ]
    usual, rare = (
        F.struct(
            F.lit(entry["channel"]).alias("channel"), F.lit(False).alias("is_label")
        )
        for entry in layout
    )
    parts_df = outputs_df.withColumns(
        {
            "folder": F.col("output_name"),
            "path": F.col("output_name"),
            "layout": F.when(has_rare_column, F.array(usual, rare)).otherwise(
                F.array(usual)
            ),
        }
    )
    original_filled, scans = inventory._filled, {}

    def spy_filled(wide_df, names):
        scans[tuple(names)] = wide_df
        return original_filled(wide_df, names)

    monkeypatch.setattr(inventory, "_filled", spy_filled)
    profile_df = inventory.profile_columns(
        spark.read.parquet(f"{tmp_path}/wide"), layout, parts_df
    )
    assert_rows_equal(
        profile_df, [("usual", "int", 1000, 60, 0), ("rare", "int", 55, 55, 5)]
    )
    assert {names: len(wide_df.collect()) for names, wide_df in scans.items()} == {
        ("usual",): 60,
        ("rare",): 55,
    }
    plan = (
        scans["rare",]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert "dynamicpruningexpression(output_name" in plan
