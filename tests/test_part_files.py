"""Test that a task reading many part files keeps only the open one in memory."""

import gc

import pyarrow as pa
import pyarrow.parquet as pq

from signalyard.part_files import open_part, part_file_path, save_part
from signalyard.storage import Folder


def count_footers_in_memory() -> int:
    return sum(type(obj) is pq.FileMetaData for obj in gc.get_objects())


def test_footers_are_freed_without_garbage_collection(spark, tmp_path):
    root = Folder(spark, str(tmp_path))
    file = part_file_path("output", 0)
    layout = [
        {
            "channel": "Speed",
            "is_label": False,
            "dtype": "double",
            "stored_name": "Speed",
        }
    ]
    save_part(
        root,
        file,
        iter([pa.table({"t": [0.0, 1.0], "Speed": [None, 2.5]})]),
        {"layout": layout},
    )

    def read_part_summary() -> tuple:
        with open_part(root, file) as part:
            return (
                part.leading,
                part.filled().tolist(),
                part.tags(),
                sum(map(len, part.row_groups_as(layout))),
            )

    gc.disable()
    try:
        initial_count = count_footers_in_memory()
        assert [read_part_summary() for _ in range(20)] == [
            (["t"], [1], [None] * 4, 2)
        ] * 20
        assert count_footers_in_memory() == initial_count
    finally:
        gc.enable()
