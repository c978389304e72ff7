"""Write one Parquet table per recording, each with its own schema.

Spark's writer uses one schema for all files in a job, which for a fleet would mean thousands of
mostly null columns. Instead, Spark computes the values, rows and columns of all tables in a common
intermediate schema, and each task pivots a part to its wide schema only as the final step.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache, partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.operators.expand import flat_map_rows, spread
from signalyard.part_files import (
    ARROW_TYPES,
    open_part,
    part_file_path,
    list_part_files,
    save_part,
)
from signalyard.schemas import VALUE_COLUMNS
from signalyard.storage import Folder

# Maximum cells (rows x columns) per row group, to bound memory usage for very wide tables.
ROW_GROUP_CELLS = 4_000_000

PART_KEY = ["output_id", "part"]
SOURCE_COLUMNS = [
    "output_name",
    "path",
    "modified",
    "started",
    "n_parts",
    "text_channels",
]


def _collect_column_values(
    vectors: pa.Table, layout: list[dict]
) -> list[tuple[tuple, pa.Array]]:
    """Return the record number ranges and concatenated values of each column in ``layout``."""
    chunks_by_column = defaultdict(list)
    vector_keys = list(
        zip(
            *[
                vectors[name].to_pylist()
                for name in ("channel", "is_label", "first_record")
            ]
        )
    )
    for name in VALUE_COLUMNS:
        arrays = vectors[name]
        for row in np.flatnonzero(arrays.is_valid()).tolist():
            chunks_by_column[vector_keys[row][:2]].append(
                (vector_keys[row][2], arrays[row].values)
            )

    columns = []
    for column in layout:
        chunks = sorted(
            chunks_by_column[column["channel"], column["is_label"]], key=itemgetter(0)
        )
        values = pa.concat_arrays([array for _, array in chunks] or [pa.nulls(0)])
        # Only casts to double may lose precision; integer overflow raises an error.
        values = values.cast(
            ARROW_TYPES[column["dtype"]], safe=column["dtype"] != "double"
        )
        columns.append(
            (tuple((start, start + len(array)) for start, array in chunks), values)
        )
    return columns


def _compute_take_indices(
    ranges: tuple, numbers: np.ndarray, rows: np.ndarray, height: int
) -> pa.Array:
    """Return each row's record index within the concatenated ``ranges``, or null if it has no record in them."""
    indices, offset = np.full(height, -1), 0
    for start, end in ranges:
        in_range = slice(*np.searchsorted(numbers, [start, end]))
        indices[rows[in_range]] = numbers[in_range] - start + offset
        offset += end - start
    return pa.array(indices, mask=indices < 0)


def _build_row_groups(
    constants: pa.Table, records: pa.Table, vectors: pa.Table, layout: list[dict]
) -> Iterator[pa.Table]:
    """Yield the row groups of the wide table, placing each record's values at its ``row`` index."""
    records = records.sort_by("row")
    clocks = records.drop_columns(["record", "row"])
    channels = _collect_column_values(vectors, layout)
    leading_fields = [
        field.with_nullable(False) for field in [*constants.schema, *clocks.schema]
    ]
    schema = pa.schema(
        leading_fields
        + [(column["stored_name"], ARROW_TYPES[column["dtype"]]) for column in layout]
    )

    numbers = records["record"].to_numpy()
    rows = records["row"].to_numpy()
    row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
    rows_per_group = max(ROW_GROUP_CELLS // len(schema), 1)
    for offset in range(0, max(len(row_starts), 1), rows_per_group):
        starts = row_starts[offset : offset + rows_per_group]
        in_group = np.arange(*np.searchsorted(rows, [offset, offset + rows_per_group]))
        in_group = in_group[np.argsort(numbers[in_group])]
        get_indices = cache(
            partial(
                _compute_take_indices,
                numbers=numbers[in_group],
                rows=rows[in_group] - offset,
                height=len(starts),
            )
        )
        arrays = [pa.repeat(constant[0], len(starts)) for constant in constants.columns]
        arrays += clocks.take(starts).columns
        yield pa.table(
            arrays + [values.take(get_indices(ranges)) for ranges, values in channels],
            schema=schema,
        )


def _write_part(
    root: Folder,
    part: pa.Table,
    constants: pa.Table,
    records: pa.Table,
    vectors: pa.Table,
) -> None:
    folder = part["folder"][0].as_py()
    part_index = part["part"][0].as_py()
    footer = json.loads(part["footer"][0].as_py())
    if any(constant.null_count for constant in constants.columns):
        raise ValueError(f"a tag of {footer['path']} is null")
    if part.num_rows > 1 or set(vectors["path"].unique().to_pylist()) - {
        footer["path"]
    }:
        raise ValueError(
            f"{footer['path']} was given twice, or shares its 64-bit id with another file"
        )
    files = [part_file_path(folder, index) for index in range(footer["n_parts"])]
    records_by_file = {files[part_index]: records}
    if part_index == 0:
        # When replacing a longer recording, overwrite its extra parts with zero-row files.
        records_by_file = (
            dict.fromkeys(
                set(list_part_files(root, folder)) - set(files), records.slice(0, 0)
            )
            | records_by_file
        )
    for file, file_records in records_by_file.items():
        save_part(
            root,
            file,
            _build_row_groups(constants, file_records, vectors, footer["layout"]),
            footer,
        )


def write_outputs(
    outputs: DataFrame,
    records: DataFrame,
    vectors: DataFrame,
    destination: str,
    constants: Sequence[str] = (),
    clocks: Sequence[str] = ("t",),
) -> None:
    """Create or overwrite one table per row of ``outputs``, leaving other tables unchanged.

    ``outputs`` has ``output_id``, ``folder``, ``layout``, the ``SOURCE_COLUMNS`` and the ``constants``
    prepended to every row. ``records`` has the ``PART_KEY`` columns, the ``clocks`` and the number of each
    ``record`` to write; records with the same ``t`` share a row. ``vectors`` has the same keys, ``path``,
    ``channel``, ``is_label`` and an array of values for the records starting at ``first_record``.

    Constants and clocks are written as non-nullable columns; a null constant fails the job.
    """
    root = Folder(outputs.sparkSession, destination)

    def write_part(part_vectors: pa.Table, plan: pa.Table) -> pa.Table:
        is_record = plan["record"].is_valid()
        part = plan.filter(pc.invert(is_record))
        part_records = plan.select(["record", "row", *clocks]).filter(is_record)
        _write_part(root, part, part.select(constants), part_records, part_vectors)
        return part.select(["output_id"])

    parts = outputs.select(
        "output_id",
        "folder",
        *constants,
        F.to_json(
            F.struct(*SOURCE_COLUMNS, F.coalesce("layout", F.array()).alias("layout"))
        ).alias("footer"),
        F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part"),
    )
    row_index = F.dense_rank().over(Window.partitionBy(*PART_KEY).orderBy("t")) - 1
    plans = records.select(
        *PART_KEY, *clocks, "record", row_index.alias("row")
    ).unionByName(parts, allowMissingColumns=True)
    # Both sides of the cogroup may derive from the same DataFrame; re-alias this side to avoid ambiguous columns.
    value_columns = [
        *PART_KEY,
        "path",
        "channel",
        "is_label",
        "first_record",
        *VALUE_COLUMNS,
    ]
    values = vectors.select(*value_columns).toDF(*value_columns)
    _run(
        values.groupBy(*PART_KEY)
        .cogroup(plans.groupBy(*PART_KEY))
        .applyInArrow(write_part, "output_id bigint")
    )


def _cast_part(root: Folder, file: str, layout: list[dict]) -> Iterator[tuple]:
    with open_part(root, file) as part:
        save_part(
            root, file, part.row_groups_as(layout), part.footer | {"layout": layout}
        )
    yield (part.n_rows,)


def cast_parts(parts: DataFrame, destination: str) -> None:
    """Rewrite each part ``file`` in place with a new ``layout``, which must be at least as wide as the current one."""
    root = Folder(parts.sparkSession, destination)
    files = spread(parts.select("file", "layout"), "file")
    _run(
        flat_map_rows(
            files,
            partial(_cast_part, root),
            ["file", "layout"],
            "n_rows bigint",
            drop=["layout"],
        )
    )


def _run(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()
