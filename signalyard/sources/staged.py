"""Readers for staged outputs.

Outputs that share a schema form a plain Parquet dataset. Across a fleet, schemas differ: a channel can
be stored with several types, and names can differ only in case, both of which break ``mergeSchema``.
Columns are therefore matched by Parquet field ID, which gives one wide table that still supports column
pruning and filters. The sparse format, with one row per value, is read part by part on the executors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from signalyard.functions.names import quoted
from signalyard.operators.bounded import collect_bounded
from signalyard.operators.columns import (
    LAYOUT_TYPE,
    LEADING_COLUMNS,
    MAX_WIDE_COLUMNS,
    build_shared_layout,
)
from signalyard.operators.conversion import select_channels
from signalyard.operators.expand import flat_map_rows, spread
from signalyard.operators.inventory import (
    to_channel_definitions,
    summarize_outputs,
    explode_part_columns,
)
from signalyard.part_files import (
    UnreadablePartError,
    field_id,
    open_part,
    list_part_files,
)
from signalyard.schemas import (
    CHANNEL_TYPES,
    OUTPUT_GROUP_KEY,
    OUTPUT_KEY,
    TAG_TYPES,
    VALUE_COLUMNS,
)
from signalyard.storage import RAW_LOCAL_FS_OPTIONS, Folder, exists
from signalyard.workspace import materialize

CELLS_PER_CHUNK = 50_000
# Target number of cells (rows x columns) that each task unpivots.
CELLS_PER_TASK = 200_000_000

_VALUE_COLUMN_BY_TYPE = {
    "int": "value_int",
    "bigint": "value_int",
    "double": "value_float",
    "string": "value_text",
}
_TAGS_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in TAG_TYPES.items())
_FOOTER_SCHEMA = (
    "output_name string, path string, modified bigint, started bigint, n_parts int, "
    f"text_channels array<string>, layout {LAYOUT_TYPE}"
)
_PART_SCHEMA = (
    f"file string, footer string, n_rows bigint, filled array<bigint>, {_TAGS_SCHEMA}"
)
_CELL_CHUNK_SCHEMA = (
    f"output_name string, text_channels array<string>, {_TAGS_SCHEMA}, "
    "names array<struct<channel: string, is_label: boolean>>, position array<bigint>, t array<double>, "
    "value_int array<bigint>, value_float array<double>, value_text array<string>"
)


class UnfinishedOutput(ValueError):
    """Raised when an output's parts are missing, unreadable or from different uploads, e.g. after an interrupted run."""


def read_staged(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    merge: bool = False,
) -> DataFrame:
    """Read a dataset, a vehicle table or a single output with Spark's Parquet reader.

    ``schema`` selects columns and sets partition column types, which preserves leading zeros. ``merge``
    merges the schemas of all files and requires their column types to match.
    """
    reader = spark.read.options(mergeSchema=merge, **RAW_LOCAL_FS_OPTIONS)
    return (
        (reader.schema(schema) if schema else reader)
        .parquet(path)
        .drop(OUTPUT_GROUP_KEY)
    )


def read_or_empty(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a dataset with the given schema, or return an empty DataFrame if it does not exist yet."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if exists(spark, path):
        return read_staged(spark, path, fields).selectExpr(*map(quoted, fields.names))
    return (
        spark.range(0)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
        )
        .limit(0)
    )


def _list_output_folders(root: Folder, folder: str) -> Iterator[tuple]:
    if folder.rpartition("/")[2].startswith(f"{OUTPUT_KEY}="):
        yield (folder,)
    else:
        for name in root.folders(folder):
            yield from _list_output_folders(root, f"{folder}/{name}")


def _describe_parts(root: Folder, counts: bool, folder: str) -> Iterator[tuple]:
    null_stats = [None] * (1 + len(TAG_TYPES))
    for file in list_part_files(root, folder):
        try:
            with open_part(root, file) as part:
                yield file, part.footer_text, part.n_rows, *(
                    [part.filled(), *part.tags()] if counts else null_stats
                )
        except UnreadablePartError:
            yield file, None, None, *null_stats


def _extract_non_null_cells(
    table: pa.Table, columns: list[dict], dtype: str
) -> Iterator[tuple]:
    """Yield the non-null values of same-typed columns as chunks of parallel arrays: column index, timestamp and value."""
    names = [(entry["channel"], entry["is_label"]) for entry in columns]
    stacked = pa.concat_arrays(
        [chunk for entry in columns for chunk in table[entry["stored_name"]].chunks]
    )
    non_null_indices = np.flatnonzero(stacked.is_valid())
    timestamps = table["t"].to_numpy()
    for start in range(0, len(non_null_indices), CELLS_PER_CHUNK):
        indices = non_null_indices[start : start + CELLS_PER_CHUNK]
        positions, rows = np.divmod(indices, len(table))
        values = {
            _VALUE_COLUMN_BY_TYPE[dtype]: stacked.take(indices).to_numpy(
                zero_copy_only=False
            )
        }
        yield names, positions, timestamps[rows], *[
            values.get(name, ()) for name in VALUE_COLUMNS
        ]


def _read_cell_chunks(root: Folder, file: str) -> Iterator[tuple]:
    with open_part(root, file) as part:
        metadata = part.footer[OUTPUT_KEY], part.footer["text_channels"], *part.tags()
        for table in filter(len, part.row_groups()):
            for dtype in sorted({entry["dtype"] for entry in part.layout}):
                columns = [entry for entry in part.layout if entry["dtype"] == dtype]
                yield from (
                    metadata + chunk
                    for chunk in _extract_non_null_cells(table, columns, dtype)
                )


def _resolve_read_fields(variants: list[Row]) -> dict[tuple, StructField | None]:
    """Map each ``channel, is_label, dtype`` to a field read by ID, or by name in the rare case of an ID collision.

    A key maps to None if its name is also ambiguous.
    """
    id_counts = defaultdict(int)
    name_counts = defaultdict(int)
    fields = {}
    parse_type = cache(DataType.fromDDL)
    for *key, names in variants:
        id_counts[field_id(*key)] += 1
        for name in names:
            name_counts[name.lower()] += len(names)
    for channel, is_label, dtype, names in variants:
        parquet_id = field_id(channel, is_label, dtype)
        if id_counts[parquet_id] == 1:
            field = StructField(
                f"_field{parquet_id}",
                parse_type(dtype),
                metadata={"parquet.field.id": parquet_id},
            )
        else:
            field = (
                StructField(names[0], parse_type(dtype))
                if name_counts[names[0].lower()] == 1
                else None
            )
        fields[channel, is_label, dtype] = field
    return fields


class StagedFolder:
    """Reader for the per-recording outputs in a destination, optionally limited to ``folders`` and their subfolders."""

    def __init__(
        self, spark: SparkSession, destination: str, folders: DataFrame | None = None
    ):
        self._spark = spark
        self._root = Folder(spark, destination)
        self._tops = (
            self._root.top_folders(spark)
            if folders is None
            else spread(folders.toDF("top").distinct(), "top")
        )

    def folders(self) -> DataFrame:
        """Return the ``folder`` of every output, using only directory listings."""
        return flat_map_rows(
            self._tops,
            partial(_list_output_folders, self._root),
            ["top"],
            "folder string",
            drop=["top"],
        )

    def parts(self, counts: bool = True) -> DataFrame:
        """Return one row of footer metadata per part file; only ``folder`` and ``file`` are set if it is unreadable.

        With ``counts``, also populate the tags and ``filled``, the non-null count of each column in ``layout``.
        """
        describe = partial(_describe_parts, self._root, counts)
        parts = flat_map_rows(
            spread(self.folders(), "folder"), describe, ["folder"], _PART_SCHEMA
        )
        return parts.select(
            "*", F.inline(F.array(F.from_json("footer", _FOOTER_SCHEMA)))
        ).drop("footer")

    @cached_property
    def whole_parts(self) -> DataFrame:
        """Part metadata, materialized on first access. Raises :class:`UnfinishedOutput` if any output is incomplete."""
        parts = materialize(self.parts(counts=False))
        if incomplete := summarize_outputs(parts).filter("not is_complete").first():
            raise UnfinishedOutput(
                f"{self._root.uri}/{incomplete.folder} is unfinished; an incremental run completes it"
            )
        return parts

    def cells(self) -> DataFrame:
        """Read all outputs as one sparse table, with a row per output, timestamp and channel that has a value."""
        n_cells = (
            self.whole_parts.agg(F.sum(F.col("n_rows") * F.size("layout"))).first()[0]
            or 0
        )
        files = spread(
            self.whole_parts.select("file"), "file", n_cells // CELLS_PER_TASK
        )
        chunks = flat_map_rows(
            files, partial(_read_cell_chunks, self._root), ["file"], _CELL_CHUNK_SCHEMA
        )
        exploded_cells = F.inline(F.arrays_zip("position", "t", *VALUE_COLUMNS))
        cells = chunks.select(
            OUTPUT_KEY, "text_channels", *TAG_TYPES, "names", exploded_cells
        )

        # A column that was widened to string still holds numbers for recordings that logged numbers.
        is_text = F.col("name.is_label") | F.array_contains(
            "text_channels", F.col("name.channel")
        )
        numeric_value = F.coalesce(
            "value_float",
            F.col("value_int").cast("double"),
            F.col("value_text").cast("double"),
        )
        return cells.withColumn(
            "name", F.get("names", F.col("position").cast("int"))
        ).select(
            OUTPUT_KEY,
            *TAG_TYPES,
            "t",
            "name.*",
            *VALUE_COLUMNS,
            F.when(~is_text, numeric_value).alias("value_number"),
        )

    def merged_layout(
        self, channels: Sequence[str] | None = None, text: bool = True
    ) -> list[dict]:
        """Return the channel columns of :meth:`merged` in order, each with the widest of its stored types.

        With ``text=False``, string columns are skipped, so a channel stays numeric even if some recordings log it as text.
        """
        stored_columns = explode_part_columns(self.whole_parts).filter(
            F.lit(text) | (F.col("dtype") != "string")
        )
        return build_shared_layout(
            to_channel_definitions(select_channels(stored_columns, channels)),
            [OUTPUT_KEY, *LEADING_COLUMNS],
        )

    def merged(
        self, channels: Sequence[str] | None = None, text: bool = True
    ) -> DataFrame:
        """Read all outputs as one wide table with the union of their columns, optionally limited to ``channels``."""
        return self.read_as(self.merged_layout(channels, text))

    def read_as(self, layout: list[dict]) -> DataFrame:
        """Read all outputs as ``layout`` in one scan, upcasting narrower types and filling missing columns with null.

        This enables the session config that Spark requires to match field IDs. Schemas without IDs are unaffected.
        """
        self._spark.conf.set("spark.sql.parquet.fieldId.read.enabled", True)
        stored_columns = explode_part_columns(self.whole_parts)
        variants = stored_columns.groupBy("channel", "is_label", "dtype").agg(
            F.collect_set("stored_name")
        )
        fields = _resolve_read_fields(
            collect_bounded(
                variants, len(CHANNEL_TYPES) * MAX_WIDE_COLUMNS, "the stored columns"
            )
        )
        schema = StructType.fromDDL(f"{OUTPUT_KEY} string, {_TAGS_SCHEMA}, t double")
        columns = list(map(quoted, schema.names))
        for entry in layout:
            keys = [
                (entry["channel"], entry["is_label"], dtype) for dtype in CHANNEL_TYPES
            ]
            sources = [
                fields[key]
                for key in keys[: CHANNEL_TYPES.index(entry["dtype"]) + 1]
                if key in fields
            ]
            if None in sources:
                raise ValueError(
                    f"channel {entry['channel']} shares id and name with others; read it with cells()"
                )
            for source in sources:
                schema.add(source)
            cast_exprs = [
                f"cast({value} as {entry['dtype']})"
                for value in [quoted(s.name) for s in sources] or ["null"]
            ]
            columns.append(
                f"coalesce({', '.join(cast_exprs)}) as {quoted(entry['stored_name'])}"
            )
        return read_or_empty(self._spark, self._root.uri, schema).selectExpr(*columns)
