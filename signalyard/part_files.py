"""The files of a staged output, as tasks read and write them.

An output is a folder ``output_name=<name>`` of Parquet files ``part-00000.parquet`` and so on,
ascending in time. Every footer says which channel each column holds, which upload the part came from
and how many parts there are. The outputs themselves are thus the durable record of what is complete.
Each column has a Parquet field id that stands for its channel and type, whatever it is called there.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from signalyard.schemas import TAG_TYPES
from signalyard.storage import Folder

FOOTER_KEY = b"signalyard"
PART_PREFIX = "part-"
ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def part_file_path(folder: str, number: int) -> str:
    """The file of an output's part; names sort in the order of the parts."""
    return f"{folder}/{PART_PREFIX}{number:05d}.parquet"


def list_part_files(root: Folder, folder: str) -> list[str]:
    """The part files that exist in an output's folder."""
    return [
        f"{folder}/{name}"
        for name in root.files(folder)
        if name.startswith(PART_PREFIX)
    ]


def field_id(channel: str, is_label: bool, dtype: str) -> int:
    """The field id of a column, which is the same in every part. Tags and clocks have 0."""
    return zlib.crc32(f"{dtype}:{is_label}:{channel}".encode()) % (2**31 - 1) + 1


def save_part(
    root: Folder, file: str, row_groups: Iterator[pa.Table], footer: dict
) -> None:
    """Write or replace a part with one or more row groups."""
    first = next(row_groups)
    ids = {
        entry["stored_name"]: field_id(
            entry["channel"], entry["is_label"], entry["dtype"]
        )
        for entry in footer["layout"]
    }
    schema = pa.schema(
        field.with_metadata({"PARQUET:field_id": str(ids.get(field.name, 0))})
        for field in first.schema
    )
    with root.create(file) as stream, pq.ParquetWriter(
        stream, schema, store_schema=False
    ) as writer:
        writer.write_table(first)
        for row_group in row_groups:
            writer.write_table(row_group)
        writer.add_key_value_metadata({FOOTER_KEY: json.dumps(footer)})


class UnreadablePartError(ValueError):
    """A file in an output's folder that is cut off or was not written as a part."""


class PartReader:
    """An open part: some ``leading`` columns such as tags and ``t``, then the columns of its ``layout``."""

    def __init__(self, parquet: pq.ParquetFile):
        self._parquet = parquet
        self.n_rows: int = parquet.metadata.num_rows
        self.footer_text: bytes = (parquet.metadata.metadata or {})[FOOTER_KEY]
        self.footer: dict = json.loads(self.footer_text)
        self.layout: list[dict] = self.footer["layout"]
        # ``parquet.schema`` would tie the footer into a reference cycle, and keep it in memory long after closing.
        schema = pq.ParquetSchema(parquet.metadata)
        self.leading = [
            schema[index].name for index in range(len(schema) - len(self.layout))
        ]

    def tags(self) -> list:
        """The four tags as stored in the first row; nulls if there are none."""
        stored = self._parquet.read_row_group(
            0, [name for name in TAG_TYPES if name in self.leading], use_threads=False
        )
        first_row = next(iter(stored.slice(0, 1).to_pylist()), {})
        return [first_row.get(name) for name in TAG_TYPES]

    def filled(self) -> np.ndarray:
        """The number of values in each column of the layout, from the file's statistics."""
        counts = np.zeros(len(self.layout), np.int64)
        for index in range(
            self._parquet.num_row_groups if self.n_rows and self.layout else 0
        ):
            group = self._parquet.metadata.row_group(index)
            counts += [
                group.column(at).statistics.num_values
                for at in range(len(self.leading), group.num_columns)
            ]
        return counts

    def row_groups(self, columns: list[str] | None = None) -> Iterator[pa.Table]:
        for index in range(self._parquet.num_row_groups):
            yield self._parquet.read_row_group(index, columns, use_threads=False)

    def row_groups_as(self, layout: list[dict]) -> Iterator[pa.Table]:
        """The row groups with the channels in another layout, whose types are at least as wide."""
        stored = {
            (column["channel"], column["is_label"]): column["stored_name"]
            for column in self.layout
        }
        sources = [
            stored.get((column["channel"], column["is_label"])) for column in layout
        ]
        fields = [
            pa.field(column["stored_name"], ARROW_TYPES[column["dtype"]])
            for column in layout
        ]
        for table in self.row_groups(
            self.leading + [source for source in sources if source is not None]
        ):
            leading = table.select(self.leading)
            channels = [
                (
                    pa.nulls(len(table), field.type)
                    if source is None
                    else table[source].cast(field.type, safe=False)
                )
                for source, field in zip(sources, fields)
            ]
            yield pa.table(
                leading.columns + channels, schema=pa.schema([*leading.schema, *fields])
            )


@contextmanager
def open_part(root: Folder, file: str) -> Iterator[PartReader]:
    """Open a part for reading, or raise :class:`UnreadablePart`."""
    with root.open(file) as stream:
        try:
            part = PartReader(pq.ParquetFile(stream))
        except (pa.ArrowInvalid, KeyError) as error:
            raise UnreadablePartError(
                f"{root.uri}/{file} is not a whole part of a staged output"
            ) from error
        yield part
