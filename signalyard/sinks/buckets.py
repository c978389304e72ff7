"""Parquet tables that are updated incrementally by partition, using Spark's built-in reader and writer."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalyard.operators.bounded import collect_bounded, broadcast_if_small
from signalyard.operators.expand import flat_map_rows, spread
from signalyard.sinks.datasets import dynamic_overwrite_writer
from signalyard.sources.staged import read_or_empty
from signalyard.storage import RAW_LOCAL_FS_OPTIONS, Folder
from signalyard.workspace import remove_scratch_folder

BUCKET_COLUMN = "bucket"
MAX_BUCKETS = 1_000_000
VEHICLE_SHARDS = 64

_PENDING = "_pending"


def bucket_by_period_and_vehicle(period: Column) -> Column:
    """Compute a bucket ID from the period and the hash shard of ``vehicle``."""
    return period * VEHICLE_SHARDS + F.pmod(
        F.xxhash64("vehicle"), F.lit(VEHICLE_SHARDS)
    )


def _truncate_bucket_files(
    root: Folder, schema: pa.Schema, bucket: int
) -> Iterator[tuple]:
    for name in root.files(f"{BUCKET_COLUMN}={bucket}"):
        with root.create(f"{BUCKET_COLUMN}={bucket}/{name}") as stream:
            pq.write_table(schema.empty_table(), stream)
        yield (name,)


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table partitioned by ``bucket``, an integer computed from a row's key.

    An update reads and rewrites only the affected buckets. Spark replaces their directories one at a
    time, so the new rows are first staged in a hidden directory. If an update is interrupted, the
    next one completes it from the staged rows. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    bucket: Column

    @cached_property
    def _root(self) -> Folder:
        return Folder(self.spark, self.path)

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct buckets of the given rows or keys."""
        buckets = rows.select(self.bucket).distinct()
        return [
            row[0]
            for row in collect_bounded(
                buckets, MAX_BUCKETS, f"the list of buckets of {self.path}"
            )
        ]

    def stored_buckets(self) -> set[int]:
        """Return the buckets that have a partition directory."""
        return {
            int(name.removeprefix(f"{BUCKET_COLUMN}="))
            for name in self._root.folders("")
        }

    def within(
        self, rows: DataFrame, buckets: Collection[int], how: str = "left_semi"
    ) -> DataFrame:
        """Filter ``rows`` to those in ``buckets``, or with ``left_anti`` to those outside them."""
        return rows.join(
            self._listed(buckets).hint("broadcast"),
            self.bucket == F.col(BUCKET_COLUMN),
            how,
        )

    def _listed(self, buckets: Collection[int]) -> DataFrame:
        return self.spark.createDataFrame(
            pa.table({BUCKET_COLUMN: pa.array(buckets, pa.int64())})
        )

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only ``buckets`` without listing the files of other partitions."""
        if buckets is None:
            return read_or_empty(self.spark, self.path, self.schema)
        partition_paths = [
            f"{self.path}/{BUCKET_COLUMN}={bucket}"
            for bucket in self.stored_buckets().intersection(buckets)
        ]
        return (
            self.spark.read.options(**RAW_LOCAL_FS_OPTIONS)
            .schema(self.schema)
            .parquet(*partition_paths)
        )

    def write(self, rows: DataFrame, mode: str = "overwrite") -> None:
        """Overwrite the buckets that ``rows`` belong to, or append to them with mode ``append``."""
        bucketed_df = rows.select(
            *StructType.fromDDL(self.schema).names, self.bucket.alias(BUCKET_COLUMN)
        )
        dynamic_overwrite_writer(
            bucketed_df.hint("rebalance", BUCKET_COLUMN), BUCKET_COLUMN
        ).parquet(self.path, mode=mode)

    def _mark_pending(self, update_dir: str, buckets: Collection[int]) -> None:
        with self._root.create(f"{update_dir}/buckets.json") as stream:
            stream.write(json.dumps(list(buckets)).encode())

    def _finish(self, update_dir: str, buckets: Collection[int]) -> None:
        rows = self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{update_dir}/rows"
        )
        self.write(rows)
        # Dynamic partition overwrite skips partitions with no new rows, so truncate those explicitly.
        if empty_buckets := set(buckets).difference(self.buckets_of(rows)):
            truncate_bucket = partial(
                _truncate_bucket_files, self._root, to_arrow_schema(rows.schema)
            )
            truncated_files = flat_map_rows(
                spread(self._listed(empty_buckets), BUCKET_COLUMN),
                truncate_bucket,
                [BUCKET_COLUMN],
                "file string",
            )
            truncated_files.write.format("noop").mode("append").save()
        self._mark_pending(update_dir, [])

    def recovered(self) -> BucketedTable:
        """Complete any interrupted update and return this table. Call this before reading rows for an update."""
        for update_dir in (
            f"{_PENDING}/{name}" for name in self._root.folders(_PENDING)
        ):
            if self._root.files(update_dir):
                with self._root.open(f"{update_dir}/buckets.json") as stream:
                    buckets = json.loads(stream.read())
                if buckets:
                    self._finish(update_dir, buckets)
        return self

    def replace(self, buckets: Collection[int], rows: DataFrame) -> None:
        """Replace the entire contents of ``buckets`` with ``rows``, which may be derived from the stored rows."""
        if buckets:
            update_dir = f"{_PENDING}/{uuid.uuid4().hex}"
            rows.write.parquet(f"{self.path}/{update_dir}/rows")
            self._mark_pending(update_dir, buckets)
            self._finish(update_dir, buckets)
            remove_scratch_folder(self.spark, f"{self.path}/{update_dir}")

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``rows``, replacing stored rows with the same ``keys``. ``rows`` must be materialized."""
        buckets = self.recovered().buckets_of(rows)
        unchanged_df = self.read(buckets).join(
            broadcast_if_small(rows.select(*keys)), list(keys), "left_anti"
        )
        self.replace(buckets, unchanged_df.unionByName(rows))

    def reload(self, keys: DataFrame, rows: DataFrame | None = None) -> None:
        """Delete all stored rows that match ``keys``, then insert ``rows``. ``keys`` must be materialized.

        Optimized for mostly new data: buckets with no matching keys are appended to rather than rewritten.
        """
        delete_keys = broadcast_if_small(keys)
        candidates_df = self.recovered().read(self.buckets_of(keys))
        affected_buckets = self.buckets_of(
            candidates_df.join(delete_keys, keys.columns, "left_semi")
        )
        unchanged_df = self.read(affected_buckets).join(
            delete_keys, keys.columns, "left_anti"
        )
        if rows is None:
            self.replace(affected_buckets, unchanged_df)
        else:
            self.replace(
                affected_buckets,
                unchanged_df.union(
                    self.within(rows, affected_buckets).select(*unchanged_df.columns)
                ),
            )
            self.write(self.within(rows, affected_buckets, "left_anti"), mode="append")
