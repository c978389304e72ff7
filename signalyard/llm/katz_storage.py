"""Save and load a Katz model, using the following folder layout.

order-1/ ...    Parquet tables with one row per shard, bucketed by shard
heads.npz       the broadcast data; written last, so it also serves as the completion marker
"""

from __future__ import annotations

import io
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from signalyard.llm.arrays import VectorizedHashTable, broadcast
from signalyard.llm.katz import KatzModel, NgramLevel
from signalyard.llm.ngram_tables import Codebook, BroadcastHead, NgramPartitioner
from signalyard.llm.parcels import PACKED_BATCH_SCHEMA
from signalyard.storage import Folder

HEADS_FILE = "heads.npz"
# Spark's default bucket limit. Above it, multiple shards share a bucket.
MAX_BUCKETS = 100_000


def _detach_from_catalog(spark: SparkSession, table_name: str) -> DataFrame:
    """Load an external table and drop its catalog entry, which is only needed to supply the bucketing metadata."""
    table = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return table


def write_table(shards: DataFrame, n_shards: int, folder: str, order: int) -> DataFrame:
    """Write the shards of one n-gram order and return them as a bucketed table that lookups need not shuffle."""
    table_name = f"ngrams_{uuid.uuid4().hex}"
    writer = shards.write.bucketBy(min(n_shards, MAX_BUCKETS), "shard")
    writer.saveAsTable(table_name, "parquet", path=f"{folder}/order-{order}")
    return _detach_from_catalog(shards.sparkSession, table_name)


def _open_ngram_table(
    spark: SparkSession, n_shards: int, folder: str, order: int
) -> DataFrame:
    table_name = f"ngrams_{uuid.uuid4().hex}"
    location = f"{folder}/order-{order}".replace("\\", r"\\").replace("'", r"\'")
    bucket_clause = f"CLUSTERED BY (shard) INTO {min(n_shards, MAX_BUCKETS)} BUCKETS"
    spark.sql(
        f"CREATE TABLE {table_name} ({PACKED_BATCH_SCHEMA}) USING parquet {bucket_clause} LOCATION '{location}'"
    )
    return _detach_from_catalog(spark, table_name)


def save_heads(spark: SparkSession, model: KatzModel, folder: str) -> None:
    """Write the broadcast data of ``model`` to the folder that holds its tables, marking the model as complete."""
    codebook = model.codebook.value
    arrays = {
        "shape": [len(model.levels), model.shards],
        "word_counts": codebook.counts,
    }
    lookups = {"codes": codebook.short_codes}
    for head in (level.head.value for level in model.levels):
        arrays[f"discounts{head.order}"] = head.discounts
        lookups |= {
            f"fractions{head.order}": head.fractions,
            f"backoffs{head.order}": head.split_backoffs,
        }
    for name, lookup in lookups.items():
        arrays[f"{name}_keys"], arrays[name] = lookup.items()
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    with Folder(spark, folder).create(HEADS_FILE) as stream:
        stream.write(buffer.getbuffer())


def load_katz_model(spark: SparkSession, folder: str) -> KatzModel:
    """Load a model that ``train_katz_model`` has written to ``folder``."""
    model_dir = Folder(spark, folder)
    with model_dir.open(HEADS_FILE) as stream:
        arrays = np.load(io.BytesIO(stream.read()))
    n_orders, n_shards = arrays["shape"].tolist()

    def load_lookup(name: str) -> VectorizedHashTable:
        return VectorizedHashTable(arrays[f"{name}_keys"], arrays[name])

    def load_level(order: int) -> NgramLevel:
        partitioner = NgramPartitioner.splitting(
            arrays[f"backoffs{order}_keys"], n_shards
        )
        discounts = arrays[f"discounts{order}"]
        head = BroadcastHead(
            order,
            partitioner,
            discounts,
            load_lookup(f"fractions{order}"),
            load_lookup(f"backoffs{order}"),
        )
        return NgramLevel(
            _open_ngram_table(spark, n_shards, model_dir.uri, order),
            broadcast(spark, head),
        )

    codebook = Codebook(load_lookup("codes"), arrays["word_counts"])
    return KatzModel(
        broadcast(spark, codebook),
        [load_level(order) for order in range(1, n_orders + 1)],
        n_shards,
    )
