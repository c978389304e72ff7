import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from signalyard.llm import queries
from signalyard.llm.feistel import Permutation
from signalyard.llm.training_order import TrainingShardReader, write_training_order
from tests.llm.support import read_stored_rows
from tests.support.compare import assert_rows_equal

TOKEN_IDS_SCHEMA = "doc_id long, ids array<int>"
END_TOKEN_ID = 70_000
SMALL_CONFIG = {
    "key": "k",
    "end_id": END_TOKEN_ID,
    "sequence_length": 16,
    "sequences_per_shard": 200,
}


def read_documents(spark, output_dir: str) -> list[tuple]:
    """Invert the permutation and split the token stream back into documents."""
    reader = TrainingShardReader(spark, output_dir)
    shuffled = np.array(list(reader.sequences()))
    stream = (
        shuffled[reader.layout.permutation.forward(np.arange(len(shuffled)))]
        .ravel()
        .tolist()
    )
    assert set(stream[reader.layout.n_tokens :]) <= {reader.layout.end_id}
    doc_spans = spark.read.parquet(f"{output_dir}/documents").collect()
    assert sum(span.n_tokens for span in doc_spans) == reader.layout.n_tokens
    return [
        (doc_id, stream[start : start + n_tokens])
        for doc_id, start, n_tokens in doc_spans
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 1024, 1025, 50_000])
def test_permutation_is_bijective(size):
    slots = Permutation(size, "k").forward(np.arange(size))
    assert (
        sorted(slots)
        == list(range(size))
        == Permutation(size, "k").inverse(slots).tolist()
    )


def test_permutations_are_uncorrelated_across_keys_and_support_large_sizes():
    orders = [
        np.arange(5000),
        *(Permutation(5000, key).forward(np.arange(5000)) for key in "ab"),
    ]
    assert np.abs(np.corrcoef(orders) - np.eye(3)).max() < 0.06
    large_permutation = Permutation(10**15 + 7, "k")
    assert large_permutation.inverse(
        large_permutation.forward([0, 10**15])
    ).tolist() == [0, 10**15]
    with pytest.raises(ValueError):
        Permutation(3, "k").forward([3])


def test_edge_cases_round_trip_and_shards_are_independent_of_partitioning(
    spark, tmp_path
):
    rng = random.Random(4)
    rows = [
        (
            doc_id,
            rng.choices(range(END_TOKEN_ID), k=rng.choice([0, 1, 15, 16, 31, 100])),
        )
        for doc_id in range(200)
    ]
    rows += [
        (None, [1]),
        (None, [2]),
        (7, None),
        (8, [3, None, 4]),
        rows[9],
        (500, rng.choices(range(END_TOKEN_ID), k=9000)),
    ]
    docs = spark.createDataFrame(
        [(*row, "x", 1) for row in rows], f"{TOKEN_IDS_SCHEMA}, tokens string, slot int"
    )
    manifest = write_training_order(docs, f"{tmp_path}/a", **SMALL_CONFIG).collect()
    write_training_order(docs.repartition(3), f"{tmp_path}/b", waves=1, **SMALL_CONFIG)

    expected = [
        (doc_id, [token for token in ids or [] if token is not None] + [END_TOKEN_ID])
        for doc_id, ids in rows
    ]
    assert_rows_equal(read_documents(spark, f"{tmp_path}/a"), expected)
    shards, repartitioned_shards = (
        [path.read_bytes() for path in sorted(Path(tmp_path, name).glob("*.bin"))]
        for name in "ab"
    )
    assert shards == repartitioned_shards and set(map(len, shards[:-1])) == {
        200 * 16 * 4
    }
    assert (
        sorted(row.slot for row in manifest)
        == sorted(row.sequence for row in manifest)
        == list(range(len(manifest)))
    )
    assert all(
        zlib.crc32(shards[row.shard][row.byte_offset :][:64]) == row.crc32
        for row in manifest
    )

    reader = TrainingShardReader(spark, f"{tmp_path}/a")
    for slot in (1, 199, 200, 433, len(manifest), len(manifest) + 1):
        assert b"".join(reader.sequences(slot)) == b"".join(shards)[slot * 64 :]
    with pytest.raises(AnalysisException, match="already exists"):
        write_training_order(docs, f"{tmp_path}/a", **SMALL_CONFIG)


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        write_training_order(
            spark.createDataFrame([], TOKEN_IDS_SCHEMA), str(tmp_path), **SMALL_CONFIG
        ).collect()
        == []
    )
    assert list(TrainingShardReader(spark, str(tmp_path)).sequences()) == []


def test_training_shards(spark, corpus_dir, merging, tmp_path):
    manifest = queries.training_shards(spark, corpus_dir, str(tmp_path)).collect()
    texts = read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, [*merging.encode_ordinary(text or ""), 50256])
        for doc_id, text in texts
    ]
    assert_rows_equal(read_documents(spark, str(tmp_path)), expected)
    assert sum(row.n_tokens for row in manifest) == sum(len(ids) for _, ids in expected)
