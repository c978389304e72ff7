import math
import random

import numpy as np
from pyspark.sql import functions as F

from signalyard.llm import block_max, queries
from signalyard.llm.block_max import BlockIndex, quantize_vector, search_top_k
from tests.llm.support import run_statement
from tests.support.compare import assert_rows_equal, collect_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def naive_top_k(vectors: dict[int, list[int]], query_id: int, k: int) -> list[tuple]:
    scores = [
        (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    ]
    return [
        (query_id, rank, vec_id, -score)
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
    ]


def test_search_prunes_most_blocks_for_sparse_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.integers(1, 100, (4000, 300)) * (rng.random((4000, 300)) < 0.01)
    index = BlockIndex(np.arange(4000), vectors, 8)
    query = vectors[vectors.sum(axis=1).argmax()]
    ids, _ = index.search(query, 10)
    assert ids.tolist() == np.argsort(-(vectors @ query), kind="stable")[:10].tolist()
    assert index.blocks_scored <= 50


def test_search_handles_ties_and_ragged_vectors_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(block_max, "TILE_WEIGHTS", 400)
    rng = random.Random(2)
    vectors = {
        vec_id: rng.choices([-2, -1, 0, 0, 1], k=rng.choice([0, 3, 4, 4]))
        for vec_id in range(-20, 180)
    }
    vectors |= {500: [2**31, 1], 501: [2**31, 2], 502: [2**31, 3]}
    edge_case_rows = [
        (None, [9]),
        (600, None),
        (601, [9, None]),
        (3, vectors[3]),
        (500, [2**31, 5]),
    ]
    df = spark.createDataFrame(
        [(*row, "x", 0) for row in [*vectors.items(), *edge_case_rows]],
        f"{VECTORS_SCHEMA}, score string, batch int",
    )
    expected = [
        hit
        for query_id in vectors
        if query_id % 3 == 0
        for hit in naive_top_k(vectors, query_id, 7)
    ]
    assert_rows_equal(
        search_top_k(df, df.filter("vec_id % 3 = 0"), 7, block_size=3), expected
    )


def test_search_handles_fewer_than_k_candidates_and_empty_input(spark):
    df = spark.createDataFrame([(1, [1]), (2, [-3])], VECTORS_SCHEMA)
    assert_rows_equal(search_top_k(df, df, 10), [(1, 1, 2, -3), (2, 1, 1, -3)])
    assert (
        search_top_k(df.limit(0), df, 10).collect()
        == search_top_k(df, df.limit(0), 10).collect()
        == []
    )


def test_quantize_vector_returns_null_for_invalid_vectors(spark):
    rows = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf], [1e30]]
    df = spark.createDataFrame(list(enumerate(rows)), "n int, embedding array<float>")
    actual = df.select("n", quantize_vector(F.col("embedding"), 1024))
    assert_rows_equal(actual, enumerate([[512, -1], [], None, None, None, None, None]))


def test_block_max_neighbours(spark, corpus_dir):
    actual = queries.block_max_neighbours(spark, corpus_dir)
    assert actual.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert (
        assert_rows_equal(
            actual, collect_rows(run_statement("block_max_neighbours", corpus_dir))
        )
        > 0
    )
