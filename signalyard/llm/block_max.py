"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each vector dimension is treated as a term. Documents are sorted by id and split into small blocks, and
each block stores the maximum and minimum weight of every term. For a given query, these yield an upper
bound on any score in the block. Blocks are scored through their forward index in descending order of
bound, until a bound falls below the k-th best score. Sparser vectors allow earlier termination.

Neither side is broadcast. Documents are hash-partitioned into segments and queries into batches, both
of bounded size, and each task searches one segment for one batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.llm.arrays import ranges
from signalyard.llm.columns import let
from signalyard.workspace import materialize

# Target number of weights per document segment or query batch.
TILE_WEIGHTS = 4_000_000

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``.

    The result is null if the vector is null, has a null or non-finite component, or has a squared norm
    that would overflow 64 bits. The inner product of any two non-null results fits in 64 bits.
    """

    def floor_if_in_range(scaled: Column) -> Column:
        squared_norm_bound = F.aggregate(
            scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
        )
        return F.when(
            squared_norm_bound < 2.0**63, F.transform(scaled, lambda x: F.floor(x))
        )

    return let(
        F.transform(vector, lambda x: x.cast("double") * scale), floor_if_in_range
    )


def _select_exact_dtype(
    vectors: np.ndarray, lower_bound: float = 0
) -> tuple[float, type]:
    """Return the maximum squared norm, which bounds all inner products, and the fastest dtype that holds it exactly."""
    max_squared_norm = (
        np.square(vectors, dtype=float).sum(axis=-1).max(initial=lower_bound)
    )
    return max_squared_norm, (
        np.float32
        if max_squared_norm < 2**24
        else np.float64 if max_squared_norm < 2**52 else np.int64
    )


class BlockIndex:
    """The block maxima and forward indexes of one segment."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        # Pad the last block by repeating its last document, which leaves its maxima unchanged.
        slots = np.arange(-(-len(ids) // block_size) * block_size).reshape(
            -1, block_size
        )
        doc_indices = np.argsort(ids)[np.minimum(slots, len(ids) - 1)]
        self._square, dtype = _select_exact_dtype(vectors)
        self._ids = ids[doc_indices]
        self._is_real = slots < len(ids)
        self._forward = vectors.astype(dtype)[doc_indices]
        # Negative query weights are applied to the negated term, whose maximum is the negated minimum.
        self._maxima = np.hstack(
            [self._forward.max(axis=1), -self._forward.min(axis=1)]
        ).astype(float)
        self._largest = np.abs(self._maxima).max(initial=0)
        self.blocks_scored = 0

    def _bounds(self, query: np.ndarray) -> np.ndarray:
        """Compute an upper bound on the scores in each block.

        Bounds may overflow 64-bit integers, so they are doubles with a margin that exceeds any rounding error.
        """
        weights = np.maximum(np.concatenate([query, -query]), 0).astype(float)
        return self._maxima @ weights + np.floor(
            self._largest * weights.sum() * len(weights) * 2.0**-50
        )

    def search(
        self, query: np.ndarray, k: int, exclude_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` documents other than ``exclude_id``.

        Results are sorted by descending score, with ties broken by the smaller id.
        """
        bounds = self._bounds(query)
        dtype = _select_exact_dtype(query[None], self._square)[1]
        pending_blocks, step = np.argsort(-bounds), k
        ids = scores = np.empty(0, np.int64)
        threshold = np.iinfo(np.int64).min
        while len(pending_blocks):
            current_blocks = pending_blocks[:step]
            pending_blocks = pending_blocks[step:]
            documents = (
                self._forward[current_blocks]
                .astype(dtype, copy=False)
                .reshape(-1, len(query))
            )
            doc_scores = (
                (documents @ query.astype(dtype))
                .astype(np.int64)
                .reshape(len(current_blocks), -1)
            )
            is_candidate = (
                self._is_real[current_blocks]
                & (doc_scores >= threshold)
                & (self._ids[current_blocks] != exclude_id)
            )
            ids = np.append(ids, self._ids[current_blocks][is_candidate])
            scores = np.append(scores, doc_scores[is_candidate])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(top_k) == k:
                threshold = scores[-1]
                pending_blocks = pending_blocks[
                    bounds[pending_blocks] >= threshold
                ]  # an equal score may still win the id tie-break
            self.blocks_scored += len(current_blocks)
            step *= 4
        return ids, scores


def _to_matrix(rows: pa.Table, width: int) -> np.ndarray:
    vectors = rows["vector"].combine_chunks()
    flat = np.zeros(len(vectors) * width, np.int64)
    flat[
        ranges(np.arange(len(vectors)) * width, vectors.value_lengths().to_numpy())
    ] = vectors.flatten().to_numpy()
    return flat.reshape(len(vectors), width)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()
    valid_vectors = valid_vectors.filter(F.forall("vector", lambda x: x.isNotNull()))
    return materialize(
        valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )


def _replicate_to_tiles(
    vectors: DataFrame,
    partition_column: str,
    n_partitions: int,
    replica_column: str,
    n_replicas: int,
) -> DataFrame:
    """Hash each vector to one partition of its own side and replicate it to every partition of the other side."""
    partition_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")
    tiles = vectors.withColumn(partition_column, partition_id).withColumn(
        replica_column, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    return tiles.repartition(n_partitions * n_replicas, "segment", "batch")


def search_top_k(
    documents: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_size: int = 8,
) -> DataFrame:
    """Return up to ``k`` documents with the highest inner product for each query.

    The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Both inputs need ``vec_id``
    and an integer ``vector``, as produced by ``quantize_vector``; other columns are ignored. Ties are
    broken by the smaller id. Rows with a null id, vector or component are dropped, and duplicate ids
    keep the lexicographically smallest vector. Shorter vectors are zero-padded. If either input is
    empty, so is the result.
    """
    if k < 1 or block_size < 1:
        raise ValueError("k and block_size must be positive.")
    documents, queries = _clean_vectors(documents), _clean_vectors(queries)
    shapes = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (documents, queries)
    ]
    width = max(1, *(max_length or 0 for _, max_length in shapes))
    n_segments, n_batches = (
        count * max(width, k) // TILE_WEIGHTS + 1 for count, _ in shapes
    )
    n_batches = max(
        n_batches, documents.sparkSession.sparkContext.defaultParallelism // n_segments
    )

    def search_tile(segment: pa.Table, batch: pa.Table) -> pa.Table:
        if not segment.num_rows or not batch.num_rows:
            return _HITS_SCHEMA.empty_table()
        index = BlockIndex(
            segment["vec_id"].to_numpy(), _to_matrix(segment, width), block_size
        )
        query_ids = batch["vec_id"].to_numpy()
        id_vector_pairs = zip(query_ids, _to_matrix(batch, width))
        ids, scores = zip(
            *(
                index.search(query, k, query_id if skip_own_id else None)
                for query_id, query in id_vector_pairs
            )
        )
        columns = [
            np.repeat(query_ids, list(map(len, ids))),
            np.concatenate(ids),
            np.concatenate(scores),
        ]
        return pa.table(columns, schema=_HITS_SCHEMA)

    segments = _replicate_to_tiles(
        documents, "segment", n_segments, "batch", n_batches
    ).groupBy("segment", "batch")
    batches = _replicate_to_tiles(
        queries, "batch", n_batches, "segment", n_segments
    ).groupBy("segment", "batch")
    hits = segments.cogroup(batches).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
