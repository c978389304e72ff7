"""An exact Jaccard self-join on word n-grams, using vertical partitioning (Rong et al., 2017).

N-grams are globally ordered by hash and range-partitioned into *fragments*, which splits each set
into *segments*. The overlap of two sets is computed per fragment and the partial overlaps are
summed per pair, so no step needs two complete sets in the same task.

The following filters prune candidate pairs without introducing false negatives:

- Identical sets are deduplicated into one node, and n-grams unique to a node (*private*) are only counted.
- Matching sets must share one of their rarest n-grams, their *prefix*. The sets that have an n-gram in
  their prefix form that n-gram's *bucket*.
- Set sizes and parity signatures give a lower bound on the size of the symmetric difference.
- For connected components, only pairs that are not yet connected matter. A large cluster of near-duplicates
  is connected through a few of its members and is never expanded into all of its pairs.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.llm.arrays import (
    KeyGroups,
    to_list_array,
    hash_rows,
    lengths_to_offsets,
    ranges,
)
from signalyard.llm.parcels import (
    group_by_shard,
    choose_shard_count,
    hash_to_shard,
    unpack_columns,
)
from signalyard.llm.shingles import ShingleStats
from signalyard.operators.bounded import broadcast_if_small, hint_shuffle_join
from signalyard.operators.components import with_connected_component
from signalyard.workspace import materialize

_SIGNATURE_WORDS = 8
# Growth factor per pass for the number of pivots, the bucket members that are compared with all the others.
_PIVOT_GROWTH = 128
# Number of bucket members that one task compares with the bucket's pivots.
_TILE_MEMBERS = 256

_SETS_SCHEMA = "digest long, size long, private long, signature array<long>, prefix array<long>, segments array<array<long>>"


def _build_set_segments(
    packed: pa.Table, threshold: Fraction, fragments: int
) -> pa.Table:
    """Build the prefix, signature and segments of each set that can match, given all of its shared n-grams."""
    digests, sizes, ngrams, frequencies = unpack_columns(packed, 4)
    sets = KeyGroups(hash_rows([digests, sizes]))
    set_sizes = sizes[sets.examples].view(np.int64)
    # A match needs an overlap of at least threshold * size, so the prefix can omit the most frequent shared n-grams.
    prefix_lengths = (
        sets.sizes + 1 + (-set_sizes * threshold.numerator) // threshold.denominator
    )
    can_match = prefix_lengths > 0
    n_sets = int(can_match.sum())
    n_shared = sets.sizes[can_match]
    rows = sets.order[np.repeat(can_match, sets.sizes)]

    offsets = lengths_to_offsets(n_shared)
    set_indices = np.repeat(np.arange(n_sets), n_shared)
    rarest_first = np.empty_like(rows)
    for start, end in zip(offsets, offsets[1:]):
        rows[start:end] = set_rows = rows[start:end][
            np.argsort(ngrams[rows[start:end]])
        ]
        rarest_first[start:end] = set_rows[
            np.argsort(frequencies[set_rows], kind="stable")
        ]
    prefixes = ngrams[rarest_first[ranges(offsets[:-1], prefix_lengths[can_match])]]

    def count_per_set(bins: np.ndarray, n_bins: int) -> np.ndarray:
        return np.bincount(
            set_indices * n_bins + bins.astype(np.int64), minlength=n_sets * n_bins
        )

    ngrams = ngrams[rows]
    parities = np.zeros((n_sets, _SIGNATURE_WORDS), np.uint64)
    np.bitwise_xor.at(
        parities, (set_indices, (ngrams >> 6) % _SIGNATURE_WORDS), 1 << (ngrams & 63)
    )
    segments = to_list_array(
        ngrams.view(np.int64),
        count_per_set(hash_to_shard(ngrams, fragments), fragments),
    )
    return pa.table(
        {
            "digest": digests[sets.examples[can_match]].view(np.int64),
            "size": set_sizes[can_match],
            "private": set_sizes[can_match] - n_shared,
            "signature": to_list_array(
                parities.ravel().view(np.int64), np.full(n_sets, _SIGNATURE_WORDS)
            ),
            "prefix": to_list_array(prefixes.view(np.int64), prefix_lengths[can_match]),
            "segments": to_list_array(segments, np.full(n_sets, fragments)),
        }
    )


class JaccardJoin:
    """Match the ``docs`` (doc_id, text) whose sets of ``width``-word n-grams meet a Jaccard ``threshold``.

    Texts are never truncated, and A to Z are lower-cased. A text with fewer than ``width`` words forms a
    single n-gram; a null text or one without words has no n-grams and matches nothing. The threshold
    is inclusive. Each row is processed independently, even if its id is null or duplicated.
    Other columns are ignored, and empty input gives empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        fragments: int = 8,
    ):
        if width < 1 or fragments < 1 or not 0.001 <= threshold <= 1:
            raise ValueError(
                "width and fragments must be positive, and threshold from 0.001 to 1."
            )
        self._threshold = exact_threshold = Fraction(threshold).limit_denominator(
            1_000_000
        )
        shingle_stats = ShingleStats(docs, width)
        n_shards = choose_shard_count(docs.sparkSession, shingle_stats.n_postings)
        postings = group_by_shard(shingle_stats.shared_postings(n_shards), n_shards)
        sets = postings.applyInArrow(
            lambda packed: _build_set_segments(packed, exact_threshold, fragments),
            _SETS_SCHEMA,
        )
        # Sets with few private n-grams are central to their clusters, so they get the smallest node ids.
        centrality = F.shiftleft(F.ceil(127 * F.col("private") / F.col("size")), 56)
        self._sets = materialize(
            sets.withColumn("node", centrality + F.monotonically_increasing_id())
        )
        self._outlines = self._sets.select(
            "node", F.struct("node", "size", "private", "signature").alias("set")
        )
        self._buckets = self._sets.select("node", F.explode("prefix").alias("gram"))
        self._members = shingle_stats.members

    def _reaches(self, overlap: Column, total_size: Column) -> Column:
        return self._threshold.denominator * overlap >= self._threshold.numerator * (
            total_size - overlap
        )

    def _promising(self, pairs: DataFrame) -> DataFrame:
        """Filter pairs of set summaries ``a`` and ``b`` by size and signature, and return the distinct node pairs."""
        a, b = F.col("a"), F.col("b")
        hamming_distance = sum(
            F.bit_count(a.signature[i].bitwiseXOR(b.signature[i]))
            for i in range(_SIGNATURE_WORDS)
        )
        shared_size_diff = F.abs(a["size"] - a.private - b["size"] + b.private)
        total_size = a["size"] + b["size"]
        min_difference = (
            a.private + b.private + F.greatest(hamming_distance, shared_size_diff)
        )
        candidates = pairs.filter(
            self._reaches(total_size - min_difference, 2 * total_size)
        )
        ordered_pairs = candidates.select(
            F.least(a.node, b.node), F.greatest(a.node, b.node), total_size
        )
        return materialize(ordered_pairs.toDF("a", "b", "total_size").distinct())

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Sum the per-fragment overlaps of ``pairs`` and keep the pairs that meet the threshold."""

        def explode_segments(side: str) -> DataFrame:
            side_sets = self._sets.join(
                broadcast_if_small(
                    pairs.select(F.col(side).alias("node")).distinct(), pairs
                ),
                "node",
            )
            return hint_shuffle_join(
                side_sets.select("node", F.posexplode("segments")).toDF(
                    side, "fragment", f"{side}_grams"
                )
            )

        segment_pairs = pairs.join(explode_segments("a"), "a").join(
            explode_segments("b"), ["b", "fragment"]
        )
        partial_overlaps = segment_pairs.select(
            *pairs.columns,
            F.size(F.array_intersect("a_grams", "b_grams")).alias("overlap"),
        )
        overlaps = partial_overlaps.groupBy(*pairs.columns).agg(
            F.sum("overlap").alias("overlap")
        )
        return overlaps.filter(self._reaches(F.col("overlap"), F.col("total_size")))

    def _meet(self, pivots: DataFrame, members: DataFrame) -> DataFrame:
        """Return candidate pairs of a pivot and a member of the same bucket with a different ``root``."""
        n_tiles = F.ceil(F.col("n_members") / _TILE_MEMBERS)

        def build_join_side(df: DataFrame, name: str, tile: Column) -> DataFrame:
            with_summaries = df.join(hint_shuffle_join(self._outlines), "node").select(
                "gram", tile, "root", "set"
            )
            return with_summaries.toDF("gram", "tile", f"{name}_root", name)

        replicated_pivots = build_join_side(
            pivots, "a", F.explode(F.sequence(F.lit(0).cast("long"), n_tiles - 1))
        )
        salted_members = build_join_side(
            members, "b", F.pmod(F.xxhash64("node"), n_tiles)
        )
        return self._promising(
            replicated_pivots.join(
                hint_shuffle_join(salted_members), ["gram", "tile"]
            ).filter("a_root != b_root")
        )

    def _hub_pairs(self) -> DataFrame:
        """Return candidate pairs of each bucket member and the bucket's hub, its most central node."""
        hubs = self._buckets.groupBy("gram").agg(F.min("node").alias("hub"))
        hub_pairs = (
            self._buckets.join(hint_shuffle_join(hubs), "gram")
            .filter("node != hub")
            .select("node", "hub")
            .distinct()
        )
        with_summaries = hub_pairs.join(
            hint_shuffle_join(self._outlines.toDF("node", "a")), "node"
        )
        return self._promising(
            with_summaries.join(
                hint_shuffle_join(self._outlines.toDF("hub", "b")), "hub"
            )
        )

    def _merged(self, roots: DataFrame, pairs: DataFrame) -> DataFrame:
        """Return ``roots`` (node, root) after merging the components connected by matches in ``pairs``."""
        if pairs.isEmpty():
            return roots
        edges = self._links(pairs).join(
            hint_shuffle_join(roots.toDF("a", "a_root")), "a"
        )
        edges = edges.join(hint_shuffle_join(roots.toDF("b", "b_root")), "b").select(
            "a_root", "b_root"
        )
        return materialize(
            with_connected_component(roots, edges, "root", "merged").select(
                "node", F.col("merged").alias("root")
            )
        )

    @staticmethod
    def _mixed_buckets(buckets: DataFrame, roots: DataFrame) -> DataFrame:
        """Return the members of buckets that span several components. ``n_strays`` counts those outside the largest."""
        members = buckets.join(broadcast_if_small(roots), "node")
        component_sizes = members.groupBy("gram", "root").count().groupBy("gram")
        bucket_stats = component_sizes.agg(
            F.max_by("root", "count"), F.sum("count"), F.sum("count") - F.max("count")
        )
        mixed_buckets = bucket_stats.toDF(
            "gram", "main", "n_members", "n_strays"
        ).filter("n_strays > 0")
        return materialize(
            members.join(broadcast_if_small(materialize(mixed_buckets)), "gram")
        )

    def _roots(self) -> DataFrame:
        """Return (node, root), where root is the smallest node id in the connected component."""
        hub_edges = self._links(self._hub_pairs()).select("a", "b")
        roots = materialize(
            with_connected_component(
                self._sets.select("node"), hub_edges, "node", "root"
            )
        )
        buckets, n_pivots = self._buckets, _PIVOT_GROWTH
        while not buckets.isEmpty():
            members = self._mixed_buckets(buckets, roots)
            is_sampled = (
                F.pmod(
                    F.xxhash64("node", F.lit(n_pivots)),
                    F.ceil(F.col("n_strays") / n_pivots),
                )
                == 0
            )
            roots = self._merged(
                roots,
                self._meet(members.filter("root != main").filter(is_sampled), members),
            )
            # A bucket is complete once every member outside its largest component has been a pivot.
            buckets = members.filter(F.col("n_strays") > n_pivots).select(
                "node", "gram"
            )
            n_pivots *= _PIVOT_GROWTH
        return roots

    def _classes(self) -> DataFrame:
        """Return (digest, size, class_id) for each distinct non-empty set."""
        return (
            self._members.filter("size > 0")
            .groupBy("digest", "size")
            .agg(F.min("doc_id").alias("class_id"))
        )

    def _per_document(self, classes: DataFrame, *ids: str) -> DataFrame:
        joined = self._members.join(
            hint_shuffle_join(classes), ["digest", "size"], "left"
        )
        id_columns = (F.coalesce(name, "doc_id").alias(name) for name in ids)
        return joined.select("doc_id", F.col("size").alias("n_shingles"), *id_columns)

    def membership(self) -> DataFrame:
        """Return doc_id, n_shingles and class_id for each row.

        class_id is the smallest id with an identical n-gram set, or the row's own id if its set is empty.
        """
        return self._per_document(self._classes(), "class_id")

    def components(self) -> DataFrame:
        """Return doc_id, n_shingles, component_id (the smallest id in the connected component) and class_id per row."""
        set_roots = self._sets.select("digest", "size", "node").join(
            hint_shuffle_join(self._roots()), "node"
        )
        class_roots = self._classes().join(
            hint_shuffle_join(set_roots), ["digest", "size"]
        )
        min_ids = class_roots.groupBy("root").agg(F.min("class_id").alias("first"))
        classes = self._classes().join(
            hint_shuffle_join(set_roots.join(hint_shuffle_join(min_ids), "root")),
            ["digest", "size"],
            "left",
        )
        classes = classes.withColumn("component_id", F.coalesce("first", "class_id"))
        return self._per_document(classes, "component_id", "class_id")

    def links(self) -> DataFrame:
        """Return all matching pairs of ``membership`` classes: left_id, right_id (the larger id) and similarity.

        The output can be quadratic in the size of a near-duplicate cluster; ``components`` avoids that cost.
        """
        bucket_sizes = (
            self._buckets.groupBy("gram")
            .agg(F.count("*").alias("n_members"))
            .filter("n_members > 1")
        )
        members = self._buckets.join(
            hint_shuffle_join(bucket_sizes), "gram"
        ).withColumn("root", F.col("node"))
        ids = self._sets.join(
            hint_shuffle_join(self._classes()), ["digest", "size"]
        ).select("node", "class_id")
        matches = self._links(self._meet(members, members))
        with_ids = matches.join(hint_shuffle_join(ids.toDF("a", "a_id")), "a").join(
            hint_shuffle_join(ids.toDF("b", "b_id")), "b"
        )
        return with_ids.select(
            F.least("a_id", "b_id").alias("left_id"),
            F.greatest("a_id", "b_id").alias("right_id"),
            (F.col("overlap") / (F.col("total_size") - F.col("overlap"))).alias(
                "similarity"
            ),
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that have the smallest id in their ``JaccardJoin`` component.

    If that id is duplicated, the row with the smallest text is kept. Rows with a null id cannot represent
    a component and are dropped. Texts that are null or have no words match nothing and are kept.
    """
    representatives = (
        JaccardJoin(docs, width, threshold).components().filter("doc_id = component_id")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    deduplicated = docs.select(
        "doc_id", F.struct("*").alias("row"), row_number.alias("repeat")
    ).filter("repeat = 1")
    return deduplicated.join(
        representatives.hint("merge"), "doc_id", "left_semi"
    ).select("row.*")
