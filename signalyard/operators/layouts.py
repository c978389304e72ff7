"""Cluster recordings into families by the Jaccard similarity of their channel name sets.

The similarity join is exact but avoids comparing all pairs. Identical layouts are deduplicated first.
Two layouts can only be similar if they share one of their rarest names (the prefix filter of Xiao et
al., 2008), so only those names are used as bucket keys. Each bucket entry is compared with one leader,
which links near-duplicates in linear time; further comparisons are limited to pairs in different groups.

Layouts containing only common names skew the buckets without being similar. They are rebucketed
by signature (Arasu et al., 2006): names are hashed into eight parts, and two layouts that differ in
at most d names are equal once the right d parts are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.operators.bounded import hint_shuffle_join
from signalyard.operators.components import with_connected_component
from signalyard.workspace import materialize

BUCKET_TILE = 1_000
# A bucket is considered skewed if it contains at least this many distinct groups.
CROWDED_GROUPS = 32
SIGNATURE_PARTS = 8
PARITY_WORDS = [f"parity{word}" for word in range(4)]
_ENTRY_COLUMNS = ["layout", "size", "rest", *PARITY_WORDS]


def _is_similar(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    return 100 * overlap >= percent * (size + other_size - overlap)


def _buckets(layouts: DataFrame, percent: int) -> DataFrame:
    """Build the prefix index, with one entry per layout for each ``name`` among its rarest.

    ``rest`` counts the layout's names from this one on, which bounds its overlap with any layout
    that has none of its rarer names. Each name also flips one parity bit, so the Hamming distance between
    two layouts' bitmaps is a lower bound on the number of differing names (Sandes et al., 2020).
    """
    layout_names = layouts.select(
        "layout", F.size("names").alias("size"), F.explode("names").alias("name")
    )
    frequencies = layout_names.groupBy("name").agg(F.count("*").alias("frequency"))
    frequency_window = Window.partitionBy("layout").orderBy(F.desc("frequency"), "name")
    bit_mask = F.expr("shiftleft(1L, hash(name) & 63)")
    word_index = F.pmod(F.xxhash64("name"), F.lit(len(PARITY_WORDS)))
    parity_columns = [
        F.bit_xor(F.when(word_index == index, bit_mask).otherwise(0))
        .over(Window.partitionBy("layout"))
        .alias(name)
        for index, name in enumerate(PARITY_WORDS)
    ]
    return (
        layout_names.join(hint_shuffle_join(frequencies), "name")
        .select(
            "name",
            "layout",
            "size",
            F.row_number().over(frequency_window).alias("rest"),
            *parity_columns,
        )
        .filter(100 * F.col("rest") >= percent * F.col("size"))
    )


def _verified(candidates: DataFrame, layouts: DataFrame, percent: int) -> DataFrame:
    """Return the pairs that meet the similarity threshold. Each candidate is a bucket entry paired with ``other``."""
    other, size = F.col("other"), F.col("size")
    hamming_distance = sum(
        F.bit_count(F.col(word).bitwiseXOR(other[word])) for word in PARITY_WORDS
    )
    max_overlap = F.least(
        "rest", other["rest"], (size + other["size"] - hamming_distance) / 2
    )
    pairs = (
        candidates.filter(_is_similar(max_overlap, size, other["size"], percent))
        .filter(F.col("layout") != other["layout"])
        .select(
            F.least("layout", other["layout"]).alias("a"),
            F.greatest("layout", other["layout"]).alias("b"),
        )
        .distinct()
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            hint_shuffle_join(
                layouts.select("layout", "names").toDF(side, f"{side}_names")
            ),
            side,
        )
    overlap = F.size(F.array_intersect("a_names", "b_names"))
    return pairs.filter(
        _is_similar(overlap, F.size("a_names"), F.size("b_names"), percent)
    ).select("a", "b")


def _pair_with_leaders(buckets: DataFrame) -> DataFrame:
    """Pair each entry with its bucket's leader, the layout with the fewest names rarer than the bucket key."""
    n_rarer_names = F.col("size") - F.col("rest")
    leader = F.min_by(
        F.struct(*_ENTRY_COLUMNS), F.struct(n_rarer_names, "size", "layout")
    )
    return buckets.join(
        hint_shuffle_join(buckets.groupBy("name").agg(leader.alias("other"))), "name"
    )


def _compute_signatures(names: Column, n_excluded_parts: Column) -> Column:
    """Return one hash of ``names`` for each way of excluding ``n_excluded_parts`` of the parts."""
    masks = [
        [mask for mask in range(2**SIGNATURE_PARTS) if mask.bit_count() == count]
        for count in range(SIGNATURE_PARTS)
    ]

    def compute_signature(mask: Column) -> Column:
        included_names = F.filter(
            names,
            lambda name: F.getbit(mask, F.pmod(F.hash(name), F.lit(SIGNATURE_PARTS)))
            == 0,
        )
        return F.hex(F.xxhash64(mask, included_names))

    return F.transform(
        F.get(F.from_json(F.lit(str(masks)), "array<array<int>>"), n_excluded_parts),
        compute_signature,
    )


def _rebucket_by_signature(
    buckets: DataFrame, layouts: DataFrame, percent: int
) -> DataFrame:
    """Add entries keyed by signature, and flag with ``can_lead`` those that may be the smaller of a similar pair.

    Signature buckets replace skewed name buckets for all layouts small enough to use signatures.
    """

    def max_differing_names(size: Column) -> Column:
        return F.floor(size * (100 - percent) / percent).cast("int")

    size = F.col("size")
    bucket_skew = buckets.groupBy("name").agg(
        (F.count_distinct("group") >= CROWDED_GROUPS).alias("is_crowded")
    )
    entries = materialize(buckets.join(hint_shuffle_join(bucket_skew), "name"))
    # The smaller layout of a similar pair must also meet the threshold against a layout of its own size.
    can_lead = _is_similar(F.col("rest"), size, size, percent)
    uses_signatures = F.col("is_crowded") & (
        max_differing_names(size) < SIGNATURE_PARTS
    )
    by_name = entries.withColumn("can_lead", can_lead & ~uses_signatures)

    exclusion_counts = F.sequence(
        max_differing_names(F.ceil(size * percent / 100)), max_differing_names(size)
    )
    by_signature = (
        entries.filter("is_crowded")
        .groupBy("layout", "size", "group", *PARITY_WORDS)
        .agg(F.max(can_lead).alias("leads"))
        .join(hint_shuffle_join(layouts.select("layout", "names")), "layout")
        .withColumn("left_out", F.explode(exclusion_counts))
        .withColumn(
            "name", F.explode(_compute_signatures(F.col("names"), F.col("left_out")))
        )
        .withColumns(
            {
                "rest": size,
                "can_lead": F.col("leads")
                & (F.col("left_out") == max_differing_names(size)),
            }
        )
    )
    return DataFrame.union(
        *(
            df.select("name", *_ENTRY_COLUMNS, "group", "can_lead")
            for df in (by_name, by_signature)
        )
    )


def _pair_across_groups(buckets: DataFrame) -> DataFrame:
    """Pair entries from different groups within each bucket, salting the join into tiles of bounded size."""
    group_counts = buckets.groupBy("name", "group").count()
    bucket_stats = group_counts.groupBy("name").agg(
        F.max(F.struct("count", "group"))["group"].alias("crowd"),
        F.ceil(F.sum("count") / BUCKET_TILE).alias("tiles"),
    )
    entries = buckets.join(hint_shuffle_join(bucket_stats), "name")

    # Members of a bucket's largest group only probe the side that contains the other groups.
    in_largest_group = F.col("group") == F.col("crowd")
    probe_df = (
        entries.filter("can_lead")
        .withColumn(
            "side",
            F.explode(
                F.when(in_largest_group, F.lit([False])).otherwise(F.lit([False, True]))
            ),
        )
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    )
    index_df = entries.select(
        "name",
        in_largest_group.alias("side"),
        F.pmod(F.xxhash64("layout"), "tiles").alias("tile"),
        F.struct(*_ENTRY_COLUMNS, "group").alias("other"),
    )
    return probe_df.join(hint_shuffle_join(index_df), ["name", "side", "tile"]).filter(
        (F.col("group") != F.col("other.group"))
        & (F.col("size") <= F.col("other.size"))
    )


def cluster_layouts(channels: DataFrame, percent: int = 95) -> DataFrame:
    """Return ``file, family, n_files, n_layouts``, where ``family`` is the cluster's smallest file name.

    Two files are linked if the Jaccard similarity of their channel names is at least ``percent`` percent.
    A family is a connected component of the resulting graph.
    """
    files = channels.groupBy("file").agg(
        F.sort_array(F.collect_set("channel")).alias("names")
    )
    files = materialize(files.withColumn("digest", F.sha2(F.to_json("names"), 256)))
    layouts = materialize(
        files.groupBy("digest").agg(
            F.min("file").alias("layout"),
            F.first("names").alias("names"),
            F.count("*").alias("n_files"),
        )
    )
    buckets = materialize(_buckets(layouts, percent))

    leader_edges = materialize(_verified(_pair_with_leaders(buckets), layouts, percent))
    grouped = with_connected_component(buckets, leader_edges, "layout", "group")
    edges = leader_edges.union(
        _verified(
            _pair_across_groups(_rebucket_by_signature(grouped, layouts, percent)),
            layouts,
            percent,
        )
    )

    members = with_connected_component(layouts.drop("names"), edges, "layout", "family")
    family_sizes = members.groupBy("family").agg(
        F.sum("n_files").alias("n_files"), F.count("*").alias("n_layouts")
    )
    families = members.select("digest", "family").join(
        hint_shuffle_join(family_sizes), "family"
    )
    return files.join(hint_shuffle_join(families), "digest").select(
        "file", "family", "n_files", "n_layouts"
    )
