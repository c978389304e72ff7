"""Tests for connected components, and for the layout clustering and interval joins that avoid a cross join."""

import random
from itertools import combinations

import pytest

from signalyard.operators import layouts
from signalyard.operators.components import with_connected_component
from signalyard.operators.intervals import (
    find_overlapping_pairs,
    add_event_window_stats,
)
from tests.support.compare import assert_rows_equal


def naive_connected_components(nodes, edges) -> dict:
    members = {node: {node} for node in nodes}
    for a, b in edges:
        if members[a] is not members[b]:
            merged = members[a] | members[b]
            members.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in members.items()}


@pytest.fixture
def tiny_batches(spark):
    """Shrink Arrow batches so that a task sees only a small part of the graph at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_components_of_long_chain_star_and_isolated_nodes(spark, tiny_batches):
    nodes = [f"n{index:04d}" for index in range(600)]
    random.Random(5).shuffle(nodes)
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *[(nodes[300], node) for node in nodes[300:550]],
        (nodes[1], nodes[0]),
    ]
    graph_dfs = spark.createDataFrame(zip(nodes), "id string"), spark.createDataFrame(
        edges, "a string, b string"
    )
    assert_rows_equal(
        with_connected_component(*graph_dfs, "id", "component"),
        naive_connected_components(nodes, edges).items(),
    )


@pytest.mark.parametrize("percent", [95, 80])
def test_layout_clustering_matches_brute_force(spark, monkeypatch, percent):
    monkeypatch.setattr(layouts, "BUCKET_TILE", 5)
    monkeypatch.setattr(layouts, "CROWDED_GROUPS", 4)
    rng = random.Random(percent)
    channel_sets = [
        frozenset(range(1000, 1000 + size)) for size in (1, 1, 2, 17, 19, 20)
    ]
    channel_sets += [
        frozenset(range(2000 + shift, 2039 + shift)) for shift in range(12)
    ]
    channel_sets += [
        frozenset([*range(3000, 3045), 4000 + extra]) for extra in range(30)
    ]
    for size, drop_limit in [(22, 4), (45, 7), (130, 16)]:
        dropped = [
            rng.sample(range(2 * drop_limit), rng.randrange(drop_limit))
            for _ in range(70)
        ]
        channel_sets += [frozenset(range(size)).difference(names) for names in dropped]
    files = {f"f{rng.random()}": names for names in channel_sets}

    def meets_jaccard_threshold(a, b):
        return 100 * len(files[a] & files[b]) >= percent * len(files[a] | files[b])

    edges = [pair for pair in combinations(files, 2) if meets_jaccard_threshold(*pair)]
    cluster_ids = naive_connected_components(files, edges)
    expected = []
    for file in files:
        member_layouts = [
            names
            for other, names in files.items()
            if cluster_ids[other] == cluster_ids[file]
        ]
        expected.append(
            (file, cluster_ids[file], len(member_layouts), len(set(member_layouts)))
        )
    rows = [(file, str(name)) for file in files for name in files[file]]
    channels_df = spark.createDataFrame(rows, "file string, channel string")
    assert_rows_equal(layouts.cluster_layouts(channels_df, percent), expected)


def test_dissimilar_layouts_with_common_channels_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    candidate_counts = []
    original_verified = layouts._verified
    monkeypatch.setattr(
        layouts,
        "_verified",
        lambda pairs_df, *args: candidate_counts.append(pairs_df.count())
        or original_verified(pairs_df, *args),
    )
    channels_df = spark.range(3000 * 70).selectExpr(
        "string(id div 70) file", "string(id % 70) channel", "pmod(hash(id), 3) lot"
    )
    assert (
        layouts.cluster_layouts(channels_df.filter("lot > 0"))
        .filter("n_files = 1")
        .count()
        == 3000
    )
    assert sum(candidate_counts) < 5 * 3000


def test_finds_interval_overlaps_across_orders_of_magnitude(spark):
    rng = random.Random(7)
    starts = [
        rng.choice([-1, 1]) * rng.randrange(10 ** rng.randrange(1, 14))
        for _ in range(150)
    ]
    ranges = [
        (start, start + rng.randrange(10 ** rng.randrange(15))) for start in starts
    ]
    ranges += [
        (0, 5),
        (0, 5),
        (5, 9),
        (3, 3),
        (-(2**21), 0),
        (0, 2**21),
        (2**21 - 1, 2**24),
    ]
    intervals = [
        (f"f{index:03d}", "ab"[index % 5 == 0], *bounds)
        for index, bounds in enumerate(ranges, 1)
    ]
    intersections = [
        (a[1], a[0], b[0], max(a[2], b[2]), min(a[3], b[3]))
        for a, b in combinations(intervals, 2)
        if a[1] == b[1]
    ]
    overlaps_df = find_overlapping_pairs(
        spark.createDataFrame(
            intervals, "file string, vehicle string, start long, end long"
        )
    )
    assert_rows_equal(
        overlaps_df, [pair for pair in intersections if pair[3] < pair[4]]
    )


def test_event_window_bounds_are_inclusive(spark):
    readings = [
        ("a", micros, float(micros % 7))
        for micros in range(-30, 30)
        if micros % 4 and not 0 < micros < 14
    ]
    events = [(vehicle, micros) for vehicle in "ab" for micros in range(-40, 40)]
    expected = []
    for vehicle, micros in events:
        in_window = [
            value
            for vehicle_id, ts, value in readings
            if vehicle_id == vehicle and abs(ts - micros) <= 5
        ]
        stats = (
            (min(in_window), max(in_window), sum(in_window) / len(in_window))
            if in_window
            else (None, None, None)
        )
        expected.append((vehicle, micros, len(in_window), *stats))
    series_df = spark.createDataFrame(
        readings, "vehicle string, micros long, reading double"
    )
    assert_rows_equal(
        add_event_window_stats(
            spark.createDataFrame(events, "vehicle string, micros long"), series_df, 5
        ),
        expected,
    )
