import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from signalyard.llm import queries
from signalyard.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    read_stored_rows,
    split_words,
)
from tests.support.compare import assert_rows_equal

SOURCED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def naive_targets(
    sizes: dict, weights: dict, total_ratio: float, max_copies: int
) -> dict:
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        share = (total_ratio * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: max_copies * sizes[source]
            for source in uncapped
            if share * weights[source] > max_copies * sizes[source]
        }
        if not newly_capped:
            return capped | {source: share * weights[source] for source in uncapped}
        capped |= newly_capped
    return capped


def assert_near_targets(rows: list, docs: list[tuple]) -> None:
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    for row in rows:
        by_source[row.source].append(row)
    assert_rows_equal(
        [(row.doc_id, row.size) for row in rows],
        [(doc_id, len(split_words(text))) for doc_id, text, _ in docs],
    )

    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    for source, target in naive_targets(sizes, weights, 1.5, 2).items():
        source_rows = by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1
            for row in source_rows
            if row.size
        )


def test_meets_targets_with_edge_cases_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = [None, "", "B", "a", "é", *["hot"] * 4, "z"]
    docs = [
        (doc_id, "w " * rng.randrange(80), rng.choice(sources))
        for doc_id in range(1500)
    ]
    docs += [(2000 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs += [(None, "no id", "B"), (3000, None, "silent"), (3001, "w " * 20_000, "hot")]
    docs_df = spark.createDataFrame(
        [(*doc, "k", "s") for doc in docs],
        f"{SOURCED_DOCS_SCHEMA}, key string, SIZE string",
    )
    plan, repartitioned_plan = (
        plan_mix(df, assign_cyclic_weights(df, [5, 2, 1]), 1.5).collect()
        for df in (docs_df, docs_df.repartition(3))
    )
    assert_near_targets(plan, docs)
    assert Counter(plan) == Counter(repartitioned_plan)


def test_samples_documents_with_lowest_pareto_ranks(spark):
    sizes = {doc_id: (2, 60)[doc_id % 2] for doc_id in range(3000)}
    docs = spark.createDataFrame(
        [(doc_id, "w " * size, "s") for doc_id, size in sizes.items()],
        SOURCED_DOCS_SCHEMA,
    )
    plan_df = plan_mix(
        docs,
        spark.createDataFrame([("s", 1.0)], WEIGHTS_SCHEMA),
        total_ratio=1.3,
        seed=5,
    )
    rows = plan_df.withColumn("hash", F.xxhash64(F.lit(5), "doc_id")).collect()

    target_sample_size = 0.3 * sum(sizes.values())
    scale = target_sample_size / sum(size * math.log1p(size) for size in sizes.values())

    def pareto_rank(row) -> float:
        uniform = row.hash % 2**64 / 2**64
        inclusion_prob = scale * math.log1p(row.size)
        return uniform / (1 - uniform) / (inclusion_prob / (1 - inclusion_prob))

    rows.sort(key=pareto_rank)
    running_totals = accumulate(row.size for row in rows)
    assert [row.copies for row in rows] == [
        1 + (total - row.size / 2 <= target_sample_size)
        for row, total in zip(rows, running_totals)
    ]
    for size in (2, 60):
        sampled_fraction = (
            sum(row.copies - 1 for row in rows if row.size == size) / 1500
        )
        assert sampled_fraction == pytest.approx(scale * math.log1p(size), abs=0.03)


def test_upsampling_replicates_entire_rows(spark):
    rows = [
        (1, "a b", "x", 7),
        (1, "a b", "x", 7),
        (2, "c d", "unweighted", 8),
        (3, "e f", "zero", 9),
    ]
    docs = spark.createDataFrame(rows, f"{SOURCED_DOCS_SCHEMA}, copies int")
    weights = spark.createDataFrame(
        [("x", 1.0), ("x", None), ("zero", 0.0), ("absent", 9.0)], WEIGHTS_SCHEMA
    )
    assert_rows_equal(
        mix_sources(docs, weights, total_ratio=5, max_copies=3), rows[:1] * 6
    )
    assert mix_sources(docs.limit(0), weights).collect() == []


def test_pareto_mix(spark, corpus_dir):
    mixed_df = queries.pareto_mix(spark, corpus_dir)
    assert [dtype for _, dtype in mixed_df.dtypes[:5]] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "bigint",
    ]
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()
    assert_near_targets(
        mixed_df.collect(),
        read_stored_rows(corpus_dir, "documents", "doc_id", "text", "source"),
    )
