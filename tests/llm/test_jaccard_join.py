import random
from fractions import Fraction
from itertools import combinations

import pytest

from signalyard.llm import jaccard_join, queries
from signalyard.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    run_statement,
    split_words,
)
from tests.support.compare import assert_rows_equal, collect_rows


def shingles(text: str | None, width: int) -> frozenset:
    words = split_words(text, lower=True)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def naive_jaccard_pairs(
    shingle_sets: dict[int, frozenset], threshold: Fraction
) -> dict[tuple[int, int], float]:
    pairs = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    return {
        (a, b): overlap / union_size
        for a, b, overlap, union_size in pairs
        if overlap and overlap >= threshold * union_size
    }


def naive_connected_components(ids, edges) -> dict[int, int]:
    components = {doc_id: {doc_id} for doc_id in ids}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice([[], ["x"], [f"y{rng.random()}"]])
    return " ".join(words)


def corpus() -> list[tuple[int, str | None]]:
    """Build a corpus of exact duplicates, many near-duplicates, an edit chain, short texts and a pair at exactly 0.8."""
    rng = random.Random(7)
    base_text = random_text(rng, 60)
    edit_chain = [random_text(rng, 50)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        *[base_text] * 30,
        base_text.upper(),
        *edit_chain,
    ]
    texts += [apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(150)]
    texts += [random_text(rng, rng.randint(20, 60), vocabulary=4) for _ in range(120)]
    texts += [" ".join("abcdefghijkl"), " ".join("abcdefghij")]
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


def test_components_and_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_PIVOT_GROWTH", 12)
    monkeypatch.setattr(jaccard_join, "_TILE_MEMBERS", 16)
    shingle_sets = {doc_id: shingles(text, 3) for doc_id, text in corpus()}
    links = naive_jaccard_pairs(shingle_sets, Fraction(4, 5))
    component_ids = naive_connected_components(shingle_sets, links)
    class_ids = naive_connected_components(
        shingle_sets, [pair for pair, similarity in links.items() if similarity == 1]
    )
    assert 0.8 in links.values()

    join = JaccardJoin(
        spark.createDataFrame(corpus(), DOCS_SCHEMA),
        width=3,
        threshold=0.8,
        fragments=5,
    )
    assert_rows_equal(
        join.components(),
        [
            (
                doc_id,
                len(shingle_sets[doc_id]),
                component_ids[doc_id],
                class_ids[doc_id],
            )
            for doc_id in shingle_sets
        ],
    )
    assert_rows_equal(
        join.membership(),
        [
            (doc_id, len(shingle_sets[doc_id]), class_ids[doc_id])
            for doc_id in shingle_sets
        ],
    )
    inter_class_links = [
        (a, b, similarity)
        for (a, b), similarity in links.items()
        if (class_ids[a], class_ids[b]) == (a, b)
    ]
    assert_rows_equal(join.links(), inter_class_links)


def test_large_near_duplicate_cluster_is_not_expanded_into_all_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_links = JaccardJoin._links
    monkeypatch.setattr(
        JaccardJoin,
        "_links",
        lambda join, pairs: pair_counts.append(pairs.count())
        or original_links(join, pairs),
    )
    base_text = random_text(random.Random(1), 100)
    docs = spark.createDataFrame(
        [(doc_id, f"{base_text} own{doc_id}") for doc_id in range(2000)], DOCS_SCHEMA
    )
    assert_rows_equal(
        JaccardJoin(docs).components().select("component_id").distinct(), [(0,)]
    )
    assert sum(pair_counts) < 2000


def test_drop_near_duplicates_keeps_one_row_per_component_with_edge_case_rows(spark):
    long_text = random_text(random.Random(2), 150_000)
    rows = [
        (1, long_text),
        (2, long_text + " more"),
        (3, "a b"),
        (3, "a b"),
        (4, "A B"),
        (None, "no id"),
        (5, None),
        (6, None),
        (7, ""),
    ]
    docs = spark.createDataFrame(
        [(*row, 1, "r", "n") for row in rows],
        f"{DOCS_SCHEMA}, size int, row string, `a.b` string",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated,
        [
            (*row, 1, "r", "n")
            for row in [(1, long_text), (3, "a b"), (5, None), (6, None), (7, "")]
        ],
    )


def test_empty_input_has_no_components(spark):
    assert (
        JaccardJoin(spark.createDataFrame([], DOCS_SCHEMA)).components().collect() == []
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(spark.createDataFrame([], DOCS_SCHEMA), threshold=0)


def test_jaccard_components(spark, corpus_dir):
    actual = queries.jaccard_components(spark, corpus_dir)
    expected = run_statement("jaccard_components", corpus_dir)
    assert actual.dtypes == [(name, "bigint") for name in expected.column_names]
    assert_rows_equal(actual, collect_rows(expected))
