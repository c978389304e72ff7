import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from signalyard.llm import queries
from signalyard.llm.decision_list import (
    Condition,
    Rule,
    learn_decision_list,
    learn_quality_rules,
    evaluate_quality,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    read_stored_rows,
    split_words,
)
from tests.support.compare import assert_rows_equal

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def plain_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        base_failed,
    )


def test_statistics_match_reference_counts(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "x\n \n \nx\nx \n#*$%&|<>!",
        "ab c d e f a bc d e f",
        random_text(rng, 200_000, 50),
    ]
    texts += [
        random_text(rng, rng.randrange(80), 5).replace("w4", "\n") for _ in range(200)
    ]
    texts += [
        " ".join([*"abcde", *map(str, range(length)), *"abcde"]) for length in (39, 40)
    ]
    docs = spark.createDataFrame(
        [(None, text, "x") for text in texts], f"{DOCS_SCHEMA}, n_words string"
    )
    quality_df = docs.select(F.inline(F.array(evaluate_quality("text", []))))
    assert_rows_equal(
        quality_df.select(*COUNT_COLUMNS, "kept"),
        [(*counts, not counts[-1]) for counts in map(plain_counts, texts)],
    )


def test_sequential_covering_recovers_two_rules_despite_label_noise():
    rng = np.random.default_rng(2)

    def make_examples(count):
        features = {name: rng.random(count) for name in "abcd"}
        return features, (features["a"] > 0.7) & (features["b"] <= 0.4) | (
            features["c"] > 0.9
        )

    features, is_low_quality = make_examples(4000)
    rules = learn_decision_list(features, is_low_quality ^ (rng.random(4000) < 0.03))
    features, is_low_quality = make_examples(4000)
    assert (
        np.any([rule.holds(features) for rule in rules], axis=0) == is_low_quality
    ).mean() > 0.99
    assert len(rules) <= 4 and max(len(rule.conditions) for rule in rules[:2]) <= 3


def test_learns_no_rules_from_single_class_or_constant_feature():
    for is_low_quality in (np.zeros(30, bool), np.ones(30, bool)):
        assert learn_decision_list({"a": np.arange(30.0)}, is_low_quality) == []
    assert learn_decision_list({"a": np.ones(30)}, np.arange(30) < 15) == []


def test_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition("symbols_per_word", True, 0.5),)),
        Rule((Condition("n_words", False, 12),)),
    ]
    texts = [
        " ".join(f"{prefix}{i}" for i in range(length))
        for prefix, length in [("#", 12), ("", 12), ("", 13)]
    ]
    quality_df = spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA).select(
        "doc_id", evaluate_quality("text", rules).alias("v")
    )
    expected = [
        (0, "symbols_per_word > 0.5", False),
        (1, "n_words <= 12", False),
        (2, None, True),
    ]
    assert_rows_equal(quality_df.select("doc_id", "v.rule", "v.kept"), expected)


def test_learns_no_rules_from_null_or_duplicate_labels_or_empty_tables(spark):
    docs = spark.createDataFrame(
        [(1, "#"), (1, "#"), (1, "#"), (2, None), (None, "b")], DOCS_SCHEMA
    )
    labels = spark.createDataFrame(
        [(1, 0), (1, 0), (2, 1), (2, None), (None, 0), (9, 0)],
        "doc_id long, quality int",
    )
    assert (
        learn_quality_rules(docs, labels)
        == learn_quality_rules(docs.limit(0), labels.limit(0))
        == []
    )


def test_rules_generalise_to_held_out_labels(spark, corpus_dir):
    docs, labels = (
        queries.read(spark, corpus_dir, table) for table in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.filter("doc_id % 3 > 0"))
    held_out_df = docs.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    is_correct = evaluate_quality("text", rules).kept == (F.col("quality") == 1)
    assert held_out_df.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.94


def test_quality_verdicts(spark, corpus_dir):
    quality_df = queries.quality_verdicts(spark, corpus_dir)
    plan = quality_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    expected = [
        (doc_id, *plain_counts(text))
        for doc_id, text in read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    assert_rows_equal(quality_df.select("doc_id", *COUNT_COLUMNS), expected)
    assert_rows_equal(
        quality_df.select("base_failed", "kept").distinct(),
        [(True, False), (False, False), (False, True)],
    )
