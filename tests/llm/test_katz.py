import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from signalyard.llm import katz, queries
from signalyard.llm.katz_storage import load_katz_model
from signalyard.llm.katz_training import train_katz_model
from signalyard.llm.ngram_tables import good_turing_discounts
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    read_stored_rows,
    split_words,
)
from tests.support.compare import assert_rows_equal

START, END, UNKNOWN = " start", " end", " unknown"


def tokens(text: str | None) -> list[str]:
    return [*split_words(text, lower=True), END]


class NaiveKatz:
    """Reference Katz backoff model that implements the textbook recursion with dictionaries."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for history, word in self.events(text):
                for start in range(order):
                    self.after[history[start:]][word] += 1
        self.n = Counter(
            (len(history), count)
            for history, word_counts in self.after.items()
            for count in word_counts.values()
        )
        self.context = cache(self.context)

    def events(self, text):
        padded = [START] * (self.order - 1) + tokens(text)
        return [
            (tuple(padded[i - self.order + 1 : i]), padded[i])
            for i in range(self.order - 1, len(padded))
        ]

    def discount(self, history_len: int, count: int) -> float:
        if count > 5 or self.n[history_len, 1] in (0, 6 * self.n[history_len, 6]):
            return 1
        cutoff_ratio = 6 * self.n[history_len, 6] / self.n[history_len, 1]
        factor = (
            (count + 1)
            * self.n[history_len, count + 1]
            / (count * self.n[history_len, count])
            - cutoff_ratio
        ) / (1 - cutoff_ratio)
        return factor if 0 < factor <= 1 else 1

    def context(self, history: tuple) -> tuple[dict, float]:
        word_counts = self.after[history]
        discounted_counts = {
            word: count * self.discount(len(history), count)
            for word, count in word_counts.items()
        }
        total = word_counts.total() + (discounted_counts == word_counts)
        lower_order_mass = (
            sum(self.probability(history[1:], word) for word in word_counts)
            if history
            else 0
        )
        return {word: count / total for word, count in discounted_counts.items()}, (
            1 - sum(discounted_counts.values()) / total
        ) / (1 - lower_order_mass)

    def probability(self, history: tuple, word: str) -> float:
        probabilities, backoff_weight = self.context(history)
        return probabilities.get(word) or backoff_weight * (
            self.probability(history[1:], word) if history else 1
        )

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(*ngram)) for ngram in self.events(text))

    def baseline(self, text: str | None) -> tuple:
        unigram_counts = self.after[()]
        text_tokens = tokens(text)
        total = unigram_counts.total()
        score = sum(
            math.log10((unigram_counts[token] + 1) / (total + len(unigram_counts) + 1))
            for token in text_tokens
        )
        return (
            len(text_tokens),
            sum(token in unigram_counts for token in text_tokens),
            total,
            score,
        )


def generate_texts(seed: int, count: int) -> list[str | None]:
    rng = random.Random(seed)
    return [
        *EDGE_CASE_TEXTS,
        *["always the same words"] * 9,
        *(random_text(rng, rng.randrange(60), 3000) for _ in range(count)),
    ]


def test_reference_model_probabilities_sum_to_one():
    model = NaiveKatz(generate_texts(1, 100), 3)
    for history in [
        (START, START),
        ("w1", "w1"),
        ("always", "the"),
        ("never", "w2"),
        ("never", "seen"),
    ]:
        total = sum(
            model.probability(history, word) for word in [*model.after[()], UNKNOWN]
        )
        assert total == pytest.approx(1, abs=1e-12)


def test_total_discount_equals_singleton_count():
    count_of_counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 55, 6: 40, 90: 3}
    discounts = good_turing_discounts(count_of_counts)
    assert sum(
        count * count_of_counts[count] * (1 - discounts[count]) for count in range(1, 6)
    ) == pytest.approx(count_of_counts[1])
    assert good_turing_discounts({}).tolist() == [1] * 7


@pytest.mark.parametrize("order, max_head", [(1, 0), (3, 20), (4, 3)])
def test_scores_match_reference_model(spark, monkeypatch, order, max_head):
    train_texts = generate_texts(1, 300)
    eval_texts = [
        *train_texts[:60],
        *generate_texts(2, 100),
        random_text(random.Random(3), 30_000, 3000),
    ]
    reference = NaiveKatz(train_texts, order)
    model = train_katz_model(
        spark.createDataFrame([(None, text) for text in train_texts], DOCS_SCHEMA),
        order,
        max_head=max_head,
    )
    docs = spark.createDataFrame(
        [(*row, 0.5, "s") for row in enumerate(eval_texts, -3)],
        f"{DOCS_SCHEMA}, score double, shard string",
    )
    if order == 3:  # simulate scoring a corpus far larger than the training corpus
        monkeypatch.setattr(katz, "SHARD_ROWS", 1000)
        monkeypatch.setattr(katz, "FORECAST_SHARE", 1.0)
        assert all(
            lanes.firsts.value[-1] > model.shards for lanes in model._lanes(docs)
        )
    assert_rows_equal(
        model.scores(docs),
        [(doc_id, reference.score(text)) for doc_id, text in enumerate(eval_texts, -3)],
    )
    assert_rows_equal(
        model.add_one_scores(docs),
        [
            (doc_id, *reference.baseline(text))
            for doc_id, text in enumerate(eval_texts, -3)
        ],
    )


def test_loaded_model_sums_scores_per_id_without_shuffling_its_tables(spark, tmp_path):
    reference = NaiveKatz(["a b", "b a a"], 2)
    train_katz_model(
        spark.createDataFrame([(1, "a b"), (1, "b a a")], DOCS_SCHEMA),
        2,
        f"{tmp_path}/it's here",
        max_head=1,
    )
    model = load_katz_model(spark, f"{tmp_path}/it's here")
    docs = spark.createDataFrame(
        [(1, "a b"), (1, "a b"), (None, "b"), (None, "c")], DOCS_SCHEMA
    )
    scores = model.scores(docs)
    assert (
        scores._jdf.queryExecution().executedPlan().toString().count("Bucketed: true")
        == 2
    )
    assert_rows_equal(
        scores,
        [
            (1, 2 * reference.score("a b")),
            (None, reference.score("b") + reference.score("c")),
        ],
    )
    assert (
        model.scores(docs.limit(0)).collect()
        == model.add_one_scores(docs.limit(0)).collect()
        == []
    )


def test_model_trained_on_empty_corpus_returns_zero_log_probability(spark):
    model = train_katz_model(spark.createDataFrame([], DOCS_SCHEMA), order=2)
    docs = spark.createDataFrame([(1, "a b")], DOCS_SCHEMA)
    assert_rows_equal(model.scores(docs), [(1, 0.0)])
    assert_rows_equal(model.add_one_scores(docs), [(1, 3, 0, 0, 0.0)])


def test_katz_scores(spark, corpus_dir):
    docs = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 7 == 2, text)
        for doc_id, text in read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    reference = NaiveKatz([text for _, held_out, text in docs if not held_out], 3)
    expected = [
        (doc_id, held_out, *reference.baseline(text), reference.score(text))
        for doc_id, held_out, text in docs
    ]
    assert_rows_equal(
        queries.katz_scores(spark, corpus_dir).drop("perplexity"), expected
    )
    assert sum(row[-1] - row[-2] for row in expected if row[1]) > 0
