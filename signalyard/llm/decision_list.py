"""Learn quality rules from labels as an interpretable decision list that Spark can evaluate.

Training uses sequential covering with incremental reduced-error pruning (Fürnkranz and Widmer, 1994;
Cohen, 1995): grow a conjunction of thresholds on two thirds of the examples, prune it on the
rest, remove the examples that it covers, and repeat. The result is a single ``CASE WHEN`` expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.columns import let
from signalyard.llm.sampling import sample_labelled_docs
from signalyard.llm.text_statistics import quality_features, text_statistics

Features = dict[str, np.ndarray] | dict[str, Column]


class BaseThresholds(NamedTuple):
    """Fixed thresholds applied before any learned rule."""

    min_words: int = 10
    max_repeat_percent: int = 20

    def fails(self, stats: Column) -> Column:
        too_repetitive = (
            100 * stats.n_repeat_words > self.max_repeat_percent * stats.n_words
        )
        return (stats.n_words < self.min_words) | too_repetitive


class Condition(NamedTuple):
    """A comparison (``>`` or ``<=``) of one feature against a threshold."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A rule that rejects documents matching all of its conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Features) -> np.ndarray | Column:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def _find_best_condition(
    features: Features, is_bad: np.ndarray, rows: np.ndarray
) -> Condition | None:
    """Return the condition with the highest FOIL gain on ``rows``. Ties go to the first one found."""
    best_condition = None
    best_gain = 1e-9
    prior = is_bad[rows].mean()
    for name, values in features.items():
        unique_values, value_indices, value_counts = np.unique(
            values[rows], return_inverse=True, return_counts=True
        )
        n_below = np.cumsum(value_counts)[:-1]
        n_bad_below = np.cumsum(np.bincount(value_indices, is_bad[rows]))[:-1]
        split_counts = {
            False: (n_below, n_bad_below),
            True: (rows.sum() - n_below, is_bad[rows].sum() - n_bad_below),
        }
        for above, (n_covered, n_bad) in split_counts.items():
            gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / prior)
            if gains.max(initial=0) > best_gain:
                split = gains.argmax()
                best_condition = Condition(
                    name, above, float(unique_values[split : split + 2].mean())
                )
                best_gain = gains[split]
    return best_condition


def _grow_rule(
    features: Features, is_bad: np.ndarray, rows: np.ndarray
) -> list[Condition]:
    """Greedily add conditions until only bad examples are covered or no condition has a positive gain."""
    conditions = []
    while is_bad[rows].any() and (
        condition := _find_best_condition(features, is_bad, rows)
    ):
        conditions.append(condition)
        rows = rows & condition.holds(features)
    return conditions


def _prune_rule(
    conditions: list[Condition],
    features: Features,
    is_bad: np.ndarray,
    rows: np.ndarray,
) -> Rule:
    """Return the prefix of ``conditions`` with the fewest errors on ``rows``. Ties go to the shortest rule."""
    candidates = (
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    )
    return min(
        candidates,
        key=lambda rule: np.count_nonzero((rule.holds(features) != is_bad)[rows]),
    )


def learn_decision_list(
    features: dict[str, np.ndarray], is_bad: np.ndarray, min_covered: int = 3
) -> list[Rule]:
    """Learn rules that match the examples flagged by ``is_bad``. The examples must be in random order.

    Training stops at the first rule that covers fewer than ``min_covered`` bad examples, or that
    covers no more bad than good examples in the holdout set.
    """
    remaining = np.ones(len(is_bad), bool)
    holdout = np.zeros(len(is_bad), bool)
    rules = []
    while True:
        for class_mask in (remaining & is_bad, remaining & ~is_bad):
            holdout[class_mask] = np.arange(class_mask.sum()) % 3 == 2
        conditions = _grow_rule(features, is_bad, remaining & ~holdout)
        if not conditions:
            return rules
        rule = _prune_rule(conditions, features, is_bad, remaining & holdout)
        covered = remaining & rule.holds(features)
        holdout_labels = is_bad[covered & holdout]
        if is_bad[covered].sum() < min_covered or 2 * holdout_labels.sum() <= len(
            holdout_labels
        ):
            return rules
        rules.append(rule)
        remaining &= ~covered


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    base: BaseThresholds = BaseThresholds(),
) -> list[Rule]:
    """Learn rules that reject the ``docs`` (doc_id, text) whose ``labels`` (doc_id, quality) are 0.

    Statistics for at most ``max_examples`` labelled documents, sampled by hash, are collected to the driver.
    Documents that fail the ``base`` thresholds are excluded: they are already rejected and would inflate rule precision.
    Rows with a null id or label are ignored, and duplicate ids count once.
    No rules are returned unless there are both good and bad examples.
    """
    features = quality_features(F.col("statistics"))
    sample = sample_labelled_docs(
        docs, labels.select("doc_id", F.col("quality").alias("label")), max_examples
    )
    sample_stats = sample.select(
        "doc_id", "label", text_statistics("text").alias("statistics")
    )
    examples = sample_stats.groupBy("doc_id", "label").agg(
        F.min("statistics").alias("statistics")
    )
    train_examples = examples.filter(~base.fails(F.col("statistics")))
    rows = sorted(
        train_examples.select(
            F.xxhash64("doc_id"), F.col("label") == 0, *features.values()
        ).collect()
    )
    is_bad, *feature_values = (
        np.array([row[1:] for row in rows], float).reshape(-1, 1 + len(features)).T
    )
    return learn_decision_list(dict(zip(features, feature_values)), is_bad.astype(bool))


def first_matching_rule(rules: list[Rule], features: dict[str, Column]) -> Column:
    """Build a ``CASE WHEN`` expression giving the description of the first matching rule, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def evaluate_quality(
    text: Column | str, rules: list[Rule], base: BaseThresholds = BaseThresholds()
) -> Column:
    """Return the ``text_statistics`` struct extended with ``base_failed``, ``rule`` (the first match) and ``kept``.

    A text fails the base thresholds if it has too few words, which includes null and empty texts, or too
    many repeated words. It is kept if it passes them and no rule matches.
    The result depends only on the row's full text, so duplicate rows get the same result and other columns are ignored.
    """

    def add_quality_fields(stats: Column) -> Column:
        base_failed = base.fails(stats)
        rule = first_matching_rule(rules, quality_features(stats))
        is_kept = ~base_failed & rule.isNull()
        return (
            stats.withField("base_failed", base_failed)
            .withField("rule", rule)
            .withField("kept", is_kept)
        )

    return let(text_statistics(text), add_quality_fields)
