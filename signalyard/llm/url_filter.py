"""URL filtering with a curated allow/block list and association rules mined from labelled URLs.

Spark's FP-growth finds frequent token itemsets among blocked URLs. Each itemset is then counted over
all labelled URLs and becomes a rule if it meets the support and confidence thresholds and no subset of
it is already a rule. Rules are matched through an inverted index from token to rules, so each URL is
checked only against rules that share a token with it, without a shuffle.

FP-growth enumerates every subset of a frequent basket, so baskets are first pruned without losing rules:
tokens that are rules on their own are removed, and tokens that occur in exactly the same URLs are collapsed
into one representative. If long baskets remain, level-wise Apriori is used instead and yields the same rules.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.arrays import to_list_array, broadcast
from signalyard.llm.columns import ascii_lower, let, null_to_empty
from signalyard.operators.bounded import collect_bounded, broadcast_if_small
from signalyard.workspace import materialize

ALLOW, BLOCK = "allow", "block"
MAX_CANDIDATES = 1_000_000
# Maximum basket size for FP-growth. This only selects the algorithm and never affects the mined rules.
FP_GROWTH_MAX_TOKENS = 10

_HOST_PATH_QUERY_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


class ListedRule(NamedTuple):
    """Allows or blocks URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class MinedRule(NamedTuple):
    """Blocks URLs that contain all ``tokens``. ``support`` is the fraction of blocked examples that match."""

    tokens: tuple[str, ...]
    support: float
    confidence: float


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(
        F.regexp_extract(null_to_empty(url), _HOST_PATH_QUERY_PATTERN, 1)
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL is null or lacks ``://``."""
    return F.regexp_extract(null_to_empty(url), _HOST_PATH_QUERY_PATTERN, 2)


def url_tokens(url: Column | str) -> Column:
    """Tokenize a URL into distinct lowercased letter runs, prefixed with their URL component, e.g. ``path:de``."""
    query = F.regexp_extract(null_to_empty(url), _HOST_PATH_QUERY_PATTERN, 3)

    def tokenize(prefix: str, component: Column) -> Column:
        words = F.regexp_extract_all(ascii_lower(component), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    tokens = F.concat(
        tokenize("host", url_host(url)),
        tokenize("path", url_path(url)),
        tokenize("query", query),
    )
    return F.sort_array(F.array_distinct(tokens))


def match_listed_rule(url: Column | str, listed_rules: Sequence[ListedRule]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null. Block rules win ties."""

    def find_longest_match(parts: Column) -> Column:
        decision = F.when(
            F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
        )
        for verdict, host, path in sorted(
            listed_rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
        ):
            is_match = parts[0].endswith(f".{host}") & parts[1].startswith(path)
            decision = decision.when(
                is_match,
                F.struct(
                    F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")
                ),
            )
        return decision

    return let(
        F.array(F.concat(F.lit("."), url_host(url)), url_path(url)), find_longest_match
    )


class InvertedIndex:
    """Maps each token to the indices of the token sets that contain it."""

    def __init__(self, token_sets: Sequence[Sequence[str]]):
        postings = defaultdict(list)
        for set_id, tokens in enumerate(token_sets):
            for token in tokens:
                postings[token].append(set_id)
        self._tokens = pa.array(postings.keys(), pa.string())
        self._postings = pa.array(postings.values(), pa.list_(pa.int32()))
        self._sizes = np.array([len(tokens) for tokens in token_sets] or [1])

    def contained(self, token_lists: pa.ListArray) -> pa.ListArray:
        """For each list of distinct tokens, return the sorted indices of the token sets it fully contains."""
        postings = self._postings.take(pc.index_in(token_lists.flatten(), self._tokens))
        rows = (
            token_lists.value_parent_indices()
            .take(postings.value_parent_indices())
            .to_numpy()
        )
        pairs, hit_counts = np.unique(
            rows * len(self._sizes) + postings.flatten().to_numpy(), return_counts=True
        )
        rows, set_ids = np.divmod(pairs, len(self._sizes))
        is_subset = hit_counts == self._sizes[set_ids]
        return to_list_array(
            set_ids[is_subset].astype(np.int32),
            np.bincount(rows[is_subset], minlength=len(token_lists)),
        )


def _match_token_sets(
    spark: SparkSession, tokens: Column | str, token_sets: Sequence[Sequence[str]]
) -> Column:
    index = broadcast(spark, InvertedIndex(token_sets))
    chunk_size = 1 + 2_000_000 // (
        1 + len(token_sets)
    )  # Limit each chunk of URLs to a few million postings

    @F.arrow_udf("array<int>")
    def find_matching_sets(token_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                index.value.contained(token_lists[i : i + chunk_size])
                for i in range(0, len(token_lists), chunk_size)
            ]
        )

    return find_matching_sets(tokens)


def _meets_min_confidence(min_confidence: float) -> Column:
    return F.col("n_blocked") / F.col("n") >= min_confidence


def _find_frequent_tokens(example_tokens: DataFrame, min_count: float) -> DataFrame:
    """Group frequent tokens that occur in the same examples into a representative ``token``, all ``alike``, and counts."""
    counts = example_tokens.groupBy("token").agg(
        F.count_if("blocked").alias("n_blocked"),
        F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("example")).alias("holders"),
    )
    groups = counts.filter(F.col("n_blocked") >= min_count).groupBy(
        "n_blocked", "n", "holders"
    )
    return groups.agg(
        F.min("token").alias("token"), F.collect_list("token").alias("alike")
    ).drop("holders")


def _mine_itemsets_fp_growth(
    baskets: DataFrame, min_count: float, max_tokens: int
) -> list[tuple]:
    """Return the frequent itemsets of two or more tokens, with their blocked and total example counts."""
    blocked = baskets.filter("blocked")
    if (n_baskets := blocked.count()) < min_count:
        return []
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / n_baskets).fit(blocked).freqItemsets
    )
    candidates_df = itemsets.filter(F.size("items").between(2, max_tokens)).select(
        F.sort_array("items")
    )
    candidates = [
        tuple(row[0])
        for row in collect_bounded(
            candidates_df, MAX_CANDIDATES, "The list of frequent token sets"
        )
    ]

    matches = baskets.select(
        "blocked",
        F.explode(_match_token_sets(baskets.sparkSession, "items", candidates)).alias(
            "set"
        ),
    )
    counts = matches.groupBy("set").agg(F.count_if("blocked"), F.count("*")).collect()
    return [(candidates[set_id], n_blocked, n) for set_id, n_blocked, n in counts]


def _mine_itemsets_apriori(
    baskets: DataFrame,
    low_confidence: DataFrame,
    min_count: float,
    min_confidence: float,
    max_tokens: int,
) -> list[tuple]:
    """Return the itemsets of two or more ``low_confidence`` tokens that are rules, with blocked and total counts.

    An itemset is extended only if it is frequent, not yet a rule, and covers fewer examples than each of its
    subsets. Otherwise none of its supersets can be a non-redundant rule.
    """
    basket_counts = baskets.groupBy("items").agg(
        F.count_if("blocked").alias("n_blocked"), F.count("*").alias("n")
    )
    repartitioned = materialize(
        basket_counts.repartition(baskets.sparkSession.sparkContext.defaultParallelism)
    )
    candidates = repartitioned.select(
        "*", F.posexplode("items").alias("at", "token")
    ).withColumn("tokens", F.array("token"))
    low_confidence = low_confidence.select(F.array("token").alias("tokens"), "n")
    rules = []
    for size in range(2, max_tokens + 1):
        next_tokens = F.posexplode(
            F.slice("items", F.col("at") + 2, F.size("items"))
        ).alias("step", "token")
        extension_cols = {
            "at": F.col("at") + F.col("step") + 1,
            "tokens": F.array_append("tokens", F.col("token")),
        }
        candidates = (
            candidates.drop("token", "step")
            .select("*", next_tokens)
            .withColumns(extension_cols)
        )
        counts = candidates.groupBy("tokens").agg(
            F.sum("n_blocked").alias("n_blocked"), F.sum("n").alias("n")
        )

        subsets = F.explode(
            F.transform("tokens", lambda token: F.array_remove("tokens", token))
        )
        frequent = counts.filter(F.col("n_blocked") >= min_count).withColumn(
            "part", subsets
        )
        more_selective = frequent.join(
            broadcast_if_small(low_confidence.toDF("part", "n_part")), "part"
        ).filter("n < n_part")
        itemsets = materialize(
            more_selective.groupBy(counts.columns)
            .count()
            .filter(F.col("count") == size)
            .drop("count")
        )

        rules += collect_bounded(
            itemsets.filter(_meets_min_confidence(min_confidence)),
            MAX_CANDIDATES,
            "The list of rules",
        )
        low_confidence = itemsets.filter(~_meets_min_confidence(min_confidence)).select(
            "tokens", "n"
        )
        if size == max_tokens or low_confidence.isEmpty():
            break
        candidates = candidates.join(
            broadcast_if_small(low_confidence.select("tokens")), "tokens", "left_semi"
        )
    return rules


def _drop_redundant_rules(rules: list[MinedRule]) -> list[MinedRule]:
    """Drop supersets of other rules, which already block the same URLs, and sort by descending confidence."""
    itemsets = {rule.tokens for rule in rules}

    def is_minimal(tokens: tuple[str, ...]) -> bool:
        return not any(
            subset in itemsets
            for size in range(1, len(tokens))
            for subset in combinations(tokens, size)
        )

    minimal_rules = (rule for rule in rules if is_minimal(rule.tokens))
    return sorted(
        minimal_rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.02,
    min_confidence: float = 0.95,
    min_examples: int = 10,
    max_tokens: int = 3,
) -> list[MinedRule]:
    """Mine block rules of up to ``max_tokens`` tokens from all rows of ``labelled`` (url, blocked).

    A rule must cover at least a ``min_support`` fraction and at least ``min_examples`` of the blocked examples,
    and at least ``min_confidence`` of the examples it covers must be blocked. Every qualifying itemset is found,
    however many tokens a URL has, unless one of its subsets is already a rule. Rows with nulls are ignored,
    and examples are deduplicated on (url, blocked). Returns no rules if there are no blocked examples.
    """
    deduplicated = (
        labelled.select("url", F.col("blocked").cast("boolean")).dropna().distinct()
    )
    with_ids = deduplicated.select(
        F.monotonically_increasing_id(), "blocked", url_tokens("url")
    )
    examples = materialize(with_ids.toDF("example", "blocked", "tokens"))
    n_blocked = examples.filter("blocked").count()
    min_count = max(min_support * n_blocked, min_examples, 1)

    example_tokens = examples.select(
        "example", "blocked", F.explode("tokens").alias("token")
    )
    frequent = materialize(_find_frequent_tokens(example_tokens, min_count))
    groups = collect_bounded(frequent, MAX_CANDIDATES, "The list of frequent tokens")
    counts = [((group.token,), group.n_blocked, group.n) for group in groups]

    low_confidence = frequent.filter(~_meets_min_confidence(min_confidence))
    per_example = example_tokens.join(
        broadcast_if_small(low_confidence.select("token")), "token"
    ).groupBy("example", "blocked")
    baskets = materialize(
        per_example.agg(F.sort_array(F.collect_list("token")).alias("items"))
    )
    if baskets.filter(
        F.col("blocked") & (F.size("items") > FP_GROWTH_MAX_TOKENS)
    ).isEmpty():
        counts += _mine_itemsets_fp_growth(baskets, min_count, max_tokens)
    else:
        counts += _mine_itemsets_apriori(
            baskets, low_confidence, min_count, min_confidence, max_tokens
        )

    equivalent_tokens = {group.token: group.alike for group in groups}
    rules = [
        MinedRule(
            tuple(sorted(tokens)),
            blocked_count / n_blocked,
            blocked_count / total_count,
        )
        for itemset, blocked_count, total_count in counts
        if blocked_count >= min_count and blocked_count / total_count >= min_confidence
        for tokens in product(
            *(equivalent_tokens[representative] for representative in itemset)
        )
    ]
    return _drop_redundant_rules(rules)


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: Sequence[MinedRule],
) -> DataFrame:
    """Add host, path, rule (matching listed rule), mined_rule (highest-confidence match) and verdict to ``pages``.

    Listed rules take precedence. Otherwise a ``url`` is blocked if a mined rule matches and allowed if not.
    Nulls and URLs without ``://`` are allowed. Rows are classified independently on the full URL, so duplicates
    get the same result. Existing columns with these five names are overwritten. Empty input gives empty output.
    """
    decision = match_listed_rule("url", listed_rules)
    best_rule_index = F.get(
        _match_token_sets(
            pages.sparkSession, url_tokens("url"), [rule.tokens for rule in mined_rules]
        ),
        0,
    )
    mined_rule = F.get(
        F.split(F.lit("\n".join(" ".join(rule.tokens) for rule in mined_rules)), "\n"),
        best_rule_index,
    )
    verdict = F.coalesce(
        decision.verdict, F.when(best_rule_index.isNotNull(), BLOCK).otherwise(ALLOW)
    )
    url_parts = {"host": url_host("url"), "path": url_path("url")}
    return pages.withColumns(
        url_parts
        | {"rule": decision.rule, "mined_rule": mined_rule, "verdict": verdict}
    )
