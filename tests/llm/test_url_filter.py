import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from signalyard.llm import queries
from signalyard.llm.url_filter import (
    InvertedIndex,
    MinedRule,
    classify_urls,
    mine_rules,
)
from tests.llm.support import read_stored_rows
from tests.support.compare import assert_rows_equal

# All URLs are synthetic.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://EXAMPLE.org/es/x?a=b://c#d",
    "x://org/",
]
EDGE_CASE_URLS += [
    "http://badexample.org/es/",
    "http://a.example.org/en/12",
    "http://example.org/ES/",
    "http://É.com/de/\nx",
]
EDGE_CASE_URLS += [
    "http://a.com:80/de/",
    "http://a.com?/de/",
    "http://telecom/de/",
    "http://a.net/" + "long/" * 50_000,
]


def naive_match_url(url: str | None) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path
    matching_rules = [
        rule
        for rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return host, path, rule and rule.host + rule.path, rule and rule.verdict


def test_explicit_rules_take_precedence_over_mined_rules(spark):
    mined_rules = [
        MinedRule(("host:net", "path:long"), 1, 1),
        MinedRule(("host:org", "query:bets"), 1, 1),
    ]
    urls = [
        *EDGE_CASE_URLS,
        *EDGE_CASE_URLS[:6],
        "http://a.org/?bets",
        "http://org.net/?BETS=1",
    ]
    pages = spark.createDataFrame(
        [(url, 1, 2) for url in urls], "url string, host int, Verdict int"
    )
    classified_df = classify_urls(pages, queries.URL_RULES, mined_rules).select(
        "host", "path", "rule", "verdict"
    )
    mined_verdicts = {EDGE_CASE_URLS[-1]: "block", urls[-1]: "block"}
    assert_rows_equal(
        classified_df,
        [
            (
                *naive_match_url(url)[:3],
                naive_match_url(url)[3] or mined_verdicts.get(url, "allow"),
            )
            for url in urls
        ],
    )
    assert_rows_equal(
        classify_urls(pages, [], []).select("rule", "mined_rule", "verdict").distinct(),
        [(None, None, "allow")],
    )
    assert classify_urls(pages.limit(0), queries.URL_RULES, mined_rules).collect() == []


def test_inverted_index_returns_exactly_the_contained_itemsets():
    rng = random.Random(1)
    itemsets, urls = (
        [rng.sample("abcdefgh", rng.randint(min_size, 4)) for _ in range(80)]
        for min_size in (1, 0)
    )
    expected = [
        [i for i, tokens in enumerate(itemsets) if set(tokens) <= set(url)]
        for url in urls
    ]
    assert (
        InvertedIndex(itemsets).contained(pa.array(urls)[5:]).to_pylist()
        == expected[5:]
    )


def test_mined_rules_match_brute_force(spark):
    rng = random.Random(2)
    vocabulary = ["bets", "free", "news", "pills", "shop", "tips"]
    baskets = [set(rng.sample(vocabulary, 3)) for _ in range(600)]
    labels = [
        ("pills" in basket or {"free", "bets"} <= basket) != (rng.random() < 0.01)
        for basket in baskets
    ]
    rows = [
        (f"://{i}/{'-'.join(basket)}", label)
        for i, (basket, label) in enumerate(zip(baskets, labels))
    ]

    expected = []
    for tokens in (
        tokens for size in (1, 2, 3) for tokens in combinations(vocabulary, size)
    ):
        covered = [
            label for basket, label in zip(baskets, labels) if basket >= set(tokens)
        ]
        is_minimal = not any(
            set(tokens) > set(rule_tokens) for rule_tokens, *_ in expected
        )
        if is_minimal and sum(covered) >= 10 and sum(covered) / len(covered) >= 0.95:
            expected.append(
                (tokens, sum(covered) / sum(labels), sum(covered) / len(covered))
            )

    labelled_df = spark.createDataFrame(
        [*rows, *rows[:50], (None, True), ("://x/news", None)],
        "url string, blocked boolean",
    )
    assert_rows_equal(
        mine_rules(labelled_df),
        [
            (tuple(f"path:{token}" for token in tokens), *metrics)
            for tokens, *metrics in expected
        ],
    )
    assert {tokens for tokens, *_ in expected} == {("pills",), ("bets", "free")}
    assert mine_rules(labelled_df.limit(0)) == []


def test_co_occurring_tokens_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    rows = [(f"://h/{path}/{i}", True) for i in range(50)] + [
        (f"://h/{i}", False) for i in range(50)
    ]
    rules = mine_rules(spark.createDataFrame(rows, "url string, blocked boolean"))
    assert len(rules) == 64 and all(
        rule.tokens[0].startswith("path:") for rule in rules
    )


@pytest.mark.parametrize("letters", ["abcdef", "abcdefghijklmnop"])
def test_mined_rules_match_brute_force_for_long_urls(spark, letters):
    rng = random.Random(3)
    template_tokens = {f"t{letter}" for letter in "abcdefghijkl"}
    baskets = [{letter for letter in letters if rng.random() < 0.6} for _ in range(500)]
    baskets = [
        basket | template_tokens if "a" in basket else basket for basket in baskets
    ]
    baskets += [basket | {"z"} for basket in baskets[:30]]
    labels = [
        "z" in basket or set("ab") <= basket or set("def") <= basket
        for basket in baskets
    ]
    rows = [
        (f"://{i}/{'-'.join(basket)}", label)
        for i, (basket, label) in enumerate(zip(baskets, labels))
    ]

    expected = []
    for tokens in (
        tokens
        for size in (1, 2, 3)
        for tokens in combinations(sorted(set().union(*baskets)), size)
    ):
        covered = [
            label for basket, label in zip(baskets, labels) if basket.issuperset(tokens)
        ]
        is_minimal = not any(
            set(tokens) > set(rule_tokens) for rule_tokens, *_ in expected
        )
        if is_minimal and sum(covered) >= 10 and sum(covered) / len(covered) >= 0.95:
            expected.append(
                (tokens, sum(covered) / sum(labels), sum(covered) / len(covered))
            )
    assert {tokens for tokens, *_ in expected} >= {
        ("z",),
        ("a", "b"),
        ("b", "tl"),
        ("d", "e", "f"),
    }

    labelled_df = spark.createDataFrame(rows, "url string, blocked boolean")
    rules = mine_rules(labelled_df)
    assert_rows_equal(
        rules,
        [
            (tuple(f"path:{token}" for token in tokens), *metrics)
            for tokens, *metrics in expected
        ],
    )
    assert (
        classify_urls(labelled_df, [], rules)
        .filter("blocked and verdict = 'allow'")
        .isEmpty()
    )


def test_url_verdicts(spark, corpus_dir):
    rows_by_page_id = {
        row.page_id: row for row in queries.url_verdicts(spark, corpus_dir).collect()
    }
    for page_id, url in read_stored_rows(corpus_dir, "pages", "page_id", "url"):
        row, (*parts, verdict) = rows_by_page_id.pop(page_id), naive_match_url(url)
        assert row[1:5] == (*parts, verdict or ("block" if row.mined_rule else "allow"))
    assert not rows_by_page_id
