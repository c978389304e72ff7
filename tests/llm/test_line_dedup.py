import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalyard.llm import line_dedup, queries
from signalyard.llm.line_dedup import dedup_lines
from signalyard.llm.patience import BLANK_LINE_HASH, find_matching_blocks
from tests.llm.support import DOCS_SCHEMA, random_text, read_stored_rows
from tests.support.compare import assert_rows_equal

A, B, C, D = (f"line {name} is long enough to be a block by itself" for name in "ABCD")
LINES = st.lists(st.integers(0, 8), max_size=30)


def split_trimmed_lines(text: str) -> list[str]:
    return [line.strip(" \t\v\f\r") for line in text.split("\n")]


def assert_only_duplicates_removed(texts: dict[int, str], result: list) -> None:
    """Assert that only blocks from earlier documents were removed and that no long line from one remains."""
    seen = set()
    assert len(result) == len(texts)
    for row in sorted(result, key=lambda row: row.doc_id):
        lines, removed_indices = split_trimmed_lines(texts[row.doc_id]), []
        for line, n_lines, source_id, source_line in row.removed:
            block = lines[line : line + n_lines]
            assert source_id < row.doc_id and len("".join(block)) >= 32
            assert (
                block
                == split_trimmed_lines(texts[source_id])[
                    source_line : source_line + n_lines
                ]
            )
            removed_indices += range(line, line + n_lines)
        assert len(removed_indices) == len(removed_indices := set(removed_indices))
        assert row.text == "\n".join(
            line
            for i, line in enumerate(texts[row.doc_id].split("\n"))
            if i not in removed_indices
        )
        assert seen.isdisjoint(
            line for line in split_trimmed_lines(row.text) if len(line) >= 32
        )
        seen.update(lines)


def test_patience_diff_anchors_on_unique_lines():
    assert sorted(find_matching_blocks([9, 9, 9, 1, 2], [1, 2, 9, 9, 9])) == [(3, 0, 2)]
    assert sorted(
        find_matching_blocks(
            [1, BLANK_LINE_HASH, 2, 7, 3], [1, BLANK_LINE_HASH, 2, 8, 3]
        )
    ) == [(0, 0, 3), (4, 4, 1)]


@settings(deadline=None)
@given(LINES, LINES)
def test_matching_blocks_are_equal_and_ordered_in_both_inputs(later, earlier):
    blocks = sorted(find_matching_blocks(later, earlier))
    assert bool(blocks) == bool(set(later) & set(earlier) - {BLANK_LINE_HASH})
    assert all(
        later[start:][:length] == earlier[source_start:][:length]
        for start, source_start, length in blocks
    )
    for first, second in zip(blocks, blocks[1:]):
        assert (
            first.start + first.length <= second.start
            and first.source_start + first.length <= second.source_start
        )


def test_removes_duplicate_blocks_and_preserves_other_content(spark):
    cases = [
        (1, f"{A}\nok\n\n{B}\n{C}\n{C}", f"{A}\nok\n\n{B}\n{C}\n{C}"),
        (2, f"mine\n  {A}\r\nok\n\n{B}\nmine too", "mine\nmine too"),
        (3, f"{D}\nok", f"{D}\nok"),
        (4, f"{C}\nmoved\n{A}\n{D}\n{A}", "moved"),
        (5, f"{D}\nok", ""),
        (5, f"{D}\nok", ""),
        (None, A, A),
        (6, None, None),
        (7, "", ""),
        (8, "\n\n", "\n\n"),
    ]
    docs = spark.createDataFrame(
        [(*case, 1, 2) for case in cases],
        f"{DOCS_SCHEMA}, blocks string, Removed int, `row.x` int",
    )
    deduped_df = dedup_lines(docs)
    assert deduped_df.columns == ["doc_id", "text", "blocks", "removed", "row.x"]
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "blocks"),
        [(doc_id, expected, expected) for doc_id, _, expected in cases],
    )
    assert dedup_lines(docs.limit(0)).collect() == []


def test_handles_long_documents_and_frequent_passages(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SECTION_LINES", 20)
    rng = random.Random(5)
    pool = ["", "ok", *(random_text(rng, 12) for _ in range(3000))]
    texts = {0: "\n".join(pool[::-1]), 1: "\n".join(pool)}
    for doc_id in range(2, 1500):
        start = rng.randrange(len(pool))
        texts[doc_id] = "\n".join(
            [
                A,
                B,
                random_text(rng, 15),
                *pool[start : start + rng.randrange(30)],
                *rng.choices(pool[:9], k=3),
            ]
        )
    assert_only_duplicates_removed(
        texts,
        dedup_lines(spark.createDataFrame(list(texts.items()), DOCS_SCHEMA)).collect(),
    )


def test_removes_duplicate_block_of_short_lines_first_seen_separately(spark):
    a, b = "a" * 20, "b" * 20
    texts = [a, b, *[f"{a}\n{b}"] * 4]
    deduped_df = dedup_lines(spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA))
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), list(enumerate([*texts[:3], "", "", ""]))
    )


@pytest.mark.parametrize("section_lines", [3, 512])
def test_short_line_dedup_matches_brute_force(spark, monkeypatch, section_lines):
    monkeypatch.setattr(line_dedup, "SECTION_LINES", section_lines)
    rng = random.Random(7)
    pool = [
        "",
        "",
        "ok",
        A,
        B,
        *(letter * size for letter, size in zip("abcde", range(6, 30, 4))),
    ]
    texts = [
        *pool,
        *("\n".join(rng.choices(pool, k=rng.randint(1, 14))) for _ in range(400)),
    ]
    texts = dict(enumerate([*texts, *rng.sample(texts, 100)]))
    result = (
        dedup_lines(spark.createDataFrame(list(texts.items()), DOCS_SCHEMA))
        .sort("doc_id")
        .collect()
    )
    assert_only_duplicates_removed(texts, result)

    seen_blocks = set()
    for row in result:
        lines, min_costs = tuple(split_trimmed_lines(texts[row.doc_id])), [(0, 0)]
        for end in range(1, len(lines) + 1):
            costs_if_removed = [
                min_costs[start]
                for start in range(end)
                if lines[start:end] in seen_blocks
            ]
            min_costs.append(
                min(
                    [
                        (min_costs[-1][0] + len(lines[end - 1]), min_costs[-1][1] + 1),
                        *costs_if_removed,
                    ]
                )
            )
        n_kept = len(lines) - sum(block.n_lines for block in row.removed)
        assert (len(row.text.replace("\n", "")), n_kept) == min_costs[-1]
        assert lines not in seen_blocks or row.text == ""
        spans = (
            lines[start:end] for end in range(len(lines) + 1) for start in range(end)
        )
        seen_blocks.update(span for span in spans if len("".join(span)) >= 32)


def test_deduplicated_lines(spark, corpus_dir):
    result = queries.deduplicated_lines(spark, corpus_dir).collect()
    assert_only_duplicates_removed(
        dict(read_stored_rows(corpus_dir, "documents", "doc_id", "text")), result
    )
    assert sum(row.n_lines_removed for row in result) > 0
