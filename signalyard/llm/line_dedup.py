"""Deduplicate blocks of lines across documents using pairwise alignment.

Documents that share a line hash are candidates. Each document is paired with the earliest document containing
each of its shared lines, so there are never more pairs than lines, however common a line is. Rarer lines are
stronger evidence of copying, so pairs are aligned with patience diff in order of their rarest line, and a pair
is skipped once the lines that produced it have been removed. Aligned blocks are deleted from the later
document. Line frequency only orders the search and is not a cutoff, so a passage is still found when
thousands of documents share it.

Lines are represented by their hashes until the final step. Long documents are aligned in sections, which
bounds the compute cost and shuffle size of each pair.

Alignment finds every duplicate line that is long enough to form a block, but can miss short lines that first
occurred in different documents or that span a section boundary. Each document is therefore also matched with
the earliest document containing each of its *runs*: line sequences long enough for one block that cannot be
split into two. Every block consists of such runs, and their number is linear in the number of lines.
Overlapping blocks are trimmed to maximize the amount of text removed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.columns import left_join_columns, let
from signalyard.llm.patience import BLANK_LINE_HASH, find_matching_blocks
from signalyard.operators.bounded import hint_shuffle_join
from signalyard.workspace import materialize

SECTION_LINES = 512

_BLOCKS_TYPE = (
    "array<struct<line: int, n_lines: int, source_id: long, source_line: int>>"
)
_BLOCK_ARROW_TYPE = pa.struct(
    {
        "line": pa.int32(),
        "n_lines": pa.int32(),
        "source_id": pa.int64(),
        "source_line": pa.int32(),
    }
)
_DOCUMENT_KEY = ["doc_id", "version"]


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per document with doc_id, version (the text hash), line hashes and line lengths."""
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r"))
    )
    valid_docs = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    return valid_docs.withColumns(
        {"version": F.xxhash64("text"), "lines": trimmed}
    ).select(
        *_DOCUMENT_KEY,
        F.transform(
            "lines",
            lambda line: F.when(line == "", BLANK_LINE_HASH).otherwise(
                F.xxhash64(line)
            ),
        ).alias("hashes"),
        F.transform("lines", lambda line: F.length(line)).alias("lengths"),
    )


def _split_into_sections(hashed_docs: DataFrame) -> DataFrame:
    """Return one row per section with its ``place`` (doc_id, version, first line), line hashes and line lengths."""

    def build_section(start: Column) -> Column:
        columns = (
            F.slice(name, start + 1, SECTION_LINES).alias(name)
            for name in ("hashes", "lengths")
        )
        return F.struct(
            F.struct(*_DOCUMENT_KEY, start.alias("line")).alias("place"), *columns
        )

    starts = F.sequence(F.lit(0), F.size("hashes") - 1, F.lit(SECTION_LINES))
    return hashed_docs.select(F.inline(F.transform(starts, build_section)))


def _find_candidate_pairs(sections: DataFrame) -> DataFrame:
    """Pair each section with the sections of earlier documents where its lines first occur.

    Each pair has the hashes of those lines (``leads``) and the frequency of the rarest one.
    """
    line_hashes = sections.select(
        "place",
        F.explode(F.array_remove(F.array_distinct("hashes"), BLANK_LINE_HASH)).alias(
            "hash"
        ),
    )
    first_occurrences = line_hashes.groupBy("hash").agg(
        F.min("place").alias("source"), F.count("*").alias("frequency")
    )
    matches = line_hashes.join(
        hint_shuffle_join(first_occurrences.filter("frequency > 1")), "hash"
    )
    duplicates = matches.filter(
        "place.doc_id != source.doc_id or place.version != source.version"
    )
    return duplicates.groupBy("place", "source").agg(
        F.min("frequency").alias("frequency"), F.collect_list("hash").alias("leads")
    )


def _align_section(section: dict, min_chars: int) -> Iterator[tuple]:
    """Align a section with its candidates, realigning unmatched lines to find moved or repeated blocks."""
    hashes = section["hashes"]
    lengths = section["lengths"]
    first_line = section["place"]["line"]
    for candidate in section["partners"]:
        source = candidate["source"]
        shared_hashes = set(candidate["leads"])
        unmatched = list(hashes)
        while not shared_hashes.isdisjoint(unmatched):
            for start, source_start, length in list(
                find_matching_blocks(unmatched, candidate["hashes"])
            ):
                span = slice(start, start + length)
                unmatched[span] = [None] * length
                if sum(lengths[span]) >= min_chars:
                    hashes[span] = unmatched[span]
                    yield first_line + start, length, source["doc_id"], source[
                        "line"
                    ] + source_start


def _find_aligned_blocks(sections: DataFrame, min_chars: int) -> DataFrame:
    """Return doc_id, version and ``block`` for each block that patience diff aligns with an earlier document."""

    @F.arrow_udf(_BLOCKS_TYPE)
    def align_udf(sections: pa.Array) -> pa.Array:
        return pa.array(
            [list(_align_section(section.as_py(), min_chars)) for section in sections],
            pa.list_(_BLOCK_ARROW_TYPE),
        )

    sources = sections.select(F.col("place").alias("source"), "hashes")
    candidate = F.struct("frequency", "source", "leads", "hashes")
    pairs = _find_candidate_pairs(sections).join(hint_shuffle_join(sources), "source")
    candidates_by_section = pairs.groupBy("place").agg(
        F.sort_array(F.collect_list(candidate)).alias("partners")
    )
    # Explode the UDF call directly. With a named column, Spark would filter on it first and so
    # evaluate the UDF twice, in two concurrent Python workers.
    block = F.explode(align_udf(F.struct("*"))).alias("block")
    return candidates_by_section.join(sections.hint("merge"), "place").select(
        "place.doc_id", "place.version", block
    )


def _find_run_ends(char_offsets: list[int], start: int, min_chars: int) -> range:
    """Return the end boundaries of the runs that begin at boundary ``start``, given each boundary's character offset."""
    first_end = bisect_left(
        char_offsets, char_offsets[start] + max(min_chars, 1), start
    )
    return range(
        first_end,
        (
            bisect_left(
                char_offsets, char_offsets[first_end] + max(min_chars, 1), first_end
            )
            if first_end < len(char_offsets)
            else first_end
        ),
    )


def _extract_line_runs(
    hashes: np.ndarray, lengths: list[int], min_chars: int
) -> list[tuple]:
    """Return a document's distinct runs as (hash, line count, blank lines above, blank lines below, start lines).

    A run starts and ends with a non-blank line. Single lines with no adjacent blank lines are skipped
    because alignment already finds them.
    """
    non_blank = [-1, *(i for i, length in enumerate(lengths) if length), len(lengths)]
    char_offsets = [0, *accumulate(filter(None, lengths))]
    occurrences = defaultdict(list)
    for start, line in enumerate(non_blank[1:-1]):
        for end in _find_run_ends(char_offsets, start, min_chars):
            line_counts = (
                non_blank[end] + 1 - line,
                line - non_blank[start] - 1,
                non_blank[end + 1] - non_blank[end] - 1,
            )
            if sum(line_counts) > 1:
                occurrences[
                    xxhash.xxh3_64_intdigest(hashes[line : non_blank[end] + 1]) - 2**63,
                    *line_counts,
                ].append(line)
    return [(*run, lines) for run, lines in occurrences.items()]


def _find_duplicate_runs(hashed_docs: DataFrame, min_chars: int) -> DataFrame:
    """Return doc_id, version and ``block`` for each run found in an earlier document, plus shared adjacent blank lines."""

    @F.arrow_udf(
        "array<struct<hash: long, n_lines: int, above: int, below: int, lines: array<int>>>"
    )
    def extract_runs_udf(hashes: pa.Array, lengths: pa.Array) -> pa.Array:
        count_fields = dict.fromkeys(["n_lines", "above", "below"], pa.int32())
        doc_runs = [
            _extract_line_runs(
                doc_hashes.values.to_numpy(), doc_lengths.as_py(), min_chars
            )
            for doc_hashes, doc_lengths in zip(hashes, lengths)
        ]
        return pa.array(
            doc_runs,
            pa.list_(
                pa.struct(
                    {"hash": pa.int64(), **count_fields, "lines": pa.list_(pa.int32())}
                )
            ),
        )

    with_short_lines = hashed_docs.filter(F.array_min("lengths") < max(min_chars, 1))
    runs = with_short_lines.select(
        *_DOCUMENT_KEY, F.inline(extract_runs_udf("hashes", "lengths"))
    )
    location = F.struct(
        *_DOCUMENT_KEY, F.col("lines")[0].alias("line"), "above", "below"
    )
    first_occurrences = runs.groupBy("hash", "above", "below").agg(
        F.min(location).alias("source"), F.count("*").alias("frequency")
    )
    sources_by_hash = first_occurrences.groupBy("hash").agg(
        F.collect_list("source").alias("sources"), F.sum("frequency").alias("n")
    )
    matches = runs.join(
        hint_shuffle_join(sources_by_hash.filter("n > 1")), "hash"
    ).withColumn("source", F.explode("sources"))
    duplicates = matches.filter(
        "(doc_id, version) > (source.doc_id, source.version)"
    ).withColumn("line", F.explode("lines"))
    blanks_above = F.least("above", "source.above")
    blanks_below = F.least("below", "source.below")
    block = F.struct(
        (F.col("line") - blanks_above).alias("line"),
        (blanks_above + F.col("n_lines") + blanks_below).alias("n_lines"),
        F.col("source.doc_id").alias("source_id"),
        (F.col("source.line") - blanks_above).alias("source_line"),
    )
    return duplicates.select(*_DOCUMENT_KEY, block.alias("block"))


def _resolve_overlaps(
    candidates: list[tuple], lengths: list[int], min_chars: int
) -> list[tuple]:
    """Trim sorted, overlapping blocks into disjoint blocks that maximize the characters covered, then the lines."""
    spans = [*candidates, *((i, 1) for i, length in enumerate(lengths) if length)]
    boundaries = sorted(
        {boundary for line, n_lines, *_ in spans for boundary in (line, line + n_lines)}
    )
    line_offsets = [0, *accumulate(lengths)]
    boundary_index = {boundary: i for i, boundary in enumerate(boundaries)}
    char_offsets = [line_offsets[boundary] for boundary in boundaries]

    # For each boundary, the furthest-reaching block that starts at or before it: (end, source id, line shift).
    furthest = [(0, 0, 0)] * len(boundaries)
    for line, n_lines, source_id, source_line in candidates:
        if boundary_index[line + n_lines] > furthest[boundary_index[line]][0]:
            furthest[boundary_index[line]] = (
                boundary_index[line + n_lines],
                source_id,
                source_line - line,
            )
    furthest = list(
        accumulate(
            furthest, lambda best, current: current if current[0] > best[0] else best
        )
    )

    # Dynamic programming: costs[i] is the minimum (characters kept, lines kept, blocks used) from boundary i onward.
    costs = [(0, 0, 0)] * len(boundaries)
    best_ends = {}
    for start in reversed(range(len(boundaries) - 1)):
        n_chars, n_lines, n_blocks = costs[start + 1]
        n_chars, n_lines = (
            n_chars + char_offsets[start + 1] - char_offsets[start],
            n_lines + boundaries[start + 1] - boundaries[start],
        )
        costs[start] = n_chars, n_lines, n_blocks
        if (max_end := furthest[start][0]) > start and char_offsets[
            max_end
        ] - char_offsets[start] >= min_chars:
            for end in (max_end, *_find_run_ends(char_offsets, start, min_chars)):
                if (
                    end <= max_end
                    and (cost := (*costs[end][:2], costs[end][2] + 1)) < costs[start]
                ):
                    costs[start], best_ends[start] = cost, end

    blocks, start, previous = [], 0, None
    while start < len(boundaries):
        if start in best_ends:
            _, source_id, shift = furthest[start]
            line = (
                blocks.pop()[0]
                if previous == (start, source_id, shift)
                else boundaries[start]
            )
            blocks.append(
                (line, boundaries[best_ends[start]] - line, source_id, line + shift)
            )
            previous = best_ends[start], source_id, shift
        start = best_ends.get(start, start + 1)
    return blocks


def find_duplicate_blocks(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return doc_id, version (the text hash) and ``blocks`` for each document that contains duplicate blocks."""

    @F.arrow_udf(_BLOCKS_TYPE)
    def resolve_overlaps_udf(candidates: pa.Array, lengths: pa.Array) -> pa.Array:
        block_lists = (
            [tuple(block.values()) for block in blocks.as_py()] for blocks in candidates
        )
        resolved = [
            _resolve_overlaps(blocks, doc_lengths.as_py(), min_chars)
            for blocks, doc_lengths in zip(block_lists, lengths)
        ]
        return pa.array(resolved, pa.list_(_BLOCK_ARROW_TYPE))

    hashed_docs = materialize(_hash_lines(docs).distinct())
    candidate_blocks = _find_aligned_blocks(
        _split_into_sections(hashed_docs), min_chars
    ).union(_find_duplicate_runs(hashed_docs, min_chars))
    blocks_by_doc = candidate_blocks.groupBy(_DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list("block")).alias("found")
    )
    with_lengths = blocks_by_doc.join(hashed_docs.hint("merge"), _DOCUMENT_KEY)
    return materialize(
        with_lengths.select(
            *_DOCUMENT_KEY, resolve_overlaps_udf("found", "lengths").alias("blocks")
        )
    )


def _remove_blocks(text: Column, blocks: Column) -> Column:
    """Return ``text`` without the lines covered by the sorted ``blocks``."""

    def get_remaining_lines(lines: Column) -> Column:
        starts = F.array_prepend(
            F.transform(blocks, lambda block: block.line + block.n_lines), 0
        )
        ends = F.array_append(blocks.line, F.size(lines))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    return F.when(
        F.size(blocks) > 0,
        F.array_join(let(F.split(text, "\n"), get_remaining_lines), "\n"),
    ).otherwise(text)


def dedup_lines(docs: DataFrame, min_chars: int = 32) -> DataFrame:
    """Remove from each ``text`` the blocks of lines that also occur in a document with a smaller ``doc_id``.

    Lines are compared after trimming ASCII whitespace, and a block needs at least ``min_chars`` characters
    after trimming, so a short line that matches by chance is kept unless it is part of a longer block.
    A new ``removed`` column lists each block's first line (0-based), length and source. Lines repeated only
    within one document are kept. Removed blocks never overlap and cover as many characters as possible:
    when two duplicates overlap, a remainder is kept only if it is too short to form its own block.

    All rows and columns are returned, and an existing ``removed`` column is replaced. An exact duplicate of at
    least ``min_chars`` becomes empty. Rows with a null id or text are unchanged. Duplicate rows count as one
    document and get the same result. If different texts share an id, the one with the smaller hash is earlier.
    """
    text = F.col("row.text")
    blocks = F.coalesce("fact.blocks", F.array().cast(_BLOCKS_TYPE))
    duplicate_blocks = hint_shuffle_join(find_duplicate_blocks(docs, min_chars))
    join_keys = [F.col("row.doc_id").cast("long"), F.xxhash64(text)]
    return left_join_columns(
        docs,
        duplicate_blocks,
        join_keys,
        {"text": _remove_blocks(text, blocks), "removed": blocks},
    )
