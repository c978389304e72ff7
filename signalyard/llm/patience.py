"""Patience diff of two short sequences of line hashes."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Hash of a blank line. Blank lines can appear inside a matching block but are never used as anchors.
BLANK_LINE_HASH = 0


class MatchingBlock(NamedTuple):
    """A run of ``length`` equal lines, at ``start`` in the target sequence and ``source_start`` in the source."""

    start: int
    source_start: int
    length: int


def _find_anchors(
    target: Sequence[int | None],
    source: Sequence[int],
    target_range: range,
    source_range: range,
) -> list[tuple[int, int]]:
    """Return (target, source) index pairs for the lines that occur exactly once in each range.

    If there are none, fall back to the first occurrence of each common line.
    """
    positions: dict[int | None, tuple[list[int], list[int]]] = {}
    for side, lines, line_range in (
        (0, target, target_range),
        (1, source, source_range),
    ):
        for i in line_range:
            positions.setdefault(lines[i], ([], []))[side].append(i)
    common = [
        (target_pos, source_pos)
        for line, (target_pos, source_pos) in positions.items()
        if target_pos and source_pos and line != BLANK_LINE_HASH
    ]
    unique = [
        (target_pos, source_pos)
        for target_pos, source_pos in common
        if len(target_pos) == len(source_pos) == 1
    ]
    return [
        (target_pos[0], source_pos[0]) for target_pos, source_pos in unique or common
    ]


def _longest_increasing_subsequence(
    anchors: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of anchors with increasing source indices, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = [()]
    for anchor in anchors:
        pile = bisect_left(pile_tops, anchor[1])
        pile_tops[pile : pile + 1] = [anchor[1]]
        chains[pile + 1 : pile + 2] = [(anchor, chains[pile])]
    chain, subsequence = chains[-1], []
    while chain:
        anchor, chain = chain
        subsequence.append(anchor)
    return subsequence[::-1]


def find_matching_blocks(
    target: Sequence[int | None], source: Sequence[int]
) -> Iterator[MatchingBlock]:
    """Yield matching blocks that have the same relative order in both sequences. None in ``target`` never matches.

    Each anchor is extended over adjacent equal lines, then the gaps between blocks are aligned the same way.
    """
    gaps = [(range(len(target)), range(len(source)))]
    while gaps:
        target_range, source_range = gaps.pop()
        anchors = (
            _longest_increasing_subsequence(
                _find_anchors(target, source, target_range, source_range)
            )
            if target_range and source_range
            else []
        )
        for target_idx, source_idx in anchors:
            if target_idx not in target_range or source_idx not in source_range:
                continue
            offset = source_idx - target_idx
            start = target_idx
            end = target_idx + 1
            while (
                start - 1 in target_range
                and start - 1 + offset in source_range
                and target[start - 1] == source[start - 1 + offset]
            ):
                start -= 1
            while (
                end in target_range
                and end + offset in source_range
                and target[end] == source[end + offset]
            ):
                end += 1
            yield MatchingBlock(start, start + offset, end - start)
            gaps.append(
                (
                    range(target_range.start, start),
                    range(source_range.start, start + offset),
                )
            )
            target_range = range(end, target_range.stop)
            source_range = range(end + offset, source_range.stop)
        if anchors:
            gaps.append((target_range, source_range))
