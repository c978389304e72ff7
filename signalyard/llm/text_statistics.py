"""Statistics that tell prose from junk, as built-in expressions over one row: no shuffle and no Python."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.llm.columns import WORD_PATTERN, let, null_to_empty, split_words

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5


def _count_covered_words(starts: Column) -> Column:
    """How many words lie in the windows that begin at the ascending ``starts``."""
    before = F.lit(-WINDOW_WORDS)
    new = F.transform(
        starts, lambda start, i: start - F.coalesce(F.get(starts, i - 1), before)
    )
    return F.aggregate(
        new, F.lit(0), lambda total, words: total + F.least(words, F.lit(WINDOW_WORDS))
    )


def _repeated_window_starts(ordered: Column) -> Column:
    """The starts of the sorted windows that equal a neighbour."""

    def is_repeated(window: Column, i: Column) -> Column:
        return (window.hash == F.get(ordered, i - 1).hash) | (
            window.hash == F.get(ordered, i + 1).hash
        )

    return F.sort_array(F.filter(ordered, is_repeated).start)


def _count_repeated_words(words: Column) -> Column:
    """The number of words in windows that occur more than once. Windows are compared by 64-bit hashes."""

    def count(hashes: Column) -> Column:
        windows = F.transform(
            hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
        )
        covered = let(
            let(F.sort_array(windows), _repeated_window_starts), _count_covered_words
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            covered
        )

    starts = F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, WINDOW_WORDS))
    )
    return F.when(F.size(words) > WINDOW_WORDS, let(hashes, count)).otherwise(0)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def text_statistics(text: Column | str) -> Column:
    """A struct of counts over a whole text; all are 0 for a null or empty one.

    - ``n_words``, and ``word_chars``, the code points in them
    - ``n_symbols``: characters of ``SYMBOL``
    - ``n_capitals``: the letters A to Z
    - ``n_dup_lines``: lines that hold a word and equal an earlier line
    - ``n_repeat_words``: words in windows of five that occur twice or more, the first time included
    """
    text = null_to_empty(text)

    def counts(words: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit("[A-Z]")),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    return let(split_words(text), counts)


def quality_features(statistics: Column) -> dict[str, Column]:
    """The measures that quality rules may test. Most are per word, so that a rule suits texts of any length."""
    words = F.greatest(statistics.n_words, F.lit(1))
    return {
        "n_words": statistics.n_words.cast("double"),
        "mean_word_length": statistics.word_chars / words,
        "symbols_per_word": statistics.n_symbols / words,
        "capitals_per_word": statistics.n_capitals / words,
        "duplicate_lines_per_word": statistics.n_dup_lines / words,
        "repeated_share": statistics.n_repeat_words / words,
    }
