"""Column expressions and a join helper shared by all corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into an array of words. Null gives an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of words in the text, or 0 for null."""
    return F.size(split_words(text)).cast("long")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def assign_fold(id_column: str, n_folds: int) -> Column:
    """Assign a deterministic fold from 0 to ``n_folds - 1`` by the CRC-32 of the id as a string. Null ids get fold 0."""
    return F.crc32(null_to_empty(F.col(id_column).cast("string"))) % n_folds


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def left_join_columns(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: list[Column],
    columns: dict[str, Column],
) -> DataFrame:
    """Left-join ``lookup`` and add or replace ``columns``, regardless of the other column names in ``rows``.

    ``join_keys`` are matched to the leading columns of ``lookup`` with null-safe equality. In ``join_keys``
    and ``columns``, refer to ``rows`` by the alias ``row`` and to ``lookup`` by the alias ``fact``.
    """
    join_conditions = [
        key.eqNullSafe(F.col(f"fact.{name}"))
        for key, name in zip(join_keys, lookup.columns)
    ]
    existing_columns = {
        name.lower(): F.col(f"row.`{name.replace('`', '``')}`") for name in rows.columns
    }
    new_columns = {name.lower(): column.alias(name) for name, column in columns.items()}
    return (
        rows.alias("row")
        .join(lookup.alias("fact"), join_conditions, "left")
        .select(*(existing_columns | new_columns).values())
    )
