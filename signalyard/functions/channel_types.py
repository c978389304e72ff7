"""Infer a channel's output type from its raw type and conversion rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.schemas import (
    CHANNEL_TYPES,
    CONVERSION_LINEAR,
    CONVERSION_VALUE_TO_TEXT,
)


def is_supported(kind: Column) -> Column:
    """Check whether a raw kind maps to a column type (unsigned, signed, float or text)."""
    return kind.isin("u", "i", "f", "S")


def is_converted(conv_type: Column, kind: Column, a: Column) -> Column:
    """Check whether raw values are scaled. Pure enumerations and non-linear rules keep raw values."""
    is_scaled = (
        kind.isin("u", "i", "f")
        & conv_type.isin(CONVERSION_LINEAR, CONVERSION_VALUE_TO_TEXT)
        & a.isNotNull()
    )
    return F.coalesce(is_scaled, F.lit(False))


def infer_type(kind: Column, bits: Column, a: Column, b: Column) -> Column:
    """Infer the type name for raw values scaled by factor ``a`` and offset ``b``, either of which may be null.

    Returns null for an unsupported kind.
    """
    is_fractional = (a % 1 != 0) | (b % 1 != 0)
    magnitude_bits = bits - (kind == "i").cast("int")
    integer_type = (
        F.when(is_fractional, "double")
        .when(magnitude_bits < 32, "int")
        .otherwise("bigint")
    )
    return (
        F.when(kind == "S", "string")
        .when(kind == "f", "double")
        .when(is_supported(kind), integer_type)
    )


def classify_conversion(
    conv_type: Column, kind: Column, bits: Column, a: Column, b: Column
) -> dict[str, Column]:
    """Return a channel's ``dtype``, ``has_conversion`` and ``has_labels`` expressions for ``withColumns``."""
    has_conversion = is_converted(conv_type, kind, a)
    return {
        "dtype": infer_type(
            kind, bits, F.when(has_conversion, a), F.when(has_conversion, b)
        ),
        "has_conversion": has_conversion,
        "has_labels": has_conversion & (conv_type == CONVERSION_VALUE_TO_TEXT),
    }


def type_rank(dtype: Column) -> Column:
    """Return the 1-based position of a type name in the type widening order."""
    return F.array_position(F.lit(list(CHANNEL_TYPES)), dtype).cast("int")


def widest_type(dtype: Column) -> Column:
    """Aggregate function: return the widest type name in a group."""
    return F.element_at(F.lit(list(CHANNEL_TYPES)), F.max(type_rank(dtype)))
