"""Convert raw samples to physical values and text."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a decimal number with optional surrounding spaces. A cast alone would also accept "1d" and "nan".
NUMBER_PATTERN = r"\A *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *+\z"
PADDING_PATTERN = r"(?<!\x00)\x00++\z"


def is_finite(number: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null input."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace non-finite numbers with null."""
    return F.when(is_finite(number), number)


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round a double down to a multiple of ``step`` and return it as a long."""
    floored = F.floor(number)
    return floored - F.pmod(floored, F.lit(step))


def to_physical(raw: Column, a: Column, b: Column) -> Column:
    """Compute ``raw * a + b`` as a double, or return ``raw`` if ``a`` is null. NaN becomes null."""
    physical_value = F.when(a.isNull(), raw).otherwise(
        raw * a + F.coalesce(b, F.lit(0.0))
    )
    return F.nanvl(physical_value, F.lit(None).cast("double"))


def _whole_to_long(value: Column) -> Column:
    """Convert an integer-valued double to a long, or null on overflow; a plain cast would saturate at 2^63."""
    return F.when(F.abs(value) < 2.0**63, value.cast("long"))


def _whole_to_decimal(value: Column) -> Column:
    """Convert an integer-valued double to an exact decimal; a plain cast would keep only 17 significant digits."""
    low_bits = value % 2.0**32
    return _whole_to_long((value - low_bits) / 2.0**32).cast(
        "decimal(20, 0)"
    ) * 2**32 + low_bits.cast("long")


def integer_scale(a: Column, b: Column) -> Column:
    """Build the scale struct for :func:`to_physical_integer` from an integral factor and offset; null if ``a`` is null.

    This is a separate step so that it runs once per channel rather than once per sample.
    """
    coefficients = {"a": a, "b": F.coalesce(b, F.lit(0.0))}
    long_fields = [
        _whole_to_long(value).alias(name) for name, value in coefficients.items()
    ]
    decimal_fields = [
        _whole_to_decimal(value).alias(f"wide_{name}")
        for name, value in coefficients.items()
    ]
    return F.when(a.isNotNull(), F.struct(*long_fields, *decimal_fields))


def unsigned_as_double(bits: Column) -> Column:
    """Convert a uint64 value of 2^63 or more, stored as a negative long, to the nearest double."""
    return (
        F.shiftrightunsigned(bits, 1).bitwiseOR(bits.bitwiseAND(1)).cast("double") * 2
    )


def _try_scale_decimal(raw: Column, scale: Column) -> Column:
    return F.try_add(F.try_multiply(raw, scale["wide_a"]), scale["wide_b"]).try_cast(
        "long"
    )


def try_scale_unsigned(bits: Column, scale: Column) -> Column:
    """Like :func:`try_scale`, but for a uint64 value of 2^63 or more stored as a negative long."""
    return _try_scale_decimal(bits.cast("decimal(20, 0)") + Decimal(2**64), scale)


def try_scale(raw: Column, scale: Column) -> Column:
    """Compute ``raw * a + b`` exactly from an :func:`integer_scale` struct; null on 64-bit overflow."""
    long_result = F.try_add(F.try_multiply(raw, scale["a"]), scale["b"])
    # The product may overflow even when the sum fits; fall back to slower decimal arithmetic only on overflow.
    exact_result = F.coalesce(
        long_result, _try_scale_decimal(raw, scale), F.when(raw == 0, scale["b"])
    )
    return F.when(scale.isNull(), raw).otherwise(exact_result)


def to_physical_integer(raw: Column, scale: Column, origin: Column) -> Column:
    """Like :func:`try_scale`, but 64-bit overflow fails the job with an error that includes ``origin``."""
    overflow_error = F.raise_error(
        F.concat(F.lit("integer beyond 64 bits in "), origin)
    )
    return F.when(raw.isNotNull(), F.coalesce(try_scale(raw, scale), overflow_error))


def decode_text(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8 and strip trailing NUL padding; null if malformed."""
    return F.regexp_replace(
        F.try_validate_utf8(raw_bytes.cast("string")), PADDING_PATTERN, ""
    )


def split_mixed(text: Column) -> dict[str, Column]:
    """Split a text channel into ``value_text`` and ``value_number``, which is null unless the text is a finite number."""
    number = F.when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))
    return {"value_text": text, "value_number": number}
