"""Header timestamp, offset and UTC date expressions, computed in epoch microseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = 1_000
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_to(value: Column, unit: int | Column) -> Column:
    """Round the integer ``value`` down to a multiple of ``unit``."""
    return value - F.pmod(value, F.lit(unit))


def offset_micros(t: Column) -> Column:
    """Convert an offset in seconds to integer microseconds, rounding half away from zero."""
    # F.round has the same rounding mode but uses BigDecimal, which is too slow to run per sample.
    unrounded = t * float(SECOND)
    rounded = F.rint(unrounded)
    return (
        F.when(F.abs(unrounded - rounded) == 0.5, unrounded + F.signum(unrounded) / 2)
        .otherwise(rounded)
        .cast("long")
    )


def absolute_micros(start_time: Column, t: Column) -> Column:
    """Convert offset ``t`` in a recording to epoch microseconds."""
    return F.unix_micros(start_time) + offset_micros(t)


def start_timestamp(start_time: Column) -> Column:
    """Truncate the header start time to milliseconds, as used in the TIMESTAMP tag."""
    return F.timestamp_micros(floor_to(F.unix_micros(start_time), MILLISECOND))


def absolute_time(start_time: Column, t: Column) -> Column:
    """Convert offset ``t`` in a recording to a timestamp truncated to milliseconds."""
    return F.timestamp_micros(floor_to(absolute_micros(start_time, t), MILLISECOND))


def utc_date(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return F.date_from_unix_date((floor_to(micros, DAY) / DAY).cast("int"))


def utc_month(micros: Column) -> Column:
    """Format epoch microseconds as ``yyyy-MM`` in UTC."""
    return F.substring_index(utc_date(micros).cast("string"), "-", 2)


def utc_text(micros: Column) -> Column:
    """Format epoch microseconds as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC."""
    units = [(DAY, HOUR), (HOUR, MINUTE), (MINUTE, SECOND), (SECOND, 1)]
    fields = [F.floor(F.pmod(micros, F.lit(modulus)) / unit) for modulus, unit in units]
    return F.format_string(
        "%s %02d:%02d:%02d.%06d", utc_date(micros).cast("string"), *fields
    )
