"""Parse metadata from a recording's path and header comment, and build output paths.

Loggers name their files ``<vehicle>_<ring buffer>_<file index>_<yyyy-MM-dd>_<HH-mm-ss>.mf4``.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.functions.times import start_timestamp, utc_text
from signalyard.schemas import OUTPUT_GROUP_KEY, OUTPUT_KEY

RECORDING_EXTENSION = ".mf4"
OUTPUT_EXTENSION = ".parquet"

# Characters that Spark escapes in partition directory names. "%" comes first to avoid double escaping.
_ESCAPED = "%\"#'*:=?\\{[]^"


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_recording(path: Column) -> Column:
    """Check whether a path has the recording extension (case-sensitive)."""
    return path.endswith(RECORDING_EXTENSION)


def base_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def folder_name(path: Column) -> Column:
    """Return the part of the path before the last slash, or an empty string if there is no slash."""
    return F.left(path, F.length(path) - F.length(base_name(path)) - 1)


def file_stem(path: Column) -> Column:
    """Return the base name without its four-character extension."""
    name = base_name(path)
    return F.left(name, F.length(name) - len(RECORDING_EXTENSION))


def name_field(path: Column, position: int) -> Column:
    """Return the stem's underscore-delimited field at the 1-based ``position``, or null if out of range."""
    return F.get(F.split(file_stem(path), "_"), position - 1)


def filename_field(path: Column) -> Column:
    """Return the first filename field (the vehicle), which is never null."""
    # Make it non-nullable so that joins on vehicle don't parse every sample's path for a null check.
    return F.coalesce(F.substring_index(file_stem(path), "_", 1), F.lit(""))


def logger(path: Column) -> Column:
    """Return vehicle and ring buffer as one non-null key identifying the source of a file sequence."""
    return F.substring_index(file_stem(path), "_", 2)


def has_full_name(path: Column) -> Column:
    """Check whether the filename has the three fields required for the tags."""
    return name_field(path, 3).isNotNull()


def parse_file_name(path: Column) -> dict[str, Column]:
    """Parse the three filename tags, as strings to preserve leading zeros."""
    return {
        "VIN": filename_field(path),
        "RINGBUFFER": name_field(path, 2),
        "FILEINDEX": name_field(path, 3),
    }


def recording_tag_columns(path: Column, start_time: Column) -> dict[str, Column]:
    """Return all four tag expressions of a recording for ``withColumns``."""
    return parse_file_name(path) | {"TIMESTAMP": start_timestamp(start_time)}


def vehicle_from_path(path: Column, segment: int = -1) -> Column:
    """Extract the vehicle id: a path segment, indexed like a Python list, up to its first dot or underscore."""
    segment_text = F.split_part(
        path, F.lit("/"), F.lit(segment if segment < 0 else segment + 1)
    )
    return F.substring_index(F.substring_index(segment_text, ".", 1), "_", 1)


def lineage_columns(path: Column) -> dict[str, Column]:
    """Return the lineage expressions that link a row to its source file, for ``withColumns``."""
    return {"vehicle_id": vehicle_from_path(path), "source_file": base_name(path)}


def export_name(path: Column) -> Column:
    """Return the name of a recording's signals-only export."""
    return F.concat(file_stem(path), F.lit(OUTPUT_EXTENSION))


def output_name(path: Column) -> Column:
    """Return the name of a recording's staged table, with spaces and colons replaced by underscores."""
    return F.translate(export_name(path), " :", "__")


def partition_folder(key: str, value: Column) -> Column:
    """Build a ``key=value`` partition directory name, escaped so that Spark reads ``value`` back."""
    escaped_value = value.cast("string")
    for character in _ESCAPED:
        escaped_value = F.replace(
            escaped_value, F.lit(character), F.lit(f"%{ord(character):02X}")
        )
    return F.concat(F.lit(f"{key}="), escaped_value)


def output_folder(name: Column, **parents: Column) -> Column:
    """Build an output's partition path, nested under one ``key=value`` directory per entry in ``parents``.

    Without ``parents``, it is nested under a hash bucket named by the first two hex digits of the MD5 of ``name``.
    """
    parents = parents or {OUTPUT_GROUP_KEY: F.substring(F.md5(name), 1, 2)}
    return F.concat_ws(
        "/",
        *[
            partition_folder(key, value)
            for key, value in (parents | {OUTPUT_KEY: name}).items()
        ],
    )


def file_name_timestamp(path: Column) -> Column:
    """Parse filename fields 4 and 5 as a UTC timestamp; null if missing, malformed or out of range."""
    date_field = name_field(path, 4)
    time_field = name_field(path, 5)
    is_well_formed = date_field.rlike(
        r"\A(?!0000)\d{4}-\d\d-\d\d\z"
    ) & time_field.rlike(r"\A\d\d-\d\d-\d\d\z")
    iso_timestamp = F.concat(
        date_field, F.lit("T"), F.translate(time_field, "-", ":"), F.lit("Z")
    )
    return F.when(is_well_formed, iso_timestamp.try_cast("timestamp"))


def header_tag(comment: Column, tag: str = "Car") -> Column:
    """Extract the value of the first ``Tag: [...]`` in a comment; null if absent, unclosed or empty."""
    return F.nullif(
        F.regexp_extract(comment, re.escape(tag) + r": \[([^\]]*+)\]", 1), F.lit("")
    )


def recording_key(comment: Column, start_time: Column, path: Column) -> Column:
    """Build a human-readable key from the car name (if any), start time and base name, separated by spaces."""
    return F.concat_ws(
        " ", header_tag(comment), utc_text(F.unix_micros(start_time)), base_name(path)
    )
