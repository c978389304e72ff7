"""Schemas of the stored tables, and the column names and types shared by wide tables."""

TABLE_SCHEMAS = {
    "landing_files": "path string, modification_time timestamp, length bigint, content binary",
    "recordings": "file string, start_time timestamp, header_comment string",
    "channels": (
        "file string, channel string, ordinal int, group_id bigint, kind string, bits int, "
        "conv_type int, a double, b double"
    ),
    "value_labels": "file string, channel string, code bigint, label string",
    "samples": (
        "file string, channel string, seq bigint, t double, raw_int bigint, raw_float double, "
        "raw_bytes binary, is_valid boolean"
    ),
    "recording_pairs": "pair_id bigint, file string, baseline_file string",
    "watch_list": "channel string, list_pos int, allowed boolean",
}

ARCHIVE_TABLES = ("recordings", "channels", "value_labels", "samples")

# The columns that identify a recording on every row of its wide table, with their types.
TAG_TYPES = {
    "VIN": "string",
    "RINGBUFFER": "string",
    "FILEINDEX": "string",
    "TIMESTAMP": "timestamp",
}

# The column, also used as a partition key, that names a recording's table.
OUTPUT_KEY = "output_name"

# The partition key that spreads outputs over 256 groups, so no directory listing covers the whole fleet.
OUTPUT_GROUP_KEY = "output_lot"

# A physical value is stored in one of these columns. Integers have their own, as a double is exact only to 2^53.
VALUE_COLUMNS = ("value_int", "value_float", "value_text")

# A channel with both numeric values and labels stores the labels in a second column with this suffix.
LABEL_SUFFIX = "__text"

# Supported channel types, from narrowest to widest.
CHANNEL_TYPES = ("int", "bigint", "double", "string")

# Conversion type codes defined by the MDF 4 standard.
CONVERSION_LINEAR = 1
CONVERSION_VALUE_TO_TEXT = 7
