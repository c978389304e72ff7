"""Validate and deduplicate landed files, assigning each a status before anything is written."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions import names
from signalyard.functions.channel_types import is_supported
from signalyard.operators.bounded import hint_shuffle_join, prefilter_by_keys
from signalyard.operators.conversion import with_types
from signalyard.sources.decode import inspect_files
from signalyard.sources.decoders import Decoder, read_mdf
from signalyard.workspace import materialize

STAGED = "staged"
SUPERSEDED = "superseded"
BAD_NAME = "bad_name"
OVERFLOW = "overflow"


class BadRecordingError(ValueError):
    """Raised when a file cannot be staged and the run is not configured to skip it."""

    def __init__(self, path: str, cause: str):
        super().__init__(f"cannot stage {path}: {cause}")
        self.path = path
        self.cause = cause


def is_bad_file_status(status: Column) -> Column:
    """Return whether the status indicates a problem with the file itself."""
    return ~status.isin(STAGED, SUPERSEDED)


def is_unreadable_status(status: Column) -> Column:
    """Return whether the status is a defect reported by the decoder."""
    return ~status.isin(STAGED, SUPERSEDED, BAD_NAME, OVERFLOW)


def output_id(path: Column | str) -> Column:
    """Return the join key of a recording. It is a hash of the path, so it needs no lookup."""
    return F.xxhash64(path)


def _validate_catalogs(
    catalog: DataFrame, channels: Sequence[str] | None, needs_tags: bool
) -> DataFrame:
    """Filter each catalog to its output channels and flag file names that lack required tag fields."""

    def is_output_channel(channel: Column) -> Column:
        is_requested = (
            F.lit(True) if channels is None else channel["channel"].isin(list(channels))
        )
        return is_requested & is_supported(channel["kind"]) & (channel["n_samples"] > 0)

    is_missing_tags = F.lit(needs_tags) & ~names.has_full_name(F.col("path"))
    return catalog.withColumns(
        {
            "channels": F.filter("channels", is_output_channel),
            "defect": F.coalesce("defect", F.when(is_missing_tags, BAD_NAME)),
            "cause": F.coalesce(
                "cause", F.when(is_missing_tags, "the name has fewer than three fields")
            ),
        }
    )


def _read_candidate_catalogs(
    files: DataFrame,
    decoder: Decoder,
    only: DataFrame | None,
    finished: DataFrame | None,
) -> DataFrame:
    """Read the catalogs of the files to process, which are selected by path and modification time only."""
    files = files.select(
        "path", F.unix_micros("modification_time").alias("modified"), "content"
    )
    if only is None and finished is None:
        return inspect_files(files, decoder, measure=True)
    pending = files.drop("content")
    if only is not None:
        pending = pending.join(
            hint_shuffle_join(only.select("path")), "path", "left_semi"
        )
    if finished is not None:
        pending = pending.join(
            hint_shuffle_join(finished.select(*pending.columns)),
            pending.columns,
            "left_anti",
        )
    pending = materialize(pending)
    catalog = inspect_files(
        prefilter_by_keys(files, pending, "path"), decoder, measure=True
    )
    return catalog.join(hint_shuffle_join(pending), pending.columns, "left_semi")


def triage_files(
    files: DataFrame,
    channels: Sequence[str] | None = None,
    *,
    name_of: Callable[[Column], Column] = names.output_name,
    needs_tags: bool = True,
    finished: DataFrame | None = None,
    only: DataFrame | None = None,
    decoder: Decoder = read_mdf,
) -> DataFrame:
    """Return the materialized catalog of every ``.mf4`` file with its ``output_name``, ``status`` and ``cause``.

    Readable files are deduplicated by output name: the latest upload is kept regardless of its values,
    and the others are ``superseded``. Its status is ``staged``, or ``overflow`` if an integer value
    does not fit in 64 bits.

    ``finished`` is an optional materialized DataFrame of complete outputs. Their source uploads are
    excluded, and they supersede earlier uploads. ``only`` optionally lists the ``path`` of each file
    to process.
    """
    catalog = _validate_catalogs(
        _read_candidate_catalogs(files, decoder, only, finished).drop("header_comment"),
        channels,
        needs_tags,
    )
    catalog = materialize(catalog.withColumn("output_name", name_of(F.col("path"))))

    order_columns = ["modified", "path"]
    candidates = catalog.filter(F.col("defect").isNull()).select(
        "output_name", *order_columns
    )
    if finished is not None:
        candidates = candidates.union(finished.select("output_name", *order_columns))
    latest_uploads = candidates.groupBy("output_name").agg(
        F.max(F.struct(*order_columns)).alias("latest")
    )
    is_superseded = F.struct(*order_columns) < F.col("latest")
    overflow_channel = F.get(
        F.filter("channels", lambda channel: channel["value_bits"] > 64), 0
    )["channel"]
    status = (
        F.when(is_superseded, SUPERSEDED)
        .when(overflow_channel.isNotNull(), OVERFLOW)
        .otherwise(STAGED)
    )
    cause = F.when(
        is_superseded, F.concat(F.lit("superseded by "), "latest.path")
    ).otherwise(
        F.concat(
            F.lit("channel "),
            overflow_channel,
            F.lit(" has a value that no 64-bit integer can hold"),
        )
    )
    triaged = catalog.join(
        hint_shuffle_join(latest_uploads), "output_name", "left"
    ).withColumns(
        {
            "status": F.coalesce("defect", status),
            "cause": F.coalesce("cause", cause),
            "output_id": output_id("path"),
        }
    )
    return materialize(triaged.drop("defect", "latest"))


def fail_on_bad_file(triaged: DataFrame) -> DataFrame:
    """Raise :class:`BadRecordingError` for the first bad file in path order, or return ``triaged`` if there is none."""
    first_bad_file = (
        triaged.filter(is_bad_file_status(F.col("status")))
        .select("path", "cause")
        .orderBy("path")
        .first()
    )
    if first_bad_file is not None:
        raise BadRecordingError(first_bad_file.path, first_bad_file.cause)
    return triaged


def fail_on_overflow(triaged: DataFrame) -> DataFrame:
    """Like :func:`fail_on_bad_file`, but only for overflows, which would otherwise silently drop a readable recording."""
    fail_on_bad_file(triaged.filter(F.col("status") == OVERFLOW))
    return triaged


def get_accepted_recordings(triaged: DataFrame) -> DataFrame:
    """Return the files to stage, with their tags and the source metadata stored with each output."""
    text_channels = F.filter("channels", lambda channel: channel["kind"] == "S")[
        "channel"
    ]
    return triaged.filter(F.col("status") == STAGED).withColumns(
        names.recording_tag_columns(F.col("path"), F.col("start_time"))
        | {"started": F.unix_micros("start_time"), "text_channels": text_channels}
    )


def get_typed_channels(recordings: DataFrame, *key_columns: str) -> DataFrame:
    """Return the output channels of accepted recordings, with their data types and ``key_columns``.

    An ``int`` channel is widened to ``bigint`` if its scaled values need more than 32 bits.
    """
    dtype = F.col("dtype")
    widened_dtype = F.when(
        (dtype == "int") & (F.col("value_bits") > 32), "bigint"
    ).otherwise(dtype)
    return with_types(recordings.select(*key_columns, F.inline("channels"))).withColumn(
        "dtype", widened_dtype
    )


def build_status_report(triaged: DataFrame) -> DataFrame:
    """Return the path, output name, status and cause for each file in a run."""
    return triaged.select("path", "output_name", "status", "cause")
