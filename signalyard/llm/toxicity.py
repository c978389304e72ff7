"""A toxicity classifier trained only on confirmed toxic documents and unlabelled documents.

Moderation confirms some toxic texts but says little about the rest, so no text is assumed to be non-toxic.
The features are word *stems* (byte prefixes), so one feature covers all inflections of a word. Spark
selects the stems that are significantly more frequent in the confirmed texts and ``pu_learning`` fits
their weights. Scoring is a map over full texts and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.arrays import (
    KeyGroups,
    VectorizedHashTable,
    to_list_array,
    blocks,
    get_bytes_and_offsets,
    hash_rows,
    iter_text_blocks,
)
from signalyard.llm.columns import null_to_empty
from signalyard.llm.pu_learning import SparseExamples, fit_non_negative_pu
from signalyard.llm.sampling import sample_labelled_docs
from signalyard.llm.shingles import build_shingle_sets
from signalyard.workspace import materialize

STEM_BYTES = range(3, 17)
# Term frequency cap: each occurrence of a stem in a text adds evidence, up to this count.
SATURATION = 3

# Lookup table that keeps word bytes (letters, digits and non-ASCII bytes) and maps all others to zero.
_WORD_BYTES = np.array(
    [byte * (byte > 127 or chr(byte).isalnum()) for byte in range(256)], np.uint8
)
# Offset basis and prime of the 64-bit FNV-1a hash.
_FNV_OFFSET = 0xCBF29CE484222325
_FNV_PRIME = 0x100000001B3


def _normalize_text(text: Column | str) -> Column:
    """Convert the text to valid UTF-8 and append a space to terminate the last word."""
    return F.concat(F.make_valid_utf8(null_to_empty(text)), F.lit(" "))


def _iter_stem_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and stem hashes of normalised texts for each stem length. A word terminator counts as a byte."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    data = _WORD_BYTES.take(data)
    word_starts = np.flatnonzero(np.diff(data > 0, prepend=False))[::2]
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(word_starts, offsets))
    )
    hashes = np.full(len(word_starts), _FNV_OFFSET, np.uint64)
    for length in range(1, STEM_BYTES.stop):
        last_bytes = data[length - 1 :].take(word_starts)
        hashes = (hashes ^ last_bytes) * np.uint64(_FNV_PRIME)
        if length in STEM_BYTES:
            yield rows, hashes
        remaining = np.flatnonzero(last_bytes > 0)
        word_starts = word_starts.take(remaining)
        rows = rows.take(remaining)
        hashes = hashes.take(remaining)


def _extract_stem_features(texts: pa.Array, stems: np.ndarray) -> SparseExamples:
    """Return the occurrences of ``stems`` in each normalised text as sparse features, capped at ``SATURATION``."""
    stem_to_index = VectorizedHashTable(
        stems, np.arange(len(stems), dtype=np.int32), default=-1
    )
    matches = []
    for rows, hashes in _iter_stem_hashes(texts):
        features = stem_to_index[hashes]
        hits = np.flatnonzero(features >= 0)
        matches.append(rows[hits] << 32 | features[hits])
    pairs, counts = np.unique(np.concatenate(matches), return_counts=True)
    pairs = np.repeat(pairs, np.minimum(counts, SATURATION))
    return SparseExamples(
        np.bincount(pairs >> 32, minlength=len(texts)), pairs.astype(np.int32)
    )


class ToxicityModel(NamedTuple):
    """A linear model holding up to a few thousand stem hashes, and their weights followed by the bias."""

    stems: np.ndarray
    parameters: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return a toxicity score from 0 to 1 for text of any length.

        Text that is null, empty or contains none of the model's stems gets the minimum score. The score
        depends only on the text, so identical texts score the same regardless of other columns.
        """

        @F.arrow_udf("double")
        def score_toxicity(texts: pa.Array) -> pa.Array:
            scores = [
                _extract_stem_features(block, self.stems).scores(self.parameters)
                for block in iter_text_blocks(texts)
            ]
            return pa.array(np.concatenate(scores))

        return score_toxicity(_normalize_text(text))


def _sample_training_texts(
    docs: DataFrame, toxic_ids: DataFrame, max_toxic: int, max_unlabelled: int
) -> DataFrame:
    """Sample toxic and unlabelled documents, returning the ``confirmed`` flag and normalised ``text``.

    Each sample is deduplicated by minimum shingle hash (MinHash), which near-duplicates usually share.
    Otherwise the benign words in a heavily duplicated toxic text would appear predictive.
    """

    @F.arrow_udf("long")
    def min_shingle_hash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    build_shingle_sets(block, 5).smallest()
                    for block in iter_text_blocks(texts)
                ]
            )
        )

    def sample(ids: DataFrame, confirmed: bool, size: int) -> DataFrame:
        sampled = sample_labelled_docs(
            docs, ids.select("doc_id", F.lit(confirmed).alias("label")), size
        )
        return sampled.select(
            F.col("label").alias("confirmed"), _normalize_text("text").alias("text")
        )

    combined = sample(toxic_ids, True, max_toxic).union(
        sample(docs, False, max_unlabelled)
    )
    duplicate_groups = combined.withColumn("group", min_shingle_hash("text")).groupBy(
        "confirmed", "group"
    )
    return materialize(duplicate_groups.agg(F.min("text").alias("text")).drop("group"))


def _select_informative_stems(
    texts: DataFrame,
    prior: float,
    sample_sizes: dict[bool, int],
    min_llr: float,
    limit: int,
) -> np.ndarray:
    """Select the stems that occur mostly in toxic texts, ranked by the log-likelihood ratio of their confirmed count."""

    def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            confirmed = block["confirmed"].cast(pa.int64()).to_numpy()
            for rows, hashes in _iter_stem_hashes(block["text"]):
                unique_indices = KeyGroups(
                    hash_rows([rows], seeds=hashes * np.uint64(_FNV_OFFSET))
                ).examples
                stem_groups = KeyGroups(hashes[unique_indices])
                n_confirmed = stem_groups.sums(confirmed[rows[unique_indices]])
                columns = [
                    hashes[unique_indices[stem_groups.examples]].view(np.int64),
                    n_confirmed,
                    stem_groups.sizes - n_confirmed,
                ]
                yield pa.record_batch(columns, ["stem", "confirmed", "unlabelled"])

    counts_by_stem = texts.mapInArrow(
        count_stems, "stem long, confirmed long, unlabelled long"
    ).groupBy("stem")
    expected = (
        (F.sum("unlabelled") + 0.5) / (sample_sizes[False] + 1) * sample_sizes[True]
    )
    stem_stats = counts_by_stem.agg(
        F.sum("confirmed").alias("seen"), expected.alias("expected")
    )
    observed = F.col("seen")
    expected = F.col("expected")
    llr = (
        observed * F.log(observed / expected) - observed + expected
    )  # Log-likelihood ratio of two Poisson rates
    informative = stem_stats.filter(
        (observed > max(1, 0.5 / prior) * expected) & (llr >= min_llr)
    )
    return (
        informative.orderBy(llr.desc(), "stem")
        .limit(limit)
        .toArrow()["stem"]
        .to_numpy()
    )


def estimate_class_prior(labels: DataFrame) -> float:
    """Estimate the toxic fraction from randomly sampled labels, smoothed so it is never 0 or 1. Nulls are ignored."""
    n_toxic, n_labelled = labels.agg(
        F.count_if(F.col("toxic") == 1), F.count("toxic")
    ).first()
    return (n_toxic + 0.1) / (n_labelled + 1)


def train_toxicity_model(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_toxic: int = 4000,
    max_unlabelled: int = 12_000,
    max_stems: int = 2000,
    min_llr: float = 5.0,
) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text), given confirmed positives ``toxic_ids`` (doc_id) and the toxic fraction ``prior``.

    The model is fitted on the full text of at most ``max_toxic`` confirmed and ``max_unlabelled`` arbitrary
    documents, sampled by hash. Only their sparse features, over at most ``max_stems`` stems, are collected
    to the driver. Rows with a null id are not sampled, duplicate rows count once, and other columns are
    ignored. If either DataFrame is empty, or no stem is informative, every text scores ``prior``.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1.")
    texts = _sample_training_texts(docs, toxic_ids, max_toxic, max_unlabelled)
    sample_sizes = dict(texts.groupBy("confirmed").count().collect())
    stems = (
        _select_informative_stems(texts, prior, sample_sizes, min_llr, max_stems)
        if len(sample_sizes) == 2
        else np.empty(0, np.int64)
    )
    if not len(stems):
        return ToxicityModel(stems, np.log([prior / (1 - prior)]))

    @F.arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_list_array(*reversed(_extract_stem_features(block, stems)))
                for block in iter_text_blocks(texts)
            ]
        )

    def collect_examples(confirmed: bool, limit: int) -> SparseExamples:
        features_df = texts.filter(F.col("confirmed") == confirmed).select(
            F.xxhash64("text"), extract_features("text")
        )
        feature_lists = (
            features_df.toDF("order", "features")
            .orderBy("order")
            .limit(limit)
            .toArrow()["features"]
            .combine_chunks()
        )
        return SparseExamples(
            feature_lists.value_lengths().to_numpy(), feature_lists.flatten().to_numpy()
        )

    positive = collect_examples(True, max_toxic)
    unlabelled = collect_examples(False, max_unlabelled)
    return ToxicityModel(
        stems, fit_non_negative_pu(positive, unlabelled, len(stems), prior)
    )
