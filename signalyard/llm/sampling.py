"""Deterministic, size-limited samples for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labelled_docs(docs: DataFrame, labels: DataFrame, max_ids: int) -> DataFrame:
    """Return doc_id, text and label for the ``max_ids`` labelled documents with the lowest id hashes.

    ``labels`` has the columns doc_id and label; if an id has several labels, the minimum is used. The
    sampled ids are broadcast for the final join, so the text is never shuffled.
    """
    unique_labels = labels.dropna().groupBy("doc_id").agg(F.min("label").alias("label"))
    matched_labels = unique_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_ids
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
