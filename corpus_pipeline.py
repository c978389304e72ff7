"""Corpus pipeline: filter toxic text, deduplicate lines and documents, mix sources and tokenize.

Each stage takes a session, the previous stage's output and the data directory. All stages except the
last return the ``documents`` schema: doc_id, text, lang, source and n_chars. Other columns are
dropped, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.bpe import bpe_encode
from signalyard.llm.columns import WORD_PATTERN
from signalyard.llm.jaccard_join import drop_near_duplicates
from signalyard.llm.line_dedup import dedup_lines
from signalyard.llm.mixing import assign_cyclic_weights, mix_sources
from signalyard.llm.queries import (
    MIX_OPTIONS,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    read,
    build_toxicity_model,
    load_vocabulary,
)
from signalyard.session import with_defaults
from signalyard.workspace import new_scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@with_defaults
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scored as toxic by a classifier trained on ``docs`` and the ``labels`` table.

    Null and empty texts get the lowest score. Duplicate rows are either all kept or all dropped.
    """
    model = build_toxicity_model(docs, read(spark, sf_dir, "labels"))
    return docs.select(COLUMNS).filter(model.score("text") < TOXICITY_THRESHOLD)


@with_defaults
def remove_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that also occur in an earlier document, and drop documents left with no words.

    ``n_chars`` is recomputed for modified texts. Rows with a null id or text, and texts that were
    already empty, pass through unchanged.
    """
    is_modified = F.size("removed") > 0
    deduped_df = dedup_lines(docs.select(COLUMNS)).filter(
        ~is_modified | F.col("text").rlike(WORD_PATTERN)
    )
    return deduped_df.withColumn(
        "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    ).select(COLUMNS)


@with_defaults
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Duplicate rows are collapsed to one, rows with a null id are dropped, and texts with no words
    never match another document.
    """
    return drop_near_duplicates(docs.select(COLUMNS), width=5, threshold=0.8)


@with_defaults
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target weight. Upsampled rows keep their id."""
    return mix_sources(
        docs.select(COLUMNS), assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_OPTIONS
    )


@with_defaults
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row and return doc_id, lang, source, token_ids and n_tokens. Null or empty text has no tokens."""
    encoded_df = docs.select(
        "doc_id",
        "lang",
        "source",
        bpe_encode(spark, "text", load_vocabulary()).alias("token_ids"),
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_copied_lines),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet in ``work_dir``."""
    docs = read(spark, sf_dir, "documents")
    work_dir = work_dir or new_scratch_path(spark, "corpus-pipeline")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs
