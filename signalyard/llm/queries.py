"""Queries that run each corpus operator on a full table in a data directory, using production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url).
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.block_max import quantize_vector, search_top_k
from signalyard.llm.bpe import bpe_decode, bpe_encode
from signalyard.llm.columns import assign_fold
from signalyard.llm.decision_list import learn_quality_rules, evaluate_quality
from signalyard.llm.jaccard_join import JaccardJoin
from signalyard.llm.katz_training import train_katz_model
from signalyard.llm.line_dedup import dedup_lines
from signalyard.llm.mixing import assign_cyclic_weights, plan_mix
from signalyard.llm.tokens import TiktokenEncoder, pack_token_ids, read_ranks, token_ids
from signalyard.llm.toxicity import (
    ToxicityModel,
    estimate_class_prior,
    train_toxicity_model,
)
from signalyard.llm.training_order import write_training_order
from signalyard.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    classify_urls,
    match_listed_rule,
    mine_rules,
)
from signalyard.session import with_defaults
from signalyard.sources.tables import table_path
from signalyard.workspace import materialize, new_scratch_path

TOXICITY_THRESHOLD = 0.3
RANK_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = [5, 2, 1]
MIX_OPTIONS = {"total_ratio": 1.5, "max_copies": 2}
URL_RULES = [
    ListedRule(ALLOW, "org", "/"),
    ListedRule(BLOCK, "example.org", "/es/"),
    ListedRule(BLOCK, "example.org", "/en/1"),
    ListedRule(ALLOW, "com", "/fr/"),
    ListedRule(BLOCK, "com", "/de/"),
]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def get_duckdb_sql(name: str) -> str:
    """Return the DuckDB SQL for the query ``name``. Only available for queries fully expressible in SQL."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text()


def load_vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load token ranks from ``RANK_FILE``. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def build_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on ``docs``, with those labelled toxic as positives. Other labels are only used to estimate the prior."""
    return train_toxicity_model(
        docs, labels.filter("toxic = 1"), estimate_class_prior(labels)
    )


@with_defaults
def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, using a Jaccard threshold of 0.9 on three-word shingles."""
    return JaccardJoin(
        read(spark, data_dir, "documents"), width=3, threshold=0.9
    ).components()


@with_defaults
def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a Katz trigram model trained on six of seven folds, and with an add-one baseline."""
    docs = read(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 7) == 2
    model = train_katz_model(docs.filter(~held_out), order=3)
    scored = materialize(model.scores(docs)).join(model.add_one_scores(docs), "doc_id")
    metric_cols = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens"))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        *metric_cols,
        perplexity.alias("perplexity"),
    )


@with_defaults
def training_shards(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenise all documents, write shuffled sequences of 2,048 16-bit ids, and return one row per sequence."""
    ranks = load_vocabulary(tokenizer_dir)
    docs = read(spark, data_dir, "documents").withColumn(
        "ids", token_ids(spark, "text", TiktokenEncoder(ranks))
    )
    destination = destination or new_scratch_path(spark, "training-shards")
    return write_training_order(
        docs, destination, key="epoch-1", end_id=max(ranks.values()) + 1, token_bytes=2
    )


@with_defaults
def pareto_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, with source weights cycling 5, 2, 1."""
    docs = read(spark, data_dir, "documents")
    mix_plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_OPTIONS
    )
    sampled_words = F.col("size") * F.col("copies")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


@with_defaults
def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base filter and the rules learned from labels."""
    docs = read(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, read(spark, data_dir, "labels"))
    evaluated = docs.select(
        "doc_id", F.inline(F.array(evaluate_quality("text", rules)))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")


@with_defaults
def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines duplicated from earlier documents, and report the source of each removed block."""
    deduplicated = dedup_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_removed = F.aggregate(
        F.col("removed.n_lines"),
        F.lit(0).cast("long"),
        lambda acc, n_lines: acc + n_lines,
    )
    return deduplicated.select(
        "doc_id", "text", n_removed.alias("n_lines_removed"), "removed"
    )


@with_defaults
def block_max_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner-product neighbours of every 100th embedding, with vectors quantised to steps of 1/1024."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector("embedding", 1024).alias("vector")
    )
    return search_top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


@with_defaults
def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. Pages that match no listed rule use rules mined from the pages that do."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    labelled = pages.withColumn(
        "blocked", match_listed_rule("url", URL_RULES).verdict == BLOCK
    )
    classified = classify_urls(pages, URL_RULES, mine_rules(labelled))
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


@with_defaults
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity. A quarter of the documents and their labels are held out from training."""
    docs = read(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 4) == 2
    model = build_toxicity_model(
        docs.filter(~held_out), read(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


@with_defaults
def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of the ids and decoded bytes."""
    ranks = load_vocabulary(tokenizer_dir)
    encoded = read(spark, data_dir, "documents").select(
        "doc_id", bpe_encode(spark, "text", ranks).alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(pack_token_ids("ids", 4), 256).alias("ids_sha256"),
        F.sha2(bpe_decode(spark, "ids", ranks), 256).alias("decoded_sha256"),
    )
