"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only built-in expressions.

A source with a target of 1.3 times its size first contributes one guaranteed copy of each document. The
remaining 0.3 is a fixed-size sample, measured in words like the target. Each document has its own inclusion
probability and is ranked by the odds of a deterministic random number divided by its inclusion odds.
The sample is the prefix of that ranking whose total word count is closest to the required size.

Text is never shuffled: ranks are computed from ids and sizes, then reduced to one cutoff per source.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.columns import left_join_columns, word_count
from signalyard.llm.running import rank_distinct_values, exclusive_running_sum
from signalyard.operators.bounded import broadcast_if_small, hint_shuffle_join
from signalyard.workspace import materialize


def assign_cyclic_weights(docs: DataFrame, cycle: list[float]) -> DataFrame:
    """Return (source, weight) rows, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    weight = F.get(F.lit(cycle), (F.col("rank") % len(cycle)).cast("int"))
    return rank_distinct_values(docs.select("source")).select(
        "source", weight.alias("weight")
    )


def _null_safe_source_key(source_col: str) -> Column:
    """Wrap the source column in an array to make a null-safe join key."""
    return F.array(source_col).alias("key")


def _with_source_targets(
    sources: DataFrame, total_ratio: float, max_copies: float
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's cap among the other sources."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_copies)
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_budget = total_ratio * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight, n_capped = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight))),
            F.count_if(is_capped),
        ).first()
        if next_words_per_weight is None or n_capped == prev_n_capped:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = max(next_words_per_weight, words_per_weight)
        prev_n_capped = n_capped


def _with_sampling_design(sources: DataFrame) -> DataFrame:
    """Split each target into full copies and a sample, and fit the sample's inclusion probabilities.

    Probabilities are proportional to document priority, with a reduced slope if any would exceed 1. Their
    size-weighted mean is ``sampled_share``, so the expected sample size equals the required word count.
    """
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    sample_fraction = rate - F.floor(rate)
    mean_priority = F.col("mean_priority")
    slope = F.least(
        F.try_divide(sample_fraction, mean_priority),
        F.try_divide(
            1 - sample_fraction, F.greatest(F.col("top") - mean_priority, F.lit(0))
        ),
    )
    return sources.withColumns(
        {
            "whole": F.floor(rate),
            "sampled_share": sample_fraction,
            "slope": F.coalesce(slope, F.lit(0)),
        }
    )


def pareto_rank(doc_id: Column, probability: Column, seed: int) -> Column:
    """Return random odds divided by inclusion odds. Probability 1 ranks first and probability 0 ranks last."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 12) + 0.5) / 2**52
    probability = F.least(F.greatest(probability, F.lit(1e-100)), F.lit(1 - 1e-15))
    return (uniform / (1 - uniform)) / (probability / (1 - probability))


def _compute_rank_cutoffs(ranks: DataFrame) -> DataFrame:
    """Return the maximum rank in each source's sample. A document is included if at least half its words fit the budget.

    A source's n documents are bucketed into about sqrt(n) rank bands, which bounds window partitions to that size.
    """
    odds = F.col("rank") * F.col("sampled_share") / (1 - F.col("sampled_share"))
    band = F.floor(F.sqrt("n_docs") * (1 - 1 / (1 + odds)))
    sample_budget = F.col("target") - F.col("whole") * F.col("source_size")
    banded = ranks.select(
        "key", band.alias("band"), sample_budget.alias("wanted"), "rank", "size"
    )

    def aggregate_within_budget(
        df: DataFrame, partition_cols: list[str], order_col: str
    ) -> DataFrame:
        totals = df.groupBy(*partition_cols, order_col, "wanted").agg(
            F.sum("size").alias("size"), F.max("rank").alias("last")
        )
        return totals.withColumn(
            "wanted",
            F.col("wanted")
            - exclusive_running_sum("size", partition_cols, [order_col]),
        ).filter("wanted > 0")

    bands = materialize(aggregate_within_budget(banded, ["key"], "band"))
    boundary_bands = bands.filter("size > wanted").select("key", "band", "wanted")
    boundary_ranks = aggregate_within_budget(
        banded.drop("wanted").join(broadcast_if_small(boundary_bands), ["key", "band"]),
        ["key"],
        "rank",
    )
    selected = [
        bands.filter("size <= wanted"),
        boundary_ranks.filter("size <= 2 * wanted"),
    ]
    max_ranks = DataFrame.union(*(df.select("key", "last") for df in selected))
    return max_ranks.groupBy("key").agg(F.max("last").alias("cut_off"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_ratio: float = 1.0,
    max_copies: int = 2,
    priority: Callable[[Column], Column] = F.log1p,
    seed: int = 0,
) -> DataFrame:
    """Add size (in words), source_size, target and copies columns to ``docs`` (doc_id, text, source).

    A budget of ``total_ratio`` times the total word count is allocated by ``weights`` (source, weight), with
    each source capped at ``max_copies`` times its size. The words selected from a source are within half a
    document of its target. ``priority`` maps a document's size to its relative probability of an extra copy;
    the default slightly favors full documents over snippets. Results are deterministic under any partitioning.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and if a source
    has several weights, the largest is used. Text that is null or has no words has size 0 and gets only the
    guaranteed copies. Rows with the same id (including null), source and size tie and get the same number of
    copies. Existing columns with the four new names are replaced. Empty input produces empty output.
    """
    doc_sizes = materialize(
        docs.select(
            _null_safe_source_key("source"), "doc_id", word_count("text").alias("size")
        )
    )
    size = F.col("size")
    source_stats = doc_sizes.groupBy("key").agg(
        F.sum(size).alias("source_size"),
        F.count("*").alias("n_docs"),
        # Sum as decimals so that row order cannot affect rounding.
        F.try_divide(
            F.sum((size * priority(size)).cast("decimal(28,6)")).cast("double"),
            F.sum(size),
        ).alias("mean_priority"),
        F.max(priority(size)).alias("top"),
    )
    source_weights = weights.groupBy(_null_safe_source_key("source")).agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    weighted_sources = source_stats.join(
        hint_shuffle_join(source_weights), "key", "left"
    ).withColumn("weight", F.greatest("weight", F.lit(0.0)))
    sources = _with_sampling_design(
        _with_source_targets(materialize(weighted_sources), total_ratio, max_copies)
    )

    size = F.col("row.size")
    priority_adjustment = F.col("fact.slope") * (
        priority(size) - F.col("fact.mean_priority")
    )
    rank = F.when(
        size > 0,
        pareto_rank(
            F.col("row.doc_id"), F.col("fact.sampled_share") + priority_adjustment, seed
        ),
    )

    sampled_sources = broadcast_if_small(sources.filter("sampled_share > 0")).alias(
        "fact"
    )
    ranks = (
        doc_sizes.filter("size > 0")
        .alias("row")
        .join(sampled_sources, "key")
        .withColumn("rank", rank)
    )
    plan = broadcast_if_small(
        sources.join(hint_shuffle_join(_compute_rank_cutoffs(ranks)), "key", "left"),
        sources,
    )

    copies = F.col("fact.whole") + F.when(rank <= F.col("fact.cut_off"), 1).otherwise(0)
    new_columns = {
        "source_size": F.col("fact.source_size"),
        "target": F.col("fact.target"),
        "copies": copies.cast("int"),
    }
    return left_join_columns(
        docs.withColumn("size", word_count("text")),
        plan,
        [F.array("row.source")],
        new_columns,
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return each row of ``docs`` unchanged, once per copy that ``plan_mix`` assigns it with the given options."""
    wrapped = docs.select("doc_id", "text", "source", F.struct("*").alias("original"))
    planned = plan_mix(wrapped, weights, **options)
    return planned.select(F.inline(F.array_repeat("original", F.col("copies"))))
