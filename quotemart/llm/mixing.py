"""Mix data sources to target weights using capped water-filling.

Each source's target is its weight times a common scale factor, capped at `max_epochs` times its size.
The factor increases until the targets exhaust the budget, which redistributes the shortfall of capped
sources to the others by weight. Each target is met with full epochs of the source plus one partial
epoch, which takes the first documents in a seeded pseudorandom order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from quotemart.llm.columns import pack_rows, unpack, word_count
from quotemart.operators.joins import lookup
from quotemart.operators.numbering import assign_row_numbers, assign_number_ranges
from quotemart.scratch import frees_scratch, materialize

_PLAN_COLUMNS = ("size", "source_size", "target", "copies")


def _source_key() -> Column:
    """Return a null-safe join key for `source` that sorts nulls last."""
    return struct(isnull("source").alias("unnamed"), "source")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code-point order with nulls last."""
    ranked = assign_row_numbers(
        docs.select(_source_key().alias("key")).distinct(), ["key"], "rank"
    ).rows
    weights = array(*(lit(float(weight)) for weight in cycle))
    return ranked.select(
        "key.source", weights[(col("rank") - 1) % len(cycle)].alias("weight")
    )


def _solve_words_per_weight(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> float:
    """Solve for the number of words per unit of weight.

    The loop terminates because every iteration except the last caps more sources.
    """
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= col("source_size") * max_epochs
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            return words_per_weight
        next_estimate = (total_size * budget_share - capped_size * max_epochs) / float(
            uncapped_weight
        )
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _compute_source_targets(
    doc_groups: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size, target, number of full `epochs` and the word offset where its partial epoch ends."""
    # Cast to decimal so that the sum does not depend on aggregation order.
    weight = greatest(col("weight").cast("decimal(28,12)"), lit(0))
    source_weights = weights.groupBy(_source_key().alias("key")).agg(
        F.max(weight).alias("weight")
    )
    sizes = doc_groups.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.min("first_word").alias("source_start")
    )
    sources = materialize(
        sizes.join(source_weights, "key", "left").withColumn(
            "weight", coalesce("weight", lit(0))
        )
    )
    words_per_weight = _solve_words_per_weight(sources, budget_share, max_epochs)
    return (
        sources.withColumn(
            "target",
            least(col("weight") * words_per_weight, col("source_size") * max_epochs),
        )
        .withColumn(
            "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn(
            "partial_end", expr("source_start + (target - epochs * source_size)")
        )
    )


@frees_scratch
def _build_sampling_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("budget_share and max_epochs must not be negative")
    packed = pack_rows(
        docs,
        key=_source_key(),
        size=word_count("text"),
        draw=xxhash64(lit(seed), "doc_id", "text"),
    )
    # Word offsets are computed over range partitions of the seeded order, so a large source spans many tasks.
    doc_groups = materialize(
        packed.groupBy("key", "draw").agg(F.sum("size").alias("size"))
    )
    doc_groups = assign_number_ranges(
        doc_groups, ["key", "draw"], "size", "first_word"
    ).rows
    targets = _compute_source_targets(
        doc_groups, weights, float(budget_share), float(max_epochs)
    )
    cutoffs = (
        lookup(doc_groups, targets.select("key", "partial_end"), ["key"])
        .filter("first_word + size / 2 < partial_end")
        .groupBy("key")
        .agg(F.max("draw").alias("last_draw"))
    )
    source_plans = materialize(
        targets.select("key", "source_size", "target", "epochs").join(
            cutoffs, "key", "left"
        )
    )
    plan = lookup(packed, source_plans, ["key"], salt_by=["draw"])
    return plan.withColumn("copies", expr("int(epochs) + if(draw <= last_draw, 1, 0)"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add `size` (word count), `source_size`, `target` and `copies` to `docs` (`doc_id`, `text`, `source`).

    `weights` has `source` and `weight` columns, and the budget is `budget_share` times the total word count.
    Each source is sampled to within half a document of its target. If every source is capped, the mix stays
    below the budget. Sources without a positive weight get no copies, and a source listed more than once
    uses its largest weight.

    A null source is treated as its own source, null ids are allowed, and null or empty texts have size 0.
    Texts are never truncated. Rows with the same id and text are each counted but sampled as one document.
    Output columns overwrite existing columns of the same name. Empty input produces empty output.
    """
    return unpack(
        _build_sampling_plan(docs, weights, budget_share, max_epochs, seed),
        *_PLAN_COLUMNS,
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row of `docs`, unchanged, repeated `copies` times as computed by `plan_mix`."""
    plan = _build_sampling_plan(docs, weights, budget_share, max_epochs, seed)
    return unpack(plan.select("row", explode(array_repeat(lit(True), col("copies")))))
